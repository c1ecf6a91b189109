"""Secrets in texts: known shapes, and strings that no code around them explains.

Three patterns find assignments, access keys and long hex strings.  Further candidates are all
token-like strings near a sensitive word, before or after it and across lines, with the lines
that continue them.  Each is compressed after its surroundings,
with Zstandard primed by the identifiers that are common around all candidates; possible secrets
are blanked in both, so that copies of a secret do not explain it.  The bytes that
the candidate adds tell how new it is.  A name that the code uses elsewhere costs a few bytes,
a random secret about one byte per character, and only such strings are reported.  Long random
strings of few different characters cost less, so they are held against a random string of the
same characters and length.
"""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.llm.storage import slices, to_batch
from trailstar.session import scratch_path

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                     r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_SENSITIVE = re.compile(r"password|passwd|secret|token|api_?key|credential|private|bearer|authorization",
                        re.IGNORECASE | re.ASCII)
_TOKEN = re.compile(r"[A-Za-z0-9+/_.-]{16,}={0,2}")
#: What may stand between the lines of one value, such as the body of a key.
_BREAK = re.compile(r"""[\s\\"',]+""")
_SENSITIVE_WORDS = _ASSIGN_WORDS + ("credential", "private", "bearer", "authorization")

#: Words, capitals and short numbers, as in names that people choose.
_PLAIN = re.compile(r"(?:[+/_.-]*+(?>[A-Z]?[a-z]{2,}|[A-Z]{2,}(?![a-z])|v?[0-9]{1,3}(?![0-9])))++"
                    r"[+/_.-]*")

#: Characters of surrounding text on either side of a candidate.
CONTEXT = 160
#: Identifiers in the dictionary, each of at most 40 characters.
DICTIONARY_WORDS = 2000
#: Bytes that each character of a reported string adds at least.
NOVELTY = 0.8

#: Strings from this length on may also cost RANDOM_SHARE of a random string of their characters,
#: of which there must be FEW_CHARACTERS at least.
LONG, RANDOM_SHARE, FEW_CHARACTERS = 48, 0.93, 10

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())])
_CANDIDATE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("before", pa.string()),
                        ("value", pa.string()), ("after", pa.string())])
_FOUND = ("doc_id long, base array<struct<kind:int,start:bigint,end:bigint>>, candidates "
          "array<struct<start:bigint,end:bigint,before:string,value:string,after:string>>")


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the three patterns, each leftmost and without overlaps."""
    found, lower = [], text.lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(0, *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, *m.span()) for m in _ACCESS.finditer(text)]
    found += [(2, *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], s[0]))


def token_runs(text: str) -> list[list[tuple[int, int]]]:
    """(start, end) of all token-like strings; those that only line breaks part are together."""
    runs: list[list[tuple[int, int]]] = []
    for m in _TOKEN.finditer(text):
        start = m.start() + len(m[0]) - len(m[0].lstrip("."))
        end = start + len(m[0].strip("."))
        if end - start < 16:
            continue
        if runs and _BREAK.fullmatch(text, runs[-1][-1][1], start):
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    return runs


def without_secrets(text: str, runs: list[list[tuple[int, int]]],
                    base: list[tuple[int, int, int]]) -> str:
    """``text`` with blanks for all that may be a secret, so that none explains another."""
    pieces, at = [], 0
    tokens = [t for run in runs for t in run if not _PLAIN.fullmatch(text, *t)]
    for start, end in sorted(tokens + [(s, e) for _, s, e in base]):
        if end > at:
            start = max(start, at)
            pieces += [text[at:start], " " * (end - start)]
            at = end
    return "".join(pieces) + text[at:]


def candidates(text: str, base: list[tuple[int, int, int]]) -> list[tuple]:
    """Token-like strings near a sensitive word, outside the base spans."""
    lower = text.lower()
    if not any(word in lower for word in _SENSITIVE_WORDS):
        return []
    found, words = [], [m.span() for m in _SENSITIVE.finditer(text)]
    spans, at, reach, word = sorted((s, e) for _, s, e in base), 0, 0, 0
    runs = token_runs(text)
    code = without_secrets(text, runs, base)
    for run in runs:
        while word < len(words) and words[word][1] + CONTEXT < run[0][0]:
            word += 1
        if word == len(words):
            break
        if words[word][0] - CONTEXT > run[-1][1]:
            continue
        for start, end in run:
            while at < len(spans) and spans[at][0] < end:
                reach = max(reach, spans[at][1])
                at += 1
            if reach <= start:
                found.append((start, end, code[max(0, start - CONTEXT):start], text[start:end],
                              code[end:end + CONTEXT]))
    return found


def marginal_bytes(packer: zstandard.ZstdCompressor, before: str, value: str, after: str) -> int:
    """Compressed bytes that ``value`` adds to its surroundings."""
    known, new = (before + after).encode(), value.encode()
    return len(packer.compress(known + b"\n" + new)) - len(packer.compress(known + b"\n"))


def is_novel(packer: zstandard.ZstdCompressor, before: str, value: str, after: str,
             novelty: float) -> bool:
    """Whether ``value`` adds about as many bytes as a random string would."""
    added = marginal_bytes(packer, before, value, after)
    if added >= novelty * len(value):
        return True
    characters = sorted(set(value))
    if len(value) < LONG or len(characters) < FEW_CHARACTERS:
        return False
    drawn = "".join(random.Random(len(value)).choices(characters, k=len(value)))
    return added >= RANDOM_SHARE * marginal_bytes(packer, before, drawn, after)


def find_secrets(docs: DataFrame, novelty: float = NOVELTY) -> DataFrame:
    """One row per document with the secrets of its whole text.

    ``spans`` lists kind:start:end (characters, end exclusive) of all findings in text order;
    ``base_sha256`` is a digest of those that the patterns found.  Null texts are empty.
    """
    spark = docs.sparkSession
    schema = pa.schema([("doc_id", pa.int64()), ("base", pa.list_(_SPAN)),
                        ("candidates", pa.list_(_CANDIDATE))])

    def search(batches):
        names = [[f.name for f in t] for t in (_SPAN, _CANDIDATE)]
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                base = base_spans(text or "")
                more = candidates(text or "", base)
                rows.append((doc_id, [dict(zip(names[0], s)) for s in base],
                             [dict(zip(names[1], c)) for c in more]))
            yield to_batch(rows, schema)

    path = scratch_path(spark, "secret-candidates")
    (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, _FOUND)
     .write.parquet(path))
    found = spark.read.parquet(path)

    around = found.select(F.explode("candidates").alias("c")).select(
        F.explode(F.array("c.before", "c.after")).alias("code")).distinct()
    # Copies of a text count once.
    words = around.select(F.explode(F.array_distinct(F.regexp_extract_all(
        "code", F.lit("\\b[A-Za-z_][A-Za-z0-9_]{2,39}\\b"), F.lit(0)))).alias("word"))
    # A bounded dictionary: the most common identifiers, the best last (closest to the data).
    common = (words.groupBy("word").count().filter("`count` > 1")
              .orderBy(F.desc("count"), "word").limit(DICTIONARY_WORDS).collect())
    primer = "\n".join(r["word"] for r in reversed(common)).encode()

    out = pa.schema([("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()),
                     ("n_hex", pa.int64()), ("base_sha256", pa.string()), ("spans", pa.string()),
                     ("n_novel", pa.int64())])

    def score(batches):
        primed = zstandard.ZstdCompressionDict(primer, dict_type=zstandard.DICT_TYPE_RAWCONTENT) \
            if len(primer) >= 8 else None
        packer = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False)
        text = lambda spans: ",".join(f"{KINDS[k]}:{s}:{e}" for k, s, e in spans)
        for batch in slices(batches):
            rows = []
            for doc_id, base, more in zip(*(c.to_pylist() for c in batch.columns)):
                base = [(b["kind"], b["start"], b["end"]) for b in base]
                new = [(3, c["start"], c["end"]) for c in more
                       if is_novel(packer, c["before"], c["value"], c["after"], novelty)]
                n = [sum(k == kind for k, _, _ in base) for kind in range(3)]
                rows.append((doc_id, *n, hashlib.sha256(text(base).encode()).hexdigest(),
                             text(sorted(base + new, key=lambda s: (s[1], s[0]))), len(new)))
            yield to_batch(rows, out)

    return found.mapInArrow(score, "doc_id long, n_assign long, n_access long, n_hex long, "
                                   "base_sha256 string, spans string, n_novel long")
