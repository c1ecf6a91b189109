"""Fill-in-the-middle examples: documents cut in three, with the middle moved to the end.

Cuts fall between units, which are runs of ASCII letters and single other characters.  Units are
counted and found without decoding the text.  Its UTF-8 bytes are viewed as 64-bit words, and
arithmetic on whole words marks the last byte of every unit.  Marks are counted per word, a
search in the running counts finds the word with the wanted unit, and a last step on that one
word finds the byte.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Texts of about this size are cut at a time; a longer text is cut alone.
BATCH_BYTES = 4 << 20

_ONES = np.uint64(0x0101010101010101)
_HIGH = np.uint64(0x8080808080808080)
_LOW7 = np.uint64(0x7F7F7F7F7F7F7F7F)
_CASE = np.uint64(0x2020202020202020)
_FROM_A = np.uint64(0x80 - ord("a")) * _ONES
_PAST_Z = np.uint64(0x80 - ord("z") - 1) * _ONES
_1, _7, _8, _56 = (np.uint64(n) for n in (1, 7, 8, 56))


def _continues(words: np.ndarray) -> np.ndarray:
    """High bit set in every byte that continues a UTF-8 character."""
    return words & ~(words << _1) & _HIGH


def _letters(words: np.ndarray) -> np.ndarray:
    """High bit set in every byte that is an ASCII letter."""
    low = (words | _CASE) & _LOW7
    return ((low + _FROM_A) ^ (low + _PAST_Z)) & ~words & _HIGH


def _following(words: np.ndarray) -> np.ndarray:
    """Each byte replaced with the one after it."""
    after = words >> _8
    after[:-1] |= words[1:] << _56
    return after


class MarkedBytes:
    """Marks on bytes (high bits of 64-bit words) that can be counted and found."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.until = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(np.bitwise_count(marks), out=self.until[1:])

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many bytes before each position are marked."""
        word, byte = np.divmod(at, 8)
        inside = np.append(self.marks, np.uint64(0))[word]
        inside &= (_1 << (_8 * byte.astype(np.uint64))) - _1
        return self.until[word] + np.bitwise_count(inside)

    def find(self, count: np.ndarray) -> np.ndarray:
        """The position of the ``count``-th marked byte, from 1."""
        word = np.searchsorted(self.until, count) - 1
        left = (count - self.until[word]).astype(np.uint64)
        # Every byte gets the number of marks up to it; the wanted one is the first to reach left.
        running = (self.marks[word] >> _7) * _ONES
        reached = ((running | _HIGH) - left * _ONES) & _HIGH
        return 8 * word + 8 - np.bitwise_count(reached)


def text_marks(data: np.ndarray, ends: np.ndarray) -> tuple[MarkedBytes, MarkedBytes]:
    """Last bytes of units, and bytes that continue a character, of texts stored in a row.

    ``data`` (uint8) holds the texts and ``ends`` the positions where they end; a unit never
    reaches into the next text.
    """
    padded = np.zeros(-(-len(data) // 8) * 8, np.uint8)
    padded[:len(data)] = data
    words = padded.view(np.uint64)
    if sys.byteorder == "big":
        words = words.byteswap()
    continues, letters = _continues(words), _letters(words)
    last = ~(_following(continues) | (letters & _following(letters))) & _HIGH
    ends = ends[ends > 0] - 1
    np.bitwise_or.at(last, ends // 8, np.uint64(0x80) << (_8 * (ends % 8).astype(np.uint64)))
    return MarkedBytes(last), MarkedBytes(continues)


def draws(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four numbers below 2**32 that depend on the seed and the document only."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    digest = hashlib.sha256(name.encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def _in_parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The same rows, with at most BATCH_BYTES of text (or one row) at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        total = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + BATCH_BYTES, "right")))
            yield batch.slice(start, end - start)
            start = end


def _cut(doc_ids: pa.Array, texts: pa.Array, seed: int, plain_percent: int,
         spm_percent: int) -> list[tuple]:
    """(units, form, prefix_chars, middle_chars, output) of each text."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1]
    raw = memoryview(texts.buffers()[2] or b"")[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    units, continued = text_marks(np.frombuffer(raw, np.uint8), bounds[1:])
    before = units.before(bounds)
    sizes = np.diff(before)
    drawn = np.array([draws(seed, i) for i in doc_ids.to_pylist()], np.int64).reshape(-1, 4)
    picks = np.sort(drawn[:, :2] % (sizes + 1)[:, None], axis=1)
    # A pick of no unit cuts at the start of the text, else after the last byte of the unit.
    cuts = np.where(picks > 0, units.find(np.maximum(before[:-1, None] + picks, 1)) + 1,
                    bounds[:-1, None]) if len(raw) else np.zeros_like(picks)
    edges = np.column_stack([bounds[:-1], cuts])
    chars = np.diff(edges - continued.before(edges), axis=1)
    rows = []
    for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        text = bytes(raw[start:end])
        if not text or any(m.encode() in text for m in (PREFIX, SUFFIX, MIDDLE)) \
                or drawn[i, 2] % 100 >= 100 - plain_percent:
            rows.append((int(sizes[i]), "plain", None, None, text))
            continue
        a, b = (cuts[i] - start).tolist()
        head, middle, tail = text[:a], text[a:b], text[b:]
        if drawn[i, 3] % 100 < spm_percent:
            form, output = "spm", b"<S>%b<P>%b<M>%b" % (tail, head, middle)
        else:
            form, output = "psm", b"<P>%b<S>%b<M>%b" % (head, tail, middle)
        rows.append((int(sizes[i]), form, int(chars[i, 0]), int(chars[i, 1]), output))
    return rows


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10,
                   spm_percent: int = 20) -> DataFrame:
    """doc_id of every document with its training text ``fim_text`` and how it was made.

    ``fim_form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, the text
    as it is.  ``plain_percent`` of all texts stay plain, and so do empty texts and texts that hold
    one of the marks; ``spm_percent`` of the others are spm.  Cuts depend on the seed and doc_id
    only.  A null text counts as empty, a null doc_id has draws of its own, and repeated rows give
    repeated rows.  Further columns are left out.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("fim_units", pa.int64()), ("fim_form", pa.string()),
                        ("fim_prefix_chars", pa.int64()), ("fim_middle_chars", pa.int64()),
                        ("fim_text", pa.string())])

    def cut(batches):
        for batch in _in_parts(batches, 1):
            columns = zip(*_cut(batch.column(0), batch.column(1), seed, plain_percent, spm_percent))
            *numbers, output = map(list, columns)
            output = pa.array(output, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, f.type) for c, f in zip(numbers, list(schema)[1:])),
                 output], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, fim_units long, fim_form string, fim_prefix_chars long, "
             "fim_middle_chars long, fim_text string")


def original_text(form: Column, output: Column) -> Column:
    """The text that a training text was made from."""
    body = F.substr(output, F.lit(4))
    first, rest = F.substring_index(body, SUFFIX, 1), F.substring_index(body, SUFFIX, -1)
    psm = F.concat(first, F.substring_index(rest, MIDDLE, -1), F.substring_index(rest, MIDDLE, 1))
    tail, rest = F.substring_index(body, PREFIX, 1), F.substring_index(body, PREFIX, -1)
    spm = F.concat(F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1), tail)
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
