"""Benchmark passages in documents.

A passage is any window of ten consecutive words of a benchmark item, or the whole item if it
is shorter.  Each task builds an FM-index over its shard of documents and looks up all windows
by backward search.  Before that, words that cannot be part of any window are cut out: those
that are in no benchmark item, and those that stand next to no neighbour they have there.

The benchmark is written to the shared folder in blocks of bounded size, and tasks go through
the blocks, so neither the benchmark nor the documents need to fit in a task.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.llm.phrase_index import PhraseIndex
from trailstar.llm.storage import open_file, slices, to_batch
from trailstar.session import scratch_path

WINDOW = 10
#: Text bytes of the documents in one index, and of the benchmark items in one block.
SHARD_BYTES = 4 << 20
BLOCK_BYTES = 4 << 20

# ASCII letters (lower-cased), digits and everything beyond ASCII make words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Passages:
    """All distinct windows of a block of benchmark items, as rows of word numbers."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in split_words(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(tuple(words[start:start + window]), set()).add(
                    "" if item_id is None else item_id)
        self.items = list(windows.values())
        self.lengths = np.array(list(map(len, windows)), np.int64)
        self.rows = np.zeros((len(windows), window), np.int64)
        for row, words in zip(self.rows, windows):
            row[window - len(words):] = words
        self.base = len(self.numbers) + 1
        joined = (self.rows[:, :-1] > 0) & (self.rows[:, 1:] > 0)
        self.pairs = np.unique((self.rows[:, :-1] * self.base + self.rows[:, 1:])[joined])
        self.single = np.zeros(self.base, bool)
        self.single[self.rows[self.lengths == 1, -1]] = True

    def find(self, docs: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """(window number, position) of every occurrence; positions count the words of all
        documents with one more place after each."""
        get = self.numbers.get
        words = np.fromiter((get(w, 0) for doc in docs for w in (*doc, b"")), np.int64,
                            sum(map(len, docs)) + len(docs))
        near = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
        pairs = words[near] * self.base + words[near + 1]
        at = np.minimum(np.searchsorted(self.pairs, pairs), max(0, len(self.pairs) - 1))
        near = near[self.pairs[at] == pairs] if len(self.pairs) else near[:0]
        use = self.single[words]
        use[near] = use[near + 1] = True
        places = np.flatnonzero(use)
        if not len(places):
            return places, places
        # Stretches of usable words, each closed by a 0.
        gap = np.r_[places[1:] != places[:-1] + 1, True]
        shift = np.arange(len(places)) + np.r_[0, np.cumsum(gap)[:-1]]
        symbols = np.zeros(len(places) + int(gap.sum()), np.int64)
        symbols[shift] = words[places]
        origin = np.zeros(len(symbols), np.int64)
        origin[shift] = places
        index = PhraseIndex(symbols, self.base - 1)
        low, high = index.search(self.rows, self.lengths)
        count = high - low
        window = np.repeat(np.arange(len(count)), count)
        rows = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count) + low[window]
        return window, origin[index.locate(rows)]


def _leaks(docs: list[list[bytes]], blocks) -> list[tuple[np.ndarray, set[str]]]:
    """For each document which of its words are hit, and the items they come from."""
    starts = np.cumsum([0] + [len(doc) + 1 for doc in docs])
    edges = np.zeros(starts[-1] + 1, np.int64)
    items: list[set[str]] = [set() for _ in docs]
    for passages in blocks:
        window, place = passages.find(docs)
        np.add.at(edges, place, 1)
        np.add.at(edges, place + passages.lengths[window], -1)
        doc = np.searchsorted(starts, place, side="right") - 1
        for number in np.unique(doc * len(passages.items) + window).tolist():
            d, w = divmod(number, len(passages.items))
            items[d] |= passages.items[w]
    hit = np.cumsum(edges) > 0
    return [(hit[s:s + len(doc)], found) for s, doc, found in zip(starts, docs, items)]


class Benchmark:
    """Benchmark items in files of bounded size, which tasks read one after the other."""

    def __init__(self, items: DataFrame, window: int = WINDOW):
        spark = items.sparkSession
        size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        path = scratch_path(spark, "benchmark-blocks")
        (items.select(F.col("item_id").cast("string"), "text").filter("text is not null")
         .repartition(1 + size // BLOCK_BYTES).write.parquet(path))
        self.files = sorted(spark.read.parquet(path).inputFiles())
        self.window = window
        self.last: tuple[str, Passages] | None = None

    def blocks(self):
        for path in self.files:
            if self.last is None or self.last[0] != path:
                with open_file(path) as file:
                    rows = pq.read_table(file).to_pydict()
                items = list(zip(rows["item_id"], rows["text"]))
                self.last = path, Passages(items, self.window)
            if len(self.last[1].items):
                yield self.last[1]


def _shards(batches, text_at: int):
    """Record batches of at most about SHARD_BYTES of text with the words of each row."""
    for batch in slices(batches, 1024):
        start = size = 0
        words = []
        for row, text in enumerate(batch.column(text_at).to_pylist()):
            words.append(split_words(text))
            size += len(text or "")
            if size >= SHARD_BYTES:
                yield batch.slice(start, row + 1 - start), words
                start, size, words = row + 1, 0, []
        if words:
            yield batch.slice(start), words


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document with the words and items of ``benchmark`` passages in it.

    Null and empty texts have no words.  Items with equal ids count once; a null item id is an
    item named by the empty string.  An empty benchmark hits nothing.
    """
    known = Benchmark(benchmark, window)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_hit", pa.int64()),
                        ("n_items", pa.int64()), ("items_sha256", pa.string()),
                        ("contaminated", pa.bool_())])

    def search(batches):
        for batch, words in _shards(batches, 1):
            rows = []
            for doc_id, doc, (hit, items) in zip(batch.column(0).to_pylist(), words,
                                                 _leaks(words, known.blocks())):
                n_hit = int(hit.sum())
                digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
                rows.append((doc_id, len(doc), n_hit, len(items), digest, n_hit > 0))
            yield to_batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        search, "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, "
                "contaminated boolean")


def _without(text: str, hit: np.ndarray) -> str:
    """``text`` without the hit words and what stands between neighbouring ones."""
    kept, at, removed = [], 0, False
    for word, gone in zip(_WORD.finditer(text), hit.tolist()):
        if gone and not removed:
            kept.append(text[at:word.start()])
        if gone:
            at = word.end()
        removed = gone
    return "".join(kept) + text[at:]


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                         text_col: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; other columns unchanged.

    Texts are searched again after a cut, until no passage is left.
    """
    known = Benchmark(benchmark, window)
    at = docs.columns.index(text_col)

    def clean(batches):
        for batch, words in _shards(batches, at):
            texts = batch.column(at).to_pylist()
            rows = np.arange(len(texts))
            while len(rows):
                leaks = _leaks([words[r] for r in rows], known.blocks())
                rows = rows[[bool(hit.any()) for hit, _ in leaks]]
                for row, hit in zip(rows, [hit for hit, _ in leaks if hit.any()]):
                    texts[row] = _without(texts[row], hit)
                    words[row] = split_words(texts[row])
            yield batch.set_column(at, batch.schema.field(at),
                                   pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(clean, docs.schema)
