"""Remove long strings that an earlier document already holds.

Positions of a distributed text are compared by longer and longer strings that start there, and a
position leaves as soon as no other has its string.  Three things keep it small.

* Only chosen positions are compared.  In every window of ``length`` bytes the 16-byte gram
  with the smallest hash is the window's anchor, so equal windows have equal anchors.  An
  anchor stands for all windows that chose it (its region), about 17 of them.
* Equal regions, the inside of a copied passage, are settled as one.
* Strings are compared by name: hashes of 16, then about 33, then ``length`` bytes.  A name needs
  no round trip to be made, as a rank among all suffixes would.  Names that decide about removal
  have 128 bits.

Documents stay in blocks, files in the shared folder.  In each round a block sends every name
once to the task that compares names, and gets one bit back for each: first whether a gram is
shared at all, then whether a smaller doc_id has the region and whether other regions share one
side of it, and last, where regions overlap in part, whether a smaller doc_id has the string.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.llm.storage import new_file, open_file, shared_folder, slices
from trailstar.session import scratch_path

GRAM = 16
BLOCK_BYTES = 8 << 20
#: Bytes whose minimizers are computed at once; arrays of this many names stay in cache.
CHUNK_BYTES = 1 << 18
#: A missing doc_id comes after all others.
NO_ID = 2**63 - 1

SHARED, REGION, SIDE, STRING = range(4)  # what a name stands for
_ASK = pa.schema([("path", pa.string()), ("kind", pa.int32()), ("bucket", pa.int64()),
                  ("names", pa.binary())])
_ASK_DDL = "path string, kind int, bucket long, names binary"
_DECIDING = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc", "<i8")])
_SIDE = np.dtype([("name", "<u4"), ("region", "<u4")])


def _mix(a: np.ndarray, b) -> np.ndarray:
    a = (a ^ (a >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + b
    a = (a ^ (a >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return a ^ (a >> np.uint64(29))


def _names(text: np.ndarray, at: np.ndarray, length: int, seed: int = 1) -> np.ndarray:
    """64-bit names of the ``length`` bytes from each position."""
    views = np.lib.stride_tricks.sliding_window_view(text, 8)
    word = lambda offset: views[at + offset].reshape(-1).view("<u8")
    name = np.full(len(at), seed, np.uint64)
    for offset in range(0, length - 7, 8):
        name = _mix(name, word(offset))
    return _mix(name, word(length - 8)) if length % 8 else name


def find_anchors(text: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Anchors of all windows that lie inside a document: rows (anchor, first, last window)."""
    window, found, start = length - GRAM + 1, [], 0
    starts = np.r_[0, ends[:-1]]
    while start + length <= len(text):
        stop = min(len(text), start + CHUNK_BYTES + length - 1)
        part = text[start:stop]
        order = _names(part, np.arange(len(part) - GRAM + 1), GRAM, seed=7)
        order = order & np.uint64(~0xFFFFFF & 2**64 - 1) | np.arange(len(order), dtype=np.uint64)
        reach = 1
        while reach < window:  # smallest of 1, 2, 4, ... grams, then of the whole window
            step = min(reach, window - reach)
            order = np.minimum(order[:-step], order[step:])
            reach += step
        at = np.arange(len(order))
        doc = np.searchsorted(ends, at + start, side="right")
        inside = np.flatnonzero(at + start + length <= ends[doc])
        anchor = (order[inside] & np.uint64(0xFFFFFF)).astype(np.int64)
        new = np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1] + 1)]
        if len(inside):
            found.append(np.stack([anchor[new], inside[new], inside[np.r_[new[1:], True]]]) + start)
        start += len(order)
    return np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)


def _distinct(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of _DECIDING with distinct names and their smallest doc, and each row's place."""
    order = np.lexsort((rows["doc"], rows["low"], rows["high"]))
    sorted_rows = rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = ((sorted_rows["high"][1:] != sorted_rows["high"][:-1])
               | (sorted_rows["low"][1:] != sorted_rows["low"][:-1]))
    place = np.empty(len(rows), np.int64)
    place[order] = np.cumsum(new) - 1
    return sorted_rows[new], place


class Block:
    """Documents that stay together; keeps what each round asked to read the answers."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, text: np.ndarray,
                 anchors: np.ndarray, length: int, buckets: int):
        self.doc_ids, self.ends, self.text = doc_ids, np.cumsum(sizes), text
        self.anchors, self.length, self.buckets = anchors, length, buckets
        self.half = (length - GRAM) // 2

    # files ---------------------------------------------------------------------------------
    @classmethod
    def create(cls, folder: str, docs: list[tuple[int | None, bytes]], length: int, buckets: int):
        """Store documents in a new file; returns its path and the block."""
        ids = np.array([NO_ID if i is None else i for i, _ in docs], np.int64)
        sizes = np.array([len(t) for _, t in docs], np.int64)
        text = np.frombuffer(b"".join(t for _, t in docs), np.uint8)
        anchors = find_anchors(text, np.cumsum(sizes), length)
        low = np.diff(anchors[0], prepend=0).astype(np.int32)
        parts = [ids, sizes, text, low, (anchors[0] - anchors[1]).astype(np.uint8),
                 (anchors[2] - anchors[1]).astype(np.uint8)]
        table = pa.table({str(i): pa.array([p.tobytes()], pa.large_binary())
                          for i, p in enumerate(parts)})
        path, out = new_file(folder, ".block")
        with out, pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(
                compression="zstd")) as writer:
            writer.write_table(table)
        return path, cls(ids, sizes, text, anchors, length, buckets)

    @classmethod
    def load(cls, path: str, length: int, buckets: int):
        with open_file(path) as file, pa.ipc.open_stream(file) as reader:
            row = reader.read_all().to_pylist()[0]
        kinds = (np.int64, np.int64, np.uint8, np.int32, np.uint8, np.uint8)
        ids, sizes, text, steps, before, span = (np.frombuffer(row[str(i)], k)
                                                 for i, k in enumerate(kinds))
        at = np.cumsum(steps, dtype=np.int64)
        first = at - before
        return cls(ids, sizes, text, np.stack([at, first, first + span]), length, buckets)

    # rounds --------------------------------------------------------------------------------
    def _deal(self, kind: int, names: np.ndarray, key: np.ndarray):
        """(kind, bucket, rows) by the bucket of ``key``, and the order that answers follow."""
        bucket = (key % np.uint64(self.buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        rows = [(kind, int(bucket[part[0]]), names[part].tobytes())
                for part in np.split(order, cuts) if len(part)]
        return rows, order

    def _doc(self, at: np.ndarray) -> np.ndarray:
        return self.doc_ids[np.searchsorted(self.ends, at, side="right")]

    def ask_shared(self) -> list[tuple]:
        """Round one: which grams do other blocks have?"""
        grams, self.gram = np.unique(_names(self.text, self.anchors[0], GRAM), return_inverse=True) \
            if self.anchors.size else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        rows, self.shared_order = self._deal(SHARED, (grams >> np.uint64(32)).astype("<u4"), grams)
        return rows

    def ask_regions(self, shared: np.ndarray) -> list[tuple]:
        """Round two, for shared grams: regions, and their left and right sides."""
        self.ask_shared()
        elsewhere = np.zeros(len(self.shared_order), bool)
        elsewhere[self.shared_order] = shared
        docs = self._doc(self.anchors[0])
        low, high = np.full(len(elsewhere), NO_ID), np.full(len(elsewhere), -2**63)
        np.minimum.at(low, self.gram, docs)
        np.maximum.at(high, self.gram, docs)
        use = (elsewhere | (low < high))[self.gram]
        self.live, docs = self.anchors[:, use], docs[use]
        at, first, last = self.live
        rows = np.zeros(len(at), _DECIDING)
        shape = ((last - first) * 4 * self.length + at - first).astype(np.uint64)
        for field, seed in (("high", 1), ("low", 2)):
            rows[field] = _mix(_mix(_names(self.text, first, self.length, seed),
                                    _names(self.text, last, self.length, seed)), shape)
        rows["doc"] = docs
        self.regions, self.region = _distinct(rows)
        # The document with the smallest id speaks for a region.
        self.speaker = np.empty(len(self.regions), np.int64)
        mine = np.flatnonzero(docs == self.regions["doc"][self.region])
        self.speaker[self.region[mine]] = mine
        asked, self.region_order = self._deal(REGION, self.regions, self.regions["high"])

        at, first, last = self.live[:, self.speaker]
        tag = (self.regions["low"] >> np.uint64(32)).astype("<u4")
        self.right = np.flatnonzero(last >= at - self.half)
        self.left = np.flatnonzero(first < at - self.half)
        right = _names(self.text, at[self.right], GRAM + self.half, 3)
        left = _names(self.text, at[self.left] - self.half - 1, GRAM + self.half + 1, 4)
        names = np.concatenate([right, left])
        sides = np.zeros(len(names), _SIDE)
        sides["name"] = names >> np.uint64(32)
        sides["region"] = tag[np.concatenate([self.right, self.left])]
        more, self.side_order = self._deal(SIDE, sides, names)
        return asked + more

    def ask_strings(self, shared, smaller, contested) -> list[tuple]:
        """Round three: single strings of regions that overlap others in part."""
        self.ask_regions(shared)
        self.taken = np.zeros(len(self.regions), bool)
        self.taken[self.region_order] = smaller
        side = np.zeros(len(self.side_order), bool)
        side[self.side_order] = contested
        right, left = np.zeros((2, len(self.regions)), bool)
        right[self.right] = side[:len(self.right)]
        left[self.left] = side[len(self.right):]
        at, first, last = self.live[:, self.speaker]
        start = np.where(left, first, np.maximum(first, at - self.half))
        stop = np.where(right, last, np.minimum(last, at - self.half - 1)) + 1
        count = np.where((right | left) & ~self.taken, np.maximum(0, stop - start), 0)
        self.places = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                       + np.repeat(start, count))
        self.place_region = np.repeat(np.arange(len(count)), count)
        rows = np.zeros(len(self.places), _DECIDING)
        for field, seed in (("high", 5), ("low", 6)):
            rows[field] = _names(self.text, self.places, self.length, seed)
        rows["doc"] = self.string_doc = self._doc(self.places)
        self.strings, self.string = _distinct(rows)
        asked, self.string_order = self._deal(STRING, self.strings, self.strings["high"])
        return asked

    def removed(self, shared, smaller, contested, string_smaller) -> np.ndarray:
        """Which bytes of the block lie in a string that a smaller doc_id has."""
        self.ask_strings(shared, smaller, contested)
        begins = np.zeros(len(self.text) + 1, np.int32)
        docs = self._doc(self.live[0])
        gone = self.taken[self.region] | (docs > self.regions["doc"][self.region])
        np.add.at(begins, self.live[1][gone], 1)
        np.add.at(begins, self.live[2][gone] + self.length, -1)
        gone = np.zeros(len(self.strings), bool)
        gone[self.string_order] = string_smaller
        gone = gone[self.string] | (self.string_doc > self.strings["doc"][self.string])
        places = self._everywhere(np.flatnonzero(gone), docs)
        np.add.at(begins, places, 1)
        np.add.at(begins, places + self.length, -1)
        return np.cumsum(begins[:-1]) > 0

    def _everywhere(self, cut: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Where the strings at ``self.places[cut]`` start in all equal regions of their document."""
        region, first = self.place_region[cut], self.live[1]
        offset = self.places[cut] - first[self.speaker[region]]
        count = np.bincount(region, minlength=len(self.regions))
        before = np.cumsum(count) - count
        rows = np.flatnonzero((docs == self.regions["doc"][self.region]) & (count[self.region] > 0))
        count, before = count[self.region[rows]], before[self.region[rows]]
        nth = np.arange(count.sum()) + np.repeat(before - np.cumsum(count) + count, count)
        return np.repeat(first[rows], count) + offset[nth]


def compare_names(kind: int, names: list[bytes]) -> list[bytes]:
    """One bit for each name of each block, from the names that all blocks sent to a bucket."""
    sizes = {SHARED: np.dtype("<u4"), SIDE: _SIDE}.get(kind, _DECIDING)
    parts = [np.frombuffer(n, sizes) for n in names]
    rows = np.concatenate(parts)
    if kind == SHARED:
        _, place, count = np.unique(rows, return_inverse=True, return_counts=True)
        answer = count[place] > 1
    elif kind == SIDE:
        _, place = np.unique(rows["name"], return_inverse=True)
        low = np.full(place.max(initial=-1) + 1, 2**32 - 1, np.uint32)
        high = np.zeros_like(low)
        np.minimum.at(low, place, rows["region"])
        np.maximum.at(high, place, rows["region"])
        answer = (low < high)[place]
    else:
        first, place = _distinct(rows)
        answer = first["doc"][place] < rows["doc"]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    return [np.packbits(part).tobytes() + len(part).to_bytes(4, "little")
            for part in np.split(answer, cuts)]


def _bits(answers: list[bytes]) -> np.ndarray:
    return np.concatenate([np.zeros(0, bool), *(
        np.unpackbits(np.frombuffer(a[:-4], np.uint8),
                      count=int.from_bytes(a[-4:], "little")).astype(bool) for a in answers)])


def _answers(asked: DataFrame) -> DataFrame:
    """Compare all names of a round; the answers are stored, as later rounds need them again."""
    spark = asked.sparkSession

    def compare(table: pa.Table) -> pa.Table:
        rows = table.sort_by("path").to_pydict()
        rows["names"] = compare_names(rows["kind"][0], rows["names"])
        return pa.table(rows, schema=_ASK)

    path = scratch_path(spark, "string-answers")
    asked.groupBy("kind", "bucket").applyInArrow(compare, _ASK_DDL).write.parquet(path)
    return spark.read.parquet(path)


def remove_repeated_strings(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per document with what is left after removing repeated strings.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a document with a
    smaller doc_id, judged on the whole input.  Null texts are empty; a null doc_id counts as
    the largest; rows with equal doc_ids do not remove from each other.  Returns doc_id, n_bytes,
    n_removed, n_spans and kept_sha256.
    """
    if length < 2 * GRAM + 2:
        raise ValueError(f"length must be at least {2 * GRAM + 2}")
    spark = docs.sparkSession
    folder = shared_folder(spark, scratch_path(spark, "string-blocks"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // (2 * BLOCK_BYTES)

    def store(batches):
        held, held_bytes = [], 0

        def close():
            path, block = Block.create(folder, held, length, buckets)
            # An empty question keeps blocks without long documents in the table.
            rows = [(path, *r) for r in [*block.ask_shared(), (SHARED, -1, b"")]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in
                                               zip(zip(*rows), _ASK)], schema=_ASK)

        for batch in slices(batches):
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                held.append((doc_id, (text or "").encode("utf-8", "surrogatepass")))
                held_bytes += len(held[-1][1])
                if held_bytes >= BLOCK_BYTES:
                    yield close()
                    held, held_bytes = [], 0
        if held:
            yield close()

    first = scratch_path(spark, "string-names")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(store, _ASK_DDL) \
        .write.parquet(first)

    def by_kind(table: pa.Table) -> tuple[str, list[np.ndarray]]:
        rows = table.sort_by([("kind", "ascending"), ("bucket", "ascending")]).to_pylist()
        found: list[list[bytes]] = [[], [], [], []]
        for row in rows:
            found[row["kind"]].append(row["names"])
        return rows[0]["path"], [_bits(f) for f in found]

    def ask(step):
        def run(table: pa.Table) -> pa.Table:
            path, answers = by_kind(table)
            rows = [(path, *r) for r in step(Block.load(path, length, buckets), answers)]
            columns = list(zip(*rows)) or [()] * 4
            return pa.table([pa.array(c, f.type) for c, f in zip(columns, _ASK)], schema=_ASK)
        return run

    out = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                     ("n_spans", pa.int64()), ("kept_sha256", pa.string())])

    def finish(table: pa.Table) -> pa.Table:
        path, answers = by_kind(table)
        block = Block.load(path, length, buckets)
        gone = block.removed(*answers)
        rows, start = [], 0
        for doc_id, end in zip(block.doc_ids.tolist(), block.ends.tolist()):
            cut, text = gone[start:end], block.text[start:end]
            spans = int(np.count_nonzero(cut[1:] & ~cut[:-1]) + cut[:1].sum())
            rows.append((None if doc_id == NO_ID else doc_id, end - start, int(cut.sum()), spans,
                         hashlib.sha256(text[~cut].tobytes()).hexdigest()))
            start = end
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), out)], schema=out)

    known = _answers(spark.read.parquet(first))
    for step in (lambda b, a: b.ask_regions(a[SHARED]),
                 lambda b, a: b.ask_strings(a[SHARED], a[REGION], a[SIDE])):
        known = known.union(_answers(known.groupBy("path").applyInArrow(ask(step), _ASK_DDL)))
    return known.groupBy("path").applyInArrow(
        finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
