"""Hard negatives by exact search in an inverted multi-index.

Every vector is cut into two halves, and each half belongs to the nearest centre of its own
codebook, so two small codebooks make many cells.  The score of a row is the sum of two half
scores, and a half score is at most that of the centre plus the half's length times the radius
around the centre.  A heap goes through the cells by falling sum of these bounds and stops where
no further cell can hold a row that belongs in the result.  So results are exact; the codebooks,
fitted on a bounded sample, only decide how much is skipped.

The index is a table sorted by cell.  Anchors are a table of their own, which every task of the
index goes through block by block, so neither table needs to fit anywhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailstar.llm.storage import gathered, open_file, to_batch
from trailstar.session import scratch_path

#: Rows on which the codebooks are fitted, drawn by a hash of their id.
SAMPLE_ROWS = 8192
#: Rows that a cell should hold, and the largest codebook.
CELL_ROWS, MAX_CENTRES = 2048, 256
#: Bytes of index rows that a task searches at a time, and anchors that it takes at a time.
SEGMENT_BYTES, ANCHOR_ROWS = 16 << 20, 1024
#: Larger components could make scores that 64 bits do not hold.
LARGEST = 1 << 25

_NONE, _ALL = -2**62, 2**62  # below and above every score


def whole_numbers(vectors: pa.Array, length: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """floor(scale * x) of all components (int32), and which vectors can take part.

    Shorter vectors are filled up with zeros.
    """
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    values = np.floor(scale * vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
    rows = np.repeat(np.arange(len(sizes)), sizes)
    fine = np.abs(values) <= LARGEST  # false for null, NaN and infinity
    good = np.asarray(vectors.is_valid()).copy()
    good[rows[~fine]] = False
    whole = np.zeros((len(sizes), length), np.int32)
    whole[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = \
        np.where(fine, values, 0)
    return whole, good


def fit_codebook(points: np.ndarray, centres: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``points`` by k-means, starting at evenly spaced points."""
    book = points[np.linspace(0, len(points) - 1, centres).astype(int)] if len(points) \
        else np.zeros((1, points.shape[1]))
    for _ in range(rounds if len(points) else 0):
        near = nearest(points, book)
        count = np.bincount(near, minlength=len(book))
        total = np.zeros_like(book)
        np.add.at(total, near, points)
        book = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], book)
    return book


def nearest(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book ** 2).sum(1) - 2 * points @ book.T).argmin(1)


def by_falling_sum(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """(sum, place in first, place in second) of all pairs, largest sum first."""
    one, two = np.argsort(-first), np.argsort(-second)
    a, b = first[one].tolist(), second[two].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        total, i, j = heapq.heappop(heap)
        yield -total, int(one[i]), int(two[j])
        if j + 1 < len(b):
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


class Anchors:
    """Anchors with their windows of scores, and the best rows found in each window so far.

    ``high`` and ``low`` (anchors x windows) are the limits of the windows.  Once a window has
    ``count`` rows its lower limit rises to the last of them.
    """

    def __init__(self, ids, labels, vectors, high, low, count: int):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.high, self.low, self.count = high, low.copy(), count
        self.found = np.zeros((3, 0), np.int64)  # anchor, score, id

    def wanted(self) -> np.ndarray:
        """The lowest score that still matters to each anchor."""
        return np.where(self.high >= self.low, self.low, _ALL).min(1)

    def add(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take rows over and keep those that are among the best of a window."""
        rows = np.concatenate([self.found, np.stack([anchor, score, ids])], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        new = np.ones(rows.shape[1], bool)
        new[1:] = (rows[:, 1:] != rows[:, :-1]).any(0)  # copies of a row count once
        anchor, score, _ = rows = rows[:, new]
        starts = np.searchsorted(anchor, np.arange(len(self.ids)))
        keep = np.zeros(len(anchor), bool)
        for w in range(self.high.shape[1]):
            inside = (score <= self.high[anchor, w]) & (score >= self.low[anchor, w])
            seen = np.concatenate([[0], np.cumsum(inside)])
            place = seen[1:] - seen[starts[anchor]]
            keep |= inside & (place <= self.count)
            last = inside & (place == self.count)
            self.low[anchor[last], w] = score[last]
        self.found = rows[:, keep]


class Segment:
    """Rows of the index, by cell."""

    PIECE = 2048  # rows that are scored at a time

    def __init__(self, ids, labels, vectors, cells, books):
        order = np.lexsort((ids, cells[:, 1], cells[:, 0]))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        cells, half = cells[order], vectors.shape[1] // 2
        self.half, self.halves, places = half, [], []
        for part, code, book in ((self.vectors[:, :half], cells[:, 0], books[0]),
                                 (self.vectors[:, half:], cells[:, 1], books[1])):
            codes, place = np.unique(code, return_inverse=True)
            radius = np.zeros(len(codes))
            np.maximum.at(radius, place, np.linalg.norm(part - book[code], axis=1))
            self.halves.append((book[codes], radius))
            places.append(place)
        cut = np.flatnonzero((np.diff(cells, axis=0) != 0).any(1)) + 1
        starts = [0, *cut.tolist()] if len(ids) else []
        self.cells = {(int(places[0][s]), int(places[1][s])): (s, e)
                      for s, e in zip(starts, [*starts[1:], len(ids)])}

    def _bounds(self, vectors: np.ndarray) -> list[np.ndarray]:
        return [part @ centres.T + np.linalg.norm(part, axis=1)[:, None] * radius
                for part, (centres, radius) in zip(
                    (vectors[:, :self.half], vectors[:, self.half:]), self.halves)]

    def search(self, anchors: Anchors, same_label: bool) -> None:
        """Add the rows that belong in the windows of ``anchors``."""
        if not len(self.ids) or not len(anchors.ids):
            return
        largest = (int(np.abs(self.vectors).max(initial=0)) * int(np.abs(anchors.vectors).max(initial=0))
                   * self.vectors.shape[1])
        # Sums of whole numbers are exact in floating point as long as they stay this small.
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        rows, asked = self.vectors.astype(kind), anchors.vectors.astype(kind)
        visits = [by_falling_sum(a, b) for a, b in zip(*self._bounds(anchors.vectors.astype(float)))]
        open_anchors = range(len(visits))
        while open_anchors:
            wanted, at_cell = anchors.wanted().tolist(), {}
            for i in open_anchors:
                for bound, *cell in visits[i]:
                    if bound + 1 < wanted[i]:  # one more than rounding could take away
                        break
                    if (cell := tuple(cell)) in self.cells:
                        at_cell.setdefault(cell, []).append(i)
                        break
            for cell, members in at_cell.items():
                self._score(self.cells[cell], np.array(members), rows, asked, anchors, same_label)
            open_anchors = [i for members in at_cell.values() for i in members]

    def _score(self, cell, members, rows, asked, anchors, same_label):
        for start in range(*cell, self.PIECE):
            part = slice(start, min(cell[1], start + self.PIECE))
            scores = asked[members] @ rows[part].T
            fits = scores >= anchors.wanted()[members].astype(scores.dtype)[:, None]
            fits &= scores <= anchors.high[members].max(1).astype(scores.dtype)[:, None]
            anchor, row = np.nonzero(fits)
            member, place = members[anchor], row + start
            use = (anchors.labels[member] == self.labels[place]) == same_label
            use &= anchors.ids[member] != self.ids[place]
            if use.any():
                anchors.add(member[use], scores[anchor[use], row[use]].astype(np.int64),
                            self.ids[place[use]])


def _matrix(column: pa.Array, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


class Index:
    """The vectors of a table as whole numbers, sorted by cell."""

    def __init__(self, vectors: DataFrame, scale: int):
        spark = vectors.sparkSession
        rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding") \
            .filter("vec_id is not null and label is not null and embedding is not null")
        length, count = rows.agg(F.max(F.size("embedding")), F.count("*")).first()
        self.length = length = max(2, length or 0)
        drawn = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
        whole, good = whole_numbers(_one(drawn["embedding"]), length, scale)
        whole, half = whole[good], length // 2
        centres = int(np.clip(round((count / CELL_ROWS) ** 0.5), 1, MAX_CENTRES))
        self.books = books = tuple(fit_codebook(part.astype(float), centres)
                                   for part in (whole[:, :half], whole[:, half:]))
        self.sample = Segment(drawn["vec_id"].to_numpy()[good], drawn["label"].to_numpy()[good], whole,
                              np.column_stack([nearest(whole[:, :half], books[0]),
                                               nearest(whole[:, half:], books[1])]), books)
        schema = pa.schema([("vec_id", pa.int64()), ("label", pa.int64()), ("first", pa.int32()),
                            ("second", pa.int32()), ("vector", pa.binary())])

        def place(batches):
            for batch in batches:
                whole, good = whole_numbers(batch.column(2), length, scale)
                batch, whole = batch.filter(pa.array(good)), whole[good]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1),
                     pa.array(nearest(whole[:, :half], books[0]), pa.int32()),
                     pa.array(nearest(whole[:, half:], books[1]), pa.int32()),
                     pa.array([v.tobytes() for v in whole], pa.binary())], schema=schema)

        path = scratch_path(spark, "vector-index")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        order = ["first", "second", "vec_id"]
        (rows.mapInArrow(place, "vec_id long, label long, first int, second int, vector binary")
         .repartitionByRange(parts, *order).sortWithinPartitions(*order).write.parquet(path))
        self.rows = spark.read.parquet(path)

    def _anchors(self, batch: pa.RecordBatch, count: int) -> Anchors:
        """Anchors from columns vec_id, label, vector, high and low."""
        high, low = (np.array(batch.column(c).to_pylist(), np.int64).reshape(batch.num_rows, -1)
                     for c in (3, 4))
        return Anchors(batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                       _matrix(batch.column(2), np.int32, self.length), high, low, count)

    def search(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """(anchor_id, vec_id, score): at least the first ``count`` rows of every window.

        ``anchors`` has vec_id, label, vector and the arrays high and low, the limits of its windows.
        """
        spark, index, sample = anchors.sparkSession, self, self.sample

        def tighten(batches):
            # Rows of the sample are rows of the index: what they reach bounds the result.
            for batch in batches:
                known = index._anchors(batch, count)
                sample.search(known, same_label)
                yield batch.set_column(4, "low", pa.array(known.low.tolist(), pa.list_(pa.int64())))

        path = scratch_path(spark, "anchors")
        anchors.select("vec_id", "label", "vector", "high", "low").mapInArrow(
            tighten, "vec_id long, label long, vector binary, high array<long>, low array<long>") \
            .write.parquet(path)
        files = spark.read.parquet(path).inputFiles()
        schema = pa.schema([("anchor_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

        def find(batches):
            for batch in gathered(batches, SEGMENT_BYTES):
                segment = Segment(batch.column(0).to_numpy(), batch.column(1).to_numpy(),
                                  _matrix(batch.column(4), np.int32, index.length),
                                  np.column_stack([batch.column(2), batch.column(3)]), index.books)
                for uri in files:
                    with open_file(uri) as file:
                        for block in pq.ParquetFile(file).iter_batches(ANCHOR_ROWS):
                            known = index._anchors(block, count)
                            segment.search(known, same_label)
                            anchor, score, ids = known.found
                            yield to_batch(list(zip(known.ids[anchor].tolist(), ids.tolist(),
                                                    score.tolist())), schema)

        return self.rows.mapInArrow(find, "anchor_id long, vec_id long, score long").distinct()

    def __getstate__(self):  # tasks need neither the table nor the sample
        return {"length": self.length, "books": self.books}


def _one(column: pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)


def mine_hard_negatives(vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5,
                        percent: int = 80, scale: int = 256) -> DataFrame:
    """Hard negatives for the anchors of ``vectors`` (vec_id, label, embedding).

    Anchors are the rows whose vec_id is divisible by ``every``.  Scores are inner products of
    floor(``scale`` * component).  For an anchor and each of its best ``positives`` rows of the same
    label, the result has the best ``negatives`` rows of other labels that score at most as high as
    the positive and at least ``percent`` % of it: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.  Ties go to the smaller vec_id.

    Rows with a null vec_id, label or vector, or with a component that is null, not finite or
    beyond 2**25 / ``scale``, take no part.  Shorter vectors count as filled up with zeros.  Repeated
    rows count once, and of different rows with the vec_id of an anchor the smallest is the anchor.
    """
    spark = vectors.sparkSession
    index = Index(vectors, scale)
    anchors = (index.rows.filter(F.col("vec_id") % every == 0).groupBy("vec_id")
               .agg(F.min(F.struct("label", "vector")).alias("row"))
               .select("vec_id", "row.label", "row.vector"))
    whole = lambda value: F.array(F.lit(value).cast("long"))
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    path = scratch_path(spark, "positives")
    (index.search(anchors.select("*", whole(_ALL).alias("high"), whole(_NONE).alias("low")), True,
                  positives)
     .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
     .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
     .write.parquet(path))
    found = spark.read.parquet(path)

    limits = found.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), False)
                                            .alias("scores"))
    # Anchors share a number of windows; the missing ones are empty.
    high = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)),
                       lambda i: F.coalesce(F.get("scores", i), F.lit(_NONE)))
    low = F.transform("high", lambda h: F.when(h == _NONE, _ALL).otherwise(F.floor(h * percent / 100)))
    asked = anchors.join(limits, anchors["vec_id"] == limits["anchor_id"]) \
        .withColumn("high", high).withColumn("low", low)
    near = index.search(asked, False, negatives).withColumnRenamed("vec_id", "negative_id") \
        .withColumnRenamed("score", "negative_score")
    order = (Window.partitionBy("anchor_id", "positive_id", "positive_score")
             .orderBy(F.desc("negative_score"), "negative_id"))
    return (found.join(near, "anchor_id")
            .filter((F.col("negative_score") <= F.col("positive_score"))
                    & (100 * F.col("negative_score") >= percent * F.col("positive_score")))
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                    "negative_score"))
