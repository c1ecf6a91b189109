"""Near-duplicate documents by an LSH forest, confirmed on full shingle sets.

1. Every document gets the set of its five-word shingles and a MinHash signature.  Equal sets
   go on as one representative.
2. The signatures are sorted in several orders, one per tree of the forest; each tree starts
   at another hash.  Documents are compared with the next ones in the order as long as these
   share the first hashes.  Sorting adapts the depth to the region: where few documents are
   alike, neighbours share only the first hashes, in a crowd they share many.
3. Pairs with similar signatures join documents into clusters of candidates.
4. Within a cluster all links are settled on the full sets.  Clusters too large for a task are
   cut into blocks, and every two blocks meet in a task of their own, so no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailstar.llm.components import connected_components
from trailstar.llm.storage import slices, to_batch
from trailstar.session import scratch_path

SHINGLE = 5
HASHES = 72
#: Hashes that neighbours in a tree must share at least; with 24 trees a pair of similarity
#: 0.75 is missed by all of them about twice in a million.
DEPTH = 3
TREES = HASHES // DEPTH
NEIGHBOURS = 6
#: Share of equal hashes from which a pair is a candidate: five standard deviations below 0.75.
CANDIDATE = 0.5
#: Shingles of the documents that meet in one task.
GROUP_SHINGLES = 2_000_000

_FOLD = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_FACTORS = np.random.default_rng(20).integers(0, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit names of the distinct five-word shingles; ASCII letters are lower-cased.

    A text of fewer words is one shingle; without words the set is empty.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    names = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(names) - SHINGLE + 1
    mixed = names[:count].copy()
    for j in range(1, SHINGLE):
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += names[j:j + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def set_name(shingles: np.ndarray) -> bytes:
    """A 128-bit name that equal sets share."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest of HASHES different scramblings of the shingles' names."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    best = np.full(HASHES, 2**32 - 1, np.uint32)
    for start in range(0, len(low), 2048):
        mixed = low[start:start + 2048, None] * _FACTORS
        mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        np.minimum(best, mixed.min(0), out=best)
    return best


def signatures(docs: DataFrame) -> DataFrame:
    """doc_id, text_hash, n_shingles, a 128-bit name of the set, and the signature as big-endian
    bytes."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()),
                        ("name", pa.binary()), ("signature", pa.binary())])

    def sign(batches):
        for batch in slices(batches):
            rows = []
            for doc_id, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                found = shingle_set(text)
                rows.append((doc_id, text_hash, len(found), set_name(found),
                             minhash(found).astype(">u4").tobytes()))
            yield to_batch(rows, schema)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text"), "text").mapInArrow(
        sign, "doc_id long, text_hash long, n_shingles long, name binary, signature binary")


class Forest:
    """Groups of ids; tells which links join two groups, so that all others can be left out."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, i: int) -> int:
        parent = self.parent
        while (up := parent.setdefault(i, i)) != i:
            parent[i] = i = parent[up]
        return i

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[a] = b
        return a != b


def candidate_links(signed: DataFrame) -> DataFrame:
    """(a, b) that connect all neighbours in the trees over ``signed`` (id, signature) that look
    similar."""
    parts = int(signed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    orders = F.array(*[F.concat(F.substring("signature", 4 * DEPTH * t + 1, 4 * HASHES),
                                F.substring("signature", 1, 4 * DEPTH * t)) for t in range(TREES)])
    heads = signed.select("id", F.posexplode(F.transform(
        orders, lambda order: F.xxhash64(F.substring(order, 1, 4 * DEPTH)))).alias("tree", "head"))
    # Most heads belong to one document; only shared ones need the signatures.
    shared = heads.groupBy("tree", "head").count().filter("`count` > 1").drop("count")
    live = (heads.join(shared, ["tree", "head"]).join(signed, "id")
            .select("id", "tree", orders[F.col("tree")].alias("order")))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(batches):
        kept, groups = None, Forest()
        for batch in slices(batches, 4096):
            ids = batch.column(0).to_numpy()
            trees = batch.column(1).to_numpy()
            hashes = np.frombuffer(b"".join(batch.column(2).to_pylist()), ">u4")
            hashes = hashes.astype(np.uint32).reshape(len(ids), HASHES)
            fresh = 0
            if kept:
                fresh = len(kept[0])
                ids, trees, hashes = (np.concatenate(x) for x in zip(kept, (ids, trees, hashes)))
            links = []
            for apart in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
                first = np.arange(max(0, fresh - apart), len(ids) - apart)
                same = (trees[first] == trees[first + apart]) & (
                    hashes[first, :DEPTH] == hashes[first + apart, :DEPTH]).all(1)
                first = first[same]
                alike = (hashes[first] == hashes[first + apart]).mean(1) >= CANDIDATE
                links.append(np.stack([ids[first[alike]], ids[first[alike] + apart]]))
            kept = ids[-NEIGHBOURS:], trees[-NEIGHBOURS:], hashes[-NEIGHBOURS:]
            if links:
                pairs = np.concatenate(links, axis=1).T.tolist()
                yield to_batch([(a, b) for a, b in pairs if groups.join(a, b)], schema)

    # Ranges of the order, not whole regions, are dealt to tasks: a crowd is spread over many.
    return (live.repartitionByRange(parts, "tree", "order", "id")
            .sortWithinPartitions("tree", "order", "id")
            .mapInArrow(compare, "a long, b long").distinct())


def link_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first set that it is linked with, directly or through others.

    Two sets are linked if 100 * shared >= percent * union.
    """
    sizes = np.array(list(map(len, sets)))
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    own = np.split(flat, np.cumsum(sizes)[:-1])
    group = [-1] * len(sets)
    marked = np.zeros(int(flat.max()) + 1, bool)
    left = np.arange(len(sets))  # sets that no group has reached
    while len(left):
        leader, left = int(left[0]), left[1:]
        group[leader], queue = leader, [leader]
        flat = np.concatenate([own[i] for i in left]) if len(left) else flat[:0]
        while queue and len(left):
            at = queue.pop()
            marked[own[at]] = True
            starts = np.cumsum(sizes[left]) - sizes[left]
            shared = np.add.reduceat(marked[flat], starts, dtype=np.int64)
            marked[own[at]] = False
            linked = 100 * shared >= percent * (sizes[at] + sizes[left] - shared)
            if linked.any():
                for i in left[linked].tolist():
                    group[i] = leader
                    queue.append(i)
                flat = flat[np.repeat(~linked, sizes[left])]
                left = left[~linked]
    return group


def confirmed_links(docs: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """(a, b) that connect the same documents as all links on full sets within ``clusters``.

    ``clusters`` has the id of each set, its component, n_shingles and name, and a doc_id that has it.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = clusters.groupBy("component").agg(
        F.ceil(2 * F.sum("n_shingles") / GROUP_SHINGLES).alias("_blocks"))
    blocks = F.when(F.col("_blocks") <= 2, 1).otherwise(F.col("_blocks")).cast("int")
    block = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("_blocks") - 1),
                      lambda b: (b != F.col("_block")) | (F.col("_blocks") == 1))
    placed = (clusters.join(sizes, "component").withColumn("_blocks", blocks)
              .withColumn("_block", block).withColumn("_other", F.explode(others))
              .select("id", "doc_id", "name", "component", F.least("_block", "_other").alias("low"),
                      F.greatest("_block", "_other").alias("high")))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    met = (texts.join(placed, "doc_id").select("component", "low", "high", "id", "name", "text")
           .repartition(parts, "component", "low", "high")
           .sortWithinPartitions("component", "low", "high", "id"))
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def settle(ids, sets):
        return [(ids[i], ids[g]) for i, g in enumerate(link_sets(sets, percent)) if g != i]

    def confirm(batches):
        key, ids, sets = None, [], []
        for batch in slices(batches):
            rows = []
            for *group, set_id, name, text in zip(*(c.to_pylist() for c in batch.columns)):
                if group != key:
                    rows += settle(ids, sets) if len(ids) > 1 else []
                    key, ids, sets = group, [], []
                found = shingle_set(text)
                # Other rows may have the same doc_id.
                if set_name(found) == name and set_id not in ids[-1:]:
                    ids.append(set_id)
                    sets.append(found)
            yield to_batch(rows, schema)
        if len(ids) > 1:
            yield to_batch(settle(ids, sets), schema)

    return met.mapInArrow(confirm, "a long, b long")


def _judged(docs: DataFrame, percent: int) -> DataFrame:
    """The rows of near_duplicates, with text_hash."""
    spark = docs.sparkSession
    path = scratch_path(spark, "signatures")
    signatures(docs).write.parquet(path)
    signed = spark.read.parquet(path)
    named = (signed.filter("n_shingles > 0 and doc_id is not null").groupBy("name")
             .agg(F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"),
                  F.first("n_shingles").alias("n_shingles"))
             .withColumn("id", F.monotonically_increasing_id()))
    path = scratch_path(spark, "distinct-sets")
    named.write.parquet(path)
    named = spark.read.parquet(path)

    clusters = connected_components(candidate_links(named.select("id", "signature")))
    links = confirmed_links(docs, clusters.join(named.drop("signature"), "id"), percent)
    found = connected_components(links)
    lowest = (found.join(named.select("id", "doc_id"), "id").groupBy("component")
              .agg(F.min("doc_id").alias("lowest")))
    found = named.select("name", "id", "doc_id").join(found.join(lowest, "component"), "id", "left") \
        .select("name", F.coalesce("lowest", "doc_id").alias("component"))
    linked = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return (signed.drop("signature").join(found, "name", "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(linked, F.col("component")).otherwise(F.col("doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked if their shingle sets share at least ``percent`` of their union, and a
    component is named by its smallest doc_id, the one that is kept.  Documents without words
    are linked with nothing.  A null doc_id links nothing either: it has no component and is
    kept.  Rows with the same doc_id but other texts are judged each by its own text.
    """
    return _judged(docs, percent).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each component, all columns kept."""
    gone = _judged(docs, percent).filter("not kept").select(
        F.col("doc_id").alias("_gone"), F.col("text_hash").alias("_gone_text")).distinct()
    return docs.join(gone, (docs["doc_id"] == gone["_gone"])
                     & (F.xxhash64(docs["text"]) == gone["_gone_text"]), "left_anti")
