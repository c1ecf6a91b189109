"""Mix sources to target weights: temperature, then budgeted block permutations.

Natural token shares raised to an exponent between 0 and 1 and normalised again are flatter
than the shares themselves.  The exponent is searched by narrowing an interval until the
weights reach a target entropy or the most repeated source reaches a repetition limit.  The
weights are realised by whole passes over a source plus part of one more: its documents lie in
hashed blocks, the blocks in a random order, and the last pass takes blocks until the source's
token budget is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from trailstar.session import scratch_path

BLOCKS = 256
STEPS = 16  # sub-intervals tried in one job
ROUNDS = 5  # 16 ** 5: the exponent is found to about one millionth


def count_words(text: Column) -> Column:
    """Whitespace-separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t\\n\\x0B\\f\\r]+")), F.lit(0)).cast("long")


def find_exponent(shares: DataFrame, target_entropy: float | None = None,
                  max_repeats: float | None = None) -> float:
    """The smallest exponent in [0, 1] that keeps both limits.

    ``shares`` has one row per source with its positive token share ``p``.  The entropy (in
    nats) may not exceed ``target_entropy``, and no source may be repeated more than
    ``max_repeats`` times as often as the least repeated one.  Without limits it is 0.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        tried = shares.select("p", F.explode(F.array(*map(F.lit, grid))).alias("a"))
        raised = F.pow("p", F.col("a"))
        sums = tried.groupBy("a").agg(
            F.sum(raised).alias("z"), F.sum(raised * F.log(raised)).alias("s"),
            (F.max(raised / F.col("p")) / F.min(raised / F.col("p"))).alias("repeats"))
        rows = {r["a"]: r for r in sums.collect()}  # one row per exponent tried
        fits = [a for a in grid if a in rows
                and (max_repeats is None or rows[a]["repeats"] <= max_repeats)
                and (target_entropy is None
                     or _entropy(rows[a]["z"], rows[a]["s"]) <= target_entropy)]
        if not fits:
            return 1.0
        high = min(fits)
        if high == low:
            break
        low = max(low, high - (grid[1] - grid[0]))
    return high


def _entropy(z: float, s: float) -> float:
    """Entropy of x/z from z = sum(x) and s = sum(x log x)."""
    import math
    return math.log(z) - s / z


#: Columns that say how a document was drawn.
ADDED = ["mix_weight", "mix_pass", "mix_block", "mix_order"]


def mix_sources(docs: DataFrame, source_col: str = "source", tokens: Column | None = None,
                target_entropy: float | None = None, max_repeats: float | None = 1.5,
                budget: int | None = None, seed: int = 0) -> DataFrame:
    """``docs`` drawn to the mixed weights; every column kept, plus what the draw did.

    Added columns: ``mix_weight`` of the source, ``mix_pass`` (0 for the first pass over the
    source), ``mix_block`` and ``mix_order``, a random key to sort the output by,
    which keeps blocks together.  They take the place of input columns with these names.  ``budget`` is
    the number of tokens to draw; by default the smallest with which each document is drawn at
    least once.  Null is a source of its own.  Sources without tokens are drawn once.
    ``tokens`` counts a document's tokens and defaults to its words.
    """
    drawn = _drawn(docs, source_col, tokens, target_entropy, max_repeats, budget, seed)
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ADDED]
    return drawn.select(*kept, *ADDED)


def draw_documents(docs: DataFrame, source_col: str = "source", tokens: Column | None = None,
                   target_entropy: float | None = None, max_repeats: float | None = 1.5,
                   budget: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of mix_sources with the columns of ``docs`` alone."""
    return _drawn(docs, source_col, tokens, target_entropy, max_repeats, budget, seed).select("doc.*")


def _drawn(docs, source_col, tokens, target_entropy, max_repeats, budget, seed) -> DataFrame:
    """Every draw as the whole row ``doc`` and the columns ADDED."""
    spark = docs.sparkSession
    tokens = count_words(F.col("text")) if tokens is None else tokens
    source = F.to_json(F.struct(F.col(source_col).alias("s")))  # null becomes a value
    name = F.col(next(c for c in ("doc_id", "text", source_col) if c in docs.columns))
    block = F.pmod(F.xxhash64(F.lit(seed), name), F.lit(BLOCKS))
    path = scratch_path(spark, "mix-blocks")
    (docs.select(source.alias("_source"), block.cast("int").alias("_block"),
                 tokens.alias("_tokens"))
     .groupBy("_source", "_block").agg(F.sum("_tokens").alias("_tokens")).write.parquet(path))
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("_source").agg(F.sum("_tokens").alias("_total")).filter("_total > 0")
    whole = totals.agg(F.sum("_total")).first()[0] or 0
    shares = totals.withColumn("p", F.col("_total") / F.lit(float(max(whole, 1))))
    a = find_exponent(shares, target_entropy, max_repeats)
    scale = shares.agg(F.sum(F.pow("p", F.lit(a))), F.max(F.pow("p", F.lit(1.0 - a)))).first()
    z, flattest = (scale[0] or 1.0), (scale[1] or 1.0)
    drawn = float(budget) if budget is not None else whole * z * flattest
    plan = shares.select("_source", (F.pow("p", F.lit(a)) / F.lit(z)).alias("mix_weight"), "_total")
    plan = plan.withColumn("_draw", F.round(F.col("mix_weight") * F.lit(drawn)).cast("long"))
    # Blocks of a source in random order; at most BLOCKS rows per source meet in a window.
    earlier = (Window.partitionBy("_source")
               .orderBy(F.xxhash64(F.lit(seed), "_source", "_block"), "_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    rest = F.col("_draw") % F.col("_total")
    passes = (blocks.withColumn("_before", F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)))
              .join(plan, "_source", "left")
              .select("_source", "_block", F.coalesce("mix_weight", F.lit(0.0)).alias("mix_weight"),
                      F.coalesce(F.floor(F.col("_draw") / F.col("_total"))
                                 + (F.col("_before") < rest).cast("int"),
                                 F.lit(1)).cast("int").alias("_passes")))
    # Whole blocks in random order, and the documents of each in random order.
    of_block = F.xxhash64(F.lit(seed), "mix_pass", "_source", "_block")
    of_row = F.xxhash64(F.lit(seed), "mix_pass", "_source", "_block", "_name")
    order = F.shiftleft(of_block, 32).bitwiseOR(F.shiftrightunsigned(of_row, 32))
    # The input row travels as one value, so that none of its columns can clash with others.
    marked = docs.select(F.struct("*").alias("doc"), name.alias("_name"), source.alias("_source"),
                         block.cast("int").alias("_block"))
    return (marked.join(passes, ["_source", "_block"])
            .filter("_passes > 0")
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(0), F.col("_passes") - 1)))
            .select("doc", "mix_weight", "mix_pass", F.col("_block").alias("mix_block"),
                    order.alias("mix_order")))
