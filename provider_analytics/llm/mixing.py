"""Mixes the sources of a corpus to target weights.

Each source gets a target number of words.  A low-discrepancy schedule (golden
ratio points laid over the cumulative targets) deals the training slots out to
the sources, so every stretch of the schedule is mixed alike.  A source's slots,
ranked, take equal blocks of words from its shuffled documents, starting over
when the source is used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provider_analytics.llm import tables

GRID = 1 << 32
# Odd number next to GRID divided by the golden ratio.
GOLDEN_STEP = 2654435769
CELLS = 1024
CHUNKS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """One row per source of ``sizes`` (source, size): its number, size and target in words.

    The weights repeat over the sources in code point order, null last.  All
    words of the corpus are shared out by weight.  No target exceeds
    ``max_repeats`` times its source's size; what is cut off goes to the others
    by weight until none is above.  That end state has one common rate: a
    source gets the smaller of its limit and rate times weight.  Filling the
    sources in the order in which they reach their limits, the rate is the
    largest of the rates that the remaining words give at each step.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("number") - 1) % len(weights) + 1)
    left = F.sum("source_size").over(everything) - F.sum("limit").over(filled) + F.col("limit")
    heavier = F.sum("weight").over(everything) - F.sum("weight").over(filled) + F.col("weight")
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(ordered))
        .withColumn("weight", weight)
        .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("rate", left / heavier)
        .withColumn("target", F.least("limit", F.greatest(F.lit(0.0), F.max("rate").over(everything)) * F.col("weight")))
        .select("number", "source", "source_size", "target")
    )


def _running(rows: DataFrame, chunk: str, order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Adds the sum of ``value`` over the rows of the same source before this one.

    Sums per (source, chunk) come first; only those few sums are added up per
    source, and rows are ordered within a chunk, so no source needs one task.
    """
    before = Window.partitionBy("number").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("number", chunk).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        rows.groupBy("number", chunk)
        .agg(F.sum(value).alias("_sum"))
        .select("number", chunk, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    )
    return (
        rows.join(chunks, ["number", chunk])
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_before", chunk)
    )


def schedule(targets: DataFrame, n_slots: int) -> DataFrame:
    """The mixed order: one row per slot with its source's number and its rank among that source's slots.

    Every source with a target opens with one slot of its own (``slot`` -1);
    the golden ratio points then pick a source in proportion to its target.
    """
    total = F.greatest(F.sum("target").over(Window.partitionBy(F.lit(0))), F.lit(1e-300))
    upto = F.sum("target").over(Window.orderBy("number"))
    edge = lambda words: F.round(words / total * GRID).cast("long")
    shares = (
        targets.withColumn("low", edge(upto - F.col("target")))
        .withColumn("high", edge(upto))
        .where("high > low")
        .withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / (GRID // CELLS)), F.floor((F.col("high") - 1) / (GRID // CELLS)))))
        .select("number", "low", "high", "cell")
    )
    slots = (
        targets.sparkSession.range(n_slots)
        .select(F.col("id").alias("slot"), ((F.col("id") % (1 << 31)) * GOLDEN_STEP % GRID).alias("point"))
        .withColumn("cell", F.floor(F.col("point") / (GRID // CELLS)))
        .join(shares, "cell")
        .where("point >= low and point < high")
        .select("number", "slot", F.floor(F.col("slot") * CHUNKS / n_slots).alias("chunk"))
    )
    ranked = _running(slots, "chunk", ["slot"], F.lit(1), "rank")
    opening = targets.where("target > 0").select("number", F.lit(-1).cast("long").alias("slot"), F.lit(0).cast("long").alias("rank"))
    return opening.unionByName(ranked.select("number", "slot", (F.col("rank") + 1).alias("rank")))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: float = 3.0,
    block_words: int = 128,
    seed: int = 17,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Deals the words of ``documents`` out to a mix of its sources.

    Returns two tables.  The first has a row per document: its id, ``size`` in
    words, ``source_size``, the ``target`` of its source and the words
    ``taken``, repeats counted.  The second is the mix itself: which words
    (``first`` up to ``last`` of the document, from 0) each ``slot`` of the
    schedule trains on.

    Each source's words taken differ from its target by less than one word.
    Documents are shuffled by a hash of ``seed`` and the row, so reruns agree.
    Null ids are kept, repeated rows are documents of their own, a null source
    is a source, and empty or null texts have size 0 and nothing taken.  Other
    columns are ignored.  An empty table gives empty tables.
    """
    row = F.monotonically_increasing_id()
    sizes = tables.written(
        documents.select(
            F.col(id_column).alias("_id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(text_column, F.lit(tables.WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), id_column, text_column).alias("order"),
            row.alias("row"),
        ),
        "mix-sizes",
    )
    targets = tables.written(source_targets(sizes, weights, max_repeats), "mix-targets")
    total = targets.agg(F.sum("source_size")).first()[0] or 0
    slots = schedule(targets, max(1, -(-total // block_words)))
    named = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source")

    shuffled = _running(
        named.where("size > 0").select("number", "row", "size", "order", F.shiftrightunsigned("order", 52).alias("chunk")),
        "chunk", ["order", "row"], F.col("size"), "start",
    )
    cell = lambda position: F.floor(position / block_words)
    cells = lambda first, last: F.explode(F.sequence(cell(first), cell(last - 1)))
    held = shuffled.select("number", "row", "start", (F.col("start") + F.col("size")).alias("end")).withColumn(
        "cell", cells(F.col("start"), F.col("end"))
    )

    counted = slots.groupBy("number").agg(F.count(F.lit(1)).alias("slots"))
    share = lambda rank: F.floor(F.col("target") * rank / F.col("slots") + 1e-6).cast("long")
    size = F.col("source_size")
    blocks = (
        slots.join(counted.join(targets.select("number", "source_size", "target"), "number"), "number")
        .select("number", "slot", "source_size", share(F.col("rank")).alias("a"), share(F.col("rank") + 1).alias("b"))
        .where("b > a")
        .withColumn("pass", F.explode(F.sequence(F.floor(F.col("a") / size), F.floor((F.col("b") - 1) / size))))
        .select(
            "number", "slot",
            (F.greatest(F.col("a"), F.col("pass") * size) - F.col("pass") * size).alias("a"),
            (F.least(F.col("b"), (F.col("pass") + 1) * size) - F.col("pass") * size).alias("b"),
        )
        .withColumn("cell", cells(F.col("a"), F.col("b")))
    )
    low = F.greatest("a", "start", F.col("cell") * block_words)
    high = F.least("b", "end", (F.col("cell") + 1) * block_words)
    mix = (
        blocks.join(held, ["number", "cell"])
        .select("slot", "row", (low - F.col("start")).alias("first"), (high - F.col("start")).alias("last"))
        .where("last > first")
    )
    taken = mix.groupBy("row").agg(F.sum(F.col("last") - F.col("first")).alias("taken"))
    per_document = named.join(taken, "row", "left").select(
        F.col("_id").alias(id_column), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return per_document, mix.join(sizes.select("row", F.col("_id").alias(id_column)), "row").drop("row")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes from it."""
    return mix_sources(tables.read(spark, folder, "documents"))[0]
