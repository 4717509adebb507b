"""Finds training documents that hold benchmark items, also edited or paraphrased.

Short word sequences of the items are the seeds, also with one word skipped.
Passages of documents that hold a seed are cut out and aligned word by word
(Smith-Waterman) with every item that they share enough seeds with: longer items
take more, so a common phrase alone leads to no alignment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.llm import tables
from provider_analytics.llm.keys import key_filter, picked
from provider_analytics.llm.textarrays import BASE, Texts, mixed, slices

FILTER_BITS = 24
MATCH, MISMATCH, GAP = 2.0, -1.0, 1.0
#: A passage must share one seed for each so many words of an item.  One like enough to count shares more than twice as many.
WORDS_PER_SEED = 5


def _hashed(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each word's hash and text number; case and signs around a word don't count."""
    starts, ends, text = texts.bare_words()
    return texts.hashes().of(starts, ends), text


def _list(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def _seeds(words: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``n`` words that follow each other in one text, one more between them at most, and the number of their first word."""
    found, at = [], []
    for skipped in range(1, n + 1):
        taken = [i for i in range(n + 1) if i != skipped]
        first = np.flatnonzero(text[taken[-1] :] == text[: max(0, len(text) - taken[-1])])
        total = np.zeros(len(first), dtype=np.uint64)
        for i in taken:
            total = total * BASE + words[first + i]
        found.append(mixed(total))
        at.append(first)
    found, at = np.concatenate(found), np.concatenate(at)
    order = np.argsort(at, kind="stable")
    return found[order], at[order]


def _items(seed_words: int):
    def items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in slices(batch.column(2)):
                words, text = _hashed(texts)
                seeds, at = _seeds(words, text, seed_words)
                rows = np.arange(end - first + 1)
                columns = [batch.column(i).slice(first, end - first) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, _list(words.view(np.int64), np.searchsorted(text, rows)), _list(seeds.view(np.int64), np.searchsorted(text[at], rows))],
                    ["key", "item", "words", "seeds"],
                )

    return items


def _passages(known, seed_words: int, reach: int):
    """Stretches of ``reach`` words around every seed of a text, joined where they overlap."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(known.value, np.uint8))
        for batch in batches:
            for first, _, texts in slices(batch.column(2)):
                words, text = _hashed(texts)
                seeds, at = _seeds(words, text, seed_words)
                hit = np.flatnonzero(bits[(seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                seeds, at = seeds[hit], at[hit]
                if not len(at):
                    continue
                new = np.concatenate([[True], (text[at[1:]] != text[at[:-1]]) | (at[1:] - at[:-1] > 2 * reach)])
                heads, tails = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
                owner = text[at[heads]]
                begin = np.maximum(at[heads] - reach, np.searchsorted(text, owner))
                stop = np.minimum(at[tails] + seed_words + 1 + reach, np.searchsorted(text, owner, side="right"))
                long = stop - begin
                inside = np.repeat(begin - np.concatenate([[0], np.cumsum(long)[:-1]]), long) + np.arange(long.sum())
                rows = pa.array(owner + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows), batch.column(1).take(rows), pa.array(begin - np.searchsorted(text, owner)),
                        _list(words[inside].view(np.int64), np.concatenate([[0], np.cumsum(long)])), _list(seeds.view(np.int64), np.append(heads, len(at))),
                    ],
                    ["_id", "_row", "start", "passage", "seeds"],
                )

    return cut


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman score of the best local alignment, as a share of the item's score with itself."""
    if not len(item):
        return 0.0
    slope = GAP * np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1), 0.0
    for word in item:
        new = np.maximum(row - GAP, 0.0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(passage == word, MATCH, MISMATCH))
        # Any number of passage words skipped, each at the price of a gap.
        row = np.maximum.accumulate(new + slope) - slope
        best = max(best, row.max())
    return float(best / (MATCH * len(item)))


def _align(min_similarity: float):
    def similarity(item: np.ndarray, passage: np.ndarray) -> float:
        # No alignment matches more words than the passage has of the item.
        most = np.count_nonzero(np.isin(item, passage)) / len(item)
        return alignment(item, passage) if most >= min_similarity else 0.0

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, passages = batch.column(3), batch.column(4)
            scores = [similarity(items[i].values.to_numpy(), passages[i].values.to_numpy()) for i in range(batch.num_rows)]
            found = pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(scores, pa.float64())], ["_id", "_row", "item", "similarity"])
            yield found.filter(pa.array(np.array(scores, dtype=float) >= min_similarity))

    return align


def benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    seed_words: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: both ids, ``similarity`` and ``_row``.

    ``similarity`` is the best alignment's score against that of an exact copy,
    which has 1.  ``_row`` is a hash of the text that tells documents with one
    id apart.  A passage is compared with an item if both have some ``seed_words``
    neighbouring words in common.

    Null or empty texts, and items of fewer than ``seed_words`` words, match
    nothing.  Repeated documents match alike and give one pair.  Empty tables
    give an empty result.
    """
    spark = documents.sparkSession
    kind = benchmark.schema[item_column].dataType.simpleString()
    keyed = benchmark.select(F.xxhash64(item_column, item_text_column).alias("key"), F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    items = tables.written(
        keyed.dropDuplicates(["key"]).mapInArrow(_items(seed_words), f"key long, item {kind}, words array<long>, seeds array<long>").where(F.size("seeds") > 0),
        "benchmark-items",
    )
    needed = F.greatest(F.lit(1), F.floor(F.size("words") / WORDS_PER_SEED))
    seeds = items.select("key", needed.alias("needed"), F.explode(F.array_distinct("seeds")).alias("seed"))
    # A fixed number of bits tells most other word sequences from seeds; the join below is exact.
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    bits[seeds.select(F.shiftrightunsigned("seed", 64 - FILTER_BITS).cast("int").alias("bit")).distinct().toArrow().column(0).to_numpy()] = True
    known = spark.sparkContext.broadcast(np.packbits(bits).tobytes())
    reach = items.agg(F.max(F.size("words"))).first()[0] or 0

    id_type = documents.schema[id_column].dataType.simpleString()
    passages = tables.written(
        documents.select(F.col(id_column).alias("_id"), tables.row_hash(F.col(text_column)).alias("_row"), F.col(text_column)).mapInArrow(
            _passages(known, seed_words, reach), f"_id {id_type}, _row long, start long, passage array<long>, seeds array<long>"
        ),
        "benchmark-passages",
    )
    held = passages.select("_id", "_row", "start", F.explode(F.array_distinct("seeds")).alias("seed"))
    met = held.join(seeds, "seed").groupBy("_id", "_row", "start", "key").agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed"))
    pairs = met.where("n >= needed").select("_id", "_row", "start", "key")
    same = tables.same_row(pairs, passages) & (pairs["start"] == passages["start"])
    joined = pairs.join(passages, same).select(pairs["_id"], pairs["_row"], "key", "passage").join(items.select("key", "item", "words"), "key")
    return (
        joined.select("_id", "_row", "item", "words", "passage")
        .mapInArrow(_align(min_similarity), f"_id {id_type}, _row long, item {kind}, similarity double")
        .groupBy("_id", "_row", "item")
        .agg(F.max("similarity").alias("similarity"))
        .select(F.col("_id").alias(id_column), F.col("item").alias(item_column), "similarity", "_row")
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` without those that hold a benchmark item; other rows and all columns stay as they are."""
    matches = benchmark_matches(documents, benchmark, id_column=id_column, text_column=text_column)
    matches = tables.written(matches.select(F.xxhash64(id_column, "_row").alias("_key"), F.col(id_column).alias("_id"), "_row").distinct(), "contaminated")
    row = tables.row_hash(F.col(text_column))
    rows = documents.select(F.xxhash64(id_column, row).alias("_key"), F.col(id_column).alias("_id"), row.alias("_row"), F.struct("*").alias("_document"))
    # Most documents aren't even likely matches and stay where they are.
    wanted = key_filter(matches.select("_key"))
    likely, others = [rows.mapInArrow(picked(wanted, others), rows.schema) for others in (False, True)]
    return likely.join(matches, tables.same_row(likely, matches), "left_anti").union(others).select("_document.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how closely they agree."""
    matches = benchmark_matches(tables.read(spark, folder, "documents"), tables.read(spark, folder, "benchmark"))
    return matches.select("doc_id", "item_id", "similarity")
