"""Links documents whose sets of word shingles are alike (Jaccard similarity 3/4 or more).

Equal sets are one set from the start.  Sets meet through the signatures of
:mod:`shingle_sets`, which no two similar sets can all miss, and every link is
verified on the sets themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provider_analytics.llm import tables
from provider_analytics.llm.components import components
from provider_analytics.llm.keys import key_filter, passes, picked
from provider_analytics.llm.shingle_sets import set_keys, shingle_sets, signatures
from provider_analytics.llm.textarrays import mixed, slices

COUNTER_BITS, SKETCH_BITS = 20, 2048
# A second sketch of fixed size, small enough to stay with a set wherever it goes.
DIGEST = [f"digest_{i}" for i in range(8)]
ROWS_PER_BUCKET = 4000
# Signatures that a task holds before it passes them on.
HELD = 1 << 18
# Share of single comparisons that must find a link for another round of them.
WORTHWHILE = 0.05
#: So many of a set's smallest signatures tell most of its pairs that they met before.
FIRST = 8
Batches = Iterator[pa.RecordBatch]


def _counted(batches: Batches) -> Batches:
    """The shingle counters that stand out in a task's texts: the others can't be common overall."""
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for *_, texts in slices(batch.column(0)):
            found = shingle_sets(texts)[0]
            counts += np.bincount((found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), minlength=len(counts))
    high = np.flatnonzero(counts > 4 * counts.mean() + 8)
    yield pa.RecordBatch.from_arrays([pa.array(high.astype(np.int32)), pa.array(counts[high])], ["counter", "n"])


def _sized(batches: Batches) -> Batches:
    """Each row's set: its key and size."""
    for batch in batches:
        for first, end, texts in slices(batch.column(2)):
            found, _, begins = shingle_sets(texts)
            columns = [batch.column(i).slice(first, end - first) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(set_keys(found, begins).view(np.int64)), pa.array(np.diff(begins))], ["_id", "_row", "set", "size"])


def _fresh(keys: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Marks the first of each key that isn't among those ``seen``."""
    _, first = np.unique(keys, return_index=True)
    fresh = np.zeros(len(keys), dtype=bool)
    fresh[first] = ~np.isin(keys[first], seen)
    return fresh


def _signed(common, buckets: int) -> Callable[[Batches], Batches]:
    """Signatures of a task's sets, packed by bucket: sets, how many signatures each has there, and those.

    Of a signature, 32 bits go along besides what its bucket tells.  Where two
    agree by accident, their sets are compared once more than needed.
    """

    def sign(batches: Batches) -> Batches:
        weight, seen, parts = common.value, np.zeros(0, np.uint64), []

        def packed() -> pa.RecordBatch:
            names, keys = np.concatenate(parts).T
            bucket = (names % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((keys, bucket))
            names, keys, bucket = (names[order] >> np.uint64(32)).astype(np.uint32), keys[order], bucket[order]
            rows = []
            for part in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(bucket)) + 1):
                heads = np.flatnonzero(np.append(True, np.diff(keys[part]) != 0))
                n = np.diff(np.append(heads, len(part))).astype(np.uint32)
                rows.append((int(bucket[part[0]]), keys[part[heads]].tobytes(), n.tobytes(), names[part].tobytes()))
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], ["bucket", "sets", "n", "signatures"])

        for batch in batches:
            for *_, texts in slices(batch.column(0)):
                found, _, begins = shingle_sets(texts)
                keys = set_keys(found, begins)
                names, owner = signatures(found, begins, weight[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)])
                # Copies of a set say nothing new.
                fresh = _fresh(keys, seen)
                seen = np.concatenate([seen, keys[fresh]])
                if fresh[owner].any():
                    parts.append(np.stack([names, keys[owner]], axis=1)[fresh[owner]])
                if sum(map(len, parts)) > HELD:
                    yield packed()
                    parts.clear()
        if parts:
            yield packed()

    return sign


def _met(batches: Batches) -> Batches:
    """The groups of sets that have a signature in common, bucket by bucket.

    Most groups share many signatures, and each would say the same.  A group is
    therefore named by a hash of its sets, so that all buckets name it alike;
    ``n`` counts its signatures here.  Copies of one set are no group.
    """
    bucket, held = None, []

    def groups() -> pa.RecordBatch:
        sets, n, signatures = (np.frombuffer(b"".join(x), t) for x, t in zip(zip(*held), (np.uint64, np.uint32, np.uint32)))
        sets = np.repeat(sets, n)
        order = np.lexsort((sets, signatures))
        sets, signatures = sets[order], signatures[order]
        fresh = np.append(True, (sets[1:] != sets[:-1]) | (signatures[1:] != signatures[:-1]))
        sets, signatures = sets[fresh], signatures[fresh]
        heads = np.flatnonzero(np.append(True, signatures[1:] != signatures[:-1]))
        sizes = np.diff(np.append(heads, len(sets)))
        names = mixed(np.add.reduceat(mixed(sets), heads) + sizes.astype(np.uint64))
        heads, sizes, names = heads[sizes > 1], sizes[sizes > 1], names[sizes > 1]
        names, first, n = np.unique(names, return_index=True, return_counts=True)
        heads, sizes = heads[first], sizes[first]
        at = np.repeat(heads - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(names, sizes).view(np.int64), sets[at].view(np.int64), np.repeat(n, sizes))], ["signature", "set", "n"])

    for batch in batches:
        for now, *packed in zip(*(column.to_pylist() for column in batch.columns)):
            if bucket != now:
                if held:
                    yield groups()
                bucket, held = now, []
            held.append(packed)
    if held:
        yield groups()


def _contents(wanted) -> Callable[[Batches], Batches]:
    """The sets themselves, once per task, if their keys pass the filter, with a sketch of each.

    A sketch tells for each bin whether an odd number of shingles falls into it.
    Larger sets have more bins, always a power of two.
    """

    def contents(batches: Batches) -> Batches:
        seen = np.zeros(0, np.uint64)
        for batch in batches:
            for *_, texts in slices(batch.column(0)):
                found, owner, begins = shingle_sets(texts)
                keys, sizes = set_keys(found, begins), np.diff(begins)
                keep = _fresh(keys, seen) & passes(keys, wanted.value) & (keys != 0)
                seen = np.concatenate([seen, keys[keep]])
                found, sizes = found[keep[owner]], sizes[keep]
                bins = np.maximum(SKETCH_BITS, 2 << np.frexp(sizes)[1].astype(np.int64))
                ends = np.cumsum(bins)
                at = np.repeat(ends - bins, sizes) + (found % np.repeat(bins, sizes).astype(np.uint64)).astype(np.int64)
                words = np.packbits((np.bincount(at, minlength=bins.sum()) & 1).astype(np.uint8)).view(np.int64)
                lists = [
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values))
                    for ends, values in ((ends // 64, words), (np.cumsum(sizes), found.view(np.int64)))
                ]
                bits = 64 * len(DIGEST)
                at = np.repeat(np.arange(len(sizes)) * bits, sizes) + (found % np.uint64(bits)).astype(np.int64)
                digests = np.packbits((np.bincount(at, minlength=len(sizes) * bits) & 1).astype(np.uint8)).view(np.int64).reshape(-1, len(DIGEST))
                columns = [pa.array(keys[keep].view(np.int64)), pa.array(sizes), *lists, *[pa.array(np.ascontiguousarray(d)) for d in digests.T]]
                yield pa.RecordBatch.from_arrays(columns, ["set", "size", "sketch", "shingles", *DIGEST])

    return contents


def _differing_bins() -> Column:
    """In how many bins the sketches differ; the larger one is folded to the other's size."""
    a, b = F.col("sketch_a"), F.col("sketch_b")
    n = F.least(F.size(a), F.size(b))

    def folded(x: Column) -> Column:
        part = lambda i: F.coalesce(F.get(x, i), F.lit(0))
        return F.transform(F.sequence(F.lit(0), n - 1), lambda i: part(i).bitwiseXOR(part(i + n)).bitwiseXOR(part(i + 2 * n)).bitwiseXOR(part(i + 3 * n)))

    count = lambda x, y: F.aggregate(F.zip_with(x, y, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, more: n + more)
    return F.when(F.size(a) == F.size(b), count(a, b)).otherwise(count(folded(a), folded(b)))


def _may_be_linked(differing: Column, quarters: Column) -> Column:
    """Whether sets that differ in at least so many shingles can have a similarity of ``quarters`` / 4."""
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    return (smaller * 4 >= larger * quarters) & (differing * (4 + quarters) <= (smaller + larger) * (4 - quarters))


def _linked(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets with a similarity of ``quarters`` / 4 or more.

    Sizes and sketches rule most others out without the sets: two sketches
    differ in no more bins than the sets differ in shingles.  Only sets of the
    pairs left are read whole.
    """
    def joined(pairs: DataFrame, contents: DataFrame, *columns: str) -> DataFrame:
        # Several tasks may have stored the same set.
        contents = contents.dropDuplicates(["set"])
        for side in "ab":
            pairs = pairs.join(contents.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
        return pairs

    smaller, larger, both = F.least("size_a", "size_b"), F.greatest("size_a", "size_b"), F.col("size_a") + F.col("size_b")
    quarters = F.col("quarters")
    possible = tables.written(
        joined(pairs, contents.select("set", "size", "sketch"), "size", "sketch")
        .where((smaller * 4 >= larger * quarters) & (_differing_bins() * (4 + quarters) <= both * (4 - quarters)))
        .select("a", "b", "quarters", both.alias("both")),
        "pairs-possible",
    )
    whole = contents.select("set", "shingles")
    whole = whole.mapInArrow(picked(key_filter(possible.select("a").union(possible.select("b")))), whole.schema)
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return joined(possible, whole, "shingles").where(shared * 4 >= (F.col("both") - shared) * quarters).select("a", "b")


def similar_sets(texts: DataFrame) -> DataFrame:
    """``node`` and ``component`` of every shingle set of ``texts`` (one column) that is linked to a different one."""
    spark = texts.sparkSession
    weight = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    high = texts.mapInArrow(_counted, "counter int, n long").groupBy("counter").agg(F.sum("n")).toArrow()
    weight[high.column(0).to_numpy()] = high.column(1).to_numpy()
    buckets = max(16, texts.count() // ROWS_PER_BUCKET)
    groups = tables.written(
        texts.mapInArrow(_signed(spark.sparkContext.broadcast(weight), buckets), "bucket long, sets binary, n binary, signatures binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_met, "signature long, set long, n long").groupBy("signature", "set").agg(F.sum("n").alias("n")),
        "shared-signatures",
    )
    contents = tables.written(
        texts.mapInArrow(_contents(key_filter(groups.select("set"))), "set long, size long, sketch array<long>, shingles array<long>, " + ", ".join(f"{d} long" for d in DIGEST)),
        "shared-sets",
    )
    links, placed, trial = None, groups.withColumn("component", F.col("set")), 0
    while True:
        ends = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        left = tables.written(placed.join(ends.where("low != high"), "signature").select("signature", "set", "component", "n"), "open-signatures")
        # Each set against one of those it shares signatures with, the one with most: cheap, and it connects groups of copies.
        hubs = left.groupBy("signature").agg(F.min_by(F.struct("set", "component"), F.xxhash64("set", F.lit(trial))).alias("hub"))
        met = left.join(hubs, "signature").where("component != hub.component").groupBy("set", "hub.set").agg(F.sum("n")).toDF("b", "a", "n")
        tried = tables.written(met.groupBy("b").agg(F.max_by("a", F.struct("n", "a")).alias("a")).withColumn("quarters", F.lit(3)), "links-tried")
        found = tables.written(_linked(tried, contents), "links-found")
        if found.count() <= WORTHWHILE * tried.count():
            break
        links, trial = found if links is None else links.union(found), trial + 1
        known = components(links)
        placed = groups.join(known, groups["set"] == known["node"], "left").select("signature", "set", "n", F.coalesce("component", "set").alias("component"))
    return components(_remaining(left, links, contents))


def _remaining(left: DataFrame, links: DataFrame | None, contents: DataFrame) -> DataFrame:
    """``links`` and all others between sets of ``left`` that share a signature and aren't connected yet.

    Linked sets are represented by one that they are all linked to.  The
    Jaccard distance is a metric: if two representatives are too far apart, so
    are all that they stand for, and only the other groups are compared in full.
    """
    if links is None:
        links = left.select(F.col("set").alias("a"), F.col("set").alias("b")).limit(0)
    heads = links.select("a").distinct()
    follows = tables.written(links.join(heads.toDF("b"), "b", "left_anti").groupBy(F.col("b").alias("set")).agg(F.min("a").alias("head")), "representatives")
    wide = follows.select("head").distinct().withColumn("wide", F.lit(1))
    members = left.join(follows, "set", "left").withColumn("head", F.coalesce("head", "set")).join(wide, "head", "left").withColumn("wide", F.coalesce("wide", F.lit(0)))
    members = tables.written(members.select("signature", "set", "component", "head", "wide"), "represented")

    # Each group reaches a distance of 1/4 from its representative.
    quarters = 3 - F.col("wide_a") - F.col("wide_b")
    digests = contents.select("set", "size", *DIGEST).dropDuplicates(["set"])
    differing = sum(F.bit_count(F.col(f"{d}_a").bitwiseXOR(F.col(f"{d}_b"))) for d in DIGEST)

    def sides(known: DataFrame) -> list[DataFrame]:
        """Both sides of a join of ``known``."""
        return [known.select(*[F.col(c).alias(c if c == "signature" else f"{c}_{name}") for c in known.columns]) for name in "ab"]

    unlike = F.col("component_a") != F.col("component_b")
    heads = members.select("signature", "head", "component", "wide").distinct()
    rank = F.row_number().over(Window.partitionBy("head").orderBy("signature"))
    first = heads.withColumn("rank", rank).where(F.col("rank") <= FIRST).groupBy("head").agg(F.collect_list("signature").alias("first"))
    a, b = sides(tables.written(heads.join(digests.withColumnRenamed("set", "head"), "head").join(first, "head"), "digests"))
    # A pair with many signatures in common is needed once.  It is always made at the smallest of them.
    anew = ~F.coalesce(F.array_min(F.array_intersect("first_a", "first_b")) < F.col("signature"), F.lit(False))
    # Pairs that the digests rule out are never made, however many sets share a signature.
    met = a.join(b, "signature").where(unlike & (F.col("head_a") < F.col("head_b")) & _may_be_linked(differing, quarters) & anew)
    near = _linked(met.select(F.col("head_a").alias("a"), F.col("head_b").alias("b"), quarters.alias("quarters")).distinct(), contents)
    near = near.toDF("head_a", "head_b").join(wide.toDF("head_a", "wide_a"), "head_a", "left").join(wide.toDF("head_b", "wide_b"), "head_b", "left")
    near = tables.written(near.select("head_a", "head_b", "wide_a", "wide_b"), "near-groups")
    # Two sets that stand for themselves only are linked already.
    alone = F.coalesce("wide_a", "wide_b").isNull()
    links = links.union(near.where(alone).select("head_a", "head_b"))
    # A member must be near the other group's representative before it meets that group's members, each of them once.
    a, b = sides(tables.written(members.select("set", "head", "component").distinct().join(digests, "set"), "members"))
    others = digests.select(F.col("set").alias("head_b"), *[F.col(c).alias(f"{c}_b") for c in ("size", *DIGEST)])
    reached = a.join(near.where(~alone).drop("wide_a").join(others, "head_b"), "head_a").where(_may_be_linked(differing, 3 - F.coalesce("wide_b", F.lit(0)))).select(*a.columns, "head_b")
    pairs = reached.join(b, "head_b").where(unlike & _may_be_linked(differing, F.lit(3)))
    return links.union(_linked(pairs.select(F.col("set_a").alias("a"), F.col("set_b").alias("b"), F.lit(3).alias("quarters")), contents))


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row its id, ``_row`` (a hash of its text), ``_group``, ``n_shingles`` and ``component_id``.

    Words are split at ASCII whitespace and A-Z lower-cased; a set holds the
    distinct runs of five words, or all words of a shorter text as one.  Rows
    whose sets have a Jaccard similarity of 3/4 or more are linked, and
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null and empty texts have an empty set and no link.  Null ids
    count only where no other id is in reach.  Repeated rows are linked to each
    other.  An empty table gives an empty one.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("_id"), tables.row_hash(F.col(text_column)).alias("_row"), F.col(text_column).alias("text"))
    sized = tables.written(rows.mapInArrow(_sized, f"_id {kind}, _row long, set long, size long"), "set-sizes")
    found = similar_sets(rows.select("text"))
    placed = sized.join(found, sized["set"] == found["node"], "left").withColumn("component", F.coalesce("component", "set"))
    smallest = placed.where("size > 0").groupBy("component").agg(F.min("_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        F.col("_id").alias(id_column), "_row", F.when(F.col("size") > 0, F.col("component")).alias("_group"), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("_id")).alias("component_id"),
    )


def keep_one_of_each(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each group of linked ones: that with the smallest id.

    Rows with empty sets aren't linked and all stay.  Where ids are null or
    repeat within a group, a null id comes last and a hash of the text decides,
    so exactly one row stays.
    """
    found = similar_documents(documents, id_column, text_column).select(F.col(id_column).alias("_id"), "_row", "_group")
    chosen = found.where("_group is not null").groupBy("_group").agg(F.min(F.struct(F.col("_id").isNull(), "_id", "_row")).alias("kept")).select("kept._id", "kept._row")
    rows = documents.select(F.col(id_column).alias("_id"), tables.row_hash(F.col(text_column)).alias("_row"), F.struct("*").alias("_document"))
    empty = found.where("_group is null").select("_id", "_row").distinct().withColumn("_all", F.lit(True))
    kept = chosen.withColumn("_all", F.lit(False)).union(empty)
    copy = F.row_number().over(Window.partitionBy(rows["_row"], rows["_id"]).orderBy(F.lit(0)))
    return rows.join(kept, tables.same_row(rows, kept)).withColumn("_copy", copy).where("_all or _copy = 1").select("_document.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the size of its shingle set and the smallest document that links lead to."""
    return similar_documents(tables.read(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
