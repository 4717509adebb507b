"""Exact top-k search by inner product, without an index.

Queries and candidates meet in blocks, each block pair in a task of its own.
Every pair is scored.  Global histograms of the scores, refined step by step,
locate each query's kth score exactly; a last pass then returns only pairs that
reach it, and ties go to the smaller id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provider_analytics.llm import tables

BINS = 256
EXACT = 1 << 53
SCORED_AT_ONCE = 1 << 21


def _matrix(vectors: pd.Series, exact_floats: bool) -> np.ndarray:
    """Whole numbers as doubles where no sum can leave their exact range, else as Python integers."""
    stacked = np.stack([np.asarray(v, dtype=np.int64) for v in vectors])
    return stacked.astype(np.float64) if exact_floats else stacked.astype(object)


def _scores(queries: pd.DataFrame, candidates: pd.DataFrame, exact_floats: bool):
    """For a few queries at a time: their rows and their scores against all candidates; a query's own row scores None."""
    right = _matrix(candidates["vector"], exact_floats).T
    ids = candidates["id"].to_numpy()
    step = max(1, SCORED_AT_ONCE // len(candidates))
    for at in range(0, len(queries), step):
        part = queries.iloc[at : at + step]
        scores = (_matrix(part["asked"], exact_floats) @ right).astype(np.int64)
        yield part, scores, part["query_id"].to_numpy()[:, None] != ids[None, :]


def _histogram(k: int, exact_floats: bool):
    def count(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            for part, scores, others in _scores(queries, candidates, exact_floats):
                for query, low, width, row, other in zip(part["query_id"], part["low"], part["width"], scores, others):
                    bins = (row[other & (row >= low)] - low) // width
                    # The kth score overall is no lower than the kth here, so lower bins can't hold it.
                    bins, counts = np.unique(np.minimum(bins, BINS), return_counts=True)
                    needed = np.searchsorted(np.cumsum(counts[::-1]), k) + 1
                    found.append(pd.DataFrame({"query_id": query, "bin": bins[::-1][:needed], "n": counts[::-1][:needed]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "bin": [], "n": []})

    return count


def _select(k: int, exact_floats: bool):
    def select(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("id", kind="stable")
            ids = candidates["id"].to_numpy()
            for part, scores, others in _scores(queries, candidates, exact_floats):
                for query, low, row, other in zip(part["query_id"], part["low"], scores, others):
                    at = np.flatnonzero(other & (row >= low))
                    # Ties can be many; no more than k from here can be among the first k.
                    at = at[np.argsort(-row[at], kind="stable")[:k]]
                    found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at], "score": row[at]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return select


def top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    query_block: int = 4096,
    candidate_block: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """Each query's ``k`` highest inner products with the other rows.

    ``vectors`` holds an integer id and an array of whole numbers (long).  Rows
    that satisfy ``is_query`` are the queries; candidates are all rows with
    another id.  Rows with a null id, a null vector or a null in it take no
    part.  All vectors must have one length.  Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, ties to the smaller id and all candidates
    where they are fewer than ``k``.  Repeated rows are candidates of their
    own; a repeated query id must come with one vector.  An empty table gives
    an empty result.
    """
    rows = tables.written(
        vectors.select(
            F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ).where("id is not null and vector is not null and not exists(vector, x -> x is null)"),
        "top-k-vectors",
    )
    largest = F.aggregate("vector", F.lit(0.0), lambda most, x: F.greatest(most, F.abs(x.cast("double"))))
    queries = rows.where("asks").dropDuplicates(["id"]).select(F.col("id").alias("query_id"), F.col("vector").alias("asked"))
    facts = rows.agg(F.count(F.lit(1)), F.max(largest), F.max(F.size("vector")), F.count_if("asks")).first()
    count, most, length, asking = facts[0], facts[1] or 0.0, facts[2] or 0, facts[3]
    reach = int(most) ** 2 * length + 1
    exact_floats = reach < EXACT
    n_candidates, n_queries = max(1, -(-count // candidate_block)), max(1, -(-asking // query_block))

    def blocks(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = rows.select("id", "vector", F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(n_candidates)).cast("int").alias("c"), blocks(n_queries).alias("q"))

    def paired(bounds: DataFrame):
        block = F.pmod(F.xxhash64("query_id"), F.lit(n_queries)).cast("int")
        asked = queries.join(bounds, "query_id").withColumn("query_block", block).withColumn("dealt_to", blocks(n_candidates))
        return asked.groupBy("query_block", "dealt_to").cogroup(dealt.groupBy("q", "c"))

    width = 1
    while width * BINS < 2 * reach:
        width *= BINS
    bounds = queries.select("query_id", F.lit(-reach).cast("long").alias("low"), F.lit(width).cast("long").alias("width"))
    while width:
        counts = paired(bounds).applyInPandas(_histogram(k, exact_floats), "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        kth = counts.withColumn("above", above).groupBy("query_id").agg(
            F.coalesce(F.max(F.when(F.col("above") >= k, F.col("bin"))), F.lit(0)).alias("bin")
        )
        bounds = tables.written(
            bounds.join(kth, "query_id").select("query_id", (F.col("low") + F.col("bin") * F.col("width")).alias("low"), F.lit(width // BINS).cast("long").alias("width")),
            "top-k-bounds",
        )
        width //= BINS
    found = paired(bounds).applyInPandas(_select(k, exact_floats), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the highest inner product for every twentieth one, components in 64ths."""
    embeddings = tables.read(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("long"))
    vectors = embeddings.where(finite).select("vec_id", whole.alias("vector"))
    return top_k(vectors, F.col("vec_id") % 20 == 0, k=20)
