"""Mines hard negatives: rows of other labels that score almost as high as a true match.

Rows are packed into R-trees by sort-tile-recursive: Spark sorts them into slabs
and tiles of bounded size, and each tile's task packs its own tree.  A box's
least and greatest coordinates bound the inner product with any vector in it.  A
best-first queue opens the boxes in order of their upper bound, and leaves out
those outside the score windows or below the kth score found.
"""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provider_analytics.llm import tables

#: Rows of one tree and of one of its leaves, and boxes within a box.
TREE_ROWS = 4096
LEAF_ROWS = 128
FAN_OUT = 8
ANCHOR_BLOCK = 4096
#: Sums of whole numbers below this are exact in doubles.
EXACT = 1 << 53
LOWEST, HIGHEST = -(1 << 62), 1 << 62


def whole_vectors(vectors: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null where the vector is null or holds a null or non-finite one."""
    finite = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vectors, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def tiled(vectors: np.ndarray, page: int = LEAF_ROWS) -> np.ndarray:
    """An order of the rows whose runs of ``page`` rows are tiles: slabs along the widest axis, each cut along the next."""
    axes = np.argsort(-np.ptp(vectors, axis=0), kind="stable")

    def cut(rows: np.ndarray, depth: int, left: int) -> list[np.ndarray]:
        pages = -(-len(rows) // page)
        if pages <= 1 or not left:
            return [rows]
        rows = rows[np.argsort(vectors[rows, axes[depth]], kind="stable")]
        slab = -(-pages // int(np.ceil(pages ** (1 / left)))) * page
        return [tile for at in range(0, len(rows), slab) for tile in cut(rows[at : at + slab], depth + 1, left - 1)]

    levels = min(len(axes), int(np.ceil(np.log2(max(2, len(vectors) / page)))))
    return np.concatenate(cut(np.arange(len(vectors)), 0, levels))


class Tree:
    """An R-tree over some rows: boxes by level, the leaves first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = tiled(vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels, inner = [], (self.vectors, self.vectors, self.labels, self.labels)
        while not self.levels or len(inner[0]) > FAN_OUT:
            starts = np.arange(0, len(inner[0]), FAN_OUT if self.levels else LEAF_ROWS)
            inner = tuple(of.reduceat(x, starts, axis=0) for of, x in zip((np.minimum, np.maximum) * 2, inner))
            self.levels.append(inner)

    def bounds(self, asked: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """By level, the least and greatest inner product of each asked vector with what each box may hold."""
        up, down = np.maximum(asked, 0), np.minimum(asked, 0)
        return [(up @ low.T + down @ high.T, up @ high.T + down @ low.T) for low, high, *_ in self.levels]

    def _may_hold(self, level: int, node: int, label: int, same: bool) -> bool:
        least, most = self.levels[level][2][node], self.levels[level][3][node]
        return least <= label <= most if same else least != label or most != label

    def first(self, own_id: int, vector: np.ndarray, label: int, same: bool, bounds: list, windows: list[tuple[int, int]], k: int) -> list:
        """For each window of scores, both ends included, the ``k`` highest (score, id) of rows with the same or another label."""
        floors, ceiling = [low for low, _ in windows], max(high for _, high in windows)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in windows]
        top = len(self.levels) - 1
        queue = [(-most, top, node) for node, most in enumerate(bounds[top][1])]
        heapify(queue)
        while queue:
            most, level, node = heappop(queue)
            if -most < min(floors):
                break
            if bounds[level][0][node] > ceiling or not self._may_hold(level, node, label, same):
                continue
            if level:
                for child in range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[level - 1][0]))):
                    heappush(queue, (-bounds[level - 1][1][child], level - 1, child))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            wanted = ((self.labels[rows] == label) == same) & (self.ids[rows] != own_id)
            scores, ids = (self.vectors[rows][wanted] @ vector).astype(np.int64), self.ids[rows][wanted]
            for i, (_, high) in enumerate(windows):
                fits = (scores >= floors[i]) & (scores <= high)
                if fits.any():
                    all_scores, all_ids = np.concatenate([found[i][0], scores[fits]]), np.concatenate([found[i][1], ids[fits]])
                    best = np.lexsort((all_ids, -all_scores))[:k]
                    found[i] = all_scores[best], all_ids[best]
                    if len(best) == k:
                        floors[i] = int(all_scores[best[-1]])
        return found


def _search(same: bool, k: int):
    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(rows):
            vectors, queries = np.stack(rows["vector"]), np.stack(asked["asked"])
            reach = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * vectors.shape[1]
            kind = np.float64 if reach < EXACT else object
            vectors, queries = vectors.astype(kind), queries.astype(kind)
            tree = Tree(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)
            bounds = tree.bounds(queries)
            for i, row in enumerate(asked.itertuples()):
                own = [(least[i], most[i]) for least, most in bounds]
                windows = list(zip(row.low.tolist(), row.high.tolist()))
                for about, (scores, ids) in zip(row.about, tree.first(row.anchor_id, queries[i], row.own_label, same, own, windows, k)):
                    found.append(pd.DataFrame({"anchor_id": row.anchor_id, "about": about, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "about": [], "id": [], "score": []})

    return search


class Forest:
    """Rows packed into trees, ``anchors`` among them."""

    def __init__(self, rows: DataFrame):
        """``rows`` has id, label, vector (of one length) and ``asks``, each id once."""
        count, self.anchor_count = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
        slabs = max(1, int(np.ceil(np.sqrt(count / TREE_ROWS))))
        # Equal vectors fall into any number of tiles, by a hash of their ids.
        along = lambda axis: ["label", F.get("vector", F.lit(axis)), F.xxhash64("id")]
        sorted_rows = rows.repartitionByRange(slabs, *along(0)).sortWithinPartitions(*along(1)).withColumn("at", F.monotonically_increasing_id())
        tile = F.struct(F.shiftright("at", 33).alias("slab"), F.floor(F.col("at").bitwiseAND((1 << 33) - 1) / TREE_ROWS).alias("run"))
        self.rows = tables.written(sorted_rows.select("id", "label", "vector", "asks", tile.alias("tile")), "packed-vectors")
        self.anchors = self.rows.where("asks").select(F.col("id").alias("anchor_id"), F.col("label").alias("own_label"), F.col("vector").alias("asked"), F.col("tile").alias("home"))
        self.blocks = max(1, -(-self.anchor_count // ANCHOR_BLOCK))
        # One number per slab; slabs are as many as the square root of the tiles.
        self.runs = [(r.slab, r.runs) for r in self.rows.groupBy("tile.slab").agg(F.max("tile.run").alias("runs")).collect()]

    def _every_tile(self) -> Column:
        slabs = F.array(*[F.struct(F.lit(slab).cast("long").alias("slab"), F.lit(runs).cast("long").alias("runs")) for slab, runs in self.runs])
        each = lambda s: F.transform(F.sequence(F.lit(0).cast("long"), s["runs"]), lambda run: F.struct(s["slab"].alias("slab"), run.alias("run")))
        return F.flatten(F.transform(slabs, each))

    def _searched(self, windows: DataFrame, tiles: Column, same: bool, k: int) -> DataFrame:
        """Each window's first ``k`` rows in each of the given tiles."""
        gathered = windows.groupBy("anchor_id").agg(F.collect_list(F.struct("about", "low", "high")).alias("w"))
        asked = self.anchors.join(gathered, "anchor_id").select(
            "anchor_id", "own_label", "asked", "w.about", "w.low", "w.high",
            F.pmod(F.xxhash64("anchor_id"), F.lit(self.blocks)).alias("in_block"), F.explode(tiles).alias("in_tile"),
        )
        blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(self.blocks - 1).cast("long")))
        dealt = self.rows.select("id", "label", "vector", "tile", blocks.alias("block"))
        searched = asked.groupBy("in_tile", "in_block").cogroup(dealt.groupBy("tile", "block"))
        return searched.applyInPandas(_search(same, k), "anchor_id long, about long, id long, score long")

    def first(self, windows: DataFrame, same: bool, k: int) -> DataFrame:
        """For each window (anchor_id, about, low, high), the ``k`` highest-scoring rows in it, with ``rank`` from 1.

        The anchors' own tiles come first: what they hold bounds the kth score
        from below, so that other tiles are left early.
        """
        if not self.runs:
            return self.rows.sparkSession.createDataFrame([], "anchor_id long, about long, id long, score long, rank int")
        near = self._searched(windows, F.array("home"), same, k)
        floors = near.groupBy("anchor_id", "about").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("floor"))
        raised = windows.join(floors, ["anchor_id", "about"], "left").withColumn("low", F.greatest("low", "floor")).drop("floor")
        order = Window.partitionBy("anchor_id", "about").orderBy(F.desc("score"), "id")
        found = self._searched(raised, self._every_tile(), same, k)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    id_column: str = "vec_id",
    vector_column: str = "vector",
) -> DataFrame:
    """For each anchor and each of its best matches, the best rows of other labels that score a little lower.

    ``vectors`` holds an integer id, a ``label`` and an array of whole numbers
    (long).  Rows that satisfy ``is_anchor`` are the anchors.  An anchor's
    positives are the ``positives`` other rows of its label with the highest
    inner product; its negatives for one of them are the first ``negatives``
    rows of other labels that score from ``least_percent`` to ``most_percent``
    of it, so a positive below zero has none.  Ties go to the smaller id.

    Rows with a null id, label or vector, or a null in it, take no part.  Of
    several rows with one id the smallest by label and vector counts.  Shorter
    vectors count as filled up with zeros.  An empty table gives an empty result.
    """
    known = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.col(vector_column).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("asks"),
    ).where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    length = known.agg(F.max(F.size("vector"))).first()[0] or 0
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector")))
    once = known.groupBy("id").agg(F.min(F.struct("label", filled.alias("vector"), "asks")).alias("row")).select("id", "row.*")
    forest = Forest(once)

    everything = forest.anchors.select("anchor_id", F.col("anchor_id").alias("about"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    matches = tables.written(
        forest.first(everything, same=True, k=positives).select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "best-matches"
    )
    # Whole scores from least_percent to most_percent of the positive's; hundreds apart, so that no product overflows.
    hundreds, rest = F.expr("(positive_score - pmod(positive_score, 100)) div 100"), F.pmod("positive_score", F.lit(100))
    low = hundreds * least_percent + F.ceil(rest * least_percent / 100)
    high = hundreds * most_percent + F.floor(rest * most_percent / 100)
    windows = matches.select("anchor_id", F.col("positive_id").alias("about"), low.alias("low"), high.alias("high")).where("low <= high")
    found = forest.first(windows, same=False, k=negatives).withColumnRenamed("about", "positive_id")
    return found.join(matches, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
