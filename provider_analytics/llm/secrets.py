"""Finds secrets in text: by their form, and by how random their characters look.

Patterns find assigned passwords and keys, access keys and hex strings.  Two
character Markov models, one of random strings and one of ordinary identifiers,
then rate every other long token by the ratio of its likelihoods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provider_analytics.llm import tables

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group that holds the secret, its least length.
PATTERNS = [("assign", ASSIGN, 2, 6), ("access", "(AKIA[A-Z0-9]+)", 1, 20), ("hex", "([0-9a-f]{24,})", 1, 24)]
TOKEN = ("markov", "([A-Za-z0-9+/_=-]{20,})", 1, 20)
KINDS = [kind for kind, *_ in [*PATTERNS, TOKEN]]
CODES = 128


def _located(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """A row per match of any pattern: ``kind`` (its number), ``start``, ``end`` (code points) and ``value``."""
    text = F.coalesce(text_column, F.lit(""))

    def matches(number: int, pattern: str, group: int) -> Column:
        found = lambda of: F.regexp_extract_all(text, F.lit(pattern), F.lit(of))
        # What lies before each match; with the matches' own lengths it gives their positions.
        gaps = F.transform(F.split(text, pattern, -1), F.char_length)
        return F.when(
            text.rlike(pattern),
            F.struct(F.lit(number).alias("kind"), F.arrays_zip(gaps.alias("gap"), found(0).alias("all"), found(group).alias("value")).alias("found")),
        )

    each = F.array(*[matches(i, pattern, group) for i, (_, pattern, group, _) in enumerate([*PATTERNS, TOKEN])])
    least = F.element_at(F.array(*[F.lit(n) for *_, n in [*PATTERNS, TOKEN]]), F.col("kind") + 1)
    upto = Window.partitionBy("_id", "_row", "kind").orderBy("at")
    return (
        documents.select(F.col(id_column).alias("_id"), tables.row_hash(F.col(text_column)).alias("_row"), F.explode(each).alias("m"))
        .where("m is not null")
        .select("_id", "_row", "m.kind", F.posexplode("m.found").alias("at", "f"))
        .where("f.all is not null")
        .select("_id", "_row", "kind", "at", "f.gap", F.char_length("f.all").alias("long"), "f.value")
        .dropDuplicates(["_id", "_row", "kind", "at"])
        .withColumn("end", F.sum(F.col("gap") + F.col("long")).over(upto))
        .where(F.char_length("value") >= least)
        .select("_id", "_row", "kind", (F.col("end") - F.col("long")).alias("start"), "end", "value")
    )


def _pairs(value: Column) -> Column:
    """Each two neighbouring characters as one number; others than ASCII share code 0."""
    code = lambda i: F.ascii(F.substr(value, i, F.lit(1))) % CODES
    return F.transform(F.sequence(F.lit(1), F.char_length(value) - 1), lambda i: code(i) * CODES + code(i + 1))


def train_markov(samples: DataFrame, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratios of character pairs, random over ordinary.

    ``samples`` holds labelled strings: ``value`` and ``is_random``.  Each
    distinct string counts once.  The model is a list of 128 x 128 numbers, at
    most that many rows come to the driver.  Without samples all ratios are 0.
    """
    counts = (
        samples.where(F.char_length("value") >= 2)
        .select("value", "is_random")
        .distinct()
        .select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
        .groupBy("pair")
        .agg(F.count_if("is_random").alias("random"), F.count_if(~F.col("is_random")).alias("ordinary"))
    )
    first = Window.partitionBy(F.floor(F.col("pair") / CODES))
    chance = lambda name: (F.col(name) + smoothing) / (F.sum(name).over(first) + smoothing * CODES)
    ratios = [0.0] * (CODES * CODES)
    for pair, ratio in counts.select("pair", F.log(chance("random") / chance("ordinary"))).collect():
        ratios[pair] = ratio
    return ratios


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's character pairs: above 0, it is likelier random than ordinary."""
    table = F.lit(ratios)
    total = F.aggregate(_pairs(value), F.lit(0.0), lambda sum_, pair: sum_ + F.get(table, pair))
    return F.when(F.char_length(value) >= 2, total / (F.char_length(value) - 1)).otherwise(F.lit(0.0))


def find_secrets(
    documents: DataFrame, min_randomness: float = 0.5, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``documents`` with ``secrets``: an array of (start, kind, end, value), in order.

    Positions are code points, the end exclusive.  Pattern matches are always
    kept.  They also are the labelled samples of random strings; long tokens
    without a digit are those of ordinary identifiers.  Other long tokens are
    added, as kind ``markov``, where the models find their characters random
    and no pattern match overlaps them.

    Every document comes back, repeated rows and null ids too, with its id and
    an empty array if it holds no secret, as null and empty texts do.
    """
    spans = tables.written(_located(documents, id_column, text_column), "secret-candidates")
    added = F.col("kind") == KINDS.index("markov")
    plain = added & ~F.col("value").rlike("[0-9]")
    ratios = train_markov(spans.where(~added | plain).select("value", (~added).alias("is_random")))
    likely = spans.where(~added | (randomness(F.col("value"), ratios) > min_randomness))
    # The furthest end of the pattern matches that start before a token's end, in order of position.
    order = Window.partitionBy("_id", "_row").orderBy("edge", "later").rowsBetween(Window.unboundedPreceding, -1)
    free = (
        likely.select("*", F.when(added, F.col("end")).otherwise(F.col("start")).alias("edge"), F.when(added, 0).otherwise(1).alias("later"))
        .withColumn("reached", F.max(F.when(~added, F.col("end"))).over(order))
        .where(~added | F.col("reached").isNull() | (F.col("reached") <= F.col("start")))
    )
    name = F.element_at(F.array(*[F.lit(kind) for kind in KINDS]), F.col("kind") + 1)
    found = free.groupBy("_id", "_row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", name.alias("name"), "value"))).alias("_found"))
    rows = documents.select(F.col(id_column).alias("_id"), tables.row_hash(F.col(text_column)).alias("_row"))
    secrets = F.transform(
        F.coalesce("_found", F.array().cast(found.schema["_found"].dataType)),
        lambda s: F.struct(s["start"].alias("start"), s["name"].alias("kind"), s["end"].alias("end"), s["value"].alias("value")),
    )
    return rows.join(found, tables.same_row(rows, found), "left").select(rows["_id"].alias(id_column), secrets.alias("secrets"))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: secrets found by each pattern, a digest of their positions, and all spans found."""
    found = find_secrets(tables.read(spark, folder, "documents"))
    of_kind = lambda kind: F.filter("secrets", lambda s: s["kind"] == kind)
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("secrets", lambda s: s["kind"] != "markov")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.encode(text(base), "UTF-8"), 256).alias("base_sha256"), text("secrets").alias("spans"))
