"""Prepares a text corpus for training: from raw documents to a mix of clean ones.

Each stage takes the documents that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.llm import decontamination, jaccard_join, line_dedup, mixing, tables, toxicity


def _packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in one, where their names clash with none that a stage adds."""
    return docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c != "text"]).alias("_others"))


def _unpacked(packed: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them ``changed``."""
    return packed.select(*[changed.get(c, F.col("text") if c == "text" else F.col("_others")[c]).alias(c) for c in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that count as toxic, as learnt from the labelled ones."""
    field = toxicity.fit(toxicity.labelled_sample(docs, tables.read(spark, sf_dir, "labels"), "toxic"))
    replaced = [c for c in docs.columns if c.lower() in ("toxicity", "toxic_spans")]
    aside = docs.withColumn("_replaced", F.struct(*replaced)) if replaced else docs
    clean = toxicity.score_texts(aside, field).where(F.col("toxicity") < toxicity.TOXIC_FROM)
    return clean.select(*[F.col("_replaced")[c].alias(c) if c in replaced else c for c in docs.columns])


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that ten documents or more share.  A document that has nothing else stays, empty."""
    return _unpacked(line_dedup.drop_common_lines(_packed(docs)), docs, n_chars=F.char_length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also an edited one."""
    return decontamination.drop_contaminated(docs, tables.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Per document, how many of its words the training mix takes."""
    return mixing.mix_sources(docs)[0]


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table in ``sf_dir``; each result is stored before the next stage reads it."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
