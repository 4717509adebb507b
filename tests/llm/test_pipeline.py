"""The corpus pipeline from stored tables to the mix, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from provider_analytics.llm import tables

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("ne", "so", "ti") for c in ("ba", "du", "fe", "gi")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxicity string, n_lines string, size string"


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def stored(spark, folder: str, documents: list, labels: list, items: list) -> str:
    frames = {
        "documents": spark.createDataFrame(documents, SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_every_stage_takes_effect(spark, workdir):
    item, shared = prose(30, 900), "the same line everywhere"
    texts = [prose(60, i) + f"\n{shared}" * (i < 20) for i in range(60)]
    # "vileword" marks documents as toxic, some of them without a label.
    toxic = [prose(20, 100 + i) + " vileword " + prose(20, 200 + i) for i in range(30)]
    copies, leak = [texts[30]] * 5, [prose(20, 300) + " " + item]
    everything = [*texts, *toxic, *copies, *leak, None, ""]
    documents = [(i, t, "en", "ab"[i % 2], len(t or ""), "a", "b", "c") for i, t in enumerate(everything)]
    labels = [(i, 1, int(60 <= i < 80)) for i in range(80)]
    folder = stored(spark, workdir, documents, labels, [(0, item)])

    docs, kept = tables.read(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = tables.written(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept.append({r.doc_id: r for r in docs.collect()})
    clean = {*range(60), *range(90, 95), 95, 96, 97}
    assert set(kept[0]) == set(kept[1]) == clean
    assert kept[1][3].text == prose(60, 3) and kept[1][3].n_chars == len(prose(60, 3))
    assert set(kept[2]) == clean - set(range(90, 95))
    assert set(kept[3]) == clean - set(range(90, 96))
    assert all((r.toxicity, r.n_lines, r.size) == ("a", "b", "c") for r in kept[3].values())
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(kept[3])


def test_empty_tables(spark, workdir):
    assert corpus_pipeline.run(spark, stored(spark, workdir, [], [], [])).collect() == []
