"""Corpus operators against plain-Python versions, on small rows made up for the tests.

The rows hold nulls, empty and long texts, repeated rows and clashing column names.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from provider_analytics.llm import decontamination, jaccard_join, language_model, line_dedup, mixing, secrets, suffix_dedup, tables, topk, toxicity, warc
from provider_analytics.llm.components import components
from provider_analytics.llm.shingle_sets import set_keys, signatures

SCHEMA = "doc_id long, text string, source string, n_lines string"
draw = random.Random(5)
WORDS = ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(400)]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def edited(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


LONG = prose(4000, 1)
TEXTS = [
    None, "", "   ", "one", "One", "two words", prose(80, 2), prose(80, 2), edited(prose(80, 2), 40), edited(prose(80, 2), 4),
    LONG, LONG + " end", prose(50, 3) + "\nshared line\n" + prose(100, 4), "é" * 300 + prose(100, 4), "x" * 900, "\n\nSHARED line \n",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, text, "ab"[i % 2] if i % 5 else None, "clash") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, "one", "a", None), (None, "shared LINE", "b", None), (None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_common_lines_go(documents, empty):
    rows = documents.collect()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").lower()
    held = Counter(k for r in rows for k in {key(line) for line in (r.text or "").split("\n")})
    keep = lambda text: "\n".join(line for line in (text or "").split("\n") if not key(line) or held[key(line)] < 3)
    cleaned = line_dedup.drop_common_lines(documents, min_documents=3)
    assert Counter((r.doc_id, r.text) for r in cleaned.collect()) == Counter((r.doc_id, keep(r.text)) for r in rows)
    assert dict(cleaned.dtypes)["n_lines"] == "bigint"
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_repeated_strings_go(documents, empty):
    rows, length = documents.collect(), 64
    data = [(r.text or "").encode() for r in rows]
    held = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))

    def kept(d: bytes) -> bytes:
        gone = {j for i in range(len(d) - length + 1) if held[d[i : i + length]] > 1 for j in range(i, i + length)}
        return bytes(b for i, b in enumerate(d) if i not in gone)

    found = suffix_dedup.drop_repeated_strings(documents, length).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in found) == Counter((r.doc_id, kept(d)) for r, d in zip(rows, data))
    assert suffix_dedup.drop_repeated_strings(empty).count() == 0


def test_multikey_sort_orders_rows():
    keys = np.random.default_rng(1).integers(0, 3, (500, 6))
    assert keys[suffix_dedup.multikey_sort(keys)].tolist() == sorted(keys.tolist())


def shingle_set(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents_are_grouped(documents, empty):
    rows = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).orderBy("doc_id")
    sets = [shingle_set(r.text) for r in rows.collect()]
    group = list(range(len(sets)))
    for i, s in enumerate(sets):
        for j in range(i):
            if s and 4 * len(s & sets[j]) >= 3 * len(s | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(rows).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = jaccard_join.keep_one_of_each(documents).collect()
    assert Counter(r.text for r in kept)["one"] + Counter(r.text for r in kept)["One"] == 1
    assert sum(not (r.text or "").strip() for r in kept) == 4
    assert jaccard_join.similar_documents(empty).count() == 0


def test_similar_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for size in [*range(1, 40), 100, 500]:
        one = rng.integers(0, 1 << 63, size).astype(np.uint64)
        for added in range(size // 3 + 1):
            gone = (size + added) - -(-3 * (size + added) // 4) - added
            other = np.concatenate([one[max(0, gone) :], rng.integers(0, 1 << 63, added).astype(np.uint64)])
            both = np.concatenate([np.sort(one), np.sort(other)])
            begins = np.array([0, len(one), len(both)])
            keys = set_keys(both, begins)
            shared = len(np.intersect1d(one, other))
            if keys[0] != keys[1] and 4 * shared >= 3 * (len(both) - shared):
                names, owner = signatures(both, begins, np.zeros(len(both), np.int64))
                assert set(names[owner == 0]) & set(names[owner == 1]), (size, added)


def test_sets_that_share_many_signatures_are_one_group():
    # Made-up texts: two near copies in tasks of their own, one of them twice, and an unlike one.
    one, other = prose(300, 7), prose(300, 8)
    sign = jaccard_join._signed(SimpleNamespace(value=np.zeros(1 << jaccard_join.COUNTER_BITS, np.int64)), 4)
    packed = [row for text in (one, one, edited(one, 150), other) for row in sign([pa.record_batch([pa.array([text])], ["text"])])]
    table = pa.Table.from_batches(packed).sort_by("bucket")
    found = pa.Table.from_batches(jaccard_join._met(table.to_batches(max_chunksize=3))).to_pylist()
    assert len({r["signature"] for r in found}) == 1 and len({r["set"] for r in found}) == 2
    assert len(found) <= 2 * 4 and sum(r["n"] for r in found) > 2 * 50


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101), (101, 101)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(100, 100), (101, 100)}


def test_top_k_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.integers(-9, 9, 4).tolist() if i % 3 else [1, 2, 3, 4] for i in range(60)}
    rows = [*vectors.items(), (90, None), (91, [None, 1, 2, 3]), (None, [1, 1, 1, 1])]
    found = topk.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 20 == 0, k=7, candidate_block=25, query_block=2)
    want = set()
    for q in (0, 20, 40):
        scores = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:7]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert {tuple(r) for r in found.collect()} == want
    assert topk.top_k(spark.createDataFrame([], "vec_id long, vector array<long>"), F.lit(True)).count() == 0


def test_archives_return_every_record(spark, workdir):
    page = "ü" * 700
    rows = [(1, "http://a/ b", page), (2, None, page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    manifest = warc.write_archives(pages, f"{workdir}/a", "page_id", "url", "html", roll_bytes=600)
    read = warc.read_archives(manifest, f"{workdir}/a")
    assert manifest.count() > 2 and read.select(F.spark_partition_id()).distinct().count() > 1
    found = read.collect()
    text = {r.id: bytes(r.payload).decode() for r in found if r.payload is not None}
    assert {(r.id, text[r.refers_to or r.id], r.refers_to) for r in found} == {
        (None if i is None else str(i), html or "", "2" if html == page and i != 2 else None) for i, _, html in rows
    }
    assert all(r.payload_digest == hashlib.sha1(text[r.refers_to or r.id].encode()).hexdigest() for r in found)
    again = warc.write_archives(pages, f"{workdir}/b", "page_id", "url", "html", roll_bytes=600)
    assert {r.sha256 for r in manifest.collect()} == {r.sha256 for r in again.collect()}
    assert warc.write_archives(pages.limit(0), f"{workdir}/c", "page_id", "url", "html").count() == 0


def test_secrets_are_found(spark, empty):
    # All credentials here are made up.
    key, odd = "AKIA" + "Q7" * 8, "Zk9xQ2vB7nM4tR8wL3pX6"
    texts = [f"é password: hunter22 and {key}", "token=secret: abcdefg", "plain " * 30, "f0" * 12 + " " + odd, None, "", "pwd token = 'abc'"]
    words = [prose(1, i) * 1 + "".join(WORDS[i : i + 6]) for i in range(60)]
    rows = [(i, t) for i, t in enumerate([*texts, " ".join(words)])]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")).collect()}
    assert found[0] == [("assign", 2, 20), ("access", 25, 45)]
    assert found[1] == [] or found[1][0][0] == "assign"
    assert found[3][0] == ("hex", 0, 24)
    assert not any(found[i] for i in (2, 4, 5, 6, 7))
    assert secrets.find_secrets(empty).count() == 0


def test_toxic_words_are_learnt(spark, empty):
    # Made-up words stand for insults.
    rows = [(i, prose(60, 100 + i) + (" grumblefink, " + prose(5, i) + " Grumbleworts" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    field = toxicity.fit(toxicity.labelled_sample(labelled.where("doc_id < 300").drop("toxic"), labelled.select("doc_id", "toxic"), "toxic"))
    scored = toxicity.score_texts(labelled.where("doc_id >= 300"), field).collect()
    assert all((r.toxicity >= 0.5) == bool(r.toxic) for r in scored)
    spans = {r.text.encode()[s.start : s.end].decode() for r in scored for s in r.toxic_spans}
    assert spans == {"grumblefink", "Grumbleworts"}
    odd = toxicity.score_texts(spark.createDataFrame([(1, None), (2, ""), (3, LONG)], "doc_id long, text string"), field)
    assert all(r.toxicity < 0.3 for r in odd.collect()) and toxicity.score_texts(empty, field).count() == 0


def test_no_toxic_document_stays_in_the_corpus(spark, monkeypatch):
    # The scores are made up; the column stands for what the model would give.
    docs = spark.createDataFrame([(1, 0.1), (2, 0.29), (3, 0.3), (4, 0.39), (5, 0.4)], "doc_id long, given double")
    monkeypatch.setattr(tables, "read", lambda *_: None)
    monkeypatch.setattr(toxicity, "labelled_sample", lambda *_: None)
    monkeypatch.setattr(toxicity, "fit", lambda _: None)
    monkeypatch.setattr(toxicity, "score_texts", lambda df, _: df.withColumn("toxicity", F.col("given")))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, "").collect()) == [1, 2]


def test_marginals_agree_with_all_paths():
    rng = np.random.default_rng(4)
    emission, transition = rng.normal(size=7), rng.normal(size=(2, 2))
    text = np.array([0, 0, 0, 0, 1, 1, 1])
    weight = np.zeros((7, 2))
    for path in np.ndindex(*[2] * 7):
        score = sum(emission[i] * s for i, s in enumerate(path)) + sum(transition[path[i - 1], path[i]] for i in range(1, 7) if text[i] == text[i - 1])
        weight[range(7), path] += np.exp(score)
    assert np.allclose(toxicity.marginals(emission, text, transition), weight[:, 1] / weight.sum(axis=1))


def test_language_models_tell_the_target(spark, empty):
    kind = lambda i: " ".join(random.Random(i).choices(WORDS[:200] if i % 2 else WORDS[200:], k=50))
    rows = spark.createDataFrame([(i, kind(i)) for i in range(200)] + [(500, None), (501, "")], "doc_id long, text string")
    model = language_model.train(rows.where("doc_id < 100"), rows.where("doc_id < 100 and doc_id % 2 = 1"))
    scored = {r.doc_id: r.loss_difference for r in language_model.score(rows, model).collect()}
    assert scored[500] is None and scored[501] is None
    assert all((scored[i] < 0) == bool(i % 2) for i in range(100, 200))
    assert language_model.score(empty, model).count() == 0


def test_every_word_and_pair_has_its_own_counts(spark):
    # Made-up texts of common words and 150,000 words that occur once or twice.
    rng = random.Random(11)
    texts = [" ".join(rng.choice(WORDS) if rng.random() < 0.3 else f"w{rng.randrange(i * 500, i * 500 + 900)}" for _ in range(1000)) for i in range(300)]
    rows = spark.createDataFrame([*enumerate(texts), (300, texts[0])], "doc_id long, text string")
    words = [t.split() for t in [*texts, texts[0]]]
    models = []
    for part in (words[::3], words):
        single, double = Counter(w for t in part for w in t), Counter(p for t in part for p in zip(t, t[1:]))
        models.append((single, double, single.total()))
    vocabulary = len(models[1][0]) + 1

    def loss(text: list[str], single: Counter, double: Counter, total: int) -> float:
        alone = [(single[w] + 0.5) / (total + 0.5 * vocabulary) for w in text]
        after = [(double[a, b] + 20 * p) / (single[a] + 20) for a, b, p in zip(text, text[1:], alone[1:])]
        return -np.log([alone[0], *after]).mean()

    found = language_model.score(rows, language_model.train(rows, rows.where("doc_id % 3 = 0"))).collect()
    assert len(found) == 301 and all(r.n_words == 1000 for r in found)
    for r in found:
        assert r.loss_difference == pytest.approx(loss(words[r.doc_id], *models[0]) - loss(words[r.doc_id], *models[1]), abs=1e-6)


def test_own_words_do_not_count(spark):
    texts = [prose(60, i) if i else " ".join(["again", "and"] * 20) for i in range(40)]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    scores = lambda wanted: {r.doc_id: r.loss_difference for r in language_model.score_corpus(rows, wanted).collect()}
    without, found = scores(F.col("doc_id").isin(2, 5, 6)), scores(F.col("doc_id").isin(0, 2, 5, 6))
    assert found[0] == pytest.approx(without[0], abs=1e-9) and found[1] != without[1]
    words = [t.split() for t in texts]
    vocabulary = len({w for t in words for w in t}) + 1

    def loss(i: int, model: list[int]) -> float:
        others = [words[j] for j in model if j != i]
        single, double = Counter(w for t in others for w in t), Counter(p for t in others for p in zip(t, t[1:]))
        alone = [(single[w] + 0.5) / (single.total() + 0.5 * vocabulary) for w in words[i]]
        after = [(double[a, b] + 20 * p) / (single[a] + 20) for a, b, p in zip(words[i], words[i][1:], alone[1:])]
        return -np.log([alone[0], *after]).mean()

    for i in range(40):
        assert found[i] == pytest.approx(loss(i, [0, 2, 5, 6]) - loss(i, list(range(40))), abs=1e-6)


def test_texts_ask_once_for_each_word_and_pair():
    texts = [prose(300, i % 15) for i in range(40)]
    roles = [language_model.BACKGROUND | language_model.SCORED | language_model.TARGET * (i % 3 == 0) for i in range(40)]
    rows = pa.record_batch([[7] * 40, list(range(40)), texts, list(range(40)), pa.array(roles, pa.int32())], ["group", "place", "text", "_row", "roles"])

    def rated(pieces: list[pa.RecordBatch], parts: int) -> tuple[int, dict[int, float]]:
        # Each piece of the group is read by a task of its own.
        asked = pa.Table.from_batches([block for piece in pieces for block in language_model._asked(parts)(iter([piece]))])
        answers = pa.concat_tables([language_model._answered(asked.filter(pc.equal(asked["part"], part))) for part in asked["part"].unique()])
        totals = [pc.sum(answers[c]).as_py() for c in ("background", "target", "vocabulary")]
        found = language_model._rated(np.array(totals[:2], float), totals[2] + 1, 20.0)(pa.Table.from_batches(list(language_model._moved(iter([rows])))), answers)
        n_keys = sum(len(language_model._unpacked(block.as_py())) for block in asked["block"])
        return n_keys, dict(zip(found["_row"].to_pylist(), found["difference"].to_pylist()))

    words = [t.split() for t in texts]
    n_keys, whole = rated([rows], 5)
    assert n_keys == len({w for t in words for w in t}) + len({p for t in words for p in zip(t, t[1:])})
    assert len(whole) == 40 and whole == pytest.approx(rated([rows.slice(0, 11), rows.slice(11)], 64)[1])


def test_mix_meets_its_targets(documents, empty):
    per_document, mix = mixing.mix_sources(documents, block_words=16)
    rows = per_document.collect()
    assert len(rows) == documents.count() and all(r.taken <= 3 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    assert sum(target for _, target in taken) == pytest.approx(sum(r.size for r in rows))
    assert mix.agg(F.sum(F.col("last") - F.col("first"))).first()[0] == sum(taken.values())
    again = mixing.mix_sources(documents.repartition(3), block_words=16)[0]
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, rows))
    assert mixing.mix_sources(empty)[0].count() == 0


def test_edited_benchmark_items_are_found(spark, documents, empty):
    items = [prose(30, 900 + i) for i in range(5)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    texts = [prose(40, 7) + " " + items[0] + " " + prose(40, 8), edited(items[1], 6), items[2].upper() + "!", prose(200, 9), None, ""]
    leaky = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    found = decontamination.benchmark_matches(leaky, benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(0, 0), (1, 1), (2, 2)}
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(leaky, benchmark).collect()) == [3, 4, 5]
    assert decontamination.drop_contaminated(documents, benchmark).count() == documents.count()
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0
    assert decontamination.benchmark_matches(leaky, benchmark.limit(0)).count() == 0


def test_edited_items_are_found_however_common(spark):
    item = prose(30, 950)
    benchmark = spark.createDataFrame([(0, item)], "item_id long, text string")
    # Made-up documents: one holds the item whole, the others share one edited version.
    texts = [item, *[prose(20, 960 + i) + " " + edited(item, 4) for i in range(20)], prose(60, 990)]
    found = decontamination.benchmark_matches(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), benchmark)
    assert sorted(r.doc_id for r in found.collect()) == list(range(21))


def test_leaks_equal_alignment_of_all_pairs(spark):
    # Made-up items, one without an id, in documents with every nth word changed or dropped, and common phrases.
    items = [(i if i else None, prose(8 + 3 * i, 1200 + i)) for i in range(8)]
    dropped = lambda text, every: " ".join(w for i, w in enumerate(text.split()) if i % every)
    texts = [f"{prose(30, 7 * i + n)} {edit(item, n)} {prose(30, 7 * i - n)}" for i, (_, item) in enumerate(items) for n in (2, 3, 4, 7) for edit in (edited, dropped)]
    texts += [" ".join(item.split()[:4]) + " " + prose(40, 1300 + i) for i, (_, item) in enumerate(items)]
    words = {w: i for i, w in enumerate({w for t in [*texts, *[t for _, t in items]] for w in t.split()})}
    numbers = lambda text: np.array([words[w] for w in text.split()])
    expected = {(d, i) for d, text in enumerate(texts) for i, item in items if decontamination.alignment(numbers(item), numbers(text)) >= 0.5}
    found = decontamination.benchmark_matches(
        spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert len(expected) > 40 and any(i is None for _, i in expected)
