"""Tags toxic words with a linear-chain conditional random field.

Labels mark whole documents.  Words and word beginnings that occur almost only
in toxic documents turn them into token labels, and the field is trained on the
tokens.  Its forward-backward marginals give each word's chance of being part
of a toxic span; spans, offsets and the document's score follow from them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provider_analytics.llm import tables
from provider_analytics.llm.textarrays import Texts, slices

#: Documents of this toxicity or more count as toxic.
TOXIC_FROM = 0.3
BUCKETS = 1 << 18
LIKELY = 0.1
PREFIXES = (4, 5, 6, 7, 8, 9)


def _features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word, and its features as numbers below BUCKETS.

    Features are the word and its beginnings (in bytes), with A-Z lower-cased
    and without signs around the word.
    """
    starts, ends, text = texts.bare_words()
    hashes = texts.hashes()
    word = hashes.of(starts, ends)
    features = np.empty((len(starts), 1 + len(PREFIXES)), dtype=np.int32)
    features[:, 0] = word % np.uint64(BUCKETS)
    for i, n in enumerate(PREFIXES, 1):
        features[:, i] = (hashes.of(starts, np.minimum(starts + n, ends)) + np.uint64(i)) % np.uint64(BUCKETS)
    return starts, ends, text, features


def _chain(emission: np.ndarray, first: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Messages along many chains laid end to end, as each step's share of state 1.

    ``emission`` are the odds of state 1 at each step, ``first`` marks where a
    chain starts and ``transition`` weighs state pairs.  A step maps the two
    states' weights linearly, and the steps of a block multiply, so blocks run
    side by side and are joined afterwards.
    """
    n = len(emission)
    width = max(1, int(np.sqrt(n)))
    rows = -(-n // width)
    odds = np.ones(rows * width)
    odds[:n] = emission
    starts = np.ones(rows * width, dtype=bool)
    starts[:n] = first
    odds, starts = odds.reshape(rows, width), starts.reshape(rows, width)
    # m[state now][state before the block], scaled to sum 1 in each row.
    m = [[np.ones(rows), np.zeros(rows)], [np.zeros(rows), np.ones(rows)]]
    kept = np.empty((width, 4, rows))
    (t00, t01), (t10, t11) = transition
    for i in range(width):
        e, s = odds[:, i], starts[:, i]
        new = [[np.where(s, m[0][j] + m[1][j], m[0][j] * t00 + m[1][j] * t10),
                np.where(s, m[0][j] + m[1][j], m[0][j] * t01 + m[1][j] * t11) * e] for j in (0, 1)]
        scale = 1 / (new[0][0] + new[0][1] + new[1][0] + new[1][1])
        m = [[new[0][0] * scale, new[1][0] * scale], [new[0][1] * scale, new[1][1] * scale]]
        kept[i] = m[0][0], m[0][1], m[1][0], m[1][1]
    before = np.empty((2, rows))
    state = (0.5, 0.5)
    for r in range(rows):
        before[:, r] = state
        a, b = m[0][0][r] * state[0] + m[0][1][r] * state[1], m[1][0][r] * state[0] + m[1][1][r] * state[1]
        state = (a / (a + b), b / (a + b))
    zero = kept[:, 0] * before[0] + kept[:, 1] * before[1]
    one = kept[:, 2] * before[0] + kept[:, 3] * before[1]
    return (one / (zero + one)).T.reshape(-1)[:n]


def marginals(emission: np.ndarray, text: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Each word's chance of state 1, by the forward-backward algorithm."""
    if not len(emission):
        return np.zeros(0)
    new = np.concatenate([[True], text[1:] != text[:-1]])
    odds, weights = np.exp(np.clip(emission, -30, 30)), np.exp(transition)
    forward = np.clip(_chain(odds, new, weights), 1e-12, 1 - 1e-12)
    last = np.concatenate([new[1:], [True]])
    backward = np.clip(_chain(odds[::-1], last[::-1], weights.T)[::-1], 1e-12, 1 - 1e-12)
    # Both sides count the word's own odds; take them out once.
    ratio = forward / (1 - forward) * backward / (1 - backward) / odds
    return ratio / (1 + ratio)


class Field:
    """A trained field: a weight per feature, a bias, the transition weights and the document scale."""

    def __init__(self, weights: np.ndarray, bias: float, transition: np.ndarray, scale: tuple[float, float]):
        self.weights, self.bias, self.transition, self.scale = weights, bias, transition, scale

    def tag(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        starts, ends, text, features = _features(texts)
        return starts, ends, text, marginals(self.weights[features].sum(axis=1) + self.bias, text, self.transition)

    def evidence(self, texts: Texts) -> tuple[np.ndarray, tuple]:
        """Log odds that one of a text's likely toxic words is toxic, or else those of its most suspicious word.

        Unlikely words don't add up, however long a text is.
        """
        tagged = self.tag(texts)
        text, chance = tagged[2], np.clip(tagged[3], 1e-9, 1 - 1e-9)
        most = np.full(len(texts.offsets) - 1, 1e-9)
        np.maximum.at(most, text, chance)
        likely = np.bincount(text, np.where(chance >= LIKELY, -np.log1p(-chance), 0.0), len(most))
        against = np.maximum(likely, -np.log1p(-most))
        return np.clip(np.log(-np.expm1(-against)) + against, -20, 20), tagged

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * evidence + self.scale[1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and intercept that turn ``x`` into the chance of ``y``, by Newton's method with a small ridge."""
    design, beta = np.stack([x, np.ones(len(x))], axis=1), np.array([0.5, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + np.eye(2) * 0.1
        beta = beta - np.clip(np.linalg.solve(hessian, design.T @ (p - y) + 0.1 * (beta - [0.5, 0.0])), -1, 1)
    return float(beta[0]), float(beta[1])


class _Part(NamedTuple):
    """A slice of the labelled texts: their words' features, which of its texts each word is in, and the texts' labels."""

    features: np.ndarray
    text: np.ndarray
    toxic: np.ndarray


def _token_labels(parts: list[_Part], min_documents: int, min_share: float) -> list[np.ndarray]:
    """Words of toxic documents with a feature that ``min_documents`` documents or more hold, at least ``min_share`` of them toxic."""
    held, bad = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for features, text, toxic in parts:
        for column in features.T:
            pairs = np.unique(text * BUCKETS + column)
            held += np.bincount(pairs % BUCKETS, minlength=BUCKETS)
            bad += np.bincount(pairs % BUCKETS, toxic[pairs // BUCKETS], minlength=BUCKETS)
    telling = (held >= min_documents) & (bad >= min_share * held)
    return [(telling[features].any(axis=1) & (toxic[text] == 1)).astype(float) for features, text, toxic in parts]


def train_field(texts: list[Texts], toxic: np.ndarray, epochs: int = 20, min_documents: int = 5, min_share: float = 0.7) -> Field:
    """Fits a field to labelled texts by gradient ascent on the likelihood of the token labels.

    The texts come in slices and ``toxic`` labels them all, in order.  Texts
    don't depend on each other, so the gradient is the sum of the slices'.
    """
    ends = np.cumsum([len(t.offsets) - 1 for t in texts], dtype=np.int64)
    parts = [_Part(features, text, labels) for (*_, text, features), labels in zip(map(_features, texts), np.split(toxic, ends[:-1]))]
    weights, bias, transition = np.zeros(BUCKETS), 0.0, np.zeros((2, 2))
    if sum(len(p.text) for p in parts) and 0 < toxic.sum() < len(toxic):
        labels = _token_labels(parts, min_documents, min_share)
        pairs = np.ones((2, 2))
        for label, (_, text, _) in zip(labels, parts):
            same = text[1:] == text[:-1]
            pairs += np.bincount((2 * label[:-1] + label[1:])[same].astype(int), minlength=4).reshape(2, 2)
        # Pairs of labels against their chance without a link between neighbours.
        alone = np.outer(pairs.sum(1), pairs.sum(0)) / pairs.sum()
        transition = np.clip(np.log(pairs / alone), -3, 3)
        positive, words = sum(label.sum() for label in labels), sum(map(len, labels))
        bias = float(np.log((positive + 0.5) / (words - positive + 0.5)))
        # Rare positives weigh as much as the many others; each feature has its own step size.
        squares = np.full(BUCKETS, 1e-3)
        for _ in range(epochs):
            gradient = -0.02 * weights
            for label, (features, text, _) in zip(labels, parts):
                error = label - marginals(weights[features].sum(axis=1) + bias, text, transition)
                for column in features.T:
                    np.add.at(gradient, column, error)
            squares += gradient**2
            weights += 0.5 * gradient / np.sqrt(squares)
    field = Field(weights.astype(np.float32), bias, transition, (1.0, 0.0))
    if len(toxic):
        field.scale = _logistic(np.concatenate([field.evidence(t)[0] for t in texts]), toxic.astype(float))
    return field


def _scorer(field: Field, text_at: int, threshold: float):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, texts in slices(batch.column(text_at)):
                evidence, (starts, ends, text, chance) = field.evidence(texts)
                at = np.flatnonzero(chance >= threshold)
                within = texts.offsets[text[at]]
                spans = pa.StructArray.from_arrays(
                    [pa.array((starts[at] - within).astype(np.int32)), pa.array((ends[at] - within).astype(np.int32)), pa.array(chance[at])],
                    ["start", "end", "probability"],
                )
                offsets = np.searchsorted(text[at], np.arange(end - first + 1)).astype(np.int32)
                added = [pa.array(field.score(evidence)), pa.ListArray.from_arrays(pa.array(offsets), spans)]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, end - first).columns, *added], [*batch.schema.names, "toxicity", "toxic_spans"])

    return score


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, id_column: str = "doc_id", text_column: str = "text", max_rows: int = 3000, max_bytes: int = 1 << 16) -> DataFrame:
    """About ``max_rows`` labelled texts, drawn by a hash of their ids: ``text`` and ``label``.

    Only labels of 0 and 1 count.  The labels are drawn first, so the documents
    are neither sorted nor moved.  ``max_bytes`` bounds a sampled text: longer
    ones aren't learnt from, though they are scored like all others.  Both
    bounds together limit what :func:`fit` holds in memory.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("label"))
    share = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64(F.lit("sample"), "_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    return (
        documents.select(F.col(id_column).alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
        .where(F.octet_length("text") <= max_bytes)
        .join(F.broadcast(drawn), "_id")
        .select("text", "label")
    )


def fit(sample: DataFrame) -> Field:
    """A field fitted to a bounded sample of labelled texts; copies of a text count once.

    Without rows of both labels the field finds nothing toxic beyond the share
    of toxic rows in the sample.
    """
    rows = sample.groupBy("text").agg(F.max("label").alias("label")).toArrow().sort_by("text")
    texts = [texts for *_, texts in slices(rows.column("text").combine_chunks())]
    return train_field(texts, rows.column("label").to_numpy().astype(np.int64))


def score_texts(documents: DataFrame, field: Field, text_column: str = "text", span_threshold: float = 0.5) -> DataFrame:
    """``documents`` with ``toxicity`` (0 to 1) and ``toxic_spans``.

    A span is an offending word: its byte offsets in the UTF-8 text and its
    chance of being toxic.  Empty and null texts hold no word and get the
    lowest score.  Input columns of those two names are replaced; rows and
    other columns stay as they are, and an empty table stays empty.
    """
    kept = documents.select(*[c for c in documents.columns if c.lower() not in ("toxicity", "toxic_spans")])
    schema = T.StructType([*kept.schema, *T.StructType.fromDDL("toxicity double, toxic_spans array<struct<start:int,end:int,probability:double>>")])
    return kept.mapInArrow(_scorer(field, kept.columns.index(text_column), span_threshold), schema)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents that no model learns from."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out of training, its toxicity, and whether that reaches ``TOXIC_FROM``."""
    documents, labels = tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels")
    field = fit(labelled_sample(documents, labels.where(~held_out(F.col("doc_id"))), "toxic"))
    scored = score_texts(documents.select("doc_id", "text"), field)
    return scored.select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_spans",
    )
