"""Scores documents by how much likelier a target model finds them than a background model.

Two bigram models share one vocabulary and one shape.  The target model counts
the wanted documents, the background model counts them all.  Per word, the
difference of the two models' losses (cross-entropy difference) rates a
document: below 0, it reads more like the target.  A document's own words are
taken out of both models before they rate it, so that being wanted doesn't make
it look wanted.

Every word and every pair of neighbouring words has counts of its own, under a
56-bit hash.  Texts are taken in groups of a few MiB.  A group asks once for
each key that it holds, at the part that the key's hash names, so even the
commonest key is asked for only once per group.  The counts come back in the
order of the keys, and the group's texts are rated together.  A larger corpus
has more groups and more parts, not larger ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from provider_analytics.llm import tables
from provider_analytics.llm.keys import key_filter, picked
from provider_analytics.llm.textarrays import BASE, mixed, slices

GROUP_BYTES, PART_BYTES, LEAST_PARTS = 3 << 20, 1 << 23, 64
#: What a text takes up in its group besides its bytes.
ROW_BYTES = 64
BACKGROUND, TARGET, SCORED = 1, 2, 4
WEIGHT = 20.0
#: Keys are hashes of 56 bits and a last byte: 1 for words, 0 for pairs.
HASH, WORD = ~np.uint64(255), np.uint64(1)
Batches = Iterator[pa.RecordBatch]


def _grouped(batches: Batches) -> Batches:
    """Gives each row the number of its group and its place among the task's rows."""
    group, place, size = TaskContext.get().partitionId() << 32, 0, 0
    for batch in batches:
        sizes = size + np.cumsum(pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False).astype(np.int64) + ROW_BYTES)
        numbers = [pa.array(group + sizes // GROUP_BYTES), pa.array(np.arange(place, place + batch.num_rows))]
        place, size = place + batch.num_rows, sizes[-1] if len(sizes) else size
        yield pa.RecordBatch.from_arrays([*numbers, *batch.columns], ["group", "place", *batch.schema.names])


def _groups(batches: Batches) -> Iterator[pa.Table]:
    """The stored rows of each group; a group that two tasks read comes in two pieces."""
    held = []
    for batch in batches:
        group = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
        for begin, end in zip(cuts, cuts[1:]):
            if held and begin < end and held[0].column(0)[0] != batch.column(0)[begin]:
                yield pa.Table.from_batches(held)
                held = []
            if begin < end:
                held.append(batch.slice(begin, end - begin))
    if held:
        yield pa.Table.from_batches(held)


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, ...]:
    """Per word: its key, that of its pair with the word before, whether it ends its text, and the text's number.

    A text's first word has no pair; its own key stands there.
    """
    found = []
    for begin, _, part in slices(texts.combine_chunks()):
        starts, ends, text = part.words()
        word = part.hashes().of(starts, ends)
        edge = np.ones(len(text) + 1, dtype=bool)
        edge[1:-1] = text[1:] != text[:-1]
        pair, word = mixed(np.roll(word, 1) * BASE + word) & HASH, word & HASH | WORD
        found.append((word, np.where(edge[:-1], word, pair), edge[1:], text + begin))
    return tuple(map(np.concatenate, zip(*found)))


def _packed(values: np.ndarray) -> bytes:
    """Compressed rows of two numbers: all lowest bytes first, then all second ones and so on, after the size."""
    data = np.ascontiguousarray(values.astype(np.uint64, copy=False)).view(np.uint8).T
    return data.nbytes.to_bytes(8, "little") + pa.compress(data.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    found = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(found, np.uint8).reshape(16, -1).T).view(np.uint64)


def _asked(parts: int) -> Callable[[Batches], Batches]:
    """Each group's keys and what it adds to their counts, by part."""
    edges = np.array([(i << 64) // parts for i in range(1, parts)], dtype=np.uint64)

    def ask(batches: Batches) -> Batches:
        for rows in _groups(batches):
            word, pair, _, text = _tokens(rows["text"])
            roles = rows["roles"].to_numpy()[text]
            keys, at = np.unique(np.concatenate([word, pair]), return_inverse=True)
            roles = np.concatenate([roles, np.where(pair == word, 0, roles)])
            background, target = (np.bincount(at, roles & role > 0, len(keys)).astype(np.uint64) for role in (BACKGROUND, TARGET))
            blocks = np.split(np.stack([keys, background | target << np.uint64(32)], axis=1), np.searchsorted(keys, edges))
            asked = [(part, _packed(block)) for part, block in enumerate(blocks) if len(block)]
            if asked:
                part, block = zip(*asked)
                group, place = (np.full(len(part), rows[c][0].as_py()) for c in ("group", "place"))
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(group), pa.array(place), pa.array(block, pa.binary())], ["part", "group", "place", "block"])

    return ask


def _answered(part: pa.Table) -> pa.Table:
    """Adds up a part's counts and gives each group those of its keys; the first row also has the words' totals."""
    part = part.sort_by([("group", "ascending"), ("place", "ascending")])
    blocks = [_unpacked(block.as_py()) for block in part["block"]]
    ends = np.cumsum([len(block) for block in blocks])
    keys, counts = (np.concatenate([block[:, i] for block in blocks]) for i in (0, 1))
    del blocks
    keys, at = np.unique(keys, return_inverse=True)
    sums = np.stack([np.bincount(at, c, len(keys)) for c in (counts & np.uint64(0xFFFFFFFF), counts >> np.uint64(32))], axis=1).astype(np.uint64)
    words = sums[keys & WORD == WORD]
    totals = np.zeros((part.num_rows, 3), dtype=np.int64)
    totals[0] = [*words.sum(axis=0), np.count_nonzero(words[:, 0])]
    found = [_packed(sums[own]) for own in np.split(at, ends[:-1])]
    columns = [part[c] for c in ("part", "group", "place")]
    return pa.table([*columns, pa.array(found, pa.binary()), *map(pa.array, totals.T.copy())], names=["part", "group", "place", "counts", "background", "target", "vocabulary"])


def _moved(batches: Batches) -> Batches:
    """Each group's rows as one compressed value."""
    for rows in _groups(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(rows.combine_chunks())
        yield pa.RecordBatch.from_arrays([pa.array([rows["group"][0].as_py()]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["group", "rows"])


def _own_counts(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How often each token's key occurs in the token's own text."""
    _, at, n = np.unique(mixed(keys + mixed(text)), return_inverse=True, return_counts=True)
    return n[at]


def _rated(totals: np.ndarray, vocabulary: int, weight: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Rates a group's texts by the counts of their words and pairs."""

    def rate_texts(rows: pa.Table, counts: np.ndarray) -> pa.Table:
        word, pair, last, text = _tokens(rows["text"])
        at = np.unique(np.concatenate([word, pair]), return_inverse=True)[1]
        roles, lengths = rows["roles"].to_numpy(), np.bincount(text, minlength=len(rows))
        scored = (roles & SCORED > 0)[text]
        word_at, pair_at = at[: len(word)][scored], at[len(word) :][scored]
        word, pair, last, text = (values[scored] for values in (word, pair, last, text))
        own_word, own_pair = _own_counts(word, text), _own_counts(pair, text)
        value = np.zeros(len(text))
        for i, (role, sign) in enumerate(((BACKGROUND, 1), (TARGET, -1))):
            # What the text itself gave to this model.
            counted = (roles & role > 0)[text]
            of_word = counts[word_at, i].astype(np.int64) - counted * own_word
            of_pair = np.where(pair == word, 0, counts[pair_at, i].astype(np.int64) - counted * own_pair)
            # The word's own chance stands in for ``weight`` more pairs; a first word has no other.
            alone = (of_word + 0.5) / (totals[i] - counted * lengths[text] + 0.5 * vocabulary)
            # A word's count also divides those of the pairs that it begins.
            value += sign * (np.log(of_pair + weight * alone) - ~last * np.log(of_word + weight))
        sums, n = np.bincount(text, value, len(rows)).astype(float), np.bincount(text, minlength=len(rows))
        return pa.table({"_row": rows["_row"], "difference": sums, "n": n}).filter(pa.array(n > 0))

    def rate(moved: pa.Table, answers: pa.Table) -> pa.Table:
        rated = [pa.table({"_row": pa.array([], pa.int64()), "difference": pa.array([], pa.float64()), "n": pa.array([], pa.int64())})]
        if moved.num_rows and answers.num_rows:
            rows = pa.concat_tables([pa.ipc.open_stream(value.as_py()).read_all() for value in moved["rows"]]).sort_by("place")
            answers = answers.sort_by([("place", "ascending"), ("part", "ascending")])
            # Rows that asked together are those up to the next place that asked.
            places, begins = np.unique(answers["place"].to_numpy(), return_index=True)
            edges = [*np.searchsorted(rows["place"].to_numpy(), places), len(rows)]
            for i, (begin, end) in enumerate(zip(begins, [*begins[1:], answers.num_rows])):
                counts = np.concatenate([_unpacked(c.as_py()) for c in answers["counts"].slice(begin, end - begin)])
                rated.append(rate_texts(rows.slice(edges[i], edges[i + 1] - edges[i]), counts))
        return pa.concat_tables(rated)

    return rate


@dataclass
class Models:
    """What the two models learn from; they are counted together with the texts to score."""

    documents: DataFrame
    wanted: DataFrame
    text_column: str
    weight: float


def train(documents: DataFrame, wanted: DataFrame, text_column: str = "text", weight: float = WEIGHT) -> Models:
    """Models that count all ``documents`` for the background and those in ``wanted``, a part of them, for the target."""
    return Models(documents, wanted, text_column, weight)


def _used(df: DataFrame, roles: Column, text_column: str = "text") -> DataFrame:
    return df.select(F.col(text_column).alias("text"), tables.row_hash(F.col(text_column)).alias("_row"), roles.alias("roles"))


def _differences(rows: DataFrame, weight: float) -> DataFrame:
    """``loss_difference`` per text with any words, by the text's hash (``_row``); ``rows`` are texts and their roles."""
    texts = tables.written(rows.mapInArrow(_grouped, "group long, place long, text string, _row long, roles int"), "grouped-texts")
    parts = max(LEAST_PARTS, texts.select("group").distinct().count() * GROUP_BYTES // PART_BYTES)
    asked = texts.mapInArrow(_asked(parts), "part long, group long, place long, block binary")
    answers = "part long, group long, place long, counts binary, background long, target long, vocabulary long"
    answers = tables.written(asked.groupBy("part").applyInArrow(_answered, answers), "word-counts")
    *totals, vocabulary = (n or 0 for n in answers.agg(F.sum("background"), F.sum("target"), F.sum("vocabulary")).first())
    # Both models share the words of the background, and one more for unknown words.
    rate = _rated(np.array(totals, dtype=float), vocabulary + 1, weight)
    moved = texts.mapInArrow(_moved, "group long, rows binary").groupBy("group")
    sums = moved.cogroup(answers.select("group", "place", "part", "counts").groupBy("group")).applyInArrow(rate, "_row long, difference double, n long")
    # A repeated text adds as much to both sums each time, so its mean stays.
    return sums.groupBy("_row").agg((F.sum("difference") / F.sum("n")).alias("loss_difference"))


def score(documents: DataFrame, models: Models, text_column: str = "text") -> DataFrame:
    """``documents`` with ``n_words`` and ``loss_difference``, the mean over a text's words.

    For documents that the models haven't counted; :func:`score_corpus` rates
    those that they have.  Empty and null texts have no words and a null difference.  Input columns of
    those two names are replaced; an empty table stays empty.
    """
    rows = _used(models.documents, F.lit(BACKGROUND), models.text_column).union(_used(models.wanted, F.lit(TARGET), models.text_column))
    return _joined(documents, _differences(rows.union(_used(documents, F.lit(SCORED), text_column)), models.weight), text_column)


def score_corpus(documents: DataFrame, wanted: Column, text_column: str = "text", weight: float = WEIGHT) -> DataFrame:
    """As :func:`score`, by models of ``documents`` themselves and of those that are ``wanted``.

    Each document is rated without its own counts, so whether it is wanted
    itself makes no difference; copies of it still count.  Equal texts get one
    rating, the mean of theirs.
    """
    roles = F.when(wanted, BACKGROUND | TARGET | SCORED).otherwise(BACKGROUND | SCORED)
    return _joined(documents, _differences(_used(documents, roles, text_column), weight), text_column)


def _joined(documents: DataFrame, differences: DataFrame, text_column: str) -> DataFrame:
    kept = documents.select(*[c for c in documents.columns if c.lower() not in ("n_words", "loss_difference")])
    n_words = F.coalesce(F.regexp_count(F.col(text_column), F.lit(tables.WORD)), F.lit(0)).cast("long")
    rows = kept.select("*", n_words.alias("n_words"), tables.row_hash(F.col(text_column)).alias("_row"))
    return rows.join(differences, "_row", "left").select(*kept.columns, "n_words", "loss_difference")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much it reads like the documents labelled as good, against the whole corpus."""
    documents, labels = tables.read(spark, folder, "documents"), tables.read(spark, folder, "labels")
    good, texts = labels.where("quality = 1").select("doc_id").distinct(), documents.select("doc_id", "text")
    keyed = texts.select(F.xxhash64("doc_id").alias("key"), "*")
    wanted = key_filter(good.select(F.xxhash64("doc_id")))
    # Only texts of likely targets move; each text is read once for all its roles.
    likely = keyed.mapInArrow(picked(wanted), keyed.schema).join(good.withColumn("good", F.lit(True)), "doc_id", "left")
    likely = _used(likely, F.when(F.col("good"), BACKGROUND | TARGET | SCORED).otherwise(BACKGROUND | SCORED))
    others = keyed.mapInArrow(picked(wanted, others=True), keyed.schema)
    differences = _differences(likely.union(_used(others, F.lit(BACKGROUND | SCORED))), WEIGHT)
    return _joined(texts, differences, "text").select("doc_id", "n_words", "loss_difference")
