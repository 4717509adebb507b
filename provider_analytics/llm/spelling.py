"""Groups spelling variants of words: each with its near words, its likely right form and that form's root.

Words one edit apart are found through an index of grams of varying length.  A
word is written as a ring, so that a single edit always leaves one long run of
letters whole.  At each letter starts a gram, which is short where short grams
are rare and longer where they are frequent.  An edit reaches only the grams
that cover it; their largest number bounds how many grams a word must list for
any near word to meet it in one list at least.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provider_analytics.llm import tables
from provider_analytics.llm.textarrays import BASE, mixed

RUN = "[a-zÀ-ÿ]+"
#: Gram lengths; a frequent gram grows to the next one.
GRAM_LENGTHS = (4, 6, 9)
#: Grams found more often than this are frequent.
FREQUENT_FROM = 21
SLOT_BITS = 22


def words_of(documents: DataFrame, min_length: int = 5, text_column: str = "text") -> DataFrame:
    """``documents`` without the text, one row per ``word``: a run of letters, with A-Z lower-cased.

    Shorter runs are left out; null and empty texts have none.  An input column
    named ``word`` is replaced.
    """
    found = F.regexp_extract_all(tables.ascii_lower(F.col(text_column)), F.lit(f"({RUN})"), F.lit(1))
    others = [F.col(c) for c in documents.columns if c.lower() not in (text_column.lower(), "word")]
    return documents.select(*others, F.explode(found).alias("word")).where(F.char_length("word") >= min_length)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length of word: the words' places in the column, and their rings of letters, one row each."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        letters = np.frombuffer("".join(words.take(pa.array(at)).to_pylist()).encode("utf-32-le"), "<u4")
        yield at, np.pad(letters.reshape(len(at), length), ((0, 0), (0, 1)))


def _grams(rings: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """For each gram length, the hashes of the grams that start at each letter."""
    total, found = np.zeros(rings.shape, np.uint64), []
    for i in range(lengths[-1]):
        total = total * BASE + np.roll(rings, -i, axis=1).astype(np.uint64) + np.uint64(1)
        if i + 1 in lengths:
            found.append(mixed(total + np.uint64(i)))
    return found


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _is_frequent(grams: np.ndarray, table: Broadcast) -> np.ndarray:
    slots = _slots(grams)
    return (np.frombuffer(table.value, np.uint8)[slots >> 3] >> (7 - (slots & 7))) & 1 == 1


def _gram_counts(lengths: list[int], shorter: list[Broadcast]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rings in _by_length(batch.column("word")):
                if rings.shape[1] > lengths[-1]:
                    *prefixes, grams = _grams(rings, lengths)
                    grows = np.ones(grams.shape, dtype=bool)
                    for prefix, table in zip(prefixes, shorter):
                        grows &= _is_frequent(prefix, table)
                    slots, n = np.unique(_slots(grams[grows]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(n)], ["slot", "n"])

    return count


def gram_dictionary(words: DataFrame) -> list[Broadcast]:
    """For each gram length but the last, which grams of the distinct ``word`` values are frequent.

    Each is a bit table of fixed size (512 KiB), whatever the number of words.
    A rare gram that shares a frequent one's bit just grows as well.
    """
    found: list[Broadcast] = []
    for i in range(1, len(GRAM_LENGTHS)):
        counts = words.select("word").mapInArrow(_gram_counts(list(GRAM_LENGTHS[:i]), found), "slot long, n long")
        frequent = counts.groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT_FROM).select("slot")
        bits = np.zeros(1 << SLOT_BITS, dtype=bool)
        bits[frequent.toArrow().column(0).to_numpy()] = True
        found.append(words.sparkSession.sparkContext.broadcast(np.packbits(bits).tobytes()))
    return found


def listed_grams(rings: np.ndarray, shorter: int, dictionary: list[Broadcast]) -> tuple[np.ndarray, np.ndarray]:
    """The grams to list for words that meet others of at least ``shorter`` letters: row and hash of each.

    No gram is longer than ``shorter``, so at least one is out of any edit's
    reach.  If an edit reaches at most n of a word's grams, near words share
    one among the first n + 1 of each, in an order that holds for all words.
    """
    lengths = [n for n in GRAM_LENGTHS[:-1] if n < shorter]
    lengths.append(min(shorter, GRAM_LENGTHS[-1]))
    choices = _grams(rings, lengths)
    grams, size = choices[-1], np.full(rings.shape, lengths[-1])
    for length, choice, table in reversed(list(zip(lengths[:-1], choices, dictionary))):
        rare = ~_is_frequent(choice, table)
        grams, size = np.where(rare, choice, grams), np.where(rare, length, size)
    reached = sum((np.roll(size, i, axis=1) > i).astype(np.int64) for i in range(lengths[-1])).max(axis=1)
    # Longer grams first: they are met by fewer words.
    order = np.argsort((np.uint64(GRAM_LENGTHS[-1]) - size.astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8)), axis=1)
    row, rank = np.nonzero(np.arange(rings.shape[1]) <= reached[:, None])
    return row, grams[row, order[row, rank]]


def _index(dictionary: list[Broadcast]):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, rings in _by_length(batch.column("word")):
                length = rings.shape[1] - 1
                # Once to meet words of the same length or one more, once to meet shorter ones.
                for shorter in (length, length - 1):
                    if shorter:
                        row, grams = listed_grams(rings, shorter, dictionary)
                        keys = mixed(grams + np.uint64(shorter)).view(np.int64)
                        words = batch.take(pa.array(at[row]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys), *words.columns, pa.array(np.full(len(row), shorter < length))], ["key", "word", "n", "longer"]
                        )

    return index


def near_words(counts: DataFrame) -> DataFrame:
    """Each pair of distinct words one inserted, deleted or replaced letter apart, both ways round.

    ``counts`` holds each ``word`` once, not null or empty, with its count
    ``n``.  Returns ``word``, ``near`` and the latter's ``near_n``.
    """
    listed = counts.select("word", "n").mapInArrow(_index(gram_dictionary(counts)), "key long, word string, n long, longer boolean")
    a, b = listed.alias("a"), listed.alias("b")
    # Both sides far outgrow the stored words, by whose size Spark would choose to broadcast one.
    met = a.join(b.hint("merge"), F.expr("a.key = b.key and a.word < b.word and not (a.longer and b.longer)"))
    pairs = met.where(F.levenshtein("a.word", "b.word", 1) == 1)
    each = F.array(
        F.struct(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
        F.struct(F.col("b.word").alias("word"), F.col("a.word").alias("near"), F.col("a.n").alias("near_n")),
    )
    return pairs.select(F.inline(each)).dropDuplicates(["word", "near"])


def _with_roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead, for all rows (word, form).

    Each step doubles the reach.  Counts at least double from a word to its
    form, so no chain is long and none closes.
    """
    roots, moved = tables.written(forms.select("word", F.col("form").alias("root")), "spelling-roots"), True
    while moved:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = tables.written(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling-roots")
        moved = not stepped.where("further is not null").isEmpty()
        roots = stepped.select("word", "root")
    return roots


def spelling_forms(words: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Each distinct word of at least ``min_length`` letters and ``min_count`` occurrences with its likely right form.

    ``words`` has a row per occurrence of a ``word``; nulls and other columns
    don't count.  A word's ``form`` is the most frequent word one edit away
    (ties: smallest in code-point order) if that occurs at least ``times``
    (more than 1) as often, else null.  ``root`` follows forms to the last; it
    is the word itself where there is none.  Returns ``word``, ``form``,
    ``root``, the word's count ``n``, the number of near words ``n_near``, and
    ``form_n``.  An empty table gives an empty result.
    """
    enough = (F.col("n") >= min_count) & (F.char_length("word") >= max(1, min_length))
    counts = tables.written(words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(enough), "spelling-words")
    best = near_words(counts).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    near = best.select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))
    is_form = F.col("near_n") >= times * F.col("n")
    found = tables.written(
        counts.join(near.hint("merge"), "word", "left").select(
            "word", F.when(is_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near_n")).alias("form_n")
        ),
        "spelling-forms",
    )
    roots = _with_roots(found.where("form is not null"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
