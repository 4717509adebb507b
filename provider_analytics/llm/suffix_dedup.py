"""Removes long byte strings that occur more than once in a corpus.

A string counts as repeated if it starts anywhere else, too, and has ``length``
bytes or more.  Sorting every suffix of the corpus would show that, but moves
each text hundreds of times.  Therefore only some suffixes are sorted: those
that start at an anchor.

Each window of ``length`` bytes has one anchor, the smallest hash in its first
part, so equal windows have theirs at the same place.  Windows with the same
anchor form a context.  Suffixes whose first bytes occur once in the corpus
can't repeat and stay where they are.  The others are range-partitioned by their
leading bytes with sampled splitters, at most two copies of a context from each
task.  Every bucket sorts its suffixes by multikey quicksort.  Neighbours'
common prefixes then tell which windows are equal to the right of their anchors,
and hashes of the bytes to the left tell the rest.  A window whose equals may
lie in the next bucket is compared across the boundary by its hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from provider_analytics.llm import tables
from provider_analytics.llm.textarrays import Hashes, Texts, mixed, slices

GRAM = 16
FILTER_BITS = 26
CONTEXTS_PER_BUCKET = 4096
Batches = Iterator[pa.RecordBatch]


def reach(length: int) -> int:
    """In how many of a window's first bytes its anchor may lie."""
    return length * 5 // 8


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Text number, anchor, first and last window start, and hashes of core and context, for each context.

    Positions count from the text's start.  The core are the bytes from the
    anchor on that all its windows have, wherever they start.  The context are
    all bytes of the windows that start here.
    """
    n, span = len(texts.data), reach(length)
    hashes = texts.hashes(lower=False)
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    grams = np.arange(n - GRAM + 1)
    # The hash, then the position: of equal grams the first one counts.
    ranks = (hashes.of(grams, grams + GRAM) >> np.uint64(32) << np.uint64(32)) | grams.astype(np.uint64)
    rows = -(-len(ranks) // span)
    padded = np.full(rows * span, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(ranks)] = ranks
    block = padded.reshape(rows, span)
    upto = np.minimum.accumulate(block, axis=1).reshape(-1)
    since = np.minimum.accumulate(block[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    starts = np.arange(n - length + 1)
    text = np.searchsorted(texts.offsets, starts, side="right") - 1
    inside = starts + length <= texts.offsets[text + 1]
    starts, text = starts[inside], text[inside]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    anchor = (np.minimum(since[starts], upto[starts + span - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])]))
    low, high = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    anchor, text = anchor[new], text[new]
    core = hashes.of(anchor, anchor + length - span + 1)
    context = mixed(hashes.of(low, high + length) + (anchor - low).astype(np.uint64))
    begin = texts.offsets[text]
    return text, anchor - begin, low - begin, high - begin, core, context


def _cores(length: int) -> Callable[[Batches], Batches]:
    def cores(batches: Batches) -> Batches:
        for batch in batches:
            for *_, texts in slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(anchors(texts, length)[4].view(np.int64))], ["core"])

    return cores


def _binary(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, wanted: np.ndarray) -> pa.Array:
    """The stretches of ``data`` that are wanted, null for the others."""
    return pa.array([data[a:b].tobytes() if w else None for a, b, w in zip(starts, ends, wanted)], pa.binary())


def _contexts(repeated, length: int) -> Callable[[Batches], Batches]:
    """Contexts whose cores pass the filter; the first two copies in a task carry their bytes."""

    def contexts(batches: Batches) -> Batches:
        bits = np.frombuffer(repeated.value, np.uint8)
        copies: dict[int, int] = {}
        for batch in batches:
            for first, _, texts in slices(batch.column(2)):
                text, at, low, high, core, context = anchors(texts, length)
                bit = core.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
                keep = (bits[(bit >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
                text, at, low, high, context = (x[keep] for x in (text, at, low, high, context.view(np.int64)))
                carried = np.zeros(len(text), dtype=bool)
                for i, name in enumerate(context.tolist()):
                    copies[name] = count = copies.get(name, 0) + 1
                    carried[i] = count <= 2
                begin, rows = texts.offsets[text], pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at.astype(np.int32)), pa.array(context),
                        pa.array((at - high).astype(np.int32)), _binary(texts.data, begin + low, begin + at, carried), _binary(texts.data, begin + at, begin + high + length, carried),
                    ],
                    ["_id", "_row", "at", "context", "after", "prefix", "suffix"],
                )

    return contexts


def multikey_sort(keys: np.ndarray) -> np.ndarray:
    """Order of the rows of ``keys`` by their first column, then the next, and so on.

    As in multikey quicksort, each step parts the rows by one column and only
    rows that are equal so far go on to the next.
    """
    order = np.arange(len(keys))
    group = np.zeros(len(keys), dtype=np.int64)
    going = np.arange(len(keys))
    for column in keys.T:
        if not len(going):
            break
        rows, of = order[going], group[going]
        ranked = np.lexsort((column[rows], of))
        order[going] = rows = rows[ranked]
        value = column[rows]
        new = np.concatenate([[True], (value[1:] != value[:-1]) | (of[1:] != of[:-1])])
        # A group is named by the place where it starts, so names stay in order.
        name = going[np.maximum.accumulate(np.where(new, np.arange(len(going)), 0))]
        group[going] = name
        alone = new & np.append(new[1:], True)
        going = going[~alone]
    return order


def _matrix(column: pa.ChunkedArray, width: int, right: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The values' bytes as rows of a matrix, filled up with zeros (in front if ``right``), and their sizes."""
    values = column.cast(pa.large_binary()).combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
    sizes, places = np.diff(offsets), np.arange(width)
    out = np.zeros((len(values), width), dtype=np.uint8)
    if offsets[-1] > offsets[0]:
        out[places >= width - sizes[:, None] if right else places < sizes[:, None]] = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    return out, sizes


def _windows(context: np.ndarray, first: np.ndarray, last: np.ndarray, window: np.ndarray | None = None) -> pa.RecordBatch:
    hashes = pa.nulls(len(context), pa.int64()) if window is None else pa.array(window.view(np.int64))
    return pa.RecordBatch.from_arrays([pa.array(context), pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), hashes], ["context", "first", "last", "window"])


def repeated_windows(rows: pa.Table, length: int) -> Batches:
    """Repeated windows of a bucket: contexts with the ``first`` and ``last`` distance from window start to anchor.

    Rows with a ``window`` hash are single windows that other buckets may hold, too.
    """
    span, width = reach(length), -(-length // 8) * 8
    right, _ = _matrix(rows["suffix"], width)
    order = multikey_sort(right.view(">u8").astype(np.uint64))
    right = right[order]
    left, before = _matrix(rows["prefix"].take(pa.array(order)), span, right=True)
    before = before[: len(order)]
    context, after = (rows[name].to_numpy()[order] for name in ("context", "after"))
    common = np.zeros(len(order), dtype=np.int64)
    for at in range(1, len(order), 4096):
        differ = right[at : at + 4096] != right[at - 1 : min(at + 4095, len(order) - 1)]
        common[at : at + 4096] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    # Splitters look at the bytes that all windows of an anchor have; a row that shares them with an end may have equals beyond.
    lead = right[:, : length - span]
    at_edge = (lead == lead[0]).all(axis=1) | (lead == lead[-1]).all(axis=1)
    hashes = Hashes(np.concatenate([left, right], axis=1).reshape(-1))
    anchor = np.arange(len(order)) * (span + width) + span
    found = []
    for distance in range(int(after.min()), int(before.max()) + 1):
        here = np.flatnonzero((after <= distance) & (distance <= before))
        if not len(here):
            continue
        run = np.cumsum(common < length - distance)[here]
        prefix = hashes.of(anchor[here] - distance, anchor[here])
        ranked = np.lexsort((prefix, run))
        here, run, prefix = here[ranked], run[ranked], prefix[ranked]
        new = np.concatenate([[True], (run[1:] != run[:-1]) | (prefix[1:] != prefix[:-1])])
        again = here[~(new & np.append(new[1:], True))]
        found.append(np.stack([again, np.full(len(again), distance)]))
        asking = here[new & at_edge[here]]
        if len(asking):
            whole = hashes.of(anchor[asking] - distance, anchor[asking] - distance + length)
            yield _windows(context[asking], np.full(len(asking), distance), np.full(len(asking), distance), whole)
    row, distance = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    ranked = np.lexsort((distance, row))
    row, distance = row[ranked], distance[ranked]
    if len(row):
        head = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (distance[1:] != distance[:-1] + 1)]))
        yield _windows(context[row[head]], distance[head], distance[np.append(head[1:], len(row)) - 1])


def _compared(length: int) -> Callable[[Batches], Batches]:
    def compared(batches: Batches) -> Batches:
        if held := list(batches):
            rows = pa.Table.from_batches(held)
            if len(rows):
                yield from repeated_windows(rows, length)

    return compared


def repeated_spans(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where texts hold strings of ``length`` bytes that start anywhere else, too.

    Returns ``_id``, ``_row`` (a hash of the text) and ``spans``: pairs of byte
    offsets, which may overlap.  Texts without such strings have no row.
    """
    spark = documents.sparkSession
    kind = documents.schema[id_column].dataType.simpleString()
    rows = documents.select(F.col(id_column).alias("_id"), tables.row_hash(F.col(text_column)).alias("_row"), F.col(text_column).alias("text"))
    cores = rows.select("text").mapInArrow(_cores(length), "core long").groupBy("core").count().where("count > 1")
    # One bit per value of the leading bits of the cores' hashes, eight bits to a byte.
    bit = F.shiftrightunsigned("core", 64 - FILTER_BITS)
    words = cores.groupBy(F.shiftright(bit, 5).cast("int").alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, cast(31 - (shiftrightunsigned(core, {64 - FILTER_BITS}) & 31) as int))")).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 5), dtype=">u4")
    bits[words.column(0).to_numpy()] = words.column(1).to_numpy()
    found = tables.written(
        rows.mapInArrow(_contexts(spark.sparkContext.broadcast(bits.tobytes()), length), f"_id {kind}, _row long, at int, context long, after int, prefix binary, suffix binary"),
        "repeated-contexts",
    )
    carried = found.where("suffix is not null").select("context", "after", "prefix", "suffix")
    buckets = max(1, carried.count() // CONTEXTS_PER_BUCKET)
    windows = tables.written(
        carried.repartitionByRange(buckets, F.substring("suffix", 1, length - reach(length)), "context").mapInArrow(
            _compared(length), "context long, first int, last int, window long"
        ),
        "repeated-windows",
    )
    across = (
        windows.where("window is not null").groupBy("window").agg(F.collect_set(F.struct("context", "first", "last")).alias("of"), F.count(F.lit(1)).alias("n"))
        .where("n > 1").select(F.explode("of").alias("w")).select("w.*")
    )
    # All windows of a context hold its anchor, so together they cover one stretch.
    repeated = windows.where("window is null").select("context", "first", "last").union(across).groupBy("context").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    span = F.struct((F.col("at") - F.col("last")).alias("start"), (F.col("at") - F.col("first") + length).alias("end"))
    return found.select("_id", "_row", "at", "context").join(repeated, "context").groupBy("_id", "_row").agg(F.collect_set(span).alias("spans"))


def _cut(text_at: int) -> Callable[[Batches], Batches]:
    """Joins overlapping spans and takes them out of the text."""

    def cut(batches: Batches) -> Batches:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                kept, removed = [], []
                for text, spans in zip(rows.column(text_at), rows.column(rows.num_columns - 1)):
                    data, joined = (text.as_py() or "").encode(), []
                    for span in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                        if joined and span["start"] <= joined[-1]["end"]:
                            joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                        else:
                            joined.append(span)
                    edges = [0, *(x for span in joined for x in (span["start"], span["end"])), len(data)]
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    removed.append(joined)
                spans_type = rows.schema.types[-1]
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(removed, spans_type), pa.array(kept, pa.binary())], [*rows.schema.names[:-1], "removed", "kept"])

    return cut


def drop_repeated_strings(documents: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with ``removed``, the byte spans covered by repeated strings, and ``kept``, the bytes left.

    A string of ``length`` bytes (UTF-8) is repeated if it also starts anywhere
    else in a text, the same text included.  All copies go, the first one too.
    ``kept`` is binary, as a span may begin within a character.  Null and empty
    texts, and texts shorter than ``length``, lose nothing; repeated rows are
    copies of each other.  Input columns named ``removed`` or ``kept`` are
    replaced.  An empty table stays empty.
    """
    names = [c for c in documents.columns if c.lower() not in ("removed", "kept")]
    spans = repeated_spans(documents, length, id_column, text_column)
    whole = documents.select(F.col(id_column).alias("_id"), tables.row_hash(F.col(text_column)).alias("_row"), F.struct(*names).alias("_document"))
    joined = whole.join(spans, tables.same_row(whole, spans), "left").select("_document.*", "spans")
    schema = T.StructType([*documents.select(*names).schema, *T.StructType.fromDDL("removed array<struct<start:int,end:int>>, kept binary")])
    return joined.mapInArrow(_cut(names.index(text_column)), schema)


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its bytes, those removed as repeated strings, in how many spans, the SHA-256 of the rest, and whether it has any."""
    cleaned = drop_repeated_strings(tables.read(spark, folder, "documents").select("doc_id", "text"))
    total = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        "doc_id", total.alias("n_bytes"), (total - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("has_repeats"),
    )
