"""Finding the rows that have certain keys without moving the others.

A bit table of fixed size holds the wanted keys' leading bits.  Each task drops
the rows that it rules out; an exact join settles the few that pass by accident.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 24


def key_filter(keys: DataFrame) -> Broadcast:
    """A broadcast table of 2 MiB that the 64-bit hashes in ``keys`` (one column) pass."""
    bits = np.zeros(1 << FILTER_BITS, dtype=bool)
    used = keys.toDF("key").select(F.shiftrightunsigned("key", 64 - FILTER_BITS).cast("int").alias("bit")).distinct()
    bits[used.toArrow().column(0).to_numpy()] = True
    return keys.sparkSession.sparkContext.broadcast(np.packbits(bits).tobytes())


def passes(keys: np.ndarray, table: bytes) -> np.ndarray:
    at = keys >> np.uint64(64 - FILTER_BITS)
    return (np.frombuffer(table, np.uint8)[at >> np.uint64(3)] >> (7 - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1


def picked(wanted: Broadcast, others: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows whose key, in the first column, passes the filter, or all ``others``."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(passes(batch.column(0).to_numpy().view(np.uint64), wanted.value) != others))

    return pick
