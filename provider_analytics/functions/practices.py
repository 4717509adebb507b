"""Practice size buckets as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from provider_analytics.schema import SIZE_BUCKETS


def bucket_test(size: Column, low: int, high: int | None) -> Column:
    """True when a size lies in [low, high] (no upper end when high is None)."""
    test = size >= F.lit(low)
    if high is not None:
        test = test & (size <= F.lit(high))
    return test


def size_bucket(size: Column, buckets=SIZE_BUCKETS) -> Column:
    """Bucket label of a practice size (``sole``, ``small``, ``medium``, ``large``)."""
    expr = None
    for label, low, high in buckets:
        expr = F.when(bucket_test(size, low, high), F.lit(label)) if expr is None else expr.when(
            bucket_test(size, low, high), F.lit(label)
        )
    return expr
