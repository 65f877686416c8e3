"""Jaccard scores of two sorted, distinct arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def overlap_size(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b))


def jaccard_similarity(a: Column, b: Column) -> Column:
    """Intersection over union; 1.0 for two empty sets, null if either is null."""
    inter = overlap_size(a, b)
    union = F.size(a) + F.size(b) - inter
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(union == 0, F.lit(1.0))
        .otherwise(inter.cast("double") / union.cast("double"))
    )


def jaccard_distance(a: Column, b: Column) -> Column:
    """``1.0 - similarity`` in double arithmetic (7 of 10 gives 0.30000000000000004)."""
    return F.lit(1.0) - jaccard_similarity(a, b)
