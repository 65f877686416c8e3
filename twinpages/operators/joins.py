"""Join helpers that keep data-sized sides out of broadcasts.

Spark's planner estimates an array column at a few bytes, so a side holding
feature arrays or exploded rows can look small enough to broadcast while
being as large as the corpus. Joins whose sides grow with the data are
therefore hinted as sort-merge joins (shuffled on the key, spilling to disk
when needed); broadcasts are reserved for tables bounded by construction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def shuffle_join(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """``left.join(right, on, how)`` planned as a shuffled sort-merge join."""
    return left.hint("merge").join(right, on, how)


#: A table of up to this many bytes is sent to every executor; a larger one is joined by a shuffle.
BROADCAST_BYTES = 16 << 20


def row_bytes(table: DataFrame) -> Column:
    """Bytes that a row takes in a broadcast table: 16 for itself, 8 for each value, and what strings and arrays hold."""
    width = F.lit(16 + 8 * len(table.columns)).cast("bigint")
    for name, kind in table.dtypes:
        if kind in ("string", "binary"):
            width += F.coalesce(F.octet_length(name), F.lit(0))
        elif kind.startswith(("array", "map", "struct")):
            width += F.coalesce(F.octet_length(F.to_json(F.struct(name))), F.lit(0))
    return width


def join_lookup(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined to a ``table`` of narrow rows, where null keys match null keys.

    The table is measured, so it should be read from storage. A small one is
    broadcast and the rows stay where they are. Beyond that both sides are
    shuffled, and adaptive execution splits the partitions of hot keys.
    """
    small = (table.agg(F.sum(row_bytes(table))).first()[0] or 0) <= BROADCAST_BYTES
    named = table.withColumnsRenamed({k: f"__lookup_{k}" for k in keys})
    matches = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"__lookup_{k}")) for k in keys))
    joined = rows.join(F.broadcast(named) if small else named, matches, how)
    return joined.drop(*[f"__lookup_{k}" for k in keys])
