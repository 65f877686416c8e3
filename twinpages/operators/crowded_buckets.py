"""Similar sets of each bucket, where buckets are crowded with unlike ones.

The sets of a bucket are told apart by parity bits: a bit says whether an odd
number of the set's elements hash to it, so each bit that differs stands for an
element that only one of the sets has. The pairs to compare grow with the square
of a bucket's sets. A join would go through them one by one; here a task takes
some buckets and compares a set with all smaller ones of its bucket at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.operators.set_groups import hot_groups, paired_slices
from twinpages.session import materialize

# Rows that a task holds at a time, about, and pairs that it compares with them.
BLOCK_ROWS = 20_000
BLOCK_PAIRS = 5_000_000
# Blocks of a task, to even out large and small ones.
TASK_BLOCKS = 4


def parity_words(size: Column) -> Column:
    """64-bit words of parity bits for a set of a size: a power of two with 1.5 bits for each element, 4 at least."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(size * 1.5 / 64, F.lit(4))))).cast("int")


def _similar_rows(similarity: float, bucket_cols: list[str]):
    """A function giving the keys of every two rows of a bucket whose sizes and parity bits allow the similarity."""
    most = (1.0 - similarity) / (1.0 + similarity)

    def by_width(sketches: list[bytes]) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
        """The words of each row, and for each number of words the places and columns of the rows with as many or more.

        Halves laid over each other are parity bits again, so longer sketches are folded.
        """
        widths = np.array([len(s) // 8 for s in sketches])
        columns, width = {}, widths.max()
        rows, bits = np.empty(0, np.int64), np.empty((0, 2 * width), np.uint64)
        while width >= widths.min():
            own = np.flatnonzero(widths == width)
            own_bits = np.frombuffer(b"".join(sketches[i] for i in own), np.uint64).reshape(-1, width)
            rows, bits = np.concatenate([rows, own]), np.concatenate([bits[:, :width] ^ bits[:, width:], own_bits])
            order = np.argsort(rows)
            rows, bits = rows[order], bits[order]
            places = np.zeros(len(sketches), np.int64)
            places[rows] = np.arange(len(rows))
            columns[width] = places, np.ascontiguousarray(bits.T)
            width //= 2
        return widths, columns

    def pairs(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in (*bucket_cols, "__size")]).combine_chunks()
        sizes, slices = table["__size"].to_numpy(), table["__slice"].to_numpy()
        one_slice = table["__low"].to_numpy() == table["__high"].to_numpy()
        buckets = np.stack([table[c].to_numpy() for c in bucket_cols])
        starts = [0, *(np.flatnonzero((buckets[:, 1:] != buckets[:, :-1]).any(axis=0)) + 1), len(sizes)]
        # Rows before this one are of another bucket or too small.
        first = np.concatenate([a + np.searchsorted(sizes[a:b], similarity * sizes[a:b]) for a, b in zip(starts, starts[1:])])
        widths, columns = by_width(table["__parity"].to_pylist())
        found_x, found_y = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for x in np.flatnonzero(first < np.arange(len(sizes))):
            start = first[x]
            places, bits = columns[widths[start]]
            a, b = places[start], places[x]
            differing = np.bitwise_count(bits[:, a:b] ^ bits[:, b : b + 1]).sum(axis=0, dtype=np.uint32)
            near = np.flatnonzero(differing <= most * 2 * sizes[x] + 1e-6)
            if len(near):
                allowed = most * (sizes[x] + sizes[start + near]) + 1e-6
                near = near[differing[near] <= allowed] + start
                near = near[one_slice[x] | (slices[near] != slices[x])]
                found_x.append(np.full(len(near), x))
                found_y.append(near)
        x, y = np.concatenate(found_x), np.concatenate(found_y)
        return pa.table({"x": table["key"].take(x), "y": table["key"].take(y)})

    return pairs


def similar_in_buckets(rows: DataFrame, bucket_cols: list[str], min_similarity: float) -> DataFrame:
    """``key_a, key_b`` with ``key_a < key_b`` of rows that share a bucket and may have the similarity.

    ``rows`` has ``key``, the whole numbers ``bucket_cols``, the set's ``__size`` and its
    ``__parity`` bits. A pair is given once for each bucket. Slices of a very large
    bucket are compared two by two.
    """
    rows = materialize(rows.select("key", *bucket_cols, "__size", "__parity"), "bucket-rows")
    n = F.count(F.lit(1))
    total, pairs = rows.groupBy(*bucket_cols).agg(n.alias("n")).agg(F.sum("n"), F.sum(F.col("n").cast("double") * F.col("n") / 2)).first()
    blocks = 1 + int((total or 0) / BLOCK_ROWS + (pairs or 0) / BLOCK_PAIRS)
    sliced = paired_slices(rows, hot_groups(rows, bucket_cols), bucket_cols, ["key"])
    block = F.pmod(F.xxhash64(*bucket_cols, "__low", "__high"), F.lit(blocks)).alias("__block")
    # The number of tasks follows from the pairs: by bytes, few tasks would get all of them.
    placed = sliced.select(block, "key", *bucket_cols, "__low", "__high", "__slice", "__size", "__parity")
    placed = placed.repartition(-(-blocks // TASK_BLOCKS), "__block")
    key_type = rows.schema["key"].dataType.simpleString()
    found = placed.groupBy("__block").applyInArrow(
        _similar_rows(min_similarity, [*bucket_cols, "__low", "__high"]), f"x {key_type}, y {key_type}"
    )
    return found.select(F.least("x", "y").alias("key_a"), F.greatest("x", "y").alias("key_b"))
