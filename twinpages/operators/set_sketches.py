"""Candidates of an exact similarity join, by comparing short sketches of all sets of like size.

A sketch says for each of its bits whether an odd number of the set's elements
hash to it. Each bit that differs between two sketches stands for an element
that only one of the sets has, and two sets with Jaccard similarity ``s`` have
at most ``(1 - s) / (1 + s) * (na + nb)`` of those. So no similar pair is lost,
and unlike sets, which differ in many more bits, are told apart without
fetching them.

Sets are split into classes by size, and classes into slices of a few MB. Two
slices that can hold similar sets form a block, and tasks compare blocks. What
is written grows with the sets, whatever words they have in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from twinpages.operators.joins import join_lookup
from twinpages.session import materialize

# Bytes of sketches in a slice; a task holds two slices at a time.
SLICE_BYTES = 3 << 20
# Blocks of a task, to even out large and small ones.
TASK_BLOCKS = 2
# Classes are at least this wide, so that high similarities don't make very many of them.
LEAST_CLASS_RATIO = 1.2


@F.pandas_udf(BinaryType())
def parity_sketch(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Parity bits of each row's element hashes in the given number of 64-bit words."""
    for hashes, words in parts:
        yield pd.Series([
            np.packbits((np.bincount(h % (64 * w), minlength=64 * w) & 1).astype(np.uint8)).tobytes()
            for h, w in zip(hashes, words)
        ])


def element_hashes(set_col: str) -> Column:
    """Hashes of a set's elements from 0, as ``parity_sketch`` takes them."""
    return F.transform(set_col, lambda e: F.xxhash64(e).bitwiseAND(F.lit((1 << 63) - 1)))


def _block_pairs(similarity: float):
    """A function giving the pairs of a larger and a smaller set of a block whose sketches allow the similarity."""
    most = (1.0 - similarity) / (1.0 + similarity)

    def columns(table: pa.Table):
        table = table.sort_by("n").combine_chunks()
        keys = np.stack([table["h1"].to_numpy(), table["h2"].to_numpy()], axis=1)
        bits = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(table), -1)
        return keys, table["n"].to_numpy(), bits

    def pairs(larger: pa.Table, smaller: pa.Table) -> pa.Table:
        found_x, found_y = [np.empty((0, 2), np.int64)], [np.empty((0, 2), np.int64)]
        if len(larger) and len(smaller):
            (keys_x, n_x, bits_x), (keys_y, n_y, bits_y) = columns(larger), columns(smaller)
            by_word = np.ascontiguousarray(bits_y.T)
            half = (len(by_word) + 1) // 2
            starts = np.searchsorted(n_y, similarity * n_x)
            ends = np.searchsorted(n_y, n_x, side="right")
            for key, n, bits, start, end in zip(keys_x, n_x, bits_x, starts, ends):
                allowed = most * (n + n_y[start:end]) + 1e-6
                differing = np.zeros(end - start, np.uint32)
                for word in range(half):
                    differing += np.bitwise_count(by_word[word, start:end] ^ bits[word])
                near = np.flatnonzero(differing <= allowed)
                if not len(near):
                    continue
                rest = np.bitwise_count(bits_y[start + near, half:] ^ bits[half:]).sum(axis=1, dtype=np.uint32)
                near = near[differing[near] + rest <= allowed[near]] + start
                # Sets of one size meet twice, and each meets itself.
                y = keys_y[near]
                before = (y[:, 0] < key[0]) | ((y[:, 0] == key[0]) & (y[:, 1] < key[1]))
                y = y[(n_y[near] < n) | before]
                found_x.append(np.broadcast_to(key, y.shape))
                found_y.append(y)
        x, y = np.concatenate(found_x), np.concatenate(found_y)
        return pa.table({"x1": x[:, 0], "x2": x[:, 1], "y1": y[:, 0], "y2": y[:, 1]})

    return pairs


def sketch_candidates(sets: DataFrame, min_similarity: float, set_col: str, scope_cols: tuple[str, ...] = ()) -> DataFrame:
    """``key_a, key_b`` of every two non-empty sets of a scope that may have the similarity, which is above 0; no pair twice."""
    step = math.log(max(1.0 / min_similarity, LEAST_CLASS_RATIO))
    n = F.size(set_col)
    # Sketches of two neighbouring classes are compared, so the words of each are kept for both.
    sized = sets.where(n > 0).select("set_key", *scope_cols, n.alias("n"), F.floor(F.log(n) / step).cast("int").alias("class"), set_col)
    counts = materialize(sized.groupBy(*scope_cols, "class").agg(F.count(F.lit(1)).alias("rows")), "set-classes")

    def words(larger_class):
        """Words for sets of up to the largest size of a class: 2 / s bits for each element."""
        return F.ceil(F.exp((larger_class + 1) * step) * (2.0 / min_similarity) / 64).cast("int")

    slices = F.ceil(F.col("rows") * (8 * words(F.col("class") + 1) + 32) / SLICE_BYTES).cast("int")
    parts = counts.select(*scope_cols, "class", slices.alias("slices"), F.explode(F.sequence(F.lit(0), slices - 1)).alias("slice"))
    larger = parts.select(*scope_cols, F.col("class").alias("class_x"), F.col("slice").alias("slice_x"), F.explode(F.array(F.col("class"), F.col("class") - 1)).alias("class_y"))
    smaller = parts.select(*scope_cols, F.col("class").alias("class_y"), F.col("slice").alias("slice_y"))
    blocks = join_lookup(larger, smaller, [*scope_cols, "class_y"]).withColumn("block", F.monotonically_increasing_id())
    blocks = materialize(blocks, "set-blocks")
    # Comparing takes far longer than moving sketches: by bytes, few tasks would get all blocks.
    tasks = 1 + blocks.count() // TASK_BLOCKS

    hashes = element_hashes(set_col)
    in_slices = join_lookup(sized, counts.select(*scope_cols, "class", slices.alias("slices")), [*scope_cols, "class"])
    in_slices = in_slices.withColumn("slice", F.pmod(F.xxhash64("set_key"), F.col("slices")).cast("int"))
    sketched = in_slices.select(
        F.col("set_key.h1").alias("h1"), F.col("set_key.h2").alias("h2"), *scope_cols, "n", "class", "slice",
        parity_sketch(hashes, words(F.col("class"))).alias("own"), parity_sketch(hashes, words(F.col("class") + 1)).alias("next"),
    )
    sketched = materialize(sketched, "set-sketches")

    def side(name: str, sketch):
        placed = blocks.select(*scope_cols, F.col(f"class_{name}").alias("class"), F.col(f"slice_{name}").alias("slice"), (F.col("class_x") == F.col("class_y")).alias("same"), "block")
        rows = join_lookup(sketched, placed, [*scope_cols, "class", "slice"])
        # Aliases tell the columns of the two sides apart, which come from one table.
        return rows.select(*[F.col(c).alias(c) for c in ("block", "h1", "h2", "n")], sketch.alias("sketch")).repartition(tasks, "block").groupBy("block")

    smaller_rows = side("y", F.when(F.col("same"), F.col("own")).otherwise(F.col("next")))
    found = side("x", F.col("own")).cogroup(smaller_rows).applyInArrow(
        _block_pairs(min_similarity), "x1 bigint, x2 bigint, y1 bigint, y2 bigint"
    )
    x, y = (F.struct(F.col(f"{c}1").alias("h1"), F.col(f"{c}2").alias("h2")) for c in "xy")
    return found.select(F.least(x, y).alias("key_a"), F.greatest(x, y).alias("key_b"))
