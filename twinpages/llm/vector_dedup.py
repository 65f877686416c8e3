"""Near-duplicate embedding vectors by random-hyperplane hashing.

A hash bit says on which side of a random plane through the origin a vector
lies; two vectors get the same bit with a chance of one minus their angle over
pi. Several tables of such bits bring nearly all close vectors together in some
bucket, where their cosine is computed exactly.

A bucket compares its vectors by matrix products and reports sums: how many
vectors each one is linked with, and one member that stands for those it hangs
together with. Pairs are never listed, so a dense group of near copies gives as
many rows as it has vectors. Buckets are cut into slices that are compared two
by two, which bounds what one comparison holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import acos, ceil, log, log2, pi

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinpages.operators.components import connected_components
from twinpages.operators.joins import shuffle_join
from twinpages.operators.set_groups import content_key
from twinpages.session import materialize

#: Vectors of a bucket in a slice; two slices are compared at a time.
SLICE_ROWS = 500
#: Chance that a pair of vectors just at the least cosine shares no bucket.
MISS_CHANCE = 0.001
#: Hash bits beyond the number that would give each vector a bucket of its own, if all were spread evenly.
SPARE_BITS = 4


def plan_tables(vectors: int, min_cosine: float, miss_chance: float = MISS_CHANCE) -> tuple[int, int]:
    """Bits of a table and number of tables for so many vectors."""
    bits = min(ceil(log2(max(vectors, 2))) + SPARE_BITS, 62)
    together = (1 - acos(min_cosine) / pi) ** bits
    return bits, 1 if together == 1 else ceil(log(miss_chance) / log(1 - together))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as rows of length one."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _hash_vectors(bits: int, tables: int, seed: int):
    """A function that appends each vector's code in every table."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vectors = batch.column("vector")
            widths = vectors.value_lengths().to_numpy()
            codes = np.zeros((len(batch), tables), np.int64)
            for width in np.unique(widths).tolist():
                if width not in planes:
                    planes[width] = np.random.default_rng([seed, width]).standard_normal((width, tables * bits))
                alike = np.flatnonzero(widths == width)
                for at in np.array_split(alike, ceil(len(alike) / 1000)):
                    above = _matrix(vectors.take(pa.array(at))) @ planes[width] > 0
                    codes[at] = above.reshape(len(at), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
            limits = pa.array(np.arange(len(batch) + 1) * tables, pa.int32())
            lists = pa.ListArray.from_arrays(limits, pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "codes"])

    return hashed


def _joined(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one that the links ``i - j`` lead to."""
    root = np.arange(n)
    while True:
        low, before = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(root, i, low)
        np.minimum.at(root, j, low)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _compare(min_cosine: float):
    """A function that compares the vectors of each block, whose rows stand together."""

    def block_links(rows: pa.Table) -> pa.RecordBatch | None:
        unit = _matrix(rows["vector"].combine_chunks())
        close = np.triu(unit @ unit.T >= min_cosine, 1)
        if rows["low"][0] != rows["high"][0]:
            part = rows["part"].to_numpy()
            close &= part[:, None] != part
        i, j = np.nonzero(close)
        if not len(i):
            return None
        table = rows["table"][0].as_py()
        if table:  # a pair counts in the first table that brings it together
            codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(unit), -1)[:, :table]
            cuts = range(0, len(i), 1 << 15)
            new = np.concatenate([~(codes[i[c : c + (1 << 15)]] == codes[j[c : c + (1 << 15)]]).any(axis=1) for c in cuts])
            i, j = i[new], j[new]
            if not len(i):
                return None
        copies = rows["copies"].to_numpy()
        links = np.bincount(i, copies[j], len(unit)) + np.bincount(j, copies[i], len(unit))
        found, node = np.flatnonzero(links), rows["node"].to_numpy()
        values = [node[found], links[found].astype(np.int64), node[_joined(len(unit), i, j)[found]]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["node", "links", "root"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            rows = pa.table(batch) if held is None else pa.concat_tables([held, pa.table(batch)])
            keys = np.stack([rows[c].to_numpy() for c in ("table", "width", "code", "low", "high")])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()] if len(rows) else [0]
            rows = rows.combine_chunks()
            for start, stop in zip(starts[:-1], starts[1:], strict=True):
                if (found := block_links(rows.slice(start, stop - start))) is not None:
                    yield found
            held = rows.slice(starts[-1])
        if held is not None and len(held) and (found := block_links(held)) is not None:
            yield found

    return compare


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, vector_col: str = "embedding", id_col: str = "vec_id", seed: int = 42
) -> DataFrame:
    """Links and component of every vector, where a link is a cosine of at least ``min_cosine``.

    Returns the id column, ``n_links`` (other rows linked with this one),
    ``component_id`` (the smallest id that links lead to, its own included) and
    ``kept`` (whether the row bears that id), one row for each input row. No
    link is below the least cosine; a pair just at it is missed with a chance of
    ``MISS_CHANCE``, closer ones far less often, equal vectors never. Vectors
    that are null, empty or zero or that hold a null, NaN or infinite component
    have no links, nor have vectors of different lengths. Repeated rows are
    linked like any other; a null id never names a component that has others.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).withColumn("usable", F.coalesce(usable, F.lit(False)))
    named = rows.withColumn("same", F.when(F.col("usable"), content_key(F.col("vector"))))
    classes = named.where("usable").groupBy("same").agg(F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    classes = materialize(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")

    bits, tables = plan_tables(classes.count(), min_cosine)
    vector_type = classes.schema["vector"].dataType.simpleString()
    hashed = classes.select("node", "copies", "vector").mapInArrow(
        _hash_vectors(bits, tables, seed), f"node bigint, copies bigint, vector {vector_type}, codes array<bigint>"
    )
    hashed = materialize(hashed, "vector-codes")
    bucket = ["table", "width", "code"]
    coded = hashed.select("node", F.size("vector").alias("width"), F.posexplode("codes").alias("table", "code"))
    shared = coded.groupBy(*bucket).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sliced = shuffle_join(coded, shared.select(*bucket, F.ceil(F.col("n") / SLICE_ROWS).alias("slices")), bucket)
    sliced = sliced.withColumn("part", F.pmod(F.xxhash64("node"), F.col("slices")))
    sliced = sliced.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)))
    blocks = sliced.select("node", *bucket, "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    block = [*bucket, "low", "high"]
    filled = shuffle_join(blocks, hashed, "node").repartition(*block).sortWithinPartitions(*block)
    links = materialize(filled.mapInArrow(_compare(min_cosine), "node bigint, links bigint, root bigint"), "vector-links")

    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(links.select("node", "root"), "node", "root")
    joined = shuffle_join(shuffle_join(classes.drop("vector"), counts, "node", "left"), components, "node", "left")
    joined = materialize(joined.withColumn("component", F.coalesce("component", "node")), "vector-components")
    names = materialize(joined.groupBy("component").agg(F.min("first_id").alias("component_id")), "vector-names")
    found = shuffle_join(joined, names, "component").select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    out = shuffle_join(named.select("id", "same"), found, "same", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
