"""Feature hashing of token arrays and recovery of index sets from vectors."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_NUM_FEATURES = 1 << 18
OFFERED_WIDTHS = (1 << 16, 1 << 17, 1 << 18, 1 << 19)


def hash_tokens(
    df: DataFrame,
    tokens_col: str = "tokens",
    out_col: str = "features",
    num_features: int = DEFAULT_NUM_FEATURES,
    hasher: str = "murmur3",
) -> DataFrame:
    """Append the sorted, distinct hash buckets of each token array.

    ``murmur3`` is 32-bit Murmur3 x86 with seed 42 over the UTF-8 bytes, taken
    modulo ``num_features`` (Spark ML's ``HashingTF``, run on the JVM);
    ``md5`` uses the first 32 bits of the MD5 digest, which other engines can
    reproduce. Presence is recorded, not counts.
    """
    if hasher == "murmur3":
        tmp = f"__{out_col}_vector"
        hashed = HashingTF(
            inputCol=tokens_col, outputCol=tmp, numFeatures=num_features, binary=True
        ).transform(df.withColumn(tokens_col, F.coalesce(F.col(tokens_col), F.array().cast("array<string>"))))
        return hashed.withColumn(out_col, sparse_indices(F.col(tmp))).drop(tmp)
    if hasher == "md5":
        return df.withColumn(out_col, portable_buckets(F.col(tokens_col), num_features))
    raise ValueError(f"unknown hasher {hasher!r}; use 'murmur3' or 'md5'")


def portable_buckets(tokens: Column, num_features: int) -> Column:
    """Buckets from the first 8 hex digits of MD5, modulo ``num_features``."""

    def bucket(t: Column) -> Column:
        digest = F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("long")
        return F.pmod(digest, F.lit(num_features)).cast("int")

    return F.array_sort(F.array_distinct(F.transform(tokens, bucket)))


def narrow_width(features: Column, width: int) -> Column:
    """Buckets of a narrower power-of-two width from those of a wider one.

    For widths that divide the original, ``h mod w == (h mod W) mod w``, so a
    single hashing pass at the widest width serves every narrower one.
    """
    return F.array_sort(F.array_distinct(F.transform(features, lambda i: F.pmod(i, F.lit(width)))))


def sparse_indices(vector: Column) -> Column:
    """Index set of a vector column: stored indices of a sparse vector, the
    positions of non-zero values of a dense one. Dense vectors are never
    expanded beyond their own values array."""
    raw = F.unwrap_udt(vector)
    dense_positions = F.array_compact(
        F.transform(raw["values"], lambda v, i: F.when(v != F.lit(0.0), i))
    )
    return (
        F.when(raw["type"] == 0, raw["indices"])
        .when(raw["type"] == 1, dense_positions)
        .when(raw.isNotNull(), F.raise_error(F.lit("unsupported vector encoding")))
    )


def vector_indices(df: DataFrame, vector_col: str, out_col: str = "indices") -> DataFrame:
    """Append the index set of a Spark ML vector column; other types are a TypeError."""
    dtype = df.schema[vector_col].dataType
    if not isinstance(dtype, VectorUDT):
        raise TypeError(f"column {vector_col!r} is {dtype.simpleString()}, not a vector")
    return df.withColumn(out_col, sparse_indices(F.col(vector_col)))
