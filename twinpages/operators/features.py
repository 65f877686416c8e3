"""Token arrays, hashed feature sets and a collision-free vocabulary encoding."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinpages.functions.hashing import DEFAULT_NUM_FEATURES, hash_tokens
from twinpages.functions.text import MIN_TOKEN_LENGTH, NON_WORD_PATTERN, regex_tokens
from twinpages.operators.joins import shuffle_join
from twinpages.session import checkpoint_root


def with_tokens(
    articles: DataFrame,
    text_col: str = "text",
    pattern: str = NON_WORD_PATTERN,
    min_token_length: int = MIN_TOKEN_LENGTH,
) -> DataFrame:
    """Append ``tokens``: lower-case regex tokens of the text, order and repeats kept."""
    return articles.withColumn("tokens", regex_tokens(F.col(text_col), pattern, min_token_length))


def featurize(
    articles: DataFrame,
    num_features: int = DEFAULT_NUM_FEATURES,
    *,
    text_col: str = "text",
    hasher: str = "murmur3",
    persist: bool = False,
) -> DataFrame:
    """Append ``tokens`` and ``features`` (sorted distinct hash buckets) to each row.

    Both steps are stateless: a row's result depends on that row only, so
    nothing is fitted. With ``persist`` the table is kept (memory, spilling to
    disk) for the later steps of a run; the caller releases it.
    """
    out = hash_tokens(with_tokens(articles, text_col), "tokens", "features", num_features, hasher)
    if persist:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return out


def dense_ids(
    values: DataFrame,
    col: str,
    out_col: str,
    num_partitions: int | None = None,
    order_cols: list[str] | None = None,
) -> DataFrame:
    """Number the distinct non-null values of ``col`` from 0 in ascending order.

    With ``order_cols`` the rows (already distinct on ``col``) are numbered
    in the order of those columns instead. Values are range-partitioned and
    sorted in parallel; each partition's offset is the count of all
    partitions before it, computed over a table with one row per partition.
    No step sees all values in one task.
    """
    spark = values.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if order_cols:
        distinct = values.select(col, *[c for c in order_cols if c != col]).where(F.col(col).isNotNull())
        order = order_cols
    else:
        distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
        order = [col]
    numbered = (
        distinct.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select(
            col,
            F.spark_partition_id().alias("__part"),
            F.monotonically_increasing_id().alias("__mono"),
        )
        .checkpoint()
    )
    sizes = numbered.groupBy("__part").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mono").alias("__first")
    )
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__part", "__first", F.coalesce(F.col("__offset"), F.lit(0)).alias("__offset"))
    return numbered.join(F.broadcast(offsets), "__part").select(
        col, (F.col("__offset") + F.col("__mono") - F.col("__first")).alias(out_col)
    )


def vocabulary(tokenized: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """``token, token_id``: distinct tokens numbered densely from 0 in code point order."""
    tokens = tokenized.select(F.explode(F.array_distinct(F.col(tokens_col))).alias("token"))
    return dense_ids(tokens, "token", "token_id")


def vocabulary_encode(
    tokenized: DataFrame,
    vocab: DataFrame,
    id_cols: tuple[str, ...] = ("page_id", "title"),
    tokens_col: str = "tokens",
) -> DataFrame:
    """Each row's sorted distinct vocabulary ids, so set distances see no collisions.

    Rows without tokens keep an empty array; repeated rows stay repeated.
    """
    docs = tokenized.select(*id_cols, tokens_col).withColumn("__doc", F.monotonically_increasing_id()).checkpoint()
    exploded = docs.select("__doc", F.explode(F.array_distinct(F.col(tokens_col))).alias("token"))
    encoded = (
        shuffle_join(exploded, vocab, "token")
        .groupBy("__doc")
        .agg(F.array_sort(F.collect_list("token_id")).alias("token_ids"))
    )
    out = shuffle_join(docs.select(*id_cols, "__doc"), encoded, "__doc", "left").withColumn(
        "token_ids", F.coalesce(F.col("token_ids"), F.array().cast("array<bigint>"))
    )
    return out.select(*id_cols, "token_ids")


def encode_sets(
    rows: DataFrame,
    set_col: str,
    out_col: str,
    key_cols: list[str],
    by_frequency: bool = False,
) -> DataFrame:
    """Replace a string-set column by the sorted ids of a dense vocabulary of its values.

    Distinct values get distinct ids, so set sizes, intersections and
    Jaccard scores are unchanged, while set operations run on integers.
    With ``by_frequency`` ids follow ascending document frequency (ties by
    value), so each encoded set lists its rarest values first, the order
    prefix filtering needs. Rows are identified by ``key_cols`` and a
    content key of the set; empty sets stay empty.
    """
    from twinpages.operators.set_groups import content_key

    keyed = rows.select(*key_cols, set_col).withColumn(
        "__row", content_key(F.col(set_col), *[F.col(c) for c in key_cols])
    )
    exploded = keyed.select("__row", F.explode(set_col).alias("token"))
    if by_frequency:
        stats = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("__df"))
        vocab = dense_ids(stats, "token", "token_id", order_cols=["__df", "token"])
    else:
        vocab = dense_ids(exploded, "token", "token_id")
    encoded = (
        shuffle_join(exploded, vocab, "token")
        .groupBy("__row")
        .agg(F.array_sort(F.collect_list("token_id")).alias(out_col))
    )
    out = shuffle_join(keyed.select("__row", *key_cols), encoded, "__row", "left")
    return out.select(
        *key_cols, F.coalesce(F.col(out_col), F.array().cast("array<bigint>")).alias(out_col)
    )


def untokenizable_articles(articles: DataFrame) -> DataFrame:
    """Distinct articles whose text yields no token; they can never be compared."""
    return (
        with_tokens(articles)
        .where(F.size("tokens") == 0)
        .select("page_id", "title", F.sha2(F.col("text"), 256).alias("__digest"), F.length("text").alias("chars"))
        .dropDuplicates(["page_id", "title", "__digest"])
        .drop("__digest")
    )
