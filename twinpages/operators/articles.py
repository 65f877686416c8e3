"""From raw page rows to the article table that every similarity job reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from twinpages.operators.joins import join_lookup
from twinpages.session import materialize

ARTICLE_NAMESPACE = 0
MIN_TEXT_LENGTH = 50
REDIRECT_MARKER = "#REDIRECT"
DEFAULT_SEED = 42

FILTER_REASONS = ("namespace", "no_text", "too_short", "redirect", "kept")


def _text_of(field_type, column: Column) -> Column:
    """A text value, unwrapping the ``_VALUE`` of an element read with attributes."""
    if isinstance(field_type, StructType) and "_VALUE" in field_type.fieldNames():
        column = column.getField("_VALUE")
    elif not isinstance(field_type, StringType):
        return column.try_cast("string")
    return column


def revision_text(pages: DataFrame) -> Column:
    """Text of the only revision, or of the first listed one (the oldest).

    ``revision`` may be a struct or an array of structs; anything else, or a
    missing column, is a ``ValueError``. A null or empty revision list, or a
    null text, gives null.
    """
    if "revision" not in pages.columns:
        raise ValueError(
            "page rows lack a 'revision' column; columns are: " + ", ".join(pages.columns)
        )
    rtype = pages.schema["revision"].dataType
    if isinstance(rtype, StructType):
        if "text" not in rtype.fieldNames():
            raise ValueError("revision struct has no 'text' field")
        return _text_of(rtype["text"].dataType, F.col("revision").getField("text"))
    if isinstance(rtype, ArrayType) and isinstance(rtype.elementType, StructType):
        etype = rtype.elementType
        if "text" not in etype.fieldNames():
            raise ValueError("revision structs have no 'text' field")
        first = F.try_element_at(F.col("revision"), F.lit(1))
        return _text_of(etype["text"].dataType, first.getField("text"))
    raise ValueError(f"revision must be a struct or a list of structs, not {rtype.simpleString()}")


def normalize_pages(pages: DataFrame) -> DataFrame:
    """``page_id, title, ns, text``: one row per page row, nothing dropped."""
    for name in ("id", "title"):
        if name not in pages.columns:
            raise ValueError(f"page rows lack an {name!r} column")
    ns = F.col("ns").try_cast("int") if "ns" in pages.columns else F.lit(None).cast("int")
    return pages.select(
        F.col("id").try_cast("long").alias("page_id"),
        F.col("title").try_cast("string").alias("title"),
        ns.alias("ns"),
        revision_text(pages).alias("text"),
    )


def is_in_namespace(ns: Column, namespace: int = ARTICLE_NAMESPACE) -> Column:
    return ns.isNotNull() & (ns == F.lit(namespace))


def has_min_length(text: Column, min_text_len: int = MIN_TEXT_LENGTH) -> Column:
    """Not null and at least ``min_text_len`` code points once U+0020 spaces are trimmed."""
    return text.isNotNull() & (F.length(F.trim(text)) >= F.lit(min_text_len))


def is_redirect_text(text: Column) -> Column:
    """Trimmed, upper-cased text starts with ``#REDIRECT``; tabs and newlines hide it."""
    return F.upper(F.trim(text)).startswith(REDIRECT_MARKER)


def namespace_filter(pages: DataFrame, article_namespace: int = ARTICLE_NAMESPACE) -> DataFrame:
    return pages.where(is_in_namespace(F.col("ns"), article_namespace))


def text_length_filter(pages: DataFrame, min_text_len: int = MIN_TEXT_LENGTH) -> DataFrame:
    return pages.where(has_min_length(F.col("text"), min_text_len))


def redirect_filter(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("text").isNotNull() & ~is_redirect_text(F.col("text")))


def pages_to_articles(
    pages: DataFrame,
    *,
    article_namespace: int = ARTICLE_NAMESPACE,
    drop_redirects: bool = True,
    min_text_len: int = MIN_TEXT_LENGTH,
) -> DataFrame:
    """Main-namespace pages with real text: ``page_id, title, text`` (text untrimmed).

    Repeated rows stay repeated; ids are not checked for uniqueness.
    """
    out = (
        normalize_pages(pages)
        .transform(lambda d: namespace_filter(d, article_namespace))
        .transform(lambda d: text_length_filter(d, min_text_len))
    )
    if drop_redirects:
        out = out.transform(redirect_filter)
    return out.select("page_id", "title", "text")


def distinct_articles(articles: DataFrame) -> DataFrame:
    """Articles made distinct on ``(page_id, title, text)``."""
    return articles.dropDuplicates(["page_id", "title", "text"])


def sample_unit(seed: int, *cols: Column) -> Column:
    """A reproducible value in [0, 1) per row, from a 64-bit hash of the seed and columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)).cast("double") / float(1 << 53)


# Identical rows that are numbered in one go.
_COPIES_AT_ONCE = 100_000


_SAME = ["__same_1", "__same_2"]


def _drawn(number: Column, fraction: float, seed: int) -> Column:
    return sample_unit(seed, *[F.col(c) for c in _SAME], number) < F.lit(float(fraction))


def _with_repeated(articles: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """``articles`` with hashes of each row, and the hashes of identical rows with the number of their ``__copies``."""
    content = [F.col(c) for c in ("page_id", "title", "text")]
    rows = articles.withColumns(dict(zip(_SAME, (F.xxhash64(*content), F.xxhash64(F.lit(seed), *content)))))
    counted = rows.groupBy(*_SAME).agg(F.count(F.lit(1)).alias("__copies"))
    return rows, materialize(counted.where("__copies > 1"), "identical-rows")


def _sample_by_hash(articles: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Single rows are judged where they are read; of identical ones a single row is moved, with their number."""
    rows, repeated = _with_repeated(articles, seed)
    single = join_lookup(rows, repeated.select(*_SAME), _SAME, "left_anti").where(_drawn(F.lit(0).cast("bigint"), fraction, seed))
    one_each = join_lookup(rows, repeated, _SAME).dropDuplicates(_SAME)
    first, last = F.col("__first"), F.least(F.col("__first") + _COPIES_AT_ONCE, F.col("__copies")) - 1
    blocks = one_each.withColumn("__first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("__copies") - 1, F.lit(_COPIES_AT_ONCE).cast("bigint"))))
    copies = blocks.withColumn("__number", F.explode(F.filter(F.sequence(first, last), lambda number: _drawn(number, fraction, seed))))
    return single.select(*articles.columns).unionByName(copies.select(*articles.columns))


def sampling_pool(articles: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """The rows that matter for samples of up to ``fraction``: ``sample_articles`` draws the same of them as of all.

    These are the single rows that the largest sample has, and all rows that come several times.
    """
    if fraction >= 1.0:
        return articles
    rows, repeated = _with_repeated(articles, seed)
    marked = join_lookup(rows, repeated, _SAME, "left")
    wanted = F.col("__copies").isNotNull() | _drawn(F.lit(0).cast("bigint"), fraction, seed)
    return marked.where(wanted).select(*articles.columns)


def sample_articles(
    articles: DataFrame,
    fraction: float,
    seed: int = DEFAULT_SEED,
    method: str = "hash",
) -> DataFrame:
    """Seeded Bernoulli sample without replacement; all rows when ``fraction >= 1``.

    ``hash`` numbers identical rows and keeps a row when a hash of ``(seed,
    page_id, title, text, number)`` falls below ``fraction``: each row is drawn
    independently, the same ones whatever the partitioning, and samples at
    smaller fractions are subsets of those at larger ones. ``bernoulli`` is
    ``DataFrame.sample``, whose rows depend on the partition layout.
    """
    if fraction >= 1.0:
        return articles
    if method == "hash":
        return _sample_by_hash(articles, fraction, seed)
    if method == "bernoulli":
        return articles.sample(withReplacement=False, fraction=fraction, seed=seed)
    raise ValueError(f"unknown sampling method {method!r}")


def ingest_outcome(article_namespace: int = ARTICLE_NAMESPACE, min_text_len: int = MIN_TEXT_LENGTH) -> Column:
    """The first ingest rule that a normalized page fails, or ``kept``."""
    text = F.col("text")
    return (
        F.when(~is_in_namespace(F.col("ns"), article_namespace), "namespace")
        .when(text.isNull(), "no_text")
        .when(~has_min_length(text, min_text_len), "too_short")
        .when(is_redirect_text(text), "redirect")
        .otherwise("kept")
    )


def ingest_filter_report(
    pages: DataFrame,
    *,
    article_namespace: int = ARTICLE_NAMESPACE,
    min_text_len: int = MIN_TEXT_LENGTH,
) -> DataFrame:
    """Rows removed by each ingest rule, counted under the first rule they fail."""
    reason = ingest_outcome(article_namespace, min_text_len)
    counts = normalize_pages(pages).groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("pages"))
    spark = pages.sparkSession
    reasons = spark.createDataFrame([(r,) for r in FILTER_REASONS], "reason string")
    return (
        F.broadcast(reasons)
        .join(counts, "reason", "left")
        .select("reason", F.coalesce(F.col("pages"), F.lit(0)).cast("long").alias("pages"))
    )
