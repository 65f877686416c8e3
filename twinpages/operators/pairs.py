"""Reports over pair tables: canonical keys, scores, confusion and summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinpages.functions.jaccard import jaccard_distance, jaccard_similarity
from twinpages.functions.text import whitespace_words
from twinpages.operators.joins import join_lookup, shuffle_join

SURROUNDING_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"
DEFAULT_TOP_K = 100


def normalized_status(status: Column) -> Column:
    """Status with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(status, SURROUNDING_SPACE, ""))


def reported_pairs(reports: DataFrame) -> DataFrame:
    """Reports naming two different pages, as ``page_id_a = min``, ``page_id_b = max``."""
    return reports.where(
        F.col("page_b").isNotNull() & (F.col("page_a") != F.col("page_b"))
    ).select(
        "*",
        F.least("page_a", "page_b").alias("page_id_a"),
        F.greatest("page_a", "page_b").alias("page_id_b"),
    )


def smallest_titles(pages: DataFrame, id_col: str = "id", title_col: str = "title") -> DataFrame:
    """``page_id, title``: the smallest non-null title per page id."""
    return pages.groupBy(F.col(id_col).alias("page_id")).agg(F.min(title_col).alias("title"))


def canonical_pairs(reports: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per unordered reported pair with its report count and titles."""
    counted = reported_pairs(reports).groupBy("page_id_a", "page_id_b").agg(
        F.count(F.lit(1)).alias("reports")
    )
    titles = smallest_titles(pages)
    ta = titles.select(F.col("page_id").alias("page_id_a"), F.col("title").alias("title_a"))
    tb = titles.select(F.col("page_id").alias("page_id_b"), F.col("title").alias("title_b"))
    return (
        counted.join(ta, "page_id_a", "left")
        .join(tb, "page_id_b", "left")
        .select("page_id_a", "title_a", "page_id_b", "title_b", "reports")
    )


def merged_pairs(reports: DataFrame) -> DataFrame:
    """Distinct unordered pairs that editors merged."""
    return (
        reported_pairs(reports)
        .where(normalized_status(F.col("status")) == "merged")
        .select("page_id_a", "page_id_b")
        .distinct()
    )


def _rows_of(rows: DataFrame, side: str, report_col: str, cols: list[str]) -> DataFrame:
    return rows.select(
        F.col("page_id").alias(report_col), *[F.col(c).alias(f"{c}_{side}") for c in cols]
    )


def reported_articles(articles: DataFrame, reports: DataFrame) -> DataFrame:
    """The rows of ``articles`` that a report names, kept before their texts are worked on."""
    ids = reports.select(F.explode(F.array("page_a", "page_b")).alias("page_id")).where(F.col("page_id").isNotNull()).distinct()
    return join_lookup(articles, ids, ["page_id"], "left_semi")


def jaccard_scores(reports: DataFrame, featurized: DataFrame) -> DataFrame:
    """Hashed-set similarity and distance for each report and matched pair of article rows."""
    base = reports.where(F.col("page_b").isNotNull()).select("report_id", "page_a", "page_b")
    a = _rows_of(featurized, "a", "page_a", ["features"])
    b = _rows_of(featurized, "b", "page_b", ["features"])
    joined = shuffle_join(shuffle_join(base, a, "page_a"), b, "page_b")
    return joined.select(
        "report_id",
        "page_a",
        "page_b",
        jaccard_similarity(F.col("features_a"), F.col("features_b")).alias("similarity"),
        jaccard_distance(F.col("features_a"), F.col("features_b")).alias("distance"),
    )


def word_overlap_columns(a: Column, b: Column) -> list[Column]:
    """Both word sets, their intersection and union (sorted), overlap size and scores."""
    common = F.array_sort(F.array_intersect(a, b))
    union = F.array_sort(F.array_union(a, b))
    similarity = F.when(F.size(union) == 0, F.lit(1.0)).otherwise(
        F.size(common).cast("double") / F.size(union).cast("double")
    )
    return [
        a.alias("words_a"),
        b.alias("words_b"),
        common.alias("common"),
        union.alias("union_words"),
        F.size(common).cast("long").alias("n_common"),
        similarity.alias("similarity"),
        (F.lit(1.0) - similarity).alias("distance"),
    ]


def pair_overlap(reports: DataFrame, articles: DataFrame) -> DataFrame:
    """Whitespace-word overlap of each report and matched pair of article rows."""
    words = articles.select("page_id", whitespace_words(F.col("text")).alias("words"))
    base = reports.where(F.col("page_b").isNotNull()).select("report_id", "page_a", "page_b")
    joined = shuffle_join(
        shuffle_join(base, _rows_of(words, "a", "page_a", ["words"]), "page_a"),
        _rows_of(words, "b", "page_b", ["words"]),
        "page_b",
    )
    return joined.select(
        "report_id", "page_a", "page_b", *word_overlap_columns(F.col("words_a"), F.col("words_b"))
    )


def pair_keys(pairs: DataFrame) -> DataFrame:
    """Distinct ``(page_id_a, page_id_b)`` of a pair table."""
    return pairs.select("page_id_a", "page_id_b").distinct()


def pair_confusion(found: DataFrame, truth: DataFrame) -> DataFrame:
    """Label each pair of either table ``tp`` (both), ``fp`` (found only) or ``fn`` (truth only)."""
    f = found.select("page_id_a", "page_id_b").distinct().withColumn("__found", F.lit(True))
    t = truth.select("page_id_a", "page_id_b").distinct().withColumn("__true", F.lit(True))
    both = f.join(t, ["page_id_a", "page_id_b"], "full_outer")
    label = (
        F.when(F.col("__found") & F.col("__true"), "tp")
        .when(F.col("__found"), "fp")
        .otherwise("fn")
    )
    return both.select("page_id_a", "page_id_b", label.alias("label"))


def metrics_from_counts(tp: Column, fp: Column, fn: Column) -> list[Column]:
    """Precision, recall and F1, all null when nothing was found."""
    nothing_found = (tp + fp) == 0
    precision = F.when(nothing_found, None).otherwise(tp.cast("double") / (tp + fp))
    recall = F.when(nothing_found, None).when((tp + fn) == 0, 0.0).otherwise(
        tp.cast("double") / (tp + fn)
    )
    f1 = F.when(nothing_found, None).when((precision + recall) == 0, 0.0).otherwise(
        2 * precision * recall / (precision + recall)
    )
    return [precision.alias("precision"), recall.alias("recall"), f1.alias("f1")]


def confusion_counts(confusion: DataFrame) -> DataFrame:
    """One row: ``tp, fp, fn`` counts of a labelled pair table."""
    return confusion.agg(
        F.count_if(F.col("label") == "tp").alias("tp"),
        F.count_if(F.col("label") == "fp").alias("fp"),
        F.count_if(F.col("label") == "fn").alias("fn"),
    )


def precision_recall_f1(found: DataFrame, truth: DataFrame) -> DataFrame:
    """One row: ``precision, recall, f1, tp, fp, fn`` of found pairs against true pairs."""
    counts = confusion_counts(pair_confusion(found, truth))
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.select(*metrics_from_counts(tp, fp, fn), "tp", "fp", "fn")


def pair_summary(pairs: DataFrame) -> DataFrame:
    """One row: pair count, mean and minimum distance (``0, null, null`` when empty)."""
    return pairs.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("jaccardDist").alias("mean_distance"),
        F.min("jaccardDist").alias("min_distance"),
    )


PAIR_ORDER_COLUMNS = ("jaccardDist", "page_id_a", "page_id_b", "title_a", "title_b")


def pair_order() -> list[Column]:
    """Ascending distance, ties by ids then titles, nulls first."""
    return [F.col(c).asc_nulls_first() for c in PAIR_ORDER_COLUMNS]


def closest_pairs(pairs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` closest pairs with their rank; ties by ids, then titles.

    Spark plans ``orderBy + limit`` as a per-partition top-k followed by a
    merge of ``k`` rows per partition, so no task sorts the whole table.
    """
    top = pairs.orderBy(*pair_order()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*pair_order())).cast("int").alias("rank"),
        "page_id_a",
        "title_a",
        "page_id_b",
        "title_b",
        "jaccardDist",
    )


def report_verification(
    reports: DataFrame,
    pages: DataFrame,
    featurized: DataFrame,
    threshold: float = 0.3,
) -> DataFrame:
    """Each canonical reported pair with its merge outcome and smallest hashed distance."""
    canonical = canonical_pairs(reports, pages).select("page_id_a", "page_id_b", "reports")
    merged = (
        reported_pairs(reports)
        .groupBy("page_id_a", "page_id_b")
        .agg(F.max(F.coalesce(normalized_status(F.col("status")) == "merged", F.lit(False))).alias("merged"))
    )
    rows = featurized.select("page_id", "features")
    a = rows.select(F.col("page_id").alias("page_id_a"), F.col("features").alias("fa"))
    b = rows.select(F.col("page_id").alias("page_id_b"), F.col("features").alias("fb"))
    keys = canonical.select("page_id_a", "page_id_b")
    dist = (
        shuffle_join(shuffle_join(keys, a, "page_id_a"), b, "page_id_b")
        .groupBy("page_id_a", "page_id_b")
        .agg(F.min(jaccard_distance(F.col("fa"), F.col("fb"))).alias("jaccardDist"))
    )
    out = canonical.join(merged, ["page_id_a", "page_id_b"], "left").join(
        dist, ["page_id_a", "page_id_b"], "left"
    )
    return out.select(
        "page_id_a",
        "page_id_b",
        "reports",
        F.coalesce(F.col("merged"), F.lit(False)).alias("merged"),
        "jaccardDist",
        (F.col("jaccardDist") < F.lit(threshold)).alias("near_duplicate"),
    )

