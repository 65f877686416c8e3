"""Comparison sessions: whitespace word sets of typed texts and their close pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinpages.functions.jaccard import jaccard_distance, jaccard_similarity
from twinpages.functions.text import whitespace_words
from twinpages.operators.joins import shuffle_join
from twinpages.operators.pairs import word_overlap_columns
from twinpages.operators.set_join import exact_similarity_join

TEXT_COMPARISON_THRESHOLD = 0.5


def whitespace_word_sets(snippets: DataFrame) -> DataFrame:
    """``snippet_id, batch_id, slot, words`` for every snippet (null text gives null)."""
    return snippets.select(
        "snippet_id", "batch_id", "slot", whitespace_words(F.col("text")).alias("words")
    )


def text_comparison(snippets: DataFrame, threshold: float = TEXT_COMPARISON_THRESHOLD) -> DataFrame:
    """Pairs of texts within one session whose word sets are within ``threshold``.

    Snippets with null text take no part, and a session whose remaining word
    sets are all empty gives no rows. The join runs per session on prefix
    words, so a very large session is split like any other join key.
    """
    words = whitespace_word_sets(snippets).where(F.col("words").isNotNull())
    live = words.groupBy("batch_id").agg(F.max(F.size("words")).alias("__longest")).where(
        F.col("__longest") > 0
    )
    words = words.join(live.select("batch_id"), "batch_id", "left_semi")
    pairs = exact_similarity_join(
        words,
        threshold,
        inclusive=True,
        id_col="slot",
        set_col="words",
        carry=("snippet_id", "batch_id"),
        scope_cols=("batch_id",),
    )
    wa = words.select(F.col("snippet_id").alias("snippet_id_a"), F.col("words").alias("wa"))
    wb = words.select(F.col("snippet_id").alias("snippet_id_b"), F.col("words").alias("wb"))
    scored = shuffle_join(shuffle_join(pairs, wa, "snippet_id_a"), wb, "snippet_id_b")
    return scored.select(
        F.col("batch_id_a").alias("batch_id"),
        "slot_a",
        "slot_b",
        "snippet_id_a",
        "snippet_id_b",
        jaccard_similarity(F.col("wa"), F.col("wb")).alias("similarity"),
        jaccard_distance(F.col("wa"), F.col("wb")).alias("distance"),
    )


def snippet_pair_overlap(snippets: DataFrame) -> DataFrame:
    """Word-set overlap of the first two texts of each session.

    Sessions lacking a text in slot 1 or 2, or where both word sets are
    empty, give no row.
    """
    words = whitespace_word_sets(snippets.where(F.col("text").isNotNull()))
    first = words.where(F.col("slot") == 1).select("batch_id", F.col("words").alias("wa"))
    second = words.where(F.col("slot") == 2).select("batch_id", F.col("words").alias("wb"))
    joined = shuffle_join(first, second, "batch_id").where((F.size("wa") > 0) | (F.size("wb") > 0))
    return joined.select("batch_id", *word_overlap_columns(F.col("wa"), F.col("wb")))
