"""The main job: articles in, verified near-duplicate pairs out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.functions.hashing import DEFAULT_NUM_FEATURES
from twinpages.functions.minhash import coefficients_for
from twinpages.operators.articles import (
    ARTICLE_NAMESPACE,
    DEFAULT_SEED,
    normalize_pages,
    pages_to_articles,
    redirect_filter,
    sample_articles,
    text_length_filter,
)
from twinpages.operators.components import connected_components
from twinpages.functions.text import word_set
from twinpages.operators.factored_pairs import FactoredPairs
from twinpages.operators.features import encode_sets, featurize, with_tokens
from twinpages.operators.joins import shuffle_join
from twinpages.operators.lsh import DEFAULT_THRESHOLD, lsh_factored_pairs, lsh_similarity_join
from twinpages.operators.set_groups import collapse_sets
from twinpages.operators.set_join import exact_set_pairs, exact_similarity_join
from twinpages.sources.pair_files import write_pairs_parquet


@dataclass(frozen=True)
class LshSettings:
    """Parameters of the LSH join.

    ``num_hash_tables`` is the number of bands; each band's bucket combines
    ``rows_per_band`` MinHash values. With 20 bands of 4 values, two articles
    at similarity 0.7 miss each other in 0.4% of cases, and unrelated articles
    rarely share a bucket, so candidates stay near the output size on big
    corpora. ``lsh_band_tuning`` measures the trade-off on a given corpus.
    """

    threshold: float = DEFAULT_THRESHOLD
    num_hash_tables: int = 20
    rows_per_band: int = 4
    num_features: int = DEFAULT_NUM_FEATURES
    seed: int = DEFAULT_SEED

    def coefficients(self):
        return coefficients_for(self.num_hash_tables * self.rows_per_band, self.seed)


#: The classic join: one bucket for each of five fixed hash functions.
FIVE_TABLES = LshSettings(num_hash_tables=5, rows_per_band=1)


def prepare_articles(
    articles: DataFrame,
    sample_fraction: float = 1.0,
    seed: int = DEFAULT_SEED,
    num_partitions: int = 0,
) -> DataFrame:
    """Sample (after the article filters) and optionally spread over ``num_partitions``."""
    sampled = sample_articles(articles, sample_fraction, seed)
    if num_partitions:
        sampled = sampled.repartition(num_partitions)
    return sampled


def featurized_distinct(articles: DataFrame, num_features: int = DEFAULT_NUM_FEATURES, persist: bool = False) -> DataFrame:
    """``page_id, title, features`` of distinct articles, for the pair jobs.

    A pair row depends only on the ids, titles and hashed sets of its two
    rows, so rows are made distinct on ``(page_id, title, features)`` after
    featurizing: the result equals that of distinct ``(page_id, title,
    text)`` rows, and the shuffle carries bucket arrays instead of texts.
    """
    out = (
        featurize(articles, num_features)
        .select("page_id", "title", "features")
        .dropDuplicates(["page_id", "title", "features"])
    )
    if persist:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return out


def featurized_rows(articles: DataFrame, num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """``page_id, title, features``: one row per distinct ``(page_id, title, text)`` article.

    Rows are featurized where they are read and made distinct on a SHA-256
    digest of the text, so the shuffle carries digests and bucket arrays
    rather than texts.
    """
    return (
        featurize(articles, num_features)
        .select("page_id", "title", F.sha2(F.col("text"), 256).alias("__digest"), "features")
        .dropDuplicates(["page_id", "title", "__digest"])
        .drop("__digest")
    )


def lsh_pairs(featurized: DataFrame, settings: LshSettings = LshSettings()) -> DataFrame:
    return lsh_similarity_join(
        featurized,
        settings.threshold,
        coefficients=settings.coefficients(),
        rows_per_band=settings.rows_per_band,
    )


def lsh_pair_groups(featurized: DataFrame, settings: LshSettings = LshSettings()) -> FactoredPairs:
    """The pairs of ``lsh_pairs``, not yet listed one by one."""
    return lsh_factored_pairs(
        featurized,
        settings.threshold,
        coefficients=settings.coefficients(),
        rows_per_band=settings.rows_per_band,
    )


def find_near_duplicates(
    articles: DataFrame,
    settings: LshSettings = LshSettings(),
    *,
    sample_fraction: float = 1.0,
    num_partitions: int = 0,
) -> DataFrame:
    """Pairs of distinct articles whose hashed word sets are within the threshold.

    Returns ``page_id_a, title_a, page_id_b, title_b, jaccardDist``.
    Repartitioning only changes the layout, never the result.
    """
    prepared = prepare_articles(articles, sample_fraction, settings.seed, num_partitions)
    return lsh_pairs(featurized_distinct(prepared, settings.num_features), settings)


def run_near_duplicates(
    pages: DataFrame,
    output: str | None,
    settings: LshSettings = LshSettings(),
    *,
    sample_fraction: float = 1.0,
    num_partitions: int = 0,
) -> str:
    """Read page rows, find near-duplicates and overwrite ``output`` with Parquet pairs."""
    if not output:
        raise ValueError("an output location is required")
    articles = pages_to_articles(pages)
    pairs = find_near_duplicates(
        articles, settings, sample_fraction=sample_fraction, num_partitions=num_partitions
    )
    write_pairs_parquet(pairs, output)
    return output


def exact_hashed_pairs(
    featurized: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    inclusive: bool = True,
    include_empty: bool = True,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """``page_id_a, page_id_b, jaccardDist`` of every pair within the threshold, exactly."""
    return exact_similarity_join(
        featurized,
        threshold,
        inclusive=inclusive,
        id_col="page_id",
        set_col="features",
        include_empty=include_empty,
    )


def word_sets(articles: DataFrame) -> DataFrame:
    """``page_id, words``: distinct (id, word set) rows of articles."""
    tokens = with_tokens(articles)
    return tokens.select("page_id", word_set(F.col("tokens")).alias("words")).dropDuplicates()


def word_hash(word: Column) -> Column:
    return F.xxhash64(word)


def exact_word_pairs(
    words: DataFrame, threshold: float = DEFAULT_THRESHOLD, *, inclusive: bool = True, include_empty: bool = True
) -> DataFrame:
    """Exact pairs over unhashed word sets (``page_id, words`` rows).

    The join and its verification run on integers. Words are replaced by their
    64-bit hashes where they are read, if no two words of the corpus share one.
    Else they get dense vocabulary ids in ascending document frequency, for
    which every word of every article is moved. ``words`` is read several times,
    so it should be read from storage.
    """
    vocabulary = words.select(F.explode("words").alias("word")).distinct()
    shared = vocabulary.groupBy(word_hash(F.col("word")).alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    distinct = shared.isEmpty()
    if distinct:
        encoded = words.select("page_id", F.array_sort(F.transform("words", word_hash)).alias("word_ids"))
    else:
        encoded = encode_sets(words, "words", "word_ids", ["page_id"], by_frequency=True)
    return exact_similarity_join(
        encoded,
        threshold,
        inclusive=inclusive,
        id_col="page_id",
        set_col="word_ids",
        include_empty=include_empty,
        ranked=not distinct,
    )


def duplicate_groups(
    featurized: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    num_features: int = DEFAULT_NUM_FEATURES,
) -> DataFrame:
    """Connected components of the near-duplicate graph (distance strictly below the threshold).

    The graph is built without listing every pair: rows with identical sets
    link to their group's smallest id (a star instead of a clique), and each
    close pair of distinct sets links the two groups' smallest ids.
    Returns ``page_id, group_id, group_size`` for ids in at least one edge.
    """
    members = featurized.where(F.col("page_id").isNotNull()).select("page_id", "features")
    keyed, sets = collapse_sets(members, "features", keep_empty=False)
    across = exact_set_pairs(sets, threshold, inclusive=False)
    reps = keyed.groupBy("set_key").agg(F.min("page_id").alias("rep"))
    star = shuffle_join(keyed, reps, "set_key").select(F.col("page_id").alias("src"), F.col("rep").alias("dst"))
    ra = reps.select(F.col("set_key").alias("key_a"), F.col("rep").alias("src"))
    rb = reps.select(F.col("set_key").alias("key_b"), F.col("rep").alias("dst"))
    cross = shuffle_join(shuffle_join(across, ra, "key_a"), rb, "key_b").select("src", "dst")
    edges = star.unionByName(cross).where(F.col("src") != F.col("dst"))
    components = connected_components(edges)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return shuffle_join(components, sizes, "component").select(
        F.col("node").alias("page_id"), F.col("component").alias("group_id"), "group_size"
    )


DRAFT_NAMESPACE = 118


def draft_copies(
    pages: DataFrame,
    settings: LshSettings = LshSettings(),
    *,
    draft_namespace: int = DRAFT_NAMESPACE,
) -> DataFrame:
    """Drafts that nearly duplicate a main-namespace article.

    Pages of the article and draft namespaces pass the article text rules
    (real text, no redirect), go through the LSH join together, and only
    pairs of one draft and one article are kept. Returns
    ``draft_id, draft_title, article_id, article_title, jaccardDist``.
    """
    rows = normalize_pages(pages).where(F.col("ns").isin(ARTICLE_NAMESPACE, draft_namespace))
    rows = text_length_filter(rows).transform(redirect_filter)
    feat = featurize(rows, settings.num_features).select("page_id", "title", "ns", "features")
    feat = feat.dropDuplicates(["page_id", "title", "ns", "features"])
    pairs = lsh_similarity_join(
        feat,
        settings.threshold,
        coefficients=settings.coefficients(),
        rows_per_band=settings.rows_per_band,
        carry=("ns",),
    )
    a_is_draft = F.col("ns_a") == F.lit(draft_namespace)
    mixed = pairs.where(F.col("ns_a") != F.col("ns_b"))

    def side(draft: bool, field: str):
        a, b = F.col(f"{field}_a"), F.col(f"{field}_b")
        return F.when(a_is_draft, a if draft else b).otherwise(b if draft else a)

    return mixed.select(
        side(True, "page_id").alias("draft_id"),
        side(True, "title").alias("draft_title"),
        side(False, "page_id").alias("article_id"),
        side(False, "title").alias("article_title"),
        "jaccardDist",
    ).distinct()
