"""MinHash signatures and the banded LSH similarity self-join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinpages.functions.jaccard import jaccard_distance
from twinpages.functions.minhash import DEFAULT_COEFFICIENTS, band_keys, long_signature, minhash_signature
from twinpages.operators.crowded_buckets import parity_words, similar_in_buckets
from twinpages.operators.factored_pairs import FactoredPairs
from twinpages.operators.joins import join_lookup, shuffle_join
from twinpages.operators.set_groups import collapse_sets, hot_groups, salted_group_pairs, sliced_pairs
from twinpages.operators.set_sketches import element_hashes, parity_sketch
from twinpages.session import materialize

DEFAULT_THRESHOLD = 0.3
DEFAULT_NUM_HASH_TABLES = 5
PAIR_COLUMNS = ("page_id_a", "title_a", "page_id_b", "title_b", "jaccardDist")


def require_columns(df: DataFrame, names: list[str], what: str = "input") -> None:
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {missing}")


def with_signature(
    featurized: DataFrame,
    coefficients=DEFAULT_COEFFICIENTS,
    features_col: str = "features",
    out_col: str = "signature",
) -> DataFrame:
    """Append the MinHash signature (null for an empty set)."""
    return featurized.withColumn(out_col, minhash_signature(F.col(features_col), coefficients))


def set_signatures(
    sets: DataFrame, coefficients=DEFAULT_COEFFICIENTS, set_col: str = "features", with_parity: bool = False
) -> DataFrame:
    """``set_key, __size, signature`` of every non-empty set, with the values of ``with_signature``.

    ``with_parity`` adds the parity bits ``__parity`` that ``colliding_pairs`` compares.

    Otherwise there may be many hash functions; see ``long_signature``.
    """
    size = F.size(set_col)
    sized = sets.where(size > 0).select("set_key", size.alias("__size"), set_col)
    if with_parity:
        bits = parity_sketch(element_hashes(set_col), parity_words(size)).alias("__parity")
        return sized.select("set_key", "__size", bits, minhash_signature(F.col(set_col), coefficients).alias("signature"))
    return sized.select("set_key", "__size", long_signature(F.col(set_col), coefficients).alias("signature"))


# Slack on the size bound, so that rounding can never prune a pair.
SIZE_BOUND_SLACK = 1e-9


def band_buckets(
    signed: DataFrame,
    key_col: str,
    bands: int,
    rows_per_band: int,
    signature_col: str = "signature",
) -> DataFrame:
    """``key, band, bucket``, and ``__size`` and parity bits if there are any: a row per band of every non-null signature."""
    return signed.where(F.col(signature_col).isNotNull()).select(
        key_col,
        *[c for c in signed.columns if c in ("__size", "__parity")],
        F.posexplode(band_keys(F.col(signature_col), bands, rows_per_band)).alias("band", "bucket"),
    )


def colliding_pairs(buckets: DataFrame, key_col: str, min_similarity: float | None = None) -> DataFrame:
    """Distinct ``(key_a, key_b)``, ``key_a < key_b``, sharing a bucket in some band.

    With ``min_similarity`` (and a ``__size`` column), pairs whose set sizes
    alone rule out that similarity (``min / max < s``) are dropped inside the
    join, before any set is fetched: Jaccard similarity never exceeds the
    ratio of the smaller to the larger set. Parity bits, if there are any, drop
    nearly all other unlike pairs too; see ``crowded_buckets``.
    """
    sized = min_similarity is not None and "__size" in buckets.columns
    members = ["key", *(["__size"] if sized else [])]
    rows = buckets.withColumnRenamed(key_col, "key")
    bound = max((min_similarity or 0.0) - SIZE_BOUND_SLACK, 0.0)
    if sized and "__parity" in buckets.columns:
        return similar_in_buckets(rows, ["band", "bucket"], bound).distinct()

    def sizes_fit(a, b):
        return F.least(a("__size"), b("__size")) >= F.lit(bound) * F.greatest(a("__size"), b("__size"))

    pairs = salted_group_pairs(rows, ["band", "bucket"], members, "key", sizes_fit if sized else None)
    return pairs.select("key_a", "key_b").distinct()


def verify_pairs(
    candidates: DataFrame,
    sets: DataFrame,
    key_col: str,
    set_col: str,
    threshold: float,
    inclusive: bool,
) -> DataFrame:
    """Candidates with their exact set distance, kept when within the threshold.

    Only the sets of candidates are moved.
    """
    candidates = materialize(candidates, "candidates")
    keys = candidates.select(F.explode(F.array("key_a", "key_b")).alias(key_col)).distinct()
    sets = join_lookup(sets.select(key_col, set_col), materialize(keys, "candidate-keys"), [key_col], "left_semi")
    a = sets.select(F.col(key_col).alias("key_a"), F.col(set_col).alias("__set_a"))
    b = sets.select(F.col(key_col).alias("key_b"), F.col(set_col).alias("__set_b"))
    scored = (
        shuffle_join(shuffle_join(candidates, a, "key_a"), b, "key_b")
        .withColumn("jaccardDist", jaccard_distance(F.col("__set_a"), F.col("__set_b")))
    )
    keep = (
        F.col("jaccardDist") <= F.lit(threshold)
        if inclusive
        else F.col("jaccardDist") < F.lit(threshold)
    )
    return scored.where(keep).select("key_a", "key_b", "jaccardDist")


def lsh_set_pairs(
    sets: DataFrame,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    coefficients=DEFAULT_COEFFICIENTS,
    rows_per_band: int = 1,
    inclusive: bool = False,
    set_col: str = "features",
) -> DataFrame:
    """Pairs of distinct non-empty sets that collide in a band and pass the threshold."""
    if len(coefficients) % rows_per_band:
        raise ValueError("the number of hash functions must be a multiple of rows_per_band")
    bands = len(coefficients) // rows_per_band
    # Unlike sets often share a single hash value: those buckets have far more pairs than the result.
    signed = set_signatures(sets, coefficients, set_col, with_parity=rows_per_band == 1)
    buckets = band_buckets(signed, "set_key", bands, rows_per_band)
    candidates = colliding_pairs(buckets, "set_key", 1.0 - threshold)
    return verify_pairs(candidates, sets, "set_key", set_col, threshold, inclusive)


def lsh_factored_pairs(
    featurized: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    *,
    coefficients=DEFAULT_COEFFICIENTS,
    rows_per_band: int = 1,
    inclusive: bool = False,
    id_col: str = "page_id",
    title_col: str = "title",
    features_col: str = "features",
    carry: tuple[str, ...] = (),
) -> FactoredPairs:
    """The pairs of ``lsh_similarity_join`` as groups of identical sets and links between groups."""
    require_columns(featurized, [id_col, title_col, features_col, *carry], "featurized table")
    members = featurized.select(
        F.col(id_col).alias("page_id"),
        F.col(title_col).alias("title"),
        *carry,
        F.col(features_col).alias("features"),
    ).where(F.col("page_id").isNotNull())
    keyed, sets = collapse_sets(members, "features", keep_empty=False)
    links = lsh_set_pairs(
        sets,
        threshold=threshold,
        coefficients=coefficients,
        rows_per_band=rows_per_band,
        inclusive=inclusive,
    )
    return FactoredPairs(keyed, sets, links, threshold > 0 or inclusive)


def lsh_similarity_join(featurized: DataFrame, threshold: float = DEFAULT_THRESHOLD, *, carry: tuple[str, ...] = (), **options) -> DataFrame:
    """Self-join rows by MinHash collision, verified by exact Jaccard distance.

    A pair of rows ``(a, b)`` with ``id_a < id_b`` is returned when both
    hashed sets are non-empty, the signatures agree in at least one band
    (a band is ``rows_per_band`` consecutive hash functions) and the exact
    distance is below ``threshold`` (at most, with ``inclusive``).

    Rows are first collapsed by set content: LSH and verification run once
    per distinct set, and groups of identical sets expand at the end, each
    of their pairs at distance 0. ``options`` are those of
    ``lsh_factored_pairs``. Output columns are
    ``page_id_a, title_a, page_id_b, title_b, jaccardDist`` whatever
    ``id_col`` is, then ``{c}_a, {c}_b`` for each ``carry`` column; no row
    appears twice.
    """
    pairs = lsh_factored_pairs(featurized, threshold, carry=carry, **options).expand(["title", *carry])
    extra = [f"{c}_{side}" for c in carry for side in ("a", "b")]
    return pairs.select(*PAIR_COLUMNS, *extra).distinct()


def signatures(featurized: DataFrame, coefficients=DEFAULT_COEFFICIENTS) -> DataFrame:
    """``page_id, title, signature`` for every row (null for empty sets)."""
    return with_signature(featurized, coefficients).select("page_id", "title", "signature")


def bucket_sizes(signed: DataFrame, min_rows: int = 2) -> DataFrame:
    """Rows sharing each signature value per hash table, for values shared by ``min_rows``+."""
    return (
        signed.where(F.col("signature").isNotNull())
        .select(F.posexplode("signature").alias("pos", "bucket"))
        .groupBy((F.col("pos") + 1).cast("int").alias("hash_table"), "bucket")
        .agg(F.count(F.lit(1)).alias("articles"))
        .where(F.col("articles") >= min_rows)
    )


# Pairs of bucket rows that a task of ``candidate_pairs`` goes through, about.
TASK_PAIRS = 20_000_000


def candidate_pairs(signed: DataFrame) -> DataFrame:
    """``page_id_a, page_id_b, tables_matched``: ids that share a bucket in some table, and in how many at most.

    ``signed`` has ``page_id`` and ``signature``. The pairs grow with the square
    of a bucket's rows, so they are not moved once they are found: only the first
    table in which two signatures agree gives their pair, with the number of all
    that do. Ids with several signatures can give a pair more than once; only
    their pairs are gathered.
    """
    distinct = signed.where(F.col("signature").isNotNull()).select("page_id", "signature").distinct()
    several = F.count(F.lit(1)).over(Window.partitionBy("page_id")) > 1
    rows = materialize(distinct.withColumn("several", several), "signatures")
    tables = range(rows.agg(F.max(F.size("signature"))).first()[0] or 0)
    values = [F.get("signature", F.lit(t)).alias(f"value_{t}") for t in tables]
    buckets = rows.select("page_id", "several", *values, F.posexplode("signature").alias("band", "bucket"))
    keys = ["band", "bucket"]
    n = F.count(F.lit(1)).cast("double")
    pairs = buckets.groupBy(*keys).agg(n.alias("n")).agg(F.sum(F.col("n") * F.col("n") / 2)).first()[0] or 0
    hot = hot_groups(buckets, keys)

    def agreeing(a, b):
        return [F.coalesce(a(f"value_{t}") == b(f"value_{t}"), F.lit(False)) for t in tables]

    def found(rows: DataFrame, wanted=None) -> DataFrame:
        def condition(a, b):
            first = F.coalesce(F.lit(None).cast("int"), *[F.when(same, F.lit(t)) for t, same in enumerate(agreeing(a, b))])
            return (first == F.col("band")) & (wanted(a, b) if wanted else F.lit(True))

        members = ["page_id", "several", *[f"value_{t}" for t in tables]]
        joined = sliced_pairs(rows, hot, keys, members, "page_id", condition, tasks=1 + int(pairs / TASK_PAIRS))
        same = agreeing(lambda c: F.col(f"{c}_a"), lambda c: F.col(f"{c}_b"))
        matched = sum((s.cast("int") for s in same), F.lit(0))
        return joined.select("page_id_a", "page_id_b", matched.alias("tables_matched"))

    once = found(buckets.where("NOT several"))
    if rows.where("several").isEmpty():
        return once
    repeated = found(buckets, lambda a, b: a("several") | b("several"))
    return once.unionByName(repeated.groupBy("page_id_a", "page_id_b").agg(F.max("tables_matched").alias("tables_matched")))
