import itertools
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from twinpages.functions.jaccard import jaccard_similarity
from twinpages.functions.minhash import DEFAULT_COEFFICIENTS
from twinpages.operators import set_sketches
from twinpages.operators.lsh import colliding_pairs, lsh_similarity_join, set_signatures


def frame(spark, sets):
    rows = [(i + 1, f"t{i + 1}", sorted(s)) for i, s in enumerate(sets)]
    return spark.createDataFrame(rows, "page_id long, title string, features array<int>")


def distance(a, b):
    a, b = set(a), set(b)
    if not a and not b:
        return 0.0
    i = len(a & b)
    return 1.0 - i / (len(a) + len(b) - i)


def brute_force(sets, threshold, inclusive=True):
    out = set()
    for (i, a), (j, b) in itertools.combinations(enumerate(sets, start=1), 2):
        d = distance(a, b)
        if d <= threshold if inclusive else d < threshold:
            out.add((i, j, d))
    return out


CASES = [
    ({1, 2, 3}, {1, 2, 3}, 0.0, 0.0, True, False),
    ({1, 2, 3}, {2, 3, 4}, 0.5, 0.5, True, False),
    (set(range(1, 8)), set(range(1, 11)), 0.30000000000000004, 0.3, False, False),
    ({1}, {2}, 1.0, 1.0, True, False),
    (set(), {1}, 1.0, 0.3, False, False),
    (set(), set(), 0.0, 0.3, True, False),
]


def test_similarity_of_two_empty_sets_is_one(spark):
    row = spark.range(1).select(
        jaccard_similarity(F.array().cast("array<int>"), F.array().cast("array<int>")).alias("s")
    ).first()
    assert row["s"] == 1.0


def test_lsh_pairs_are_verified_colliding_exact_pairs(spark):
    rng = random.Random(7)
    base = [set(rng.sample(range(200), 30)) for _ in range(6)]
    sets = []
    for b in base:
        sets.append(b)
        sets.append(set(list(b)[:27]) | {500 + len(sets)})
        sets.append(set(b))
    df = frame(spark, sets)
    lsh = {(r["page_id_a"], r["page_id_b"], r["jaccardDist"]) for r in lsh_similarity_join(df, 0.3).collect()}
    truth = brute_force(sets, 0.3, inclusive=False)
    assert lsh <= truth
    # Identical copies always collide, so every distance-0 pair is found.
    assert {p for p in truth if p[2] == 0.0} <= lsh

    def sig(s):
        return [min(((1 + i) * a + b) % 2038074743 for i in s) for a, b in DEFAULT_COEFFICIENTS]

    expected = {p for p in truth if any(x == y for x, y in zip(sig(sets[p[0] - 1]), sig(sets[p[1] - 1])))}
    assert lsh == expected


def test_rows_with_equal_ids_never_pair_and_titles_are_kept(spark):
    df = spark.createDataFrame(
        [(1, "a", [1, 2, 3]), (1, "b", [1, 2, 3]), (2, None, [1, 2, 3])],
        "page_id long, title string, features array<int>",
    )
    got = sorted(tuple(r) for r in lsh_similarity_join(df).collect())
    assert got == [(1, "a", 2, None, 0.0), (1, "b", 2, None, 0.0)]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(st.sets(st.sampled_from(list("abcdefghij")), max_size=6), min_size=2, max_size=8),
    st.sampled_from([0.0, 0.3, 0.5, 0.8]),
)
def test_frequency_ranked_word_join_equals_brute_force(spark, sets, threshold):
    from twinpages.plans.near_duplicates import exact_word_pairs

    rows = [(i + 1, sorted(s)) for i, s in enumerate(sets)]
    words = spark.createDataFrame(rows, "page_id long, words array<string>")
    got = {(r["page_id_a"], r["page_id_b"], r["jaccardDist"]) for r in exact_word_pairs(words, threshold).collect()}
    assert got == brute_force(sets, threshold)


def test_salting_hot_buckets_does_not_change_lsh_pairs(spark, monkeypatch):
    from twinpages.operators import set_groups

    rng = random.Random(11)
    common = set(range(40))
    sets = [common | set(rng.sample(range(100, 400), 6)) for _ in range(14)] + [set(range(40, 80))]
    df = frame(spark, sets)
    plain = sorted(tuple(r) for r in lsh_similarity_join(df, 0.3).collect())
    monkeypatch.setattr(set_groups, "SALT_SLICE_ROWS", 2)
    salted = sorted(tuple(r) for r in lsh_similarity_join(df, 0.3).collect())
    assert plain == salted
    assert plain


def test_unlike_sets_of_a_crowded_bucket_are_dropped_within_the_join(spark):
    rng = random.Random(5)
    sets = [set(rng.sample(range(100_000), 200)) for _ in range(60)]
    sets += [set(sorted(s)[k:]) for s in sets[:20] for k in (5, 59)]  # similarities 0.975 and 0.705
    table = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets, start=1)], "set_key long, features array<int>")
    signed = set_signatures(table, with_parity=True)
    bucket = signed.withColumns({"band": F.lit(0), "bucket": F.lit(0)}).drop("signature")
    found = {tuple(r) for r in colliding_pairs(bucket, "set_key", 0.7).collect()}
    assert found == {(i, j) for i, j, _ in brute_force(sets, 0.3)}


@pytest.mark.parametrize("slice_rows", [20_000, 10])
def test_large_unlike_sets_of_a_crowded_bucket_are_told_apart(spark, monkeypatch, slice_rows):
    from twinpages.operators import set_groups

    monkeypatch.setattr(set_groups, "SALT_SLICE_ROWS", slice_rows)
    rng = random.Random(5)
    sets = [set(rng.sample(range(100_000), n)) for n in (3, 150, 700, 3_000, 4_000) * 5]
    sets += [set(sorted(s)[len(s) * 28 // 100 :]) for s in sets[:10]]  # similarity 0.72, or 1 for the smallest
    table = spark.createDataFrame([(i, sorted(s)) for i, s in enumerate(sets, start=1)], "set_key long, features array<int>")
    bucket = set_signatures(table, with_parity=True).withColumns({"band": F.lit(0), "bucket": F.lit(0)}).drop("signature")
    found = [tuple(r) for r in colliding_pairs(bucket, "set_key", 0.7).collect()]
    assert sorted(found) == sorted((i, j) for i, j, _ in brute_force(sets, 0.3))


def word_like_sets(n):
    """Sets of 60 to 120 of 400 numbers; every tenth differs from the one before in few of them."""
    rng = random.Random(5)
    sets = []
    for i in range(n):
        if i % 10 == 9:
            changed = set(sets[-1])
            changed ^= set(rng.sample(range(400), rng.randint(1, 40)))
        else:
            changed = set(rng.sample(range(400), rng.randint(60, 120)))
        sets.append(sorted(changed))
    return sets


def test_blocks_of_sketches_are_spread_over_tasks_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(set_sketches, "SLICE_BYTES", 2_000)
    table = spark.createDataFrame([((i, i), s) for i, s in enumerate(word_like_sets(150))], "set_key struct<h1: bigint, h2: bigint>, features array<int>")
    assert set_sketches.sketch_candidates(table, 0.7, "features").rdd.getNumPartitions() > 20
