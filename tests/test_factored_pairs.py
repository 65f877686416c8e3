"""Summaries of factored pairs against the listed pairs. All articles are made up for the tests."""

import random

from twinpages.operators.lsh import candidate_pairs, lsh_factored_pairs, signatures
from twinpages.operators.pairs import closest_pairs, pair_summary


def articles(spark):
    """Groups of equal and of close sets, ids with several titles or sets, and articles in several groups."""
    rng = random.Random(3)
    rows = []
    for group in range(6):
        base = rng.sample(range(1000), 30)
        for copy in range(rng.randrange(1, 7)):
            rows.append((group * 10 + copy, f"t{copy}", sorted(base)))
            rows.append((group * 10 + copy + 3, rng.choice(["t1", None]), sorted(base[:27])))
            rows.append((rng.randrange(60), "t0", sorted([*base[:26], 2000 + copy])))
    return spark.createDataFrame(rows, "page_id long, title string, features array<int>")


def test_summary_and_closest_pairs_equal_those_of_the_listed_pairs(spark):
    found = lsh_factored_pairs(articles(spark))
    pairs = found.expand(["title"]).distinct().cache()
    want, got = pair_summary(pairs).first(), found.summary().first()
    assert want.n_pairs == got.n_pairs > 100
    assert abs(want.mean_distance - got.mean_distance) < 1e-12 and want.min_distance == got.min_distance
    for k in (1, 7, 100):
        assert found.closest(k).collect() == closest_pairs(pairs, k).collect()


def test_many_copies_are_summarised_without_listing_their_pairs(spark):
    copies = spark.range(100_000).selectExpr("id AS page_id", "'copy' AS title", "array(1, 2, 3) AS features")
    found = lsh_factored_pairs(copies)
    assert tuple(found.summary().first()) == (100_000 * 99_999 // 2, 0.0, 0.0)
    assert [(r.page_id_a, r.page_id_b) for r in found.closest(3).collect()] == [(0, 1), (0, 2), (0, 3)]


def test_no_pairs(spark):
    assert tuple(lsh_factored_pairs(articles(spark).limit(0)).summary().first()) == (0, None, None)


def test_candidates_share_a_signature_value(spark):
    signed = signatures(articles(spark)).collect()
    want = {}
    for x in signed:
        for y in signed:
            shared = sum(a == b for a, b in zip(x.signature, y.signature, strict=True))
            if x.page_id < y.page_id and shared:
                want[x.page_id, y.page_id] = max(shared, want.get((x.page_id, y.page_id), 0))
    assert {(r.page_id_a, r.page_id_b): r.tables_matched for r in candidate_pairs(signatures(articles(spark))).collect()} == want


def test_candidates_of_ids_with_one_signature_are_not_moved(spark):
    signed = signatures(articles(spark).dropDuplicates(["page_id"]))
    pairs = candidate_pairs(signed)
    assert "Aggregate" not in pairs._jdf.queryExecution().toString()
    assert pairs.count() == pairs.select("page_id_a", "page_id_b").distinct().count() > 100
