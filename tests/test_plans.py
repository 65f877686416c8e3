"""Physical plans: no Python UDFs or Cartesian products in the joins, and scans that prune."""

import os

from twinpages.plans import tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lsh_and_exact_joins_stay_on_the_jvm_without_cartesian_products(spark, sf001):
    for job in (tables.lsh_similarity_join, tables.exact_hashed_join, tables.exact_similarity_join):
        plan = plan_text(job(spark, sf001))
        assert "CartesianProduct" not in plan
        assert "BroadcastNestedLoopJoin" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_article_scan_pushes_filters_and_prunes_columns(spark, sf001):
    plan = plan_text(tables.articles(spark, sf001))
    assert "PushedFilters: [IsNotNull(ns), EqualTo(ns,0)" in plan.replace("IsNotNull(revision), ", "")
    assert "revision:array<struct<text:string>>" in plan
    assert "contributor" not in plan


def test_feature_arrays_are_never_broadcast(spark, sf001):
    plan = plan_text(tables.lsh_similarity_join(spark, sf001))
    for line in plan.splitlines():
        if "BroadcastExchange" in line:
            assert "features" not in line


def test_repartitioning_never_changes_the_result(spark, sf001):
    from twinpages.operators.articles import pages_to_articles
    from twinpages.plans.near_duplicates import find_near_duplicates

    pages = spark.read.parquet(os.path.join(sf001, "dump_pages.parquet"))
    plain = sorted(find_near_duplicates(pages_to_articles(pages)).collect())
    spread = sorted(find_near_duplicates(pages_to_articles(pages), num_partitions=7).collect())
    assert plain == spread
