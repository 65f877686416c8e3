"""Runs that clean up after themselves, and the cap of the accuracy check. All pages are made up for the tests."""

import os

import pyarrow.parquet as pq
import pytest
from twinpages.plans.near_duplicates import find_near_duplicates
from twinpages.operators.articles import pages_to_articles, sample_articles, sampling_pool
from twinpages.session import checkpoint_root, materialize, temporary_tables


@pytest.fixture(scope="module")
def pages(spark):
    words = [f"word{i}" for i in range(40)]
    rows = [(i, f"Page {i}", 0, [(" ".join(words[i % 3 :]),)]) for i in range(12)]
    return spark.createDataFrame(rows, "id bigint, title string, ns int, revision array<struct<text: string>>")


def scratch_folders(spark):
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), "twinpages")
    return set(os.listdir(folder)) if os.path.isdir(folder) else set()


def test_a_sampling_pool_gives_the_samples_of_all_articles(spark):
    rows = [(i, "t", f"text {i}") for i in range(2_000) for _ in range(1 + 2 * (i % 50 == 0))]
    articles = spark.createDataFrame(rows, "page_id bigint, title string, text string")
    pool = sampling_pool(articles, 0.1).cache()
    assert pool.count() < len(rows) / 4
    for fraction in (0.02, 0.1):
        want = sorted(sample_articles(articles, fraction).collect())
        assert sorted(sample_articles(pool, fraction).collect()) == want != []


def test_tables_go_after_a_failure(spark, pages):
    before = scratch_folders(spark)
    with pytest.raises(ValueError, match="stop"), temporary_tables(spark):
        materialize(pages, "kept-for-a-while")
        assert scratch_folders(spark) != before
        raise ValueError("stop")
    assert scratch_folders(spark) == before


def test_few_wide_rows_share_a_row_group(spark):
    numbers = "transform(sequence(1, 40000), x -> xxhash64(x, id)) AS numbers"  # 320 kB a row
    stored = materialize(spark.range(0, 120, 1, 1).selectExpr("id", numbers), "wide", wide_rows=True)
    (path,) = stored.inputFiles()
    described = pq.ParquetFile(path.removeprefix("file://")).metadata
    largest = max(described.row_group(i).total_byte_size for i in range(described.num_row_groups))
    assert stored.count() == 120 and largest < 20 << 20
