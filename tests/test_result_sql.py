"""The table jobs against DuckDB statements of their results, on sf0.01 and the odd tables."""

import math
import os

import duckdb
import pytest

from twinpages.plans import tables
from twinpages.plans.result_sql import result_sql_by_job

JOBS = {
    "featurize": tables.featurize_articles,
}
VIEWS = ("dump_pages", "dup_reports", "run_metrics")
SLOW = {"exact_hashed_join", "exact_similarity_join", "lsh_missed_pairs", "duplicate_groups"}


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def rows_of(result):
    return sorted((normalize(tuple(r)) for r in result), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(result_sql_by_job()))
def test_job_matches_its_result_sql(spark, duck, folder, name):
    if name in SLOW and folder.endswith("odd"):
        pytest.skip("covered on sf0.01")
    job = JOBS.get(name) or getattr(tables, name)
    expected = rows_of(duck.sql(result_sql_by_job()[name]).fetchall())
    got = rows_of(job(spark, folder).collect())
    assert got == expected
