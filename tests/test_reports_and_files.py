import json

import pytest

from twinpages.operators.components import connected_components
from twinpages.operators.pairs import closest_pairs, pair_summary, precision_recall_f1
from twinpages.sources.metrics import accuracy_metrics_scan, scaling_runs_scan, unreadable_metrics
from twinpages.sources.pair_files import (
    export_pairs_csv,
    read_pairs_csv,
    read_pairs_parquet,
    write_pairs_parquet,
)

PAIRS = "page_id_a bigint, page_id_b bigint"
PAIR5 = "page_id_a bigint, title_a string, page_id_b bigint, title_b string, jaccardDist double"


def pairs(spark, rows):
    return spark.createDataFrame(rows, PAIRS)


@pytest.mark.parametrize(
    "found,truth,expected",
    [
        ([(1, 2), (1, 3)], [(1, 2), (2, 3), (3, 4)], (0.5, 1 / 3, 0.4, 1, 1, 2)),
        ([(1, 2)], [(1, 2)], (1.0, 1.0, 1.0, 1, 0, 0)),
        ([(1, 2)], [], (0.0, 0.0, 0.0, 0, 1, 0)),
        ([], [(1, 2), (2, 3)], (None, None, None, 0, 0, 2)),
        ([], [], (None, None, None, 0, 0, 0)),
    ],
)
def test_precision_recall_f1(spark, found, truth, expected):
    row = tuple(precision_recall_f1(pairs(spark, found), pairs(spark, truth)).first())
    for got, want in zip(row, expected):
        assert got == pytest.approx(want) if want is not None else got is None


def test_summary_of_no_pairs(spark):
    assert tuple(pair_summary(spark.createDataFrame([], PAIR5)).first()) == (0, None, None)


def test_closest_pairs_tie_break(spark):
    rows = [(3, "c", 4, "d", 0.0), (1, "b", 2, None, 0.0), (1, "a", 2, None, 0.0), (5, "e", 6, "f", 0.1)]
    got = [tuple(r) for r in closest_pairs(spark.createDataFrame(rows, PAIR5), k=3).collect()]
    assert got == [(1, 1, "a", 2, None, 0.0), (2, 1, "b", 2, None, 0.0), (3, 3, "c", 4, "d", 0.0)]


def test_csv_export_round_trip_with_awkward_titles(spark, tmp_folder):
    # Made-up titles exercising CSV quoting.
    rows = [
        (1, 'Near & "close", too', 2, "line\nbreak", 0.1),
        (3, "  padded  ", 4, "", 0.0),
        (5, None, 6, "plain", 0.30000000000000004),
    ]
    df = spark.createDataFrame(rows, PAIR5)
    path = export_pairs_csv(df, f"{tmp_folder}/csv")
    with open(path.replace("file:", "")) as fh:
        text = fh.read()
    assert text.startswith("page_id_a,title_a,page_id_b,title_b,jaccardDist\n")
    assert '"Near & ""close"", too"' in text
    back = [tuple(r) for r in read_pairs_csv(spark, path).collect()]
    assert back == [(1, 3, "  padded  ", 4, "", 0.0), (2, 1, 'Near & "close", too', 2, "line\nbreak", 0.1),
                    (3, 5, None, 6, "plain", 0.30000000000000004)]


def test_parquet_round_trip_overwrites(spark, tmp_folder):
    df = spark.createDataFrame([(1, "a", 2, "b", 0.1)], PAIR5)
    write_pairs_parquet(df, f"{tmp_folder}/p", num_files=3)
    write_pairs_parquet(df, f"{tmp_folder}/p", num_files=3)
    assert [tuple(r) for r in read_pairs_parquet(spark, f"{tmp_folder}/p").collect()] == [(1, "a", 2, "b", 0.1)]
    write_pairs_parquet(spark.createDataFrame([], PAIR5), f"{tmp_folder}/p")
    assert read_pairs_parquet(spark, f"{tmp_folder}/p").count() == 0


def test_metrics_scans(spark):
    scored = {"skipped": False, "n_docs": 3, "n_ground_truth_pairs": 1, "n_lsh_pairs": 0, "precision": None,
              "recall": None, "f1": None, "tp": 0, "fp": 0, "fn": 1, "note": "extra"}
    skipped = {"skipped": True, "reason": "sample size 9 > max_docs_bruteforce 4", "n_docs": 9}
    envelope = {"scaling_runs": [{"sample_fraction": 0.01, "n_docs": 5}, {"sample_fraction": 0.1, "n_docs": 50,
                "time_total_sec": 2.5}], "input": "dump.xml"}
    bodies = [
        (1, "a.json", json.dumps(scored, indent=2)),
        (2, "b.json", json.dumps(skipped)),
        (3, "c.json", json.dumps(envelope, indent=2)),
        (4, "d.json", ""),
        (5, "e.json", '{"skipped": false, "n_docs": '),
        (6, "f.json", json.dumps({"scaling_runs": [], "input": "x"})),
    ]
    df = spark.createDataFrame(bodies, "metrics_id long, path string, body string")
    acc = {r["metrics_id"]: r for r in accuracy_metrics_scan(df).collect()}
    assert set(acc) == {1, 2}
    assert acc[1]["precision"] is None and acc[1]["fn"] == 1 and acc[2]["skipped"] is True
    runs = [tuple(r)[:5] for r in scaling_runs_scan(df).orderBy("metrics_id", "run_no").collect()]
    assert runs == [(3, "c.json", "dump.xml", 1, 0.01), (3, "c.json", "dump.xml", 2, 0.1)]
    assert sorted(r["metrics_id"] for r in unreadable_metrics(df).collect()) == [4, 5]


def test_connected_components_chain_and_star(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(100, 101), (102, 100), (103, 102)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert all(got[i] == 1 for i in range(1, 31))
    assert all(got[i] == 100 for i in (100, 101, 102, 103))
    assert len(got) == 34


def test_canonical_pairs_and_merged_status(spark):
    from twinpages.operators.pairs import canonical_pairs, merged_pairs

    # Made-up duplicate reports: mirrored, repeated, self, null and unknown pages.
    reports = spark.createDataFrame(
        [(1, 2, 1, " Merged"), (2, 1, 2, "MERGED "), (3, 3, 3, "merged"), (4, 5, None, "merged"),
         (5, 1, 9, "declined"), (6, 9, 1, None), (7, 4, 1, "merged\t")],
        "report_id long, page_a long, page_b long, status string",
    )
    pages = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, None), (2, "x"), (4, None)], "id long, title string"
    )
    got = sorted(tuple(r) for r in canonical_pairs(reports, pages).collect())
    assert got == [(1, "a", 2, "x", 2), (1, "a", 4, None, 1), (1, "a", 9, None, 2)]
    assert sorted(tuple(r) for r in merged_pairs(reports).collect()) == [(1, 2), (1, 4)]
