"""Saved metrics files: accuracy records and scaling studies stored as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY_SCHEMA = (
    "skipped boolean, reason string, n_docs bigint, n_ground_truth_pairs bigint, "
    "n_lsh_pairs bigint, precision double, recall double, f1 double, "
    "tp bigint, fp bigint, fn bigint"
)
ACCURACY_FIELDS = (
    "skipped", "reason", "n_docs", "n_ground_truth_pairs", "n_lsh_pairs",
    "precision", "recall", "f1", "tp", "fp", "fn",
)
RUN_FIELDS = (
    "sample_fraction", "n_docs", "n_candidate_pairs", "time_ingest_sample_sec",
    "time_featurize_sec", "time_lsh_join_sec", "time_total_sec",
)
RUN_SCHEMA = (
    "sample_fraction double, n_docs bigint, n_candidate_pairs bigint, "
    "time_ingest_sample_sec double, time_featurize_sec double, "
    "time_lsh_join_sec double, time_total_sec double"
)
ENVELOPE_SCHEMA = f"scaling_runs array<struct<{RUN_SCHEMA.replace(' double', ': double').replace(' bigint', ': bigint')}>>, input string"
JSON_OPTIONS = {"mode": "PERMISSIVE"}


def _keys(body_col: str = "body"):
    """Top-level keys of a body holding one JSON object; null for anything else.

    Spark's JSON functions stop at the end of the first value and accept
    single quotes. As the only element of a strict array, the body has to be
    one value from end to end.
    """
    body = F.col(body_col)
    alone = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    return F.when(F.size(alone) == 1, F.json_object_keys(body))


def unreadable_metrics(run_metrics: DataFrame) -> DataFrame:
    """``metrics_id, path``: files whose body is empty or not one JSON object."""
    return run_metrics.where(_keys().isNull()).select("metrics_id", "path")


def accuracy_metrics_scan(run_metrics: DataFrame) -> DataFrame:
    """One row per body that is a JSON object with a ``skipped`` key, fields as stored."""
    records = run_metrics.where(F.array_contains(_keys(), "skipped")).select(
        "metrics_id", "path", F.from_json("body", ACCURACY_SCHEMA, JSON_OPTIONS).alias("r")
    )
    return records.select("metrics_id", "path", *[F.col("r")[f].alias(f) for f in ACCURACY_FIELDS])


def scaling_runs_scan(run_metrics: DataFrame) -> DataFrame:
    """One row per run of each saved scaling study, numbered from 1 in file order."""
    envelopes = run_metrics.where(F.array_contains(_keys(), "scaling_runs")).select(
        "metrics_id", "path", F.from_json("body", ENVELOPE_SCHEMA, JSON_OPTIONS).alias("e")
    )
    runs = envelopes.select(
        "metrics_id",
        "path",
        F.col("e")["input"].alias("input"),
        F.posexplode(F.col("e")["scaling_runs"]).alias("pos", "run"),
    )
    return runs.select(
        "metrics_id",
        "path",
        "input",
        (F.col("pos") + 1).cast("int").alias("run_no"),
        *[F.col("run")[f].alias(f) for f in RUN_FIELDS],
    )
