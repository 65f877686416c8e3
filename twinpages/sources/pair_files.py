"""Pair tables and metric records on storage: Parquet, CSV and JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from twinpages.operators.pairs import pair_order
from twinpages.session import list_files

PAIR_SCHEMA = "page_id_a bigint, title_a string, page_id_b bigint, title_b string, jaccardDist double"
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}
# Reading back: an unquoted empty field is null, a quoted one ("") is ''.
# The parser reports unquoted empties as the null marker, so the marker must
# be a value no quoted field holds.
CSV_NULL_MARKER = "\u0000"


def write_pairs_parquet(pairs: DataFrame, path: str, num_files: int | None = None) -> None:
    """Replace the folder ``path`` with the five pair columns as Parquet part files."""
    out = pairs.select("page_id_a", "title_a", "page_id_b", "title_b", "jaccardDist")
    if num_files:
        out = out.repartition(num_files)
    out.write.mode("overwrite").parquet(path)


def read_pairs_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Every part file of a pair folder, read with the pair schema."""
    return spark.read.schema(PAIR_SCHEMA).parquet(path)


def export_pairs_csv(pairs: DataFrame, folder: str) -> str:
    """Write all pairs, closest first, as one CSV file with a header; return its path.

    The sort runs in parallel over range partitions; the sorted partitions
    are then streamed in order into a single file, which by its nature has
    one writer. Fields holding a comma, quote or line break are quoted with
    inner quotes doubled; null titles are empty fields, empty titles ``""``.
    """
    (
        pairs.select("page_id_a", "title_a", "page_id_b", "title_b", "jaccardDist")
        .orderBy(*pair_order())
        .coalesce(1)
        .write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .csv(folder)
    )
    parts = [p for p in list_files(pairs.sparkSession, folder) if p.rsplit("/", 1)[-1].startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {folder}, found {len(parts)}")
    return parts[0]


def read_pairs_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported pair file back with ``row_no``, its line position after the header."""
    rows = (
        spark.read.options(**CSV_OPTIONS)
        .option("nullValue", CSV_NULL_MARKER)
        .option("multiLine", "true")
        .schema(PAIR_SCHEMA)
        .csv(path)
        .withColumn("__order", F.monotonically_increasing_id())
    )
    return rows.select(
        F.row_number().over(Window.orderBy("__order")).cast("int").alias("row_no"),
        "page_id_a",
        "title_a",
        "page_id_b",
        "title_b",
        "jaccardDist",
    )


def write_json_record(record: DataFrame, path: str) -> None:
    """Write a one-row table as one JSON object, keeping null fields."""
    record.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def write_scaling_envelope(runs: DataFrame, input_path: str, path: str) -> None:
    """Write ``{"scaling_runs": [...], "input": ...}`` as one JSON object.

    Runs are ordered by sample fraction; there is one per fraction, so the
    envelope is small however large the corpus.
    """
    envelope = runs.agg(
        F.sort_array(F.collect_list(F.struct(*runs.columns))).alias("scaling_runs")
    ).select("scaling_runs", F.lit(input_path).alias("input"))
    write_json_record(envelope, path)
