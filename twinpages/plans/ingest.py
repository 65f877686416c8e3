"""Ingest job: dump files in, an article table and a quarantine table out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinpages.operators.articles import ingest_outcome, revision_text
from twinpages.sources.dump_xml import parse_page_elements, read_whole_pages

_TABLE = "page_id bigint, title string, text string, xml string"


def store_pages(elements: DataFrame, output: str, carry: dict[str, str]) -> None:
    """Parse ``xml`` elements once and write what became of them, a folder for each outcome.

    Outcomes are ``article``, ``quarantined`` (not well-formed; the raw ``xml``
    is kept), ``dropped`` (another namespace, a redirect, or too little text) and
    ``no_page`` (a null element). ``carry`` names the columns, with their types,
    that say where an element came from. An earlier table in ``output`` is replaced.
    """
    parsed = parse_page_elements(elements.select(*carry, "xml"))
    text = revision_text(parsed)
    pages = parsed.select(*carry, "xml", "corrupt_record", F.col("id").alias("page_id"), "title", "ns", text.alias("text"))
    outcome = F.when(F.col("xml").isNull(), "no_page").when(F.col("corrupt_record").isNotNull(), "quarantined")
    judged = pages.withColumn("outcome", outcome.when(ingest_outcome() == "kept", "article").otherwise("dropped"))
    article = [F.when(F.col("outcome") == "article", F.col(c)).alias(c) for c in ("page_id", "title", "text")]
    judged.select(*carry, *article, F.col("corrupt_record").alias("xml"), "outcome").write.mode("overwrite").partitionBy("outcome").parquet(output)


def stored_pages(spark: SparkSession, output: str, carry: dict[str, str]) -> DataFrame:
    """The table that ``store_pages`` wrote; a condition on ``outcome`` reads that folder only."""
    columns = "".join(f"{name} {kind}, " for name, kind in carry.items())
    return spark.read.schema(f"{columns}{_TABLE}, outcome string").parquet(output)


def stored_articles(spark: SparkSession, output: str) -> DataFrame:
    """``page_id, title, text`` of the articles in ``output``."""
    return stored_pages(spark, output, {}).where("outcome = 'article'").select("page_id", "title", "text")


def ingest_dump_files(spark: SparkSession, path: str | list[str], output: str) -> DataFrame:
    """Ingest plain or bzip2 dump files under ``path`` and report what became of each file's pages.

    Returns ``file, pages, articles, quarantined, dropped``; a file without
    pages has zeros. The pages are in ``output`` as ``store_pages`` writes them.
    """
    store_pages(read_whole_pages(spark, path), output, {"file": "string"})
    outcome = F.col("outcome")
    return stored_pages(spark, output, {"file": "string"}).groupBy("file").agg(
        F.count_if(outcome != "no_page").alias("pages"),
        F.count_if(outcome == "article").alias("articles"),
        F.count_if(outcome == "quarantined").alias("quarantined"),
        F.count_if(outcome == "dropped").alias("dropped"),
    )
