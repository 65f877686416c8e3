"""Ingest raw page elements continuously: articles out, malformed elements quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from twinpages.operators.articles import pages_to_articles
from twinpages.sources.dump_xml import parse_page_elements, well_formed_pages
from twinpages.streaming.tables import read_all, write_batch

ARTICLE_SCHEMA = "page_id bigint, title string, text string"
QUARANTINE_SCHEMA = "shard string, offset bigint, xml string"


def start_xml_articles_stream(
    elements: DataFrame,
    articles_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Start ingesting a stream of ``shard, offset, xml`` rows.

    An element seen again (same shard and offset) is dropped by the
    streaming deduplication state, so it adds no row however late it comes.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_page_elements(batch.select("shard", "offset", "xml")).persist()
        try:
            write_batch(pages_to_articles(well_formed_pages(parsed)), articles_path, batch_id)
            corrupt = parsed.where(parsed["corrupt_record"].isNotNull()).select("shard", "offset", "xml")
            write_batch(corrupt, quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    writer = (
        elements.dropDuplicates(["shard", "offset"])
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def streamed_articles(spark: SparkSession, articles_path: str) -> DataFrame:
    return read_all(spark, articles_path, ARTICLE_SCHEMA)


def quarantined_elements(spark: SparkSession, quarantine_path: str) -> DataFrame:
    return read_all(spark, quarantine_path, QUARANTINE_SCHEMA)
