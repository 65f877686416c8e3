import os

from pyspark.sql import functions as F

from twinpages.operators.articles import pages_to_articles
from twinpages.plans.near_duplicates import find_near_duplicates
from twinpages.streaming.xml_articles import (
    quarantined_elements,
    start_xml_articles_stream,
    streamed_articles,
)


def write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one write per part, so they arrive in order."""
    split = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in range(parts):
        split.where(F.col("__part") == p).drop("__part").write.mode("append").parquet(folder)


def test_xml_stream_drops_repeated_elements_and_quarantines(spark, sf001, tmp_folder):
    page_xml = spark.read.parquet(os.path.join(sf001, "page_xml.parquet"))
    source = os.path.join(tmp_folder, "xml")
    write_parts(page_xml, source, 3)
    write_parts(page_xml.limit(30), source, 1)
    arts, quarantine, ckpt = (os.path.join(tmp_folder, n) for n in ("arts", "quarantine", "ckpt"))
    stream = spark.readStream.schema(page_xml.schema).option("maxFilesPerTrigger", 1).parquet(source)
    start_xml_articles_stream(stream, arts, quarantine, ckpt, available_now=True).awaitTermination()

    from twinpages.plans import tables

    expected = sorted(tuple(r) for r in tables.xml_articles(spark, sf001).collect())
    assert sorted(tuple(r) for r in streamed_articles(spark, arts).collect()) == expected
    bad = sorted(tuple(r) for r in quarantined_elements(spark, quarantine).collect())
    assert bad == sorted(tuple(r) for r in tables.xml_corrupt_pages(spark, sf001).collect())
