"""From raw documents to training shards: the stages of the corpus pipeline.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage
before it kept and ``folder`` holds the ``labels`` and ``benchmark`` tables. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from twinpages.llm.decontamination import without_benchmark_passages
from twinpages.llm.mixing import mix_sources, repeat_copies
from twinpages.llm.quality import keep_good_documents
from twinpages.llm.queries import MAX_BIT_DISTANCE, SHINGLE_WORDS, table
from twinpages.llm.sharding import assign_shards
from twinpages.llm.simhash import keep_one_per_group
from twinpages.session import materialize


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good_documents(docs, table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_per_group(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return without_benchmark_passages(docs, table(spark, folder, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw each source to its target weight; a document taken twice is there twice."""
    return repeat_copies(mix_sources(docs), docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in one of 16 shards."""
    return assign_shards(docs, 16)


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written as Parquet and read again by the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
