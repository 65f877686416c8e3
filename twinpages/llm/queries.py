"""The training-data jobs over a folder of Parquet tables (``documents``, ``labels``, ``benchmark``, ``embeddings``).

Each function takes a session and the folder, runs one operator over all
documents with its production settings and returns one row per document or
finding. Texts themselves are left out: sizes and checksums stand for them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinpages.llm.decontamination import find_overlaps
from twinpages.llm.dialogue_repair import repair_conversations
from twinpages.llm.exact_dedup import exact_copies
from twinpages.llm.license_scan import scan_licenses
from twinpages.llm.line_dedup import without_repeated_lines
from twinpages.llm.mixing import mix_sources
from twinpages.llm.quality import quality_scores as score_quality
from twinpages.llm.sharding import assign_shards
from twinpages.llm.simhash import simhash_groups
from twinpages.llm.token_alignment import align_tokenizers
from twinpages.llm.token_files import token_positions, write_token_files
from twinpages.llm.toxicity import toxicity, train_toxicity
from twinpages.llm.vector_dedup import near_duplicate_vectors
from twinpages.operators.joins import shuffle_join
from twinpages.session import scratch_path

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pareto_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document, repeats counted."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def splitter_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in 16 shards of near equal bytes, with a checksum of the text stored there."""
    placed = assign_shards(table(spark, folder, "documents"), 16)
    return placed.select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quotient_filter_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts, white space aside."""
    return exact_copies(table(spark, folder, "documents"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the near-duplicate component it belongs to."""
    groups = simhash_groups(table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _remainder(modulus: int):
    """Fold of a document: checksum of its id as text, modulo ``modulus``."""
    return F.crc32(F.col("doc_id").cast("string")) % modulus


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage that a document shares with a benchmark item, some changed words allowed."""
    found = find_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    found = found.select("doc_id", F.inline("overlaps"))
    return found.withColumn("similarity", F.col("matching_words") / F.col("n_words"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from training."""
    docs = table(spark, folder, "documents")
    model = train_toxicity(docs, table(spark, folder, "labels"), _remainder(4) != 2)
    scored = docs.select("doc_id", (_remainder(4) == 2).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    scored = score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"), _remainder(3) != 1)
    return scored.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def orc_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of every document to ORC files and list where each one stands in them."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2)
    return token_positions(spark, path)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because a run of lines repeats an earlier one, and what is left of it."""
    cleaned = without_repeated_lines(table(spark, folder, "documents"))
    left = F.when(F.coalesce("text", F.lit("")) == "", F.lit(0)).otherwise(F.size(F.split("text", "\n")))
    return cleaned.select("doc_id", "removed_lines", left.alias("lines_left"), F.crc32("text").alias("text_crc32"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in every document."""
    found = table(spark, folder, "documents").select("doc_id", scan_licenses(F.col("text")).alias("found"))
    labels = [F.array_join(f"found.{c}", ",").alias(c) for c in ("base_labels", "labels")]
    return found.select("doc_id", "found.n_words", "found.n_base", "found.first_word", "found.last_word", *labels, "found.score")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How well the tokens of a byte-level and a SentencePiece tokenizer match in every document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    return align_tokenizers(table(spark, folder, "documents"), *paths)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding vector at a cosine of 0.95."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"), 0.95)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the newline-joined lines of each conversation, whose lines stand together in order."""
    current, digest, started = None, hashlib.sha256(), False
    for batch in batches:
        ids, sums = [], []
        for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist(), strict=True):
            if started and conversation == current:
                digest.update(b"\n")
            else:
                if started:
                    ids.append(current)
                    sums.append(digest.hexdigest())
                current, digest, started = conversation, hashlib.sha256(), True
            digest.update(line.encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums, pa.string())], names=["conv_id", "repaired_sha256"])
    if started:
        yield pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and checksum of the repaired turns for each ``conv_id`` of ``conversations``.

    A conversation without turns has zeros and the checksum of an empty text.
    """
    repair = repair_conversations(turns)
    lines = repair.turns.select("conv_id", "step", F.concat_ws(":", "role", "text").alias("line"))
    sums = lines.repartition("conv_id").sortWithinPartitions("conv_id", "step").select("conv_id", "line").mapInArrow(_checksums, "conv_id bigint, repaired_sha256 string")
    found = shuffle_join(shuffle_join(conversations.select("conv_id").distinct(), repair.reports, "conv_id", "left"), sums, "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", nothing).alias("repaired_sha256"))
