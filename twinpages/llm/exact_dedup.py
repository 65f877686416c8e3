"""Exact deduplication with counting quotient filters.

A fingerprint is split into a quotient, which says where it is stored, and a
remainder, which is all that is stored (Pandey et al., "A general-purpose
counting filter", 2017). Every partition builds a filter of its own. Filters
are cut into segments of quotients; the pieces of a segment merge by sorted
remainders, without loss, into the corpus-wide counts. Only texts whose
fingerprint counts above one can have copies, so only their bytes are moved and
compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.operators.joins import join_lookup
from twinpages.session import materialize

REMAINDER_BITS = 32
QUOTIENT_BITS = 20
#: Distinct fingerprints that one task merges at most, on average.
MERGED_PER_SEGMENT = 2_000_000


def build_filter(fingerprints: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(quotients in use, run length of each, remainders, counts)`` of some fingerprints.

    Remainders are sorted within the run of their quotient, and each stands
    once with its count.
    """
    order = np.argsort(fingerprints, kind="stable")
    counts = np.ones(len(fingerprints), np.int64) if counts is None else counts
    distinct, first = np.unique(fingerprints[order], return_index=True)
    totals = np.add.reduceat(counts[order], first) if len(first) else np.empty(0, np.int64)
    quotients, runs = np.unique(distinct >> np.uint64(REMAINDER_BITS), return_counts=True)
    return quotients.astype(np.uint32), runs.astype(np.uint32), distinct.astype(np.uint32), totals


def read_filter(quotients: np.ndarray, runs: np.ndarray, remainders: np.ndarray) -> np.ndarray:
    """The distinct fingerprints of a filter, ascending."""
    return (np.repeat(quotients.astype(np.uint64), runs) << np.uint64(REMAINDER_BITS)) | remainders.astype(np.uint64)


FILTER_SCHEMA = "segment int, quotients binary, runs binary, remainders binary, counts binary"


def _partition_filters(segments: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, counted = np.empty(0, np.uint64), np.empty(0, np.int64)
        waiting: list[np.ndarray] = []

        def merge() -> None:
            nonlocal found, counted
            new = np.concatenate([np.empty(0, np.uint64), *waiting])
            quotients, runs, remainders, counted = build_filter(
                np.concatenate([found, new]), np.concatenate([counted, np.ones(len(new), np.int64)])
            )
            found = read_filter(quotients, runs, remainders)
            waiting.clear()

        for batch in batches:
            waiting.append(batch.column(0).to_numpy().astype(np.uint64))
            if sum(map(len, waiting)) > len(found):  # the filter has doubled, so it is sorted a logarithmic number of times
                merge()
        merge()
        segment = ((found >> np.uint64(REMAINDER_BITS)) * np.uint64(segments) >> np.uint64(QUOTIENT_BITS)).astype(np.int64)
        rows = []
        for s, at in zip(*np.unique(segment, return_index=True), strict=True):
            stop = np.searchsorted(segment, s, "right")
            rows.append((int(s), *(x.tobytes() for x in build_filter(found[at:stop], counted[at:stop]))))
        names = [c.split()[0] for c in FILTER_SCHEMA.split(", ")]
        types = [pa.int32(), *[pa.binary()] * 4]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
        yield pa.RecordBatch.from_arrays(columns, names=names)

    return build


def _merge_segment(pieces: pa.Table) -> pa.Table:
    """Fingerprints of one segment that occur more than once in the corpus, with their counts."""
    fingerprints, counts = [], []
    for row in pieces.to_pylist():
        parts = [np.frombuffer(row[c], np.uint32) for c in ("quotients", "runs", "remainders")]
        fingerprints.append(read_filter(*parts))
        counts.append(np.frombuffer(row["counts"], np.int64))
    merged = build_filter(np.concatenate(fingerprints), np.concatenate(counts))
    repeated = merged[3] > 1
    return pa.table({"fingerprint": read_filter(*merged[:3])[repeated].astype(np.int64), "copies": merged[3][repeated]})


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint, copies`` of the fingerprints (a bigint column of ``QUOTIENT_BITS + REMAINDER_BITS`` bits) that occur more than once."""
    segments = min(1 << QUOTIENT_BITS, 1 + fingerprints.count() // MERGED_PER_SEGMENT)
    filters = fingerprints.mapInArrow(_partition_filters(segments), FILTER_SCHEMA)
    return filters.groupBy("segment").applyInArrow(_merge_segment, "fingerprint bigint, copies bigint")


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_copies(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` of every row.

    Texts are copies if their normalised bytes are equal. The row with the
    smallest id of a group is kept; rows that repeat that id with an equal
    text are one document and are all marked as kept. Null ids come last and
    are kept only where a whole group has no other id.
    """
    bits = QUOTIENT_BITS + REMAINDER_BITS
    text = normalised(F.col(text_col))
    fingerprint = F.shiftrightunsigned(F.xxhash64(text), 64 - bits)
    listed = docs.select(F.col(id_col).alias("doc_id"), fingerprint.alias("fingerprint"), F.unhex(F.sha2(text, 256)).alias("digest"))
    listed = materialize(listed, "exact-digests")
    repeated = materialize(repeated_fingerprints(listed.select("fingerprint")), "exact-repeated")

    suspects = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn(
        "fingerprint", F.shiftrightunsigned(F.xxhash64("text"), 64 - bits)
    )
    groups = (
        join_lookup(suspects, repeated.select("fingerprint"), ["fingerprint"], "left_semi")
        .groupBy("text")
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    )
    copies = join_lookup(listed, materialize(groups, "exact-groups"), ["digest"], "left")
    grouped = F.col("group_size").isNotNull()
    keep_id = F.when(grouped, F.col("keep_id")).otherwise(F.col("doc_id"))
    return copies.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("bigint")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
