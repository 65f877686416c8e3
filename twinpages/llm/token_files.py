"""Token ids in ORC files.

Documents are sorted by id and every whole text is encoded. ORC stores the ids
in stripes with run-length encoded integers, keeps the range of document ids
for each stripe and row group, and a Bloom filter on them. Spark reads stripes
in parallel and skips those that can't hold a document asked for.
"""

from __future__ import annotations

import os
import zlib
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from twinpages.operators.joins import join_lookup
from twinpages.session import materialize

STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX = 1_000
#: Encoded words that a Python worker remembers; those not used lately go first.
REMEMBERED_WORDS = 1_000_000


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    This gives the same ids as encoding the whole text, for tokenizers that
    drop white space, lower-case their input and split words at punctuation.
    Texts that may hold special tokens are encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # The same model without the steps that change nothing in a lower-case word of Latin letters.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        # Words used lately and those used before; a word that comes up again stays.
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.marks = {m: self._ids(self.tokenizer, [m.decode()])[0] for m in (b",", b".")}

    @staticmethod
    def _ids(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
        return [array("i", e.ids).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        plain, other, marked = {}, [], []
        for word in words:
            if known := self.older.get(word):
                self.recent[word] = known
                continue
            stem = word
            if word[-1:] in self.marks and word[-2:-1].isalpha():
                stem = word[:-1]
                marked.append(word)
                if stem in self.recent:
                    continue
            letters = stem.decode().lower()
            if letters.isalpha() and max(letters) < "\u0250":
                plain[stem] = letters
            else:
                other.append(stem)
        self.recent.update(zip(plain, self._ids(self.plain, list(plain.values())), strict=True))
        self.recent.update(zip(other, self._ids(self.tokenizer, [w.decode() for w in other]), strict=True))
        for word in marked:
            self.recent[word] = self.recent[word[:-1]] + self.marks[word[-1:]]

    def encode(self, text: bytes) -> bytes:
        """Ids of the text as 32-bit little-endian integers."""
        if b"<|" in text:
            return array("i", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()
        words = text.lower().split()
        try:
            return b"".join(map(self.recent.__getitem__, words))
        except KeyError:
            if len(self.recent) > REMEMBERED_WORDS // 2:
                self.older, self.recent = self.recent, {}
            self._learn(set(words).difference(self.recent))
            return b"".join(map(self.recent.__getitem__, words))


@cache
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    return WordEncoder(path)


def token_ids(text: Column, tokenizer_path: str, end_id: int) -> Column:
    """Token ids of each whole text, then ``end_id``; null counts as empty."""
    end = np.array([end_id], np.int32).tobytes()

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokenizer_path)
        rows = [(encoder.encode(t.as_buffer().to_pybytes()) if t.is_valid else b"") + end for t in texts]
        limits = np.cumsum([0, *map(len, rows)]) // 4
        return pa.ListArray.from_arrays(pa.array(limits, pa.int32()), pa.array(np.frombuffer(b"".join(rows), np.int32)))

    return encode(text)


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, text_col: str = "text", id_col: str = "doc_id") -> None:
    """Write ``doc_id, ids`` as ORC files whose names and rows ascend by document id, null first."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    encoded = rows.select("doc_id", token_ids(F.col("text"), tokenizer_path, end_id).alias("ids"))
    options = {
        "orc.stripe.size": STRIPE_BYTES,
        "orc.create.index": "true",
        "orc.row.index.stride": ROWS_PER_INDEX,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        "compression": "zstd",
    }
    encoded.write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written ``doc_id, ids``; a filter on ``doc_id`` is answered from indexes and Bloom filters first."""
    return spark.read.orc(path)


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every row in the files.

    ``start`` counts the ids of all rows before it. It is summed within each
    file, then over the files.
    """

    @F.arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        limits = ids.offsets.to_numpy()
        values = memoryview(ids.values.to_numpy().astype("<u4", copy=False)).cast("B")
        return pa.array([zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True)], pa.int64())

    rows = read_token_files(spark, path).select(
        F.col("_metadata.file_name").alias("file"), "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), checksum("ids").alias("ids_crc32")
    )
    rows = materialize(rows, "token-rows")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("file")) - F.col("tokens")
    files = materialize(files.select("file", before.alias("before")), "token-files")
    within = F.sum("n_tokens").over(Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1))
    placed = join_lookup(rows, files, ["file"]).withColumn("start", F.col("before") + F.coalesce(within, F.lit(0)))
    return placed.select("doc_id", "start", "n_tokens", "ids_crc32")
