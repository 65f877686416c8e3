"""Which tokens of two tokenizers cover the same text, counted over a whole corpus.

Both tokenizers split the same bytes. Where a token of each ends at the same
byte, the text can be cut: between two such places lies a group, and every pair
of tokens within a group is a link. The number of documents in which an id pair
is linked tells how well the two ids correspond, for instance to carry token
embeddings over from one vocabulary to another.

Each batch of texts is aligned on Arrow arrays: token lists are flattened with
the index of their text, token lengths are summed up within each text, and the
ends of both sides are hash-joined. A batch counts its id pairs by itself. Spark
adds these partial counts up and hands each batch the totals of its own pairs
only, so no table of all pairs is ever held in one place.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from twinpages.llm.words import pieces, text_bytes
from twinpages.operators.joins import shuffle_join
from twinpages.session import materialize

#: Bytes of text aligned at a time; a longer text is aligned by itself.
BATCH_BYTES = 1 << 20

# How byte-level tokenizers split a text before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file of a byte-level tokenizer."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE tokenizer read from its JSON file; special tokens in a text are plain text."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = _byte_letters()
        special = {t["content"] for t in described["added_tokens"] if t["special"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._encoding = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space in front."""
        return [self._encoding.encode_to_numpy(f" {t}", disallowed_special=()) for t in texts]


class PieceTokenizer:
    """A SentencePiece tokenizer, which puts a space in front of a text itself."""

    def __init__(self, path: str) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self._processor.get_piece_size())
        self.tokens = [self._bytes_of(i) for i in ids]

    def _bytes_of(self, i: int) -> bytes:
        piece = self._processor.id_to_piece(i)
        if self._processor.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)


class Side:
    """The tokens of one tokenizer over some texts: id, text and end of each, counted in bytes within its text."""

    def __init__(self, tokenizer: ByteTokenizer | PieceTokenizer, texts: list[str]) -> None:
        lists = [np.asarray(x, np.int32) for x in tokenizer.encode(texts)]
        limits = np.concatenate([[0], np.cumsum([len(x) for x in lists])]).astype(np.int32)
        nested = pa.ListArray.from_arrays(pa.array(limits), pa.array(np.concatenate([np.empty(0, np.int32), *lists])))
        self.ids = pc.list_flatten(nested)
        self.text = pc.list_parent_indices(nested).to_numpy()
        spelled = pa.array(tokenizer.tokens, pa.large_binary()).take(self.ids)
        sums = np.concatenate([[0], pc.cumulative_sum(pc.binary_length(spelled)).to_numpy()])
        self.text_ends = sums[limits]
        self.ends = sums[1:] - self.text_ends[self.text]  # the sums start anew with each text
        data = spelled.buffers()[2]
        self.bytes = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)

    def spells(self, i: int, text: np.ndarray) -> bool:
        """Whether the tokens of text ``i`` are a space and its own bytes."""
        own = self.bytes[self.text_ends[i] : self.text_ends[i + 1]]
        return len(own) == len(text) + 1 and own[0] == 32 and np.array_equal(own[1:], text)

    def keep(self, texts: np.ndarray, starts: np.ndarray) -> None:
        """Drop the tokens of other texts, and count ends from the first byte of all texts."""
        kept = texts[self.text]
        self.ids, self.text = self.ids.to_numpy()[kept], self.text[kept]
        self.ends = self.ends[kept] + starts[self.text]


class Alignment:
    """Groups of tokens of two tokenizers that cover the same bytes of the same text.

    ``a`` and ``b`` are the tokens of both sides, ``group_a`` and ``group_b``
    the group of each, numbered from 0 over all texts, and ``text_of_group``
    says which text a group belongs to. A text that is null or empty, or that
    one side doesn't spell byte for byte, has no tokens.
    """

    def __init__(self, texts: pa.Array, first: ByteTokenizer, second: PieceTokenizer) -> None:
        data, limits = text_bytes(texts)
        written = texts.fill_null("").to_pylist()
        self.a, self.b = Side(first, written), Side(second, written)
        own = [data[s:e] for s, e in zip(limits[:-1], limits[1:], strict=True)]
        spelled = np.array([len(t) > 0 and self.a.spells(i, t) and self.b.spells(i, t) for i, t in enumerate(own)], bool)
        starts = limits[:-1] + np.arange(len(own))
        for side in (self.a, self.b):
            side.keep(spelled, starts)
        # A byte's place over all texts stands for the text and the place within it.
        shared = pa.table({"end": self.a.ends}).join(pa.table({"end": self.b.ends}), "end", join_type="inner", use_threads=False)
        cuts = np.zeros((limits[-1] if len(limits) else 0) + len(own) + 2, bool)
        cuts[shared["end"].to_numpy() + 1] = True
        number = np.cumsum(cuts, dtype=np.int32)
        self.group_a, self.group_b = number[self.a.ends], number[self.b.ends]
        self.text_of_group = np.searchsorted(starts, np.flatnonzero(cuts) - 1, "left") - 1

    def links(self) -> pa.Table:
        """``text, pair, links``: how often each id pair (first id * 2^32 + second id) is linked in each text."""
        sides = []
        for name, side, group in (("a", self.a, self.group_a), ("b", self.b, self.group_b)):
            # An id counts once a group, so that a long group of few ids has few pairs.
            counted = pa.table({"key": (group.astype(np.int64) << 32) + side.ids}).group_by("key", use_threads=False).aggregate([([], "count_all")])
            key = counted["key"].to_numpy()
            sides.append(pa.table({"group": key >> 32, name: key & 0xFFFFFFFF, f"n_{name}": counted["count_all"]}))
        both = sides[0].join(sides[1], "group", join_type="inner", use_threads=False)
        pair = (both["a"].to_numpy() << 32) + both["b"].to_numpy()
        rows = {"text": self.text_of_group[both["group"].to_numpy()], "pair": pair, "links": pc.multiply(both["n_a"], both["n_b"])}
        return pa.table(rows).group_by(["text", "pair"], use_threads=False).aggregate([("links", "sum")]).rename_columns(["text", "pair", "links"])

    def groups_sha256(self, n_texts: int, numbers: pa.Array) -> list[str]:
        """Checksum of the groups of each text, written as ``a1,a2|b1;a3|b2,b3``; '' for a text without tokens."""
        n_groups, width = len(self.text_of_group), len(numbers) // 3
        in_a, in_b = np.bincount(self.group_a, minlength=n_groups), np.bincount(self.group_b, minlength=n_groups)
        upto_a, upto_b = np.cumsum(in_a), np.cumsum(in_b)
        order = np.empty(len(self.group_a) + len(self.group_b), np.int64)
        places = np.arange(len(self.group_a)) + (upto_b - in_b)[self.group_a]
        order[places] = self.a.ids
        order[places[upto_a - 1]] += width
        places = np.arange(len(self.group_b)) + upto_a[self.group_b]
        order[places] = self.b.ids
        order[places[upto_b - 1]] += 2 * width
        written = numbers.take(pa.array(order))
        data, offsets = written.buffers()[2], np.frombuffer(written.buffers()[1], np.int64)
        last = np.searchsorted(self.text_of_group, np.arange(n_texts), "right")
        at = offsets[np.concatenate([[0], upto_a + upto_b])[np.concatenate([[0], last])]]
        return [hashlib.sha256(data[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_BLOCK_SCHEMA = (
    "block bigint, id array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, n_links array<bigint>, groups_sha256 array<string>, "
    "text array<int>, place array<int>, links array<bigint>, pairs array<bigint>, texts_of_pair array<bigint>"
)
_RESULT_SCHEMA = "id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def _aligned_blocks(byte_path: str, piece_path: str):
    """A function that aligns batches of ``id, text`` and gives one row for each block of texts.

    A block lists its texts, its distinct id pairs with the number of its texts
    that link them, and which pair (by ``place``) each text links how often.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = ByteTokenizer(byte_path), PieceTokenizer(piece_path)
        numbers = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(max(len(first.tokens), len(second.tokens)))], pa.large_string())
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for row, texts in pieces(batch.column("text"), BATCH_BYTES):
                found, n = Alignment(texts, first, second), len(texts)
                links = found.links().sort_by([("text", "ascending"), ("pair", "ascending")])
                text, pair, times = (links[c].to_numpy() for c in ("text", "pair", "links"))
                partial = links.group_by("pair", use_threads=False).aggregate([([], "count_all")]).sort_by("pair")
                counts = [np.bincount(x, minlength=n) for x in (found.a.text, found.b.text, found.text_of_group)]
                values = [
                    batch.column("id").slice(row, n),
                    *counts,
                    np.bincount(text, times, n).astype(np.int64),
                    found.groups_sha256(n, numbers),
                    text.astype(np.int32),
                    np.searchsorted(partial["pair"].to_numpy(), pair).astype(np.int32),
                    times,
                    partial["pair"].to_numpy(),
                    partial["count_all"].to_numpy(),
                ]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v if isinstance(v, pa.Array) else pa.array(v)) for v in values]
                names = [c.split()[0] for c in _BLOCK_SCHEMA.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int64()), *lists], names=names)
                block += 1

    return align


def _sum_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the blocks again, with the corpus-wide counts of their links added up."""
    for batch in batches:
        for i in range(len(batch)):
            row = {c: batch.column(c)[i].values for c in batch.schema.names if c != "block"}
            n, text, times = len(row["id"]), row["text"].to_numpy(), row["links"].to_numpy()
            place = row["place"].to_numpy()
            limits = np.searchsorted(text, np.arange(n + 1))
            sums = []
            for of_pair in (row["best"], row["total"]):
                upto = np.concatenate([[0], np.cumsum(times * of_pair.to_numpy()[place])]) if len(place) else np.zeros(1, np.int64)
                sums.append(pa.array(np.diff(upto[limits]).astype(np.int64)))
            yield pa.RecordBatch.from_arrays([row["id"], *(row[c] for c in _COUNTS), *sums, row["groups_sha256"]], names=[c.split()[0] for c in _RESULT_SCHEMA.split(", ")])


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """How well the tokens of two tokenizers match in every document, judged by the whole corpus.

    Returns the id column and ``n_a, n_b`` (tokens of the byte-level and of the
    SentencePiece tokenizer), ``n_groups``, ``n_links``, ``n_best`` (links to an
    id that no other id exceeds in documents linked with the same first id, ties
    included), ``count_sum`` (documents in which each link's id pair is linked,
    added up over the links) and ``groups_sha256``. There is one row for each
    input row, in any order; repeated rows count as documents of their own.
    Null and empty texts have zeros and an empty checksum, as have texts that a
    tokenizer doesn't give back byte for byte. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    blocks = materialize(texts.mapInArrow(_aligned_blocks(byte_path, piece_path), _BLOCK_SCHEMA), "token-blocks", wide_rows=True)
    partial = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "texts_of_pair")).alias("at", "x")).select("block", "at", "x.*")
    totals = partial.groupBy(F.col("pairs").alias("pair")).agg(F.sum("texts_of_pair").alias("total"))
    # One first id has at most as many pairs as the other vocabulary has ids.
    of_first = Window.partitionBy(F.shiftright("pair", 32))
    totals = materialize(totals.select("pair", "total", (F.col("total") == F.max("total").over(of_first)).cast("bigint").alias("best")), "token-pairs")
    looked_up = shuffle_join(partial.select("block", "at", F.col("pairs").alias("pair")), totals, "pair")
    per_block = looked_up.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("at", "total", "best"))).alias("x"))
    per_block = per_block.select("block", F.col("x.total").alias("total"), F.col("x.best").alias("best"))
    none = F.array().cast("array<bigint>")
    joined = shuffle_join(blocks.drop("pairs", "texts_of_pair"), per_block, "block", "left")
    joined = joined.withColumns({c: F.coalesce(c, none) for c in ("total", "best")})
    return joined.mapInArrow(_sum_counts, _RESULT_SCHEMA).withColumnRenamed("id", id_col)
