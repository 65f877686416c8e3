"""Benchmark decontamination by spaced-seed hashing.

A seed is a fixed mask over consecutive words, such as ``1101101``: only the
words under a 1 are hashed, so a changed word under a 0 doesn't matter (Ma,
Tromp and Li, "PatternHunter", 2002). Where a document and a benchmark item
have a seed hash in common, they are aligned there and compared word by word,
and all separate stretches in which enough words agree are reported.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.llm.words import ALPHANUMERIC, hash_words, mix, pieces, split_words
from twinpages.operators.joins import join_lookup
from twinpages.session import materialize

#: Every stretch of ``MIN_WORDS`` or more with ``MIN_SIMILARITY`` has a place where one of these masks meets agreeing words only.
MASKS = ("11111", "111011", "11010011")
#: Shortest overlap that counts, in words.
MIN_WORDS = 10
#: Least share of agreeing words in an overlap.
MIN_SIMILARITY = 0.8
_SHARE = Fraction(str(MIN_SIMILARITY))
#: Benchmark words sent to the executors at a time; a larger benchmark is searched in several blocks.
BLOCK_WORDS = 1_000_000
#: Seed hits held in memory at a time; all are used.
HITS_AT_A_TIME = 4_000_000

_FILTER_BITS = 22
OVERLAPS = "array<struct<item_id:bigint,start_word:bigint,n_words:bigint,matching_words:bigint>>"


def seed_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the words under the mask at each position where the whole mask fits."""
    places = [i for i, c in enumerate(mask) if c == "1"]
    fits = max(0, len(hashes) - len(mask) + 1)
    total = np.full(fits, len(mask), np.uint64)
    for i in places:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + fits]
    return mix(total)


@dataclass
class SeedIndex:
    """Seed hashes of benchmark items, sorted, with the word each starts at."""

    item_ids: list
    first: np.ndarray
    hashes: np.ndarray
    seeds: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, item_ids: list, texts: list) -> SeedIndex:
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        hashes, item = hash_words(words)[0], words.text_of_word
        seeds = []
        for mask in MASKS:
            codes = seed_hashes(hashes, mask)
            at = np.flatnonzero(item[: len(codes)] == item[len(mask) - 1 :]) if len(codes) else np.empty(0, np.int64)
            at = at[np.argsort(codes[at], kind="stable")]
            present = np.zeros(1 << _FILTER_BITS, bool)
            present[codes[at] >> np.uint64(64 - _FILTER_BITS)] = True
            seeds.append((codes[at], at, np.packbits(present)))
        return cls(item_ids, words.first, hashes, seeds)

    def find(self, texts: pa.Array, filters: list[np.ndarray]) -> list[list[dict]]:
        words = split_words(texts, ALPHANUMERIC)
        hashes, text = hash_words(words)[0], words.text_of_word
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        aligned = [np.empty(0, np.int64)]
        shifts = len(hashes) + len(self.hashes) + 1
        for mask, (codes, places, _), present in zip(MASKS, self.seeds, filters, strict=True):
            own = seed_hashes(hashes, mask)
            at = np.flatnonzero(present[own >> np.uint64(64 - _FILTER_BITS)])
            at = at[text[at] == text[at + len(mask) - 1]]
            low, high = np.searchsorted(codes, own[at], "left"), np.searchsorted(codes, own[at], "right")
            # Hits of a repetitive text are many, but fall on few alignments, so those are taken from a bounded number at a time.
            runs = np.cumsum(high - low)
            for part in np.split(np.arange(len(at)), np.flatnonzero(np.diff(runs // HITS_AT_A_TIME)) + 1):
                n = (high - low)[part]
                hit = np.repeat(at[part], n)
                place = places[np.repeat(low[part] - (np.cumsum(n) - n), n) + np.arange(len(hit))]
                item = np.searchsorted(self.first, place, "right") - 1
                aligned.append(np.unique((text[hit] * len(self.item_ids) + item) * shifts + hit - place + len(self.hashes)))
        alignments = np.unique(np.concatenate(aligned))
        for pair, own_shifts in groupby(alignments.tolist(), lambda a: a // shifts):
            t, item = divmod(pair, len(self.item_ids))
            passages, known = [], {}
            for shift in (a % shifts - len(self.hashes) for a in own_shifts):
                start = max(int(words.first[t]), int(self.first[item]) + shift)
                stop = min(int(words.first[t + 1]), int(self.first[item + 1]) + shift)
                same = hashes[start:stop] == self.hashes[start - shift : stop - shift]
                key = same.tobytes()
                if key not in known:
                    known[key] = separate_overlaps(same)
                passages += [(start + a - int(words.first[t]), same[a:b]) for a, b in known[key]]
            found[t] += [
                {"item_id": self.item_ids[item], "start_word": start, "n_words": n, "matching_words": matching}
                for start, n, matching in merged_passages(passages)
            ]
        return found


def merged_passages(passages: list[tuple[int, np.ndarray]]) -> list[tuple[int, int, int]]:
    """First word, length and agreeing words of passages ``(first word, which words agree)``, those that overlap made one.

    A repeated word meets an item at every shift; that is one passage.
    """
    if not passages:
        return []
    passages = sorted(passages, key=lambda p: p[0])
    starts = np.array([start for start, _ in passages])
    reach = np.maximum.accumulate(starts + [len(same) for _, same in passages])
    opens = [0, *(np.flatnonzero(starts[1:] >= reach[:-1]) + 1).tolist(), len(passages)]
    merged = []
    for i, j in pairwise(opens):
        first = int(starts[i])
        agrees = np.zeros(int(reach[j - 1]) - first, bool)
        for start, same in passages[i:j]:
            agrees[start - first : start - first + len(same)] |= same
        merged.append((first, len(agrees), int(agrees.sum())))
    return merged


def longest_overlap(same: np.ndarray) -> tuple[int, int] | None:
    """Limits of the longest stretch of ``MIN_WORDS`` or more that is at least ``MIN_SIMILARITY`` similar.

    Differing words at its ends are left off, as long as ``MIN_WORDS`` remain.
    """
    differing, agreeing = _SHARE.numerator, _SHARE.denominator - _SHARE.numerator
    if np.count_nonzero(same) < _SHARE * MIN_WORDS:
        return None
    # A stretch is similar enough if the sum at its stop is no lower than at its start.
    sums = np.concatenate([[0], np.cumsum(np.where(same, agreeing, -differing))])
    highest_after = np.maximum.accumulate(sums[::-1])
    stops = len(same) - np.searchsorted(highest_after, sums)
    start = int(np.argmax(stops - np.arange(len(sums))))
    stop = int(stops[start])
    if stop - start < MIN_WORDS:
        return None
    agree = np.flatnonzero(same[start:stop]) + start
    stop = max(int(agree[-1]) + 1, start + MIN_WORDS)
    return min(int(agree[0]), stop - MIN_WORDS), stop


def separate_overlaps(same: np.ndarray) -> list[tuple[int, int]]:
    """Limits of the longest overlap, then of the longest ones in the words before and after it, and so on, in order."""
    found, left = [], [(0, len(same))]
    while left:
        first, last = left.pop()
        if stretch := longest_overlap(same[first:last]):
            start, stop = first + stretch[0], first + stretch[1]
            found.append((start, stop))
            left += [(first, start), (stop, last)]
    return sorted(found)


def _search(index: SeedIndex):
    cached = []

    @F.arrow_udf(OVERLAPS)
    def overlaps(texts: pa.Array) -> pa.Array:
        if not cached:
            cached.extend(np.unpackbits(packed).astype(bool) for _, _, packed in index.seeds)
        found = [row for _, piece in pieces(texts) for row in index.find(piece, cached)]
        ints = [(n, pa.int64()) for n in ("item_id", "start_word", "n_words", "matching_words")]
        return pa.array(found, pa.list_(pa.struct(ints)))

    return overlaps


def find_overlaps(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` with ``overlaps``: every passage shared with a benchmark item.

    An overlap has at least ``MIN_WORDS`` words, of which ``MIN_SIMILARITY`` or
    more agree in place. Passages of an item that overlap in the document are
    one, whose matching words agree in any of them. Words are runs of letters and digits, A-Z lower-cased.
    Items shorter than that can't be found, and neither can null texts; their
    rows stay, with an empty list. The benchmark is the query set: it is sent
    to the executors in blocks of bounded size, and every block searches all
    documents. Of several blocks, each is searched and its finds written before
    the next is read, so memory doesn't grow with the benchmark.
    """
    items = benchmark.select(F.col(item_col).alias("item_id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    words = items.agg(F.sum(F.octet_length("text") / 2)).first()[0] or 0
    blocks = int(words // BLOCK_WORDS) + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))

    def search(b: int) -> Column:
        rows = items.where(block == b).collect()
        return _search(SeedIndex.build([r["item_id"] for r in rows], [r["text"] for r in rows]))(F.col(text_col))

    if blocks == 1:
        return docs.withColumn("overlaps", search(0))
    # Finds depend on the text alone, so its hash leads back to the documents.
    text_hash = F.sha2(text_col, 256).alias("__text_hash")
    written = []
    for b in range(blocks):
        found = docs.select(text_hash, search(b).alias("__found")).dropDuplicates(["__text_hash"])
        written.append(materialize(found.where(F.size("__found") > 0), f"overlaps-{b}"))
    found = reduce(DataFrame.unionByName, written).groupBy("__text_hash").agg(F.flatten(F.collect_list("__found")).alias("__found"))
    joined = join_lookup(docs.select("*", text_hash), materialize(found, "overlaps"), ["__text_hash"], "left")
    return joined.withColumn("overlaps", F.coalesce("__found", F.array().cast(OVERLAPS))).drop("__text_hash", "__found")


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, columns unchanged."""
    found = find_overlaps(docs.withColumn("kept_columns", F.struct(*docs.columns)).select("text", "kept_columns"), benchmark)
    return found.where(F.size("overlaps") == 0).select("kept_columns.*")
