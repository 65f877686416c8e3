"""SimHash near-duplicate detection with a generalised pigeonhole search.

Fingerprints are 64 bits wide and two documents are linked when theirs differ
in few bits. The search splits the 64 bits into groups and gives each group a
threshold of its own: if the thresholds plus one add up to the allowed
distance plus one, any two linked fingerprints agree within the threshold on
at least one group (Qin et al., "GPH: Similarity Search in Hamming Space",
2018). Bits that go together are put in one group, and thresholds are
allocated by dynamic programming on estimated candidate counts.
"""

from __future__ import annotations

import re
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.operators.joins import join_lookup
from twinpages.operators.components import connected_components
from twinpages.session import materialize

BITS = 64
#: Fingerprints that the search plan is estimated from; the search itself takes all of them.
PLAN_SAMPLE = 2_000
#: Cost of comparing one candidate pair, in units of the cost of shuffling one probe row.
CANDIDATE_COST = 0.05

_BLOCK_BYTES = 4 << 20
_SPACE = re.compile(rb"[ \t-\r]")


def _word_blocks(text: bytes):
    """Lists of words of at most about ``_BLOCK_BYTES``, so that a very long text isn't split at once."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + _BLOCK_BYTES)
        stop = cut.start() if cut else len(text)
        yield text[at:stop].lower().split()
        at = stop


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text: bit b is set if it is set in over half of the shingles' hashes."""
    ones, total, carried = np.zeros(BITS, np.int64), 0, []
    for block in _word_blocks(text):
        words = carried + block
        if len(words) < shingle_words:
            carried = words
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = [0, *(ends[: len(words) - shingle_words] + 1).tolist()]
        hashes = np.array(
            [xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)],
            np.uint64,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carried = words[len(words) - shingle_words + 1 :]
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(carried), 42) if carried else 0
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int) -> Column:
    """Fingerprint of each whole text as a bigint.

    Words are separated by ASCII white space and A-Z is lower-cased. A text
    with fewer words than a shingle hashes its whole word sequence; null and
    blank texts have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (fingerprint(t.as_buffer().to_pybytes(), shingle_words) if t.is_valid else 0 for t in texts)
        return pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return fingerprints(text)


def _group_bits(bits: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bit positions into equal groups, keeping correlated bits together."""
    centred = bits - bits.mean(axis=0)
    spread = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    related = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for g in range(groups):
        width = len(left) // (groups - g)
        members = [min(left)]
        left.remove(members[0])
        while len(members) < width:
            best = max(sorted(left), key=lambda b: related[b, members].sum())
            members.append(best)
            left.remove(best)
        out.append(sorted(members))
    return out


def _mask(positions) -> int:
    return sum(1 << p for p in positions)


def _allocate(costs: np.ndarray, budget: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost; ``costs[g, t + 1]`` is the cost of threshold t, where -1 skips the group.

    The thresholds plus one add up to ``budget``.
    """
    best = {0: (0.0, [])}
    for group in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for units, more in enumerate(group[: budget - used + 1]):
                total = cost + more
                if used + units not in step or total < step[used + units][0]:
                    step[used + units] = (total, [*chosen, units - 1])
        best = step
    return best[budget]


def plan_search(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[int, int]]:
    """``(mask, threshold)`` of each group of bits to search on.

    ``sample`` estimates how often two fingerprints agree on a group within
    each threshold. The result finds every pair within ``max_distance``
    whatever the sample; the sample only decides how many candidates that takes.
    """
    sample = sample if len(sample) > 1 else np.array([0, 2**64 - 1], np.uint64)
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    a, b = np.triu_indices(len(sample), 1)
    different = sample[a] ^ sample[b]
    plans = []
    for groups in range(2, max_distance + 2):
        masks = [_mask(g) for g in _group_bits(bits, groups)]
        costs = np.zeros((groups, max_distance + 2))
        for g, mask in enumerate(masks):
            width = mask.bit_count()
            apart = np.bitwise_count(different & np.uint64(mask))
            for t in range(max_distance + 1):
                probes = sum(comb(width, k) for k in range(t + 1))
                # Groups are at least as selective as evenly spread bits would be when the sample is too small to tell.
                agreeing = max(np.mean(apart <= t), probes / 2.0**width)
                costs[g, t + 1] = (1 + probes) * rows + CANDIDATE_COST * agreeing * rows * rows / 2
        cost, thresholds = _allocate(costs, max_distance + 1)
        plans.append((cost, [(m, t) for m, t in zip(masks, thresholds, strict=True) if t >= 0]))
    return min(plans)[1]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """``a, b``: all pairs of different fingerprints (``fingerprint``, each once) within ``max_distance`` bits, ``a < b``.

    Each fingerprint is looked up under every value of a bit group within the
    group's threshold. The distance is checked inside the join, so only linked
    pairs leave it.
    """
    rows = prints.count()
    sample = prints.orderBy(F.xxhash64("fingerprint")).limit(PLAN_SAMPLE).toPandas()["fingerprint"]
    plan = plan_search(sample.to_numpy(np.int64).view(np.uint64), rows, max_distance)
    kept, near = [], []
    for group, (mask, threshold) in enumerate(plan):
        positions = [b for b in range(BITS) if mask >> b & 1]
        flips = [_signed(_mask(c)) for k in range(threshold + 1) for c in combinations(positions, k)]
        kept.append(F.struct(F.lit(group).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).alias("value")))
        near.append((group, mask, flips))
    index = prints.select(F.col("fingerprint").alias("a"), F.explode(F.array(*kept)).alias("key")).select("a", "key.*")
    probes = None
    for group, mask, flips in near:
        flipped = F.explode(F.array(*[F.lit(f).cast("bigint") for f in flips])).alias("flip")
        value = F.col("flip").bitwiseXOR(F.col("b").bitwiseAND(F.lit(_signed(mask))))
        part = prints.select(F.col("fingerprint").alias("b"), flipped).select("b", F.lit(group).alias("part"), value.alias("value"))
        probes = part if probes is None else probes.unionByName(part)
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return (
        index.alias("i")
        .join(probes.alias("p"), (F.col("i.part") == F.col("p.part")) & (F.col("i.value") == F.col("p.value")) & (F.col("a") < F.col("b")) & close)
        .select("a", "b")
    )


def simhash_groups(docs: DataFrame, shingle_words: int, max_distance: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of ``docs``.

    Documents are in one component if a chain of links joins them, where a
    link is a distance of at most ``max_distance`` bits; ``component_id`` is
    the smallest id in it. Equal fingerprints are searched once. Rows with a
    null id keep their row and never name a component unless all ids in it
    are null. An empty table gives an empty result.
    """
    prints = materialize(
        docs.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")), "simhash-documents"
    )
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    links = linked_fingerprints(distinct.select("fingerprint"), max_distance)
    linked = connected_components(links, "a", "b").withColumnRenamed("node", "fingerprint")
    named = distinct.join(linked, "fingerprint").select("fingerprint", "component", "first_id")
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    merged = materialize(join_lookup(named, names, ["component"]).select("fingerprint", "component_id"), "simhash-components")
    classes = distinct.join(merged, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return prints.join(materialize(classes, "simhash-classes"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int, max_distance: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component the row with its smallest id stays.

    Rows that repeat that id with the same fingerprint are one document and
    all stay, as do rows with a null id. Columns are unchanged.
    """
    groups = simhash_groups(docs, shingle_words, max_distance, text_col, id_col)
    dropped = groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias(id_col)).distinct()
    return join_lookup(docs, materialize(dropped, "simhash-dropped"), [id_col], "left_anti")
