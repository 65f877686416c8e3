"""Jobs without a SQL statement, checked against plain-Python versions of their rules."""

import itertools
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from twinpages.plans import tables

# Characters with the Unicode White_Space property.
WHITE_SPACE = "[\u0009-\u000d \u0085   -     　]+"


def words(text):
    if text is None:
        return None
    return sorted({p for p in re.split(WHITE_SPACE, text.lower()) if p})


def as_int(value):
    return int(value) if value is not None and re.fullmatch(r"\s*-?\d+\s*", value) else None


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_xml_scan_matches_a_dom_parser(spark, folder):
    elements = pq.read_table(f"{folder}/page_xml.parquet").to_pandas().drop_duplicates(["shard", "offset"])
    expected = {}
    for r in elements.itertuples():
        try:
            e = ET.fromstring(r.xml)
        except ET.ParseError:
            expected[(r.shard, r.offset)] = None
            continue
        revisions = [(as_int(x.findtext("id")), x.findtext("text") or "") for x in e.findall("revision")]
        expected[(r.shard, r.offset)] = (as_int(e.findtext("id")), e.findtext("title"), as_int(e.findtext("ns")), revisions)
    got = {}
    for r in tables.xml_page_scan(spark, folder).collect():
        if r["corrupt_record"] is not None:
            got[(r["shard"], r["offset"])] = None
        else:
            revisions = [(x["id"], x["text"]) for x in (r["revision"] or [])]
            got[(r["shard"], r["offset"])] = (r["id"], r["title"], r["ns"], revisions)
    assert got == expected


def test_word_jobs_match_python_rules(spark, folder):
    snippets = pq.read_table(f"{folder}/snippets.parquet").to_pandas()
    mine = {r["snippet_id"]: r["words"] for r in tables.whitespace_word_sets(spark, folder).collect()}
    assert mine == {s: words(t) for s, t in zip(snippets.snippet_id, snippets.text)}

    expected = set()
    for batch, group in snippets[snippets.text.notna()].groupby("batch_id"):
        sets = {r.slot: (r.snippet_id, set(words(r.text))) for r in group.itertuples()}
        if not any(s for _, s in sets.values()):
            continue
        for a, b in itertools.combinations(sorted(sets), 2):
            x, y = sets[a][1], sets[b][1]
            sim = 1.0 if not x and not y else len(x & y) / len(x | y)
            if 1.0 - sim <= 0.5:
                expected.add((batch, a, b, sets[a][0], sets[b][0], sim, 1.0 - sim))
    assert {tuple(r) for r in tables.text_comparison(spark, folder).collect()} == expected


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Murmur3 x86 32-bit in plain Python, unsigned."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF

    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & mask

    h = seed
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = rotl((k * c1) & mask, 15) * c2 & mask
        h = (rotl(h ^ k, 13) * 5 + 0xE6546B64) & mask
    k = int.from_bytes(data[aligned:], "little") if len(data) % 4 else 0
    if k:
        h ^= rotl((k * c1) & mask, 15) * c2 & mask
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    return h ^ (h >> 16)


def python_articles(folder):
    pages = pq.read_table(f"{folder}/dump_pages.parquet").to_pylist()
    out = set()
    for p in pages:
        revs = p["revision"] or []
        text = revs[0]["text"] if revs else None
        if p["ns"] != 0 or text is None or len(text.strip(" ")) < 50:
            continue
        if text.strip(" ").upper().startswith("#REDIRECT"):
            continue
        out.add((p["id"], p["title"], text))
    return out


def python_tokens(text):
    return [t for t in re.split(r"[^A-Za-z0-9_]+", text.lower()) if len(t) >= 2]


def pair_set(rows, threshold, width=None):
    """Id pairs of non-empty sets strictly within the threshold."""
    sets = []
    for pid, tokens in rows:
        s = {murmur3_32(t.encode()) % width for t in tokens} if width else set(tokens)
        if s:
            sets.append((pid, s))
    out = {}
    for (a, x), (b, y) in itertools.combinations(sets, 2):
        if a == b:
            continue
        i = len(x & y)
        d = 1.0 - i / (len(x) + len(y) - i)
        if d < threshold:
            key = (min(a, b), max(a, b))
            out[key] = min(d, out.get(key, 2.0))
    return out


def test_analysis_jobs_match_brute_force(spark, sf001):
    rows = [(pid, python_tokens(text)) for pid, _, text in python_articles(sf001)]
    assert murmur3_32(b"the") % (1 << 18) == 95889
    words = pair_set(rows, 0.3)
    hashed = {w: pair_set(rows, 0.3, w) for w in (1 << 16, 1 << 17, 1 << 18, 1 << 19)}
    expected = {
        (w, len(words), len(h), len(set(h) & set(words)), len(set(h) - set(words)), len(set(words) - set(h)))
        for w, h in hashed.items()
    }
    assert {tuple(r) for r in tables.hashing_width_effect(spark, sf001).collect()} == expected

    truth = hashed[1 << 18]
    bands = {r["band"]: r for r in tables.lsh_recall_by_similarity(spark, sf001).collect()}
    assert sum(r["n_truth"] for r in bands.values()) == len(truth)
    ones = sum(1 for d in truth.values() if 1.0 - d == 1.0)
    assert bands["1.0"]["n_truth"] == ones
    found = {(r["page_id_a"], r["page_id_b"]) for r in tables.pair_keys(spark, sf001).collect()}
    assert found <= set(truth)
    assert sum(r["n_found"] for r in bands.values()) == len(found)

    sweep = {(r["num_hash_tables"], r["threshold"]): r for r in tables.lsh_parameter_sweep(spark, sf001).collect()}
    for t in (0.1, 0.3, 0.5):
        n_truth = len(pair_set(rows, t, 1 << 18))
        for k in (1, 2, 5, 10, 20):
            assert sweep[(k, t)]["n_truth"] == n_truth
            assert sweep[(k, t)]["n_found"] <= n_truth
    assert sweep[(5, 0.3)]["n_found"] == len(found)


def test_draft_copies_match_brute_force(spark, data_dir):
    from twinpages.functions.minhash import DEFAULT_COEFFICIENTS

    folder = os.path.join(data_dir, "sf0.1")
    pages = pq.read_table(f"{folder}/dump_pages.parquet").to_pylist()
    rows = set()
    for p in pages:
        revs = p["revision"] or []
        text = revs[0]["text"] if revs else None
        if p["ns"] not in (0, 118) or text is None or len(text.strip(" ")) < 50:
            continue
        if not text.strip(" ").upper().startswith("#REDIRECT"):
            rows.add((p["id"], p["title"], p["ns"], text))

    def features(text):
        return {murmur3_32(t.encode()) % (1 << 18) for t in python_tokens(text)}

    def signature(s):
        return [min(((1 + i) * a + b) % 2038074743 for i in s) for a, b in DEFAULT_COEFFICIENTS]

    drafts = [(i, t, features(x)) for i, t, ns, x in rows if ns == 118]
    articles = [(i, t, features(x)) for i, t, ns, x in rows if ns == 0]
    expected = set()
    for (di, dt, ds), (ai, at, as_) in itertools.product(drafts, articles):
        if di == ai or not ds or not as_:
            continue
        inter = len(ds & as_)
        d = 1.0 - inter / (len(ds) + len(as_) - inter)
        if d < 0.3 and any(x == y for x, y in zip(signature(ds), signature(as_))):
            expected.add((di, dt, ai, at, d))
    assert expected
    assert {tuple(r) for r in tables.draft_copies(spark, folder).collect()} == expected


def test_band_tuning_picks_one_cheapest_setting_meeting_the_target(spark, sf001):
    rows = tables.lsh_band_tuning(spark, sf001).collect()
    chosen = [r for r in rows if r["chosen"]]
    assert len(chosen) == 1
    meeting = [r for r in rows if r["meets_target"]]
    assert chosen[0]["candidate_rows"] == min(r["candidate_rows"] for r in meeting)
    for r in rows:
        assert r["n_found"] <= r["n_truth"]
        assert r["hash_functions"] == r["bands"] * r["rows_per_band"]
