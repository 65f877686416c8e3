"""Training-data operators against brute force, round trips and held-out accuracy. All texts are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from twinpages.llm import decontamination
from twinpages.llm.decontamination import SeedIndex, find_overlaps, without_benchmark_passages
from twinpages.llm.exact_dedup import _partition_filters, exact_copies, repeated_fingerprints
from twinpages.llm.license_rules import CLAUSES, Rule, all_rules
from twinpages.llm.license_scan import LicenseScanner, scan_licenses
from twinpages.llm.line_dedup import without_repeated_lines
from twinpages.llm.mixing import mix_sources, repeat_copies
from twinpages.llm.quality import quality_scores
from twinpages.llm.queries import repeated_lines
from twinpages.llm.sharding import assign_shards
from twinpages.llm.simhash import keep_one_per_group, simhash_groups
from twinpages.llm.token_files import read_token_files, token_positions, write_token_files
from twinpages.llm.toxicity import toxicity, train_toxicity
from twinpages.llm.words import hash_words, split_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string"
WORDS = [a + b for a in "ka lo mi ren tus vor".split() for b in "ba de fin gol hus".split()]


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null and blank texts, copies, a long text, a null source and a column with a clashing name."""
    texts = [None, "", " \n", sentence(1, 80), sentence(1, 80).replace(" ", "\t"), sentence(1, 80) + " end", sentence(2, 20_000)]
    texts += [sentence(s, 30 + s) for s in range(3, 40)]
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_exact_copies_equal_grouping_by_normalised_text(docs):
    groups = {}
    for row in docs.collect():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", row.text or ""), []).append(row.doc_id)
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_copies(docs).collect()} == want


def test_repeated_fingerprints_are_counted_over_many_batches(spark):
    """Filters of several partitions and of many small batches merge to the counts of a plain count."""
    values = [random.Random(i).randrange(300) << 30 for i in range(2_000)]
    want = {v: n for v, n in Counter(values).items() if n > 1}
    table = spark.createDataFrame([(v,) for v in values], "fingerprint bigint").repartition(5)
    assert dict(map(tuple, repeated_fingerprints(table).collect())) == want
    batches = [pa.RecordBatch.from_arrays([pa.array(values[i : i + 7], pa.int64())], ["fingerprint"]) for i in range(0, 2_000, 7)]
    (whole,) = _partition_filters(1)(iter(batches))
    assert sum(np.frombuffer(whole.column("counts")[0].as_py(), np.int64)) == 2_000


def brute_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components_equal_all_pairs_search(docs):
    prints = {r.doc_id: brute_fingerprint(r.text or "") for r in docs.collect()}
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups(docs, 4, 4).collect()}
    assert got == {i: (prints[i], component[i]) for i in prints}
    kept = keep_one_per_group(docs, 4, 4)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(component.values())


def test_shards_are_gapless_and_hold_every_row(docs):
    rows = assign_shards(docs, 4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(docs.count()))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_repeated_rows_are_split_and_pairs_of_copies_are_not(spark):
    rows = [(i, sentence(i // 2, 40 + i // 2 % 30)) for i in range(2_000)] + [(5_000, sentence(9_000, 300))] * 2_000
    placed = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), 8).collect()
    sizes = {s: sum(r.size for r in placed if r.shard == s) for s in range(8)}
    assert max(sizes.values()) < 1.02 * min(sizes.values())
    for shard in sizes:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == len(rows) and len({(r.text, r.shard) for r in placed if r.doc_id < 2_000}) == 1_000


def test_mix_comes_near_its_targets_and_is_repeatable(docs):
    mixed = mix_sources(docs).cache()
    rows = mixed.collect()
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * total)
    for source, target in {r.source: r.target for r in rows}.items():
        taken = sum(r.copies * r.size for r in rows if r.source == source)
        assert abs(taken - target) <= largest and max(r.copies for r in rows) <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(3)).collect()))
    assert repeat_copies(mixed, ["doc_id"]).count() == sum(r.copies for r in rows)


def test_token_files_round_trip(spark, docs, tmp_folder):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    extra = ["It's É, Σας! a.b,, ÀÉ.", "x<|endoftext|>Y", "ǅ é 12,5."]
    odd = docs.unionByName(spark.createDataFrame([(100 + i, t) for i, t in enumerate(extra)], "doc_id bigint, text string"), True)
    write_token_files(odd, f"{tmp_folder}/tokens", path, 2)
    tokenizer = Tokenizer.from_file(path)
    want = {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd.collect()}
    assert {r.doc_id: r.ids for r in read_token_files(spark, f"{tmp_folder}/tokens").collect()} == want
    start = 0
    for row in sorted(token_positions(spark, f"{tmp_folder}/tokens").collect()):
        assert (row.start, row.n_tokens) == (start, len(want[row.doc_id]))
        start += row.n_tokens


def test_overlaps_tolerate_changed_words_and_spare_clean_text(spark, docs):
    item = sentence(500, 40)
    changed = item.split()
    for i in (6, 15, 23, 31):
        changed[i] = "zzz"
    leaks = spark.createDataFrame([(900, f"before {item} after"), (901, " ".join(changed).upper())], "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(7, item), (8, None)], "item_id bigint, text string")
    both = docs.unionByName(leaks, True)
    found = {r.doc_id: (o.item_id, o.start_word, o.n_words, o.matching_words) for r in find_overlaps(both, benchmark).collect() for o in r.overlaps}
    assert found == {900: (7, 1, 40, 40), 901: (7, 0, 40, 36)}
    assert without_benchmark_passages(both, benchmark).count() == docs.count()


def test_every_passage_that_is_similar_enough_is_found(spark):
    """All ways to change up to a fifth of 10 to 19 words, and every fifth word of a long passage."""
    lengths = [*range(10, 20), 59]
    items = {n: sentence(700 + n, n).split() for n in lengths}
    changes = [(n, places) for n in lengths[:-1] for k in range(n // 5 + 1) for places in combinations(range(n), k)]
    changes.append((59, tuple(range(4, 59, 5))))
    texts = [" ".join("zzz" if i in places else word for i, word in enumerate(items[n])) for n, places in changes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame([(n, " ".join(words)) for n, words in items.items()], "item_id int, text string")
    found = {(r.doc_id, o.item_id): o for r in find_overlaps(docs, benchmark).collect() for o in r.overlaps}
    for i, (n, places) in enumerate(changes):
        overlap = found[i, n]
        assert overlap.matching_words == n - len(places)
        assert 10 <= overlap.n_words <= n and overlap.matching_words >= 0.8 * overlap.n_words


def test_passages_around_a_replaced_middle_are_both_found(spark):
    item = sentence(800, 50).split()
    text = " ".join([*item[:15], *["zzz"] * 20, *item[35:]])
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")
    assert [tuple(o) for o in find_overlaps(docs, benchmark).first().overlaps] == [(7, 0, 15, 15), (7, 35, 15, 15)]


def test_overlaps_equal_a_sliding_search_of_repetitive_texts(spark):
    """Few different words, so that texts meet items at many shifts."""
    rng = random.Random(5)
    texts = [rng.choices("abcd", [4, 2, 1, 1], k=rng.randint(0, 45)) for _ in range(60)]
    items = [rng.choices("abcd", [4, 2, 1, 1], k=rng.randint(8, 25)) for _ in range(6)]

    def shared_words(text, item):
        """Words of the text in any stretch of 10 or more that agrees with the item to four fifths, ends agreeing."""
        words = set()
        for shift in range(-len(item), len(text)):
            same = {i: text[i] == item[i - shift] for i in range(max(0, shift), min(len(text), len(item) + shift))}
            for start, stop in combinations([*same, max(same, default=-1) + 1], 2):
                if stop - start >= 10 and 5 * sum(same[i] for i in range(start, stop)) >= 4 * (stop - start):
                    words.update(range(start, stop))
        return words

    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string")
    found = {}
    for row in find_overlaps(docs, benchmark).collect():
        for o in row.overlaps:
            found.setdefault((row.doc_id, o.item_id), []).append(range(o.start_word, o.start_word + o.n_words))
    want = {(i, j): words for i, t in enumerate(texts) for j, item in enumerate(items) if (words := shared_words(t, item))}
    assert found.keys() == want.keys() and len(want) > 20
    for pair, passages in found.items():
        covered = [i for passage in passages for i in passage]
        assert len(covered) == len(set(covered)) and set(covered) <= want[pair]


def test_a_word_repeated_without_end_is_one_passage():
    index = SeedIndex.build([7], ["the " * 50])
    filters = [np.unpackbits(packed).astype(bool) for _, _, packed in index.seeds]
    found = index.find(pa.array(["the " * 32_000, None, "a " * 40]), filters)
    assert found == [[{"item_id": 7, "start_word": 0, "n_words": 32_000, "matching_words": 32_000}], [], []]


def test_large_benchmark_is_searched_block_by_block(spark, docs, monkeypatch):
    items = [(i, sentence(s, 30 + s)) for i, s in enumerate(range(3, 9))] + [(9, sentence(3, 33)), (10, None)]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def overlaps(found):
        return {r.doc_id: sorted(map(tuple, r.overlaps)) for r in found.collect()}

    whole = find_overlaps(docs, benchmark)
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 300)
    in_blocks = find_overlaps(docs, benchmark)
    assert in_blocks.schema.simpleString() == whole.schema.simpleString()
    assert overlaps(in_blocks) == overlaps(whole) and sum(map(len, overlaps(whole).values())) == 7
    # The finds are read from storage: no block's index is left in the plan.
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (whole, in_blocks)]
    assert ["EvalPython" in plan for plan in plans] == [True, False]


def test_later_runs_of_lines_are_removed_whole(spark):
    long, tail = sentence(600, 60), sentence(601, 5)
    texts = [f"a\n{long}\n{tail}\nb", f"c\n{tail}\nd", f"{long}\n{tail}\ne", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in without_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], []), 1: (texts[1], []), 2: ("e", [0, 1]), 3: (None, []), 4: ("", [])}


@pytest.mark.parametrize("longest", [1, 4, 14])
def test_removed_lines_equal_a_search_of_all_stretches(spark, longest):
    """Documents made of a few lines, so that runs repeat in part, within a document and with other neighbours."""
    rng = random.Random(longest)
    lines = [sentence(900 + i, rng.randint(1, longest)) for i in range(7)] + [" "]
    runs = [rng.choices(lines, k=rng.randint(2, 9)) for _ in range(6)]
    texts = [[line for _ in range(rng.randint(0, 5)) for line in rng.choice([*runs, rng.choices(lines, k=3)])] for _ in range(40)]
    least, seen, want = 12, set(), {}
    for doc, text in enumerate(texts):
        full = [i for i, line in enumerate(text) if line.strip()]
        lost = set()
        for a in range(len(full)):
            for b in range(a, len(full)):
                run = tuple(text[i] for i in full[a : b + 1])
                if sum(len(line.split()) for line in run) >= least:
                    if run in seen:
                        lost.update(range(full[a], full[b] + 1))
                    seen.add(run)
        want[doc] = sorted(lost)
    docs = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.removed_lines for r in without_repeated_lines(docs, least).collect()}
    assert got == want and any(want.values())


def test_documents_that_lose_no_lines_are_listed_too(spark, tmp_folder):
    long = sentence(600, 60)
    texts = [f"a\n{long}", f"{long}\nb", "c\nd", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_folder}/documents.parquet")
    got = {r.doc_id: (r.removed_lines, r.lines_left, r.text_crc32) for r in repeated_lines(spark, tmp_folder).collect()}
    left = [texts[0], "b", "c\nd", ""]
    want = {i: ([0] if i == 1 else [], len(t.split("\n")) if t else 0, crc32(t.encode())) for i, t in enumerate(left)}
    assert got == want | {4: ([], 0, None)}


def test_licence_names_and_suppression(spark):
    texts = ["Licensed under the Apache License, Version 2.0. MIT-License", "nur mit Lizenz", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select("i", scan_licenses(F.col("text")).alias("f"))
    got = {r.i: (r.f.n_words, r.f.n_base, r.f.first_word, r.f.last_word, r.f.base_labels, r.f.labels) for r in rows.collect()}
    assert got[0] == (10, 2, 3, 8, ["apache", "mit"], ["apache", "apache-2.0", "mit"])
    assert got[1] == (3, 0, None, None, [], []) and got[2] == (0, 0, None, None, [], [])


def phrases(pattern: str) -> list[str]:
    """What a rule's pattern accepts: every choice of alternatives, optional parts and spellings, one digit for all."""

    def choices(at: int) -> tuple[list[str], int]:
        done, line = [], [""]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                done, line, at = done + line, [""], at + 1
                continue
            if pattern.startswith("(?:", at):
                part, at = choices(at + 3)
            elif pattern[at] == "[":
                part, at = list(pattern[at + 1 : pattern.index("]", at)]), pattern.index("]", at)
            elif pattern.startswith(r"\d", at):
                part, at = ["3"], at + 1
            elif pattern.startswith(".{1,90}?", at):
                part, at = [" as in "], at + 7
            else:
                part = [pattern[at]]
            at += 1
            if pattern[at : at + 1] == "?":
                part, at = ["", *part], at + 1
            line = [a + b for a in line for b in part]
        return done + line, at

    return choices(0)[0]


def test_licence_rules_find_all_that_their_patterns_accept():
    missed = []
    # Finds nothing; the scanner maps spellings of these keywords, so some rule must have them.
    spellings = Rule("none", ("license", "licensed", "licenses"), "(?!)", 0, 0.0)
    for rule in all_rules():
        accepted = phrases(rule.pattern)
        assert all(re.fullmatch(rule.pattern, phrase) for phrase in accepted)
        found = LicenseScanner([rule, spellings]).scan(pa.array(accepted))
        missed += [(rule.label, phrase) for phrase, row in zip(accepted, found, strict=True) if not row["detections"]]
    assert missed == []


def test_licence_clauses_are_found_whole_and_near_misses_left():
    clauses = [line.split("; ") for line in CLAUSES.strip().splitlines()]
    for label, keywords, clause in clauses:
        assert set(keywords.split()) <= set(clause.split()), clause
        rule = Rule(label, tuple(keywords.split()), clause, 40, 0.95)
        spellings = Rule("none", ("license", "licensed", "licenses"), "(?!)", 0, 0.0)
        near_miss = " ".join([*clause.split()[:-1], "otherwise"])
        found = LicenseScanner([rule, spellings]).scan(pa.array([f"Note: {clause.capitalize()}.", near_miss]))
        assert [[d["label"] for d in row["detections"]] for row in found] == [[label], []], clause
    assert len({clause for _, _, clause in clauses}) == len(clauses) > 100


def test_classifiers_on_held_out_documents(spark):
    rows = []
    for i in range(400):
        text = sentence(i, 60)
        rows.append((i, text + " vilebad" if i % 5 == 0 else text.replace(" ", "## ") if i % 5 == 1 else text, int(i % 5 != 1), int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int").cache()
    known = F.col("doc_id") % 4 != 2
    model = train_toxicity(table, table, known)
    scored = table.where(~known).select("toxic", toxicity(F.col("text"), model).alias("score")).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in scored)
    good = quality_scores(table, table, known).join(table, "doc_id").where(~known).collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in good) >= 0.97 * len(good)


def test_beginnings_of_very_long_words_match_those_of_short_ones():
    long, short = (hash_words(split_words(pa.array([t])), (4, 6)) for t in ("abcdef" + "x" * 200_000, "abcdefgh"))
    assert [h[0] for h in long[1:]] == [h[0] for h in short[1:]] and long[0][0] != short[0][0]


def test_empty_table(docs):
    none = docs.where("false")
    for result in (exact_copies(none), simhash_groups(none, 4, 4), assign_shards(none), mix_sources(none), without_repeated_lines(none)):
        assert result.count() == 0
