"""Licence detection with ordered signature rules.

Rules are regular expressions over the words of a text. A keyword prefilter on
word hashes decides which rules a text needs, so most texts meet none. A find
that lies within one of a higher priority, or within a longer one of the same
priority, is suppressed; what remains names the licences.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from twinpages.llm.license_rules import Rule, all_rules
from twinpages.llm.words import ALPHANUMERIC, Words, hash_words, pieces, split_words

#: Phrases whose places are all counted and whose labels always stand.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
BASE_CONFIDENCE = 0.6

FINDINGS = (
    "struct<n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:array<string>,labels:array<string>,"
    "score:double,detections:array<struct<label:string,start_word:bigint,end_word:bigint,priority:int>>>"
)


def suppress(found: list[tuple[int, int, int, Rule]]) -> list[tuple[int, int, int, Rule]]:
    """Finds ``(start, end, order, rule)`` that don't lie within one of higher priority, or of equal priority and greater length or earlier order."""
    stands: list[tuple[int, int, int, Rule]] = []
    # Limits of the finds that stand and lie within no other: both lists ascend, so a text with thousands of finds takes no pairwise search.
    starts: list[int] = []
    ends: list[int] = []
    for find in sorted(found, key=lambda f: (-f[3].priority, f[0] - f[1], f[2])):
        start, end = find[:2]
        before = bisect_right(starts, start)
        if before and ends[before - 1] >= end:
            continue
        stands.append(find)
        inside = slice(bisect_left(starts, start), bisect_right(ends, end))
        starts[inside], ends[inside] = [start], [end]
    return stands


@dataclass
class LicenseScanner:
    rules: list[Rule] = field(default_factory=all_rules)

    def __post_init__(self) -> None:
        base = [Rule(label, tuple(phrase.split()), phrase, 0, BASE_CONFIDENCE) for phrase, label in BASE_PHRASES.items()]
        self.all = base + self.rules
        self.patterns = [re.compile(rf"(?<![^ ])(?:{r.pattern})(?![^ ])") for r in self.all]
        # Patterns accept both spellings of licence, so their keyword does as well.
        spelled = {"licence": "license", "licenced": "licensed", "licences": "licenses"}
        keywords = sorted({k for r in self.all for k in r.keywords} | set(spelled))
        hashes = hash_words(split_words(pa.array(keywords)))[0]
        order = np.argsort(hashes)
        self.keyword_hashes = hashes[order]
        columns = {k: i for i, k in enumerate(sorted({k for r in self.all for k in r.keywords}))}
        self.keyword_columns = np.array([columns[spelled.get(keywords[i], keywords[i])] for i in order])
        self.needs = np.zeros((len(columns), len(self.all)), np.float32)
        for i, rule in enumerate(self.all):
            self.needs[[columns[k] for k in rule.keywords], i] = 1

    def scan(self, texts: pa.Array) -> list[dict]:
        words = split_words(texts, ALPHANUMERIC)
        hashes = hash_words(words)[0]
        place = np.minimum(np.searchsorted(self.keyword_hashes, hashes), len(self.keyword_hashes) - 1)
        hits = np.flatnonzero(self.keyword_hashes[place] == hashes)
        present = np.zeros((len(texts), len(self.needs)), np.float32)
        present[np.searchsorted(words.first, hits, "right") - 1, self.keyword_columns[place[hits]]] = 1
        wanted = present @ self.needs == self.needs.sum(axis=0)
        return [self._scan_one(words, i, np.flatnonzero(wanted[i]).tolist()) for i in range(len(texts))]

    def _scan_one(self, words: Words, text: int, rules: list[int]) -> dict:
        first, last = int(words.first[text]), int(words.first[text + 1])
        found: list[tuple[int, int, int, Rule]] = []
        if rules:
            limits = zip(words.starts[first:last].tolist(), words.ends[first:last].tolist(), strict=True)
            parts = [words.data[s:e].tobytes().decode(errors="replace") for s, e in limits]
            joined = " ".join(parts)
            starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
            for i in rules:
                for match in self.patterns[i].finditer(joined):
                    start, end = np.searchsorted(starts, match.span())
                    found.append((int(start), int(end), i, self.all[i]))
        base = [f for f in found if f[2] < len(BASE_PHRASES)]
        stands = suppress([f for f in found if f[2] >= len(BASE_PHRASES)])
        labels = {f[3].label for f in base}
        doubts = [1 - f[3].confidence for f in [*base, *stands]]
        return {
            "n_words": last - first,
            "n_base": len(base),
            "first_word": min((f[0] for f in base), default=None),
            "last_word": max((f[0] for f in base), default=None),
            "base_labels": sorted(labels),
            "labels": sorted(labels | {f[3].label for f in stands}),
            "score": 1 - float(np.prod(doubts)) if doubts else 0.0,
            "detections": [{"label": r.label, "start_word": s, "end_word": e, "priority": r.priority} for s, e, _, r in sorted(stands, key=lambda f: f[:3])],
        }


def scan_licenses(text: Column) -> Column:
    """Licences named or quoted in each whole text.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. ``detections`` are the surviving finds with their word limits,
    and ``score`` is the chance that at least one of them is right. Null texts
    count as empty: no words, no labels, score 0.
    """
    scanner: list[LicenseScanner] = []

    @F.arrow_udf(FINDINGS)
    def scan(texts: pa.Array) -> pa.Array:
        if not scanner:
            scanner.append(LicenseScanner())
        found = [row for _, piece in pieces(texts) for row in scanner[0].scan(piece)]
        return pa.array(found, _FINDINGS_TYPE)

    return scan(text)


_FINDINGS_TYPE = pa.struct(
    [
        *((n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")),
        *((n, pa.list_(pa.string())) for n in ("base_labels", "labels")),
        ("score", pa.float64()),
        ("detections", pa.list_(pa.struct([("label", pa.string()), ("start_word", pa.int64()), ("end_word", pa.int64()), ("priority", pa.int32())]))),
    ]
)
