"""Removal of repeated runs of lines, found by winnowing over line hashes.

A window is the shortest stretch of lines from some line on that holds a given
number of words. The line with the smallest hash in each window is selected as
a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing", 2003), so any two
copies of a run of that length have a fingerprint at the same line of the run.
Fingerprints that stand at several places are joined, and only around those are
lines compared: a match is extended to the left and to the right until it holds
enough words, in every way that keeps the fingerprint inside. Each stretch is
matched with the first place where it stands, not with all others, so a passage
that many documents share costs one row for each. All of it is DataFrame
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinpages.operators.joins import join_lookup, shuffle_join
from twinpages.operators.set_groups import content_key
from twinpages.session import materialize

#: Shortest repeated run that is removed, in words.
MIN_RUN_WORDS = 50

_PLACE = ["line_doc", "line_text"]


def _lines(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """Each line with words, once per document: place, 128-bit hash and number of words."""
    lines = F.transform(
        F.split(text_col, "\n"),
        lambda line, i: F.struct(i.alias("line"), content_key(F.array(F.trim(line))).alias("hash"), F.regexp_count(line, F.lit(r"\S+")).alias("words")),
    )
    listed = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("line_doc"), F.xxhash64(text_col).alias("line_text"), F.filter(lines, lambda x: x["words"] > 0).alias("lines")
    )
    return listed.dropDuplicates(_PLACE).select(*_PLACE, F.inline("lines"))


def fingerprints(lines: DataFrame, min_words: int) -> DataFrame:
    """The lines selected by some window, each with ``around``: itself and the lines on both sides that a match may need.

    Those are the lines with fewer than ``min_words`` between them and the
    fingerprint, the words of one of the two counted in.
    """
    document = Window.partitionBy(*_PLACE)
    after = F.sum("words").over(document.orderBy("line"))
    counted = lines.withColumn("after", after).withColumn("before", F.col("after") - F.col("words"))
    reach = min_words - 1
    window = document.orderBy("before").rangeBetween(Window.currentRow, reach)
    full = F.max("after").over(window) - F.col("before") >= min_words
    windows = counted.withColumn("selected", F.when(full, F.min(F.struct("hash", "line")).over(window)["line"]))
    line = F.struct("line", "hash", "before", "after")
    sides = [F.collect_list(line).over(document.orderBy(c).rangeBetween(-reach, reach)).alias(f"by_{c}") for c in ("before", "after")]
    selections = F.collect_set("selected").over(document.orderBy("before").rangeBetween(-reach, Window.currentRow))
    reached = windows.select(*_PLACE, "line", "hash", *sides, selections.alias("selections"))
    selected = reached.where(F.array_contains("selections", F.col("line")))
    return selected.select(*_PLACE, "line", "hash", F.array_sort(F.array_union("by_before", "by_after")).alias("around"))


def _stretches(min_words: int) -> Column:
    """Ways to extend a fingerprint to a stretch of ``min_words``, as short as its start or its end allows: ``start, end, content``."""

    def enough(first: Column, last: Column) -> Column:
        return last["after"] - first["before"] >= min_words

    def stretch(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), end.alias("end"))

    def numbers(lines: Column) -> Column:
        return F.transform(lines, lambda x: x["line"])

    def content(s: Column) -> Column:
        inside = F.filter("around", lambda x: x["line"].between(s["start"], s["end"]))
        return content_key(F.transform(inside, lambda x: x["hash"]))

    left = F.filter("around", lambda x: x["line"] <= F.col("line"))
    right = F.filter("around", lambda x: x["line"] >= F.col("line"))
    from_starts = F.transform(left, lambda a: stretch(a["line"], F.array_min(numbers(F.filter(right, lambda b: enough(a, b))))))
    from_ends = F.transform(right, lambda b: stretch(F.array_max(numbers(F.filter(left, lambda a: enough(a, b)))), b["line"]))
    whole = F.filter(F.array_union(from_starts, from_ends), lambda s: s["start"].isNotNull() & s["end"].isNotNull())
    return F.transform(whole, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), content(s).alias("content")))


def repeated_lines(docs: DataFrame, min_words: int = MIN_RUN_WORDS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``line_doc, line_text, removed_lines``: for each document with later repeats, the numbers of their lines.

    The order of the corpus is that of ids, then of lines; null ids come first.
    """
    selected = fingerprints(materialize(_lines(docs, text_col, id_col), "lines"), min_words)
    spot = F.struct(*_PLACE, "line")
    spots = selected.groupBy("hash").agg(F.min(spot).alias("low"), F.max(spot).alias("high"))
    shared = materialize(spots.where(F.col("low") < F.col("high")).select("hash"), "line-fingerprints")
    # Stretches are made where the fingerprints are read, so their surroundings aren't shuffled if the shared ones are few.
    matches = join_lookup(selected, shared, ["hash"], "left_semi")
    stretches = materialize(matches.select(*_PLACE, F.inline(_stretches(min_words))).distinct(), "line-stretches")
    # What repeats grows with the corpus, so this join shuffles at every size; adaptive execution splits hot keys.
    place = F.struct(*_PLACE, "start")
    first = stretches.groupBy("content").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    first = materialize(first.where(F.col("first") < F.col("last")).drop("last"), "line-first-places")
    later = shuffle_join(stretches, first, "content").where(place > F.col("first"))
    removed = later.select(*_PLACE, F.explode(F.sequence("start", "end")).alias("line")).distinct()
    return removed.groupBy(*_PLACE).agg(F.sort_array(F.collect_list("line")).alias("removed_lines"))


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_RUN_WORDS, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with repeated runs taken out of the text and their line numbers in ``removed_lines``.

    A run of lines with ``min_words`` or more words is removed wherever it
    stands after its first place in the corpus, in the same document too.
    Lines are compared by 128-bit hashes, without blanks at their ends. Blank lines don't break a
    run and go with it. Documents without repeats, null texts among them, stay
    as they are with an empty list; rows that repeat an id with the same text
    are one document. A column named ``removed_lines``, ``line_doc`` or
    ``line_text`` is replaced.
    """
    removed = materialize(repeated_lines(docs, min_words, text_col, id_col), "line-removed")
    rows = docs.drop("removed_lines").withColumns({"line_doc": F.col(id_col), "line_text": F.xxhash64(text_col)})
    joined = join_lookup(rows, removed, _PLACE, "left").drop(*_PLACE)
    return joined.withColumns(
        {
            text_col: F.when(F.col("removed_lines").isNull(), F.col(text_col)).otherwise(_keep_lines(F.col(text_col), F.col("removed_lines"))),
            "removed_lines": F.coalesce("removed_lines", F.array().cast("array<int>")),
        }
    )


def _keep_lines(text: Column, removed: Column) -> Column:
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
