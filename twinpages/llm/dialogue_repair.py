"""Repair the turn structure of conversations at the least cost.

A sound conversation has roles ``(s?(ua)+)?``: perhaps a system turn, then user
and assistant turns in alternation; an empty one is sound too. Turns may be kept,
given another role or deleted, and empty turns may be inserted.

The cheapest repair is found by weighted CYK parsing. A symbol of the repair
grammar stands for a way through the role pattern, from one place in it to
another, so every rule joins two neighbouring spans: ``(p, q) -> (p, r) (r, q)``.
Single turns are the terminals, and insertions, which take up no turn, are closed
over beforehand. The cell of a span holds the cheapest edits for each symbol, and
of equally cheap ones the alphabetically first. All splits of a span give the
same cell in this grammar, so spans are joined in pairs, then in fours and so on.
That makes the work proportional to the number of turns, and long conversations
are parsed in blocks by several tasks.

Joining the first edits of two spans gives the first edits of both: two equally
cheap edits of one span are never each other's beginning, as the rest could hold
only insertions, which cost something.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinpages.operators.joins import shuffle_join
from twinpages.session import materialize

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5

# Places in the role pattern: before all turns, after a system, a user and an assistant turn.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_FINAL = (0, 3)
_ROLES = {"u": "user", "a": "assistant"}
_MUST_GO = "-"

Cell = dict[tuple[int, int], tuple[int, str]]


def _put(cell: Cell, symbol: tuple[int, int], cost: int, edits: str) -> None:
    if symbol not in cell or (cost, edits) < cell[symbol]:
        cell[symbol] = (cost, edits)


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for (start, q), (more, rest) in right.items():
            if r == start:
                _put(out, (p, q), cost + more, edits + rest)
    return out


def _insertions() -> Cell:
    """The cell of an empty span: inserted turns only."""
    step: Cell = {(p, q): (INSERT_COST, "I") for (p, role), q in _NEXT.items() if role in _ROLES}
    out: Cell = {(p, p): (0, "") for p in range(4)}
    for _ in range(3):
        for symbol, found in join_spans(out, step).items():
            _put(out, symbol, *found)
    return out


_EMPTY_SPAN = _insertions()


@lru_cache
def _turn_cell(code: str) -> Cell:
    """The cell of one turn, with insertions before it."""
    edits: Cell = {(p, p): (DELETE_COST, "D") for p in range(4)}
    if code != _MUST_GO:
        extra = TRUNCATED_COST if code.isupper() else 0
        for (p, role), q in _NEXT.items():
            if role == code.lower():
                _put(edits, (p, q), extra, "K")
            if role in _ROLES:
                _put(edits, (p, q), extra + REROLE_COST, "R")
    return join_spans(_EMPTY_SPAN, edits)


def _join_all(spans: list[Cell]) -> Cell:
    """Join neighbouring spans until one is left."""
    while len(spans) > 1:
        spans = [join_spans(*pair) if len(pair) == 2 else pair[0] for pair in (spans[i : i + 2] for i in range(0, len(spans), 2))]
    return spans[0]


@lru_cache(maxsize=10_000)
def parse_turns(codes: str) -> Cell:
    """The cell of a block of turns, each given as a letter.

    A letter is the initial of the role (``x`` for roles beside system, user and
    assistant), in upper case if the turn is truncated, or ``-`` if it must go.
    """
    return _join_all([_turn_cell(c) for c in codes])


def cheapest_edits(blocks: list[Cell]) -> tuple[int, str]:
    """Cost and edits that make a whole conversation sound."""
    whole = _join_all([*blocks, _EMPTY_SPAN])
    return min(whole[0, q] for q in _FINAL if (0, q) in whole)


def replay(edits: str, codes: str) -> list[tuple[str, int | None, str | None]]:
    """``edit, turn, role`` of every turn that is there after the edits; the role is None where it stays, the turn where it is new."""
    place, turn, out = 0, 0, []
    for edit in edits:
        if edit != "D":
            role = codes[turn].lower() if edit == "K" else "a" if place == 2 else "u"
            place = _NEXT[place, role]
            out.append((edit, None if edit == "I" else turn, None if edit == "K" else _ROLES[role]))
        turn += edit != "I"
    return out


_CELL = "array<struct<start:int,stop:int,cost:bigint,edits:string>>"
_PLAN = "struct<cost:bigint,audit:string,turns:array<struct<edit:string,place:bigint,role:string>>>"


def _parse(codes: pa.Array) -> pa.Array:
    cells = ([{"start": p, "stop": q, "cost": c, "edits": e} for (p, q), (c, e) in parse_turns(x).items()] for x in codes.to_pylist())
    return pa.array(cells, pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32(), "cost": pa.int64(), "edits": pa.string()})))


def _plan(conversations: pa.Array) -> pa.Array:
    """Edits of conversations given as lists of parsed blocks."""
    out = []
    for blocks in conversations.to_pylist():
        cost, audit = cheapest_edits([{(x["start"], x["stop"]): (x["cost"], x["edits"]) for x in b["cell"]} for b in blocks])
        places = [b["first"] + i for b in blocks for i in range(len(b["codes"]))]
        turns = replay(audit, "".join(b["codes"] for b in blocks))
        out.append({"cost": cost, "audit": audit, "turns": [{"edit": e, "place": None if t is None else places[t], "role": r} for e, t, r in turns]})
    turn = pa.struct({"edit": pa.string(), "place": pa.int64(), "role": pa.string()})
    return pa.array(out, pa.struct({"cost": pa.int64(), "audit": pa.string(), "turns": pa.list_(turn)}))


def _last_letter(text: Column) -> Column:
    """The last character that isn't ASCII white space; '' if there is none."""
    return F.right(F.regexp_replace(text, r"[\x20\x09-\x0D]+\z", ""), F.lit(1))


@dataclass
class Repair:
    """``reports`` has one row for each conversation, ``turns`` the turns that the repaired conversations have."""

    reports: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> Repair:
    """Find what is wrong with each conversation and repair it.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are ignored.
    Turns are taken in the order of ``turn``, nulls first, equal ones by role and
    text. A null role or text counts as one space. The first fault of a turn
    counts: *blank*, *duplicate* (its conversation has the same role and text
    before) or *truncated* (it doesn't end in ``.``, ``!`` or ``?``). Blank and
    duplicate turns are always deleted. A null ``conv_id`` is a conversation too;
    an empty table gives empty results.

    Reports have ``conv_id, gaps`` (missing turn numbers), ``blank, duplicate,
    truncated, illegal`` (neighbours whose roles may not follow each other),
    ``cost`` and ``audit``: the initials of the edits Keep, Rerole, Delete and
    Insert in order. Repaired turns have ``conv_id, step, edit, role, text``.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text")).withColumn("same", F.md5("text"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    # The beginning of a text is enough to tell the tasks apart, and keeps whole texts out of the sampled limits.
    ordered = rows.repartitionByRange(*order, F.left("text", F.lit(20))).sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id())
    initial = F.substring("role", 1, 1)
    ordered = ordered.withColumns({"initial": F.when(initial.isin("s", "u", "a"), initial).otherwise("x"), "last": _last_letter(F.col("text"))})
    ordered = materialize(ordered, "dialogue-turns")

    narrow = ordered.select("conv_id", "turn", "place", "initial", "last", F.xxhash64("conv_id", "role", "same").alias("key_1"), F.hash("same", "role", "conv_id").alias("key_2"))
    earliest = narrow.groupBy("key_1", "key_2").agg(F.min("place").alias("earliest"))
    narrow = shuffle_join(narrow, earliest, ["key_1", "key_2"])
    fault = F.when(F.col("last") == "", "blank").when(F.col("earliest") < F.col("place"), "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    judged = narrow.withColumn("fault", F.coalesce(fault, F.lit("")))
    code = F.when(F.col("fault").isin("blank", "duplicate"), _MUST_GO).when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))

    # A conversation's turns stand together in one part of the ordered table, or in several parts that follow each other.
    blocks = judged.groupBy("conv_id", F.shiftright("place", 33).alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("place", code.alias("code"), "initial"))).alias("turns"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.min("turn").alias("least"),
        F.max("turn").alias("most"),
        F.count_distinct("turn").alias("numbers"),
        F.min("place").alias("first"),
    )
    blocks = blocks.withColumns({"codes": F.array_join("turns.code", ""), "initials": F.array_join("turns.initial", "")}).drop("turns")
    blocks = blocks.withColumn("cell", F.arrow_udf(_parse, _CELL)(F.col("codes")))
    whole = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("first", "codes", "initials", "cell", "least", "most", "numbers"))).alias("blocks"),
        *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.min("least").alias("least"),
        F.max("most").alias("most"),
    )
    # A turn number that a block shares with the one before is counted once.
    again = F.aggregate(
        F.sequence(F.lit(1), F.size("blocks")),
        F.lit(0).cast("bigint"),
        lambda n, i: n + F.when((i > 1) & (F.try_element_at("blocks.most", i - 1) == F.try_element_at("blocks.least", i)), 1).otherwise(0),
    )
    numbers = F.aggregate("blocks.numbers", F.lit(0).cast("bigint"), lambda n, x: n + x) - again
    initials = F.array_join("blocks.initials", "")
    parsed = F.transform("blocks", lambda b: F.struct(b["first"].alias("first"), b["codes"].alias("codes"), b["cell"].alias("cell")))
    plans = whole.select(
        "conv_id",
        F.coalesce(F.col("most") - F.col("least") + 1 - numbers, F.lit(0)).alias("gaps"),
        "blank",
        "duplicate",
        "truncated",
        (F.length(initials) - 1 - F.regexp_count(initials, F.lit("s(?=u)|u(?=a)|a(?=u)"))).cast("bigint").alias("illegal"),
        F.arrow_udf(_plan, _PLAN)(parsed).alias("plan"),
    )
    plans = materialize(plans, "dialogue-plans")
    steps = plans.select("conv_id", F.posexplode("plan.turns").alias("step", "x")).select("conv_id", "step", "x.edit", "x.place", F.col("x.role").alias("new_role"))
    kept = shuffle_join(steps.where("place IS NOT NULL"), ordered.select("place", "role", "text"), "place")
    kept = kept.select("conv_id", "step", "edit", F.coalesce("new_role", "role").alias("role"), "text")
    inserted = steps.where("place IS NULL").select("conv_id", "step", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    reports = plans.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "plan.cost", "plan.audit")
    return Repair(reports, kept.unionByName(inserted))
