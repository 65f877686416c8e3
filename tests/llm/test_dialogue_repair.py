"""Repair of conversations against a search of all edits. All turns are made up for the tests."""

import re
from functools import cache
from itertools import product

from twinpages.llm.dialogue_repair import cheapest_edits, parse_turns, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def all_edits(codes):
    """Every outcome as ``cost, audit, roles``, with at most two insertions in one place."""

    @cache
    def rest(i):
        inserts = [(0, "", "")] + [(5 * n, "I" * n, "".join(r)) for n in (1, 2) for r in product("ua", repeat=n)]
        if i == len(codes):
            return inserts
        code = codes[i]
        edits = [(2, "D", "")]
        if code != "-":
            extra = 5 * code.isupper()
            edits += [(extra, "K", code.lower()), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
        return [tuple(a + b + c for a, b, c in zip(x, y, z, strict=True)) for x in inserts for y in edits for z in rest(i + 1)]

    return rest(0)


def cheapest(codes):
    return min((cost, audit) for cost, audit, roles in all_edits(codes) if SOUND.fullmatch(roles))


def test_parsing_equals_a_search_of_all_edits():
    for codes in ["", *"suaxSUA-", *map("".join, product("suaUA-", repeat=2)), "aus", "xSA", "uUa", "AA-", "suU", "asa"]:
        want = cheapest(codes)
        assert cheapest_edits([parse_turns(codes)] if codes else []) == want, codes
        assert cheapest_edits([parse_turns(c) for c in codes]) == want, codes


ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "One?"),
    (1, 3, "assistant", "Two."),
    (2, 0, "user", "One?"),
    (2, 0, "user", "One?"),
    (2, 1, "user", "Well. \n"),
    (2, 5, "assistant", "cut o"),
    (3, None, None, "Who?"),
    (3, None, "assistant", None),
    (4, 0, "user", " \t"),
    (5, 0, "assistant", "a."),
    (5, 1, "assistant", "b."),
    (None, 7, "user", "Lost?"),
]
WANT = {
    1: (1, 0, 0, 0, 0, 0, "KKK"),
    2: (3, 0, 1, 1, 2, 5, "KDRD"),
    3: (0, 1, 0, 0, 1, 4, "DD"),
    4: (0, 1, 0, 0, 0, 2, "D"),
    5: (0, 0, 0, 0, 1, 1, "RK"),
    None: (0, 0, 0, 0, 0, 2, "D"),
}


def test_reports_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*r, "x") for r in ROWS], "conv_id bigint, turn bigint, role string, text string, step string")
    found = repair_conversations(turns.repartition(3))
    got = {r.conv_id: tuple(r)[1:] for r in found.reports.collect()}
    assert got == WANT
    repaired = sorted((r.conv_id, r.step, r.role, r.text) for r in found.turns.collect())
    assert repaired == [(1, 0, "system", "Be kind."), (1, 1, "user", "One?"), (1, 2, "assistant", "Two."), *[(2, 0, "user", "One?"), (2, 1, "assistant", "Well. \n")], (5, 0, "user", "a."), (5, 1, "assistant", "b.")]


def test_a_long_conversation_is_parsed_in_parts(spark):
    roles = ["user", "assistant"] * 400
    del roles[333]
    rows = [(9, i, r, f"Turn {i}.") for i, r in enumerate(roles)] + [(i + 10, 0, "user", "x") for i in range(50)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = repair_conversations(turns)
    report = found.reports.where("conv_id = 9").first()
    assert (report.gaps, report.illegal) == (0, 1)
    assert (report.cost, report.audit) == cheapest_edits([parse_turns("".join(r[0] for r in roles))])
    got = [r.role for r in sorted(found.turns.where("conv_id = 9").collect(), key=lambda r: r.step)]
    assert SOUND.fullmatch("".join(r[0] for r in got))


def test_an_empty_table(spark):
    found = repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string"))
    assert found.reports.collect() == found.turns.collect() == []
