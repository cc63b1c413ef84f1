"""Conversation repair against a search over all edits, on small made-up conversations."""

from __future__ import annotations

import random
import re
from itertools import product

from cohortrisk.llm.thread_repair import cheapest_edits, repair

GOOD = re.compile(r"(s?(ua)+)?")


def all_edits(messages: list[tuple[str, str | None]]) -> tuple[int, str]:
    """The cheapest edits, then the least audit, of every way to edit up to four messages.

    Deleting them all costs 8 at most, so a second insertion never pays.
    """
    found = []
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in messages]
    gaps = len(messages) + 1
    inserts = [[""] * gaps, *([""] * i + [x] + [""] * (gaps - i - 1) for i in range(gaps) for x in "ua")]
    for chosen in product(*choices):
        price = sum({"D": 2, "K": 0, "R": 1}[x[0]] + 5 * (x != "D" and fault == "truncated") for x, (_, fault) in zip(chosen, messages))
        for where in inserts:
            roles, audit = where[0], "I" * len(where[0])
            for edit, (role, _), more in zip(chosen, messages, where[1:]):
                roles += ("" if edit == "D" else role if edit == "K" else edit[1]) + more
                audit += edit[0] + "I" * len(more)
            if GOOD.fullmatch(roles):
                found.append((price + 5 * sum(map(len, where)), audit))
    return min(found)


def test_cheapest_edits_equal_a_search_over_all():
    rng = random.Random(11)
    for _ in range(150):
        messages = [(rng.choice("suaaut"), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(rng.randint(0, 4))]
        assert cheapest_edits(messages) == all_edits(messages), messages


def test_long_conversations():
    fine = [("s", None)] + [("u", None), ("a", None)] * 3_000
    assert cheapest_edits(fine) == (0, "K" * 6_001)
    assert cheapest_edits(fine[:-1]) == (2, "K" * 5_999 + "D")
    assert cheapest_edits([("u", None)] * 5_000) == (2_500, "KR" * 2_500)


def test_repair_of_odd_conversations(spark):
    # Made-up chat turns.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."), (1, 2, "assistant", "Hello."), (1, 5, "user", "Tell me more. "),
        (1, 6, "assistant", "It began on a"), (2, None, "user", "Alone?"), (3, 1, None, None), (3, 2, "", "A role is missing."), (4, 1, "user", "é?\n"), (4, 1, "assistant", "Sí!"), (None, 1, "user", "No id."),
    ]
    found = repair(spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, place int")).collect()
    reports = {r.conv_id: r.report for r in found if r.report}
    said = {i: [(r.role, r.text) for r in found if r.conv_id == i and not r.report] for i in reports}
    assert set(reports) == {1, 2, 3, 4, None}
    assert tuple(reports[1]) == (2, 0, 1, 1, 1, 6, "KKKDDD") and said[1] == [("system", "Be kind."), ("user", "Hi!"), ("assistant", "Hello.")]
    assert tuple(reports[2]) == (0, 0, 0, 0, 0, 2, "D") and said[2] == []
    # Deleting the message is cheaper than to add what it lacks.
    assert tuple(reports[3]) == (0, 1, 0, 0, 1, 4, "DD") and said[3] == []
    # Messages of one turn stand by role.
    assert tuple(reports[4]) == (0, 0, 0, 0, 0, 2, "RR") and said[4] == [("user", "Sí!"), ("assistant", "é?\n")]
    assert reports[None].audit == "D"


def test_insertions_stand_where_the_audit_has_them(spark):
    # Made-up chat turns; a long conversation spans several batches.
    rows = [(1, i, ("user", "assistant")[i % 2], f"Part {i}.") for i in range(12_001)]
    found = repair(spark.createDataFrame(rows[:9] + [(2, *r[1:]) for r in rows], "conv_id long, turn long, role string, text string"))
    assert found.where("conv_id = 2 and text is not null").count() == 12_000
    assert [r.text for r in found.where("conv_id = 1 and text is not null").collect()] == [r[3] for r in rows[:8]]


def test_empty_table(spark):
    assert repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
