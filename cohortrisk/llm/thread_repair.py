"""Repair of conversations whose turns are missing, blank, repeated, cut off or given to the wrong speaker.

A good conversation has an optional system message, then a user and an
assistant in turn: its roles' first letters read ``(s?(ua)+)?``. Each message
is kept (at no cost), given another role (1) or deleted (2), and empty user or
assistant messages are inserted (5 each). Blank and repeated messages must go;
a cut-off message that stays costs 5 more. The cheapest edits win. Their
initials in order, such as ``KKIK``, are the conversation's audit; of equally
cheap audits the one that comes first in the alphabet is taken.

One whole number holds all of that: the cost in its high digits, the audit's
letters below it in places of fixed width, the first letter highest and zeros
after the last. The lesser number is the better repair, so the search is a
plain minimum over the graph of messages and expected speakers.

Messages of one conversation stream through one task in order. It keeps their
letters, not their texts. The numbers grow with the conversation, so time grows
with the square of its length: 12,000 messages take a second.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

#: Cost of each edit, and of a cut-off message that stays.
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Digits of the edits' initials, in alphabetical order; 0 stands after the last.
DIGITS = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = dict(zip(DIGITS.values(), DIGITS))
PLACE_BITS = 3

#: What came last (nothing, system, user, assistant), what may follow it as a new speaker, and all allowed steps.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
STEPS = {(NOTHING, "s"): SYSTEM} | {(now, "ua"[then - USER]): then for now, then in enumerate(NEXT_SPEAKER)}
FOLLOWS = {"su", "ua", "au"}
ROLES = {USER: "user", ASSISTANT: "assistant"}

FAULTS = ("blank", "duplicate", "truncated")
COUNTS = ("gaps", *FAULTS, "illegal", "cost")
REPORT = f"struct<{', '.join(f'{x}: long' for x in COUNTS)}, audit: string>"


def cheapest_edits(messages: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and audit of the best repair of messages given as (first letter of the role, fault or None)."""
    # Deleting everything costs 2 a message, so cheapest edits never hold more insertions than this.
    places = len(messages) + DELETE * len(messages) // INSERT + 6
    bits = PLACE_BITS * places
    digits = (1 << bits) - 1

    def before(letter: str, cost: int, rest: int) -> int:
        """The number of an edit followed by the edits of ``rest``."""
        return ((rest >> bits) + cost << bits) | DIGITS[letter] << bits - PLACE_BITS | (rest & digits) >> PLACE_BITS

    def with_insertions(best: list[int]) -> list[int]:
        for _ in range(2):  # a third in a row would only lead back
            best = [min(own, before("I", INSERT, best[then])) for own, then in zip(best, NEXT_SPEAKER)]
        return best

    impossible = 1 << bits + 64
    rest = with_insertions([0, impossible, impossible, 0])
    for role, fault in reversed(messages):
        now = [before("D", DELETE, x) for x in rest]
        if fault not in ("blank", "duplicate"):
            extra = CUT_OFF if fault == "truncated" else 0
            for state, speaker in enumerate(NEXT_SPEAKER):
                options = [now[state], before("R", REROLE + extra, rest[speaker])]
                if (state, role) in STEPS:
                    options.append(before("K", KEEP + extra, rest[STEPS[state, role]]))
                now[state] = min(options)
        rest = with_insertions(now)
    found, audit = rest[NOTHING], []
    for place in range(places - 1, -1, -1):
        digit = found >> PLACE_BITS * place & 7
        if not digit:
            break
        audit.append(LETTERS[digit])
    return found >> bits, "".join(audit)


class _Thread:
    """One conversation as its messages pass by: first their facts, then their texts."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.seen, self.messages, self.turns, self.steps = conv_id, set(), [], [], None

    def note(self, turn: int | None, role: str, text_key: str, blank: bool, whole: bool) -> None:
        key = role, text_key
        fault = "blank" if blank else "duplicate" if key in self.seen else None if whole else "truncated"
        self.seen.add(key)
        self.messages.append((role[:1], fault))
        if turn is not None:  # in order, so only the ends and the number of distinct turns are kept
            low, last, n = self.turns or (turn, None, 0)
            self.turns = low, turn, n + (turn != last)

    def report(self) -> dict:
        initials, faults = [x for x, _ in self.messages], [x for _, x in self.messages]
        cost, audit = cheapest_edits(self.messages)
        low, high, n = self.turns or (0, -1, 0)
        self.steps, self.state, self.place, self.seen = iter(audit), NOTHING, 0, set()
        illegal = sum(a + b not in FOLLOWS for a, b in zip(initials, initials[1:]))
        return {"gaps": high - low + 1 - n, **{x: faults.count(x) for x in FAULTS}, "illegal": illegal, "cost": cost, "audit": audit}

    def repaired(self, role: str | None, text: str | None) -> Iterator[tuple[int, str, str, str]]:
        """Place, edit, role and text of what stands in place of the next message, insertions before it included; None for the end."""
        for edit in self.steps:
            if edit == "D":
                return
            if edit == "K":
                self.state = STEPS[self.state, role[:1]]
            else:
                self.state = NEXT_SPEAKER[self.state]
            yield self.place, edit, role if edit == "K" else ROLES[self.state], "" if edit == "I" else text
            self.place += 1
            if edit != "I":
                return


OUTPUT = pa.schema(
    [("conv_id", pa.int64()), ("report", pa.struct([*((x, pa.int64()) for x in COUNTS), ("audit", pa.string())]))]
    + [("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())]
)


def repair(messages: DataFrame) -> DataFrame:
    """The repaired messages of every conversation, in order, with a report on each.

    ``messages`` has ``conv_id``, ``turn`` (both long), ``role`` and ``text``;
    other columns are ignored. Null roles and texts count as empty, and an empty
    role can't be kept. Messages stand by turn, null first, and those of one
    turn by role and then in a fixed order in which equal ones are neighbours.
    Rows without ``conv_id`` are one conversation.

    A conversation starts with a row that has only its ``report``: ``gaps``
    (turn numbers missing between the first and the last), how many messages
    have which first fault, ``illegal`` pairs of neighbouring roles, ``cost`` and
    ``audit``. Its messages follow with their ``place`` and ``edit``. Rows of one
    conversation stay together and in order.
    """
    role, text = (F.coalesce(x, F.lit("")) for x in ("role", "text"))
    end = F.rtrim(text, F.lit(SPACE))
    facts = F.struct(F.lit(0).alias("part"), F.lit(None).cast("string").alias("text"), (end == "").alias("blank"), F.right(end, F.lit(1)).isin(*SENTENCE_ENDS).alias("whole"))
    texts = F.struct(F.lit(1).alias("part"), text.alias("text"), F.lit(False).alias("blank"), F.lit(False).alias("whole"))
    # Each conversation passes twice through its task: first the facts of all messages, then their texts.
    twice = messages.select("conv_id", "turn", role.alias("role"), F.md5(text).alias("text_key"), F.explode(F.array(facts, texts)).alias("x"))
    ordered = twice.select("conv_id", "turn", "role", "text_key", "x.*").repartition("conv_id").sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "role", "text_key")

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        thread = None
        for batch in batches:
            out = []
            for conv_id, turn, role, text_key, part, text, blank, whole in zip(*(x.to_pylist() for x in batch.columns)):
                if thread is None or thread.conv_id != conv_id or (part == 0 and thread.steps):
                    out += _ending(thread)
                    thread = _Thread(conv_id)
                if part == 0:
                    thread.note(turn, role, text_key, blank, whole)
                    continue
                if thread.steps is None:
                    out.append((conv_id, thread.report(), None, None, None, None))
                out += [(conv_id, None, *x) for x in thread.repaired(role, text)]
            yield _rows(out)
        yield _rows(_ending(thread))

    return ordered.mapInArrow(stream, f"conv_id long, report {REPORT}, place long, edit string, role string, text string")


def _ending(thread: _Thread | None) -> list[tuple]:
    """Messages inserted after a conversation's last one."""
    return [(thread.conv_id, None, *x) for x in thread.repaired(None, None)] if thread else []


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(OUTPUT)
    return pa.RecordBatch.from_arrays([pa.array(list(x), f.type) for x, f in zip(columns, OUTPUT)], schema=OUTPUT)
