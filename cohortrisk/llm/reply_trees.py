"""Conversations from reply trees: root-to-leaf paths, ranked and written as training text.

Messages name the message they answer. Every leaf ends one path from the root.
The paths are enumerated by self-joins that double in reach: after the first
joins each message knows its ancestors 1, 2, 4, ... steps up, and these jumps,
longest first, lead each leaf to all its ancestors. A thread of a thousand
replies thus takes ten joins, not a thousand. Paths are ranked by their leaves
first, with the scores summed along the jumps, and only chosen ones are listed.

The template marks each turn as::

    <|im_start|>role
    text<|im_end|>

Roles and texts may contain anything: a backslash is written as ``\\\\`` and
``<|`` as ``<\\|``, so that no text can open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize

START, END = "<|im_start|>", "<|im_end|>\n"
#: The role whose texts a model is trained to write.
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\([\\|])", r"\1", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Training text of (role, text) turns, and the ranges of its characters that count for the loss."""
    parts, ranges, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role).replace('\n', '\\n')}\n", escape(text)
        if role == LEARNED_ROLE:
            ranges.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), ranges


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a training text written by :func:`render`."""
    turns = []
    for part in formatted.split(START)[1:]:
        role, _, text = part.removesuffix(END).partition("\n")
        turns.append((re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role), unescape(text)))
    return turns


def reply_jumps(messages: DataFrame) -> list[DataFrame]:
    """For 1, 2, 4, ... steps up: ``tree``, ``node``, ``up`` (the ancestor there) and ``passed``, the scores from ``node`` to below it.

    ``messages`` has ``tree``, ``node``, ``parent`` and ``score``, with one row per node.
    """
    known = messages.select("tree", F.col("node").alias("up"))
    edges = messages.where("parent is not null").select("tree", "node", F.col("parent").alias("up"), F.coalesce("score", F.lit(0.0)).alias("passed"))
    jumps = [materialize(edges.join(known, ["tree", "up"], "left_semi").select("tree", "node", "up", "passed"), "reply-jumps")]
    limit = messages.count().bit_length()
    while len(jumps) <= limit:
        further = jumps[-1].select("tree", F.col("node").alias("up"), F.col("up").alias("higher"), F.col("passed").alias("more"))
        longer = jumps[-1].join(further, ["tree", "up"]).select("tree", "node", F.col("higher").alias("up"), (F.col("passed") + F.col("more")).alias("passed"))
        longer = materialize(longer, "reply-jumps")
        if longer.isEmpty():
            break
        jumps.append(longer)
    return jumps


def leaf_scores(messages: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``tree``, ``leaf``, ``n`` (messages) and ``score`` (their mean) of every root-to-leaf path, one row each.

    A message whose parent is null or missing is a root. Messages on or below a
    circle of replies have no root and are in no path.
    """
    answered = jumps[0].select("tree", F.col("up").alias("node"))
    at = messages.join(answered, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(1).cast("long").alias("n"), F.lit(0.0).alias("total"))
    for power, jump in reversed(list(enumerate(jumps))):
        climbed = F.when(F.col("up").isNotNull(), 2**power).otherwise(0)
        at = at.join(jump, ["tree", "node"], "left").select(
            "tree", "leaf", F.coalesce("up", "node").alias("node"), (F.col("n") + climbed).alias("n"), (F.col("total") + F.coalesce("passed", F.lit(0.0))).alias("total")
        )
    roots = messages.join(jumps[0], ["tree", "node"], "left_anti").select("tree", "node", F.coalesce("score", F.lit(0.0)).alias("own"))
    return at.join(roots, ["tree", "node"]).select("tree", "leaf", "n", ((F.col("total") + F.col("own")) / F.col("n")).alias("score"))


def path_messages(leaves: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """``leaves`` (``tree``, ``leaf`` and others) with a row for each message on the way to the root: its ``node`` and ``height`` above the leaf."""
    kept = leaves.columns
    paths = leaves.select("*", F.col("leaf").alias("node"), F.lit(0).cast("long").alias("height"))
    for power, jump in reversed(list(enumerate(jumps))):
        here = F.struct("node", "height")
        above = F.when(F.col("up").isNotNull(), F.struct(F.col("up").alias("node"), (F.col("height") + 2**power).alias("height")))
        paths = paths.join(jump.drop("passed"), ["tree", "node"], "left").select(*kept, F.explode(F.array_compact(F.array(here, above))).alias("at")).select(*kept, "at.*")
    return paths


def conversations(messages: DataFrame, best: int = 1) -> DataFrame:
    """The ``best`` highest-ranked paths of each tree, each written as one conversation.

    ``messages`` has ``tree``, ``node`` (both long), ``parent``, ``role``,
    ``text`` and ``score``. A path's score is the mean of its messages' (null:
    0); of equals the longer path comes first, then the lower leaf. Null roles
    and texts are empty. Of several rows with one node, the least is used.
    The result has ``tree``, ``leaf``, ``score``, ``formatted`` and
    ``loss_ranges``, the character ranges of the learned role's texts.
    """
    content = F.min(F.struct("parent", "role", "text", "score")).alias("row")
    unique = materialize(messages.groupBy("tree", "node").agg(content).select("tree", "node", "row.*"), "messages")
    jumps = reply_jumps(unique)
    order = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("n"), "leaf")
    ranked = leaf_scores(unique, jumps).withColumn("place", F.row_number().over(order)).where(F.col("place") <= best)
    # Only the chosen paths are written out: a trunk that many leaves share is not repeated for each of them.
    chosen = materialize(ranked.select("tree", "leaf", F.col("score").alias("path_score")), "chosen-leaves")
    turn = F.struct((-F.col("height")).alias("at"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = path_messages(chosen, jumps).join(unique.select("tree", "node", "role", "text"), ["tree", "node"]).groupBy("tree", "leaf", "path_score").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                text, ranges = render([(t["role"], t["text"]) for t in row["turns"]])
                out = {"tree": row["tree"], "leaf": row["leaf"], "score": row["path_score"], "formatted": text}
                yield pa.RecordBatch.from_pylist([out | {"loss_ranges": [{"begin": a, "end": b} for a, b in ranges]}], schema=WRITTEN)

    return whole.mapInArrow(write, "tree long, leaf long, score double, formatted string, loss_ranges array<struct<begin: long, end: long>>")


WRITTEN = pa.schema(
    [("tree", pa.int64()), ("leaf", pa.int64()), ("score", pa.float64()), ("formatted", pa.string())]
    + [("loss_ranges", pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))]
)


def threads(rows: DataFrame) -> DataFrame:
    """Messages for :func:`conversations` from plain threads (``conv_id``, ``turn``, ``role``, ``text``), where each row answers the one before.

    Rows of equal ``turn`` stand by role and text. A row that repeats is a turn again.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order).cast("long")
    numbered = rows.select(F.col("conv_id").alias("tree"), node.alias("node"), "role", "text")
    return numbered.withColumns({"parent": F.when(F.col("node") > 1, F.col("node") - 1), "score": F.lit(0.0)})
