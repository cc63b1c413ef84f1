"""Packing documents into training sequences of several context lengths.

Each document goes to the tier of the shortest window that holds it; what
exceeds the longest window is first cut into whole windows. The tiers are then
packed from long to short: a document opens a sequence of its tier's window,
and the gap behind it is filled from shorter tiers, with whole documents while
any fits and at last with the head of one, whose tail goes back to its tier.
So every sequence fills its window exactly. Only the last few tokens of a task
need windows shorter than the shortest tier: powers of two, so that they too
carry no padding.

Sequences are numbered from the longest window down and dealt into training
steps of equal token counts.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..workspace import materialize
from .encoder import checksum, encoder
from .textscan import blocks

#: Context lengths, longest first; powers of two.
WINDOWS = (4096, 2048, 1024, 512)
#: Tokens of one training step.
STEP_TOKENS = 1 << 17
#: Tokens packed together in a task; bounds its memory.
POOL_TOKENS = 1 << 21

PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "part int, context int, number long, offset long"
)

Piece = tuple[int, int, int]  # length, document's number in the pool, start within the document


class Pool:
    """Pieces of documents waiting for a sequence, shortest first."""

    def __init__(self, windows: tuple[int, ...] = WINDOWS) -> None:
        self.windows, self.pieces = windows, []

    def add(self, document: int, tokens: int) -> Iterator[tuple[int, list[Piece]]]:
        """Take in a document; yields the whole longest windows that it fills alone."""
        longest, start = self.windows[0], 0
        while tokens - start >= longest:
            yield longest, [(longest, document, start)]
            start += longest
        if tokens > start:
            insort(self.pieces, (tokens - start, document, start))

    def fill(self, gap: int) -> list[Piece]:
        """Pieces for a gap of ``gap`` tokens: the longest that fit, then the head of the shortest that doesn't."""
        taken = []
        while gap and self.pieces:
            at = bisect_right(self.pieces, (gap, 1 << 62, 0)) - 1
            if at >= 0:
                piece = self.pieces.pop(at)
            else:
                length, document, start = self.pieces.pop(0)
                piece = (gap, document, start)
                insort(self.pieces, (length - gap, document, start + gap))
            taken.append(piece)
            gap -= piece[0]
        return taken

    def sequences(self) -> Iterator[tuple[int, list[Piece]]]:
        """Pack all pieces: window and pieces of each sequence."""
        left = sum(piece[0] for piece in self.pieces)
        for window, shorter in zip(self.windows, (*self.windows[1:], 0)):
            while left >= window and self.pieces[-1][0] > shorter:
                length, document, start = self.pieces.pop()
                if length > window:  # too few tokens were left for its own tier
                    insort(self.pieces, (length - window, document, start + window))
                    length = window
                yield window, [(length, document, start), *self.fill(window - length)]
                left -= window
        while left:
            window = 1 << (left.bit_length() - 1)
            yield window, self.fill(window)
            left -= window


def pack(docs: DataFrame, tokenizer: str, end_id: int, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``; other columns are ignored) into sequences; one row per piece.

    ``start``, ``length``: the piece's ids within its document, whose ids end
    with ``end_id`` and number ``doc_tokens``. ``sequence_id``, ``offset``:
    where it lies. ``context``: the sequence's length. ``step``: its training
    step. A null text is empty; a row that repeats is packed again.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, numbers = TaskContext.get().partitionId(), dict.fromkeys(range(64), 0)
        doc_ids: list = []
        ids: list[np.ndarray] = []

        def packed() -> pa.RecordBatch:
            rows, pool = [], Pool(windows)

            def put(window: int, pieces: list[Piece]) -> None:
                level, offset = window.bit_length(), 0
                for length, d, start in pieces:
                    rows.append((doc_ids[d], start, length, checksum(ids[d][start : start + length]), len(ids[d]), part, window, numbers[level], offset))
                    offset += length
                numbers[level] += 1

            for d, own in enumerate(ids):
                for sequence in pool.add(d, len(own)):
                    put(*sequence)
            for sequence in pool.sequences():
                put(*sequence)
            doc_ids.clear()
            ids.clear()
            return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), PIECES_ARROW.types)], schema=PIECES_ARROW)

        held = 0
        for batch in batches:
            for run in blocks(batch):
                flat, first = encoder(tokenizer, end_id).encode(run.column("text"))
                doc_ids += run.column("doc_id").to_pylist()
                ids += [flat[a:b] for a, b in zip(first[:-1], first[1:])]
                held += len(flat)
                if held >= POOL_TOKENS:
                    yield packed()
                    held = 0
        if held:
            yield packed()

    pieces = materialize(docs.select("doc_id", "text").mapInArrow(cut, PIECES), "packed")
    sizes = pieces.where("offset = 0").groupBy("context", "part").count()
    earlier = Window.orderBy(F.desc("context"), "part").rowsBetween(Window.unboundedPreceding, -1)
    sums = {"first_sequence": F.sum("count"), "first_token": F.sum(F.col("count") * F.col("context"))}
    starts = sizes.select("context", "part", *(F.coalesce(x.over(earlier), F.lit(0)).alias(name) for name, x in sums.items()))
    # A row per task and window length, whatever the table's size.
    numbered = pieces.join(F.broadcast(starts), ["context", "part"])
    return numbered.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("first_sequence") + F.col("number")).alias("sequence_id"), "offset", "context",
        F.floor((F.col("first_token") + F.col("number") * F.col("context")) / step_tokens).alias("step"),
    )


PIECES_ARROW = pa.schema(
    [(name, {"long": pa.int64(), "int": pa.int32()}[kind]) for name, kind in (x.split() for x in PIECES.split(", "))]
)
