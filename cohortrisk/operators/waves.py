"""Days on which the level of a daily series changes."""

from __future__ import annotations

from fractions import Fraction
from typing import Sequence


def level_changes(values: Sequence[int], penalty: float) -> list[tuple[int, int]]:
    """Cut whole numbers into stretches, given as (first, one past the last), each near its own mean.

    The cut makes this least: the squared distances of all values from their
    stretch's mean, plus ``penalty`` times their squared distances from the
    common mean for each stretch. Of equal sums fewer stretches win, then earlier
    starts. Sums are fractions, so ties are exact. ``values`` has one number a
    day, so a century has 36,500.
    """
    total, square = [0], [0]
    for x in values:
        total.append(total[-1] + x)
        square.append(square[-1] + x * x)

    def spread(begin: int, end: int) -> Fraction:
        return square[end] - square[begin] - Fraction((total[end] - total[begin]) ** 2, end - begin)

    if not values:
        return []
    price = Fraction(str(penalty)) * spread(0, len(values))
    best: list[tuple[Fraction, int, tuple[int, ...]]] = [(Fraction(0), 0, ())]
    open_starts = [0]
    for end in range(1, len(values) + 1):
        sums = {begin: best[begin][0] + spread(begin, end) for begin in open_starts}
        best.append(min((own + price, best[begin][1] + 1, (*best[begin][2], begin)) for begin, own in sums.items()))
        # A start that is already worse than to begin anew here stays worse for all later ends.
        open_starts = [begin for begin, own in sums.items() if own <= best[end][0]] + [end]
    starts = best[-1][2]
    return list(zip(starts, (*starts[1:], len(values))))
