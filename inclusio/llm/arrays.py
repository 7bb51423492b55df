"""Array and text expressions whose time grows with the length of one row's
data, not with its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code points in a block of text: two to this power.
BLOCK_BITS = 10
BLOCK = 1 << BLOCK_BITS


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, as in running sums.

    ``combine`` must be associative.  Every step doubles how far back an
    element has looked, so n elements take about log2(n) passes.
    """

    def doubled(acc: Column, reach: Column) -> Column:
        return F.transform(acc, lambda x, i: F.when(i >= reach, combine(F.get(acc, i - reach), x)).otherwise(x))

    reaches = F.array(*(F.lit(1 << k) for k in range(31)))
    return bound(values, lambda v: F.aggregate(F.filter(reaches, lambda r: r < F.size(v)), v, doubled))


def text_blocks(text: Column) -> Column:
    """A text cut into blocks, for :func:`excerpt`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def excerpt(blocks: Column, start: Column, end: Column) -> Column:
    """Code points ``start`` to ``end`` (exclusive) of a text, from its blocks.
    A plain substring would count from the start of the text each time."""
    first, last = F.shiftright(start, BLOCK_BITS), F.shiftright(end - 1, BLOCK_BITS)
    joined = F.array_join(F.transform(F.sequence(first, last), lambda i: F.get(blocks, i)), "")
    near = F.when(first == last, F.get(blocks, first)).otherwise(joined)
    return F.when(end > start, near.substr(start.bitwiseAND(BLOCK - 1) + 1, end - start)).otherwise("")
