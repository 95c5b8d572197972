"""Exact quantiles of several columns at once, without sorting or collecting the values.

Values are counted in bins. The bin that holds a wanted rank is the next range to be counted,
until it holds a single value. All ranges of all columns are counted in the same scan, and the
driver gets at most ``BINS`` counts for each. Wide ranges are cut evenly by magnitude, so a few
huge values cost one scan more at most; narrow ones are cut evenly by value.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 1000
#: Just above the largest exponent, without sign, of a double.
_EXPONENTS = 1075.0


class Range(NamedTuple):
    """Finite values of a column from ``low`` to ``high``; ``below`` others are smaller."""

    column: str
    low: float
    high: float
    below: int
    ranks: list[int]

    def bin_of(self, v: Column) -> Column:
        """A number that grows with the value, and tells ``low`` from ``high``."""
        small, large = sorted((abs(self.low), abs(self.high)))
        if self.low * self.high > 0 and large <= 2 * small:
            low, step = self.low, (self.high - self.low) / BINS
        else:
            v, low = magnitude(v), _magnitude(self.low)
            step = (_magnitude(self.high) - low) / BINS
        return F.floor((v - F.lit(low)) / F.lit(step)).cast("double") if step else v


def magnitude(v: Column) -> Column:
    """The binary logarithm with the value's sign, moved so that it grows with the value."""
    return F.when(v == 0, F.lit(0.0)).otherwise(F.signum(v) * (F.log2(F.abs(v)) + F.lit(_EXPONENTS)))


def _magnitude(v: float) -> float:
    return math.copysign(math.log2(abs(v)) + _EXPONENTS, v) if v else 0.0


def count_bins(df: DataFrame, ranges: list[Range]) -> dict[int, list]:
    """For each range its filled bins in order, with the number of values, the least and the largest."""
    cells = []
    for number, r in enumerate(ranges):
        v = F.col(r.column)
        cell = F.struct(F.lit(number).alias("range"), r.bin_of(v).alias("bin"), v.alias("v"))
        cells.append(F.when(v.between(F.lit(r.low), F.lit(r.high)), cell))
    inside = df.select(F.explode(F.array_compact(F.array(*cells))).alias("cell")).select("cell.*")
    out: dict[int, list] = {}
    for row in inside.groupBy("range", "bin").agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect():
        out.setdefault(row["range"], []).append(row)
    return {number: sorted(rows, key=lambda row: row["low"]) for number, rows in out.items()}


def ranked_values(df: DataFrame, ranges: list[Range]) -> dict[tuple[str, int], float]:
    """The value of every wanted rank, from 0, of every column."""
    out = {}
    while ranges:
        following = []
        for number, bins in count_bins(df, ranges).items():
            column, _, _, below, wanted = ranges[number]
            for row in bins:
                inside = [k for k in wanted if below <= k < below + row["n"]]
                if row["low"] == row["high"]:
                    out |= {(column, k): row["low"] for k in inside}
                elif inside:
                    following.append(Range(column, row["low"], row["high"], below, inside))
                below += row["n"]
        ranges = following
    return out


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Quantiles of each double column, interpolated linearly at ``p (n - 1)`` of its sorted values.

    Nulls and NaN do not count. Infinite values do, at either end; a quantile between a finite and
    an infinite value is infinite. A column without values has null quantiles.
    """
    infinity = float("inf")
    aggregates = []
    for k, c in enumerate(columns):
        v = F.col(c)
        bounded = F.when(~F.isnan(v) & (F.abs(v) < infinity), v)
        aggregates += [F.count_if(v == -infinity).alias(f"least{k}"), F.count(bounded).alias(f"bounded{k}"),
                       F.count_if(v == infinity).alias(f"most{k}"), F.min(bounded).alias(f"low{k}"), F.max(bounded).alias(f"high{k}")]
    stats = df.agg(*aggregates).first() if columns else {}
    places, ranges, known = {}, [], {}
    for k, c in enumerate(columns):
        least, bounded, most = (stats[f"{name}{k}"] for name in ("least", "bounded", "most"))
        places[c] = [p * (least + bounded + most - 1) for p in probs] if least + bounded + most else []
        ranks = sorted({end for x in places[c] for end in (math.floor(x), math.ceil(x))})
        known |= {(c, r): -infinity if r < least else infinity for r in ranks if not least <= r < least + bounded}
        inside = [r for r in ranks if least <= r < least + bounded]
        if inside:
            ranges.append(Range(c, stats[f"low{k}"], stats[f"high{k}"], least, inside))
    known |= ranked_values(df, ranges)

    def between(column: str, x: float) -> float:
        low, high = known[column, math.floor(x)], known[column, math.ceil(x)]
        return low if low == high or x == math.floor(x) else low + (high - low) * (x - math.floor(x))

    return {c: [between(c, x) for x in places[c]] or [None] * len(probs) for c in columns}
