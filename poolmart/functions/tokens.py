"""Token address lists: drop null elements, count them and render as JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_tokens(c: str | Column) -> Column:
    """The list without null elements, order kept; ``[]`` for a null list."""
    c = _col(c)
    return F.array_compact(F.coalesce(c, F.array().cast("array<string>")))


def tokens_json(c: str | Column) -> Column:
    """Compact JSON text of a cleaned list, such as ``["0xab","0xcd"]`` or ``[]``."""
    return F.to_json(clean_tokens(c))


def list_length(c: str | Column) -> Column:
    """Length of a list, 0 when the list is null."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))
