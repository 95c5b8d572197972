"""Protocol display names split into a protocol word and a version word."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _words(c: Column) -> Column:
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.split(F.lower(trimmed), r"\s+")


def protocol_word(c: str | Column) -> Column:
    """Lower-cased first word of the trimmed name; '' for an empty or blank name."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.get(_words(c), 0), F.when(c.isNotNull(), F.lit("")))


def version_word(c: str | Column) -> Column:
    """Lower-cased second word of the trimmed name, or 'unknown' when there is none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.get(_words(c), 1), F.lit("unknown"))
