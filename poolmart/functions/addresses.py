"""Legacy pool addresses: cleaning, decoding to binary keys and encoding back.

``pool_old`` arrives in many forms (``0xab12``, ``0xab12-base``,
``v3-0xab12-base``, bare hex, plain names). The cleaned text is the part that
starts with ``0x``; the binary key is its hexadecimal digits as bytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEX_DIGITS = r"^[0-9a-fA-F]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_address(c: str | Column) -> Column:
    """First ``-`` part if it starts with ``0x``, else the second if it does, else the whole value.

    Case-sensitive; null stays null.
    """
    c = _col(c)
    parts = F.split(c, "-")
    first = F.get(parts, 0)
    second = F.get(parts, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(first.startswith("0x"), first)
        .when(second.isNotNull() & second.startswith("0x"), second)
        .otherwise(c)
    )


def _strip_prefix(clean: Column) -> Column:
    return F.when(clean.startswith("0x"), F.substring(clean, 3, 1 << 30)).otherwise(clean)


def address_reason(c: str | Column) -> Column:
    """Why a ``pool_old`` value cannot be decoded: 'empty', 'not_hex' or 'odd_length'; null if it can."""
    c = _col(c)
    digits = _strip_prefix(clean_address(c))
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(F.length(digits) == 0, F.lit("empty"))
        .when(~digits.rlike(HEX_DIGITS), F.lit("not_hex"))
        .when(F.length(digits) % 2 == 1, F.lit("odd_length"))
    )


def decode_address(c: str | Column) -> Column:
    """Binary key of a ``pool_old`` value, or null when it cannot be decoded.

    Spark's ``unhex`` pads odd input and silently nulls non-hex text, so the
    digits are checked first.
    """
    c = _col(c)
    digits = _strip_prefix(clean_address(c))
    ok = (
        c.isNotNull()
        & (F.length(digits) > 0)
        & digits.rlike(HEX_DIGITS)
        & (F.length(digits) % 2 == 0)
    )
    return F.when(ok, F.unhex(digits))


def encode_address(c: str | Column) -> Column:
    """Binary key as ``0x`` followed by lower-case hex, two digits per byte."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit("0x"), F.lower(F.hex(c))))
