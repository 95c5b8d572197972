"""Timestamp text of the API: calendar days, canonical ISO seconds and instants.

Days are taken from the written date and never shifted by a zone, so
``2024-03-05T23:01:00+00:00`` and ``2024-03-05`` both fall on 2024-03-05.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO forms the API writes: date, 'T', time, optional fraction, 'Z' or '+00:00'.
ISO_UTC = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2})(\.\d+)?(Z|\+00:00)$"
# Load-log form without a zone, read as UTC.
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"
PLAIN_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(c: str | Column) -> Column:
    """The date in the first ten characters, when valid and followed by nothing, 'T' or a space."""
    c = _col(c)
    shaped = c.rlike(r"^\d{4}-\d{2}-\d{2}([T ][\s\S]*)?$")
    return F.when(shaped, F.substring(c, 1, 10).try_cast("date"))


def iso_seconds(c: str | Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SSZ`` for ISO text in UTC, fraction dropped; null for other text."""
    c = _col(c)
    date_part = F.regexp_extract(c, ISO_UTC, 1)
    time_part = F.regexp_extract(c, ISO_UTC, 2)
    local = F.concat(date_part, F.lit("T"), time_part)
    valid = c.rlike(ISO_UTC) & local.try_cast("timestamp_ntz").isNotNull()
    return F.when(valid, F.concat(local, F.lit("Z")))


def is_iso_utc(c: str | Column) -> Column:
    """True when the text has the ISO form with 'Z' or '+00:00'."""
    return _col(c).rlike(ISO_UTC)


def parse_instant(c: str | Column) -> Column:
    """Instant of ISO text ('Z' or '+00:00', optional fraction) or 'YYYY-MM-DD HH:MM:SS' read as UTC.

    Other text gives null. The zone comes from the text, never from the session.
    """
    c = _col(c)
    return (
        F.when(c.rlike(ISO_UTC), F.try_to_timestamp(c, F.lit(ISO_PATTERN)))
        .when(
            c.rlike(PLAIN_UTC),
            F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit(PLAIN_PATTERN)),
        )
    )


def epoch_day(c: str | Column) -> Column:
    """UTC calendar date of epoch seconds, independent of the session zone; null when not a number."""
    c = _col(c).try_cast("double")
    return F.date_from_unix_date(F.floor(c / 86400).cast("int"))


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def instant(value: str | dt.datetime) -> Column:
    """A timestamp literal from ISO text or a datetime; naive values are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def as_date(value: str | dt.date | None) -> dt.date | None:
    """Python date from ISO text or a date."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def day_text_range(c: str | Column, start, end) -> Column:
    """Text-range predicate implied by ``start <= day_of(c) <= end``.

    Every text whose written day lies in the range sorts between the start
    date and the day after the end date, so this predicate can be pushed into
    the Parquet scan to skip row groups; ``day_of`` is applied after it.
    """
    c = _col(c)
    s, e = as_date(start), as_date(end)
    return (c >= F.lit(s.isoformat())) & (c < F.lit((e + dt.timedelta(days=1)).isoformat()))
