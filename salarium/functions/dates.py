"""Publication dates stored as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def date_prefix(c: Column | str) -> Column:
    """Calendar date written in the first ten characters, ``yyyy-MM-dd``.

    Time and offset after the tenth character are ignored: the day is the one
    written in the string, not the UTC day. Null, shorter or invalid values
    (``n/a``, ``05.03.2024``, month 13) give null.
    """
    c = F.col(c) if isinstance(c, str) else c
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(_ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def before_cutoff(raw: Column | str, cutoff: dt.date | str) -> Column:
    """Rows whose written date is strictly before ``cutoff``.

    For a valid ``yyyy-MM-dd...`` string, "date < cutoff" is the same as the raw
    string sorting below the ISO cutoff, so that comparison is added as well: it
    reaches the Parquet reader and skips row groups by their min/max statistics.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    iso = cutoff.isoformat() if isinstance(cutoff, dt.date) else str(cutoff)
    return (raw < F.lit(iso)) & (date_prefix(raw) < F.lit(iso).cast("date"))


def month_start(d: Column | str) -> Column:
    """First day of the month of a date."""
    d = F.col(d) if isinstance(d, str) else d
    return F.trunc(d, "month")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
