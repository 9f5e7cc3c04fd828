"""Scalar column expressions.

All are built from Spark's own functions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(t: str | _dt.datetime | Column) -> Column:
    """An instant as a ``timestamp_ntz`` literal (constant-folded by Catalyst)."""
    if isinstance(t, Column):
        return t.cast("timestamp_ntz")
    if isinstance(t, _dt.datetime):
        t = t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(t)).cast("timestamp_ntz")


def null_default(c: Column, default) -> Column:
    """``nvl`` where an empty string also counts as missing."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def shipping_time(c: Column, default_hour: int) -> Column:
    """Normalize a typed delivery hour to ``HH:mm``.

    NULL or ``''`` gives the default hour; a whole hour 0-23, or ``H:MM`` /
    ``HH:MM`` up to 23:59, gives the zero-padded time; anything else NULL.
    The text is not trimmed, so padded values are treated as junk.
    """
    c = null_default(c, f"{default_hour:02d}")
    hour_only = c.rlike(r"^[0-9]{1,2}\z")
    hour_minute = c.rlike(r"^[0-9]{1,2}:[0-9]{2}\z")
    hour = F.regexp_extract(c, r"^([0-9]{1,2})", 1).try_cast("int")
    minute = F.when(hour_minute, F.regexp_extract(c, r":([0-9]{2})$", 1).try_cast("int")).otherwise(
        F.lit(0)
    )
    valid = (hour_only | hour_minute) & (hour <= 23) & (minute <= 59)
    formatted = F.concat(
        F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0")
    )
    return F.when(valid, formatted)


def shipping_date(c: Column, t: Column) -> Column:
    """The delivery date, else the day after ``t``, as ``ddMMyyyy``."""
    return F.date_format(F.coalesce(F.to_date(c), F.date_add(F.to_date(t), 1)), "ddMMyyyy")


def strip_space(c: Column) -> Column:
    """``c`` without surrounding white space (spaces, tabs, line ends, form feeds)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def parse_order_number(c: Column) -> Column:
    """An order number typed as text: optional minus and digits after trimming, else NULL.

    A number beyond 64 bits is a number too, though no order can have it; it
    becomes the smallest 64-bit one, which isn't given out.
    """
    trimmed = strip_space(c)
    return F.when(trimmed.rlike(r"^-?[0-9]+\z"), F.coalesce(trimmed.try_cast("bigint"), F.lit(-(1 << 63))))


def make_tracking_number(order_number: Column, prefix: str = "Fresh") -> Column:
    """The tracking number the service assigns to an accepted order."""
    return F.concat(F.lit(prefix), order_number.cast("string"))


def active_tracking_number(return_created: Column, outbound: Column, returning: Column) -> Column:
    """Outbound number until a return exists, then the return number (even if NULL)."""
    return F.when(return_created.isNull(), outbound).otherwise(returning)


def alert_subject(prefix: str, t: Column) -> Column:
    """Alert subject: the prefix immediately followed by the time."""
    return F.concat(F.lit(prefix), F.date_format(t, "dd.MM.yyyy HH:mm:ss"))


def parse_amount(c: Column) -> Column:
    """A courier money text: digits with an optional ``.``/``,`` and one or two decimals."""
    trimmed = strip_space(c)
    return F.when(
        trimmed.rlike(r"^[0-9]+([.,][0-9]{1,2})?\z"),
        F.regexp_replace(trimmed, ",", ".").try_cast("decimal(18,2)"),
    )


def parse_status_time(c: Column) -> Column:
    """A courier time text: ``dd.MM.yyyy HH:mm:ss`` or ISO ``yyyy-MM-ddTHH:mm:ss``, else NULL."""
    trimmed = strip_space(c)
    return F.when(
        trimmed.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(trimmed, F.lit("dd.MM.yyyy HH:mm:ss")),
    ).when(
        trimmed.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(trimmed, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
    ).cast("timestamp_ntz")


def minutes_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in minutes as a double (microsecond exact)."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(60_000_000.0)


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as a double."""
    return minutes_between(later, earlier) / F.lit(60.0)
