"""Lenient parsing of delivered text into numbers, days and timestamps.

Numbers: a trimmed signed decimal or exponent number, or ``inf``/``infinity``;
everything else (``<0.5``, ``0,5``, ``1.5d``, ``n.d.``) is null.  A regular
expression guards ``try_cast`` because Spark alone would accept ``1.5d``.

Start dates: the whole text as ``yyyy-MM-dd``, else ``yyyy-MM-dd HH:mm:ss``,
else ``dd/MM/yyyy``; days that do not exist are null.  Results are
``timestamp_ntz`` built without any session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from raintrace.functions.text import trimmed

NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INFINITY_RE = r"^(?i)[+-]?(inf|infinity)\z"

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_RE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
DMY_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
COMPACT_DAY_RE = r"^[0-9]{8}\z"


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; every other value (infinities included) is kept."""
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def lenient_double(col: Column) -> Column:
    """Parse result text as a double, or null when it is not a plain number."""
    text = trimmed(col)
    negative = F.startswith(text, F.lit("-"))
    return (
        F.when(text.rlike(NUMBER_RE), text.try_cast("double"))
        .when(text.rlike(INFINITY_RE), F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    )


def result_shape(col: Column) -> Column:
    """How a raw result text fares: null_or_token, detection_limit, numeric or other."""
    from raintrace.functions.text import NULL_TOKENS

    text = trimmed(col)
    return (
        F.when(col.isNull() | col.isin(*NULL_TOKENS), F.lit("null_or_token"))
        .when(F.startswith(text, F.lit("<")), F.lit("detection_limit"))
        .when(text.rlike(NUMBER_RE) | text.rlike(INFINITY_RE), F.lit("numeric"))
        .otherwise(F.lit("other"))
    )


def start_shape(col: Column) -> Column:
    """Which accepted format a start text fits: date, datetime, dmy, else invalid."""
    return (
        F.when(_date_value(col).isNotNull(), F.lit("date"))
        .when(_datetime_value(col).isNotNull(), F.lit("datetime"))
        .when(_dmy_value(col).isNotNull(), F.lit("dmy"))
        .otherwise(F.lit("invalid"))
    )


def _date_value(col: Column) -> Column:
    return F.when(col.rlike(DATE_RE), F.try_to_date(col, "yyyy-MM-dd").cast("timestamp_ntz"))


def _dmy_value(col: Column) -> Column:
    return F.when(col.rlike(DMY_RE), F.try_to_date(col, "dd/MM/yyyy").cast("timestamp_ntz"))


def _datetime_value(col: Column) -> Column:
    day = F.try_to_date(F.regexp_extract(col, DATETIME_RE, 1), "yyyy-MM-dd")
    hour = F.regexp_extract(col, DATETIME_RE, 2).cast("int")
    minute = F.regexp_extract(col, DATETIME_RE, 3).cast("int")
    second = F.regexp_extract(col, DATETIME_RE, 4).cast("int")
    return F.when(
        col.rlike(DATETIME_RE) & day.isNotNull(),
        F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second),
    )


def start_timestamp(col: Column) -> Column:
    """Sampling start text -> timestamp_ntz under the three accepted formats, else null."""
    return F.coalesce(_date_value(col), _datetime_value(col), _dmy_value(col))


def compact_day(col: Column) -> Column:
    """``yyyyMMdd`` text (exactly eight digits, a real calendar day) -> date, else null."""
    text = col.cast("string")
    return F.when(text.rlike(COMPACT_DAY_RE), F.try_to_date(text, "yyyyMMdd"))


def file_period(col: Column, index: int) -> Column:
    """The ``index``-th ``_`` token of a file name read as a ``yyyy-MM-dd`` date."""
    token = F.split_part(col, F.lit("_"), F.lit(index))
    return F.when(token.rlike(DATE_RE), F.try_to_date(token, "yyyy-MM-dd"))
