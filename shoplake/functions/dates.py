"""Date and time column functions.

Everything here is a built-in Spark expression, so it runs inside generated code.
Functions that speak of UTC compute from epoch seconds or microseconds and do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def parse_date(column: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date; null for null, malformed or impossible dates (no trimming)."""
    text = _col(column)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_date_strict(column: str | Column) -> Column:
    """As ``parse_date``, but non-null text that is not a valid date raises an error."""
    text = _col(column)
    parsed = parse_date(text)
    return F.when(
        text.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit("invalid yyyy-MM-dd date: "), text)),
    ).otherwise(parsed)


def midnight_ntz(date: Column) -> Column:
    """Midnight of a date as a timestamp without time zone."""
    return date.cast("timestamp_ntz")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC, rounded down."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(1_000_000)).cast("bigint")


def from_epoch_seconds(seconds: str | Column) -> Column:
    """The timestamp of a number of epoch seconds."""
    return F.timestamp_seconds(_col(seconds).cast("bigint"))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / F.lit(86_400)).cast("int"))


def hour_start(ts: str | Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(epoch_seconds(ts) / F.lit(3_600)) * F.lit(3_600))


def batch_hour_stamp(ts: str | Column) -> Column:
    """The UTC hour of a timestamp as ten digits ``yyyyMMddHH``; text order is time order."""
    seconds = epoch_seconds(ts)
    hour = F.floor(F.pmod(seconds, F.lit(86_400)) / F.lit(3_600)).cast("int")
    return F.concat(F.date_format(utc_date(ts), "yyyyMMdd"), F.lpad(hour.cast("string"), 2, "0"))


def stamp_start(stamp: str | Column) -> Column:
    """The epoch second at which the UTC hour of a batch stamp ``yyyyMMddHH`` begins."""
    day = F.unix_date(F.to_date(F.substring(_col(stamp), 1, 8), "yyyyMMdd")).cast("bigint")
    return day * F.lit(86_400) + F.substring(_col(stamp), 9, 2).cast("bigint") * F.lit(3_600)


def iso_timestamp(ts: str | Column) -> Column:
    """UTC time as ``yyyy-MM-ddTHH:mm:ss.ffffff`` (six fraction digits, no zone suffix)."""
    micros = F.unix_micros(_col(ts))
    seconds = F.floor(micros / F.lit(1_000_000))
    of_day = F.pmod(seconds, F.lit(86_400))
    return F.format_string(
        "%sT%02d:%02d:%02d.%06d",
        F.date_format(F.date_from_unix_date(F.floor(seconds / F.lit(86_400)).cast("int")), "yyyy-MM-dd"),
        F.floor(of_day / F.lit(3_600)).cast("int"),
        F.floor(F.pmod(of_day, F.lit(3_600)) / F.lit(60)).cast("int"),
        F.pmod(of_day, F.lit(60)).cast("int"),
        F.pmod(micros, F.lit(1_000_000)).cast("int"),
    )


def add_ingestion_date(df, as_of, stamp: str = "ingestion_date", batch: str = "batch_id"):
    """Keep the landed batch stamp as ``batch_id`` and stamp every row with the run date ``as_of``."""
    return df.withColumnRenamed(stamp, batch).withColumn(stamp, F.lit(as_of).cast("date"))
