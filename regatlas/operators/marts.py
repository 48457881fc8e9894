"""The eight reporting tables (marts), as pure DataFrame functions.

All take the registrations with working column names (see
``regatlas.sources.registry.load_registrations``) and return a DataFrame.
Dates are compared as timestamps: an expiry at noon on the reporting date is
still valid, one at midnight is not.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regatlas.functions.labels import category_name, manufacturing_origin, registrant_origin
from regatlas.sources.registry import to_export_names

REPORTING_DATE = dt.date(2025, 8, 31)
RENEWAL_MONTHS = 6
TOP_N = 10


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar months later, clamped to the month's end (Aug 31 + 6 = Feb 28)."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def as_timestamp(day: dt.date | dt.datetime | str) -> Column:
    """Midnight of ``day`` (or the given instant) as a timestamp without time zone."""
    if isinstance(day, dt.datetime):
        text = day.isoformat(sep=" ")
    elif isinstance(day, dt.date):
        text = day.isoformat() + " 00:00:00"
    else:
        text = str(day)
    return F.lit(text).cast("timestamp_ntz")


def _as_date(day) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day)[:10])


def horizon(as_of, months: int = RENEWAL_MONTHS) -> dt.date:
    return add_months(_as_date(as_of), months)


def expired_filter(expires_at: Column, as_of) -> Column:
    return expires_at.isNotNull() & (expires_at <= as_of_ts(as_of))


def expiring_filter(expires_at: Column, as_of, months: int = RENEWAL_MONTHS) -> Column:
    return (expires_at.isNotNull() & (expires_at > as_of_ts(as_of))
            & (expires_at <= as_timestamp(horizon(as_of, months))))


def valid_filter(expires_at: Column, as_of) -> Column:
    return expires_at.isNotNull() & (expires_at > as_of_ts(as_of))


def as_of_ts(as_of) -> Column:
    return as_timestamp(_as_date(as_of))


def expired_registrations(reg: DataFrame, as_of=REPORTING_DATE) -> DataFrame:
    """Whole records whose expiry is at or before midnight of ``as_of``, in export column names."""
    return to_export_names(reg.where(expired_filter(F.col("expires_at"), as_of)))


def expiring_registrations(reg: DataFrame, as_of=REPORTING_DATE,
                           months: int = RENEWAL_MONTHS) -> DataFrame:
    """Whole records still valid on ``as_of`` that expire within ``months`` calendar months."""
    return to_export_names(reg.where(expiring_filter(F.col("expires_at"), as_of, months)))


def total_registrations(reg: DataFrame) -> DataFrame:
    """One row: records carrying a registration number (duplicates count)."""
    return reg.agg(F.count("registration_no").cast("bigint").alias("total_count"))


def valid_registrations(reg: DataFrame, as_of=REPORTING_DATE) -> DataFrame:
    """One row: records whose expiry is strictly after midnight of ``as_of``.

    The scan reads the expiry column alone; a global aggregate yields one row
    (0) on no input.
    """
    return (reg.where(valid_filter(F.col("expires_at"), as_of))
            .agg(F.count(F.lit(1)).cast("bigint").alias("valid_count")))


def registrations_per_year(reg: DataFrame) -> DataFrame:
    """Records per issue year and registrant origin; null issue dates are dropped."""
    return (reg.where(F.col("issued_at").isNotNull())
            .groupBy(F.year("issued_at").cast("int").alias("year"),
                     registrant_origin(F.col("registrant_country")).alias("registrant_origin"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("registration_count")))


def top_manufacturers(reg: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` manufacturers with most records per registrant origin.

    Ties go to the manufacturer name in code-point order, null last, so ranks
    never repeat.  The rank filter lets Spark cut each partition to ``n`` rows
    per origin before the final window (WindowGroupLimit), so the window never
    sees more than ``n`` rows per input partition.
    """
    counts = (reg.groupBy("manufacturer",
                          registrant_origin(F.col("registrant_country")).alias("registrant_origin"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("registration_count")))
    order = Window.partitionBy("registrant_origin").orderBy(
        F.desc("registration_count"), F.asc_nulls_last("manufacturer"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= n)
            .select("manufacturer", "registrant_origin", "registration_count", "rank"))


def category_by_origin(reg: DataFrame) -> DataFrame:
    """Records per category code and manufacturing origin with the category name, sorted."""
    counts = (reg.where(F.col("category_code").isNotNull() & F.col("site_country").isNotNull())
              .groupBy("category_code",
                       manufacturing_origin(F.col("site_country")).alias("manufacturing_origin"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("registration_count")))
    return (counts.select("category_code", category_name(F.col("category_code")).alias("category_name"),
                          "manufacturing_origin", "registration_count")
            .orderBy("category_code", "manufacturing_origin"))
