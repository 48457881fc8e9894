"""Trend and breakdown reports over the registrations (working column names)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regatlas.functions.labels import (DOMESTIC, category_name, manufacturing_origin,
                                       registrant_origin)
from regatlas.operators.marts import (REPORTING_DATE, TOP_N, expiring_filter, registrations_per_year,
                                      valid_filter)
from regatlas.sources.registry import to_export_names


def labeled_registrations(reg: DataFrame) -> DataFrame:
    """Every record with both origin labels and the category name, export column names kept."""
    return to_export_names(reg.select(
        "*",
        registrant_origin(F.col("registrant_country")).alias("registrant_origin"),
        manufacturing_origin(F.col("site_country")).alias("manufacturing_origin"),
        category_name(F.col("category_code")).alias("category_name")))


def expiries_per_month(reg: DataFrame) -> DataFrame:
    """Expiries per calendar month, with the domestic-registrant share of them."""
    e = F.col("expires_at")
    domestic = registrant_origin(F.col("registrant_country")) == F.lit(DOMESTIC)
    return (reg.where(e.isNotNull())
            .groupBy(F.year(e).cast("int").alias("expiry_year"), F.month(e).cast("int").alias("expiry_month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations"),
                 F.count(F.when(domestic, 1)).cast("bigint").alias("domestic")))


def expiring_by_manufacturer(reg: DataFrame, as_of=REPORTING_DATE) -> DataFrame:
    """Per manufacturer, records expiring within six months of ``as_of`` and the earliest expiry."""
    return (reg.where(expiring_filter(F.col("expires_at"), as_of))
            .groupBy("manufacturer")
            .agg(F.count(F.lit(1)).cast("bigint").alias("expiring"),
                 F.min("expires_at").alias("first_expiry")))


def valid_registrations_by_country(reg: DataFrame, as_of=REPORTING_DATE) -> DataFrame:
    """Records still valid on ``as_of`` per exact manufacturing-country text (null is a row)."""
    return (reg.where(valid_filter(F.col("expires_at"), as_of))
            .groupBy("site_country")
            .agg(F.count(F.lit(1)).cast("bigint").alias("valid")))


def registrations_per_year_by_category(reg: DataFrame) -> DataFrame:
    """Records per issue year, category code and manufacturing origin."""
    return (reg.where(F.col("issued_at").isNotNull() & F.col("category_code").isNotNull()
                      & F.col("site_country").isNotNull())
            .groupBy(F.year("issued_at").cast("int").alias("year"), "category_code",
                     manufacturing_origin(F.col("site_country")).alias("manufacturing_origin"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations")))


def manufacturer_share_by_origin(reg: DataFrame) -> DataFrame:
    """Each manufacturer's share of the records of its registrant origin.

    Origin totals are a two-row aggregate joined back, instead of a window that
    would route every manufacturer of an origin through one task.
    """
    counts = (reg.groupBy("manufacturer",
                          registrant_origin(F.col("registrant_country")).alias("registrant_origin"))
              .agg(F.count(F.lit(1)).cast("bigint").alias("registration_count")))
    totals = counts.groupBy("registrant_origin").agg(F.sum("registration_count").alias("_total"))
    # At most two rows, one per origin label.
    return (counts.join(F.broadcast(totals), "registrant_origin")
            .select("manufacturer", "registrant_origin", "registration_count",
                    (F.col("registration_count") / F.col("_total")).cast("double").alias("share")))


def registrations_growth_by_year(reg: DataFrame) -> DataFrame:
    """Per (year, origin): the count, the previous year's count and the change."""
    counts = registrations_per_year(reg)
    previous = counts.select((F.col("year") + 1).alias("year"), "registrant_origin",
                             F.col("registration_count").alias("previous_count"))
    return (counts.join(previous, ["year", "registrant_origin"], "left")
            .select("year", "registrant_origin", "registration_count", "previous_count",
                    (F.col("registration_count") - F.col("previous_count")).alias("change")))


def cumulative_registrations(reg: DataFrame) -> DataFrame:
    """Running total over issue years per registrant origin (a window over yearly counts only)."""
    counts = registrations_per_year(reg)
    running = Window.partitionBy("registrant_origin").orderBy("year").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return counts.select("year", "registrant_origin", "registration_count",
                         F.sum("registration_count").over(running).cast("bigint").alias("cumulative"))


def dosage_form_by_category(reg: DataFrame) -> DataFrame:
    """Records per category code and exact dosage-form text (null is a value)."""
    return (reg.where(F.col("category_code").isNotNull())
            .groupBy("category_code", F.col("dangbaoche").alias("dosage_form"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations")))


def top_manufacturers_by_year(reg: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` manufacturers with most records issued in each year; ties by name, null last."""
    counts = (reg.where(F.col("issued_at").isNotNull())
              .groupBy(F.year("issued_at").cast("int").alias("year"), "manufacturer")
              .agg(F.count(F.lit(1)).cast("bigint").alias("registration_count")))
    order = Window.partitionBy("year").orderBy(F.desc("registration_count"), F.asc_nulls_last("manufacturer"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= n))


def merge_yearly_counts(state: DataFrame, update: DataFrame) -> DataFrame:
    """Add per-(year, origin) counts of an update to a maintained per-year table."""
    keys = ["year", "registrant_origin"]
    return (state.unionByName(update)
            .groupBy(*keys).agg(F.sum("registration_count").cast("bigint").alias("registration_count")))


def renewal_gaps(reg: DataFrame) -> DataFrame:
    """Per registration number, the gap in days between each validity period's end and the next issue.

    Exact reloads are collapsed first, so a number's rows are its distinct
    (issue, expiry) periods, a handful per number however often it was loaded.
    A negative gap is a renewal before expiry; the last period has no next one.
    """
    periods = (reg.where(F.col("registration_no").isNotNull() & F.col("issued_at").isNotNull())
               .select("registration_no", "issued_at", "expires_at").distinct())
    order = Window.partitionBy("registration_no").orderBy("issued_at", F.asc_nulls_last("expires_at"))
    nxt = F.lead("issued_at").over(order)
    return (periods.withColumn("next_issued_at", nxt)
            .withColumn("gap_days", F.expr("timestampdiff(MICROSECOND, expires_at, next_issued_at)")
                        / F.lit(86_400_000_000.0))
            .select("registration_no", "issued_at", "expires_at", "next_issued_at", "gap_days"))


def registrant_manufacturer_links(reg: DataFrame) -> DataFrame:
    """Registrant companies and the manufacturers whose products they register, with counts."""
    return (reg.where(F.col("congtydangky").isNotNull() & F.col("manufacturer").isNotNull())
            .groupBy(F.col("congtydangky").alias("registrant"), "manufacturer")
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations"),
                 F.min("issued_at").alias("first_issued"), F.max("issued_at").alias("last_issued"))
            .withColumn("same_company", F.col("registrant") == F.col("manufacturer")))


def decision_date(text) -> F.Column:
    """The approval date written in a decision number such as '43/QĐ-QLD ngày 21/03/2020' (null if none)."""
    found = F.regexp_extract(text, r"ngày ([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})", 1)
    return F.to_date(F.try_to_timestamp(F.nullif(found, F.lit("")), F.lit("d/M/yyyy")))


def decision_lag_by_year(reg: DataFrame) -> DataFrame:
    """Per issue year: records, records whose decision text carries a date, and the mean and
    largest number of days from that decision to the issue date."""
    lag = F.datediff(F.to_date("issued_at"), decision_date(F.col("soquyetdinh")))
    return (reg.where(F.col("issued_at").isNotNull())
            .groupBy(F.year("issued_at").cast("int").alias("year"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations"),
                 F.count(lag).cast("bigint").alias("decided"),
                 F.avg(lag).cast("double").alias("mean_lag_days"),
                 F.max(lag).cast("int").alias("max_lag_days")))


def shelf_life_months(text) -> F.Column:
    """Shelf life in months from texts such as '36 tháng' (null when not in that form)."""
    months = F.regexp_extract(text, r"^\s*([0-9]{1,4})\s*tháng\s*$", 1)
    return F.nullif(months, F.lit("")).cast("int")


def shelf_life_by_dosage_form(reg: DataFrame) -> DataFrame:
    """Per exact dosage form (null is a value): records, those with a readable shelf life, and its
    mean, shortest and longest length in months."""
    months = shelf_life_months(F.col("tuoitho"))
    return (reg.groupBy(F.col("dangbaoche").alias("dosage_form"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("registrations"),
                 F.count(months).cast("bigint").alias("with_shelf_life"),
                 F.avg(months).cast("double").alias("mean_months"),
                 F.min(months).alias("min_months"), F.max(months).alias("max_months")))
