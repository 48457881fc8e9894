"""What the registry said in the past, and where supply will run out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regatlas.functions.text import strip_white_space
from regatlas.operators import marts
from regatlas.operators.profiles import current_registrations, ingredient_list
from regatlas.schema import EXPORT_COLUMNS

FIRST_MONTH = dt.date(2008, 1, 31)


def _first_midnight(moment: Column) -> Column:
    """The day of the first midnight at or after a moment."""
    day = F.to_date(moment)
    return F.when(moment > day.cast("timestamp_ntz"), F.date_add(day, 1)).otherwise(day)


def dashboard_history(raw: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = marts.REPORTING_DATE) -> DataFrame:
    """Registrations, valid, expired and expiring records as they stood at every month end.

    Each record changes these figures at a few month ends only: when it is
    loaded, when its expiry comes within six months and when it expires.  The
    changes are summed per month and then run up over the months, so a record is
    read once, however many months there are.
    """
    loaded = F.greatest(F.last_day(F.to_date("loaded_at")), F.lit(first))
    expiry = _first_midnight(F.col("ngayhethansodangky"))
    expired = F.greatest(F.last_day(expiry), loaded)
    near = F.last_day(F.add_months(expiry, -marts.RENEWAL_MONTHS))
    near = F.when(F.add_months(near, marts.RENEWAL_MONTHS) < expiry, F.last_day(F.date_add(near, 1))).otherwise(near)
    near = F.greatest(near, loaded)
    one, none = F.lit(1), F.lit(0)

    def change(month: Column, *amounts: Column) -> Column:
        return F.struct(month.alias("as_of"), *[a.alias(n) for a, n in zip(amounts, figures)])

    figures = ["registrations", "valid", "expired", "expiring"]
    dated = F.when(expiry.isNotNull(), one).otherwise(none)
    changes = raw.select(F.explode(F.array(
        change(loaded, F.col("sodangky").isNotNull().cast("int"), dated, none, none),
        change(near, none, none, none, dated),
        change(expired, none, -dated, dated, -dated))).alias("c")).select("c.*")
    per_month = changes.where(F.col("as_of") <= F.lit(last)).groupBy("as_of").agg(*[F.sum(n).alias(n) for n in figures])
    months = raw.sparkSession.range(1).select(F.explode(F.transform(
        F.sequence(F.trunc(F.lit(first), "month"), F.lit(last), F.expr("INTERVAL 1 MONTH")), F.last_day)).alias("as_of"))
    until = Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)  # one row per month
    return months.join(per_month, "as_of", "left").select(
        "as_of", *[F.coalesce(F.sum(n).over(until), none).cast("bigint").alias(n) for n in figures])


def registration_history(raw: DataFrame) -> DataFrame:
    """Every version of each registration number with the period in which it was in force.

    Of records loaded at the same moment the greatest counts; a record that
    repeats the one before it starts no version.  The last version has no end.
    """
    others = [c for c in EXPORT_COLUMNS if c not in ("sodangky", "loaded_at")]
    rows = (raw.where(F.col("sodangky").isNotNull()).groupBy("sodangky", "loaded_at")
            .agg(F.max(F.struct(*EXPORT_COLUMNS)).alias("row")))
    in_order = Window.partitionBy("sodangky").orderBy("loaded_at")
    content = F.struct(*[F.col(f"row.{c}") for c in others])
    started = (rows.withColumn("content", content)
               .withColumn("before", F.lag("content").over(in_order))
               .where(F.col("before").isNull() | ~F.col("content").eqNullSafe(F.col("before"))))
    return started.select(
        "sodangky", F.row_number().over(in_order).alias("version"), F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_order).alias("valid_to"), *[F.col(f"content.{c}").alias(c) for c in others])


def supply_gaps(raw: DataFrame, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Ingredient combinations whose last valid registration runs out within six months.

    A combination is the sorted set of a record's ingredients, so order, case,
    strength and repetition don't matter.
    """
    parts = F.array_sort(ingredient_list(F.col("hoatchat")))
    expiry = F.col("ngayhethansodangky")
    valid = expiry > marts.as_of_ts(as_of)
    return (raw.where(F.col("hoatchat").isNotNull() & (F.size(parts) > 0))
            .groupBy(F.array_join(parts, "; ").alias("ingredients"))
            .agg(F.countDistinct(F.when(valid, F.col("sodangky"))).alias("registrations"),
                 F.countDistinct(F.when(valid, F.col("tencongtysanxuat"))).alias("manufacturers"),
                 F.max("ngayhethansodangky").alias("last_expiry"))
            .where(marts.expiring_filter(F.col("last_expiry"), as_of)))


def alternatives_to_expiring_products(raw: DataFrame, as_of=marts.REPORTING_DATE) -> DataFrame:
    """Per product that expires within six months, the products of the same composition that stay valid longer.

    A composition is the set of ingredients with their strengths, and the dosage
    form.  Alternatives are counted once per composition, not per pair of
    products.  ``longest_valid`` is the one that expires last, the smallest
    number on ties.
    """
    items = F.transform(F.split("hoatchat", ";"), lambda i: F.lower(strip_white_space(i)))
    products = (current_registrations(raw).where(F.col("hoatchat").isNotNull() & F.col("dangbaoche").isNotNull())
                .select("sodangky", F.col("ngayhethansodangky").alias("expires_at"), "tencongtysanxuat",
                        F.array_sort(F.array_distinct(F.filter(items, lambda i: i != ""))).alias("ingredients"),
                        F.lower(strip_white_space(F.col("dangbaoche"))).alias("form"))
                .where(F.size("ingredients") > 0))
    composition = ["ingredients", "form"]
    lasting = products.where(F.col("expires_at") > marts.as_timestamp(marts.horizon(as_of)))
    by_expiry = lasting.groupBy(*composition, "expires_at").agg(F.count("*").alias("n"), F.min("sodangky").alias("first"))
    counts = by_expiry.groupBy(composition).agg(F.sum("n").alias("alternatives"), F.max_by("first", "expires_at").alias("longest_valid"))
    makers = lasting.groupBy(composition).agg(F.countDistinct("tencongtysanxuat").alias("manufacturers"))
    return (products.where(marts.expiring_filter(F.col("expires_at"), as_of))
            .join(counts, composition, "left").join(makers, composition, "left")
            .select("sodangky", "expires_at", F.coalesce("alternatives", F.lit(0)).alias("alternatives"),
                    F.coalesce("manufacturers", F.lit(0)).alias("manufacturers"), "longest_valid"))
