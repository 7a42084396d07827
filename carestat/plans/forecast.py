"""Forecast of each department's daily admissions, with a check on days already known.

A department's forecast is its mean number of admissions a day over the last half year,
adjusted by weekday as far as the weekdays differ more than chance explains. The
range comes from how far the same days lay from that forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestat.functions.columns import safe_ratio
from carestat.sources import store

HORIZON = 28
HISTORY_DAYS = 26 * 7
SPREAD = 1.2816  # standard deviations either side that hold 80% of a normal distribution


def daily_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions per department and day number, zeros included, over all days the forecasts and their check need.

    ``_last`` is the day of the latest admission.
    """
    counts = admissions.groupBy("department_id", F.unix_date("admission_date").alias("day")).agg(F.count("*").alias("n"))
    last = counts.agg(F.max("day").alias("_last"))
    days = F.explode(F.sequence(F.col("_last") - (HORIZON + HISTORY_DAYS - 1), F.col("_last")))
    calendar = counts.select("department_id").distinct().crossJoin(F.broadcast(last)).select(  # one row
        F.col("department_id").alias("_department"), "_last", days.alias("_day"))
    same = F.col("_department").eqNullSafe(F.col("department_id")) & (F.col("_day") == F.col("day"))
    return calendar.join(counts, same, "left").select(
        F.col("_department").alias("department_id"), F.col("_day").alias("day"), "_last", F.coalesce("n", F.lit(0)).alias("n"))


def weekday_forecast(daily: DataFrame, days_before_last: int) -> DataFrame:
    """Forecast per department for the four weeks after ``days_before_last`` days before the latest admission.

    Uses no later day. Returns department_id, day, expected, lower and upper.
    """
    start = F.col("_last") - days_before_last
    past = daily.where((F.col("day") <= start) & (F.col("day") > start - HISTORY_DAYS)).withColumn(
        "weekday", F.pmod("day", F.lit(7)))
    department, weekday = Window.partitionBy("department_id"), Window.partitionBy("department_id", "weekday")
    weeks = HISTORY_DAYS // 7
    levels = past.withColumns({"_mean": F.avg("n").over(department), "_own": F.avg("n").over(weekday)}).groupBy(
        "department_id", "weekday", "_last").agg(
        F.first("_mean").alias("_mean"), F.first("_own").alias("_own"), F.sum((F.col("n") - F.col("_own")) ** 2).alias("_within"))
    # share of the weekdays' differences that exceeds what days of equal weekday vary among themselves
    noise = F.sum("_within").over(department) / (7 * (weeks - 1))
    between = F.sum((F.col("_own") - F.col("_mean")) ** 2).over(department) / 6
    real = F.greatest(F.lit(0.0), 1 - F.coalesce(safe_ratio(noise / weeks, between), F.lit(1.0)))
    expected = F.col("_mean") + real * (F.col("_own") - F.col("_mean"))
    # half an admission more on either side, as actual numbers are whole
    reach = SPREAD * F.sqrt(noise * (1 + 1 / weeks)) + 0.5
    ranges = levels.select("department_id", "weekday", "_last", expected.alias("expected"), reach.alias("_reach"))
    ahead = F.explode(F.sequence(start + 1, start + HORIZON)).alias("day")
    return ranges.select("*", ahead).where(F.pmod("day", F.lit(7)) == F.col("weekday")).select(
        "department_id", "day", "expected", F.greatest(F.lit(0.0), F.col("expected") - F.col("_reach")).alias("lower"),
        (F.col("expected") + F.col("_reach")).alias("upper"))


def forecast_admissions(admissions: DataFrame) -> DataFrame:
    """Daily admissions per department: four known weeks, forecast as if unknown, and the four weeks to come.

    The admissions are summed by day first; everything else works on that small table.
    """
    daily = daily_admissions(admissions).checkpoint()
    forecasts = weekday_forecast(daily, HORIZON).unionByName(weekday_forecast(daily, 0))
    known = daily.select(F.col("department_id").alias("_department"), F.col("day").alias("_day"), "n")
    same = F.col("_department").eqNullSafe(F.col("department_id")) & (F.col("_day") == F.col("day"))
    return forecasts.join(known, same, "left").select(
        "department_id", F.date_from_unix_date("day").alias("forecast_date"), F.col("n").alias("actual_admissions"),
        F.col("expected").alias("expected_admissions"), "lower", "upper")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """How the forecasts of the known days did, per department.

    ``relative_error`` is the summed absolute error per actual admission;
    ``share_in_range`` the share of days whose number lay in the range.
    """
    actual, error = F.col("actual_admissions"), F.abs(F.col("actual_admissions") - F.col("expected_admissions"))
    return forecast.where(actual.isNotNull()).groupBy("department_id").agg(
        F.count("*").alias("days"), F.sum(actual).alias("admissions"), F.avg(error).alias("mean_absolute_error"),
        safe_ratio(F.sum(error), F.sum(actual)).alias("relative_error"),
        F.avg(actual.between(F.col("lower"), F.col("upper")).cast("int")).alias("share_in_range"))


def store_forecast(admissions: DataFrame, out_root: str) -> DataFrame:
    """Store the forecast and, at ``<out_root>_errors``, its errors; return the stored forecast."""
    store.replace_table(forecast_admissions(admissions), out_root)
    forecast = store.read_stored(admissions.sparkSession, out_root)
    store.replace_table(forecast_errors(forecast), f"{out_root}_errors")
    return forecast
