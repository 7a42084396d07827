"""The admissions feed over time: every version of an admission, and what was known when.

The feed corrects admissions after the fact. Its records are put in the order
they were written, once per admission; copies of a record change nothing and
drop out by themselves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestat.functions.columns import safe_ratio, year_month
from carestat.schemas import ADMISSION_COLUMNS
from carestat.sources import store

KEY, WRITTEN = "admission_id", "recorded_at"
HISTORY_COLUMNS = [KEY, "version", "valid_from", "valid_to", "changed_columns"]


def admission_versions(admissions: DataFrame) -> DataFrame:
    """Every version of each admission: ``HISTORY_COLUMNS``, then the admission's other columns.

    A record is a new version when a column differs from the record before it
    (null equals null). A version holds from ``valid_from`` until ``valid_to``,
    which is null for the last one.
    """
    content = sorted(c for c in admissions.columns if c not in (KEY, WRITTEN))
    in_order = Window.partitionBy(KEY).orderBy(WRITTEN)
    before = F.col("_before")
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(before[c]), F.lit(c)) for c in content]))
    compared = admissions.withColumn("_before", F.lag(F.struct(*content)).over(in_order)).withColumn(
        "changed_columns", F.when(before.isNull(), F.array().cast("array<string>")).otherwise(changed))
    versions = compared.where(before.isNull() | (F.size("changed_columns") > 0))
    return versions.select(
        KEY, F.row_number().over(in_order).alias("version"), F.col(WRITTEN).alias("valid_from"),
        F.lead(WRITTEN).over(in_order).alias("valid_to"), "changed_columns",
        *[c for c in admissions.columns if c in content])


def store_admission_history(admissions: DataFrame, out_root: str) -> DataFrame:
    """Store every version with all its columns; return the stored rows."""
    store.replace_table(admission_versions(admissions), out_root)
    return store.read_stored(admissions.sparkSession, out_root)


def admissions_as_of(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The admissions as they were known at ``moment``, from the stored versions."""
    at = F.lit(moment)
    known = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return known.drop(*[c for c in HISTORY_COLUMNS if c != KEY])


def revenue_development(admissions: DataFrame) -> DataFrame:
    """Admissions and revenue of each month as known at every later month end.

    Months without any record written are no report months. Completeness is the
    revenue's share of what the latest report month knows for the same month.

    The last record an admission gets in a month stands until the month of its
    next record. Admissions with the same span are summed first, so only that
    small table is repeated for the month ends it covers.
    """
    written = admissions.select(KEY, WRITTEN, year_month("admission_date").alias("admission_month"), "billing_amount",
                                F.trunc(WRITTEN, "month").alias("since"))
    until = F.lead("since").over(Window.partitionBy(KEY).orderBy(WRITTEN))
    standing = written.withColumn("until", until).where(F.col("until").isNull() | (F.col("until") > F.col("since")))
    spans = standing.groupBy("admission_month", "since", "until").agg(
        F.count("*").alias("admissions"), F.sum("billing_amount").alias("revenue"))
    months = written.groupBy(F.col("since").alias("month")).agg(F.max("since").alias("_"))
    latest = months.agg(F.max("month").alias("latest"))
    last = F.coalesce(F.add_months("until", -1), "latest")
    covered = spans.crossJoin(F.broadcast(latest)).withColumn(  # one row
        "month", F.explode(F.sequence("since", last, F.expr("INTERVAL 1 MONTH")))).join(months, "month", "left_semi")
    known = covered.groupBy("month", "latest", "admission_month").agg(
        F.sum("admissions").alias("admissions"), F.sum("revenue").alias("revenue"))
    final = F.max(F.when(F.col("month") == F.col("latest"), F.col("revenue"))).over(Window.partitionBy("admission_month"))
    return known.select(year_month("month").alias("report_month"), "admission_month", "admissions", "revenue",
                        safe_ratio("revenue", final).alias("completeness"))


# Reference SQL (DuckDB).

_CONTENT = sorted(c for c in ADMISSION_COLUMNS if c not in (KEY, WRITTEN))
_CHANGES = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in _CONTENT)

ADMISSION_HISTORY_SQL = f"""
WITH records AS (SELECT DISTINCT * FROM admissions),
compared AS (
    SELECT admission_id, recorded_at, row_number() OVER w AS record,
           list_filter([{_CHANGES}], lambda c: c IS NOT NULL) AS changes
    FROM records WINDOW w AS (PARTITION BY admission_id ORDER BY recorded_at)
)
SELECT admission_id, CAST(row_number() OVER v AS INTEGER) AS version, recorded_at AS valid_from,
       lead(recorded_at) OVER v AS valid_to, CASE WHEN record = 1 THEN [] ELSE changes END AS changed_columns
FROM compared WHERE record = 1 OR len(changes) > 0
WINDOW v AS (PARTITION BY admission_id ORDER BY recorded_at)
"""

REVENUE_DEVELOPMENT_SQL = """
WITH months AS (SELECT DISTINCT date_trunc('month', recorded_at) AS month FROM admissions),
known AS (
    SELECT m.month, a.admission_id, max_by(a, a.recorded_at) AS current
    FROM months m JOIN admissions a ON date_trunc('month', a.recorded_at) <= m.month
    GROUP BY m.month, a.admission_id
),
summed AS (
    SELECT strftime(month, '%Y-%m') AS report_month, strftime(current.admission_date, '%Y-%m') AS admission_month,
           count(*) AS admissions, sum(current.billing_amount) AS revenue
    FROM known GROUP BY ALL
)
SELECT s.*, s.revenue / nullif(l.revenue, 0) AS completeness
FROM summed s LEFT JOIN summed l ON l.admission_month = s.admission_month
     AND l.report_month = (SELECT max(report_month) FROM summed)
"""
