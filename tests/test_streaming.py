"""Merge-upsert and the streaming jobs end at the current admissions, across restarts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestat.plans import merge
from carestat.plans.cleaning import current_admissions
from carestat.schemas import ADMISSIONS
from carestat.sources import store
from carestat.sources.tables import read_table
from carestat.streaming import ingest


@pytest.fixture(scope="module")
def admissions(spark, sf001):
    return read_table(spark, sf001, "admissions")


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _feed(admissions, folder, cut_points):
    """Append the table to ``folder`` as one file per recorded_at slice."""
    edges = [None, *cut_points, None]
    for lo, hi in zip(edges, edges[1:]):
        part = admissions
        if lo is not None:
            part = part.where(F.col("recorded_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("recorded_at") < F.lit(hi))
        part.coalesce(1).write.mode("append").parquet(folder)


CUTS = [dt.datetime(2022, 1, 1), dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)]


def test_merge_upsert_equals_current(spark, admissions, tmp_path):
    expected = current_admissions(admissions)
    root = str(tmp_path / "current")
    merged = merge.merge_upsert(spark, admissions, dt.datetime(2023, 6, 1), root)
    _same(merged, expected)
    # the same batch again changes nothing
    again = merge.merge_upsert(spark, admissions, dt.datetime(2023, 6, 1), root)
    _same(again, expected)


def test_merge_ignores_unfinished_version(spark, admissions, tmp_path):
    root = str(tmp_path / "current")
    merge.merge_upsert(spark, admissions, dt.datetime(2024, 6, 1), root)
    latest = store.latest_version(spark, root)
    # a merge stopped mid-write leaves a version folder without its marker
    admissions.limit(5).write.parquet(f"{root}/v={latest + 1}.stopped/_temporary/0")
    assert store.latest_version(spark, root) == latest
    merged = merge.merge_upsert(spark, admissions, dt.datetime(2024, 6, 1), root)
    _same(merged, current_admissions(admissions))


def test_stream_ingest_survives_restart(spark, admissions, tmp_path):
    feed, root, ckpt = str(tmp_path / "feed"), str(tmp_path / "cur"), str(tmp_path / "ckpt")
    _feed(admissions.where(F.col("recorded_at") < F.lit(CUTS[1])), feed, CUTS[:1])
    first = ingest.ingest_current_admissions(spark, feed, root, ckpt, files_per_batch=1)
    _same(first, current_admissions(admissions.where(F.col("recorded_at") < F.lit(CUTS[1]))))
    # compaction in between does not change the current rows
    ingest.compact(spark, root)
    _same(ingest.current_table(spark, root), first)
    # stop, more files arrive, restart from the checkpoint
    _feed(admissions.where(F.col("recorded_at") >= F.lit(CUTS[1])), feed, CUTS[2:])
    final = ingest.ingest_current_admissions(spark, feed, root, ckpt, files_per_batch=1)
    _same(final, current_admissions(admissions))
    # a replayed micro-batch writes its changes again; the table does not change
    batches = store.complete_versions(spark, f"{root}/changes")
    last_id = max(batches)
    ingest.append_changes(spark.read.schema(ADMISSIONS).parquet(batches[last_id]), last_id, root)
    _same(ingest.current_table(spark, root), current_admissions(admissions))
    # each micro-batch stored only the admissions it changed
    sizes = [spark.read.parquet(p).count() for p in batches.values()]
    assert max(sizes) < admissions.count()


def test_monthly_trend_stream(spark, admissions, tmp_path):
    feed, state, ckpt = str(tmp_path / "feed"), str(tmp_path / "state"), str(tmp_path / "ckpt")
    _feed(admissions.where(F.col("recorded_at") < F.lit(CUTS[2])), feed, CUTS[:2])
    ingest.stream_monthly_trend(spark, feed, state, ckpt, files_per_batch=1)
    _feed(admissions.where(F.col("recorded_at") >= F.lit(CUTS[2])), feed, CUTS[3:])
    got = ingest.stream_monthly_trend(spark, feed, state, ckpt, files_per_batch=1)
    cur = current_admissions(admissions)
    expected = cur.groupBy(F.date_format("admission_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("admissions_count"), F.sum("billing_amount").alias("revenue"))
    got_rows = {r.month: (r.admissions_count, r.revenue) for r in got.collect()}
    exp_rows = {r.month: (r.admissions_count, r.revenue) for r in expected.collect()}
    assert got_rows.keys() == exp_rows.keys()
    for month, (n, rev) in exp_rows.items():
        assert got_rows[month][0] == n
        assert (got_rows[month][1] is None) == (rev is None)
        if rev is not None:
            assert got_rows[month][1] == pytest.approx(rev, rel=1e-12)


def _versions(spark, rows):
    """Admissions made up for the tests: (id, day of admission, bill, hour recorded)."""
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    found = [dict.fromkeys(ADMISSIONS.names) | {
        "admission_id": i, "patient_id": 1, "doctor_id": 1, "admission_date": day, "billing_amount": bill,
        "recorded_at": start + dt.timedelta(hours=hour)} for i, day, bill, hour in rows]
    return spark.createDataFrame([tuple(r[c] for c in ADMISSIONS.names) for r in found], ADMISSIONS)


JANUARY, MARCH = dt.date(2024, 1, 5), dt.date(2024, 3, 5)
BATCHES = [
    [(1, JANUARY, 10.0, 1), (2, JANUARY, 20.0, 5), (3, JANUARY, None, 1)],
    [(1, MARCH, 11.0, 2), (2, MARCH, 99.0, 4), (4, MARCH, 5.0, 9), (4, MARCH, 4.0, 8)],  # moved, outdated, twice at once
    [(1, MARCH, 11.0, 2), (4, MARCH, 5.0, 9)],  # sent again
]


def test_ingest_holds_nothing_between_batches(spark, tmp_path):
    feed, root, ckpt = str(tmp_path / "feed"), str(tmp_path / "cur"), tmp_path / "ckpt"
    for batch in BATCHES:
        _versions(spark, batch).coalesce(1).write.mode("append").parquet(feed)
        got = ingest.ingest_current_admissions(spark, feed, root, str(ckpt))
    assert {(r.admission_id, r.admission_date, r.billing_amount) for r in got.collect()} == {
        (1, MARCH, 11.0), (2, JANUARY, 20.0), (3, JANUARY, None), (4, MARCH, 5.0)}
    assert not (ckpt / "state").exists()


def test_months_look_up_only_admissions_seen_before(spark, tmp_path, monkeypatch):
    looked_up = []
    table = ingest.current_table

    def current_table(*args, only, **options):
        looked_up.append({r.admission_id for r in only.collect()})
        return table(*args, only=only, **options)

    monkeypatch.setattr(ingest, "current_table", current_table)
    feed, root, ckpt = (str(tmp_path / name) for name in ("feed", "months", "ckpt"))
    for batch in BATCHES:
        _versions(spark, batch).coalesce(1).write.mode("append").parquet(feed)
        got = ingest.stream_monthly_trend(spark, feed, root, ckpt)
    assert [tuple(r) for r in got.collect()] == [("2024-01", 2, 20.0), ("2024-03", 2, 16.0)]
    assert looked_up == [set(), {1, 2, 4}, {1, 4}]
