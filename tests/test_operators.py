"""Generic operators against brute-force Python on random small inputs."""

import math
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carestat.operators.dedup import first_per_group, latest_per_key
from carestat.operators.metrics import running_totals
from carestat.operators.quantiles import box_stats, equal_width_histogram, exact_quantiles

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

groups = st.sampled_from(["a", "b", "c", None])
values = st.one_of(st.none(), st.integers(-50, 50))


@SETTINGS
@given(st.lists(st.tuples(groups, values), min_size=0, max_size=60))
def test_exact_quantiles_match_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g string, x int")
    got = {r.g: r for r in exact_quantiles(df, "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"], ["g"]).collect()}
    by = defaultdict(list)
    for g, x in rows:
        if x is not None:
            by[g].append(x)
    assert set(got) == set(by)
    for g, xs in by.items():
        want = np.percentile(np.array(xs, dtype=float), [25, 50, 75], method="linear")
        assert got[g].n == len(xs)
        assert [got[g].q1, got[g].q2, got[g].q3] == pytest.approx(list(want))


@SETTINGS
@given(st.lists(st.tuples(groups, st.integers(0, 40)), min_size=1, max_size=60))
def test_box_stats_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, x int")
    got = {r.g: r for r in box_stats(df, "x", ["g"]).collect()}
    by = defaultdict(list)
    for g, x in rows:
        by[g].append(x)
    for g, xs in by.items():
        q1, q3 = np.percentile(np.array(xs, dtype=float), [25, 75], method="linear")
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        r = got[g]
        assert r.whisker_low == min(x for x in xs if x >= lo)
        assert r.whisker_high == max(x for x in xs if x <= hi)
        assert r.outliers == sum(1 for x in xs if x < lo or x > hi)
        assert (r.min, r.max) == (min(xs), max(xs))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["F", "M", None]), st.one_of(st.none(), st.floats(0, 100))),
                min_size=0, max_size=60))
def test_histogram_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double")
    got = {(r.bin, r.g): r["count"] for r in equal_width_histogram(df, "x", 20, ["g"]).collect()}
    present = [(g, x) for g, x in rows if x is not None]
    want = defaultdict(int)
    if present:
        lo, hi = min(x for _, x in present), max(x for _, x in present)
        width = (hi - lo) / 20
        for g, x in present:
            b = 1 if hi == lo else min(math.floor((x - lo) / width) + 1, 20)
            want[(b, g)] += 1
    assert got == dict(want)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 8), st.integers(0, 5), st.sampled_from(["x", "y", None])),
                min_size=0, max_size=50))
def test_latest_per_key_matches_brute_force(spark, rows):
    # a version is identical for one key, as in a feed of resends
    rows = [(k, v, f"{k}-{v}") for k, v, _ in rows]
    df = spark.createDataFrame(rows, "k int, v int, payload string")
    got = sorted(tuple(r) for r in latest_per_key(df, "k", "v").collect())
    best = {}
    for k, v, p in rows:
        if k not in best or v > best[k][1]:
            best[k] = (k, v, p)
    assert got == sorted(best.values())


def _nulls_first(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["n1", "n2"]), st.one_of(st.none(), st.integers(0, 3)),
                          st.integers(1, 9), st.one_of(st.none(), st.sampled_from(["A+", "B-"]))),
                min_size=0, max_size=40))
def test_first_per_group_keeps_smallest(spark, rows):
    df = spark.createDataFrame(rows, "name string, age int, pid int, blood string")
    got = sorted((tuple(r) for r in first_per_group(df, ["name", "age"], ["pid", "blood"]).collect()),
                 key=_nulls_first)
    best = {}
    for r in rows:
        key = (r[0], r[1])
        if key not in best or _nulls_first(r[2:]) < _nulls_first(best[key][2:]):
            best[key] = r
    assert got == sorted(best.values(), key=_nulls_first)


@SETTINGS
@given(st.lists(st.tuples(st.floats(0, 1), st.integers(0, 5)), min_size=0, max_size=80, unique_by=lambda t: t[0]))
def test_running_totals_match_cumsum(spark, rows):
    df = spark.createDataFrame(rows, "s double, w long")
    got = {r.s: r.w_before for r in running_totals(df, "s", ["w"], buckets=8).collect()}
    total = 0
    for s, w in sorted(rows):
        assert got[s] == total
        total += w


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from carestat.plans import reports
    from carestat.plans.cleaning import CleanTables
    from carestat.sources.tables import read_raw_tables
    raw = read_raw_tables(spark, sf001)
    shuffled = raw.__class__(departments=raw.departments, doctors=raw.doctors.repartition(7),
                             patients=raw.patients.repartition(5, "city"),
                             admissions=raw.admissions.repartition(11, "diagnosis"))
    a, b = CleanTables.from_raw(raw), CleanTables.from_raw(shuffled)
    for table in ("patients", "admissions"):
        x, y = getattr(a, table), getattr(b, table)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
    for fn in (reports.high_risk_patients, reports.top_doctors, reports.doctor_workload):
        assert fn(a).collect() == fn(b).collect()
    first = F.col("admission_id")
    assert a.admissions.select(first).distinct().count() == a.admissions.count()


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False), st.sampled_from([0.0, -0.0, 1e-300])),
                min_size=1, max_size=60))
def test_exact_median_of_doubles(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = exact_quantiles(df, "x", [0.5], ["m"]).first()
    present = [x for x in xs if x is not None]
    if not present:
        assert got.n is None or got.n == 0
    else:
        assert got.n == len(present)
        assert got.m == pytest.approx(float(np.median(np.array(present))), rel=1e-12, abs=1e-300)


def test_only_valid_rows_count_for_a_median(spark):
    rows = spark.createDataFrame([("a", -1), ("a", 4), ("a", 8), ("a", None), ("b", -5)], "g string, x int")
    valid = F.col("x") >= 0
    assert exact_quantiles(rows, "x", [0.5], ["m"], valid=valid).first().asDict() == {"n": 2, "m": 6.0}
    assert {r.g: r.m for r in exact_quantiles(rows, "x", [0.5], ["m"], ["g"], valid).collect()} == {"a": 6.0, "b": None}
    assert exact_quantiles(rows.where("x < 0"), "x", [0.5], ["m"], valid=valid).first().m is None
