"""Exports in which no patient can be recognised."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carestat.plans import sharing

COPIED = [c for c in sharing.SHARED_COLUMNS if c not in ("patient_key", "city")]


def plain_version(rows, k):
    """The rows to share, with patient_id in place of the key, by looking at whole groups in memory."""
    def patients(group):
        found = defaultdict(set)
        for r in rows:
            if r["patient_id"] != 1:
                found[group(r)].add(r["patient_id"])
        return found

    full = patients(lambda r: (r["age_group"], r["gender"], r["city"]))
    city = lambda r: r["city"] if len(full[r["age_group"], r["gender"], r["city"]]) >= k else None
    blurred = patients(lambda r: (r["age_group"], r["gender"], city(r)))
    for r in rows:
        if r["patient_id"] == 1:
            yield (None, r["city"], *[r[c] for c in COPIED])
        elif len(blurred[r["age_group"], r["gender"], city(r)]) >= k:
            yield (r["patient_id"], city(r), *[r[c] for c in COPIED])


def test_keys_depend_on_the_secret_and_hide_it(spark):
    rows = spark.range(1, 40).select(
        F.col("id").alias("patient_id"), *[F.lit("x").alias(c) for c in sharing.SHARED_COLUMNS if c != "patient_key"])
    first, again, other = (sharing.deidentify(rows, s) for s in ("made-up", "made-up", "another"))
    keys = [{r.patient_key for r in df.collect()} for df in (first, again, other)]
    assert keys[0] == keys[1] and keys[0] & keys[2] == {None} and len(keys[0]) == 39
    assert "made-up" not in first._jdf.queryExecution().toString()
