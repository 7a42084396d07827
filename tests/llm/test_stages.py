"""Pipeline stages keep whole rows, whatever the columns are called, and defined results for odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from carestat.llm import quality, simhash, substrings, toxicity
from carestat.llm.text import drawn_rows, free_name

SCHEMA = "doc_id long, text string, _id long, count long, score double"


def made_up_text(seed: int, words: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(3, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = {i: made_up_text(i) for i in range(20)}
    texts |= {20: texts[3], 21: texts[3], 22: "too short", 23: None, 24: "", 25: texts[5] + " " + texts[6]}
    rows = [(i, t, 7, 8, 0.5) for i, t in texts.items()] + [(0, texts[0], 7, 8, 0.5), (None, made_up_text(99), 7, 8, 0.5)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids(df) -> list:
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_one_document_of_each_group_stays(docs):
    kept = simhash.keep_one_per_group(docs)
    assert kept.schema == docs.schema
    # null and empty texts are one group, repeated rows leave one
    assert ids(kept) == [*range(20), 22, 23, 25, None]


def test_quality_rules_keep_whole_rows(spark, docs):
    labels = spark.createDataFrame([(i, 1) for i in range(20)] + [(22, 0), (5, None)], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.schema == docs.schema
    assert ids(kept) == [0, *range(22), 25, None]  # short, null and empty texts go
    assert quality.keep_good(docs.limit(0), labels).count() == 0


def test_civil_documents_stay(spark, docs):
    rude = docs.where("doc_id < 10").withColumns({"doc_id": F.col("doc_id") + 100, "text": F.concat("text", F.lit(" zzrude" * 9))})
    labels = spark.createDataFrame([(i, 0) for i in range(10)] + [(i, 1) for i in range(100, 108)] + [(1, None)],
                                   "doc_id long, toxic int")
    both = docs.unionByName(rude)
    kept = toxicity.keep_civil(both, toxicity.fit_toxicity(both, labels))
    assert kept.schema == docs.schema
    assert ids(kept) == ids(docs)
    assert toxicity.keep_civil(docs.limit(0), toxicity.fit_toxicity(docs.limit(0), labels)).count() == 0


def test_repeated_passages_go(docs):
    kept = substrings.drop_repeated_passages(docs)
    assert kept.schema == docs.schema and kept.count() == docs.count()
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert texts[20] == texts[21] == texts[25] == "" and texts[23] is None and texts[3] == made_up_text(3)


def test_drawn_rows_fit_a_small_driver_limit(spark):
    rows = spark.range(0, 64_000, numPartitions=64)
    drawn = drawn_rows(rows, 500, "id")
    assert [r.id for r in drawn] == [r.id for r in rows.orderBy(F.xxhash64("id")).limit(500).collect()]
    assert len(drawn_rows(rows.limit(20), 500, "id")) == 20


def test_free_name(docs):
    assert free_name(docs, "_id") == "_id_" and free_name(docs, "own") == "own"
