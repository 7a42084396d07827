"""Ranked search against scores computed one document at a time."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from carestat.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").encode().lower().decode())


def plain_ranking(docs: dict[int, str | None], items: dict[int, str | None], top: int) -> set[tuple]:
    counts = {i: Counter(terms(t)) for i, t in docs.items()}
    total, filled = sum(c.total() for c in counts.values()), sum(bool(c) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    rows = set()
    for item, text in items.items():
        scores = []
        for doc, c in counts.items():
            m = 75 + 25 * c.total() * filled // total
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)}
    return rows


def test_ranking_matches_plain_scores(spark, monkeypatch):
    monkeypatch.setattr(search, "SEGMENT_DOCS", 64)
    monkeypatch.setattr(search, "BUNDLE_ITEMS", 4)
    draw = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["Épée", "ÉPÉE", "日本"]
    odds = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: draw.choice([" ", "-", "_"]).join(draw.choices(words, odds, k=n))
    docs: dict[int, str | None] = {i: text(draw.randint(1, 60)) for i in range(900)}
    docs |= {i: docs[7] for i in range(900, 1000)} | {1000: None, 1001: "", 1002: "?!", 1003: text(30000)}
    items = {i: text(draw.randint(1, 25)) for i in range(9)} | {9: None, 10: "unheard", 11: docs[7], 12: "W0 w0 w0"}
    found = search.rank_documents(
        spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(i, t, 0) for i, t in items.items()], "item_id long, text string, doc_id int"), top=20)
    rows = found.collect()
    expected = plain_ranking(docs, items, 20)
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "blue sky"), (1, "blue sky"), (None, "blue"), (2, "grey"), (3, "grey"), (4, "grey")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(5, "blue"), (5, "blue"), (None, "sky")], "item_id long, text string")
    rows = search.rank_documents(docs, items).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id) for r in rows) == [(0, 1, 1), (0, 2, 1), (5, 1, 1), (5, 2, 1)]
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
    assert search.rank_documents(docs.where("doc_id > 9").unionByName(docs.limit(1).selectExpr("doc_id", "'' as text")), items).count() == 0
