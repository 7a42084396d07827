"""Language labels on rows made up for the tests, and the best path against all paths."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from carestat.llm import language

# Made-up syllables for three made-up languages; the third writes Greek letters.
SYLLABLES = {"aa": ["tho", "ing", "wes", "lyn"], "bb": ["ción", "que", "lla", "dor"], "cc": ["κα", "λο", "μεν", "ρι"]}


def made_up_text(draw: random.Random, lang: str, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    draw = random.Random(1)
    rows = [(lang, made_up_text(draw, lang, 50), 1) for lang in SYLLABLES for _ in range(40)]
    rows += [(None, "tho que", 1), ("aa", None, 1), ("bb", "", 1)]
    return language.fit_languages(spark.createDataFrame(rows, "lang string, text string, count int").repartition(3))


def test_labels_and_spans(spark, model):
    draw = random.Random(2)
    texts = {i: made_up_text(draw, lang, 30) for i, lang in enumerate(SYLLABLES)}
    mixed = [made_up_text(draw, "aa", 40), made_up_text(draw, "bb", 25), made_up_text(draw, "aa", 15)]
    texts |= {10: " \n".join(mixed), 11: None, 12: "", 13: "12 ½ -- ²", 14: "日本 語", 15: texts[0], 16: "7 " + texts[1] + " 99"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.label_languages(docs, model).collect()}
    assert [found[i].lang for i in (0, 1, 2, 15, 16)] == ["aa", "bb", "cc", "aa", "bb"]
    assert [tuple(s) for s in found[10].spans] == [(0, 40, "aa"), (40, 65, "bb"), (65, 80, "aa")]
    assert found[10].lang == "aa" and 0.4 < found[10].score < 0.9
    assert all(found[i].lang == "und" and found[i].score == 0 for i in (11, 12, 13))
    assert found[14].lang in SYLLABLES and found[14].score == 0  # letters that no language uses


def test_path_is_the_best_of_all():
    draw = np.random.default_rng(3)
    for _ in range(200):
        scores = draw.normal(size=(6, 3)) * draw.choice([0.5, 3])
        value = lambda path: sum(scores[i, p] for i, p in enumerate(path)) - 2.0 * np.count_nonzero(np.diff(path))
        assert value(language.language_path(scores, 2.0)) == pytest.approx(max(map(value, itertools.product(range(3), repeat=6))))


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "tho", None)], "doc_id long, text string, lang string")
    assert language.label_languages(docs, language.fit_languages(docs)).first().lang == "und"
    assert language.label_languages(docs.limit(0), language.fit_languages(docs)).count() == 0
