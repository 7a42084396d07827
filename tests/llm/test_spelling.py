"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from carestat.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def plain_groups(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [w for w in counts if one_edit(word, w)]
        best = min(near[word], key=lambda w: (-counts[w], w), default=None)
        form[word] = best if best and counts[best] >= 2 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), counts.get(form[word])))
    return rows


def made_up_words() -> Counter:
    """Made up for the test: dense families of variants, letters that repeat, very long words."""
    draw = random.Random(3)
    words = Counter()
    for _ in range(60):
        word = "".join(draw.choices("abàé", k=draw.randint(5, 9)))
        for _ in range(12):
            at = draw.randrange(len(word))
            words[word] += draw.randint(1, 40)
            word = word[:at] + draw.choice(["", "a", "éb", "à"]) + word[at + 1:]
    return words + Counter({"a" * 30: 9, "a" * 31: 4, "a" * 29 + "b": 4, "b" + "a" * 30: 2, "xy" * 2000: 7, "xy" * 1999 + "x": 3})


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    words = [w for w, n in made_up_words().items() for _ in range(n)]
    random.Random(4).shuffle(words)
    return [" ".join(words[i:i + 200]) for i in range(0, len(words), 200)] + [None, "", "12 -- 34", "Straße"]


def test_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame([(t, "a", 1) for t in texts], "text string, word string, n int").repartition(3)
    expected = plain_groups({w: n for w, n in made_up_words().items() if len(w) >= 5 and n >= 3})
    rows = spelling.spelling_variants(docs).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected)
    assert any(root != form for _, form, root, *_ in expected if form)  # some chains are longer than one step


def test_words_are_letter_runs(spark):
    docs = spark.createDataFrame([("ABCDE-abcde abcdÉ1abcde x",), ("ABCDé abcdé abcdé",)], "text string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("abcde", 3), ("abcdé", 3)}


def test_no_rows_from_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_pivots_are_disjoint():
    counts = Counter({"ab": 5, "bc": 1, "cd": 2, "de": 9})
    assert spelling.pivots(spelling.gram_prefix("abcde", counts)) == (0, 2)
    assert spelling.pivots(spelling.gram_prefix("aaaaa", Counter({"aa": 1}))) == (0, 3)
