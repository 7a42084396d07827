"""Group spelling variants: words that differ by one letter, by pivotal grams.

Bigrams are ordered from rare to common. A word's gram prefix is its three
rarest bigrams: one edit breaks two bigrams at most. Two disjoint bigrams of
the prefix, the pivots, index the word. An edit leaves one of them whole, with
all letters on its far side, so that pivot keeps its distance from that end of
the word, and lies in the gram prefix of the other word or the other way round.
Candidates that meet under such a pivot are verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carestat.llm.text import column_bytes, map_batches, stored

LETTERS = "A-Za-zÀ-ÿ"
PREFIX_GRAMS = 3  # gram length times edits, and one more
MEMORY_WORDS = 200_000  # distinct words counted before they are sent on


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Return each word of at least ``min_letters`` letters and ``min_count`` occurrences, and ``n``.

    Words are the longest runs of letters, A-Z lower-cased.
    """
    find = re.compile(f"[{LETTERS}]{{{min_letters},}}").findall

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in column_bytes(batch, "text"):
                counts.update(find(text.lower().decode()))
                if len(counts) >= MEMORY_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    found = docs.select("text").mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How many words hold each bigram; 90 letters make at most 8,100 rows."""
    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = Counter(g for w in batch.column("word").to_pylist() for g in set(map("".join, zip(w, w[1:]))))
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                          ["gram", "n"])
    counts = map_batches(words.select("word"), count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {r["gram"]: r["n"] for r in counts.collect()}


def gram_prefix(word: str, counts: dict[str, int]) -> list[tuple[int, int, int]]:
    """(number of words, first place, last place) of each bigram among the word's rarest three."""
    places: dict[str, list[int]] = {}
    for i in range(len(word) - 1):
        places.setdefault(word[i:i + 2], []).append(i)
    prefix, seen = [], 0
    for gram in sorted(places, key=lambda g: (counts[g], g)):
        prefix.append((counts[gram], places[gram][0], places[gram][-1]))
        seen += len(places[gram])
        if seen >= PREFIX_GRAMS:
            break
    return prefix


def pivots(prefix: list[tuple[int, int, int]]) -> tuple[int, int]:
    """Places of the two disjoint bigrams of the prefix that the fewest words hold.

    The first is a bigram's first occurrence and the second a last one, so that
    they stay first and last when the edit is on the other side. The best first
    pivot is carried along while the second moves right.
    """
    firsts = sorted((first, n) for n, first, _ in prefix)
    best, cheapest, at = None, None, 0
    for last, n in sorted((last, n) for n, _, last in prefix):
        while at < len(firsts) and firsts[at][0] + 2 <= last:
            cheapest = min(cheapest or (firsts[at][1], firsts[at][0]), (firsts[at][1], firsts[at][0]))
            at += 1
        if cheapest and (best is None or cheapest[0] + n < best[0]):
            best = cheapest[0] + n, cheapest[1], last
    return best[1], best[2]


def _keys_left(word: bytes, size: int, at: int) -> Iterator[int]:
    """Keys for an edit right of the bigram at ``at`` in a word of ``size`` letters.

    One half of the letters after the bigram stays whole too and sharpens the key.
    """
    half = (size - at - 2) // 2
    place = at << 34 | size << 2
    yield xxh64_intdigest(word[:at + 2 + half], place)
    yield xxh64_intdigest(word[:at + 2] + word[len(word) - (size - at - 2 - half):], place | 1)


def _keys_right(word: bytes, size: int, at: int) -> Iterator[int]:
    """Keys for an edit left of the bigram at ``at`` in a word of ``size`` letters."""
    half = at // 2
    place = at << 34 | size << 2 | 2
    yield xxh64_intdigest(word[len(word) - (size - half):], place)
    yield xxh64_intdigest(word[:half] + word[len(word) - (size - at):], place | 1)


def index_keys(word: str, counts: dict[str, int]) -> set[int]:
    first, second = pivots(gram_prefix(word, counts))
    letters = word.encode("latin-1")
    return {*_keys_left(letters, len(word), first), *_keys_right(letters, len(word), second)}


def probe_keys(word: str, counts: dict[str, int]) -> set[int]:
    """Keys under which a word one edit away is indexed if a pivot of it is in this word's gram prefix."""
    letters = word.encode("latin-1")
    keys: set[int] = set()
    for _, first, last in gram_prefix(word, counts):
        for size in (len(word) - 1, len(word), len(word) + 1):
            if size - first >= 4:  # room for the second pivot
                keys.update(_keys_left(letters, size, first))
            at = last + size - len(word)
            if at >= 2:
                keys.update(_keys_right(letters, size, at))
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Return word, near and near_n for all words exactly one edit apart, both ways.

    ``words`` is a stored table of distinct words of at least five letters, and n.
    """
    counts = gram_counts(words)
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keyed(keys_of, name: str) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            keys, rows = [], []
            for i, word in enumerate(batch.column("word").to_pylist()):
                found = keys_of(word, counts)
                keys += found
                rows += [i] * len(found)
            rows = pa.array(rows, pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.uint64()).view(pa.int64()), batch.column("word").take(rows), batch.column("n").take(rows)],
                ["key", name, f"{name}_n"])
        return map_batches(words.repartition(tasks).select("word", "n"), run, f"key long, {name} string, {name}_n long")

    # the planner takes the keys for as small as the table of words, and would broadcast them
    pairs = keyed(probe_keys, "b").join(keyed(index_keys, "a").hint("merge"), "key").where("levenshtein(a, b, 1) = 1")
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p"))
    return both.select("p.*").repartition("word").distinct()


def _follow(forms: DataFrame) -> DataFrame:
    """The last word of each chain of forms; each step doubles how far it sees."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        links = stored(links.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def variant_groups(words: DataFrame) -> DataFrame:
    """Return word, form, root, n, n_near and form_n per row of ``words`` (word, n).

    A word's form is the most frequent word one edit away (ties: the smallest)
    if that is at least twice as frequent, else null; root is where following
    forms ends. ``words`` holds distinct words, as ``word_counts`` gives them.
    """
    words = stored(words, "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    joined = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))
    enough = F.col("near_n") >= 2 * F.col("n")
    judged = stored(joined.select("word", "n", "n_near", F.when(enough, F.col("near")).alias("form"),
                                  F.when(enough, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = _follow(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """Group the spelling variants among the words of all texts; see ``variant_groups``.

    Null and empty texts have no words, repeated rows count again, an empty
    table gives no rows, and columns other than text are not read.
    """
    return variant_groups(word_counts(docs, min_letters, min_count))
