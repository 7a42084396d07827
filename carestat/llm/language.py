"""Language of texts, and of the parts of mixed texts.

The letters' script narrows the languages of a word. Letter sequences score the
word for each of them, and the Viterbi algorithm finds the best sequence of
languages over the words of a text, where each change of language has a price.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm.text import map_batches

# First code point of blocks of the main scripts, and the script from there on.
SCRIPTS = ((0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "other"),
           (0x0B80, "Tamil"), (0x0C00, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
           (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
           (0x2000, "other"), (0x3040, "Kana"), (0x3100, "Han"), (0xA000, "other"), (0xAC00, "Hangul"),
           (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"), (0x20000, "Han"), (0x40000, "other"))
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
GRAM_SLOTS = 1 << 16
SCRIPT_SHARE = 0.01  # a language uses a script that makes this share of its letters
SMOOTHING = 0.5
BLOCK = 1 << 20  # letters scored at once


@cache
def letter_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether each code point is a letter, whether it is white space, and its script."""
    points = range(0x110000)
    starts = np.array([start for start, _ in SCRIPTS])
    names = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS], np.uint8)
    return (np.fromiter(map(str.isalpha, map(chr, points)), bool), np.fromiter(map(str.isspace, map(chr, points)), bool),
            names[np.searchsorted(starts, np.arange(0x110000), side="right") - 1])


def letter_grams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of a text: their words, scripts, and slots of the two and three letters around them.

    Words are counted from 0 and lie between white space; all but letters counts as a border.
    """
    letter, space, script = letter_tables()
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = np.concatenate([[True], space[codes]])
    word = np.cumsum(blank[:-1] & ~blank[1:], dtype=np.int32) - 1
    at = np.flatnonzero(letter[codes])
    framed = np.concatenate([[0], np.where(letter[codes], codes, 0), [0]]).astype(np.uint64)
    pairs = framed[at] * np.uint64(0x110000) + framed[at + 1]
    triples = pairs * np.uint64(0x110000) + framed[at + 2]
    # multiplying by a large odd number spreads the keys over the high bits
    slots = [(key * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).astype(np.int32) for key in (pairs, triples)]
    return word[at], script[codes[at]], *slots


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their log probabilities by gram slot, the scripts they use, and the price of a change."""

    languages: list[str]
    grams: np.ndarray  # slots x languages
    scripts: np.ndarray  # scripts x languages, true where used
    usual: int  # the language with the most letters
    change: float


def fit_languages(docs: DataFrame, per_language: int = 5000, change: float = 12.0) -> LanguageModel:
    """Learn from the ``text`` of rows with a ``lang``.

    A language with more than ``per_language`` texts is learned from about that
    many, chosen by a hash of the text. Tasks send counts, never texts.
    """
    known = docs.where("lang is not null and text is not null").select("lang", "text")
    sizes = known.groupBy("lang").count()
    chosen = known.join(F.broadcast(sizes), "lang").where(  # one row per language
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(float(per_language << 30)) / F.col("count"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                _, scripts, pairs, triples = letter_grams(text)
                found = totals.setdefault(lang, np.zeros(GRAM_SLOTS + len(SCRIPT_NAMES), np.int64))
                for slots in (pairs, triples, GRAM_SLOTS + scripts.astype(np.int32)):
                    np.add.at(found, slots, 1)
        for lang, found in totals.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(found[at])],
                                             ["lang", "slot", "n"])

    table = chosen.select("lang", "text").mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(
        F.sum("n").alias("n")).toArrow()
    found = table.column("lang").to_pylist()
    languages = sorted(set(found))
    counts = np.zeros((GRAM_SLOTS + len(SCRIPT_NAMES), len(languages)))
    counts[table.column("slot").to_numpy(), [languages.index(lang) for lang in found]] = table.column("n").to_numpy()
    grams, letters = counts[:GRAM_SLOTS] + SMOOTHING, counts[GRAM_SLOTS:]
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         letters > SCRIPT_SHARE * letters.sum(axis=0), int(letters.sum(axis=0).argmax()) if languages else 0,
                         change)


def word_scores(text: str, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Each word's score for each language, and its number of letters.

    Letters in a script that no language uses score 0 for all.
    """
    words, scripts, pairs, triples = letter_grams(text)
    letters = np.bincount(words, minlength=len(text.split()))
    scores = np.zeros((len(letters), len(model.languages)))
    unfit = np.where(model.scripts, 0, -model.change) * model.scripts.any(axis=1, keepdims=True)
    for i in range(0, len(words), BLOCK):
        part = slice(i, i + BLOCK)
        # the pair is a part of the triple and tells half of it again
        found = (model.grams[pairs[part]] + model.grams[triples[part]]) / 2
        found = np.where(model.scripts[scripts[part]], found, unfit[scripts[part]])
        starts = np.flatnonzero(np.diff(words[part], prepend=-1))
        scores[words[part][starts]] += np.add.reduceat(found, starts, axis=0)
    return scores, letters


def language_path(scores: np.ndarray, change: float) -> np.ndarray:
    """The language of each word on the best path, where each change costs ``change``."""
    best = int(scores.sum(axis=0).argmax())
    # What another language gains over the best one, word by word. A stretch in other languages costs two
    # changes, or one at either end of the text; if none gains that much, the path has no change.
    ahead = np.concatenate([[0.0], np.cumsum(np.delete(scores, best, axis=1).max(axis=1, initial=-np.inf) - scores[:, best])])
    if (ahead.max() <= change and ahead[-1] <= min(0.0, ahead.min() + change)
            and (ahead - np.minimum.accumulate(ahead)).max() <= 2 * change):
        return np.full(len(scores), best)
    total, came = np.zeros(scores.shape[1]), np.zeros(scores.shape, np.int32)
    own = np.arange(scores.shape[1])
    for i, score in enumerate(scores):
        top = total.argmax()
        came[i] = np.where(total >= total[top] - change, own, top)
        total = np.maximum(total, total[top] - change) + score
    path = np.empty(len(scores), np.int64)
    at = int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = came[i, at]
    return path


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return doc_id, lang, score and spans per row of ``docs``.

    ``spans`` are stretches of words (between white space) in one language:
    [start, end) and lang. ``lang`` has the most letters in them, and ``score``
    is its share of the letters. Texts without a letter, null and empty ones
    included, have lang ``und``, score 0 and no spans; a text whose letters tell
    nothing gets the usual language and score 0. Repeated rows stay, an empty
    table gives no rows, and columns other than doc_id and text are not read.
    """
    def label(scores: np.ndarray, letters: np.ndarray) -> tuple[str, float, list[dict]]:
        if not model.languages or not letters.any():
            return "und", 0.0, []
        if not scores.any():
            path, sure = np.full(len(scores), model.usual), 0.0
        else:
            path, sure = language_path(scores, model.change), 1.0
        shares = np.bincount(path, weights=letters, minlength=len(model.languages)) / letters.sum()
        starts = np.flatnonzero(np.diff(path, prepend=-1))
        spans = [{"start": int(a), "end": int(b), "lang": model.languages[path[a]]}
                 for a, b in zip(starts, [*starts[1:], len(path)])]
        return model.languages[shares.argmax()], float(shares.max()) * sure, spans

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [label(*word_scores(text or "", model)) for text in batch.column("text").to_pylist()]
        langs, scores, spans = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))],
            ["doc_id", "lang", "score", "spans"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
