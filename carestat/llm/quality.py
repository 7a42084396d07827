"""Quality rules: fixed limits first, then an isolation forest on rule statistics.

Random splits isolate an unusual document after few steps. A document whose
mean path is shorter than a threshold is rejected; the threshold comes from all
labelled documents.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.llm.text import column_bytes, drawn_rows, map_batches, stored

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\r\x0b\x0c"
CAPITALS = bytes(range(65, 91))
TAILS = bytes(range(128, 192))  # bytes that continue a UTF-8 character

EULER = 0.5772156649

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
RULES = ("symbols per word", "capitals per word", "characters per word")


def _count(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The counts named in COUNTS, over the whole text."""
    words = text.split()
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen, twice = set(), set()
        for window in windows:
            (twice if window in seen else seen).add(window)
        covered = np.zeros(len(words), bool)
        starts = np.fromiter((w in twice for w in windows), bool, len(windows))
        for i in range(3):
            covered[i:i + len(windows)] |= starts
        repeated = int(covered.sum())
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text) - _count(text, BLANKS + TAILS), _count(text, SYMBOLS),
            len(lines) - len(set(lines)), repeated, _count(text, CAPITALS))


def fails_limits(counts: np.ndarray) -> np.ndarray:
    """Fewer than 50 words, or over half of them in repeated 3-word windows."""
    return (counts[:, 0] < 50) | (100 * counts[:, 4] > 50 * counts[:, 0])


def rule_statistics(counts: np.ndarray) -> np.ndarray:
    """Size-free statistics in the order of RULES."""
    return counts[:, [2, 5, 1]] / np.maximum(counts[:, :1], 1)


@dataclass(frozen=True)
class IsolationForest:
    """Trees as arrays: the rule tested, the cut, the left child and the path length at leaves."""

    rule: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    path: np.ndarray
    depth: int

    def anomaly(self, statistics: np.ndarray) -> np.ndarray:
        """Score in (0, 1]; short mean paths score high."""
        rows, total = np.arange(len(statistics)), np.zeros(len(statistics))
        for rule, cut, child, path in zip(self.rule, self.cut, self.child, self.path):
            at = np.zeros(len(statistics), np.int64)
            for _ in range(self.depth):
                at = np.where(child[at] < 0, at, child[at] + (statistics[rows, rule[at]] >= cut[at]))
            total += path[at]
        return 2.0 ** (-total / len(self.rule) / _expected_path(1 << self.depth))


def _expected_path(n: int) -> float:
    """Mean path of an unsuccessful search in a random tree of n rows."""
    if n <= 2:
        return float(max(n - 1, 0))
    return 2 * (math.log(n - 1) + EULER) - 2 * (n - 1) / n


def grow_forest(sample: np.ndarray, trees: int = 100, depth: int = 8, seed: int = 7) -> IsolationForest:
    """Grow each tree on up to 2**depth random rows with random rules and cuts."""
    draw = np.random.default_rng(seed)
    nodes = 1 << depth + 1
    rule, child = np.zeros((trees, nodes), np.int64), np.full((trees, nodes), -1, np.int64)
    cut, path = np.zeros((trees, nodes)), np.zeros((trees, nodes))
    for t in range(trees if len(sample) else 0):
        rows = sample[draw.choice(len(sample), min(len(sample), 1 << depth), replace=False)]
        todo, used = [(0, rows, 0)], 1
        while todo:
            at, part, level = todo.pop()
            low, high = part.min(axis=0), part.max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                path[t, at] = level + _expected_path(len(part))
                continue
            rule[t, at] = r = draw.choice(varied)
            cut[t, at] = c = high[r] - draw.random() * (high[r] - low[r])
            child[t, at] = used
            right = part[:, r] >= c
            todo += [(used, part[~right], level + 1), (used + 1, part[right], level + 1)]
            used += 2
    return IsolationForest(rule, cut, child, path, depth)


@dataclass(frozen=True)
class QualityModel:
    forest: IsolationForest
    threshold: float

    def keeps(self, counts: np.ndarray) -> np.ndarray:
        """Within the fixed limits and not more anomalous than the threshold."""
        return ~fails_limits(counts) & (self.forest.anomaly(rule_statistics(counts)) <= self.threshold)


def document_counts(docs: DataFrame) -> DataFrame:
    """Return doc_id and the counts named in COUNTS (long) per row of ``docs``."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.array([text_counts(t) for t in column_bytes(batch, "text")], np.int64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, counts.T)], ["doc_id", *COUNTS])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS))


def fit_quality(counts: DataFrame, labels: DataFrame, max_lost: float = 0.001, sample_rows: int = 25_600,
                bins: int = 10_000) -> QualityModel:
    """Grow the forest on a random sample and set its threshold from all labelled rows.

    Trees see ``sample_rows`` documents at most, as the method has it. The
    threshold is the lowest anomaly score, in steps of 1/``bins``, above which
    at most the share ``max_lost`` of the good documents lie that pass the
    fixed limits. Labels with null quality are ignored; without any good
    label nothing is rejected by the forest.
    """
    drawn = drawn_rows(counts.select("doc_id", *COUNTS), sample_rows, F.lit("forest"), "doc_id", *COUNTS)
    sample = np.array([r[1:] for r in drawn], np.int64)
    forest = grow_forest(rule_statistics(sample.reshape(-1, len(COUNTS))))
    good = counts.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")

    def score_bins(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
        scores = forest.anomaly(rule_statistics(rows[~fails_limits(rows)]))
        found, number = np.unique(np.ceil(scores * bins).astype(np.int64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(number)], ["bin", "number"])

    tally = map_batches(good.select(*COUNTS), score_bins, "bin long, number long").groupBy("bin").agg(
        F.sum("number")).collect()
    total, above, threshold = sum(n for _, n in tally), 0, 1.0
    for bin_, number in sorted(tally, reverse=True):
        threshold = bin_ / bins
        above += number
        if above > max_lost * total:
            break
    return QualityModel(forest, threshold)


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return doc_id, the counts, ``base_failed`` and ``kept`` per row of ``docs``.

    Null, empty and blank texts have no words and fail the fixed limits. Null
    and repeated doc_ids are judged by their texts; an empty table gives no
    rows; columns other than doc_id and text are not read.
    """
    counts = stored(document_counts(docs), "quality-counts")
    model = fit_quality(counts, labels)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.column_stack([batch.column(c).to_numpy() for c in COUNTS])
        return pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(fails_limits(rows)), pa.array(model.keeps(rows))],
            [*batch.schema.names, "base_failed", "kept"])

    return map_batches(counts, run, ", ".join(f"{c} long" for c in counts.columns)
                       + ", base_failed boolean, kept boolean")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the quality rules keep, with all their columns."""
    model = fit_quality(stored(document_counts(docs), "quality-counts"), labels)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = np.array([text_counts(t) for t in column_bytes(batch, "text")], np.int64)
        return batch.filter(pa.array(model.keeps(rows)))

    return map_batches(docs, run, docs.schema)
