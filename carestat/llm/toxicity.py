"""Toxicity scores from the nearest labelled examples by TF-IDF cosine.

All words count; those whose presence depends on the label weigh more. Rare
terms have posting lists of the examples. The most widespread ones lie in blocks
of like examples, with each term's largest weight per block. These bound the
cosine that a block can reach, so blocks that cannot change the nearest
neighbours stay closed: the search is exact. Neighbours vote with a weight that
falls with their distance, and votes are mapped to probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.llm.text import column_bytes, drawn_rows, map_batches, stored

# A-Z to lower case, other ASCII characters but digits to spaces
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32
             for c in range(256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def _ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges one after another, and the range that each belongs to."""
    sizes = ends - starts
    source = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(source)) + (starts - np.cumsum(sizes) + sizes)[source], source


@dataclass(frozen=True)
class Neighbours:
    """Distinct example vectors, with the label weights of each.

    Widespread terms have a row in every block, the others have postings.
    """

    row: np.ndarray  # by term: its row in the blocks, or -1
    blocks: np.ndarray  # blocks x rows x examples of a block
    largest: np.ndarray  # rows x blocks
    postings: np.ndarray  # by term: its first posting, and the end of the last one
    example: np.ndarray  # by posting
    weight: np.ndarray  # by posting
    toxic: np.ndarray
    clean: np.ndarray
    members: list[list[int]]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, first: int = 2) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine, with it; ties go to the earlier example.

        The ``first`` most promising blocks tell which of the others to open.
        """
        rows = self.row[terms]
        rare, wide = terms[rows < 0], weights[rows >= 0].astype(np.float32)
        at, source = _ranges(self.postings[rare], self.postings[rare + 1])
        size = self.blocks.shape[2]
        from_rare = np.bincount(self.example[at], weights[rows < 0][source] * self.weight[at],
                                len(self.blocks) * size).reshape(-1, size)
        rows = rows[rows >= 0]
        bounds = from_rare.max(axis=1) + wide @ self.largest[rows]
        order = np.argsort(-bounds, kind="stable")
        scores, least = np.zeros(from_rare.shape), 0.0
        for some in (order[:first], order[first:]):
            some = some[bounds[some] >= least - 1e-6]
            scores[some] = from_rare[some] + wide @ self.blocks[some[:, None], rows]
            least = np.partition(scores, -k, axis=None)[-k] if scores.size > k else 0.0
        scores = scores.ravel()
        found = np.flatnonzero((scores > 0) & (scores >= least - 1e-6))
        found = found[np.lexsort((found, -scores[found].round(6)))[:k]]
        return found, scores[found]


def build_index(vectors: list[tuple[np.ndarray, np.ndarray]], n_terms: int, toxic: np.ndarray, weight: np.ndarray,
                ids: list[int], size: int = 256, widespread: int = 1024) -> Neighbours:
    """Merge equal vectors (terms, weights), put alike ones side by side and keep each block's maxima."""
    groups: dict[bytes, int] = {}
    group = np.array([groups.setdefault(t.tobytes() + w.round(6).tobytes(), len(groups)) for t, w in vectors])
    distinct = [vectors[i] for i in np.unique(group, return_index=True)[1]]
    spread = np.bincount(np.concatenate([t for t, _ in distinct]), minlength=n_terms)
    rank = np.argsort(np.argsort(-spread, kind="stable"))
    # texts of one language share their most widespread terms
    order = sorted(range(len(distinct)), key=lambda i: np.sort(rank[distinct[i][0]])[:8].tolist())
    members: list[list[int]] = [[] for _ in distinct]
    for doc_id, g in zip(ids, group):
        members[g].append(doc_id)
    example = np.repeat(np.arange(len(order)), [len(distinct[i][0]) for i in order])
    term, value = (np.concatenate([distinct[i][side] for i in order]) for side in (0, 1))
    wide = rank[term] < widespread
    blocks = np.zeros((-(-len(order) // size), min(widespread, n_terms), size), np.float32)
    blocks[example[wide] // size, rank[term[wide]], example[wide] % size] = value[wide]
    by_term = np.flatnonzero(~wide)[np.argsort(term[~wide], kind="stable")]
    return Neighbours(np.where(rank < widespread, rank, -1), blocks, blocks.max(axis=2).T.copy(),
                      np.searchsorted(term[by_term], np.arange(n_terms + 1)), example[by_term], value[by_term],
                      np.bincount(group, weight * (toxic == 1), len(order))[order],
                      np.bincount(group, weight * (toxic == 0), len(order))[order],
                      [members[i] for i in order])


@dataclass
class ToxicityModel:
    column: dict[bytes, int]
    term_weight: np.ndarray  # by column; the last one is for words that no example has
    index: Neighbours | None
    k: int
    steps: tuple[np.ndarray, np.ndarray] | None = None  # votes and their probabilities
    without_terms: float = 0.0

    def vector(self, counts: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """Columns and TF-IDF weights of the indexed terms; all words together have unit length."""
        terms = np.fromiter(map(self.column.get, counts, repeat(len(self.column))), np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.term_weight[terms]
        weights /= np.sqrt(weights @ weights) or 1.0
        order = np.argsort(terms)[:np.count_nonzero(terms < len(self.column))]
        return terms[order], weights[order]

    def vote(self, terms: np.ndarray, weights: np.ndarray, own: tuple[int, float] | None = None):
        """Share of toxic weight among the neighbours; ``own`` is an example left out of its own vote."""
        found, cosine = self.index.nearest(terms, weights, self.k)
        near = 1 / (1.02 - cosine.clip(max=1))
        toxic, clean = self.index.toxic[found], self.index.clean[found]
        if own is not None:
            itself = cosine > 1 - 1e-6
            toxic, clean = toxic - itself * own[1] * own[0], clean - itself * own[1] * (1 - own[0])
        total = near @ (toxic + clean)
        return (near @ toxic / total if total > 1e-9 else 0.5), found, cosine

    def score(self, text: bytes) -> tuple[float, np.ndarray, np.ndarray]:
        terms, weights = self.vector(Counter(terms_of(text)))
        if not len(terms) or self.steps is None:
            return self.without_terms, np.empty(0, np.int64), np.empty(0)
        vote, found, cosine = self.vote(terms, weights)
        return float(np.interp(vote, *self.steps)), found, cosine


def rising_steps(votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of the label on the vote."""
    pools: list[list[float]] = []
    for vote, label, w in sorted(zip(votes.tolist(), toxic.tolist(), weight.tolist())):
        pools.append([vote * w, label * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    at = np.array(pools)
    return at[:, 0] / at[:, 2], (at[:, 1] + 0.01) / (at[:, 2] + 0.02)


def train(texts: list[dict[bytes, int]], toxic: np.ndarray, weight: np.ndarray, ids: list[int],
          column: dict[bytes, int], term_weight: np.ndarray, k: int) -> ToxicityModel:
    """Index the examples' word counts and calibrate with each example's vote from the others."""
    model = ToxicityModel(column, term_weight, None, k)
    vectors = [model.vector(counts) for counts in texts]
    has = np.array([len(t) > 0 for t, _ in vectors], bool)
    rest = weight[~has]
    model.without_terms = float((rest @ toxic[~has] + 0.01) / (rest.sum() + 1)) if len(texts) else 0.0
    if has.any():
        chosen = np.flatnonzero(has)
        model.index = build_index([vectors[i] for i in chosen], len(column), toxic[has], weight[has], [ids[i] for i in chosen])
        votes = np.array([model.vote(*vectors[i], (toxic[i], weight[i]))[0] for i in chosen])
        model.steps = rising_steps(votes, toxic[has], weight[has])
    return model


def _example_terms(examples: DataFrame) -> DataFrame:
    """One row per example with its distinct terms and their counts."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = [Counter(terms_of(t)) for t in column_bytes(batch, "text")]
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), batch.column("content"),
             pa.array([[t.decode() for t in c] for c in counts], pa.list_(pa.string())),
             pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))],
            ["doc_id", "toxic", "content", "terms", "counts"])
    return map_batches(examples.select("doc_id", "toxic", F.xxhash64("text").alias("content"), "text"), run,
                       "doc_id long, toxic int, content long, terms array<string>, counts array<int>")


def _dependence(texts: list[dict[bytes, int]], toxic: np.ndarray, column: dict[bytes, int]) -> np.ndarray:
    """By column: 1, and more the more a term's presence depends on the label.

    The excess is the root of the chi-square statistic above its 5% limit.
    """
    held = [np.fromiter(map(column.__getitem__, counts), np.int64, len(counts)) for counts in texts]
    a, b = (np.bincount(np.concatenate([np.empty(0, np.int64), *(h for h, t in zip(held, toxic) if t == label)]),
                        minlength=len(column)).astype(float) for label in (1, 0))
    n1, n0 = float((toxic == 1).sum()), float((toxic == 0).sum())
    spread = (a + b) * (n0 + n1 - a - b) * n0 * n1
    return 1 + np.sqrt(np.maximum((n0 + n1) * (a * n0 - b * n1) ** 2 / np.maximum(spread, 1) - 3.84, 0))


def _document_frequency(docs: DataFrame, column: dict[bytes, int]) -> tuple[int, np.ndarray]:
    """How many of all documents there are, and how many hold each of the terms."""
    shared = docs.sparkSession.sparkContext.broadcast(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = shared.value
        counts = np.zeros(len(wanted) + 1, np.int64)  # the last one counts the documents
        for batch in batches:
            for text in column_bytes(batch, "text"):
                held = wanted.keys() & set(terms_of(text))
                counts[np.fromiter(map(wanted.__getitem__, held), np.int64, len(held))] += 1
            counts[-1] += batch.num_rows
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["term", "n"])

    found = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(column) + 1)
    counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return int(counts[-1]), counts[:-1]


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000, k: int = 25) -> ToxicityModel:
    """Index a bounded sample of labelled documents.

    ``labels`` (doc_id, toxic) holds the rows to learn from; null labels are
    ignored and the larger of repeated ones counts. At most ``per_class``
    examples of each label are drawn by a hash and weighted to stand for all
    rows of their label. All their terms are indexed, and document frequencies
    come from all of ``docs``. A word that no example has weighs as if one more
    example had it.
    """
    spark = docs.sparkSession
    known = stored(labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic")), "toxicity-labels")
    drawn = [r for c in (0, 1) for r in drawn_rows(known.where(F.col("toxic") == c), per_class, "doc_id")]
    chosen = F.broadcast(spark.createDataFrame(drawn, known.schema))
    examples = stored(_example_terms(docs.select(F.col("doc_id").cast("long"), "text").join(chosen, "doc_id")),
                      "toxicity-examples")
    rows = examples.orderBy("doc_id", "content").toArrow()
    texts = [dict(zip((t.encode() for t in terms), counts)) for terms, counts in
             zip(rows["terms"].to_pylist(), rows["counts"].to_pylist())]
    column = {t: i for i, t in enumerate(dict.fromkeys(t for counts in texts for t in counts))}
    total, frequency = _document_frequency(docs, column)
    idf = np.log((1 + total) / (1 + np.append(frequency, total / (len(texts) + 1)))) + 1
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    once = np.unique(rows["content"].to_numpy(), return_index=True)[1]  # equal texts count once
    telling = _dependence([texts[i] for i in once], toxic[once], column)
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    weight = np.array([sizes[c] for c in toxic.tolist()]) / np.maximum(np.bincount(toxic, minlength=2)[toxic], 1)
    return train(texts, toxic, weight, rows["doc_id"].to_pylist(), column, idf * np.append(telling, 1.0), k)


def score_toxicity(docs: DataFrame, model: ToxicityModel, evidence: int = 3) -> DataFrame:
    """Return doc_id, ``score`` (0 to 1) and the nearest examples per row of ``docs``.

    ``evidence`` lists the nearest examples with their cosine. A text that has
    no word in common with the examples, null and empty ones included, has no
    neighbours and gets the share of toxic examples among texts without words. Repeated rows and null
    doc_ids are scored like any other; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scored = [shared.value.score(t) for t in column_bytes(batch, "text")]
        near = [[{"doc_id": shared.value.index.members[i][0], "cosine": c}
                 for i, c in zip(found[:evidence].tolist(), cosine.tolist())] for _, found, cosine in scored]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s for s, _, _ in scored], pa.float64()),
                                           pa.array(near, kind)], ["doc_id", "score", "evidence"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run,
                       "doc_id long, score double, evidence array<struct<doc_id: long, cosine: double>>")


def keep_civil(docs: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([shared.value.score(t)[0] < limit for t in column_bytes(batch, "text")], pa.bool_()))

    return map_batches(docs, run, docs.schema)


def fold_of(doc_id: str, folds: int) -> Column:
    """The fold that a row belongs to, from its id alone."""
    return F.crc32(F.col(doc_id).cast("string")) % folds
