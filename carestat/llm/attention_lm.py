"""Score texts with a small causal self-attention language model in numpy.

Texts are subword ids. Each id belongs to a class of ids that stand in like
places; attention over the ids before it predicts the class, and counts over all
training texts give the id's share of its class. A word's probability is a
mixture of the product over its ids and of its frequency in the training texts.
Attention learns in Spark tasks from all windows of every training text; the
tasks' models are averaged after each round.
Long texts are read in overlapping windows, each id being scored once, with at
least ``WINDOW - STRIDE`` ids before it. Beside the model's score stands that of a
word-frequency baseline over the same training texts.

Products are taken window by window: the linear algebra library spreads large
ones over threads, which compete with Spark's tasks for the same cores.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestat.llm.packing import word_ids
from carestat.llm.text import column_bytes, map_batches, stored

WINDOW, STRIDE = 32, 24
CLASSES = 128
NEIGHBOURS = 128  # frequent ids whose places beside an id tell its class
ROWS, WIDTH = 1024, 24  # ids told apart as context, and the length of queries, keys and values
END = 49_408  # closes each text and stands before it
VOCABULARY = END + 1
ROUNDS = 3  # of training in tasks and averaging; each window is used in one
TASK_WINDOWS = 500_000
COMMON = 0.3  # weight of the words' frequencies in the mixture
BATCH_ROWS = 1000  # sent to a worker at once, as each row holds a text, its ids and their sizes
SCORED_TEXTS = 16  # read at once; their words are Python objects
NO_IDS = 1e-12  # probability of a word of which the tokenizer keeps nothing


@dataclass
class Attention:
    """Tables by context id: what attention looks for and offers, and each id's class scores."""

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    direct: np.ndarray
    distance: np.ndarray  # weight by distance, as an exponent
    output: np.ndarray  # from attended values to class scores

    @staticmethod
    def initial(share: np.ndarray, seed: int = 3) -> Attention:
        """Small random tables that start from the classes' shares."""
        draw = np.random.default_rng(seed)
        start = lambda *shape: (0.1 * draw.standard_normal(shape)).astype(np.float32)
        return Attention(start(ROWS, WIDTH), start(ROWS, WIDTH), start(ROWS, WIDTH),
                         np.tile(np.log(share / share.sum()).astype(np.float32), (ROWS, 1)), np.zeros(WINDOW, np.float32),
                         start(WIDTH, CLASSES))

    def flat(self) -> np.ndarray:
        return np.concatenate([t.ravel() for t in self.tables()])

    def replaced(self, flat: np.ndarray) -> Attention:
        """A model of the same shape with the numbers of ``flat``."""
        parts = np.split(flat.astype(np.float32), np.cumsum([t.size for t in self.tables()])[:-1])
        return Attention(*[part.reshape(t.shape) for part, t in zip(parts, self.tables())])

    def tables(self) -> list[np.ndarray]:
        return [self.query, self.key, self.value, self.direct, self.distance, self.output]

    def mask(self) -> np.ndarray:
        back = np.arange(WINDOW)[:, None] - np.arange(WINDOW)
        return np.where(back >= 0, np.exp(self.distance[np.maximum(back, 0)]), 0).astype(np.float32)

    def forward(self, rows: np.ndarray, mask: np.ndarray, first: int = 0):
        """Class scores after each id from ``first`` on, for windows of context rows, and what led to them."""
        q, k, v = self.query.take(rows[:, first:], axis=0), self.key.take(rows, axis=0), self.value.take(rows, axis=0)
        weights = q @ k.transpose(0, 2, 1)
        np.exp(weights, out=weights)
        weights *= mask[first:]
        weights /= row_sums(weights)[..., None]
        seen = weights @ v
        scores = seen @ self.output
        scores += self.direct.take(rows[:, first:], axis=0)
        return scores, (q, k, v, weights, seen)


def row_sums(values: np.ndarray) -> np.ndarray:
    return np.einsum("ijk->ij", values)


def add_by_row(table: np.ndarray, rows: np.ndarray, parts: np.ndarray) -> None:
    """Add each part to its row of the table; rows may repeat."""
    order = np.argsort(rows, axis=None, kind="stable")
    rows = rows.ravel()[order]
    starts = np.flatnonzero(np.diff(rows, prepend=-1))
    table[rows[starts]] += np.add.reduceat(parts.reshape(len(rows), -1).take(order, axis=0), starts, axis=0)


def train_attention(model: Attention, rows: np.ndarray, classes: np.ndarray, least_steps: int = 200, batch: int = 64,
                    rate: float = 0.05, seed: int = 3) -> Attention:
    """Fit by gradient descent (Adam) on windows of context rows and the class after each.

    All windows are used equally often, and again while there are fewer than ``least_steps`` batches.
    """
    draw = np.random.default_rng(seed)
    model = model.replaced(model.flat())
    first, second = ([np.zeros_like(t) for t in model.tables()] for _ in range(2))
    back = np.maximum(np.arange(WINDOW)[:, None] - np.arange(WINDOW), 0)
    passes = -(-least_steps * batch // max(len(rows), 1)) if len(rows) < least_steps * batch else 1
    order = np.concatenate([draw.permutation(len(rows)) for _ in range(passes)]) if len(rows) else np.zeros(0, np.int64)
    steps = -(-len(order) // batch)
    for step in range(1, steps + 1):
        chosen = order[(step - 1) * batch:step * batch]
        at, target = rows[chosen], classes[chosen]
        scores, (q, k, v, weights, seen) = model.forward(at, model.mask())
        error = np.exp(scores)
        error /= row_sums(error)[..., None]
        np.put_along_axis(error, target[..., None], np.take_along_axis(error, target[..., None], 2) - 1, 2)
        error /= target.size
        wanted = error @ model.output.T
        pull = wanted @ v.transpose(0, 2, 1)
        pull = weights * (pull - (weights * pull).sum(axis=2, keepdims=True))
        slopes = [np.zeros_like(t) for t in model.tables()]
        for slope, part in zip(slopes, (pull @ k, pull.transpose(0, 2, 1) @ q, weights.transpose(0, 2, 1) @ wanted, error)):
            add_by_row(slope, at, part)
        slopes[4] += np.bincount(back.ravel(), pull.sum(axis=0).ravel(), WINDOW).astype(np.float32)
        slopes[5] += (seen.transpose(0, 2, 1) @ error).sum(axis=0)
        pace = rate * min(1.0, 3 * (1 - step / (steps + 1)))
        for table, slope, m, s in zip(model.tables(), slopes, first, second):
            m += 0.1 * (slope - m)
            s += 0.01 * (slope * slope - s)
            table -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
        for table, most in ((model.query, 5.0), (model.key, 5.0)):  # keeps exponents small
            table *= np.minimum(1, most / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6))
    return model


@dataclass
class LanguageModel:
    attention: Attention
    row: np.ndarray  # by id: its context row
    kind: np.ndarray  # by id: its class
    share: np.ndarray  # by id: log-probability within its class

    def id_logs(self, texts: list[np.ndarray], windows: int = 64) -> np.ndarray:
        """Log-probabilities of all ids and ends, text after text."""
        contexts, targets = zip(*map(text_windows, texts))
        context, target = np.concatenate(contexts), np.concatenate(targets)
        mask, logs = self.attention.mask(), []
        for at in range(0, len(context), windows):
            part = slice(at, at + windows)
            scores, _ = self.attention.forward(self.row[context[part]], mask, WINDOW - STRIDE)
            ids = target[part]
            found = np.take_along_axis(scores, self.kind[ids][..., None], 2)[..., 0] + self.share[ids]
            found -= np.log(row_sums(np.exp(scores, out=scores)))
            logs.append(found[ids >= 0])
        return np.concatenate(logs)

    def word_probability(self, texts: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
        """Probability of each word from its ids; ``sizes`` has their number by word, the ends included."""
        ends = np.cumsum(sizes)
        ids = np.concatenate([[0.0], np.cumsum(self.id_logs(texts), dtype=float)])
        return np.where(sizes > 0, np.exp(ids[ends] - ids[ends - sizes]), NO_IDS)


def text_windows(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping context windows and the ids they score; -1 where a window passes the end."""
    number = -(-(len(ids) + 1) // STRIDE)
    line = np.full(WINDOW + number * STRIDE, END, np.int64)
    before = WINDOW - STRIDE + 1
    line[before:before + len(ids)] = ids
    context = np.lib.stride_tricks.sliding_window_view(line, WINDOW)[:number * STRIDE:STRIDE]
    target = np.full(number * STRIDE, -1, np.int64)
    target[:len(ids)], target[len(ids)] = ids, END
    return context, target.reshape(number, STRIDE)


def id_classes(profile: np.ndarray, counts: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Cluster ids by the frequent ids beside them, given as one row of counts an id (k-means by angle)."""
    profile += 0.02
    profile /= profile.sum(axis=1, keepdims=True)
    np.sqrt(profile, out=profile)
    weight = np.sqrt(counts)[:, None].astype(np.float32)
    centres = profile[np.argsort(-counts, kind="stable")[:CLASSES]]
    for _ in range(rounds):
        kind = (profile @ (centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)).T).argmax(axis=1)
        for c in np.unique(kind):
            centres[c] = (profile[kind == c] * weight[kind == c]).sum(axis=0)
    return kind


def training_windows(ids: np.ndarray) -> np.ndarray:
    """All windows of a text, each with the id after it."""
    number = -(-(len(ids) + 1) // STRIDE)
    line = np.full(WINDOW + 1 + number * STRIDE, END, np.uint16)
    before = WINDOW - STRIDE + 1
    line[before:before + len(ids)] = ids
    return np.lib.stride_tricks.sliding_window_view(line, WINDOW + 1)[:number * STRIDE:STRIDE]


def round_windows(ids: np.ndarray, number: int) -> np.ndarray:
    """The text's windows that train in one round; the text decides which round has its first."""
    return training_windows(ids)[(number + crc32(ids.tobytes())) % ROUNDS::ROUNDS]


def neighbour_counts(train: DataFrame, rank: np.ndarray) -> np.ndarray:
    """By id: how often each frequent id stands before and after it in the training texts."""
    near = np.minimum(rank, NEIGHBOURS - 1)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(VOCABULARY * 2 * NEIGHBOURS, np.uint32)
        end = np.array([END], np.uint16)
        for batch in batches:
            for at in range(0, batch.num_rows, SCORED_TEXTS):
                texts = [np.frombuffer(ids, np.uint16) for ids in batch.column("ids").slice(at, SCORED_TEXTS).to_pylist()]
                line = np.concatenate([end, *(part for ids in texts for part in (ids, end))]).astype(np.int64)
                a, b = line[:-1], line[1:]
                cells, n = np.unique(np.concatenate([2 * b * NEIGHBOURS + near[a], (2 * a + 1) * NEIGHBOURS + near[b]]),
                                     return_counts=True)
                total[cells] += n.astype(np.uint32)
        found = np.flatnonzero(total)
        for at in range(0, len(found), 100_000):
            cells = found[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells].astype(np.int64))], ["cell", "n"])

    found = train.mapInArrow(pairs, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    profile = np.zeros(VOCABULARY * 2 * NEIGHBOURS, np.float32)
    profile[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return profile.reshape(VOCABULARY, 2 * NEIGHBOURS)


def train_round(model: Attention, train: DataFrame, number: int, row: np.ndarray, kind: np.ndarray, rate: float) -> Attention:
    """Train the model in each task on the round's windows of its texts; average the results, weighted by windows."""
    row, kind = row.astype(np.int16), kind.astype(np.int16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = sorted(round_windows(np.frombuffer(ids, np.uint16), number).tobytes()
                        for batch in batches for ids in batch.column("ids").to_pylist())
        line = np.frombuffer(b"".join(blocks), np.uint16).reshape(-1, WINDOW + 1)
        if len(line):
            flat = train_attention(model, row[line[:, :-1]], kind[line[:, 1:]], rate=rate).flat().astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * len(line)),
                                              pa.array(np.full(len(flat), len(line)))], ["cell", "total", "n"])

    trained = train.mapInArrow(run, "cell long, total double, n long").groupBy("cell").agg(
        (F.sum("total") / F.sum("n")).alias("value")).toArrow()
    flat = model.flat()
    flat[trained.column("cell").to_numpy()] = trained.column("value").to_numpy()
    return model.replaced(flat)


def fit_language_model(texts: DataFrame, learn: Column) -> LanguageModel:
    """Count ids over all training texts and train attention on all their windows.

    ``texts`` holds text and ``ids``. The driver gets tables by id and the
    averaged model, whose sizes do not depend on the number of texts.
    """
    train = texts.where(learn).select("ids")

    def tally(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(batch.column("ids").to_pylist()), np.uint16)
        counts = np.bincount(ids, minlength=VOCABULARY)
        counts[END] = batch.num_rows
        found = np.flatnonzero(counts)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["id", "n"])

    counts = np.zeros(VOCABULARY)
    for i, n in map_batches(train, tally, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        counts[i] = n
    rank = np.empty(VOCABULARY, np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(VOCABULARY)
    train = train.coalesce(int(counts.sum()) // (STRIDE * TASK_WINDOWS) + 1)
    kind, row = id_classes(neighbour_counts(train, rank), counts), np.minimum(rank, ROWS - 1)
    smooth = counts + 0.1
    classes = np.bincount(kind, smooth, CLASSES)
    model = Attention.initial(classes + 1)
    for r in range(ROUNDS):
        model = train_round(model, train, r, row, kind, 0.05 / (r + 1))
    return LanguageModel(model, row, kind, np.log(smooth / classes[kind]))


def frequent_words(counts: DataFrame, most: int) -> dict[bytes, int]:
    """At most ``most`` words and their counts: all from some count upwards."""
    level = F.floor(8 * F.log2("n"))
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)  # a few hundred rows at most
    kept = [r.level for r, total in zip(levels, accumulate(r["count"] for r in levels)) if total <= most]
    if not kept:
        return {}
    found = counts.where(level >= kept[-1]).toArrow()
    return dict(zip(found.column("word").to_pylist(), found.column("n").to_pylist()))


def word_counts(texts: DataFrame, most: int = 400_000) -> DataFrame:
    """Count the words, A-Z lower-cased; tasks pass on sums whenever they hold ``most`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids.cache_clear()  # this worker may have encoded texts before, and needs the memory
        counts: Counter = Counter()

        def flush() -> Iterator[pa.RecordBatch]:
            items = list(counts.items())
            counts.clear()
            for i in range(0, len(items), 100_000):
                words, number = zip(*items[i:i + 100_000])
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(number, pa.int64())], ["word", "n"])

        for batch in batches:
            for text in column_bytes(batch, "text"):
                counts.update(text.lower().split())
                if len(counts) >= most:
                    yield from flush()
        yield from flush()

    return texts.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_texts(docs: DataFrame, learn: Column, tokenizer: str, known_words: int = 200_000) -> DataFrame:
    """Score every text with the attention model and the word-frequency baseline.

    ``learn`` marks the rows to learn from. Returns doc_id, learned, n_tokens
    (words and one end), n_known, train_tokens, base_score and score (both
    log10). Null and empty texts are an end alone. Up to ``known_words``
    frequent words are looked up in a broadcast table, all others by a join, so
    the results do not depend on that number.
    Repeated rows and null doc_ids are scored like any other; without training
    rows nothing is known and both scores are uniform.
    """
    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        memory = word_ids(tokenizer)
        ids, sizes = [], []
        for text in column_bytes(batch, "text"):
            words = list(map(memory.__getitem__, text.lower().split()))
            ids.append(np.frombuffer(b"".join(words), "<u4").astype(np.uint16).tobytes())
            sizes.append((np.fromiter(map(len, words), np.int64, len(words)) // 4).astype("<u4").tobytes())
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.binary()), pa.array(sizes, pa.binary())],
                                          [*batch.schema.names, "ids", "sizes"])

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learned"),
                       F.monotonically_increasing_id().alias("row"))
    texts = stored(map_batches(rows, encode, "doc_id long, text string, learned boolean, row long, ids binary, sizes binary"), "lm-ids", BATCH_ROWS)
    counts = stored(word_counts(texts.where("learned")), "lm-words")
    kinds, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    ends = texts.where("learned").count()
    kinds, total = kinds + (ends > 0), total + ends
    least = 0.1 / (total + 0.1 * (kinds + 1))
    shared = docs.sparkSession.sparkContext.broadcast(
        (fit_language_model(texts, F.col("learned")), frequent_words(counts, known_words)))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        model, known = shared.value
        texts, ids, sizes = column_bytes(batch, "text"), *(batch.column(c).to_pylist() for c in ("ids", "sizes"))
        n_tokens, n_known, base, scores, rare, rare_ids, rare_ends = [], [], [], [], [], [], [0]
        for at in range(0, len(texts), SCORED_TEXTS):
            here = slice(at, at + SCORED_TEXTS)
            part = [t.lower().split() for t in texts[here]]
            counts = [np.fromiter(chain(map(known.get, words, repeat(0)), [ends]), np.int64, len(words) + 1) for words in part]
            size = np.concatenate([x for s in sizes[here] for x in (np.frombuffer(s, "<u4"), [1])]).astype(np.int64)
            likely = model.word_probability([np.frombuffer(i, np.uint16) for i in ids[here]], size)
            for words, found, from_ids in zip(part, counts, np.split(likely, np.cumsum([len(c) for c in counts])[:-1])):
                seen = found > 0
                n_tokens.append(len(seen))
                n_known.append(int(seen.sum()))
                seen[-1] = True  # the end is never looked up again
                base.append(float(np.log10((found[seen] + 0.1) * least / 0.1).sum()))
                scores.append(float(np.log10(COMMON / max(total, 1) * found[seen] + (1 - COMMON) * from_ids[seen]).sum()))
                rare += [words[i] for i in np.flatnonzero(~seen).tolist()]
                rare_ids.append(from_ids[~seen])
                rare_ends.append(len(rare))
        looked_up = pa.StructArray.from_arrays([pa.array(rare, pa.binary()), pa.array(np.concatenate(rare_ids))],
                                               ["word", "from_ids"])
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("row", "doc_id", "learned")), pa.array(n_tokens, pa.int64()),
             pa.array(n_known, pa.int64()), pa.array(base, pa.float64()), pa.array(scores, pa.float64()),
             pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), looked_up)],
            ["row", "doc_id", "learned", "n_tokens", "n_known", "base", "score", "rare"])

    scored = stored(map_batches(texts, score, "row long, doc_id long, learned boolean, n_tokens long, n_known long, "
                                              "base double, score double, "
                                              "rare array<struct<word: binary, from_ids: double>>"), "lm-scores", BATCH_ROWS)
    words = scored.select("row", F.inline("rare")).join(counts, "word", "left")
    n = F.coalesce("n", F.lit(0))
    rest = words.groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10((n + 0.1) * F.lit(least / 0.1))).alias("more_base"),
        F.sum(F.log10(F.lit(COMMON / max(total, 1)) * n + (1 - COMMON) * F.col("from_ids"))).alias("more_score"))
    added = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rest, "row", "left").select(
        "doc_id", "learned", "n_tokens", added("n_known", "more"), F.lit(total).cast("long").alias("train_tokens"),
        added("base", "more_base").alias("base_score"), added("score", "more_score"))
