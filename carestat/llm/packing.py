"""Pack tokenised documents into training sequences of a fixed capacity.

Only the histogram of piece lengths is planned, by best fit with the longest
lengths first. The plan gives each run of equally long pieces a run of slots,
and the pieces take their slots by a join on their rank within their length.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carestat.llm.text import column_bytes, map_batches, stored

END_ID = 0
LETTERS, MARKS = "abcdefghijklmnopqrstuvwxyz", ".,;:!?$%&#*()[]\""
# Pieces of one length are ranked in this many parts, so that a length shared
# by a large part of all documents does not meet in one task.
RANK_PARTS = 64


class WordIds(dict):
    """Ids of each lower-cased word as little-endian unsigned 32-bit bytes.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its words. The memory is emptied when it holds ``limit`` words.
    If it also leaves plain letters as they are and splits them from the marks
    after them, such words skip its other rules, and are kept without marks.
    """

    def __init__(self, path: str, limit: int = 500_000) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._limit = limit
        self._model, splitter = self._tokenizer.model, self._tokenizer.pre_tokenizer
        self._plain = (splitter is not None
                       and [part for part, _ in splitter.pre_tokenize_str(LETTERS + MARKS)] == [LETTERS, MARKS]
                       and self._tokenizer.encode(LETTERS + MARKS, add_special_tokens=False).ids
                       == [token.id for part in (LETTERS, MARKS) for token in self._model.tokenize(part)])

    def __missing__(self, word: bytes) -> bytes:
        letters = word.rstrip(MARKS.encode())
        plain = self._plain and letters.isalpha()
        if plain and letters != word:
            return self[letters] + self[word[len(letters):]]
        if len(self) >= self._limit:
            self.clear()
        if plain:
            ids = [token.id for token in self._model.tokenize(word.decode())]
        else:
            ids = self._tokenizer.encode(word.decode(), add_special_tokens=False).ids
        self[word] = packed = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.lower().split()))


@cache
def word_ids(path: str) -> WordIds:
    """One tokenizer with its memory per Python worker."""
    return WordIds(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Cut each document's ids, closed by id 0, into pieces of at most ``capacity``.

    Returns doc_id, piece, start, length, ids_crc32 and, with ``keep_ids``, the
    ids. A null or empty text is the closing id alone.
    """
    end = np.array([END_ID], "<u4").tobytes()
    step = 4 * capacity

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode = word_ids(tokenizer).encode
        rows = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text")):
            ids = encode(text) + end
            rows += [(doc_id, i // step, i // 4, len(part) // 4, crc32(part), part)
                     for i in range(0, len(ids), step) for part in (ids[i:i + step],)]
        doc_ids, piece, start, length, crc, parts = zip(*rows)
        columns = [pa.array(doc_ids, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                   pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        if keep_ids:
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(parts), "<i4")))
            names.append("ids")
        return pa.RecordBatch.from_arrays(columns, names)

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut,
                       "doc_id long, piece int, start long, length long, ids_crc32 long"
                       + ", ids array<int>" * keep_ids)


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing over a histogram of lengths.

    Returns runs (length, first rank, number, first sequence, offset): the
    pieces of that length with these ranks go to consecutive sequences, all at
    one offset. The number of runs depends on the capacity, not on the counts.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, number)
    gaps: list[int] = []
    runs, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, length)
            if at < len(gaps):
                gap = gaps[at]
                first, number = room[gap].pop()
                take = min(number, left)
                if take < number:
                    room[gap].append((first + take, number - take))
                elif not room[gap]:
                    del room[gap], gaps[at]
            else:
                gap, first, take = capacity, sequences, -(-left // (capacity // length))
                sequences += take
            runs.append((length, rank, take, first, capacity - gap))
            rank, left = rank + take, left - take
            if gap > length:
                if gap - length not in room:
                    room[gap - length] = []
                    insort(gaps, gap - length)
                room[gap - length].append((first, take))
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored pieces of 1 to ``capacity`` tokens.

    Both broadcast sides are bounded by the capacity: one row per length and
    rank part, and the planned runs. Pieces of equal length, repeated rows
    included, each get a slot of their own.
    """
    spark = pieces.sparkSession
    parted = pieces.withColumn("_part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)))
    counts = stored(parted.groupBy("length", "_part").count(), "packing-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(plan_slots(totals, capacity),
                                 "length long, _from long, _number long, _sequence long, offset long")
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = parted.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1)
    placed = ranked.join(F.broadcast(starts), ["length", "_part"]).withColumn(
        "_rank", F.col("_rank") + F.col("_before"))
    fits = (F.col("p.length") == F.col("r.length")) & (F.col("_rank") >= F.col("_from")) & (
        F.col("_rank") < F.col("_from") + F.col("_number"))
    return placed.alias("p").join(F.broadcast(runs).alias("r"), fits).select(
        *[F.col(f"p.{c}") for c in pieces.columns],
        (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048,
                   keep_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, (ids,)
    sequence_id and offset. Null and empty texts take one token each; null or
    repeated doc_ids are packed like any other row; an empty table gives no
    rows; columns other than doc_id and text are not read.
    """
    pieces = stored(token_pieces(docs, tokenizer or default_tokenizer(), capacity, keep_ids), "packing-pieces")
    return pack_pieces(pieces, capacity)
