"""Remove word passages that an earlier document already holds.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Windows
meet by hash, and all but those of the smallest doc_id are marked; overlapping
marks merge into maximal intervals, which are cut out. Windows travel in packed
arrays, one for each part of the hash range, and a window that an earlier
document of the same chunk holds is marked at once, so a passage shared by very
many documents reaches its task once per chunk only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh64_intdigest

from carestat.llm.text import column_bytes, map_batches

WORD_SEED = 0
BASE = 0x9E3779B97F4A7C15  # an odd multiplier; hashes are taken modulo 2**64
# Packed rows: windows to compare, windows already marked, or a chunk's table of documents.
PACKED = "part int, chunk long, kind string, doc_ids binary, sizes binary, places binary, hashes binary"
NAMES = [c.split()[0] for c in PACKED.split(", ")]
PART_BYTES = 8 << 20
CHUNK_WORDS = 1 << 19


def window_hashes(words: list[bytes], window: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``window`` words, by its first word."""
    codes = np.fromiter(map(xxh64_intdigest, words, repeat(WORD_SEED)), np.uint64, len(words))
    hashes = np.zeros(max(len(words) - window + 1, 0), np.uint64)
    for i in range(window if len(hashes) else 0):
        hashes = hashes * np.uint64(BASE) + codes[i:i + len(hashes)]
    return hashes


def _planes(values: np.ndarray) -> bytes:
    """32- or 64-bit numbers by byte rank; the high bytes of small ones are zeros and compress away."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(planes, np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _pack_rising(values: np.ndarray) -> bytes:
    return _planes(np.diff(values.astype(np.int64), prepend=0))


def _rising(planes: bytes) -> np.ndarray:
    return np.cumsum(_numbers(planes, np.int64))


def _later(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Which windows also start in a document with a smaller id."""
    if not len(hashes):
        return np.zeros(0, bool)
    order = np.argsort(hashes)
    ranked = hashes[order]
    starts = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    first = np.repeat(np.minimum.reduceat(doc_ids[order], starts), np.diff(starts, append=len(order)))
    later = np.zeros(len(order), bool)
    later[order] = doc_ids[order] > first
    return later


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), pa.int64(), pa.string(), *[pa.binary()] * 4]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [()] * 7, kinds)], NAMES)


def _pack(chunk: int, texts: list[tuple[int, int, np.ndarray]], parts: int) -> pa.RecordBatch:
    """The windows of a chunk of documents (doc_id, content, hashes), one row per part of the hash range.

    A window's place is its number within the chunk, in order of doc_id.
    """
    texts.sort(key=lambda t: t[:2])
    found = [hashes for _, _, hashes in texts]
    sizes = np.array([len(h) for h in found], np.int32)
    hashes = np.concatenate(found)
    doc_ids, contents = np.array([t[0] for t in texts], np.int64), np.array([t[1] for t in texts], np.int64)
    owners = np.repeat(doc_ids, sizes)
    later = _later(hashes, owners)
    home = chunk % parts
    rows = [(home, chunk, "table", _pack_rising(doc_ids), _planes(sizes), None, contents.tobytes()),
            (home, chunk, "marked", None, None, _pack_rising(np.flatnonzero(later)), None)]
    place = np.flatnonzero(~later)
    part = ((hashes[place] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    for chosen in np.split(place[order], _starts(part[order])[1:]):
        own = owners[chosen]
        starts = _starts(own)
        rows.append((int((hashes[chosen[0]] >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)), chunk, "open",
                     _pack_rising(own[starts]), _planes(np.diff(starts, append=len(own)).astype(np.int32)),
                     _pack_rising(chosen), hashes[chosen].tobytes()))
    return _batch(rows)


def _mark(table: pa.Table) -> pa.Table:
    """Compare the windows of one part of the hash range; rows keep their chunks."""
    rows = [tuple(r.values()) for r in table.select(NAMES).to_pylist()]
    done, open_ = [r for r in rows if r[2] != "open"], [r for r in rows if r[2] == "open"]
    if open_:
        owners = np.concatenate([np.repeat(_rising(r[3]), _numbers(r[4], np.int32)) for r in open_])
        later = _later(np.concatenate([np.frombuffer(r[6], np.uint64) for r in open_]), owners)
        ends = np.cumsum([len(r[6]) // 8 for r in open_])
        done += [(r[0], r[1], "marked", None, None, _pack_rising(_rising(r[5])[marks]), None)
                 for r, marks in zip(open_, np.split(later, ends[:-1])) if marks.any()]
    return pa.Table.from_batches([_batch(done)])


def _gather(table: pa.Table) -> pa.Table:
    """All marked windows of each document of a chunk, by their first words."""
    rows = table.select(NAMES).to_pylist()
    head = next(r for r in rows if r["kind"] == "table")
    doc_ids, contents = _rising(head["doc_ids"]), np.frombuffer(head["hashes"], np.int64)
    ends = np.cumsum(_numbers(head["sizes"], np.int32), dtype=np.int64)
    place = np.sort(np.concatenate([_rising(r["places"]) for r in rows if r["kind"] == "marked"]))
    doc = np.searchsorted(ends, place, side="right")
    word = (place - np.concatenate([[0], ends])[doc]).astype("<i4")
    starts = _starts(doc)
    return pa.table({"doc_id": pa.array(doc_ids[doc[starts]]), "content": pa.array(contents[doc[starts]]),
                     "places": pa.array([w.tobytes() for w in np.split(word, starts[1:])][:len(starts)], pa.binary())})


def repeated_windows(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return doc_id, content (a hash of the text) and the marked window starts, packed as 32-bit numbers."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(-(-size // PART_BYTES), int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        texts, number = [], 0
        for batch in batches:
            for doc_id, content, text in zip(batch.column("doc_id").to_pylist(), batch.column("content").to_pylist(),
                                             column_bytes(batch, "text")):
                hashes = window_hashes(text.split(), window)
                if len(hashes):
                    texts.append((doc_id, content, hashes))
                    number += len(hashes)
                if number >= CHUNK_WORDS:
                    yield _pack(chunk, texts, parts)
                    chunk, texts, number = chunk + 1, [], 0
        if texts:
            yield _pack(chunk, texts, parts)

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("content"), "text")
    return rows.mapInArrow(pack, PACKED).groupBy("part").applyInArrow(_mark, PACKED).groupBy("chunk").applyInArrow(
        _gather, "doc_id long, content long, places binary")


def intervals(places: np.ndarray, window: int) -> np.ndarray:
    """Maximal word intervals [start, end) covered by windows with these starts."""
    starts = np.unique(places)
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    gap = np.flatnonzero(np.diff(starts) > window)
    return np.column_stack([starts[np.concatenate([[0], gap + 1])], starts[np.concatenate([gap, [-1]])] + window])


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Return doc_id, n_words, the removed intervals, n_removed and the kept text.

    A word goes when a window of ``window`` words over it, as the input has
    them, also starts in a document with a smaller doc_id. Removed intervals
    are word positions [start, end). Kept words are joined by one space. Null and empty
    texts have no words; documents without a doc_id lose nothing and remove
    nothing; rows repeated under one doc_id do not remove each other's words.
    """
    return _cut(docs.select(F.col("doc_id").cast("long"), "text"), window).select(
        "doc_id", "n_words", "removed", "n_removed", F.col("kept").alias("text"))


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without repeated passages, columns as they are.

    A text that loses no word stays exactly as it was; others keep their
    remaining words joined by one space.
    """
    row = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    cut = _cut(docs.select(F.col("doc_id").cast("long"), "text", row), window)
    return cut.select(F.col("row").withField("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(
        F.col("text"))).alias("row")).select("row.*")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    """Add n_words, removed, n_removed and kept to rows that have doc_id and text."""
    marks = repeated_windows(docs, window).groupBy("doc_id", "content").agg(F.first("places").alias("places"))
    marks = marks.select(F.col("doc_id").alias("_doc_id"), F.col("content").alias("_content"), "places")
    joined = docs.join(marks, (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_content")), "left")
    joined = joined.drop("_doc_id", "_content")
    names = docs.columns

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for text, places in zip(column_bytes(batch, "text"), batch.column("places").to_pylist()):
            words = text.split()
            cuts = intervals(np.frombuffer(places or b"", "<i4").astype(np.int64), window).tolist()
            kept, at = [], 0
            for start, end in cuts:
                kept += words[at:start]
                at = end
            kept += words[at:]
            rows.append((len(words), cuts, len(words) - len(kept), b" ".join(kept)))
        n_words, removed, n_removed, kept = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in names), pa.array(n_words, pa.int64()),
             pa.array(removed, pa.list_(pa.list_(pa.int64()))), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            [*names, "n_words", "removed", "n_removed", "kept"])

    schema = StructType([*docs.schema.fields, *StructType.fromDDL(
        "n_words long, removed array<array<long>>, n_removed long, kept string").fields])
    return map_batches(joined, run, schema)
