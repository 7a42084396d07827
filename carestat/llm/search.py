"""Rank all documents for each item of a query set, by pipelined term owners.

The inverted index lies in segments of documents and is split among owners by
how common a term is. For each segment, bundles of items pass from owner to
owner, rare terms first. A bundle carries the scores its items have collected so
far, sparsely, and each owner adds the contributions of its own terms. All
scores are whole numbers, so the order of adding does not matter.

A bundle drops a document only when the terms still to come cannot lift it to
the segment's 20th score so far, so the final ranking is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from carestat.llm.text import column_bytes, map_batches, stored

# ASCII other than digits and letters separates terms; A-Z are lower-cased.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
OWNERS = 4  # terms in up to 0.1 %, 1 %, 10 % and all of the documents
SEGMENT_DOCS = 1 << 14
BUNDLE_ITEMS = 256
FILTER_SLOTS = 1 << 20  # hashed query terms, so that texts need not index every word
INDEX = "segment long, term binary, places binary, counts binary, n_docs long, n_terms long, top long, least long"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(FOLD).split()


def item_terms(items: DataFrame) -> DataFrame:
    """Return item_id, item (a number of the text), term and times, one row per item and distinct term."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [(i, term, n) for i, text in enumerate(column_bytes(batch, "text")) for term, n in Counter(terms_of(text)).items()]
        at, terms, times = zip(*rows) if rows else ((), (), ())
        at = pa.array(at, pa.int64())
        return pa.RecordBatch.from_arrays([batch.column("item_id").take(at), batch.column("item").take(at),
                                           pa.array(terms, pa.binary()), pa.array(times, pa.int64())],
                                          ["item_id", "item", "term", "times"])
    texts = items.select(F.col("item_id").cast("long"), "text").distinct()
    return map_batches(texts.withColumn("item", F.xxhash64("item_id", "text")), run,
                       "item_id long, item long, term binary, times long")


def _slot(term: bytes) -> int:
    return xxh3_64_intdigest(term) % FILTER_SLOTS


def _term_filter(terms: DataFrame) -> bytes:
    """One byte per slot, set where a query term falls; its size does not depend on the query set."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        slots = {_slot(t) for t in batch.column("term").to_pylist()}
        return pa.RecordBatch.from_arrays([pa.array(slots, pa.int32())], ["slot"])
    marks = bytearray(FILTER_SLOTS)
    for row in map_batches(terms.select("term"), run, "slot int").distinct().collect():
        marks[row["slot"]] = 1
    return bytes(marks)


def index_segments(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Inverted index of the documents for (at least) the given query terms.

    One row per segment and term: the places of its documents in the segment
    and the term's count in each. A row without a term holds the segment's
    doc_ids and lengths. ``top`` and ``least`` are the largest count of the term
    and the shortest length among its documents.
    """
    wanted = _term_filter(terms)

    def packed(segment: int, doc_ids: list[int], sizes: list[int], postings: dict[bytes, list[int]]) -> pa.RecordBatch:
        lengths = np.array(sizes, np.int64)
        rows = [(segment, None, np.array(doc_ids, np.int64).tobytes(), lengths.tobytes(), int((lengths > 0).sum()),
                 int(lengths.sum()), 0, 0)]
        for term, flat in postings.items():
            places, counts = np.array(flat[::2], np.uint16), np.array(flat[1::2], np.int64)
            rows.append((segment, term, places.tobytes(), counts.tobytes(), len(places), 0, int(counts.max()),
                         int(lengths[places].min())))
        kinds = [pa.int64(), *[pa.binary()] * 3, *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                          [c.split()[0] for c in INDEX.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        doc_ids, sizes, postings = [], [], {}
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), column_bytes(batch, "text")):
                terms = terms_of(text)
                for term, n in Counter(terms).items():
                    if wanted[_slot(term)]:
                        postings.setdefault(term, []).extend((len(doc_ids), n))
                doc_ids.append(doc_id)
                sizes.append(len(terms))
                if len(doc_ids) == SEGMENT_DOCS:
                    yield packed(segment, doc_ids, sizes, postings)
                    segment, doc_ids, sizes, postings = segment + 1, [], [], {}
        if doc_ids:
            yield packed(segment, doc_ids, sizes, postings)

    named = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return named.mapInArrow(run, INDEX)


def term_owners(index: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """Each term's owner, weight and ``most``, the largest contribution to any document's score."""
    stats = index.where("term is not null").groupBy("term").agg(
        F.sum("n_docs").alias("df"), F.max("top").alias("top"), F.min("least").alias("least"))
    share = F.col("df") / F.lit(n_docs)
    owner = sum(((share > 10.0 ** (i - OWNERS + 1)).cast("int") for i in range(OWNERS - 1)), F.lit(0))
    weight = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    most = F.expr(f"1000000000 * top div (1000 * top + 12 * (75 + 25 * least * {n_docs}L div {max(n_terms, 1)}L))")
    return stats.select("term", owner.alias("owner"), weight.alias("weight"), (weight * most).alias("most"))


def _add_terms(owner: int, n_docs: int, n_terms: int, top: int, bundles: pa.Table, postings: pa.Table) -> pa.Table:
    """The work of one owner on the bundles of one segment."""
    held = {r["term"]: r for r in postings.select(["term", "places", "counts"]).to_pylist()}
    lengths = np.frombuffer(held[None]["counts"], np.int64)

    @cache
    def gains(term: bytes) -> tuple[np.ndarray, np.ndarray]:
        at, count = np.frombuffer(held[term]["places"], np.uint16), np.frombuffer(held[term]["counts"], np.int64)
        return at, 1_000_000_000 * count // (1000 * count + 12 * (75 + 25 * lengths[at] * n_docs // n_terms))

    rows = []
    for row in bundles.to_pylist():
        total = np.zeros(len(lengths), np.int64)
        total[np.frombuffer(row["places"], np.uint16)] = np.frombuffer(row["scores"], np.int64)
        for term in row["terms"]:
            if term["owner"] == owner and term["term"] in held:
                at, gain = gains(term["term"])
                total[at] += term["times"] * term["weight"] * gain
        found = np.flatnonzero(total)
        # a document dropped here comes back with too low a score at most, and stays below the bar
        to_come = sum(t["times"] * t["most"] for t in row["terms"] if t["owner"] > owner)
        bar = np.partition(total[found], -top)[-top] if len(found) > top else 0
        found = found[total[found] + to_come >= bar]
        rows.append(row | {"places": found.astype(np.uint16).tobytes(), "scores": total[found].tobytes()})
    return pa.Table.from_pylist(rows, bundles.schema)


def _add_and_select(add: Callable[[pa.Table, pa.Table], pa.Table], top: int, bundles: pa.Table,
                    postings: pa.Table) -> pa.Table:
    """The last owner's work, and then the best documents of the segment for each item."""
    head = next(r for r in postings.to_pylist() if r["term"] is None)
    doc_ids = np.frombuffer(head["places"], np.int64)
    columns: list[list] = [[], [], [], []]
    for row in add(bundles, postings).to_pylist():
        names, scores = doc_ids[np.frombuffer(row["places"], np.uint16)], np.frombuffer(row["scores"], np.int64)
        best = np.lexsort((names, -scores))[:top]
        for column, values in zip(columns, ([row["item_id"]] * len(best), [row["item"]] * len(best), names[best], scores[best])):
            column.extend(values)
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["item_id", "item", "doc_id", "score"])


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """Return item_id, rank, doc_id and score: the ``top`` documents of each item with a score above 0.

    ``docs`` has doc_id and text, ``items`` item_id and text. Equal scores rank
    by ascending doc_id. Null and empty texts have no terms and are never found;
    documents without a doc_id are left out; rows repeated under one doc_id
    count and rank as documents of their own. Repeated items give one ranking,
    two texts under one item_id one each. Empty tables give no rows, and other
    columns are not read.
    """
    terms = item_terms(items)
    index = stored(index_segments(docs, terms), "search-index")
    segments = index.where("term is null")
    n_docs, n_terms = segments.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    owners = stored(term_owners(index, n_docs, n_terms), "search-terms")
    queries = stored(terms.join(owners, "term").groupBy("item_id", "item").agg(F.collect_list(
        F.struct("owner", "term", "times", "weight", "most")).alias("terms")), "search-items")
    blocks = max(-(-queries.count() // BUNDLE_ITEMS), 1)
    queries = queries.select(F.pmod("item", F.lit(blocks)).cast("int").alias("block"), "item_id", "item", "terms",
                             F.lit(b"").alias("places"), F.lit(b"").alias("scores"))
    # every item meets every segment, in blocks of items
    bundles = segments.select(F.col("segment").alias("_segment")).crossJoin(queries).withColumnRenamed("_segment", "segment")
    in_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    schema = bundles.schema
    for owner in range(OWNERS):
        held = index.join(owners.where(F.col("owner") == owner).select("term"), "term", "left_semi").unionByName(segments)
        add = partial(_add_terms, owner, n_docs, n_terms, top)
        last = owner == OWNERS - 1
        bundles = bundles.groupBy("segment", "block").cogroup(
            held.select("segment", in_block, "term", "places", "counts").groupBy("segment", "block")).applyInArrow(
                partial(_add_and_select, add, top) if last else add,
                "item_id long, item long, doc_id long, score long" if last else schema)
    order = Window.partitionBy("item_id", "item").orderBy(F.col("score").desc(), "doc_id")
    return bundles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "item_id", "rank", "doc_id", "score")
