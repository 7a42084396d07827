"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

Two 64-bit fingerprints with at most 3 differing bits have a 32-bit half with
at most one. Each fingerprint therefore looks up, in a table of all halves, the
33 values within one bit of each of its own, and every match is checked over
all 64 bits. Equal fingerprints are merged beforehand, so copies cost nothing.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carestat.operators.components import component_labels
from carestat.llm.text import column_bytes, free_name, map_batches, stored

SEED = 42
HALF = 32


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash over the word shingles of a text, A-Z lower-cased, repeats included."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[i:i + 8192].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return doc_id and the fingerprint as a signed long per row."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([text_fingerprint(t, shingle_words) for t in column_bytes(batch, "text")], np.uint64)
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))],
                                          ["doc_id", "fingerprint"])
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def _ball(bits: int, radius: int) -> list[int]:
    """All masks of that many bits with at most ``radius`` bits set."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | 1 << b for m in masks for b in range(bits)}
    return sorted(masks)


def near_pairs(distinct: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in at most ``max_bits`` bits."""
    def halves(name: str):
        value = F.col("fingerprint")
        return F.array(*[F.struct(F.lit(i).alias("half"), v.cast("long").alias("value")) for i, v in enumerate(
            (F.shiftrightunsigned(value, HALF), value.bitwiseAND(F.lit((1 << HALF) - 1))))]).alias(name)

    table = distinct.select(F.col("fingerprint").alias("b"), F.explode(halves("h")).alias("h")).select(
        "b", F.col("h.half").alias("half"), F.col("h.value").alias("value"))
    masks = F.array(*[F.lit(m).cast("long") for m in _ball(HALF, max_bits // 2)])
    probes = distinct.select(F.col("fingerprint").alias("a"), F.explode(halves("h")).alias("h")).select(
        "a", F.col("h.half").alias("half"), F.explode(masks).alias("mask"), "h").select(
        "a", "half", F.col("h.value").bitwiseXOR(F.col("mask")).alias("value"))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # the planner takes the probes for as small as the table that they come from, and would broadcast them
    return probes.alias("p").join(
        table.hint("merge").alias("t"), (F.col("p.half") == F.col("t.half")) & (F.col("p.value") == F.col("t.value")) & close
    ).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Return doc_id, fingerprint (long) and component_id per row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. Null doc_ids
    never name a component (one made of them alone has a null id), repeated
    rows stay, an empty table gives no rows, other columns are not read.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash-fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    labels = component_labels(near_pairs(distinct, max_bits))
    named = labels.join(distinct, labels.node == distinct.fingerprint).select("node", "label", "first")
    groups = named.join(named.groupBy("label").agg(F.min("first").alias("component")), "label")
    components = distinct.join(groups.select("node", "component"), distinct.fingerprint == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Drop every document but the one that names its group; columns stay as they are.

    Rows repeated under one doc_id count as one document and leave one row.
    Rows without a doc_id cannot be told apart and stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits).where("doc_id is not null")
    name = free_name(docs, "_id")
    extra = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias(name)).distinct(), "simhash-extra")
    again = stored(groups.groupBy(F.col("doc_id").alias(name)).count().where("count > 1").select(name), "simhash-repeated")
    same = F.col("doc_id") == F.col(name)
    kept = docs.join(extra, same, "left_anti")
    if again.isEmpty():
        return kept
    return kept.join(again, same, "left_anti").unionByName(kept.join(again, same, "left_semi").dropDuplicates(["doc_id"]))
