"""Document fingerprints from closed syncmers over words.

A run of ``words`` consecutive words is an anchor when its smallest word hash
lies at one of its ends. The choice depends on the run alone, so a passage gives
the same anchors wherever it stands, and equal anchors of two documents show
where their texts align. The fingerprint keeps the smallest anchor hashes of the
whole text; two fingerprints estimate what share of the anchors two texts have
in common. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestat.llm.text import stored

WORDS = 3
SIZE = 64
BLANKS = r"[\x20\x09-\x0D]+"


def _bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once instead of at each use."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: Column, words: int = WORDS) -> Column:
    """Array of the text's anchors (word position, 32-bit hash as long), in text order.

    A text of fewer words is one anchor as a whole; one without words has none.
    """
    hashes = F.transform(F.array_remove(F.split(text, BLANKS), ""), lambda w: F.xxhash64(w))

    def choose(h: Column) -> Column:
        def run(i: Column) -> Column:
            inner = [F.get(h, i + j) for j in range(words)]
            smallest_at_end = F.least(inner[0], inner[-1]) <= F.least(*inner[1:-1], inner[-1])
            return F.when(smallest_at_end, F.struct(i.alias("position"), _short(F.xxhash64(*inner)).alias("hash")))
        whole = F.array(F.struct(F.lit(0).alias("position"), _short(F.xxhash64(h)).alias("hash")))
        return F.when(F.size(h) >= words, F.array_compact(F.transform(F.sequence(F.lit(0), F.size(h) - words), run))).when(
            F.size(h) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return _bound(hashes, choose)


def _short(value: Column) -> Column:
    return F.shiftrightunsigned(value, 32)


def fingerprint(text: Column, words: int = WORDS, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct anchor hashes, ascending; equal texts have equal ones."""
    return F.slice(F.array_sort(F.array_distinct(F.transform(anchors(text, words), lambda a: a["hash"]))), 1, size)


def fingerprint_text(fingerprint: Column) -> Column:
    """Eight hexadecimal digits per kept hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), 8, "0"))), "")


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of anchors in common (Dice), 0 to 1; two empty fingerprints are alike."""
    both = F.slice(F.array_sort(F.array_union(a, b)), 1, size)
    found = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(2 * found / (F.size(both) + found))


def aligned_anchors(left: DataFrame, right: DataFrame, words: int = WORDS) -> DataFrame:
    """Word positions at which documents of two tables (doc_id, text) share an anchor."""
    def places(docs: DataFrame, side: str) -> DataFrame:
        return docs.select(F.col("doc_id").alias(f"{side}_doc_id"), F.explode(anchors(F.col("text"), words)).alias("a")).select(
            f"{side}_doc_id", F.col("a.position").alias(f"{side}_position"), F.col("a.hash").alias("hash"))
    return places(left, "left").join(places(right, "right"), "hash")


def _next_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row of (doc_id, content, n_chars) with the ``next`` one; the first follows the last.

    Only ids are ordered: each range of them in its own task, and the ends of
    the ranges, one row per task, among themselves.
    """
    ranges = stored(rows.distinct().repartitionByRange("doc_id", "content").withColumn(
        "range", F.spark_partition_id()), "fingerprint-order")
    row = F.struct("doc_id", "content")
    following = F.lead(row).over(Window.partitionBy("range").orderBy("doc_id", "content"))
    heads = ranges.groupBy("range").agg(F.min(row).alias("head"))
    order = Window.partitionBy(F.lit(0)).orderBy("range")
    heads = heads.select("range", F.coalesce(F.lead("head").over(order), F.first("head").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("head"))
    return ranges.withColumn("next", following).join(F.broadcast(heads), "range").select(
        "doc_id", "content", "n_chars", F.coalesce("next", "head").alias("next"))


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited copy of it and the next document's text.

    The edited copy has its last quarter of characters replaced by the start of
    the document next in order of doc_id (after the last comes the first).
    Returns doc_id, n_chars, edited (text), the fingerprints as arrays and the
    likeness of the text's to both others. Null texts are empty. Null doc_ids
    come first in the order; rows that share a doc_id follow by a hash of their
    text, and fully repeated rows have the same successor and give equal rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("content"), text.alias("text"))
    marked = rows.withColumn("fingerprint", fingerprint(F.col("text")))
    links = _next_rows(rows.select("doc_id", "content", F.char_length("text").alias("n_chars")))
    # both joins read the texts by the same key, so they are shuffled once
    after = links.alias("l").join(
        marked.alias("n"), F.col("l.next.doc_id").eqNullSafe(F.col("n.doc_id")) & (F.col("l.next.content") == F.col("n.content"))
    ).select("l.doc_id", "l.content", "l.n_chars", F.expr("left(n.text, cast(n_chars div 4 as int))").alias("head"),
             F.col("n.fingerprint").alias("next_fingerprint")).dropDuplicates(["doc_id", "content"])
    found = marked.alias("d").join(
        after.alias("a"), F.col("d.doc_id").eqNullSafe(F.col("a.doc_id")) & (F.col("d.content") == F.col("a.content"))
    ).select("d.doc_id", F.col("n_chars").cast("long"), "fingerprint", "next_fingerprint",
             F.expr("left(d.text, n_chars - cast(n_chars div 4 as int)) || head").alias("edited"))
    found = found.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return found.select("doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
