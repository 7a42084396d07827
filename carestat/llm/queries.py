"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.llm import (attention_lm, byte_bpe, language, packing, quality, search, simhash, substrings, syncmers, toxicity,
                          url_filter, warc)
from carestat.llm.text import stored

URL_RULES = (
    url_filter.Rule("org/", "allow"),
    url_filter.Rule("example.org/es/", "block"),
    url_filter.Rule("example.org/en/1", "block"),
    url_filter.Rule("com/fr/", "allow"),
    url_filter.Rule("com/de/", "block"),
)
# A host is listed for blocking when one of these is a part of its name.
BLOCKED_HOST_TERMS = ("ads", "adult", "bets", "casino", "pills", "spam")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by path rules and blocked hosts."""
    pages = table(spark, folder, "pages")
    hosts = url_filter.with_url_parts(pages.select("url")).select("host").distinct()
    keys = stored(url_filter.listed_hosts(hosts, BLOCKED_HOST_TERMS), "url-hosts")
    return url_filter.judge_urls(pages, URL_RULES, keys)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), capacity=2048)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text to byte-level BPE ids, store them and decode them; digests of both.

    Were the ids not stored, each task would run two Python workers at a time.
    """
    encoded = stored(byte_bpe.encode_texts(table(spark, folder, "documents")), "bpe-ids")
    decoded = byte_bpe.decode_ids(encoded)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every text and an edited copy, and compare them."""
    return syncmers.compare_edited(table(spark, folder, "documents")).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.fingerprint_text(F.col("fingerprint")).alias("fingerprint"),
        syncmers.fingerprint_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicate_groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text; one document in ten is held out from learning."""
    scored = attention_lm.score_texts(table(spark, folder, "documents"), toxicity.fold_of("doc_id", 10) != 0,
                                      packing.default_tokenizer())
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back."""
    return warc.archive_pages(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and quality verdict of every document."""
    return quality.judge_quality(table(spark, folder, "documents"), table(spark, folder, "labels")).drop("n_capitals")


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document holds; digest of the rest."""
    return substrings.remove_repeated_passages(table(spark, folder, "documents"), window=13).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels to learn toxicity from: two of three folds."""
    return table(spark, folder, "labels").select("doc_id", "toxic").where(toxicity.fold_of("doc_id", 3) != 1)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; one fold of the labels is held out."""
    docs = table(spark, folder, "documents")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, toxicity_labels(spark, folder)))
    return scored.select("doc_id", F.coalesce(toxicity.fold_of("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text; one document in four is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(toxicity.fold_of("doc_id", 4) == 2, F.lit(False))
    labelled = language.label_languages(docs, language.fit_languages(docs.where(~held_out)))
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
