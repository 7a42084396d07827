"""Operators against plain versions, on small rows made up for the tests.

The rows include null, empty and blank texts, repeated rows, a long text and
columns whose names the operators also use.
"""

from __future__ import annotations

import gzip
import io
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from carestat.llm import (attention_lm, byte_bpe, packing, quality, simhash, substrings, syncmers, toxicity,
                          url_filter, warc)
from carestat.llm.text import stored
from tests.llm import brute

SCHEMA = "doc_id long, text string, length string, kept string, places string"


def _texts() -> dict[int, str | None]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices(["ka", "lo", "mi", "Ré", "zu", "the", "x"], k=draw.randint(1, 3))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    texts = {i: text(draw.randint(5, 120)) for i in range(40)}
    passage = text(30)
    for i in (3, 17, 25):
        texts[i] = texts[i] + "\n" + passage + " end " + text(4)
    texts |= {40: texts[7], 41: texts[7] + " more", 42: None, 43: "", 44: " \t\n", 45: text(6000), 46: "  '''s  日本語 x!! 12",
              47: "one two", 48: "same line here\n" * 30}
    return texts


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in TEXTS.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, null ids and one id with two texts."""
    return spark.createDataFrame([(1, "a b c", "", "", ""), (1, "a b c", "", "", ""), (1, "other words", "", "", ""),
                                  (None, "a b c", "", "", ""), (None, None, "", "", "")], SCHEMA)



def test_word_memory_keeps_plain_words_without_their_marks(tmp_path):
    text = "Stay, stay. (stay) don't 'tis it's, x1, na\u00efve, stay's... $$$ stay$$$ _stay_ stay\"'s"
    path = packing.default_tokenizer()
    memory = packing.WordIds(path)
    assert np.frombuffer(memory.encode(text.encode()), "<u4").tolist() == Tokenizer.from_file(path).encode(
        text, add_special_tokens=False).ids
    assert b"stay" in memory and b"stay," not in memory

    # a tokenizer that joins a word and its mark in one token keeps doing so
    joining = Tokenizer(models.BPE({c: i for i, c in enumerate([*packing.LETTERS, *packing.MARKS, "a."])}, [("a", ".")]))
    joining.save(str(tmp_path / "joining.json"))
    memory = packing.WordIds(str(tmp_path / "joining.json"))
    assert np.frombuffer(memory.encode(b"ba. a"), "<u4").tolist() == [1, joining.token_to_id("a."), 0]


def test_packing_places_every_token_once(docs):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.pack_documents(docs, capacity=64, keep_ids=True).collect()
    ids: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids) <= 64
        ids[r.doc_id] += r.ids
    assert ids == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in TEXTS.items()}
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (a, at, n), (b, start, _) in zip(places, places[1:]):
        assert start == (at + n if a == b else 0)
    assert max(at + n for _, at, n in places) <= 64


def test_plan_fills_sequences():
    counts = {7: 1000, 5: 10, 3: 500, 10: 3}
    runs = packing.plan_slots(counts, 10)
    assert {length: sum(r[2] for r in runs if r[0] == length) for length in counts} == counts
    assert 1 + max(first + n - 1 for _, _, n, first, _ in runs) == 1000 + 3 + 5


def test_bpe_matches_library(docs):
    ranks = byte_bpe.read_ranks(byte_bpe.default_ranks())
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect():
        assert r.ids == known.encode_ordinary(TEXTS[r.doc_id] or "") and r.text == (TEXTS[r.doc_id] or "")


def test_text_stream_holds_back_unfinished_characters():
    stream = byte_bpe.TextStream([b"\xe6", b"\x97", b"\xa5!"])
    assert [stream.feed([0]), stream.feed([1]), stream.feed([2]), stream.finish()] == ["", "", "日!", ""]


def test_fingerprints_of_edited_texts(docs):
    rows = {r.doc_id: r for r in syncmers.compare_edited(docs).collect()}
    order = sorted(TEXTS)
    for i, following in zip(order, order[1:] + order[:1]):
        text, n = TEXTS[i] or "", len(TEXTS[i] or "") // 4
        assert rows[i].edited == text[:len(text) - n] + (TEXTS[following] or "")[:n]
    assert rows[40].fingerprint == rows[7].fingerprint
    assert rows[45].near_edited > 0.6 > rows[45].near_next


def test_near_duplicate_groups(docs, odd):
    prints = {i: brute.simhash(t) for i, t in TEXTS.items()}
    groups = brute.components(prints)
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} == {i: (prints[i], groups[i]) for i in TEXTS}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(groups.values())
    assert sorted(str(r.doc_id) for r in simhash.keep_one_per_group(odd).collect()) == ["1", "None", "None"]


def test_passages_are_cut_from_later_documents(docs, odd):
    kept = brute.kept_words(TEXTS, 13)
    rows = {r.doc_id: r for r in substrings.remove_repeated_passages(docs).collect()}
    assert {i: r.text for i, r in rows.items()} == {i: " ".join(w) for i, w in kept.items()}
    assert all(r.n_removed == sum(b - a for a, b in r.removed) for r in rows.values())
    dropped = substrings.drop_repeated_passages(docs)
    assert dropped.columns == docs.columns
    assert all(r.text == TEXTS[r.doc_id] for r in dropped.collect() if not rows[r.doc_id].n_removed)
    assert substrings.remove_repeated_passages(odd, 2).where("n_removed > 0").count() == 0


def test_rule_counts_and_verdicts(spark, docs):
    for text in TEXTS.values():
        found = dict(zip(quality.COUNTS, quality.text_counts((text or "").encode())))
        assert {k: found[k] for k in brute.rule_counts(text)} == brute.rule_counts(text)
    clean = [(i, " ".join(f"w{i * j % 997}" for j in range(60 + i % 40))) for i in range(1, 400)]
    noisy = [(1000 + i, " ".join(f"w{i * j % 991}###" for j in range(70))) for i in range(1, 4)]
    rows = spark.createDataFrame(clean + noisy, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in clean + noisy], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(rows, labels).collect()}
    assert len(kept & {i for i, _ in clean}) >= 390 and not kept & {i for i, _ in noisy}


def test_toxicity_on_held_out_rows(spark):
    draw = random.Random(2)
    insults = ["grobian", "flegel", "lump"]  # made up as insults for this test
    rows = []
    for i in range(600):
        words = [f"w{draw.randrange(500)}" for _ in range(40)]
        if i % 5 == 0:
            words[3], words[20] = draw.choice(insults), draw.choice(insults)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    table = spark.createDataFrame(rows + [(600, None, None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic").where("doc_id < 400"))
    scored = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((scored[i] >= 0.7) == bool(toxic) for i, _, toxic in rows[400:]) and scored[600] < 0.1
    dense = np.abs(np.random.default_rng(0).standard_normal((200, 12))) * (np.random.default_rng(1).random((200, 12)) < 0.3)
    dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
    vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    query = np.array([0.6, 0.8])
    for widespread in (0, 3, 12):
        index = toxicity.build_index(vectors, 12, np.zeros(200, int), np.ones(200), list(range(200)), size=32,
                                     widespread=widespread)
        found, cosine = index.nearest(np.array([2, 5]), query, 10, first=1)
        assert np.allclose(cosine, np.sort(dense[:, [2, 5]] @ query)[::-1][:10])
        assert np.allclose(cosine, [dense[index.members[i][0], [2, 5]] @ query for i in found])


def test_toxicity_sees_all_words(spark):
    """A copy of a toxic example is found though no other text has its words."""
    draw = random.Random(4)
    rows = [(i, " ".join(f"w{draw.randrange(500)}" for _ in range(40)), int(i % 5 == 0)) for i in range(300)]
    rare = " ".join(f"rare{i}" for i in range(20))  # made up for this test
    table = spark.createDataFrame(rows + [(300, rare, 1), (301, rare, None), (302, rare + " and" * 3 + " more", None)],
                                  "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(table, table.select("doc_id", "toxic"))
    found = {r.doc_id: r.evidence for r in toxicity.score_toxicity(table.where("doc_id > 300"), model).collect()}
    assert found[301][0].doc_id == found[302][0].doc_id == 300
    assert found[301][0].cosine > 1 - 1e-6 and 0.5 < found[302][0].cosine < 0.999


def test_url_rules_and_host_list(spark):
    urls = ["http://A.Example.org/es/1?q", "https://x.org/", "ftp://casino-win.net/a", "http://ok.net", None, "no scheme",
            "http://b.com/de/x", "http://b.com/fr#x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    hosts = url_filter.with_url_parts(pages).select("host").distinct()
    rules = [url_filter.Rule("org/", "allow"), url_filter.Rule("example.org/es/", "block"), url_filter.Rule("com/de/", "block")]
    rows = url_filter.judge_urls(pages, rules, url_filter.listed_hosts(hosts, ["casino"])).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("x.org", "/", "org/", "allow"),
        ("casino-win.net", "/a", None, "block"), ("ok.net", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("b.com", "/de/x", "com/de/", "block"), ("b.com", "/fr", None, "allow")]
    keys = spark.range(3000).select(F.col("id").cast("string").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    cascade = url_filter.build_cascade(keys.repartition(2))
    assert keys.where(cascade.contains("key") != F.col("listed")).count() == 0


def test_archives_round_trip(spark):
    html = [(1, "http://a/ü b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""), (None, "http://e", "x")]
    rows = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(html, "page_id long, url string, html string")).collect()}
    assert [(rows[i].record_type, rows[i].refers_to) for i in (1, 2, 3, 4, None)] == [
        ("revisit", 2), ("response", None), ("revisit", 4), ("response", None), ("response", None)]
    assert rows[1].payload_bytes == len("<p>é</p>".encode()) and rows[1].payload_digest == warc.digest("<p>é</p>".encode())
    member = warc.record(1, "http://a", b"text", None, False, "2025-01-01T00:00:00Z")
    broken = gzip.compress(gzip.decompress(member).replace(b"text", b"tixt"))  # corrupted for this test
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(member + broken)))


def test_language_model_learns_order():
    draw = np.random.default_rng(0)
    texts = [np.tile([5, 9, 7], 40)[draw.integers(3):] for _ in range(30)]
    context, target = attention_lm.text_windows(texts[0])
    assert (target[target >= 0] == [*texts[0], attention_lm.END]).all() and context.shape[1] == attention_lm.WINDOW
    kind = np.minimum(np.arange(attention_lm.VOCABULARY), 10)
    line = np.concatenate(texts).astype(np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(line, attention_lm.WINDOW + 1)
    start = attention_lm.Attention.initial(np.ones(attention_lm.CLASSES))
    model = attention_lm.LanguageModel(attention_lm.train_attention(start, kind[windows[:, :-1]], kind[windows[:, 1:]], 80),
                                       kind, kind, np.zeros(attention_lm.VOCABULARY))
    assert model.id_logs(texts[:1])[1:-1].mean() > -0.3


def test_parts_of_repeated_rows_are_summed():
    rows = np.array([[2, 0, 2], [2, 3, 0]])
    parts = np.arange(12.0).reshape(2, 3, 2)
    found, plain = np.ones((5, 2)), np.ones((5, 2))
    attention_lm.add_by_row(found, rows, parts)
    np.add.at(plain, rows, parts)
    assert (found == plain).all()


def test_smaller_batches_do_not_outlast_a_write(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = spark.range(0, 100, 1, 1).mapInArrow(
        lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches), "n long")
    assert {r.n for r in stored(sizes, "batch-sizes", 20).collect()} == {20}
    assert spark.conf.get(name) == before


def test_every_text_trains_attention_along_its_whole_length():
    for length in (0, 1, 23, 24, 500, 40_000):
        ids = np.arange(length, dtype=np.uint16)
        windows = attention_lm.training_windows(ids)
        possible = -(-(length + 1) // attention_lm.STRIDE)
        assert len(windows) == possible
        rounds = [w for r in range(attention_lm.ROUNDS) for w in attention_lm.round_windows(ids, r).tolist()]
        assert sorted(rounds) == sorted(windows.tolist())  # each window trains in one round
        assert {i for w in windows.tolist() for i in w[1:]} == {*ids.tolist(), attention_lm.END}  # every id is learned
        line = [attention_lm.END] * (attention_lm.WINDOW + 1) + ids.tolist() + [attention_lm.END] * (attention_lm.WINDOW + 1)
        pieces = {tuple(line[i:i + attention_lm.WINDOW + 1]) for i in range(len(line) - attention_lm.WINDOW)}
        assert all(tuple(w) in pieces for w in windows.tolist())
    assert windows.max(where=windows < attention_lm.END, initial=0) > 40_000 - attention_lm.STRIDE


def test_baseline_matches_plain_version(docs):
    """Word counts and baseline scores against counting in memory."""
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in docs.collect()}  # None: the end
    known = Counter(word for doc_id, words in texts.items() if doc_id % 4 for word in words)
    total = sum(known.values())
    for r in attention_lm.score_texts(docs, F.col("doc_id") % 4 != 0, packing.default_tokenizer()).collect():
        words = texts[r.doc_id]
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_likelihood_counts_every_training_word(docs):
    """Words looked up by a join weigh like those of the broadcast table."""
    learn, tokenizer = F.col("doc_id") % 4 != 0, packing.default_tokenizer()
    few, all_ = ({r.doc_id: r for r in attention_lm.score_texts(docs, learn, tokenizer, known_words=n).collect()}
                 for n in (10, 200_000))
    for doc_id, r in all_.items():
        assert few[doc_id].n_known == r.n_known
        assert few[doc_id].base_score == pytest.approx(r.base_score) and few[doc_id].score == pytest.approx(r.score, rel=1e-4)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert packing.pack_documents(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert substrings.remove_repeated_passages(none).count() == 0
    assert syncmers.compare_edited(none).count() == 0
    assert quality.judge_quality(none, labels).count() == 0
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity(none, labels)).count() == 0
    assert attention_lm.score_texts(none, F.lit(True), packing.default_tokenizer()).count() == 0
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_repeated_and_null_ids(odd):
    assert packing.pack_documents(odd).count() == 5
    assert simhash.near_duplicate_groups(odd).count() == 5
    assert syncmers.compare_edited(odd).count() == 5
    scored = attention_lm.score_texts(odd, F.col("doc_id") == 1, packing.default_tokenizer()).collect()
    assert len(scored) == 5 and all(r.train_tokens == 11 for r in scored)


