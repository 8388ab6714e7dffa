"""Corpus operators against brute force on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillstream.llm import (decontamination, exact_dedup, lm_scoring, order_minhash, source_mixing, substring_dedup,
                            suffix_dedup, token_counts, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, result string, row string"
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
VISIBLE = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, null, empty and long texts, repeated rows; made up for the test."""
    rng = random.Random(3)
    base, passage = made_up(rng, 300), made_up(rng, 70)
    texts = [base, base.translate({i: i - 32 for i in range(97, 123)}), base, None, "", "  \n", "word", passage, made_up(rng, 5000) + " " + passage]
    texts += [made_up(rng, 40) + " " + passage + "\n" + made_up(rng, 30) for _ in range(12)]
    for k in range(8):
        words = base.split(" ")
        words[20 + 30 * k] = "changed"
        texts.append(" ".join(words))
    texts += [made_up(rng, 60) for _ in range(10)] + ["aaaa " * 200, "aaaa " * 150]
    found = [(i, t, "en", None if i % 7 == 0 else f"s{i % 4}", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return found + [found[0], found[9]]


@pytest.fixture
def docs(spark, rows):
    """Several rows to a batch and several partitions, so that all exchanges are used."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    yield spark.createDataFrame(rows, SCHEMA).repartition(4)
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text: str | None) -> str:
    return (text or "").translate({i: i + 32 for i in range(65, 91)})


def cut(rows: list[tuple], split, join) -> dict:
    first: dict = {}
    for doc, text, *_ in rows:
        units = split(text or "")
        for k in range(len(units) - 49):
            window = tuple(units[k:k + 50])
            first[window] = min(doc, first.get(window, doc))
    found = {}
    for doc, text, *_ in rows:
        units = split(text or "")
        gone = [False] * len(units)
        for k in range(len(units) - 49):
            if first[tuple(units[k:k + 50])] < doc:
                gone[k:k + 50] = [True] * 50
        kept = join([u for u, g in zip(units, gone) if not g])
        found[doc] = (len(units), sum(gone), hashlib.sha256(kept).hexdigest())
    return found


@pytest.mark.parametrize("operator, split, join", [
    (substring_dedup.drop_repeated_passages, VISIBLE.findall, lambda w: " ".join(w).encode()),
    (suffix_dedup.drop_repeated_strings, lambda t: t.encode(), bytes)])
def test_repeats_are_removed_exactly(docs, empty, rows, operator, split, join):
    want = cut(rows, split, join)
    got = operator(docs).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_units, r.n_removed, r.kept_sha256) for r in got} == want
    assert any(v[1] for v in want.values())
    assert operator(empty).collect() == []


def test_exact_duplicates(docs, empty, rows):
    groups: dict = {}
    for doc, text, *_ in rows:
        groups.setdefault(lowered(text), []).append(doc)
    want = sorted((d, max(ids), len(ids), d == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for d in ids)
    assert sorted(tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()) == want
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())
    assert exact_dedup.duplicate_groups(empty).collect() == []


def test_near_duplicates(docs, empty, rows):
    classes = {r.row.doc_id: r.class_id for r in order_minhash.near_duplicate_classes(docs).select("row", "class_id").collect()}
    near = {i for i, t, *_ in rows if t and "changed" in t} | {0, 1, 2}
    assert {classes[i] for i in near} == {0}
    alone = {i for i, t, *_ in rows if i not in near and t is not None and len(t) < 400 and "aaaa" not in t and i != 7}
    assert all(classes[i] == i for i in alone)
    assert order_minhash.near_duplicate_classes(empty).collect() == []
    a = np.arange(1, 101, dtype=np.uint64)
    assert order_minhash.aligned_similarity(a, a) == 1
    assert order_minhash.aligned_similarity(a, np.roll(a, 50)) == 0  # the same k-mers in another order


def test_near_duplicates_of_a_text_that_repeats_a_line(spark):
    rng = random.Random(4)
    line, rest = made_up(rng, 10), made_up(rng, 200)  # made up for the test
    found = order_minhash.near_duplicate_classes(spark.createDataFrame([(1, f"{line} {rest} {line}"), (2, f"{line} {rest}")], "doc_id long, text string"))
    assert [(r.class_id, r.class_size) for r in found.collect()] == [(1, 2)] * 2


def test_copies_that_only_resemble_their_original_share_its_class(spark):
    rng = random.Random(6)
    words = made_up(rng, 300).split(" ")
    texts = [" ".join(words)]
    for n in range(200):  # made up for the test: 6 words changed, so 0.82 to the original and about 0.67 to each other
        places = rng.sample(range(5, 295, 10), 6)
        texts.append(" ".join(f"changed{n}" if i in places else w for i, w in enumerate(words)))
    found = order_minhash.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert found.groupBy("class_id").count().collect() == [(0, 201)]


def test_near_copies_are_dropped_by_document_not_by_id_alone(spark):
    rng = random.Random(5)
    a, b, c, d = (made_up(rng, 200) for _ in range(4))  # made up for the test
    rows = [(1, a), (None, a + " end"), (None, b), (None, c), (None, c + " end"), (7, a + " more"), (7, d), (None, None)]
    kept = [tuple(r) for r in order_minhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    first = min(c, c + " end", key=lambda t: hashlib.sha256(t.encode()).digest())
    assert sorted(kept, key=str) == sorted([(1, a), (None, b), (None, first), (7, d), (None, None)], key=str)


def test_benchmark_matches(spark, docs, empty, rows):
    long_item = " ".join(LETTERS.findall(rows[7][1])[5:40]).upper()
    items = [("b", long_item), ("a", "Word!"), ("c", None), (None, "absent entirely"), ("d", long_item)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for block in (decontamination.BLOCK_CHARS, 100):
        for r in decontamination.benchmark_matches(docs, benchmark, block_chars=block).collect():
            words = LETTERS.findall(lowered(r.row.text))
            hit, found = set(), set()
            for name, text in items:
                item = LETTERS.findall(lowered(text))
                n = min(13, len(item))
                for k in range(len(item) - n + 1 if n else 0):
                    for p in range(len(words) - n + 1):
                        if words[p:p + n] == item[k:k + n]:
                            hit.update(range(p, p + n))
                            found.add(name)
            assert (r.n_words, r.n_hit, r.n_items) == (len(words), len(hit), len(found))
            assert r.items_sha256 == hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
            assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert decontamination.benchmark_matches(empty, benchmark).collect() == []
    assert not any(r.contaminated for r in decontamination.benchmark_matches(docs, benchmark.limit(0)).collect())


def test_source_mix(docs, empty, rows):
    mix = source_mixing.curriculum(docs).select("row.source", "size", "source_size", "target", "taken", "positions").collect()
    assert len(mix) == len(rows)
    assert sorted(r["size"] for r in mix) == sorted(len(VISIBLE.findall(t or "")) for _, t, *_ in rows)
    assert all(r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in mix)
    by_source = {r.source: r for r in mix}
    for source, one in by_source.items():
        assert abs(sum(r.taken for r in mix if r.source == source) - one.target) <= 0.5
        assert one.target <= 3 * one.source_size + 1e-6
    assert abs(sum(r.target for r in by_source.values()) - sum(r["size"] for r in mix)) < 1e-6
    assert source_mixing.curriculum(empty).collect() == []


def test_url_verdicts(spark):
    urls = {
        "https://X.Example.ORG/es/1?q": ("x.example.org", "/es/1", "example.org/es/", "block"), "http://a.org/es/": ("a.org", "/es/", "org/", "allow"),
        "http://shop.com/de/1": ("shop.com", "/de/1", "com/de/", "block"), "http://cheap-pills.net": ("cheap-pills.net", "", None, "block"),
        "http://a.net/free-bonus": ("a.net", "/free-bonus", None, "block"), "http://a.net/free": ("a.net", "/free", None, "allow"),
        "http://a.net/freedom/bonusline": ("a.net", "/freedom/bonusline", None, "allow"), "no address": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    assert [tuple(r)[1:] for r in sorted(url_filter.judge_urls(pages).collect())] == list(urls.values())
    own = url_filter.judge_urls(pages, rules=(), strict=("free",), soft=("a", "net", "bonus"), soft_hits=3).collect()
    assert {r.page_id for r in own if r.verdict == "block"} == {4, 5}


def test_token_counts_share_prefixes(docs, empty):
    scores = {"a": -3.0, "b": -3.0, "ab": -4.0, "abc": -4.5, "▁": -2.0, "▁ab": -5.0, "c": -3.5}

    def best(word: str) -> tuple[float, int]:
        options = [(scores[word[:k]] + best(word[k:])[0], 1 + best(word[k:])[1]) for k in range(1, len(word) + 1) if word[:k] in scores]
        return max(options) if options else (0.0, 0)

    words = {"▁abc", "▁ab", "▁abab", "abcabc", "cab"}
    assert token_counts.terminal_counts(words, scores, 3, -50.0) == {w: best(w)[1] for w in words}
    assert token_counts.terminal_counts({"é"}, scores, 3, -50.0) == {"é": 2}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for r in token_counts.count_tokens(docs, path).collect():
        assert (r.result.n_tokens > 0) == bool(r.row.text) and r.result.n_tokens >= r.result.n_pretokens
    assert token_counts.count_tokens(empty, path).collect() == []


def test_fluency_prefers_corpus_order(spark, empty):
    rng = random.Random(1)
    lines = ["the cat sat on a mat and the dog ran to a park"] * 400  # made-up corpus
    shuffled = lines[0].split()
    rng.shuffle(shuffled)
    docs = spark.createDataFrame([(i, " ".join(lines)) for i in range(6)] + [(6, lines[0]), (7, " ".join(shuffled)), (8, None)], "doc_id long, text string")
    found = {r.row.doc_id: r.result for r in lm_scoring.score_documents(docs).collect()}
    assert found[6].mean_log_likelihood > found[7].mean_log_likelihood
    assert (found[8].n_words, found[8].log_likelihood, found[8].mean_log_likelihood) == (0, 0.0, None)
    assert lm_scoring.score_documents(empty).collect() == []


def test_toxicity_on_held_out_documents(spark, empty):
    rng = random.Random(2)
    bad = ["nastyword", "vileword"]  # made-up insults
    rows = [(i, made_up(rng, 50) + (" " + rng.choice(bad) if i % 4 == 0 else "")) for i in range(400)] + [(400, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(200)] + [(None, 1, 1), (3, None, 1)], "doc_id long, quality int, toxic int")
    found = {r.row.doc_id: r.result.toxic >= 0.5 for r in toxicity.score_toxicity(docs, labels).collect()}
    assert sum(found[i] == (i % 4 == 0) for i in range(200, 400)) >= 195
    once, again = ({r.row.doc_id: r.result.toxic for r in toxicity.score_toxicity(docs.repartition(n), labels).collect()} for n in (1, 7))
    assert once == again
    assert toxicity.score_toxicity(empty, labels).collect() == []
    assert not any(r.result.toxic >= 0.5 for r in toxicity.score_toxicity(docs, labels.limit(0)).collect())


def test_pipeline_keeps_columns_and_clean_documents(spark, tmp_path, docs, rows):
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", " ".join(rows[7][1].split()[:30]))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == [*docs.columns, "training"]
    kept = {r.doc_id for r in found.select(F.col("doc_id")).collect()}
    assert 7 not in kept and len(kept & {0, 1, 2}) <= 1


def test_pipeline_returns_training_order(spark, tmp_path):
    rng = random.Random(8)
    rows = [(i, made_up(rng, rng.randint(5, 60)), f"s{i % 3}", "taken name") for i in range(600)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, source string, training string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that the last stage has several files
    try:
        found = corpus_pipeline.run(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    positions = [r.training_.position for r in found]
    assert len(found) > 500 and positions == sorted(positions) and {r.training for r in found} == {"taken name"}
