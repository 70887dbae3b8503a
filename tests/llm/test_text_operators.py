"""The text operators against brute force and exact round trips, on small made-up rows that
include missing, empty, repeated and very short texts and columns with clashing names."""

from __future__ import annotations

import hashlib
import os
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from estatelake.llm import (decontamination, html_text, mixing, quality, repeated_passages, simhash, sketches,
                            token_files, toxicity, warc)
from estatelake.llm.labelled_pages import labelled_pages

WORDS = [f"w{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def documents(spark):
    shared = prose(99, 120)
    texts = [prose(1, 200), prose(1, 200), prose(2, 150) + " " + shared, shared + " " + prose(3, 40), None, "", " \n",
             "one", "ab " * 300, prose(4, 3000)]
    rows = [(i, text, "x", None if i % 4 == 0 else f"s{i % 3}") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[2], (None, prose(5, 60), "x", "s1")],
                                 "doc_id long, text string, label string, source string")


def test_simhash_groups(documents):
    rows = simhash.near_duplicate_groups(documents).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == documents.count()
    assert by_id[0].fingerprint == by_id[1].fingerprint and by_id[1].component_id == 0
    assert {by_id[i].component_id for i in (4, 5, 6)} == {4} and by_id[4].fingerprint == 0
    assert by_id[7].fingerprint % (1 << 64) == xxh64_intdigest(b"one", 42)


def test_bit_sliced_links_match_all_pairs():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 12)
    values = np.unique([b ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (12, 2))])
    a, b = simhash.link_runs(np.zeros(len(values), np.int64), values, 2)
    assert all((int(x) ^ int(y)).bit_count() <= 2 for x, y in zip(a, b))

    def groups(pairs):
        group = {int(v): int(v) for v in values}
        for x, y in pairs:
            old, new = group[int(x)], group[int(y)]
            group = {k: new if g == old else g for k, g in group.items()}
        return Counter(Counter(group.values()).values())

    every = [(x, y) for x in values for y in values if x < y and (int(x) ^ int(y)).bit_count() <= 2]
    assert groups(zip(a, b)) == groups(every)


def test_mix_meets_targets_and_repeats_at_most_three_times(spark):
    sizes = [(i, "abc"[i % 3] if i % 7 else None, int(n)) for i, n in
             enumerate(np.random.default_rng(1).integers(0, 400, 80))]
    docs = spark.createDataFrame([*sizes, sizes[1]], "doc_id long, source string, size long")
    rows = mixing.taken_words(docs, block_words=64).collect()
    assert len(rows) == 81 and all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(sum(r.size for r in rows))


def test_repeated_strings_match_brute_force(documents):
    n = repeated_passages.LENGTH
    rows = documents.select("doc_id", "text").collect()
    texts = [(r.text or "").encode() for r in rows]
    seen = Counter(t[i:i + n] for t in texts for i in range(len(t) - n + 1))
    expected = []
    for r, t in zip(rows, texts):
        covered = {j for i in range(len(t) - n + 1) if seen[t[i:i + n]] > 1 for j in range(i, i + n)}
        expected.append((r.doc_id, len(t), len(covered), bytes(c for i, c in enumerate(t) if i not in covered)))
    for crowded in (repeated_passages.CROWDED, 1):
        found = [(r.doc_id, r.n_bytes, r.n_removed, bytes(r.kept))
                 for r in repeated_passages.remove_repeated(documents, crowded).collect()]
        assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_benchmark_windows_in_documents(spark, documents):
    inside = " ".join(prose(4, 3000).split()[100:115])
    benchmark = spark.createDataFrame([("a", inside), ("b", "ONE"), ("c", None), ("d", prose(77, 30))],
                                      "item_id string, text string")
    rows = {r.key.doc_id: r for r in decontamination.contamination(documents, benchmark).collect()}
    assert (rows[9].n_hit, rows[9].items) == (15, ["a"])
    assert (rows[7].n_hit, rows[7].items) == (1, ["b"])
    assert sum(r.n_hit > 0 for r in rows.values()) == 2 and rows[4].n_words == 0


def test_sketches_of_equal_texts_are_equal(documents):
    kept = documents.where("doc_id < 7").select("doc_id", sketches.sketch(F.coalesce("text", F.lit(""))).alias("s"))
    found = {r.doc_id: r.s for r in kept.collect()}
    assert found[0] == found[1] and found[0] and found[4] == found[5] == found[6] == []
    follow = {r.doc_id: r for r in sketches.with_next(documents).collect()}
    assert follow[1].next_start == follow[0].text[:len(follow[1].text) // 2]


def test_likeness_of_short_texts(spark):
    def shingles(text):
        words = text.split()
        return {tuple(words[i:i + sketches.SHINGLE_WORDS]) for i in range(len(words) - sketches.SHINGLE_WORDS + 1)}

    texts = [(a := prose(i, 40), " ".join(a.split()[:25]) + " " + prose(1000 + i, 15)) for i in range(300)]
    rows = spark.createDataFrame(texts, "a string, b string").select(
        "a", "b", sketches.resemblance(sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))).alias("found")).collect()
    off = [abs(r.found - len(shingles(r.a) & shingles(r.b)) / len(shingles(r.a) | shingles(r.b))) for r in rows]
    assert np.mean(off) < 0.1 and all(r.found > 0 for r in rows)


def test_edited_texts_and_likeness(spark, tmp_path):
    """The whole job against plain Python: the next document, the edited text and both likenesses."""
    texts = {1: prose(1, 60), 2: prose(1, 60), 3: None, 5: prose(2, 90) + " é€😀", 9: "one", 12: prose(3, 41)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in sketches.document_fingerprints(spark, str(tmp_path)).collect()}
    ids = sorted(texts, reverse=True)
    for doc, following in zip(ids, ids[1:] + ids[:1]):
        text, half = texts[doc] or "", len(texts[doc] or "") // 2
        edited = text[:len(text) - half] + (texts[following] or "")[:half]
        assert (rows[doc].n_chars, rows[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        hashes, other = ({f[i:i + 16] for i in range(0, len(f), 16)}
                         for f in (rows[doc].fingerprint, rows[following].fingerprint))
        assert rows[doc].near_next == (len(hashes & other) / len(hashes | other) if hashes | other else 1)
    assert rows[2].near_next == 1 and rows[2].fingerprint == rows[1].fingerprint


def test_long_tokens_and_deep_pages_take_linear_time():
    mixed = "".join(np.random.default_rng(6).choice(list("abc123+"), 1_000_000))
    started = time.perf_counter()
    assert toxicity.disguised(f"x id10t\t{mixed} m0ron", [])[::2] == ["idiot", "moron"]
    assert len(toxicity.text_features(mixed, {})) == 14
    page = html_text.parse_page("<div>a" * 50_000 + "</section>" * 50_000 + "</div>b" * 50_000)
    assert sum(text is not None for text in page.text) == 100_000
    assert time.perf_counter() - started < 60              # quadratic work takes far longer


def test_token_files_round_trip(spark, documents, tmp_path):
    path, tokenizer = str(tmp_path / "tokens"), token_files.tokenizer_text()
    token_files.write_token_files(documents, path, tokenizer)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    plain = token_files.Tokenizer.from_str(tokenizer)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert len(rows) == documents.count() and [r.doc_id for r in rows][:3] == [None, 0, 1]
    at = 0
    for r in rows:
        ids = [*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 0]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (at, ids)
        at += len(ids)


def test_chunks_are_encoded_as_the_whole_text_is():
    tokenizer = token_files.tokenizer_text()
    plain, encoder = token_files.Tokenizer.from_str(tokenizer), token_files.ChunkEncoder(tokenizer)
    words = ["the", "Été", "straße,", "x.\ny", "a\n\nb", "\n", "", "don't", "'s", "it's.", "привет!", "日本語", "ʰa", "e\u0301t",
             "42,", "a1", "...", "\tz", "q\r\nw", "\u00a0n", "\x1cs", "<|endoftext|>", "a.\n'll", "😀", "ªº", "b\n"]
    rng = np.random.default_rng(8)
    for n in (1, 2, 3, 40) * 100:
        text = " ".join(rng.choice(words, n))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "u", "<p>x"), (2, None, "<p>x"), (3, "u v", None), (4, "w", "WARC/1.1\r\n\r\n" + "é" * 60_000)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([*pages, pages[3]], "page_id long, uri string, payload string"), path)
    rows = warc.read_archives(spark, path).collect()
    found = Counter((int(r.record_id.split(":")[2]), r.type, None if r.payload is None else bytes(r.payload)) for r in rows)
    long = pages[3][2].encode()
    assert found == {(1, "revisit", None): 1, (2, "response", b"<p>x"): 1, (3, "response", b""): 1,
                     (4, "response", long): 2} and all(r.intact for r in rows)
    assert warc.joined_segments([(1, b"a"), (3, b"c")], 2) is None


def test_main_text_of_unseen_pages():
    model = html_text.fit_page_model(labelled_pages())
    right = []
    for source in labelled_pages(100, seed=3):
        page = html_text.parse_page(source)
        right += [(odds >= 0) == bool(label) for text, odds, label in
                  zip(page.text, model.marginals(page), html_text.node_labels(page)) if text is not None]
    assert np.mean(right) > 0.93
    assert model.main_text(None) == model.main_text("") == ""
    page = "<nav><a href=x>Home</a></nav><article><h1>A &amp; B</h1><p>Some\n text here.</article><footer>(c)</footer>"
    assert model.main_text(page) == "A & B\nSome text here."


@pytest.mark.parametrize("inner, text", [
    ("One <svg viewBox='0 0 1 1'/> two.", "One two."),
    ("One <math/> two.", "One two."),
    ("One <svg><title/><desc>Made by hand</desc><path d='M0'/><text>label</text></svg> two.", "One label two."),
    ("One <svg><g> two.</p><p>Three.", "One two.\nThree."),
    ("One <svg><desc>two.</p><p>Three.", "One\nThree."),
    ("<svg-icon name=x></svg-icon>One two.", "One two."),
    ("<title-bar>One</title-bar> two.", "One\ntwo."),
    ("So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.", "So x=2 holds."),
    ("<script>if (a</b) '<p>'</script >One<style>p {}</style> two.", "One two."),
    ("One<template><p>{{name}}</p></template>", "One"),
    ("One <!--> two.", "One two."),
])
def test_text_after_embedded_elements_is_kept(inner, text):
    page = html_text.parse_page(f"<article><p>{inner}</p><p>The end.</p></article>")
    assert "\n".join(t for t in page.text if t is not None) == f"{text}\nThe end."


@pytest.mark.parametrize("operator, column", [(toxicity.toxic_documents, "toxic"), (quality.document_quality, "quality")])
def test_held_out_accuracy(spark, sf01, operator, column):
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).select("doc_id", column)
    rows = operator(spark, sf01).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r[column] for r in rows]) > 0.9
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.mark.parametrize("n", [0, 1, 2, 3000])
def test_deep_shallow_sort_orders_like_plain_sorting(n):
    random = np.random.default_rng(n)
    rows = random.integers(0, 2, (n, 40), np.uint8) * (np.arange(40) % 7 == 0).astype(np.uint8)   # many long common parts
    group = random.integers(-3, 3, n)
    order, common = repeated_passages.deep_shallow_sort(group, rows)
    keys = [(g, row.tobytes()) for g, row in zip(group.tolist(), rows)]
    found = [keys[i] for i in order]
    assert found == sorted(keys) and sorted(order.tolist()) == list(range(n))
    for (g, row), (h, other), length in zip(found, found[1:], common[1:]):
        assert length == (-1 if g != h else next((i for i in range(40) if row[i] != other[i]), 40))
