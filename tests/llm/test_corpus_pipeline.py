"""The corpus pipeline, stage by stage and as a whole."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from estatelake.llm.token_files import Tokenizer, tokenizer_text

WORDS = [f"w{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_copies_and_benchmark_passages_go(spark, tmp_path):
    texts = {1: prose(1, 80), 2: prose(1, 80), 3: prose(3, 80), 4: prose(4, 30) + " " + prose(9, 12), 5: None, 6: ""}
    docs = spark.createDataFrame([(i, text, "s", f"k{i}") for i, text in texts.items()],
                                 "doc_id long, text string, source string, key string")
    spark.createDataFrame([("a", prose(9, 12)), ("b", None)], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    one_each = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in one_each.collect()) == [1, 3, 4, 5]
    clean = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.key) for r in clean.collect()) == [(i, f"k{i}") for i in (1, 2, 3, 5, 6)]
    assert clean.columns == docs.columns
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_pipeline_keeps_clean_documents_and_encodes_them_whole(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    rows = corpus_pipeline.run(spark, sf001).orderBy("start").collect()
    kept = {r.doc_id for r in rows}
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    tokenizer, at = Tokenizer.from_str(tokenizer_text()), 0
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids) + 1)
        at += r.n_tokens
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    assert len(kept & toxic) <= 0.1 * len(toxic) and len(kept) > 0.3 * len(texts)
