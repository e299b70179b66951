"""Each stage of the corpus pipeline, and the whole run, on small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns named like those that stages add themselves.
MORE = ["row_key", "quality_score", "place", "component_id"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(2000)]

    def prose(n):
        return " ".join(rng.choices(words, k=n)).capitalize() + "."

    good = [prose(rng.randint(80, 200)) for _ in range(60)]
    junk = [" ".join(rng.choices(["BUY", "$$$", "click", "!!!", "###"], k=100)) for _ in range(60)]
    item = prose(40)
    texts = good + junk + [good[0], good[1] + " more", f"{prose(60)} {item} {prose(60)}", f"{prose(90)} Write to ann.example@example.org soon.", None, ""]
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in enumerate(texts)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def run_stage(spark, folder, name, only=None):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for k, c in enumerate(MORE):
        docs = docs.withColumn(c, docs.doc_id * 10 + k)
    docs = docs if only is None else docs.where(only)
    kept = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name != "packing":
        assert kept.columns == docs.columns
        assert all(r[c] == r.doc_id * 10 + k for r in kept.collect() for k, c in enumerate(MORE))
    return kept


def test_quality_stage_drops_junk(spark, tables):
    kept = {r.doc_id for r in run_stage(spark, tables, "quality classifier", "length(text) > 0").collect()}
    assert len(kept & set(range(60))) >= 58 and len(kept & set(range(60, 120))) <= 2


def test_one_document_of_each_group_stays(spark, tables):
    kept = sorted(r.doc_id for r in run_stage(spark, tables, "n-gram Jaccard join", "doc_id not between 60 and 119").collect())
    assert kept == [*range(60), 122, 123, 124, 125]


def test_documents_with_a_benchmark_item_go(spark, tables):
    kept = {r.doc_id for r in run_stage(spark, tables, "benchmark decontamination").collect()}
    assert kept == set(range(126)) - {122}


def test_personal_data_is_replaced_and_lengths_follow(spark, tables):
    rows = {r.doc_id: r for r in run_stage(spark, tables, "personal data").collect()}
    assert "[EMAIL]" in rows[123].text and "example.org" not in rows[123].text
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows.values())


def test_a_missing_text_keeps_its_length(spark, tables):
    docs = spark.createDataFrame([(1, None, "en", "made-up", 0)], DOCS)
    assert corpus_pipeline.redact_personal_data(spark, docs, tables).first().n_chars == 0


def test_whole_run_packs_what_is_left(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    packed = {r.doc_id for r in pieces}
    assert packed.isdisjoint({120, 121, 122}) and len(packed & set(range(60))) >= 58
    assert sum(r.length for r in pieces) == sum({r.doc_id: r.doc_tokens for r in pieces}.values())


def test_empty_tables(spark, tmp_path):
    for name, schema in (("documents", DOCS), ("labels", "doc_id long, quality int, toxic int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
