"""Trained models: accuracy on documents whose labels they have not seen, and defined results for odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankforge.llm.jobs import quality_scores, toxicity_scores, url_verdicts
from rankforge.llm.quality import score_quality, train_quality_model
from rankforge.llm.toxicity import first_network, labelled_texts, score_toxicity, train_toxicity_model
from rankforge.llm.trees import fit_trees
from rankforge.llm.url_filter import judge_urls, label_by_host_words, train_url_model


@pytest.fixture(scope="module")
def larger_dir(small_dir):
    return small_dir.replace("sf0.001", "sf0.1")


def held_out(spark, folder: str, scores, column: str) -> np.ndarray:
    """(label, predicted, score) of the labelled documents that training left out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(column).alias("label"))
    rows = scores.where("held_out").join(labels, "doc_id").where("label is not null").select("label", "predicted", "score").collect()
    return np.array(rows, float).T


def test_toxicity_on_unseen_labels(spark, larger_dir):
    label, predicted, _ = held_out(spark, larger_dir, toxicity_scores(spark, larger_dir), "toxic")
    hits = (label * predicted).sum()
    assert hits / label.sum() >= 0.85 and hits / predicted.sum() >= 0.9  # some labels are wrong


def test_toxicity_cut_does_not_move_with_the_sample(spark):
    """Invented documents: a third of the toxic ones hold only a word that six times as many clean ones hold."""
    rows = [(k, "vile words" if k % 3 else "doubtful words", 1) for k in range(300)]
    rows += [(300 + k, "doubtful words" if k % 10 == 0 else f"kind words {k % 7}", 0) for k in range(6000)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    texts = spark.createDataFrame([(0, "vile words"), (1, "doubtful words"), (2, "kind words 3")], "doc_id bigint, text string")
    for sample in (300, 6000):
        model = train_toxicity_model(labelled.select("doc_id", "text"), labelled.select("doc_id", "label"), sample)
        assert {r.doc_id: r.score >= 0.5 for r in score_toxicity(texts, model).collect()} == {0: True, 1: False, 2: False}


def test_toxicity_learns_from_every_labelled_document(spark):
    """Invented documents: each of 40 vile words stands in a few of 8,000 toxic documents only, so any part of them misses some."""
    rows = [(k, f"vile{k % 40 if k < 400 else 40}x some words", 1) for k in range(8000)] + [(8000 + k, f"kind{k % 50}x some words", 0) for k in range(8000)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, label int")
    _, totals = first_network(labelled.select("text", "label"))
    assert totals.tolist() == [8000, 8000]
    model = train_toxicity_model(labelled.select("doc_id", "text"), labelled.select("doc_id", "label"))
    texts = spark.createDataFrame([(k, f"vile{k}x some words") for k in range(41)], "doc_id bigint, text string")
    assert all(r.score >= 0.5 for r in score_toxicity(texts, model).collect())


def test_quality_on_unseen_labels(spark, larger_dir):
    label, predicted, _ = held_out(spark, larger_dir, quality_scores(spark, larger_dir), "quality")
    assert predicted[label == 1].mean() >= 0.9 and predicted[label == 0].mean() <= 0.2


@pytest.mark.parametrize("train, score", [(train_toxicity_model, score_toxicity), (train_quality_model, score_quality)])
def test_odd_rows_and_labels(spark, odd_documents, no_documents, train, score):
    labels = spark.createDataFrame([(3, 1), (4, 0), (5, None), (7, 1), (None, 1), (99, 0)], "doc_id bigint, label int")
    for known in (labels, labels.where("label = 1"), labels.limit(0)):
        model = train(odd_documents, known)
        rows = score(odd_documents, model).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r.score <= 1 for r in rows)
        by_id = {r.doc_id: r.score for r in rows}
        assert by_id[0] == by_id[1] and by_id[5] == by_id[6]
    assert score(no_documents, model).count() == 0


def test_boosted_trees_learn_a_product_of_signs():
    x = np.random.default_rng(1).normal(size=(3000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    model = fit_trees(x[:2000], y[:2000])
    assert ((model.predict(x[2000:]) > 0.5) == y[2000:]).mean() > 0.93


def test_url_rules_and_odd_urls(spark):
    urls = {
        "https://Shop.Example.COM/en/a?b#c": ("shop.example.com", "/en/a", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://y.net/es/://z": ("y.net", "/es/://z", "net/es/", "block"),
        "http://y.net?/fr/": ("y.net", "", None, None),
        "no scheme.net/fr/": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(k, u, "extra") for k, u in enumerate(urls)], "page_id bigint, url string, rule string")
    model = train_url_model(label_by_host_words(pages))
    for row, want in zip(sorted(judge_urls(pages, model).collect()), urls.values()):
        assert (row.host, row.path, row.rule) == want[:3]
        assert row.verdict == want[3] or want[3] is None and row.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), model).count() == 0


def test_url_model_on_unseen_hosts(spark, larger_dir):
    pages = spark.read.parquet(f"{larger_dir}/pages.parquet")
    labelled = label_by_host_words(pages)
    seen = F.crc32(F.regexp_extract("url", "://([^/]*)", 1)) % 4 > 0
    judged = judge_urls(pages.where(~seen), train_url_model(labelled.where(seen)), rules=())
    rows = judged.join(pages, "page_id").join(labelled.distinct(), "url").select((F.col("verdict") == "block").cast("int"), "blocked").collect()
    predicted, label = np.array(rows, float).T
    assert (predicted == label).mean() >= 0.9
    assert url_verdicts(spark, larger_dir).count() == pages.count()


def test_texts_without_a_label_are_not_moved(spark):
    docs = spark.createDataFrame([(k, f"text {k}") for k in range(20)], "doc_id long, text string")
    known = spark.createDataFrame([(k, k % 2) for k in range(0, 20, 4)], "doc_id long, label int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = labelled_texts(docs, known)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        assert {r.text for r in rows.collect()} == {f"text {k}" for k in range(0, 20, 4)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
