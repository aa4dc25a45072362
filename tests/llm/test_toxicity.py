"""Toxicity on made-up texts: the insult is an invented word."""

import random

import pytest

from mercator.llm import toxicity
from mercator.llm.queries import toxic_documents

PLAIN = ["lorem", "ipsum", "dolor", "amet", "sedan", "tempor", "magna", "velit"]


def _document(rng, bad):
    parts = [" ".join(rng.choices(PLAIN, k=8)) for _ in range(rng.randint(2, 12))]
    if bad:
        place = rng.randrange(len(parts))
        parts[place] += rng.choice([" zorgle", " krumpadu", " krumpasi"])
    return ". ".join(parts) + "."


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(i, _document(rng, i % 4 == 0)) for i in range(400)]
    documents = spark.createDataFrame([*rows, (None, "x"), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 4 == 0)) for i, _ in rows), (None, 1), (900, 0), (901, 1), (1, None)], "doc_id long, toxic int")
    return toxicity.train_toxicity_model(toxicity.training_sample(documents, labels, per_label=80))


def test_unseen_documents_and_their_sentences(spark, model):
    rng = random.Random(9)
    texts = [_document(rng, i % 2) for i in range(100)] + ["lorem ipsum. " * 3000, "lorem ipsum. " * 3000 + "you krumpazu. amet", "lorem " * 99 + "zorgle"]
    documents = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    for row in toxicity.score_toxicity(documents, model).collect():
        bad = "zorgle" in row.text or "krumpa" in row.text
        assert (row.toxicity.score >= 0.7) == bad and row["score"] == 0.5
        found = [row.text[s.begin : s.end] for s in row.toxicity.sentences]
        assert len(found) == bad and all("zorgle" in s or "krumpa" in s for s in found)


def test_texts_without_words(spark, model):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "?! 12.")], "doc_id long, text string")
    for row in toxicity.score_toxicity(documents, model).collect():
        assert row.toxicity.score < 0.02 and row.toxicity.sentences == []
    assert toxicity.score_toxicity(documents.limit(0), model).count() == 0


def test_without_both_labels_nothing_is_toxic(spark):
    sample = spark.createDataFrame([("zorgle", 1, 1.0)], "text string, toxic int, weight double")
    model = toxicity.train_toxicity_model(sample)
    found = toxicity.score_toxicity(sample, model).first()
    assert 0 <= found.toxicity.score < 0.02
    assert "score" in toxicity.score_toxicity(sample, model, name="weight").first().weight


def test_held_out_documents(spark, data_root):
    found = toxic_documents(spark, f"{data_root}/sf0.1").join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id").toPandas()
    tested = found[found["held_out"]]
    toxic, predicted = tested["toxic"] == 1, tested["predicted"] == 1
    # Some toxic labels stand on texts without any sign of it.
    assert predicted[toxic].mean() > 0.8 and predicted[~toxic].mean() < 0.01
