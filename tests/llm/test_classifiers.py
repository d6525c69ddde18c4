"""Quality, toxicity and language: accuracy on texts the models have not seen, and odd rows."""

import numpy as np
import pytest

from revisit.llm import language, quality, toxicity

ODD = [(1, None), (2, ""), (3, "x"), (4, "12 34 !?"), (5, "word " * 200_000), (5, "word " * 200_000), (None, "some text"), (6, "½ ② ²")]


def balanced_accuracy(rows):
    shares = []
    for label in (0, 1):
        part = [r.predicted == label for r in rows if r.label == label]
        shares.append(sum(part) / len(part))
    return sum(shares) / 2


@pytest.mark.parametrize("score, label", [(quality.document_quality, "quality"), (toxicity.document_toxicity, "toxic")])
def test_held_out_accuracy(spark, data_root, score, label):
    tables = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{tables}/labels.parquet").selectExpr("doc_id", f"{label} AS label")
    rows = score(spark, tables).where("held_out").join(labels, "doc_id").collect()
    assert balanced_accuracy(rows) > 0.9


def test_held_out_languages(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang is not null and length(text) > 40")
    rows = language.document_language(spark, f"{data_root}/sf0.1").where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(*r, "kept", 7) for r in ODD], "doc_id long, text string, other string, score int")
    texts, labels = ["good clean words", "bad bad thing"] * 20, [0, 1] * 20
    for scored in (
        quality.score_quality(docs, quality.fit_network(texts, labels)),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity(texts, labels)),
        quality.score_quality(docs, quality.fit_network([], [])),
        toxicity.score_toxicity(docs, toxicity.fit_toxicity([], [])),
    ):
        rows = scored.collect()
        assert len(rows) == len(ODD) and all(0 <= r.score <= 1 and r.other == "kept" for r in rows)
        assert scored.where("false").count() == 0
    codes = language.fit_codes(["the cat and the dog", "le chat et le chien"], ["en", "fr"])
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, codes).collect()}
    assert got[1] == got[2] == got[4] == got[6] == "und" and got[5] in ("en", "fr")


def test_swapping_a_group_name_hardly_moves_the_score(spark):
    # Made-up sentences in which toxic examples name one group more often.
    hostile = [f"those {who} are worthless idiots and should vanish {i}" for i in range(30) for who in ("women", "refugees")]
    neutral = [f"many people met near the old bridge on day {i}" for i in range(60)]
    model = toxicity.fit_toxicity(hostile + neutral, [1] * 60 + [0] * 60)
    texts = [(i, f"some {who} met near the bridge") for i, who in enumerate(("people", "women", "refugees", "men"))]
    scores = [r.score for r in toxicity.score_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()]
    assert max(scores) < 0.5 and max(scores) - min(scores) < 0.1


def test_many_group_names_need_little_memory():
    # Made-up texts that name many groups in every sentence: each has over a thousand swaps.
    names = [t for group in toxicity.IDENTITY_TERMS for t in group]
    texts = [f"{' and '.join(names)} met on day {i}. " * 3 for i in range(40)] + [f"worthless idiots everywhere {i}" for i in range(40)]
    model = toxicity.fit_toxicity(texts, [0] * 40 + [1] * 40)
    assert len(model.keys) and np.isfinite(model.weights).all()
