"""Held-out accuracy of the trained models, and odd rows."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from chatpulse.llm import jobs, language, toxicity
from chatpulse.sources.tables import table_path


def test_languages_of_unseen_documents(spark, data_dir):
    docs = spark.read.parquet(table_path(f"{data_dir}/sf0.01", "documents")).select("doc_id", "lang")
    rows = jobs.document_languages(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").collect()
    unseen = [r for r in rows if r.held_out]
    assert len(unseen) > 250
    assert np.mean([r.lang_pred == r.lang for r in unseen]) > 0.96
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_a_language(spark, data_dir):
    docs = spark.read.parquet(table_path(f"{data_dir}/sf0.001", "documents"))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 ¡! 34"), (-4, "é")], "doc_id long, text string")
    both = docs.unionByName(odd, allowMissingColumns=True).withColumn("result", docs.lang)
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(both).filter("doc_id < 0").collect()}
    assert [found[-k] == language.UNKNOWN for k in (1, 2, 3, 4)] == [True, True, True, False]
    kept = language.keep_known_languages(both)
    assert kept.columns == both.columns
    assert kept.count() == docs.count() + 1


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.predict_languages(docs).first().lang_pred == language.UNKNOWN
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs, labels).first().predicted == 0
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


def test_toxicity_of_unseen_documents(spark, data_dir):
    labels = spark.read.parquet(table_path(f"{data_dir}/sf0.1", "labels"))
    rows = jobs.toxicity_scores(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").filter("held_out").collect()
    toxic, score = np.array([r.toxic == 1 for r in rows]), np.array([r.score for r in rows])
    rank = np.argsort(np.argsort(score))
    # In this table the German insults begin like words of every ninth harmless German text, and the
    # Spanish ones are rare, so no score can be near perfect.
    area = (rank[toxic].mean() - (toxic.sum() - 1) / 2) / (~toxic).sum()
    assert area > 0.85
    assert np.mean((score >= 0.5) == toxic) > 0.93


def test_disguised_insults(spark, data_dir):
    """Insults written with extra characters; the sentences are made up for the test."""
    texts = ["he is an idiot here", "he is an i.d.i.o.t here", "he is an i d i o t here", "he is an idxiot here", "he is an editor here", None, ""]
    tables = [spark.read.parquet(table_path(f"{data_dir}/sf0.1", name)) for name in ("documents", "labels")]
    model = toxicity.train_toxicity_model(*tables, "doc_id", "text", "toxic")
    plain, dotted, spaced, extra, clean, missing, empty = model.predict(pa.array(texts))
    assert min(plain, dotted, spaced) > 0.5
    assert extra > 10 * clean
    assert missing == empty < 0.01
    insults = ["trash", "worthless", "pathetic", "idiot", "disgusting", "loser", "scum", "moron", "clown", "stupid"]
    found = []
    for word in insults:
        forms = [f"what a {word[:at]}{letter}{word[at:]} here" for at in range(1, len(word)) for letter in "xoe"]
        found.append(np.mean(model.predict(pa.array(forms)) > 0.5))
    assert sum(share > 0.8 for share in found) >= 9


def test_letter_weights_equal_the_kernel():
    """One weight per letter triple gives the same sum as kernel values against every landmark."""

    def features(word: str) -> Counter:
        text, found = f" {word}", Counter()
        for i, j, k in combinations(range(len(text)), 3):
            if j - i <= 3 and k - j <= 3:
                found[text[i] + text[j] + text[k]] += 0.5 ** (k - i - 2)
        return found

    def kernel(a: str, b: str) -> float:
        x, y = features(a), features(b)
        size = np.prod([np.sqrt(sum(v * v for v in features(w).values())) for w in (a, b)])
        return sum(x[t] * y[t] for t in x) / size

    words, landmarks, weights = ["harvest", "hxarvest", "window"], ["harvest", "winter", "garden"], [1.0, -0.5, 0.25]
    table = toxicity._Words(pa.array(landmarks)).vectors().T @ np.array(weights, np.float32)
    expected = [sum(w * kernel(a, b) for w, b in zip(weights, landmarks, strict=True)) for a in words]
    assert np.allclose(toxicity._Words(pa.array(words)).weigh(table), expected, atol=0.01)
