"""Known documents, made up for the test, through the stages of the corpus pipeline."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

from chatpulse.llm import language


def prose(seed: int, words: int = 150) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioulmnrst", k=rng.randrange(3, 9))) for _ in range(words))


SECRET = "AKIA" + "Q7ZX2M9LK4TR8WPD"  # made up


@pytest.mark.parametrize("lang", ["en", None])
def test_documents_through_all_stages(spark, workdir, lang):
    question = prose(99, 40)
    texts = {
        1: prose(1), 2: prose(2) + f" key {SECRET} end", 3: prose(1), 4: prose(4) + " " + question,
        5: None, 6: "123 !!", 7: prose(7), 8: prose(7) + " more",
    }
    rows = [(i, text, lang, "s", len(text) if text else None, "extra") for i, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars int, Secret_Spans string"
    spark.createDataFrame(rows, schema).write.parquet(workdir + "/documents.parquet")
    spark.createDataFrame([("q", question)], "item_id string, text string").write.parquet(workdir + "/benchmark.parquet")
    docs, kept = spark.read.parquet(workdir + "/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, workdir).write.parquet(f"{workdir}/{name}")
        docs = spark.read.parquet(f"{workdir}/{name}")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.schema == spark.read.parquet(workdir + "/documents.parquet").schema
    assert set(kept["language"]) == {1, 2, 3, 4, 7, 8}
    assert set(kept["near copies"]) == {1, 2, 4, 7}
    assert set(kept["decontamination"]) == set(kept["secrets"]) == {1, 2, 7}
    last = kept["secrets"]
    assert SECRET not in last[2].text and last[2].n_chars == len(last[2].text)
    assert (last[1].text, last[7].text) == (texts[1], texts[7])
    assert {r.Secret_Spans for r in last.values()} == {"extra"}
    packed = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == {1, 2, 7}


def test_wanted_languages(spark):
    """Two invented languages with different letters."""
    rng = random.Random(1)
    letters = {"xx": "aeiklm", "yy": "ourstn"}
    rows = [
        (i, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(60)), lang)
        for i, lang in enumerate(["xx", "yy"] * 60)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = language.keep_known_languages(docs, wanted=["yy"])
    assert {r.lang for r in kept.collect()} == {"yy"} and kept.count() == 60
    assert language.keep_known_languages(docs, min_score=1.1).count() == 0
