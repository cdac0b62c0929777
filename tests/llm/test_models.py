"""Classifiers, on documents they have not learnt from, and the pipeline as a whole."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from adpulse.llm import language, toxicity
from tests.llm.rows import ODD_TEXTS, SYLLABLES, documents, prose

# Words made up for the test that only texts with label 1 hold.
INSULTS = ["zwerkop", "gnatzfuss", "plimmbrat"]


def _labelled(count: int) -> list[tuple[int, str, int]]:
    chance, rows = random.Random(5), []
    for i in range(count):
        words = prose(i, 40).split(" ")
        if i % 4 == 0:
            words[chance.randrange(40)] = chance.choice(INSULTS)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    return rows


def test_toxicity_on_held_out_rows(spark):
    rows = _labelled(400)
    texts = documents(spark, [(i, text) for i, text, _ in rows] + [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)])
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i < 300] + [(7, None)], "doc_id long, label int")
    model = toxicity.train(texts, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(texts, model).collect()}
    right = sum((scores[i] >= 0.5) == bool(label) for i, _, label in rows if i >= 300)
    assert right >= 97
    assert all(0 <= score <= 1 for score in scores.values()) and len(scores) == len(rows) + len(ODD_TEXTS)
    assert scores[1000] == scores[1001] < 0.5


def test_features_are_runs_of_characters():
    texts = [*ODD_TEXTS, "ein Wort", "好的好的好的好的", "déjà déjà", "👍👍👍👍👍"]
    hashes, rows = toxicity._grams(pa.array(texts))
    seen = {}
    for row, text in enumerate(texts):
        padded = f" {(text or '').lower()} "
        grams = [padded[i : i + toxicity.SIZE] for i in range(len(padded) - toxicity.SIZE + 1)]
        found = hashes[rows == row].tolist()
        assert len(found) == len(grams)
        assert all(seen.setdefault(gram, value) == value for gram, value in zip(grams, found))
    assert len(set(seen.values())) == len(seen)


def test_toxicity_without_labels_or_rows(spark):
    texts = documents(spark, [(1, "x"), (2, None)])
    model = toxicity.train(texts, spark.createDataFrame([], "doc_id long, label int"))
    assert all(r.score < 0.5 for r in toxicity.score(texts, model).collect())
    assert toxicity.score(texts.where("false"), model).count() == 0


def test_language_on_held_out_rows(spark):
    rows = [(i, prose(i, 8 + i % 50, name), name) for i in range(300) for name in [list(SYLLABLES)[i % 3]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "text", None)], "key long, text string, lang string")
    samples = language.dictionaries(table.where("key < 200 or key >= 900"))
    assert {r.lang for r in samples.collect()} == set(SYLLABLES)
    late = [(i, text) for i, text, _ in rows if i >= 200] + [(1000 + i, text) for i, text in enumerate(ODD_TEXTS)]
    found = {r.doc_id: r for r in language.identify(documents(spark, late), samples).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows if i >= 200) >= 97
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {i for i in found if found[i].lang_pred == "und"} == {
        1000 + i for i, text in enumerate(ODD_TEXTS) if not any(c.isalpha() for c in text or "")}
    assert language.identify(documents(spark, late), samples.where("false")).where("lang_pred != 'und'").count() == 0


def test_pipeline_keeps_one_row_of_each_group(spark):
    rows = [(1, prose(1, 40)), (1, prose(1, 40)), (2, prose(1, 40)), (2, prose(2, 40)), (3, prose(3, 40)), (3, prose(3, 40).upper()),
            (None, prose(1, 40)), (None, prose(4, 40)), (5, None), (5, None), (6, "")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [
        (0, prose(4, 40)), (1, prose(1, 40)), (2, prose(2, 40)), (3, prose(3, 40)), (5, ""), (6, "")]


def test_pipeline_stages_take_effect(spark, tmp_path):
    rows = [(i, text, "aa", f"s{i % 2}") for i, text, _ in _labelled(200)]
    rows += [(500, prose(1, 40), "aa", "s1"), (501, f"{prose(77, 60)} mail.me@example.com", None, None), (502, None, "aa", "s0"),
             (503, "", "aa", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn(
        "n_chars", F.length("text").cast("long"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, label) for i, _, label in _labelled(200)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
        result = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = {r.doc_id for r in result.collect()}
        if name != "pieces":
            assert result.columns == docs.columns
            docs = result
        if name == "personal data":
            assert docs.where("doc_id = 501").first().text.endswith(" <email>")
    assert not any(i < 200 and i % 4 == 0 for i in kept["toxicity"]) and len(kept["toxicity"]) >= 150
    assert 500 in kept["toxicity"] and 500 not in kept["near duplicates"]
    assert kept["personal data"] == kept["near duplicates"] == kept["toxicity"] - {500}
    assert kept["pieces"] == kept["source mix"] <= kept["personal data"]
    assert corpus_pipeline.run(spark, str(tmp_path)).where("not intact").count() == 0
