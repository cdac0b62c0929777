"""Exact duplicates, differences between sources and clusters, against plain versions and in odd cases."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import clustering, exact_duplicates, queries, source_divergence
from tests.llm import plain
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _rows(frame) -> set[tuple]:
    found = [tuple(row) for row in frame.collect()]
    assert len(set(found)) == len(found)
    return set(found)


def _saved(frame, folder, name="documents"):
    path = str(folder / f"{name}.parquet")
    frame.write.mode("append").parquet(path)
    return frame.sparkSession.read.parquet(path)


def test_queries_equal_plain_versions(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "lang", "source").collect()
    assert _rows(queries.exact_duplicate_groups(spark, tables)) == plain.equal_texts([(r.doc_id, r.text) for r in rows])
    assert _rows(queries.source_differences(spark, tables)) == plain.source_differences([tuple(r)[1:] for r in rows], 10, 10)
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").select("vec_id", "embedding").collect()
    assert _rows(queries.embedding_clusters(spark, tables)) == plain.clusters([tuple(r) for r in vectors], 40, 5, 64)


def test_duplicates_of_odd_texts_and_one_large_group(spark, tmp_path):
    texts = [*ODD_TEXTS, *ODD_TEXTS, "É", "é", "Straße", "STRAßE", "İx", "i̇x"] + [prose(1, 50)] * 300 + [prose(1, 50).upper()] * 20
    rows = list(enumerate(texts))
    table = _saved(documents(spark, rows), tmp_path)
    found = exact_duplicates.exact_duplicates(table)
    assert _rows(found.withColumn("digest", F.lower(F.hex("digest")))) == plain.equal_texts(rows)
    assert exact_duplicates.exact_duplicates(_saved(documents(spark, rows).where("false"), tmp_path, "none")).count() == 0


def test_texts_with_the_same_digest_are_told_apart(spark, tmp_path):
    rows = [(i, prose(i % 7, 5 + i % 7)) for i in range(40)] + [(50, None)]
    found = exact_duplicates.exact_duplicates(_saved(documents(spark, rows), tmp_path), digest=lambda text: F.unhex(
        F.hex(F.char_length(text) % 2)))
    assert _rows(found.drop("digest")) == {row[:4] for row in plain.equal_texts(rows)}


def test_one_of_repeated_rows_stays_and_rows_without_id_go_first(spark, tmp_path):
    rows = [(4, "a b"), (4, "A b"), (None, "a b"), (None, "c"), (None, "C"), (5, "d")]
    found = exact_duplicates.exact_duplicates(_saved(documents(spark, rows), tmp_path)).collect()
    assert sorted((r.group_size, r.keep_id or 0, r.kept) for r in found) == [
        (1, 5, True), (2, 0, False), (2, 0, True), (3, 4, False), (3, 4, False), (3, 4, True)]


def test_later_deliveries_join_earlier_groups(spark, tmp_path):
    folder = str(tmp_path / "state")
    first, second = [(1, "same"), (2, "one")], [(3, "Same"), (4, "two"), (0, "one")]
    table = _saved(documents(spark, first), tmp_path)
    exact_duplicates.exact_duplicates(table, folder)
    table = _saved(documents(spark, second), tmp_path)
    for _ in range(2):  # A run over files that are known counts nothing twice.
        found = exact_duplicates.exact_duplicates(table, folder)
        assert _rows(found.drop("digest")) == {row[:4] for row in plain.equal_texts(first + second)}


def test_sources_of_odd_texts(spark):
    langs, sources = ["x", "x", "x", None, "y"], ["b", "a", None, "ß", "Z", "a"]
    texts = [*ODD_TEXTS, *[prose(i % 9, 3 + i % 30, "cc") for i in range(150)], "Éa éa ÉA", "a1b2C3"]
    rows = [(text, langs[i % 5], sources[i % 6]) for i, text in enumerate(texts)] + [("only", "z", "one"), (None, "z", "two")]
    table = spark.createDataFrame([(*row, 1, 2.0) for row in rows], "text string, lang string, source string, p int, count double")
    for least, top in ((10, 10), (2, 3), (1, 1000)):
        assert _rows(source_divergence.source_divergence(table, least, top)) == plain.source_differences(rows, least, top)
    assert source_divergence.source_divergence(table.where("false")).count() == 0


def test_clusters_of_odd_vectors(spark):
    chance = np.random.default_rng(5)
    centres = chance.normal(size=(5, 6)) * 3
    rows = [(i, (centres[i % 5] + chance.normal(size=6) * 0.05).tolist()) for i in range(300)]
    rows += [(400 + i, [0.5] * 6) for i in range(100)] + [(600, [300_000.0] * 6), (601, [-1e5, 0.0, 0.0, 0.0, 0.0, 1e5])]
    usable = len(rows)
    rows += [(700, None), (701, []), (702, [1.0] * 5), (703, [1.0] * 5 + [None]), (704, [float("nan")] * 6), (705, [float("inf")] * 6)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, cluster int")
    for count, rounds in ((8, 3), (1, 1), (3, 0)):
        found = _rows(clustering.cluster(table, count, rounds, components=6))
        assert len(found) == usable and found == plain.clusters(rows, count, rounds, 6)
    few = table.where("vec_id < 3 or vec_id > 699")
    assert _rows(clustering.cluster(few, 8, 2, components=6)) == plain.clusters(rows[:3], 8, 2, 6)
    assert clustering.cluster(table.where("vec_id > 699"), 8, components=6).count() == 0


def test_boxes_leave_out_far_centroids():
    centroids = np.array([[0, 0], [100, 100], [5, 5], [-3, 0], [0, 0]])
    assert clustering.candidates(np.array([0, 0]), np.array([1, 1]), centroids).tolist() == [0, 4]
    assert clustering.candidates(np.array([0, 0]), np.array([90, 90]), centroids).tolist() == [0, 1, 2, 3, 4]


def test_hilbert_curve_visits_neighbours_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = clustering.hilbert_keys(cells, 3)
    path = cells[np.lexsort(keys.T[::-1])]
    assert len(np.unique(keys, axis=0)) == 512
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
