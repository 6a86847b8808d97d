import os
import zlib

from odd_rows import documents

from tidemark.llm import quality


def test_held_out_labels_are_predicted(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = [r for r in quality.quality_classifier_job(spark, folder).collect() if r.doc_id in labels]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    for wanted in (0, 1):
        held = [r for r in rows if r.held_out and labels[r.doc_id] == wanted]
        assert sum(r.predicted == wanted for r in held) / len(held) > 0.95


def test_odd_rows_and_labels(spark):
    rows = [(i, "A plain sentence of words here." if i % 2 else "@@@ ### $$$ %%% &&&") for i in range(40)]
    docs = documents(spark, [*rows, (50, None), (51, ""), (52, "word " * 60_000), (3, rows[3][1]), (None, "A plain sentence of words here.")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(50, 1), (51, None), (None, 1)], "doc_id long, quality int")
    got = quality.quality_scores(docs, labels).collect()
    assert len(got) == 45 and all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.predicted == 0} == set(range(0, 40, 2))
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 25
    assert quality.quality_scores(docs.limit(0), labels).count() == 0
    assert {r.score for r in quality.quality_scores(docs, labels.limit(0)).collect()} == {0.5}
