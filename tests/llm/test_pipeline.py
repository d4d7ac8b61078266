"""All stages in a row over the smallest tables."""

import os

import corpus_pipeline
from claimlens.tables import read_table


def test_each_stage_keeps_the_columns_and_the_last_packs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    docs = read_table(spark, root, "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before
    packed = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}
    assert corpus_pipeline.pack(spark, docs.limit(0), root).count() == 0


def test_one_of_three_near_copies_stays_whole(spark):
    body = "\n".join(f"line {k} tells of a matter that no other page of the host brings up, number {k * k}" for k in range(60))
    texts = [f"{body}\nedit {k}" for k in range(3)] + [" ".join(f"word{k * 50 + i}" for i in range(50)) for k in range(40)]
    docs = spark.createDataFrame([(k, t, "en", "host", len(t)) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.drop_copies(spark, corpus_pipeline.drop_lines(spark, docs, ""), "").collect()
    assert {r.doc_id: r.text for r in left} == {k: t for k, t in enumerate(texts) if k not in (1, 2)}
