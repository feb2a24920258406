"""The corpus pipeline on the small tables: what each stage keeps and returns."""

from __future__ import annotations

import corpus_pipeline
from regwatch.sources.tables import read_table


def test_stages_keep_the_columns_and_shrink(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    columns, kept = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small_dir).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= kept
        kept = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, small_dir)
    assert packed.select("doc_id").distinct().count() == kept


def test_one_row_of_each_group_of_near_duplicates(spark, small_dir):
    # made-up texts
    first, second, third = (" ".join(f"{name}{i}" for i in range(40)) for name in ("ant", "bee", "cat"))
    rows = [(1, first)] * 3 + [(2, first + " more"), (2, second), (3, second), (None, third), (None, third), (None, first), (4, "alone")]
    docs = spark.createDataFrame([(key, text, "s") for key, text in rows], "doc_id long, text string, source string")
    found = corpus_pipeline.without_near_duplicates(spark, docs.repartition(4), small_dir)
    assert found.columns == docs.columns
    assert {(row.doc_id, row.text) for row in found.collect()} == {(1, first), (2, second), (None, third), (4, "alone")}
    assert found.count() == 4


def test_run_on_odd_tables(spark, odd_dir):
    assert corpus_pipeline.run(spark, odd_dir).count() > 0


def test_stages_on_an_empty_table(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
