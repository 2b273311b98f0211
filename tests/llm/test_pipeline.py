"""The corpus pipeline over the smallest tables and over the odd ones."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_pipeline(spark, folder, request):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "token_ids", "decoded_text"]
    assert result.where("decoded_text <> coalesce(text, '')").count() == 0
    assert result.count() > 0 and result.join(docs, "doc_id", "left_anti").count() == 0


def test_stages_keep_columns_with_any_name(spark):
    """Columns named like an operator's own results come out as they went in."""
    rows = [(i, f"Some words that differ {i} times\nand a second line {i}", "en", "web", 7, i, 5) for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, n_lines long, copies long")
    for stage in (corpus_pipeline.remove_repeated_lines, corpus_pipeline.mix_sources):
        found = stage(spark, docs, "")
        assert found.columns == docs.columns
        assert found.where("size <> 7 OR n_lines <> doc_id OR copies <> 5").count() == 0 < found.count()
