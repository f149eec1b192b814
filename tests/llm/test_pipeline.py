"""Tests for resuming the corpus pipeline after an interruption."""

import pytest

import corpus_pipeline


def test_rerun_resumes_after_last_completed_stage(
    spark, small_data, medium_data, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id % 2 = 0")

    def second_stage(spark, docs, data_dir):
        calls.append("second")
        if calls.count("second") == 1:
            docs.limit(1).write.parquet(str(tmp_path / "second"))
            raise InterruptedError
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, small_data, str(tmp_path))
    expected_df = spark.read.parquet(f"{small_data}/documents.parquet").filter(
        "doc_id % 2 = 0"
    )
    for _ in range(2):
        resumed_df = corpus_pipeline.run(spark, small_data, str(tmp_path))
        assert sorted(resumed_df.collect()) == sorted(expected_df.collect())
    assert calls == ["first", "second", "second"]
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, medium_data, str(tmp_path))
