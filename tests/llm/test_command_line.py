from cradlewatch.llm import __main__ as command_line
from cradlewatch.llm.queries import read_corpus_table
from cradlewatch.sources.runs import find_latest_run


def test_count_tokens_publishes_one_row_per_document(
    spark, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(["count-tokens", small_dir, str(tmp_path)])
    result = spark.read.parquet(f"{find_latest_run(spark, str(tmp_path))}/result")
    assert result.count() == read_corpus_table(spark, small_dir, "documents").count()
