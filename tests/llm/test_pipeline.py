import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from cradlewatch.workspace import materialise
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    table,
    with_conflicting_columns,
)


def test_stages_filter_expected_rows_and_preserve_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean_text, long_text, footer, benchmark_text = (
        generate_prose(rng, size) for size in (200, 30_000, 60, 30)
    )
    table(
        spark, [(1, benchmark_text)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [
        (1, f"{clean_text}\n{footer}"),
        (2, f"{long_text}\n{footer}"),
        (3, "buy now " * 40),
        (4, f"{clean_text}\n{footer}"),
        (5, f"{long_text} with a few more words"),
        (6, f"{generate_prose(rng, 50)} {benchmark_text}"),
        (None, generate_prose(rng, 50)),
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows).withColumns(
        {"lang": F.lit(None).cast("string"), "n_chars": F.lit(None).cast("bigint")}
    )
    docs = input_df = with_conflicting_columns(docs, "kept runs length")
    expected_ids = {
        "quality_rules": [1, 2, 4, 5, 6, None, 9004, 9004],
        "line_dedup": [1, 2, 5, 6, None, 9004, 9004],
        "near_dedup": [1, 2, 6, None, 9004],
        "decontamination": [1, 2, None, 9004],
    }
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialise(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_df.dtypes
        assert collect_multiset(docs.select("doc_id").collect()) == collect_multiset(
            [i] for i in expected_ids[name]
        )
    assert docs.filter("doc_id = 2").select("text", "n_chars").first() == (
        long_text,
        len(long_text),
    )
    packed_doc_ids = (
        packing_stage(spark, docs, str(tmp_path))
        .filter("piece = 0")
        .select("doc_id")
        .collect()
    )
    assert collect_multiset(packed_doc_ids) == collect_multiset(
        [i] for i in expected_ids["decontamination"]
    )


def test_empty_corpus_yields_empty_packing_plan(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    documents(spark, []).toDF("item_id", "text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty()
    assert {"doc_id", "piece", "ids_crc32", "sequence_id", "offset"} < set(
        packed_df.columns
    )
