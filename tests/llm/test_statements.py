import duckdb
import pytest

from cradlewatch.llm.queries import archived_pages, quality_verdicts, read_corpus_table
from cradlewatch.llm.statements import build_sql
from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_pages


@pytest.mark.parametrize(
    ("query", "name"), [(quality_verdicts, "documents"), (archived_pages, "pages")]
)
def test_query_matches_duckdb_sql(spark, medium_dir, tmp_path, query, name):
    edge_cases_df = {
        "documents": documents(spark, EDGE_CASE_ROWS),
        "pages": make_pages(
            spark, [(page_id, None, html) for page_id, html in EDGE_CASE_ROWS]
        ),
    }[name]
    input_df = read_corpus_table(spark, medium_dir, name).unionByName(
        edge_cases_df, allowMissingColumns=True
    )
    input_df.write.parquet(f"{tmp_path}/{name}.parquet")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{tmp_path}/{name}.parquet/*.parquet").create_view(
            name
        )
        expected = connection.sql(build_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, str(tmp_path)).toArrow(), expected)
