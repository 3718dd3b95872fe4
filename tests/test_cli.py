import pytest

from cradlewatch import cli
from cradlewatch.plans.catalogue import QUERIES
from cradlewatch.sources.runs import find_latest_run
from tests.comparing import query_views


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_validate_prepare_train_and_score_end_to_end(
    spark, small_dir, schedule_path, tmp_path
):
    table_paths = (
        f"{small_dir}/{name}.parquet" for name in ("observations", "growth_standards")
    )
    cli.main(["validate-growth", *table_paths, f"{tmp_path}/checked"])
    records_path = f"{find_latest_run(spark, f'{tmp_path}/checked')}/observations"
    cli.main(
        ["prepare", records_path, schedule_path, f"{tmp_path}/prepared", "--keep-name"]
    )
    cli.main(
        [
            "train",
            records_path,
            schedule_path,
            f"{tmp_path}/model",
            "--learner=decision_tree",
        ]
    )
    cli.main(
        [
            "score",
            f"{tmp_path}/model",
            records_path,
            schedule_path,
            f"{tmp_path}/scored",
        ]
    )

    processed_df = spark.read.parquet(
        f"{find_latest_run(spark, f'{tmp_path}/prepared')}/processed"
    )
    assert processed_df.count() == len(
        query_views(small_dir, "SELECT obs_id FROM visits")
    )
    assert len(processed_df.drop("obs_id", "received_at").columns) == 25 + 15
    scores_df = spark.read.parquet(
        f"{find_latest_run(spark, f'{tmp_path}/scored')}/scores"
    )
    labelled_df = scores_df.filter("scorable AND label IS NOT NULL")
    assert (
        labelled_df.filter("prediction = label").count() > 0.975 * labelled_df.count()
    )


def test_all_commands_and_queries_are_documented():
    assert all(
        function.__doc__ for function in [*cli.COMMANDS.values(), *QUERIES.values()]
    )
    assert "validate-growth" in cli.build_parser().format_help()
