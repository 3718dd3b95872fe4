from types import SimpleNamespace

import pytest

from cradlewatch.operators.bounded import broadcast_if_small
from cradlewatch.sources.runs import find_latest_run, publishing
from cradlewatch.workspace import new_scratch_path, get_checkpoint_dir

SCHEMA = "key int, value string, month string"


def test_latest_run_advances_only_after_successful_publish(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        find_latest_run(spark, str(tmp_path))
    with publishing(spark, str(tmp_path)) as first_run:
        pass
    with pytest.raises(InterruptedError), publishing(spark, str(tmp_path)):
        raise InterruptedError
    assert find_latest_run(spark, str(tmp_path)) == first_run
    with publishing(spark, str(tmp_path)) as third_run:
        assert find_latest_run(spark, str(tmp_path)) == first_run
    assert (
        find_latest_run(spark, str(tmp_path)) == third_run
        and find_latest_run(spark, first_run) == first_run
    )


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    df = spark.range(10)
    assert broadcast_if_small(df, limit=9) is df
    assert broadcast_if_small(df, limit=10) is not df
