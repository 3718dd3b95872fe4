import random

import pyarrow.parquet as pq
import pytest

from cradlewatch.jobs import incremental
from tests.building import (
    append_table_file,
    make_timestamp,
    make_record,
    collect_tuples,
)


def test_late_arriving_records_are_partitioned_by_visit_month(
    spark, schedule_path, tmp_path
):
    rows = [
        make_record(1),
        make_record(2, date="2024-02-10"),
        make_record(3, date="soon"),
    ]
    observations_path = append_table_file(tmp_path, "observations", rows)
    args = (spark, observations_path, schedule_path, f"{tmp_path}/months")
    incremental.load_visit_months(*args)
    append_table_file(
        tmp_path,
        "observations",
        [make_record(4, babyid=2, received_at=make_timestamp(31))],
    )
    summary_df = incremental.load_visit_months(*args).drop("past_due_doses")
    assert collect_tuples(summary_df) == [
        ("2024-02", 1, 1, 1),
        ("2024-03", 2, 2, 1),
        ("undated", 1, 1, 0),
    ]
    assert len(list(tmp_path.glob("months/visit_month=2024-02/load=*"))) == 1
