"""Tests that streams match batch results despite out-of-order input, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cradlewatch.cli import STREAMS, run_stream
from cradlewatch.streaming.screening import read_weekly_metrics, find_referrals
from cradlewatch.streaming.uploads import read_ingested
from tests.building import (
    make_csv_body,
    append_table_file,
    make_dataframe,
    make_timestamp,
    records,
    collect_tuples,
    make_upload,
)


def append_half_of_data(source_dir: str, data_dir: Path, half_index: int) -> None:
    """Append a random half of each streaming table, including the static tables with the first half."""
    for name in ("observations", "upload_files", "screening_log"):
        rows = pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        random.Random(9).shuffle(rows)
        append_table_file(data_dir, name, rows[half_index::2])
    for name in ("vaccine_schedule", "growth_standards") if half_index == 0 else ():
        append_table_file(
            data_dir, name, pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()
        )


def remove_checkpoint_commits(stream_dir: Path) -> None:
    """Clear the commit log to simulate a crash between writing a micro-batch and committing it."""
    for commit_file in (stream_dir / "progress" / "commits").iterdir():
        commit_file.unlink()


def test_referral_window_bounds_are_inclusive(spark):
    log_rows = [
        {
            "obs_id": 0,
            "model": str(i),
            "prediction": 2,
            "scored_at": make_timestamp(seconds=wait_seconds),
        }
        for i, wait_seconds in enumerate([-1e-6, 0, 1.9, 86_400, 86_400.000001])
    ]
    referrals_df = find_referrals(
        records(spark, {}), make_dataframe(spark, "screening_log", log_rows)
    )
    assert collect_tuples(referrals_df, "model", "wait_seconds") == [
        ("1", 0),
        ("2", 1),
        ("3", 86_400),
    ]


def test_ingestion_loads_valid_records_and_quarantines_invalid_records(spark, tmp_path):
    body = make_csv_body(
        {"babyid": 5}, {"weightkg": "NA"}, {"risklevel": "Low,surplus"}
    )
    append_table_file(
        tmp_path,
        "upload_files",
        [make_upload(1, body), make_upload(2, "babyid\n7"), make_upload(3, None)],
    )
    run_stream(spark, STREAMS["ingest-uploads"], str(tmp_path), f"{tmp_path}/stream")
    loaded_df = read_ingested(spark, f"{tmp_path}/stream", "records")
    quarantined_df = read_ingested(spark, f"{tmp_path}/stream", "quarantine")
    assert collect_tuples(loaded_df, "file_id", "record_no", "babyid") == [(1, 1, 5)]
    assert collect_tuples(quarantined_df, "file_id", "record_no", "reason") == [
        (1, 2, "lacks critical fields: weightkg"),
        (1, 3, "more fields than the header"),
        (2, 1, "header lacks required fields"),
    ]
