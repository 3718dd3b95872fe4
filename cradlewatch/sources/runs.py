"""Versioned output directories in which a rerun atomically replaces the previous result.

Each run writes to its own numbered directory and becomes the current run only when all its
tables are complete. Readers never see a mix of two runs, a failed run leaves the last successful
result in place, and no job has to delete anything. Cleanup of old runs is left to the owner's
retention policy.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from cradlewatch.sources.filesystem import Folder

_STARTED_MARKER = "_STARTED"
_FINISHED_MARKER = "_FINISHED"
_RUN_NAME = re.compile(r"run-(\d+)")


@contextmanager
def publishing(spark: SparkSession, output_dir: str) -> Iterator[str]:
    """Yield a new run directory and mark the run as finished if the block succeeds."""
    output_folder = Folder(spark, output_dir)
    run_number = max(_list_run_numbers(output_folder), default=0) + 1
    run_folder = Folder(spark, f"{output_folder.path}/{_format_run_name(run_number)}")
    run_metadata = {"application": spark.sparkContext.applicationId}
    run_folder.write_json(_STARTED_MARKER, run_metadata)
    yield run_folder.path
    run_folder.write_json(_FINISHED_MARKER, run_metadata)


def find_latest_run(spark: SparkSession, output_dir: str) -> str:
    """Return the latest finished run's path, or ``output_dir`` if it is itself a finished run."""
    output_folder = Folder(spark, output_dir)
    if output_folder.has(_FINISHED_MARKER):
        return output_folder.path
    for run_number in sorted(_list_run_numbers(output_folder), reverse=True):
        if output_folder.has(f"{_format_run_name(run_number)}/{_FINISHED_MARKER}"):
            return f"{output_folder.path}/{_format_run_name(run_number)}"
    raise FileNotFoundError(f"{output_dir} holds no finished run")


def _format_run_name(run_number: int) -> str:
    return f"run-{run_number:06d}"


def _list_run_numbers(output_folder: Folder) -> list[int]:
    return [
        int(match[1])
        for match in map(_RUN_NAME.fullmatch, output_folder.names())
        if match
    ]
