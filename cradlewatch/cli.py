"""Command-line interface: ``python -m cradlewatch <command> ...``.

Each command's arguments and help text are generated from its job's signature and docstring.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cradlewatch.jobs import (
    exchange,
    growth,
    incremental,
    preparation,
    scoring,
    training,
)
from cradlewatch.plans.catalogue import QUERIES
from cradlewatch.plans.dataset import Dataset
from cradlewatch.session import build_session
from cradlewatch.sources.runs import publishing
from cradlewatch.streaming import screening, uploads, visits
from cradlewatch.workspace import write_table

# Streams that need no model: name -> (start function, function that reads its Dataset inputs).
STREAMS = {
    "prepare": (
        visits.start_preparation,
        lambda d: (d.stream("observations"), d.schedule()),
    ),
    "growth-alerts": (
        visits.start_growth_alerts,
        lambda d: (d.stream("observations"), d.charts()),
    ),
    "warning-counts": (
        visits.start_daily_warning_counts,
        lambda d: (d.stream("observations"),),
    ),
    "overdue-register": (
        visits.start_overdue_register,
        lambda d: (d.stream("observations"),),
    ),
    "ingest-uploads": (uploads.start_ingestion, lambda d: (d.stream("upload_files"),)),
    "model-metrics": (
        screening.start_weekly_metrics,
        lambda d: (d.stream("screening_log"),),
    ),
    "referrals": (
        screening.start_referrals,
        lambda d: (d.stream("observations"), d.stream("screening_log")),
    ),
}


def run_query(
    spark: SparkSession, query: Callable, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a named query on a data directory, optionally publishing its output as ``result``."""
    result = query(spark, data_dir)
    if output_dir is None:
        return result
    with publishing(spark, output_dir) as run_dir:
        return write_table(result, f"{run_dir}/result")


def run_stream(
    spark: SparkSession,
    stream: tuple,
    data_dir: str,
    stream_dir: str,
    every: str | None = None,
) -> None:
    """Run or resume a stream until it catches up or, with a trigger interval, until stopped."""
    start_stream, get_inputs = stream
    start_stream(
        *get_inputs(Dataset(spark, data_dir)), stream_dir, every
    ).awaitTermination()


def run_scoring_stream(
    spark: SparkSession,
    model_dir: str,
    data_dir: str,
    stream_dir: str,
    every: str | None = None,
) -> None:
    """Run or resume the stream that scores incoming visits with a saved model."""
    dataset = Dataset(spark, data_dir)
    inputs = dataset.stream("observations"), dataset.schedule()
    visits.start_risk_scoring(*inputs, model_dir, stream_dir, every).awaitTermination()


COMMANDS = {
    "prepare": preparation.prepare_records,
    "prepare-uploads": preparation.prepare_uploads,
    "unpack-uploads": preparation.unpack_uploads,
    "quarantine": preparation.quarantine_records,
    "export": exchange.export_records,
    "load-schedule": exchange.load_schedule,
    "load-charts": exchange.load_charts,
    "validate-growth": growth.validate_growth,
    "compare": training.compare_models,
    "report": training.report_on_models,
    "train": training.train_model,
    "score": scoring.score_records,
    "rank-tools": scoring.rank_tools,
    "update-child-status": incremental.update_child_status,
    "load-visit-months": incremental.load_visit_months,
    "merge-visits": incremental.merge_visits,
    "query": run_query,
    "stream": run_stream,
    "stream-scores": run_scoring_stream,
}

# Parameters whose value is looked up by name in a registry.
_CHOICES = {
    "recipe": training.RECIPES,
    "learner": training.LEARNERS,
    "query": QUERIES,
    "stream": STREAMS,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cradlewatch", description="Child-health jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job = COMMANDS[args.pop("command")]
    spark = build_session(args.pop("master"))
    kwargs = {
        name: _CHOICES[name][v] if name in _CHOICES else v for name, v in args.items()
    }
    result = job(spark, **kwargs)
    if isinstance(result, DataFrame):
        result.show(truncate=60)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options: dict = {}
    if parameter.name in _CHOICES:
        choices = list(_CHOICES[parameter.name])
        options = {
            "choices": choices,
            "metavar": parameter.name,
            "help": ", ".join(choices),
        }
    elif parameter.annotation is bool:
        options = {"action": "store_true"}
    elif parameter.annotation is int:
        options = {"type": int, "help": f"default: {parameter.default}"}
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, **options)
    else:
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, default=argparse.SUPPRESS, **options)
