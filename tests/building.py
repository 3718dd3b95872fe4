"""Builders for small test inputs. All records are synthetic."""

import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cradlewatch.schema import REQUIRED_FIELDS, TABLE_SCHEMAS

HEALTHY_RECORD = {
    "babyid": 1,
    "name": "Test Child",
    "gender": "Male",
    "gestationalageweeks": "39",
    "birthweightkg": "3.3",
    "birthlengthcm": "50",
    "birthheadcircumferencecm": "34",
    "date": "2024-03-01",
    "agedays": "100",
    "weightkg": "6",
    "lengthcm": "60",
    "headcircumferencecm": "40",
    "temperature": "36.8",
    "heartratebpm": "120",
    "respiratoryratebpm": "30",
    "oxygensaturation": "98",
    "feedingtype": "Mixed",
    "feedingfrequencyperday": "7",
    "urineoutputcount": "6",
    "stoolcount": "2",
    "jaundicelevelmgdl": "1",
    "apgarscore": "9",
    "immunizationsdone": "Yes",
    "reflexesnormal": "Yes",
    "risklevel": "Low",
}


def make_timestamp(days: float = 0, **timedelta_kwargs: float) -> datetime.datetime:
    """Return a timestamp offset from Friday, 1 March 2024, 00:00 UTC."""
    return datetime.datetime(2024, 3, 1, tzinfo=datetime.UTC) + datetime.timedelta(
        days, **timedelta_kwargs
    )


def make_record(obs_id: int, **overrides) -> dict:
    return {
        "obs_id": obs_id,
        **HEALTHY_RECORD,
        "received_at": make_timestamp(),
        **overrides,
    }


def make_csv_body(
    *row_overrides: dict, fields: tuple[str, ...] = REQUIRED_FIELDS
) -> str:
    rows = (
        [str({**HEALTHY_RECORD, **overrides}[field]) for field in fields]
        for overrides in row_overrides
    )
    return "\n".join(",".join(row) for row in (fields, *rows))


def make_upload(file_id: int, body: str | None, days: float = 0) -> dict:
    return {
        "file_id": file_id,
        "file_name": "post.csv",
        "received_at": make_timestamp(days),
        "body": body,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def records(spark: SparkSession, *row_overrides: dict) -> DataFrame:
    """Build raw observations from healthy defaults and per-row overrides, with ids from 0."""
    return make_dataframe(
        spark,
        "observations",
        [make_record(i, **overrides) for i, overrides in enumerate(row_overrides)],
    )


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append a Parquet file to a table under ``data_dir`` and return the table's path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )
    return str(table_dir)


def vectors(spark: SparkSession, features, labels=None, first_id: int = 0) -> DataFrame:
    labels = [None] * len(features) if labels is None else labels
    columns = {
        "id": pa.array(range(first_id, first_id + len(features)), pa.int64()),
        "label": pa.array(labels, pa.int32()),
        "features": pa.array([list(row) for row in features], pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def make_rings(num_samples: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate three imbalanced classes as concentric rings in the first two of four features."""
    features = np.random.default_rng(seed).normal(size=(num_samples, 4))
    return features, np.digitize(np.hypot(features[:, 0], features[:, 1]), [1.5, 2.2])


def collect_column(df: DataFrame, column: str, order: str = "obs_id") -> list:
    return df.toArrow().sort_by(order)[column].to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns or df.columns).collect()), key=repr)


def macro_f1(labels, predictions) -> float:
    labels, predictions = np.asarray(labels), np.asarray(predictions)
    scores = [
        2
        * np.sum((labels == c) & (predictions == c))
        / np.sum([labels == c, predictions == c])
        for c in np.union1d(labels, predictions)
    ]
    return float(np.mean(scores))
