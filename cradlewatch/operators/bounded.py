"""Row count guards for collect and broadcast operations."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_ROWS = 100_000


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising an error if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"Expected at most {limit:,} {description}, but there are more"
        )
    return collected


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if it is small; larger ones use a shuffle join."""
    return F.broadcast(rows) if rows.offset(limit).isEmpty() else rows


def broadcast_if_small_count(rows: DataFrame, count: int) -> DataFrame:
    """Like ``broadcast_if_small``, for a DataFrame whose row count is already known."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows, readable without Python workers."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(1)
