"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values within about 0.1% of each other share a bucket.
_BUCKETS_PER_LOG_UNIT = 1024


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the value count ``n`` and each named quantile per group of non-null ``keys``.

    A quantile is the value at position ``q * (n - 1)``, interpolated between its neighbours.
    Spark's ``percentile`` holds all values of a group in one task. This instead uses a histogram
    to find the few buckets containing the target positions, and sorts only their distinct values.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    value_counts_df = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("size"))
        .withColumn("bucket", bucket)
    )

    window = Window.partitionBy(*keys)
    histogram_df = (
        value_counts_df.groupBy(*keys, "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumns(
            {
                "n": F.sum("size").over(window),
                "start": _count_preceding(window.orderBy("bucket")),
            }
        )
    )
    positions = {name: q * (F.col("n") - 1) for name, q in quantiles.items()}
    target_positions = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_buckets_df = histogram_df.filter(
        F.greatest(*map(_contains_position, target_positions))
    ).drop("size")

    # A null-safe join stops Spark from adding null filters to only one side, so both sides
    # share a single scan and shuffle of the value counts.
    join_keys = [*keys, "bucket"]
    join_conditions = [
        F.col(f"tally.{name}").eqNullSafe(F.col(f"needed.{name}")) for name in join_keys
    ]
    candidates_df = (
        value_counts_df.alias("tally")
        .join(target_buckets_df.alias("needed"), join_conditions)
        .select("tally.*", "n", "start")
        .withColumn(
            "start",
            F.col("start")
            + _count_preceding(Window.partitionBy(*join_keys).orderBy(value_col)),
        )
    )

    def interpolate(position: Column) -> Column:
        lower = F.max(F.when(_contains_position(F.floor(position)), value))
        upper = F.max(F.when(_contains_position(F.ceil(position)), value))
        return lower + (upper - lower) * (position - F.floor(position))

    return candidates_df.groupBy(*keys, "n").agg(
        *(interpolate(position).alias(name) for name, position in positions.items())
    )


def _count_preceding(ordered_window) -> Column:
    return F.sum("size").over(ordered_window) - F.col("size")


def _contains_position(position: Column) -> Column:
    return (F.col("start") <= position) & (position < F.col("start") + F.col("size"))
