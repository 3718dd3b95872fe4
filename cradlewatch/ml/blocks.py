"""Pack numeric records into blocks so that Spark shuffles fewer, larger rows.

A block is a row with a destination ``cell`` and a bounded number of NumPy records, each with an
``id``, serialized as one binary value.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cradlewatch.functions.common import json_literal
from cradlewatch.operators.bounded import broadcast_if_small_count
from cradlewatch.workers import freeze_imports
from cradlewatch.workspace import checkpoint

BLOCK_RECORDS = 256
TASK_BYTES = 32 << 20
WAVE_BYTES = 4 << 30
FEW_CELLS = 256
BLOCK_SCHEMA = pa.schema(
    {
        "cell": pa.string(),
        "first_id": pa.int64(),
        "size": pa.int64(),
        "records": pa.binary(),
    }
)
_MIN_SHARD_BYTES = 256 << 10
_BATCH_BYTES = 1 << 20

CellRecords = Iterable[tuple[str, np.ndarray]]


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to matrix rows, with nulls as NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def pack(placed: CellRecords, size: int = BLOCK_RECORDS) -> Iterator[pa.RecordBatch]:
    """Pack records into blocks. Small cells share a batch to reduce Spark's per-batch overhead."""
    rows, buffered_bytes = [], 0
    for cell, records in placed:
        rows += _to_block_rows(cell, records, size)
        if (buffered_bytes := buffered_bytes + records.nbytes) >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=BLOCK_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=BLOCK_SCHEMA)


def as_blocks(spark: SparkSession, placed: RDD, size: int = BLOCK_RECORDS) -> DataFrame:
    """Convert an RDD of ``(cell, records)`` pairs to a DataFrame of blocks."""
    rows = placed.flatMap(lambda pair: _to_block_rows(*pair, size))
    return spark.createDataFrame(
        rows, from_arrow_schema(BLOCK_SCHEMA), verifySchema=False
    )


def _to_block_rows(cell: str, records: np.ndarray, size: int) -> list[tuple]:
    chunks = (records[start : start + size] for start in range(0, len(records), size))
    return [
        (cell, int(chunk["id"][0]), len(chunk), chunk.tobytes()) for chunk in chunks
    ]


def unpack(
    blocks: pa.Table | pa.RecordBatch, get_dtype: Callable[[int], list]
) -> CellRecords:
    """Unpack blocks into records by cell. ``get_dtype`` maps a record's byte size to its fields."""
    payloads: dict[str, list] = {}
    for cell, payload in zip(
        blocks["cell"].to_pylist(), blocks["records"], strict=True
    ):
        payloads.setdefault(cell, []).append(payload.as_buffer())
    for cell, buffers in payloads.items():
        record_bytes = (
            blocks["records"][0].as_buffer().size // blocks["size"][0].as_py()
        )
        yield cell, np.frombuffer(bytearray().join(buffers), get_dtype(record_bytes))


def unpack_sorted(
    batches: Iterable[pa.RecordBatch], get_dtype: Callable[[int], list]
) -> CellRecords:
    """Unpack blocks that are already sorted by cell, buffering only one cell at a time."""
    chunks = (chunk for batch in batches for chunk in unpack(batch, get_dtype))
    for cell, group in groupby(chunks, itemgetter(0)):
        yield cell, np.concatenate([records for _, records in group])


def map_to_blocks(
    df: DataFrame,
    assign_cells: Callable[[pa.RecordBatch], CellRecords],
    size: int = BLOCK_RECORDS,
) -> DataFrame:
    """Apply ``assign_cells`` to each batch of rows and pack the resulting records into blocks."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freeze_imports()
        for batch in batches:
            yield from pack(assign_cells(batch), size)

    return df.mapInArrow(pack_batches, from_arrow_schema(BLOCK_SCHEMA))


class CellSizes:
    """Per-cell and ``total`` sizes of the cells larger than ``above`` bytes.

    Up to ``FEW_CELLS`` sizes are inlined in the plan as a literal; otherwise a table is joined.
    """

    def __init__(self, blocks: DataFrame, above: int = 0):
        sizes = blocks.groupBy("cell").agg(F.sum(F.length("records")).alias("bytes"))
        sizes = sizes.where(F.col("bytes") > above)
        self._few = dict(sizes.limit(FEW_CELLS + 1).collect())
        if len(self._few) <= FEW_CELLS:
            self._table, self.total = None, sum(self._few.values())
        else:
            sizes = checkpoint(sizes)
            n_cells, self.total = sizes.agg(F.count("*"), F.sum("bytes")).first()
            self._table = broadcast_if_small_count(sizes, n_cells)

    def attach(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to these cells, adding the cell size as ``bytes``."""
        return self._with_bytes(df).where("bytes IS NOT NULL")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to any of these cells."""
        return self._with_bytes(df).where("bytes IS NULL").drop("bytes")

    def _with_bytes(self, df: DataFrame) -> DataFrame:
        if self._table is not None:
            return df.join(self._table, "cell", "left")
        sizes = json_literal(self._few, "map<string, bigint>")
        return df.withColumn("bytes", F.try_element_at(sizes, "cell"))


def cogroup_by_cell(
    blocks: DataFrame,
    per_cell: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each shard of a cell's blocks, cogrouped with the cell's ``per_cell`` rows.

    Each cell is salted into enough shards (the ``lane`` column) to bound task size and use all
    cores, so cells may be arbitrarily skewed. ``blocks`` is read twice and must be deterministic,
    including across task retries, so it must derive from a checkpoint.

    Blocks may replicate their source many times. Above ``WAVE_BYTES``, shards are processed in
    waves, each of which rereads the blocks and releases its shuffle data before the next begins.
    """
    sizes = CellSizes(blocks)
    n_cores = blocks.sparkSession.sparkContext.defaultParallelism
    shard_bytes = min(
        task_bytes, max(math.ceil(sizes.total / n_cores), _MIN_SHARD_BYTES)
    )
    n_shards = F.ceil(F.col("bytes") / shard_bytes)
    block_shard = F.pmod(F.xxhash64("first_id"), n_shards)
    all_shards = F.explode(F.sequence(F.lit(0).cast("bigint"), n_shards - 1))
    n_waves = max(math.ceil(sizes.total / WAVE_BYTES), 1)
    wave_bytes = sizes.total // n_waves
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    n_partitions = max(
        min(2 * n_cores, 2 * wave_bytes // shard_bytes), wave_bytes // task_bytes, 1
    )

    def process_wave(wave: int) -> DataFrame:
        left, right = (
            sizes.attach(df)
            .select(
                *(F.col(name).alias(name) for name in df.columns), shard.alias("lane")
            )
            .where(F.pmod(F.xxhash64("cell", "lane"), F.lit(n_waves)) == wave)
            .repartition(n_partitions, "cell", "lane")
            .groupBy("cell", "lane")
            for df, shard in ((blocks, block_shard), (per_cell, all_shards))
        )
        return left.cogroup(right).applyInArrow(func, from_arrow_schema(schema))

    if n_waves == 1:
        return process_wave(0)
    return reduce(
        DataFrame.union, (checkpoint(process_wave(wave)) for wave in range(n_waves))
    )
