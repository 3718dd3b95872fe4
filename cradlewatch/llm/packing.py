"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Pieces shorter than a sequence are hash-partitioned into shards of bounded size. Each shard is
bin-packed by an island-model grouping genetic algorithm, with islands running as separate tasks.
After every epoch, a shuffle migrates each island's best packing to the next island in its shard.
The search operates only on piece lengths, never on tokens.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cradlewatch.llm.batches import MEGABYTE, slice_batches
from cradlewatch.llm.byte_pairs import TokenizerFile
from cradlewatch.llm.columns import text_or_empty
from cradlewatch.llm.grouping_genetic import Island
from cradlewatch.workspace import materialise

CAPACITY = 2048

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PACKING_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "island": pa.int32(),
        "lengths": pa.list_(pa.int32()),
        "n_bins": pa.int64(),
        "evenness": pa.int64(),
        "bins": pa.list_(pa.int32()),
    }
)
_ISLANDS_PER_TASK = 8


@dataclass(frozen=True)
class GeneticSearchConfig:
    """Genetic search budget. Each shard wastes about half a sequence, regardless of its size."""

    shard_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    births_per_epoch: int = 30
    seed: int = 0


def split_into_pieces(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split it so only the first piece may be partial.

    Returns ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and
    ``ids`` (little-endian uint32 token IDs). Null or empty text yields only ``eos_id``. Duplicate
    rows and rows with a null ID are processed normally.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        eos_bytes = np.array([eos_id], "<u4").tobytes()
        for batch in slice_batches(batches, "text", 2 * MEGABYTE):
            encode, rows = encode or tokenizer.encoder(), []
            for doc_id, text in zip(*batch.to_pydict().values(), strict=True):
                token_bytes = (
                    encode(text).astype("<u4", copy=False).tobytes() + eos_bytes
                )
                n_tokens = len(token_bytes) // 4
                for piece, end in enumerate(
                    range((n_tokens - 1) % capacity + 1, n_tokens + 1, capacity)
                ):
                    start = max(end - capacity, 0)
                    rows.append(
                        (
                            doc_id,
                            piece,
                            start,
                            end - start,
                            token_bytes[4 * start : 4 * end],
                        )
                    )
            yield pa.record_batch(list(zip(*rows, strict=True)), _PIECE_SCHEMA)

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA))


def pack(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    config: GeneticSearchConfig = GeneticSearchConfig(),
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Existing columns with these two names are replaced; all others are preserved. A shard never uses
    more sequences than best-fit-decreasing would. Duplicate rows are all placed, and empty input
    produces empty output. Raises ``ValueError`` if a length is null, below 1 or above ``capacity``.
    """
    rows = pieces.select(
        F.struct("*").alias("row"), F.monotonically_increasing_id().alias("item")
    )
    rows = materialise(
        rows.withColumn("length", F.col("row.length").cast("int")), "pieces"
    )
    is_short = F.col("length") < capacity
    is_valid = F.col("length").between(1, capacity)
    n_short, n_invalid = rows.agg(
        F.count_if(is_short), F.count_if(~is_valid.eqNullSafe(True))
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    n_shards = max(-(-n_short // config.shard_pieces), 1)
    short_pieces = rows.where(is_short)
    packed = short_pieces.join(
        _compute_placements(short_pieces, n_shards, capacity, config), "item"
    )
    singleton_placement = {
        "sequence_id": F.col("item"),
        "offset": F.lit(0).cast("bigint"),
    }
    packed = packed.unionByName(rows.where(~is_short).withColumns(singleton_placement))
    passthrough_fields = F.col("row").dropFields(*singleton_placement)
    return packed.withColumn("row", passthrough_fields).select(
        "row.*", *singleton_placement
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _compute_placements(
    items: DataFrame, n_shards: int, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    """Return ``item``, ``sequence_id`` (the ID of the sequence's first item) and ``offset``."""
    shard = F.pmod(F.xxhash64("item"), F.lit(n_shards)).alias("shard")
    members = F.sort_array(F.collect_list(F.struct("length", "item"))).alias("members")
    shards = items.groupBy(shard).agg(members)
    packings = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1))).alias("island"),
        F.col("members.length").alias("lengths"),
    )
    # Islands are small but CPU-intensive, so set the partition count rather than leave it to Spark.
    n_partitions = -(-n_shards * config.islands // _ISLANDS_PER_TASK)
    for epoch in range(config.epochs):
        packings = _run_epoch(
            packings.repartition(n_partitions, "shard", "island"),
            epoch,
            capacity,
            config,
        )

    best_bins = F.min(F.struct("n_bins", "evenness", "bins"))["bins"].alias("bin")
    best_packings = shards.join(packings.groupBy("shard").agg(best_bins), "shard")
    assignments = best_packings.select(
        "shard", F.inline(F.arrays_zip("members", "bin"))
    )
    bin_window = Window.partitionBy("shard", "bin").orderBy("members.item")
    return assignments.select(
        "members.item",
        F.first("members.item").over(bin_window).alias("sequence_id"),
        (F.sum("members.length").over(bin_window) - F.col("members.length")).alias(
            "offset"
        ),
    )


def _run_epoch(
    packings: DataFrame, epoch: int, capacity: int, config: GeneticSearchConfig
) -> DataFrame:
    """Evolve each island, retaining its population and copying its best packing to the next one."""

    def evolve_island(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        island_id = table["island"][0].as_py()
        lengths = table["lengths"][0].values.to_numpy()
        island = Island(lengths, capacity, [config.seed, shard, island_id, epoch])
        if epoch:
            previous_bins = sorted(
                (x.values.to_numpy() for x in table["bins"]), key=bytes
            )
            population = [island.packing(bins) for bins in previous_bins]
        else:
            population = [island.founder(0.02 * i) for i in range(config.population)]
        population = island.evolve(
            population, config.population, config.births_per_epoch
        )
        target_islands = [
            *[island_id] * len(population),
            (island_id + 1) % config.islands,
        ]
        rows = [
            (
                shard,
                target_island,
                lengths,
                *packing.cost,
                packing.bins.astype(np.int32),
            )
            for target_island, packing in zip(
                target_islands, [*population, population[0]], strict=True
            )
        ]
        return pa.table(list(zip(*rows, strict=True)), schema=_PACKING_SCHEMA)

    return packings.groupBy("shard", "island").applyInArrow(
        evolve_island, from_arrow_schema(_PACKING_SCHEMA)
    )
