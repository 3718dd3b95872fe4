"""A distributed suffix array over integer sequences, for finding repeated substrings.

Sequences are rows with a unique ``sequence_id`` and an array of non-negative ``symbols``. A suffix
is keyed by ``sequence_id`` and ``offset``; an "earlier" suffix is one with a smaller key.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cradlewatch.llm.batches import lengths_to_offsets
from cradlewatch.workspace import materialise

_SUFFIX_KEY = ["sequence_id", "offset"]
# The rank assigned to positions past the end of a sequence.
_SENTINEL = -1
_UNBOUNDED = 2**31 - 1
# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def ranked(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return the rows with a zero-based ``rank``, and the row count. The order must have no ties.

    The sort is range-partitioned, and only the partition sizes are collected to the driver.
    """
    row_id = F.monotonically_increasing_id()
    sorted_df = materialise(df.orderBy(*order_by).withColumn("serial", row_id), "ranks")
    partition_id = F.shiftright("serial", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = lengths_to_offsets(
        [sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)]
    )
    rank = F.lit(offsets)[partition_id] + F.col("serial").bitwiseAND(2**_ROW_BITS - 1)
    return sorted_df.withColumn("rank", rank).drop("serial"), int(offsets[-1])


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array with ``size`` distinct suffixes.

    ``suffixes`` holds each suffix's ``length``, dense ``rank`` and ``levels``, where ``levels[k]``
    is the rank of its first ``growth**k`` symbols.
    """

    sequences: DataFrame
    suffixes: DataFrame
    size: int
    growth: int

    @classmethod
    def of(cls, sequences: DataFrame, doublings_per_sort: int = 2) -> "SuffixArray":
        """Build the array by prefix doubling (Manber and Myers, 1993) until the ranks converge.

        The ranks of two halves give the rank of a prefix twice as long. Sorting by four ranks
        doubles twice with the same number of shuffles (Dementiev et al., 2008).
        """
        growth = 2**doublings_per_sort
        max_length = sequences.agg(F.max(F.size("symbols"))).first()[0] or 0
        symbols = F.posexplode(F.col("symbols").cast("array<bigint>")).alias(
            "offset", "rank"
        )
        suffixes = sequences.select(
            "sequence_id", F.size("symbols").alias("size"), symbols
        ).select(
            *_SUFFIX_KEY,
            "rank",
            F.expr("size - offset AS length"),
            F.array("rank").alias("levels"),
        )
        window = Window.partitionBy("sequence_id").orderBy("offset")
        prefix_len, size, parts = 1, None, [f"part_{n}" for n in range(growth)]
        while True:
            shifted = {
                part: F.lead("rank", n * prefix_len, _SENTINEL)
                for n, part in enumerate(parts)
            }
            suffixes = suffixes.withColumns(
                {part: x.over(window) for part, x in shifted.items()}
            )
            suffixes = materialise(suffixes, "suffixes")
            if size is not None and prefix_len >= max_length:
                break
            ranks, n_prefixes = ranked(suffixes.select(parts).distinct(), parts)
            if n_prefixes == size:
                break
            suffixes = suffixes.drop("rank").join(ranks, parts)
            suffixes = suffixes.withColumn(
                "levels", F.array_append("levels", F.col("rank"))
            )
            prefix_len, size = growth * prefix_len, n_prefixes
        return cls(
            sequences.select("sequence_id", "symbols"),
            suffixes.drop(*parts),
            size,
            growth,
        )

    def with_common_prefixes(self) -> DataFrame:
        """Return each rank's earliest suffix and its ``lcp`` with the previous rank.

        If an adjacent pair is another adjacent pair with the first symbol removed, its longest
        common prefix (LCP) is one shorter. Only the remaining, irreducible pairs are compared,
        which takes O(n log n) symbols in total (Kärkkäinen et al., 2009). The first level at which
        a pair differs bounds the number of symbols to fetch.
        """
        earliest = F.min(F.struct(*_SUFFIX_KEY, "levels")).alias("own")
        entries = self.suffixes.groupBy("rank").agg(earliest)
        previous = entries.select(
            (F.col("rank") + 1).alias("rank"), F.col("own").alias("other")
        )
        pairs = entries.join(previous, "rank", "left").select("rank", "own.*", "other")
        level_matches = F.zip_with("levels", "other.levels", lambda a, b: a == b)
        n_equal = F.coalesce(
            F.array_size(F.array_remove(level_matches, False)), F.lit(0)
        )
        pairs = pairs.withColumn(
            "most", F.least(F.pow(self.growth, n_equal) - 1, F.lit(2**30))
        )

        window = Window.partitionBy("sequence_id").orderBy("offset")
        position = F.array("other.sequence_id", "other.offset", "offset")
        next_position = F.array(
            "other.sequence_id", F.col("other.offset") + 1, F.col("offset") + 1
        )
        is_reducible = (
            F.lag(F.when(F.col("most") > 0, next_position)).over(window) == position
        )
        head = F.max(F.when(is_reducible, None).otherwise(F.col("offset"))).over(window)
        other = F.col("other").dropFields("levels").alias("other")
        pairs = pairs.select(
            "rank", *_SUFFIX_KEY, other, F.col("most").cast("int"), head.alias("head")
        )
        pairs = materialise(pairs, "neighbouring-suffixes")

        def slice_prefix(offset_col: str) -> Column:
            return F.slice(
                "symbols", F.col(offset_col) + 1, F.least("most", F.size("symbols"))
            )

        heads = pairs.filter("head = offset AND most > 0").join(
            self.sequences, "sequence_id"
        )
        heads = heads.withColumn("opening", slice_prefix("offset")).drop("symbols")
        other_sequences = self.sequences.withColumnRenamed("sequence_id", "other_id")
        heads = heads.join(
            other_sequences, F.col("other.sequence_id") == F.col("other_id")
        )
        matches = F.zip_with(
            "opening", slice_prefix("other.offset"), lambda a, b: a.eqNullSafe(b)
        )
        head_lcp = F.array_position(F.array_append(matches, False), False) - 1
        ends = heads.select(
            "sequence_id", "head", (F.col("head") + head_lcp).alias("end")
        )
        lcp = (
            F.coalesce(F.col("end") - F.col("offset"), F.lit(0))
            .cast("int")
            .alias("lcp")
        )
        return pairs.join(ends, ["sequence_id", "head"], "left").select(
            "rank", *_SUFFIX_KEY, lcp
        )

    def earlier_matches(self, block_size: int = 1024) -> DataFrame:
        """Return ``matched`` per suffix: the length of its longest prefix that also starts earlier.

        Suffixes that share a prefix form an interval of the array in which every ``lcp`` is at
        least the prefix length, so the best match is the nearest earlier suffix on either side.
        Matches are first resolved within blocks. The few suffixes whose intervals cross a block
        boundary are regrouped into larger blocks, so even an interval that spans most of the array
        is split across tasks.
        """
        entries = self.with_common_prefixes().withColumns(
            {"best": F.lit(0), "open": F.lit(True)}
        )
        resolved, span = [], block_size
        while True:
            blocks = entries.groupBy(F.floor(F.col("rank") / span))
            entries = materialise(
                blocks.applyInArrow(_resolve_block_matches, entries.schema), "intervals"
            )
            if span >= self.size:
                break
            resolved.append(entries.filter("NOT open"))
            entries = entries.filter("open")
            span = span * max(block_size // 16, 2)
        earliest = reduce(DataFrame.unionByName, resolved, entries)
        earliest = earliest.select(
            "rank", F.struct(*_SUFFIX_KEY).alias("first"), "best"
        )
        is_first = F.struct(*_SUFFIX_KEY) == F.col("first")
        matched = (
            F.when(is_first, F.col("best")).otherwise(F.col("length")).alias("matched")
        )
        return self.suffixes.join(earliest, "rank").select(*_SUFFIX_KEY, matched)


def _resolve_block_matches(block: pa.Table) -> pa.Table:
    """Update ``best`` within a block, and mark rows that may have a match outside it as ``open``.

    Each open row's ``lcp`` is recomputed relative to the previous open row.
    """
    block = block.sort_by("rank")
    starts = list(zip(*block.select(_SUFFIX_KEY).to_pydict().values(), strict=True))
    lcp = block["lcp"].to_numpy().copy()
    lcp_above, open_above = _lcp_with_nearest_earlier(starts, lcp.tolist())
    lcp_below, open_below = _lcp_with_nearest_earlier(
        starts[::-1], [_UNBOUNDED, *lcp[:0:-1].tolist()]
    )
    is_open = open_above | open_below[::-1]
    lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    best = np.maximum.reduce([block["best"].to_numpy(), lcp_above, lcp_below[::-1]])
    key_columns = {name: block[name] for name in ("rank", *_SUFFIX_KEY)}
    return pa.table(key_columns | {"lcp": lcp, "best": best, "open": is_open})


def _lcp_with_nearest_earlier(
    starts: list[tuple], lcp: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's LCP with the nearest preceding row that starts earlier.

    Also return a mask of rows that have no such row but share a prefix across the block boundary.
    """
    match_lengths = np.zeros(len(starts), np.int32)
    is_open = np.zeros(len(starts), bool)
    stack: list[tuple[tuple, int]] = []
    for row, (start, min_lcp) in enumerate(zip(starts, lcp, strict=True)):
        while stack and stack[-1][0] > start:
            min_lcp = min(min_lcp, stack.pop()[1])
        if stack:
            match_lengths[row] = min_lcp
        else:
            is_open[row] = min_lcp > 0
        stack.append((start, min_lcp))
    return match_lengths, is_open
