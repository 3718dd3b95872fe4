"""Track which input rows have been ingested into a stored table."""

import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cradlewatch.operators.bounded import broadcast_if_small_count
from cradlewatch.sources.stored_table import StoredTable
from cradlewatch.workspace import materialise

_LEDGER_KEY_COLUMNS = ["ledger_id", "ledger_micros"]
_NO_ROWS = "no rows yet"


class Ledger:
    """Tracks the ids and arrival times of the rows ingested into ``table`` from one input.

    Entries are written before their batch is applied and take effect only once the table commits
    that batch. Interruptions, retries and out-of-order delivery therefore never lose or duplicate rows.
    """

    def __init__(self, table: StoredTable, id_column: str):
        self._table = table
        self._id_column = id_column
        self._entries = table.companion(f"{id_column}_ledger", "input")

    def new_batches(
        self, df: DataFrame, num_batches: int
    ) -> Iterator[tuple[str, DataFrame]]:
        """Split unprocessed rows into up to ``num_batches`` equal ``received_at`` intervals.

        Yields ``(batch_id, batch_df)`` pairs. Apply each batch under its id before requesting the
        next. A new table always gets at least one batch.
        """
        committed_batches = self._table.batches()
        received_micros = F.coalesce(F.unix_micros("received_at"), F.lit(0))
        keyed_df = df.withColumns(
            {"ledger_id": F.col(self._id_column), "ledger_micros": received_micros}
        )
        new_keys_df = keyed_df.select(_LEDGER_KEY_COLUMNS)
        ledger_exists = self._entries.exists()
        if ledger_exists:
            ingested_df = self._entries.read().filter(
                F.col("batch").isin(committed_batches)
            )
            new_keys_df = materialise(
                new_keys_df.join(ingested_df, _LEDGER_KEY_COLUMNS, "left_anti"),
                "new-rows",
            )
        elif set(committed_batches) - {_NO_ROWS} and not self._table.has_companions():
            raise FileNotFoundError(
                "The table has no ledger to tell what it holds; load a new one"
            )
        row_count, min_micros, max_micros = new_keys_df.agg(
            F.count("*"), F.min(_LEDGER_KEY_COLUMNS[1]), F.max(_LEDGER_KEY_COLUMNS[1])
        ).first()
        if not row_count and not committed_batches:
            yield _NO_ROWS, df.limit(0)
        if not row_count:
            return

        start = min_micros
        for end in sorted(
            {
                min_micros + (max_micros - min_micros) * i // num_batches
                for i in range(1, num_batches + 1)
            }
        ):
            batch_id = uuid.uuid4().hex
            in_interval = F.col("ledger_micros").between(start, end)
            batch_metadata = {"batch": F.lit(batch_id), "input": F.lit(self._id_column)}
            self._entries.append(
                new_keys_df.filter(in_interval).withColumns(batch_metadata), batch_id
            )
            batch_df = keyed_df.filter(in_interval & _received_within(start, end))
            if ledger_exists:
                batch_df = batch_df.join(
                    broadcast_if_small_count(new_keys_df, row_count),
                    _LEDGER_KEY_COLUMNS,
                    "left_semi",
                )
            yield batch_id, batch_df.select(df.columns)
            start = end + 1
        self._entries.compact()


def _received_within(start: int, end: int) -> Column:
    """Build a range filter directly on ``received_at`` so predicate pushdown can skip old files."""
    bounds = (F.timestamp_micros(F.lit(micros)) for micros in (start, end))
    return F.col("received_at").between(*bounds) | F.col("received_at").isNull()
