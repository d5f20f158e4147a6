"""Streaming sinks. State is stored in tables, and each micro-batch reads only the part it needs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from anaquel.operators.lookups import prune_by_keys
from anaquel.operators.validation import deduplicate_arrivals
from anaquel.scratch import held
from anaquel.sources.database import Database
from anaquel.streaming.feed import Trigger, start

# Compaction runs once the number of uncompacted batches reaches this value plus a quarter of those already
# compacted. This keeps the cost of compaction a constant fraction of the stream's total work.
MIN_BATCHES_TO_FOLD = 16


def start_deduplicated_stream(
    arrivals: DataFrame,
    database: Database,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a stream that passes each arrival to `write_batch` once, even if it is delivered late or repeatedly.

    Duplicates within a batch are combined before the shuffle, so a heavily repeated arrival causes no task skew.
    Ids from earlier batches are stored in a state table. Because ids increase over time, Parquet statistics prune
    nearly all of that table on read.
    """
    seen_table = f"{name}_seen"
    database.create(seen_table, "id_llegada bigint, batch bigint")

    def write_new_arrivals(batch_df: DataFrame, batch_id: int) -> None:
        with held(deduplicate_arrivals(batch_df)) as deduped_df:
            ids_df = deduped_df.select("id_llegada")
            seen_df = database.read(seen_table).filter(f"batch < {batch_id}")
            write_batch(
                deduped_df.join(
                    prune_by_keys(seen_df, "id_llegada", ids_df), "id_llegada", "anti"
                ),
                batch_id,
            )
            database.append(seen_table, ids_df.selectExpr("*", f"{batch_id}L AS batch"))

    return start(arrivals, database, name, write_new_arrivals, trigger)


@dataclass(frozen=True)
class RunningAggregate:
    """An incrementally maintained view `name` that aggregates all arrivals so far into one row per `key`.

    `summarize` aggregates a batch to one row per key. `merges` maps each non-key column to the aggregate expression
    that merges these partial results. `shown` lists the view's select expressions over the merged result.
    """

    name: str
    key: Sequence[str]
    summarize: Callable[[DataFrame], DataFrame]
    merges: Mapping[str, str]
    shown: Sequence[str]

    def start(
        self, arrivals: DataFrame, database: Database, trigger: Trigger
    ) -> StreamingQuery:
        """Start the stream. Each batch overwrites its own partition of partial aggregates, so reruns are idempotent."""
        schema = self.summarize(
            database.spark.createDataFrame([], arrivals.schema)
        ).schema
        database.create(
            self._table,
            StructType([*schema]).add("batch", "long"),
            ["batch"],
            by_partition=True,
        )
        if not database.exists(self.name):
            self._show(database, n_folded=0)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            database.overwrite(
                self._table,
                self.summarize(batch_df).selectExpr("*", f"{batch_id}L AS batch"),
            )
            n_folded = database.details(self.name)["n_folded"]
            if batch_id - n_folded >= MIN_BATCHES_TO_FOLD + n_folded // 4:
                self._fold(database, n_folded, batch_id)

        return start_deduplicated_stream(
            arrivals, database, self.name, write_batch, trigger
        )

    @property
    def _table(self) -> str:
        return f"{self.name}_batches"

    def _fold(self, database: Database, n_folded: int, n_committed: int) -> None:
        """Compact the first `n_committed` batches, which can no longer be rerun, into partition `-n_committed`."""
        merged_df = database.spark.sql(
            self._merged(database, n_folded, f"AND batch < {n_committed}")
        )
        database.overwrite(
            self._table, merged_df.selectExpr("*", f"{-n_committed}L AS batch")
        )
        self._show(database, n_committed)

    def _show(self, database: Database, n_folded: int) -> None:
        query = (
            f"SELECT {', '.join(self.shown)} FROM ({self._merged(database, n_folded)})"
        )
        database.define_view(self.name, query, {"n_folded": n_folded})

    def _merged(self, database: Database, n_folded: int, extra_filter: str = "") -> str:
        keys = ", ".join(self.key)
        aggs = ", ".join(f"{expr} AS {column}" for column, expr in self.merges.items())
        batch_filter = f"batch = {-n_folded} OR batch >= {n_folded} {extra_filter}"
        return f"SELECT {keys}, {aggs} FROM {database.qualified(self._table)} WHERE {batch_filter} GROUP BY {keys}"
