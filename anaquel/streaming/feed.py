"""Helpers for reading the arrivals feed as a stream and for starting and backfilling queries over it."""

import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from anaquel.operators.skew import ensure_parallelism
from anaquel.session import set_conf_defaults, get_local_mode_settings
from anaquel.sources.database import Database
from anaquel.sources.extracts import SCHEMAS

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_STREAM_START_LOCK = threading.Lock()


def read_feed(
    spark: SparkSession, directory: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files of arrivals from `directory`, oldest first, using the feed's declared schema."""
    reader = spark.readStream.schema(SCHEMAS["llegadas"])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(directory)


def start(
    stream_df: DataFrame,
    database: Database,
    name: str,
    write_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start or resume the streaming query `name`. Its checkpoint is stored alongside its output tables."""
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.foreachBatch(write_batch).trigger(**trigger)
    # A streaming query copies the session config on start, so the config can be restored immediately afterwards.
    with _STREAM_START_LOCK:
        temp_conf_keys = set_conf_defaults(spark, get_local_mode_settings(spark))
        try:
            return writer.start(
                checkpointLocation=f"{database.location}/_streams/{name}"
            )
        finally:
            for key in temp_conf_keys:
                spark.conf.unset(key)


def backfill(
    arrivals: DataFrame,
    database: Database,
    name: str,
    start_stream: Callable[[DataFrame], StreamingQuery],
    deliveries: int = 2,
) -> None:
    """Replay archived arrivals through a streaming query in arrival order.

    Arrivals not yet in the table ``<name>_landing`` are appended to it in one write, as partitions of roughly equal
    size. Each run exposes one more partition to the query, which resumes from its checkpoint, catches up and stops.
    A live feed can continue writing to any partition of that table.
    """
    landing_table = f"{name}_landing"
    database.create(landing_table, f"{SCHEMAS['llegadas']}, delivery int", ["delivery"])
    if not (existing_df := database.read(landing_table)).isEmpty():
        arrivals = arrivals.join(
            existing_df.select("id_llegada").distinct(), "id_llegada", "anti"
        )

    probabilities = ", ".join(str(i / deliveries) for i in range(1, deliveries + 1))
    quantiles = arrivals.selectExpr(
        f"percentile_approx(id_llegada, array({probabilities}), 1000)"
    ).first()[0]
    boundaries = sorted(set((quantiles or [])[:-1]))
    partition_expr = " + ".join(
        ["0", *(f"int(id_llegada > {boundary})" for boundary in boundaries)]
    )
    database.append(
        landing_table,
        ensure_parallelism(arrivals).selectExpr("*", f"{partition_expr} AS delivery"),
    )

    cumulative_globs = [
        "{" + ",".join(map(str, range(last_partition + 1))) + "}"
        for last_partition in range(len(boundaries))
    ]
    for pattern in [*cumulative_globs, "*"]:
        start_stream(
            read_feed(
                database.spark, f"{database.folder(landing_table)}/delivery={pattern}"
            )
        ).awaitTermination()
