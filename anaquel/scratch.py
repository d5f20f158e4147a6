"""Scratch storage for intermediate results that must survive executor loss.

Results are written to the shared directory configured in ``spark.checkpoint.dir``. They are read back lazily, so
this module never deletes them; cleanup is left to the directory's retention policy.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from anaquel.session import is_local_mode


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's path under the checkpoint directory, which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="anaquel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for the duration of the block. Leaves no files behind; lost partitions are recomputed."""
    rows = rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write `rows` to scratch Parquet files and read them back.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics, so the
    result is broadcast only if it really is small. A checkpoint keeps the optimizer's size estimate, which grows
    without bound across iterative joins.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
