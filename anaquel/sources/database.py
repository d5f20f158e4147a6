"""The target database: a directory of tables, registered as a catalog namespace.

The directory also stores the table and view definitions, so any later application can open it, with or without
a metastore. All overwrites and drops go through the catalog. Paths are never deleted or overwritten directly,
and a directory containing unrelated files is never attached as a table.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from anaquel.concurrency import run_concurrently
from anaquel.functions.sql import identifier, literal, literal_list
from anaquel.scratch import get_shared_folder
from anaquel.sources.definitions import Definition, DefinitionStore

_FOLDER_SUFFIX = ".anaquel"
_METADATA_PREFIX = "anaquel: "
# Replaces the database name in stored view queries, since the directory may be opened under any name.
_DATABASE_PLACEHOLDER = "<database>."
_FORMAT_OPTIONS = {
    "parquet": [],
    "json": ["ignoreNullFields 'true'", "mode 'FAILFAST'"],
}


class Database:
    """A handle to the database `name`, which is created if it does not exist.

    It is stored in ``<name>.anaquel`` under `parent_dir` if given, otherwise in the catalog's default location.
    """

    def __init__(self, spark: SparkSession, name: str, parent_dir: str | None = None):
        self.spark, self.name = spark, name
        location_clause = (
            " LOCATION " + literal(f"{parent_dir}/{name}{_FOLDER_SUFFIX}")
            if parent_dir
            else ""
        )
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {identifier(name)}{location_clause}")
        self.location = spark.catalog.getDatabase(name).locationUri
        self._definitions = DefinitionStore(spark, f"{self.location}/_catalog")
        self.refresh()

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Database:
        """Open the database at `location` from its files alone, registering it under a new unique catalog name."""
        name = f"opened_{uuid.uuid4().hex}"
        spark.sql(f"CREATE DATABASE {name} LOCATION {literal(location)}")
        return cls(spark, name)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty database in the cluster's shared directory, for trial runs."""
        return cls(spark, f"trial_{uuid.uuid4().hex}", get_shared_folder(spark))

    def refresh(self) -> None:
        """Sync the catalog with the tables and views that other applications have created, written or dropped."""
        definitions = self._definitions.all()
        for object_type, restore in (
            ("table", self._restore_table),
            ("view", self._create_view),
        ):
            run_concurrently(
                self.spark,
                *(
                    partial(restore, *entry)
                    for entry in definitions.items()
                    if object_type in entry[1]
                ),
            )
        for name, definition in definitions.items():
            if (
                definition.keys() == {"generation"}
                and self.exists(name)
                and self.details(name)
            ):
                self.spark.sql(f"DROP VIEW {self.qualified(name)}")

    def qualified(self, name: str) -> str:
        return f"{identifier(self.name)}.{identifier(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def details(self, view: str) -> dict[str, Any]:
        """Return the metadata stored by `define_view`, or an empty dict for any other table or view."""
        comment = self.spark.catalog.getTable(self.qualified(view)).description or ""
        return (
            json.loads(comment.removeprefix(_METADATA_PREFIX))
            if comment.startswith(_METADATA_PREFIX)
            else {}
        )

    def all_details(self) -> list[dict[str, Any]]:
        return [
            definition["details"]
            for definition in self._definitions.all().values()
            if "view" in definition
        ]

    def generation(self, name: str) -> int:
        """Return the number of times a table or view with this name has been dropped."""
        return self._definitions.get(name).get("generation", 0)

    def folder(self, table: str) -> str:
        """Return the storage location of `table`."""
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)}"
        ).collect()
        return [row.data_type for row in describe_rows if row.col_name == "Location"][
            -1
        ]

    def create(
        self,
        table: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        by_partition: bool = False,
    ) -> None:
        """Create `table` if it does not exist. With `by_partition`, `overwrite` uses dynamic partition overwrite."""
        if self.exists(table):
            if partition_by:
                # An interrupted job may have written partitions that were never registered in the catalog.
                self.spark.catalog.recoverPartitions(self.qualified(table))
            return
        columns_ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        options = [
            f"partitionOverwriteMode '{'dynamic' if by_partition else 'static'}'",
            *_FORMAT_OPTIONS[file_format],
        ]
        clauses = f"({columns_ddl}) USING {file_format} OPTIONS ({', '.join(options)})"
        clauses += (
            f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        definition = {"table": clauses, "partitioned": bool(partition_by)}
        try:
            self.spark.sql(f"CREATE TABLE {self.qualified(table)} {clauses}")
        except SparkRuntimeException as error:
            if error.getCondition() != "LOCATION_ALREADY_EXISTS":
                raise
            if not self.location.endswith(_FOLDER_SUFFIX):
                raise FileExistsError(
                    f"{self.location}/{table} holds files that may not be this table's"
                ) from error
            self._attach(table, definition)
        self._record(table, definition)

    def drop(self, name: str) -> None:
        """Drop the table or view `name` if it exists."""
        definition = self._definitions.get(name)
        if "view" in definition or "table" in definition:
            self._definitions.put(name, {"generation": definition["generation"] + 1})
        if self.exists(name):
            is_view = (
                self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
            )
            self.spark.sql(
                f"DROP {'VIEW' if is_view else 'TABLE'} {self.qualified(name)}"
            )

    def drop_partitions(self, table: str, partition_spec: Mapping[str, str]) -> None:
        """Drop the partitions matching `partition_spec` one by one, since not every catalog accepts a partial spec."""

        def format_partition_clause(column_values: Iterable[Sequence[str]]) -> str:
            return (
                "PARTITION ("
                + ", ".join(
                    f"{column} = {literal(value)}" for column, value in column_values
                )
                + ")"
            )

        if self.exists(table):
            for (path,) in self.spark.sql(
                f"SHOW PARTITIONS {self.qualified(table)} {format_partition_clause(partition_spec.items())}"
            ).collect():
                column_values = (
                    map(unquote, segment.split("=")) for segment in path.split("/")
                )
                self.spark.sql(
                    f"ALTER TABLE {self.qualified(table)} DROP {format_partition_clause(column_values)}"
                )

    def append(self, table: str, df: DataFrame) -> None:
        self._insert(table, df, overwrite=False)

    def overwrite(self, table: str, df: DataFrame) -> None:
        self._insert(table, df, overwrite=True)

    def save(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> DataFrame:
        """Overwrite `table` with `df`, creating it if needed, and return a DataFrame that reads from it."""
        self.create(table, df.schema, partition_by, file_format)
        self.overwrite(table, df)
        return self.read(table)

    @staticmethod
    def spare(table: str) -> str:
        """Return the name of the other table in a double-buffered ``_a``/``_b`` pair."""
        return table[:-1] + ("b" if table.endswith("a") else "a")

    def define_view(self, view: str, query: str, metadata: Mapping[str, Any]) -> None:
        """Create or replace a view over this database's tables, and store `metadata` with it."""
        definition = {
            "view": query.replace(f"{identifier(self.name)}.", _DATABASE_PLACEHOLDER),
            "details": metadata,
        }
        self._create_view(view, definition)
        self._record(view, definition)

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        columns = self.read(table).columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(
                f"table {table} has the columns {columns}, not {df.columns}"
            )
        df.selectExpr(*map(identifier, columns)).write.insertInto(
            self.qualified(table), overwrite
        )
        if df.sparkSession is not self.spark:
            # Streaming micro-batches run in a separate session with its own file listing cache.
            self.spark.catalog.refreshTable(self.qualified(table))

    def _record(self, name: str, definition: Definition) -> None:
        self._definitions.put(name, {**definition, "generation": self.generation(name)})

    def _restore_table(self, table: str, definition: Definition) -> None:
        if not self.exists(table):
            self._attach(table, definition)
        elif definition["partitioned"]:
            self.spark.catalog.recoverPartitions(self.qualified(table))
        else:
            self.spark.catalog.refreshTable(self.qualified(table))

    def _attach(self, table: str, definition: Definition) -> None:
        location_literal = literal(f"{self.location}/{table}")
        self.spark.sql(
            f"CREATE TABLE {self.qualified(table)} {definition['table']} LOCATION {location_literal}"
        )
        if definition["partitioned"]:
            self.spark.catalog.recoverPartitions(self.qualified(table))

    def _create_view(self, view: str, definition: Definition) -> None:
        """Create the view with its metadata in the comment, as Spark redacts properties mentioning a password or URL."""
        comment = literal(_METADATA_PREFIX + json.dumps(definition["details"]))
        query = definition["view"].replace(
            _DATABASE_PLACEHOLDER, f"{identifier(self.name)}."
        )
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(view)} COMMENT {comment} AS {query}"
        )


class ProgressLog:
    """Tracks a job's completed steps in a table so that a restarted job can skip them.

    The table is append-only. `reset` starts a new ``generation``, and only the latest generation is used.
    """

    def __init__(self, database: Database, job: str):
        self._database = database
        self._table = f"{job}_progress"
        self._writing = threading.Lock()
        database.create(
            self._table, "generation int, step string, finished_at timestamp"
        )
        log_rows = database.read(self._table).selectExpr("generation", "step").collect()
        self._generation = max((row.generation for row in log_rows), default=0)
        self.finished = {
            row.step
            for row in log_rows
            if row.generation == self._generation and row.step is not None
        }

    def record(self, steps: Sequence[str]) -> None:
        self._log(f"explode(array({literal_list(steps)}))")
        self.finished.update(steps)

    def reset(self) -> None:
        self._generation += 1
        self._log("string(NULL)")
        self.finished.clear()

    def _log(self, step_expr: str) -> None:
        query = f"SELECT {self._generation} AS generation, {step_expr} AS step, current_timestamp() AS finished_at"
        with self._writing:
            self._database.append(self._table, self._database.spark.sql(query))
