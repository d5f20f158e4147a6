"""Table and view definitions, persisted as small JSON files in the database directory.

Without a metastore, Spark's catalog is lost when the application exits. These files let the next one rebuild it.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

Definition = dict[str, Any]


class DefinitionStore:
    """A versioned definition store. Each change atomically adds ``<name>.<version>.json``; the latest version wins.

    Like the tables, the files use the Hadoop FileSystem API, accessed via the JVM since PySpark does not expose it.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._folder = directory
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(directory).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def all(self) -> dict[str, Definition]:
        return {
            name: self._read(name, version)
            for name, version in self._versions("*").items()
        }

    def get(self, name: str) -> Definition:
        """Return the latest definition of `name`, or an empty dict if it was never defined."""
        version = self._versions(name).get(name)
        return self._read(name, version) if version else {}

    def put(self, name: str, definition: Definition) -> None:
        temp_path = self._path(f"{self._folder}/{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(definition).encode())
        finally:
            stream.close()
        if not self._files.rename(
            temp_path, self._file(name, self._versions(name).get(name, 0) + 1)
        ):
            raise OSError(
                f"could not record {name} in {self._folder}; is another job changing the database?"
            )

    def _versions(self, pattern: str) -> dict[str, int]:
        file_statuses = (
            self._files.globStatus(self._path(f"{self._folder}/{pattern}.*.json")) or []
        )
        filename_parts = (
            status.getPath().getName().split(".") for status in file_statuses
        )
        return dict(sorted((name, int(version)) for name, version, _ in filename_parts))

    def _read(self, name: str, version: int) -> Definition:
        stream = self._files.open(self._file(name, version))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _file(self, name: str, version: int):
        return self._path(f"{self._folder}/{name}.{version}.json")
