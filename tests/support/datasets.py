"""Access to a directory of source tables from Spark, DuckDB and plain Python."""

import datetime
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from anaquel.sources.extracts import SCHEMAS
from tests.support import rules


@dataclass
class Arrival:
    """A deduplicated arrival record, with the status it would get if all arrivals were inserted sequentially."""

    id: int
    batch: int | None
    label: str | None
    sent: datetime.datetime | None
    text: str | None
    document: dict | None = None
    violations: tuple[str, ...] = ()
    status: str = "unknown_collection"

    def __getitem__(self, path: str):
        return rules.at(self.document, path)

    def values(self, paths: str) -> list:
        return [self[path] for path in paths.split()]


@dataclass
class Dataset:
    name: str
    spark: SparkSession
    folder: Path

    def rows(self, table: str) -> list[dict]:
        return pq.read_table(self.folder / f"{table}.parquet").to_pylist()

    def catalog(self, name: str) -> dict[int, dict]:
        return {
            row["id_entrada"]: row
            for row in self.rows("catalogos")
            if row["lista"] == name
        }

    def query(self, sql: str) -> tuple[list[str], list[tuple]]:
        with duckdb.connect() as connection:
            for table in SCHEMAS:
                connection.register(
                    table, pq.read_table(self.folder / f"{table}.parquet")
                )
            result = connection.sql(sql)
            return result.columns, result.fetchall()

    @cached_property
    def arrivals(self) -> list[Arrival]:
        return self.judge("llegadas", set())

    def judge(self, feed: str, seen_keys: set) -> list[Arrival]:
        """Deduplicate and validate a feed's arrivals in ID order, adding accepted unique keys to `seen_keys`."""
        arrivals_by_id = {
            row["id_llegada"]: Arrival(*row.values()) for row in self.rows(feed)
        }
        arrivals = [arrivals_by_id[arrival_id] for arrival_id in sorted(arrivals_by_id)]
        for arrival in arrivals:
            arrival.document = rules.read(arrival.text)
            if arrival.label not in rules.SHAPES:
                continue
            arrival.violations = tuple(
                rules.violations(arrival.document, arrival.label)
            )
            arrival.status = "invalid" if arrival.violations else "accepted"
            if not arrival.violations and arrival.label in rules.UNIQUE_KEYS:
                key = arrival.label, arrival[rules.UNIQUE_KEYS[arrival.label]]
                arrival.status = "duplicate" if key in seen_keys else "accepted"
                seen_keys.add(key)
        return arrivals

    def sent(self, *labels: str) -> list[Arrival]:
        return [arrival for arrival in self.arrivals if arrival.label in labels]

    def valid(self, *labels: str) -> list[Arrival]:
        return [arrival for arrival in self.sent(*labels) if not arrival.violations]

    def accepted(self, label: str) -> list[Arrival]:
        return [arrival for arrival in self.sent(label) if arrival.status == "accepted"]


def group_by(items, key) -> dict:
    """Group `items` into lists by `key`, preserving input order within each group."""
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def assert_same_rows(actual, expected, context: str = "") -> None:
    """Assert that both inputs contain the same rows, counting duplicates and ignoring order."""
    actual_counts = Counter(map(tuple, actual))
    expected_counts = Counter(map(tuple, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    if unexpected or missing:
        raise AssertionError(
            f"{context}: {len(unexpected)} unexpected rows, such as {str(sorted(unexpected, key=str)[:3])[:900]};"
            f" {len(missing)} missing, such as {str(sorted(missing, key=str)[:3])[:900]}"
        )
