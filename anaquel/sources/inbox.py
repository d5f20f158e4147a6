"""Ingestion of the raw document feed into collections."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame

from anaquel.concurrency import run_concurrently, map_concurrently
from anaquel.functions.sql import literal, case_when
from anaquel.model.rules import Shape
from anaquel.operators.lookups import prune_by_keys
from anaquel.operators.ordered_inserts import validate_ordered_inserts
from anaquel.operators.reports import union_by_name
from anaquel.operators.skew import repartition_by_size, join_lookup
from anaquel.operators.uniqueness import (
    BYTES_PER_TASK,
    CLAIM_BYTES_EXPR,
    extract_keys,
    get_first_claims,
    judge_claims,
)
from anaquel.operators.validation import filter_arrivals_by_shape
from anaquel.scratch import held
from anaquel.sources.collections import (
    ARRIVALS_TABLE,
    DISPLACED,
    KEYS_TABLE,
    RawCollection,
    read_arrival_verdicts,
    list_collections,
)
from anaquel.sources.database import Database
from anaquel.sources.extracts import SCHEMAS

UNKNOWN = "unknown"
MAIN_FEED = "llegadas"

_OWNER_DDL = "feed string, unique_key string, target string, generation int"
_VERDICT_DDL = (
    "origin struct<file: string, pos: int>, violations array<string>, status string"
)
_ARRIVALS_SCHEMA = f"{SCHEMAS['llegadas']}, {_VERDICT_DDL}, {_OWNER_DDL}"
_KEYS_SCHEMA = f"lookup string, key string, parts array<string>, pos int, id_llegada bigint, {_OWNER_DDL}"


class Inbox:
    """Routes arrivals by label to one collection per schema, creating the collections if needed.

    The collections are partitions of one table, so a mixed feed is read, validated and written once. Documents
    are stored as raw text, the only format that preserves numbers exactly and retains undeclared fields; the
    collection exposes that text as the variant column ``document``. Files are sorted by unique key, then by
    arrival id, and the keys of declared lookups are written to a narrow, separately sorted index table.

    Loads are append-only and idempotent: arrivals that already have a verdict are skipped, so rerunning a completed
    or failed load writes no duplicates. A database supports only one load at a time. Arrival ids are scoped to their
    `feed`, and documents already stored by another feed are treated as earlier.

    A collection is named after its schema unless `names` overrides it. With `keep_unknown`, arrivals with an
    unrecognized label are quarantined under the target ``unknown``; otherwise they are left for other inboxes.
    """

    def __init__(
        self,
        database: Database,
        shapes: Sequence[Shape],
        names: Mapping[str, str] | None = None,
        keep_unknown: bool = False,
    ):
        self.database = database
        self.shapes = shapes
        self.keep_unknown = keep_unknown
        database.create(
            ARRIVALS_TABLE, _ARRIVALS_SCHEMA, ("target", "generation", "status")
        )
        if any(shape.lookups for shape in shapes):
            database.create(KEYS_TABLE, _KEYS_SCHEMA, ("target", "generation"))

        def declare_collection(shape: Shape) -> RawCollection:
            return RawCollection.declare(
                database, (names or {}).get(shape.name, shape.name), shape
            )

        self.collections = map_concurrently(database.spark, declare_collection, shapes)

    @classmethod
    def open(cls, database: Database) -> Inbox:
        """Open an inbox over all raw collections in `database`, using their stored schemas. No collection is created."""
        raw_collections = [
            collection
            for collection in list_collections(database)
            if isinstance(collection, RawCollection)
        ]
        names = {
            collection.shape.name: collection.name for collection in raw_collections
        }
        if len(names) < len(raw_collections):
            raise ValueError(
                "several collections have the same shape, so its label would not say which is meant"
            )
        return cls(
            database,
            [collection.shape for collection in raw_collections],
            names,
            keep_unknown=True,
        )

    def verdicts(self) -> DataFrame:
        """Return every submitted document with its ``target`` collection, ``status`` and ``violations``."""
        return read_arrival_verdicts(
            self.database, self.collections, [UNKNOWN] * self.keep_unknown
        )

    def insert(self, arrivals: DataFrame, feed: str = MAIN_FEED) -> None:
        """Store the first valid arrival for each unique key and quarantine the rest.

        The result does not depend on how a feed is split into loads, or on their order: if a newly loaded document
        arrived before the one that currently holds its key, the current holder is moved to quarantine.
        """
        load = (
            arrivals
            if self.keep_unknown
            else filter_arrivals_by_shape(arrivals, self.shapes)
        )
        earlier = _none_if_empty(self.verdicts())
        with _iter_new_arrivals(load, earlier, feed) as (
            new_arrivals,
            has_overlap,
        ), held(self._claims(new_arrivals)) as claims:
            key_holders = None
            if earlier is not None and any(shape.unique_key for shape in self.shapes):
                key_holders = prune_by_keys(
                    _get_key_holders(earlier), "unique_key", claims.select("unique_key")
                ).selectExpr(
                    "coleccion",
                    "unique_key",
                    f"if(feed = {literal(feed)}, id_llegada, NULL) AS id_llegada",
                )
            verdicts, _ = run_concurrently(
                self.database.spark,
                lambda: judge_claims(
                    claims.drop("lookup_keys"), self.shapes, key_holders
                ),
                lambda: self._append_keys(claims, feed),
            )
            if has_overlap and key_holders is not None:
                # Mark displaced holders first, so a failure cannot leave two accepted documents with the same key.
                self._take_back(claims, key_holders, feed)
            self._append(verdicts, feed)

    def insert_ordered(self, arrivals: DataFrame, feed: str = MAIN_FEED) -> None:
        """Run ordered inserts: within a batch, each collection stops at its first rejected document.

        Loads must run in arrival order, because verdicts from earlier loads are final.
        """
        for collection in self.collections:
            earlier = _none_if_empty(collection.verdicts())
            with _iter_new_arrivals(
                filter_arrivals_by_shape(arrivals, [collection.shape]), earlier, feed
            ) as (new_arrivals, _):
                prior_verdicts = (
                    None
                    if earlier is None
                    else earlier.filter(
                        f"feed = {literal(feed)} OR status = 'accepted'"
                    )
                )
                verdicts = validate_ordered_inserts(
                    new_arrivals, collection.shape, prior_verdicts
                )
            self._append_keys(verdicts.filter("status = 'accepted'"), feed)
            self._append(verdicts, feed)

    def fill(self, shape: Shape, documents: DataFrame) -> None:
        """Run the initial load of a collection with a unique key, from typed documents without arrival ids.

        Valid documents are deduplicated by key, and keys that already exist are skipped.
        """
        arrivals = documents.selectExpr(
            "cast(NULL AS bigint) AS id_llegada",
            f"{literal(shape.name)} AS coleccion",
            "to_json(struct(*), map('ignoreNullFields', 'true')) AS documento",
        )
        claims = (
            extract_keys(arrivals, [shape])
            .filter("unique_key IS NOT NULL")
            .dropDuplicates(["unique_key"])
        )
        key_holders = _get_key_holders(self.verdicts()).filter(
            f"coleccion = {literal(shape.name)}"
        )
        with held(claims.join(key_holders, "unique_key", "anti")) as new_claims:
            self._append_keys(new_claims, MAIN_FEED)
            self._append(new_claims.selectExpr("*", "'accepted' AS status"), MAIN_FEED)

    def verdicts_with_holders(self) -> DataFrame:
        """Return arrival verdicts without the raw text. For a duplicate, ``held_by`` is the id of the arrival that
        holds its key, or null if the holder came from the initial load."""
        join_key_expr = "concat(target, ':', unique_key) AS _claim"
        verdicts = self.verdicts().selectExpr(
            "feed",
            "id_llegada",
            "id_lote",
            "target",
            "status",
            "unique_key",
            join_key_expr,
        )
        key_holders = _get_key_holders(verdicts).selectExpr(
            "_claim", "id_llegada AS held_by"
        )
        duplicates = join_lookup(
            verdicts.filter("status = 'duplicate'"), key_holders, "_claim"
        )
        non_duplicates = verdicts.filter(
            "status != 'duplicate' AND id_llegada IS NOT NULL"
        )
        return union_by_name([duplicates, non_duplicates]).drop("_claim")

    def _claims(self, arrivals: DataFrame) -> DataFrame:
        return extract_keys(
            repartition_by_size(
                arrivals, "id_llegada", CLAIM_BYTES_EXPR, BYTES_PER_TASK
            ),
            self.shapes,
        )

    def _take_back(self, claims: DataFrame, key_holders: DataFrame, feed: str) -> None:
        """Mark key holders as displaced when `claims` contains an earlier arrival with the same key."""
        with held(
            get_first_claims(claims, key_holders).filter("displaced IS NOT NULL")
        ) as displaced:
            if not displaced.isEmpty():
                self._append(
                    displaced.selectExpr(
                        "displaced AS id_llegada",
                        "coleccion",
                        f"'{DISPLACED}' AS status",
                    ),
                    feed,
                )

    def _append(self, verdicts: DataFrame, feed: str) -> None:
        self._write(
            ARRIVALS_TABLE, verdicts, feed, ["status", "unique_key", "id_llegada"]
        )

    def _append_keys(self, claims: DataFrame, feed: str) -> None:
        """Append lookup keys. Call this before writing the documents, so a failure cannot leave any unindexed."""
        if any(shape.lookups for shape in self.shapes):
            lookup_keys = claims.selectExpr(
                "coleccion", "id_llegada", "unique_key", "inline(lookup_keys)"
            )
            self._write(KEYS_TABLE, lookup_keys, feed, ["lookup", "key"])

    def _write(
        self, table: str, df: DataFrame, feed: str, order_by: Sequence[str]
    ) -> None:
        """Append the rows of `df` to their collections' partitions, filling missing columns with null."""
        targets = {
            collection.shape.name: literal(collection.name)
            for collection in self.collections
        }
        generations = {
            collection.shape.name: str(collection.generation)
            for collection in self.collections
        }
        exprs = {column: column for column in df.columns} | {
            "feed": literal(feed),
            "target": case_when("coleccion", targets, literal(UNKNOWN)),
            "generation": case_when("coleccion", generations, "0"),
        }
        dtypes = self.database.read(table).dtypes
        columns = ", ".join(
            f"cast({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in dtypes
        )
        # Spark's writer drops the sort if a partition column is constant. A generator hides that from the optimizer.
        df = df.selectExpr(f"inline(array(struct({columns})))")
        self.database.append(
            table, df.sortWithinPartitions("target", "generation", *order_by)
        )


def _get_key_holders(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter("status = 'accepted' AND unique_key IS NOT NULL")


def _none_if_empty(df: DataFrame) -> DataFrame | None:
    return None if df.isEmpty() else df


@contextmanager
def _iter_new_arrivals(
    load: DataFrame, earlier: DataFrame | None, feed: str
) -> Iterator[tuple[DataFrame, bool]]:
    """Yield the arrivals in `load` with no `earlier` verdict, and whether `feed` has any verdict from the load's lowest id on.

    Ids increase over time, so Parquet statistics prune nearly all of the history, and usually all of it.
    """
    min_id = None if earlier is None else load.selectExpr("min(id_llegada)").first()[0]
    if (
        min_id is None
        or (
            overlap := earlier.filter(
                f"feed = {literal(feed)} AND id_llegada >= {min_id}"
            )
        ).isEmpty()
    ):
        yield load, False
        return
    # Prune the stored ids first, so one stale redelivery does not shuffle every id stored after it.
    load_ids = load.select("id_llegada")
    candidate_ids = prune_by_keys(overlap.select("id_llegada"), "id_llegada", load_ids)
    with held(
        candidate_ids.join(load_ids.distinct(), "id_llegada", "semi")
    ) as seen_ids:
        yield join_lookup(load, seen_ids, "id_llegada", "anti"), True
