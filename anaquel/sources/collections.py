"""Collections: named sets of accepted documents, each with a schema and a quarantine for rejected documents.

A load writes all its documents once, to a table partitioned by ``status``, so a collection and its quarantine
always reflect the same validation results. The collection itself is a view over the accepted partition, with its
validation rules stored in the view comment, and can be queried by name in plain SQL.

Dropping and recreating a collection starts a new *generation*, which is isolated from earlier generations' files.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructType

from anaquel.functions import json_values, lookup_keys
from anaquel.functions.sql import identifier, literal, literal_list, case_when
from anaquel.model.rules import Lookup, Shape
from anaquel.operators.lookups import filter_by_keys, filter_by_requests, prune_by_keys
from anaquel.operators.skew import join_by_measured_size
from anaquel.operators.uniqueness import BYTES_PER_TASK, CLAIM_BYTES_EXPR
from anaquel.operators.validation import violation_details_expr, violation_message_expr
from anaquel.sources.database import Database
from anaquel.sources.layouts import sort_for_lookups

# Tables shared by all raw collections: the documents, and the key index for their declared lookups.
ARRIVALS_TABLE = "arrivals"
KEYS_TABLE = "arrival_keys"

# Both tables are append-only. A row with this status is a tombstone for the accepted arrival with the same id.
DISPLACED = "displaced"

# The values to match on a lookup's paths, or on a leading prefix of those paths.
LookupKey = Sequence[str | int | float]

_RAW_COLUMNS = ("feed", "id_llegada", "id_lote", "enviado", "documento")

# For a row of a few short values, the JSON length approximates the in-memory size.
_MATCH_BYTES_EXPR = "octet_length(to_json(struct(*)))"


@dataclass(frozen=True)
class Collection:
    """A collection of typed documents. `table` stores both accepted and quarantined documents."""

    database: Database
    name: str
    shape: Shape
    table: str
    generation: int

    @staticmethod
    def find(database: Database, name: str) -> Collection | None:
        """Return the collection `name` with its stored schema, or None if it does not exist."""
        if not database.exists(_to_view_name(name)):
            return None
        metadata = database.details(_to_view_name(name))
        if metadata.get("collection") != name:
            raise ValueError(
                f"{database.name}.{_to_view_name(name)} exists but is not a collection called {name}"
            )
        return _collection_from_metadata(database, metadata)

    @staticmethod
    def open(database: Database, name: str) -> Collection:
        collection = Collection.find(database, name)
        if collection is None:
            raise LookupError(f"there is no collection {name} in {database.name}")
        return collection

    @staticmethod
    def create(
        database: Database,
        name: str,
        shape: Shape,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> Collection:
        """Get or create a collection of typed documents with the columns of `schema`.

        With `partition_by`, its table uses dynamic partition overwrite: only the partitions written are replaced.
        """
        existing = Collection._existing(database, name, shape)
        collection = existing or _new_typed_collection(database, name, shape)
        table_schema = (
            StructType([*schema])
            .add("violations", ArrayType(StringType()))
            .add("status", StringType())
        )
        database.create(
            collection.table,
            table_schema,
            (*partition_by, "status"),
            by_partition=bool(partition_by),
        )
        return existing or collection._bind()

    def documents(self) -> DataFrame:
        """Return the accepted documents."""
        return self.database.read(_to_view_name(self.name))

    def verdicts(self) -> DataFrame:
        """Return all submitted documents with their validation ``status`` and ``violations``."""
        return self.database.read(self.table)

    def quarantine(self) -> DataFrame:
        """Return the rejected documents with ``reasons`` (readable messages that never expose field values) and
        ``explanations`` (each violation's path and rule, with the title and description from the schema).
        """
        messages_expr = f"transform(violations, violation -> {violation_message_expr('violation', self.shape)})"
        reasons_by_status = {
            "invalid": messages_expr,
            "duplicate": f"array({literal(f'{self.shape.unique_key} is taken by an earlier document')})",
            "skipped": f"concat(array('an earlier document stopped its batch'), {messages_expr})",
        }
        reasons_expr = case_when(
            "status", reasons_by_status, "array(replace(status, '_', ' '))"
        )
        explanations_expr = f"transform(violations, violation -> {violation_details_expr('violation', self.shape)})"
        rejected_df = self.verdicts().filter("status != 'accepted'")
        return rejected_df.selectExpr(
            "*", f"{reasons_expr} AS reasons", f"{explanations_expr} AS explanations"
        )

    def lookup(self, name: str, search_keys: Iterable[LookupKey]) -> DataFrame:
        """Return each document that matches any of `search_keys` on the declared lookup `name`, once."""
        lookup = self.shape.lookup(name)
        return filter_by_requests(
            self.documents(),
            [dict(zip(lookup.paths, key)) for key in search_keys],
            lookup.within,
        )

    @classmethod
    def _existing(
        cls, database: Database, name: str, shape: Shape
    ) -> Collection | None:
        """Like `find`, but raise if the collection exists with a different schema or storage type."""
        existing = Collection.find(database, name)
        if existing and (type(existing) is not cls or existing.shape != shape):
            raise ValueError(
                f"collection {name} exists as {existing.shape.name} in {existing.table}"
            )
        return existing

    def _bind(self, hidden: Sequence[str] = ()) -> Collection:
        metadata = {
            "collection": self.name,
            "table": self.table,
            "generation": self.generation,
            "shape": self.shape.name,
            "unique_key": self.shape.unique_key,
            "lookups": [
                [lookup.name, lookup.paths, lookup.within]
                for lookup in self.shape.lookups
            ],
            "validator": self.shape.to_validator(),
        }
        self.database.define_view(
            _to_view_name(self.name), self._accepted(hidden), metadata
        )
        return self

    def _accepted(self, hidden: Sequence[str]) -> str:
        excluded_columns = ", ".join(["violations", "status", *map(identifier, hidden)])
        return f"SELECT * EXCEPT ({excluded_columns}) FROM {self.database.qualified(self.table)} WHERE status = 'accepted'"

    def _drop_rows(self) -> None:
        for table in (self.table, Database.spare(self.table)):
            self.database.drop(table)


class RawCollection(Collection):
    """A collection of raw documents, stored in the `ARRIVALS_TABLE` partitions for its name and generation."""

    @staticmethod
    def declare(database: Database, name: str, shape: Shape) -> RawCollection:
        """Return the raw collection `name`, creating it with the schema `shape` if it does not exist."""
        if existing := RawCollection._existing(database, name, shape):
            return existing
        return RawCollection(
            database,
            name,
            shape,
            ARRIVALS_TABLE,
            database.generation(_to_view_name(name)),
        )._bind()

    def verdicts(self) -> DataFrame:
        return read_arrival_verdicts(self.database, [self])

    def keys(self) -> DataFrame:
        """Return the key index: a row per ``lookup``, ``key`` and document, with ``parts`` and array position ``pos``.

        Keys are written before their documents, so some may be duplicated or have no accepted document.
        """
        return self.database.read(KEYS_TABLE).filter(partition_predicate([self]))

    def lookup(
        self, name: str, search_keys: Iterable[LookupKey] | DataFrame
    ) -> DataFrame:
        """Return each document that matches any of `search_keys` on the declared lookup `name`, once.

        `search_keys` may also be a DataFrame of any size, with one column per lookup path. Keys and documents are
        stored sorted, so Parquet data skipping avoids reading most of both, and no document is parsed.
        """
        return self._with_keys(name, search_keys)

    def matches(
        self, name: str, search_keys: Iterable[LookupKey] | DataFrame
    ) -> DataFrame:
        """Like `lookup`, but return one row per match, including the matching key's ``parts`` and ``pos``."""
        return self._with_keys(name, search_keys, "parts", "pos")

    def _with_keys(
        self, name: str, search_keys: Iterable[LookupKey] | DataFrame, *key_columns: str
    ) -> DataFrame:
        key_fields = self.shape.key_fields(self.shape.lookup(name))
        index_df = self.keys().filter(f"lookup = {literal(name)}")
        if isinstance(search_keys, DataFrame):
            search_keys = search_keys.selectExpr(
                lookup_keys.build_key_from_columns(key_fields, search_keys.columns)
            )
            index_df = filter_by_keys(
                prune_by_keys(index_df, "key", search_keys), "key", search_keys
            )
        else:
            index_df = index_df.filter(
                lookup_keys.matches_any_key(key_fields, search_keys)
            )
        sort_column = "unique_key" if self.shape.unique_key else "id_llegada"
        candidates_df = prune_by_keys(
            self.verdicts().filter("status = 'accepted'"),
            sort_column,
            index_df.select(sort_column),
        )
        join_key_expr = "struct(feed, id_llegada, unique_key) AS _document"
        matches_df = index_df.selectExpr(join_key_expr, *key_columns).distinct()
        documents_df = candidates_df.selectExpr(join_key_expr, *_RAW_COLUMNS)
        return join_by_measured_size(
            documents_df,
            matches_df,
            "_document",
            (CLAIM_BYTES_EXPR, _MATCH_BYTES_EXPR),
            BYTES_PER_TASK,
        ).drop("_document")

    def _accepted(self, hidden: Sequence[str]) -> str:
        from_where_status = f"FROM {self.database.qualified(self.table)} WHERE {partition_predicate([self])} AND status ="
        document_expr = f"{json_values.parse_lenient('documento')} AS document"
        accepted_query = f"SELECT {', '.join(_RAW_COLUMNS)}, {document_expr} {from_where_status} 'accepted'"
        if self.shape.unique_key is None:
            return accepted_query
        tombstones_query = f"SELECT feed, id_llegada {from_where_status} '{DISPLACED}'"
        return f"SELECT * FROM ({accepted_query}) ANTI JOIN ({tombstones_query}) USING (feed, id_llegada)"

    def _drop_rows(self) -> None:
        for table in (ARRIVALS_TABLE, KEYS_TABLE):
            self.database.drop_partitions(
                table, {"target": self.name, "generation": str(self.generation)}
            )


def list_collections(database: Database) -> list[Collection]:
    """Return all collections in `database`, sorted by name."""
    collection_metadata = (
        metadata for metadata in database.all_details() if "collection" in metadata
    )
    return sorted(
        (
            _collection_from_metadata(database, metadata)
            for metadata in collection_metadata
        ),
        key=lambda collection: collection.name,
    )


def partition_predicate(
    collections: Sequence[Collection], other_targets: Sequence[str] = ()
) -> str:
    """Build a SQL predicate selecting the shared tables' partitions for raw `collections` and `other_targets`."""
    collection_filters = [
        f"target = {literal(collection.name)} AND generation = {collection.generation}"
        for collection in collections
    ]
    target_filters = (
        [f"target IN ({literal_list(other_targets)})"] if other_targets else []
    )
    return f"({' OR '.join([*collection_filters, *target_filters]) or 'false'})"


def read_arrival_verdicts(
    database: Database,
    collections: Sequence[Collection],
    other_targets: Sequence[str] = (),
) -> DataFrame:
    """Return one row per raw document submitted to `collections` or `other_targets`, with its current status."""
    arrivals_df = (
        database.read(ARRIVALS_TABLE)
        .filter(partition_predicate(collections, other_targets))
        .drop("generation")
    )
    tombstones_df = arrivals_df.filter(f"status = '{DISPLACED}'")
    if not tombstones_df.inputFiles():
        return arrivals_df
    join_keys = ["target", "feed", "id_llegada"]
    corrections_df = tombstones_df.selectExpr(*join_keys, "'duplicate' AS _corrected")
    joined_df = arrivals_df.filter(f"status != '{DISPLACED}'").join(
        corrections_df, join_keys, "left"
    )
    return joined_df.selectExpr(
        *arrivals_df.drop("status").columns, "coalesce(_corrected, status) AS status"
    )


def publish_collection(
    database: Database,
    name: str,
    shape: Shape,
    validated_df: DataFrame,
    hidden: Sequence[str] = (),
) -> Collection:
    """Replace the contents of a typed collection and its quarantine with `validated_df`.

    Readers see the previous contents until the write completes. The `hidden` columns are stored with the validation
    results but excluded from the collection's view.
    """
    if existing := Collection._existing(database, name, shape):
        collection = replace(existing, table=Database.spare(existing.table))
    else:
        collection = _new_typed_collection(database, name, shape)
    database.save(
        collection.table, sort_for_lookups(validated_df, shape, "status"), ["status"]
    )
    return collection._bind(hidden)


def drop(database: Database, name: str) -> None:
    """Drop a collection, including its documents, quarantine, rules and unique key. No-op if it does not exist.

    The catalog deletes the files it manages. Files written by an earlier application without a metastore remain in
    the directory, but are never visible to a collection again.
    """
    if collection := Collection.find(database, name):
        database.drop(_to_view_name(name))
        collection._drop_rows()


def _new_typed_collection(database: Database, name: str, shape: Shape) -> Collection:
    generation = database.generation(_to_view_name(name))
    return Collection(
        database,
        name,
        shape,
        f"{_to_view_name(name)}_verdicts_{generation}_a",
        generation,
    )


def _collection_from_metadata(database: Database, metadata: dict) -> Collection:
    lookups = tuple(
        Lookup(name, tuple(paths), within)
        for name, paths, within in metadata["lookups"]
    )
    shape = Shape.from_validator(
        metadata["shape"], metadata["validator"], metadata["unique_key"], lookups
    )
    collection_cls = (
        RawCollection if metadata["table"] == ARRIVALS_TABLE else Collection
    )
    return collection_cls(
        database,
        metadata["collection"],
        shape,
        metadata["table"],
        metadata["generation"],
    )


def _to_view_name(name: str) -> str:
    """Replace dots, which catalog names cannot contain: ``clientes.v1`` becomes the view ``clientes_v1``."""
    return name.replace(".", "_")
