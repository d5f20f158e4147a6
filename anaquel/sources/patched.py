"""A merge-on-read table that supports upserts without a full rewrite each time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from anaquel.operators.lookups import prune_by_keys
from anaquel.operators.upserts import upsert
from anaquel.sources.database import Database

# Compact once the patch exceeds this fraction of the base row count, which keeps the amortized rewrite cost constant.
MAX_PATCH_RATIO = 0.2


@dataclass(frozen=True)
class PatchedTable:
    """A view `name` that overlays a base table with a patch table of changed rows, matched on `key`.

    The base and the patch each alternate between two tables. Readers see the active tables until the standby ones are
    fully written and the view switches to them, so an interrupted merge has no visible effect.
    """

    database: Database
    name: str
    key: str

    def exists(self) -> bool:
        return self.database.exists(self.name)

    def read(self) -> DataFrame:
        return self.database.read(self.name)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which may be derived from the view itself."""
        base_table = self._spare("base")
        self.database.save(base_table, df)
        self.database.define_view(
            self.name,
            f"SELECT * FROM {self.database.qualified(base_table)}",
            {"base": base_table},
        )

    def merge(self, changes: DataFrame, version_col: str) -> None:
        """Upsert `changes` into the table. `changes` is evaluated several times."""
        database = self.database
        key = self.key
        tables = self.database.details(self.name)
        changed_keys = changes.select(key)
        affected_df = prune_by_keys(
            database.read(tables["base"]), key, changed_keys
        ).join(changed_keys, key, "semi")
        if "patch" in tables:
            previous_patch_df = database.read(tables["patch"])
            affected_df = affected_df.join(previous_patch_df, key, "anti").unionByName(
                previous_patch_df
            )
        tables["patch"] = self._spare("patch")
        patch_df = database.save(
            tables["patch"], upsert(affected_df, changes, key, version_col)
        )

        base_table = database.qualified(tables["base"])
        patch_table = database.qualified(tables["patch"])
        columns = ", ".join(self.read().columns)
        query = f"SELECT {columns} FROM {base_table} ANTI JOIN {patch_table} USING ({key}) UNION ALL SELECT {columns} FROM {patch_table}"
        database.define_view(self.name, query, tables)
        if patch_df.count() > MAX_PATCH_RATIO * database.read(tables["base"]).count():
            self.replace(self.read())

    def _spare(self, role: str) -> str:
        active_table = (
            self.database.details(self.name).get(role) if self.exists() else None
        )
        return Database.spare(active_table) if active_table else f"{self.name}_{role}_a"
