"""Storage for documents whose embedded arrays may be too large for one task to write.

Parent rows and array pages are stored in internal tables. A public view reassembles one complete document per
parent, and filters on the key are pushed down to all of the underlying tables.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from anaquel.concurrency import run_concurrently, map_concurrently
from anaquel.operators.embedding import (
    PAGE_SIZE,
    ChildTable,
    paginate_children,
    explode_children_outer,
    concat_pages,
)
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup
from anaquel.sources.database import Database


@dataclass(frozen=True)
class PagedDocuments:
    """Documents with paginated arrays, exposed through the view `name` with one row per `key`."""

    database: Database
    name: str
    key: str
    page_size: int = PAGE_SIZE

    def store(self, parents: DataFrame, child_tables: Sequence[ChildTable]) -> None:
        """Overwrite the stored documents with `parents`, embedding each child table as an ordered array."""
        database, key = self.database, self.key

        def write_pages(child_table: ChildTable) -> None:
            pages = paginate_children(child_table, key, self.page_size).selectExpr(
                "*", f"size({child_table.name}) AS n_elements"
            )
            database.save(self._table(child_table.name), pages)

        run_concurrently(
            database.spark,
            lambda: database.save(self._table("parents"), parents),
            lambda: map_concurrently(database.spark, write_pages, child_tables),
        )
        columns = list(parents.columns)
        tables = [database.qualified(self._table("parents"))]
        for name in (child_table.name for child_table in child_tables):
            concat_query = f"SELECT {key}, {concat_pages(name)} AS {name} FROM {database.qualified(self._table(name))}"
            columns.append(f"coalesce({name}, array()) AS {name}")
            tables.append(f"({concat_query} GROUP BY {key}) USING ({key})")
        database.define_view(
            self.name,
            f"SELECT {', '.join(columns)} FROM {' LEFT JOIN '.join(tables)}",
            {},
        )

    def documents(self) -> DataFrame:
        return self.database.read(self.name)

    def elements(self, name: str) -> DataFrame:
        """Explode the array `name` as `explode_children_outer` does, including the key and ``list_length``.

        Pages are read directly, which preserves the parallelism that reassembling the array would lose.
        """
        key = self.key
        pages = self.database.read(self._table(name))
        lengths = summarize(pages, [key], "sum(n_elements) AS list_length")
        parents = (
            self.database.read(self._table("parents"))
            .select(key)
            .join(lengths, key, "left")
        )
        empty_pages = parents.filter("list_length IS NULL").selectExpr(
            key, "0L AS page", "0L AS list_length"
        )
        all_pages = join_lookup(pages, parents, key, "inner").unionByName(
            empty_pages, allowMissingColumns=True
        )
        elements = explode_children_outer(all_pages, name, key, "list_length", "page")
        return elements.selectExpr(
            "* EXCEPT (page, pos)", f"page * {self.page_size} + pos AS pos"
        )

    def _table(self, suffix: str) -> str:
        return f"{self.name}__{suffix}"
