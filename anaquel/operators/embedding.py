"""Embed child rows in their parent documents, and explode them back into rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup, find_keys_to_salt, add_row_number
from anaquel.scratch import materialize

# Longer arrays are sorted and collected in parallel, in pages of this size. It doesn't affect the output documents.
PAGE_SIZE = 10_000


@dataclass(frozen=True)
class ChildTable:
    """Child rows to embed under `name`. All columns are embedded except the parent key and those in `hidden`.

    `order_by` lists SQL expressions (ascending, nulls first) that must uniquely order the children of a parent.
    """

    name: str
    rows: DataFrame
    order_by: Sequence[str]
    hidden: Sequence[str] = ()

    def element(self, key: str) -> str:
        return f"struct({', '.join(column for column in self.rows.columns if column not in (key, *self.hidden))})"

    def ordered_list(self, key: str) -> str:
        """Return the aggregate expression that collects a bounded group of child rows into a sorted array."""
        sort_fields = ", ".join(
            f"{expression} AS _by{i}" for i, expression in enumerate(self.order_by)
        )
        return f"sort_array(collect_list(struct({sort_fields}, {self.element(key)} AS element))).element"


def embed_one(parents: DataFrame, key: str, children: ChildTable) -> DataFrame:
    """Embed each parent's first child as a struct (null if it has none), with the child count in ``n_<name>``."""
    name = children.name
    first_child_expr = f"min_by({children.element(key)}, struct({', '.join(children.order_by)})) AS {name}"
    first_children = summarize(
        children.rows, [key], first_child_expr, f"count(*) AS n_{name}"
    )
    return parents.join(first_children, key, "left").fillna({f"n_{name}": 0})


def embed_top_n(
    parents: DataFrame, key: str, children: ChildTable, limit: int
) -> DataFrame:
    """Embed each parent's top `limit` children as an array in descending order, with the total count in ``n_<name>``.

    Spark also applies a row number limit before the shuffle, so each task shuffles few rows for a hot key.
    """
    name = children.name
    order_desc = ", ".join(f"{expression} DESC" for expression in children.order_by)
    ranked = children.rows.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key} ORDER BY {order_desc}) AS _place"
    )
    top_children = summarize(
        ranked.filter(f"_place <= {limit}"),
        [key],
        f"reverse({children.ordered_list(key)}) AS {name}",
    )
    counts = summarize(children.rows, [key], f"count(*) AS n_{name}")
    return (
        parents.join(top_children, key, "left")
        .join(counts, key, "left")
        .selectExpr(
            *parents.columns,
            f"coalesce({name}, array()) AS {name}",
            f"coalesce(n_{name}, 0) AS n_{name}",
        )
    )


def embed_many(
    parents: DataFrame,
    key: str,
    child_tables: Sequence[ChildTable],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one row per parent, with its children from each child table embedded as a sorted array.

    Child tables are aggregated separately to avoid join fan-out. Long arrays are built as pages in parallel and
    then concatenated. For arrays that may not fit in a row, see `anaquel.sources.long_lists`.
    """
    for children in child_tables:
        name = children.name
        arrays, pages = _collect_children(children, key, page_size)
        if pages is not None:
            arrays = arrays.union(
                summarize(pages, [key], f"{concat_pages(name)} AS {name}")
            )
        array_expr = f"coalesce({name}, array()) AS {name}"
        parents = parents.join(arrays, key, "left").selectExpr(
            *parents.columns, array_expr
        )
    return parents


def paginate_children(children: ChildTable, key: str, page_size: int) -> DataFrame:
    """Split each key's children into pages of up to `page_size`, as rows of key, ``page`` and array."""
    short_arrays, pages = _collect_children(children, key, page_size)
    short_arrays = short_arrays.selectExpr(key, "0L AS page", children.name)
    return short_arrays if pages is None else short_arrays.union(pages)


def concat_pages(name: str) -> str:
    """Return the aggregate expression that concatenates a key's pages from `paginate_children` into one array."""
    return f"flatten(sort_array(collect_list(struct(page, {name}))).{name})"


def explode_children(documents: DataFrame, name: str, *parent_exprs: str) -> DataFrame:
    """Explode the array `name` into one row per element, with `parent_exprs`, its index ``pos`` and its fields."""
    exploded = documents.selectExpr(
        *parent_exprs, f"posexplode({name}) AS (pos, _element)"
    )
    return exploded.selectExpr(*exploded.columns[:-1], "_element.*")


def explode_children_outer(
    documents: DataFrame, name: str, *parent_exprs: str
) -> DataFrame:
    """Like `explode_children`, but an empty array produces one row with ``pos`` -1 and null fields."""
    exploded = documents.selectExpr(
        *parent_exprs, f"posexplode_outer({name}) AS (pos, _element)"
    )
    return exploded.selectExpr(
        *exploded.columns[:-2], "coalesce(pos, -1) AS pos", "_element.*"
    )


def _collect_children(
    children: ChildTable, key: str, page_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return arrays of up to `page_size` children, and pages of any longer ones. Only those are ranked, in parallel."""
    rows = children.rows.filter(f"{key} IS NOT NULL")
    array_expr = f"{children.ordered_list(key)} AS {children.name}"
    paged_keys = materialize(
        rows.groupBy(key).count().filter(f"count > {page_size}").select(key)
    )
    if paged_keys.isEmpty():
        return summarize(rows, [key], array_expr), None
    hot_keys = find_keys_to_salt(rows, {key: paged_keys})[key]
    unpaged_rows, paged_rows = (
        join_lookup(rows, paged_keys, key, how, hot_keys) for how in ("anti", "semi")
    )
    ranked = add_row_number(paged_rows, key, children.order_by, "_place")
    return summarize(unpaged_rows, [key], array_expr), summarize(
        ranked, [key, f"_place div {page_size} AS page"], array_expr
    )
