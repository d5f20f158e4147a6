"""Look up documents by key, by multiple fields, by date range and by array contents.

Predicates on columns and nested fields are pushed down to the Parquet scan, where a layout from
`anaquel.sources.layouts` enables file skipping. Predicates on array elements scan only the array column.
"""

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from anaquel.functions.sql import safe_literal
from anaquel.operators.skew import join_lookup
from anaquel.scratch import materialize

MAX_PUSHED_KEYS = 1_000

# Equality filters, as a mapping of dotted path to value. Omitted paths match any value, including null.
Request = Mapping[str, str | int | float]


def filter_by_values(documents: DataFrame, path: str, values: Sequence) -> DataFrame:
    """Return the documents whose value at `path` is in `values`, which should be a short list."""
    return documents.filter(col(path).isin(list(values)))


def filter_by_keys(documents: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Semi-join the documents on `key` with `lookup_keys`, a single-column DataFrame of any size. Nulls never match."""
    return join_lookup(
        documents.filter(f"{key} IS NOT NULL"),
        lookup_keys.toDF(key).distinct(),
        key,
        "semi",
    )


def prune_by_keys(df: DataFrame, key: str, lookup_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows whose string or integer `key` is in the single-column DataFrame `lookup_keys`.

    A join scans the full table regardless of its sort order. Apply this filter first to enable Parquet data
    skipping: it pushes down an IN list if there are few keys, and their min/max range otherwise.
    """
    lookup_keys = lookup_keys.toDF(key).filter(f"{key} IS NOT NULL")
    n_keys, *bounds = lookup_keys.selectExpr(
        f"approx_count_distinct({key}, 0.2)", f"min({key})", f"max({key})"
    ).first()
    if bounds[0] is None:
        return df.filter("false")
    if n_keys > MAX_PUSHED_KEYS or bounds[0] == bounds[1]:
        return df.filter(
            f"{key} >= {safe_literal(bounds[0])} AND {key} <= {safe_literal(bounds[1])}"
        )
    return df.filter(
        f"{key} IN ({', '.join(safe_literal(value) for (value,) in lookup_keys.distinct().collect())})"
    )


def filter_by_date_range(
    documents: DataFrame, path: str, start: datetime.date, end: datetime.date
) -> DataFrame:
    """Return the documents dated from `start` (inclusive) to `end` (exclusive), so adjacent ranges don't overlap."""
    return documents.filter(f"{path} >= DATE '{start}' AND {path} < DATE '{end}'")


def match_requests(documents: DataFrame, requests: Sequence[Request]) -> DataFrame:
    """Evaluate several requests in one scan, returning one row per match with a 1-based ``request_no``."""
    predicates = [_build_predicate(request) for request in requests]
    request_no_exprs = ", ".join(
        f"if({predicate}, {request_no}, 0)"
        for request_no, predicate in enumerate(predicates, 1)
    )
    matches = documents.filter(" OR ".join(predicates))
    return matches.selectExpr(
        f"explode(array_remove(array({request_no_exprs}), 0)) AS request_no", "*"
    )


def filter_by_requests(
    documents: DataFrame, requests: Sequence[Request], within: str | None = None
) -> DataFrame:
    """Return the documents matching any request. With `within`, one element of that array must match it in full."""
    predicate = (
        " OR ".join(
            _build_predicate(request, "item" if within else "") for request in requests
        )
        or "false"
    )
    return documents.filter(
        f"exists({within}, item -> {predicate})" if within else predicate
    )


def join_active_periods(
    df: DataFrame, date_col: str, periods: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each row to every period that contains its `date_col`, with both bounds inclusive.

    A pure range join compares every pair of rows. To avoid that, each period is exploded into the months it
    overlaps and equi-joined on month, so a row is compared once with each period in its own month.
    """
    months_expr = f"sequence({_month_number(start_col)}, {_month_number(end_col)})"
    periods_by_month = periods.filter(f"{start_col} <= {end_col}").selectExpr(
        "*", f"explode({months_expr}) AS _month"
    )
    rows_by_month = df.filter(f"{date_col} IS NOT NULL").selectExpr(
        "*", f"{_month_number(date_col)} AS _month"
    )
    joined = join_lookup(
        rows_by_month, materialize(periods_by_month), "_month", "inner"
    )
    return joined.filter(f"{date_col} >= {start_col} AND {date_col} <= {end_col}").drop(
        "_month"
    )


def _month_number(date_col: str) -> str:
    return f"year({date_col}) * 12 + month({date_col})"


def _build_predicate(request: Request, root: str = "") -> str:
    conditions = (
        f"{'.'.join(filter(None, (root, path)))} = {safe_literal(value)}"
        for path, value in request.items()
    )
    return f"({' AND '.join(conditions)})"
