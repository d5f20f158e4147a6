"""Data quality reports on the raw document feed: rule violations, undeclared fields and data profiles.

Most reports process documents before deduplicating redeliveries, which avoids shuffling the raw JSON.
"""

from pyspark.sql import DataFrame, SparkSession

from anaquel.functions import json_values, unusual_json
from anaquel.functions.sql import let, literal, case_when
from anaquel.functions.violations import (
    json_violations,
    undeclared_keys,
    undeclared_paths,
)
from anaquel.model.shapes import ALL_SCHEMAS
from anaquel.operators.reports import summarize
from anaquel.operators.skew import ensure_parallelism
from anaquel.operators.validation import (
    PATH_AND_RULE_EXPRS,
    filter_arrivals_by_shape,
    label_predicate,
    violation_message_expr,
    deduplicate_arrivals,
    parse_arrivals,
    summarize_rule_outcomes,
    validate_arrivals,
    with_column_computed_once,
)
from anaquel.sources.extracts import Extracts

# The relative rank error of percentile_approx is at most 1 / accuracy.
_SIZE_PERCENTILE_ACCURACY = 2_000


def violation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report violations by collection, field and rule, with the document count and first failing arrival."""
    invalid = validate_arrivals(
        _read_labelled_feed(spark, source_dir), ALL_SCHEMAS
    ).filter("size(violations) > 0")
    violations = deduplicate_arrivals(invalid).selectExpr(
        "id_llegada", "coleccion", "explode(violations) AS violation"
    )
    message_expr = case_when(
        "coleccion",
        {
            schema.name: violation_message_expr("violation", schema)
            for schema in ALL_SCHEMAS
        },
    )
    counts = summarize(
        violations,
        ["coleccion", "violation"],
        "count(*) AS n_documents",
        "min(id_llegada) AS first_arrival",
    )
    return counts.selectExpr(
        "coleccion",
        *PATH_AND_RULE_EXPRS,
        "n_documents",
        "first_arrival",
        f"{message_expr} AS message",
    )


def rule_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the violations of every declared rule, including rules that never fail."""
    return summarize_rule_outcomes(_read_labelled_feed(spark, source_dir), ALL_SCHEMAS)


def undeclared_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report document fields that are not declared in the schema and are therefore loaded without validation."""
    paths_expr = case_when(
        "coleccion",
        {
            schema.name: undeclared_paths(schema.fields, "document")
            for schema in ALL_SCHEMAS
        },
    )
    parsed = parse_arrivals(_read_labelled_feed(spark, source_dir))
    with_undeclared = with_column_computed_once(parsed, "paths", paths_expr).filter(
        "size(paths) > 0"
    )
    validated = validate_arrivals(with_undeclared, ALL_SCHEMAS).selectExpr(
        "id_llegada", "coleccion", "paths", "size(violations) = 0 AS is_valid"
    )
    exploded = deduplicate_arrivals(validated).selectExpr(
        "coleccion", "explode(paths) AS path", "is_valid"
    )
    return summarize(
        exploded,
        ["coleccion", "path"],
        "count(*) AS n_documents",
        "count_if(is_valid) AS n_valid",
    )


def field_type_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the paths and JSON types that occur under each collection label, without using a schema.

    A document's paths are larger than its raw JSON, so this report deduplicates redeliveries first.
    """
    arrivals = ensure_parallelism(
        deduplicate_arrivals(Extracts(spark, source_dir).read("llegadas"))
    )
    arrivals = with_column_computed_once(
        arrivals, "sealed", json_values.parse_wrapped("documento")
    )
    arrivals = arrivals.withColumn(
        "unusual", unusual_json.extract_typed_paths("documento", "sealed")
    )
    arrivals = with_column_computed_once(
        arrivals,
        "document",
        json_values.unwrap_parsed("sealed", "documento"),
        using="sealed",
    )
    type_expr = json_values.json_type("node.value", "node.stored_as")
    entries_expr = f"transform({json_values.flatten_values('document', 'documento')}, node -> concat({type_expr}, ' ', node.path))"
    # Emit each document's entries twice, as is and deduplicated, so neither count needs a distinct aggregation.
    stacked = with_column_computed_once(
        arrivals, "entries", f"coalesce(unusual, {entries_expr})"
    ).selectExpr(
        "coleccion",
        "stack(2, false, entries, true, array_distinct(entries)) AS (is_distinct, listed)",
    )
    counts = summarize(
        stacked.selectExpr("coleccion", "is_distinct", "explode(listed) AS entry"),
        ["coalesce(coleccion, '') AS coleccion", "entry"],
        "count_if(NOT is_distinct) AS n_values",
        "count_if(is_distinct) AS n_documents",
    )
    return counts.selectExpr(
        "coleccion",
        "substring(entry, instr(entry, ' ') + 1) AS path",
        "substring_index(entry, ' ', 1) AS kind",
        "n_values",
        "n_documents",
    )


def route_unlabelled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find matching schemas for documents whose collection label is missing or misspelt.

    The best match is the schema that leaves the fewest top-level keys undeclared.
    """
    unlabelled = (
        Extracts(spark, source_dir)
        .read("llegadas")
        .filter(f"({label_predicate(ALL_SCHEMAS)}) IS NOT TRUE")
    )
    candidate_exprs = ", ".join(
        f"if(size({json_violations(schema, 'document')}) = 0,"
        f" struct(size({undeclared_keys(schema.fields, 'keys')}) AS n_undeclared, {literal(schema.name)} AS name), NULL)"
        for schema in ALL_SCHEMAS
    )
    matches_expr = let(
        "keys", json_values.keys("document"), f"array_compact(array({candidate_exprs}))"
    )
    return deduplicate_arrivals(
        with_column_computed_once(parse_arrivals(unlabelled), "fits", matches_expr)
    ).selectExpr(
        "id_llegada",
        "array_join(sort_array(fits.name), ',') AS candidates",
        "array_min(fits).name AS best",
        "array_min(fits).n_undeclared AS n_undeclared",
    )


def approx_document_sizes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate document size percentiles in bytes per collection, to show where embedding inflates documents."""
    arrivals = (
        Extracts(spark, source_dir).read("llegadas").filter("documento IS NOT NULL")
    )
    sizes = arrivals.selectExpr(
        "id_llegada",
        "coalesce(coleccion, '') AS coleccion",
        "bigint(octet_length(documento)) AS bytes",
    ).distinct()
    percentiles_expr = (
        f"percentile_approx(bytes, array(0.5, 0.9, 0.99), {_SIZE_PERCENTILE_ACCURACY})"
    )
    return summarize(
        sizes,
        ["coleccion"],
        "count(*) AS n_documents",
        *(
            f"{percentiles_expr}[{index}] AS p{percentile}_bytes"
            for index, percentile in enumerate((50, 90, 99))
        ),
        "max(bytes) AS max_bytes",
    )


def _read_labelled_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return ensure_parallelism(
        filter_arrivals_by_shape(
            Extracts(spark, source_dir).read("llegadas"), ALL_SCHEMAS
        )
    )
