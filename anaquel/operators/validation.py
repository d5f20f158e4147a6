"""Checking tables of documents against shapes.

Typed documents are rows of nested columns. Arrivals are rows of the raw feed: ``id_llegada`` (the order of
arrival), ``id_lote`` (the batch), ``coleccion`` (the name of a shape), ``enviado`` and ``documento`` (JSON
text). Either way the check is one projection that adds ``violations``, a sorted list of ``path:rule``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from anaquel.functions import json_values, unusual_json
from anaquel.functions.sql import identifier, literal, literal_list, case_when
from anaquel.functions.violations import (
    NO_VIOLATIONS,
    extract_declared_members,
    member_violations,
    routed_violations,
    typed_violations,
)
from anaquel.model.rules import Shape
from anaquel.operators.reports import summarize, create_literal_table

VIOLATIONS_AS_TEXT = "array_join(violations, ',') AS violations"
PATH_AND_RULE_EXPRS = (
    "regexp_replace(violation, ':[a-z]+$', '') AS path",
    "substring_index(violation, ':', -1) AS rule",
)


def validate(documents: DataFrame, shape: Shape) -> DataFrame:
    """Typed documents with their ``violations``. Undeclared columns are kept."""
    return documents.selectExpr(
        "*", f"{typed_violations(shape, documents.schema)} AS violations"
    )


def split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid rows and the invalid ones. Every row is in exactly one of the two."""
    return validated.filter("size(violations) = 0").drop(
        "violations"
    ), validated.filter("size(violations) > 0")


def filter_arrivals_by_shape(arrivals: DataFrame, shapes: Sequence[Shape]) -> DataFrame:
    """The arrivals labelled with exactly the name of one of `shapes`."""
    return arrivals.filter(label_predicate(shapes))


def label_predicate(shapes: Sequence[Shape]) -> str:
    return (
        f"coleccion IN ({literal_list(shape.name for shape in shapes)})"
        if shapes
        else "false"
    )


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Redelivered arrivals once. Call it late: only the columns that are used afterwards get shuffled."""
    return arrivals.dropDuplicates(["id_llegada"])


def parse_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add ``document``, the text as a variant, or null if it is not a strict JSON object.

    A text that a variant can't hold exactly is read through its `unusual_json.stand_in`.
    """
    if "document" in arrivals.columns:
        return arrivals
    sealed = with_column_computed_once(
        arrivals, "_sealed", json_values.parse_wrapped("documento")
    )
    both = sealed.withColumn(
        "_stand_in", unusual_json.to_variant_safe_json("documento", "_sealed")
    )
    document = f"coalesce(try_parse_json(_stand_in), {json_values.unwrap_parsed('_sealed', 'documento')})"
    return with_column_computed_once(
        both, "document", document, using="_sealed, _stand_in"
    )


def validate_arrivals(arrivals: DataFrame, shapes: Sequence[Shape]) -> DataFrame:
    """Add ``document`` and its ``violations`` of the shape that its label names; none for other labels."""
    if len(shapes) != 1:
        return with_column_computed_once(
            parse_arrivals(arrivals),
            "violations",
            routed_violations(shapes, "coleccion", "document"),
        )
    (shape,) = shapes
    opened = with_column_computed_once(
        parse_arrivals(arrivals),
        "_members",
        extract_declared_members(shape.fields, "document"),
    )
    found = case_when(
        "coleccion", {shape.name: member_violations(shape, "_members")}, NO_VIOLATIONS
    )
    return with_column_computed_once(opened, "violations", found, using="_members")


def get_valid_documents(
    arrivals: DataFrame, shape: Shape, numbers: str = "double", distinct: bool = True
) -> DataFrame:
    """The valid arrivals of one shape, with ``document`` and its declared fields as typed columns.

    Free numbers are read as `numbers`. A caller whose own grouping absorbs redeliveries can turn `distinct` off.
    """
    valid, _ = split(
        validate_arrivals(filter_arrivals_by_shape(arrivals, [shape]), [shape])
    )
    typed = valid.selectExpr("*", *declared_field_exprs(shape, numbers))
    return deduplicate_arrivals(typed) if distinct else typed


def read_with_strict_types(arrivals: DataFrame, shape: Shape) -> DataFrame:
    """Arrivals, valid or not, as the typed columns of a flat shape. A value of another type reads as null.

    ``n_missing`` and ``n_mistyped`` count the fields that are null for either reason. A document that is not
    ``readable`` has nulls throughout, and keeps its ``unreadable_text``.
    """
    values = {
        field: json_values.get_at_path("document", field.name) for field in shape.fields
    }
    absent = " + ".join(f"int({value} IS NULL)" for value in values.values())
    typed = parse_arrivals(arrivals).selectExpr(
        "id_llegada",
        "document IS NOT NULL AS readable",
        *(
            f"{json_values.cast_if_kind(value, field.kind, field.sql_type())} AS {identifier(field.name)}"
            for field, value in values.items()
        ),
        f"if(document IS NULL, NULL, {absent}) AS n_missing",
        "if(document IS NULL, documento, NULL) AS unreadable_text",
    )
    nulls = " + ".join(
        f"int({identifier(field.name)} IS NULL)" for field in shape.fields
    )
    return typed.selectExpr("*", f"{nulls} - n_missing AS n_mistyped")


def declared_field_exprs(shape: Shape, numbers: str = "double") -> list[str]:
    """Select expressions for the fields of a valid ``document``. Those that go unused are pruned."""
    return [
        f"{json_values.get_at_path('document', field.name, field.sql_type(numbers))} AS {identifier(field.name)}"
        for field in shape.fields
    ]


def violation_message_expr(violation: str, shape: Shape) -> str:
    """An expression for the message that goes with a ``path:rule``."""
    return f"map({literal_list(text for pair in shape.messages().items() for text in pair)})[{violation}]"


def violation_details_expr(violation: str, shape: Shape) -> str:
    """An expression for a ``path:rule`` taken apart, with the title and description that `shape` gives the path."""
    path = f"regexp_replace({violation}, ':[a-z]+$', '')"
    declared = (
        {
            where: literal(texts[n])
            for where, texts in shape.annotations().items()
            if texts[n]
        }
        for n in (0, 1)
    )
    title, description = (case_when(path, texts, "string(NULL)") for texts in declared)
    rule = f"substring_index({violation}, ':', -1)"
    return f"struct({path} AS path, {rule} AS rule, {title} AS title, {description} AS description)"


def count_violations(validated: DataFrame) -> DataFrame:
    """How many rows have each violation."""
    exploded = validated.selectExpr("explode(violations) AS violation")
    return summarize(exploded, ["violation"], "count(*) AS n_documents")


def summarize_rule_outcomes(arrivals: DataFrame, shapes: Sequence[Shape]) -> DataFrame:
    """Every rule of `shapes`, broken or not, with its collection's distinct arrivals and how many break it."""
    declared = create_literal_table(
        arrivals.sparkSession,
        ["coleccion", "violation", "message"],
        [
            (shape.name, *entry)
            for shape in shapes
            for entry in shape.messages().items()
        ],
    )
    # Every document also counts under the empty violation, which gives the total in the same pass.
    found = deduplicate_arrivals(
        validate_arrivals(filter_arrivals_by_shape(arrivals, shapes), shapes)
    ).selectExpr("coleccion", "explode(array_append(violations, '')) AS violation")
    counts = summarize(
        summarize(found, ["coleccion", "violation"], "count(*) AS n"),
        ["coleccion"],
        "map_from_entries(collect_list(struct(violation, n))) AS counts",
    )
    return declared.join(counts, "coleccion", "left").selectExpr(
        "coleccion",
        *PATH_AND_RULE_EXPRS,
        "message",
        "coalesce(counts[''], 0) AS n_documents",
        "coalesce(counts[violation], 0) AS n_breaking",
    )


def with_column_computed_once(
    rows: DataFrame, name: str, expression: str, using: str | None = None
) -> DataFrame:
    """Add a costly column that is computed once per row, and drop the helper column `using`.

    Catalyst copies a projected expression into each filter that uses it. It can't do that to the output of a
    generator, while filters on the other columns still pass through to the scan.
    """
    computed = rows.selectExpr(
        f"* EXCEPT ({using})" if using else "*", f"{expression} AS _computed"
    )
    return computed.selectExpr(
        "* EXCEPT (_computed)", f"explode(array(_computed)) AS {name}"
    )
