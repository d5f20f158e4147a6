"""Compile a collection schema into a single Spark expression that lists a document's violations.

A violation has the form ``path:rule``, with array indices omitted from the path. Each rule is implemented once
for both untrusted JSON and typed columns, and is evaluated within the row, with no explode or shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from anaquel.functions import json_values, text
from anaquel.functions.sql import identifier, let, literal, literal_list, case_when
from anaquel.model.rules import PARSE_VIOLATION, Field, FieldKind, Shape

NO_VIOLATIONS = "cast(array() AS array<string>)"


def json_violations(schema: Shape, document: str) -> str:
    """Return the sorted, distinct violations of a parsed JSON document. A null `document` means parsing failed."""
    return _normalize_violations(_check_document(schema, document))


def routed_violations(schemas: Sequence[Shape], label: str, document: str) -> str:
    """Like `json_violations`, using the schema named by `label`. An unknown label yields no violations."""
    return _normalize_violations(
        case_when(
            label,
            {schema.name: _check_document(schema, document) for schema in schemas},
            NO_VIOLATIONS,
        )
    )


def extract_declared_members(fields: tuple[Field, ...], value: str) -> str:
    """Extract `fields` from a JSON object into a struct of variants in one pass, or return null for a non-object.

    The struct fields are then renamed by position, because Spark names are case-insensitive and JSON keys are not.
    """
    by_name = ", ".join(f"{identifier(field.name)}: variant" for field in fields)
    by_position = ", ".join(f"m{position}: variant" for position in range(len(fields)))
    return f"cast(try_cast({value} AS struct<{by_name}>) AS struct<{by_position}>)"


def member_violations(schema: Shape, members: str) -> str:
    """Like `json_violations`, for a column built by `extract_declared_members`. The top-level checks then need no
    lambda, so they are eligible for Spark codegen."""
    violations = _normalize_violations(
        _check_members(schema.fields, _JsonValue(members).members(schema.fields), "")
    )
    return f"if({members} IS NULL, array({literal(PARSE_VIOLATION)}), {violations})"


def typed_violations(schema: Shape, spark_schema: StructType) -> str:
    """Return the sorted, distinct violations of a row of typed columns, treating nulls as missing fields."""
    return _normalize_violations(
        _check_members(
            schema.fields, _TypedValue.members(schema.fields, "", spark_schema), ""
        )
    )


def undeclared_keys(fields: tuple[Field, ...], keys: str) -> str:
    """Return the object's `keys` that are not declared in `fields`."""
    return (
        f"array_except({keys}, array({literal_list(field.name for field in fields)}))"
    )


def undeclared_paths(fields: tuple[Field, ...], value: str, prefix: str = "") -> str:
    """Return the distinct paths of a JSON object's undeclared keys. Undeclared and mistyped values aren't traversed."""

    def find_nested_paths(field: Field, member: str, path: str) -> str | None:
        if field.kind is FieldKind.OBJECT:
            return undeclared_paths(field.fields, member, f"{path}.")
        if field.items and (item_paths := find_nested_paths(field.items, "item", path)):
            return f"flatten(transform({json_values.as_variant_array(member)}, item -> coalesce({item_paths}, array())))"
        return None

    path_arrays = [
        f"transform({undeclared_keys(fields, 'map_keys(box)')}, name -> concat({literal(prefix)}, name))"
    ]
    for field in fields:
        if nested_paths := find_nested_paths(
            field, f"box[{literal(field.name)}]", prefix + field.name
        ):
            path_arrays.append(f"coalesce({nested_paths}, array())")
    return let(
        "box",
        json_values.as_variant_map(value),
        f"array_distinct(concat({', '.join(path_arrays)}))",
    )


@dataclass(frozen=True)
class _JsonValue:
    """A variant expression whose type can differ per row. `depth` keeps nested binding names unique."""

    sql: str
    depth: int = 0

    def members(self, fields: tuple[Field, ...]) -> list[_Value]:
        """Return the field values of a struct built by `extract_declared_members`."""
        return [
            _JsonValue(f"{self.sql}.m{position}", self.depth)
            for position in range(len(fields))
        ]

    def has_kind(self, kind: FieldKind) -> str:
        return json_values.has_kind(self.sql, kind)

    def as_text(self) -> str:
        return json_values.cast_if_kind(self.sql, FieldKind.TEXT, "string")

    def as_number(self, sql_type: str) -> str:
        return json_values.cast_if_kind(self.sql, FieldKind.NUMBER, sql_type)

    def if_object(
        self,
        fields: tuple[Field, ...],
        then: Callable[[list[_Value]], str],
        otherwise: str,
    ) -> str:
        struct_var = _JsonValue(f"box{self.depth}", self.depth + 1)
        then_expr = then(struct_var.members(fields))
        return let(
            struct_var.sql,
            extract_declared_members(fields, self.sql),
            f"if({struct_var.sql} IS NULL, {otherwise}, {then_expr})",
        )

    def if_list(self, then: Callable[[str, str, _Value], str], otherwise: str) -> str:
        items = f"items{self.depth}"
        then_expr = then(
            items,
            f"transform({items}, item -> to_json(item))",
            _JsonValue("item", self.depth + 1),
        )
        return let(
            items,
            json_values.as_variant_array(self.sql),
            f"if({items} IS NULL, {otherwise}, {then_expr})",
        )


@dataclass(frozen=True)
class _TypedValue:
    """A typed column. Checks determined by its data type become literals, which Catalyst constant-folds."""

    sql: str
    data_type: DataType

    @staticmethod
    def members(
        fields: tuple[Field, ...], prefix: str, spark_schema: StructType
    ) -> list[_Value]:
        columns = {
            column.name: _wrap_column(prefix + identifier(column.name), column.dataType)
            for column in spark_schema
        }
        return [
            columns.get(field.name, _TypedValue("NULL", NullType())) for field in fields
        ]

    def has_kind(self, kind: FieldKind) -> str:
        types, condition = {
            FieldKind.TEXT: (StringType, "true"),
            FieldKind.INT: (
                NumericType,
                f"(try_cast({self.sql} AS int) <=> {self.sql})",
            ),
            FieldKind.LONG: (
                NumericType,
                f"(try_cast({self.sql} AS bigint) <=> {self.sql})",
            ),
            FieldKind.NUMBER: (NumericType, "true"),
            FieldKind.BOOLEAN: (BooleanType, "true"),
            FieldKind.INSTANT: (
                (StringType, TimestampType, TimestampNTZType),
                self._if_type(StringType, text.is_instant(self.sql), "true"),
            ),
            FieldKind.OBJECT_ID: (StringType, text.is_object_id(self.sql)),
        }[kind]
        return self._if_type(types, condition, "false")

    def as_text(self) -> str:
        return self._if_type(StringType, self.sql, "cast(NULL AS string)")

    def as_number(self, sql_type: str) -> str:
        return f"try_cast({self._if_type(NumericType, self.sql, 'NULL')} AS {sql_type})"

    def if_object(
        self,
        fields: tuple[Field, ...],
        then: Callable[[list[_Value]], str],
        otherwise: str,
    ) -> str:
        if not isinstance(self.data_type, StructType):
            return otherwise
        return f"if({self.sql} IS NULL, {otherwise}, {then(self.members(fields, self.sql + '.', self.data_type))})"

    def if_list(self, then: Callable[[str, str, _Value], str], otherwise: str) -> str:
        if not isinstance(self.data_type, ArrayType):
            return otherwise
        then_expr = then(
            self.sql, self.sql, _wrap_column("item", self.data_type.elementType)
        )
        return f"if({self.sql} IS NULL, {otherwise}, {then_expr})"

    def _if_type(
        self, types: type | tuple[type, ...], then: str, otherwise: str
    ) -> str:
        return then if isinstance(self.data_type, types) else otherwise


_Value = _JsonValue | _TypedValue


def _wrap_column(sql: str, data_type: DataType) -> _Value:
    return (
        _JsonValue(sql)
        if isinstance(data_type, VariantType)
        else _TypedValue(sql, data_type)
    )


# The functions below build arrays with one entry per check: its violation, or an empty string if the check passes
# or does not apply. Empty strings are used because removing nulls requires a lambda, which disables codegen.


def _normalize_violations(entries: str) -> str:
    return f"sort_array(array_distinct(array_remove({entries}, '')))"


def _violation_entry(is_violated: str, path: str, rule: str) -> str:
    return f"if({is_violated}, {literal(f'{path}:{rule}')}, '')"


def _concat_violations(entries: list[str], arrays: list[str]) -> str:
    parts = (
        [f"array({', '.join(entries)})", *arrays]
        if entries
        else arrays or [NO_VIOLATIONS]
    )
    return f"concat({', '.join(parts)})" if len(parts) > 1 else parts[0]


def _check_document(schema: Shape, document: str) -> str:
    return _check_object(
        schema.fields, _JsonValue(document), "", literal(PARSE_VIOLATION)
    )


def _check_members(fields: tuple[Field, ...], values: list[_Value], prefix: str) -> str:
    entries, arrays = [], []
    for field, value in zip(fields, values):
        path = prefix + field.name
        type_violation = _violation_entry(f"{value.sql} IS NOT NULL", path, "type")
        if field.required:
            entries.append(_violation_entry(f"{value.sql} IS NULL", path, "required"))
        if field.kind is FieldKind.OBJECT:
            arrays.append(
                _check_object(field.fields, value, f"{path}.", type_violation)
            )
        elif field.kind is FieldKind.LIST:
            arrays.append(_check_list(field, value, path, type_violation))
        else:
            entries += [
                _violation_entry(is_violated, path, rule)
                for rule, is_violated in _scalar_checks(field, value).items()
            ]
    return _concat_violations(entries, arrays)


def _check_object(
    fields: tuple[Field, ...], value: _Value, prefix: str, otherwise: str
) -> str:
    return value.if_object(
        fields,
        lambda members: _check_members(fields, members, prefix),
        f"array({otherwise})",
    )


def _check_list(field: Field, value: _Value, path: str, otherwise: str) -> str:
    def check_items(items: str, comparable_items: str, item: _Value) -> str:
        entries, arrays = [], []
        if size_out_of_range := _is_out_of_range(
            f"size({items})", field.min_items, field.max_items
        ):
            entries.append(_violation_entry(size_out_of_range, path, "size"))
        if field.distinct_items:
            entries.append(
                _violation_entry(
                    f"size(array_distinct({comparable_items})) < size({items})",
                    path,
                    "repeat",
                )
            )
        if field.items:
            # A typed null normally means a missing field, but array elements can't be missing, so it is a type violation.
            entries.append(
                _violation_entry(f"exists({items}, item -> item IS NULL)", path, "type")
            )
            arrays.append(
                f"flatten(transform({items}, item -> {_check_members((field.items,), [item], path)}))"
            )
        return _concat_violations(entries, arrays)

    return value.if_list(check_items, f"array({otherwise})")


def _scalar_checks(field: Field, value: _Value) -> dict[str, str]:
    """Map each rule to its violation condition. Except for the type check, rules skip values of other kinds."""
    checks = {"type": f"{value.sql} IS NOT NULL AND NOT {value.has_kind(field.kind)}"}
    if field.pattern is not None:
        checks["pattern"] = f"NOT {text.matches(value.as_text(), field.pattern)}"
    if field.enum:
        checks["enum"] = f"{value.as_text()} NOT IN ({literal_list(field.enum)})"
    if (field.minimum, field.maximum) != (None, None):
        # Compare as a double to cover any magnitude, and as a decimal to catch values just beyond the bound.
        n_digits = max(
            len(str(abs(int(bound or 0)))) for bound in (field.minimum, field.maximum)
        )
        numeric_casts = (
            value.as_number("double"),
            value.as_number(f"decimal(38, {max(38 - n_digits, 0)})"),
        )
        checks["range"] = " OR ".join(
            _is_out_of_range(number, field.minimum, field.maximum)
            for number in numeric_casts
        )
    return checks


def _is_out_of_range(number: str, minimum: float | None, maximum: float | None) -> str:
    bounds = (("<", minimum), (">", maximum))
    return " OR ".join(
        f"{number} {operator} {bound}"
        for operator, bound in bounds
        if bound is not None
    )
