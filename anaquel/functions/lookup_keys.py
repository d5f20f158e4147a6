"""SQL expression strings that build and match the keys of declared lookups.

A key is a single string of concatenated, length-prefixed parts. Equal values produce equal keys, and the key of the
leading parts is a prefix of the full key, so a table sorted by key supports both exact and prefix lookups.
"""

from collections.abc import Iterable, Sequence

from anaquel.functions import json_values
from anaquel.functions.sql import safe_literal, identifier, literal
from anaquel.model.rules import Field, FieldKind, Lookup, Shape

KEYS_TYPE = "array<struct<lookup: string, key: string, parts: array<string>, pos: int>>"


def build_document_keys(schema: Shape, document: str) -> str:
    """Build all lookup keys of a valid document, as an array of type `KEYS_TYPE`."""

    def build_lookup_keys(lookup: Lookup) -> str:
        key_sources = f"array({document})"
        if lookup.within:
            key_sources = json_values.get_at_path(
                document, lookup.within, "array<variant>"
            )
        parts = [
            f"string(try_cast({json_values.get_at_path('holder', path) if path else 'holder'} AS {field.sql_type()}))"
            for path, field in zip(lookup.paths, schema.key_fields(lookup))
        ]
        entry = f"struct({literal(lookup.name)}, {_encode_key_parts(parts)} AS key, array({', '.join(parts)}), pos)"
        return f"filter(coalesce(transform({key_sources}, (holder, pos) -> {entry}), array()), one -> one.key IS NOT NULL)"

    return f"cast(concat({', '.join(map(build_lookup_keys, schema.lookups))}) AS {KEYS_TYPE})"


def build_key_from_columns(fields: Sequence[Field], columns: Sequence[str]) -> str:
    """Build a lookup key from `columns`, which must have one column for each of the lookup's `fields`."""
    return _encode_key_parts(
        [
            _format_key_part(field, identifier(column))
            for field, column in zip(fields, columns, strict=True)
        ]
    )


def matches_any_key(fields: Sequence[Field], requested_keys: Iterable[Sequence]) -> str:
    """Check whether the ``key`` column matches any of `requested_keys`. Omit trailing fields for a prefix match."""
    full_keys, prefixes = [], []
    for values in requested_keys:
        if not 0 < len(values) <= len(fields):
            raise ValueError(f"a key of this lookup has 1 to {len(fields)} values")
        key = _encode_key_parts(
            [
                _format_key_part(field, safe_literal(value))
                for field, value in zip(fields, values)
            ]
        )
        (full_keys if len(values) == len(fields) else prefixes).append(key)
    return " OR ".join(
        [
            f"key IN ({', '.join(full_keys) or 'NULL'})",
            *(f"startswith(key, {key})" for key in prefixes),
        ]
    )


def _format_key_part(field: Field, value: str) -> str:
    typed_value = f"try_cast({value} AS {field.sql_type()})"
    if field.kind in (FieldKind.INT, FieldKind.LONG):
        return f"if({typed_value} = try_cast({value} AS decimal(38, 18)), string({typed_value}), NULL)"
    return f"string({typed_value})"


def _encode_key_parts(parts: Sequence[str]) -> str:
    return "concat(" + ", ".join(f"length({part}), ':', {part}" for part in parts) + ")"
