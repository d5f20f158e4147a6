"""Declarative validation rules for documents.

A `Shape` is plain data. `anaquel.functions.violations` compiles it into a Spark expression, and a
collection stores it in its database as a JSON Schema validator.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from enum import Enum
from typing import Any

PARSE_VIOLATION = "$:parse"


class FieldKind(Enum):
    """The data type of a field. Enum values are the ``bsonType`` names used in validators."""

    TEXT = "string"
    INT = "int"
    LONG = "long"
    NUMBER = "number"
    BOOLEAN = "bool"
    INSTANT = "date"
    OBJECT_ID = "objectId"
    OBJECT = "object"
    LIST = "array"


_KIND_DESCRIPTIONS = {
    FieldKind.TEXT: "a string",
    FieldKind.INT: "a whole number within 32 bits",
    FieldKind.LONG: "a whole number within 64 bits",
    FieldKind.NUMBER: "a number",
    FieldKind.BOOLEAN: "true or false",
    FieldKind.INSTANT: "a real time written as yyyy-MM-ddTHH:mm:ssZ",
    FieldKind.OBJECT_ID: "an object id of 24 hex digits",
    FieldKind.OBJECT: "an object",
    FieldKind.LIST: "a list",
}
_SQL_TYPES = {
    FieldKind.INT: "int",
    FieldKind.LONG: "bigint",
    FieldKind.BOOLEAN: "boolean",
}

# Maps JSON Schema keywords to `Field` attributes.
_KEYWORDS = {
    "pattern": "pattern",
    "minimum": "minimum",
    "maximum": "maximum",
    "minItems": "min_items",
    "maxItems": "max_items",
    "uniqueItems": "distinct_items",
    "title": "title",
    "description": "description",
}
_OTHER_KEYWORDS = {"bsonType", "required", "properties", "items", "enum"}


@dataclass(frozen=True)
class Field:
    """The validation rules for one field. Array elements are described by an unnamed field.

    `title` and `description` don't affect validation; they are annotations used to explain a rejection.
    """

    name: str = ""
    kind: FieldKind = FieldKind.TEXT
    required: bool = False
    pattern: str | None = None
    enum: tuple[str, ...] = ()
    minimum: float | None = None
    maximum: float | None = None
    min_items: int | None = None
    max_items: int | None = None
    distinct_items: bool | None = None
    fields: tuple[Field, ...] = ()
    items: Field | None = None
    title: str | None = None
    description: str | None = None

    def __post_init__(self) -> None:
        allowed_rules = {
            FieldKind.LIST: {"size", "repeat"},
            FieldKind.OBJECT: set(),
        }.get(self.kind, {"pattern", "enum", "range"})
        if (
            invalid_rules := self.demands().keys()
            - allowed_rules
            - {"type", "required"}
        ):
            raise ValueError(
                f"{self.name or 'an element'} is {self.kind.value}, so it can't have {sorted(invalid_rules)}"
            )

    def sql_type(self, number_type: str = "double") -> str:
        """Return the Spark SQL type of a valid value, using `number_type` for `FieldKind.NUMBER` fields."""
        if self.kind is FieldKind.LIST:
            return f"array<{self.items.sql_type(number_type) if self.items else 'variant'}>"
        if self.kind is FieldKind.OBJECT:
            struct_fields = [
                f"`{field.name.replace('`', '``')}`: {field.sql_type(number_type)}"
                for field in self.fields
            ]
            return f"struct<{', '.join(struct_fields)}>" if struct_fields else "variant"
        return (
            number_type
            if self.kind is FieldKind.NUMBER
            else _SQL_TYPES.get(self.kind, "string")
        )

    def demands(self) -> dict[str, str]:
        """Return a human-readable description of each constraint on this field, keyed by rule name."""
        constraints = {"type": f"must be {_KIND_DESCRIPTIONS[self.kind]}"}
        if self.required:
            constraints["required"] = "must be present"
        if self.pattern is not None:
            constraints["pattern"] = f"must match {self.pattern}"
        if self.enum:
            constraints["enum"] = f"must be one of {', '.join(self.enum)}"
        if (self.minimum, self.maximum) != (None, None):
            constraints["range"] = (
                f"must be {_describe_range(self.minimum, self.maximum)}"
            )
        if (self.min_items, self.max_items) != (None, None):
            constraints["size"] = (
                f"must hold {_describe_range(self.min_items, self.max_items)} elements"
            )
        if self.distinct_items:
            constraints["repeat"] = "must not hold an element twice"
        return constraints

    def to_validator(self) -> dict[str, Any]:
        validator: dict[str, Any] = {"bsonType": self.kind.value}
        for keyword, attribute in _KEYWORDS.items():
            if getattr(self, attribute) is not None:
                validator[keyword] = getattr(self, attribute)
        if self.enum:
            validator["enum"] = list(self.enum)
        if required_names := [field.name for field in self.fields if field.required]:
            validator["required"] = required_names
        if self.fields:
            validator["properties"] = {
                field.name: field.to_validator() for field in self.fields
            }
        if self.items:
            validator["items"] = self.items.to_validator()
        return validator

    @classmethod
    def from_validator(
        cls, validator: Mapping[str, Any], name: str = "", required: bool = False
    ) -> Field:
        """Parse a validator, rejecting unsupported constraints that would otherwise go unenforced."""
        if unsupported := set(validator) - set(_KEYWORDS) - _OTHER_KEYWORDS:
            raise ValueError(f"unsupported validator keywords: {sorted(unsupported)}")
        properties = validator.get("properties", {})
        required_names = validator.get("required", ())
        if untyped := set(required_names) - set(properties):
            raise ValueError(f"required fields without a type: {sorted(untyped)}")
        if not all(isinstance(value, str) for value in validator.get("enum", ())):
            raise ValueError("only strings can be enumerated")
        type_name = validator.get("bsonType")
        return cls(
            name=name,
            kind=(
                FieldKind.NUMBER
                if type_name in ("double", "decimal")
                else FieldKind(type_name)
            ),
            required=required,
            enum=tuple(validator.get("enum", ())),
            fields=tuple(
                cls.from_validator(rules, key, key in required_names)
                for key, rules in properties.items()
            ),
            items=(
                cls.from_validator(validator["items"]) if "items" in validator else None
            ),
            **{
                attribute: validator.get(keyword)
                for keyword, attribute in _KEYWORDS.items()
            },
        )


@dataclass(frozen=True)
class Lookup:
    """An access pattern: documents are looked up by a key composed of the values at the dotted `paths`.

    If `within` is the path of an array, each element has its own key and `paths` are relative to the element;
    the empty path is the element itself. No key is produced where a value is missing.
    """

    name: str
    paths: tuple[str, ...]
    within: str | None = None


@dataclass(frozen=True)
class Shape:
    """One version of a collection's schema, named like ``clientes.v3``.

    Schemas are open: a document may contain undeclared fields. `unique_key` is the dotted path of a field
    that must be unique across stored documents; at most one document may omit it. Every load optimizes the
    data layout for the `lookups`.
    """

    name: str
    fields: tuple[Field, ...]
    unique_key: str | None = None
    lookups: tuple[Lookup, ...] = ()

    def __post_init__(self) -> None:
        lookup_fields = [
            field for lookup in self.lookups for field in self.key_fields(lookup)
        ]
        for field in [
            *lookup_fields,
            *map(self.field, filter(None, [self.unique_key])),
        ]:
            if field.kind in (FieldKind.OBJECT, FieldKind.LIST):
                raise ValueError(f"the key {field.name} must be a single value")

    @property
    def collection(self) -> str:
        """The schema name without its version suffix."""
        return self.name.partition(".")[0]

    def field(self, path: str, within: str | None = None) -> Field:
        """Resolve a dotted path to a field, starting from the root or from an element of the array `within`."""
        current = (
            self.field(within).items
            if within
            else Field(kind=FieldKind.OBJECT, fields=self.fields)
        )
        for name in filter(None, path.split(".")):
            current = {field.name: field for field in current.fields}[name]
        return current

    def lookup(self, name: str) -> Lookup:
        for lookup in self.lookups:
            if lookup.name == name:
                return lookup
        raise LookupError(f"{self.name} declares no lookup {name}")

    def key_fields(self, lookup: Lookup) -> list[Field]:
        return [self.field(path, lookup.within) for path in lookup.paths]

    def annotations(self) -> dict[str, tuple[str | None, str | None]]:
        """Return the title and description for every path. Nested fields without a title inherit their parent's."""
        return dict(_iter_annotations(self.fields, "", None))

    def messages(self) -> dict[str, str]:
        """Return the error message for every possible ``path:rule`` violation. Messages never include data values."""
        return {
            PARSE_VIOLATION: "must be one JSON object without repeated keys",
            **dict(_iter_violation_messages(self.fields, "")),
        }

    def to_validator(self) -> dict[str, Any]:
        """Convert the schema to a JSON Schema validator with ``bsonType`` names."""
        return Field(kind=FieldKind.OBJECT, fields=self.fields).to_validator()

    @classmethod
    def from_validator(
        cls,
        name: str,
        validator: Mapping[str, Any],
        unique_key: str | None = None,
        lookups: tuple[Lookup, ...] = (),
    ) -> Shape:
        """Build a schema from a JSON Schema validator, optionally wrapped in a ``$jsonSchema`` key."""
        return cls(
            name,
            Field.from_validator(validator.get("$jsonSchema", validator)).fields,
            unique_key,
            lookups,
        )


def required(name: str, kind: FieldKind = FieldKind.TEXT, **rules: Any) -> Field:
    """Declare a field that must be present whenever its parent is."""
    return Field(name, kind, required=True, **rules)


def optional(name: str, kind: FieldKind = FieldKind.TEXT, **rules: Any) -> Field:
    """Declare a field that is validated only if present."""
    return Field(name, kind, **rules)


def object_items(*fields: Field) -> Field:
    """The elements of a list of objects."""
    return Field(kind=FieldKind.OBJECT, fields=fields)


def single_field_lookups(*paths: str) -> tuple[Lookup, ...]:
    """Create one lookup per path, named after that path."""
    return tuple(Lookup(path, (path,)) for path in paths)


def _iter_annotations(
    fields: tuple[Field, ...], prefix: str, parent_title: str | None
) -> Iterator[tuple[str, tuple]]:
    for field in fields:
        path = prefix + field.name
        title = field.title
        description = field.description
        while field.items:
            field = field.items
            title = title or field.title
            description = description or field.description
        yield path, (title or parent_title, description)
        yield from _iter_annotations(field.fields, f"{path}.", title or parent_title)


def _describe_range(minimum: float | None, maximum: float | None) -> str:
    if minimum is None:
        return f"at most {maximum}"
    return f"at least {minimum}" if maximum is None else f"from {minimum} to {maximum}"


def _iter_violation_messages(
    fields: tuple[Field, ...], prefix: str
) -> Iterator[tuple[str, str]]:
    for field in fields:
        path = prefix + field.name
        constraints, innermost = field.demands(), field
        while innermost.items:
            innermost = innermost.items
            for rule, message in innermost.demands().items():
                message_prefix = (
                    f"{constraints[rule]} whose " if rule in constraints else ""
                )
                constraints[rule] = f"{message_prefix}elements {message}"
        yield from (
            (f"{path}:{rule}", f"{path} {message}")
            for rule, message in constraints.items()
        )
        yield from _iter_violation_messages(innermost.fields, f"{path}.")
