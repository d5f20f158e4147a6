"""Expressions that build nested documents from flat columns. They take and return SQL expression strings."""

from collections.abc import Mapping

from anaquel.functions.sql import identifier, literal


def nest_by_path(exprs_by_path: Mapping[str, str]) -> list[str]:
    """Build select expressions that nest each value at its dotted path, preserving key order.

    Paths with a common prefix are grouped into one struct. A struct whose values are all null is itself null, so
    that JSON output omits it rather than writing ``{}``.
    """
    return [
        f"{value} AS {identifier(name)}"
        for name, value in _build_member_exprs(exprs_by_path).items()
    ]


def _build_member_exprs(exprs_by_path: Mapping[str, str]) -> dict[str, str]:
    children_by_name: dict[str, dict[str, str]] = {}
    for path, value in exprs_by_path.items():
        name, _, subpath = path.partition(".")
        children_by_name.setdefault(name, {})[subpath] = value

    members = {}
    for name, children in children_by_name.items():
        if "" not in children:
            any_not_null = " OR ".join(
                f"({value}) IS NOT NULL" for value in children.values()
            )
            members[name] = (
                f"if({any_not_null}, struct({', '.join(nest_by_path(children))}), NULL)"
            )
        elif len(children) == 1:
            members[name] = children[""]
        else:
            raise ValueError(f"{name} is used both as a value and as an object")
    return members


def array_or_empty(value: str) -> str:
    """Wrap `value` in a single-element array, or return an empty array if it is null."""
    return f"if({value} IS NULL, array(), array({value}))"


def format_date(date: str) -> str:
    """Format a date as yyyy-MM-dd."""
    return f"cast({date} AS string)"


def format_month(date: str) -> str:
    """Format a date as yyyy-MM, or return ``none`` if it is null."""
    return f"coalesce(substring_index({format_date(date)}, '-', if(year({date}) < 0, 3, 2)), 'none')"


def object_id(entity: str, source_id: str) -> str:
    """Derive a deterministic 24-digit hex object id from the entity and its integer key, stable across reruns."""
    return f"substring(md5(concat({literal(entity + ':')}, {source_id})), 1, 24)"
