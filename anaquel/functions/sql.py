"""Quoting and variable binding helpers for SQL expression strings.

Validation rules expand to thousands of expression nodes. Building them as strings takes one call from Python to
the JVM instead of one per node, which saves seconds per job.
"""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote and escape `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_list(values: Iterable[str]) -> str:
    """Format `values` as comma-separated string literals, for ``IN (...)`` or ``array(...)``."""
    return ", ".join(map(literal, values))


def safe_literal(value: str | int | float) -> str:
    """Format an untrusted value as a literal. Strings are hex-encoded to bypass Spark's variable substitution."""
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
    )


def identifier(name: str) -> str:
    """Quote `name` as a column, field or table identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def case_when(expr: str, branches: dict[str, str], default: str = "NULL") -> str:
    """Build a CASE expression that selects from `branches` by the string value of `expr`."""
    cases = " ".join(
        f"WHEN {literal(text)} THEN {result}" for text, result in branches.items()
    )
    return f"CASE {expr} {cases} ELSE {default} END" if cases else default
