"""Strict parsing of untrusted JSON using Spark's variant type.

A variant distinguishes a missing key (SQL null) from a JSON null and preserves the source type. Casts would
hide type errors (``"7"``, ``7.5`` and ``true`` all cast to an integer), so the readers here check the type
first and return null on a mismatch. Every function takes and returns SQL expression strings.
"""

from collections.abc import Iterable, Mapping

from anaquel.functions import text
from anaquel.functions.sql import literal, literal_list
from anaquel.model.rules import FieldKind

# Limits of what a variant stores losslessly; `anaquel.functions.unusual_json` parses JSON that exceeds them. Spark's
# variant functions are recursive, so a single document nested nearly 1,000 levels would overflow an executor's stack.
MAX_DEPTH = 300
MAX_DIGITS = 38
MAX_KEY_LENGTH = 50_000
MAX_STRING_LENGTH = 20_000_000
_READER_MAX_DEPTH = 1_000


def parse_wrapped(json_text: str) -> str:
    """Parse JSON wrapped in an array with its hash. Pass the result to `unwrap_parsed` to finish strict parsing.

    Spark's parser stops after the first value and ignores trailing content. The text is therefore parsed as
    ``[text, hash]``: the hash is the second element only if there is no trailing content.
    """
    wrapped_json = f"concat('[', {json_text}, ',', xxhash64({json_text}), ']')"
    return f"if({_is_within_depth(json_text, MAX_DEPTH)}, try_parse_json({wrapped_json}), NULL)"


def parse_lenient(json_text: str) -> str:
    """Parse known-valid JSON for SQL queries. Numbers may be rounded; the result is null beyond variant limits."""
    return f"if({_is_within_depth(json_text, MAX_DEPTH)}, try_parse_json({json_text}), NULL)"


def needs_fallback_parse(json_text: str, wrapped: str) -> str:
    """Check whether `wrapped`, from `parse_wrapped`, may have lost numeric precision or failed only on a size limit."""
    may_lose_precision = text.matches(
        json_text, rf"[:,\[]\s*+-?(?:[0-9.]{{{MAX_DIGITS + 1}}}|[0-9.]++[eE])"
    )
    may_exceed_limits = f"octet_length({json_text}) > {MAX_KEY_LENGTH} OR {_count_opening_brackets(json_text)} > {MAX_DEPTH}"
    return f"({may_lose_precision} OR {wrapped} IS NULL AND ({may_exceed_limits}))"


def _is_within_depth(json_text: str, max_depth: int) -> str:
    """Check whether the JSON is nested at most `max_depth` levels deep.

    Only text with more opening brackets than that needs scanning. It is wrapped in just enough extra arrays that
    the non-recursive JSON reader hits its own nesting limit if the text is too deep.
    """
    padding = _READER_MAX_DEPTH - max_depth
    padded = f"concat(repeat('[', {padding}), {json_text}, repeat(']', {padding}))"
    return (
        f"(octet_length({json_text}) <= {2 * max_depth} OR {_count_opening_brackets(json_text)} <= {max_depth}"
        f" OR json_array_length({padded}) IS NOT NULL)"
    )


def _count_opening_brackets(json_text: str) -> str:
    return f"octet_length({json_text}) - octet_length(replace(replace({json_text}, '{{'), '['))"


def unwrap_parsed(wrapped: str, json_text: str) -> str:
    """Return the parsed variant if the text is a single strict JSON object with no duplicate keys, else null."""
    starts_with_brace = " OR ".join(
        f"startswith({expr}, '{{')"
        for expr in (json_text, text.strip_whitespace(json_text))
    )
    hash_matches = (
        f"try_variant_get({wrapped}, '$[1]', 'bigint') = xxhash64({json_text})"
    )
    return f"if(({starts_with_brace}) AND {hash_matches}, variant_get({wrapped}, '$[0]'), NULL)"


def get_at_path(value: str, path: str, sql_type: str = "variant") -> str:
    """Extract the value at a dotted path and cast it to `sql_type`, or return null if the path is missing."""
    return f"try_variant_get({value}, {literal('$.' + path)}, {literal(sql_type)})"


def as_variant_map(value: str) -> str:
    return f"try_cast({value} AS map<string, variant>)"


def as_variant_array(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"


def keys(value: str) -> str:
    return f"map_keys({as_variant_map(value)})"


def without_members(value: str, names: Iterable[str]) -> str:
    """Convert an object to a map, dropping the keys in `names`."""
    return f"map_filter({as_variant_map(value)}, (name, member) -> name NOT IN ({literal_list(names)}))"


def with_members(value: str, members: Mapping[str, str]) -> str:
    """Convert an object to a map, adding or overwriting `members` with the given variants."""
    pairs = ", ".join(f"{literal(name)}, {member}" for name, member in members.items())
    return f"map_concat({without_members(value, members)}, map({pairs}))"


def has_kind(value: str, kind: FieldKind) -> str:
    """Check whether a non-missing value is of `kind`. A JSON null matches no kind."""
    variant_schema = f"schema_of_variant({value})"
    as_string = f"try_cast({value} AS string)"
    return {
        FieldKind.TEXT: f"({variant_schema} = 'STRING')",
        FieldKind.INT: _is_integer_in_range(value, "int"),
        FieldKind.LONG: _is_integer_in_range(value, "bigint"),
        FieldKind.NUMBER: f"(substring_index({variant_schema}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE'))",
        FieldKind.BOOLEAN: f"({variant_schema} = 'BOOLEAN')",
        FieldKind.INSTANT: f"({variant_schema} = 'STRING' AND {text.is_instant(as_string)})",
        FieldKind.OBJECT_ID: f"({variant_schema} = 'STRING' AND {text.is_object_id(as_string)})",
        FieldKind.OBJECT: f"({as_variant_map(value)} IS NOT NULL)",
        FieldKind.LIST: f"({as_variant_array(value)} IS NOT NULL)",
    }[kind]


def _is_integer_in_range(value: str, sql_type: str) -> str:
    # A variant serializes 7.00 as 7 and quotes strings. Doubles either come from typed columns or are far out of range.
    return (
        f"(try_cast(to_json({value}) AS {sql_type}) IS NOT NULL OR schema_of_variant({value}) = 'DOUBLE'"
        f" AND try_cast({value} AS {sql_type}) <=> try_cast({value} AS double))"
    )


def cast_if_kind(value: str, kind: FieldKind, sql_type: str) -> str:
    """Cast `value` to `sql_type` if it is of `kind`, else return null."""
    return f"if({has_kind(value, kind)}, try_cast({value} AS {sql_type}), NULL)"


def json_type(value: str, variant_schema: str) -> str:
    """Return the JSON type name: object, array, string, integer (any whole number), fraction, boolean or null.

    `variant_schema` is the value's ``schema_of_variant``. A variant drops trailing zeros, so 7.00 has scale 0.
    """
    number = f"try_cast({value} AS double)"
    return f"""CASE WHEN {variant_schema} = 'STRING' THEN 'string'
                    WHEN {variant_schema} = 'BIGINT' OR {variant_schema} LIKE 'DECIMAL(%,0)' THEN 'integer'
                    WHEN {variant_schema} LIKE 'OBJECT%' THEN 'object'
                    WHEN {variant_schema} LIKE 'ARRAY%' THEN 'array'
                    WHEN {variant_schema} = 'BOOLEAN' THEN 'boolean'
                    WHEN {variant_schema} = 'VOID' THEN 'null'
                    WHEN {variant_schema} = 'DOUBLE' AND rint({number}) = {number} THEN 'integer'
                    ELSE 'fraction' END"""


def flatten_values(document: str, json_text: str) -> str:
    """Flatten all values below the root, at any depth, into an array of ``(parent, path, stored_as, value)``.

    Paths join keys with dots and append ``[]`` for an array element; the parent of a top-level value is null. The
    traversal is breadth-first, one level per iteration. Even a no-op iteration copies the accumulator, so the
    iteration count is bounded as tightly as cheap checks on the text allow.
    """

    def build_node(parent: str, path: str, value: str) -> str:
        return f"struct({parent} AS parent, {path} AS path, schema_of_variant({value}) AS stored_as, {value} AS value)"

    top_level_node = build_node("string(NULL)", "entry.key", "entry.value")
    member_node = build_node(
        "box.path", "concat(box.path, '.', entry.key)", "entry.value"
    )
    element_node = build_node("box.path", "concat(box.path, '[]')", "item")
    next_level = f"""flatten(transform(
        filter(walk.level, box -> endswith(box.stored_as, '>')),
        box -> if(startswith(box.stored_as, 'OBJECT'),
                  transform(map_entries({as_variant_map("box.value")}), entry -> {member_node}),
                  transform({as_variant_array("box.value")}, item -> {element_node}))))"""
    empty_nodes = "cast(array() AS array<struct<parent: string, path: string, stored_as: string, value: variant>>)"
    depth_cases = " ".join(
        f"WHEN {_is_within_depth(json_text, depth)} THEN {depth}" for depth in (6, 24)
    )
    max_levels = f"least({_count_opening_brackets(json_text)}, CASE {depth_cases} ELSE {MAX_DEPTH} END)"
    return f"""aggregate(
        if({document} IS NULL, NULL, array_repeat(0, {max_levels} - 1)),
        struct({empty_nodes} AS above, transform(map_entries({as_variant_map(document)}), entry -> {top_level_node}) AS level),
        (walk, step) -> if(size(walk.level) = 0, walk,
                           struct(concat(walk.above, walk.level) AS above, {next_level} AS level)),
        walk -> concat(walk.above, walk.level))"""
