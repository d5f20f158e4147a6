"""Schema inference from dirty documents.

Spark aggregates the documents into a profile: for each common path, frequency counts (per ``reading``) of a few
features (``trait``), such as type or format. Rare readings are dropped, so a collection's profile stays small
regardless of its document count. The executors then propose a rule wherever nearly all values agree.
"""

from __future__ import annotations

import json
import math
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

from anaquel.functions import json_values, text
from anaquel.model.rules import Field, FieldKind, Shape
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup
from anaquel.operators.validation import parse_arrivals, with_column_computed_once
from anaquel.scratch import materialize

# Pickle this module and the rule classes by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[Shape.__module__])

# Minimum fraction of parent objects that must contain a field for it to be declared or required, respectively.
MIN_DECLARED_RATIO = 0.1
MIN_REQUIRED_RATIO = 0.94

# A reading seen in less than this fraction of a field's values is treated as a data error.
MIN_COMMON_RATIO = 0.05

# Minimum support and sample size for proposing a format, pattern, enum or bound.
MIN_RULE_SUPPORT = 0.85
MIN_VALUES = 30

# Monetary amounts are mostly whole too, so an integer type is inferred only if fractions are rarer than other errors.
MIN_COVERAGE_RATIO = 0.93

# Minimum fraction of a field's values for a string to be an enum member, or a mask to be part of a pattern. Enum
# members must also occur often enough that an unobserved member is unlikely.
MIN_ENUM_VALUE_RATIO = 0.002
MIN_OCCURRENCES = 5

_WORD_CHARACTERS = r"[\w.-]+"
_FORMAT_KINDS = {"instant": FieldKind.INSTANT, "object_id": FieldKind.OBJECT_ID}
_MASK_CLASSES = {"9": r"\d", "A": "A-Z", "a": "a-z"}


def profile_paths(arrivals: DataFrame) -> DataFrame:
    """Count common readings as rows of ``coleccion``, ``parent``, ``path``, ``trait``, ``reading`` and ``n_values``.

    The root path is ``$``; nested paths start with ``$.``. Collections with too few documents are excluded.
    """
    root_node = "array(struct(NULL AS parent, NULL AS path, 'OBJECT' AS stored_as, NULL AS value))"
    parsed = parse_arrivals(arrivals).filter("document IS NOT NULL")
    with_nodes = with_column_computed_once(
        parsed,
        "nodes",
        f"concat({root_node}, {json_values.flatten_values('document', 'documento')})",
    )
    nodes = with_nodes.selectExpr("coleccion", "inline(nodes)")
    nodes = nodes.selectExpr(
        "*", f"{json_values.json_type('value', 'stored_as')} AS kind"
    )
    values = nodes.selectExpr(
        "coleccion",
        "if(path IS NULL, '', concat_ws('.', '$', parent)) AS parent",
        "concat_ws('.', '$', path) AS path",
        "kind",
        "if(kind = 'string', string(value), NULL) AS text",
        "if(kind IN ('integer', 'fraction'), try_cast(value AS double), NULL) AS number",
        f"if(kind = 'array', transform({json_values.as_variant_array('value')}, item -> to_json(item)), NULL) AS items",
    )
    with_format = values.selectExpr("*", f"{_detect_format_expr()} AS format")
    path_cols = ["coleccion", "parent", "path"]
    traits = _trait_exprs()
    # Pre-aggregate values with identical traits to reduce the number of rows to unpivot.
    reading_exprs = (f"string({expr}) AS `{trait}`" for trait, expr in traits.items())
    pre_aggregated = summarize(
        with_format, [*path_cols, *reading_exprs], "count(*) AS n"
    )
    unpivoted = pre_aggregated.unpivot(
        [*path_cols, "n"], list(traits), "trait", "reading"
    ).filter("reading IS NOT NULL")

    reading_counts = summarize(
        unpivoted, [*path_cols, "trait", "reading"], "sum(n) AS n_values"
    )
    reading_counts = materialize(
        reading_counts.selectExpr(
            "*", "to_json(array(coleccion, parent, path)) AS place"
        )
    )
    path_counts = summarize(
        reading_counts.filter("trait = 'kind'"),
        ["coleccion", "place"],
        "sum(n_values) AS n_place",
    )
    document_counts = reading_counts.filter(
        f"path = '$' AND n_values >= {MIN_VALUES}"
    ).selectExpr("coleccion", "n_values AS n_documents")
    common_paths = join_lookup(path_counts, document_counts, "coleccion").filter(
        f"n_place >= {MIN_DECLARED_RATIO**2:.4f} * n_documents"
    )
    profile = join_lookup(
        reading_counts,
        materialize(common_paths.select("place", "n_place")),
        "place",
        "inner",
    )
    is_common = f"trait NOT IN ('text', 'mask', 'outline') OR n_values >= {MIN_ENUM_VALUE_RATIO} * n_place"
    return profile.filter(is_common).drop("place", "n_place")


def _detect_format_expr() -> str:
    conditions = {
        "instant": text.is_instant("text"),
        "object_id": text.is_object_id("text"),
    }
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
        )
        + " END"
    )


def _trait_exprs() -> dict[str, str]:
    """Return the SQL expression for each profiled trait.

    A string's ``mask`` replaces each character with its class, and its ``outline`` keeps only the separators between
    words. A number's ``ceiling`` is the number rounded up to one significant digit.
    """
    digits = "0123456789"
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    mask = f"translate(text, '{digits}{uppercase}{uppercase.lower()}', '{'9' * 10}{'A' * 26}{'a' * 26}')"
    outline = text.replace_pattern("text", _WORD_CHARACTERS, "w")
    magnitude = "pow(10, floor(log10(number)))"
    rounded_up = f"nanvl(ceil(number / {magnitude}) * {magnitude}, number)"
    return {
        "kind": "kind",
        "format": "format",
        "text": "if(format IS NULL, text, NULL)",
        "mask": f"if(format IS NULL AND text RLIKE '[0-9]', {mask}, NULL)",
        "outline": f"if(format IS NULL AND NOT contains(text, ' '), {outline}, NULL)",
        "ceiling": f"CASE WHEN number < 0 THEN -1 WHEN number <= 1 THEN 1 ELSE {rounded_up} END",
        "size": "array_size(items)",
        "distinct": "if(array_size(items) > 1, size(array_distinct(items)) = size(items), NULL)",
    }


@dataclass
class _PathProfile:
    """Trait frequency counts and child profiles for one path."""

    readings: defaultdict[str, Counter] = field(
        default_factory=lambda: defaultdict(Counter)
    )
    below: dict[str, _PathProfile] = field(default_factory=dict)

    @property
    def n_values(self) -> int:
        return self.readings["kind"].total()


def propose_validators(profile: DataFrame) -> DataFrame:
    """Infer a JSON ``validator`` for each ``coleccion`` in the output of `profile_paths`, one collection at a time."""

    def infer_validators(profile_table: pa.Table) -> pa.Table:
        schemas = propose_shapes(Row(**record) for record in profile_table.to_pylist())
        names = pa.array([schema.name for schema in schemas], pa.string())
        validators = pa.array(
            [json.dumps(schema.to_validator()) for schema in schemas], pa.string()
        )
        return pa.table({"coleccion": names, "validator": validators})

    return profile.groupBy("coleccion").applyInArrow(
        infer_validators, "coleccion string, validator string"
    )


def propose_shapes(profile: Iterable[Row]) -> list[Shape]:
    """Infer one schema per collection from the rows of `profile_paths`."""
    path_profiles: defaultdict[tuple[str, str], _PathProfile] = defaultdict(
        _PathProfile
    )
    for row in sorted(profile):
        path_profile = path_profiles[row.coleccion, row.path]
        path_profile.readings[row.trait][row.reading] += row.n_values
        if row.parent:
            path_profiles[row.coleccion, row.parent].below[
                row.path.removeprefix(row.parent)
            ] = path_profile
    return [
        Shape(name, _propose_child_fields(path_profile))
        for (name, path), path_profile in path_profiles.items()
        if path == "$"
    ]


def _propose_child_fields(parent: _PathProfile) -> tuple[Field, ...]:
    n_objects = parent.readings["kind"]["object"]
    proposals = [
        _propose_field(
            segment[1:],
            child,
            required=child.n_values >= MIN_REQUIRED_RATIO * n_objects,
        )
        for segment, child in sorted(parent.below.items())
        if segment.startswith(".") and child.n_values >= MIN_DECLARED_RATIO * n_objects
    ]
    return tuple(filter(None, proposals))


def _propose_field(
    name: str, path_profile: _PathProfile, required: bool = False
) -> Field | None:
    """Infer the field for a path, or return None if no non-null type covers a majority of its values."""
    kind_counts = path_profile.readings["kind"].copy()
    kind_counts["number"] = kind_counts.pop("integer", 0) + kind_counts.pop(
        "fraction", 0
    )
    kind, count = kind_counts.most_common(1)[0]
    if kind == "null" or count <= path_profile.n_values / 2:
        return None
    if kind == "object":
        rules = {
            "kind": FieldKind.OBJECT,
            "fields": _propose_child_fields(path_profile),
        }
    elif kind == "array":
        rules = _infer_array_rules(path_profile, count)
    elif kind == "number":
        rules = _infer_number_rules(name, path_profile, count)
    else:
        rules = (
            _infer_string_rules(path_profile, count)
            if kind == "string"
            else {"kind": FieldKind.BOOLEAN}
        )
    return Field(name, required=required, **rules)


def _infer_string_rules(path_profile: _PathProfile, count: int) -> dict:
    if count < MIN_VALUES:
        return {}
    if dominant_format := _find_dominant_value(path_profile.readings["format"], count):
        return {"kind": _FORMAT_KINDS[dominant_format]}
    # Merge equal-length masks by position. A code has one dominant length; other common lengths become alternatives.
    masks_by_length = defaultdict(Counter)
    for mask, n_values in path_profile.readings["mask"].items():
        masks_by_length[len(mask)][mask] = n_values
    mask_groups = [
        masks
        for _, masks in sorted(masks_by_length.items())
        if masks.total() >= MIN_COMMON_RATIO * count
    ]
    totals = [masks.total() for masks in mask_groups]
    if sum(totals) >= MIN_RULE_SUPPORT * count and max(totals) > count / 2:
        if all(patterns := [_infer_pattern_from_masks(masks) for masks in mask_groups]):
            return {"pattern": f"^(?:{'|'.join(patterns)})$"}
    if len(enum_values := _infer_enum_values(path_profile.readings["text"], count)) > 1:
        return {"enum": tuple(sorted(enum_values))}
    if (
        (outline := _find_dominant_value(path_profile.readings["outline"], count))
        and outline != "w"
        and outline.isascii()
    ):
        return {
            "pattern": f"^{_WORD_CHARACTERS.join(map(re.escape, outline.split('w')))}$"
        }
    return {}


def _infer_enum_values(value_counts: Counter, count: int) -> list[str]:
    """Return the top values before a sharp frequency drop, if they cover nearly all data. A long tail gives no enum."""
    ranked, covered = value_counts.most_common(), 0
    for n_members, ((_, n_values), (_, n_next)) in enumerate(
        pairwise([*ranked, (None, MIN_ENUM_VALUE_RATIO * count)]), 1
    ):
        covered += n_values
        if covered >= MIN_RULE_SUPPORT * count and n_values >= max(
            MIN_OCCURRENCES, 3 * n_next
        ):
            return [member for member, _ in ranked[:n_members]]
    return []


def _infer_number_rules(name: str, path_profile: _PathProfile, count: int) -> dict:
    is_integer = path_profile.readings["kind"]["integer"] >= MIN_COVERAGE_RATIO * count
    if is_integer and name.startswith("id_"):
        return {"kind": FieldKind.LONG}
    ceiling_counts = Counter(
        {
            float(ceiling): n_values
            for ceiling, n_values in path_profile.readings["ceiling"].items()
        }
    )
    fits_int = (
        sum(
            n_values for ceiling, n_values in ceiling_counts.items() if ceiling >= 2**31
        )
        < MIN_COMMON_RATIO * count
    )
    rules = {
        "kind": (
            (FieldKind.INT if fits_int else FieldKind.LONG)
            if is_integer
            else FieldKind.NUMBER
        )
    }
    if count >= MIN_VALUES and ceiling_counts.pop(-1, 0) < MIN_COMMON_RATIO * count:
        # Percentages and scores are capped at a power of ten. Amounts only have an observed maximum, not a real bound.
        upper_bound = _find_cutoff(ceiling_counts, count)
        if upper_bound and math.log10(upper_bound).is_integer():
            rules |= {"minimum": 0, "maximum": upper_bound}
    return rules


def _infer_array_rules(path_profile: _PathProfile, count: int) -> dict:
    item_field = (
        _propose_field("", path_profile.below["[]"])
        if "[]" in path_profile.below
        else None
    )
    rules = {"kind": FieldKind.LIST, "items": item_field}
    # Arrays of objects hold child records, whose count reflects business activity and is not a schema constraint.
    if count >= MIN_VALUES and item_field and item_field.kind is not FieldKind.OBJECT:
        size_counts = Counter(
            {
                int(size): n_values
                for size, n_values in path_profile.readings["size"].items()
            }
        )
        uniqueness_counts = path_profile.readings["distinct"]
        rules["min_items"] = 1 if size_counts[0] < MIN_COMMON_RATIO * count else None
        rules["max_items"] = _find_cutoff(size_counts, count)
        rules["distinct_items"] = (
            True
            if _find_dominant_value(uniqueness_counts, uniqueness_counts.total())
            == "true"
            else None
        )
    return rules


def _find_dominant_value(value_counts: Counter, count: int) -> str | None:
    """Return the value whose support is at least `MIN_RULE_SUPPORT`, or None."""
    return next(
        (
            value
            for value, n_values in value_counts.items()
            if n_values >= MIN_RULE_SUPPORT * count
        ),
        None,
    )


def _find_cutoff(histogram: Counter, count: int) -> int | None:
    """Return the bucket that bounds nearly all values, if counts drop sharply after it. A long tail gives None."""
    remaining = histogram.total()
    for bucket, n_values in sorted(histogram.items()):
        remaining -= n_values
        is_sharp_drop = (
            remaining <= min(n_values / 3, (1 - MIN_RULE_SUPPORT) * count)
            and n_values >= count / len(histogram) / 2
        )
        if is_sharp_drop and math.isfinite(bucket):
            return int(bucket)
    return None


def _infer_pattern_from_masks(masks: Counter) -> str | None:
    """Build a regex from equal-length masks, or return None if their spaces vary in position, as in free text."""
    counts_by_position = [Counter() for _ in next(iter(masks))]
    for mask, n_values in masks.items():
        for counts, symbol in zip(counts_by_position, mask):
            counts[symbol] += n_values
    common_symbols = [
        sorted(
            symbol
            for symbol, n in counts.items()
            if n >= MIN_COMMON_RATIO * counts.total()
        )
        for counts in counts_by_position
    ]
    if not all(common_symbols) or any(
        {" ", "a"} <= set(symbols) for symbols in common_symbols
    ):
        return None

    def to_char_class(symbols: list[str]) -> str:
        members = "".join(
            _MASK_CLASSES.get(symbol, re.escape(symbol)) for symbol in symbols
        )
        return (
            members if len(symbols) == 1 and symbols[0] not in "Aa" else f"[{members}]"
        )

    runs = (
        (to_char_class(symbols), len(list(run)))
        for symbols, run in groupby(common_symbols)
    )
    return "".join(
        char_class if length == 1 else f"{char_class}{{{length}}}"
        for char_class, length in runs
    )
