"""Fallback parser for the rare JSON documents that a variant would round or reject.

These contain an exponent, a very long number, very deep nesting, or a very long key or string. The standard ``json``
module parses them losslessly. The UDF receives null for every other document, so ordinary documents never leave the
JVM. The ``json`` module is also used to find element boundaries in JSON array files, which Spark's readers don't expose.
"""

import hashlib
import json
import re
import sys
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from json.scanner import py_make_scanner
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import from_arrow_type

from anaquel.functions.json_values import (
    MAX_DEPTH,
    MAX_DIGITS,
    MAX_KEY_LENGTH,
    MAX_STRING_LENGTH,
    needs_fallback_parse,
)

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEXT_CHARACTER = re.compile(r"[ \t\r\n]*(.?)[ \t\r\n]*")


def to_variant_safe_json(json_text: str, wrapped: str) -> Column:
    """Rewrite a strict JSON object that needs the fallback parser so it fits a variant and has the same violations.

    Numbers of up to 38 digits keep their exact value; longer ones remain integral or fractional. Anything beyond the
    variant depth or length limits is replaced by its hash, which preserves equality and inequality between values.
    """
    return _apply_fallback_udf(json_text, wrapped, _write, pa.string())


def extract_typed_paths(json_text: str, wrapped: str) -> Column:
    """List ``<JSON type> <path>`` for each value, at any depth, of a strict object that needs the fallback parser."""
    return _apply_fallback_udf(
        json_text, wrapped, _collect_typed_paths, pa.list_(pa.string())
    )


def split_json_array(json_text: str) -> Column:
    """Split a JSON array into each element's raw text, or return null for other input. Duplicate keys are allowed."""

    @arrow_udf("array<string>")
    def split_arrays(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_split_array_text(text or "") for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    return split_arrays(expr(f"try_validate_utf8({json_text})"))


class _Number(NamedTuple):
    """A decimal number equal to `sign` 0.`digits` * 10 ** `point`, where `digits` has no leading or trailing zeros."""

    sign: str
    digits: str
    point: int

    @classmethod
    def read(cls, text: str) -> "_Number":
        if not (
            match := re.fullmatch(
                r"(-?)([0-9]+)\.?([0-9]*)(?:[eE]([-+]?[0-9]+))?", text
            )
        ):
            raise ValueError("not a JSON number")
        sign, integer_part, fraction, exponent = match.groups("0")
        if not (digits := (integer_part + fraction).lstrip("0")):
            return cls("", "", 0)
        clamped_exponent = int(max(-(2**53), min(float(exponent), 2**53)))
        return cls(
            sign, digits.rstrip("0"), len(digits) - len(fraction) + clamped_exponent
        )

    @property
    def is_whole(self) -> bool:
        return len(self.digits) <= self.point

    def __str__(self) -> str:
        sign, digits, point = self
        # A double is accurate enough for very large integers, and for very small numbers that don't underflow to zero.
        if self.is_whole and point > MAX_DIGITS or -300 < point < -MAX_DIGITS // 2:
            return f"{sign}0.{digits[:MAX_DIGITS]}e{point}"
        if self.is_whole:
            return sign + digits.ljust(max(point, 1), "0")
        digits = "0" * min(-point, MAX_DIGITS) + digits
        point = min(max(point, 0), MAX_DIGITS - 1)
        if len(digits) > MAX_DIGITS:
            digits = digits[: MAX_DIGITS - 1] + "1"
        return f"{sign}{digits[:point] or 0}.{digits[point:]}"


def _apply_fallback_udf(
    json_text: str,
    wrapped: str,
    convert: Callable[[dict], object],
    return_type: pa.DataType,
) -> Column:
    def parse_and_convert(text: str) -> object:
        with _raised_recursion_limit(text):
            document = _read(text)
            return convert(document) if isinstance(document, dict) else None

    @arrow_udf(from_arrow_type(return_type))
    def read_unusual(texts: pa.Array) -> pa.Array:
        if texts.null_count == len(texts):
            return pa.nulls(len(texts), return_type)
        return pa.array(
            [
                None if text is None else parse_and_convert(text)
                for text in texts.to_pylist()
            ],
            return_type,
        )

    return read_unusual(
        expr(
            f"if({needs_fallback_parse(json_text, wrapped)}, try_validate_utf8({json_text}), NULL)"
        )
    )


@contextmanager
def _raised_recursion_limit(text: str) -> Iterator[None]:
    """Temporarily raise the recursion limit to cover the deepest nesting that `text` could have.

    This is safe for the pure-Python scanner, because Python frames use the heap rather than the C stack.
    """
    original_limit = sys.getrecursionlimit()
    sys.setrecursionlimit(min(original_limit + 2 * len(text), 2**31 - 1))
    try:
        yield
    finally:
        sys.setrecursionlimit(original_limit)


def _split_array_text(text: str) -> list[str] | None:
    c_decoder, py_decoder = (
        json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=_Number.read)
        for _ in range(2)
    )
    py_decoder.scan_once = py_make_scanner(py_decoder)

    def find_element_end(start: int) -> int:
        try:
            return c_decoder.raw_decode(text, start)[1]
        except RecursionError:
            with _raised_recursion_limit(text):
                return py_decoder.raw_decode(text, start)[1]

    elements, expected_delimiter = [], "["
    match = _NEXT_CHARACTER.match(text)
    try:
        while match[1] == expected_delimiter and (
            elements or not text.startswith("]", match.end())
        ):
            end = find_element_end(match.end())
            elements.append(text[match.end() : end])
            match, expected_delimiter = _NEXT_CHARACTER.match(text, end), ","
    except ValueError:
        return None
    remainder = re.sub(r"[ \t\r\n]", "", text[match.start() :])
    return elements if remainder == ("]" if elements else "[]") else None


def _read(text: str) -> object:
    def reject_duplicate_keys(pairs: list) -> dict:
        if len(members := dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return members

    number_hooks = dict.fromkeys(
        ["parse_int", "parse_float", "parse_constant"], _Number.read
    )
    decoder = json.JSONDecoder(object_pairs_hook=reject_duplicate_keys, **number_hooks)
    decoder.scan_once = py_make_scanner(decoder)
    try:
        return decoder.decode(text)
    except ValueError:
        return None


def _write(value: object, depth: int = 1) -> str:
    if isinstance(value, dict):
        members = [
            f"{_quote_or_hash(key, MAX_KEY_LENGTH)}:{_write(value[key], depth + 1)}"
            for key in sorted(value)
        ]
        text = "{" + ",".join(members) + "}"
    elif isinstance(value, list):
        text = "[" + ",".join([_write(item, depth + 1) for item in value]) + "]"
    elif isinstance(value, str):
        return _quote_or_hash(value, MAX_STRING_LENGTH)
    else:
        return str(value) if isinstance(value, _Number) else json.dumps(value)
    return text if depth <= MAX_DEPTH else _quote_or_hash(text, 0)


def _quote_or_hash(text: str, max_length: int) -> str:
    utf16_bytes = text.encode("utf-16-le", "surrogatepass")
    return json.dumps(
        text
        if len(utf16_bytes) <= 2 * max_length
        else f"sha256:{hashlib.sha256(utf16_bytes).hexdigest()}"
    )


def _collect_typed_paths(document: dict) -> list[str]:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    typed_paths, stack = [], list(document.items())
    while stack:
        path, value = stack.pop()
        typed_paths.append(
            f"{type_names.get(type(value)) or ('integer' if value.is_whole else 'fraction')} {path}"
        )
        if isinstance(value, dict):
            stack += [(f"{path}.{key}", member) for key, member in value.items()]
        elif isinstance(value, list):
            stack += [(f"{path}[]", item) for item in value]
    return [entry.encode(errors="replace").decode() for entry in typed_paths]
