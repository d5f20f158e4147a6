"""Edge-case tests for each validation rule, on raw JSON and typed columns. All contact data is synthetic."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from anaquel.functions.json_values import (
    MAX_DEPTH,
    flatten_values,
    needs_fallback_parse,
    parse_wrapped,
)
from anaquel.model import shapes
from anaquel.model.rules import (
    Field,
    FieldKind,
    Shape,
    object_items,
    optional,
    required,
)
from anaquel.operators.validation import (
    parse_arrivals,
    split,
    validate,
    validate_arrivals,
)
from tests.support import rules
from tests.support.frames import arrivals, column, get_query_plan

LOGIN_FIELD = optional(
    "x", FieldKind.OBJECT, fields=(required("user"), required("password"))
)
PHONES_FIELD = optional(
    "x",
    FieldKind.LIST,
    items=Field(pattern=shapes.PHONE_PATTERN),
    min_items=1,
    max_items=3,
    distinct_items=True,
)
PLACES_FIELD = optional("x", FieldKind.LIST, items=object_items(required("pais")))


def to_json_strings(*values):
    return list(map(json.dumps, values))


# Each case pairs a field with its raw JSON values, grouped by the expected violations.
RAW_CASES = {
    "required": (
        required("x"),
        {"": ['""'], "x:required": [None], "x:type": ["null", "5"]},
    ),
    "optional": (optional("x"), {"": [None], "x:type": ["null"]}),
    "int": (
        optional("x", FieldKind.INT),
        {
            "": ["7", "7.00", "1e2", "-0.0", "2147483647", "-2147483648"],
            "x:type": [
                "7.5",
                "1e-1",
                "2147483648",
                "3e9",
                '"7"',
                "true",
                "null",
                "[7]",
                "7.0000000000000000001",
            ],
        },
    ),
    "long": (
        optional("x", FieldKind.LONG),
        {
            "": [
                str(2**63 - 1),
                f"{-(2**63)}.0",
                "9.223372036854775807e18",
                "7." + "0" * 2_000,
                "0e" + "9" * 30,
            ],
            "x:type": [
                str(2**63),
                "1e19",
                "1e-400",
                "1.00000000000000001e0",
                f"{2**63}e0",
                "7." + "0" * 40 + "1",
            ],
        },
    ),
    "number": (
        optional("x", FieldKind.NUMBER),
        {"": ["7", "7.5", "1e400"], "x:type": ['"7"', "false"]},
    ),
    "boolean": (
        optional("x", FieldKind.BOOLEAN),
        {"": ["false"], "x:type": ['"true"', "1"]},
    ),
    "instant": (
        optional("x", FieldKind.INSTANT),
        {
            "": to_json_strings("2024-02-29T23:59:59Z"),
            "x:type": to_json_strings(
                "2023-02-29T00:00:00Z",
                "2024-01-01T24:00:00Z",
                "2024-01-01",
                "2024-01-01T00:00:00Z\n",
            ),
        },
    ),
    "object id": (
        optional("x", FieldKind.OBJECT_ID),
        {
            "": to_json_strings("aF" * 12),
            "x:type": ["1", *to_json_strings("a" * 23, "g" * 24, "a" * 24 + "\n")],
        },
    ),
    "object": (
        LOGIN_FIELD,
        {
            "": [None, '{"user": "a", "password": "", "extra": null}'],
            "x.password:required": ['{"user": "a", "Password": "b"}'],
            "x:type": ['"a"', "null", "[]"],
        },
    ),
    "object without fields": (
        optional("x", FieldKind.OBJECT),
        {"": ["{}", '{"a": 1}'], "x:type": ["[]"]},
    ),
    "list of strings": (
        PHONES_FIELD,
        {
            "": to_json_strings(
                ["5500000001"], ["5500000001", "5500000002", "5500000003"]
            ),
            "x:size": to_json_strings([], [f"550000000{n}" for n in range(4)]),
            "x:repeat": ['["5500000001", "\\u0035500000001"]'],
            "x:type": to_json_strings([None], "5500000001", [5500000001, "5500000001"]),
            "x:pattern,x:repeat,x:size,x:type": to_json_strings(["a", "a", 1, 2]),
        },
    ),
    "list of objects": (
        PLACES_FIELD,
        {
            "": ["[]"],
            "x.pais:required": ['[{"pais": ""}, {}, {}]'],
            "x:type": ["[null]", '{"pais": ""}'],
        },
    ),
    "list of lists": (
        optional(
            "x",
            FieldKind.LIST,
            items=Field(kind=FieldKind.LIST, items=Field(kind=FieldKind.INT)),
        ),
        {"": ["[[1], []]"], "x:type": ["[1]", '[["1"]]']},
    ),
    "enum": (
        optional("x", enum=("vendido", "it's")),
        {
            "": to_json_strings("vendido", "it's"),
            "x:enum": to_json_strings("Vendido", "vendido "),
            "x:type": ["1"],
        },
    ),
    "range": (
        optional("x", FieldKind.INT, minimum=0, maximum=100),
        {
            "": ["0", "100"],
            "x:range": ["-1", "101"],
            "x:type": ["7.5", '"500"'],
            "x:range,x:type": [
                "150.5",
                "100.00000000000000001",
                "1e40",
                "-1e-400",
                "100." + "0" * 60 + "1",
            ],
        },
    ),
    "phone": (
        optional("x", pattern=shapes.PHONE_PATTERN),
        {
            "": to_json_strings(
                "5500000001",
                "+52 5500000001",
                "+1-5500000001",
                "+525500000001",
                "5500000001\n",
            ),
            "x:pattern": to_json_strings(
                "550000001",
                "525500000001",
                "55-0000-0001",
                "5500000001\r",
                "５500000001",
            ),
        },
    ),
    "loose email": (
        optional("x", pattern=shapes.LOOSE_EMAIL_PATTERN),
        {
            "": to_json_strings("a.b@example.test", "a@b.1"),
            "x:pattern": to_json_strings("a_b@example.test", "a@example"),
        },
    ),
    "email": (
        optional("x", pattern=shapes.EMAIL_PATTERN),
        {
            "": to_json_strings("a.b@example.test"),
            "x:pattern": to_json_strings(
                "a@b.1", "a+b@example.test", "x\na@example.test"
            ),
        },
    ),
    "tax id": (
        optional("x", pattern=shapes.TAX_ID_PATTERN),
        {
            "": to_json_strings("ABCD900101X01", "AÑ&909999X01"),
            "x:pattern": to_json_strings("AB900101X01", "abcd900101x01"),
        },
    ),
    "company": (
        optional("x", pattern=shapes.COMPANY_PATTERN),
        {
            "": to_json_strings("Acme 2"),
            "x:pattern": to_json_strings("S.A.", "Acmé", ""),
        },
    ),
    "day": (
        optional("x", pattern=shapes.DATE_PATTERN),
        {"": to_json_strings("2024-13-45"), "x:pattern": to_json_strings("2024-1-5")},
    ),
}


@pytest.mark.parametrize("field, cases", RAW_CASES.values(), ids=RAW_CASES)
def test_validates_raw_json_values(spark, field, cases):
    expected = {
        ("{}" if value is None else f'{{"x": {value}}}'): violations
        for violations in cases
        for value in cases[violations]
    }
    validated_df = validate_arrivals(
        arrivals(spark, "test", expected), [Shape("test", (field,))]
    )
    assert {
        row.documento: ",".join(row.violations) for row in validated_df.collect()
    } == expected


@pytest.mark.parametrize(
    "field, value, expected",
    [
        (required("x"), "string(NULL)", ["x:required"]),
        (required("other"), "1", ["other:required"]),
        (optional("x"), "1", ["x:type"]),
        (optional("x", FieldKind.INT), "7.00", []),
        (optional("x", FieldKind.INT), "7.50", ["x:type"]),
        (optional("x", FieldKind.INT), "double('NaN')", ["x:type"]),
        (optional("x", FieldKind.INT), "2147483648", ["x:type"]),
        (optional("x", FieldKind.INT, maximum=5), "'7'", ["x:type"]),
        (optional("x", FieldKind.INT), "parse_json('7.5')", ["x:type"]),
        (optional("x", FieldKind.INSTANT), "TIMESTAMP '2024-01-01'", []),
        (optional("x", FieldKind.INSTANT), "'yesterday'", ["x:type"]),
        (optional("x", FieldKind.OBJECT_ID), "1", ["x:type"]),
        (LOGIN_FIELD, "cast(NULL AS struct<user: string>)", []),
        (LOGIN_FIELD, "named_struct('user', 'a')", ["x.password:required"]),
        (LOGIN_FIELD, "'a'", ["x:type"]),
        (PHONES_FIELD, "array('5500000001', NULL)", ["x:type"]),
        (PHONES_FIELD, "array('1', '1')", ["x:pattern", "x:repeat"]),
        (PHONES_FIELD, "'5500000001'", ["x:type"]),
        (
            PLACES_FIELD,
            "array(named_struct('pais', 'a'), named_struct('pais', NULL))",
            ["x.pais:required"],
        ),
    ],
)
def test_validates_typed_values(spark, field, value, expected):
    assert (
        validate(spark.sql(f"SELECT {value} AS x"), Shape("test", (field,)))
        .first()
        .violations
        == expected
    )


def test_parser_accepts_only_a_single_strict_json_object(spark):
    well_formed = ["{}", ' \r\n{"a": [1, {"a": 2}]}\t', '{"a": 1, "A": 2}']
    malformed = [
        *[
            None,
            "",
            "null",
            "7",
            "[{}]",
            "{",
            "{a: 1}",
            "{'a': 1}",
            '{"a": 01}',
            '{"a": NaN}',
            '{"a": 1,}',
        ],
        *[
            "{} x",
            "{}{}",
            "{},",
            "{}]",
            "{},1]",
            "{}}",
            "/**/{}",
            "\ufeff{}",
            '{"a": "\t"}',
        ],
        *['{"a": 1, "a": 1}', '{"a": [{"b": 1, "\\u0062": 2}]}'],
    ]
    parsed_df = parse_arrivals(arrivals(spark, "test", well_formed + malformed)).filter(
        "document IS NOT NULL"
    )
    assert column(parsed_df, "documento", "id_llegada") == well_formed


def test_validates_documents_of_any_depth_and_length(spark):
    depths = MAX_DEPTH, MAX_DEPTH + 1, 990, 50_000
    nested = ['{"x":' * depth + "1" + "}" * depth for depth in depths]
    valid = [
        '{"x": "", "extra": ' + "[" * depth + "]" * depth + "}" for depth in depths
    ]
    valid += [{"x": "[{" * 2_000, "list": [{}] * 2_000}, {"x": "", "k" * 50_001: 1}]
    malformed = [
        nested[2][:-1],
        nested[2] + "x",
        nested[2].replace("1", '{"a": 1, "a": 2}'),
        '{"x": "", "n": 1e0,}',
    ]
    input_df = arrivals(spark, "test", nested + valid + malformed)
    violations = column(
        validate_arrivals(input_df, [Shape("test", (required("x"),))]),
        "violations",
        "id_llegada",
    )
    assert violations == [["x:type"]] * len(nested) + [[]] * len(valid) + [
        ["$:parse"]
    ] * len(malformed)


def test_flatten_values_handles_deep_nesting_and_long_arrays(spark):
    depths = [1, 6, 7, 24, 25, MAX_DEPTH]
    documents = ['{"x":' * depth + "1" + "}" * depth for depth in depths] + [
        {"x": [{"y": [1]}] * 10_000}
    ]
    counts = column(
        parse_arrivals(arrivals(spark, "test", documents)),
        f"size({flatten_values('document', 'documento')})",
    )
    assert counts == [*depths, 30_001]


def test_field_names_are_case_sensitive_and_allow_special_characters(spark):
    names = ["a", "A", "a.b", "it's", "back`tick", "back\\slash", "año"]
    schema = Shape("test", tuple(map(required, names)))
    validated_df = validate_arrivals(
        arrivals(spark, "test", [dict.fromkeys(names, ""), {"a": ""}]), [schema]
    )
    assert column(validated_df, "violations", "id_llegada") == [
        [],
        sorted(f"{name}:required" for name in names[1:]),
    ]


_JSON_KEYS = st.sampled_from(
    "contacto telefono correo nombre_cliente primer_nombre id_cliente rfc autenticaciones".split()
)
_JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.text(max_size=4)
    | st.sampled_from(["5500000001", 7.5])
)
_JSON_VALUES = st.recursive(
    _JSON_SCALARS,
    lambda children: st.lists(_JSON_SCALARS, max_size=4)
    | st.dictionaries(_JSON_KEYS, children),
    max_leaves=8,
)


# Each example runs a Spark job, so examples are intentionally large batches of documents.
@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.data_too_large, HealthCheck.too_slow],
)
@given(st.lists(st.dictionaries(_JSON_KEYS, _JSON_VALUES), min_size=5, max_size=25))
def test_violations_match_python_reference_implementation(spark, documents):
    validated_df = validate_arrivals(
        arrivals(spark, "clientes.v3", documents), [shapes.CUSTOMERS]
    )
    expected = [
        rules.violations(rules.read(json.dumps(document)), "clientes.v3")
        for document in documents
    ]
    assert column(validated_df, "violations", "id_llegada") == expected


def test_split_preserves_all_rows_and_undeclared_columns(spark):
    df = spark.sql(
        "VALUES (1, array('5500000001')), (2, array(NULL)), (3, NULL), (4, array()) AS rows(id, x)"
    )
    valid_df, invalid_df = split(validate(df, Shape("test", (PHONES_FIELD,))))
    assert (column(valid_df, "id"), column(invalid_df, "id")) == ([1, 3], [2, 4])


def test_validation_runs_in_a_single_jvm_pass(small):
    feed_df = small.spark.read.parquet(str(small.folder / "llegadas.parquet"))
    valid_df, _ = split(validate_arrivals(feed_df, shapes.ALL_SCHEMAS))
    plan = get_query_plan(valid_df.filter("coleccion = 'pedidos.v3'"), "formatted")
    assert "Exchange" not in plan and plan.count(") Scan parquet") == 1
    # One parse is for the raw JSON, the other for the Python fallback output, which only unusual documents need.
    assert plan.count("parseJson") == 2
    assert (
        feed_df.filter(
            needs_fallback_parse("documento", parse_wrapped("documento"))
        ).count()
        <= feed_df.count() / 100
    )
    assert "EqualTo(coleccion,pedidos.v3)" in plan


@pytest.mark.parametrize("shape", shapes.ALL_SCHEMAS, ids=lambda schema: schema.name)
def test_schema_round_trips_through_validator(shape):
    validator = json.loads(json.dumps({"$jsonSchema": shape.to_validator()}))
    assert (
        Shape.from_validator(shape.name, validator, shape.unique_key, shape.lookups)
        == shape
    )


def test_nested_fields_inherit_titles_but_not_descriptions():
    items = {
        "bsonType": "object",
        "description": "one",
        "properties": {"y": {"bsonType": "int"}},
    }
    validator = {
        "bsonType": "object",
        "properties": {"x": {"bsonType": "array", "title": "All", "items": items}},
    }
    assert Shape.from_validator("test", validator).annotations() == {
        "x": ("All", "one"),
        "x.y": ("All", None),
    }


@pytest.mark.parametrize(
    "validator",
    [
        {"bsonType": "object", "additionalProperties": False},
        {"bsonType": "object", "required": ["untyped"]},
        {"bsonType": "object", "properties": {"x": {"bsonType": "binData"}}},
        {
            "bsonType": "object",
            "properties": {"x": {"bsonType": "int", "enum": [1, 2]}},
        },
        {
            "bsonType": "object",
            "properties": {"x": {"bsonType": "array", "pattern": "a"}},
        },
    ],
)
def test_unsupported_validator_is_rejected(validator):
    with pytest.raises(ValueError):
        Shape.from_validator("test", validator)
