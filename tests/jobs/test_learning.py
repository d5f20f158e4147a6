"""Tests for the classification and schema inference jobs, evaluated on held-out data."""

import json
import random
from collections import Counter

from anaquel.model.rules import (
    Field,
    FieldKind,
    Shape,
    object_items,
    optional,
    required,
)
from anaquel.operators.validation import validate_arrivals
from anaquel.plans import categories, proposals
from anaquel.sources.extracts import Extracts
from tests.support import rules
from tests.support.frames import arrivals, column


def test_predicts_categories_of_held_out_products(run_everywhere):
    for dataset, rows in run_everywhere(categories.learn_product_category):
        known_categories, products = dataset.catalog("categorias"), dataset.rows(
            "productos"
        )
        assert sorted(row[:3] for row in rows) == sorted(
            (
                product_id,
                (
                    "unlabelled"
                    if category not in known_categories
                    else "train" if product_id % 5 else "test"
                ),
                category,
            )
            for product_id, category in (
                (row["id_producto"], row["id_categoria"]) for row in products
            )
        )
        train, test = (
            [row for row in rows if row.split == split] for split in ("train", "test")
        )
        assert {row.predicted_category for row in rows} <= {
            row.id_categoria for row in train
        }
        if len(train) >= 500:
            assert sum(
                row.predicted_category == row.id_categoria for row in test
            ) >= 0.8 * len(test)


def test_predictions_depend_on_words_not_partitioning(spark):
    rows = [
        (1, ["cable"], 2**40),
        (2, ["radio"], -3),
        (3, ["cable", "new"], None),
        (4, ["radio"], None),
        (5, [], None),
    ]
    products_df = spark.createDataFrame(
        rows, "id long, words array<string>, id_categoria long"
    )

    def predict(train_df):
        return column(
            categories.classify(products_df, train_df), "predicted_category", "id"
        )

    baseline = predict(products_df.dropna())
    assert baseline[:4] == [2**40, -3, 2**40, -3] and baseline[4] in baseline[:2]
    assert predict(products_df.dropna().repartition(5)) == baseline
    assert predict(products_df.filter("id = 2")) == [-3] * 5
    assert predict(products_df.limit(0)) == [None] * 5


def test_classifier_supports_high_cardinality_categories(spark):
    products_df = spark.range(20_000).selectExpr(
        "id", "array(string(id)) AS words", "id AS id_categoria"
    )
    assert (
        categories.classify(products_df, products_df)
        .filter("predicted_category = id")
        .count()
        == 20_000
    )


def test_infers_known_schema_from_noisy_documents(spark):
    rng = random.Random(5)
    terms = tuple(
        f"{answer} the terms and conditions of this store"
        for answer in ("accepts", "declines")
    )
    units = tuple(f"unit_{letter}" for letter in "abcdefghijkl")

    def generate_document(doc_id):
        document = {
            "id_thing": doc_id,
            "code": f"AB-{rng.randrange(1000):03}",
            "colour": rng.choice(["red", "green", "blue"]),
            "note": " ".join(
                rng.choices(["some", "free", "text", "here"], k=rng.randint(3, 12))
            ),
            "parts": [
                {"weight": rng.random() * 1e6 - 5e5} for _ in range(rng.randrange(4))
            ],
            "phones": [
                f"55{rng.randrange(10**8):08}" for _ in range(rng.randint(1, 3))
            ],
            "score": rng.randint(0, 100),
            "terms": rng.choice(terms),
            "unit": rng.choice(units),
            "votes": rng.randint(0, 10_000),
            "writer": f"{rng.choice(units)}.{doc_id * 'x'}@example.test",
            "seen": "2024-05-06T07:08:09Z",
        }
        if rng.random() < 0.5:
            del document["note"]
        if rng.random() < 0.15:
            document[rng.choice([*document, "stray"])] = rng.choice(
                [None, "?", 1234.5, []]
            )
        return document if rng.random() < 0.98 else json.dumps(document)[:-3]

    phone_rules = {
        "items": Field(pattern=r"^(?:\d{10})$"),
        "min_items": 1,
        "max_items": 3,
        "distinct_items": True,
    }
    expected_fields = (
        required("code", pattern=r"^(?:[A-Z]{2}\-\d{3})$"),
        required("colour", enum=("blue", "green", "red")),
        required("id_thing", FieldKind.LONG),
        optional("note"),
        required(
            "parts",
            FieldKind.LIST,
            items=object_items(required("weight", FieldKind.NUMBER)),
        ),
        required("phones", FieldKind.LIST, **phone_rules),
        required("score", FieldKind.INT, minimum=0, maximum=100),
        required("seen", FieldKind.INSTANT),
        required("terms", enum=terms),
        required("unit", enum=units),
        required("votes", FieldKind.INT, minimum=0, maximum=10_000),
        required("writer", pattern=r"^[\w.-]+@[\w.-]+$"),
    )
    feed_df = arrivals(spark, "things", map(generate_document, range(600)))
    feed_df = feed_df.union(arrivals(spark, "too few", [{"a": 1}], ids=[-1]))
    assert proposals.infer_shapes(feed_df) == [Shape("things", expected_fields)]


def test_schema_inference_over_many_collections_collects_no_raw_text(
    spark, monkeypatch
):
    # Synthetic documents, 40 per collection, each with a long unique text.
    json_expr = "to_json(named_struct('note', concat(repeat('free text ', 50 + int(id / 50)), id)))"
    feed_df = spark.range(2000).selectExpr(
        "id AS id_llegada", "string(id % 50) AS coleccion", f"{json_expr} AS documento"
    )
    original_collect = type(feed_df).collect
    collected_rows = []

    def spy_collect(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    monkeypatch.setattr(type(feed_df), "collect", spy_collect)
    assert proposals.infer_shapes(feed_df) == [
        Shape(name, (required("note"),)) for name in sorted(map(str, range(50)))
    ]
    assert sum("free text" in str(row) for row in collected_rows) == 0


def test_proposals_recover_most_required_fields_in_sample_data(run_everywhere):
    declared = {
        (name, key[:-1])
        for name, schema in rules.SHAPES.items()
        for key in schema
        if key.endswith("!")
    }
    for dataset, rows in run_everywhere(proposals.learn_collection_rules):
        assert len({row[:3] for row in rows}) == len(rows)
        assert all(
            0 <= row.n_breaking <= row.n_documents == len(dataset.sent(row.coleccion))
            for row in rows
        )
        if dataset.name.startswith("sf"):
            proposed = {
                (row.coleccion, row.path) for row in rows if row.rule == "required"
            }
            assert len(proposed & declared) >= 0.85 * len(declared)


def test_inferred_schemas_agree_with_declared_schemas_on_held_out_documents(
    spark, data_dir
):
    feed_df = Extracts(spark, str(data_dir / "sf0.01")).read("llegadas")
    feed_df = feed_df.filter(feed_df.coleccion.isin(list(rules.SHAPES)))
    inferred = proposals.infer_shapes(feed_df.filter("id_llegada % 3 != 0"))
    test_df = feed_df.filter("id_llegada % 3 = 0").filter(
        feed_df.coleccion.isin([schema.name for schema in inferred])
    )
    results = (
        validate_arrivals(test_df, inferred)
        .select("coleccion", "documento", "violations")
        .collect()
    )
    confusion = Counter(
        (bool(rules.violations(rules.read(text), name)), bool(violations))
        for name, text, violations in results
    )
    assert len(inferred) >= 0.8 * len(rules.SHAPES)
    # Inference can't distinguish required fields from optional ones that are nearly always present, limiting precision.
    assert confusion[True, True] >= 0.7 * (
        confusion[True, True] + confusion[False, True]
    ), "precision"
    assert confusion[True, True] >= 0.9 * (
        confusion[True, True] + confusion[True, False]
    ), "recall"


def test_proposes_rules_for_collections_without_declared_schema(run_everywhere):
    for dataset, rows in run_everywhere(proposals.learn_branch_rules):
        parsed_counts = Counter(
            rec.label
            for rec in dataset.judge("llegadas_sucursales", set())
            if rec.document is not None
        )
        undeclared = {
            name
            for name, n in parsed_counts.items()
            if n >= 30 and name is not None and name not in rules.SHAPES
        }
        assert {row.coleccion for row in rows} == undeclared
        assert all(row.n_breaking <= row.n_documents / 3 for row in rows)
