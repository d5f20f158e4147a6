"""Tests for creating, loading, reading and dropping collections. All names and credentials are synthetic."""

import json

import pytest

from anaquel.model import shapes
from anaquel.model.rules import FieldKind, Shape, required
from anaquel.model.shapes import CATEGORIES, MARGINS
from anaquel.operators.uniqueness import judge
from anaquel.operators.validation import validate
from anaquel.plans import documents
from anaquel.sources import collections, json_files
from anaquel.sources import inbox as inbox_module
from anaquel.sources.array_loads import load_array_folder
from anaquel.sources.collections import Collection, publish_collection
from anaquel.sources.database import Database
from anaquel.sources.extracts import Extracts
from anaquel.sources.inbox import Inbox
from tests.support.frames import arrivals, column, get_query_plan, count_scanned_rows


def _create_categories_df(spark, names, ids=None):
    return arrivals(
        spark, CATEGORIES.name, [{"nombre_categoria": name} for name in names], ids=ids
    )


def _publish_categories(database, names):
    df = database.spark.createDataFrame(
        enumerate(names), "id_categoria long, nombre_categoria string"
    )
    return publish_collection(
        database,
        "categorias",
        CATEGORIES,
        judge(validate(df, CATEGORIES), CATEGORIES, ["id_categoria"]),
    )


def test_published_collection_keeps_its_schema_and_is_queryable_with_sql(
    spark, database
):
    _publish_categories(database, ["a", None, "a", "A"])
    collection = Collection.open(database, "categorias")
    assert collection.shape == CATEGORIES
    assert sorted(spark.sql(f"SELECT * FROM {database.name}.categorias").collect()) == [
        (0, "a"),
        (3, "A"),
    ]
    assert column(collection.quarantine(), "reasons", "id_categoria") == [
        ["nombre_categoria must be present"],
        ["nombre_categoria is taken by an earlier document"],
    ]


def test_republishing_overwrites_collection_and_quarantine(database):
    _publish_categories(database, ["a", None, "a"])
    collection = _publish_categories(database, ["b"])
    assert column(collection.documents(), "nombre_categoria") == ["b"]
    assert collection.quarantine().isEmpty()


def test_failed_publish_leaves_collection_unchanged(database):
    failing_df = (
        _publish_categories(database, ["a"])
        .verdicts()
        .filter("assert_true(id_categoria < 0) IS NULL")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish_collection(database, "categorias", CATEGORIES, failing_df)
    reopened = Collection.open(
        Database.at(database.spark, database.location), "categorias"
    )
    assert column(reopened.documents(), "nombre_categoria") == ["a"]


def test_schema_with_sensitive_names_and_special_characters_round_trips_through_catalog(
    database,
):
    schema = Shape(
        "secrets",
        (required("password"), required("url", pattern=r"^it's \d{2}$")),
        unique_key="url",
    )
    Inbox(database, [schema])
    assert Collection.open(database, "secrets").shape == schema


def test_collection_name_cannot_be_reused_with_different_schema(database):
    Inbox(database, [CATEGORIES], names={CATEGORIES.name: "things"})
    with pytest.raises(ValueError, match="exists as categorias.v3"):
        Inbox(database, [MARGINS], names={MARGINS.name: "things"})


def test_reload_is_idempotent_and_enforces_unique_key_across_loads(spark, database):
    inbox = Inbox(database, [CATEGORIES])
    for names in (["a", 7, "a"], ["a", 7, "a"], ["a", 7, "a", "b", "a"]):
        inbox.insert(_create_categories_df(spark, names))
    statuses = column(inbox.verdicts(), "status", "id_llegada")
    assert statuses == ["accepted", "invalid", "duplicate", "accepted", "duplicate"]


def test_deduplication_keeps_earliest_record_regardless_of_load_order(spark, database):
    inbox = Inbox(database, [CATEGORIES])
    for ids in ([30, 31], [20, 32], [10, 33], [30, 31]):
        inbox.insert(_create_categories_df(spark, ["a", "b"], ids))
    (collection,) = inbox.collections
    assert column(collection.documents(), "id_llegada") == [10, 31]
    assert column(
        collection.quarantine().filter("status = 'duplicate'"), "id_llegada"
    ) == [20, 30, 32, 33]
    assert collection.verdicts().filter("documento IS NULL").isEmpty()


def test_only_one_document_may_omit_optional_unique_key(spark, database):
    document = {
        "nombreCliente": dict.fromkeys(
            ["primerNombre", "apellidoPaterno", "apellidoMaterno"], "x"
        )
    }
    inbox = Inbox(database, [shapes.CUSTOMERS_V1])
    inbox.insert(arrivals(spark, "clientes.v1", [{}, document, document]))
    assert column(inbox.verdicts(), "status", "id_llegada") == [
        "invalid",
        "accepted",
        "duplicate",
    ]


def test_numeric_unique_keys_are_compared_without_precision_loss(spark, database):
    inbox = Inbox(
        database, [Shape("test", (required("n", FieldKind.LONG),), unique_key="n")]
    )
    numbers = ["9007199254740992", "9007199254740993e0", "900719925474099.30e1"]
    inbox.insert(arrivals(spark, "test", [f'{{"n": {number}}}' for number in numbers]))
    assert column(inbox.verdicts(), "status", "id_llegada") == [
        "accepted",
        "accepted",
        "duplicate",
    ]


def test_small_load_prunes_scan_of_existing_keys(spark, database, monkeypatch):
    inbox = Inbox(database, [CATEGORIES])
    original_judge_claims = inbox_module.judge_claims
    scanned_row_counts = []
    large_df = spark.range(0, 50_000, numPartitions=2).selectExpr(
        "id AS id_llegada",
        "'categorias.v3' AS coleccion",
        "to_json(map('nombre_categoria', md5(string(id)))) AS documento",
    )
    inbox.insert(large_df)

    def record_scanned_rows(new_keys_df, schemas, existing_keys_df):
        scanned_row_counts.append(count_scanned_rows(existing_keys_df))
        return original_judge_claims(new_keys_df, schemas, existing_keys_df)

    monkeypatch.setattr(inbox_module, "judge_claims", record_scanned_rows)
    inbox.insert(
        large_df.filter("id_llegada = 7").selectExpr(
            "50000L AS id_llegada", "coleccion", "documento"
        )
    )
    assert scanned_row_counts[0] <= 20_000 and column(
        inbox.collections[0].quarantine(), "id_llegada"
    ) == [50_000]


def test_lookups_include_later_loads_push_down_keys_and_skip_json_parsing(
    spark, database
):
    base_address = dict.fromkeys(["localidad", "calle", "codigo_postal"], "")
    locations = [(1, "a", "${env:HOME}"), (2, "a", "y"), (3, "ay", ""), (1, "a", "y")]
    addresses = [
        base_address | dict(zip(["id_direccion", "estado", "municipio"], location))
        for location in locations
    ]
    schema = shapes.SUPPLIER_ADDRESSES
    for num_addresses in (1, 4):
        Inbox(database, [schema]).insert(
            arrivals(spark, schema.name, addresses[:num_addresses])
        )
    collection = Collection.open(Database.at(spark, database.location), schema.name)

    requests = [("a", "y")], [("a",)], [("a", "${env:HOME}"), ("ay", "")], []
    for lookup_keys, expected_ids in zip(requests, [[2], [1, 2], [1, 3], []]):
        assert (
            column(collection.lookup("place", lookup_keys), "id_llegada")
            == expected_ids
        )
    result_df = collection.lookup("place", spark.sql("VALUES ('a', 'y'), ('b', NULL)"))
    plan = get_query_plan(result_df, "formatted")
    assert column(result_df, "id_llegada") == [2]
    assert (
        "(key,1:a1:y)" in plan
        and "In(unique_key, [1,2])" in plan
        and "parseJson" not in plan
    )


def test_typed_document_lookup_uses_predicate_pushdown(spark, database):
    df = spark.range(0, 9, numPartitions=1).selectExpr(
        "id % 3 AS id_margen", "id AS porcentaje"
    )
    result_df = publish_collection(
        database, "margins", MARGINS, judge(validate(df, MARGINS), MARGINS)
    ).lookup("id_margen", [(1,)])
    assert column(result_df, "porcentaje") == [
        1,
        4,
        7,
    ] and "EqualTo(id_margen,1)" in get_query_plan(result_df, "formatted")
    assert [row.id_margen for row in database.read("margins").collect()] == sorted(
        [0, 1, 2] * 3
    )


def test_invalid_element_aborts_only_its_batch_and_reload_adds_only_new_files(
    database, tmp_path
):
    valid_json = '{"porcentaje": 5}'
    duplicate_key_json = '{"porcentaje": 1, "porcentaje": 2}'
    Inbox(database, [MARGINS])
    (tmp_path / "b.json").write_text(
        f"[{valid_json}, {duplicate_key_json}, {valid_json}, {valid_json}]"
    )
    (tmp_path / "c.json").write_text(valid_json)
    load_array_folder(database, MARGINS.name, str(tmp_path), batch_size=3)
    (tmp_path / "a.json").write_text(f"[{valid_json}]")
    collection = load_array_folder(database, MARGINS.name, str(tmp_path), batch_size=3)

    assert collection.documents().count() == 3
    rejected_df = collection.quarantine().selectExpr(
        "right(origin.file, 6)", "origin.pos", "documento", "reasons"
    )
    parse_error_reasons = ["must be one JSON object without repeated keys"]
    assert sorted(rejected_df.collect()) == [
        ("b.json", 1, duplicate_key_json, parse_error_reasons),
        ("b.json", 2, valid_json, ["an earlier document stopped its batch"]),
        ("c.json", None, valid_json, parse_error_reasons),
    ]


def test_insert_preserves_raw_json(spark, database):
    raw_json = '{"nombre_categoria": "\\u00e9",\n "extra": [null, 1.50, 123456789012345678901234567890123456789012345]}'
    Inbox(database, [CATEGORIES]).insert(arrivals(spark, CATEGORIES.name, [raw_json]))
    stored_df = Collection.open(database, CATEGORIES.name).documents()
    assert stored_df.selectExpr(
        "documento", "string(document:nombre_categoria)"
    ).collect() == [(raw_json, "é")]


def test_exported_array_files_have_same_violations_as_typed_rows(odd, tmp_path):
    orders_df = documents.orders(Extracts(odd.spark, str(odd.folder)).read("pedidos"))
    json_files.write_arrays(orders_df, str(tmp_path / "out"), "id_pedido", per_file=300)
    inbox = Inbox(Database.scratch(odd.spark), [shapes.ORDERS])
    inbox.insert(
        json_files.read_arrays_as_arrivals(
            odd.spark, str(tmp_path / "out"), shapes.ORDERS.name
        )
    )

    file_violations = column(
        inbox.verdicts(),
        "violations",
        "bigint(get_json_object(documento, '$.id_pedido'))",
    )
    assert file_violations == column(
        validate(orders_df, shapes.ORDERS), "violations", "id_pedido"
    )


def test_rejection_reasons_do_not_leak_field_values(spark, database):
    inbox = Inbox(database, [shapes.LOGINS_V2])
    document = {
        "usuario": "ana",
        "contrasena": ["made-up-secret"],
        "id_cliente": "made-up-secret",
    }
    inbox.insert(arrivals(spark, shapes.LOGINS_V2.name, [document]))
    (row,) = inbox.collections[0].quarantine().collect()
    assert row.documento == json.dumps(document)
    assert row.reasons == [
        "contrasena must be a string",
        "id_cliente must be a whole number within 64 bits",
    ]


def test_drop_removes_data_schema_and_unique_keys_but_keeps_other_collections(
    spark, database
):
    inbox = Inbox(database, [CATEGORIES, MARGINS])
    inbox.insert(
        _create_categories_df(spark, ["a", "a"]).union(
            arrivals(spark, MARGINS.name, [{"porcentaje": 5}], ids=[9])
        )
    )
    typed_collection = _publish_categories(database, ["a"])

    for name in (CATEGORIES.name, CATEGORIES.name, "categorias", "never_existed"):
        collections.drop(database, name)
        assert Collection.find(database, name) is None
    assert not database.exists(typed_collection.table)
    assert column(inbox.verdicts(), "id_llegada") == [9]

    recreated_inbox = Inbox(database, [CATEGORIES])
    recreated_inbox.insert(_create_categories_df(spark, ["a"], ids=[2]))
    assert column(recreated_inbox.verdicts(), "status") == ["accepted"]


def test_catalog_refresh_picks_up_changes_from_another_application(spark, database):
    Inbox(database, [CATEGORIES, MARGINS])
    other_database = Database.at(spark, database.location)
    Inbox.open(other_database).insert(_create_categories_df(spark, ["a"]))
    collections.drop(other_database, MARGINS.name)
    database.refresh()
    assert Collection.find(database, MARGINS.name) is None
    assert Collection.open(database, CATEGORIES.name).documents().count() == 1


def test_drop_rejects_non_collection_table(spark, database):
    database.save("mine", spark.range(3))
    with pytest.raises(ValueError, match="not a collection"):
        collections.drop(database, "mine")
    assert database.read("mine").count() == 3


def test_save_does_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "things").mkdir()
    (tmp_path / "things" / "keep.txt").write_text("mine")
    spark.sql(f"CREATE DATABASE made_elsewhere LOCATION '{tmp_path}'")
    with pytest.raises(FileExistsError):
        Database(spark, "made_elsewhere").save("things", spark.range(1))
    assert (tmp_path / "things" / "keep.txt").read_text() == "mine"
