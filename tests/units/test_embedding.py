"""Tests for embedding and extracting child rows, including arrays that span multiple pages."""

import json
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from anaquel.operators.embedding import (
    PAGE_SIZE,
    ChildTable,
    embed_many,
    embed_top_n,
    explode_children,
)
from anaquel.operators.validation import parse_arrivals
from anaquel.plans.embedding import embed_supplier_children
from anaquel.plans.extraction import refresh_discount_copies
from anaquel.plans.migration import migrate_suppliers
from anaquel.plans.sql import read_reference_sql
from anaquel.sources.database import Database
from anaquel.sources.long_lists import PagedDocuments
from tests.support.datasets import assert_same_rows
from tests.support.frames import get_query_plan


def _create_children(spark, name, counts_by_parent):
    rows = [
        (parent_id, number)
        for parent_id, count in counts_by_parent.items()
        for number in reversed(range(count))
    ]
    return ChildTable(
        name, spark.createDataFrame(rows, "parent long, number long"), ["number"]
    )


def test_paged_arrays_are_complete_without_join_fanout(large_spark):
    child_tables = [
        _create_children(large_spark, "left", {0: 2, 1: 7, 2: 3, 99: 8, None: 5}),
        _create_children(large_spark, "right", {0: 3, 1: 1, 2: 6}),
    ]
    parents_df = large_spark.range(4).toDF("parent")
    paged_documents = PagedDocuments(
        Database.scratch(large_spark), "whole", "parent", page_size=3
    )
    paged_documents.store(parents_df, child_tables)
    lengths = [(2, 3), (7, 1), (3, 6), (0, 0)]
    expected = [
        (parent_id, [*range(left)], [*range(right)])
        for parent_id, (left, right) in enumerate(lengths)
    ]
    for embedded_df in (
        embed_many(parents_df, "parent", child_tables, page_size=3),
        paged_documents.documents(),
    ):
        assert embedded_df.columns == ["parent", "left", "right"]
        assert (
            sorted(
                embedded_df.selectExpr(
                    "parent", "left.number", "right.number"
                ).collect()
            )
            == expected
        )


def test_embed_and_explode_round_trip(spark):
    children = _create_children(spark, "items", {0: 9, 1: 1})
    embedded_df = embed_many(
        spark.range(3).toDF("parent"), "parent", [children], page_size=4
    )
    assert_same_rows(
        explode_children(embedded_df, "items", "parent").drop("pos").collect(),
        children.rows.collect(),
    )


def test_page_size_does_not_affect_supplier_report(odd):
    rows = embed_supplier_children(odd.spark, str(odd.folder), page_size=4).collect()
    assert_same_rows(rows, odd.query(read_reference_sql(embed_supplier_children))[1])


def test_supplier_with_multiple_address_pages_produces_one_document(
    spark, database, table_schemas, tmp_path
):
    contact = {
        "telefono_proveedor": "5500000001",
        "correo_proveedor": "made.up@example.test",
    }
    addresses = [
        {"id_direccion_proveedor": n, "calle": str(n)}
        for n in reversed(range(PAGE_SIZE + 1))
    ]
    for table, rows in {
        "proveedores": [contact],
        "direcciones_proveedores": addresses,
    }.items():
        filled_rows = [
            dict.fromkeys(table_schemas[table].names, "x") | row | {"id_proveedor": 1}
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(filled_rows, table_schemas[table]),
            tmp_path / f"{table}.parquet",
        )
    (report,) = migrate_suppliers(spark, str(tmp_path), database).collect()
    (published_json,) = database.read("proveedores").toJSON().collect()
    ((exported_json,),) = spark.read.text(database.folder("proveedores_json")).collect()
    assert (report.n_addresses, report.status) == (
        PAGE_SIZE + 1,
        "accepted",
    ) and published_json == exported_json
    assert [
        address["calle"] for address in json.loads(exported_json)["direcciones"]
    ] == list(map(str, range(PAGE_SIZE + 1)))
    assert not any(
        helper_column in exported_json
        for helper_column in ("page", "n_direcciones", "source_id")
    )


def test_top_n_limit_is_applied_before_shuffle(spark):
    embedded_df = embed_top_n(
        spark.range(2).toDF("parent"),
        "parent",
        _create_children(spark, "items", {0: 9}),
        2,
    )
    assert "row_number(), 2, Partial" in get_query_plan(embedded_df)
    assert sorted(
        embedded_df.selectExpr("parent", "items.number", "n_items").collect()
    ) == [(0, [8, 7], 9), (1, [], 0)]


def test_refresh_preserves_other_fields_and_is_idempotent(spark):
    embedded_discount = {
        "id_descuento": 1,
        "descripcion": "old",
        "porcentaje_descuento": 5,
        "note": None,
    }
    documents = [
        {
            "descuentos": [
                embedded_discount,
                {**embedded_discount, "id_descuento": 2},
                embedded_discount,
            ],
            "extra": {"a": [1.5]},
        },
        {"descuentos": [], "cantidad": 3},
    ]
    line_items_df = spark.createDataFrame(
        enumerate(map(json.dumps, documents)),
        "id_producto_compra long, documento string",
    )
    master_discounts_df = spark.createDataFrame(
        [(1, None, Decimal("12.50"))],
        "id_descuento long, descripcion string, porcentaje_descuento decimal(5,2)",
    )
    first_refresh_df = refresh_discount_copies(
        parse_arrivals(line_items_df), master_discounts_df
    )
    second_refresh_df = refresh_discount_copies(
        parse_arrivals(first_refresh_df), master_discounts_df
    )

    embedded_discount["porcentaje_descuento"] = 12.5
    for result_df, outcome in [
        (first_refresh_df, "refreshed"),
        (second_refresh_df, "current"),
    ]:
        rows = sorted(result_df.collect())
        assert [json.loads(row.documento) for row in rows] == documents
        assert [row.outcomes for row in rows] == [[outcome, "unknown", outcome], []]
