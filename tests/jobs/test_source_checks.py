"""Check that the source table audit gives exact counts with bounded task sizes. The data errors are synthetic."""

import re

import pyarrow as pa
import pyarrow.parquet as pq

from anaquel.plans import audits
from tests.support.frames import get_query_plan


def test_partition_count_scales_with_row_count(
    spark, table_schemas, tmp_path, monkeypatch
):
    monkeypatch.setattr(audits, "ROWS_PER_TASK", 100)
    orders = (
        [(n, 1) for n in range(5_000)]
        + [(1, 1), (2, 2), (None, 1), (None, 1)]
        + [(7, n % 3) for n in range(900)]
    )
    for table, schema in table_schemas.items():
        rows = (
            [
                {"id_pedido": order_id, "id_cliente": customer_id}
                for order_id, customer_id in orders
            ]
            if table == "pedidos"
            else []
        )
        nullable_schema = pa.schema(field.with_nullable(True) for field in schema)
        pq.write_table(
            pa.Table.from_pylist(rows, nullable_schema), tmp_path / f"{table}.parquet"
        )

    report_df = audits.check_source_tables(spark, str(tmp_path))
    assert re.findall(
        r"hashpartitioning\(table_name#\d+, id#\d+L, (\d+)\), REPARTITION",
        get_query_plan(report_df),
    ) == ["60"]
    assert [row for row in report_df.collect() if not row.sound] == [
        ("pedidos", 5_904, 2, 899, 3, False)
    ]
