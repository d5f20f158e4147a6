"""Test that the approximate jobs stay within their error bounds of the exact results."""

from collections import Counter

from anaquel.plans import design, feed_reports
from tests.support.datasets import group_by


def test_approx_document_sizes(run_everywhere):
    for dataset, rows in run_everywhere(feed_reports.approx_document_sizes):
        groups = group_by(
            [doc for doc in dataset.arrivals if doc.text is not None],
            lambda doc: doc.label or "",
        )
        assert sorted(row.coleccion for row in rows) == sorted(groups)
        for row in rows:
            sizes = sorted(len(doc.text.encode()) for doc in groups[row.coleccion])
            count = len(sizes)
            assert (row.n_documents, row.max_bytes) == (count, sizes[-1])
            for quantile, estimate in [
                (0.5, row.p50_bytes),
                (0.9, row.p90_bytes),
                (0.99, row.p99_bytes),
            ]:
                allowed = [
                    size
                    for rank, size in enumerate(sizes, 1)
                    if abs(rank - quantile * count) <= 0.005 * count + 1
                ]
                assert estimate in allowed


def test_approx_index_selectivity(run_everywhere):
    for dataset, rows in run_everywhere(design.approx_index_selectivity):
        assert len({row.key_name for row in rows}) == len(rows) == 11
        for row in rows:
            table, columns = row.key_name.split(".")
            keys = [
                tuple(map(record.get, columns.split("+")))
                for record in dataset.rows(table)
            ]
            non_null_keys = [key for key in keys if None not in key]
            assert row.n_rows == len(non_null_keys)
            assert abs(row.approx_distinct - len(set(non_null_keys))) <= 0.05 * len(
                set(non_null_keys)
            )


def test_approx_hot_references(run_everywhere):
    foreign_keys = [
        "pedidos.id_cliente",
        "resenas.id_cliente",
        "resenas.id_producto",
        "compras.id_proveedor",
    ]
    for dataset, rows in run_everywhere(design.approx_hot_references):
        assert {row.reference_name for row in rows} <= set(foreign_keys)
        for foreign_key in foreign_keys:
            table, column = foreign_key.split(".")
            child_counts = Counter(
                record[column]
                for record in dataset.rows(table)
                if record[column] is not None
            )
            total = child_counts.total()
            reported = {
                row.parent_id: row for row in rows if row.reference_name == foreign_key
            }
            assert {
                parent_id
                for parent_id, count in child_counts.items()
                if count >= 0.01 * total
            } <= reported.keys()
            for parent_id, row in reported.items():
                assert row.n_rows == total and child_counts[parent_id] >= 0.005 * total
                assert abs(row.approx_children - child_counts[parent_id]) <= max(
                    1, 0.001 * total
                )
