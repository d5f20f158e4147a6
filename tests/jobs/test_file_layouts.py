"""Test the jobs that report file layouts. File boundaries may vary, but content and sort order must not."""

from collections import Counter

from anaquel.plans import exports, lookups
from anaquel.plans.sql import read_reference_sql
from tests.support.datasets import assert_same_rows, group_by


def test_order_array_files_round_trip(run_everywhere):
    for dataset, rows in run_everywhere(exports.export_order_array_files):
        _, orders = dataset.query(read_reference_sql(exports.export_orders))
        assert_same_rows(
            [(row.id_pedido, *row[3:]) for row in rows], orders, dataset.name
        )
        for file_rows in group_by(sorted(rows), lambda row: row.file_name).values():
            assert [row.pos for row in file_rows] == list(range(len(file_rows)))
            assert len(file_rows) <= 10_000


def test_clustered_reviews_are_sorted_by_key_across_files(run_everywhere):
    for dataset, rows in run_everywhere(lookups.write_clustered_reviews):
        reviews = dataset.rows("resenas")
        for cluster_key in ("id_cliente", "id_producto"):
            file_ranges = sorted(row for row in rows if row.layout == cluster_key)
            counts = Counter(
                review[cluster_key]
                for review in reviews
                if review[cluster_key] is not None
            )
            assert [(row.key_value, row.n_reviews) for row in file_ranges] == sorted(
                counts.items()
            )
            assert all(row.n_stored == len(reviews) for row in file_ranges)
            file_numbers = [
                number
                for row in file_ranges
                for number in (row.first_file, row.last_file)
            ]
            assert file_numbers == sorted(file_numbers)
            assert not reviews or len(set(file_numbers)) > 1
