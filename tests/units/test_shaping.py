"""Tests for nesting flat columns into documents and for writing and reading JSON files."""

import json

import pytest

from anaquel.functions.documents import array_or_empty, nest_by_path, object_id
from anaquel.sources import json_files
from tests.support.frames import column


def _read_output_lines(output_dir):
    return sorted(
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text(encoding="utf-8").split("\n")[:-1]
    )


def test_write_lines_omits_nulls_and_empty_objects_and_preserves_key_order(
    spark, tmp_path
):
    df = spark.sql(
        "VALUES (1, 'Íñigo', '', 'x'), (2, NULL, NULL, NULL) AS rows(id, name, surname, phone)"
    )
    paths = {
        "id": "id",
        "who.name.first": "name",
        "phones": array_or_empty("phone"),
        "who.name.last": "surname",
    }
    json_files.write_lines(df.selectExpr(*nest_by_path(paths)), str(tmp_path / "out"))
    assert _read_output_lines(tmp_path / "out") == [
        '{"id":1,"who":{"name":{"first":"Íñigo","last":""}},"phones":["x"]}',
        '{"id":2,"phones":[]}',
    ]


def test_nest_by_path_rejects_path_used_as_both_value_and_object():
    with pytest.raises(ValueError):
        nest_by_path({"a": "x", "a.b": "y"})


def test_write_lines_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        json_files.write_lines(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_object_id_depends_only_on_entity_and_key(spark):
    ids_df = spark.range(2).selectExpr(
        f"explode(array({object_id('a', 'id')}, {object_id('b', 'id')})) AS oid"
    )
    assert len(set(column(ids_df, "oid"))) == 4
    assert column(ids_df, "oid") == column(ids_df.repartition(3), "oid")


def test_write_arrays_limits_records_per_file_and_writes_valid_json(spark, tmp_path):
    df = spark.range(0, 53, numPartitions=2).selectExpr(
        "52 - id AS id", "'line\\nbreak' AS text"
    )
    json_files.write_arrays(df, str(tmp_path / "out"), "id", per_file=10)

    arrays = [
        json.loads(file.read_text()) for file in (tmp_path / "out").rglob("part-*")
    ]
    assert sorted(map(len, arrays)) == [6, 7, 10, 10, 10, 10]
    assert all(
        array == sorted(array, key=lambda document: document["id"]) for array in arrays
    )
    result_df = json_files.read_arrays(spark, str(tmp_path / "out"), df.schema)
    assert sorted(result_df.select(df.columns).collect()) == sorted(df.collect())


def test_write_arrays_uses_unique_file_names_across_tasks(spark, tmp_path):
    df = spark.range(0, 40, numPartitions=40)
    json_files.write_arrays(df, str(tmp_path / "out"), "id")
    assert (
        len(
            set(
                column(
                    json_files.read_arrays(spark, str(tmp_path / "out"), df.schema),
                    "file_name",
                )
            )
        )
        == 40
    )


@pytest.mark.parametrize("n_rows", [0, 1])
def test_write_arrays_writes_no_empty_files(large_spark, tmp_path, n_rows):
    session = large_spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(n_rows)
    json_files.write_arrays(df, str(tmp_path / "out"), "id")
    assert [
        len(json.loads(file.read_text())) for file in (tmp_path / "out").rglob("part-*")
    ] == [1] * n_rows
    assert (
        json_files.read_arrays(session, str(tmp_path / "out"), df.schema).count()
        == n_rows
    )


def test_read_arrays_as_arrivals_batches_untrusted_files_in_path_order(spark, tmp_path):
    elements = [
        '{"z": "é],",\n "a": 12345678901234567890e0}',
        '{"a": 2, "a": 3}',
        "7",
        "[" * 20_000 + "]" * 20_000,
    ]
    invalid_arrays = [
        '[{"a": 1}',
        '{"a": 1}',
        "[1,]",
        "[,]",
        "[] x",
        "[1] [2]",
        "[NaN]",
        " ",
    ]
    for file_index, text in enumerate(
        [f"[\n {' , '.join(elements)}\n]\n", " [ ] ", *invalid_arrays]
    ):
        (tmp_path / f"{file_index}.json").write_text(text)
    arrivals_df = json_files.read_arrays_as_arrivals(
        spark, str(tmp_path), "test", batch_size=3
    ).orderBy("id_llegada")
    rows = arrivals_df.selectExpr(
        "documento", "id_lote", "origin.pos", "document IS NOT NULL AS readable"
    ).collect()
    assert [row.documento for row in rows] == elements + invalid_arrays
    assert [row.pos for row in rows] == [0, 1, 2, 3] + [None] * len(invalid_arrays)
    assert [row.id_lote for row in rows[:5]] == [0, 0, 0, 1, 2 << 32]
    assert [row.documento for row in rows if row.readable] == elements[:1]


def test_read_lines_as_arrivals_preserves_raw_text_and_order_across_splits(
    spark, tmp_path
):
    lines = [f'{{"n": {number}}}' for number in range(300)] + ["cut off {"]
    (tmp_path / "a.json").write_text("\n".join(lines[:100]) + "\n\n")
    (tmp_path / "b.json").write_text("\n".join(lines[100:]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    arrivals_df = json_files.read_lines_as_arrivals(
        session, str(tmp_path), "test", first_id=10
    )
    assert sorted(arrivals_df.select("id_llegada", "documento").collect()) == list(
        enumerate(lines, 10)
    )
