import json

import pytest

from anaquel import cli
from anaquel.sources.collections import Collection
from anaquel.sources.database import Database


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(cli.JOBS)
    assert all(line.endswith(".") for line in lines)


def test_run_writes_to_the_given_database_and_report_folder(small, tmp_path):
    path_args = [
        "--source",
        str(small.folder),
        "--location",
        str(tmp_path),
        "--report",
        str(tmp_path / "report"),
    ]
    cli.main(["run", "migrate_margins", "--database", "from_cli", *path_args])

    report_df = small.spark.read.parquet(str(tmp_path / "report"))
    stored_df = Collection.open(
        Database(small.spark, "from_cli"), "margen_ganancia"
    ).documents()
    assert (
        0
        < stored_df.count()
        == report_df.filter("status = 'accepted'").count()
        < report_df.count()
    )
    assert list((tmp_path / "from_cli.anaquel" / "margen_ganancia_json").glob("*.json"))


def test_collection_commands_run_independently(spark, tmp_path, capsys):
    def run_cli(*args):
        # Each command uses a database name that is new to the catalog but points to the same folder.
        database_name = f"step_{len(list(tmp_path.glob('*.anaquel')))}"
        (tmp_path / f"{database_name}.anaquel").symlink_to(tmp_path / "store")
        cli.main(
            [*map(str, args), "--database", database_name, "--location", str(tmp_path)]
        )
        return capsys.readouterr().out

    for folder in ("store", "lines"):
        (tmp_path / folder).mkdir()
    (tmp_path / "rules.json").write_text(
        json.dumps({"bsonType": "object", "properties": {"n": {"bsonType": "int"}}})
    )
    (tmp_path / "lines" / "a.json").write_text('{"n": 11}\n{"n": 22}\n{"n": 11.0}\n')
    run_cli(
        "create",
        "things",
        "--validator",
        tmp_path / "rules.json",
        "--unique-key",
        "n",
        "--lookup",
        "n",
    )
    run_cli("load", "things", tmp_path / "lines", "--lines")
    assert run_cli("collections").split() == ["things", "things"]
    assert "taken by an earlier document" in run_cli("read", "things", "--quarantine")
    run_cli("read", "things", "--lookup", "n", "22", "--output", tmp_path / "out")
    assert spark.read.json(str(tmp_path / "out")).select("documento").collect() == [
        ('{"n": 22}',)
    ]
    run_cli("drop", "things")
    assert run_cli("collections") == ""


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job"],
        ["check_order_totals", "--database", "x"],
        ["export_orders", "--refresh"],
    ],
)
def test_run_rejects_unknown_jobs_and_unsupported_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments, "--source", "anywhere"])
