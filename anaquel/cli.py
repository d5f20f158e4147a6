"""The command line: run a job, or create, load, list, read, search and drop the collections of a database."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from anaquel.model.rules import Shape, single_field_lookups
from anaquel.model.shapes import ALL_SCHEMAS
from anaquel.plans import (
    audits,
    categories,
    design,
    embedding,
    exports,
    extraction,
    feed_reports,
    identity,
    ingestion,
    lookups,
    maintenance,
    migration,
    proposals,
)
from anaquel.session import build_session
from anaquel.sources import collections, json_files
from anaquel.sources.array_loads import load_array_folder
from anaquel.sources.collections import Collection
from anaquel.sources.database import Database
from anaquel.sources.extracts import SCHEMAS
from anaquel.sources.inbox import Inbox
from anaquel.streaming import aggregates as stream_aggregates
from anaquel.streaming import ingestion as stream_ingestion

_JOB_MODULES = (
    exports,
    migration,
    ingestion,
    maintenance,
    embedding,
    extraction,
    lookups,
    audits,
    feed_reports,
    design,
    identity,
    categories,
    proposals,
    stream_ingestion,
    stream_aggregates,
)

_SCHEMAS_BY_NAME = {shape.name: shape for shape in ALL_SCHEMAS}

# A job is a public function whose first parameters are the session and the source folder.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(arguments)
    if options.command is _run:
        accepted = inspect.signature(JOBS[options.job]).parameters
        if options.database and "target" not in accepted:
            parser.error(f"{options.job} stores nothing, so it takes no --database")
        if options.location and not options.database:
            parser.error("--location needs --database")
        if options.refresh and "refresh" not in accepted:
            parser.error(f"{options.job} records no progress, so it takes no --refresh")
    options.command(options)


def _list(options: argparse.Namespace) -> None:
    """list the jobs"""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """run one job"""
    keywords = {"refresh": True} if options.refresh else {}
    if options.database:
        keywords["target"] = _database(options)
    report = JOBS[options.job](
        build_session(options.master), options.source, **keywords
    )
    if options.report:
        report.write.parquet(options.report)
    else:
        report.show(truncate=60)


def _create(options: argparse.Namespace) -> None:
    """create a collection with its rules"""
    if options.validator:
        validator = json.loads(Path(options.validator).read_text(encoding="utf-8"))
        shape = Shape.from_validator(
            options.collection,
            validator,
            options.unique_key,
            single_field_lookups(*options.lookup),
        )
    else:
        shape = _SCHEMAS_BY_NAME[options.shape]
    Inbox(_database(options), [shape], names={shape.name: options.collection})


def _load(options: argparse.Namespace) -> None:
    """insert a folder of JSON files into a collection"""
    database = _database(options)
    if options.lines:
        shape = Collection.open(database, options.collection).shape
        arrivals = json_files.read_lines_as_arrivals(
            database.spark, options.folder, shape.name
        )
        Inbox(database, [shape], names={shape.name: options.collection}).insert(
            arrivals, feed=options.folder
        )
    else:
        load_array_folder(
            database, options.collection, options.folder, options.batch_size
        )


def _route(options: argparse.Namespace) -> None:
    """insert a Parquet table of arrivals into the collections that their labels name"""
    database = _database(options)
    arrivals = database.spark.read.schema(SCHEMAS["llegadas"]).parquet(options.table)
    Inbox.open(database).insert(arrivals, options.feed or Path(options.table).stem)


def _collections(options: argparse.Namespace) -> None:
    """list the collections"""
    for collection in collections.list_collections(_database(options)):
        print(f"{collection.name:32}{collection.shape.name}")


def _read(options: argparse.Namespace) -> None:
    """show or export a collection's documents"""
    collection = Collection.open(_database(options), options.collection)
    if options.lookup:
        rows = collection.lookup(options.lookup[0], [options.lookup[1:]])
    else:
        rows = collection.quarantine() if options.quarantine else collection.documents()
    if options.output:
        json_files.write_lines(rows, options.output)
    else:
        rows.show(truncate=60)


def _drop(options: argparse.Namespace) -> None:
    """drop a collection with its documents and rules"""
    collections.drop(_database(options), options.collection)


def _database(options: argparse.Namespace) -> Database:
    return Database(build_session(options.master), options.database, options.location)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="anaquel", description="Retail tables to validated document collections."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[argparse.Namespace], None], *positional: str
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(command.__name__.lstrip("_"), help=command.__doc__)
        own.set_defaults(command=command)
        for name in positional:
            own.add_argument(name)
        if command is not _list:
            own.add_argument(
                "--database",
                required=command is not _run,
                help="for a job, by default a fresh one",
            )
            own.add_argument(
                "--location",
                help="folder that the database lies in, instead of the warehouse",
            )
            own.add_argument(
                "--master", help="Spark master, when not run through spark-submit"
            )
        return own

    add(_list)
    run = add(_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--source", required=True, help="folder of the source tables")
    run.add_argument(
        "--refresh",
        action="store_true",
        help="ignore recorded progress and load everything again",
    )
    run.add_argument(
        "--report",
        help="new folder for the whole report as Parquet; by default its start is printed",
    )

    create = add(_create, "collection")
    rules = create.add_mutually_exclusive_group(required=True)
    rules.add_argument(
        "--shape",
        choices=_SCHEMAS_BY_NAME,
        metavar="SHAPE",
        help="one of the store's shapes, like clientes.v3",
    )
    rules.add_argument("--validator", help="file with a JSON Schema validator")
    create.add_argument(
        "--unique-key",
        help="path of a value that no two documents share, with --validator",
    )
    create.add_argument(
        "--lookup",
        action="append",
        default=[],
        help="path to look documents up by, with --validator",
    )

    load = add(_load, "collection", "folder")
    load.add_argument(
        "--lines",
        action="store_true",
        help="the files hold a document per line, not one array each",
    )
    load.add_argument(
        "--batch-size",
        type=int,
        help="elements that stop at their first bad one; by default a file's",
    )
    add(_route, "table").add_argument(
        "--feed", help="whose ids the arrivals have; by default the table's name"
    )
    add(_collections)

    read = add(_read, "collection")
    part = read.add_mutually_exclusive_group()
    part.add_argument(
        "--quarantine",
        action="store_true",
        help="the rejected documents, with their reasons",
    )
    part.add_argument(
        "--lookup",
        nargs="+",
        metavar=("NAME", "VALUE"),
        help="those with this key of a declared lookup",
    )
    read.add_argument(
        "--output",
        help="new folder for all rows as JSON Lines; by default the first are printed",
    )
    add(_drop, "collection")
    return parser
