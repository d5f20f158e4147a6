"""Bulk inserts from directories of untrusted files, each containing a single JSON array."""

from anaquel.operators.skew import add_row_number
from anaquel.sources.collections import Collection
from anaquel.sources.database import Database
from anaquel.sources.inbox import Inbox
from anaquel.sources.json_files import list_files, read_arrays_as_arrivals

ARRAY_FILES_FEED = "array_files"


def load_array_folder(
    database: Database, name: str, source_dir: str, batch_size: int | None = None
) -> Collection:
    """Load the files in `source_dir` into the raw collection `name` in path order, validating with its stored rules.

    A batch is `batch_size` consecutive elements, or a whole file by default, and stops at its first rejected
    document. Each validation result records the document's file and position in ``origin``. Paths are assigned a
    file number when first seen, so reloading a directory ingests only new files.
    """
    collection = Collection.open(database, name)
    inbox = Inbox(database, [collection.shape], names={collection.shape.name: name})

    database.create(ARRAY_FILES_FEED, "path string, file_no bigint")
    known_files_df = database.read(ARRAY_FILES_FEED)
    new_files_df = (
        list_files(database.spark, source_dir)
        .join(known_files_df, "path", "anti")
        .selectExpr("path", "0 AS folder")
    )
    (next_file_no,) = known_files_df.selectExpr("coalesce(max(file_no) + 1, 0)").first()
    database.append(
        ARRAY_FILES_FEED,
        add_row_number(new_files_df, "folder", ["path"], "n").selectExpr(
            "path", f"{next_file_no} + n AS file_no"
        ),
    )

    arrivals_df = read_arrays_as_arrivals(
        database.spark,
        source_dir,
        collection.shape.name,
        database.read(ARRAY_FILES_FEED),
        batch_size,
    )
    inbox.insert_ordered(arrivals_df, ARRAY_FILES_FEED)
    return collection
