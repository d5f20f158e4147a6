"""Readers and writers for JSON files: one document per line, or one array of documents per file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, json_object_keys, posexplode
from pyspark.sql.types import ArrayType, StructType

from anaquel.functions import text, unusual_json
from anaquel.functions.sql import literal
from anaquel.operators.reports import summarize
from anaquel.operators.skew import add_row_number
from anaquel.operators.validation import parse_arrivals
from anaquel.scratch import materialize

DOCUMENTS_PER_FILE = 10_000

_TASKS_PER_FOLDER = 16
# The low 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1
_STRICT_READ_OPTIONS = {"mode": "FAILFAST"}
_SORTED_DOCUMENTS_EXPR = "sort_array(collect_list(struct(place, document))).document"
_JSON_ARRAY_EXPR = (
    f"to_json({_SORTED_DOCUMENTS_EXPR}, map('ignoreNullFields', 'true')) AS value"
)


def write_lines(documents: DataFrame, directory: str) -> None:
    """Write UTF-8 JSON Lines to a new directory, with keys in column order and null fields omitted."""
    documents.write.json(directory, ignoreNullFields=True)


def read_lines(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read trusted JSON Lines with an explicit schema, adding ``top_keys``: each document's top-level keys as written."""
    lines = spark.read.text(directory)
    parsed = lines.select(
        from_json("value", schema, _STRICT_READ_OPTIONS), json_object_keys("value")
    ).toDF("row", "top_keys")
    return parsed.selectExpr("row.*", "top_keys")


def write_arrays(
    documents: DataFrame,
    directory: str,
    order_by: str,
    per_file: int = DOCUMENTS_PER_FILE,
) -> None:
    """Write files to a new directory, each containing one sorted JSON array of at most `per_file` documents.

    Each task splits its own sorted rows into chunks, so no global row numbering is needed. `order_by` must be unique
    so that a retried task produces the same chunks. Files are written to subdirectories, which keeps directory
    listings short and stops Spark from writing an empty file for an empty partition.
    """
    numbered = documents.sortWithinPartitions(order_by).selectExpr(
        "struct(*) AS document",
        "spark_partition_id() AS task",
        f"monotonically_increasing_id() & {_ROW_INDEX_MASK} AS place",
    )
    arrays = summarize(numbered, ["task", f"place div {per_file}"], _JSON_ARRAY_EXPR)
    sharded = arrays.selectExpr("value", f"task div {_TASKS_PER_FOLDER} AS shelf")
    sharded.write.partitionBy("shelf").option("maxRecordsPerFile", 1).text(directory)


def write_full_arrays(
    documents: DataFrame,
    directory: str,
    order_by: str,
    per_file: int = DOCUMENTS_PER_FILE,
) -> None:
    """Like `write_arrays`, but ordered across files and with every file full except the last. Requires a global sort.

    The n-th file is written to the subdirectory ``file_no=<n>``, zero-padded so that paths sort in file order.
    """
    nested = documents.selectExpr("struct(*) AS document", "0 AS folder")
    numbered = add_row_number(nested, "folder", [f"document.{order_by}"], "place")
    arrays = summarize(
        numbered, [f"lpad(place div {per_file}, 10, '0') AS file_no"], _JSON_ARRAY_EXPR
    )
    arrays.write.partitionBy("file_no").text(directory)


def read_arrays(spark: SparkSession, directory: str, schema: StructType) -> DataFrame:
    """Read trusted JSON array files with an explicit schema, adding each document's ``file_name`` and index ``pos``.

    ``file_name`` includes the subdirectory, because Spark reuses file names across subdirectories.
    """
    files = spark.read.text(directory, wholetext=True)
    exploded = files.select(
        "_metadata.file_path",
        posexplode(from_json("value", ArrayType(schema), _STRICT_READ_OPTIONS)),
    )
    return exploded.selectExpr(
        "substring_index(file_path, '/', -2) AS file_name", "pos", "col.*"
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` of every file in `directory`."""
    files = spark.read.format("binaryFile").load(directory, recursiveFileLookup=True)
    return files.selectExpr("_metadata.file_path AS path")


def read_arrays_as_arrivals(
    spark: SparkSession,
    directory: str,
    label: str,
    file_numbers: DataFrame | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Read untrusted JSON array files as parsed arrivals for the schema `label`, preserving each element's raw text.

    `file_numbers` maps each ``path`` to a ``file_no``; by default files are numbered from 0 in path order. The arrival
    id combines the file number and the array index, and ``origin`` records the path and index. A batch is `batch_size`
    elements of a file, or the whole file by default. A file that is not a JSON array becomes one unparseable document.
    """
    if file_numbers is None:
        paths = list_files(spark, directory).selectExpr("path", "0 AS folder")
        file_numbers = materialize(add_row_number(paths, "folder", ["path"], "file_no"))
    files = spark.read.text(directory, wholetext=True, recursiveFileLookup=True)
    files = files.selectExpr("_metadata.file_path AS path", "value").join(
        file_numbers, "path"
    )
    elements = files.withColumn(
        "elements", unusual_json.split_json_array("value")
    ).selectExpr(
        "path",
        "shiftleft(file_no, 32) AS first_id",
        "elements IS NOT NULL AS is_array",
        "coalesce(elements, array(make_valid_utf8(value))) AS texts",
    )
    elements = parse_arrivals(
        elements.selectExpr("* EXCEPT (texts)", "posexplode(texts) AS (pos, documento)")
    )
    batch_id_expr = f"first_id + pos div {batch_size}" if batch_size else "first_id"
    origin_expr = "struct(path AS file, if(is_array, pos, NULL) AS pos) AS origin"
    return _to_arrivals(
        elements,
        "first_id + pos",
        batch_id_expr,
        label,
        origin_expr,
        "if(is_array, document, NULL) AS document",
    )


def read_lines_as_arrivals(
    spark: SparkSession, directory: str, label: str, first_id: int = 0
) -> DataFrame:
    """Read untrusted JSON Lines as single inserts for the schema `label`, preserving each line's raw text.

    Non-blank lines are numbered from `first_id` in file path order. Loading another directory into the same
    collection requires a higher `first_id` or a separate feed; otherwise it is treated as a redelivery.
    """
    lines = spark.read.text(directory).filter(f"{text.strip_whitespace('value')} != ''")
    with_position = lines.selectExpr(
        "0 AS folder",
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id()) AS place",
        "value AS documento",
    )
    return _to_arrivals(
        add_row_number(with_position, "folder", ["place"], "line"),
        f"{first_id} + line",
        "NULL",
        label,
    )


def _to_arrivals(
    documents: DataFrame,
    arrival_id_expr: str,
    batch_id_expr: str,
    label: str,
    *extra_exprs: str,
) -> DataFrame:
    return documents.selectExpr(
        f"{arrival_id_expr} AS id_llegada",
        f"bigint({batch_id_expr}) AS id_lote",
        f"{literal(label)} AS coleccion",
        "cast(NULL AS timestamp_ntz) AS enviado",
        "documento",
        *extra_exprs,
    )
