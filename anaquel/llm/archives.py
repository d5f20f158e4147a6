"""Read and write WACZ web archives: ZIP files with uncompressed (stored) WARC members and CDXJ record indexes.

Reading takes two steps, neither of which extracts the archive. `locate_records` reads only the ZIP directories and
indexes; its output can be filtered, for example by URL. `read_records` then fetches only the byte ranges of the
remaining rows, splitting large archives across multiple tasks.
"""

import base64
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, groupby, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.pandas.types import from_arrow_schema

from anaquel.llm.arrays import Batches
from anaquel.llm.corpus import settle
from anaquel.llm.files import create_whole, open_random_access
from anaquel.llm.warc import (
    IDENTICAL_PAYLOAD_PROFILE,
    format_index_line,
    format_record,
    parse_index_line,
    parse_record,
)
from anaquel.llm.zip_directory import (
    STORED,
    read_data_offset,
    read_directory,
    read_lines,
)
from anaquel.operators.reports import summarize
from anaquel.operators.skew import join_lookup, ensure_parallelism

MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 100_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_WARC_NAME = "data.warc.gz"
_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

# Records that start in the same block of an archive go to one task, which coalesces reads across small gaps.
_BYTES_PER_READ = 4 * 2**20
_MAX_GAP_BYTES = 64 * 2**10
_ROWS_PER_BATCH = 512

_LOCATION_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "url": pa.string(),
        "start": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    dict.fromkeys(
        ["archive", "record_id", "record_type", "url", "refers_to"], pa.string()
    )
    | {"headers": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> DataFrame:
    """Write one record per row of `pages` (``page_id``, ``url``, ``html``) to archives in a new `output_dir`.

    Returns each ``archive`` with its ``n_records``. The page id is stored in the ``WARC-Page-ID`` header.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as
    a response, and the others as revisit records that refer to it and have no payload. Null ids sort lowest, and
    rows tied for the largest id are all responses. Null HTML is written as an empty payload. URLs are
    percent-encoded where needed, and a missing URL becomes ``urn:page:<id>``. Empty input produces no archives.
    """
    hash_expr = f"if(octet_length(html) >= {min_revisit_bytes}, unhex(sha2(html, 256)), NULL) AS content"
    pages = ensure_parallelism(
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "coalesce(html, '') AS html"
        )
    )
    pages = pages.selectExpr("page_id", "url", "binary(html) AS payload", hash_expr)
    original_expr = "max(struct(page_id, url)) AS original"
    payload_groups = summarize(
        pages.where("content IS NOT NULL"), ["content"], original_expr, "count(*) AS n"
    )
    originals = settle(payload_groups.where("n > 1").drop("n"))

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches)
        for file_index, first_row in zip(count(), rows):
            path = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}-{file_index:03d}.wacz"
            n_records = _write_archive(
                path, chain([first_row], islice(rows, records_per_archive - 1)), date
            )
            yield pa.record_batch({"archive": [path], "n_records": [n_records]})

    pages_with_originals = join_lookup(pages, originals, "content").drop("content")
    summary = pages_with_originals.mapInArrow(
        write_partition, "archive string, n_records bigint"
    )
    summary.write.parquet(f"{output_dir}/archives.parquet")
    return pages.sparkSession.read.schema(summary.schema).parquet(
        f"{output_dir}/archives.parquet"
    )


def find_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``archive`` paths under `input_dir` without reading file contents."""
    files = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.load(input_dir).selectExpr("path AS archive")


def locate_records(archives: DataFrame) -> DataFrame:
    """Return the ``url`` and ZIP file byte range (``start``, ``length``) of every indexed record in each ``archive``.

    Duplicate paths are read once and null paths are skipped. An archive that is corrupt, has no index or has
    compressed WARC members fails the job with its path in the error, rather than being silently dropped.
    """

    def locate_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            try:
                yield from _iter_batches(
                    _read_indexes(row["archive"]), _LOCATION_SCHEMA
                )
            except (ValueError, KeyError, zlib.error) as error:
                raise ValueError(
                    f"{row['archive']} can't be read: {error!r}"
                ) from error

    spark = archives.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    paths = (
        archives.select("archive")
        .dropna()
        .repartition(n_partitions, "archive")
        .distinct()
    )
    return paths.mapInArrow(locate_partition, from_arrow_schema(_LOCATION_SCHEMA))


def read_records(locations: DataFrame) -> DataFrame:
    """Read the records at `locations`, returning ``archive``, ``record_id``, ``record_type``, ``url``,
    ``refers_to`` (a record id), ``headers`` (all WARC headers, keyed by lowercase name) and ``payload``.
    """

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for archive, rows in groupby(_iter_rows(batches), lambda row: row["archive"]):
            with open_random_access(archive) as file:
                for ranges in _group_adjacent_ranges(
                    range(row["start"], row["start"] + row["length"]) for row in rows
                ):
                    yield from _iter_batches(
                        _read_ranges(file, archive, ranges), _RECORD_SCHEMA
                    )

    # Locations are far smaller than their records, so the partition count must not depend on this shuffle's size.
    n_partitions = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    byte_ranges = locations.select("archive", "start", "length")
    byte_ranges = byte_ranges.repartition(
        n_partitions, "archive", expr(f"start DIV {_BYTES_PER_READ}")
    )
    return byte_ranges.sortWithinPartitions("archive", "start").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct with the `columns` of the record each revisit refers to, possibly in another archive.
    It is null for other record types and when the referenced record is not in `records`.
    """
    records = settle(records)
    referenced_ids = (
        records.where("record_type = 'revisit'")
        .selectExpr("refers_to AS record_id")
        .distinct()
    )
    originals = records.join(referenced_ids, "record_id", "semi").dropDuplicates(
        ["record_id"]
    )
    originals = settle(
        originals.select(
            col("record_id").alias("refers_to"), struct(*columns).alias("original")
        )
    )
    resolved = join_lookup(records, originals, "refers_to")
    return resolved.withColumn(
        "original", expr("if(record_type = 'revisit', original, NULL)")
    )


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _iter_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _write_archive(path: str, pages: Iterable[dict], date: str) -> int:
    index_lines = []
    checksum = hashlib.sha256()
    size = 0
    with create_whole(path) as file, zipfile.ZipFile(file, "w") as zip_file:
        with zip_file.open(
            zipfile.ZipInfo(f"archive/{_WARC_NAME}"), "w", force_zip64=True
        ) as member:
            for page in pages:
                headers, record = _build_page_record(page, date)
                fields = {
                    "digest": headers["WARC-Payload-Digest"],
                    "offset": size,
                    "length": len(record),
                }
                fields |= {
                    "mime": (
                        "warc/revisit" if "WARC-Refers-To" in headers else "text/html"
                    ),
                    "status": 200,
                }
                index_lines.append(
                    format_index_line(
                        headers["WARC-Target-URI"],
                        date,
                        fields | {"filename": _WARC_NAME},
                    )
                )
                checksum.update(record)
                size += member.write(record)
        index = "".join(sorted(index_lines)).encode()
        zip_file.writestr(
            zipfile.ZipInfo("indexes/index.cdxj"),
            index,
            zipfile.ZIP_DEFLATED,
            compresslevel=1,
        )
        members = ("archive", _WARC_NAME, checksum, size), (
            "indexes",
            "index.cdxj",
            hashlib.sha256(index),
            len(index),
        )
        resources = [
            {
                "name": name,
                "path": f"{directory}/{name}",
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": n_bytes,
            }
            for directory, name, digest, n_bytes in members
        ]
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr(zipfile.ZipInfo("datapackage.json"), json.dumps(manifest))
    return len(index_lines)


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    payload = page["payload"]
    original = page["original"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def build_id_and_url(row: dict) -> tuple[str, str]:
        url = (
            quote(row["url"], _URL_SAFE_CHARS)
            if row["url"]
            else f"urn:page:{row['page_id']}"
        )
        name = f"{url} {date} {row['page_id']} {digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", url

    record_id, url = build_id_and_url(page)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original is None or original["page_id"] == page["page_id"]:
        return headers, format_record(headers, http_headers + payload)
    original_id, original_url = build_id_and_url(original)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": date,
    }
    return headers, format_record(headers, http_headers)


def _read_indexes(archive: str) -> Iterator[dict]:
    with open_random_access(archive) as file:
        members, data_offsets = read_directory(file), {}
        indexes = [
            member for name, member in members.items() if _INDEX_NAME.fullmatch(name)
        ]
        if not indexes:
            raise ValueError("it has no index")
        lines = chain.from_iterable(read_lines(file, index) for index in indexes)
        for fields in filter(None, map(parse_index_line, lines)):
            member = members[f"archive/{fields['filename']}"]
            offset, length = int(fields["offset"]), int(fields["length"])
            if (
                member.method != STORED
                or not 0 <= offset < offset + length <= member.size
            ):
                raise ValueError(
                    f"{member.name} is compressed or lacks the indexed bytes"
                )
            if member.name not in data_offsets:
                data_offsets[member.name] = read_data_offset(file, member)
            start = data_offsets[member.name] + offset
            yield {
                "archive": archive,
                "url": fields.get("url"),
                "start": start,
                "length": length,
            }


def _group_adjacent_ranges(ranges: Iterable[range]) -> Iterator[list[range]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group = []
    for span in ranges:
        if group and (
            span.start - group[-1].stop > _MAX_GAP_BYTES
            or span.stop - group[0].start > _BYTES_PER_READ
        ):
            yield group
            group = []
        group.append(span)
    yield group


def _read_ranges(
    file: pa.NativeFile, archive: str, ranges: list[range]
) -> Iterator[dict]:
    base_offset = ranges[0].start
    data = file.read_at(max(span.stop for span in ranges) - base_offset, base_offset)
    for span in ranges:
        try:
            headers, payload = parse_record(
                data[span.start - base_offset : span.stop - base_offset]
            )
        except (ValueError, zlib.error) as error:
            raise ValueError(
                f"{archive} can't be read at byte {span.start}: {error}"
            ) from error
        yield {
            "archive": archive,
            "record_id": headers.get("warc-record-id"),
            "record_type": headers.get("warc-type"),
            "url": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"),
            "headers": headers,
            "payload": payload,
        }
