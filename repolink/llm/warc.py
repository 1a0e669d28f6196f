"""Write web pages to WARC archives and read them back, recovering records from corrupt files."""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    octet_length,
    sequence,
    sha2,
    sort_array,
    struct,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from repolink.errors import InvalidSetting
from repolink.folders import Folder
from repolink.llm import file_sets, warc_format
from repolink.llm.warc_format import CorruptRange, Record
from repolink.scaling import materialize, materialize_counted, ship_package, skew_join
from repolink.sources.storage import list_folder

ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "inner_offset": pa.int64(),
        "inner_length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length: *([0-9]{1,18})\r?$", re.IGNORECASE | re.MULTILINE
)
_BATCH_BYTES = 8 << 20
_STRETCH = "path string, start bigint, stop bigint"


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    file_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row of ``pages`` (page_id, url, html) and return the file manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response, and the others as revisit records that refer to it. Null ids rank
    lowest, and all rows tied for the largest id are stored as responses. Null html is written as an
    empty payload, and a null url as ``about:blank``. Spaces and control characters in urls are
    percent-encoded to prevent header injection.

    Args:
        folder: Output folder for the archives and their manifest. Must not already have a manifest.
        captured_at: The capture date written to each record. Defaults to the current time.
        file_bytes: The size at which a task rolls over to a new archive.
        level: The gzip compression level. Each record is a separate gzip member, so corruption
            does not spread to other records.
    """
    spark = pages.sparkSession
    output_uri = file_sets.prepare_output_folder(spark, folder)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (_to_member(*row, date, level) for row in _iter_rows(batches))
        for first_member in members:
            with file_sets.new_file(output_uri, ".warc.gz") as (name, stream):
                for n_records, member in enumerate(chain([first_member], members), 1):
                    stream.write(member)
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"name": [name], "n_records": [n_records]})

    written = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "name string, n_records bigint"
    )
    file_sets.commit(materialize(written, "archives"), output_uri)
    return file_sets.read_file_manifest(spark, folder)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path`` from the folder's manifest, or else recursively by extension."""
    root = Folder(spark, folder)
    if root.holds(file_sets.MANIFEST):
        return file_sets.read_file_manifest(spark, folder)
    archives = list_folder(spark, folder).where(col("path").rlike(r"\.warc(\.gz)?\z"))
    return archives.select(concat(lit(f"{root.address()}/"), "path").alias("path"))


def read_archives(
    archives: DataFrame, max_record_bytes: int = 256 << 20, part_bytes: int = 2 << 30
) -> DataFrame:
    """Read the archive at each ``path`` into one row per record and one per corrupt byte range.

    Paths must include a file system scheme. Null paths are skipped and duplicates are read once.
    An unreadable file fails the task, since an I/O error is not data corruption. An empty file
    produces no rows.

    Archives larger than ``part_bytes`` are split across tasks, which costs an extra pass over the
    file but does not change the result. Only an individual gzip member cannot be split.

    Returns:
        A DataFrame with ``ENTRY_SCHEMA``. A corrupt range has only its ``path``, its offsets and
        lengths, and the corruption type in ``damage``, which is null for valid records. Inside a
        gzip member, ``offset`` and ``length`` describe the member, while ``inner_offset`` and
        ``inner_length`` refer to its decompressed bytes. ``payload_bytes`` and ``payload_digest``
        (hex SHA-1) always describe the full payload. ``payload`` is null for revisits and for
        records larger than ``max_record_bytes``, which are validated by streaming. Payloads are
        returned as stored, with any HTTP encoding left intact.
    """

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, stop in _iter_rows(batches):
            buffered_rows, n_bytes = [], 0
            with _open_buffered(path) as file:
                for entry in warc_format.scan(file, max_record_bytes, (start, stop)):
                    row = (
                        entry._asdict()
                        if isinstance(entry, CorruptRange)
                        else _record_to_entry(entry)
                    )
                    buffered_rows.append(row | {"path": path})
                    n_bytes += len(row.get("payload") or b"") + 2000
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffered_rows, ENTRY_SCHEMA)
                        buffered_rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffered_rows, ENTRY_SCHEMA)

    splits = file_sets.repartition_by_file(
        _plan_splits(archives, max_record_bytes, part_bytes), "start"
    )
    return splits.mapInArrow(read_splits, from_arrow_schema(ENTRY_SCHEMA))


def salvage_archives(
    archives: DataFrame, folder: str, max_record_bytes: int = 256 << 20
) -> tuple[DataFrame, DataFrame]:
    """Load archives once into a new Parquet table, and return (valid records, corrupt ranges)."""
    entries = read_archives(archives, max_record_bytes)
    state = when(isnull("damage"), "recovered").otherwise("quarantined")
    entries = entries.withColumn("state", state)
    entries.write.partitionBy("state").parquet(folder)
    stored = archives.sparkSession.read.schema(entries.schema).parquet(folder)
    return (
        stored.where(col("state") == "recovered").drop("damage", "state"),
        stored.where(col("state") == "quarantined").select(
            "path", *CorruptRange._fields
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload`` from its original response, or null if that is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).drop("payload")
    digests = revisits.select("payload_digest").distinct()
    responses = records.where("record_type = 'response'").select(
        "payload_digest", "payload"
    )
    originals = skew_join(responses, digests, "payload_digest").dropDuplicates(
        ["payload_digest"]
    )
    resolved = skew_join(revisits, originals, "payload_digest", "left")
    return records.where(~is_revisit).unionByName(resolved)


def _plan_splits(
    archives: DataFrame, max_record_bytes: int, part_bytes: int
) -> DataFrame:
    """Return input splits (path, start, stop) that cover each archive exactly once."""
    if part_bytes < 1:
        raise InvalidSetting("a part of an archive needs a byte")

    def get_file_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (path,) in _iter_rows(batches):
            with file_sets.open_file(path) as file:
                yield pa.record_batch(
                    {"path": [path], "start": [0], "stop": [file.size()]}
                )

    def find_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, part_index in _iter_rows(batches):
            with _open_buffered(path) as file:
                if split := warc_format.find_split_range(
                    file, max_record_bytes, part_index, part_bytes
                ):
                    yield pa.record_batch(
                        {"path": [path], "start": split[:1], "stop": split[1:]}
                    )

    def append_if_contiguous(acc: Column, split: Column) -> Column:
        last_stop = coalesce(try_element_at(acc, lit(-1))["stop"], lit(0))
        is_contiguous = split["start"] == last_stop
        return when(is_contiguous, array_append(acc, split)).otherwise(acc)

    spark = archives.sparkSession
    is_large = col("stop") > part_bytes
    ship_package(spark)
    paths = archives.select("path").dropna().distinct()
    files = paths.repartition(spark.sparkContext.defaultParallelism).mapInArrow(
        get_file_ranges, _STRETCH
    )
    files, n_large = materialize_counted(files, "archives", is_large)
    if not n_large:
        return files

    part_indices = explode(sequence(lit(0), floor((col("stop") - 1) / part_bytes)))
    parts = file_sets.repartition_by_file(
        files.where(is_large).select("path", part_indices.alias("n")), "n"
    )
    sorted_splits = sort_array(collect_list(struct("start", "stop")))
    empty_array = array().cast("array<struct<start: bigint, stop: bigint>>")
    candidates = (
        parts.mapInArrow(find_splits, _STRETCH)
        .groupBy("path")
        .agg(sorted_splits.alias("all"))
    )
    splits = candidates.select(
        "path", inline(aggregate("all", empty_array, append_if_contiguous))
    )
    return files.where(~is_large).union(materialize(splits, "stretches"))


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def _open_buffered(path: str) -> io.BufferedReader:
    return io.BufferedReader(file_sets.open_file(path), 1 << 20)


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page's id, url and payload, plus the id of the page it duplicates, if any."""
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(octet_length("payload") >= min_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    joined = skew_join(
        hashed_pages, materialize(originals, "originals"), "content", "left"
    )
    return joined.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _to_member(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
    level: int,
) -> bytes:
    digest = warc_format.format_digest(payload)

    def make_record_id(page: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'{date} {page} {digest}').urn}>"

    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), url or "about:blank"
        ),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return warc_format.encode_gzip_member(
            fields, _HTTP_HEADER % len(payload) + payload, level
        )
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original_id),
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original_id,
    }
    return warc_format.encode_gzip_member(
        fields | revisit_fields, _HTTP_HEADER % len(payload), level
    )


def _record_to_entry(record: Record) -> dict:
    fields = record.fields
    http_header = record.http_header
    block = record.block
    if fields["warc-type"] == "revisit":
        digest = warc_format.parse_digest(fields.get("warc-payload-digest", ""))
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        payload = None
        n_bytes = int(length_match[1]) if length_match else None
        sha1 = digest.value.hex() if digest and digest.algorithm == "sha1" else None
    else:
        n_bytes = record.payload_bytes
        sha1 = record.payload_sha1
        payload = block and block[len(block) - n_bytes :]
    return {
        "offset": record.offset,
        "length": record.length,
        "inner_offset": record.inner_offset,
        "inner_length": record.inner_length,
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_bigint(fields.get("warc-page-id", "")),
        "refers_to": _parse_bigint(fields.get("warc-refers-to-page-id", "")),
        "fields": list(fields.items()),
        "http_header": http_header,
        "payload": payload,
        "payload_bytes": n_bytes,
        "payload_digest": sha1,
    }


def _parse_bigint(field: str) -> int | None:
    is_integer = re.fullmatch("-?[0-9]{1,19}", field)
    return int(field) if is_integer and -(2**63) <= int(field) < 2**63 else None
