"""Read and write web archives (WARC) as a DataFrame of chunks.

A record is one or more rows with the same ``record_id`` and a zero-based ``chunk_no``. Each row holds at most
``chunk_bytes`` of the payload in ``data``, plus the record's ``headers``, ``http_head`` and ``payload_bytes``;
``is_last`` marks the final chunk. Files are streamed chunk by chunk, so a record may exceed executor memory.

Tasks open files through Arrow, so folders must be on a filesystem it can access: a shared mount, HDFS, S3 or GCS.
"""

import gzip
import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from latebird.llm.batches import iter_rows
from latebird.llm.corpus import repartition_if_small, null_as_empty
from latebird.llm.warc_stream import compress_records, read_chunks
from latebird.operators.joins import lookup
from latebird.sources.storage import exists, materialize, qualify_path, write_table

CHUNK_BYTES = 1 << 20
FILE_BYTES = 1 << 30
MANIFEST = "manifest"

_CHUNKS_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean, headers map<string, string>, http_head binary, "
    "payload_bytes long, data binary, sha256_so_far string"
)
_BYTES_PER_BATCH = 8 << 20
_BYTES_PER_ROW = 1 << 10
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def _make_record_id(page: Column, digest: Column) -> Column:
    """Derive a deterministic UUID from a page's id, URL and payload digest, so task retries produce the same id."""
    md5_hex = F.md5(F.concat(F.to_json(page), digest))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_page_chunks(
    df: DataFrame,
    min_revisit_bytes: int = 100,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row into the chunks of one record, ordered within their partition.

    The payload is the UTF-8 encoded HTML; null is treated as empty. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the smallest ``page_id`` becomes the response and the rest become revisits without a payload. Null
    ids sort last, and ties are broken by URL. Fully duplicated rows produce duplicate records. The id is stored in
    the ``Page-ID`` header. A null URL becomes ``about:blank``, and line breaks in URLs are percent-encoded.
    The input is scanned more than once to avoid shuffling unique payloads.
    """
    payloads_df = df.select(
        F.struct(
            F.isnull("page_id").alias("no_id"),
            F.col("page_id").cast("long").alias("id"),
            "url",
        ).alias("page"),
        null_as_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    groups = payloads_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    dupes_df = (
        groups.agg(F.min("page").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = F.coalesce(F.col("page") != F.col("first"), F.lit(False))
    escaped_url = F.replace(
        F.replace("page.url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(
            f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
        ),
        "WARC-Target-URI": F.coalesce(escaped_url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Refers-To": F.when(
            is_revisit, _make_record_id(F.col("first"), F.col("digest"))
        ),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "Page-ID": F.col("page.id").cast("string"),
        "Content-Type": F.lit("application/http;msgtype=response"),
    }
    header_map = F.create_map(
        *chain.from_iterable((F.lit(name), value) for name, value in headers.items())
    )
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    records_df = (
        lookup(
            repartition_if_small(payloads_df),
            materialize(dupes_df),
            ["digest"],
            screen=True,
        )
        .withColumn("record_id", _make_record_id(F.col("page"), F.col("digest")))
        .select(
            "record_id",
            F.map_filter(header_map, lambda _, value: value.isNotNull()).alias(
                "headers"
            ),
            F.concat(F.lit(http_head), F.length("payload"), F.lit("\r\n\r\n"))
            .cast("binary")
            .alias("http_head"),
            F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
        )
    )
    last_chunk_sql = f"(greatest(length(payload), 1) - 1) DIV {chunk_bytes}"
    return records_df.withColumn(
        "chunk_no", F.expr(f"explode(sequence(0, {last_chunk_sql}))")
    ).selectExpr(
        "record_id",
        "chunk_no",
        f"chunk_no = {last_chunk_sql} AS is_last",
        "headers",
        "http_head",
        "bigint(length(payload)) AS payload_bytes",
        f"substring(payload, int(chunk_no * {chunk_bytes} + 1), {chunk_bytes}) AS data",
    )


def repartition_by_record(chunks_df: DataFrame) -> DataFrame:
    """Co-locate, deduplicate and sort each record's chunks after they have been stored or shuffled."""
    key_columns = ["record_id", "chunk_no"]
    return (
        chunks_df.repartition("record_id")
        .dropDuplicates(key_columns)
        .sortWithinPartitions(key_columns)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def write_archives(
    chunks_df: DataFrame, folder: str, file_bytes: int = FILE_BYTES, level: int = 1
) -> DataFrame:
    """Write ``.warc.gz`` files and return their manifest: ``file, n_records, n_bytes``.

    A record's chunks must be consecutive within one partition, or the job fails. Each task attempt writes its own
    files, and only files from successful attempts enter the manifest, which Spark commits last. A lost executor can
    therefore leave orphaned files but no duplicate or partial records, and a new run supersedes an earlier one.
    """
    folder = qualify_path(chunks_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(folder)
        parts = compress_records(iter_rows(batches), level)
        for first_part in parts:
            entry = {
                "file": f"{uuid.uuid4().hex}.warc.gz",
                "n_records": 0,
                "n_bytes": 0,
            }
            file_system.create_dir(path)
            with file_system.open_output_stream(
                f"{path}/{entry['file']}", None, CHUNK_BYTES
            ) as file:
                for data, ends_record in chain([first_part], parts):
                    entry["n_bytes"] += file.write(data)
                    entry["n_records"] += ends_record
                    if ends_record and entry["n_bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([entry])

    input_df = chunks_df.select(
        "record_id",
        "chunk_no",
        "is_last",
        "headers",
        "http_head",
        "payload_bytes",
        "data",
    )
    manifest_df = input_df.mapInArrow(
        write_partition, "file string, n_records long, n_bytes long"
    )
    return write_table(manifest_df, f"{folder}/{MANIFEST}")


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    if exists(spark, f"{folder}/{MANIFEST}"):
        manifest_df = spark.read.schema("file string").parquet(f"{folder}/{MANIFEST}")
        return manifest_df.select(F.concat(F.lit(f"{folder}/"), "file").alias("path"))
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
        .select("path")
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read chunks from the files in a folder's manifest, falling back to all its ``.warc`` and ``.warc.gz`` files.

    ``sha256_so_far`` is a running digest, so the last chunk has the digest of the full payload. A record without a
    payload has one empty chunk. Each file is read by a single task. A corrupt file raises an error.
    """
    schema = StructType.fromDDL(_CHUNKS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, path = _resolve_filesystem(uri)
            with file_system.open_input_stream(path, None) as file:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if path.endswith(".gz")
                    else io.BufferedReader(file)
                )
                for chunk in read_chunks(stream, chunk_bytes):
                    rows.append(chunk)
                    n_bytes += (
                        len(chunk["data"]) + len(chunk["http_head"]) + _BYTES_PER_ROW
                    )
                    if n_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    paths_df = _list_archive_paths(spark, qualify_path(spark, folder))
    return paths_df.repartitionByRange(max(paths_df.count(), 1), "path").mapInArrow(
        read_files, schema
    )


def resolve_page_captures(chunks_df: DataFrame) -> DataFrame:
    """Return each page's capture metadata: ``page_id, payload_bytes, payload_digest, record_type, refers_to``.

    A revisit gets the size, digest and ``page_id`` of the response it references, or nulls if that is missing.
    """
    summaries_df = chunks_df.where("is_last").selectExpr(
        "record_id",
        "try_cast(headers['Page-ID'] AS bigint) AS page_id",
        "payload_bytes",
        "sha256_so_far AS payload_digest",
        "headers['WARC-Type'] AS record_type",
        "headers['WARC-Refers-To'] AS original",
    )
    records_df = materialize(summaries_df)
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = records_df.where("record_type = 'revisit'").select(
        "page_id", "record_type", "original"
    )
    ref_df = responses_df.selectExpr(
        "record_id AS original",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    )
    ref_df = materialize(
        ref_df.join(
            revisits_df.select("original").distinct(), "original", "left_semi"
        ).distinct()
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    resolved_df = lookup(revisits_df, ref_df, ["original"]).select(columns)
    return (
        responses_df.withColumn("refers_to", F.lit(None).cast("long"))
        .select(columns)
        .union(resolved_df)
    )
