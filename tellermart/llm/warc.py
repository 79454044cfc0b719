"""Write WARC archives and read them as a table of chunks.

Reading streams each payload into rows keyed by record id and chunk number. Each row carries the
running digest of the payload, so a record of any size is read and verified in bounded memory.
Tasks open archives through Arrow's file systems: local or mounted disks, HDFS, S3 and GCS.
"""

import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tellermart.llm.warc_format import head, read_records, write_record
from tellermart.operators.joins import lookup
from tellermart.sources.files import Folder
from tellermart.sources.scratch import materialize
from tellermart.sources.store import TableStore

ARCHIVES_TABLE = "archives"
CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 256 << 20
MIN_REVISIT_BYTES = 100
UNKNOWN_TIME = datetime.fromtimestamp(0, UTC)

_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_FIELDS_BYTES = 1 << 10
_CHUNKS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "chunk_no": pa.int64(),
        "offset": pa.int64(),
        "data": pa.binary(),
        "digest_so_far": pa.string(),
        "is_last": pa.bool_(),
        "fields": pa.map_(pa.string(), pa.string()),
    }
)


def write_archives(
    pages: DataFrame,
    store: TableStore,
    crawled_at: datetime = UNKNOWN_TIME,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record for each ``page_id``, ``url`` and ``html``, and return the new archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes
    a response record and the others become revisit records. The archives are appended to the store's
    ``archives`` table, which is the source of truth, since a lost task may leave orphan files.

    Null html becomes an empty payload, and a null url becomes ``about:blank``. Duplicate rows are each
    written, and a page with a null id is always a response. Other columns are ignored. Empty input
    produces no archives.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    revisits = _find_revisits(
        hashed_pages.where(F.octet_length("payload") >= min_revisit_bytes)
    )
    destination = Folder(store.spark, f"{store.location}/warc").uri
    date = crawled_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = partial(
        _write_partition, destination, date, archive_bytes, compression_level
    )
    records = hashed_pages.join(revisits, ["page_id", "digest"], "left")
    archives = records.mapInArrow(
        writer, "archive string, n_records long, n_bytes long"
    )
    with store.commit() as commit:
        return commit.append(ARCHIVES_TABLE, archives)


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``archive`` URIs of all WARC files under a folder, without opening them."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files = spark.read.load(folder, "binaryFile", **options)
    return files.select(F.col("_metadata.file_path").alias("archive"))


def read_chunks(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the plain or gzipped WARC files whose URIs are in ``archive`` into a chunk table.

    Rows have ``record_id``, ``record_type``, ``chunk_no``, ``offset``, ``data`` and ``digest_so_far``.
    The final chunk (``is_last``) also has the record's header ``fields``, keyed by lowercase name.
    The job fails if a payload doesn't match its record's declared SHA-256 digest.
    """
    repartitioned = archives.select("archive").repartition(max(archives.count(), 1))
    return repartitioned.mapInArrow(
        partial(_read_partition, chunk_bytes), from_arrow_schema(_CHUNKS_SCHEMA)
    )


def get_page_records(chunks: DataFrame) -> DataFrame:
    """Return one row per page record. Revisits take the size and digest of the original response."""
    fields = F.col("fields")
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            "record_type",
            fields["page-id"].cast("long").alias("page_id"),
            fields["warc-target-uri"].alias("url"),
            F.coalesce(fields["warc-refers-to"], "record_id").alias("response_id"),
            (F.col("offset") + F.octet_length("data")).alias("payload_bytes"),
            F.col("digest_so_far").alias("payload_digest"),
        )
    )
    payload_columns = ("payload_bytes", "payload_digest")
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select(
        "response_id", F.col("page_id").alias("refers_to"), *payload_columns
    )
    revisits = records.where(F.col("record_type") == "revisit").drop(*payload_columns)
    resolved = lookup(revisits, originals.distinct(), "response_id", how="left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id, comparing digests only."""
    digests = materialize(pages.select("page_id", "digest"))
    originals = digests.groupBy("digest").agg(F.min("page_id").alias("original"))
    duplicates = lookup(digests, originals, "digest").where(
        F.col("page_id") > F.col("original")
    )
    return materialize(duplicates.distinct())


def _write_partition(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(folder)
    pages = chain.from_iterable(
        zip(batch.drop_columns(["payload"]).to_pylist(), batch["payload"])
        for batch in batches
    )
    for first_page in pages:
        filename = f"{uuid4().hex}.warc.gz"
        fs.create_dir(root)
        with fs.open_output_stream(f"{root}/{filename}", None, _BATCH_BYTES) as archive:
            for n_records, (page, payload) in enumerate(chain([first_page], pages), 1):
                write_record(
                    archive,
                    *_build_record(page, memoryview(payload.as_buffer()), date),
                    level,
                )
                if archive.tell() >= archive_bytes:
                    break
            stats = {"n_records": [n_records], "n_bytes": [archive.tell()]}
        yield pa.record_batch({"archive": [f"{folder}/{filename}"], **stats})


def _build_record(
    page: dict, payload: memoryview, date: str
) -> tuple[dict, Iterator[bytes]]:
    """Build a page's WARC header fields and content block, using zero-copy views of the payload."""
    is_revisit = page["original"] is not None
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = head("HTTP/1.1 200 OK", http_fields)
    stored_bytes = 0 if is_revisit else len(payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _SAME_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_header) + stored_bytes,
    }
    chunks = (
        payload[start : start + CHUNK_BYTES]
        for start in range(0, stored_bytes, CHUNK_BYTES)
    )
    return fields, chain([http_header], chunks)


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _read_partition(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in chain.from_iterable(
        batch["archive"].to_pylist() for batch in batches
    ):
        for row in _read_chunk_rows(archive, chunk_bytes):
            rows.append(row)
            buffered_bytes += len(row["data"]) + _FIELDS_BYTES
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNKS_SCHEMA)


def _read_chunk_rows(archive: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(archive)
    with fs.open_input_stream(path, compression=None) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw)
            if path.endswith(".gz")
            else io.BufferedReader(raw)
        )
        for fields, size, chunks in read_records(stream, chunk_bytes):
            digest = hashlib.sha256()
            for chunk_no, data in enumerate(chunks):
                digest.update(data)
                is_last = (chunk_no + 1) * chunk_bytes >= size
                yield {
                    "archive": archive,
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "chunk_no": chunk_no,
                    "offset": chunk_no * chunk_bytes,
                    "data": data,
                    "digest_so_far": digest.hexdigest(),
                    "is_last": is_last,
                    "fields": fields if is_last else None,
                }
            _verify_digest(fields, digest.hexdigest(), archive)


def _verify_digest(fields: dict[str, str], digest: str, archive: str) -> None:
    algorithm, _, expected = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    is_comparable = algorithm == "sha256" and len(expected) == len(digest)
    if is_comparable and fields.get("warc-type") != "revisit" and expected != digest:
        raise ValueError(
            f"the payload of {fields.get('warc-record-id')} in {archive} is damaged"
        )
