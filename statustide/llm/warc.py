"""Deterministic, sharded WARC archive writer and reader.

The same input rows produce byte-identical files regardless of partitioning. Retried and speculative tasks are
therefore idempotent: each attempt writes the same content to a temporary file and commits it by renaming. The manifest
is written last, and only the files it lists belong to the archive.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statustide import files
from statustide.llm import warc_records as records
from statustide.llm.task_files import locate, make_shared_directory
from statustide.llm.warc_records import Capture
from statustide.operators.joins import lookup_join
from statustide.operators.ordered import sum_before, with_running_aggregates
from statustide.operators.stored import Stored, materialize

MAX_SHARDS = 2**17
_MIN_SHARD_BYTES = 2**19
_HEADER_BYTES = 600
_MANIFEST_SCHEMA = "file string, shard long, records long, bytes long, sha256 string"
_ROWS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for splitting an archive into shards (one per task) and each shard into files.

    A shard holds about ``shard_bytes`` of page data. Smaller shards, down to a minimum size, are used if needed to
    reach ``least_shards``. A shard rolls over to a new file after ``file_bytes`` of compressed records.
    """

    shard_bytes: int = 2**30
    least_shards: int = 64
    file_bytes: int = 2**27
    prefix: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    compression_level: int = 3


def _sort_key() -> Column:
    """Build an ASCII key that sorts by page id, nulls first, and is equal only for duplicate rows."""
    unsigned_hex = F.lpad(F.hex(F.col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    return F.concat(
        F.coalesce(unsigned_hex, F.lit("-" * 16)),
        F.md5(F.to_json(F.struct("url", "sha1"))),
    )


def _plan_records(distinct_pages: DataFrame) -> DataFrame:
    """Add ``original``, the row whose record stores a shared payload. It is null if the payload is unique."""
    originals = distinct_pages.groupBy("sha1").agg(
        F.max(F.struct("key", "page_id", "url")).alias("original"), F.count("*")
    )
    duplicate_payloads = materialize(
        originals.toDF("sha1", "original", "sharing").where("sharing > 1")
    )
    return lookup_join(
        distinct_pages, duplicate_payloads, ["sha1"], "left", size="sharing"
    ).drop("sharing")


def _compute_shard_bounds(distinct_pages: Stored, layout: ArchiveLayout) -> np.ndarray:
    """Return the first key of each shard. Uses exact running sums because sampling would vary between runs."""
    total_bytes = distinct_pages.metrics["total"] or 0
    target_bytes = min(
        layout.shard_bytes,
        max(_MIN_SHARD_BYTES, ceil(total_bytes / layout.least_shards)),
    )
    shard_bytes = max(target_bytes, ceil(total_bytes / MAX_SHARDS))
    offsets = with_running_aggregates(
        distinct_pages.rows.select("key", "weight"),
        [],
        ["key"],
        offset=sum_before("weight"),
    )
    first_keys = offsets.groupBy(F.expr(f"offset DIV {shard_bytes}")).agg(
        F.min("key").alias("key")
    )
    return np.sort(
        np.array([row.key for row in first_keys.select("key").collect()], "S")
    )


def _partition_and_sort(
    plan: DataFrame, payloads: DataFrame, bounds: np.ndarray
) -> DataFrame:
    """Range-partition and sort the planned records, each after its payload, so payloads are shuffled only once."""
    broadcast_bounds = plan.sparkSession.sparkContext.broadcast(bounds)

    def find_shard(keys: pa.Array) -> pa.Array:
        keys = keys.to_numpy(zero_copy_only=False).astype("S")
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[np.unique(keys, return_index=True)[1]] = False
        return pa.array(
            np.searchsorted(broadcast_bounds.value, keys, side="right") - 1,
            pa.int32(),
            mask=is_duplicate,
        )

    # Duplicate keys within a batch get a null shard and are dropped, since only one copy of the payload is needed.
    shard = F.arrow_udf(find_shard, "int").asNondeterministic()("key")
    combined = plan.withColumn("shard", shard).unionByName(
        payloads.withColumn("shard", shard), allowMissingColumns=True
    )
    partitioned = combined.where(F.isnotnull("shard")).repartitionById(
        max(1, len(bounds)), "shard"
    )
    return partitioned.sortWithinPartitions("key", F.isnull("payload"))


def _serialize_records(rows: Iterator[dict], date: str) -> Iterator[bytes]:
    payload = b""
    for row in rows:
        if row["payload"] is not None:
            payload = row["payload"]
            continue
        original_row = row["original"] or row
        original = Capture(original_row["page_id"], original_row["url"], row["sha1"])
        for copy_index in range(row["copies"]):
            capture = Capture(row["page_id"], row["url"], row["sha1"], copy_index)
            if capture == original:
                yield records.build_response_record(capture, payload, date)
            else:
                yield records.build_revisit_record(capture, original, row["size"], date)


def _write_shard(
    shard: int, warc_records: Iterator[bytes], archive_dir: str, layout: ArchiveLayout
) -> Iterator[dict]:
    """Write each record as a separate gzip member and yield a manifest entry for each completed file."""
    fs, base_path = locate(archive_dir)
    for file_index, first_record in enumerate(warc_records):
        file_name = f"{layout.prefix}-{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{base_path}/_{file_name}.{uuid.uuid4().hex}.open"
        checksum, file_size = hashlib.sha256(), 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for record_count, record in enumerate(
                chain(
                    [
                        records.build_warcinfo_record(file_name, layout.date),
                        first_record,
                    ],
                    warc_records,
                )
            ):
                member = gzip.compress(record, layout.compression_level, mtime=0)
                checksum.update(member)
                file_size += stream.write(member)
                if record_count and file_size >= layout.file_bytes:
                    break
        fs.move(temp_path, f"{base_path}/{file_name}")
        yield {
            "file": file_name,
            "shard": shard,
            "records": record_count,
            "bytes": file_size,
            "sha256": checksum.hexdigest(),
        }


def write_archive(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (page_id, url, html), ordered by id, and return the manifest.

    The payload is the UTF-8 encoded HTML. Payloads are deduplicated: the row with the largest id becomes a response
    record and the others, including each duplicate row, become revisit records. Null HTML is written as an empty
    payload, and a null or empty URL as ``about:blank``. Null ids sort first and ties are broken by a hash. Empty input
    produces an archive with no WARC files. Extra columns are ignored. A committed archive is never overwritten.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{path}/manifest"):
        raise FileExistsError(f"{path} already holds an archive")
    archive_dir = make_shared_directory(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(offset, _ROWS_PER_BATCH)
            for batch in batches
            for offset in range(0, len(batch), _ROWS_PER_BATCH)
        )
        for shard, rows in groupby(
            chain.from_iterable(chunk.to_pylist() for chunk in slices),
            itemgetter("shard"),
        ):
            yield pa.RecordBatch.from_pylist(
                list(
                    _write_shard(
                        shard,
                        _serialize_records(rows, layout.date),
                        archive_dir,
                        layout,
                    )
                )
            )

    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    )
    keyed = keyed.withColumn("sha1", F.unhex(F.sha1("payload"))).withColumn(
        "key", _sort_key()
    )
    page_counts = keyed.groupBy(
        "key", "page_id", "url", "sha1", F.length("payload").alias("size")
    ).agg(F.count("*").alias("copies"))
    weighted_pages = page_counts.withColumn(
        "weight", F.col("size") + _HEADER_BYTES * F.col("copies")
    )
    distinct_pages = materialize(weighted_pages, total=F.sum("weight"))

    bounds = _compute_shard_bounds(distinct_pages, layout)
    shards = _partition_and_sort(
        _plan_records(distinct_pages.rows.drop("weight")),
        keyed.select("key", "payload"),
        bounds,
    )
    staging_path = f"{archive_dir}/_manifest.{uuid.uuid4().hex}.open"
    shards.mapInArrow(write_partition, _MANIFEST_SCHEMA).repartition(
        1
    ).sortWithinPartitions("file").write.json(staging_path)
    files.rename(spark, staging_path, f"{archive_dir}/manifest")
    return read_manifest(spark, archive_dir)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a committed archive's manifest: ``file``, ``shard``, page ``records``, ``bytes`` and ``sha256``."""
    return spark.read.schema(_MANIFEST_SCHEMA).json(f"{path}/manifest")


def _read_file(archive_dir: str, entry: dict) -> Iterator[dict]:
    fs, base_path = locate(archive_dir)
    record_count = 0
    with fs.open_input_stream(
        f"{base_path}/{entry['file']}", compression="gzip"
    ) as stream:
        for headers, payload in records.parse_records(io.BufferedReader(stream, 2**20)):
            if headers["WARC-Type"] == "warcinfo":
                continue
            record_count += 1
            page_id = headers.get(records.PAGE_ID_HEADER)
            digest = records.base32_sha1(payload)
            payload_fields = {
                "payload_bytes": len(payload),
                "payload_digest": digest,
                "payload": payload,
            }
            yield {
                "file": entry["file"],
                "record_type": headers["WARC-Type"],
                "record_id": headers["WARC-Record-ID"],
                "refers_to_record": headers.get("WARC-Refers-To"),
                "page_id": None if page_id is None else int(page_id),
                "url": headers["WARC-Target-URI"],
                **(payload_fields if headers["WARC-Type"] == "response" else {}),
            }
    if record_count != entry["records"]:
        raise ValueError(
            f"{entry['file']} holds {record_count} records, but its manifest lists {entry['records']}"
        )


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read an archive as one row per page record, verifying each block digest.

    The ``payload``, its length and its digest come from the bytes read. Revisit records inherit them from the
    referenced response, whose page id is returned as ``refers_to``. If ``payloads`` is False, the payload bytes are
    dropped in the reading tasks.
    """
    archive_dir = files.qualify_path(spark, path)
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for entry in batch.to_pylist()
            for row in _read_file(archive_dir, entry)
        )
        for _, indexed_rows in groupby(
            enumerate(rows), lambda pair: pair[0] // _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist([row for _, row in indexed_rows], schema)

    manifest = read_manifest(spark, archive_dir)
    by_shard = manifest.repartitionById(
        1 + (manifest.agg(F.max("shard")).first()[0] or 0), F.col("shard").cast("int")
    )
    schema_ddl = ", ".join(
        f"{field.name} {'long' if field.type == pa.int64() else field.type}"
        for field in schema
    )
    page_records = materialize(by_shard.mapInArrow(read_partition, schema_ddl)).rows

    payload_cols = [name for name in schema.names if name.startswith("payload")]
    responses = page_records.where("record_type = 'response'")
    revisits = page_records.where("record_type = 'revisit'").drop(*payload_cols)
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", *payload_cols
    )
    referenced = materialize(
        originals.join(revisits.groupBy("refers_to_record").count(), "refers_to_record")
    )
    resolved = lookup_join(
        revisits, referenced, ["refers_to_record"], "left", size="count"
    ).drop("count")
    return responses.unionByName(resolved, allowMissingColumns=True)
