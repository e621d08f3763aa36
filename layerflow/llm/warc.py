"""Read and write web pages as sharded, byte-for-byte reproducible WARC archives."""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layerflow.errors import DataError
from layerflow.functions.columns import column
from layerflow.llm import shard_files, warc_records
from layerflow.llm.ranges import IdRanges
from layerflow.llm.workers import SLICE_BYTES, Batches, as_bytes, slice_by_text_bytes
from layerflow.operators.skew import join_lookup
from layerflow.storage import materialize

_RECORD_SCHEMA = """id long, url string, record_type string, refers_to long, payload_bytes long,
    payload_digest string, payload binary, file string"""


def _record_id(*identity: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(identity)).urn}>"


def _iter_pages(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_slice in slice_by_text_bytes(as_bytes(batch["payload"])):
            yield from batch[row_slice].to_pylist()


@dataclass(frozen=True)
class WarcWriter:
    """Writes one WARC record per page, ordered by integer id.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response record and the others as revisit records that reference it. Pages are
    partitioned into at most ``ranges`` id ranges (by default one per shuffle partition). One task
    writes each range, rolling over to a new file before exceeding ``max_file_bytes``; an oversized
    record gets its own file. Record ids are derived from the page and all dates are set to
    ``date``, so the output is deterministic.

    A null payload is written as empty and a null URL as ``about:blank``. Pages with a null id sort
    first and are never referenced. Rows are deduplicated on id, URL and payload. Other columns are
    ignored, and empty input produces an empty manifest.
    """

    id_column: str = "page_id"
    url_column: str = "url"
    payload_column: str = "html"
    content_type: str = "text/html; charset=utf-8"
    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 1000
    max_file_bytes: int = 10**9
    ranges: int | None = None
    compression_level: int = 6

    def _revisits(self, pages: DataFrame) -> DataFrame:
        """Find pages that duplicate an ``original``, comparing digests rather than payloads."""
        large_pages = pages.where(F.col("size") >= self.min_revisit_bytes).drop(
            "payload"
        )
        digests = materialize(large_pages, "digests")
        latest = F.max(F.struct("id", "url")).alias("original")
        groups = digests.groupBy("digest", "size").agg(
            latest, F.count("*").alias("pages")
        )
        originals = groups.where("pages > 1 AND original.id IS NOT NULL").drop("pages")
        duplicates = join_lookup(
            digests, materialize(originals, "originals"), ["digest", "size"]
        )
        return duplicates.where(F.struct("id", "url") != F.col("original"))

    def _record(self, page: dict) -> bytes:
        digest = page["digest"]
        headers = {
            "WARC-Type": "revisit" if page["original"] else "response",
            "WARC-Record-ID": _record_id(page["id"], digest, page["url"]),
            "WARC-Date": self.date,
            "WARC-Target-URI": warc_records.escape_header_uri(page["url"]),
            "WARC-Payload-Digest": warc_records.format_labelled_digest(
                bytes.fromhex(digest)
            ),
            "Content-Type": "application/http;msgtype=response",
            "Page-ID": page["id"],
        }
        block = warc_records.build_http_headers(self.content_type, page["size"])
        if original := page["original"]:
            headers |= {
                "WARC-Profile": warc_records.IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": _record_id(original["id"], digest, original["url"]),
                "WARC-Refers-To-Target-URI": warc_records.escape_header_uri(
                    original["url"]
                ),
                "WARC-Refers-To-Date": self.date,
                "Refers-To-Page-ID": original["id"],
            }
        else:
            block += page["payload"]
        return warc_records.build_compressed_record(
            headers, block, self.compression_level
        )

    def _file_info(self, name: str) -> bytes:
        headers = {
            "WARC-Type": "warcinfo",
            "WARC-Record-ID": _record_id(name, self.date),
            "WARC-Date": self.date,
            "WARC-Filename": name,
            "Content-Type": "application/warc-fields",
        }
        fields = b"software: layerflow\r\nformat: WARC File Format 1.1\r\n"
        return warc_records.build_compressed_record(
            headers, fields, self.compression_level
        )

    def _write_range(self, folder: str, batches: Batches) -> Iterator[dict]:
        pages = _iter_pages(batches)
        first_page = next(pages, None)
        if first_page is None:
            return
        members = map(self._record, chain([first_page], pages))
        file_numbers = count()
        member = next(members)
        while member:
            name = f"pages-{first_page['range']:07d}-{next(file_numbers):05d}.warc.gz"
            info = self._file_info(name)
            size = len(info)
            records = 0
            checksum = hashlib.sha256(info)
            with shard_files.new_file(f"{folder}/{name}") as stream:
                stream.write(info)
                while member and (
                    not records or size + len(member) <= self.max_file_bytes
                ):
                    stream.write(member)
                    checksum.update(member)
                    size, records, member = (
                        size + len(member),
                        records + 1,
                        next(members, None),
                    )
            yield {
                "file": name,
                "records": records,
                "bytes": size,
                "sha256": checksum.hexdigest(),
            }

    def write(self, pages: DataFrame, folder: str) -> list[dict]:
        """Write the archives and return their manifest. Payloads are shuffled once."""
        folder = shard_files.prepare_output_folder(pages.sparkSession, folder)
        payload = F.coalesce(column(self.payload_column).cast("binary"), F.lit(b""))
        pages = pages.select(
            column(self.id_column).cast("long").alias("id"),
            column(self.url_column).cast("string").alias("url"),
            payload.alias("payload"),
            F.sha1(payload).alias("digest"),
            F.length(payload).alias("size"),
        )
        # Union and co-partition revisit rows with their pages to keep payloads out of a join.
        combined = pages.unionByName(self._revisits(pages), allowMissingColumns=True)
        partitioned = IdRanges.of(pages, F.col("id"), self.ranges).deal(
            combined, F.col("id")
        )
        dedup_key = ["range", "id", "url", "digest"]
        revisit_first = Window.partitionBy(*dedup_key).orderBy(
            F.col("original").isNull()
        )
        records = partitioned.withColumn(
            "place", F.row_number().over(revisit_first)
        ).where("place = 1")
        ordered = records.sortWithinPartitions(*dedup_key).drop("place")
        return shard_files.write(ordered, folder, partial(self._write_range, folder))


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    def get_int_header(name: str) -> int | None:
        return int(headers[name]) if name in headers else None

    http_headers, _, payload = block.partition(warc_records.BLANK_LINE)
    if headers["warc-type"] == "revisit":
        size = int(
            warc_records.parse_header_fields(http_headers.splitlines())[
                "content-length"
            ]
        )
        payload = None
        digest = warc_records.digest_to_hex(headers["warc-payload-digest"])
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "id": get_int_header("page-id"),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "refers_to": get_int_header("refers-to-page-id"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _read_file(schema: pa.Schema, entry: dict) -> Batches:
    rows, buffered_bytes = [], 0
    with shard_files.open_input_file(entry["path"]) as file:
        if file.size() != entry["bytes"]:
            raise DataError(f"{entry['path']} has not the size that its manifest gives")
        for headers, block in warc_records.records(
            io.BufferedReader(gzip.open(file), 2**16)
        ):
            if headers["warc-type"] in ("response", "revisit"):
                rows.append(_record_to_row(headers, block) | {"file": entry["file"]})
                buffered_bytes += len(block)
            if buffered_bytes > SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(
    spark: SparkSession, folder: str, id_column: str = "page_id"
) -> DataFrame:
    """Read pages from a committed folder, validating each record against its digest.

    Returns the id, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest``
    (hex SHA-1), ``payload`` and ``file``. A revisit record has a null payload, and the size and
    digest of the page it references.
    """
    reader = partial(_read_file, to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA)))
    records = shard_files.read(
        spark, shard_files.read_manifest(spark, folder), reader, _RECORD_SCHEMA
    )
    return records.withColumnRenamed("id", id_column)
