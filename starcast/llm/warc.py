"""Write web pages as WARC archives and read archives that contain segmented records.

A long record is stored as a first segment plus continuation records, which may span files. The
reader groups segments by origin id, sorts them by segment number and validates the total length.
Only then does it decode the chunked transfer encoding, because a segment may end mid-chunk.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.llm.batches import limit_arrow_batch_size
from starcast.llm.frames import salted_join
from starcast.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    RECORD_END,
    decode_records,
    encode_chunked,
    encode_segments,
    extract_http_payload,
    measure_payload,
    parse_int64,
)
from starcast.operators.joins import LookupTable
from starcast.staging import stage, staging_scope

MAX_RECORD_BYTES = 2**28

_BATCH_BYTES = 2**21
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each record column to the WARC header field it is read from.
_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "original_id": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_HEADER_SCHEMA = (
    f"struct<page_id: long, {', '.join(f'{name}: string' for name in _HEADER_FIELDS)}>"
)
_RECORD_SCHEMA = f"file string, head {_HEADER_SCHEMA}, origin string, number long, total long, block binary"
_PAYLOAD_STATS_SCHEMA = (
    "record_id string, status string, payload_bytes long, payload_digest string"
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Storage options for WARC archives.

    Identical payloads of at least ``min_revisit_bytes`` are stored only once. No block exceeds
    ``segment_bytes``, so ``segment_bytes * records_per_file`` bounds the block bytes in a file.
    """

    min_revisit_bytes: int = 0
    chunk_bytes: int = 4_096
    segment_bytes: int = 16_384
    records_per_file: int = 8_192
    gzipped: bool = True


def payload_digest(payload: Column) -> Column:
    """Return the SHA-1 in uppercase Base32, converting ten hex digits to eight at a time."""
    hex_groups = regexp_extract_all(sha1(payload), lit(".{10}"), 0)
    digits = array_join(
        transform(hex_groups, lambda group: lpad(conv(group, 16, 32), 8, "0")), ""
    )
    return translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def write_archives(
    pages: DataFrame, path: str, layout: ArchiveLayout = ArchiveLayout()
) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to a new directory.

    The payload is the UTF-8 encoded HTML, or empty for null. Among pages with identical payloads,
    the largest ``page_id`` becomes the response record and the rest become revisit records; null
    ids sort first, and ties are broken by record id. Rows that match in all three columns are
    each written as the same record. A null id or url omits that header field, and other columns
    are ignored. Long pages are split into as many segments as needed. Empty input produces an
    archive with no records.
    """
    limit_arrow_batch_size(pages.sparkSession)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages.select("page_id", "url", payload.alias("payload"))
    payloads_df = payloads_df.withColumn("digest", payload_digest(col("payload")))
    payloads_df = payloads_df.withColumn(
        "record_id", _record_id(struct("page_id", "url", "digest"))
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        records = (
            (record,) for page in rows for record in _encode_page(page, date, layout)
        )
        return _iter_record_batches(records, pa.schema({"value": pa.binary()}))

    with staging_scope():
        originals_df = stage(
            payloads_df.where(octet_length("payload") >= layout.min_revisit_bytes)
            .groupBy("digest")
            .agg(
                expr("max(struct(page_id, record_id)) AS last"),
                count("*").alias("copies"),
            )
            .where("copies > 1")
            .select("digest", "copies", col("last.record_id").alias("original_id"))
        )
        joined_df = LookupTable(originals_df, ["digest"], col("copies")).join(
            payloads_df, "left"
        )
        # The text writer passes bytes through unchanged, on any file system.
        records_df = joined_df.mapInArrow(encode_batches, "value binary").select(
            col("value").cast("string")
        )
        options = {
            "lineSep": RECORD_END.decode(),
            "maxRecordsPerFile": layout.records_per_file,
            "compression": "gzip" if layout.gzipped else "none",
            "zlib.compress.level": "BEST_SPEED",
        }
        records_df.write.options(**options).text(path)


def read_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read a directory of plain or gzipped archives, each under 2 GB, one row per logical record.

    Each row has the ``file`` where the record starts, its header columns, a ``status`` and, if
    the status is ``ok``, the decoded ``payload``. Invalid records are flagged, not dropped:
    unparseable bytes are ``malformed`` and undecodable HTTP messages are ``bad_framing``. See
    ``reassemble_segments`` for the statuses of segmented records, the only ones that are shuffled.
    """
    limit_arrow_batch_size(spark)
    files_df = _read_binary_files(spark, path)
    status = when(isnull("block"), "malformed").otherwise("ok").alias("status")
    unsegmented_df = _scan(files_df, segmented=False).select(
        "file", "head", status, "block"
    )
    records_df = unsegmented_df.union(
        reassemble_segments(_scan(files_df, segmented=True), max_record_bytes)
    )

    @arrow_udf("binary")
    def decode_payloads(blocks: pa.Array, http_flags: pa.Array) -> pa.Array:
        pairs = zip((block.as_py() for block in blocks), http_flags.to_pylist())
        payloads = (
            extract_http_payload(block) if block and is_http else block
            for block, is_http in pairs
        )
        return pa.array(payloads, pa.binary(), size=len(blocks))

    block = when(col("head.record_type") == "revisit", lit(b"")).otherwise(col("block"))
    is_http = lower("head.content_type").startswith("application/http")
    decoded_df = records_df.withColumn(
        "payload", decode_payloads(when(col("status") == "ok", block), is_http)
    )
    status = expr(
        "if(status = 'ok' AND payload IS NULL, 'bad_framing', status) AS status"
    )
    return decoded_df.select("file", "head.*", status, "payload")


def measure_archives(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Compute ``payload_bytes``, ``payload_digest`` and ``status`` for records of any size.

    Records over ``max_record_bytes`` are streamed segment by segment, so none is ``oversized``.
    A revisit inherits the payload stats and status of the page it ``refers_to``, or is
    ``unresolved`` if that page is not in the archives. Stats are null unless the status is ``ok``.
    """
    stat_columns = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": payload_digest(col("payload")),
    }
    measured_df = read_archives(spark, path, max_record_bytes).withColumns(stat_columns)
    records_df = stage(
        measured_df.select(
            "page_id",
            "record_id",
            "record_type",
            "original_id",
            "status",
            *stat_columns,
        )
    )
    oversized_df = records_df.where("status = 'oversized'").drop(
        "status", *stat_columns
    )
    if not oversized_df.isEmpty():
        origin_lookup = LookupTable(
            oversized_df.selectExpr("record_id AS origin").distinct(), ["origin"]
        )
        segments_df = origin_lookup.join(
            _scan(_read_binary_files(spark, path), segmented=True), "left_semi"
        )
        streamed_df = oversized_df.join(
            stage(_measure_sorted_segments(segments_df)), "record_id", "left"
        )
        # If the first segment is missing, the record id won't match its segments' origin id.
        streamed_df = streamed_df.fillna({"status": "incomplete"})
        records_df = records_df.where("status != 'oversized'").unionByName(streamed_df)

    def resolve_column(name: str) -> Column:
        is_valid_revisit = expr("record_type = 'revisit' AND status = 'ok'")
        return when(is_valid_revisit, col("original")[name]).otherwise(col(name))

    return resolve_revisits(records_df, "page_id", *stat_columns, "status").select(
        "page_id",
        *(resolve_column(name).alias(name) for name in stat_columns),
        "record_type",
        col("original.page_id").alias("refers_to"),
        coalesce(resolve_column("status"), lit("unresolved")).alias("status"),
    )


def reassemble_segments(segments_df: DataFrame, max_record_bytes: int) -> DataFrame:
    """Reassemble segments into records: ``file``, ``head``, ``status`` and, if ``ok``, ``block``.

    A record is ``oversized`` if its segments total more than ``max_record_bytes``. This is
    detected by partial aggregation, so its blocks are never collected in one task. Otherwise it is
    ``conflicting`` if two different segments share a number, ``incomplete`` if a segment or the
    total length is missing, and ``wrong_length`` if the segments do not add up to that length.
    Segments are deduplicated before grouping; a record is emitted once per copy of its first one.
    """
    deduplicated_df = segments_df.groupBy(
        "origin", "number", "total", "head", "block"
    ).agg(count("*").alias("copies"), F.min("file").alias("file"))
    distinct_df = stage(deduplicated_df.withColumn("length", octet_length("block")))
    sizes_df = distinct_df.groupBy("origin").agg(
        (F.sum("length") - max_record_bytes).alias("excess")
    )
    oversized_lookup = LookupTable(
        stage(sizes_df.where("excess > 0")), ["origin"], col("excess")
    )
    is_within_limit = isnull("excess")
    segment = struct("number", col("block").cast("string").alias("bytes"))
    grouped_df = (
        oversized_lookup.join(distinct_df, "left")
        .groupBy("origin", "excess")
        .agg(
            F.sum("length").alias("n_bytes"),
            F.min(struct("number", "file", "head", "copies")).alias("first"),
            F.max(struct("number", "total")).alias("last"),
            count("*").alias("n_segments"),
            size(collect_set(when(is_within_limit, col("number")))).alias("n_numbers"),
            sort_array(collect_list(when(is_within_limit, segment))).alias("pieces"),
        )
    )
    has_gaps = expr(
        "first.number != 1 OR last.number != n_numbers OR last.total IS NULL"
    )
    status = (
        when(~is_within_limit, "oversized")
        .when(expr("n_numbers < n_segments"), "conflicting")
        .when(has_gaps, "incomplete")
        .when(expr("last.total != n_bytes"), "wrong_length")
        .otherwise("ok")
    )
    block = when(status == "ok", array_join("pieces.bytes", "").cast("binary"))
    exploded_df = grouped_df.withColumn(
        "copy", explode(sequence(lit(1), "first.copies"))
    )
    return exploded_df.select(
        "first.file", "first.head", status.alias("status"), block.alias("block")
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` of the response a revisit refers to, else null.

    ``records_df`` is scanned several times, so select only the needed columns and stage it first.
    """
    responses_df = records_df.where("record_type = 'response'")
    originals_df = responses_df.groupBy(col("record_id").alias("original_id")).agg(
        F.max(struct(*columns)).alias("original")
    )
    has_reference = isnotnull("original_id")
    revisits_df = salted_join(
        records_df.where(has_reference), originals_df, "original_id", col("record_id")
    )
    return records_df.where(~has_reference).unionByName(
        revisits_df, allowMissingColumns=True
    )


def _record_id(content: Column) -> Column:
    """Return a deterministic name-based UUID, so a retried task writes the same ids."""
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(
        md5(to_json(content)), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _encode_page(page: dict, date: str, layout: ArchiveLayout) -> Iterator[bytes]:
    is_revisit = page["original_id"] not in (None, page["record_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["original_id"],
        }
    body = b"" if is_revisit else encode_chunked(page["payload"], layout.chunk_bytes)
    return encode_segments(fields, HTTP_RESPONSE_HEADER + body, layout.segment_bytes)


def _measure_sorted_segments(segments_df: DataFrame) -> DataFrame:
    """Compute payload stats per record. Spark's sort can spill, and Python holds just one batch."""
    schema = to_arrow_schema(StructType.fromDDL(_PAYLOAD_STATS_SCHEMA))

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for origin, record_segments in groupby(rows, itemgetter("origin")):
            row = origin, *_measure_record(record_segments)
            yield pa.RecordBatch.from_struct_array(pa.array([row], pa.struct(schema)))

    sorted_df = (
        segments_df.drop("file")
        .repartition("origin")
        .sortWithinPartitions("origin", "number")
    )
    return sorted_df.mapInArrow(measure_batches, _PAYLOAD_STATS_SCHEMA)


def _measure_record(segments: Iterator[dict]) -> tuple[str, int | None, str | None]:
    """Return the status, payload length and digest for one record's sorted segments.

    See ``reassemble_segments`` for the segment validation statuses.
    """
    first, errors = next(segments), set()

    def iter_blocks() -> Iterator[bytes]:
        last = first
        n_distinct = 1
        n_bytes = len(first["block"])
        yield first["block"]
        for segment in segments:
            if segment["number"] != last["number"]:
                last = segment
                n_distinct = n_distinct + 1
                n_bytes = n_bytes + len(segment["block"])
                yield segment["block"]
            elif segment != last:
                errors.add("conflicting")
        if (
            first["number"] != 1
            or last["number"] != n_distinct
            or last["total"] is None
        ):
            errors.add("incomplete")
        if last["total"] != n_bytes:
            errors.add("wrong_length")

    is_http = (
        (first["head"]["content_type"] or "").lower().startswith("application/http")
    )
    blocks = iter_blocks()
    stats = measure_payload(blocks, is_http)
    # Drain the iterator so segments past the payload's end or a framing error are validated too.
    for _ in blocks:
        pass
    for error in ("conflicting", "incomplete", "wrong_length"):
        if error in errors:
            return error, None, None
    return ("ok", *stats) if stats else ("bad_framing", None, None)


def _read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("path", "content")


def _scan(files_df: DataFrame, segmented: bool) -> DataFrame:
    """Parse the files and return their segments if ``segmented``, otherwise all other records."""
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def parse_records(path: str, archive: bytes) -> Iterator[tuple]:
        for fields, block in decode_records(archive):
            segment_number = parse_int64(fields.get("warc-segment-number"))
            origin_id = fields.get(
                "warc-segment-origin-id", fields.get("warc-record-id")
            )
            if (None not in (segment_number, origin_id, block)) == segmented:
                header = parse_int64(fields.get("page-id")), *map(
                    fields.get, _HEADER_FIELDS.values()
                )
                total_length = parse_int64(fields.get("warc-segment-total-length"))
                yield path, header, origin_id, segment_number, total_length, block

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _iter_record_batches(
                    parse_records(path.as_py(), content.as_py()), schema
                )

    return files_df.mapInArrow(scan_batches, _RECORD_SCHEMA)


def _iter_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield Arrow batches of about ``_BATCH_BYTES``, measured by each row's last column."""
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[-1] or b"")
        if n_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
            buffer, n_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(buffer, pa.struct(schema)))
