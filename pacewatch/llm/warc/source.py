"""The ``warc`` data source.

The reader plans partitions from file sizes and splits large files at the record offsets listed in
the manifest. Filters on header columns are pushed down and evaluated before a record's block is
read. HTTP headers and payloads are decoded only if the requested columns need them.

The writer produces one file per task. The manifest is written last and lists only the files from
committed task attempts, so orphaned files from a lost executor are never read.
"""

import io
import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, datasource, types
from pyspark.sql.pandas.types import to_arrow_schema

from pacewatch import schemas
from pacewatch.llm.warc import layout, records
from pacewatch.llm.workers import BATCH_BYTES, resolve_filesystem, configure_workers

# Columns that map directly to a WARC header field.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_FIELD_MAP = types.MapType(schemas.STRING, schemas.STRING)
_HEADER_COLUMNS = {
    "path": schemas.STRING,
    "offset": schemas.LONG,
    **dict.fromkeys(FIELDS, schemas.STRING),
    "content_length": schemas.LONG,
}
_BLOCK_COLUMNS = {
    "http_status": schemas.LONG,
    "http_headers": _FIELD_MAP,
    "payload": schemas.BINARY,
}
COLUMNS = {
    **_HEADER_COLUMNS,
    "headers": _FIELD_MAP,
    **_BLOCK_COLUMNS,
    "damage": schemas.STRING,
}

PARTITION_BYTES = 64 * 1024 * 1024
SPLIT_BYTES = 4 * 1024 * 1024

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_ROWS = 2_000

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` with the session. Read through ``read_warc``, not directly."""
    configure_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(COLUMNS), **options
) -> DataFrame:
    """Read records from a WARC file, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Pass only the ``columns`` you need, since Spark does not prune columns for Python data sources.
    Missing headers are null. Chunked transfer encoding is decoded, but content encoding is not.
    Supported options are ``partition_bytes``, ``verify_digests`` and ``on_damage``.

    By default, a corrupt record or a payload SHA-1 mismatch raises an error. With
    ``on_damage="report"`` it is reported in the ``damage`` column instead, so one bad file does not
    fail a job over a whole crawl. Unreadable bytes then produce a row with only ``path``,
    ``offset`` and ``damage``, and reading resumes at the next gzip member or line that starts a
    record. Corruption is not detected in bytes skipped because no requested column needs them.
    """
    register(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    reader = (
        spark.read.format("warc")
        .schema(_schema(["offset", *columns]))
        .options(**options)
    )
    # Spark reuses the pushed filters from a source's previous scan until new ones are pushed.
    # This always-true predicate clears stale filters on every scan of the result.
    return reader.load(path).where("offset >= 0").select(*columns)


class WarcSource(datasource.DataSource):
    """Data source that reads ``COLUMNS`` and writes each row's ``payload`` and any ``FIELDS``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> types.StructType:
        return _schema(COLUMNS)

    def reader(self, schema: types.StructType) -> "WarcReader":
        return WarcReader(schema, self.options)

    def writer(self, schema: types.StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("an archive is only ever appended to")
        # Create the manifest now so uncommitted files are ignored even if the first write fails.
        layout.add_to_manifest(self.options["path"].rstrip("/"), {})
        return WarcWriter(self.options)


@dataclass
class WrittenFile(datasource.WriterCommitMessage):
    """Commit message with a file's name and split offsets. The last offset is the file size."""

    name: str
    cuts: list[int]


class WarcReader(datasource.DataSourceReader):
    """Plans file splits and reads them with filter pushdown, decoding only requested columns."""

    def __init__(self, schema: types.StructType, options: dict[str, str]):
        self._schema = schema
        self._location = options["path"].rstrip("/")
        self._partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self._min_partitions = int(options.get("min_partitions", 1))
        self._verify = options.get("verify_digests", "true").lower() == "true"
        self._on_damage = options.get("on_damage", "fail")
        if self._on_damage not in ("fail", "report"):
            raise ValueError("on_damage must be 'fail' or 'report'")
        self._filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        self._filters = [f for f in filters if _get_filter_column(f) in _HEADER_COLUMNS]
        return [f for f in filters if _get_filter_column(f) not in _HEADER_COLUMNS]

    def partitions(self) -> list[datasource.InputPartition]:
        split_groups = layout.plan_partitions(
            self._location, self._partition_bytes, self._min_partitions
        )
        return [datasource.InputPartition(splits) for splits in split_groups or [[]]]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        batch_bytes = 0
        for split in partition.value:
            for row in self._rows(split):
                rows.append(row)
                batch_bytes += len(row.get("payload") or b"")
                if batch_bytes >= BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, split: layout.FileSplit) -> Iterator[dict]:
        filesystem, path = resolve_filesystem(split.location)
        with io.BufferedReader(filesystem.open_input_file(path), 256 * 1024) as file:
            while split.start < split.end:
                try:
                    yield from self._readable_rows(file, split)
                    return
                except records.CorruptRecordError as error:
                    row = {
                        **dict.fromkeys(COLUMNS),
                        "path": split.location,
                        "offset": error.offset,
                    }
                    row = self._tolerated(row | {"damage": str(error)})
                    if self._wants(row):
                        yield row
                    split = split._replace(
                        start=records.find_next_record_offset(
                            file, error.offset, split.end
                        )
                    )

    def _readable_rows(
        self, file: io.BufferedReader, split: layout.FileSplit
    ) -> Iterator[dict]:
        block_columns = _BLOCK_COLUMNS.keys() & set(self._schema.names)
        for record in records.read_records(file, split.start, split.end):
            row = {
                name: record.headers.get(key.lower()) for name, key in FIELDS.items()
            }
            row |= {"path": split.location, "offset": record.offset}
            row |= {"content_length": record.unread, "headers": record.headers}
            if self._wants(row):
                with records.damage_at(record.offset):
                    row |= self._block(record, row, block_columns)
                yield self._tolerated(row)

    def _wants(self, row: dict) -> bool:
        return all(_evaluate_filter(f, row) for f in self._filters)

    def _tolerated(self, row: dict) -> dict:
        if "damage" in row and self._on_damage == "fail":
            raise ValueError("{path}, byte {offset}: {damage}".format_map(row))
        return row

    def _block(self, record: records.Record, row: dict, columns: set[str]) -> dict:
        parsed = {}
        if columns and (row["content_type"] or "").startswith("application/http"):
            status = record.readline().partition(b" ")[2][:3]
            parsed["http_status"] = int(status) if status.isdigit() else None
            parsed["http_headers"] = records.read_header_fields(record)
        if "payload" in columns and row["record_type"] != "revisit":
            body = record.read()
            encoding = (
                parsed.get("http_headers", {}).get("transfer-encoding", "").lower()
            )
            parsed["payload"] = (
                records.decode_chunked_body(body)
                if encoding.endswith("chunked")
                else body
            )
            expected = row["payload_digest"] or ""
            is_base32_sha1 = (
                expected.startswith("sha1:") and len(expected) == len("sha1:") + 32
            )
            # Writers disagree on whether the digest covers chunk framing, so accept either form.
            digests = map(records.payload_digest, [parsed["payload"], body])
            if self._verify and is_base32_sha1 and expected not in digests:
                parsed["damage"] = "the payload does not match its digest"
        return parsed


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes each row as an HTTP response; a ``revisit`` keeps only the payload's digest and size.

    Supported options are ``payload_type``, ``split_bytes`` and ``gzip_level`` (0 for uncompressed).
    """

    def __init__(self, options: dict[str, str]):
        self._location = options["path"].rstrip("/")
        self._payload_type = options.get("payload_type", "text/html; charset=utf-8")
        self._split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self._level = int(options.get("gzip_level", 1))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        filesystem, directory = resolve_filesystem(self._location)
        filesystem.create_dir(directory)
        name = layout.make_attempt_filename(
            TaskContext.get().partitionId(), gzipped=self._level != 0
        )
        split_offsets, size = [0], 0
        with filesystem.open_output_stream(
            f"{directory}/{name}.open", None, 1024 * 1024
        ) as file:
            for row in (row for batch in iterator for row in batch.to_pylist()):
                if size - split_offsets[-1] >= self._split_bytes:
                    split_offsets.append(size)
                size += file.write(self._record(row))
        filesystem.move(f"{directory}/{name}.open", f"{directory}/{name}")
        return WrittenFile(name, [*split_offsets[1:], size])

    def commit(self, messages: list[WrittenFile]) -> None:
        non_empty_files = {
            file.name: file.cuts for file in messages if file and file.cuts[-1]
        }
        layout.add_to_manifest(self._location, non_empty_files)

    def _record(self, row: dict) -> bytes:
        payload = row["payload"] or b""
        is_revisit = row["record_type"] == "revisit"
        row["payload_digest"] = records.payload_digest(payload)
        row["content_type"] = "application/http; msgtype=response"
        fields = {field: row.get(name) for name, field in FIELDS.items()}
        fields["WARC-Profile"] = _REVISIT_PROFILE if is_revisit else None
        http_fields = {
            "Content-Type": self._payload_type,
            "Content-Length": len(payload),
        }
        http_header = records.format_header("HTTP/1.1 200 OK", http_fields)
        record = records.format_record(
            fields, http_header if is_revisit else http_header + payload
        )
        return records.compress_record(record, self._level) if self._level else record


def _schema(names: Iterable[str]) -> types.StructType:
    return schemas.build_schema(**{name: COLUMNS[name] for name in names})


def _get_filter_column(condition: datasource.Filter) -> str:
    if isinstance(condition, datasource.Not):
        return _get_filter_column(condition.child)
    return ".".join(condition.attribute)


def _evaluate_filter(condition: datasource.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, returning None for unknown."""
    if isinstance(condition, datasource.Not):
        result = _evaluate_filter(condition.child, row)
        return None if result is None else not result
    value = row[condition.attribute[0]]
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    if value is None:
        return None
    if isinstance(condition, datasource.In):
        return value in condition.value or (None if None in condition.value else False)
    return _COMPARISONS[type(condition)](value, condition.value)
