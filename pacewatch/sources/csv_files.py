"""Read and write the CSV files for camera events, the vehicle registry and the camera list."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from pacewatch.functions.values import row_index_in_partition

Paths = str | Sequence[str]

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvLayout:
    """Column layout of a CSV file type. All columns are read as strings.

    ``headers`` maps column names to CSV headers where the two differ.
    ``multiline`` allows line breaks in quoted fields, but limits reads to one task per file.
    """

    columns: tuple[str, ...]
    headers: Mapping[str, str] = field(default_factory=dict)
    multiline: bool = True

    def header_of(self, name: str) -> str:
        """Return the CSV header for a column."""
        return self.headers.get(name, name)


EVENT_CSV = CsvLayout(
    (
        "event_id",
        "batch_id",
        "car_plate",
        "camera_id",
        "event_timestamp",
        "speed_reading",
    ),
    headers={"event_timestamp": "timestamp"},
    multiline=False,
)
VEHICLE_CSV = CsvLayout(
    ("car_plate", "owner_name", "owner_addr", "vechicle_type", "registration_date")
)
CAMERA_CSV = CsvLayout(
    ("camera_id", "latitude", "longitude", "position_km", "speed_limit"),
    headers={"position_km": "position"},
)


def read_csv(spark: SparkSession, paths: Paths, layout: CsvLayout) -> DataFrame:
    """Read the layout's columns by header name and add a ``line_no`` that sorts in file order.

    Columns may appear in any order and extra columns are ignored. Missing columns raise an error,
    as do mismatched headers across files, which would otherwise silently swap columns.
    ``line_no`` is a struct of file, split and row, which avoids an extra pass to count records.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw_df = spark.read.csv(
        paths, multiLine=layout.multiline, enforceSchema=False, **_CSV_OPTIONS
    )
    missing = {layout.header_of(name) for name in layout.columns} - set(raw_df.columns)
    if missing:
        raise ValueError(
            f"{', '.join(paths)}: no column named {', '.join(sorted(missing))}"
        )
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        row_index_in_partition().alias("row"),
    )
    fields = [col(layout.header_of(name)).alias(name) for name in layout.columns]
    return raw_df.select(position.alias("line_no"), *fields)


def write_csv(df: DataFrame, output_dir: str, layout: CsvLayout) -> str:
    """Write ``df`` as CSV to a new directory so that it reads back in ``line_no`` order."""
    fields = [col(name).alias(layout.header_of(name)) for name in layout.columns]
    df.orderBy("line_no").select(*fields).write.csv(
        output_dir, quoteAll=True, **_CSV_OPTIONS
    )
    return output_dir
