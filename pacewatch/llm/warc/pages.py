"""Read and write web pages as WARC archives with deduplicated payloads."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    substring_index,
    unhex,
    when,
)

from pacewatch.llm.expressions import coalesce_empty
from pacewatch.llm.warc.source import read_warc, register
from pacewatch.operators.sizing import materialise_lookup_table


def write_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    **options,
) -> None:
    """Append one record per (``page_id``, ``url``, ``html``) row to the archive at ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest
    ``page_id`` is stored as a response, and its duplicates as revisits that refer to it. Rows that
    share that smallest id are all stored as responses. A null ``html`` is written as empty, a null
    ``url`` as ``about:blank``, and line breaks in a ``url`` are percent-encoded. A page with a null
    id is never the target of a revisit.
    """
    register(pages.sparkSession)
    payload = coalesce_empty("html").cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    # Deduplicate on SHA-256, since the SHA-1 digest stored in the records has known collisions.
    df = df.withColumn("content", unhex(sha2("payload", 256)))
    duplicate_groups = (
        df.filter(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    date = (captured_at or datetime.now()).astimezone(timezone.utc)
    records = df.join(
        materialise_lookup_table(duplicate_groups), "content", "left"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        lit(f"{date:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        coalesce("url", lit("about:blank")).alias("target_uri"),
        when(is_revisit, _record_id("original")).alias("refers_to"),
        "payload",
    )
    records.write.format("warc").options(**options).mode("append").save(path)


def read_pages(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read the pages from an archive written by ``write_pages``.

    Each row has ``page_id``, ``url`` and ``record_type``, plus the size (``payload_bytes``) and
    base32 SHA-1 (``payload_digest``) of the full payload. Responses include the ``payload``;
    revisits instead have the original page's id in ``refers_to``.
    """
    columns = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest"]
    records = read_warc(spark, path, [*columns, "http_headers", "payload"], **options)
    content_length = col("http_headers")["content-length"].try_cast("long")
    return records.filter(col("record_type").isin("response", "revisit")).select(
        _page_id("record_id").alias("page_id"),
        col("target_uri").alias("url"),
        "record_type",
        coalesce(length("payload"), content_length).alias("payload_bytes"),
        substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "payload",
        _page_id("refers_to").alias("refers_to"),
    )


def _record_id(page_id_col: str) -> Column:
    return concat_ws("", lit("<urn:page:"), col(page_id_col).cast("string"), lit(">"))


def _page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
