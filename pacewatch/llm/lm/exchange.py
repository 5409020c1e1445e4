"""Shuffle large numbers of small records as compressed columnar payloads.

Shuffling an n-gram as its own row would cost several times the size of its word. Instead, each
task sends one Parquet-encoded payload per batch and destination. With more than ``FAN_OUT`` shards
the payloads would shrink to single records, so they are routed through multiple hops, each of
which merges its input and partitions it further.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

FAN_OUT = 256
PARCELS = "target int, parcel binary"

_TABLE_BYTES = 8 * 1024 * 1024
_MAX_TASKS = 100_000
_VALUES_PER_WRITE = 65_536

Batches = Iterator[pa.RecordBatch]
Tables = Iterator[pa.Table]
Consumer = Callable[[int, Tables], Batches]


class Route(NamedTuple):
    """Routes records of ``schema`` to shards by their non-negative partition ``key``."""

    schema: pa.Schema
    key: Callable[[pa.Table], np.ndarray]
    shards: int


def map_shards(
    rows: DataFrame,
    produce: Callable[[Batches], Tables],
    route: Route,
    consume: Consumer,
    output_schema: str,
) -> DataFrame:
    """Call ``consume`` once per shard with all of its records, even if the shard is empty.

    The caller should pre-aggregate by key in ``produce`` to avoid sending hot keys repeatedly.
    """
    placeholders = rows.sparkSession.range(0, route.shards, 1, 1).selectExpr(
        "int(id)", "binary(NULL)"
    )
    payloads = _send_to_shards(rows, produce, route).union(placeholders)
    return _receive(
        repartition_by_target(payloads, route.shards), route, consume, output_schema
    )


def request_and_consume(
    rows: DataFrame,
    build_requests: Callable[[Batches], Tables],
    request_route: Route,
    respond: Callable[[int, Tables], Tables],
    response_route: Route,
    consume: Consumer,
    output_schema: str,
) -> DataFrame:
    """Send requests to their shards, call ``respond``, and route the responses to ``consume``.

    Both callbacks get a shard id and a subset of its records, as skewed shards span several tasks.
    """
    return _receive(
        _rebalance(
            request_responses(
                rows, build_requests, request_route, respond, response_route
            )
        ),
        response_route,
        consume,
        output_schema,
    )


def request_responses(
    rows: DataFrame,
    build_requests: Callable[[Batches], Tables],
    request_route: Route,
    respond: Callable[[int, Tables], Tables],
    response_route: Route,
) -> DataFrame:
    """Return the responses of ``request_and_consume`` as payloads sharded by ``response_route``."""
    requests = _rebalance(_send_to_shards(rows, build_requests, request_route))
    first_hop = _make_first_hop(response_route)
    responses = _receive(
        requests, request_route, lambda *args: first_hop(respond(*args)), PARCELS
    )
    return _apply_remaining_hops(responses, response_route)


def repartition_by_target(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition by ``target``, distributing the targets evenly across partitions."""
    return rows.repartitionById(min(num_partitions, _MAX_TASKS), "target")


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Return each key modulo ``shards``. NumPy vectorizes integer division, but not ``%``."""
    return keys - keys // shards * shards


def pack(table: pa.Table, target: int = 0) -> pa.RecordBatch:
    """Serialize a table into a single row with the ``PARCELS`` schema."""
    return pa.record_batch(
        {"target": np.int32([target]), "parcel": [serialize_table(table)]}
    )


def serialize_table(table: pa.Table) -> bytes:
    """Serialize to compressed Parquet, skipping unneeded null and dictionary encoding for speed."""
    fields = [
        field.with_nullable(table[field.name].null_count > 0) for field in table.schema
    ]
    float_columns = (field.name for field in fields if pa.types.is_floating(field.type))
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_arrays(table.columns, schema=pa.schema(fields)),
        sink,
        compression="zstd",
        use_dictionary=[
            "doc_id",
            *(name for name in float_columns if table[name].to_numpy().any()),
        ],
        use_byte_stream_split=[f.name for f in fields if pa.types.is_primitive(f.type)],
        write_statistics=False,
        store_schema=False,
        write_batch_size=_VALUES_PER_WRITE,
    )
    return sink.getvalue().to_pybytes()


def deserialize_table(parcel: pa.Buffer) -> pa.Table:
    """Deserialize a table written by ``serialize_table``."""
    table = pq.ParquetFile(pa.BufferReader(parcel)).read(use_threads=False)
    return pa.Table.from_arrays(table.columns, table.column_names)


def unpack(batches: Batches) -> Tables:
    """Deserialize rows with the ``PARCELS`` schema into tables of a few megabytes each."""
    return _merge_payloads(payload for _, payload in _rows(batches))


def _send_to_shards(
    rows: DataFrame, produce: Callable[[Batches], Tables], route: Route
) -> DataFrame:
    """Partition the output of ``produce`` into payloads that each target a single shard."""
    first_hop = _make_first_hop(route)
    return _apply_remaining_hops(
        rows.mapInArrow(lambda batches: first_hop(produce(batches)), PARCELS), route
    )


def _get_hop_spans(route: Route) -> list[int]:
    """Return the number of shards covered by one target at each hop."""
    spans = [1]
    while spans[0] * FAN_OUT < route.shards:
        spans.insert(0, spans[0] * FAN_OUT)
    return spans


def _make_first_hop(route: Route) -> Callable[[Tables], Batches]:
    return partial(_split_by_target, route, _get_hop_spans(route)[0], 0)


def _apply_remaining_hops(payloads: DataFrame, route: Route) -> DataFrame:
    for span in _get_hop_spans(route)[1:]:
        payloads = _receive(
            _rebalance(payloads), route, partial(_split_by_target, route, span), PARCELS
        )
    return payloads


def _rebalance(payloads: DataFrame) -> DataFrame:
    return payloads.hint("rebalance", "target")


def _split_by_target(route: Route, span: int, _origin: int, tables: Tables) -> Batches:
    for table in filter(len, tables):
        targets = get_shard_ids(route.key(table), route.shards) // span
        min_target = int(targets.min())
        targets = (targets - min_target).astype(np.uint16)
        sorted_table = table.take(np.argsort(targets, kind="stable"))
        offset = 0
        for target, size in enumerate(np.bincount(targets).tolist(), min_target):
            if size:
                yield pack(sorted_table.slice(offset, size), target)
            offset += size


def _receive(
    payloads: DataFrame, route: Route, consume: Consumer, output_schema: str
) -> DataFrame:
    def consume_partition(batches: Batches) -> Batches:
        for target, rows in groupby(_rows(batches), itemgetter(0)):
            yield from consume(
                target, _merge_payloads(map(itemgetter(1), rows), route.schema)
            )

    return payloads.sortWithinPartitions("target").mapInArrow(
        consume_partition, output_schema
    )


def _rows(batches: Batches) -> Iterator[tuple[int, pa.Buffer | None]]:
    for batch in batches:
        yield from zip(
            batch["target"].to_pylist(),
            (payload.as_buffer() for payload in batch["parcel"]),
        )


def _merge_payloads(
    payloads: Iterable[pa.Buffer | None], fallback_schema: pa.Schema | None = None
) -> Tables:
    """Merge payloads into larger tables. With a fallback schema, no input gives one empty table."""
    buffered, buffered_bytes = [], 0
    for payload in filter(None, payloads):
        if buffered_bytes >= _TABLE_BYTES:
            table = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            buffered_bytes = 0
            yield table
        buffered.append(deserialize_table(payload))
        buffered_bytes += buffered[-1].nbytes
    if buffered or fallback_schema:
        yield pa.concat_tables(
            buffered or [fallback_schema.empty_table()]
        ).combine_chunks()
