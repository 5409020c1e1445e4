"""Convert tool-calling chat logs into canonical JSON transcripts using built-in functions.

Logs list a message's calls in arbitrary order, and results in arrival order. A model should see
each call after the results it depends on, and each result right after its call. To achieve this,
calls and results are hash-joined on their id, and each message's calls are grouped into layers by
Kahn's topological sort. Each layer becomes a message, followed by its results.

The joins have one row per id on their build side, and transcripts are split into rows of bounded
length, so no task collects a very long conversation, even if all its messages share the same turn.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    arrays_overlap,
    ceil,
    coalesce,
    collect_set,
    concat,
    explode,
    flatten,
    floor,
    lit,
    pmod,
    posexplode_outer,
    shiftright,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
    xxhash64,
    zip_with,
)

from pacewatch.llm.expressions import let
from pacewatch.llm.json_schema import parse_json, find_schema_violations
from pacewatch.operators.sizing import materialise_lookup_table
from pacewatch.session import union_all
from pacewatch.sources.scratch import materialize_to_parquet

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
MESSAGE_SCHEMA = f"conv_id long, turn long, role string, text string, tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
TURNS_PER_PART = 1_024
MESSAGES_PER_CHUNK = 4_096

_CALL_KEY = ["conv_id", "call_id"]
_PART_KEY = ["conv_id", "part"]


def format_tool_chats(
    messages: DataFrame,
    tools: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    messages_per_piece: int = MESSAGES_PER_CHUNK,
) -> DataFrame:
    """Match tool calls to their results, then order, validate and serialise the messages.

    ``messages`` follows ``MESSAGE_SCHEMA``, and tool results have the role ``tool``. ``tools``
    holds each tool's ``name`` and the JSON Schema of its ``parameters``. The output has one row per
    ``conv_id``, ``part`` (a range of ``turns_per_part`` turns) and chunk (``piece``), with:

    - ``transcript``, a JSON array of ``n_messages`` messages. It has no extra whitespace or null
      fields, and keys are sorted recursively, so equal content serialises identically;
    - ``n_calls``, and the sorted ``problems`` as (``turn``, ``call_id``, ``problem``).

    Only exact duplicate rows are dropped. The first call with a given id is matched to the first
    result with that id. The reported problems are:

    - for calls: ``duplicate_id``, ``unanswered``, ``unknown_tool``, ``invalid_json`` (the
      arguments are then kept as a string), and any schema violations;
    - for dependencies: ``dependency_cycle`` (such calls come last in their message), and
      ``unmet_dependency`` for an id not found in the same message or an earlier one;
    - for results, which then keep their original turn: ``orphan_result`` or ``duplicate_result``;
    - ``unplaced``, for a message without ``conv_id`` or ``turn``. It gets its own output row.

    Messages in the same turn are ordered by content hash. A part is a single chunk, ``piece`` 0,
    unless such ties push it over ``messages_per_piece`` messages. It is then split into chunks of
    at most about that size, with increasing but non-consecutive numbers in transcript order.
    """
    content = to_json(struct("turn", "role", "text", "tool_calls", "tool_call_id"))
    rows = messages.select(
        "conv_id",
        _sort_key(F.col("turn"), xxhash64(content), lit(0), lit(0)),
        "role",
        "text",
        "tool_calls",
        F.col("tool_call_id").alias("call_id"),
    )
    is_result = F.col("role").eqNullSafe("tool")
    chat_messages = rows.filter(~is_result).withColumn(
        "calls", _sort_calls_topologically(F.col("tool_calls"))
    )
    results = rows.filter(is_result)
    calls = materialize_to_parquet(
        _explode_calls(
            chat_messages.filter(_has_sort_key() & (size("tool_calls") > 0))
        ),
        "tool-calls",
    )
    matches = materialize_to_parquet(
        _match_calls_to_results(calls, results), "tool-links"
    ).hint("shuffle_hash")

    entries = [
        _build_message_entries(chat_messages),
        _build_result_entries(results, matches),
        _validate_calls(calls, matches, tools),
        _validate_dependencies(calls, matches),
    ]
    part = when(_has_sort_key(), floor(F.col("place.turn") / turns_per_part))
    oversized = _find_oversized_parts(rows.withColumn("part", part), messages_per_piece)
    part_entries = (
        union_all(entries).withColumn("part", part).join(oversized, _PART_KEY, "left")
    )
    return _assemble_transcripts(
        part_entries.withColumn("piece", _chunk_key(turns_per_part))
    )


def _sort_key(turn: Column, digest: Column, layer: Column, slot: Column) -> Column:
    """Build the transcript sort key. Slot 0 is a layer's message; later slots are its results."""
    fields = {"turn": turn, "digest": digest, "layer": layer, "slot": slot}
    return struct(*(value.alias(name) for name, value in fields.items())).alias("place")


def _sort_key_at(layer: Column, slot: Column) -> Column:
    return _sort_key(F.col("place.turn"), F.col("place.digest"), layer, slot)


def _has_sort_key() -> Column:
    return F.col("conv_id").isNotNull() & F.col("place.turn").isNotNull()


def _sort_calls_topologically(tool_calls: Column) -> Column:
    """Sort a message's calls by ``layer``, then input order. Calls blocked by a cycle come last."""

    def sort_calls(calls: Column) -> Column:
        n_calls = size(calls)

        def assign_layer(layers: Column, layer: Column) -> Column:
            def assign_ready_calls(pending_ids: Column) -> Column:
                def resolve_layer(call: Column, call_layer: Column) -> Column:
                    is_blocked = arrays_overlap(call["depends_on"], pending_ids)
                    return when(
                        (call_layer < n_calls) | is_blocked, call_layer
                    ).otherwise(layer)

                return zip_with(calls, layers, resolve_layer)

            pending_ids = F.filter(calls["id"], lambda _, i: layers[i] == n_calls)
            made_progress = (layer == 0) | array_contains(layers, layer - 1)
            return when(made_progress, let(pending_ids, assign_ready_calls)).otherwise(
                layers
            )

        def sort_by_layer(layers: Column) -> Column:
            def build_entry(call: Column, i: Column) -> Column:
                return struct(
                    layers[i].alias("layer"), i.alias("listed"), call.alias("call")
                )

            return sort_array(transform(calls, build_entry))

        unassigned = array_repeat(n_calls, n_calls).cast("array<int>")
        return let(
            aggregate(transform(calls, lambda _, i: i), unassigned, assign_layer),
            sort_by_layer,
        )

    return let(array_compact(coalesce(tool_calls, array())), sort_calls)


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with the sort key (``place``) that its result will use."""
    rows = messages.select(
        "conv_id", "place", "calls", posexplode_outer("calls").alias("i", "one")
    )
    return rows.filter(F.col("one").isNotNull()).select(
        "conv_id",
        F.col("one.call.id").alias("call_id"),
        _sort_key_at(F.col("one.layer"), F.col("i") + 1),
        (F.col("one.layer") == size("calls")).alias("cyclic"),
        "one.call.name",
        "one.call.arguments",
        "one.call.depends_on",
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return each id's first call (``owner``) and first result's sort key (``answer``), if any."""
    first_calls = calls.groupBy(*_CALL_KEY).agg(
        F.min(struct("place", "name")).alias("owner")
    )
    first_results = (
        results.filter(_has_sort_key())
        .groupBy(*_CALL_KEY)
        .agg(F.min("place").alias("answer"))
    )
    return first_calls.join(first_results.hint("shuffle_hash"), _CALL_KEY, "left")


def _build_entries(
    df: DataFrame,
    sort_key: Column,
    message: Column | None,
    *problems: Column,
    calls: Column | int = 0,
) -> DataFrame:
    """Project rows to the common transcript entry schema, holding a message, problems or both."""
    return df.select(
        "conv_id",
        sort_key.alias("place"),
        (lit(None).cast("string") if message is None else to_json(message)).alias(
            "message"
        ),
        lit(calls).alias("calls"),
        "call_id",
        array_compact(concat(*problems)).alias("problems"),
    )


def _flag_problem(name: str, condition: Column) -> Column:
    return array(when(condition, name))


def _sorted_struct(**fields: Column) -> Column:
    return struct(*(fields[name].alias(name) for name in sorted(fields)))


def _build_message_entries(messages: DataFrame) -> DataFrame:
    """Emit one message per call layer, or one if there are no calls. Only the first has text."""
    layers = array_distinct("calls.layer")
    rows = messages.select("*", posexplode_outer(layers).alias("step", "layer"))
    layer_calls = F.filter("calls", lambda entry: entry["layer"] == F.col("layer"))[
        "call"
    ]

    def serialise_call(call: Column) -> Column:
        arguments = coalesce(
            parse_json(call["arguments"]), call["arguments"].cast("variant")
        )
        return _sorted_struct(id=call["id"], name=call["name"], arguments=arguments)

    message = _sorted_struct(
        role=F.col("role"),
        content=when(coalesce("step", lit(0)) == 0, F.col("text")),
        tool_calls=when(
            F.col("layer").isNotNull(), transform(layer_calls, serialise_call)
        ),
    )
    sort_key = _sort_key_at(coalesce("layer", lit(0)), lit(0))
    return _build_entries(
        rows,
        sort_key,
        message,
        _flag_problem("unplaced", ~_has_sort_key()),
        calls=size(layer_calls),
    )


def _build_result_entries(results: DataFrame, matches: DataFrame) -> DataFrame:
    is_matched = F.col("answer").eqNullSafe(F.col("place"))
    message = _sorted_struct(
        role=F.col("role"),
        content=F.col("text"),
        tool_call_id=F.col("call_id"),
        name=when(is_matched, F.col("owner.name")),
    )
    problem = (
        when(~_has_sort_key(), "unplaced")
        .when(F.col("owner").isNull(), "orphan_result")
        .when(~is_matched, "duplicate_result")
    )
    sort_key = when(is_matched, F.col("owner.place")).otherwise(F.col("place"))
    return _build_entries(
        results.join(matches, _CALL_KEY, "left"), sort_key, message, array(problem)
    )


def _validate_calls(
    calls: DataFrame, matches: DataFrame, tools: DataFrame
) -> DataFrame:
    schemas = (
        tools.groupBy("name")
        .agg(F.min("parameters").alias("schema"))
        .fillna("{}", "schema")
    )
    rows = (
        calls.join(matches, _CALL_KEY, "left")
        .join(materialise_lookup_table(schemas), "name", "left")
        .withColumn("parsed", parse_json(F.col("arguments")))
    )
    parsed = F.col("parsed")
    is_duplicate = F.col("owner.place") != F.col("place")
    violations = let(
        try_parse_json("schema"), lambda schema: find_schema_violations(parsed, schema)
    )
    return _build_entries(
        rows,
        F.col("place"),
        None,
        _flag_problem("duplicate_id", is_duplicate),
        _flag_problem("unanswered", F.col("answer").isNull()),
        _flag_problem("dependency_cycle", F.col("cyclic")),
        _flag_problem("unknown_tool", F.col("schema").isNull()),
        when(parsed.isNull(), lit(["invalid_json"])).otherwise(violations),
    )


def _validate_dependencies(calls: DataFrame, matches: DataFrame) -> DataFrame:
    deps = calls.select("*", explode(array_compact("depends_on")).alias("needed"))
    rows = deps.join(
        matches.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left"
    )
    dep_key, call_key = (
        struct(f"{col}.turn", f"{col}.digest") for col in ("owner.place", "place")
    )
    unmet = rows.filter(F.col("owner").isNull() | (dep_key > call_key))
    return _build_entries(unmet, F.col("place"), None, lit(["unmet_dependency"]))


def _find_oversized_parts(df: DataFrame, limit: int) -> DataFrame:
    """Return parts with over ``limit`` distinct messages, and the ``slices`` needed per turn."""
    exceeds_limit = F.col("count") > limit
    # Prefilter with a plain row count, which reads no text and rules out nearly every part.
    candidates = materialise_lookup_table(
        df.groupBy(*_PART_KEY).count().filter(exceeds_limit)
    )
    distinct = (
        df.join(candidates, _PART_KEY, "left_semi")
        .select(*_PART_KEY, "place")
        .distinct()
    )
    sizes = distinct.groupBy(*_PART_KEY).count().filter(exceeds_limit)
    return materialise_lookup_table(
        sizes.select(*_PART_KEY, ceil(F.col("count") / limit).alias("slices"))
    )


def _chunk_key(turns_per_part: int) -> Column:
    """Split each turn of an oversized part into equal digest ranges, preserving message order."""
    slices = F.col("slices")
    slice_index = shiftright((shiftright("place.digest", 32) + 2**31) * slices, 32)
    return coalesce(
        pmod("place.turn", lit(turns_per_part)) * slices + slice_index, lit(0)
    )


def _assemble_transcripts(entries: DataFrame) -> DataFrame:
    """Aggregate entries by chunk. ``collect_set`` drops exact duplicates before the shuffle."""
    turn = F.col("place.turn")
    problems = transform(
        "problems",
        lambda name: struct(turn.alias("turn"), "call_id", name.alias("problem")),
    )
    message = when(F.col("message").isNotNull(), struct("place", "calls", "message"))
    unplaced_key = when(~_has_sort_key(), F.col("place.digest")).alias("alone")
    chunks = entries.groupBy(*_PART_KEY, "piece", unplaced_key).agg(
        sort_array(collect_set(message)).alias("messages"),
        sort_array(array_distinct(flatten(collect_set(problems)))).alias("problems"),
    )
    return chunks.select(
        *_PART_KEY,
        "piece",
        concat(lit("["), array_join("messages.message", ","), lit("]")).alias(
            "transcript"
        ),
        size("messages").alias("n_messages"),
        aggregate("messages.calls", lit(0), lambda acc, x: acc + x).alias("n_calls"),
        "problems",
    )
