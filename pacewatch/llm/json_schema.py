"""Parse JSON and validate it against a JSON Schema using column expressions.

The following keywords are validated at any depth:

- any value: ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not``, ``if``,
  ``then``, ``else``, and ``$ref`` with a pointer into the same schema, which may be recursive;
- numbers: ``minimum``, ``maximum``, their exclusive forms and ``multipleOf``;
- strings: ``minLength`` and ``maxLength``, in code points, and ``pattern``, as a Java regex;
- arrays: ``prefixItems``, ``items``, ``minItems``, ``maxItems`` and ``uniqueItems``;
- objects: ``required``, ``properties``, ``patternProperties`` and ``additionalProperties``.

Other keywords, such as ``format`` and ``contains``, are ignored.

Column expressions cannot recurse, so validation takes two passes. The top-down pass goes level by
level, pairing parts of the value with the schemas that apply to them. The bottom-up pass then
evaluates each pair from its own errors and the results of its children.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_prepend,
    array_size,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    create_map,
    flatten,
    format_string,
    get,
    lit,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract_all,
    replace,
    rlike,
    sequence,
    struct,
    substring,
    to_json,
    transform,
    try_mod,
    try_parse_json,
    try_reflect,
    try_url_decode,
    try_variant_get,
    when,
)

from pacewatch.llm.expressions import let, flattened_offsets

_MEMBERS_TYPE = "map<string, variant>"
_ELEMENTS_TYPE = "array<variant>"
_STRING_ARRAY_TYPE = "array<string>"

# A node's ``role`` is the keyword that determines how its errors propagate to its parent. Its
# ``references`` are the ``$ref`` pointers followed since the last descent into the value.
_NODES_TYPE = (
    "array<struct<path: string, value: variant, schema: variant, role: string,"
    f" references: {_STRING_ARRAY_TYPE}>>"
)
_LEVELS_TYPE = (
    f"array<array<struct<path: string, role: string, faults: {_STRING_ARRAY_TYPE},"
    " first_child: int, children: int>>>"
)
_RESULTS_TYPE = f"array<struct<role: string, faults: {_STRING_ARRAY_TYPE}>>"
_ALL_OF_ROLE = "allOf"

# Maps the first character of a JSON value to its type; any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_json(text: Column) -> Column:
    """Parse text as a variant; null unless it is exactly one JSON value with no duplicate keys.

    A variant's JSON form is canonical: no whitespace, and keys sorted at every depth.
    """
    # Wrap the text in an array, since the parser otherwise ignores anything after the first value.
    wrapped = try_parse_json(concat(lit("["), text, lit(",0]")))
    return when(
        F.size(_get_typed_value(wrapped, "", _ELEMENTS_TYPE)) == 2, try_parse_json(text)
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate ``value`` against ``schema`` and return errors such as ``missing $.query``.

    Both arguments are variants. A null schema accepts any value. An invalid ``pattern``, or a
    dangling or circular reference, reports ``bad_schema`` for the value it applies to. In
    ``patternProperties``, an invalid pattern matches no key.
    """

    def descend(state: Column, _level: Column) -> Column:
        nodes = state["nodes"]

        def build_next_state(child_groups: Column) -> Column:
            def summarize_node(offset: Column, i: Column) -> Column:
                node = nodes[i]
                return struct(
                    node["path"].alias("path"),
                    node["role"].alias("role"),
                    let(
                        node, lambda bound_node: _node_errors(bound_node, schema)
                    ).alias("faults"),
                    offset.alias("first_child"),
                    F.size(child_groups[i]).alias("children"),
                )

            levels = array_prepend(
                state["levels"],
                transform(flattened_offsets(child_groups), summarize_node),
            )
            return struct(flatten(child_groups).alias("nodes"), levels.alias("levels"))

        child_groups = transform(nodes, lambda node: _children(node, schema))
        return when(F.size(nodes) > 0, let(child_groups, build_next_state)).otherwise(
            state
        )

    def ascend(lower_results: Column, level: Column) -> Column:
        def evaluate(node: Column) -> Column:
            children = F.slice(lower_results, node["first_child"] + 1, node["children"])
            return let(children, lambda results: _evaluate_node(node, results))

        return transform(level, evaluate)

    initial_state = struct(array(_make_node(lit("$"), value, schema)), array()).cast(
        f"struct<nodes: {_NODES_TYPE}, levels: {_LEVELS_TYPE}>"
    )
    final_state = aggregate(
        sequence(lit(0), _max_depth(value, schema)), initial_state, descend
    )
    return aggregate(final_state["levels"], array().cast(_RESULTS_TYPE), ascend)[0][
        "faults"
    ]


def _max_depth(value: Column, schema: Column) -> Column:
    """Bound the traversal depth: each level enters a schema object; only ``$ref`` revisits one."""
    schema_json = to_json(schema)
    max_visits = when(
        schema_json.contains('"$ref"'), regexp_count(to_json(value), lit(r"[\[{]")) + 1
    )
    return coalesce(regexp_count(schema_json, lit(r"\{")), lit(0)) * coalesce(
        max_visits, lit(1)
    )


def _make_node(
    path: Column,
    value: Column,
    schema: Column,
    role: Column | str = _ALL_OF_ROLE,
    references: Column | None = None,
) -> Column:
    return struct(
        path.alias("path"),
        value.alias("value"),
        schema.alias("schema"),
        lit(role).alias("role"),
        (array().cast(_STRING_ARRAY_TYPE) if references is None else references).alias(
            "references"
        ),
    )


def _get_typed_value(variant: Column, key: str, data_type: str) -> Column:
    """Extract a member, or the value itself if ``key`` is empty, as ``data_type``; else null."""
    return try_variant_get(variant, f"$['{key}']" if key else "$", data_type)


def _keyword_json(schema: Column, key: str) -> Column:
    return to_json(_get_typed_value(schema, key, "variant"))


def _numeric_keyword(schema: Column, key: str) -> Column:
    """Read a numeric keyword. A plain cast would turn booleans in older schemas into 0 and 1."""
    return _keyword_json(schema, key).try_cast("double")


def _concat_arrays(*arrays: Column) -> Column:
    return flatten(array_compact(array(*arrays)))


def _matches(text: Column, pattern: Column) -> Column:
    """Test the text for a regex match. An invalid pattern gives null instead of failing the job."""
    compiled = try_reflect(lit("java.util.regex.Pattern"), lit("compile"), pattern)
    return when(pattern.isNotNull() & compiled.isNotNull(), rlike(text, pattern))


def _resolve_ref(node: Column, root: Column) -> Column:
    """Resolve a node's ``$ref`` to a schema; null if it is missing, dangling or circular."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        element = get(_get_typed_value(schema, "", _ELEMENTS_TYPE), key.try_cast("int"))
        return coalesce(_get_typed_value(schema, "", _MEMBERS_TYPE)[key], element)

    reference = _get_typed_value(node["schema"], "$ref", "string")
    pointer = try_url_decode(replace(reference, lit("+"), lit("%2B")))
    can_follow = reference.rlike("^#(/|$)") & ~array_contains(
        node["references"], reference
    )
    tokens = regexp_extract_all(pointer, lit("/([^/]*)"))
    return when(can_follow, aggregate(tokens, root, resolve_token))


def _children(node: Column, root: Column) -> Column:
    """Return child nodes for members and elements that have a schema, and for each subschema."""
    children = _concat_arrays(
        _member_nodes(node), _element_nodes(node), _subschema_nodes(node, root)
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _member_nodes(node: Column) -> Column:
    schema = node["schema"]
    patterns = map_entries(_get_typed_value(schema, "patternProperties", _MEMBERS_TYPE))
    additional = array(_get_typed_value(schema, "additionalProperties", "variant"))

    def expand_members(properties: Column) -> Column:
        def expand_member(entry: Column) -> Column:
            key = entry["key"]
            path = concat_ws(".", node["path"], entry["key"])
            matching = F.filter(
                patterns, lambda pattern: _matches(key, pattern["key"])
            )["value"]
            explicit = array_compact(_concat_arrays(array(properties[key]), matching))
            applicable = let(
                explicit,
                lambda schemas: when(F.size(schemas) > 0, schemas).otherwise(
                    additional
                ),
            )
            return transform(
                applicable,
                lambda subschema: _make_node(path, entry["value"], subschema),
            )

        return flatten(
            transform(
                map_entries(_get_typed_value(node["value"], "", _MEMBERS_TYPE)),
                expand_member,
            )
        )

    return let(_get_typed_value(schema, "properties", _MEMBERS_TYPE), expand_members)


def _element_nodes(node: Column) -> Column:
    def make_element_node(value: Column, i: Column) -> Column:
        prefix_schema = get(
            _get_typed_value(node["schema"], "prefixItems", _ELEMENTS_TYPE), i
        )
        schema = coalesce(
            prefix_schema, _get_typed_value(node["schema"], "items", "variant")
        )
        return _make_node(format_string("%s[%d]", node["path"], i), value, schema)

    return transform(
        _get_typed_value(node["value"], "", _ELEMENTS_TYPE), make_element_node
    )


def _subschema_nodes(node: Column, root: Column) -> Column:
    schema = node["schema"]
    visited_refs = node["references"]
    make_child = partial(
        _make_node, node["path"], node["value"], references=visited_refs
    )

    def make_branches(keyword: str) -> Column:
        return transform(
            _get_typed_value(schema, keyword, _ELEMENTS_TYPE),
            lambda branch: make_child(branch, keyword),
        )

    keyword_nodes = [
        make_child(_get_typed_value(schema, key, "variant"), key)
        for key in ("not", "if", "then", "else")
    ]
    updated_refs = array_append(
        visited_refs, _get_typed_value(schema, "$ref", "string")
    )
    ref_node = make_child(_resolve_ref(node, root), references=updated_refs)
    return _concat_arrays(
        array(ref_node, *keyword_nodes),
        *map(make_branches, ("allOf", "anyOf", "oneOf")),
    )


def _format_errors(violations: dict[str, Column], path: Column) -> Column:
    messages = (
        when(condition, concat(lit(f"{name} "), path))
        for name, condition in violations.items()
    )
    return array_compact(array(*messages))


def _evaluate_node(node: Column, children: Column) -> Column:
    """Combine a node's own errors with those derived from the results of its children."""

    def count_passed(role: str) -> Column:
        valid_children = F.filter(
            children, lambda c: (c["role"] == role) & (F.size(c["faults"]) == 0)
        )
        return F.size(valid_children)

    def all_failed(role: str) -> Column:
        return array_contains(children["role"], role) & (count_passed(role) == 0)

    def propagate_errors(branch: Column) -> Column:
        return flatten(
            F.filter(children, lambda c: c["role"].isin(_ALL_OF_ROLE, branch))["faults"]
        )

    violations = {
        "no_alternative": all_failed("anyOf") | all_failed("oneOf"),
        "several_alternatives": count_passed("oneOf") > 1,
        "not_allowed": count_passed("not") > 0,
    }
    active_branch = when(count_passed("if") > 0, "then").when(all_failed("if"), "else")
    combined = concat(
        node["faults"],
        _format_errors(violations, node["path"]),
        let(active_branch, propagate_errors),
    )
    errors = when(F.size(children) > 0, combined).otherwise(node["faults"])
    return struct(node["role"].alias("role"), errors.alias("faults"))


def _node_errors(node: Column, root: Column) -> Column:
    """Return the validation errors for a node's own value, excluding nested values."""
    path = node["path"]
    value = node["value"]
    schema = node["schema"]
    allowed_types = coalesce(
        _get_typed_value(schema, "type", _STRING_ARRAY_TYPE),
        array(_get_typed_value(schema, "type", "string")),
    )
    pattern = _get_typed_value(schema, "pattern", "string")
    has_unresolved_ref = (
        _get_typed_value(schema, "$ref", "string").isNotNull()
        & _resolve_ref(node, root).isNull()
    )

    def check_constraints(value_json: Column) -> Column:
        type_map = create_map(
            *(lit(part) for entry in _TYPE_BY_FIRST_CHAR.items() for part in entry)
        )
        json_type = coalesce(type_map[substring(value_json, 1, 1)], lit("number"))
        number = when(json_type == "number", _get_typed_value(value, "", "double"))
        actual_types = array(
            json_type, when(number % 1 == 0, "integer").otherwise(json_type)
        )
        enum_values = transform(
            _get_typed_value(schema, "enum", _ELEMENTS_TYPE), lambda x: to_json(x)
        )
        # Use decimals so that 0.3 counts as a multiple of 0.1.
        decimals = (
            x.try_cast("decimal(38, 18)")
            for x in (value_json, _keyword_json(schema, "multipleOf"))
        )
        string = when(value_json.startswith('"'), _get_typed_value(value, "", "string"))
        length = F.length(string)
        matches = _matches(string, pattern)
        elements = when(
            value_json.startswith("["), _get_typed_value(value, "", _ELEMENTS_TYPE)
        )
        size = array_size(elements)
        distinct_count = array_size(
            array_distinct(transform(elements, lambda e: to_json(e)))
        )
        get_limit = partial(_numeric_keyword, schema)
        violations = {
            "bad_schema": has_unresolved_ref
            | (pattern.isNotNull() & string.isNotNull() & matches.isNull()),
            "not_allowed": ~_get_typed_value(schema, "", "boolean"),
            "wrong_type": ~arrays_overlap(allowed_types, actual_types),
            "not_in_enum": ~array_contains(enum_values, value_json),
            "not_the_constant": _keyword_json(schema, "const") != value_json,
            "too_small": (number < get_limit("minimum"))
            | (number <= get_limit("exclusiveMinimum")),
            "too_large": (number > get_limit("maximum"))
            | (number >= get_limit("exclusiveMaximum")),
            "not_a_multiple": try_mod(*decimals) != 0,
            "too_short": (length < get_limit("minLength"))
            | (size < get_limit("minItems")),
            "too_long": (length > get_limit("maxLength"))
            | (size > get_limit("maxItems")),
            "wrong_pattern": ~matches,
            "repeated_items": _get_typed_value(schema, "uniqueItems", "boolean")
            & (distinct_count < size),
        }
        return _format_errors(violations, path)

    present_keys = map_keys(_get_typed_value(value, "", _MEMBERS_TYPE))
    missing_keys = array_except(
        _get_typed_value(schema, "required", _STRING_ARRAY_TYPE), present_keys
    )
    missing_errors = transform(
        missing_keys, lambda key: concat(lit("missing "), path, lit("."), key)
    )
    return _concat_arrays(let(to_json(value), check_constraints), missing_errors)
