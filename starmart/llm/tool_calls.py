"""Convert chat logs with tool use into ordered, validated messages in canonical JSON.

Assistant turns may contain tool calls, and ``tool`` turns contain their results, in any order:

    <tool_call>{"id": "b", "name": "open", "arguments": {...}, "depends_on": ["a"]}</tool_call>
    <tool_result>{"id": "b", "content": ...}</tool_result>

This module uses only DataFrame expressions; no Python runs on the executors.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    bool_or,
    coalesce,
    col,
    concat,
    dense_rank,
    explode,
    lit,
    parse_json,
    posexplode,
    rank,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from starmart.llm.documents import materialize_step
from starmart.llm.json_schema import has_type, find_violations
from starmart.operators.joins import lookup_join, null_safe_join
from starmart.operators.reshape import union_by_name

_CALL_PATTERN = r"(?s)<tool_call>(.*?)(?:</tool_call>|\z)"
_RESULT_PATTERN = r"(?s)<tool_result>(.*?)(?:</tool_result>|\z)"
_JOIN_KEYS = ["conv_id", "call_id"]


def link_tool_calls(
    turns_df: DataFrame, tool_schemas: Mapping[str, Mapping]
) -> DataFrame:
    """Return one row per text, call and result in ``turns_df`` (conv_id, turn, role, text).

    ``tool_schemas`` maps each tool to the JSON Schema of its arguments. Sorting a conversation by
    ``turn`` and ``step`` gives a topological order: each call follows its dependencies, and each
    result directly follows its call. ``message`` is compact JSON with sorted keys. Rows also have
    ``role``, ``kind`` (text, call or result), ``call_id`` and validation errors in ``problems``:

    - ``malformed``: the block is not a JSON object with an id. The message contains the raw block.
    - ``unknown_tool``, or schema violations such as ``$.city: required``.
    - ``unanswered``, ``unknown_call``: a call has no result, or a result has no call.
    - ``early_result``: the result appears in an earlier turn than its call.
    - ``repeated_id``: a duplicate id. Only the first call and first result per id are linked.
    - ``unknown_dependency``: the call depends on an id that no call has.
    - ``cycle``: the call is blocked by a dependency cycle or depends on a later turn.

    Conversations are never collected into a single task. Duplicate rows are removed, and distinct
    rows in the same turn are ordered by a hash. A null conversation id is treated as a regular key,
    null turns sort first, and null text is treated as empty. Long texts are not truncated, other
    columns are ignored, and empty input yields empty output.
    """
    text = coalesce("text", lit(""))
    turns_df = turns_df.select(
        "conv_id", "turn", "role", text.alias("text")
    ).withColumn("tie", xxhash64("role", "text"))
    calls_df = materialize_step(_parse_calls(turns_df, tool_schemas))
    results_df = materialize_step(_parse_results(turns_df))
    first_calls_df = _deduplicate_by_call_id(
        calls_df, struct("place", "name").alias("call")
    )
    first_results_df = _deduplicate_by_call_id(results_df, col("place").alias("answer"))
    links_df = materialize_step(
        null_safe_join(
            first_calls_df, first_results_df.hint("shuffle_hash"), _JOIN_KEYS
        )
    )
    messages_df = union_by_name(
        [
            _build_text_messages(turns_df),
            _build_call_messages(calls_df, links_df),
            _build_result_messages(results_df, links_df),
        ]
    ).withColumn("turn", col("place.turn"))

    turn_window = Window.partitionBy("conv_id", "turn").orderBy("place", "kind")
    return (
        messages_df.select(
            "conv_id",
            "turn",
            (dense_rank().over(turn_window) - 1).alias("step"),
            *("role", "kind", "call_id", "message", "problems"),
            (rank().over(turn_window) == row_number().over(turn_window)).alias(
                "is_first"
            ),
        )
        .where("is_first")
        .drop("is_first")
    )


def _message_position(index: Column) -> Column:
    """Build a message's sort key within its conversation. A turn's plain text uses index -1."""
    return struct("turn", "tie", index.alias("index")).alias("place")


def _get_field(variant: Column, name: str, data_type: str) -> Column:
    return try_variant_get(variant, f"$.{name}", data_type)


def _collect_errors(conditions: Mapping[str, Column]) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize to JSON with sorted keys, omitting null fields. Variant keys are already sorted."""
    return to_json(struct(*(fields[name].alias(name) for name in sorted(fields))))


def _parse_calls(turns_df: DataFrame, tool_schemas: Mapping[str, Mapping]) -> DataFrame:
    def parse_call_node(block: Column) -> Column:
        parsed = try_parse_json(block)
        raw_deps = array_compact(_get_field(parsed, "depends_on", "array<string>"))
        deps = sort_array(array_distinct(coalesce(raw_deps, array()))).cast(
            "array<string>"
        )
        return struct(
            block.alias("block"),
            _get_field(parsed, "id", "string").alias("call_id"),
            deps.alias("needs"),
            deps.alias("open"),
        )

    call_nodes = transform(
        regexp_extract_all("text", lit(_CALL_PATTERN)), parse_call_node
    )
    calls_df = (
        turns_df.where(
            (col("role") == "assistant") & col("text").contains("<tool_call>")
        )
        .withColumn("written", call_nodes)
        .withColumn("sorted", _topological_sort(col("written")))
        .select(
            *("conv_id", "turn", "tie"),
            size("sorted.placed").alias("placed"),
            posexplode(concat("sorted.placed", "sorted.waiting")).alias(
                "index", "call"
            ),
        )
        .select("*", "call.*", try_parse_json("call.block").alias("parsed"))
    )
    raw_args = _get_field(col("parsed"), "arguments", "variant")
    # Many services send the arguments as a JSON-encoded string.
    decoded_args = when(
        has_type(raw_args, "string"), try_parse_json(raw_args.cast("string"))
    )
    arguments = coalesce(decoded_args, raw_args, parse_json(lit("{}")))
    calls_df = calls_df.withColumns(
        {"name": _get_field(col("parsed"), "name", "string"), "arguments": arguments}
    )

    name = col("name")
    is_malformed = col("call_id").isNull()
    errors = when(is_malformed, array(lit("malformed")))
    for tool, schema in tool_schemas.items():
        errors = errors.when(name == tool, find_violations(col("arguments"), schema))
    call = struct(
        "arguments", col("needs").alias("depends_on"), col("call_id").alias("id"), name
    )
    message = _to_canonical_json(
        role=lit("assistant"),
        content=when(is_malformed, col("block")),
        tool_call=when(~is_malformed, call),
    )
    return calls_df.select(
        *_JOIN_KEYS,
        _message_position(col("index")),
        "name",
        "needs",
        (col("index") >= col("placed")).alias("is_stuck"),
        errors.otherwise(array(lit("unknown_tool"))).alias("invalid"),
        message.alias("message"),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort a turn's calls with Kahn's algorithm. Calls blocked by a cycle stay in ``waiting``."""

    def build_state(
        sorted_calls: Column,
        remaining: Column,
        get_pending_deps: Callable[[Column], Column],
    ) -> Column:
        remaining = transform(
            remaining, lambda call: call.withField("open", get_pending_deps(call))
        )
        return struct(
            sorted_calls.alias("placed"),
            F.filter(remaining, lambda call: size(call.open) == 0).alias("ready"),
            F.filter(remaining, lambda call: size(call.open) > 0).alias("waiting"),
        )

    def append_ready_calls(state: Column, _: Column) -> Column:
        next_state = build_state(
            concat(state.placed, state.ready),
            state.waiting,
            lambda call: array_except(call.open, state.ready.call_id),
        )
        return when(size(state.ready) > 0, next_state).otherwise(state)

    empty_array = F.slice(calls, 1, 0)
    initial_state = build_state(
        empty_array, calls, lambda call: array_intersect(calls.call_id, call.open)
    )
    return aggregate(calls, initial_state, append_ready_calls)


def _parse_results(turns_df: DataFrame) -> DataFrame:
    blocks = regexp_extract_all("text", lit(_RESULT_PATTERN))
    return (
        turns_df.where(col("role") == "tool")
        .select("conv_id", "turn", "tie", posexplode(blocks).alias("index", "block"))
        .withColumn("call_id", _get_field(try_parse_json("block"), "id", "string"))
        .select(*_JOIN_KEYS, _message_position(col("index")), "block")
    )


def _deduplicate_by_call_id(df: DataFrame, value: Column) -> DataFrame:
    keyed_df = df.where(col("call_id").isNotNull()).select(*_JOIN_KEYS, value)
    return keyed_df.groupBy(*_JOIN_KEYS).agg(
        F.min(keyed_df.columns[-1]).alias(keyed_df.columns[-1])
    )


def _build_text_messages(turns_df: DataFrame) -> DataFrame:
    """Build text messages by stripping call and result blocks, dropping turns this leaves blank."""
    role = col("role")
    text = col("text")
    content = col("content")
    stripped_text = (
        when(role == "assistant", regexp_replace(text, _CALL_PATTERN, ""))
        .when(role == "tool", regexp_replace(text, _RESULT_PATTERN, ""))
        .otherwise(text)
    )
    return (
        turns_df.withColumn("content", stripped_text)
        .where((content == text) | content.rlike(r"\S"))
        .select(
            "conv_id",
            _message_position(lit(-1)),
            role,
            lit("text").alias("kind"),
            _to_canonical_json(role=role, content=content).alias("message"),
            array().cast("array<string>").alias("problems"),
        )
    )


def _build_call_messages(calls_df: DataFrame, links_df: DataFrame) -> DataFrame:
    deps_df = calls_df.select("conv_id", "place", explode("needs").alias("call_id"))
    is_unknown = col("call").isNull()
    is_forward_ref = col("call.place") >= col("place")
    unmet_deps_df = materialize_step(
        lookup_join(deps_df, links_df, _JOIN_KEYS)
        .where(is_unknown | is_forward_ref)
        .groupBy("conv_id", "place")
        .agg(
            bool_or(is_unknown).alias("needs_unknown"),
            bool_or(is_forward_ref).alias("needs_later"),
        )
    )
    is_linked = col("call.place") == col("place")
    errors = _collect_errors(
        {
            "repeated_id": ~is_linked,
            "unanswered": is_linked & col("answer").isNull(),
            "unknown_dependency": col("needs_unknown"),
            "cycle": col("is_stuck") | col("needs_later"),
        }
    )
    return lookup_join(
        lookup_join(calls_df, links_df, _JOIN_KEYS), unmet_deps_df, ["conv_id", "place"]
    ).select(
        *_JOIN_KEYS,
        "place",
        lit("assistant").alias("role"),
        lit("call").alias("kind"),
        "message",
        concat("invalid", errors).alias("problems"),
    )


def _build_result_messages(results_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Build result messages.

    A linked result inherits its call's position and sorts after the call by ``kind``.
    """
    is_malformed = col("call_id").isNull()
    is_linked = col("answer") == col("place")
    content = when(is_malformed, col("block").cast("variant")).otherwise(
        _get_field(try_parse_json("block"), "content", "variant")
    )
    message = _to_canonical_json(
        role=lit("tool"),
        content=content,
        name=when(is_linked, col("call.name")),
        tool_call_id=col("call_id"),
    )
    errors = _collect_errors(
        {
            "malformed": is_malformed,
            "unknown_call": ~is_malformed & col("call").isNull(),
            "repeated_id": ~is_linked,
            "early_result": is_linked & (col("place.turn") < col("call.place.turn")),
        }
    )
    return lookup_join(results_df, links_df, _JOIN_KEYS).select(
        *_JOIN_KEYS,
        when(is_linked, col("call.place")).otherwise(col("place")).alias("place"),
        lit("tool").alias("role"),
        lit("result").alias("kind"),
        message.alias("message"),
        errors.alias("problems"),
    )
