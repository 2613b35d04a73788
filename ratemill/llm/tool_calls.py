"""Convert chat logs with tool use to ordered, validated canonical JSON records using only built-in Spark functions.

Logs list calls and results in the order they were recorded. For training, each call must come after its dependencies
and their results, and must be immediately followed by its own results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    explode,
    lit,
    parse_json,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ratemill.llm.json_schema import parse_strict_json, find_schema_violations
from ratemill.llm.steps import join_skewed, store
from ratemill.operators.ordering import with_window_columns, row_number
from ratemill.operators.skew import build_skew_condition, skew_aware_join

TOOL_CALLS_SCHEMA = (
    "array<struct<id:string,name:string,arguments:string,depends_on:array<string>>>"
)

_SORT_COLUMNS = ("anchor", "is_result", "place")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link tool calls to their results and return one row per message, call and result.

    The output columns are `conv_id`, `position` (one-based), `kind`, `call_id`, `json` and `problems`.

    `messages` has `conv_id`, `turn`, `role`, `text`, `tool_calls` of type `TOOL_CALLS_SCHEMA` and, for results,
    `tool_call_id`. `tools` has `name` and a JSON schema in `parameters`. Duplicate tool names resolve to the
    lexicographically greatest schema, and a null or invalid schema accepts any arguments. The `json` output has
    recursively sorted keys and no whitespace, and omits missing values. A conversation is represented as ordered
    rows and is never aggregated into a single value.

    Validation errors are reported in the sorted `problems` array and never cause a row to be dropped. Calls can have
    `invalid_json`, `unknown_tool`, schema violations, `missing_id`, `repeated_id` (an id resolves to its first call),
    `no_result`, `cyclic_dependency`, `unknown_dependency` and `later_dependency` (on a call in a later message).
    Results can have `several_results` and `no_call`; an unmatched result stays at its own turn. Unsupported schema
    constraints are reported on the call, e.g. `$.day: unchecked_keyword format`.

    Input rows are deduplicated. Rows with a null `conv_id` form one conversation, a null `turn` sorts first, and ties
    within a turn are broken by content hash. A message containing only tool calls gets no message row. Texts are never
    truncated, and extra input columns are dropped.
    """
    content_cols = ["role", "text", "tool_calls", "tool_call_id"]
    messages = messages.select("conv_id", "turn", *content_cols).distinct()
    messages = store(
        messages.withColumn("mark", xxhash64(to_json(struct(*content_cols))))
    )
    calls = store(_validate_calls(_sort_calls_topologically(messages), tools))
    is_result = col("tool_call_id").isNotNull() | col("role").eqNullSafe("tool")
    results = messages.filter(is_result).withColumn("key", _call_key("tool_call_id"))

    call_refs = calls.select(
        "key", struct("place", "name").alias("call"), lit(0).alias("results")
    )
    call_refs = call_refs.union(results.select("key", lit(None), lit(1))).filter(
        "key.id IS NOT NULL"
    )
    call_lookup = call_refs.groupBy("key").agg(
        F.min("call").alias("owner"), F.sum("results").alias("results")
    )
    call_lookup = store(call_lookup).hint("shuffle_hash")

    has_only_calls = coalesce(
        (array_size("tool_calls") > 0) & (coalesce("text", lit("")) == ""), lit(False)
    )
    message_records = _build_records(
        messages.filter(~is_result & ~has_only_calls),
        "message",
        content=col("text"),
        role=col("role"),
    )
    records = message_records.union(_build_call_records(calls, call_lookup)).union(
        _build_result_records(results, call_lookup)
    )
    numbered = with_window_columns(
        records,
        ["conv_id"],
        _SORT_COLUMNS,
        build_skew_condition(messages, ["conv_id"]),
        position=row_number(),
    )
    return numbered.select("conv_id", "position", "kind", "call_id", "json", "problems")


def _sort_calls_topologically(messages: DataFrame) -> DataFrame:
    """Sort each message's calls topologically using Kahn's algorithm. Calls in or downstream of a cycle come last."""

    def emit_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return coalesce(
                arrays_overlap(call.depends_on, state.waiting.id), lit(False)
            )

        ready = F.filter(state.waiting, lambda call: ~is_blocked(call))
        return struct(
            concat(state.done, ready).alias("done"),
            F.filter(state.waiting, is_blocked).alias("waiting"),
        )

    initial_state = struct(
        array().cast(TOOL_CALLS_SCHEMA).alias("done"),
        array_compact("tool_calls").alias("waiting"),
    )
    initial_state = initial_state.cast(
        f"struct<done:{TOOL_CALLS_SCHEMA},waiting:{TOOL_CALLS_SCHEMA}>"
    )
    ordered = messages.select(
        "conv_id",
        "turn",
        "mark",
        aggregate("tool_calls", initial_state, emit_ready_calls).alias("calls"),
    )
    calls = ordered.select(
        "*", posexplode(concat("calls.done", "calls.waiting")).alias("step", "call")
    )
    return calls.select(
        "conv_id",
        _call_key("call.id").alias("key"),
        _place(col("step") + 1).alias("place"),
        "call.name",
        "call.arguments",
        sort_array(array_distinct(array_compact("call.depends_on"))).alias(
            "depends_on"
        ),
        (col("step") >= size("calls.done")).alias("is_cyclic"),
    )


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    schemas = tools.groupBy("name").agg(
        parse_strict_json(F.max("parameters")).alias("schema")
    )
    schemas = store(
        schemas.withColumn("schema", coalesce("schema", parse_json(lit("{}"))))
    )
    calls = skew_aware_join(calls, schemas, ["name"], ["key"], "left").withColumn(
        "parsed", parse_strict_json("arguments")
    )
    call_problems = _collect_problem_names(
        invalid_json=col("parsed").isNull(),
        unknown_tool=col("schema").isNull(),
        missing_id=col("key.id").isNull(),
        cyclic_dependency=col("is_cyclic"),
    )
    violations = when(
        col("parsed").isNotNull(), find_schema_violations(col("parsed"), col("schema"))
    )
    return calls.withColumn(
        "problems", concat(call_problems, coalesce(violations, array()))
    ).drop("schema", "parsed")


def _build_call_records(calls: DataFrame, call_lookup: DataFrame) -> DataFrame:
    calls = calls.withColumn("identity", struct("conv_id", "place"))
    dependencies = calls.select(
        "identity", "conv_id", "place", explode("depends_on").alias("needed")
    )
    dependencies = join_skewed(
        dependencies.withColumn("key", _call_key("needed")), call_lookup, "key", "left"
    )
    dependency_flags = dependencies.groupBy("identity").agg(
        F.max(col("owner").isNull()).alias("is_unknown"),
        F.max(
            col("owner.place").dropFields("step") > col("place").dropFields("step")
        ).alias("is_later"),
    )
    enriched_calls = join_skewed(
        calls.join(
            dependency_flags.filter("is_unknown OR is_later"), "identity", "left"
        ),
        call_lookup,
        "key",
        "left",
    )
    problems = _collect_problem_names(
        repeated_id=col("owner.place") != col("place"),
        no_result=col("results") == 0,
        unknown_dependency=col("is_unknown"),
        later_dependency=col("is_later"),
    )
    return _build_records(
        enriched_calls,
        "call",
        place=col("place"),
        problems=concat("problems", problems),
        arguments=coalesce(
            parse_strict_json("arguments"), col("arguments").cast("variant")
        ),
        depends_on=when(array_size("depends_on") > 0, col("depends_on")),
        id=col("key.id"),
        name=col("name"),
    )


def _build_result_records(results: DataFrame, call_lookup: DataFrame) -> DataFrame:
    return _build_records(
        join_skewed(results, call_lookup, "key", "left"),
        "result",
        anchor=coalesce("owner.place", _place(lit(0))),
        problems=_collect_problem_names(
            no_call=col("owner").isNull(), several_results=col("results") > 1
        ),
        content=col("text"),
        id=col("key.id"),
        name=col("owner.name"),
    )


def _build_records(
    df: DataFrame,
    kind: str,
    place: Column | None = None,
    anchor: Column | None = None,
    problems: Column | None = None,
    **fields: Column,
) -> DataFrame:
    """Build output records with `fields` serialized as JSON. `anchor`, the primary sort key, defaults to `place`."""
    place = _place(lit(0)) if place is None else place
    fields = sorted({**fields, "type": lit(kind)}.items())
    return df.select(
        "conv_id",
        (place if anchor is None else anchor).alias("anchor"),
        lit(kind == "result").alias("is_result"),
        place.alias("place"),
        lit(kind).alias("kind"),
        dict(fields).get("id", lit(None)).cast("string").alias("call_id"),
        to_json(
            struct(*(value.alias(key) for key, value in fields)),
            {"ignoreNullFields": "true"},
        ).alias("json"),
        sort_array(
            array().cast("array<string>") if problems is None else problems
        ).alias("problems"),
    )


def _call_key(call_id_col: str) -> Column:
    return struct("conv_id", col(call_id_col).alias("id"))


def _place(step: Column) -> Column:
    return struct("turn", "mark", step.alias("step"))


def _collect_problem_names(**conditions: Column) -> Column:
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
