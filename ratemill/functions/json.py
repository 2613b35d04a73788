"""Strict parsing of JSON responses: extract one top-level field or all leaf values."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    concat_ws,
    flatten,
    from_json,
    get,
    lit,
    map_entries,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    transform,
    try_parse_json,
    when,
    xxhash64,
)

from ratemill.functions.expressions import column, let
from ratemill.functions.numbers import finite_or_null

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "mode": "PERMISSIVE",
}

_TRAVERSAL_STATE_SCHEMA = "struct<nodes:array<struct<path:string,value:variant>>,found:array<array<struct<path:string,text:string>>>>"


def top_level_field(text: Column | str, name: str) -> Column:
    """Return a struct describing the field `name` of the JSON object in `text`.

    `is_object` is true if the text is exactly one valid JSON object, and `is_present` if that object
    also has a non-null value for the field. `number` holds the value if it is a finite JSON number,
    and `string` holds it if it is a JSON string.
    """
    text = column(text)
    # `from_json` ignores anything after the first value. To detect trailing content, wrap the text in two
    # sentinels that it cannot contain. They enclose a single item only if the text is exactly one value.
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"items":[{"_seal":'),
        sentinel,
        lit("},"),
        text,
        lit(',{"_seal":'),
        sentinel,
        lit("}]}"),
    )
    schema = (
        f"items array<struct<`{name}`: variant, _seal: string>>, _corrupt_record string"
    )
    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_corrupt_record"}

    def describe_field(parsed: Column) -> Column:
        items = parsed["items"]
        start_matches, end_matches = (
            get(items, index)["_seal"] == sentinel for index in (0, 2)
        )
        is_valid = parsed["_corrupt_record"].isNull() & start_matches & end_matches
        is_object = coalesce(is_valid, lit(False))
        value = when(is_object, get(items, 1)[name])
        dtype = schema_of_variant(value)
        return struct(
            is_object.alias("is_object"),
            coalesce(dtype != "VOID", lit(False)).alias("is_present"),
            when(
                dtype.rlike("^(BIGINT|DECIMAL|DOUBLE)"),
                finite_or_null(value.try_cast("double")),
            ).alias("number"),
            when(dtype == "STRING", value.try_cast("string")).alias("string"),
        )

    return let(
        when(text.rlike(r"\A[ \t\r\n]*+\{"), from_json(wrapped, schema, options)),
        describe_field,
    )


def leaves_by_parent(text: Column) -> Column:
    """Return all scalar values in a JSON text as (`path`, `text`) structs, grouped by parent object or array.

    Paths look like `data.rates[].mid`, so the items of an array share one path. Invalid JSON yields no values.
    """

    def get_children(node: Column) -> Column:
        def make_node(path: Column, value: Column) -> Column:
            return struct(path.alias("path"), value.alias("value"))

        entries = map_entries(node["value"].try_cast("map<string,variant>"))
        items = node["value"].try_cast("array<variant>")
        item_path = concat_ws("", node["path"], lit("[]"))
        return coalesce(
            transform(
                entries,
                lambda entry: make_node(
                    concat_ws(".", node["path"], entry["key"]), entry["value"]
                ),
            ),
            transform(items, lambda item: make_node(item_path, item)),
        )

    def to_leaf(node: Column) -> Column:
        value = node["value"]
        dtype = schema_of_variant(node["value"])
        number_text = when(
            dtype.rlike("^(DECIMAL|DOUBLE)"), value.try_cast("double").cast("string")
        )
        leaf = struct(
            node["path"].alias("path"),
            number_text.otherwise(value.try_cast("string")).alias("text"),
        )
        return when(~dtype.rlike("^(OBJECT|ARRAY)"), leaf)

    def traverse_level(state: Column, _: Column) -> Column:
        def build_next_state(child_groups: Column) -> Column:
            leaves = transform(
                child_groups,
                lambda children: array_compact(transform(children, to_leaf)),
            )
            return struct(
                flatten(child_groups).alias("nodes"),
                concat(state["found"], leaves).alias("found"),
            )

        next_state = let(
            array_compact(transform(state["nodes"], get_children)), build_next_state
        )
        return when(size(state["nodes"]) > 0, next_state).otherwise(state)

    initial_state = struct(
        array(struct(lit(None), try_parse_json(text))), array()
    ).cast(_TRAVERSAL_STATE_SCHEMA)
    # The number of opening brackets is an upper bound on the nesting depth.
    return aggregate(
        regexp_extract_all(text, lit(r"[{\[]"), 0),
        initial_state,
        traverse_level,
        lambda state: state["found"],
    )
