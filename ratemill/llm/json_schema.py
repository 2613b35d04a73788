"""Validate JSON values against JSON schemas, both as variant columns, using only built-in Spark functions.

These keywords are checked, at any depth: `type`, `enum`, `const`, `minimum`, `maximum`, `exclusiveMinimum`,
`exclusiveMaximum`, `multipleOf`, `minLength`, `maxLength`, `pattern` (Java regex syntax), `items`, `prefixItems`,
`minItems`, `maxItems`, `uniqueItems`, `required`, `properties`, `additionalProperties`, `minProperties`,
`maxProperties`, `allOf`, `anyOf`, `oneOf`, `not`, and `$ref` with a JSON pointer into the same schema.

Any other non-annotation keyword is reported as `unchecked_keyword`. So is a keyword that cannot be evaluated, such as
an invalid pattern or an unresolvable or circular reference.
"""

from collections.abc import Callable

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
    coalesce,
    concat,
    concat_ws,
    flatten,
    format_string,
    get,
    length,
    lit,
    lower,
    map_entries,
    map_keys,
    regexp_count,
    regexp_extract,
    regexp_like,
    replace,
    schema_of_variant,
    sequence,
    size,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_mod,
    try_parse_json,
    try_reflect,
    try_url_decode,
    try_variant_get,
    when,
    xxhash64,
)

from ratemill.functions.expressions import let

_OBJECT_TYPE = "map<string,variant>"
_ARRAY_TYPE = "array<variant>"

# `branch` identifies the combinator alternative that a node belongs to, and is empty outside any combinator. `refs`
# holds the references followed since the last descent into a child value, for cycle detection.
_NODES_SCHEMA = "array<struct<path:string,value:variant,schema:variant,branch:string,refs:array<string>>>"
_VIOLATIONS_SCHEMA = "array<struct<branch:string,text:string>>"
_COMBINATORS_SCHEMA = (
    "array<struct<branch:string,path:string,keyword:string,alternatives:array<string>>>"
)

_COMBINATOR_KEYWORDS = ("anyOf", "oneOf", "not")
_BASIC_KEYWORDS = (
    "type",
    "enum",
    "minimum",
    "maximum",
    "required",
    "properties",
    "additionalProperties",
)
_ANNOTATION_KEYWORDS = (
    *("$anchor", "$comment", "$defs", "$schema", "definitions"),
    *(
        "default",
        "deprecated",
        "description",
        "examples",
        "readOnly",
        "title",
        "writeOnly",
    ),
)


def parse_strict_json(text: Column | str) -> Column:
    """Parse `text` as a variant, returning null unless the entire text is a single valid JSON value."""
    # Spark ignores trailing content after the first value. The sentinel is parsed only if there is none.
    sentinel = xxhash64(text).cast("string")
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return let(
        wrapped.try_cast("array<variant>"),
        lambda pair: when(get(pair, 1).cast("string") == sentinel, pair[0]),
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return an array of messages such as `$.filter.limit: maximum`, each with a JSON path and the violated keyword."""

    def validate_level(state: Column, level: Column) -> Column:
        def flat_map_nodes(func: Callable[[Column, Column], Column]) -> Column:
            return flatten(
                transform(
                    state.nodes,
                    lambda node, idx: func(node, concat_ws(".", level, idx)),
                )
            )

        return struct(
            flat_map_nodes(
                lambda node, name: concat(
                    _get_child_nodes(node), _expand_subschemas(node, name, schema)
                )
            ).alias("nodes"),
            concat(
                state.found,
                flat_map_nodes(lambda node, _: _validate_node(node, schema)),
            ).alias("found"),
            concat(flat_map_nodes(_get_combinators), state.choices).alias("choices"),
        )

    def finalize(state: Column) -> Column:
        violations = aggregate(state.choices, state.found, _resolve_combinator)
        return array_distinct(
            F.filter(violations, lambda violation: violation.branch == "")["text"]
        )

    root = array(struct(lit("$"), value, schema, lit(""), array()))
    initial_state = struct(root, array(), array()).cast(
        f"struct<nodes:{_NODES_SCHEMA},found:{_VIOLATIONS_SCHEMA},choices:{_COMBINATORS_SCHEMA}>"
    )
    # The number of opening braces bounds the schema depth. References may re-traverse it at each level of the value.
    max_depth = regexp_count(to_json(schema), lit(r"\{"))
    max_passes = when(
        to_json(schema).contains('"$ref"'),
        regexp_count(to_json(value), lit(r"[\[{]")) + 1,
    )
    levels = sequence(lit(0), (max_depth + 1) * max_passes.otherwise(1))
    return aggregate(
        levels,
        initial_state,
        lambda state, level: when(
            size(state.nodes) > 0, validate_level(state, level)
        ).otherwise(state),
        finalize,
    )


def _validate_node(node: Column, root: Column) -> Column:
    def check_keyword(entry: Column) -> Column:
        violation = struct(
            node.branch.alias("branch"),
            concat_ws(": ", node.path, entry.key).alias("text"),
        )
        message = concat(node.path, lit(": unchecked_keyword "), entry.key)
        unchecked = struct(lit("").alias("branch"), message.alias("text"))
        return let(
            _violates_keyword(node, entry, root),
            lambda violated: when(violated.isNull(), unchecked).when(
                violated, violation
            ),
        )

    basic_violations = transform(
        _find_basic_violations(node), lambda message: struct(node.branch, message)
    ).cast(_VIOLATIONS_SCHEMA)
    other_keywords = F.filter(
        _get_keywords(node),
        lambda entry: ~entry.key.isin(*_BASIC_KEYWORDS, *_ANNOTATION_KEYWORDS),
    )
    return concat(
        basic_violations, array_compact(transform(other_keywords, check_keyword))
    )


def _violates_keyword(node: Column, entry: Column, root: Column) -> Column:
    """Return whether the value violates a keyword, ignoring its subschemas, or null if it cannot be evaluated."""
    value, rule = node["value"], entry["value"]
    number = value.try_cast("double")
    text = value.try_cast("string")
    elements = value.try_cast(_ARRAY_TYPE)
    limit = to_json(rule).try_cast("double")
    rule_text = rule.try_cast("string")
    n_properties = size(value.try_cast(_OBJECT_TYPE))
    n_distinct = size(
        array_distinct(transform(elements, lambda element: to_json(element)))
    )
    is_valid_regex = try_reflect(
        lit("java.util.regex.Pattern"), lit("compile"), rule_text
    ).isNotNull()
    checks_by_type = {
        ("integer", "number"): {
            "exclusiveMinimum": number <= limit,
            "exclusiveMaximum": number >= limit,
            "multipleOf": try_mod(_try_cast_decimal(value), _try_cast_decimal(rule))
            != 0,
        },
        ("string",): {
            "minLength": length(text) < limit,
            "maxLength": length(text) > limit,
            "pattern": when(is_valid_regex, ~regexp_like(text, rule_text)),
        },
        ("array",): {
            "minItems": size(elements) < limit,
            "maxItems": size(elements) > limit,
            "uniqueItems": rule.try_cast("boolean") & (n_distinct < size(elements)),
        },
        ("object",): {
            "minProperties": n_properties < limit,
            "maxProperties": n_properties > limit,
        },
    }
    result = (
        when(
            entry.key.isin("items", "not"),
            when(_json_type(rule).isin("object", "boolean"), False),
        )
        .when(
            entry.key.isin("prefixItems", "allOf", "anyOf", "oneOf"),
            when(_json_type(rule) == "array", False),
        )
        .when(
            entry.key == "$ref", when(_target(node, rule_text, root).isNotNull(), False)
        )
        .when(
            entry.key == "$id",
            when(rule_text == _get_keyword_value(root, "$id", "string"), False),
        )
        .when(entry.key == "const", to_json(value) != to_json(rule))
    )
    for json_types, checks in checks_by_type.items():
        applies = _json_type(value).isin(*json_types)
        for keyword, violated in checks.items():
            result = result.when(entry.key == keyword, applies & violated)
    return result


def _find_basic_violations(node: Column) -> Column:
    value, schema = node["value"], node["schema"]
    value_type = _json_type(value)
    types = coalesce(
        _get_keyword_value(schema, "type", "array<string>"),
        array(_get_keyword_value(schema, "type", "string")),
    )
    type_matches = array_contains(types, value_type) | (
        (value_type == "integer") & array_contains(types, "number")
    )
    enum_values = transform(
        _get_keyword_value(schema, "enum", "array<variant>"),
        lambda choice: to_json(choice),
    )
    number = when(value_type.isin("integer", "number"), value.try_cast("double"))
    checks = {
        "unexpected": when(
            schema_of_variant(schema) == "BOOLEAN", ~schema.try_cast("boolean")
        ),
        "type": ~type_matches,
        "enum": ~array_contains(enum_values, to_json(value)),
        "minimum": number < _get_keyword_value(schema, "minimum", "double"),
        "maximum": number > _get_keyword_value(schema, "maximum", "double"),
    }
    violations = array(
        *(
            when(violated, concat(node.path, lit(f": {keyword}")))
            for keyword, violated in checks.items()
        )
    )
    missing_keys = array_except(
        _get_keyword_value(schema, "required", "array<string>"),
        map_keys(value.try_cast(_OBJECT_TYPE)),
    )
    required_violations = transform(
        missing_keys, lambda key: concat(node.path, lit("."), key, lit(": required"))
    )
    return array_compact(concat(violations, coalesce(required_violations, array())))


def _get_child_nodes(node: Column) -> Column:
    value, schema = node["value"], node["schema"]

    def build_property_node(entry: Column) -> Column:
        property_schema = try_element_at(
            _get_keyword_value(schema, "properties", _OBJECT_TYPE), entry.key
        )
        subschema = coalesce(
            property_schema,
            _get_keyword_value(schema, "additionalProperties", "variant"),
        )
        return struct(
            concat(node.path, lit("."), entry.key),
            entry["value"],
            subschema,
            node.branch,
            array(),
        )

    def build_item_node(element: Column, idx: Column) -> Column:
        subschema = coalesce(
            get(_get_keyword_value(schema, "prefixItems", _ARRAY_TYPE), idx),
            _get_keyword_value(schema, "items", "variant"),
        )
        return struct(
            format_string("%s[%d]", node.path, idx),
            element,
            subschema,
            node.branch,
            array(),
        )

    property_nodes = transform(
        map_entries(value.try_cast(_OBJECT_TYPE)), build_property_node
    )
    item_nodes = transform(value.try_cast("array<variant>"), build_item_node)
    children = coalesce(
        *(nodes.cast(_NODES_SCHEMA) for nodes in (property_nodes, item_nodes, array()))
    )
    return F.filter(children, lambda child: child["schema"].isNotNull())


def _expand_subschemas(node: Column, name: Column, root: Column) -> Column:
    """Return nodes that validate the same value against each `$ref`, `allOf`, `anyOf`, `oneOf` and `not` subschema."""

    def expand_keyword(entry: Column) -> Column:
        pointer = when(entry.key == "$ref", entry["value"].try_cast("string"))
        subschemas = when(
            entry.key == "$ref", array(_target(node, pointer, root))
        ).otherwise(_keyword_values(entry))
        refs = array_compact(array_append(node.refs, pointer))

        def build_node(subschema: Column, idx: Column) -> Column:
            branch = when(
                entry.key.isin(*_COMBINATOR_KEYWORDS), _branch_id(name, entry, idx)
            ).otherwise(node.branch)
            return struct(node.path, node["value"], subschema, branch, refs)

        return transform(
            F.filter(subschemas, lambda subschema: subschema.isNotNull()), build_node
        ).cast(_NODES_SCHEMA)

    applicators = F.filter(
        _get_keywords(node),
        lambda entry: entry.key.isin("$ref", "allOf", *_COMBINATOR_KEYWORDS),
    )
    return flatten(transform(applicators, expand_keyword))


def _get_combinators(node: Column, name: Column) -> Column:
    def build_combinator(entry: Column) -> Column:
        alternatives = transform(
            _keyword_values(entry), lambda _, idx: _branch_id(name, entry, idx)
        )
        return struct(node.branch, node.path, entry.key, alternatives)

    return transform(
        F.filter(
            _get_keywords(node), lambda entry: entry.key.isin(*_COMBINATOR_KEYWORDS)
        ),
        build_combinator,
    ).cast(_COMBINATORS_SCHEMA)


def _resolve_combinator(found: Column, choice: Column) -> Column:
    """Append a violation if the wrong number of alternatives is valid. Nested combinators must be resolved first."""
    n_valid = size(array_except(choice.alternatives, found["branch"]))
    is_satisfied = (
        when(choice.keyword == "anyOf", n_valid > 0)
        .when(choice.keyword == "not", n_valid == 0)
        .otherwise(n_valid == 1)
    )
    violation = array(
        struct(choice.branch, concat_ws(": ", choice.path, choice.keyword))
    ).cast(_VIOLATIONS_SCHEMA)
    return when(is_satisfied, found).otherwise(concat(found, violation))


def _target(node: Column, pointer: Column, root: Column) -> Column:
    """Resolve a `$ref` pointer against the root schema. Return null if it is unresolvable or circular."""

    def resolve_token(schema: Column, token: Column) -> Column:
        key = replace(replace(token, lit("~1"), lit("/")), lit("~0"), lit("~"))
        member = try_element_at(schema.try_cast(_OBJECT_TYPE), key)
        return coalesce(member, get(schema.try_cast(_ARRAY_TYPE), key.try_cast("int")))

    tokens = split(try_url_decode(replace(pointer, lit("+"), lit("%2B"))), "/")
    target = aggregate(F.filter(tokens, lambda _, idx: idx > 0), root, resolve_token)
    return when(pointer.rlike("^#(/|$)") & ~array_contains(node.refs, pointer), target)


def _get_keywords(node: Column) -> Column:
    return coalesce(map_entries(node["schema"].try_cast(_OBJECT_TYPE)), array())


def _keyword_values(entry: Column) -> Column:
    return coalesce(entry["value"].try_cast(_ARRAY_TYPE), array(entry["value"]))


def _branch_id(name: Column, entry: Column, idx: Column) -> Column:
    return concat_ws(".", name, entry.key, idx)


def _try_cast_decimal(value: Column) -> Column:
    """Cast to decimal(38,18), returning null if the number does not fit."""
    as_decimal = value.try_cast("decimal(38,18)")
    return when(as_decimal.cast("double") == value.try_cast("double"), as_decimal)


def _json_type(value: Column) -> Column:
    type_name = lower(regexp_extract(schema_of_variant(value), "^[A-Z]+", 0))
    return (
        when(type_name.isin("object", "array", "string", "boolean"), type_name)
        .when(type_name == "void", "null")
        .when(value.try_cast("double") % 1 == 0, "integer")
        .otherwise("number")
    )


def _get_keyword_value(schema: Column, keyword: str, data_type: str) -> Column:
    return try_variant_get(schema, f"$.{keyword}", data_type)
