"""Checking JSON values against JSON Schemas that are themselves column values, with built-in functions only.

Types, choices, bounds on numbers and lengths, ``uniqueItems``, ``required``, ``properties``,
``additionalProperties``, ``prefixItems``, ``items`` and ``allOf`` are checked at any depth. A value that meets
any other keyword that could rule it out is reported as not checked, so that it never passes for valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.llm.text import let

_NODE_ARRAY_TYPE = "array<struct<path string, value variant, schema variant>>"
# The keywords of JSON Schema that can rule a value out, and are not checked here.
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef $ref additionalItems anyOf contains dependencies dependentRequired dependentSchemas if not oneOf "
    "pattern patternProperties propertyNames unevaluatedItems unevaluatedProperties"
).split()
_FLOAT_TOLERANCE = 1e-15


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _get_schema_keyword(node: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(node["schema"], f"$.{name}", kind)


def _get_object_members(node: Column) -> Column:
    return F.try_variant_get(node["value"], "$", "map<string, variant>")


def _get_array_elements(node: Column) -> Column:
    return F.try_variant_get(node["value"], "$", "array<variant>")


def _array_or_empty(elements: Column) -> Column:
    return F.coalesce(elements, F.array())


def _infer_json_type(json: Column) -> Column:
    by_first_character = {
        "{": "object",
        "[": "array",
        '"': "string",
        "t": "boolean",
        "f": "boolean",
        "n": "null",
    }
    types = F.create_map(
        *[F.lit(part) for entry in by_first_character.items() for part in entry]
    )
    return F.coalesce(types[F.left(json, F.lit(1))], F.lit("number"))


def _validate_node(node: Column, json: Column) -> Column:
    kind = _infer_json_type(json)
    number = json.try_cast("double")
    allowed = F.coalesce(
        _get_schema_keyword(node, "type", "array<string>"),
        F.array(_get_schema_keyword(node, "type", "string")),
    )
    is_whole = F.coalesce(number % 1 == 0, F.lit(False))
    has_allowed_type = F.array_contains(allowed, kind) | (
        is_whole & F.array_contains(allowed, "integer")
    )
    choices = F.transform(
        _get_schema_keyword(node, "enum", "array<variant>"),
        lambda choice: F.to_json(choice),
    )
    quotient = F.try_divide(number, _get_schema_keyword(node, "multipleOf", "double"))
    distinct = F.array_distinct(
        F.transform(_get_array_elements(node), lambda element: F.to_json(element))
    )
    sizes = {
        "Length": F.when(kind == "string", F.length(node["value"].cast("string"))),
        "Items": F.array_size(_get_array_elements(node)),
        "Properties": F.array_size(F.map_keys(_get_object_members(node))),
    }

    def bound(name: str) -> Column:
        return F.to_json(_get_schema_keyword(node, name, "variant")).try_cast("double")

    broken = {
        "not allowed": F.to_json(node["schema"]) == "false",
        "wrong type": ~has_allowed_type,
        "not among the choices": ~F.array_contains(choices, json),
        "not the constant": F.to_json(_get_schema_keyword(node, "const", "variant"))
        != json,
        "too small": (bound("minimum") > number)
        | (bound("exclusiveMinimum") >= number),
        "too large": (bound("maximum") < number)
        | (bound("exclusiveMaximum") <= number),
        "not a multiple": F.abs(quotient - F.rint(quotient))
        > _FLOAT_TOLERANCE * F.abs(quotient),
        "too short": F.greatest(
            *[bound(f"min{what}") > size for what, size in sizes.items()]
        ),
        "too long": F.greatest(
            *[bound(f"max{what}") < size for what, size in sizes.items()]
        ),
        "not unique": _get_schema_keyword(node, "uniqueItems", "boolean")
        & (F.array_size(distinct) < sizes["Items"]),
    }
    found = F.array(
        *[
            F.when(is_so, F.concat(node["path"], F.lit(f": {what}")))
            for what, is_so in broken.items()
        ]
    )
    absent = F.array_except(
        _get_schema_keyword(node, "required", "array<string>"),
        F.map_keys(_get_object_members(node)),
    )
    missing = F.transform(
        absent, lambda name: F.format_string("%s.%s: missing", node["path"], name)
    )
    keywords = F.map_keys(
        F.try_variant_get(node["schema"], "$", "map<string, variant>")
    )
    skipped = F.filter(keywords, lambda name: name.isin(_UNSUPPORTED_KEYWORDS))
    unchecked = F.transform(
        skipped, lambda name: F.format_string("%s: %s not checked", node["path"], name)
    )
    return F.concat(
        F.filter(found, lambda violation: violation.isNotNull()),
        _array_or_empty(missing),
        _array_or_empty(unchecked),
    )


def _get_child_nodes(node: Column) -> Column:
    """The members and elements of the node's value that have a schema, and the value with each of ``allOf``."""
    declared = _get_schema_keyword(node, "properties", "map<string, variant>")
    others = _get_schema_keyword(node, "additionalProperties", "variant")
    items = _get_schema_keyword(node, "items", "variant")

    def member(entry: Column) -> Column:
        path = F.concat_ws(".", node["path"], entry["key"])
        return _make_node(
            path, entry["value"], F.coalesce(declared[entry["key"]], others)
        )

    def element(value: Column, index: Column) -> Column:
        own = F.get(_get_schema_keyword(node, "prefixItems", "array<variant>"), index)
        return _make_node(
            F.format_string("%s[%d]", node["path"], index),
            value,
            F.coalesce(own, items),
        )

    members = F.transform(F.map_entries(_get_object_members(node)), member)
    inner = F.filter(
        F.coalesce(members, F.transform(_get_array_elements(node), element)),
        lambda own: own["schema"].isNotNull(),
    )
    again = F.transform(
        _get_schema_keyword(node, "allOf", "array<variant>"),
        lambda own: _make_node(node["path"], node["value"], own),
    )
    return F.concat(_array_or_empty(inner), _array_or_empty(again))


def find_schema_violations(value: Column, schema: Column) -> Column:
    """What the variant ``value`` breaks of the JSON text ``schema``, as strings such as ``$.limit: too large``.

    The value is walked level by level. A schema has no more levels below its root than opening braces.
    """

    def check(node: Column) -> Column:
        return let(F.to_json(node["value"]), lambda json: _validate_node(node, json))

    def descend(state: Column, _: Column) -> Column:
        own = F.transform(state["nodes"], check)
        below = F.flatten(F.transform(state["nodes"], _get_child_nodes))
        return F.struct(
            below.alias("nodes"),
            F.concat(state["found"], F.flatten(own)).alias("found"),
        )

    root = F.array(_make_node(F.lit("$"), value, F.try_parse_json(schema)))
    start = F.struct(root, F.array()).cast(
        f"struct<nodes {_NODE_ARRAY_TYPE}, found array<string>>"
    )
    levels = F.sequence(F.lit(0), F.zeroifnull(F.regexp_count(schema, F.lit(r"\{"))))
    return F.aggregate(levels, start, descend, lambda state: state["found"])
