"""Convert conversation logs with tool use into canonical JSON training records.

Calls and results are hash-joined on call id, calls are ordered after their dependencies, and arguments are
validated against the tool schemas. Invalid data is not dropped: problems are reported alongside the record
for the caller to filter on. Non-tool turns are shuffled once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.json_schema import find_schema_violations
from loanloom.operators.dedup import first_per_key, flag_first_per_key
from loanloom.operators.frames import union_all_by_name
from loanloom.operators.joins import join_null_safe
from loanloom.operators.ordering import with_running_totals
from loanloom.sources.workspace import materialize

CALL, RESULT = "tool_call", "tool_result"

_MESSAGE_ORDER_COLUMNS = ["conv_id", "turn", "depth"]


def _call_join_key(id_column: str) -> Column:
    """Build a join key that scopes a call id to its conversation. As a struct, it also matches on null ``conv_id``."""
    return F.struct("conv_id", F.col(id_column).alias("call_id"))


def _collect_flags(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def _to_canonical_json(**fields: Column) -> Column:
    """Serialize ``fields`` as a compact JSON object with sorted keys. Variants already keep their keys sorted."""
    return F.to_json(
        F.struct(*[fields[name].alias(name) for name in sorted(fields)]),
        {"ignoreNullFields": "false"},
    )


def _get_body_field(name: str, data_type: str = "string") -> Column:
    return F.try_variant_get("body", f"$.{name}", data_type)


def _parse_tool_events(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Return each distinct call and result as ``json``, with its ``problems`` and an ``is_first`` flag per id."""
    schemas = first_per_key(tools, ["name"], ["parameters"]).withColumn(
        "is_known", F.lit(True)
    )
    is_call = F.col("role") == CALL
    arguments = F.col("arguments")
    common_fields = {"id": F.col("call_id"), "role": F.col("role")}
    call_json = _to_canonical_json(
        **common_fields,
        name=F.col("name"),
        arguments=F.coalesce(arguments, _get_body_field("arguments", "variant")),
    )
    call_problems = F.concat(
        _collect_flags(
            unknown_tool=F.isnull("is_known"), malformed_arguments=arguments.isNull()
        ),
        F.when(
            arguments.isNotNull(),
            find_schema_violations(arguments, F.col("parameters")),
        ).otherwise(F.array()),
    )
    events = (
        turns.withColumn("name", _get_body_field("name"))
        .withColumn(
            "arguments",
            F.try_parse_json(F.coalesce(_get_body_field("arguments"), F.lit("{}"))),
        )
        .join(materialize(schemas, "tool-schemas"), "name", "left")
        .select(
            _call_join_key("call_id").alias("link"),
            "turn",
            "role",
            F.when(is_call, call_json)
            .otherwise(
                _to_canonical_json(
                    **common_fields, content=_get_body_field("content", "variant")
                )
            )
            .alias("json"),
            F.when(is_call, call_problems).otherwise(F.array()).alias("problems"),
            F.array_compact(_get_body_field("depends_on", "array<string>")).alias(
                "depends_on"
            ),
        )
    )
    return flag_first_per_key(
        events.distinct(), ["link", "role"], ["turn", "json", "depends_on"], "is_first"
    )


def _call_position(turn: Column, chain: Column, is_cyclic: bool = False) -> Column:
    """Build an ascending sort key for a call from its ``turn`` and the ``chain`` of calls before it in that turn."""
    return F.struct(
        F.lit(is_cyclic).alias("is_cyclic"),
        turn.alias("turn"),
        F.size(chain).alias("depth"),
        chain.alias("chain"),
    )


def _resolve_call_dependencies(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the position (``place``) of each call deferred by a dependency. Positions sort in topological order.

    Each iteration propagates only the changed positions along the edges, so an already ordered log takes one
    iteration regardless of chain length. A call that appears in its own dependency chain is cyclic and gets the
    maximum position, as do its dependents.
    """
    empty_chain = F.array().cast("array<string>")
    call_id = F.col("link.call_id")
    upstream = F.col("ahead")
    logged_position = _call_position(F.col("turn"), empty_chain)
    cyclic_position = _call_position(F.lit(None).cast("bigint"), empty_chain, True)
    next_position = _call_position(
        upstream["turn"], F.array_append(upstream["chain"], F.col("needs.call_id"))
    )
    new_position = F.when(
        upstream["is_cyclic"] | F.array_contains(next_position["chain"], call_id),
        cyclic_position,
    ).otherwise(next_position)

    changed = calls.select("link", logged_position.alias("place"))
    previous = []
    while True:
        updates = edges.join(changed.toDF("needs", "ahead"), "needs").filter(
            new_position > logged_position
        )
        positions = union_all_by_name(
            [
                updates.select(
                    "link", new_position.alias("place"), F.lit(None).alias("before")
                ),
                *previous,
            ]
        )
        latest = positions.groupBy("link").agg(
            F.max("place").alias("place"), F.max("before").alias("before")
        )
        latest = materialize(latest, "call-places")
        changed = latest.filter("NOT place <=> before").select("link", "place")
        if changed.isEmpty():
            return latest.select("link", "place")
        previous = [latest.withColumn("before", F.col("place"))]


def _link_calls_to_results(events: DataFrame) -> DataFrame:
    """Join the first call and the first result for each call id, and give both the position of the call."""
    calls, results = (
        events.filter(F.col("is_first") & (F.col("role") == role))
        for role in (CALL, RESULT)
    )
    dependencies = calls.select(
        "link", "link.conv_id", "turn", F.explode("depends_on").alias("needed")
    )
    edges = dependencies.select("link", "turn", _call_join_key("needed").alias("needs"))
    dangling_counts = (
        edges.join(calls.select(F.col("link").alias("needs")), "needs", "left_anti")
        .groupBy("link")
        .count()
    )

    responses = results.select(
        "link", F.col("turn").alias("answered"), F.col("json").alias("answer")
    )
    has_call = F.isnotnull("json")
    is_deferred = ~F.col("place.is_cyclic")
    turn = (
        F.when(is_deferred, F.col("place.turn"))
        .when(has_call, F.col("turn"))
        .otherwise(F.col("answered"))
    )
    link_problems = _collect_flags(
        unanswered_call=F.isnull("answer"),
        orphan_result=~has_call,
        cyclic_dependency=F.col("place.is_cyclic"),
        unknown_dependency=F.isnotnull("count"),
    )
    return (
        calls.join(_resolve_call_dependencies(calls, edges), "link", "left")
        .join(dangling_counts, "link", "left")
        .join(responses.hint("shuffle_hash"), "link", "full")
        .select(
            "link.*",
            turn.alias("turn"),
            F.zeroifnull("place.depth").alias("depth"),
            F.concat(F.coalesce("problems", F.array()), link_problems).alias(
                "problems"
            ),
            F.posexplode(F.array("json", "answer")).alias("step", "message"),
        )
        .filter(F.isnotnull("message"))
    )


def _build_messages(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """Convert each turn to a JSON ``message`` with its sort columns. ``step`` is 0 for calls and 1 for results."""
    is_tool_turn = F.col("role").isin(CALL, RESULT)
    parsed_turns = (
        turns.select("conv_id", F.col("turn").cast("bigint"), "role", "text")
        .withColumn("body", F.when(is_tool_turn, F.try_parse_json("text")))
        .withColumn("call_id", _get_body_field("id"))
    )
    events = materialize(
        _parse_tool_events(parsed_turns.filter(F.isnotnull("call_id")), tools),
        "tool-events",
    )
    text_messages = parsed_turns.filter(F.isnull("call_id")).withColumns(
        {
            "step": F.lit(None),
            "problems": _collect_flags(malformed_tool_turn=is_tool_turn),
            "message": _to_canonical_json(role=F.col("role"), content=F.col("text")),
        }
    )
    duplicate_events = events.filter("NOT is_first").select(
        "link.*",
        "turn",
        (F.col("role") == RESULT).cast("int").alias("step"),
        F.array_append("problems", "duplicate_id").alias("problems"),
        F.col("json").alias("message"),
    )
    linked_events = materialize(_link_calls_to_results(events), "linked-calls")
    unlinked_dfs = [
        df.withColumn("depth", F.lit(0)).select(*linked_events.columns)
        for df in (text_messages, duplicate_events)
    ]
    return union_all_by_name([linked_events, *unlinked_dfs])


def _assign_conversation_parts(messages: DataFrame, max_messages: int) -> DataFrame:
    """Assign each message to a ``part`` of its conversation, using only message counts.

    Messages with the same turn and depth are hash-distributed over the range of positions they occupy.
    """
    counts = messages.groupBy(*_MESSAGE_ORDER_COLUMNS).agg(F.count("*").alias("n"))
    long_conversations = with_running_totals(
        counts, _MESSAGE_ORDER_COLUMNS[1:], ["n"], ["conv_id"]
    ).filter(F.col("n_total") > max_messages)
    position = F.col("n_before") + F.pmod(
        F.xxhash64(F.coalesce("call_id", "message")), "n"
    )
    with_offsets = join_null_safe(
        messages,
        materialize(long_conversations, "long-conversations"),
        _MESSAGE_ORDER_COLUMNS,
        "left",
    )
    return with_offsets.withColumn(
        "part", F.zeroifnull(F.floor(position / max_messages))
    )


def format_conversations(
    turns: DataFrame, tools: DataFrame, max_messages: int = 1000
) -> DataFrame:
    """Return ``n_messages``, ``n_calls``, sorted ``problems`` and the ``json`` record per ``conv_id`` and ``part``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The text of a ``tool_call`` is a JSON object with
    ``id``, ``name``, ``arguments`` (an object or a JSON-encoded string) and optionally ``depends_on``, a list of
    ids. The text of a ``tool_result`` has ``id`` and ``content``. ``tools`` has a ``name`` and a JSON Schema in
    ``parameters``. A null schema accepts anything; if a name has several schemas, the first in sort order is used.

    Messages are ordered by turn, nulls first, with ties broken by call id and then content. However, a call is
    moved after its dependencies, and a result directly follows its call. Identical rows are deduplicated, a null
    role or text stays null, and rows with a null conversation id form one conversation. A conversation with more
    than ``max_messages`` rows is split into ordered parts of about that size, never between a call and its result.

    ``problems`` lists schema violations such as ``$.limit: too large``, as well as ``malformed_tool_turn`` (kept as
    text), ``malformed_arguments``, ``unknown_tool``, ``unanswered_call``, ``orphan_result``, ``duplicate_id``
    (the earliest is linked), ``unknown_dependency`` and ``cyclic_dependency`` (such calls keep their turns).
    """
    sorted_messages = F.sort_array(
        F.collect_set(
            F.struct("turn", "depth", "call_id", "step", "message", "problems")
        )
    )
    return (
        _assign_conversation_parts(_build_messages(turns, tools), max_messages)
        .groupBy("conv_id", "part")
        .agg(sorted_messages.alias("messages"))
        .select(
            "conv_id",
            "part",
            F.size("messages").alias("n_messages"),
            F.size(F.filter("messages.step", lambda step: step == 0)).alias("n_calls"),
            F.sort_array(F.array_distinct(F.flatten("messages.problems"))).alias(
                "problems"
            ),
            F.concat(
                F.lit('{"messages":['),
                F.array_join("messages.message", ","),
                F.lit("]}"),
            ).alias("json"),
        )
    )
