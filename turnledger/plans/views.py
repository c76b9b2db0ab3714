"""Spark SQL for the analytic views and the intermediate views they depend on.

A catalog view must be SQL text, so each view is defined once here and shared by the catalog
(``plans.catalog``) and the DataFrame API (``plans.telemetry``). A placeholder in braces refers to another
view, ``pricing``, or ``events`` (the event log with the view's declared JSON fields extracted).
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from string import Formatter

from turnledger.functions import events as ev
from turnledger.functions.clock import millis_between_sql, time_bucket_sql
from turnledger.functions.events import TURN, USAGE_FIELDS, call_cost_sql, is_type_sql
from turnledger.operators.joins import skew_join_condition_sql


@dataclass(frozen=True)
class View:
    sql: str
    fields: tuple[str, ...] = ()

    @property
    def inputs(self) -> set[str]:
        return {name for _, name, _, _ in Formatter().parse(self.sql) if name}


CALLS = View(
    f"""
    SELECT event_time, session_id, invocation_id, user_id, agent, model,
           prompt_tokens, completion_tokens, total_tokens, {call_cost_sql()} AS cost_usd
    FROM {{events}} LEFT JOIN {{pricing}} ON model = model_version
    WHERE {is_type_sql(ev.LLM_RESPONSE)}
    """,
    USAGE_FIELDS,
)

USER_MESSAGES = View(
    f"""
    SELECT event_time, session_id, invocation_id, user_id, text_summary
    FROM {{events}} WHERE {is_type_sql(ev.USER_MESSAGE)}
    """,
    ("text_summary",),
)

_IS_CALL = is_type_sql(ev.LLM_RESPONSE)

# Each event's contribution to its turn and session metrics. Within a billed model, these columns roll up
# with min, max or sum, so the summaries give the same result on raw events and stored partial aggregates.
ACTIVITY = View(
    f"""
    SELECT session_id, invocation_id, user_id, event_time AS first_at, event_time AS last_at, ttft_ms,
           IF({is_type_sql(ev.USER_MESSAGE)}, 1, 0) AS messages,
           IF({is_type_sql(ev.LLM_REQUEST)}, 1, 0) AS requests,
           IF({is_type_sql(ev.TOOL_COMPLETED)}, 1, 0) AS tool_calls,
           IF(status = 'ERROR', 1, 0) AS errors,
           IF({_IS_CALL}, total_ms, 0) AS llm_ms,
           IF({is_type_sql(ev.TOOL_COMPLETED)}, total_ms, 0) AS tool_ms,
           IF({_IS_CALL}, total_tokens, NULL) AS call_tokens,
           IF({_IS_CALL}, prompt_tokens, NULL) AS call_prompt_tokens,
           IF({_IS_CALL}, completion_tokens, NULL) AS call_completion_tokens,
           IF({_IS_CALL}, model, NULL) AS billed_model,
           IF({_IS_CALL} AND completion_tokens IS NOT NULL, double(prompt_tokens), NULL) AS billed_input,
           IF({_IS_CALL} AND prompt_tokens IS NOT NULL, double(completion_tokens), NULL) AS billed_output
    FROM {{events}}
    """,
    ("total_ms", "ttft_ms", *USAGE_FIELDS),
)

# GROUP BY tells Spark the join key is unique, so queries that omit cost skip the join and its JSON parsing.
PRICED_ACTIVITY = View("""
    SELECT *, billed_input * nvl(input_price, 0) + billed_output * nvl(output_price, 0) AS cost_usd
    FROM {activity} LEFT JOIN (
        SELECT model_version AS billed_model, max(input_cost_per_token) AS input_price,
               max(output_cost_per_token) AS output_price
        FROM {pricing} GROUP BY model_version
    ) USING (billed_model)
    """)

# In both summaries, the window runs over rows pre-aggregated per user. Rows with a null id belong to no
# session or turn, so they are partitioned by user instead.
SESSION_SUMMARY = View(f"""
    SELECT session_id, user_id, session_start, session_end,
           {millis_between_sql("session_start", "session_end")} AS session_duration_ms,
           total_turns, human_messages, total_llm_calls, total_tools_executed, total_errors,
           sum(IF(has_id, tokens, NULL)) OVER whole AS session_total_tokens,
           sum(IF(has_id, prompt_tokens, NULL)) OVER whole AS session_prompt_tokens,
           sum(IF(has_id, completion_tokens, NULL)) OVER whole AS session_completion_tokens,
           sum(IF(has_id, cost_usd, NULL)) OVER whole AS session_total_cost_usd, max_ttft_ms
    FROM (
        SELECT session_id, user_id, session_id IS NOT NULL AS has_id, nvl2(session_id, NULL, user_id) AS apart,
               min(first_at) AS session_start, max(last_at) AS session_end,
               count(DISTINCT invocation_id) AS total_turns, sum(messages) AS human_messages,
               sum(requests) AS total_llm_calls, sum(tool_calls) AS total_tools_executed,
               sum(errors) AS total_errors, max(ttft_ms) AS max_ttft_ms,
               sum(call_tokens) AS tokens, sum(call_prompt_tokens) AS prompt_tokens,
               sum(call_completion_tokens) AS completion_tokens, sum(cost_usd) AS cost_usd
        FROM {{priced_activity}} GROUP BY session_id, user_id
    )
    WINDOW whole AS (PARTITION BY session_id, apart)
    """)

# Aggregate user queries separately: a string aggregate would force a sort-based aggregation of all events.
TURNS = View(f"""
    SELECT seen.*, user_query,
           {millis_between_sql("turn_start", "turn_end")} AS turn_duration_ms,
           IF(turn_duration_ms < total_llm_latency_ms + total_tool_latency_ms, 0,
              turn_duration_ms - total_llm_latency_ms - total_tool_latency_ms) AS turn_overhead_ms
    FROM (
        SELECT * EXCEPT (has_id, apart, own_tokens, own_cost),
               sum(IF(has_id, own_tokens, NULL)) OVER whole AS tokens,
               sum(IF(has_id, own_cost, NULL)) OVER whole AS cost
        FROM (
            SELECT session_id, invocation_id, user_id, session_id || invocation_id IS NOT NULL AS has_id,
                   nvl2(session_id || invocation_id, NULL, user_id) AS apart,
                   min(first_at) AS turn_start, max(last_at) AS turn_end,
                   sum(requests) AS llm_calls_in_turn, sum(tool_calls) AS tools_in_turn,
                   sum(errors) AS errors_in_turn,
                   sum(llm_ms) AS total_llm_latency_ms, sum(tool_ms) AS total_tool_latency_ms,
                   sum(call_tokens) AS own_tokens, sum(cost_usd) AS own_cost
            FROM {{priced_activity}} GROUP BY session_id, invocation_id, user_id
        )
        WINDOW whole AS (PARTITION BY session_id, invocation_id, apart)
    ) seen
    LEFT JOIN (
        SELECT session_id, invocation_id, min(text_summary) AS user_query
        FROM {{questions}} GROUP BY session_id, invocation_id
    ) asked ON {skew_join_condition_sql("seen", "asked", TURN)}
    """)

TURN_ORDER = ("turn_start", "invocation_id", "user_id")

_TURN_DIMENSIONS = ("invocation_id", "user_id", "user_query")
_TURN_METRICS = (
    "turn_start",
    "turn_end",
    "llm_calls_in_turn",
    "tools_in_turn",
    "errors_in_turn",
    "tokens",
    "cost",
    "total_llm_latency_ms",
    "total_tool_latency_ms",
    "turn_duration_ms",
    "turn_overhead_ms",
)

TURN_SUMMARY_COLUMNS = ("session_id", *_TURN_DIMENSIONS, "turn_index", *_TURN_METRICS)

# A view cannot sample its rows, so it numbers turns per time bucket: an offset row with a null turn_start
# seeds each bucket with the session's count of earlier turns. Jobs use ``telemetry.with_turn_index`` instead.
TURN_SUMMARY = View(f"""
    SELECT {", ".join(TURN_SUMMARY_COLUMNS)}
    FROM (
        SELECT *, sum(counted) OVER (
                   PARTITION BY session_id, slice ORDER BY {", ".join(TURN_ORDER)}
                   ROWS UNBOUNDED PRECEDING) AS turn_index
        FROM (
            SELECT session_id, {time_bucket_sql("turn_start")} AS slice, 1 AS counted,
                   {", ".join(_TURN_DIMENSIONS + _TURN_METRICS)}
            FROM {{turns}}
            UNION ALL
            SELECT session_id, slice,
                   sum(count(*)) OVER (
                       PARTITION BY session_id ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                   {", ".join("NULL" for _ in _TURN_DIMENSIONS + _TURN_METRICS)}
            FROM (SELECT session_id, {time_bucket_sql("turn_start")} AS slice FROM {{turns}})
            GROUP BY session_id, slice
        )
    )
    WHERE turn_start IS NOT NULL
    """)

# One prompt per turn, replicated for each time bucket in which the turn has a response. Adding the
# bucket to the join key spreads the calls of a skewed turn across tasks.
TURN_PROMPTS = View(
    f"""
    SELECT session_id, invocation_id, turn_prompt, explode(slices) AS slice
    FROM (
        SELECT session_id, invocation_id, min(prompt_json) AS turn_prompt,
               collect_set(IF({is_type_sql(ev.LLM_RESPONSE)}, {time_bucket_sql("event_time")}, NULL)) AS slices
        FROM {{events}} WHERE {is_type_sql(ev.LLM_REQUEST, ev.LLM_RESPONSE)}
        GROUP BY session_id, invocation_id
    )
    """,
    ("prompt_json",),
)

LLM_CALLS = View(
    f"""
    SELECT event_time, call.session_id, call.invocation_id, user_id, agent, model,
           prompt_tokens, completion_tokens, total_tokens, {call_cost_sql()} AS calculated_usd_cost,
           coalesce(turn_prompt, own_prompt_json) AS prompt, response
    FROM (
        SELECT *, coalesce(answer_text, response_json, content_json) AS response
        FROM {{events}} WHERE {is_type_sql(ev.LLM_RESPONSE)}
    ) call
    LEFT JOIN {{pricing}} ON model = model_version
    LEFT JOIN {{turn_prompts}} turn
      ON call.session_id = turn.session_id AND call.invocation_id = turn.invocation_id
     AND {time_bucket_sql("event_time")} = turn.slice
    """,
    (*USAGE_FIELDS, "own_prompt_json", "answer_text", "response_json", "content_json"),
)

_STARTS_PER_BUCKET = 256

# Turns with enough tool starts to justify salting the start/completion join across several tasks.
LOOPING_TURNS = View(f"""
    SELECT invocation_id, int(ceil(count(*) / {_STARTS_PER_BUCKET})) AS lanes
    FROM {{events}} WHERE {is_type_sql(ev.TOOL_STARTING)} AND invocation_id IS NOT NULL
    GROUP BY invocation_id HAVING count(*) > {_STARTS_PER_BUCKET}
    """)
_BUCKET_COUNT_JOIN_SQL = f"LEFT JOIN {{looping_turns}} looping ON {skew_join_condition_sql('step', 'looping', ['invocation_id'])}"

# Salted join: each chunk of identical starts gets a salt (``lane``); completions are replicated for every salt.
# The tool name passes through a generator for the reason given in ``json_fields.prevent_filter_pushdown``.
TOOL_USAGE = View(
    f"""
    SELECT event_time, session_id, invocation_id, user_id, agent, tool AS tool_name,
           status, error_message, total_ms AS latency_ms, input_args, output_result
    FROM (
        SELECT step.*, int(least(copies - bundle * {_STARTS_PER_BUCKET}, {_STARTS_PER_BUCKET})) AS bundled,
               pmod(hash(session_id, user_id, agent, input_args) + bundle, nvl(lanes, 1)) AS lane
        FROM (
            SELECT invocation_id, tool, session_id, user_id, agent, input_args, count(*) AS copies
            FROM {{events}} LATERAL VIEW explode(array(tool_name)) named AS tool
            WHERE {is_type_sql(ev.TOOL_STARTING)} GROUP BY ALL
        ) step {_BUCKET_COUNT_JOIN_SQL}
        LATERAL VIEW explode(sequence(0L, (copies - 1) DIV {_STARTS_PER_BUCKET})) bundles AS bundle
    )
    JOIN (
        SELECT step.invocation_id, tool, lane, event_time, status, error_message, total_ms, output_result
        FROM {{events}} step {_BUCKET_COUNT_JOIN_SQL}
        LATERAL VIEW posexplode(array_repeat(tool_name, nvl(lanes, 1))) spread AS lane, tool
        WHERE {is_type_sql(ev.TOOL_COMPLETED)}
    ) USING (invocation_id, tool, lane)
    LATERAL VIEW explode(array_repeat(true, bundled)) unbundled
    """,
    ("tool_name", "input_args", "output_result", "total_ms"),
)

AGENT_ROUTING = View(
    f"""
    SELECT event_time, session_id, user_id, invocation_id,
           root_agent AS orchestrator, agent AS assigned_specialist, event_type
    FROM {{events}} WHERE {is_type_sql(ev.AGENT_COMPLETED, ev.LLM_REQUEST)}
    """,
    ("root_agent",),
)

USER_INTENT = View(
    f"""
    SELECT event_time, session_id, user_id, text_summary AS raw_user_prompt, user_timezone
    FROM {{events}} WHERE {is_type_sql(ev.USER_MESSAGE)}
    """,
    ("text_summary", "user_timezone"),
)

# The latest response in a turn. Timestamp ties are broken by message, then user id.
FINAL_ANSWER_SQL = "max(struct(event_time, answer_text AS message, user_id))"

SESSION_TRANSCRIPT = View(
    f"""
    SELECT event_time, session_id, user_id, 'Human' AS speaker, user_text AS message
    FROM {{events}} WHERE {is_type_sql(ev.USER_MESSAGE)}
    UNION ALL
    SELECT max(event_time), session_id, {FINAL_ANSWER_SQL}.user_id, 'Agent', {FINAL_ANSWER_SQL}.message
    FROM {{events}} WHERE {is_type_sql(ev.LLM_RESPONSE)}
    GROUP BY session_id, invocation_id
    """,
    ("user_text", "answer_text"),
)

# Display labels for each event type in the trace.
STEP_LABELS = {
    ev.USER_MESSAGE: "👤 Human Input",
    ev.TOOL_STARTING: "🔧 Tool Starting",
    ev.TOOL_COMPLETED: "✅ Tool Execution Result",
    ev.LLM_REQUEST: "🧠 Agent Reasoning (Start)",
    ev.LLM_RESPONSE: "🗣️ Agent Output",
    ev.AGENT_STARTING: "🔀 Sub-Agent Routing",
    ev.AGENT_COMPLETED: "🏁 Sub-Agent Completed",
}
_STEP_LABEL_MAP = (
    "map("
    + ", ".join(
        f"'{event_type}', '{label}'" for event_type, label in STEP_LABELS.items()
    )
    + ")"
)
_IS_AGENT_OUTPUT = is_type_sql(ev.LLM_RESPONSE, ev.AGENT_COMPLETED)

_ACTOR_FIELDS = ("tool_name", "root_agent")
ACTOR_SQL = "coalesce(tool_name, agent, root_agent, 'System')"

STEPS = View(
    f"""
    SELECT *, {_STEP_LABEL_MAP}[event_type] AS step_type, nvl(total_ms, 0) AS duration_ms,
           IF({is_type_sql(ev.USER_MESSAGE)}, user_text, IF({_IS_AGENT_OUTPUT}, answer_text, NULL)) AS message,
           CASE
               WHEN {is_type_sql(ev.TOOL_STARTING)} THEN nvl(input_args, content_json)
               WHEN {is_type_sql(ev.TOOL_COMPLETED)} THEN nvl(output_result, content_json)
               WHEN {is_type_sql(ev.LLM_REQUEST)} THEN '🧠 Inference started (' || actor || ')'
               WHEN {_IS_AGENT_OUTPUT} AND root_agent <> agent AND root_agent <> actor THEN content_json
           END AS technical_details,
           nvl(content_json, '(No data)') AS full_details
    FROM (SELECT *, {ACTOR_SQL} AS actor FROM {{events}} WHERE {is_type_sql(*STEP_LABELS)})
    """,
    (
        *_ACTOR_FIELDS,
        "total_ms",
        "user_text",
        "answer_text",
        "input_args",
        "output_result",
        "content_json",
    ),
)

SESSION_CHRONOLOGY = View("""
    SELECT event_time, session_id, user_id, invocation_id, event_type, step_type, actor, duration_ms,
           status, error_message, message, technical_details, full_details
    FROM {steps}
    """)

PUBLISHED_VIEWS = {
    "session_summary": SESSION_SUMMARY,
    "turn_summary": TURN_SUMMARY,
    "llm_calls": LLM_CALLS,
    "tool_usage": TOOL_USAGE,
    "agent_routing": AGENT_ROUTING,
    "user_intent": USER_INTENT,
    "session_transcript": SESSION_TRANSCRIPT,
    "session_chronology": SESSION_CHRONOLOGY,
}
VIEWS = {
    "calls": CALLS,
    "questions": USER_MESSAGES,
    "activity": ACTIVITY,
    "priced_activity": PRICED_ACTIVITY,
    "turns": TURNS,
    "turn_prompts": TURN_PROMPTS,
    "looping_turns": LOOPING_TURNS,
    "steps": STEPS,
    **PUBLISHED_VIEWS,
}


def build_view_sql(name: str, relations: Mapping[str, str]) -> str:
    """Render a view as one SQL statement, resolving inputs from ``relations`` and inlining the rest as subqueries."""
    view = VIEWS[name]
    return view.sql.format_map(
        {
            key: relations.get(key) or f"({build_view_sql(key, relations)})"
            for key in view.inputs
        }
    )


def get_view_dependencies(
    name: str, available_relations: Collection[str] = ()
) -> tuple[set[str], set[str]]:
    """Return the leaf relations a view depends on and the JSON fields it requires from ``events``."""
    if name in available_relations or name not in VIEWS:
        return {name}, set()
    relations, fields = set(), set(VIEWS[name].fields)
    for source in VIEWS[name].inputs:
        upstream_relations, upstream_fields = get_view_dependencies(
            source, available_relations
        )
        relations |= upstream_relations
        fields |= upstream_fields
    return relations, fields
