"""Agent handoff and delegation reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct

from turnledger.functions.events import LLM_REQUEST, TURN, is_type
from turnledger.functions.json_fields import filter_not_null, with_fields
from turnledger.operators.graphs import shortest_paths
from turnledger.operators.running import last_before, with_running_measures


def agent_handoff_edges(events: DataFrame) -> DataFrame:
    """Build delegation graph edges by counting agent changes between consecutive LLM requests in a turn."""
    order_cols = ["event_time", "agent"]
    requests = (
        events.filter(is_type(LLM_REQUEST))
        .select(*TURN, *order_cols)
        .dropna()
        .distinct()
    )
    transitions = with_running_measures(
        requests, TURN, order_cols, from_agent=last_before("agent")
    )
    edges = (
        transitions.filter("from_agent <> agent")
        .groupBy("from_agent", col("agent").alias("to_agent"))
        .agg(count("*").alias("handoffs"), countDistinct(*TURN).alias("turns"))
    )
    return edges.withColumn(
        "share",
        col("handoffs") / F.sum("handoffs").over(Window.partitionBy("from_agent")),
    )


def delegation_reach(events: DataFrame) -> DataFrame:
    """Return the agents reachable from each orchestrator through handoffs, with the shortest path to each."""
    requests = with_fields(events.filter(is_type(LLM_REQUEST)), "root_agent")
    orchestrators = filter_not_null(
        requests.selectExpr("root_agent AS origin").distinct(), "origin"
    )
    edges = agent_handoff_edges(events).selectExpr(
        "from_agent AS source", "to_agent AS target"
    )
    return shortest_paths(edges, orchestrators).selectExpr(
        "origin AS orchestrator", "node AS agent", "hops", "via"
    )
