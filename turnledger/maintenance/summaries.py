"""Session and turn summary tables, updated incrementally from new and late-arriving events."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, timestamp_micros, when

from turnledger.functions.events import TURN
from turnledger.maintenance.deliveries import FIRST_BATCH, iter_event_batches
from turnledger.maintenance.repricing import reprice_if_changed
from turnledger.operators.frames import union_by_name
from turnledger.operators.joins import broadcast_if_small, null_safe_anti_join
from turnledger.operators.running import sum_before, with_running_measures
from turnledger.plans.telemetry import evaluate_view, with_turn_index
from turnledger.plans.views import TURN_ORDER, TURN_SUMMARY_COLUMNS
from turnledger.sources.batch_tables import KeyedTable, BucketedLog
from turnledger.sources.workspace import checkpoint_dataframe

# Columns of the activity view that the summaries use, mapped to their aggregate functions.
_AGGREGATIONS = {
    "first_at": F.min,
    "last_at": F.max,
    "ttft_ms": F.max,
    **dict.fromkeys(
        ("messages", "requests", "tool_calls", "errors", "llm_ms", "tool_ms"), F.sum
    ),
    **dict.fromkeys(
        ("call_tokens", "call_prompt_tokens", "call_completion_tokens"), F.sum
    ),
    **dict.fromkeys(("billed_input", "billed_output"), F.sum),
}


class SummaryTable(ABC):
    """A summary view materialized as a keyed table at ``path``.

    ``path/_parts`` stores each batch's partial aggregates per turn, user and model. Rows affected by a batch are
    recomputed from these partials with the view's own SQL, so the event log is never rescanned. The partials
    store token counts, not costs: opening the table after a pricing change rewrites it with the new prices.
    """

    view: str
    keys: tuple[str, ...]
    unneeded_totals: tuple[str, ...]
    sort_by: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, path: str, pricing: DataFrame):
        self.table = KeyedTable(spark, path, self.keys, sort_by=self.sort_by)
        self._parts = BucketedLog(
            spark, f"{path}/_parts", [key for key in self.keys if key != "user_id"]
        )
        self._path = path
        self._prices = broadcast_if_small(pricing)
        reprice_if_changed(path, pricing, self._reprice)

    def apply(self, batch_name: str, events: DataFrame) -> None:
        """Apply a batch of events idempotently. ``written_by`` records the last batch that wrote each row."""
        if self.table.has_applied(batch_name):
            return
        new_partials = self._parts.append(batch_name, self._partial_totals(events))
        affected_partials = (
            new_partials
            if self.table.is_new
            else self._parts.with_keys_of(new_partials)
        )
        self._write(batch_name, self._changed_rows(batch_name, affected_partials))

    def catch_up(self, events: DataFrame, deliveries: DataFrame) -> None:
        """Apply the event log and the daily feed batches, skipping those already applied."""
        for batch_name, batch in iter_event_batches(events, deliveries, self._path):
            self.apply(batch_name, batch)

    def beside_first(self, column: str) -> DataFrame:
        """Return the table with ``previous_<column>`` added: the value of ``column`` as of the initial log batch."""
        initial_snapshot = self.table.read(as_of=FIRST_BATCH).alias("first")
        join_condition = expr(
            " AND ".join(f"current.{key} <=> first.{key}" for key in self.keys)
        )
        joined = (
            self.table.read()
            .alias("current")
            .join(initial_snapshot, join_condition, "left")
        )
        return joined.selectExpr("current.*", f"first.{column} AS previous_{column}")

    def _reprice(self, batch_name: str) -> None:
        if not self.table.is_new:
            self._write(batch_name, self._all_rows(self._parts.read()))

    def _write(self, batch_name: str, updates: DataFrame) -> None:
        self.table.upsert(batch_name, updates.withColumn("written_by", lit(batch_name)))

    def _partial_totals(self, events: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(column).alias(column)
            for column, agg_func in _AGGREGATIONS.items()
            if column not in self.unneeded_totals
        )
        return (
            evaluate_view("activity", {"events": events})
            .groupBy(*TURN, "user_id", "billed_model")
            .agg(*agg_exprs)
        )

    def _view_of(self, view: str, partials: DataFrame) -> DataFrame:
        totals = partials.filter("first_at IS NOT NULL")
        questions = partials.filter("first_at IS NULL")
        return evaluate_view(
            view, {"activity": totals, "questions": questions, "pricing": self._prices}
        )

    @abstractmethod
    def _all_rows(self, partials: DataFrame) -> DataFrame:
        """Compute the summary from partial aggregates that cover entire sessions."""

    def _changed_rows(self, batch_name: str, affected_partials: DataFrame) -> DataFrame:
        """Return the rows to upsert, given all partial aggregates of the sessions or turns affected by the batch."""
        return self._all_rows(affected_partials)


class StoredSessions(SummaryTable):
    """The session summary. A new call from one user updates the totals on every row of that session."""

    view = "session_summary"
    keys = ("session_id", "user_id")
    unneeded_totals = ("llm_ms", "tool_ms")

    def _all_rows(self, partials: DataFrame) -> DataFrame:
        return self._view_of(self.view, partials)


class StoredTurns(SummaryTable):
    """The turn summary. Each batch upserts the turns it affects and any turns whose index shifts as a result.

    Files are sorted by ``turn_start``, and ``path/_turn_counts`` stores the number of turns each batch added per
    session. Indexes are derived from the session's total count, so turns older than the batch's are not read.
    """

    view = "turn_summary"
    keys = (*TURN, "user_id")
    unneeded_totals = (
        "ttft_ms",
        "messages",
        "call_prompt_tokens",
        "call_completion_tokens",
    )
    sort_by = ("turn_start",)

    def __init__(self, spark: SparkSession, path: str, pricing: DataFrame):
        super().__init__(spark, path, pricing)
        self._counts = BucketedLog(spark, f"{path}/_turn_counts", ["session_id"])

    def _partial_totals(self, events: DataFrame) -> DataFrame:
        # Keep questions in separate rows: aggregating a string column would make Spark sort all events.
        questions = evaluate_view("questions", {"events": events}).select(
            *TURN, "text_summary"
        )
        return union_by_name(super()._partial_totals(events), questions)

    def _all_rows(self, partials: DataFrame) -> DataFrame:
        return with_turn_index(self._view_of("turns", partials)).select(
            *TURN_SUMMARY_COLUMNS
        )

    def _changed_rows(self, batch_name: str, affected_partials: DataFrame) -> DataFrame:
        if not self.table.is_new:
            return self._renumbered(
                batch_name,
                checkpoint_dataframe(self._view_of("turns", affected_partials)),
            )
        turns = self._all_rows(affected_partials)
        self._count(batch_name, turns)
        return turns

    def _count(self, batch_name: str, new_turns: DataFrame) -> None:
        self._counts.append(
            batch_name, new_turns.groupBy("session_id").agg(count("*").alias("turns"))
        )

    def _renumbered(self, batch_name: str, affected_turns: DataFrame) -> DataFrame:
        """Return the affected turns with their indexes, plus later turns in those sessions whose index changed."""
        if self._counts.is_new:
            raise FileNotFoundError(
                f"{self._path} has no turn counts; build the summary again in a new folder"
            )
        session_cutoffs = checkpoint_dataframe(
            affected_turns.groupBy("session_id").agg(F.min("turn_start").alias("since"))
        )
        stored_turns = checkpoint_dataframe(self.stored_since(session_cutoffs))
        self._count(
            batch_name,
            null_safe_anti_join(affected_turns, stored_turns.select(*self.keys)),
        )

        unaffected_turns = null_safe_anti_join(
            stored_turns, affected_turns.select(*TURN)
        ).withColumnRenamed("turn_index", "stored_index")
        candidate_turns = union_by_name(unaffected_turns, affected_turns).withColumn(
            "turns", lit(1)
        )
        count_deltas = union_by_name(
            self._counts.with_keys_of(session_cutoffs),
            candidate_turns.selectExpr("session_id", "-turns AS turns"),
        )
        index_offsets = count_deltas.groupBy("session_id").agg(
            F.sum("turns").alias("turns")
        )
        # The offset row (the count of earlier turns) has a null turn_start, so it sorts first in its session.
        numbered = with_running_measures(
            union_by_name(candidate_turns, index_offsets),
            ["session_id"],
            TURN_ORDER,
            before=sum_before("turns"),
        )
        numbered = numbered.filter("turn_start IS NOT NULL").withColumn(
            "turn_index", col("before") + 1
        )
        return numbered.filter("turn_index IS DISTINCT FROM stored_index").select(
            *TURN_SUMMARY_COLUMNS
        )

    def stored_since(self, session_cutoffs: DataFrame) -> DataFrame:
        """Return the stored turns of each ``session_id`` that start at or after its ``since`` timestamp."""
        (min_cutoff_micros,) = session_cutoffs.selectExpr(
            "unix_micros(min(since))"
        ).first()
        recent_turns = self.table.read().filter(
            col("turn_start") >= timestamp_micros(lit(min_cutoff_micros).cast("long"))
        )
        cutoff_lookup = broadcast_if_small(
            session_cutoffs.withColumnRenamed("session_id", "session")
        )
        return recent_turns.join(
            cutoff_lookup,
            expr("session_id <=> session AND turn_start >= since"),
            "semi",
        )


def merge_session_summary(
    events: DataFrame, deliveries: DataFrame, pricing: DataFrame, path: str
) -> DataFrame:
    """Update and return the stored session summary; ``change`` indicates how the feed affected each row."""
    summary_table = StoredSessions(events.sparkSession, path, pricing)
    summary_table.catch_up(events, deliveries)
    change_type = (
        when(isnull("previous_session_start"), "inserted")
        .when(col("written_by") != FIRST_BATCH, "refreshed")
        .otherwise("untouched")
    )
    compared = summary_table.beside_first("session_start").withColumn(
        "change", change_type
    )
    return compared.drop("previous_session_start", "written_by")


def merge_turn_summary(
    events: DataFrame, deliveries: DataFrame, pricing: DataFrame, path: str
) -> DataFrame:
    """Update and return the stored turn summary; ``previous_turn_index`` is the index before the feed was applied."""
    summary_table = StoredTurns(events.sparkSession, path, pricing)
    summary_table.catch_up(events, deliveries)
    return summary_table.beside_first("turn_index").drop("written_by")
