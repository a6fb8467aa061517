"""Match ticket closures to subsequent survey responses from a second stream.

A stream-stream join either drops rows behind its watermark or accumulates unbounded state.
Instead, both feeds are stored in a time-partitioned table, and each micro-batch reads only its own
partitions and the adjacent ones.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, greatest, lit

from deskmetrics.functions.clock import seconds_between
from deskmetrics.operators.joins import (
    join_null_safe,
    left_join_many,
    prefilter_lookup_table,
)
from deskmetrics.operators.tickets import is_delete
from deskmetrics.plans.ingest.survey_json import parse_survey_messages
from deskmetrics.sources.folders import (
    SharedPath,
    resolve_output_folder,
    temporary_folder,
)
from deskmetrics.sources.patched import PatchedTable
from deskmetrics.sources.schemas import SURVEY_KEY
from deskmetrics.sources.sinks import overwrite_table
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable, partition_by_period
from deskmetrics.streaming.feeds import open_feed
from deskmetrics.streaming.runs import run_streams, build_foreach_batch_writer

RESPONSE_WINDOW_DAYS = 3

# Must be at least RESPONSE_WINDOW_DAYS, so matching events are in the same or adjacent partitions.
PARTITION_DAYS = 28

# Events with a null message_id are closures; all others are survey responses.
_EVENT_COLUMNS = (*SURVEY_KEY, "at", "message_id")
EVENT_SCHEMA = "ticket_id string, member_id string, at timestamp_ntz, message_id bigint, batch_id bigint"
_CLOSURE_KEY = (*SURVEY_KEY, "closed_at")
CLOSURE_SCHEMA = "ticket_id string, member_id string, closed_at timestamp_ntz"
MATCH_SCHEMA = f"{CLOSURE_SCHEMA}, message_id bigint, delay_seconds double"


def union_closures_and_responses(updates: DataFrame, messages: DataFrame) -> DataFrame:
    """Union ticket closures and survey responses into a single event stream."""
    closures = updates.filter(~is_delete() & col("closed_at").isNotNull())
    responses = parse_survey_messages(messages).dropna(subset=list(SURVEY_KEY))
    return closures.select(*SURVEY_KEY, col("closed_at").alias("at")).unionByName(
        responses.select(*SURVEY_KEY, col("received_at").alias("at"), "message_id"),
        allowMissingColumns=True,
    )


def match_events(events: DataFrame, batch_id: int) -> DataFrame:
    """Return the closure-response pairs within the response window that are new in ``batch_id``."""
    # Include the period in the join key so that events far apart in time are never compared.
    period = partition_by_period("at", RESPONSE_WINDOW_DAYS)
    closures = events.filter("message_id IS NULL").select(
        *SURVEY_KEY,
        explode(array(period, period + 1)).alias("period"),
        col("at").alias("closed_at"),
        col("batch_id").alias("closing_batch_id"),
    )
    responses = events.filter("message_id IS NOT NULL").withColumn("period", period)
    closed_at = col("closed_at")
    return (
        left_join_many(closures, responses, [*SURVEY_KEY, "period"])
        .filter(
            col("at").between(
                closed_at, closed_at + timedelta(days=RESPONSE_WINDOW_DAYS)
            )
        )
        .filter(greatest("batch_id", "closing_batch_id") == batch_id)
        .withColumn("delay_seconds", seconds_between(closed_at, "at").cast("double"))
    )


class ClosureMatcher:
    """Maintains deduplicated ``events``, their ``matches``, and the ``unanswered`` closures."""

    def __init__(self, folder: SharedPath):
        self.events = VersionedTable(
            folder / "closure_events",
            EVENT_SCHEMA,
            partition_by_period("at", PARTITION_DAYS),
        )
        self.matches = VersionedTable(
            folder / "closure_matches",
            MATCH_SCHEMA,
            partition_by_period("closed_at", PARTITION_DAYS),
        )
        self.unanswered = PatchedTable(
            folder / "unanswered_closings", CLOSURE_SCHEMA, _CLOSURE_KEY
        )

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Deduplicate and append ``events``, then update ``matches`` and ``unanswered``."""
        batch_parts = self.events.partitions_of(events)
        existing_events = prefilter_lookup_table(
            self.events.read(batch_parts), events, ["ticket_id"]
        )
        new_events = join_null_safe(
            events.distinct(), existing_events, _EVENT_COLUMNS, "left_anti"
        )
        self.events.append(
            new_events.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        candidates = self.events.read(
            {part + offset for part in batch_parts for offset in (-1, 0, 1)}
        )
        candidates = prefilter_lookup_table(candidates, events, ["ticket_id"])
        closures = candidates.filter(
            col("message_id").isNull() & (col("batch_id") == batch_id)
        )
        closures = closures.withColumnRenamed("at", "closed_at")
        with temporary_folder(events.sparkSession, "micro-batch") as scratch:
            matches = overwrite_table(
                match_events(candidates, batch_id), scratch, "matches"
            )
            unmatched = join_null_safe(
                closures, matches.select(*_CLOSURE_KEY).distinct(), _CLOSURE_KEY, "anti"
            )
            unmatched = overwrite_table(unmatched, scratch, "waiting")
            self.matches.append(matches, batch_id)
            self.unanswered.patch(
                unmatched, matches.filter("closing_batch_id < batch_id"), batch_id
            )

    def report(self) -> DataFrame:
        """Return all matches, plus one row with a null ``message_id`` per unanswered closure."""
        return self.matches.read().unionByName(
            self.unanswered.read(), allowMissingColumns=True
        )


def stream_closure_survey_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Match closures to responses received within three days, keeping unanswered closures."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "stream_closure_survey_match")
    updates = open_feed(catalog, "ticket_updates", folder)
    messages = open_feed(catalog, "survey_messages", folder)
    events = union_closures_and_responses(updates.stream, messages.stream)
    matcher = ClosureMatcher(folder)
    run_streams(
        updates,
        folder,
        every,
        closure_matches=build_foreach_batch_writer(events, matcher.add),
    )
    return matcher.report()
