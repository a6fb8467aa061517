"""Sessionize each member's tickets into episodes separated by an inactivity gap.

Spark's session windows require a watermark, which would drop late tickets, and process all of a
member's rows in one task. Instead, each micro-batch merges its tickets into an episode table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor

from deskmetrics.functions.clock import epoch_seconds
from deskmetrics.functions.ratios import sum_columns
from deskmetrics.sources.folders import SharedPath, resolve_output_folder
from deskmetrics.sources.sinks import cached
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable, partition_by_period
from deskmetrics.streaming.feeds import deduplicate_stream, open_feed
from deskmetrics.streaming.runs import run_streams, build_foreach_batch_writer

EPISODE_GAP = timedelta(hours=24)
EPISODE_SCHEMA = (
    "member_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "tickets bigint, unresolved bigint"
)


class EpisodeStore:
    """Stores all episodes, including single-ticket ones, partitioned by end time."""

    def __init__(self, folder: SharedPath, gap: timedelta = EPISODE_GAP):
        self.gap = gap
        self.table = VersionedTable(
            folder / "episodes", EPISODE_SCHEMA, partition_by_period("ended_at", 28)
        )

    def add(self, tickets: DataFrame, batch_id: int) -> None:
        """Merge already deduplicated tickets. A late ticket may extend an episode or merge two."""
        # Tickets in the same gap-sized time bucket always share an episode. Pre-aggregating them
        # limits skew in the window below to one row per member and bucket.
        time_bucket = floor(epoch_seconds("created_at") / int(self.gap.total_seconds()))
        new_spans = tickets.groupBy("member_id", time_bucket.alias("stretch")).agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("tickets"),
            count_if(col("closed_at").isNull()).alias("unresolved"),
        )
        earliest_end = (F.min("created_at") - self.gap).alias("ended_at")
        (min_part,) = self.table.partitions_of(tickets.agg(earliest_end))
        if min_part is None:
            return
        candidates = self.table.read(
            [part for part in self.table.partitions if part >= min_part]
        )
        existing = candidates.join(new_spans, "member_id", "left_semi")

        with cached(
            self._number(new_spans.unionByName(existing, allowMissingColumns=True))
        ) as spans:
            merged = spans.groupBy("member_id", "episode").agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                *sum_columns("tickets", "unresolved"),
            )
            self.table.merge(
                merged, ["member_id", "started_at"], spans, version=batch_id
            )

    def _number(self, spans: DataFrame) -> DataFrame:
        """Assign each span an ``episode`` number, keeping only episodes with new tickets."""
        member_window = Window.partitionBy("member_id").orderBy(
            "started_at", "ended_at"
        )
        prev_max_end = F.max("ended_at").over(
            member_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_span_count = count("stretch").over(
            Window.partitionBy("member_id", "episode")
        )
        return (
            spans.withColumn("after_gap", col("started_at") > prev_max_end + self.gap)
            .withColumn("episode", count_if("after_gap").over(member_window))
            .withColumn("new_spans", new_span_count)
            .filter("new_spans > 0")
        )


def stream_member_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    forget_after: str | None = None,
) -> DataFrame:
    """Find repeat-contact episodes: two or more tickets, each within 24 hours of the previous."""
    folder = resolve_output_folder(spark, output_dir, "stream_member_episodes")
    feed = open_feed(DeskCatalog(spark, data_dir), "support_tickets", folder)
    contacts = feed.stream.select("ticket_id", "member_id", "created_at", "closed_at")
    contacts = deduplicate_stream(
        contacts.filter("member_id IS NOT NULL"), "ticket_id", forget_after
    )
    store = EpisodeStore(folder)
    run_streams(
        feed, folder, every, episodes=build_foreach_batch_writer(contacts, store.add)
    )
    return store.table.read().filter("tickets >= 2")
