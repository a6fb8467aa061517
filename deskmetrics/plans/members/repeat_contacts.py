"""Repeat contact metrics: first contact resolution (FCR) and channel transitions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from deskmetrics.functions.clock import seconds_between
from deskmetrics.functions.ratios import percent, ratio
from deskmetrics.operators.ordered import following, previous, scan_in_order
from deskmetrics.operators.tickets import get_member_tickets
from deskmetrics.sources.tables import DeskCatalog

REPEAT_CONTACT_WINDOW = timedelta(hours=168)


def compute_first_contact_resolution(
    tickets: DataFrame, max_gap: timedelta = REPEAT_CONTACT_WINDOW
) -> DataFrame:
    """Compute each agent's share of closed tickets with no repeat contact within ``max_gap``.

    Only tickets with a fully observed follow-up window are eligible. Open and close events form one
    timeline per member, and each close event is compared only with the next open event.
    """
    window_end = col("closed_at") + max_gap
    member_tickets = get_member_tickets(
        tickets, "agent_id", "created_at", "closed_at"
    ).withColumn("is_judged", window_end <= tickets.agg(F.max("created_at")).scalar())
    is_closing = col("is_closing")
    events = (
        member_tickets.withColumn("is_closing", explode(lit([False, True])))
        .filter(~is_closing | col("is_judged"))
        .withColumn(
            "at", when(is_closing, col("closed_at")).otherwise(col("created_at"))
        )
    )
    open_event = when(~is_closing, struct("ticket_id", "created_at"))
    events_with_next = scan_in_order(
        events,
        ["member_id"],
        ["at", "is_closing", "ticket_id"],
        next=following(open_event),
    )

    # If closed_at precedes created_at, the next open event may be the ticket's own. Such tickets
    # are also checked from their open event, and the two matches are deduplicated by ticket ID.
    is_backdated = col("closed_at") < col("created_at")
    has_repeat = (col("next.created_at") <= window_end) & (
        col("next.ticket_id") != col("ticket_id")
    )
    eligible_count = col("judged_tickets")
    repeat_count = col("repeated_tickets")
    return (
        events_with_next.filter(col("is_judged") & (is_closing | is_backdated))
        .groupBy("agent_id")
        .agg(
            count_if(is_closing).alias("judged_tickets"),
            (
                count_if(has_repeat & ~is_backdated)
                + count_distinct(when(has_repeat & is_backdated, col("ticket_id")))
            ).alias("repeated_tickets"),
        )
        .withColumn("fcr_pct", percent(eligible_count - repeat_count, eligible_count))
    )


def count_channel_transitions(
    tickets: DataFrame, max_gap: timedelta = REPEAT_CONTACT_WINDOW
) -> DataFrame:
    """Count channel transitions between a member's consecutive tickets within ``max_gap``."""
    contacts = scan_in_order(
        get_member_tickets(tickets, "created_at", "channel"),
        ["member_id"],
        ["created_at", "ticket_id"],
        before=previous(struct("created_at", "channel")),
    )
    transitions = (
        contacts.filter(col("created_at") <= col("before.created_at") + max_gap)
        .withColumns(
            {"from_channel": col("before.channel"), "to_channel": col("channel")}
        )
        .groupBy("from_channel", "to_channel")
        .agg(
            count("*").alias("pairs"),
            F.sum(seconds_between("before.created_at", "created_at")).alias(
                "gap_seconds"
            ),
        )
    )
    from_channel_total = F.sum("pairs").over(Window.partitionBy("from_channel"))
    return transitions.select(
        "from_channel",
        "to_channel",
        "pairs",
        percent("pairs", from_channel_total).alias("share_pct"),
        ratio("gap_seconds", col("pairs") * 3600).alias("avg_gap_hours"),
    )


def first_contact_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's first contact resolution rate using a seven-day follow-up window."""
    return compute_first_contact_resolution(DeskCatalog(spark, data_dir).tickets)


def channel_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel transition matrix for repeat contacts within seven days."""
    return count_channel_transitions(DeskCatalog(spark, data_dir).tickets)
