"""Recommend an agent for every open ticket.

Scoring each ticket against each agent would be quadratic. Instead, each agent's queue is modelled
as slots of increasing cost, and a channel's open tickets are assigned to its lowest-cost slots.
An agent's queue is shared across channels. Slots and tickets are ranked separately, then matched
with an equi-join on rank.
"""

import math
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count_if,
    explode,
    expm1,
    greatest,
    lit,
    sequence,
    when,
)

from deskmetrics.functions.text import normalize_label
from deskmetrics.operators.ordered import scan_in_order, total_before
from deskmetrics.plans.models.evaluation import split_by_recency
from deskmetrics.plans.models.features import (
    LOG_MINUTES_SPEC,
    RATING_SPEC,
    log_minutes,
    build_opening_examples,
    build_rating_examples,
    wait_band,
    with_member_features,
    with_opening_features,
)
from deskmetrics.plans.models.regression import OffsetModel, build_training_table
from deskmetrics.plans.models.ticket_outcomes import clamp_rating
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.schemas import CHANNELS, PRIORITIES
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog

# An agent is available for a channel if they are on the roster and worked it within this many days.
ACTIVE_DAYS = 90

# Fallback pool for tickets whose channel is unknown or unstaffed. Every active agent serves it.
ANY_CHANNEL = "Any"

# Costs are in ln(minutes), so 0.1 is a wait about 10% longer. These weights apply to one rating
# point, each ticket ahead in an agent's queue, and reassigning a ticket to another agent.
RATING_WEIGHT = 1.0
QUEUE_POSITION_COST = 0.15
REASSIGNMENT_COST = 0.3

# An agent's capacity, as a multiple of an even share of a channel's open tickets.
CAPACITY_FACTOR = 3

_QUEUE_KEYS = ["pool", "agent_id"]
_URGENCY_ORDER = ["patience", "created_at", "ticket_id"]
_COST_ORDER = ["cost", "agent_id", "place"]


def _pool() -> Column:
    return coalesce(normalize_label("channel", CHANNELS), lit(ANY_CHANNEL)).alias(
        "pool"
    )


def _materialize_with_rank(
    df: DataFrame, rank_col: str, keys: list[str], order_by: list[str]
) -> DataFrame:
    """Materialize ``df`` with each row's zero-based rank within ``keys`` as ``rank_col``."""
    return materialize(
        scan_in_order(df, keys, order_by, **{rank_col: total_before(lit(1))})
    )


def get_queued_tickets(tickets: DataFrame, staffed_pools: Collection[str]) -> DataFrame:
    """Return open tickets with their ``pool`` and urgency rank (``place``) per pool and agent."""
    priority = array_position(
        lit(list(PRIORITIES)), normalize_label("priority", PRIORITIES)
    )
    open_tickets = (
        tickets.filter("closed_at IS NULL").drop("closed_at", "status").distinct()
    )
    sort_key = (-coalesce(priority, lit(0))).alias("patience")
    pool = (
        when(_pool().isin(list(staffed_pools)), _pool())
        .otherwise(ANY_CHANNEL)
        .alias("pool")
    )
    return _materialize_with_rank(
        open_tickets.select("*", pool, sort_key), "place", _QUEUE_KEYS, _URGENCY_ORDER
    )


def compute_agent_costs(
    recent_tickets: DataFrame,
    agents: DataFrame,
    speed_model: OffsetModel,
    rating_model: OffsetModel,
) -> DataFrame:
    """Compute the base assignment ``cost`` per ``pool`` and available agent, ignoring queue length.

    The cost is the predicted wait minus the weighted predicted rating. In both models, ticket
    features add the same offset for every agent, so a placeholder ticket with null features is
    enough to rank the agents.
    """
    as_of = recent_tickets.agg(F.max("created_at")).scalar()
    pools = explode(array(_pool(), lit(ANY_CHANNEL))).alias("pool")
    available = (
        recent_tickets.select("agent_id", pools)
        .distinct()
        .join(agents, "agent_id", "left_semi")
    )
    null_cols = (
        "channel",
        "priority",
        "member_id",
        "age_band",
        "gender_label",
        "wait_band",
    )
    candidates = materialize(available.withColumn("created_at", as_of))
    candidates = candidates.withColumns(
        dict.fromkeys(null_cols, lit(None).cast("string"))
    )
    scored = rating_model.score(
        speed_model.score(with_opening_features(candidates, agents), "wait"), "rating"
    )
    cost = col("wait") - RATING_WEIGHT * col("rating")
    return materialize(scored.select("pool", "agent_id", cost.alias("cost")))


def _pool_sizes(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("pool").count().collect())


def select_lowest_cost_slots(
    costs: DataFrame, queued: DataFrame, agent_counts: Mapping[str, int]
) -> DataFrame:
    """Select each pool's lowest-cost ``(agent_id, place)`` slots, one per open ticket.

    Pools are processed in ascending order of agent count. An agent's queue includes the slots
    selected for earlier pools and the tickets currently assigned in pools not yet processed.
    """
    ticket_counts = _pool_sizes(queued)
    slots = queued.select(*_QUEUE_KEYS, "place", lit(None).cast("double").alias("cost"))
    for pool in sorted(
        agent_counts.keys() & ticket_counts,
        key=lambda p: (agent_counts[p], p == ANY_CHANNEL, p),
    ):
        in_pool = col("pool") == pool
        queue_sizes = slots.groupBy("agent_id").agg(
            count_if(in_pool).alias("held"), count_if(~in_pool).alias("others")
        )
        capacity = math.ceil(CAPACITY_FACTOR * ticket_counts[pool] / agent_counts[pool])
        tickets_ahead = col("others") + col("place")
        reassignment_cost = when(
            col("place") >= col("held"), REASSIGNMENT_COST
        ).otherwise(0.0)
        candidates = materialize(
            costs.filter(in_pool)
            .join(queue_sizes, "agent_id", "left")
            .fillna(0, ["held", "others"])
            .withColumn("place", explode(sequence(lit(0), lit(capacity - 1))))
            .withColumn(
                "cost",
                col("cost") + QUEUE_POSITION_COST * tickets_ahead + reassignment_cost,
            )
        )
        selected = scan_in_order(
            candidates, ["pool"], _COST_ORDER, choice=total_before(lit(1))
        )
        selected = materialize(
            selected.filter(col("choice") < ticket_counts[pool]).select(*slots.columns)
        )
        slots = slots.filter(~in_pool).union(selected)
    return slots.filter("cost IS NOT NULL")


def assign_tickets(queued: DataFrame, slots: DataFrame) -> DataFrame:
    """Add ``recommended_agent_id``, which is null only if there are no active agents.

    A ticket keeps its agent if its current slot was selected. The remaining tickets are matched to
    the free slots, with the most urgent ticket getting the lowest-cost slot.
    """
    slot_keys = [*_QUEUE_KEYS, "place"]
    recommended = col("agent_id").alias("recommended_agent_id")
    unchanged = queued.join(slots, slot_keys, "left_semi").select("*", recommended)
    to_reassign = _materialize_with_rank(
        queued.join(slots, slot_keys, "left_anti"), "turn", ["pool"], _URGENCY_ORDER
    )
    free_slots = _materialize_with_rank(
        slots.join(queued, slot_keys, "left_anti"), "turn", ["pool"], _COST_ORDER
    )
    reassigned = to_reassign.join(
        free_slots.select("pool", "turn", recommended), ["pool", "turn"], "left"
    )
    return materialize(unchanged.unionByName(reassigned.drop("turn")))


def agent_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend an agent for each open ticket based on speed, rating and workload.

    Each row also includes the predicted resolution time and rating for that agent.
    """
    catalog = DeskCatalog(spark, data_dir)
    tickets = catalog.tickets
    agents = catalog.agents
    members = catalog.members
    folder = resolve_output_folder(spark, output_dir, "agent_routing")
    speed_train_df = build_training_table(
        build_opening_examples(tickets, agents, log_minutes()), LOG_MINUTES_SPEC
    )
    rating_train_df = build_training_table(
        build_rating_examples(tickets, agents, members, catalog.surveys), RATING_SPEC
    )
    speed_model = OffsetModel.fit(
        LOG_MINUTES_SPEC, speed_train_df, folder / "routing_speed_model"
    )
    rating_model = OffsetModel.fit(
        RATING_SPEC, rating_train_df, folder / "routing_rating_model"
    )

    _, recent_tickets = split_by_recency(tickets, ACTIVE_DAYS)
    costs = compute_agent_costs(recent_tickets, agents, speed_model, rating_model)
    agent_counts = _pool_sizes(costs)
    queued = get_queued_tickets(tickets, agent_counts)
    slots = select_lowest_cost_slots(costs, queued, agent_counts)
    routed = assign_tickets(queued, slots).withColumnsRenamed(
        {"agent_id": "current_agent_id", "recommended_agent_id": "agent_id"}
    )

    features_df = with_member_features(
        with_opening_features(routed, agents), members, routed
    )
    minutes = expm1(greatest("wait", lit(0.0)))
    features_df = speed_model.score(features_df, "wait").withColumn(
        "wait_band", wait_band(minutes)
    )
    recommendations = rating_model.score(features_df, "rating").select(
        "ticket_id",
        "channel",
        "priority",
        "current_agent_id",
        col("agent_id").alias("recommended_agent_id"),
        minutes.alias("expected_minutes"),
        clamp_rating("rating").alias("expected_csat"),
    )
    return overwrite_table(recommendations, folder, "routing_recommendations")
