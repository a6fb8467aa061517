"""Star schema for BI tools, with SCD Type 2 agent and member dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, when

from deskmetrics.functions.clock import to_calendar_date
from deskmetrics.functions.measures import resolution_minutes, sla_met
from deskmetrics.operators.as_of import join_as_of
from deskmetrics.operators.joins import SkewProfile, join_null_safe, lookup
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.operators.ordered import following, scan_in_order
from deskmetrics.operators.tickets import (
    is_delete,
    get_latest_per_key,
    join_survey_totals,
)
from deskmetrics.plans.maintenance import changes
from deskmetrics.sources.folders import SharedPath, resolve_output_folder
from deskmetrics.sources.sinks import materialize, collect_aggregates, overwrite_table
from deskmetrics.sources.tables import DeskCatalog
from deskmetrics.sources.versioned import VersionedTable

# Surrogate key of the placeholder row for a missing, unknown or deleted agent or member.
UNKNOWN_KEY = 0
MIN_VALID_FROM = "0001-01-01"
MEASURES = ("resolution_time_min", "sla_met", "responses", "rating_total")


def build_agent_versions(moves: DataFrame) -> DataFrame:
    """Convert each agent move into a version row for :class:`Dimension`."""
    versions = moves.withColumnsRenamed(
        {"effective_at": "valid_from", "move_id": "entry_id"}
    )
    return versions.withColumn("deleted", lit(False))


def build_member_versions(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Combine the member snapshot and its updates into version rows for :class:`Dimension`."""
    initial = members.withColumns(
        {"valid_from": lit(MIN_VALID_FROM).cast("timestamp_ntz"), "deleted": lit(False)}
    )
    changed = updates.withColumnsRenamed(
        {"changed_at": "valid_from", "change_id": "entry_id"}
    )
    changed = changed.withColumn("deleted", is_delete())
    return initial.unionByName(changed, allowMissingColumns=True).drop(
        "op", "join_date"
    )


class Dimension:
    """SCD Type 2 table ``dim_<name>``, with a surrogate key ``<name>_key`` for each version.

    ``versions`` contains ``<name>_id``, ``valid_from``, the tiebreaker ``entry_id``, ``deleted``
    and the attributes. Surrogate keys are assigned once and persisted in a separate mapping table,
    so they are stable across loads, even when an earlier version arrives late.
    """

    def __init__(self, folder: SharedPath, name: str, versions: DataFrame):
        self.id, self.key = f"{name}_id", f"{name}_key"
        deduped = materialize(
            get_latest_per_key(versions, [self.id, "valid_from"], ["entry_id"])
        )
        keys = self._keys_for(deduped.filter("NOT deleted"), folder / f"{name}_keys")
        periods = scan_in_order(
            deduped, [self.id], ["valid_from"], valid_to=following("valid_from")
        )
        keyed = join_null_safe(
            keys, periods.filter("NOT deleted"), [self.id, "entry_id"], "inner"
        )
        unknown = create_literal_df(
            folder.spark, [(UNKNOWN_KEY,)], f"{self.key} bigint"
        )
        dim_df = keyed.drop("entry_id", "deleted").unionByName(
            unknown, allowMissingColumns=True
        )
        self.table = overwrite_table(dim_df, folder, f"dim_{name}")

    def _keys_for(self, versions: DataFrame, path: SharedPath) -> DataFrame:
        key_table = VersionedTable(
            path, f"{self.key} bigint, {self.id} string, entry_id bigint"
        )
        max_key = (
            collect_aggregates(key_table.read(), key=F.max(self.key))["key"]
            or UNKNOWN_KEY
        )
        unkeyed = join_null_safe(
            versions, key_table.read(), [self.id, "entry_id"], "left_anti"
        )
        # Materialize the keys first so a task retry can't assign the same key to two versions.
        keyed = unkeyed.withColumn(
            self.key, monotonically_increasing_id() + max_key + 1
        )
        key_table.append(materialize(keyed.select(*key_table.schema.names)))
        return key_table.read()

    def with_key(self, tickets: DataFrame) -> DataFrame:
        """Replace the natural key in ``tickets`` with the surrogate key as of ``created_at``."""
        periods = self.table.select(self.id, "valid_from", "valid_to", self.key)
        is_unknown = col(self.key).isNull() | (col("valid_to") <= col("created_at"))
        return (
            join_as_of(tickets, periods, self.id, "created_at", "valid_from")
            .withColumn(
                self.key, when(is_unknown, UNKNOWN_KEY).otherwise(col(self.key))
            )
            .drop(self.id, "valid_to")
        )


def compute_ticket_measures(catalog: DeskCatalog) -> DataFrame:
    """Return one row per current ticket with its IDs, creation time and measures."""
    tickets = changes.updated_tickets(catalog.tickets, catalog.updates)
    responses = materialize(changes.newest_answers(catalog.messages))
    return join_survey_totals(
        tickets, changes.updated_surveys(catalog.surveys, responses)
    ).select(
        "ticket_id",
        "agent_id",
        "member_id",
        "created_at",
        resolution_minutes(),
        sla_met(),
        coalesce("ratings", lit(0)).alias("responses"),
        coalesce("rating_sum", lit(0)).alias("rating_total"),
    )


def star_schema_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load one fact row per current ticket, keyed to its agent and member as of ticket creation.

    Returns the persisted fact table joined to its dimensions.
    """
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "star_schema_load")
    agents = Dimension(folder, "agent", build_agent_versions(catalog.moves))
    members = Dimension(
        folder, "member", build_member_versions(catalog.members, catalog.member_updates)
    )

    facts = compute_ticket_measures(catalog)
    for dimension in (agents, members):
        facts = dimension.with_key(materialize(facts))
    grain = ("ticket_id", agents.key, members.key, "day")
    facts = facts.withColumn("day", to_calendar_date("created_at")).select(
        *grain, *MEASURES
    )
    facts = overwrite_table(facts, folder, "fact_ticket")

    skew = SkewProfile(facts, [agents.key], [members.key])
    agent_cols = ("team", "location")
    member_cols = ("age", "gender", "state")
    # Join the smaller agent dimension last to keep its columns out of the member join's shuffle.
    for dimension, cols in ((members, member_cols), (agents, agent_cols)):
        facts = lookup(
            facts, dimension.table.select(dimension.key, *cols), [dimension.key], skew
        )
    return facts.select(*grain, *agent_cols, *member_cols, *MEASURES)
