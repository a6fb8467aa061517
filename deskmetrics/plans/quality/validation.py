"""Validate tickets against the data quality rules that the reports implicitly rely on."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, bool_or, col, explode, lit, when

from deskmetrics.operators.copies import counted_copies
from deskmetrics.operators.joins import anti_join
from deskmetrics.operators.tickets import with_agent, with_member
from deskmetrics.sources.folders import resolve_output_folder
from deskmetrics.sources.schemas import CHANNELS, PRIORITIES, TICKET_COLUMNS
from deskmetrics.sources.sinks import materialize, overwrite_table
from deskmetrics.sources.tables import DeskCatalog


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to the condition under which a ticket violates it."""
    return {
        "repeated": col("copies") > 1,
        "closed_before_created": col("closed_at") < col("created_at"),
        "status_mismatch": col("status").eqNullSafe("Closed")
        != col("closed_at").isNotNull(),
        "unknown_agent": col("known_agent").isNull(),
        "unknown_member": col("member_id").isNull() | col("unlisted").isNotNull(),
        "bad_channel": col("channel").isNull() | ~col("channel").isin(*CHANNELS),
        "bad_priority": col("priority").isNull() | ~col("priority").isin(*PRIORITIES),
    }


def _find_unknown_members(tickets: DataFrame, members: DataFrame) -> DataFrame:
    """Return each ``member_id`` referenced in ``tickets`` but missing from ``members``."""
    # Avoid a join: ids alone compress so well that Spark would broadcast millions as a hash table.
    referenced_ids = tickets.select("member_id", lit(False).alias("listed"))
    all_ids = referenced_ids.union(members.select("member_id", lit(True)))
    flagged_ids = all_ids.groupBy("member_id").agg(bool_or("listed").alias("listed"))
    return materialize(flagged_ids.filter("NOT listed").select("member_id"))


def validate_tickets(
    tickets: DataFrame, agents: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one row per ticket with its number of ``copies`` and its ``broken_rules``."""
    df = counted_copies(tickets.select(*TICKET_COLUMNS), "ticket_id")
    df = with_agent(df, agents, lit(True).alias("known_agent"), skew_from=tickets)
    unknown_members = _find_unknown_members(tickets, members)
    df = with_member(
        df, unknown_members, lit(True).alias("unlisted"), skew_from=tickets
    )
    violations = array_compact(
        array(
            *(
                when(condition, rule)
                for rule, condition in _violation_conditions().items()
            )
        )
    )
    return df.select(*TICKET_COLUMNS, "copies", violations.alias("broken_rules"))


def ticket_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split tickets into valid and quarantined tables, and return one row per rule violation.

    The job fails before writing any output if an input does not match its declared schema.
    """
    catalog = DeskCatalog(spark, data_dir)
    catalog.check("support_tickets", "agents", "members")
    folder = resolve_output_folder(spark, output_dir, "ticket_validation")
    checked_df = validate_tickets(catalog.tickets, catalog.agents, catalog.members)
    invalid_df = overwrite_table(
        checked_df.filter("size(broken_rules) > 0"), folder, "quarantined_tickets"
    )
    # Duplicated tickets are quarantined, so the remaining rows need no deduplication.
    valid_df = anti_join(catalog.tickets, invalid_df, ["ticket_id"], sparse=True)
    overwrite_table(valid_df, folder, "sound_tickets")
    return invalid_df.select(
        "ticket_id", explode("broken_rules").alias("rule"), "copies"
    )
