"""The wide table: tickets denormalized with SLA measures, agents, members and survey responses."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from deskmetrics.functions.measures import SLA_MINUTES, resolution_minutes, sla_met
from deskmetrics.operators.joins import SkewProfile, lookup, lookup_and_join_many
from deskmetrics.operators.sizing import is_small
from deskmetrics.sources.catalog import (
    create_database,
    publish_view,
    report_schema,
    save_table,
)
from deskmetrics.sources.csv_extract import read_extract, write_extract
from deskmetrics.sources.folders import (
    SharedPath,
    resolve_output_folder,
    get_warehouse_folder,
)
from deskmetrics.sources.schemas import SURVEY_KEY, TICKET_COLUMNS
from deskmetrics.sources.sinks import materialize
from deskmetrics.sources.tables import DeskCatalog

DATABASE = "support_desk"
WIDE_TABLE = "dashboard_data"
MAX_EXTRACT_ROWS = 10_000

# The columns of the wide table, in order.
WIDE_SCHEMA = (
    "ticket_id string, member_id string, agent_id string, created_at timestamp_ntz, "
    "closed_at timestamp_ntz, channel string, priority string, status string, "
    "resolution_time_min double, sla_met int, name string, team string, location string, "
    "hire_date string, age bigint, gender string, state string, join_date string, "
    "csat_rating bigint, comments string"
)
WIDE_COLUMNS = tuple(field.split()[0] for field in WIDE_SCHEMA.split(","))


def profile_ticket_skew(tickets: DataFrame) -> SkewProfile:
    """Profile key skew for the agent, member and survey joins from one sample of ``tickets``."""
    return SkewProfile(tickets, ["agent_id"], ["member_id"], SURVEY_KEY)


def with_sla_measures(tickets: DataFrame, sla_minutes: int = SLA_MINUTES) -> DataFrame:
    """Add ``resolution_time_min`` and ``sla_met``."""
    return tickets.select("*", resolution_minutes(), sla_met(sla_minutes))


def denormalize_tickets(
    tickets: DataFrame,
    agents: DataFrame,
    members: DataFrame,
    surveys: DataFrame,
    sla_minutes: int = SLA_MINUTES,
) -> DataFrame:
    """Join ``tickets`` to agents, members and surveys, and add the SLA measures.

    Nothing is cleaned or deduplicated: each ticket row produces one row per matching survey, or a
    single row if there is none. Any extra columns in ``tickets`` come last.
    """
    skew = profile_ticket_skew(tickets)
    # Join agents last if they can be broadcast, so their columns are never shuffled. Otherwise join
    # them first, so survey comments, the largest column, are shuffled only once.
    if is_small(agents):
        joined = lookup_and_join_many(
            tickets, members, "member_id", surveys, SURVEY_KEY, skew
        )
        joined = lookup(joined, agents, ["agent_id"], skew)
    else:
        joined = lookup(skew.salted(agents), agents, ["agent_id"], skew)
        joined = lookup_and_join_many(
            joined, members, "member_id", surveys, SURVEY_KEY, skew
        )
    extra_columns = [name for name in tickets.columns if name not in TICKET_COLUMNS]
    return with_sla_measures(joined, sla_minutes).select(*WIDE_COLUMNS, *extra_columns)


def get_first_wide_rows(
    tickets: DataFrame,
    agents: DataFrame,
    members: DataFrame,
    surveys: DataFrame,
    rows: int,
) -> DataFrame:
    """Return the first ``rows`` rows of the wide table, ordered by ticket ID, rating and comment.

    Each ticket row and each matching survey produces at least one output row, so only the first
    ``rows`` of each are needed. The large tables are scanned but never shuffled.
    """
    if rows > MAX_EXTRACT_ROWS:
        raise ValueError(f"an extract holds at most {MAX_EXTRACT_ROWS} rows")
    sort_keys = ("ticket_id", "csat_rating", "comments")
    first_tickets = materialize(tickets.orderBy("ticket_id").limit(rows))

    def prefilter(df: DataFrame, *keys: str) -> DataFrame:
        return df.join(broadcast(first_tickets), list(keys), "left_semi")

    wide_df = (
        first_tickets.join(prefilter(agents, "agent_id"), "agent_id", "left")
        .join(prefilter(members, "member_id"), "member_id", "left")
        .join(
            prefilter(surveys, *SURVEY_KEY).orderBy(*sort_keys).limit(rows),
            list(SURVEY_KEY),
            "left",
        )
    )
    return (
        with_sla_measures(wide_df).select(*WIDE_COLUMNS).orderBy(*sort_keys).limit(rows)
    )


def save_wide_table(
    catalog: DeskCatalog,
    database: str,
    folder: SharedPath,
    table_format: str = "parquet",
) -> DataFrame:
    """Overwrite the wide table, creating ``database`` if needed, and return the saved table."""
    wide_df = denormalize_tickets(
        catalog.tickets, catalog.agents, catalog.members, catalog.surveys
    )
    report_schema(wide_df, WIDE_TABLE)
    create_database(catalog.spark, database, folder)
    return save_table(wide_df, database, WIDE_TABLE, folder, table_format)


def resolve_database_location(
    spark: SparkSession, output_dir: str | None, database: str
) -> SharedPath:
    """Resolve the path of ``database``.

    Prefers ``output_dir``, then the database's existing location, then the warehouse directory.
    """
    if output_dir:
        return SharedPath(spark, str(output_dir)) / f"{database}.db"
    if spark.catalog.databaseExists(database):
        return SharedPath(spark, spark.catalog.getDatabase(database).locationUri)
    return get_warehouse_folder(spark) / f"{database}.db"


def wide_table_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = DATABASE,
    table_format: str = "parquet",
) -> DataFrame:
    """Save the wide table as ``dashboard_data``, the source table for all reports."""
    folder = resolve_database_location(spark, output_dir, database)
    return save_wide_table(DeskCatalog(spark, data_dir), database, folder, table_format)


def _select_preview_ticket_ids(catalog: DeskCatalog, count: int) -> list[Row]:
    """Return the IDs of the ``count`` ticket rows with the fewest responses among the first read."""
    if count > MAX_EXTRACT_ROWS:
        raise ValueError(f"a preview holds at most {MAX_EXTRACT_ROWS} rows")
    candidates = catalog.tickets.select("ticket_id", "agent_id", "member_id").take(
        3 * count
    )
    candidate_surveys = catalog.surveys.filter(
        col("ticket_id").isin([row.ticket_id for row in candidates])
    )
    response_counts = dict(candidate_surveys.groupBy("ticket_id").count().collect())
    return sorted(candidates, key=lambda row: response_counts.get(row.ticket_id, 1))[
        :count
    ]


def wide_table_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Preview arbitrary rows (ten by default) of the wide table through its view, without saving it.

    The view is filtered to a few tickets by ticket, agent and member ID. It uses plain joins so that
    Spark pushes the predicates down to all four table scans and exchanges only matching rows.
    """
    catalog = DeskCatalog(spark, data_dir)
    joined = (
        catalog.tickets.join(catalog.agents, "agent_id", "left")
        .join(catalog.members, "member_id", "left")
        .join(catalog.surveys, list(SURVEY_KEY), "left")
    )
    view = publish_view(with_sla_measures(joined).select(*WIDE_COLUMNS), WIDE_TABLE)
    report_schema(view, WIDE_TABLE)
    preview_tickets = _select_preview_ticket_ids(catalog, rows)
    for key in ("ticket_id", "agent_id", "member_id"):
        ids = {row[key] for row in preview_tickets}
        matches_null = col(key).isNull() & lit(None in ids)
        view = view.filter(col(key).isin(list(ids - {None})) | matches_null)
    return view.limit(rows)


def csv_sample_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rows: int = 100
) -> DataFrame:
    """Export the wide table's first rows (100 by default) to a single CSV file and read it back."""
    catalog = DeskCatalog(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "csv_sample_export")
    sample = get_first_wide_rows(
        catalog.tickets, catalog.agents, catalog.members, catalog.surveys, rows
    )
    write_extract(sample, folder, "wide_table_sample")
    return read_extract(folder, "wide_table_sample", sample.schema)
