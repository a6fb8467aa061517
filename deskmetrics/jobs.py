"""Job registry."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from deskmetrics.plans.cases import incidents, links
from deskmetrics.plans.dashboard import cube, heatmaps, refresh, reports, wide_table
from deskmetrics.plans.demand import arrivals, staffing
from deskmetrics.plans.ingest import agent_roster, member_list, survey_json, ticket_csv
from deskmetrics.plans.maintenance import (
    assignments,
    backfill,
    dimension_refresh,
    erasure,
    incremental,
    nightly,
    replacement,
    star_schema,
    upserts,
)
from deskmetrics.plans.members import profiles, reach, repeat_contacts
from deskmetrics.plans.models import (
    forecast,
    routing,
    segments,
    sentiment,
    ticket_outcomes,
    topics,
)
from deskmetrics.plans.quality import audits, logs, profiling, timekeeping, validation
from deskmetrics.plans.satisfaction import ratings, response, terms
from deskmetrics.plans.sla import backlog, resolution_times, targets, trends
from deskmetrics.plans.workforce import handoffs, performance, time_use, workload
from deskmetrics.streaming import (
    breach_alerts,
    closure_surveys,
    episodes,
    live_tickets,
    open_backlog,
    update_intake,
)

Job = Callable[..., DataFrame]

JOBS: tuple[Job, ...] = (
    cube.kpi_cube,
    heatmaps.csat_by_demographic,
    heatmaps.csat_heatmap,
    refresh.dashboard_refresh,
    reports.agent_weekly_summary,
    reports.agent_weeks_first_ten,
    reports.daily_metrics,
    reports.team_csat_trends,
    reports.agent_leaderboard,
    reports.team_sla,
    reports.daily_volume,
    reports.location_csat,
    wide_table.wide_table_publish,
    wide_table.wide_table_preview,
    wide_table.csv_sample_export,
    incidents.incident_impact,
    links.linked_ticket_cases,
    links.ticket_origin_chains,
    arrivals.hourly_arrival_profile,
    arrivals.volume_anomalies,
    staffing.staffing_plan,
    agent_roster.agent_typed_load,
    member_list.member_typed_load,
    survey_json.survey_json_ingest,
    ticket_csv.ticket_csv_ingest,
    assignments.agent_assignment_history,
    backfill.wide_table_backfill,
    incremental.wide_table_incremental_refresh,
    incremental.daily_metrics_restatement,
    upserts.ticket_upsert,
    upserts.survey_upsert,
    dimension_refresh.wide_table_dimension_refresh,
    replacement.wide_table_atomic_replace,
    erasure.member_erasure,
    star_schema.star_schema_load,
    nightly.nightly_desk_load,
    profiles.member_service_profile,
    profiles.member_cohort_contacts,
    reach.approx_members_served,
    reach.frequent_contact_members,
    repeat_contacts.first_contact_resolution,
    repeat_contacts.channel_switch_matrix,
    forecast.volume_forecast,
    routing.agent_routing,
    segments.member_segments,
    sentiment.comment_sentiment,
    ticket_outcomes.sla_miss_prediction,
    ticket_outcomes.resolution_time_prediction,
    ticket_outcomes.csat_prediction,
    topics.comment_topics,
    audits.survey_match_audit,
    audits.report_inflation_audit,
    logs.change_feed_audit,
    logs.roster_drift_audit,
    timekeeping.rota_double_bookings,
    timekeeping.work_log_audit,
    profiling.source_column_profile,
    validation.ticket_validation,
    ratings.csat_resolution_correlation,
    ratings.agent_csat_adjusted,
    ratings.csat_bootstrap_intervals,
    response.survey_invite_sample,
    response.survey_response_rates,
    response.weighted_csat,
    terms.comment_term_ratings,
    backlog.backlog_aging,
    resolution_times.resolution_percentiles,
    resolution_times.approx_resolution_percentiles,
    resolution_times.resolution_survival,
    targets.sla_threshold_curve,
    targets.business_hours_sla,
    trends.team_weekly_change,
    trends.rolling_team_sla,
    trends.team_sla_as_of,
    trends.sla_change_drivers,
    handoffs.ticket_lifecycle,
    handoffs.handoff_cost,
    handoffs.agent_handoff_rank,
    performance.case_mix_adjusted_sla,
    performance.top_agents_per_team,
    performance.agent_tenure_curve,
    performance.sla_miss_streaks,
    performance.quality_review_sample,
    workload.agent_daily_occupancy,
    workload.sla_by_agent_load,
    time_use.ticket_time_breakdown,
    time_use.shift_utilization,
    breach_alerts.stream_sla_breach_alerts,
    closure_surveys.stream_closure_survey_match,
    episodes.stream_member_episodes,
    live_tickets.stream_ticket_enrichment,
    live_tickets.stream_daily_metrics,
    live_tickets.stream_team_sla_windows,
    open_backlog.stream_open_backlog,
    update_intake.stream_update_intake,
)


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def get_equivalent_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL over the input tables, or None if it has none."""
    package = inspect.getmodule(job).__package__
    if not package:
        return None
    sql_file = resources.files(package) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
