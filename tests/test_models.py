"""Models beat their baselines on holdout data, avoid data leakage, and can be reloaded."""

import random
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from deskmetrics.functions.measures import sla_met
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.plans.models import features, ticket_outcomes
from deskmetrics.plans.models.forecast import volume_forecast
from deskmetrics.plans.models.regression import OffsetModel
from deskmetrics.plans.models.routing import agent_routing
from deskmetrics.plans.models.segments import reseed_empty_segments, member_segments
from deskmetrics.plans.models.sentiment import comment_sentiment, score_comments
from deskmetrics.plans.models.topics import comment_topics
from deskmetrics.sources.folders import SharedPath
from deskmetrics.sources.tables import DeskCatalog
from tests.odd_desk import generate_edge_case_tables
from tests.support import assert_same_rows, parse_ts, make_df, run_sql, write_desk

OUTCOMES_SQL = """
    SELECT
        ticket_id, channel, created_at::DATE AS day, avg(csat_rating) AS rating,
        date_diff('second', created_at, closed_at) / 60 AS minutes,
        (SELECT max(created_at)::DATE FROM support_tickets) - created_at::DATE AS age
    FROM (SELECT DISTINCT * FROM support_tickets)
    LEFT JOIN (FROM survey_responses WHERE csat_rating BETWEEN 1 AND 5) USING (ticket_id, member_id)
    GROUP BY ticket_id, channel, created_at, closed_at
"""


@pytest.fixture(scope="module")
def outcomes(medium_desk) -> pd.DataFrame:
    pdf = run_sql(OUTCOMES_SQL, medium_desk).to_pandas().fillna({"channel": "none"})
    pdf["miss"] = 1 - (pdf.minutes <= 60)
    pdf["log_minutes"] = np.log1p(pdf.minutes.where(pdf.minutes >= 0))
    return pdf.set_index("ticket_id").sort_index()


def run_scoring_job(job, spark, data_dir, output_dir) -> pd.DataFrame:
    return (
        job(spark, data_dir, str(output_dir))
        .toArrow()
        .to_pandas()
        .set_index("ticket_id")
        .sort_index()
    )


def compute_holdout_rmse(
    outcomes, label_col, predictions, by_channel=True
) -> tuple[float, float]:
    """Return the holdout RMSE of ``predictions`` and of the training-mean baseline."""
    train = outcomes[outcomes.age >= 56]
    holdout = outcomes[outcomes.age < 56]
    assert list(predictions.index) == list(holdout.index) and predictions.notna().all()
    baseline = train[label_col].mean()
    if by_channel:
        baseline = holdout.channel.map(
            train.groupby("channel")[label_col].mean()
        ).fillna(baseline)
    return tuple(
        ((y_pred - holdout[label_col]) ** 2).mean() ** 0.5
        for y_pred in (predictions, baseline)
    )


def read_evaluation_metrics(output_dir, model_name) -> list[float]:
    return list(pd.read_parquet(output_dir / f"{model_name}_evaluation").iloc[0])


def test_sla_miss_model_beats_channel_rates_and_reloads(
    spark, medium_desk, outcomes, tmp_path
):
    predictions = run_scoring_job(
        ticket_outcomes.sla_miss_prediction, spark, medium_desk, tmp_path
    )
    model_rmse, baseline_rmse = compute_holdout_rmse(
        outcomes, "miss", predictions.miss_probability
    )
    assert model_rmse**2 < 0.95 * baseline_rmse**2
    assert read_evaluation_metrics(tmp_path, "sla_miss")[1:] == pytest.approx(
        [model_rmse, baseline_rmse]
    )
    assert (predictions.missed == outcomes.miss[predictions.index]).all()

    catalog = DeskCatalog(spark, medium_desk)
    loaded_model = OffsetModel.load(
        features.SLA_MISS_SPEC, SharedPath(spark, str(tmp_path / "sla_miss_model"))
    )
    rescored = loaded_model.score(
        features.build_opening_examples(catalog.tickets, catalog.agents, sla_met())
    )
    rescored = dict(rescored.select("ticket_id", "prediction").collect())
    assert [rescored[ticket] for ticket in predictions.index] == pytest.approx(
        list(predictions.miss_probability)
    )


def test_resolution_model_beats_channel_means_and_upper_bound_is_calibrated(
    spark, medium_desk, outcomes, tmp_path
):
    predictions = run_scoring_job(
        ticket_outcomes.resolution_time_prediction, spark, medium_desk, tmp_path
    )
    model_rmse, baseline_rmse = compute_holdout_rmse(
        outcomes, "log_minutes", np.log1p(predictions.predicted_minutes)
    )
    assert model_rmse < 0.95 * baseline_rmse
    assert read_evaluation_metrics(tmp_path, "resolution_time")[1:] == pytest.approx(
        [model_rmse, baseline_rmse]
    )
    labeled = predictions[predictions.actual_minutes >= 0]
    assert 0.87 < (labeled.actual_minutes <= labeled.upper_minutes).mean() < 0.93
    assert predictions.predicted_minutes.between(0, predictions.upper_minutes).all()


def test_csat_model_beats_global_mean(spark, medium_desk, outcomes, tmp_path):
    predictions = run_scoring_job(
        ticket_outcomes.csat_prediction, spark, medium_desk, tmp_path
    )
    closed_tickets = outcomes.dropna(subset="minutes")
    model_rmse, baseline_rmse = compute_holdout_rmse(
        closed_tickets, "rating", predictions.predicted_csat, by_channel=False
    )
    assert model_rmse < 0.9 * baseline_rmse
    assert read_evaluation_metrics(tmp_path, "csat")[1:] == pytest.approx(
        [model_rmse, baseline_rmse]
    )
    assert predictions.predicted_csat.between(1, 5).all()


def test_forecast_beats_recent_mean(spark, medium_desk, outcomes, tmp_path):
    forecast = volume_forecast(spark, medium_desk, str(tmp_path)).toArrow().to_pandas()
    channel_group = outcomes.channel.where(
        outcomes.channel.isin(["Phone", "Email", "Chat"]), "Other"
    )
    daily_counts = Counter(zip(channel_group, outcomes.day))
    assert len(forecast) == 112
    assert list(forecast.actual_tickets) == [
        daily_counts[k] for k in zip(forecast.channel_group, forecast.day)
    ]
    recent_mean = forecast.channel_group.map(
        channel_group[outcomes.age.between(28, 55)].value_counts() / 28
    )
    model_mae = (forecast.forecast_tickets - forecast.actual_tickets).abs().mean()
    baseline_mae = (recent_mean - forecast.actual_tickets).abs().mean()
    assert model_mae < 0.75 * baseline_mae
    assert read_evaluation_metrics(tmp_path, "volume") == pytest.approx(
        [model_mae, baseline_mae]
    )


def alter_recent_rows(days: int, table: str, alter) -> dict[str, list[tuple]]:
    """Return the edge-case tables, altering ``table`` for tickets from the last ``days`` days."""
    tables = generate_edge_case_tables()
    created_dates = {row[0]: row[1].date() for row in tables["support_tickets"]}
    cutoff_date = max(created_dates.values()) - timedelta(days=days - 1)
    recent_ids = {ticket for ticket, day in created_dates.items() if day >= cutoff_date}
    return tables | {
        table: [alter(row) if row[0] in recent_ids else row for row in tables[table]]
    }


def closed_at_once(ticket: tuple) -> tuple:
    return (*ticket[:2], ticket[1], *ticket[3:7], "Altered")


@pytest.mark.parametrize(
    ("job", "actual", "days", "table", "alter"),
    [
        (
            ticket_outcomes.sla_miss_prediction,
            "missed",
            56,
            "support_tickets",
            closed_at_once,
        ),
        (
            ticket_outcomes.resolution_time_prediction,
            "actual_minutes",
            56,
            "support_tickets",
            closed_at_once,
        ),
        (
            ticket_outcomes.csat_prediction,
            "actual_csat",
            56,
            "survey_responses",
            lambda s: s[:2],
        ),
        (
            volume_forecast,
            "actual_tickets",
            28,
            "support_tickets",
            lambda ticket: ticket[:3],
        ),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_desk, tmp_path, job, actual, days, table, alter
):
    altered_dir = write_desk(tmp_path, **alter_recent_rows(days, table, alter))
    before, after = (
        job(spark, data_dir).toArrow() for data_dir in (odd_desk, altered_dir)
    )
    assert Counter(before[actual].to_pylist()) != Counter(after[actual].to_pylist())
    assert_same_rows(
        before.drop_columns(actual), after.drop_columns(actual), tolerance=1e-7
    )
    assert np.isfinite(before.columns[-1].to_numpy()).all()


def test_sentiment_has_high_holdout_auc_and_ignores_case(spark, medium_desk, tmp_path):
    predictions = (
        comment_sentiment(spark, medium_desk, str(tmp_path)).toArrow().to_pandas()
    )
    low_scores, other_scores = (
        predictions.low_probability[predictions.is_low == label].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(low_scores[:, None] - other_scores).mean() + 1) / 2
    assert auc > 0.9
    assert read_evaluation_metrics(tmp_path, "sentiment") == pytest.approx(
        [len(low_scores) + len(other_scores), auc], abs=1e-3
    )

    # Synthetic comments; the last puts its complaint after a long prefix to catch truncation.
    comments = [
        "Awful straße",
        "  AWFUL STRASSE ",
        "zzz " * 9000,
        "zzz " * 9000 + "awful, frankly",
    ]
    comments_df = make_df(
        spark, "survey_responses", [{"comments": text} for text in comments]
    )
    scored_df = score_comments(comments_df, str(tmp_path / "sentiment_model"))
    mixed_case_score, uppercase_score, filler_score, long_complaint_score = (
        row.low_probability for row in scored_df.collect()
    )
    assert mixed_case_score == uppercase_score
    assert long_complaint_score > filler_score


def test_sentiment_does_not_train_on_holdout_rows(spark, odd_desk, tmp_path):
    surveys = generate_edge_case_tables()["survey_responses"]
    relabeled = [
        (*s[:2], 1, s[3]) if (s[0] or "").endswith(("0", "5")) else s for s in surveys
    ]
    before_df, after_df = (
        comment_sentiment(spark, data_dir)
        .select("comments", "low_probability")
        .distinct()
        for data_dir in (odd_desk, write_desk(tmp_path, survey_responses=relabeled))
    )
    assert_same_rows(before_df, after_df, tolerance=1e-6)


@pytest.mark.parametrize("desk", ["medium_desk", "odd_desk"])
def test_segments_are_compact_and_stable(spark, request, desk):
    assignments = (
        member_segments(spark, request.getfixturevalue(desk)).toArrow().to_pandas()
    )
    points = assignments[["sla_share", "phone_share", "high_share"]].assign(
        size=np.log(assignments.tickets)
    )
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(assignments.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        squared_distances[assignments.index, assignments.segment].sum()
        <= 0.5 * (points**2).sum().sum()
    )
    assert (squared_distances.argmin(axis=1) == assignments.segment).mean() >= 0.97


def test_empty_segments_are_reseeded_at_farthest_points(spark):
    points_df = create_literal_df(
        spark, [([0.0],), ([1.0],), ([5.0],), ([9.0],)], "point array<double>"
    )
    assert reseed_empty_segments(points_df, [[0.5], [100.0]], 3) == [
        [0.5],
        [5.0],
        [9.0],
    ]


def test_topic_model_recovers_known_topics_and_ignores_sentiment_words(spark, tmp_path):
    # Synthetic comments on three topics, each prefixed with a word that only conveys sentiment.
    topics = [
        {"card", "chip", "till", "blocked", "pin"},
        {"loan", "rate", "instalment", "payoff", "dealer"},
        {"app", "login", "password", "screen", "tablet"},
    ]
    rng = random.Random(2)
    surveys = [
        ("T0", "M1", None, "Wonderful!"),
        ("T0", "M1", 1, None),
        ("T0", "M1", 1, "123"),
    ]
    for n in range(1, 1501):
        rating, sentiment_word = rng.choice([(1, "Dreadful"), (5, "Wonderful")])
        keywords = rng.sample(sorted(topics[n % 3]), 3)
        surveys.append(
            (
                f"T{n}",
                "M1",
                rating,
                f"{sentiment_word}! The {' and the '.join(keywords)}.",
            )
        )
    topic_rows = comment_topics(
        spark, write_desk(tmp_path, survey_responses=surveys * 2)
    ).collect()
    assert {frozenset(row.keywords.split(", ")): row.surveys for row in topic_rows} == {
        frozenset({""}): 1,
        **{frozenset(topic): 500 for topic in topics},
    }


def test_topic_count_is_not_capped(spark, tmp_path):
    # Synthetic four-letter words, five per topic.
    vocabulary = [
        "q" + "".join(letters) for letters in product("bcdfghjklmn", repeat=3)
    ]
    topics = [vocabulary[start : start + 5] for start in range(0, 260 * 5, 5)]
    rng = random.Random(3)
    comments = [" ".join(rng.sample(topic, 5)) for topic in topics * 10]
    surveys = [(f"T{n}", "M1", 4, comment) for n, comment in enumerate(comments)]
    topic_rows = comment_topics(
        spark, write_desk(tmp_path, survey_responses=surveys)
    ).collect()
    assert {frozenset(row.keywords.split(", ")): row.surveys for row in topic_rows} == {
        frozenset(topic): 10 for topic in topics
    }


def test_each_location_has_distinct_offset(spark, tmp_path):
    created_at = parse_ts("2025-01-01 10:00")
    site_ids = range(40)
    agents = [(f"A{n}", None, None, f"Site {n}") for n in site_ids] + [
        ("new", None, None, "SITE 0 ")
    ]
    tickets = [
        (f"T{n}", created_at, created_at + timedelta(hours=n), None, f"A{n}")
        for n in site_ids
    ]
    examples_df = features.build_opening_examples(
        make_df(
            spark,
            "support_tickets",
            [*tickets, ("T", created_at, created_at, None, "new")],
        ),
        make_df(spark, "agents", agents),
        features.log_minutes(),
    )
    model = OffsetModel.fit(
        features.LOG_MINUTES_SPEC, examples_df, SharedPath(spark, str(tmp_path))
    )
    offsets = dict(model.offsets["location_label"].collect())
    assert len(set(offsets.values())) == 40
    assert sorted(offsets, key=offsets.get) == [f"site {n}" for n in site_ids]


def test_routing_prefers_high_performing_agents_and_balances_load(
    spark, tmp_path, as_if_large
):
    agent_profiles = {
        "quick": (10, 5),
        "decent": (20, 5),
        "slow": (600, 1),
        "departed": (1, 5),
    }
    tickets, surveys = [], []
    for agent, (minutes, rating) in agent_profiles.items():
        for day in range(60):
            created_at = parse_ts("2025-01-01 10:00") + timedelta(days=day)
            closed_at = created_at + timedelta(minutes=minutes)
            tickets.append(
                (f"{agent}{day}", created_at, closed_at, "Chat", agent, "M1", "Low")
            )
            surveys.append((f"{agent}{day}", "M1", rating))
    open_tickets = [
        (f"low{n}", created_at, None, "chat ", "slow", None, "Low") for n in range(10)
    ]
    open_tickets += [
        ("urgent", created_at, None, "Chat", None, "M404", "High"),
        ("kept", created_at, None, "Chat", "decent", "M1", None),
        ("no channel", created_at, None, None, None, "M1", "Low"),
        ("unstaffed", created_at, None, "Email", None, "M1", "Low"),
    ]
    active_agents = [(agent,) for agent in agent_profiles if agent != "departed"]
    data_dir = write_desk(
        tmp_path,
        agents=active_agents,
        support_tickets=tickets + open_tickets * 2,
        survey_responses=surveys,
    )

    rows = agent_routing(spark, data_dir).collect()
    assignments = {row.ticket_id: row.recommended_agent_id for row in rows}
    assert len(rows) == len(open_tickets)
    assert (assignments["urgent"], assignments["kept"]) == ("quick", "decent")
    agent_load = Counter(assignments.values())
    assert agent_load["quick"] > agent_load["decent"] > 1
    assert set(agent_load) == {"quick", "decent"}


def test_routing_balances_equivalent_idle_agents_across_channels(spark, tmp_path):
    agents = [f"A{n}" for n in range(12)]
    created_at = parse_ts("2025-01-01 10:00")
    channels = ["Phone", "Email", "Chat"]
    closed_tickets = [
        (agent + c, created_at, created_at, c, agent)
        for agent in agents
        for c in channels
    ]
    open_tickets = [
        (f"T{n}", created_at, None, c) for n, c in enumerate([*channels, None] * 3)
    ]
    data_dir = write_desk(
        tmp_path, agents=zip(agents), support_tickets=closed_tickets + open_tickets
    )
    assigned_agents = [
        row.recommended_agent_id for row in agent_routing(spark, data_dir).collect()
    ]
    assert sorted(assigned_agents) == sorted(agents)
