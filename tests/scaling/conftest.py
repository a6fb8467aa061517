import json

import pytest

from deskmetrics.sources.tables import DeskCatalog
from tests.support import parse_ts, write_desk


@pytest.fixture(scope="package")
def desk(spark, tmp_path_factory) -> DeskCatalog:
    """Build a catalog of 2,000 synthetic tickets, each with a survey response.

    The ticket, member and survey feeds each change 20 records, and 20 tickets are duplicated.
    """
    day, ids = parse_ts("2025-01-01"), range(2000)
    tickets = [
        (f"T{n}", day, None, "Chat", f"A{n % 100}", f"M{n}", "Low", "Open") for n in ids
    ]
    responses = (
        {"ticket_id": f"T{n}", "member_id": f"M{n}", "csat_rating": 1}
        for n in ids[3::100]
    )
    data_dir = write_desk(
        tmp_path_factory.mktemp("desk"),
        support_tickets=tickets + tickets[:20],
        agents=[(f"A{n}", None, "Amber") for n in range(100)],
        members=[(f"M{n}", 30) for n in ids[:-5]],
        survey_responses=[(f"T{n}", f"M{n}", 5, "fine") for n in ids],
        ticket_updates=[(n, "update", day, day, *tickets[n]) for n in ids[::101]],
        agent_moves=[(n, f"A{n}", "Amber", None, day) for n in range(100)],
        member_updates=[(n, "update", day, f"M{n}", 31) for n in ids[2::100]],
        survey_messages=[
            (n, day, json.dumps(response)) for n, response in enumerate(responses)
        ],
    )
    return DeskCatalog(spark, data_dir)
