"""Generate a small synthetic help desk dataset covering the edge cases its tables allow.

Timestamps lie on a coarse grid, so ties and exact boundary values are common. Keys are skewed:
one member, one agent, one ticket's duplicates, one ticket's updates and one parent ticket each
account for about a third of the rows in the relevant table.
"""

import json
import random
from datetime import datetime, timedelta

# The date range covers a year boundary, a month without tickets and a daylight saving transition.
START = datetime(2024, 11, 20)
DAY_OFFSETS = [day for day in range(150) if (START + timedelta(days=day)).month != 2]

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
RESOLUTION_TIMES = [
    None,
    timedelta(0),
    -HOUR * 30,
    -HOUR * 200,
    timedelta(minutes=-7, seconds=-1),
    timedelta(minutes=5),
    timedelta(minutes=17, seconds=31),
    HOUR,
    HOUR + MICROSECOND,
    HOUR + timedelta(seconds=1),
    HOUR * 4,
    HOUR * 6,
    HOUR * 24,
    HOUR * 168,
    HOUR * 900,
]

AGENT_IDS = ["A1"] * 4 + ["A2", "A3", "A4", "A5", "A10", "A404", "", None]
MEMBER_IDS = (
    ["M1"] * 20 + [f"M{number}" for number in range(2, 38)] + ["M404", "", None, None]
)
CHANNELS = ["Phone", "Phone", "Email", "Chat", "phone", "Chat ", "", None]
PRIORITIES = ["Low", "Medium", "High", "HIGH", None]
STATUSES = ["Closed", "Closed", "Open", "Pending", " open ", "PENDING", "\tOpen", None]
COMMENTS = [
    None,
    "",
    "  ",
    "42",
    "Good, GOOD service",
    ' slow "and" rude\\ ',
    "très bien\r\nmerci",
    "まあまあ 😊",
    "\\N",
    "long " * 3000 + "tail",
]

AGENTS = [
    ("A1", 'Robo, "the" Assistant', "Amber", "North, Pier 2", "2024-12-01"),
    ("A2", "Zoë", "Amber", "Südhafen", " 2020-02-29 "),
    ("A3", "Zoë", "amber", None, "2021-02-29"),
    ("A4", None, None, "Südhafen", "01/02/2020"),
    ("A5", "Idle Once", "Birch", "", None),
    ("A10", "Tenth", "Amber", "Südhafen", "2024-1-5"),
    ("A77", "Never Busy", "Cobalt", "Elsewhere", "2019-01-01"),
]


def _random_timestamp(rng: random.Random) -> datetime:
    offset = rng.choice(
        [timedelta(0)] * 3
        + [MICROSECOND, -MICROSECOND, HOUR * 2.5, timedelta(seconds=0.9)]
    )
    return (
        START
        + timedelta(days=rng.choice(DAY_OFFSETS), hours=rng.choice([0, 6, 12, 17, 18]))
        + offset
    )


def _generate_ticket(rng: random.Random, ticket_id: str, created_at: datetime) -> tuple:
    resolution_time = rng.choice(RESOLUTION_TIMES)
    closed_at = None if resolution_time is None else created_at + resolution_time
    attributes = [
        rng.choice(values)
        for values in (CHANNELS, AGENT_IDS, MEMBER_IDS, PRIORITIES, STATUSES)
    ]
    return (ticket_id, created_at, closed_at, *attributes)


def _generate_members(rng: random.Random) -> list[tuple]:
    return [
        (
            f"M{number}",
            rng.choice([None, -4, 0, 17, 18, 35, 39, 120, 121]),
            rng.choice(
                ["Male", "Female", "Non-binary", " FEMALE", "NON-BİNARY", "", None]
            ),
            rng.choice(["CA", " ny ", "??", "ÉA", "CAL", "TX\n", None]),
            rng.choice(
                ["2024-11-30", "2025-01-01 ", "2023-02-30", "2024-12-31\n", "", None]
            ),
        )
        for number in range(1, 45)
    ]


def _generate_surveys(rng: random.Random, tickets: list[tuple]) -> list[tuple]:
    surveys = []
    for ticket in rng.choices(tickets, k=500) + [tickets[1]] * 250:
        ticket_id = rng.choice([ticket[0]] * 20 + [None, "T404404"])
        member_id = rng.choice([ticket[5]] * 10 + [None, "M2"])
        rating = rng.choice([1, 2, 3, 4, 5, 5, 0, 10, None])
        surveys.append((ticket_id, member_id, rating, rng.choice(COMMENTS)))
    return surveys


def _generate_updates(rng: random.Random, tickets: list[tuple]) -> list[tuple]:
    ids = [ticket[0] for ticket in tickets[:40]] + [
        f"T{number}" for number in range(7000, 7060)
    ]
    opened_at_by_id = {ticket_id: _random_timestamp(rng) for ticket_id in ids}
    updates = []
    for update_id in rng.sample(range(10_000), 450):
        ticket_id = ids[-1] if rng.random() < 1 / 3 else rng.choice(ids)
        changed_at = opened_at_by_id[ticket_id] + HOUR * rng.choice(
            [0, 0.5, 1, 1, 2, 30, rng.random()]
        )
        received_at = changed_at + rng.choice(
            [-HOUR, MICROSECOND, HOUR, HOUR + MICROSECOND, HOUR * 100]
        )
        created_at = opened_at_by_id[ticket_id] + HOUR * rng.choice([0, 0, -24, 1])
        row_image = list(_generate_ticket(rng, ticket_id, created_at))
        row_image[2] = rng.choice([row_image[2], None])
        row_image[5] = rng.choice(["M1", "M1", "", None])
        op = rng.choice(["insert", "update", "update", "update", "delete", "DELETE"])
        updates.append((update_id, op, changed_at, received_at, *row_image))
    return updates + rng.choices(updates, k=60)


def _generate_messages(rng: random.Random, updates: list[tuple]) -> list[tuple]:
    messages = []
    for message_id, update in enumerate(rng.choices(updates, k=200)):
        response = {
            "ticket_id": rng.choice([update[4]] * 9 + ["", 7, None]),
            "member_id": rng.choice([update[9]] * 9 + [1]),
            "csat_rating": rng.choice([1, 3, 5, "4", "five", 3.5, 4.0, 6, None]),
            "comments": rng.choice([*COMMENTS, 12, {"text": "nested"}]),
        }
        valid_json = json.dumps(response)
        payload = rng.choice(
            [valid_json] * 12
            + [None, "", valid_json[:-3], f"[{valid_json}]", valid_json + "x"]
        )
        delay = rng.choice(
            [-MICROSECOND, timedelta(0), HOUR, HOUR * 72, HOUR * 72 + MICROSECOND]
        )
        messages.append((message_id, (update[6] or update[2]) + delay, payload))
    return messages + rng.choices(messages, k=30)


def _generate_export_lines() -> list[tuple]:
    lines = [
        "ticket_id,created_at,closed_at,channel,agent_id,member_id,priority,status",
        None,
        "",
        " ",
        "T1,2025-03-09 02:30:00,,Phone,A1,M1,Low,Open",
        "T1,2025-03-09 02:30:00,,Phone,A1,M1,Low,Open",
        '"T2","2025-01-01 10:00:00.5","2025-01-01 11:00:00.123456","a, b",""," M1 ","""","x""y"',
        ",2025-01-01 10:00:00,,,,,,",
        "T3,2025-02-30 10:00:00,,,,,,",
        "T4,2025-01-01 10:00:00,2025-01-01T11:00:00,,,,,",
        "T5,2025-01-01 10:00:00,,,,,,,",
        'T6,2025-01-01 10:00:00,,Ph"one,,,,',
        'T7,2025-01-01 10:00:00,,,,,,"open',
        "T8;2025-01-01 10:00:00;;;;;;",
    ]
    return [(line_id, "desk.csv", line) for line_id, line in enumerate(lines)]


def _generate_moves(rng: random.Random) -> list[tuple]:
    timestamps = [_random_timestamp(rng) for _ in range(25)]
    return [
        (
            move_id,
            rng.choice([agent for agent in AGENT_IDS if agent not in (None, "A5")]),
            rng.choice(["Amber", "Amber", "Birch", None]),
            rng.choice(["Südhafen", None]),
            rng.choice(timestamps),
        )
        for move_id in rng.sample(range(1000), 120)
    ]


def _generate_links(rng: random.Random, ids: list[str]) -> list[tuple]:
    chain = rng.sample(ids[:40], 40)
    pairs = list(zip(chain, chain[1:]))
    pairs += [(child, "T404404") for child in ids[40:90]]
    pairs += [
        (ids[90], ids[91]),
        (ids[91], ids[92]),
        (ids[92], ids[90]),
        (ids[93], ids[90]),
    ]
    pairs += [(ids[94], ids[94]), (ids[95], ids[96]), (ids[96], ids[95])]
    pairs += [(rng.choice(ids[100:140]), rng.choice(ids[100:160])) for _ in range(50)]
    links = [
        (*pair, rng.choice(["duplicate", None]), START + HOUR * rng.randrange(2))
        for pair in pairs
    ]
    return links + rng.choices(links, k=10)


def _generate_member_updates(rng: random.Random) -> list[tuple]:
    row_images = (
        _generate_members(rng)[:25]
        + _generate_members(rng)[:25]
        + [("M404", 50, "Male", "TX", None)]
    )
    timestamps = [_random_timestamp(rng) for _ in range(12)]
    changes = [
        (
            change_id,
            rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            rng.choice(timestamps),
            *(row_images[0] if rng.random() < 1 / 3 else rng.choice(row_images)),
        )
        for change_id in rng.sample(range(-50, 1000), 120)
    ]
    return changes + rng.choices(changes, k=15)


def _generate_erasure_requests(rng: random.Random) -> list[tuple]:
    member_ids = ["M1", "M1", "M2", "M7", "M44", "M404", "M505", None]
    return [
        (request_id, member_id, _random_timestamp(rng))
        for request_id, member_id in enumerate(member_ids)
    ]


def _generate_shifts(rng: random.Random) -> list[tuple]:
    shifts = []
    for shift_id in range(300):
        start = _random_timestamp(rng) + timedelta(days=rng.choice([0, 7]))
        end = (
            None
            if (duration := rng.choice(RESOLUTION_TIMES)) is None
            else start + duration
        )
        shifts.append(
            (shift_id, rng.choice(AGENT_IDS), rng.choice(CHANNELS), start, end)
        )
    return shifts


def _generate_work_log(rng: random.Random, tickets: list[tuple]) -> list[tuple]:
    hot_key_ticket = next(
        ticket for ticket in tickets if ticket[2] == ticket[1] + HOUR * 900
    )
    entries = []
    for work_id, ticket in enumerate(
        rng.choices(tickets[:300], k=600) + [hot_key_ticket] * 300
    ):
        start = ticket[1] + HOUR * rng.choice([-1, 0, 0.5, 2, 2, rng.random() * 900])
        end = (
            None
            if (duration := rng.choice(RESOLUTION_TIMES[:-3])) is None
            else start + duration
        )
        ticket_id = rng.choice([ticket[0]] * 20 + [None, "T404404"])
        entries.append((work_id, ticket_id, rng.choice(AGENT_IDS), start, end))
    return entries + rng.choices(entries, k=40)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of all thirteen tables, keyed by table name and in random order."""
    rng = random.Random(seed)
    secondary_rng = random.Random(seed + 100)
    tickets = [
        _generate_ticket(rng, f"T{number}", _random_timestamp(rng))
        for number in range(700, 1400)
    ]
    updates = _generate_updates(rng, tickets)
    tables = {
        "agents": list(AGENTS),
        "members": _generate_members(rng),
        "support_tickets": tickets + [tickets[0]] * 350 + rng.choices(tickets, k=30),
        "survey_responses": _generate_surveys(rng, tickets),
        "ticket_updates": updates,
        "survey_messages": _generate_messages(rng, updates),
        "ticket_export_lines": _generate_export_lines(),
        "agent_moves": _generate_moves(rng),
        "ticket_links": _generate_links(rng, [ticket[0] for ticket in tickets]),
        "member_updates": _generate_member_updates(secondary_rng),
        "erasure_requests": _generate_erasure_requests(secondary_rng),
        "agent_shifts": _generate_shifts(secondary_rng),
        "ticket_work_log": _generate_work_log(secondary_rng, tickets),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
