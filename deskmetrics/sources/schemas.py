"""Schemas of the support desk tables and the allowed values of their categorical columns."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The valid values of channel, priority and gender.
CHANNELS = ("Phone", "Email", "Chat")
PRIORITIES = ("Low", "Medium", "High")
GENDERS = ("Male", "Female", "Non-binary")

_TEXT = StringType()
_NUMBER = LongType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TICKET_FIELDS = {
    "ticket_id": _TEXT,
    "created_at": _TIME,
    "closed_at": _TIME,
    "channel": _TEXT,
    "agent_id": _TEXT,
    "member_id": _TEXT,
    "priority": _TEXT,
    "status": _TEXT,
}
_MEMBER_FIELDS = {
    "member_id": _TEXT,
    "age": _NUMBER,
    "gender": _TEXT,
    "state": _TEXT,
    "join_date": _TEXT,
}

SCHEMAS = {
    "agents": _build_schema(
        agent_id=_TEXT, name=_TEXT, team=_TEXT, location=_TEXT, hire_date=_TEXT
    ),
    "members": _build_schema(**_MEMBER_FIELDS),
    "support_tickets": _build_schema(**_TICKET_FIELDS),
    "survey_responses": _build_schema(
        ticket_id=_TEXT, member_id=_TEXT, csat_rating=_NUMBER, comments=_TEXT
    ),
    "ticket_updates": _build_schema(
        update_id=_NUMBER,
        op=_TEXT,
        changed_at=_TIME,
        received_at=_TIME,
        **_TICKET_FIELDS,
    ),
    "survey_messages": _build_schema(
        message_id=_NUMBER, received_at=_TIME, payload=_TEXT
    ),
    "ticket_export_lines": _build_schema(
        line_id=_NUMBER, file_name=_TEXT, raw_line=_TEXT
    ),
    "agent_moves": _build_schema(
        move_id=_NUMBER, agent_id=_TEXT, team=_TEXT, location=_TEXT, effective_at=_TIME
    ),
    "ticket_links": _build_schema(
        ticket_id=_TEXT, parent_ticket_id=_TEXT, link_type=_TEXT, linked_at=_TIME
    ),
    "member_updates": _build_schema(
        change_id=_NUMBER, op=_TEXT, changed_at=_TIME, **_MEMBER_FIELDS
    ),
    "erasure_requests": _build_schema(
        request_id=_NUMBER, member_id=_TEXT, requested_at=_TIME
    ),
    "agent_shifts": _build_schema(
        shift_id=_NUMBER, agent_id=_TEXT, channel=_TEXT, starts_at=_TIME, ends_at=_TIME
    ),
    "ticket_work_log": _build_schema(
        work_id=_NUMBER,
        ticket_id=_TEXT,
        agent_id=_TEXT,
        started_at=_TIME,
        ended_at=_TIME,
    ),
}

TICKET_COLUMNS = tuple(_TICKET_FIELDS)
MEMBER_COLUMNS = tuple(_MEMBER_FIELDS)
SURVEY_COLUMNS = tuple(SCHEMAS["survey_responses"].names)

# Survey-to-ticket join key: a survey matches a ticket only if the member also matches.
SURVEY_KEY = ("ticket_id", "member_id")


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing or has the wrong data type."""


def validate_schema(df: DataFrame, table_name: str) -> None:
    """Raise :class:`SchemaMismatchError` if a declared column is missing or mistyped in ``df``."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
