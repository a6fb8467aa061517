from deskmetrics.plans.quality.validation import validate_tickets
from tests.scaling.work import get_executed_plan_nodes, count_exchanged_rows


def test_only_duplicate_tickets_are_aggregated_as_full_rows(desk, as_if_large):
    validated_df = validate_tickets(desk.tickets, desk.agents, desk.members)
    aggregate_row_counts = [
        node.metrics().apply("numOutputRows").value()
        for node in get_executed_plan_nodes(validated_df)
        if node.nodeName() == "HashAggregate"
        and "channel" in list(node.schema().fieldNames())
    ]
    assert max(aggregate_row_counts) <= 40
    assert sorted(row.copies for row in validated_df.collect()) == [1] * 1980 + [2] * 20


def test_only_unknown_member_ids_are_broadcast(desk):
    validated_df = validate_tickets(desk.tickets, desk.agents, desk.members)
    assert (
        count_exchanged_rows([validated_df], "member_id", by="BroadcastExchange") == 5
    )
    unknown_ids = [
        row.member_id
        for row in validated_df.collect()
        if "unknown_member" in row.broken_rules
    ]
    assert sorted(unknown_ids) == [f"M{n}" for n in range(1995, 2000)]
