from deskmetrics.operators.as_of import join_as_of
from deskmetrics.plans.maintenance.star_schema import star_schema_load
from tests.scaling.work import get_executed_plan_nodes, count_exchanged_rows


def test_fact_rows_are_not_shuffled_with_agent_columns(spark, desk, as_if_large):
    star_df = star_schema_load(spark, desk.data_dir)
    assert count_exchanged_rows([star_df], "team") < 200
    assert [row.team for row in star_df.collect()] == ["Amber"] * 2000


def test_as_of_join_shuffles_tickets_once_without_hash_column(desk, as_if_large):
    teams = desk.moves.select("agent_id", "effective_at", "team")
    tickets = desk.tickets.select("ticket_id", "agent_id", "created_at")
    joined = join_as_of(tickets, teams, "agent_id", "created_at", "effective_at")
    shuffles = [
        node
        for node in get_executed_plan_nodes(joined)
        if node.nodeName() == "Exchange"
    ]
    shuffle_columns = [list(node.schema().fieldNames()) for node in shuffles]
    # Expect the three ticket columns plus the row type, the history entry and the slice ID.
    assert [len(names) for names in shuffle_columns if "ticket_id" in names] == [6]
    assert [row.team for row in joined.collect()] == ["Amber"] * 2020
