import random
from unittest import mock

from deskmetrics.operators import graph
from deskmetrics.operators.literals import create_literal_df
from deskmetrics.sources import sinks
from tests.support import assert_same_rows


def test_find_roots_resolves_long_chain_in_logarithmic_steps(spark, monkeypatch):
    monkeypatch.setattr(graph, "lookup", mock.Mock(wraps=graph.lookup))
    chain = [(node, node - 1) for node in range(1, 501)]
    cycle = [(-1, -2), (-2, -3), (-3, -4), (-4, -1), (-5, -1)]
    roots_df = graph.find_roots(
        create_literal_df(spark, chain + cycle, "node int, parent int")
    )
    expected_chain_rows = [(node, 0, node) for node, _ in chain]
    assert_same_rows(
        roots_df, expected_chain_rows + [(node, None, None) for node, _ in cycle]
    )
    assert graph.lookup.call_count <= 11


def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(80)] + [(500, 500)]
    component = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component[a] | component[b]
        component.update(dict.fromkeys(merged, merged))
    labels_df = graph.connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    assert_same_rows(
        labels_df, [(node, min(nodes)) for node, nodes in component.items()]
    )


def test_connected_components_converge_quickly_on_path_and_star_graphs(
    spark, monkeypatch
):
    overwrite_spy = mock.Mock(wraps=sinks.overwrite_table)
    monkeypatch.setattr(sinks, "overwrite_table", overwrite_spy)
    path = random.Random(4).sample(range(300), 300)
    edges = [*zip(path, path[1:]), *((1999, leaf) for leaf in range(1000, 1999))]
    labels_df = graph.connected_components(
        create_literal_df(spark, edges, "a int, b int")
    )
    assert_same_rows(
        labels_df, [(node, node // 1000 * 1000) for node in [*path, *range(1000, 2000)]]
    )
    assert overwrite_spy.call_count <= 2 * 15
