"""Connected components of small graphs: paths, rings, repeated links, loops and missing ends."""

from entityforge.operators.components import connected_components


def test_components_hold_the_smallest_reachable_node(spark):
    path = [(k * 7 % 23 + 100, (k + 1) * 7 % 23 + 100) for k in range(22)]
    links = [*path, (1, 2), (2, 1), (2, 3), (3, 1), (9, 8), (9, 7), (5, 5), (6, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = {**{n: 100 for n in range(100, 123)}, 1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7}
    assert len(found) == len(expected) and {r.node: r.component for r in found} == expected


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
