"""Connected components on hand-built links."""

import random

from carteira.operators.graph import company_groups, connected_components


def test_a_long_chain_is_one_component(spark):
    nodes = list(range(500))
    random.Random(3).shuffle(nodes)
    links = list(zip(nodes, nodes[1:]))
    df = connected_components(spark.createDataFrame(links, "src long, dst long"))
    got = {r.node: r.component for r in df.collect()}
    assert got == {n: 0 for n in range(500)}


def test_stars_loops_and_repeated_links(spark):
    links = [(9, n) for n in range(20, 60)] + [(3, 20), (20, 3), (3, 20), (7, 7), (None, 5), (5, None)]
    df = connected_components(spark.createDataFrame(links, "src long, dst long"))
    got = {r.node: r.component for r in df.collect()}
    assert got == {3: 3, 9: 3, 7: 7} | {n: 3 for n in range(20, 60)}


def test_no_links_give_no_nodes(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_codes_chained_by_renames_form_one_issuer(spark):
    rows = spark.createDataFrame(
        [(f"C{i:03d}", f"N{j:03d}") for i in range(150) for j in (i, i + 1)] + [("", "N000"), ("ZZ", "alone")],
        "codigo string, acao string")
    got = {tuple(r) for r in company_groups(rows).collect()}
    assert got == {(f"C{i:03d}", "C000", 150, 151) for i in range(150)} | {("ZZ", "ZZ", 1, 1)}
