"""Connected components, and the issuer groups built on them.

Components are found by star contraction: every node hands its neighbours the
smallest node it knows, first upwards (large star), then downwards (small
star), until each component is a star around its smallest node.  The number
of passes grows with the logarithm of the longest chain.  Hot nodes only ever
meet a minimum, which is combined before the shuffle, and a join that adaptive
execution can split.  Every pass ends in a reliable checkpoint.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stars(edges: DataFrame, upwards: bool) -> DataFrame:
    """One contraction step over edges with ``src`` > ``dst``."""
    if upwards:
        around = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    else:
        around = edges
    least = around.groupBy("src").agg(F.min("dst").alias("least"))
    linked = around.join(least, "src").withColumn("least", F.least("least", "src"))
    if upwards:
        return (linked.where(F.col("dst") > F.col("src"))
                .select(F.col("dst").alias("src"), F.col("least").alias("dst")).distinct())
    inner = linked.where(F.col("dst") > F.col("least")).select(
        F.col("dst").alias("src"), F.col("least").alias("dst"))
    return inner.unionByName(
        least.select("src", F.col("least").alias("dst"))).distinct()


def _signature(edges: DataFrame):
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(src, dst))")).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the undirected ``edges`` (src, dst).

    ``component`` is the smallest node that can be reached.  Nodes may be of
    any ordered type.  Repeated links, links in both directions and links of a
    node to itself are fine; a link with a null end is ignored.
    """
    edges = edges.select("src", "dst").where("src is not null and dst is not null").checkpoint()
    alone = edges.where("src = dst").select(F.col("src").alias("node"))
    edges = (edges.where("src <> dst")
             .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .distinct().checkpoint())
    before = _signature(edges)
    while True:
        edges = _stars(_stars(edges, True), False).checkpoint()
        after = _signature(edges)
        if after == before:
            break
        before = after
    stars = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    nodes = stars.unionByName(stars.select(F.col("component").alias("node"), "component"))
    return (nodes.unionByName(alone.select("node", F.col("node").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))


def code_name_edges(rows: DataFrame) -> DataFrame:
    """Distinct (codigo, acao) links; blank codes are left out."""
    return rows.where(F.col("codigo") != "").select("codigo", "acao").distinct()


def connected_codes(edges: DataFrame) -> DataFrame:
    """(codigo, group_id): the smallest code of each code's component.

    Codes and names share one graph; the prefixes keep them apart and sort
    every code before every name.
    """
    links = edges.select(F.concat(F.lit("0"), "codigo").alias("src"),
                         F.concat(F.lit("1"), "acao").alias("dst"))
    return (connected_components(links).where(F.col("node").startswith("0"))
            .select(F.expr("substring(node, 2)").alias("codigo"),
                    F.expr("substring(component, 2)").alias("group_id")))


def company_groups(rows: DataFrame) -> DataFrame:
    """One row per non-blank code: group_id, n_codes and n_names of its
    component."""
    edges = code_name_edges(rows).checkpoint()
    groups = connected_codes(edges).checkpoint()
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("n_codes"))
    names = (edges.join(groups, "codigo").select("group_id", "acao").distinct()
             .groupBy("group_id").agg(F.count("*").alias("n_names")))
    return (groups.join(sizes, "group_id").join(names, "group_id")
            .select("codigo", "group_id", "n_codes", "n_names"))
