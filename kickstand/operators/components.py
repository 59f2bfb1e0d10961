"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into a neighbour, shrinking the graph by a constant factor. The number
of iterations is logarithmic in the size of the largest component, regardless of its diameter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kickstand.operators.joins import lookup_join
from kickstand.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given edges between ``node`` and ``other``.

    Each component is identified by an arbitrary member node.
    """
    edges = materialize(edges.select("node", "other"), "edges")
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_choose_neighbours(edges, salt=len(mappings)), "merges")
        )
        edges = materialize(_contract_edges(edges, mappings[-1]), "edges")

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _compose_mappings(mapping, components)
    return materialize(components, "components")


def _choose_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each node to a representative in two hops, each to the neighbourhood's lowest hash."""

    def hash_rank(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(salt), node).alias("rank"), F.col(node).alias("node")
        )

    min_endpoint = F.least(hash_rank("node"), hash_rank("other"))
    parents = (
        edges.select(
            F.explode(F.array("node", "other")).alias("end"),
            min_endpoint.alias("lower"),
        )
        .groupBy(F.col("end").alias("node"))
        .agg(F.min("lower")["node"].alias("component"))
    )
    parents = materialize(parents, "steps")
    return _compose_mappings(parents, parents)


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two mappings, keeping the result of ``first`` where ``second`` has no entry."""
    lookup_df = second.toDF("component", "onward")
    return lookup_join(first, lookup_df, ("component",), "left").select(
        "node", F.coalesce("onward", "component").alias("component")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map both endpoints to their representatives, dropping self-loops and duplicate edges."""
    source_mapped = lookup_join(edges, mapping.toDF("node", "a"), ("node",), "inner")
    return (
        lookup_join(source_mapped, mapping.toDF("other", "b"), ("other",), "inner")
        .where("a != b")
        .select(F.least("a", "b").alias("node"), F.greatest("a", "b").alias("other"))
        .distinct()
    )
