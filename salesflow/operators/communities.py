"""Community detection in a bipartite graph of members and items.

Uses label propagation to maximise bipartite modularity; see Barber and Clark, "Detecting network communities
by propagating labels under constraints" (2009). Each step is a join and a count over the edges, so a
member's items are never expanded into pairs or collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.operators.dedup import first_per_key
from salesflow.operators.joins import skew_join
from salesflow.storage import materialize


def find_communities(
    edges: DataFrame, member_col: str, item_col: str, num_passes: int = 2
) -> DataFrame:
    """Return each member's ``community`` and ``degree``. ``edges`` must be distinct and should be materialized.

    A member's initial label is its item whose log degree is closest to the mean: a near-universal item
    carries no signal, and an item unique to one member connects it to no others.
    """
    graph = edges
    for node_col in (member_col, item_col):
        graph = skew_join(
            graph,
            edges.groupBy(node_col).agg(
                F.count("*").alias(_degree_column_name(node_col))
            ),
            [node_col],
        )
    graph = materialize(graph)
    log_degree = F.log(_degree_column_name(item_col))
    edge_count, mean_log_degree = graph.agg(F.count("*"), F.avg(log_degree)).first()
    seeds = first_per_key(
        graph,
        [member_col],
        [F.abs(log_degree - F.lit(mean_log_degree)), F.asc(item_col)],
    )
    member_labels = _materialize_labels(
        seeds.withColumnRenamed(item_col, "community"), member_col
    )
    for _ in range(num_passes if edge_count else 0):
        item_labels = _best_community(
            graph, member_labels, member_col, item_col, edge_count
        )
        member_labels = _best_community(
            graph, item_labels, item_col, member_col, edge_count
        )
    return member_labels


def _best_community(
    graph: DataFrame,
    labels: DataFrame,
    neighbour_col: str,
    node_col: str,
    edge_count: int,
) -> DataFrame:
    """Assign each node to the community with the highest modularity gain (observed minus expected edges)."""
    votes = (
        skew_join(graph, labels, [neighbour_col])
        .groupBy(node_col, _degree_column_name(node_col), "community")
        .count()
    )
    volumes = labels.groupBy("community").agg(F.sum("degree").alias("volume"))
    gain = F.col("count") - F.col(_degree_column_name(node_col)) * (
        F.col("volume") / edge_count
    )
    candidates = skew_join(votes, volumes, ["community"])
    return _materialize_labels(
        first_per_key(candidates, [node_col], [gain.desc(), F.asc("community")]),
        node_col,
    )


def _materialize_labels(assignments: DataFrame, node_col: str) -> DataFrame:
    return materialize(
        assignments.select(
            node_col, "community", F.col(_degree_column_name(node_col)).alias("degree")
        )
    )


def _degree_column_name(node_col: str) -> str:
    return f"{node_col}_degree"
