"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stationlake.sources.scratch import materialize, materialized


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to the vertex with the lowest seeded hash among itself and its neighbors."""
    left, right = col("left"), col("right")
    leader = when(xxhash64(left, lit(seed)) < xxhash64(right, lit(seed)), left)
    candidates_df = edges.select(
        explode(array(left, right)).alias("vertex"),
        leader.otherwise(right).alias("leader"),
    )
    min_hash_leader = min_by("leader", xxhash64("leader", lit(seed)))
    return candidates_df.groupBy("vertex").agg(min_hash_leader.alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    for endpoint in ("left", "right"):
        edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    leader_cols = ("left_leader", "right_leader")
    return (
        edges.select(
            least(*leader_cols).alias("left"), greatest(*leader_cols).alias("right")
        )
        .filter(col("left") != col("right"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `vertex` of the (`left`, `right`) edges with its `component`'s representative.

    Each iteration shrinks the graph by a constant factor on average, regardless of its diameter,
    and no component is ever collected into a single task.
    """
    leader_dfs = []
    with ExitStack() as stack:
        edges = stack.enter_context(materialized(edges, "edges"))
        while not leader_dfs or not edges.isEmpty():
            leader_dfs.append(
                materialize(_choose_leaders(edges, seed=len(leader_dfs)), "leaders")
            )
            # Release each iteration's edges as soon as the next iteration's are materialized.
            with stack.pop_all():
                contracted_edges = _contract_edges(edges, leader_dfs[-1])
                edges = stack.enter_context(materialized(contracted_edges, "edges"))

    labels = leader_dfs.pop()
    for leaders in reversed(leader_dfs):
        labels = leaders.join(
            labels.toDF("component", "merged"), "component", "left"
        ).select("vertex", coalesce("merged", "component").alias("component"))
    return labels
