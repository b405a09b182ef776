"""Connected components, in a number of iterations logarithmic in the length of the longest path.

Each iteration runs the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). It then contracts the edges within each partition, which resolves most small components
immediately. An edge always points from a `node` to a smaller `root`.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motorbook.functions.common import all_not_null
from motorbook.operators.joins import skew_join
from motorbook.session import materialize

# Number of edges a task buffers in memory before contracting them.
MAX_LOCAL_EDGES = 1_000_000


def link_by_shared_attributes(
    df: DataFrame, node_col: str, attribute_cols: Sequence[str]
) -> DataFrame:
    """Build edges that connect all nodes with the same non-null attributes.

    Each node is linked to the smallest in its group, so n nodes with one address give n - 1 edges rather than n^2.
    """
    nodes_df = (
        df.filter(all_not_null(node_col, *attribute_cols))
        .select(*attribute_cols, F.col(node_col).alias("node"))
        .distinct()
    )
    roots_df = nodes_df.groupBy(*attribute_cols).agg(
        F.min("node").alias("root"), F.count("*").alias("nodes")
    )
    linked_df = skew_join(
        nodes_df, roots_df.filter(F.col("nodes") > 1), attribute_cols, "inner"
    )
    return linked_df.filter(F.col("node") != F.col("root")).select("node", "root")


def connected_components(
    edges_df: DataFrame, local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Map each linked `node` to the smallest `root` in its component, given undirected (node, root) edges."""
    edges_df = materialize(
        _contract_locally(
            edges_df.filter(F.col("node") != F.col("root")).distinct(), local_edges
        )
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(
            _contract_locally(_small_star(_large_star(edges_df)), local_edges)
        )
    return edges_df.unionByName(
        edges_df.select(F.col("root").alias("node"), "root").distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    reversed_edge = F.struct(F.col("root").alias("node"), F.col("node").alias("root"))
    return edges_df.select(F.inline(F.array(F.struct("node", "root"), reversed_edge)))


def _with_min_neighbour(edges_df: DataFrame) -> DataFrame:
    return skew_join(
        edges_df,
        edges_df.groupBy("node").agg(F.min("root").alias("least")),
        ["node"],
        "inner",
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    larger_neighbours_df = _with_min_neighbour(_symmetrize_edges(edges_df)).filter(
        F.col("root") > F.col("node")
    )
    return larger_neighbours_df.select(
        F.col("root").alias("node"), F.least("node", "least").alias("root")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        _with_min_neighbour(edges_df)
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    degrees_df = (
        _symmetrize_edges(edges_df)
        .groupBy("node")
        .agg(
            F.count("*").alias("neighbours"),
            F.count_if(F.col("root") < F.col("node")).alias("smaller"),
        )
    )
    return degrees_df.filter(
        (F.col("smaller") > 0) & (F.col("neighbours") > 1)
    ).isEmpty()


def _contract_locally(edges_df: DataFrame, limit: int) -> DataFrame:
    """Replace each chunk of about `limit` edges with star graphs that preserve its connectivity."""

    # Nested so that they are serialized with the task and executors don't need this package installed.
    def contract_to_stars(table: pa.Table) -> list[pa.RecordBatch]:
        ids = pc.unique(
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
        ).sort()
        left, right = (
            pc.index_in(endpoints, value_set=ids).to_numpy()
            for endpoints in table.columns
        )
        parent = np.arange(len(ids))
        while (parent[left] != parent[right]).any():
            np.minimum.at(
                parent,
                np.maximum(parent[left], parent[right]),
                np.minimum(parent[left], parent[right]),
            )
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(ids)))
        return pa.table(
            {"node": ids.take(non_roots), "root": ids.take(parent[non_roots])}
        ).to_batches()

    def contract_partition(batches):
        buffer, buffered_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, limit):
                buffer.append(batch.slice(start, limit))
                buffered_rows += buffer[-1].num_rows
                if buffered_rows >= limit:
                    yield from contract_to_stars(pa.Table.from_batches(buffer))
                    buffer, buffered_rows = [], 0
        if buffer:
            yield from contract_to_stars(pa.Table.from_batches(buffer))

    id_type = edges_df.schema["node"].dataType.simpleString()
    return edges_df.select("node", "root").mapInArrow(
        contract_partition, f"node {id_type}, root {id_type}"
    )
