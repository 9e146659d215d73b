"""Incremental connected components, using hooking and pointer jumping implemented as joins."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from brakesight.llm.documents import checkpoint_and_count
from brakesight.operators.joins import broadcast_if_small
from brakesight.sources.tables import create_local_df


class ConnectedComponents(NamedTuple):
    """A mapping from each non-root ``node`` to its ``root`` (the component's smallest node), and its row count."""

    roots: DataFrame
    n_nodes: int

    @classmethod
    def apart(cls, spark: SparkSession) -> Self:
        """Create the initial state, in which every node is its own component."""
        return cls(create_local_df(spark, [], "node bigint, root bigint"), 0)

    def label(self, df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        """Set ``output_col`` to the root (smallest node) of the component containing ``node_col``."""
        roots_df = broadcast_if_small(self.roots.toDF("_node", "_root"), self.n_nodes)
        joined_df = df.join(roots_df, col(node_col) == col("_node"), "left")
        return joined_df.withColumn(output_col, coalesce("_root", node_col)).drop(
            "_node", "_root"
        )

    def joined_by(self, new_edges_df: DataFrame) -> Self:
        """Return the components after adding the (``low``, ``high``) edges. Converges in O(log n) iterations."""
        components = self
        edges_df = new_edges_df.selectExpr("high AS node", "low AS root")
        while True:
            labelled_df = components.label(
                components.label(edges_df, "node", "node"), "root", "root"
            )
            cross_edges_df = labelled_df.filter("node != root").selectExpr(
                "greatest(node, root)", "least(node, root)"
            )
            edges_df, n_edges = checkpoint_and_count(
                cross_edges_df.toDF("node", "root")
            )
            if not n_edges:
                return components
            hooked = self._flattened(
                edges_df.groupBy("node").agg(F.min("root").alias("root"))
            )
            roots_df = hooked.label(components.roots, "root", "root").union(
                hooked.roots
            )
            components = type(self)(*checkpoint_and_count(roots_df))

    @classmethod
    def _flattened(cls, parents_df: DataFrame) -> Self:
        """Point every node directly at its root using pointer jumping. Each iteration halves the tree depth."""
        forest = cls(*checkpoint_and_count(parents_df))
        while True:
            grandparents_df, _ = checkpoint_and_count(
                forest.label(forest.roots, "root", "above")
            )
            if not grandparents_df.filter("above != root").count():
                return forest
            forest = cls(
                grandparents_df.selectExpr("node", "above AS root"), forest.n_nodes
            )
