"""Connected components of an edge list, for graphs of any size or shape.

Every node has a parent pointer to a smaller node. Two steps alternate until convergence: the task that owns a node
merges all of its pointers with union-find, and pointer jumping moves every node to its grandparent. A high-degree node
only has incoming pointers, so it doesn't skew its partition, and pointer jumping halves long chains in each iteration.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    pmod,
    xxhash64,
)

from taktline.plans.salted import join_salted
from taktline.plans.scratch import Scratch

_POINTERS_PER_PARTITION = 500_000


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` to the smallest node in its component as ``root``, given edges of long columns ``a`` and ``b``.

    Root nodes are omitted from the result.
    """
    pointers = edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    pointers, metrics = scratch.stage_measured(pointers, pointers=count("*"))
    while metrics["pointers"]:
        num_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            metrics["pointers"] // _POINTERS_PER_PARTITION,
        )
        merged = pointers.groupBy(pmod(xxhash64("node"), num_partitions)).applyInArrow(
            _merge, "node long, root long, owned boolean"
        )
        previous_metrics = metrics
        forest, metrics = scratch.stage_measured(
            merged,
            pointers=count("*"),
            owned=count_if("owned"),
            roots=F.sum(col("root").cast("decimal(38,0)")),
        )
        # With one pointer per node, roots can only decrease, so an unchanged sum means convergence.
        if metrics == previous_metrics and metrics["owned"] == metrics["pointers"]:
            return forest.drop("owned")
        grandparents = forest.filter("owned").select(
            col("node").alias("root"), col("root").alias("further")
        )
        joined = join_salted(forest.drop("owned"), grandparents, "root", "left")
        pointers = joined.select("node", coalesce("further", "root").alias("root"))
    return pointers


def with_component_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each ``node``'s ``root`` from :func:`connected_components`, defaulting to the node itself."""
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _merge(pointers: pa.Table) -> pa.Table:
    """Point each node at its smallest locally connected node; ``owned`` marks nodes with outgoing pointers here."""
    endpoints = np.stack([pointers["node"].to_numpy(), pointers["root"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    has_parent = root != node_indices
    return pa.table(
        {
            "node": nodes[has_parent],
            "root": nodes[root[has_parent]],
            "owned": np.isin(node_indices[has_parent], endpoints[0]),
        }
    )
