"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter. Each step
is an aggregation and a lookup join, so no task ever holds all the neighbours of a node.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from lendhall.plans.joins import lookup_join
from lendhall.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the minimum node id in its connected component.

    Both input and output have the columns ``node`` and ``parent``, with ``parent < node``. The
    minimum node of a component has no row of its own.
    """
    edges = materialize(_flatten_batches(edges))
    while not _has_converged(edges):
        edges = materialize(_flatten_batches(_small_star(_large_star(edges))))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, "parent")
    return joined.select(
        "node", coalesce("lowest", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined = lookup_join(edges, _min_parents(edges), "node", "inner")
    return joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and children."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("side", "id"))
    node_stats = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return node_stats.where((col("side") == 0) & (col("links") > 1)).isEmpty()


def _flatten_batches(edges: DataFrame) -> DataFrame:
    """Run union-find within each Arrow batch, as a map-side combiner that saves iterations."""

    def union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, endpoints = np.unique(batch.to_numpy().ravel(), return_inverse=True)
            root = np.arange(len(ids))
            endpoints = endpoints.reshape(-1, 2)
            while len(endpoints):
                np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
                while (root != root[root]).any():
                    root = root[root]
                endpoints = root[endpoints]
                endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
            has_parent = root != np.arange(len(ids))
            yield pd.DataFrame(
                {"node": ids[has_parent], "parent": ids[root[has_parent]]}
            )

    return edges.select("node", "parent").mapInPandas(
        union_find, "node bigint, parent bigint"
    )
