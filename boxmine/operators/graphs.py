"""Graph algorithms over edge tables, shared by the similarity and contact graphs."""

from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from boxmine.functions import forests
from boxmine.functions.sql import exprs
from boxmine.operators.checkpoints import stage, stage_and_count
from boxmine.operators.joins import lookup_join

cloudpickle.register_pickle_by_value(forests)

# Number of Arrow batches a task contracts at a time: a million edges by default.
BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge table, labelled by the minimum node id.

    In each pass, tasks contract their partition's edges into star graphs. Nodes that appear in
    several stars connect those stars' roots, forming a much smaller graph for the next pass. No
    component has to be collected in one task, and long chains shrink geometrically because each
    task sees whole neighbourhoods.
    """
    symmetric_edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("stack(2, a, b, b, a) AS (a, b)")
    )
    # Rebalancing co-locates a node's edges, but splits those of a high-degree node across tasks.
    stars, n_star_edges = stage_and_count(
        contract_local_components(symmetric_edges.hint("rebalance", "a"))
    )
    labels, n_nodes = stage_and_count(
        stars.groupBy("node").agg(*exprs("min(other) AS component"))
    )
    if n_star_edges == n_nodes:
        return labels
    root_edges = (
        stars.join(labels, "node")
        .where("other != component")
        .select("other", "component")
    )
    root_labels = connected_components(root_edges.distinct()).toDF(
        "component", "merged"
    )
    return lookup_join(labels, root_labels, ["component"], "left").selectExpr(
        "node", "coalesce(merged, component) AS component"
    )


def find_suppressed_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes excluded from a greedy maximal independent set.

    Edges are ``earlier, later`` pairs in the greedy order. A node is selected unless an earlier
    neighbour was selected. All nodes without an undecided earlier neighbour are selected at once,
    so the iteration count depends on the longest dependency chain rather than the node count.
    """
    edges, n_remaining = stage_and_count(edges.select("earlier", "later"))
    suppressed = [edges.select("later").limit(0)]
    while n_remaining:
        blocked = edges.selectExpr("later AS earlier").distinct()
        newly_suppressed = stage(
            edges.join(blocked, "earlier", "anti").select("later").distinct()
        )
        suppressed.append(newly_suppressed)
        edges, n_remaining = stage_and_count(
            edges.join(newly_suppressed, "later", "anti").join(
                newly_suppressed.toDF("earlier"), "earlier", "anti"
            )
        )
    return reduce(DataFrame.union, suppressed).toDF("node")


def contract_local_components(edges: DataFrame) -> DataFrame:
    """Link each ``node`` to ``other``, the minimum node reachable within a bounded chunk of edges.

    This preserves connectivity, often with far fewer edges, and needs no shuffle.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in (0, 1) for batch in chunk]
            )
            nodes = endpoints.unique().sort()
            src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
            roots = forests.union_edges(np.arange(len(nodes)), src, dst)
            yield pa.record_batch([nodes, nodes.take(roots)], names=["node", "other"])

    return edges.mapInArrow(contract_partition, edges.toDF("node", "other").schema)
