"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hertzline.operators.joins import join_lookup
from hertzline.schemas import build_schema
from hertzline.session import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Compute the connected components of edges (``a``, ``b``) as (``vertex``, ``component``) rows.

    Vertices with only self-loops are omitted. Each iteration hashes the edges into buckets of
    about ``edges_per_task``, so high-degree vertices do not skew the buckets. Each vertex is then
    relabelled with the lowest-hash vertex it is connected to within any of its buckets. This
    contracts a constant fraction of the vertices, so even a long chain needs only a logarithmic
    number of iterations over a shrinking graph.
    """
    root_mappings = []
    while True:
        edges = materialize(_normalize_edges(edges), "edges")
        num_buckets = max(1, math.ceil(edges.count() / edges_per_task))
        roots = _find_local_roots(edges, num_buckets, seed=len(root_mappings))
        if num_buckets == 1:
            break
        roots = materialize(roots, "leaders")
        root_mappings.append(roots)
        edges = rename(rename(edges, "a", roots), "b", roots)

    for mapping in reversed(root_mappings):
        roots = rename(mapping, "component", roots)
    return roots


def rename(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each vertex in ``column`` with its component ID, leaving unmatched vertices unchanged."""
    lookup = components.select(
        F.col("vertex").alias(column), F.col("component").alias("_renamed")
    )
    relabelled = join_lookup(df, lookup, [column]).withColumn(
        column, F.coalesce("_renamed", column)
    )
    return relabelled.drop("_renamed")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_local_roots(edges: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    def hash_columns(*columns: str) -> Column:
        return F.xxhash64(F.lit(seed), *columns)

    vertex_type = edges.schema["a"].dataType
    return (
        edges.withColumns({"a_rank": hash_columns("a"), "b_rank": hash_columns("b")})
        .groupBy(F.pmod(hash_columns("a", "b"), F.lit(num_buckets)))
        .applyInArrow(
            _find_roots_in_bucket,
            build_schema(vertex=vertex_type, component=vertex_type),
        )
        .groupBy("vertex")
        .agg(
            F.min_by(
                "component", F.struct(hash_columns("component"), "component")
            ).alias("component")
        )
    )


def _find_roots_in_bucket(lot: pa.Table) -> pa.Table:
    """Map each vertex in a bucket of edges to the lowest-ranked vertex of its local component."""
    endpoints = [
        pa.table({"vertex": lot[column], "rank": lot[f"{column}_rank"]})
        for column in "ab"
    ]
    vertices = pa.concat_tables(endpoints).sort_by("rank")["vertex"].unique()
    a, b = (pc.index_in(lot[column], vertices).to_numpy() for column in "ab")
    parent = np.arange(len(vertices))
    while not np.array_equal(parent[a], parent[b]):
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return pa.table({"vertex": vertices, "component": vertices.take(parent)})
