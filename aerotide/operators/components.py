"""Connected components of an undirected graph given as an edge DataFrame.

Every vertex points to a vertex with a smaller or equal id in its component,
at first to itself. In each round a vertex, and the vertex it points to, take
over the smallest pointer's pointer among the neighbours, and every vertex
skips to where its own pointer points. Skipping doubles the distance that a
label travels, so even a long chain needs few rounds. All steps are joins and
grouped minima, so no vertex's neighbourhood is gathered in one place. The
pointers are checkpointed every round to keep the plan from growing; the
driver only reads the number of changed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotide.session import ensure_checkpoint_dir, materialize


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) where component is the smallest id reachable from id.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either
    direction suffices).
    """
    ensure_checkpoint_dir(vertices.sparkSession)
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.where(F.col("src") != F.col("dst")).distinct())
    labels = materialize(vertices.select("id", F.col("id").alias("component")).distinct())
    while True:
        parents = labels.select(F.col("id").alias("component"), F.col("component").alias("offer"))
        skips = labels.join(parents, "component").select("id", "component", "offer")
        offered = both.join(skips.select(F.col("id").alias("dst"), "offer"), "dst").groupBy(F.col("src").alias("id")).agg(F.min("offer").alias("offer"))
        raised = offered.join(labels, "id").select(F.col("component").alias("id"), "offer")
        # Only rows of ``skips`` name the present component, so the minimum finds it without another join.
        best = skips.unionByName(offered.unionByName(raised), allowMissingColumns=True).groupBy("id").agg(
            F.min("offer").alias("offer"), F.min("component").alias("component")).where("component is not null")
        updated = materialize(best.select(
            "id", F.least("component", "offer").alias("component"), (F.col("offer") < F.col("component")).alias("_changed")))
        labels = updated.drop("_changed")
        if updated.where("_changed").isEmpty():
            return labels


def with_more_edges(found: DataFrame, edges: DataFrame) -> DataFrame:
    """The components ``found`` (id, component) once further ``edges`` (src, dst) join them.

    Only edges between different components are followed, and each component
    counts as one vertex, so this takes far less than starting anew. Vertices
    that only the new edges name are added.
    """
    if edges.isEmpty():
        return found
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst"))
    known = materialize(found.unionByName(ends.withColumn("component", F.col("id"))).groupBy("id").agg(F.min("component").alias("component")))
    between = edges.select("src", "dst")
    for end in ("src", "dst"):
        between = between.join(known.select(F.col("id").alias(end), F.col("component").alias(f"{end}_component")), end)
    between = materialize(between.where("src_component != dst_component").select(F.col("src_component").alias("src"), F.col("dst_component").alias("dst")).distinct())
    merged = connected_components(between.select(F.col("src").alias("id")).union(between.select("dst")), between)
    return known.join(merged.toDF("component", "joined"), "component", "left").select("id", F.coalesce("joined", "component").alias("component"))
