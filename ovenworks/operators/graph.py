"""Connected groups of product types that share ingredients.

The graph is bipartite: types on one side, ingredient texts on the other, an edge wherever a
type's list holds the ingredient (empty items are not ingredients).  Components are found by
min-label propagation: every type starts with its own id as label; each round an ingredient
takes the smallest label of its types and a type the smallest label of its ingredients (and
its own).  Rounds are two joins and two aggregations; they stop only when no label changes,
which takes at most as many rounds as the graph is wide.  Labels are checkpointed each round to the session's checkpoint
folder, so the lineage stays short and a lost executor only costs the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def type_ingredient_edges(clean_types: DataFrame) -> DataFrame:
    """Distinct (type, ingredient) pairs with a non-empty ingredient text."""
    return (
        clean_types.select("pizza_type_id", F.explode("ingredient_list").alias("ingredient"))
        .where(F.col("ingredient") != "")
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``pizza_type_id, component`` where component is the smallest type id reachable."""
    labels = nodes.select("pizza_type_id", F.col("pizza_type_id").alias("label")).checkpoint()
    while True:
        per_ingredient = edges.join(labels, "pizza_type_id").groupBy("ingredient").agg(F.min("label").alias("label"))
        reached = edges.join(per_ingredient, "ingredient").select("pizza_type_id", "label")
        updated = (
            labels.unionByName(reached).groupBy("pizza_type_id").agg(F.min("label").alias("label")).checkpoint()
        )
        changed = (
            updated.alias("n")
            .join(labels.alias("o"), "pizza_type_id")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def ingredient_sharing_components(clean_types: DataFrame) -> DataFrame:
    """Each type with its component (smallest type id in it) and the component's size."""
    nodes = clean_types.select("pizza_type_id").distinct()
    components = connected_components(nodes, type_ingredient_edges(clean_types))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return components.join(sizes, "component").select("pizza_type_id", "component", "component_size")
