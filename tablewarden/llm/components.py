"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Every edge points from a larger `child` to a smaller `parent`. The two steps alternately reattach
nodes to smaller ones until each component is a star rooted at its minimum node. The edge count
never grows, and the number of iterations is logarithmic in the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablewarden.llm.corpus import store
from tablewarden.operators.joins import lookup_join
from tablewarden.sources.scratch import release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to the minimum id in its `component`."""
    pairs_df = edges.toDF("a", "b").where("a != b")
    links = store(
        pairs_df.selectExpr(
            "greatest(a, b) AS child", "least(a, b) AS parent"
        ).distinct()
    )
    while not _is_star_forest(links):
        for step in (_small_star, _large_star):
            min_parents_df = store(
                links.groupBy("child").agg(F.min("parent").alias("smallest"))
            )
            previous_links = links
            links = store(step(links, min_parents_df).distinct())
            release_materialized(previous_links, min_parents_df)
    return links.toDF("node", "component")


def _small_star(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Attach each child and its other parents to the child's minimum parent."""
    return lookup_join(links, smallest, "child", "inner").selectExpr(
        "if(parent = smallest, child, parent) AS child", "smallest AS parent"
    )


def _large_star(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's minimum parent, if it has one."""
    grandparents_df = smallest.toDF("parent", "grandparent")
    return lookup_join(links, grandparents_df, "parent").selectExpr(
        "child", "coalesce(grandparent, parent) AS parent"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every child has exactly one parent and no children of its own."""
    endpoints_df = links.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS unsettled")
    )
    return not node_status_df.where("unsettled").count()
