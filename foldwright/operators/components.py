"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.operators.joins import skew_safe_join
from foldwright.sources.storage import ensure_checkpoint_dir


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Rewrite ``(high, low)`` edges until every node points only to the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so even long chains converge in few iterations.
    Each node's minimum neighbour is computed by aggregation, so no task holds all neighbours of a high-degree node.
    """
    ensure_checkpoint_dir(edges_df.sparkSession)
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("smallest")
    edges_df = edges_df.checkpoint()
    while True:
        min_by_low_df = edges_df.groupBy(high.alias("low")).agg(
            F.min(low).alias("smallest")
        )
        large_star_df = skew_safe_join(
            edges_df, min_by_low_df, on=["low"], spread_by=["high"]
        ).select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        min_by_high_df = (
            large_star_df.groupBy(high)
            .agg(
                F.min(low).alias("smallest"),
                (F.bool_or("moved") | (F.min(low) != F.max(low))).alias("unsettled"),
            )
            .checkpoint()
        )
        star_edges_df = min_by_high_df.select(high, min_neighbour.alias("low"))
        if min_by_high_df.filter(F.col("unsettled")).isEmpty():
            return star_edges_df
        neighbours_df = skew_safe_join(
            large_star_df,
            min_by_high_df.filter(F.col("unsettled")),
            on=["high"],
            spread_by=["low"],
        )
        rewired_edges_df = neighbours_df.filter(low != min_neighbour).select(
            low.alias("high"), min_neighbour.alias("low")
        )
        edges_df = star_edges_df.unionByName(rewired_edges_df).distinct().checkpoint()
