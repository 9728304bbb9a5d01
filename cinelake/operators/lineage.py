"""Parent-link resolution: every episode's top-level series, with loop detection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import clean
from cinelake.plans.tables import work_root


def parent_links(episodes: DataFrame) -> DataFrame:
    """(node, parent): each cleaned key with the smallest cleaned non-NULL parent key."""
    return (episodes.select(clean("tconst").alias("node"), clean("parentTconst").alias("parent"))
            .where(F.col("node").isNotNull())
            .groupBy("node").agg(F.min("parent").alias("parent")))


def resolve_roots(links: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Follow parent links to the top for every node, by pointer doubling.

    Each round replaces a node's current ancestor by that ancestor's own
    ancestor, so a chain of length L resolves in about log2(L) joins. A node
    still open one round after the open count fell to the reach or below
    must loop: a loop-free open chain is then at most twice the reach long. Each round's state is checkpointed to cut the lineage.

    Returns (tconst, root, depth, cyclic); a node without a parent is its own
    root at depth 0.
    """
    work_root(links.sparkSession)
    # state: node, anc (current ancestor), dist (links from node to anc), done (anc has no parent)
    has_parent = links.where(F.col("parent").isNotNull()).select(
        F.col("node").alias("anc"), F.col("parent").alias("next_anc"))
    state = (links.select("node",
                          F.coalesce("parent", "node").alias("anc"),
                          F.when(F.col("parent").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("dist")))
    state = _mark_done(state, has_parent).checkpoint()
    reach = 1
    settled = False
    for _ in range(max_rounds):
        open_count = state.where(~F.col("done")).count()
        if open_count == 0 or settled:
            break
        # With at most `reach` open nodes, every loop-free open chain is at most
        # 2 * reach long and resolves in this round; whatever stays open loops.
        settled = open_count <= reach
        hop = state.select(F.col("node").alias("h_node"), F.col("anc").alias("h_anc"),
                           F.col("dist").alias("h_dist"))
        stepped = (state.join(hop, state["anc"] == hop["h_node"], "left")
                   .select("node",
                           F.when(~F.col("done") & F.col("h_anc").isNotNull(), F.col("h_anc"))
                            .otherwise(F.col("anc")).alias("anc"),
                           F.when(~F.col("done") & F.col("h_anc").isNotNull(),
                                  F.col("dist") + F.col("h_dist"))
                            .otherwise(F.col("dist")).alias("dist")))
        state = _mark_done(stepped, has_parent).checkpoint()
        reach *= 2
    cyclic = ~F.col("done")
    return state.select(F.col("node").alias("tconst"),
                        F.when(cyclic, F.lit(None)).otherwise(F.col("anc")).cast("string").alias("root"),
                        F.when(cyclic, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
                        cyclic.alias("cyclic"))


def _mark_done(state: DataFrame, has_parent: DataFrame) -> DataFrame:
    """Flag nodes whose current ancestor has no parent (the root is reached)."""
    flagged = has_parent.select("anc").withColumn("anc_has_parent", F.lit(True))
    return (state.join(flagged, "anc", "left")
            .select("node", "anc", "dist",
                    F.col("anc_has_parent").isNull().alias("done")))


def episode_root_series(episodes: DataFrame) -> DataFrame:
    """Top-level series, link depth and loop flag for every episode key."""
    return resolve_roots(parent_links(episodes))
