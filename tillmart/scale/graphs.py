"""Connected components and PageRank on undirected graphs given as ``(first, second)`` edge lists.

Each step is an aggregation and a join, so a high-degree node's neighbours are never collected in
one task. Each iteration is materialized to the checkpoint directory, so losing an executor
recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillmart.scale.joins import key_row_count, lookup_join
from tillmart.scale.pairs import symmetrize_pairs, numbered
from tillmart.scale.partitions import ROWS_PER_TASK, tasks_for
from tillmart.scale.staging import materialize

EDGES_PER_TASK = 2_000_000
# Up to this many nodes, broadcast their values (about 40 bytes each) to avoid shuffling the edges.
MAX_BROADCAST_NODES = 4_000_000


def connected_components(
    nodes: DataFrame, links: DataFrame, node_col: str, label_col: str
) -> DataFrame:
    """Add ``label_col`` to ``nodes``, holding the smallest node in each node's component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until each component is a star rooted at its smallest node. A
    path graph converges in a number of iterations logarithmic in its length.
    """
    edges = materialize(
        links.filter(F.col("first") != F.col("second"))
        .select(
            F.greatest("first", "second").alias("child"),
            F.least("first", "second").alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    labelled = nodes.join(edges.toDF(node_col, label_col), node_col, "left")
    return labelled.withColumn(label_col, F.coalesce(label_col, node_col))


def pagerank(
    links: DataFrame,
    weight: str,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 200,
) -> DataFrame:
    """Compute weighted PageRank as ``(node, neighbours, rank)`` rows.

    Every rank has a relative error of at most ``tolerance``.

    On an undirected graph, ``rank / strength`` solves the symmetric system
    ``(D - damping * W) x = (1 - damping) / n``. The conjugate gradient method solves it in far
    fewer passes over the edges than power iteration. This is the variant of Chronopoulos and
    Gear (1989), preconditioned by ``D``, which needs one pass and one reduction per iteration.

    The edges are encoded with integer node IDs and sorted by target once, so each pass aggregates
    inflow map-side and shuffles about one row per node.
    """
    links = materialize(links.select("first", "second", weight))
    degrees = (
        symmetrize_pairs(links, "item", "neighbour")
        .groupBy("item")
        .agg(F.count("*").alias("support"), F.sum(weight).alias("strength"))
    )
    nodes = numbered(materialize(degrees)).toDF(
        "node", "neighbours", "strength", "number"
    )
    n_nodes, n_edges = nodes.agg(
        F.count("*"), F.zeroifnull(F.sum("neighbours"))
    ).first()
    join_hint = "broadcast" if n_nodes <= MAX_BROADCAST_NODES else "shuffle_hash"
    for endpoint in ("first", "second"):
        node_ids = nodes.select(F.col("node").alias(endpoint), "number").hint(join_hint)
        links = (
            links.join(node_ids, endpoint)
            .drop(endpoint)
            .withColumnRenamed("number", endpoint)
        )
    salt = F.floor(F.col("source") / ROWS_PER_TASK)
    edges = materialize(
        symmetrize_pairs(links, "source", "number")
        .repartition(tasks_for(links, n_edges, EDGES_PER_TASK), "number", salt)
        .sortWithinPartitions("number")
    )
    teleport = (1 - damping) / max(n_nodes, 1)
    zero = F.lit(0.0)
    state = nodes.withColumns(
        {
            "x": zero,
            "residual": F.lit(teleport),
            "direction": zero,
            "direction_effect": zero,
        }
    )
    correction = F.col("residual") / F.col("strength")
    prev_rho = prev_alpha = float("inf")
    for _ in range(max_iterations):
        corrections = state.select("number", correction).toDF("source", "correction")
        inflow = (
            edges.join(corrections.hint(join_hint), "source")
            .groupBy("number")
            .agg(F.sum(F.col(weight) * F.col("correction")).alias("inflow"))
        )
        state = materialize(
            state.join(inflow, "number")
            .withColumn("effect", F.col("residual") - damping * F.col("inflow"))
            .drop("inflow")
        )
        max_residual, rho, curvature = state.agg(
            F.max(F.abs("residual")),
            F.sum(correction * F.col("residual")),
            F.sum(correction * F.col("effect")),
        ).first()
        # The largest residual, relative to the teleport term, bounds every rank's relative error.
        if max_residual is None or max_residual <= tolerance * teleport:
            rank = F.col("x") * F.col("strength")
            return state.select("node", "neighbours", rank.alias("rank"))
        beta = rho / prev_rho
        alpha = rho / (curvature - beta * rho / prev_alpha)
        prev_rho, prev_alpha = rho, alpha
        direction = correction + beta * F.col("direction")
        direction_effect = F.col("effect") + beta * F.col("direction_effect")
        state = state.select(
            *nodes.columns,
            (F.col("x") + alpha * direction).alias("x"),
            (F.col("residual") - alpha * direction_effect).alias("residual"),
            direction.alias("direction"),
            direction_effect.alias("direction_effect"),
        )
    raise RuntimeError(f"PageRank did not converge in {max_iterations} iterations.")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    endpoints = edges.select(F.explode(F.array("child", "parent")), "parent").toDF(
        "parent", "above"
    )
    grandparents = endpoints.groupBy("parent").agg(
        F.min("above").alias("grandparent"), key_row_count()
    )
    return lookup_join(edges, grandparents, ["parent"], spread_by=["child"]).select(
        "child", F.col("grandparent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_parents = edges.groupBy("child").agg(
        F.min("parent").alias("smallest"), key_row_count()
    )
    is_min_parent = F.col("parent") == F.col("smallest")
    new_child = F.when(is_min_parent, F.col("child")).otherwise(F.col("parent"))
    new_edges = lookup_join(edges, min_parents, ["child"], spread_by=["parent"]).select(
        new_child, "smallest"
    )
    return new_edges.toDF(*edges.columns).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether the graph is a star forest: every child node is on exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "node")
    )
    is_non_leaf_child = (F.max("is_child") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
