"""Connected components and PageRank over DataFrames of ``source, target`` edges."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postsieve.operators.frames import Lookup, cached, join_skewed, union_all
from postsieve.scratch import checkpoint_dataframe, stashed
from postsieve.session import SHUFFLE_PARTITIONS

# A node's outgoing edges are split into shards of about this size to distribute them across tasks.
_EDGES_PER_SHARD = 10_000
_LINKS_PER_TASK = 40_000
# Each round of power iteration ends in a checkpoint; each cycle of rounds ends in an extrapolation.
_STEPS_PER_ROUND = 5
_ROUNDS_PER_CYCLE = 10


def connected_components(
    edges: DataFrame, hub_degree_threshold: int = _EDGES_PER_SHARD
) -> DataFrame:
    """Return ``node, component`` for each node with an edge to another node.

    A component is identified by its minimum node. Large-star and small-star steps alternate
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so long chains converge
    in few iterations. Adjacency lists are never collected, and the edges of a hub (a high-degree
    node) stay distributed across tasks.
    """
    canonical_edges = edges.selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    current_edges = stashed(canonical_edges.filter("high != low").distinct())
    while True:
        nodes = checkpoint_dataframe(_summarise_neighbourhoods(current_edges))
        num_unconverged, max_degree = nodes.select(
            F.count_if(~F.col("settled")), F.max("links")
        ).first()
        if not num_unconverged:
            return nodes.select("node", F.col("least").alias("component"))
        has_hubs = max_degree > hub_degree_threshold
        large_star_edges = checkpoint_dataframe(
            _large_star(current_edges, nodes, has_hubs)
        )
        current_edges = stashed(_small_star(large_star_edges, has_hubs))


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each node's closed-neighbourhood minimum, degree and whether it is a star centre or leaf."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    is_centre = F.min("low") == F.col("node")
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"),
        F.count("*").alias("links"),
        (is_centre | (F.count("*") == 1)).alias("settled"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame, has_hubs: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its closed neighbourhood."""
    min_neighbours = nodes.select(F.col("node").alias("low"), "least", "links")
    return _with_min_neighbour(edges, min_neighbours, "low", has_hubs).select(
        "high", F.col("least").alias("low")
    )


def _small_star(edges: DataFrame, has_hubs: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(
        F.min("low").alias("least"), F.count("*").alias("links")
    )
    joined = _with_min_neighbour(
        edges, checkpoint_dataframe(min_neighbours), "high", has_hubs
    )
    other_endpoint = F.coalesce(F.nullif("low", "least"), "high")
    return joined.select(
        other_endpoint.alias("high"), F.col("least").alias("low")
    ).distinct()


def _with_min_neighbour(
    edges: DataFrame, min_neighbours: DataFrame, join_key: str, has_hubs: bool
) -> DataFrame:
    return (
        join_skewed(edges, min_neighbours, join_key, "links")
        if has_hubs
        else edges.join(min_neighbours, join_key)
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    edges_per_shard: int = _EDGES_PER_SHARD,
) -> DataFrame:
    """Return ``node, rank`` for distinct ``nodes`` and distinct ``edges`` between them; ranks sum to 1.

    A dangling node distributes its rank over all nodes. That only rescales the solution of
    ``x = 1 + damping * inflow(x)``, so this equation is solved and the result normalised at the end.
    Reduced rank extrapolation after each cycle of power iteration accelerates convergence.
    Cycles repeat until the L1 error of the ranks is below ``tolerance``.
    """
    ranks, sharded_edges = _shard_graph(nodes, edges, damping, edges_per_shard)
    # Without hubs, each step's output is already partitioned on the next step's join key.
    join_keys = ["node"] if ranks.filter("shards > 1").isEmpty() else ["node", "shard"]
    contraction_factor = damping**_STEPS_PER_ROUND
    # Partition and cache the edges once so that only the ranks are shuffled.
    with cached(
        sharded_edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned_edges:
        while True:
            ranks, residual, rank_sum = _extrapolate(
                _run_cycle(ranks, partitioned_edges.hint("merge"), join_keys)
            )
            if (
                residual * contraction_factor / (1 - contraction_factor)
                <= tolerance * rank_sum
            ):
                normalised = ranks.select(
                    "node", (F.col("rank") / rank_sum).alias("rank")
                )
                return stashed(normalised, into=nodes.sparkSession)


def _create_iteration_session(spark: SparkSession, num_edges: int) -> SparkSession:
    """Create a session with shuffle partitions sized for the graph and fixed across iterations."""
    num_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), num_edges // _LINKS_PER_TASK + 2
    )
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, num_partitions)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


def _shard_graph(
    nodes: DataFrame, edges: DataFrame, damping: float, edges_per_shard: int
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with initial ``rank`` and ``shards`` count, and edges with ``shard`` and ``share``.

    Every node gets a zero-weight self-loop so that no iteration drops it.
    """
    out_degrees = edges.groupBy(F.col("source").alias("node")).count()
    num_shards = F.ceil(F.coalesce("count", F.lit(1)) / edges_per_shard)
    node_stats = stashed(
        nodes.join(out_degrees, "node", "left").withColumn("shards", num_shards)
    )
    hubs = node_stats.filter("shards > 1").selectExpr(
        "node AS target", "shards AS target_shards"
    )
    out_edges = join_skewed(
        edges.withColumnRenamed("source", "node"), node_stats, "node", "count"
    )
    sharded_edges = (
        Lookup.of(hubs)
        .join(out_edges, ["target"], spread="node", how="left")
        .select(
            "node",
            F.pmod(F.xxhash64("target"), "shards").alias("shard"),
            (damping / F.col("count")).alias("share"),
            "target",
            F.coalesce("target_shards", F.lit(1)).alias("target_shards"),
        )
    )
    self_loops = node_stats.selectExpr("node", "0", "0", "node", "shards")
    (num_edges,) = _collect_sums(node_stats, ["1 + coalesce(count, 0)"])
    session = _create_iteration_session(nodes.sparkSession, num_edges)
    ranks = node_stats.selectExpr("node", "shards", "1D AS rank")
    return stashed(ranks, into=session), stashed(
        sharded_edges.union(self_loops), into=session
    )


def _run_cycle(ranks: DataFrame, edges: DataFrame, join_keys: list[str]) -> DataFrame:
    """Run one cycle and return each node's initial rank (``rank_0``) and its rank after each round."""
    iterates = [ranks.withColumnRenamed("rank", "rank_0")]
    for round_no in range(1, _ROUNDS_PER_CYCLE + 1):
        for _ in range(_STEPS_PER_ROUND):
            ranks = _power_step(ranks, edges, join_keys)
        ranks = checkpoint_dataframe(ranks)
        iterates.append(ranks.withColumnRenamed("rank", f"rank_{round_no}"))
    rank_aggs = [
        F.max(f"rank_{round_no}").alias(f"rank_{round_no}")
        for round_no in range(len(iterates))
    ]
    return stashed(union_all(iterates).groupBy("node", "shards").agg(*rank_aggs))


def _power_step(ranks: DataFrame, edges: DataFrame, join_keys: list[str]) -> DataFrame:
    replicated_ranks = ranks.selectExpr(
        "node", "rank", "explode(sequence(0, shards - 1)) AS shard"
    )
    contributions_by_target = replicated_ranks.join(edges, join_keys).groupBy("target")
    updated_ranks = contributions_by_target.agg(
        F.max("target_shards"), F.expr("1 + sum(rank * share)")
    )
    return updated_ranks.toDF("node", "shards", "rank")


def _extrapolate(rank_history: DataFrame) -> tuple[DataFrame, float, float]:
    """Apply reduced rank extrapolation and return the ranks, their L1 residual and their sum.

    The last round's ranks are used instead if their residual is smaller, so a cycle is never worse
    than plain power iteration.
    """
    rank_cols = [f"rank_{round_no + 1}" for round_no in range(_ROUNDS_PER_CYCLE)]
    deltas = [
        f"(rank_{round_no + 1} - rank_{round_no})"
        for round_no in range(_ROUNDS_PER_CYCLE)
    ]
    dot_products = _collect_sums(
        rank_history, [f"{left} * {right}" for left in deltas for right in deltas]
    )
    weights = _solve_min_norm_weights(
        np.reshape(dot_products, (len(deltas), len(deltas)))
    )

    def build_weighted_sum(exprs: list[str]) -> str:
        return " + ".join(
            f"{expr} * {weight:.17e}" for expr, weight in zip(exprs, weights)
        )

    candidates = [
        (rank_cols[-1], deltas[-1]),
        (build_weighted_sum(rank_cols), build_weighted_sum(deltas)),
    ]
    residual, rank_sum, best_expr = min(
        (*_collect_sums(rank_history, [f"abs({delta})", rank_expr]), rank_expr)
        for rank_expr, delta in candidates
    )
    return (
        rank_history.selectExpr("node", "shards", f"{best_expr} AS rank"),
        residual,
        rank_sum,
    )


def _solve_min_norm_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Given a Gram matrix, return weights that sum to 1 and minimise the weighted sum's L2 norm."""
    norms = np.sqrt(np.diag(gram_matrix)).clip(min=1e-100)
    cosines = gram_matrix / np.outer(norms, norms)
    weights = np.linalg.solve(cosines + 1e-14 * np.eye(len(norms)), 1 / norms) / norms
    return weights / weights.sum()


def _collect_sums(rows: DataFrame, exprs: list[str]) -> tuple[float, ...]:
    return tuple(
        rows.selectExpr([f"coalesce(sum({expr}), 0)" for expr in exprs]).first()
    )
