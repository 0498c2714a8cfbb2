"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetloom.operators.joins import lookup
from fleetloom.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another; ``edges`` has columns ``a`` and ``b``.

    The component id is an arbitrary member. Each iteration merges nodes that select the same representative,
    which roughly halves the graph, so the total cost is a small multiple of the first iteration.
    This is randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    edges = materialize(_deduplicate_edges(edges), "links")
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _select_representatives(edges, len(mappings)), "elected"
        )
        mappings.append(representatives)
        edges = materialize(_contract_edges(edges, representatives), "links")
    components = mappings.pop()
    for representatives in reversed(mappings):
        final_components = components.select(
            F.col("node").alias("component"), F.col("component").alias("final")
        )
        components = lookup(representatives, final_components, "component").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the minimum-rank node among itself and its neighbors.

    The first iteration ranks by id, which collapses every star centered on its smallest id in one step. Later
    iterations rank by a reseeded hash, since a path with sequential ids would otherwise lose one node per iteration.
    """

    def rank_candidate(endpoint: str):
        rank = F.xxhash64(endpoint, F.lit(iteration)) if iteration else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("candidate"))

    best_candidate = F.least(rank_candidate("a"), rank_candidate("b")).alias("foremost")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), best_candidate
    )
    return candidates.groupBy("node").agg(
        F.min("foremost")["candidate"].alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    relabeled = edges
    for endpoint in ("a", "b"):
        mapping = representatives.select(
            F.col("node").alias(endpoint), F.col("component").alias(f"new_{endpoint}")
        )
        relabeled = lookup(relabeled, mapping, endpoint, "inner", keys_from=edges)
    return _deduplicate_edges(
        relabeled.select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
    )


def roll_up_forest(nodes: DataFrame) -> DataFrame:
    """Add ``root``, ``depth`` and ``total`` to a DataFrame of ``node`` (unique), ``parent`` and ``weight``.

    A node whose parent is null or unknown is a root. ``total`` sums the weights of the node and all its
    descendants. All three are null for a node that is in a cycle or leads into one.

    Uses pointer doubling. After iteration k, each node points to the ancestor 2**k levels up, or to its root
    if that is closer, and has accumulated the weights of descendants fewer than 2**k levels down.
    """
    nodes = materialize(nodes, "nodes")
    parent_lookup = nodes.select(
        F.col("node").alias("parent"), F.col("node").alias("ancestor")
    )
    state = lookup(nodes, parent_lookup, "parent").select(
        "node",
        "parent",
        "weight",
        F.coalesce("ancestor", "node").alias("ancestor"),
        F.isnotnull("ancestor").cast("long").alias("steps"),
        F.col("weight").alias("total"),
    )
    for stride in (2**k for k in count()):
        state = materialize(state, "ancestors")
        # Depths are contiguous, so if the deepest level covered so far is empty, only cycles remain unresolved.
        if state.filter(F.col("steps") == stride - 1).isEmpty():
            break
        state = _pointer_jump(state, stride)
    has_root = F.col("steps") < stride
    return state.select(
        "node",
        "parent",
        "weight",
        F.when(has_root, F.col("ancestor")).alias("root"),
        F.when(has_root, F.col("steps")).alias("depth"),
        F.when(has_root, F.col("total")).alias("total"),
    )


def _pointer_jump(state: DataFrame, stride: int) -> DataFrame:
    next_ancestors = state.select(
        F.col("node").alias("ancestor"),
        F.col("ancestor").alias("next_ancestor"),
        F.col("steps").alias("next_steps"),
    )
    descendant_totals = (
        state.filter(F.col("steps") == stride)
        .groupBy(F.col("ancestor").alias("node"))
        .agg(F.try_sum("total").alias("from_below"))
    )
    return (
        lookup(state, next_ancestors, "ancestor", "inner")
        .join(descendant_totals, "node", "left")
        .select(
            "node",
            "parent",
            "weight",
            F.col("next_ancestor").alias("ancestor"),
            (F.col("steps") + F.col("next_steps")).alias("steps"),
            # Totals in a cycle grow without bound and may overflow, but they are discarded anyway.
            F.try_add("total", F.zeroifnull("from_below")).alias("total"),
        )
    )
