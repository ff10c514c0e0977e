"""Hierarchy traversal for graphs where each node has at most one parent and cycles may occur.

The operators use pointer doubling: each iteration doubles the distance from a node to its
``ancestor``. A graph of depth *d* takes about log2(*d*) iterations over one row per node, without
materialising the transitive closure. Each iteration is checkpointed to the shared folder, so
losing an executor costs at most that iteration.

The input has ``node`` and ``parent`` (null for a root). Every parent must also have its own row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    greatest,
    struct,
    when,
)

from tallyhouse.functions.measures import zero_if_null, total
from tallyhouse.operators.joins import find_skew
from tallyhouse.operators.rollups import union_all
from tallyhouse.sources.scratch import iterate_until_done

# Number of consecutive nodes of a cycle that one task scans.
CYCLE_SEGMENT_SIZE = 50_000


def find_roots(edges: DataFrame) -> DataFrame:
    """Find each node's root, or detect that its parent chain reaches a cycle.

    Returns ``node``, ``parent`` and a ``status`` of ``in_loop``, ``below_loop`` or ``rooted``.
    Rooted nodes also have their ``root`` and their ``depth`` below it.
    """

    def double_pointers(nodes: DataFrame, _iteration: int) -> DataFrame:
        return _with_ancestor(nodes, "ancestor", "via", "root", "depth").select(
            "node",
            "parent",
            "above.ancestor",
            "above.via",
            coalesce("root", "above.root").alias("root"),
            (col("depth") + zero_if_null("above.depth")).alias("depth"),
        )

    initial = edges.selectExpr(
        "node",
        "parent",
        "parent AS ancestor",
        "node AS via",
        "if(parent IS NULL, node, NULL) AS root",
        "if(parent IS NULL, 0L, 1L) AS depth",
    )
    return _mark_cycles(
        iterate_until_done(initial, double_pointers, _only_cycles_remain, "roots")
    ).selectExpr(
        "node",
        "parent",
        "root",
        "if(root IS NULL, NULL, depth) AS depth",
        "if(root IS NULL, if(in_loop, 'in_loop', 'below_loop'), 'rooted') AS status",
    )


def sum_descendants(
    edges: DataFrame, loop_stretch: int = CYCLE_SEGMENT_SIZE
) -> DataFrame:
    """Aggregate each node's descendants: all other nodes whose parent chain reaches it.

    ``edges`` must also have a ``weight``. Returns each ``node`` that has descendants, with its
    number of ``children``, and its descendants' count (``size``), total ``weight`` and maximum
    distance (``height``).
    """

    def aggregate_subtrees(nodes: DataFrame, iteration: int) -> DataFrame:
        # Each node's aggregates cover the nodes fewer than 2**iteration levels below it. Nodes at
        # exactly that distance propagate their own aggregates up to it.
        measure_cols = ["size", "weight", "height"]
        advanced = _with_ancestor(nodes, "ancestor", "via").select(
            "node", "parent", "own_weight", "above.*", *measure_cols
        )
        contributions = nodes.filter("ancestor IS NOT NULL").selectExpr(
            "ancestor AS node", "size", "weight", f"height + {2**iteration} AS height"
        )
        return (
            union_all(advanced, contributions)
            .groupBy("node")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("parent", "own_weight", "ancestor", "via")
                ),
                F.sum("size").alias("size"),
                F.sum("weight").alias("weight"),
                F.max("height").alias("height"),
            )
        )

    initial = edges.selectExpr(
        "node",
        "parent",
        "weight AS own_weight",
        "parent AS ancestor",
        "node AS via",
        "1L AS size",
        "weight",
        "0L AS height",
    )
    nodes = _mark_cycles(
        iterate_until_done(
            initial, aggregate_subtrees, _only_cycles_remain, "descendants"
        )
    )

    # Cycle nodes' aggregates have wrapped around the cycle, so only non-cycle children contribute.
    is_tree_node = ~col("in_loop")
    subtrees = (
        nodes.filter("parent IS NOT NULL")
        .groupBy(col("parent").alias("node"))
        .agg(
            count("*").alias("children"),
            bool_or("in_loop").alias("in_loop"),
            total(when(is_tree_node, col("size"))).alias("size"),
            total(when(is_tree_node, col("weight"))).alias("weight"),
            zero_if_null(F.max(when(is_tree_node, col("height") + 1))).alias("height"),
        )
    )
    cycle_nodes = (
        nodes.filter("in_loop")
        .select("node", "parent", "own_weight")
        .join(subtrees, "node")
    )
    return union_all(
        subtrees.filter("NOT in_loop").drop("in_loop"),
        _aggregate_cycles(_index_cycle_nodes(cycle_nodes), loop_stretch),
    )


def _with_ancestor(nodes: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` of each node's ancestor as the struct ``above``."""
    active_nodes = nodes.filter("ancestor IS NOT NULL").withColumn(
        "row_hash", F.hash("node")
    )
    (ancestor_key,) = find_skew(active_nodes, ["ancestor"])
    ancestors = nodes.select(
        col("node").alias("ancestor"), struct(*columns).alias("above")
    )
    return union_all(
        ancestor_key.lookup(active_nodes, ancestors), nodes.filter("ancestor IS NULL")
    )


def _only_cycles_remain(nodes: DataFrame) -> bool:
    """Return whether every unresolved parent chain has entered a cycle.

    ``via`` is the node one step before ``ancestor``. Only within cycles does that last edge neither
    pass a root nor merge two chains.
    """
    last_edges = nodes.filter("via IS NOT NULL")
    if not last_edges.filter("ancestor IS NULL").isEmpty():
        return False
    incoming = last_edges.groupBy("ancestor").agg(
        (F.min("via") < F.max("via")).alias("several")
    )
    return incoming.filter("several").isEmpty()


def _mark_cycles(nodes: DataFrame) -> DataFrame:
    """Add ``in_loop`` after convergence, when the remaining ancestors are the cycle nodes."""
    cycle_nodes = nodes.filter("ancestor IS NOT NULL").selectExpr(
        "ancestor AS node", "true AS in_loop"
    )
    return nodes.join(cycle_nodes.distinct(), "node", "left").fillna({"in_loop": False})


def _index_cycle_nodes(cycle_nodes: DataFrame) -> DataFrame:
    """Add each cycle's minimum node as ``leader``, and the distance up to it as ``position``."""
    passthrough_cols = [column for column in cycle_nodes.columns if column != "parent"]

    def propagate_leader(nodes: DataFrame, iteration: int) -> DataFrame:
        return _with_ancestor(nodes, "ancestor", "leader", "position").selectExpr(
            *passthrough_cols,
            "above.ancestor",
            "least(leader, above.leader) AS leader",
            f"if(above.leader < leader, above.position + {2**iteration}, position) AS position",
            "above.leader < leader AS changed",
        )

    initial = cycle_nodes.selectExpr(
        *passthrough_cols,
        "parent AS ancestor",
        "node AS leader",
        "0L AS position",
        "true AS changed",
    )
    return iterate_until_done(
        initial,
        propagate_leader,
        lambda nodes: nodes.filter("changed").isEmpty(),
        "loops",
    )


def _aggregate_cycles(cycle_nodes: DataFrame, loop_stretch: int) -> DataFrame:
    """Aggregate, for each cycle node, the rest of its cycle and all subtrees attached to the cycle.

    The farthest descendant is the deepest one below the leader, unless one attached between the
    node and the leader is farther after wrapping around. Cycles are scanned in segments of
    ``loop_stretch`` nodes, so that a long cycle does not end up in one task.
    """
    cycle_nodes = cycle_nodes.selectExpr(
        "*", f"position div {loop_stretch} AS stretch", "position + height AS depth"
    )
    cycle_window = Window.partitionBy("leader")
    preceding_segments = cycle_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    segments = cycle_nodes.groupBy("leader", "stretch").agg(
        F.sum(count("*")).over(cycle_window).alias("length"),
        F.sum(F.sum("size")).over(cycle_window).alias("tree_size"),
        F.sum(expr("sum(weight + own_weight)")).over(cycle_window).alias("loop_weight"),
        F.max(F.max("depth")).over(cycle_window).alias("deepest"),
        F.max(F.max("depth")).over(preceding_segments).alias("deepest_above"),
    )
    preceding_nodes = (
        Window.partitionBy("leader", "stretch")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        cycle_nodes.join(segments, ["leader", "stretch"])
        .withColumn("deepest_nearby", F.max("depth").over(preceding_nodes))
        .withColumn(
            "around", greatest("deepest_above", "deepest_nearby") + col("length")
        )
        .selectExpr(
            "node",
            "children",
            "tree_size + length - 1 AS size",
            "loop_weight - own_weight AS weight",
            "greatest(deepest, around) - position AS height",
        )
    )
