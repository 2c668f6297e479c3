"""Graph walks over edge DataFrames.

Iterative walks run one join plus one aggregation per round and stop when a round
changes nothing; each round's state is a reliable checkpoint, so plans stay short and
a lost executor only repeats the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.session import reuse


# Paths of up to 2 ** DOUBLINGS edges serve as steps of a closure.
DOUBLINGS = 2

# Taking nodes out of a graph goes on while it leaves at most this share of the edges.
WORTHWHILE = 0.75

# Products of weights; more digits would not fit a long.
STRENGTH = "decimal(18,17)"


def cut_lineage(df: DataFrame, step: int = 0) -> DataFrame:
    """Materialise one iteration's state with a reliable checkpoint, computed once."""
    return reuse(df)


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow single-successor chains to their end.

    edges: src, dst with at most one row per src. For every src returns
    final (null when the walk revisits a node), hops (edges followed; for a cycle the
    number of distinct nodes visited minus one) and cycle.
    """
    edges = cut_lineage(edges)
    nxt = edges.select(F.col("src").alias("cur"), F.col("dst").alias("nxt"))
    walks = edges.select("src", F.col("dst").alias("cur"), F.array("src", "dst").alias("seen"),
                         F.lit(1).alias("hops"))
    done = None
    step = 0
    while True:
        step += 1
        moved = walks.join(nxt, "cur", "left")
        finished = moved.filter(F.col("nxt").isNull() | F.array_contains("seen", F.col("nxt")))
        fin = finished.select(
            "src",
            F.when(F.col("nxt").isNull(), F.col("cur")).alias("final"),
            F.when(F.col("nxt").isNull(), F.col("hops")).otherwise(F.size("seen") - 1)
            .cast("int").alias("hops"),
            F.col("nxt").isNotNull().alias("cycle"))
        done = fin if done is None else done.unionByName(fin)
        walks = (moved.filter(F.col("nxt").isNotNull() & ~F.array_contains("seen", F.col("nxt")))
                 .select("src", F.col("nxt").alias("cur"),
                         F.concat("seen", F.array("nxt")).alias("seen"),
                         (F.col("hops") + 1).alias("hops")))
        walks = cut_lineage(walks, step)
        done = cut_lineage(done, step)
        if walks.isEmpty():
            return done


def best_paths(paths: DataFrame) -> DataFrame:
    """One row per pair: the largest product of weights and, independently, the fewest edges."""
    return paths.groupBy("src", "dst").agg(F.max("best").alias("best"), F.min("depth").alias("depth"))


def followed(paths: DataFrame, steps: DataFrame) -> DataFrame:
    """Paths continued by every step that begins where they end; those back to their start are left out."""
    after = steps.select(F.col("src").alias("dst"), F.col("dst").alias("to"), F.col("best").alias("more"),
                         F.col("depth").alias("further"))
    return paths.join(after, "dst").filter("src != to").select(
        "src", F.col("to").alias("dst"), (F.col("best") * F.col("more")).cast(STRENGTH).alias("best"),
        (F.col("depth") + F.col("further")).alias("depth"))


def removable_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that can be bridged without more edges than they have, no two of them neighbours."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(0).alias("into"), F.lit(1).alias("out")),
        F.struct(F.col("dst").alias("node"), F.lit(1).alias("into"), F.lit(0).alias("out")))))
    light = (ends.groupBy("node").agg(F.sum("into").alias("into"), F.sum("out").alias("out"))
             .filter("into * out <= into + out")
             .select("node", F.struct(F.expr("into * out"), F.xxhash64("node"), "node").alias("rank")))
    neighbours = edges.join(light.select(F.col("node").alias("src"), F.col("rank").alias("a")), "src").join(
        light.select(F.col("node").alias("dst"), F.col("rank").alias("b")), "dst")
    return light.select("node").join(
        neighbours.select(F.when(F.col("a") > F.col("b"), F.col("src")).otherwise(F.col("dst")).alias("node")),
        "node", "left_anti")


def weighted_closure(edges: DataFrame) -> DataFrame:
    """All pairs (src, dst), src != dst, joined by a directed path.

    edges: src, dst, w with w in [0, 1] (decimal). depth is the fewest edges; best is
    the largest product of weights along any path, which is attained on a simple path
    because weights never exceed 1; repeated edges count once, with the largest weight, and
    products are rounded to 17 places after each step.

    Nodes with few edges are taken out first, many at a time, and each is bridged by edges from its predecessors to
    its successors. What remains is a small core with short paths. Its pairs are found by walking, and then the nodes
    come back in reverse order, each with the pairs of its neighbours. So every pair is made once from the few edges
    of one of its ends, and the pairs found before are not written again.
    """
    core = cut_lineage(best_paths(edges.filter(F.col("src") != F.col("dst")).select(
        "src", "dst", F.col("w").cast(STRENGTH).alias("best"), F.lit(1).alias("depth"))))
    size, removed = core.count(), []
    while size:
        nodes = removable_nodes(core)
        marked = cut_lineage(
            core.join(nodes.select(F.col("node").alias("src"), F.lit(True).alias("leaves")), "src", "left")
            .join(nodes.select(F.col("node").alias("dst"), F.lit(True).alias("enters")), "dst", "left"))
        into, out = (marked.filter(side).select(*core.columns) for side in ("enters", "leaves"))
        removed.append((into, out))
        core = cut_lineage(best_paths(marked.filter("enters is null and leaves is null").select(*core.columns)
                                      .unionByName(followed(into, out))))
        before, size = size, core.count()
        if size > WORTHWHILE * before:
            break
    closure = walked_closure(core)
    while removed:
        into, out = removed.pop()
        closure = closure.unionByName(cut_lineage(best_paths(into.unionByName(followed(closure, into)))))
        leaving = best_paths(out.unionByName(followed(out, closure)))
        closure = closure.unionByName(cut_lineage(leaving) if removed else leaving)
    return closure


def walked_closure(state: DataFrame) -> DataFrame:
    """The closure of a small graph. state: src, dst, best and depth, one row per edge.

    First, paths of up to 2 ** DOUBLINGS edges are made by joining paths with themselves. Then the pairs that
    improved in the last round are extended by all these paths at once. Longer steps would save rounds, but in dense
    graphs they join many more pairs. Extensions are reduced per pair before they meet the state.
    """
    def extended(pairs: DataFrame, steps: DataFrame) -> DataFrame:
        """Pairs of the state that get better, or new ones, when `pairs` are followed by `steps`."""
        old = state.select("src", "dst", F.col("best").alias("b"), F.col("depth").alias("d"))
        return cut_lineage(best_paths(followed(pairs, steps)).join(old, ["src", "dst"], "left").filter(
            "b is null or best > b or depth < d").select(
            "src", "dst", F.greatest("best", "b").alias("best"), F.least("depth", "d").alias("depth")))

    steps, improved, rounds = state, state, 0
    while True:
        improved = extended(improved if rounds >= DOUBLINGS else state, steps)
        if improved.isEmpty():
            return state
        state = cut_lineage(state.join(improved.select("src", "dst"), ["src", "dst"], "left_anti")
                            .unionByName(improved))
        rounds += 1
        if rounds <= DOUBLINGS:
            steps = state
        if rounds == DOUBLINGS:
            improved = state


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (smallest node id of its connected component), for nodes on edges.

    Undirected edges a, b. Minimum-label propagation with one hop of pointer
    jumping per round (a node adopts the label of its label), which shortens the
    number of rounds on long paths.
    """
    both = cut_lineage(edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))))
    labels = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("label")).withColumnRenamed(
        "u", "node")
    step = 0
    while True:
        step += 1
        prop = (both.join(labels.withColumnRenamed("node", "v"), "v")
                .groupBy("u").agg(F.min("label").alias("label")).withColumnRenamed("u", "node"))
        new = (labels.unionByName(prop).groupBy("node").agg(F.min("label").alias("label")))
        hop = new.select(F.col("node").alias("label"), F.col("label").alias("label2"))
        jump = (new.join(hop, "label", "left")
                .select("node", F.least(F.col("label"), F.coalesce(F.col("label2"), F.col("label")))
                        .alias("label")))
        jump = cut_lineage(jump, step)
        changed = (jump.join(labels.withColumnRenamed("label", "old"), "node")
                   .filter(F.col("label") < F.col("old")))
        labels = jump
        if changed.isEmpty():
            return labels.select("node", F.col("label").alias("component"))
