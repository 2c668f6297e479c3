"""Merkle trees over documents, stored in van Emde Boas order, and the proofs they give.

The leaves of a tree are in runs of FAN; the hash of a run's digests is a node of the next level, and so on
until one node is left. Each source has a tree, and the roots of all sources are the leaves of the last one.

Two levels make a block: up to FAN * FAN leaves and the hashes of their runs. The roots of blocks are the
leaves of blocks above. A tree of blocks is laid out by splitting it at half its height: first the upper
half, then each lower subtree, all split again in the same way. So a path from a leaf to the root lies in few
places, whatever the size of pages and files, and the address of a block follows from its height and number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.ordering import with_running_totals
from taxonomist.llm.storage import stored

FAN = 16
LEAVES = FAN * FAN  # of a block


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_hash(*values: Column) -> Column:
    """Hash of a row: each value with its length in bytes, `-` for a null."""
    texts = [v.cast("string") for v in values]
    return sha256(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)))


def whole(number: Column, by: int) -> Column:
    return F.floor(number / F.lit(by)).cast("long")


def address(height: int, depth: int, number: Column) -> Column:
    """Place of a block in the order of its tree, from 0.

    height: levels of blocks of the tree; depth: the block's level, 0 for the root; number: the block's
    position in its level. A subtree has LEAVES times as many blocks in each level as in the one above.
    """
    if height == 1:
        return F.lit(0).cast("long")
    lower = height // 2
    upper = height - lower
    if depth < upper:
        return address(upper, depth, number)
    blocks_in = [(LEAVES ** h - 1) // (LEAVES - 1) for h in (upper, lower)]
    width = LEAVES ** (depth - upper)
    return (blocks_in[0] + whole(number, width) * blocks_in[1]
            + address(lower, depth - upper, number % width))


def address_in(heights: int, above_leaves: int, number: Column) -> Column:
    """Address of a block for trees of up to `heights` levels of blocks; its own tree has `height`."""
    found = F.lit(None).cast("long")
    for height in range(above_leaves + 1, heights + 1):
        found = F.when(F.col("height") == height, address(height, height - 1 - above_leaves, number)).otherwise(found)
    return found


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def build(leaves: DataFrame) -> DataFrame:
    """All blocks of some trees. leaves: tree, index (in the tree, gapless from 0), size (of the tree), digest.

    Returns tree, height, layer (0 holds the leaves), number, address, levels, nodes and root, in the order of the
    addresses. nodes: FAN places for the hashes of runs, then the leaves. levels: how often the block's
    leaves are hashed; a tree of one leaf is that leaf.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 1
    heights = next(h for h in range(1, 9) if largest <= LEAVES ** h)
    height = F.lit(heights)
    for h in range(heights - 1, 0, -1):
        height = F.when(F.col("size") <= LEAVES ** h, h).otherwise(height)
    layer = leaves.select("tree", height.alias("height"), "size", "index", "digest")
    built = None
    for above in range(heights):
        grouped = layer.groupBy("tree", "height", "size", whole(F.col("index"), LEAVES).alias("number")).agg(
            F.array_sort(F.collect_list(F.struct("index", "digest")))["digest"].alias("leaves"))
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size("leaves") - 1) / FAN).cast("int")),
                           lambda r: sha256(joined(F.slice("leaves", r * FAN + 1, F.lit(FAN)))))
        levels = F.when(F.col("size") == 1, 0).when(F.col("size") <= FAN, 1).otherwise(2)
        blocks = stored(grouped.withColumn("runs", runs).select(
            "tree", "height", "size", F.lit(above).alias("layer"), "number",
            address_in(heights, above, F.col("number")).alias("address"), levels.alias("levels"),
            F.concat("runs", F.array_repeat(F.lit(None).cast("string"), FAN - F.size("runs")), "leaves").alias("nodes"),
            F.when(levels == 0, F.col("leaves")[0]).when(levels == 1, F.col("runs")[0])
            .otherwise(sha256(joined(F.col("runs")))).alias("root")))
        built = blocks if built is None else built.unionByName(blocks)
        layer = blocks.filter(F.col("height") > above + 1).select(
            "tree", "height", F.ceil(F.col("size") / LEAVES).cast("long").alias("size"), F.col("number").alias("index"),
            F.col("root").alias("digest"))
    return stored(built.drop("size").repartitionByRange("tree", "address").sortWithinPartitions("tree", "address"))


def siblings(nodes: Column, levels: Column, slot: Column) -> Column:
    """For each level of a block, the digests before and after the one on the way from leaf `slot`."""
    run, place = whole(slot, FAN).cast("int"), (slot % FAN).cast("int")

    def around(first: Column, at: Column) -> Column:
        return F.struct(joined(F.slice(nodes, first, at)).alias("before"),
                        joined(F.slice(nodes, first + at + 1, FAN - 1 - at)).alias("after"))

    return F.slice(F.array(around(FAN + run * FAN + 1, place), around(F.lit(1), run)), F.lit(1), levels)


def prove(leaves: DataFrame, blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The leaves with `proof`, the digests around each node on the way to the last root.

    leaves: tree, index and any other columns. blocks: what `build` returned. above: tree and proof, what
    follows from the tree's root on.
    """
    heights = blocks.agg(F.max("height")).first()[0] or 1
    met = None
    for layer in reversed(range(heights)):
        own = blocks.filter(F.col("layer") == layer)
        found = own.filter(F.col("height") == layer + 1).join(above, "tree")
        if met is not None:
            upper = met.select("tree", F.col("address").alias("parent"), F.col("nodes").alias("upper_nodes"),
                               F.col("levels").alias("upper_levels"), F.col("proof").alias("upper_proof"))
            slot, parent = F.col("number") % LEAVES, whole(F.col("number"), LEAVES)
            found = found.unionByName(own.withColumn("parent", address_in(heights, layer + 1, parent)).join(
                upper, ["tree", "parent"]).withColumn("proof", F.concat(
                    siblings(F.col("upper_nodes"), F.col("upper_levels"), slot), "upper_proof")).select(*found.columns))
        met = stored(found)
    carried = [c for c in leaves.columns if c != "tree"]
    grouped = leaves.groupBy("tree", whole(F.col("index"), LEAVES).alias("number")).agg(
        F.collect_list(F.struct(*carried)).alias("rows"))
    return grouped.join(met.select("tree", "number", "nodes", "levels", "proof"), ["tree", "number"]).select(
        "tree", F.inline(F.transform("rows", lambda row: F.struct(
            *(row[c].alias(c) for c in carried),
            F.concat(siblings(F.col("nodes"), F.col("levels"), row["index"] % LEAVES), "proof").alias("proof")))))


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda node, around: sha256(F.concat(around["before"], node, around["after"])))


def manifest(rows: DataFrame, key: str = "doc_id", group: str = "source", digest: str = "leaf") -> DataFrame:
    """The rows with `subroot`, `root` and `proof`.

    Each group, also that of nulls, has a tree of its rows in the order of the key, which must be unique. The
    trees' roots in the order of the groups are the leaves of one more tree. Further columns are kept.
    """
    carried = F.struct("*").alias("row")
    placed = stored(with_running_totals(rows.select(
        F.col(group).alias("g"), F.col(key).alias("k"), F.col(digest).alias("digest"), carried), ["g", "k"], "at"))
    trees = stored(placed.groupBy("g").agg(F.min("at").alias("tree"), F.count(F.lit(1)).alias("size")))
    # The position of a tree's first row is its number: it is unique and keeps the order of the groups.
    leaves = stored(placed.join(trees.withColumnRenamed("g", "h"), F.col("g").eqNullSafe(F.col("h"))).select(
        "tree", "size", (F.col("at") - F.col("tree")).alias("index"), "digest", "row"))
    blocks = build(leaves.drop("row"))
    roots = blocks.filter("layer = height - 1").select(F.col("tree").alias("own"), F.col("root").alias("digest"))
    ordered = stored(with_running_totals(roots, ["own"], "index"))
    count = ordered.count()
    tops = ordered.select(F.lit(0).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), "index", "digest",
                          "own")
    top_blocks = build(tops.drop("own"))
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    last = top_blocks.filter("layer = height - 1").select("tree", "root", no_proof.alias("proof"))
    above = stored(prove(tops, top_blocks, last.drop("root")).join(last.select("tree", "root"), "tree").select(
        F.col("own").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"))
    return prove(leaves.select("tree", "index", "row"), blocks, above.select("tree", "proof")).join(
        above.select("tree", "subroot", "root"), "tree").select("row.*", "subroot", "root", "proof")
