"""A Merkle manifest of a table: one root digest, and for every row a proof that it belongs.

Rows are leaves of a tree for each group, and the groups' own digests are leaves of one
tree above them.  In each tree, every three neighbours become the digest of their digests
until one is left.  Whoever holds the root can check a single row with its proof alone.

A node's place, written in base three, names its ancestors: leaving out the last digit
gives its parent's place.  So a tree is a rollup.  Its nodes are dealt to blocks of 729 neighbours.
Within a block one digit after the other is grouped away, and each grouping nests
the structs below it.  The digests of the blocks are the nodes of the next layer.  On the
way back every block gets the proof of its own digest, and unfolds it into those of its nodes.

Everything is hex text, so a digest of digests is the SHA-256 of their texts in a row.
A null group is a group of its own and comes first, as does a null in the order.  Rows that
agree in group and order stand in the order of their leaves; repeated rows are leaves of
their own.  A null leaf counts as empty text.  An empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.llm.storage import stored

ARITY = 3
LEVELS = 6
STEP = "array<struct<left:string,right:string>>"


def field_digest(*fields: str | Column) -> Column:
    """SHA-256 of fields that are written as size, colon and value, or ``-`` where null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digests(proof: Column) -> Column:
    """All digests of a proof as one text, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _placed(leaves: DataFrame, name: str) -> DataFrame:
    """``leaves`` (tree, rank, digest, item) with their place in their tree and its height.

    The sort is by ranges, so a tree may spread over many tasks; a row's place is its
    distance from the first row of its tree in its range, after those of earlier ranges.
    """
    order = [F.asc_nulls_first(c) for c in ("tree", "rank", "digest")]
    rows = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("at", F.monotonically_increasing_id()).drop("rank"), name)
    part = F.shiftright("at", 33)
    tree = Window.partitionBy("tree")
    ranges = (rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
              .withColumn("earlier", F.sum("n").over(tree.orderBy("part")) - F.col("n")).withColumn("held", F.sum("n").over(tree))
              .select(F.col("tree").alias("_tree"), F.col("part").alias("_part"), (F.col("earlier") - F.col("first")).alias("shift"),
                      sum(F.when(F.col("held") > ARITY ** k, 1).otherwise(0) for k in range(40)).alias("height")))
    return (rows.join(ranges, F.col("tree").eqNullSafe(F.col("_tree")) & (part == F.col("_part")))
            .select("tree", "height", (F.col("at") + F.col("shift")).alias("place"), "digest", "item"))


def _blocks(nodes: DataFrame, layer: int) -> DataFrame:
    """Roll placed nodes up to one row per block: its place, digest and nested ``parts``."""
    digits = [f"digit_{k}" for k in range(LEVELS)]
    block = F.col("place") - F.col("place") % ARITY ** LEVELS
    rows = nodes.select("tree", "height", (block / ARITY ** LEVELS).cast("bigint").alias("place"), F.struct("digest", "item").alias("node"),
                        *[F.floor(F.col("place") % ARITY ** (k + 1) / ARITY ** k).cast("int").alias(d) for k, d in enumerate(digits)])
    rows = rows.repartition("tree", "height", "place")
    for k in range(LEVELS):
        above = digits[:k:-1]
        children = [F.first(F.when(F.col(digits[k]) == d, F.col("node")), ignorenulls=True) for d in range(ARITY)]
        rows = rows.groupBy("tree", "height", "place", *above).agg(F.array_compact(F.array(*children)).alias("parts"))
        digest = F.array_join("parts.digest", "")
        # A tree that has ended below this level has one node left, which passes through.
        digest = F.when(F.col("height") > layer * LEVELS + k, F.sha2(digest, 256)).otherwise(digest)
        rows = rows.select("tree", "height", "place", *above, F.struct(digest.alias("digest"), "parts").alias("node"))
    return rows.select("tree", "height", "place", "node.*")


def _layers(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The nodes of every layer, from the leaves up, and one row (tree, digest) per tree."""
    highest = nodes.agg(F.max("height")).first()[0] or 0
    layers = [nodes]
    for layer in range(max(1, -(-highest // LEVELS))):
        tops = stored(_blocks(layers[-1], layer).select("tree", "height", "place", "digest", F.col("place").alias("item")), "manifest-nodes")
        layers.append(tops)
    return layers[:-1], layers[-1].select("tree", "digest")


def _unfolded(nodes: DataFrame, layer: int, above: DataFrame) -> DataFrame:
    """Proofs of a layer's nodes from those of its blocks: ``above`` (tree, place, proof, top)."""
    blocks = _blocks(nodes, layer).drop("digest")
    both = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "place").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("height", "parts", "proof", "top")])

    def proofs(parts: Column, proof: Column, k: int) -> Column:
        def part(node: Column, i: Column) -> Column:
            side = lambda start, n: F.array_join(F.slice(parts["digest"], start, n), "")
            step = F.array(F.struct(side(F.lit(1), i).alias("left"), side(i + 2, F.lit(ARITY)).alias("right")))
            own = F.when(F.col("height") > layer * LEVELS + k, F.concat(step, proof)).otherwise(proof)
            return F.struct(node["item"].alias("item"), node["digest"].alias("digest"), own.alias("proof")) if k == 0 else proofs(node["parts"], own, k - 1)
        found = F.transform(parts, part)
        return found if k == 0 else F.flatten(found)

    return both.select("tree", "top", F.explode(proofs(F.col("parts"), F.col("proof"), LEVELS - 1)).alias("node")).select("tree", "top", "node.*")


def _proved(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Carry the proofs of whole trees down to their leaves."""
    for layer in reversed(range(len(layers))):
        found = _unfolded(layers[layer], layer, above)
        above = found.select("tree", F.col("item").alias("place"), "proof", "top") if layer else found
    return above


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id", into: str = "merkle") -> DataFrame:
    """``rows`` with the struct ``into``: ``subroot`` (their group's), ``root`` and ``proof``.

    All columns of ``rows`` travel with their leaves, so select only what is needed; one named
    ``into`` is replaced.  The proof lists, from the leaf to the root, the digests to the ``left`` and ``right``.
    """
    leaves = rows.select(F.col(group).alias("tree"), F.col(order).alias("rank"), F.coalesce(F.col(leaf), F.lit("")).alias("digest"),
                         F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != into]).alias("item"))
    trees, subroots = _layers(_placed(leaves, "manifest-leaves"))
    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("rank"), "digest", F.struct("tree").alias("item"))
    top, root = _layers(_placed(groups, "manifest-groups"))
    start = root.select("tree", F.lit(0).cast("bigint").alias("place"), F.array().cast(STEP).alias("proof"), F.struct(F.col("digest").alias("root")).alias("top"))
    found = _proved(top, start).select("item.tree", F.lit(0).cast("bigint").alias("place"), "proof",
                                       F.struct(F.col("digest").alias("subroot"), "top.root").alias("top"))
    return _proved(trees, found).select("item.*", F.struct("top.subroot", "top.root", "proof").alias(into))
