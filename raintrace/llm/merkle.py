"""A Merkle manifest of a collection: one digest for all of it, and a proof for each document.

Documents are leaves in the order of their ids, one tree per source.  Three neighbours
make one node of the next level, and the roots of all sources make one more tree.  A
level holds its nodes on the rows of their first leaves, so lag and lead at a fixed
offset reach a node's siblings, and first children hash the parent.

Trees are cut into blocks of 729 neighbours, six levels high.  A block is one window, so
a source of any size is spread over many tasks.  The blocks' tops are the rows of the
next pass, 729 times fewer, until one is left per tree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from raintrace.llm.common import stored

CHILDREN = 3
LEVELS = 6  # of a block
BLOCK = CHILDREN ** LEVELS


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each behind its length in bytes; ``-`` stands for null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to over the siblings in ``path``."""
    return F.aggregate(path, leaf, lambda own, run: F.sha2(F.concat(run["left"], own, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 over all siblings of ``path``, from the leaf's to the root's children."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``slot``, their place in their tree from 0, and ``n``, the tree's size.

    Rows are sorted by range, so only counts per tree and partition are summed up.
    """
    placed = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("place", F.monotonically_increasing_id()), "merkle-order")
    placed = placed.withColumn("part", F.shiftright("place", 33))
    counts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = counts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(starts, ["tree", "part"]).withColumn("slot", F.col("place") + F.col("shift")).drop("place", "part", "shift")


def _hashed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``block``, the siblings met within it (``path``), and the block's ``top`` on its first row."""
    slot, n = F.col("slot"), F.col("n")
    block = Window.partitionBy("tree", "block").orderBy("slot")
    rows = nodes.withColumn("block", F.floor(slot / BLOCK)).withColumn("top", F.col("node"))
    for level in range(LEVELS):
        step = CHILDREN ** level
        child = F.floor(slot / step) % CHILDREN
        rows = rows.select("*", *[F.lag("top", k * step).over(block).alias(f"lag{k}") for k in (1, 2)],
                           *[F.coalesce(F.lead("top", k * step).over(block), F.lit("")).alias(f"lead{k}") for k in (1, 2)])
        left = F.when(child == 0, "").when(child == 1, F.col("lag1")).otherwise(F.concat("lag2", "lag1"))
        right = F.when(child == 0, F.concat("lead1", "lead2")).when(child == 1, F.col("lead1")).otherwise("")
        parent = F.when(n > step, F.sha2(F.concat("top", "lead1", "lead2"), 256)).otherwise(F.col("top"))
        rows = (rows.withColumn(f"run{level}", F.when((slot % step == 0) & (n > step), F.struct(left.alias("left"), right.alias("right"))))
                .withColumn("top", F.when(slot % (step * CHILDREN) == 0, parent)).drop("lag1", "lag2", "lead1", "lead2"))
    # A node's siblings stand on the row of its first leaf: the last one so far.
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = [F.last(f"run{level}", ignorenulls=True).over(so_far).alias(f"run{level}") for level in range(LEVELS)]
    return (rows.select(*nodes.columns, "block", "top", *runs)
            .withColumn("path", F.filter(F.array(*[f"run{level}" for level in range(LEVELS)]), lambda run: run.isNotNull()))
            .select(*nodes.columns, "block", "top", "path"))


def _floors(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of those, and so on up to the roots."""
    floors, size = [nodes], nodes.agg(F.max("n")).first()[0] or 0
    while len(floors) == 1 or size > 1:
        tops = _hashed(floors[-1]).where(F.col("slot") % BLOCK == 0)
        floors.append(stored(tops.select("tree", F.col("block").alias("slot"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("node")), "merkle-tops"))
        size = -(-size // BLOCK)
    return floors


def _with_paths(floors: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest floor with ``path`` up to the root, and what ``roots`` (tree, path, above) say about each tree."""
    upper = roots.withColumn("slot", F.lit(0).cast("long"))
    for floor in reversed(floors[:-1]):
        upper = upper.select("tree", F.col("slot").alias("block"), F.col("path").alias("rest"), "above")
        upper = _hashed(floor).join(upper, ["tree", "block"]).withColumn("path", F.concat("path", "rest")).drop("rest", "block", "top")
    return upper


def manifest(documents: DataFrame, leaf: Column, **more: Column) -> DataFrame:
    """(doc_id, leaf, subroot, root, path) per row of ``documents``, and the columns ``more``.

    ``path`` lists, level by level, the siblings left and right of the way to the root; it
    proves that a document belongs to the collection (see ``folded_root``).  Nulls come
    first, among sources as among ids.  Rows that repeat an id are leaves of their own,
    in the order of their digests.  An empty table gives no rows.
    """
    source = F.col("source").cast("string")
    own = stored(documents.select(F.when(source.isNull(), "").otherwise(F.concat(F.lit("="), source)).alias("tree"), F.col("doc_id").alias("id"), leaf.alias("node"),
                                  F.struct(F.col("doc_id"), *[c.alias(name) for name, c in more.items()]).alias("own"),
                                  F.monotonically_increasing_id().alias("copy")), "merkle-leaves")
    leaves = _floors(_numbered(own, "id", "node", "copy"))
    subroots = _floors(_numbered(leaves[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node"), "source"))
    no_path = F.array().cast("array<struct<left: string, right: string>>")
    root = subroots[-1].select("tree", no_path.alias("path"), F.col("node").alias("above"))
    sources = _with_paths(subroots, root).select(F.col("source").alias("tree"), "path", F.struct(F.col("node").alias("subroot"), F.col("above").alias("root")).alias("above"))
    return (_with_paths(leaves, sources)
            .select("own.doc_id", F.col("node").alias("leaf"), "above.subroot", "above.root", "path", *[F.col("own")[name].alias(name) for name in more]))
