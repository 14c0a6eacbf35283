"""Merkle trees over the rows of a table, one tree per group and one over the groups' roots.

Every ``fanout`` consecutive digests are hashed into one, until one is left. A shuffle
gathers several levels at once: conditional aggregates spread the nodes below a common
ancestor into one column per slot, and concatenating columns hashes them. The columns
that a node's parent has besides the node's own are its siblings, which prove it later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.session import run_folder

#: Slots that one shuffle spreads at most.
SLOTS = 16
#: Node digests written before and after the own one, from the leaf upwards.
PROOF_TYPE = "array<struct<before string, after string>>"


def record_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values; each is ``-`` if null, else its UTF-8 length, ``:`` and its text."""
    texts = [value.cast("string") for value in values]
    named = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*named), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, level by level."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, leaf, lambda own, step: F.sha2(F.concat(step["before"], own, step["after"]), 256))


def _stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def _placed(nodes: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """``nodes`` with their ``place`` in their ``tree`` (from 0) and its ``size``.

    Rows are sorted over all tasks and numbered within each; then only the number of rows
    that each task has of each tree is added up, so a large tree needs no task of its own.
    """
    ranges = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranges = _stored(ranges.withColumn("at", F.monotonically_increasing_id()), folder, f"{name}-sorted")
    ranges = ranges.withColumn("part", F.shiftright("at", 33))
    runs = ranges.groupBy("tree", "part").agg(F.min("at").alias("start"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("rows")
    runs = runs.select("tree", "part", (earlier - F.col("start")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    placed = ranges.join(runs, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift"))
    return _stored(placed.drop("at", "part", "shift"), folder, name)


def _sizes(levels: int, fanout: int) -> list[Column]:
    """Number of nodes in a tree at its lowest level and at each one above; 1 at the root and beyond."""
    sizes = [F.col("size")]
    for _ in range(levels):
        sizes.append(F.ceil(sizes[-1] / fanout))
    return sizes


def _spread(nodes: DataFrame, levels: int, fanout: int) -> DataFrame:
    """The nodes below each common ancestor, some levels up: an array of digests for each level."""
    span = fanout**levels
    slot = F.col("place") % span
    slots = [F.max(F.when(slot == at, F.col("digest"))).alias(f"slot_{at}") for at in range(span)]
    rows = nodes.groupBy("tree", F.floor(F.col("place") / span).alias("run")).agg(F.max("size").alias("size"), *slots)
    columns = [F.col(f"slot_{at}") for at in range(span)]
    sizes = _sizes(levels, fanout)
    for level in range(levels):
        rows = rows.withColumn(f"level_{level}", F.array(*columns))
        above = []
        for at in range(0, len(columns), fanout):
            own = columns[at : at + fanout]
            joined = F.when(own[0].isNotNull(), F.sha2(F.concat_ws("", *own), 256))
            above.append(F.when(sizes[level] > 1, joined).otherwise(own[0]).alias(f"node_{level}_{at // fanout}"))
        rows = rows.select("*", *above)
        columns = [F.col(f"node_{level}_{at}") for at in range(len(above))]
    kept = ["tree", "run", "size", *(f"level_{level}" for level in range(levels))]
    return rows.select(*kept, columns[0].alias("digest"))


def _steps(levels: int, fanout: int) -> Column:
    """Siblings of the node ``place`` at each of the levels that its run spreads, up to its root."""
    slot = (F.col("place") % fanout**levels).cast("int")
    steps = []
    for level, size in enumerate(_sizes(levels, fanout)[:-1]):
        own = F.floor(slot / fanout**level).cast("int")
        first = own - own % fanout
        before = F.array_join(F.slice(f"level_{level}", first + 1, own - first), "")
        after = F.array_join(F.slice(f"level_{level}", own + 2, F.lit(fanout - 1) - own % fanout), "")
        steps.append(F.when(size > 1, F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*steps)).cast(PROOF_TYPE)


def _levels_at_once(fanout: int) -> int:
    """How many levels one shuffle spreads without exceeding ``SLOTS`` columns; one at least."""
    return max(level for level in range(1, SLOTS) if level == 1 or fanout**level <= SLOTS)


def _climb(nodes: DataFrame, fanout: int, folder: str) -> tuple[list[DataFrame], DataFrame]:
    """The spread nodes of every few levels, from the lowest up, and the root (``tree``, ``digest``) of each tree."""
    levels = _levels_at_once(fanout)
    spreads, rows = [], nodes.select("tree", "place", "size", "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        spread = _stored(_spread(rows, levels, fanout), folder, f"level-{len(spreads) * levels}")
        spreads.append(spread)
        rows = spread.select("tree", F.col("run").alias("place"), _sizes(levels, fanout)[-1].alias("size"), "digest")
        most = -(-most // fanout**levels)
    return spreads, rows.select("tree", "digest")


def _descend(nodes: DataFrame, spreads: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``nodes`` with ``up``: their siblings in ``up.proof``, followed by what ``above`` has for their tree.

    From the top down each run hands its siblings to the nodes below, so every digest
    is looked up once for a whole run of nodes.
    """
    if not spreads:
        return nodes.join(above, "tree")
    levels = _levels_at_once(fanout)
    for at in reversed(range(len(spreads))):
        spread = spreads[at]
        above = spread.join(above, "tree") if at == len(spreads) - 1 else above
        lower = spreads[at - 1].withColumn("place", F.col("run")) if at else nodes
        below = lower.select("tree", "place", F.floor(F.col("place") / fanout**levels).alias("run"), F.struct("*").alias("node"))
        met = below.join(above, ["tree", "run"])
        up = F.col("up").withField("proof", F.concat(_steps(levels, fanout), F.col("up.proof")))
        above = met.select("node.*", up.alias("up")).drop("place") if at else met.select("node.*", up.alias("up"))
    return above


def prove_records(records: DataFrame, group: str, order: str, leaf: str, fanout: int = 2) -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``proof``.

    The ``leaf`` digests of each ``group``, ascending by ``order``, are the lowest nodes of a tree;
    while there are several nodes, every ``fanout`` consecutive ones become one digest (the
    last of them may be fewer, also a single one). What is left is the group's ``subroot``.
    The subroots, by group, form the tree of ``root`` in the same way. ``proof`` holds each
    record's siblings up to ``root``; ``fold_proof`` leads from leaf and proof back to it.

    Nulls sort first and form a group of their own. Records equal in ``order`` are sorted by
    their leaf, so repeated rows change no digest. Existing columns of these three names are
    replaced. Intermediate tables are stored in the session's shared folder.
    """
    if fanout < 2:
        raise ValueError("a parent needs two children at least")
    folder = run_folder(records.sparkSession, "manifest")
    records = records.drop("subroot", "root", "proof")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = records.select(tree.alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct("*").alias("record"))
    leaves = _placed(_stored(leaves, folder, "leaves"), ["key", "digest"], folder, "placed")
    spreads, subroots = _climb(leaves, fanout, f"{folder}/groups")
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
    groups = _placed(groups, ["group"], folder, "subroots")
    upper, root = _climb(groups, fanout, f"{folder}/whole")
    start = root.select("tree", F.struct(F.array().cast(PROOF_TYPE).alias("proof"), F.col("digest").alias("root")).alias("up"))
    found = _descend(groups, upper, start, fanout)
    above = found.select(F.col("group").alias("tree"), F.col("up").withField("subroot", F.col("digest")).alias("up"))
    return _descend(leaves, spreads, above, fanout).select("record.*", "up.subroot", "up.root", "up.proof")
