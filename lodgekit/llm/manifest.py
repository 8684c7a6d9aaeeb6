"""A Merkle manifest of a dataset: one hash stands for all rows, and each row can be proved to belong to it.

The rows of a group are the leaves of a tree in which every eight nodes have a parent;
the groups' roots are the leaves of one more tree. Aligned blocks of 4,096 leaves each
keep a level as one string of fixed-width hashes: its substrings are hashed to the level
above, and those around a node are its siblings. The blocks' roots are the leaves of
the next round, until one block is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgekit.operators.ranking import positions_within
from lodgekit.session import work_dir

#: Hex digits of a hash, children of a node, and levels that a block climbs.
WIDTH, CHILDREN, LEVELS = 64, 8, 4
BLOCK = CHILDREN**LEVELS

_PARENTS = f"""CAST(array_join(transform(sequence(0, (octet_length(element_at(levels, -1)) - 1) div {CHILDREN * WIDTH}),
    i -> sha2(substring(element_at(levels, -1), i * {CHILDREN * WIDTH} + 1, {CHILDREN * WIDTH}), 256)), '') AS BINARY)"""
# A block climbs all levels if its group has others, else only until one node is left.
_CLIMB = f"IF(block > 0, {LEVELS}, " + " + ".join(f"CAST(size(nodes) > {CHILDREN**k} AS INT)" for k in range(LEVELS)) + ")"
_LEVELS = f"""aggregate(slice(sequence(1, {LEVELS}), 1, {_CLIMB}), array(CAST(array_join(nodes.hash, '') AS BINARY)),
    (levels, _) -> concat(levels, array({_PARENTS})))"""
_PLACE = f"shiftright(i, 3 * k) % {CHILDREN}"
_NODE = f"shiftright(i, 3 * k) * {WIDTH}"
_SIBLINGS = f"""transform(slice(levels, 1, size(levels) - 1), (level, k) -> struct(
    CAST(substring(level, {_NODE} - {_PLACE} * {WIDTH} + 1, {_PLACE} * {WIDTH}) AS STRING) AS before,
    CAST(substring(level, {_NODE} + {WIDTH} + 1, ({CHILDREN - 1} - {_PLACE}) * {WIDTH}) AS STRING) AS after))"""


def leaf(*columns: Column) -> Column:
    """The hash of a row: each value with its length in bytes before it, so that no two rows read alike; ``-`` for null."""
    text = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)), 256)


def fold(hash: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(siblings, hash, lambda h, s: F.sha2(F.concat(s.before, h, s.after), 256))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` (``group``, ``position`` from 1, ``hash``, ``item``) with their levels."""
    node = F.struct("position", "hash", "item")
    number = F.expr(f"(position - 1) div {BLOCK}").alias("block")
    blocks = nodes.groupBy("group", number).agg(F.array_sort(F.collect_list(node)).alias("nodes"))
    return blocks.withColumn("levels", F.expr(_LEVELS)).checkpoint()


def _above(blocks: DataFrame) -> DataFrame:
    """For every block, the way from its root to its group's: ``group``, ``block``, ``siblings`` and ``root``."""
    tops = blocks.select("group", "block", F.element_at("levels", -1).cast("string").alias("hash"))
    if not blocks.agg(F.max("block")).first()[0]:
        return tops.select("group", "block", F.expr("slice(array(struct('' AS before, '' AS after)), 1, 0)").alias("siblings"), F.col("hash").alias("root"))
    upper = _blocks(tops.select("group", (F.col("block") + 1).alias("position"), "hash", F.struct("block").alias("item")))
    return _nodes(upper, _above(upper)).select("group", "item.block", "siblings", "root")


def _nodes(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """Every node of ``blocks`` with its siblings up to the root, and the other columns of ``above``."""
    own = F.expr(f"transform(nodes, (n, i) -> struct(n.hash AS hash, n.item AS item, {_SIBLINGS} AS own))")
    others = [c for c in above.columns if c not in ("group", "block", "siblings")]
    return blocks.join(above, ["group", "block"]).select("group", "siblings", *others, F.inline(own)).select(
        "group", "hash", "item", F.concat("own", "siblings").alias("siblings"), *others
    )


def prove(rows: DataFrame) -> DataFrame:
    """The proof of every row: ``group``, ``leaf``, ``item``, ``subroot``, ``root`` and ``siblings``.

    ``rows`` has ``group`` (null is a group too, the first), ``id``, which orders a group's rows, ``leaf``
    and ``item``, a struct that comes back unchanged. Rows that repeat an id follow one another by leaf; null ids come first.
    ``siblings`` holds, for each level up to the root, the hashes before and after the row's own node.
    """
    work_dir(rows.sparkSession)
    # Group names as text that is never null and keeps their order.
    name = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit(""))
    leaves = rows.select(name.alias("group"), "id", F.col("leaf").alias("hash"), "item")
    blocks = _blocks(positions_within(leaves, "group", [F.col("id").asc(), F.col("hash").asc()], kind="long"))
    above = _above(blocks).withColumnRenamed("root", "subroot").checkpoint()
    groups = above.filter("block = 0").select(F.lit("").alias("all"), F.struct("group").alias("item"), F.col("subroot").alias("hash"))
    trunk = _blocks(positions_within(groups, "all", [F.col("item.group").asc()], kind="long").withColumnRenamed("all", "group"))
    rest = _nodes(trunk, _above(trunk)).select("item.group", F.col("siblings").alias("rest"), "root")
    whole = above.join(rest, "group").withColumn("siblings", F.concat("siblings", "rest")).drop("rest")
    return _nodes(blocks, whole).select(
        F.when(F.col("group") != "", F.expr("substring(group, 2)")).alias("group"), F.col("hash").alias("leaf"), "item", "subroot", "root", "siblings"
    )
