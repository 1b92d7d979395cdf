"""A hash tree over the rows of a dataset, with a proof for each row.

Rows are the leaves of one tree for each value of a column (a subset, such as a language), and
the roots of the subsets are the leaves of the tree above them. Each inner node is the SHA-256
of the hex digests of up to eight children. Whoever holds the root can check a single row
against it with the row's proof alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelspark.llm.sharding import range_number
from panelspark.operators.numbering import row_positions
from panelspark.session import materialize

FANOUT = 8
#: Levels of a tree that one block of consecutive leaves holds: 4,096 leaves.
BLOCK_LEVELS = 4
#: Ranges of the row order, for each of which rows are sorted in one task.
RANGES = 2_000

_STEP = "struct<before:string,after:string>"


def digest(text: Column) -> Column:
    """Lower-case hex SHA-256 of a string's UTF-8 bytes."""
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """One digest for the values of a row: each is its length in bytes, a colon and its text,
    or a dash if null, so that no two rows of different values read the same."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, level by level and left to right."""
    return digest(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""))


def _joined(nodes: Column, start, length) -> Column:
    return F.array_join(F.slice(nodes, start, length), "")


def _parents(nodes: Column) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / FANOUT).cast("int") - 1)
    return F.transform(runs, lambda run: digest(_joined(nodes, run * FANOUT + 1, F.lit(FANOUT))))


def _step(nodes: Column, index: Column) -> Column:
    """What stands before and after node `index` among the children of its parent."""
    own = index % FANOUT
    return F.struct(_joined(nodes, index - own + 1, own).alias("before"),
                    _joined(nodes, index + 2, F.lit(FANOUT - 1) - own).alias("after"))


def _swap(state: DataFrame, active: Column, family: tuple[Column, Column], digit: Column, offset: Column, width: Column,
          widest: Column) -> DataFrame:
    """One round of the exchange between blocks.

    The children of a node (`family`, each child with its `digit`) are subtrees of `width`
    blocks. The blocks with equal `offset` in each of them form a group and swap the roots of
    their subtrees, so that each learns its siblings and hashes their parent by itself. Where
    a subtree has fewer blocks than the `widest`, its blocks also serve the groups that it
    has no member in. A group has at most eight members. Blocks that aren't `active` stay as
    they are."""
    alone, zero = F.array(F.col("at"), F.lit(-1).cast("long")), F.lit(0).cast("long")
    tagged = state.select(
        F.struct(*state.columns).alias("_state"), active.alias("_active"),
        F.when(active, F.array(*family)).otherwise(alone).alias("_family"), F.when(active, digit).otherwise(0).cast("int").alias("_digit"),
        F.when(active, offset).otherwise(zero).alias("_offset"), F.when(active, width).otherwise(1).cast("long").alias("_width"),
        F.when(active, widest).otherwise(1).cast("long").alias("_widest"))
    served = tagged.withColumn("_to", F.explode(F.sequence("_offset", F.col("_widest") - 1, "_width")))
    own = F.when(F.col("_to") == F.col("_offset"), F.col("_state"))
    groups = served.groupBy("_family", "_to", "_active").agg(F.array_sort(
        F.collect_list(F.struct(F.col("_digit").alias("digit"), F.col("_state.node").alias("node"), own.alias("own"))),
        lambda a, b: a["digit"] - b["digit"]).alias("_met"))
    met = groups.select("_active", F.transform("_met", lambda m: m["node"]).alias("_nodes"), F.posexplode("_met").alias("_place", "_member"))
    met = met.where("_member.own is not null").select("_active", "_nodes", "_place", "_member.own.*")
    return (
        met.withColumn("node", F.when(F.col("_active"), digest(F.array_join("_nodes", ""))).otherwise(F.col("node")))
        .withColumn("steps", F.when(F.col("_active"), F.concat("steps", F.array(_step(F.col("_nodes"), F.col("_place"))))).otherwise(F.col("steps")))
        .select(*state.columns)
    )


def _trees(rows: DataFrame, tree: str) -> tuple[DataFrame, int, int]:
    """One row for each tree, in order: its rows and blocks, the blocks before it, and for each
    round above the trees the span of blocks that its ancestor there covers. Also the
    numbers of rounds within the trees and above them."""
    order = Window.orderBy(F.asc_nulls_first("tree"))  # one row for each tree
    found = materialize(
        rows.groupBy(F.col(tree).alias("tree")).agg(F.count("*").alias("rows"))
        .withColumn("blocks", F.ceil(F.col("rows") / FANOUT**BLOCK_LEVELS).cast("long"))
        .withColumn("rank", F.row_number().over(order).cast("long") - 1)
        .withColumn("first", F.sum("blocks").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("blocks")), "trees")
    trees, most = found.agg(F.count("*"), F.max("blocks")).first()
    inner = outer = 0
    while FANOUT**inner < (most or 0):
        inner += 1
    while FANOUT**outer < trees:
        size = FANOUT**outer
        child, parent = F.floor(F.col("rank") / size), F.floor(F.col("rank") / (size * FANOUT))
        found = found.withColumn("_width", F.sum("blocks").over(Window.partitionBy(child))).withColumn(f"span_{outer}", F.struct(
            parent.alias("family"), (child % FANOUT).cast("int").alias("digit"), F.min("first").over(Window.partitionBy(child)).alias("first"),
            F.col("_width").alias("width"), F.max("_width").over(Window.partitionBy(parent)).alias("widest"))).drop("_width")
        outer += 1
    return found.drop("rank"), inner, outer


def with_proofs(leaves: DataFrame, tree: str, key: str) -> DataFrame:
    """Add `subroot`, `root` and `proof` to rows with a digest in column `leaf`.

    Rows with equal values of `tree` form one tree, in ascending order of the whole number
    `key`; rows that repeat a key follow by digest. A null is a value like any other and comes
    first. `proof` lists, level by level up to the root, the digests of the siblings before and
    after the row's ancestor; the only row of a table has none and is the root. Other columns
    are kept. An empty table gives no rows.

    Rows are numbered by ranges of the key and cut into blocks of 4,096 leaves, each hashed in
    place. Blocks then swap the roots of their subtrees in a butterfly: in each round, groups of
    eight aligned subtrees trade roots and every block hashes the parent itself. After the last
    round each block holds the root and the upper part of its proofs, and nothing has to be
    sent back down. A round moves at most eight digests for each block."""
    number = F.col(key).cast("long")
    points = F.split(F.lit(",".join(str(k / RANGES) for k in range(1, RANGES))), ",").cast("array<double>")
    splitters = sorted(set(leaves.agg(F.percentile_approx(number, points, 100_000)).first()[0] or []))
    placed = row_positions(leaves, [F.asc_nulls_first(key), "leaf"], F.coalesce(range_number(number, splitters), F.lit(0)), [tree], "_position")
    trees, inner, outer = _trees(leaves, tree)

    members = F.array_sort(F.collect_list(F.struct("_position", *leaves.columns)), lambda a, b: F.signum(a["_position"] - b["_position"]).cast("int"))
    blocks = placed.groupBy(F.col(tree).alias("_tree"), F.floor(F.col("_position") / FANOUT**BLOCK_LEVELS).alias("block")).agg(members.alias("members"))
    blocks = blocks.join(F.broadcast(trees), F.col("_tree").eqNullSafe(F.col("tree"))).drop("_tree", "tree")  # one row for each tree
    blocks = blocks.withColumn("at", F.col("first") + F.col("block")).withColumn("level_0", F.transform("members", lambda m: m["leaf"]))
    for k in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level_{k + 1}", F.when(F.col("rows") > FANOUT**k, _parents(F.col(f"level_{k}"))))
    blocks = materialize(blocks, "blocks")

    top = F.coalesce(*[F.col(f"level_{k}") for k in reversed(range(BLOCK_LEVELS + 1))])
    spans = [f"span_{r}" for r in range(outer)]
    state = blocks.select("at", "block", "blocks", "first", *spans, top[0].alias("node"), F.lit(None).cast("string").alias("subroot"),
                          F.array().cast(f"array<{_STEP}>").alias("steps"))
    block, count = F.col("block"), F.col("blocks")
    for r in range(inner):
        size = FANOUT**r
        child, parent = F.floor(block / size), F.floor(block / (size * FANOUT))
        state = _swap(state, count > size, (F.col("first"), parent), child % FANOUT, block % size,
                      F.least(F.lit(size), count - child * size), F.least(F.lit(size), count - parent * size * FANOUT))
    state = state.withColumn("subroot", F.col("node"))
    for s in spans:
        state = _swap(state, F.lit(True), (F.lit(0).cast("long"), F.col(f"{s}.family")), F.col(f"{s}.digit"), F.col("at") - F.col(f"{s}.first"),
                      F.col(f"{s}.width"), F.col(f"{s}.widest"))
    upper = materialize(state.select("at", "subroot", F.col("node").alias("root"), "steps"), "roots")

    lower = lambda i: F.array_compact(F.array(*[
        F.when(F.col("rows") > FANOUT**k, _step(F.col(f"level_{k}"), F.floor(i / FANOUT**k).cast("int"))) for k in range(BLOCK_LEVELS)]))
    rows = F.transform("members", lambda m, i: F.struct(*[m[c].alias(c) for c in leaves.columns], lower(i).alias("proof")))
    return blocks.join(upper, "at").select("subroot", "root", "steps", F.explode(rows).alias("_row")).select(
        *[F.col("_row")[c].alias(c) for c in leaves.columns], "subroot", "root", F.concat("_row.proof", "steps").alias("proof"))
