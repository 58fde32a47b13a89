"""Hash trees over the rows of a dataset, with a proof for every row.

Every row is a leaf; the rows of a language, in order of doc_id, form a tree
whose nodes hash up to eight children, and the languages' roots form one more
such tree. The last root fixes the whole dataset: a single row can be checked
against it with the digests beside its path.

Rows are proved by the thousand. A block of neighbouring leaves first works out
which nodes beside its paths it can't derive itself (their smallest common set),
fetches those in one join, derives the inner nodes that its rows share once, and
then writes out the proof of each row.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.sequence import sequential_key
from starloom.session import materialize

FAN_OUT = 8
BLOCK_LEAVES = 4096
_TOP = "top"
_PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the value's length in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, digest, lambda at, step: F.sha2(F.concat(step["before"], at, step["after"]), 256))


def missing_nodes(places: Iterable[int], size: int) -> list[tuple[int, int]]:
    """The nodes, as (level, place), that prove the leaves at ``places`` together and don't follow from them.

    ``size`` is the number of leaves in the tree; leaves are on level 0.
    """
    here, level, out = set(places), 0, []
    while size > 1:
        parents = {p // FAN_OUT for p in here}
        out += [(level, p) for parent in parents for p in _children(parent, size) if p not in here]
        here, level, size = parents, level + 1, -(-size // FAN_OUT)
    return out


def _children(parent: int, size: int) -> range:
    return range(parent * FAN_OUT, min((parent + 1) * FAN_OUT, size))


def _proofs(leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> tuple[str, dict[int, list]]:
    """The root above ``leaves`` and, for each of them, the digests before and after its path on every level."""
    levels, sizes = [leaves], [size]
    while sizes[-1] > 1:
        here, level = levels[-1], len(levels) - 1
        runs = {p: [here.get(c) or fetched[level, c] for c in _children(p, sizes[-1])] for p in {c // FAN_OUT for c in here}}
        levels[-1] = (here, runs)
        levels.append({p: sha256("".join(run).encode()).hexdigest() for p, run in runs.items()})
        sizes.append(-(-sizes[-1] // FAN_OUT))
    (root,) = levels.pop().values()
    paths = {0: []}
    for here, runs in reversed(levels):
        paths = {
            c: [("".join(run[: c % FAN_OUT]), "".join(run[c % FAN_OUT + 1 :])), *paths[c // FAN_OUT]]
            for c in here for run in [runs[c // FAN_OUT]]
        }
    return root, paths


def _wanted(block: pa.Table) -> pa.Table:
    """The nodes that one block of leaves has to fetch, those of the tree of languages included."""
    tree, number, size, tree_place, trees = (block.column(c)[0].as_py() for c in ("tree", "block", "size", "tree_place", "trees"))
    own = missing_nodes(block.column("place").to_pylist(), size)
    top = missing_nodes([tree_place], trees)
    levels, places = zip(*own, *top) if own or top else ((), ())
    return pa.table({
        "tree": pa.array([tree] * len(own) + [_TOP] * len(top), pa.string()), "level": pa.array(levels, pa.int32()),
        "place": pa.array(places, pa.int64()), "for_tree": pa.array([tree] * len(levels), pa.string()),
        "for_block": pa.array([number] * len(levels), pa.int64()),
    })


def _expand(block: pa.Table, nodes: pa.Table) -> pa.Table:
    """Add subroot, root and proof to the rows of one block, given the nodes it asked for."""
    fetched = ({}, {})
    for tree, level, place, digest in zip(*(nodes.column(c).to_pylist() for c in ("tree", "level", "place", "digest"))):
        fetched[tree == _TOP][level, place] = digest
    size, tree_place, trees = (block.column(c)[0].as_py() for c in ("size", "tree_place", "trees"))
    places = block.column("place").to_pylist()
    subroot, paths = _proofs(dict(zip(places, block.column("leaf").to_pylist())), fetched[0], size)
    root, above = _proofs({tree_place: subroot}, fetched[1], trees)
    steps = [("before", pa.string()), ("after", pa.string())]
    proofs = pa.array([paths[p] + above[tree_place] for p in places], pa.list_(pa.struct(steps)))
    same = [pa.array([x] * len(places), pa.string()) for x in (subroot, root)]
    kept = block.drop_columns(["tree", "block", "place", "size", "tree_place", "trees"])
    return pa.Table.from_arrays([*kept.columns, *same, proofs], names=[*kept.column_names, "subroot", "root", "proof"])


def _inner_nodes(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trees that ``leaves`` (tree, place, size, digest) form, and the trees' roots."""
    level = leaves.select("tree", F.lit(0).alias("level"), "place", "size", "digest")
    nodes, largest = [level], level.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        run = F.sort_array(F.collect_list(F.struct("place", "digest")))
        level = materialize(
            level.where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN_OUT).alias("parent"))
            .agg(F.max("level").alias("below"), F.max("size").alias("children"), run.alias("run"))
            .select(
                "tree", (F.col("below") + 1).alias("level"), F.col("parent").alias("place"),
                F.ceil(F.col("children") / FAN_OUT).alias("size"), F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
            )
        )
        nodes.append(level)
        largest = -(-largest // FAN_OUT)
    every = nodes[0]
    for level in nodes[1:]:
        every = every.unionByName(level)
    return every, every.where("size = 1").select("tree", "digest")


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the hash trees of ``rows`` and prove every row.

    Reads the columns doc_id, lang and leaf (the row's digest, see :func:`row_digest`);
    other columns are carried along, except those named like the results. Returns the
    rows with subroot (the root of their language's tree), root (of the whole dataset) and
    proof: for each level, the digests before and after the row's path, joined, from the
    leaf upwards. :func:`folded` turns a digest and a proof into the root again.

    Rows without a language form a tree of their own, which comes first. Within a
    language, rows without doc_id come first and rows with the same doc_id are ordered by
    digest; equal rows are leaves of their own. Without rows the result is empty. A text's
    length doesn't matter here, since only digests are moved.
    """
    carried = [c for c in rows.columns if c not in ("doc_id", "lang", "leaf", "subroot", "root", "proof")]
    read = materialize(rows.select(
        F.coalesce(F.concat(F.lit("+"), "lang"), F.lit("")).alias("tree"), "leaf", F.struct("doc_id", "lang", *carried).alias("row")
    ))
    numbered = sequential_key(read, "number", ["tree", "row.doc_id", "leaf"])
    trees = numbered.groupBy("tree").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    trees = materialize(sequential_key(trees, "tree_place", ["tree"]))
    leaves = materialize(
        numbered.join(trees.withColumn("trees", F.lit(trees.count())), "tree")
        .withColumn("place", F.col("number") - F.col("first"))
        .select(
            "tree", F.floor(F.col("place") / BLOCK_LEAVES).alias("block"), "place", "size", "tree_place", "trees", "leaf", "row"
        )
    )
    nodes, roots = _inner_nodes(leaves.withColumnRenamed("leaf", "digest"))
    top = roots.join(trees, "tree").select(
        F.lit(_TOP).alias("tree"), F.col("tree_place").alias("place"), F.lit(trees.count()).alias("size"), "digest"
    )
    nodes = nodes.unionByName(_inner_nodes(materialize(top))[0]).drop("size")
    wanted = leaves.drop("leaf", "row").groupBy("tree", "block").applyInArrow(
        _wanted, "tree string, level int, place bigint, for_tree string, for_block bigint"
    )
    fetched = wanted.join(nodes, ["tree", "level", "place"])
    schema = f"leaf string, row {leaves.schema['row'].dataType.simpleString()}, subroot string, root string, proof {_PROOF}"
    proved = (
        leaves.groupBy("tree", "block").cogroup(fetched.groupBy("for_tree", "for_block")).applyInArrow(_expand, schema)
    )
    return proved.select("row.*", "leaf", "subroot", "root", "proof")
