"""A Merkle manifest: one root hash that vouches for every document, and a proof for each.

Documents of a language are the leaves of a tree of their own, in the order of
their doc_id; the languages' roots are the leaves of a last tree. Every node
carries the interval of leaf ranks that it covers. A node's ancestors are the
nodes whose intervals contain its own, found level by level by joining on the
interval's bucket, and its siblings are what the parent's interval holds beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.common import stored
from shoplytics.operators.ranking import with_positions

FANOUT = 8
PROOF = "array<struct<left:string,right:string>>"
NODE = ["tree", "leaves", "first", "last", "digest"]


def digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of typed values, written so that no two different lists of values read alike."""
    sized = lambda text: F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
    return F.sha2(F.concat(*(F.coalesce(sized(v.cast("string")), F.lit("-")) for v in values)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), ""), 256)


def manifest(leaves: DataFrame) -> DataFrame:
    """``leaves(doc_id, lang, leaf)`` and any further columns, with ``subroot``, ``root`` and ``proof`` added.

    ``leaf`` is a document's digest. Up to ``FANOUT`` neighbouring nodes have
    one parent; a language of one document has that document's leaf as its
    subroot. ``proof`` lists for each level the siblings left and right of the
    way to the root (see :func:`fold`). A null lang is a language of its own
    and comes first, as do null doc_ids; repeated doc_ids follow the order of
    their leaves. Columns named like the added ones are replaced. No leaves give no rows.
    """
    own = F.struct(*(c for c in leaves.columns if c not in ("subroot", "root", "proof")))
    rows = stored(leaves.select("lang", "doc_id", F.col("leaf").alias("digest"), own.alias("row")), "leaf-digests")
    order = [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")]
    placed = with_positions(rows, order)
    trees = stored(placed.groupBy("lang").agg(F.min("position").alias("tree"), F.count("*").alias("leaves")), "trees")
    ranked = placed.join(trees.withColumnRenamed("lang", "tree_lang"), F.col("lang").eqNullSafe(F.col("tree_lang")))
    rank = F.col("position") - F.col("tree")
    nodes = stored(ranked.select("tree", "leaves", rank.alias("first"), rank.alias("last"), "digest", "row"), "leaves")
    levels = _grow(nodes)
    tops = stored(_tops(levels), "subroots")

    sums = with_positions(tops.select("tree", "digest"), [F.col("tree")])
    rank = F.col("position") - 1
    crowns = stored(sums.select(F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("leaves"),
                                rank.alias("first"), rank.alias("last"), "digest", F.col("tree").alias("subtree")), "crown")
    crown_levels = _grow(crowns)
    root = _tops(crown_levels).select("tree", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    crowned = _descend(crown_levels, root).select(
        F.col("subtree").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    return _descend(levels, stored(crowned, "subroot-proofs")).select("row.*", "subroot", "root", "proof")


def _grow(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, leaves first. A node above them also holds its ``children``."""
    levels, span = [leaves], 1
    most = leaves.agg(F.max("leaves")).first()[0] or 0
    while most > span:
        span *= FANOUT
        runs = (levels[-1].where(F.col("leaves") > span // FANOUT)
                .groupBy("tree", "leaves", F.floor(F.col("first") / span).alias("run"))
                .agg(F.array_sort(F.collect_list(F.struct("first", "last", "digest"))).alias("children")))
        levels.append(stored(runs.select(
            "tree", "leaves", F.col("children")[0]["first"].alias("first"), F.element_at("children", -1)["last"].alias("last"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"), "nodes"))
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The node of each tree that covers all its leaves; of several, the lowest."""
    tops = [nodes.where((F.col("leaves") <= FANOUT**level) & (F.col("leaves") > FANOUT**level // FANOUT)).select(*NODE)
            for level, nodes in enumerate(levels)]
    whole = tops[0]
    for top in tops[1:]:
        whole = whole.union(top)
    return whole


def _descend(levels: list[DataFrame], crowned: DataFrame) -> DataFrame:
    """The leaves with the ``proof`` of each and what else ``crowned(tree, proof, ...)`` tells of its tree."""
    above = None
    for level in range(len(levels) - 1, -1, -1):
        nodes, span = levels[level], FANOUT ** (level + 1)
        reached = nodes.where(F.col("leaves") <= FANOUT**level).join(crowned, "tree")
        if above is not None:
            reached = reached.unionByName(_below(nodes.where(F.col("leaves") > FANOUT**level), above, span))
        above = reached
    return above


def _below(nodes: DataFrame, parents: DataFrame, span: int) -> DataFrame:
    """Nodes with the parent whose interval contains theirs; its other children are put before its own proof."""
    bucket = F.floor(F.col("first") / span).alias("bucket")
    held = parents.select("tree", bucket, F.col("first").alias("from"), F.col("last").alias("to"), F.col("children").alias("run"),
                          *(c for c in parents.columns if c not in {*NODE, "children"}))
    joined = nodes.select("*", bucket).join(held, ["tree", "bucket"]).where("first >= from AND last <= to")
    beside = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda node: node["digest"]), "")
    siblings = F.struct(beside(lambda node: node["last"] < F.col("first")).alias("left"),
                        beside(lambda node: node["first"] > F.col("last")).alias("right"))
    return joined.withColumn("proof", F.concat(F.array(siblings), "proof")).drop("bucket", "from", "to", "run")
