"""Merkle tree manifest of a corpus: a root hash over all documents, and a compact inclusion proof for each.

Every row is a leaf. Each source has its own tree, whose root is called a *subroot*, and the subroots form a top-level
tree. Each level is built by self-joining the level below on computed sibling indices; the first node of each sibling
group (a *run*) emits the parent. Sibling groups have a fixed size, so skewed sources are not a problem. Text is hashed
map-side and is never shuffled. Everything is implemented in Spark SQL.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.functions.columns import is_true
from gatehouse.llm.frames import with_global_running_total, working_tables
from gatehouse.llm.repeats import collapse_duplicates, expand_duplicates
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.sources import files
from gatehouse.sources.scratch import new_scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_FILE = "manifest.json"
_TOP_TREE_ID = -1
_NODE_SCHEMA = "tree bigint, index bigint, hash string, children array<string>"
_PROOF_SCHEMA = "array<struct<before: array<string>, after: array<string>>>"


def leaf_hash(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row. Each field is encoded as `<UTF-8 byte length>:<text>`, or as `-` if null."""
    string_cols = [F.col(name).cast("string") for name in fields]
    length_prefixed = [
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    ]
    return F.sha2(
        F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
    )


def combine_hashes(hashes: Column) -> Column:
    """Return the SHA-256 of an array of concatenated hex digests."""
    return F.sha2(F.array_join(hashes, ""), 256)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf hash and its proof. Comparing it with a trusted root verifies the document."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: combine_hashes(
            F.concat(step["before"], F.array(acc), step["after"])
        ),
    )


def flatten_proof(proof: Column) -> Column:
    """Flatten a proof into an array of digests, ordered from the leaf level up and left to right within a level."""
    return F.flatten(
        F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    )


@dataclass(frozen=True)
class Manifest:
    """A manifest stored in `folder` as one table per level, plus a header file that is written last.

    Level 0 holds the leaves, level `source_levels` the subroots and level `levels` the root. A tree that is down to a
    single node has that node promoted to the next level unchanged, so that all source trees have the same height.
    """

    spark: SparkSession
    folder: str
    fields: Sequence[str]
    arity: int
    source_levels: int
    levels: int
    root: str | None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        fields: Sequence[str] = FIELDS,
        arity: int = 16,
    ) -> Manifest:
        """Write the manifest of `docs` to a new `folder`, which defaults to a path in the shared checkpoint directory.

        Leaves are sorted by `doc_id` within each `source`, and subroots by source in byte order, both with nulls first.
        Each group of `arity` nodes, including a final partial group, is hashed into a parent until one node remains.

        Every row becomes a leaf, including duplicates, and rows with the same ID are ordered by hash. Only `fields` are
        hashed. Null and empty strings hash differently. The root of an empty table is None.
        """
        if arity < 2:
            raise ValueError("A node must have room for at least two children")
        spark = docs.sparkSession
        folder = folder or new_scratch_path(spark, "manifest")
        with working_tables(spark) as checkpoint:
            hashed = docs.select(
                F.col("source").cast("string"),
                "doc_id",
                leaf_hash(fields).alias("hash"),
            )
            deduped = checkpoint(collapse_duplicates(hashed, "repeat"), "hashed")
            row_count = F.col("repeat")
            ordered = checkpoint(
                with_global_running_total(
                    deduped, "reached", row_count, hashed.columns, checkpoint
                ),
                "ordered",
            )
            source_aggs = [
                F.min(F.col("reached") - row_count).alias("first"),
                F.sum(row_count).alias("leaves"),
            ]
            sources = ordered.groupBy("source").agg(*source_aggs)
            sources = checkpoint(
                with_global_running_total(
                    sources, "source_no", F.lit(1), ["source"], checkpoint
                ),
                "sources",
            )
            max_leaves, num_trees = sources.agg(F.max("leaves"), F.count("*")).first()

            position_cols = {
                "tree": F.col("source_no") - 1,
                "index": F.col("reached") - 1 - row_count - F.col("first"),
            }
            leaves = null_safe_left_join(
                expand_duplicates(ordered, "repeat"), sources, ["source"]
            ).withColumns(position_cols)
            leaves.select(*position_cols, *hashed.columns).write.parquet(
                _level_path(folder, 0)
            )
            source_levels = _tree_height(max_leaves or 0, arity)
            levels = source_levels + _tree_height(num_trees, arity)
            for level in range(levels):
                nodes = _reindex_subroots(
                    _read_level(spark, folder, level), level == source_levels
                )
                _build_parent_level(nodes, arity).write.parquet(
                    _level_path(folder, level + 1)
                )

        root_row = _read_level(spark, folder, levels).first()
        header = {
            "fields": fields,
            "arity": arity,
            "source_levels": source_levels,
            "levels": levels,
        }
        files.create(
            spark,
            f"{folder}/{_HEADER_FILE}",
            json.dumps({**header, "root": root_row and root_row.hash}),
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest written by a completed `build`."""
        return cls(
            spark,
            folder,
            **json.loads(files.read_text(spark, f"{folder}/{_HEADER_FILE}")),
        )

    def subroots(self) -> DataFrame:
        """Return each `source` with its `subroot`. Compare these across manifests to find the sources that differ."""
        tree_sources = self._leaves.where(F.col("index") == 0).select("tree", "source")
        subroot_nodes = _read_level(self.spark, self.folder, self.source_levels)
        return tree_sources.join(subroot_nodes, "tree").select(
            "source", F.col("hash").alias("subroot")
        )

    def proofs(self) -> DataFrame:
        """Return the `doc_id`, `source`, `leaf`, `subroot`, `root` and inclusion `proof` of every leaf.

        For each level from the leaf up, a proof lists the sibling digests `before` and `after` the node on its path.
        """
        return self._proven(self._leaves.select("tree", "index", "doc_id", "source"))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of `docs` against the leaf stored for its ID, preferring a hash match if there are several.

        Returns each row's `doc_id`, the stored `leaf`, `subroot`, `root` and `proof`, the `folded_root` recomputed from
        its current content, and `verified`, which is true if the roots match. Unknown IDs have no proof and fail.
        """
        first_position = F.min(F.struct("tree", "index"))
        by_content = self._leaves.groupBy("doc_id", F.col("hash").alias("shown")).agg(
            first_position.alias("own")
        )
        by_id = self._leaves.groupBy("doc_id").agg(first_position.alias("first"))
        hashed = docs.select("doc_id", leaf_hash(self.fields).alias("shown"))
        joined = null_safe_left_join(
            null_safe_left_join(hashed, by_content, ["doc_id", "shown"]),
            by_id,
            ["doc_id"],
        )
        with_proofs = self._proven(
            joined.withColumn("place", F.coalesce("own", "first")).select(
                *hashed.columns, "place.*"
            )
        )
        recomputed = with_proofs.withColumn(
            "folded_root", compute_root_from_proof(F.col("shown"), F.col("proof"))
        ).drop("shown")
        return recomputed.withColumn(
            "verified", is_true(F.col("folded_root") == F.col("root"))
        )

    def missing_from(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `leaf` of every manifest row that is missing or modified in `docs`."""
        stored_leaves = self._leaves.select("doc_id", F.col("hash").alias("leaf"))
        return stored_leaves.exceptAll(docs.select("doc_id", leaf_hash(self.fields)))

    def changes_since(self, previous: Manifest) -> DataFrame:
        """Return each `doc_id` that changed since a `previous` release, with `rows_added`, `rows_removed` and `change`.

        `change` is `altered` if the ID has both added and removed rows, otherwise `added` or `removed`. Duplicate rows
        are counted individually, and null is treated as a regular ID. The document text is not needed, and sibling
        groups with matching hashes are skipped.
        """
        if (previous.arity, list(previous.fields)) != (
            self.arity,
            list(self.fields),
        ) or "doc_id" not in self.fields:
            raise ValueError(
                "Manifests can be compared only if they have the same arity and fields, doc_id included"
            )
        new_leaves = self._leaves_unlike(previous)
        old_leaves = previous._leaves_unlike(self)
        signed = new_leaves.withColumn("sign", F.lit(1)).union(
            old_leaves.withColumn("sign", F.lit(-1))
        )
        net = F.col("net")
        added = F.col("rows_added")
        removed = F.col("rows_removed")
        deltas = (
            signed.groupBy("doc_id", "hash")
            .agg(F.sum("sign").alias("net"))
            .where(net != 0)
        )
        change_counts = deltas.groupBy("doc_id").agg(
            F.sum(F.greatest(net, F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-net, F.lit(0))).alias("rows_removed"),
        )
        change_type = (
            F.when(removed == 0, "added")
            .when(added == 0, "removed")
            .otherwise("altered")
        )
        return change_counts.withColumn("change", change_type)

    def faults(self, root: str | None) -> DataFrame:
        """Return the `level`, `tree` and `index` of each node that fails an integrity check against a trusted `root`.

        `missing_from` and `changes_since` trust the stored leaves, so they miss a document that was deleted along with
        its leaf. This check recomputes every node from the level below and reports those that are mismatched, missing
        or childless. An empty result means that the leaf hashes and their order are consistent with `root`.
        """
        expected_root = self.spark.createDataFrame(
            [] if root is None else [(_TOP_TREE_ID, 0, root, None)], _NODE_SCHEMA
        )
        level_dfs = [
            _read_level(self.spark, self.folder, level)
            for level in range(self.levels + 1)
        ]
        fault_dfs = [
            _find_mismatched_nodes(
                expected_root.drop("children"),
                level_dfs[-1].drop("children"),
                self.levels,
            )
        ]
        for level, stored_nodes in enumerate(level_dfs[1:], 1):
            child_nodes = _reindex_subroots(
                level_dfs[level - 1], level - 1 == self.source_levels
            )
            fault_dfs.append(
                _find_mismatched_nodes(
                    _build_parent_level(child_nodes, self.arity), stored_nodes, level
                )
            )
            # A sibling group without its first node emits no parent, so orphans injected there need a separate check.
            expected_parents = child_nodes.select(
                F.lit(level), "tree", _parent_index(self.arity).alias("index")
            )
            fault_dfs.append(
                expected_parents.subtract(
                    stored_nodes.select(F.lit(level), "tree", "index")
                )
            )
        return reduce(DataFrame.union, fault_dfs).distinct()

    def _leaves_unlike(self, other: Manifest) -> DataFrame:
        """Return the `doc_id` and `hash` of leaves whose sibling group has no match at the same position in `other`."""
        unmatched = self._runs.join(
            other._runs, ["origin", "run", "hash"], "left_anti"
        ).select("tree", "run")
        leaves = self._leaves.withColumn("run", _parent_index(self.arity))
        return leaves.join(unmatched, ["tree", "run"], "left_semi").select(
            "doc_id", "hash"
        )

    @property
    def _runs(self) -> DataFrame:
        """The `hash` of each `run` of sibling leaves. `origin` wraps the source in a struct for null-safe joins."""
        tree_sources = self._leaves.where(F.col("index") == 0).select(
            "tree", F.struct("source").alias("origin")
        )
        group_hashes = _read_level(self.spark, self.folder, 1).select(
            "tree", F.col("index").alias("run"), "hash"
        )
        return null_safe_left_join(group_hashes, tree_sources, ["tree"])

    @property
    def _leaves(self) -> DataFrame:
        return self.spark.read.parquet(_level_path(self.folder, 0))

    def _proven(self, leaf_positions: DataFrame) -> DataFrame:
        """Replace the `tree` and `index` columns with each leaf's `leaf`, `subroot`, `root` and `proof`.

        Proofs are built top-down, so they are only shuffled for internal nodes, which are far fewer than the leaves.
        """
        proofs = _read_level(self.spark, self.folder, self.levels)
        proofs = proofs.withColumns(
            {
                "proof": F.array().cast(_PROOF_SCHEMA),
                "subroot": F.lit(None).cast("string"),
            }
        )
        for level in reversed(range(1, self.levels)):
            is_subroot_level = level == self.source_levels
            proofs = self._below(
                proofs,
                _reindex_subroots(
                    _read_level(self.spark, self.folder, level), is_subroot_level
                ),
            )
            if is_subroot_level:
                proofs = proofs.withColumns(
                    {
                        "tree": F.col("index"),
                        "index": F.lit(0),
                        "subroot": F.col("hash"),
                    }
                )
        parent = F.col("parent")
        leaf = F.coalesce(F.get(parent["children"], self._slot), parent["hash"]).alias(
            "leaf"
        )
        passthrough_cols = [
            name for name in leaf_positions.columns if name not in ("tree", "index")
        ]
        root = F.lit(self.root).cast("string").alias("root")
        return self._below(proofs, leaf_positions).select(
            *passthrough_cols, leaf, "subroot", root, "proof"
        )

    def _below(self, parent_proofs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join each node to its `parent` in `parent_proofs` and prepend its sibling hashes to the parent's proof."""
        parent = F.col("parent")
        parent_struct = F.struct("hash", "children", "proof", "subroot").alias("parent")
        parents = parent_proofs.select(
            "tree", F.col("index").alias("run"), parent_struct
        )
        joined = (
            nodes.withColumn("run", _parent_index(self.arity))
            .join(parents, ["tree", "run"], "left")
            .drop("run")
        )
        left_siblings = F.slice(parent["children"], 1, self._slot).alias("before")
        right_siblings = F.slice(parent["children"], self._slot + 2, self.arity).alias(
            "after"
        )
        extended_proof = F.concat(
            F.array(F.struct(left_siblings, right_siblings)), parent["proof"]
        )
        proof = F.when(parent["children"].isNull(), parent["proof"]).otherwise(
            extended_proof
        )
        return joined.withColumns({"proof": proof, "subroot": parent["subroot"]})

    @property
    def _slot(self) -> Column:
        return (F.col("index") % self.arity).cast("int")


def _build_parent_level(nodes: DataFrame, arity: int) -> DataFrame:
    """Build the next level up. The only node of a tree is promoted unchanged, with null `children`."""
    index, shift = F.col("index"), F.col("shift")
    group_heads = nodes.where(index % arity == 0).withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(arity - 1)))
    )
    sibling_keys = group_heads.select(
        "tree",
        "index",
        (index.bitwiseXOR(shift) if arity == 2 else index + shift).alias("sibling"),
    )
    siblings = sibling_keys.join(
        nodes.select("tree", index.alias("sibling"), "hash"), ["tree", "sibling"]
    )
    ordered_hashes = F.sort_array(F.collect_list(F.struct("sibling", "hash")))["hash"]
    groups = siblings.groupBy("tree", "index").agg(ordered_hashes.alias("children"))
    children = F.col("children")
    is_only_node = (index == 0) & (F.size(children) == 1)
    return groups.select(
        "tree",
        _parent_index(arity).alias("index"),
        F.when(is_only_node, children[0])
        .otherwise(combine_hashes(children))
        .alias("hash"),
        F.when(~is_only_node, children).alias("children"),
    )


def _find_mismatched_nodes(
    expected: DataFrame, actual: DataFrame, level: int
) -> DataFrame:
    """Return the positions on `level` of nodes whose row counts differ between `expected` and `actual`."""
    signed = expected.withColumn("sign", F.lit(1)).unionByName(
        actual.withColumn("sign", F.lit(-1))
    )
    mismatched = (
        signed.groupBy(*expected.columns)
        .agg(F.sum("sign").alias("net"))
        .where(F.col("net") != 0)
    )
    return mismatched.select(F.lit(level).alias("level"), "tree", "index")


def _reindex_subroots(nodes: DataFrame, is_subroot_level: bool) -> DataFrame:
    """Move subroots into the top-level tree, indexed by their source tree ID. Other levels are returned unchanged."""
    top_tree_position = {
        "tree": F.lit(_TOP_TREE_ID).cast("bigint"),
        "index": F.col("tree"),
    }
    return nodes.withColumns(top_tree_position) if is_subroot_level else nodes


def _parent_index(arity: int) -> Column:
    return F.call_function("div", F.col("index"), F.lit(arity))


def _tree_height(num_nodes: int, arity: int) -> int:
    """Return the number of levels, at least one, needed to reduce `num_nodes` nodes to a single root."""
    return 1 if num_nodes <= arity else 1 + _tree_height(-(-num_nodes // arity), arity)


def _read_level(spark: SparkSession, folder: str, level: int) -> DataFrame:
    return spark.read.schema(_NODE_SCHEMA).parquet(_level_path(folder, level))


def _level_path(folder: str, level: int) -> str:
    return f"{folder}/level-{level}"
