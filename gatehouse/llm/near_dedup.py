"""Near-duplicate detection: circulant MinHash and LSH banding generate candidates, exact Jaccard similarity verifies them.

1. Documents with identical word sequences are deduplicated to one representative.
2. Representatives whose signatures match in a band share an LSH bucket. The *pivot* of a bucket is its member with the
   most bucket collisions, and all buckets with the same pivot form a *candidate group*.
3. Each group is split into blocks of bounded size. A block plus the pivot is a *tile*: one task compares its texts on
   their full shingle sets and emits one edge per document. This fully resolves single-block groups. A member of larger
   groups is marked *crowded* and is compared only in that of its nearest pivot, which finds most of a duplicate cluster.
4. Among crowded documents, only edges between components can still matter, so the smaller component probes the larger.
   Two similar documents share one of their rarest shingles, and the position of the first such shingle bounds their
   similarity (the prefix and positional filters of Xiao et al., WWW 2008). They are grouped by that shingle and compared
   in further tiles. Texts that only share boilerplate are never compared, and templated texts only if they share a field.

Buckets are never capped and pairs are never materialized, so a duplicate cluster may be as large as the corpus.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gatehouse.functions.columns import coalesce_zero
from gatehouse.functions.rows import deduplicate_by_key
from gatehouse.llm import minhash
from gatehouse.llm.frames import (
    ROW_KEY,
    join_annotations,
    alias_columns,
    select_docs_by_key,
    row_key_columns,
    text_bytes,
    working_tables,
)
from gatehouse.llm.pieces import ColumnBatch, map_groups, map_chunks
from gatehouse.llm.words import LOWERCASE_TABLE, TokenizedTexts
from gatehouse.operators.components import connected_components
from gatehouse.operators.skew import null_safe_left_join
from gatehouse.sources.scratch import Materializer, materialize

_SIGNATURE_SCHEMA = "doc_id bigint, text_hash bigint, fingerprint binary, n_shingles bigint, buckets array<bigint>"
_SHINGLE_SCHEMA = "doc_id bigint, label bigint, count bigint, shingle bigint"
_MEMBER_COLUMNS = ("doc_id", "label", "n_shingles")
# Fixed per-document overhead added to the shingle count, which limits the number of short documents in a block.
_DOCUMENT_WEIGHT = 128
_SIZE_CLASS_WIDTH = 0.03


@dataclass(frozen=True)
class NearDedup:
    """Clusters documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than a shingle counts as one shingle, and one
    with no words matches nothing. There are no false positives. A pair at the default threshold shares no band with
    probability (1 - 0.75^4)^40, about 2.5e-7, and a pair at 0.85 with 1.5e-13. `block_shingles` only affects performance.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 4
    block_shingles: int = 32_768

    def group(self, docs: DataFrame) -> DataFrame:
        """Add `n_shingles`, `component_id` (the minimum `doc_id` in the cluster) and `kept` (true for that document).

        Rows with the same `doc_id` are treated as one document: one of their texts is chosen deterministically and all
        rows get its results. Rows with a null id are not compared; they are kept, and their other results are null.
        """
        annotated = join_annotations(
            docs,
            self._findings(docs).drop("text_hash"),
            {"doc_id": row_key_columns()["doc_id"]},
        )
        return annotated.withColumn(
            "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
        )

    def keep_one(self, docs: DataFrame) -> DataFrame:
        """Deduplicate to one unmodified row per cluster: a row with the minimum id and the text chosen for that id.

        All rows with a null id are retained.
        """
        canonical_docs = self._findings(docs).where(
            F.col("doc_id") == F.col("component_id")
        )
        return select_docs_by_key(docs, canonical_docs.select(*ROW_KEY)).union(
            docs.where(F.col("doc_id").isNull())
        )

    def _findings(self, docs: DataFrame) -> DataFrame:
        """Return a materialized table of each `doc_id` with its `text_hash`, `n_shingles` and `component_id`."""
        texts = docs.where(F.col("doc_id").isNotNull()).select(
            *alias_columns(row_key_columns()), text_bytes()
        )
        with working_tables(docs.sparkSession) as keep:
            signatures = keep(
                _min_row_per_key(
                    map_chunks(texts, self._sign, _SIGNATURE_SCHEMA),
                    "doc_id",
                    "fingerprint",
                ),
                "signed",
            )
            representatives = _min_row_per_key(
                signatures.where(F.col("n_shingles") > 0), "fingerprint", "doc_id"
            )
            bucketed = keep(_find_shared_buckets(representatives), "placed")
            candidates = keep(
                deduplicate_by_key(texts.join(bucketed, ROW_KEY), *ROW_KEY),
                "candidates",
            )
            components = self._components(candidates, keep)

            fingerprint_labels = signatures.groupBy("fingerprint").agg(
                F.min("doc_id").alias("label")
            )
            members = null_safe_left_join(
                signatures, _relabel(fingerprint_labels, *components), ["fingerprint"]
            )
            component_id = F.when(F.col("n_shingles") > 0, F.col("label")).otherwise(
                F.col("doc_id")
            )
            return materialize(
                members.select(
                    *ROW_KEY, "n_shingles", component_id.alias("component_id")
                ),
                "groups",
            )

    def _components(self, candidates: DataFrame, keep: Materializer) -> list[DataFrame]:
        """Return `node` to `component` mappings that, applied in order, resolve each candidate to its component."""
        groups = keep(
            self._with_crowding(
                keep(_build_candidate_groups(candidates), "circles"), keep
            ),
            "crowding",
        )
        is_pivot = F.col("doc_id") == F.col("pivot")
        is_nearest_pivot = F.col("home") == F.col("pivot")
        assigned = groups.where(
            ~F.col("is_crowded") | is_pivot | is_nearest_pivot
        ).withColumn("is_probe", is_pivot)
        first_pass = connected_components(
            keep(self._compare(assigned, "pivot", candidates), "links"), "label", "root"
        )

        crowded_groups = keep(
            _relabel(groups.where("is_crowded"), first_pass), "crowded_circles"
        )
        split_groups = _with_group_aggregates(
            crowded_groups, is_divided=F.min("label") < F.max("label")
        ).where("is_divided")
        unresolved = keep(split_groups.select(*_MEMBER_COLUMNS).distinct(), "undecided")
        if unresolved.isEmpty():
            return [first_pass]
        postings = self._seats(
            keep(self._rarest_shingles(unresolved, candidates), "rarest"), keep
        )
        cross_component_edges = self._compare(
            keep(self._meetings(postings), "meetings"), "meeting", candidates
        )
        return [
            first_pass,
            connected_components(
                keep(cross_component_edges, "late_links"), "label", "root"
            ),
        ]

    def _with_crowding(self, groups: DataFrame, keep: Materializer) -> DataFrame:
        """Add `home`, the pivot sharing the most buckets with a crowded member, and `is_crowded`, true if all members have one."""
        with_block_counts = _with_group_aggregates(
            groups, blocks=self._blocks(F.col("doc_id") != F.col("pivot"))
        )
        nearest_pivot = F.max_by(
            "pivot", F.struct("in_common", "blocks", "pivot")
        ).alias("home")
        pivot_by_doc = (
            with_block_counts.where(F.col("blocks") > 1)
            .groupBy("doc_id")
            .agg(nearest_pivot)
        )
        with_nearest_pivot = keep(groups.join(pivot_by_doc, "doc_id", "left"), "housed")
        return _with_group_aggregates(
            with_nearest_pivot, is_crowded=F.every(F.col("home").isNotNull())
        )

    def _compare(
        self, members: DataFrame, group: str, candidates: DataFrame
    ) -> DataFrame:
        """Return edges between labels by comparing, in tiles, each `is_probe` member with the non-probes in its `group`."""
        is_probe = F.col("is_probe")
        probe_blocks = F.col("probe_blocks")
        other_blocks = F.col("other_blocks")
        block_counts = members.groupBy(group).agg(
            self._blocks(is_probe).alias("probe_blocks"),
            self._blocks(~is_probe).alias("other_blocks"),
        )
        block_id = F.pmod(
            F.xxhash64("doc_id"), F.when(is_probe, probe_blocks).otherwise(other_blocks)
        )
        partner_blocks = F.sequence(
            F.lit(0), F.when(is_probe, other_blocks).otherwise(probe_blocks) - 1
        )
        # Block pairs (i, j) and (j, i) share a tile, so a document that is both probe and target is shuffled there once.
        # Any such tile also covers the pair (i, i), which then needs no tile of its own.
        tile_assignments = (
            null_safe_left_join(members, block_counts, [group])
            .where(F.least(probe_blocks, other_blocks) > 0)
            .withColumn("partner", F.explode(partner_blocks))
            .where(
                (F.col("partner") != block_id)
                | (F.least(probe_blocks, other_blocks) == 1)
            )
            .select(
                F.xxhash64(group, F.sort_array(F.array(block_id, "partner"))).alias(
                    "tile"
                ),
                "doc_id",
                "label",
            )
            .repartition("doc_id")
            .distinct()
        )
        tiles = tile_assignments.join(
            candidates.select("doc_id", "text"), "doc_id"
        ).select("tile", "label", "text")
        return map_groups(
            tiles, "tile", self._link, "label bigint, root bigint"
        ).distinct()

    def _blocks(self, condition: Column) -> Column:
        """Return an aggregate for the number of blocks needed by the group members that satisfy `condition`."""
        weight = coalesce_zero(
            F.sum(F.when(condition, F.col("n_shingles") + _DOCUMENT_WEIGHT))
        )
        return F.least(F.count_if(condition), F.ceil(weight / self.block_shingles))

    def _rarest_shingles(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Apply the prefix filter: keep each `shingle` that could be the rarest shared with a match in another component.

        `upward` counts the member's shingles that are at least as frequent and occur in larger components, and `downward`
        those that occur in smaller ones. Each is null unless the current shingle is among those counted.
        """
        with_component_size = null_safe_left_join(
            members, members.groupBy("label").count(), ["label"]
        )
        texts = with_component_size.join(candidates.select("doc_id", "text"), "doc_id")
        shingles = map_chunks(texts, self._shingles, _SHINGLE_SCHEMA)
        rank = F.struct("count", "label")
        shingle_stats = shingles.groupBy("shingle").agg(
            F.count("*").alias("frequency"),
            F.max(rank).alias("largest"),
            F.min(rank).alias("smallest"),
        )
        shared_shingles = null_safe_left_join(
            shingles, shingle_stats, ["shingle"]
        ).where(F.col("smallest") < F.col("largest"))
        frequency_window = (
            W.partitionBy("doc_id")
            .orderBy(F.desc("frequency"), "shingle")
            .rowsBetween(W.unboundedPreceding, 0)
        )
        directions = {
            "upward": F.col("largest") > rank,
            "downward": F.col("smallest") < rank,
        }
        running_counts = [
            F.when(cond, F.count_if(cond).over(frequency_window)).alias(name)
            for name, cond in directions.items()
        ]
        overlap_bounds = shared_shingles.select(
            "doc_id", "shingle", *running_counts
        ).join(members, "doc_id")
        return overlap_bounds.where(
            self._is_similar(F.greatest(*directions), F.col("n_shingles"))
        )

    def _seats(self, prefix_shingles: DataFrame, keep: Materializer) -> DataFrame:
        """Build an inverted index, by `shingle` and `size_class`, of the targets and probes that pass the positional filter."""
        size = F.col("n_shingles")
        upward = F.col("upward")
        downward = F.col("downward")
        index_keys = ["shingle", "size_class"]
        targets = prefix_shingles.where(self._is_similar(downward, size)).withColumns(
            {
                "size_class": F.floor(F.log(size) / _SIZE_CLASS_WIDTH),
                "is_probe": F.lit(False),
            }
        )

        def compute_bounds(members: DataFrame, overlap: Column) -> DataFrame:
            aggregates = {
                "most_shared": F.max(overlap),
                "least_own": F.min(size - overlap),
                "least": F.min(size),
            }
            return members.groupBy(*index_keys).agg(
                F.struct("size_class", *alias_columns(aggregates)).alias("limits")
            )

        def can_match(overlap: Column, bounds: Column) -> Column:
            max_overlap = F.least(overlap, bounds["most_shared"])
            return self._is_similar(
                max_overlap,
                size + F.greatest(bounds["least_own"], bounds["least"] - max_overlap),
            )

        target_bounds = (
            compute_bounds(targets, downward)
            .groupBy("shingle")
            .agg(F.collect_list("limits").alias("classes"))
        )
        probe_candidates = null_safe_left_join(
            prefix_shingles.where(self._is_similar(upward, size)),
            target_bounds,
            ["shingle"],
        )
        matching_class = F.explode(
            F.filter("classes", lambda bounds: can_match(upward, bounds))["size_class"]
        )
        probes = probe_candidates.withColumn("size_class", matching_class).withColumn(
            "is_probe", F.lit(True)
        )
        probes = keep(probes.drop("classes"), "probes")
        probed_targets = null_safe_left_join(
            targets, compute_bounds(probes, upward), index_keys
        ).where(can_match(downward, F.col("limits")))
        return keep(
            probed_targets.drop("limits")
            .unionByName(probes)
            .select(*index_keys, *_MEMBER_COLUMNS, "is_probe"),
            "seats",
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Merge the posting lists of shingles that occur in mostly the same documents, such as those of one passage.

        The group key `meeting` is derived from one probe and one target, both sampled by hash. Size classes are kept
        separate only when their targets fill more than one block.
        """
        is_probe = F.col("is_probe")
        doc_hash = F.xxhash64("doc_id")
        shingle_groups = postings.groupBy("shingle").agg(
            F.xxhash64(
                F.min(F.when(is_probe, doc_hash)), F.max(F.when(~is_probe, doc_hash))
            ).alias("party"),
            self._blocks(~is_probe).alias("blocks"),
        )
        group_key = F.xxhash64(
            "party", F.when(F.col("blocks") > 1, F.col("size_class"))
        ).alias("meeting")
        return (
            null_safe_left_join(postings, shingle_groups, ["shingle"])
            .select(group_key, *_MEMBER_COLUMNS, "is_probe")
            .distinct()
        )

    def _is_similar(
        self, intersection: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        min_ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * min_ratio.denominator >= union * min_ratio.numerator

    def _sign(self, chunk: pa.RecordBatch) -> ColumnBatch:
        words = TokenizedTexts.split(chunk["text"], LOWERCASE_TABLE)
        row_indices, shingles = minhash.hash_shingles(words, self.shingle_words)
        row_starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
        band_keys = minhash.compute_band_keys(
            minhash.compute_signatures(
                shingles, row_starts, self.bands * self.band_rows
            ),
            self.bands,
        )
        offsets = np.concatenate([[0], np.cumsum(words.counts > 0)]) * self.bands
        return {name: chunk[name] for name in ROW_KEY} | {
            "fingerprint": [
                hashlib.blake2b(text, digest_size=16).digest()
                for text in words.joined()
            ],
            "n_shingles": np.bincount(
                minhash.encode_distinct_shingles(words, self.shingle_words)[0],
                minlength=chunk.num_rows,
            ),
            "buckets": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
        }

    def _shingles(self, chunk: pa.RecordBatch) -> ColumnBatch:
        """Return one row per distinct shingle of each text."""
        row_indices, shingles = minhash.hash_shingles(
            TokenizedTexts.split(chunk["text"], LOWERCASE_TABLE), self.shingle_words
        )
        shingle_table = pa.table(
            {"row": row_indices, "shingle": shingles.view(np.int64)}
        )
        distinct = shingle_table.group_by(
            ["row", "shingle"], use_threads=False
        ).aggregate([])
        doc_columns = {
            name: chunk[name].take(distinct["row"].to_numpy())
            for name in ("doc_id", "label", "count")
        }
        return doc_columns | {"shingle": distinct["shingle"].to_numpy()}

    def _link(self, chunk: pa.RecordBatch) -> ColumnBatch:
        """Link each label to the smallest lower label connected to it within its tile. `chunk` must hold whole tiles."""
        row_indices, shingles = minhash.encode_distinct_shingles(
            TokenizedTexts.split(chunk["text"], LOWERCASE_TABLE), self.shingle_words
        )
        labels = chunk["label"].to_numpy()
        roots = labels.copy()
        for start, stop in pairwise(
            [*np.unique(chunk["tile"].to_numpy(), return_index=True)[1], len(labels)]
        ):
            tile_slice = slice(*np.searchsorted(row_indices, [start, stop]))
            overlaps = minhash.overlaps(
                row_indices[tile_slice] - start, shingles[tile_slice], stop - start
            )
            adjacency = self._is_similar(
                overlaps,
                np.add.outer(overlaps.diagonal(), overlaps.diagonal()) - overlaps,
            )
            roots[start:stop] = _propagate_min_labels(adjacency, labels[start:stop])
        return {"label": labels[roots < labels], "root": roots[roots < labels]}


def _propagate_min_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    while True:
        next_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(next_labels, labels):
            return labels
        labels = next_labels


def _min_row_per_key(rows: DataFrame, key: str, by: str) -> DataFrame:
    """Return the row with the minimum `by` for each `key`, breaking ties on the remaining columns."""
    other_columns = [name for name in rows.columns if name not in (key, by)]
    return (
        rows.groupBy(key)
        .agg(F.min(F.struct(by, *other_columns)).alias("least"))
        .select(key, "least.*")
    )


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the representatives that share a bucket, with their shared `buckets` and collision count (`mates`)."""
    members = representatives.select(
        *ROW_KEY, "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = members.groupBy("bucket").count().where(F.col("count") > 1)
    return (
        null_safe_left_join(members, shared_buckets, ["bucket"])
        .where(F.col("count").isNotNull())
        .groupBy(*ROW_KEY, "n_shingles")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum(F.col("count") - 1).alias("mates"),
        )
    )


def _build_candidate_groups(candidates: DataFrame) -> DataFrame:
    """Pair each `pivot` with the documents in its buckets, counting those buckets as `in_common`. `label` starts as `doc_id`."""
    members = candidates.select(
        "doc_id", "n_shingles", "mates", F.explode("buckets").alias("bucket")
    )
    pivots = members.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("mates"), "doc_id")).alias("pivot")
    )
    grouped = null_safe_left_join(members, pivots, ["bucket"]).groupBy(
        "pivot", "doc_id", "n_shingles"
    )
    return grouped.agg(F.count("*").alias("in_common")).withColumn(
        "label", F.col("doc_id")
    )


def _with_group_aggregates(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Add `aggregates` computed over each member's candidate group."""
    return null_safe_left_join(
        members, members.groupBy("pivot").agg(*alias_columns(aggregates)), ["pivot"]
    )


def _relabel(rows: DataFrame, *components: DataFrame) -> DataFrame:
    for mapping in components:
        joined = null_safe_left_join(
            rows, mapping.withColumnRenamed("node", "label"), ["label"]
        )
        rows = joined.withColumn("label", F.coalesce("component", "label")).drop(
            "component"
        )
    return rows
