"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Texts that share a PartEnum signature form a bucket, and buckets with the same smallest member are
merged into a candidate group (a *cohort*), so every similar pair shares a cohort. Cohorts are split
into tiles of bounded size, and each tile is compared exactly in one task. Candidate pairs are never
materialized as rows, and identical texts are deduplicated before comparison. A large cohort of
dissimilar texts, such as pages that share a template, is first split by its rarest shingles.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darkhours.llm.partenum import Similarity
from darkhours.llm.rare_shingles import assign_cohorts_by_rare_shingles
from darkhours.llm.support.batches import apply_text_udf
from darkhours.llm.support.tables import (
    doc_key,
    join_decisions,
    prepare_lookup_table,
    bloom_prefilter,
    workspace,
)
from darkhours.operators.components import connected_components
from darkhours.operators.numbering import get_first_per_group
from darkhours.operators.skew import join_lookup
from darkhours.sources.scratch import materialize

BLOCK_BYTES = 2_000_000

# Fixed overhead added to each text's size, so that blocks of short texts are bounded too.
_TEXT_OVERHEAD_BYTES = 4000

# Up to this many unresolved blocks are compared directly with the rest of their cohort.
_SMALL_BLOCK_COUNT = 2


def find_similar_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    ``component_id`` is the smallest id in the row's connected component of similar texts, including
    its own. The result is exact: ``block_bytes`` only sets how much text a task compares at once.

    A text that is null or has no words has no shingles and forms its own component. Very long texts
    are compared in full. Rows are matched on text alone, so ids may be duplicated or null; a
    component with only null ids has a null id. Empty input returns no rows, and other columns are
    ignored.
    """
    with workspace(docs.sparkSession) as persist:
        rows = _Join.of(docs, similarity, block_bytes).grouped_rows()
        min_ids = rows.groupBy("group").agg(F.min("doc_id").alias("smallest"))
        component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(
            F.col("doc_id")
        )
        labeled = join_lookup(rows, min_ids, ["group"])
        return persist(
            labeled.select("doc_id", "n_shingles", component_id.alias("component_id")),
            "groups",
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
    known_groups: DataFrame | None = None,
) -> DataFrame:
    """Keep one row, with all its columns, per group from :func:`find_similar_groups`.

    The row with the smallest id is kept (nulls last, ties broken by a hash of the text), exactly
    once even if it is duplicated. Rows without words match nothing and are all kept.

    ``known_groups`` (``doc_id``, ``component_id``) adds edges that can no longer be derived from the
    texts, such as matches between their earlier versions.
    """
    with workspace(docs.sparkSession) as persist:
        rows = (
            _Join.of(docs, similarity, block_bytes)
            .grouped_rows()
            .filter("n_shingles > 0")
        )
        if known_groups is not None:
            rows = _merge_groups(rows, known_groups)
        versions = rows.groupBy("group", "doc_id", "doc_key").count()
        canonical = get_first_per_group(
            versions, ["group"], [F.col("doc_id").asc_nulls_last(), "doc_key"]
        )
        with_canonical = join_lookup(
            versions, canonical.selectExpr("group", "doc_key AS leader"), ["group"]
        )
        duplicates = with_canonical.filter("doc_key != leader OR count > 1")
        duplicates = duplicates.selectExpr(
            "doc_id", "doc_key", "doc_key = leader AS leads"
        )
        duplicates = prepare_lookup_table(persist(duplicates, "duplicates"))
    canonical_copies = join_decisions(docs, duplicates.filter("leads"), "left_semi")
    unaffected = join_decisions(docs, duplicates, "left_anti")
    return unaffected.union(canonical_copies.dropDuplicates(["row_key"])).select(
        "row.*"
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a larger ``other_id`` and their ``jaccard`` index.

    Each distinct text is represented by its smallest id. All similar representatives are paired,
    while exact duplicates are paired only with their representative. The output is quadratic in the
    size of a near-duplicate group, which :func:`find_similar_groups` avoids. Rows with a null id are
    excluded.
    """
    with workspace(docs.sparkSession) as persist:
        join = _Join.of(
            docs.filter(F.col("doc_id").isNotNull()), similarity, block_bytes
        )
        rows = join.rows.filter("n_shingles > 0")
        min_ids = rows.groupBy("node").agg(F.min("doc_id").alias("name"))
        edges = join.compare(
            join.crossed_tiles(join.members.withColumn("open", F.lit(True))), _all_edges
        )
        edges = join_lookup(edges, min_ids.toDF("root", "doc_id"), ["root"]).drop(
            "root"
        )
        edges = edges.unionByName(
            rows.select("node", "doc_id", F.lit(1.0).alias("jaccard"))
        )
        pairs = join_lookup(edges, min_ids, ["node"]).filter("doc_id != name")
        id_exprs = [
            "least(doc_id, name) AS doc_id",
            "greatest(doc_id, name) AS other_id",
        ]
        return persist(pairs.selectExpr(*id_exprs, "jaccard").distinct(), "pairs")


def _merge_groups(rows: DataFrame, known_groups: DataFrame) -> DataFrame:
    """Assign a single ``group`` to all groups connected through ``known_groups``."""
    mapping = join_lookup(
        rows, known_groups.select("doc_id", "component_id").distinct(), ["doc_id"]
    )
    mapping = materialize(
        mapping.select("component_id", "group").distinct(), "known-groups"
    )
    min_groups = mapping.groupBy("component_id").agg(F.min("group").alias("first"))
    roots = connected_components(
        join_lookup(mapping, min_groups, ["component_id"]).select("group", "first")
    )
    merged = join_lookup(rows, roots.toDF("group", "root"), ["group"], "left")
    return materialize(
        merged.withColumn("group", F.coalesce("root", "group")), "merged-groups"
    )


def _node_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("node")


def _text_key() -> Column:
    """Return a compact hash key for the node. Collisions only cause extra comparisons."""
    return F.xxhash64("text").alias("text_key")


@dataclass(frozen=True)
class _Join:
    """The materialized tables of one similarity join. A ``node`` is the digest of a distinct text."""

    rows: DataFrame
    texts: DataFrame
    members: DataFrame
    similarity: Similarity
    block_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, similarity: Similarity, block_bytes: int) -> "_Join":
        """Compute document signatures, build the cohorts, and fetch their members' texts."""
        signature_col = apply_text_udf(
            docs.sparkSession,
            similarity.sign,
            "n_shingles long, signatures array<long>",
        )
        rows = docs.select(
            "doc_id", doc_key(), _node_id(), _text_key(), signature_col.alias("signed")
        )
        rows = materialize(rows.select("*", "signed.*").drop("signed"), "signatures")

        postings = rows.select("text_key", F.explode("signatures").alias("signature"))
        buckets = postings.groupBy("signature").agg(
            F.min("text_key").alias("cohort"), F.max("text_key").alias("last")
        )
        shared_signatures = materialize(
            buckets.filter("cohort != last").drop("last"), "shared-signatures"
        )
        # Each near-duplicate adds hundreds of shared signatures, so never broadcast them.
        assignments = postings.join(
            shared_signatures.hint("shuffle_hash"), "signature"
        ).select("cohort", "text_key")
        assignments = materialize(assignments.distinct(), "seats")

        # Each task deduplicates its texts map-side, before any text is shuffled.
        candidates = bloom_prefilter(
            docs.select(_text_key(), "text"), assignments, "text_key"
        )
        texts = (
            candidates.select("text").distinct().select("text", _text_key(), _node_id())
        )
        texts = materialize(texts, "cohort-texts")
        return cls(
            rows,
            texts,
            _join_cohort_members(texts, assignments),
            similarity,
            block_bytes,
        )

    def grouped_rows(self) -> DataFrame:
        """Return the rows with ``group``, the root node of their text's connected component."""
        rows = self.rows.select("doc_id", "doc_key", "n_shingles", "node")
        with_roots = join_lookup(rows, self._components(), ["node"], "left")
        grouped = with_roots.withColumn("group", F.coalesce("root", "node")).drop(
            "root", "node"
        )
        return materialize(grouped, "grouped-rows")

    def _components(self) -> DataFrame:
        """Find components within blocks first, then compare only unresolved members across blocks."""
        empty_edges = self.members.selectExpr("node", "node AS root").limit(0)
        roots, split_members = self._connect_blocks(self.members, empty_edges)
        if split_members.isEmpty():
            return roots

        block_counts = split_members.groupBy("cohort").agg(
            self._blocks(F.col("open")).alias("blocks")
        )
        large_cohorts = materialize(
            block_counts.filter(F.col("blocks") > _SMALL_BLOCK_COUNT).select("cohort"),
            "crowds",
        )
        if not large_cohorts.isEmpty():
            large_cohort_nodes = (
                split_members.join(large_cohorts, "cohort").select("node").distinct()
            )
            texts = materialize(
                self.texts.join(large_cohort_nodes, "node"), "crowded-texts"
            )
            members = _join_cohort_members(
                texts, assign_cohorts_by_rare_shingles(texts, self.similarity)
            )
            roots, regrouped = self._connect_blocks(members, roots)
            split_members = split_members.join(
                large_cohorts, "cohort", "left_anti"
            ).unionByName(regrouped)

        cross_edges = self.compare(
            self.crossed_tiles(split_members), _spanning_edges
        ).drop("jaccard")
        cross_edges = materialize(cross_edges, "further-links")
        return (
            roots
            if cross_edges.isEmpty()
            else connected_components(roots.union(cross_edges))
        )

    def _connect_blocks(
        self, members: DataFrame, edges: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return component roots for ``edges`` plus within-block edges, and split cohorts' members.

        Each cohort's smallest member is replicated to every block, so a large group of
        near-duplicates merges into one component at linear cost. Members outside their cohort's
        largest component are unresolved and flagged as ``open``.
        """
        block_counts = members.groupBy("cohort").agg(
            self._blocks(F.lit(True)).alias("blocks")
        )
        split_cohorts = materialize(block_counts.filter("blocks > 1"), "split-cohorts")
        members = members.join(
            prepare_lookup_table(split_cohorts), "cohort", "left"
        ).fillna(1, ["blocks"])
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        block_ids = F.when(F.col("text_key") == F.col("cohort"), all_blocks)
        block_ids = block_ids.otherwise(F.array(_assign_block(F.col("blocks"))))
        tiles = members.select("cohort", "node", F.explode(block_ids).alias("tile"))
        roots = connected_components(
            edges.union(self.compare(tiles, _spanning_edges).drop("jaccard"))
        )

        with_roots = members.filter("blocks > 1").join(roots, "node", "left")
        with_roots = materialize(
            with_roots.withColumn("root", F.coalesce("root", "node")), "split-members"
        )
        component_sizes = with_roots.groupBy(
            "cohort", F.col("root").alias("main")
        ).count()
        largest_components = get_first_per_group(
            component_sizes, ["cohort"], [F.desc("count"), "main"]
        )
        flagged = join_lookup(with_roots, largest_components, ["cohort"]).withColumn(
            "open", F.expr("root != main")
        )
        return roots, materialize(
            flagged.select("cohort", "node", "weight", "open"), "open-members"
        )

    def crossed_tiles(self, members: DataFrame) -> DataFrame:
        """Build two-block tiles that pair each ``open`` member with all others in its cohort."""
        is_open = F.col("open")
        n_open = F.col("open_blocks")
        n_other = F.col("other_blocks")
        block_counts = members.groupBy("cohort").agg(
            self._blocks(is_open).alias("open_blocks"),
            self._blocks(~is_open).alias("other_blocks"),
        )
        block_id = F.when(is_open, _assign_block(n_open)).otherwise(
            n_open + _assign_block(n_other)
        )
        paired_blocks = F.sequence(
            F.lit(0), F.when(is_open, n_open + n_other).otherwise(n_open) - 1
        )
        assigned = join_lookup(members, block_counts.filter(n_open > 0), ["cohort"])
        assigned = assigned.select(
            "cohort",
            "node",
            block_id.alias("own"),
            F.explode(paired_blocks).alias("met"),
        )
        return assigned.select(
            "cohort", "node", F.sort_array(F.array("own", "met")).alias("tile")
        )

    def compare(
        self, tiles: DataFrame, select_edges: Callable[[np.ndarray], tuple]
    ) -> DataFrame:
        """Return ``node, root, jaccard`` for the edges selected from each tile's adjacency matrix."""
        similarity = self.similarity

        def compare_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            scores = similarity.compare(tile["text"].combine_chunks())
            endpoints = select_edges(scores > 0)
            columns = [
                *(tile["node"].take(indices) for indices in endpoints),
                scores[endpoints],
            ]
            return pa.table(columns, ["node", "root", "jaccard"])

        grouped_tiles = tiles.join(self.texts.select("node", "text"), "node").groupBy(
            "cohort", "tile"
        )
        return grouped_tiles.applyInArrow(
            compare_tile, "node binary, root binary, jaccard double"
        )

    def _blocks(self, condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / self.block_bytes
        )


def _join_cohort_members(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Join cohort ``assignments`` with the ``node`` and ``weight`` of each text."""
    weight = (F.octet_length("text") + _TEXT_OVERHEAD_BYTES).alias("weight")
    return materialize(
        assignments.join(texts.select("text_key", "node", weight), "text_key"),
        "cohorts",
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("cohort", "node"), n_blocks)


def _all_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.nonzero(np.tril(linked))


def _spanning_edges(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to its component's first node, keeping connectivity with fewer edges than nodes."""
    roots = np.arange(len(linked))
    unvisited = linked.any(axis=1)
    while unvisited.any():
        root = unvisited.argmax()
        frontier = np.array([root])
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unvisited)
    non_roots = np.flatnonzero(roots != np.arange(len(linked)))
    return non_roots, roots[non_roots]
