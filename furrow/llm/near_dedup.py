"""Near-duplicate detection with MinHash LSH banding, verified against full shingle sets.

Documents with identical shingle sets collapse into one *node*. Nodes whose signatures match in a band
share a *bucket*, and any two nodes in a bucket are a candidate pair. Candidate pairs are never
materialised. Instead, buckets are merged into *candidate groups*, which are split into bounded tiles
(pairs of blocks), and each tile emits only a spanning forest:

1. Buckets are grouped by their smallest node, the *hub*. A group that fits in one block is searched
   exhaustively. In an *oversized* group, nodes are compared only with the hub, which connects a large
   cluster of near-duplicates in linear time.
2. Buckets from oversized groups that still span several components are regrouped by their largest
   component. All nodes outside it are compared with each other and with all nodes inside it, so no
   match is missed.

Connected components are computed by alternating large-star and small-star steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.llm.documents import annotate_documents, document_key, join_documents
from furrow.llm.minhash import MinHash
from furrow.operators.components import connected_components
from furrow.operators.joins import lookup_join
from furrow.session import measured

# Shingles per unit of block capacity ("place"). Each node's size is rounded up to whole units.
_SHINGLES_PER_PLACE = 1024


def near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_places: int = 512
) -> DataFrame:
    """Cluster near-duplicates with ``minhash`` and mark the smallest ``doc_id`` in each cluster as kept.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the retained id),
    ``kept`` and the document's ``key``. ``block_places`` bounds the work per tile and does not affect
    the result.

    Null texts and texts without words never match. Null ids sort last. Exactly one row per cluster is
    kept, even if the input has identical rows. Other columns are ignored, and empty input produces
    empty output.
    """
    docs = docs.select("doc_id", "text")
    # Labels are unique and sort in id order, so a component's smallest label identifies the row to keep.
    label = F.struct(
        F.isnull("doc_id").alias("no_id"),
        document_key().alias("key"),
        F.monotonically_increasing_id().alias("row"),
    )
    annotated_docs = annotate_documents(
        docs, minhash.sketch, "n_shingles long, digest binary, signature binary"
    )
    sketches = measured(
        annotated_docs.select(label.alias("label"), "n_shingles", "digest", "signature")
    )
    nodes = measured(
        sketches.filter("n_shingles > 0")
        .groupBy(
            "digest", F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE).alias("places")
        )
        .agg(F.min("label").alias("leader"), F.first("signature").alias("signature"))
        .withColumn("node", F.col("leader.row"))
    )
    components = _CandidateSearch(docs, nodes, minhash, block_places).components()
    representatives = nodes.join(
        components.toDF("leader", "root"), "leader", "left"
    ).select("digest", "leader", "root")
    return (
        lookup_join(sketches, representatives, ["digest"])
        .withColumn("keeper", F.coalesce("root", "leader", "label"))
        .selectExpr(
            "label.key.doc_id",
            "n_shingles",
            "keeper.key.doc_id AS component_id",
            "label.row = keeper.row AS kept",
            "label.key",
        )
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one unmodified row from each cluster found by :func:`near_duplicates`."""
    retained_keys = near_duplicates(docs, minhash).filter("kept").select("key")
    return join_documents(retained_keys, docs, document_key()).select("document.*")


class _CandidateSearch:
    """Runs the two-pass similarity search over nodes that share an LSH bucket."""

    def __init__(
        self, docs: DataFrame, nodes: DataFrame, minhash: MinHash, block_places: int
    ):
        self._minhash = minhash
        self._block_places = block_places
        band_bytes = minhash.band_bytes
        band_hashes = [
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in range(minhash.bands)
        ]
        node_buckets = nodes.select(
            "node", "places", F.explode(F.array(band_hashes)).alias("bucket")
        )
        bucket_stats = node_buckets.groupBy("bucket").agg(
            F.min("node").alias("hub"), F.count("*").alias("n")
        )
        self._members = measured(
            lookup_join(
                node_buckets,
                bucket_stats.filter("n > 1").drop("n"),
                ["bucket"],
                "inner",
            )
        )

        candidates = nodes.join(
            self._members.select("node").distinct(), "node", "left_semi"
        )
        texts = docs.select(
            document_key().alias("key"), F.make_valid_utf8("text").alias("text")
        )
        candidate_texts = texts.join(
            candidates.withColumn("key", F.col("leader.key")), "key"
        ).dropDuplicates(["key"])
        self._texts = measured(
            candidate_texts.select("node", "leader", "signature", "text")
        )

    def components(self) -> DataFrame:
        """Map the ``leader`` of each non-root node to the smallest ``leader`` in its component."""
        candidates = self._members.select("hub", "node", "places").distinct()
        group_sizes = candidates.groupBy("hub").agg(F.sum("places").alias("total"))
        oversized_groups = measured(
            group_sizes.filter(F.col("total") > self._block_places)
        )
        is_probe = F.expr("total IS NULL OR node = hub")
        first_pass = lookup_join(candidates, oversized_groups, ["hub"]).withColumns(
            {"probe": is_probe, "component": F.col("node")}
        )
        components = connected_components(self._links(first_pass))
        if oversized_groups.isEmpty():
            return components
        edges = measured(self._links(self._unsettled(oversized_groups, components)))
        return (
            components
            if edges.isEmpty()
            else connected_components(components.union(edges))
        )

    def _unsettled(
        self, oversized_groups: DataFrame, components: DataFrame
    ) -> DataFrame:
        """Build second-pass candidates from buckets in oversized groups that span multiple components."""
        node_components = components.selectExpr(
            "node.row AS node", "root.row AS component"
        )
        members = lookup_join(
            lookup_join(self._members, oversized_groups, ["hub"], "left_semi"),
            node_components,
            ["node"],
        )
        members = members.selectExpr(
            "bucket", "node", "places", "nvl(component, node) AS component"
        )
        component_sizes = members.groupBy("bucket", "component").agg(
            F.sum("places").alias("size")
        )
        hubs = component_sizes.groupBy("bucket").agg(
            F.max_by("component", F.struct("size", "component")).alias("hub"),
            F.count("*").alias("n"),
        )
        unresolved = lookup_join(
            members, hubs.filter("n > 1").drop("n"), ["bucket"], "inner"
        )
        return measured(
            unresolved.drop("bucket")
            .distinct()
            .withColumn("probe", F.expr("component != hub"))
        )

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Return edges that connect each ``probe`` node to all similar nodes with the same ``hub``."""
        minhash = self._minhash

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("block")
            blocks = tile["block"].to_numpy()
            left, right = (
                np.flatnonzero(blocks == tile[side][0].as_py())
                for side in ("low", "high")
            )
            _, first_rows, components = np.unique(
                tile["component"].to_numpy(), return_index=True, return_inverse=True
            )
            roots = first_rows[components]
            minhash.link(
                tile["text"].to_pylist(),
                tile["signature"].to_pylist(),
                left,
                right,
                roots,
            )
            merged_rows = first_rows[roots[first_rows] != first_rows]
            return pa.table(
                {
                    "leader": tile["leader"].take(merged_rows),
                    "root": tile["leader"].take(roots[merged_rows]),
                }
            )

        tiles = self._tiles(candidates).join(self._texts, "node")
        schema = self._texts.selectExpr("leader", "leader AS root").schema
        return tiles.groupBy("hub", "low", "high").applyInArrow(find_tile_edges, schema)

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Hash-partition each group into probe and non-probe blocks; pair each probe block with all blocks."""
        block_counts = candidates.groupBy("hub").agg(
            F.expr(
                f"ceil(sum(if(probe, places, 0)) / {self._block_places}) AS probing"
            ),
            F.expr(
                f"ceil(sum(if(probe, 0, places)) / {self._block_places}) AS resting"
            ),
        )
        block_expr = "if(probe, pmod(xxhash64(node), probing), probing + pmod(xxhash64(node), resting))"
        return (
            lookup_join(candidates, block_counts, ["hub"], "inner")
            .withColumn("block", F.expr(block_expr))
            .withColumn(
                "other",
                F.expr("explode(sequence(0, probing + if(probe, resting, 0) - 1))"),
            )
            .withColumns(
                {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
            )
            .select("hub", "low", "high", "block", "node", "component")
        )
