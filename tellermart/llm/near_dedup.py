"""Near-duplicate detection using circulant MinHash, LSH banding and exact Jaccard similarity.

Documents with identical shingle sets are first reduced to one representative. Representatives that
share a bucket in any band are candidates. Their full shingle sets are compared in bounded-size
tiles that emit only a spanning forest of edges, so candidate pairs are never materialized.

1. Each candidate is compared in a single tile, anchored on the minimum ID in any of its buckets.
   This connects nearly every true cluster, however large, at a cost linear in its size. If the
   anchor was a false positive and the tiles stay disconnected, a second pass reassigns the tiles.
2. Buckets that still span several components are resolved exactly: documents outside the bucket's
   largest component are compared with every other member of the bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellermart.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    iter_sorted_groups,
    slice_text_batches,
)
from tellermart.llm.components import find_connected_components
from tellermart.llm.minhash import CirculantMinHash, shingle_sets, cluster_by_jaccard
from tellermart.llm.tables import select_texts
from tellermart.operators.joins import lookup, prefilter, sparse_lookup
from tellermart.sources.scratch import materialize

_SKETCH_SCHEMA = "doc_id long, n_shingles long, fingerprint binary, buckets array<long>"
_SLICE_BYTES = 1 << 20
_HASH_BYTES = 8
# A document occupies one tile slot per this many shingles, rounded up.
_SHINGLES_PER_TILE_SLOT = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    LSH misses a pair with Jaccard similarity J with probability ``(1 - J**rows) ** bands``. With
    the defaults, that is 5e-6 at J = 0.8 and 6e-9 at 0.85. ``tile_seats`` (slots per tile) affects
    only performance. So does ``dimension_bits``: texts with close to ``2**dimension_bits`` shingles
    get similar signatures and are only distinguished by the exact comparison.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 40
    rows: int = 6
    tile_seats: int = 512
    dimension_bits: int = 20
    seed: int = 0


def group_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents match if the Jaccard similarity of their word shingle sets meets the threshold.
    ``component_id`` is the minimum ID in the connected component, and that document is ``kept``.
    Words are split on ASCII whitespace, and ASCII letters are compared case-insensitively.

    Null texts and texts with no words never match. Texts are never truncated. Rows with a null ID
    never match either; they are kept and have a null component. Duplicate rows are all returned
    with the same result. If different texts share an ID, a match with any of them counts as a match
    with that ID. Other columns are ignored, and empty input produces an empty result.
    """
    texts = select_texts(documents)
    sketches = materialize(
        texts.mapInArrow(partial(_compute_sketches, similarity), _SKETCH_SCHEMA)
    )
    representatives = (
        sketches.where(F.isnotnull("doc_id") & (F.col("n_shingles") > 0))
        .groupBy("fingerprint")
        .agg(
            F.min("doc_id").alias("node"),
            F.ceil(F.max("n_shingles") / _SHINGLES_PER_TILE_SLOT).alias("seats"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    components = _cluster_candidates(
        texts, _bucket_members(representatives), similarity
    )
    labels = _with_component(representatives, components).select(
        "fingerprint", "component"
    )
    component = F.when(F.isnotnull("doc_id"), F.coalesce("component", "doc_id"))
    return lookup(sketches, labels, "fingerprint", how="left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def deduplicate_documents(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents kept by :func:`group_near_duplicates`, with all their columns.

    Rows with the same ID and text are deduplicated. The IDs to exclude are materialized first, so
    Spark has size statistics and shuffles the texts only if there are too many IDs to broadcast.
    """
    duplicate_ids = materialize(
        group_near_duplicates(documents, similarity)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .where(~F.col("kept") | (F.col("n_rows") > 1))
    )
    join_condition = documents["doc_id"].eqNullSafe(duplicate_ids["doc_id"])
    unique_docs = documents.join(duplicate_ids, join_condition, "left_anti")
    if duplicate_ids.where("kept").isEmpty():
        return unique_docs
    repeated_id_docs = documents.join(
        duplicate_ids.where("kept"), join_condition, "left_semi"
    )
    return unique_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def _bucket_members(representatives: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with each bucket's minimum ID as ``anchor``."""
    memberships = representatives.select(
        "node", "seats", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        memberships.groupBy("bucket")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("size"))
        .where(F.col("size") > 1)
    )
    return materialize(
        sparse_lookup(shared_buckets.drop("size"), memberships, "bucket")
    )


def _cluster_candidates(
    texts: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the connected components of verified matches between bucket members."""
    candidates = materialize(
        members.groupBy("node", "seats").agg(F.min("anchor").alias("case"))
    )
    candidate_texts = prefilter(
        texts, candidates.select(F.col("node").alias("doc_id")), "doc_id"
    )
    sets = materialize(
        candidate_texts.mapInArrow(
            partial(_compute_shingle_sets, similarity), "node long, shingles binary"
        )
    )
    edges = _compare_candidates(
        _with_anchor_probes(candidates), sets, similarity, deal=0
    )
    components = find_connected_components(edges)
    unresolved = _find_unresolved_groups(members, components)
    if not _filter_oversized_groups(unresolved.where("has_link"), similarity).isEmpty():
        edges = _compare_candidates(
            _with_anchor_probes(unresolved), sets, similarity, deal=1
        )
        components = find_connected_components(components.union(edges))
        unresolved = _find_unresolved_groups(members, components)
    if not _filter_oversized_groups(unresolved, similarity).isEmpty():
        unresolved = _prune_unmatchable_documents(unresolved, sets, similarity)
    if unresolved.isEmpty():
        return components
    return find_connected_components(
        components.union(_compare_candidates(unresolved, sets, similarity, deal=2))
    )


def _with_anchor_probes(groups: DataFrame) -> DataFrame:
    """Make each group's anchor (the document whose ID is the group key) its only probe."""
    non_anchors = groups.where(F.col("node") != F.col("case")).select(
        "node", "seats", "case"
    )
    anchors = non_anchors.select(
        F.col("case").alias("node"), F.lit(1).alias("seats"), "case"
    )
    return non_anchors.withColumn("probe", F.lit(False)).union(
        anchors.distinct().withColumn("probe", F.lit(True))
    )


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, keyed by the largest component.

    Buckets with the same largest component form one candidate group (``case``), so a large
    component is compared with an outside document once rather than once per band.
    """
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    roots = sizes.select(F.col("component").alias("node"), "component", "size")
    components_with_size = lookup(components, sizes, "component").unionByName(roots)
    labelled = _with_component(members.drop("anchor"), components_with_size)
    mixed_buckets = (
        labelled.groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("size", F.bitwise_not("component"))).alias(
                "case"
            ),
            (F.min("component") != F.max("component")).alias("is_mixed"),
        )
        .where("is_mixed")
    )
    is_probe = (F.col("component") != F.col("case")).alias("probe")
    columns = ["node", "seats", "case", is_probe, F.isnotnull("size").alias("has_link")]
    return materialize(
        lookup(labelled, mixed_buckets, "bucket").select(*columns).distinct()
    )


def _filter_oversized_groups(
    groups: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the groups with more than one probe tile. Only these take superlinear time."""
    return _tile_counts(groups, similarity).where(F.col("probe_tiles") > 1)


def _prune_unmatchable_documents(
    groups: DataFrame, sets: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Drop documents from oversized groups if they have too many exclusive shingles to match.

    A shingle exclusive to one document adds to a pair's union but not its intersection, which
    bounds their Jaccard similarity. This prunes nearly all documents that only share a passage.
    """
    oversized_groups = _filter_oversized_groups(groups, similarity)
    members = lookup(groups, oversized_groups, "case", how="left_semi")
    member_sets = sets.join(members.select("node").distinct(), "node", "left_semi")
    member_stats = materialize(
        members.join(_count_exclusive_shingles(member_sets), "node", "left").fillna(0)
    )
    min_exclusive = member_stats.groupBy("case").agg(F.min("own").alias("fewest"))
    size, n_exclusive = F.col("size"), F.col("own")
    can_match = 100 * (size - n_exclusive) >= similarity.percent * (
        size + F.col("fewest")
    )
    matchable = (
        lookup(member_stats, min_exclusive, "case")
        .where(can_match)
        .select(*groups.columns)
    )
    return materialize(
        matchable.unionByName(lookup(groups, oversized_groups, "case", how="left_anti"))
    )


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and exclusive shingle count (``own``), omitting sets with none."""
    size = (F.octet_length("shingles") / _HASH_BYTES).cast("int")
    hashes = F.transform(
        F.sequence(F.lit(0), size - 1),
        lambda i: F.xxhash64(
            F.substring("shingles", i * _HASH_BYTES + 1, F.lit(_HASH_BYTES))
        ),
    )
    return (
        sets.select("node", size.alias("size"), F.explode(hashes).alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.min("size").alias("size"),
            F.count("*").alias("n"),
        )
        .where(F.col("n") == 1)
        .groupBy("node", "size")
        .agg(F.count("*").alias("own"))
    )


def _compare_candidates(
    groups: DataFrame, sets: DataFrame, similarity: SimilaritySettings, deal: int
) -> DataFrame:
    """Return verified edges that connect each probe to every similar document in its group.

    A group's probes and non-probes are hash-partitioned into separate tiles, with ``deal`` as the
    salt. Each probe tile is paired once with every other tile, and a task compares one tile pair
    at a time.
    """
    is_probe = F.col("probe")
    probe_tiles = F.col("probe_tiles")
    other_tiles = F.col("other_tiles")
    node_hash = F.abs(F.hash("node", F.lit(deal)).cast("long"))
    tile = F.when(is_probe, node_hash % probe_tiles).otherwise(
        probe_tiles + node_hash % other_tiles
    )
    paired_tiles = F.sequence(
        F.lit(0), probe_tiles + F.when(is_probe, other_tiles).otherwise(0) - 1
    )
    pair_assignments = (
        lookup(groups, _tile_counts(groups, similarity).where(probe_tiles > 0), "case")
        .select(
            "case", "node", tile.alias("tile"), F.explode(paired_tiles).alias("partner")
        )
        .where(F.col("tile") != F.col("partner"))
        .select(
            "node",
            "case",
            F.least("tile", "partner").alias("first_tile"),
            F.greatest("tile", "partner").alias("second_tile"),
        )
    )
    tile_pair_keys = ("case", "first_tile", "second_tile")
    return (
        lookup(pair_assignments, sets, "node")
        .repartition(*tile_pair_keys)
        .sortWithinPartitions(*tile_pair_keys, "node")
        .mapInArrow(
            partial(_verify_candidates, similarity, tile_pair_keys),
            "node long, component long",
        )
    )


def _tile_counts(groups: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def count_tiles(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("seats")).otherwise(0))
            / similarity.tile_seats
        )

    # Always allocate a non-probe tile, even if empty, so a single probe tile still forms a pair.
    return groups.groupBy("case").agg(
        count_tiles(F.col("probe")).alias("probe_tiles"),
        F.greatest(count_tiles(~F.col("probe")), F.lit(1)).alias("other_tiles"),
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _compute_sketches(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    minhash = CirculantMinHash(
        similarity.bands, similarity.rows, similarity.dimension_bits, similarity.seed
    )
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        sets = list(shingle_sets(batch["text"], similarity.shingle_words))
        offsets = lengths_to_offsets(np.full(len(sets), similarity.bands))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in sets],
                "fingerprint": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                "buckets": to_list_array(minhash.buckets(sets).ravel(), offsets),
            }
        )


def _compute_shingle_sets(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        sets = shingle_sets(batch["text"], similarity.shingle_words)
        yield pa.record_batch(
            {"node": batch["doc_id"], "shingles": [x.tobytes() for x in sets]}
        )


def _verify_candidates(
    similarity: SimilaritySettings,
    meeting: tuple[str, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, group in iter_sorted_groups(batches, *meeting):
        rows = list(group)
        nodes = np.array([row["node"] for row in rows])
        sets = [np.frombuffer(row["shingles"], np.uint64) for row in rows]
        roots = nodes[cluster_by_jaccard(sets, similarity.percent)]
        is_non_root = roots != nodes
        if is_non_root.any():
            yield pa.record_batch(
                {"node": nodes[is_non_root], "component": roots[is_non_root]}
            )
