"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-shaped candidate graphs.

1. Documents with identical shingle sets are deduplicated first, so a million copies cost no more than two.
2. Each signature band assigns its document to an LSH bucket. Candidate edges link the bucket's centre (its most
   connected member) to the other members, so their number is linear in the bucket size rather than quadratic.
3. Each document's best edge is verified on the full shingle sets, and the verified edges form connected components.
4. A star graph misses edges between its leaves, so buckets that still span several components are resolved exactly:
   a similarity upper bound prunes members that share too few shingles with other components, and each remaining
   member is compared with the others.

The resulting components are the same as if every pair in every bucket had been verified.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshape.llm import arrays, frames
from loadshape.llm.components import connected_components
from loadshape.llm.shingles import ShingleSets
from loadshape.operators.joins import skew_join


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria: a Jaccard similarity of at least ``min_percent`` over shingles of ``shingle_words`` words.

    Each LSH band has ``band_width`` bins. The band count is chosen so that a pair at the threshold shares no bucket
    with a probability of about ``miss_chance``. ``block_shingles`` controls how much a task compares at once and does
    not affect the result.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_width: int = 6
    miss_chance: float = 1e-6
    block_shingles: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - (self.min_percent / 100) ** self.band_width
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def links(
        self, intersection: np.ndarray | Column, total_size: np.ndarray | Column
    ) -> np.ndarray | Column:
        """Return whether two sets meet the Jaccard threshold, given their intersection size and summed sizes."""
        return 100 * intersection >= self.min_percent * (total_size - intersection)


def find_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents, returning ``n_shingles``, ``component_id`` and ``kept`` for each.

    ``component_id`` is the smallest id in the connected component, and ``kept`` is true for that document. Null texts
    and texts without words match nothing. Null ids are dropped, and duplicate ids use the text that sorts last. Other
    columns are ignored, and empty input gives an empty result.
    """
    return _build_groups(
        frames.deduplicate_by_id(frames.select_id_and_text(docs)), config
    )


def deduplicate(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_duplicate_groups` marks as ``kept``, preserving the input schema."""
    docs = frames.deduplicate_by_id(docs)
    duplicate_ids = (
        _build_groups(frames.select_id_and_text(docs), config)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    return frames.size_aware_join(
        keyed_docs, frames.materialize(duplicate_ids, "copies"), ["doc_id"], "left_anti"
    ).select("row.*")


def _build_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    sketches = frames.materialize(_compute_sketches(docs, config), "sketches")
    members = _bucket_members(sketches)
    candidate_ids = frames.materialize(members.select("doc_id").distinct(), "involved")
    texts = frames.materialize(
        frames.size_aware_join(docs, candidate_ids, ["doc_id"], "left_semi"),
        "involved-texts",
    )

    star_roots = connected_components(_verify_centre_edges(members, texts, config))
    labelled = _relabel_components(
        members.withColumn("component", F.col("doc_id")), "component", star_roots
    )
    merged_roots = connected_components(
        _find_remaining_edges(
            _relabel_components(labelled, "centre", star_roots), texts, config
        )
    )

    # Give each empty shingle set a unique key so that they are not grouped together.
    group_key = F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(
        F.unhex(F.hex("doc_id"))
    )
    digests = sketches.select("doc_id", "n_shingles", group_key.alias("digest"))
    grouped = frames.with_group_aggregates(
        digests, ["digest"], component_id=F.min("doc_id")
    )
    grouped = _relabel_components(
        _relabel_components(grouped, "component_id", star_roots),
        "component_id",
        merged_roots,
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id = component_id AS kept"
    )


def _relabel_components(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = skew_join(df, roots.toDF(column, "root"), [column], "left")
    return joined.withColumn(column, F.coalesce("root", column)).drop("root")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, config.shingle_words)
        bucket_keys = sets.buckets(config.n_bands, config.band_width)
        buckets = arrays.to_list_array(
            bucket_keys.ravel(), config.n_bands * np.arange(len(texts) + 1)
        )
        return pa.StructArray.from_arrays(
            [sets.sizes, sets.digests(), buckets], ["n_shingles", "digest", "buckets"]
        )

    sketch_col = frames.map_texts(
        sketch_texts, "n_shingles long, digest binary, buckets array<long>"
    )
    return docs.select("doc_id", sketch_col.alias("sketch")).select(
        "doc_id", "sketch.*"
    )


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members and ``centre`` of each shared ``bucket``, using one document per distinct shingle set.

    The centre is the member with the most collisions (``company``) across all its buckets. Among edited copies, that
    is the original.
    """
    representatives = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    bucketed = sketches.join(representatives.select("doc_id"), "doc_id").select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    shared_buckets = frames.with_group_aggregates(
        bucketed, ["bucket"], size=F.count("*")
    ).filter(F.col("size") > 1)
    n_collisions = F.sum(F.col("size") - 1).over(Window.partitionBy("doc_id"))
    members = frames.materialize(
        shared_buckets.select("bucket", "doc_id", n_collisions.alias("company")),
        "shared-buckets",
    )
    best_centre = F.min(
        F.struct((-F.col("company")).alias("rank"), F.col("doc_id").alias("centre"))
    )
    with_centres = frames.with_group_aggregates(members, ["bucket"], best=best_centre)
    return frames.materialize(
        with_centres.select("bucket", "doc_id", "best.*"), "stars"
    )


def _verify_centre_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the edge from each document to its top-ranked centre, if their exact similarity meets the threshold."""

    def are_similar(left: pa.Array, right: pa.Array) -> pa.Array:
        pair_bytes = (
            pc.binary_length(left).to_numpy()
            + pc.binary_length(right).to_numpy()
            + arrays.ROW_BYTES
        )
        chunks = arrays.chunk_slices(pair_bytes, arrays.CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [
                    _are_pairs_similar(left[chunk], right[chunk], config)
                    for chunk in chunks
                ]
            )
        )

    leaves = members.filter(F.col("doc_id") != F.col("centre"))
    edges = leaves.groupBy("doc_id").agg(
        F.min(F.struct("rank", "centre"))["centre"].alias("centre")
    )
    text_pairs = edges.join(texts, "doc_id").join(
        texts.toDF("centre", "centre_text"), "centre"
    )
    return text_pairs.filter(
        F.arrow_udf(are_similar, "boolean").asNondeterministic()("text", "centre_text")
    )[edges.columns]


def _are_pairs_similar(
    left_texts: pa.Array, right_texts: pa.Array, config: SimilarityConfig
) -> np.ndarray:
    left, right = (
        ShingleSets(texts, config.shingle_words) for texts in (left_texts, right_texts)
    )
    is_shared = pc.is_in(
        *(pa.array(sets.hashes + sets.owner.view(np.uint64)) for sets in (left, right))
    )
    intersections = arrays.row_sums(
        is_shared.to_numpy(zero_copy_only=False), left.offsets
    )
    return config.links(intersections, left.sizes + right.sizes)


def _filter_cross_component(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Keep the rows whose ``key`` occurs in multiple components, adding any per-key ``aggregates``."""
    spans_components = F.min("component") < F.max("component")
    return (
        frames.with_group_aggregates(df, [key], several=spans_components, **aggregates)
        .filter("several")
        .drop("several")
    )


def _find_remaining_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Find edges between components that still share a bucket.

    These buckets overlap heavily, so those whose centres are in the same component are merged into one neighbourhood,
    keyed by ``centre``.
    """
    mixed_buckets = _filter_cross_component(members, "bucket")
    neighbours = frames.materialize(
        mixed_buckets.select("centre", "doc_id", "component").distinct(), "neighbours"
    )
    unresolved_docs = frames.materialize(
        neighbours.drop("centre").distinct().join(texts, "doc_id"), "unsettled"
    )
    with_counts = neighbours.join(
        _count_cross_component_shingles(unresolved_docs, config), "doc_id"
    )
    with_counts = frames.materialize(with_counts, "measured-neighbours")

    # Similarity upper bound: the best match has all the cross-component shingles and is as small as any neighbour.
    with_min_size = frames.with_group_aggregates(
        with_counts, ["centre"], smallest=F.min("n_shingles")
    )
    may_match = config.links(
        F.col("n_outward"), F.col("n_shingles") + F.greatest("smallest", "n_outward")
    )
    candidates = frames.materialize(
        with_min_size.filter(may_match).select(
            "centre", "doc_id", "component", "n_shingles"
        ),
        "hopefuls",
    )
    tiles = _assign_tiles(candidates, config.block_shingles).join(
        unresolved_docs.select("doc_id", "text"), "doc_id"
    )
    by_tile = tiles.groupBy("centre", "low_block", "high_block")
    return by_tile.applyInArrow(
        lambda tile: _merge_tile_components(tile, config), "component long, root long"
    )


def _count_cross_component_shingles(
    docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Count each document's shingles (``n_shingles``) and those also found in another component (``n_outward``)."""

    def hash_shingles(texts: pa.Array) -> pa.Array:
        sets = ShingleSets(texts, config.shingle_words)
        return arrays.to_list_array(sets.hashes.view(np.int64), sets.offsets)

    shingled = docs.select(
        "doc_id",
        "component",
        frames.map_texts(hash_shingles, "array<long>").alias("shingles"),
    )
    exploded = shingled.selectExpr(
        "doc_id",
        "component",
        "size(shingles) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    return (
        _filter_cross_component(exploded, "shingle")
        .groupBy("doc_id", "n_shingles")
        .agg(F.count("*").alias("n_outward"))
    )


def _assign_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each neighbourhood into blocks and replicate members to the block pairs (tiles) to be compared.

    Members of the centre's component need no comparison with each other, however many there are. Their blocks are
    numbered from 0 upwards, and all other blocks from -1 downwards.
    """
    in_centre_component = F.col("component") == F.col("centre")

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("n_shingles")).otherwise(0)) / block_shingles
        )

    with_counts = _filter_cross_component(
        members,
        "centre",
        n_inside=count_blocks(in_centre_component),
        n_outside=count_blocks(~in_centre_component),
    )
    id_hash = F.xxhash64("doc_id")
    block = F.when(in_centre_component, F.pmod(id_hash, "n_inside")).otherwise(
        -1 - F.pmod(id_hash, "n_outside")
    )
    paired_blocks = F.sequence(
        -F.col("n_outside"),
        F.when(in_centre_component, 0).otherwise(F.col("n_inside")) - 1,
    )
    replicated = with_counts.select(
        "centre",
        "doc_id",
        "component",
        block.alias("block"),
        F.explode(paired_blocks).alias("other"),
    )
    return replicated.withColumns(
        {
            "low_block": F.least("block", "other"),
            "high_block": F.greatest("block", "other"),
        }
    )


def _merge_tile_components(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Compare each member of the low block with the whole tile, and return only the components whose root changes."""
    sets = ShingleSets(tile["text"].combine_chunks(), config.shingle_words)
    codes = arrays.factorize(sets.hashes)
    postings = sets.owner[np.argsort(codes, kind="stable")]
    offsets = arrays.lengths_to_offsets(np.bincount(codes))
    components = tile["component"].to_numpy()
    roots = components.copy()
    for doc_idx in np.flatnonzero(
        tile["block"].to_numpy() == tile["low_block"].to_numpy()
    ):
        doc_codes = codes[sets.offsets[doc_idx] : sets.offsets[doc_idx + 1]]
        matching_docs = postings[
            arrays.concat_ranges(
                offsets[doc_codes], offsets[doc_codes + 1] - offsets[doc_codes]
            )
        ]
        intersections = np.bincount(matching_docs, minlength=len(tile))
        roots_to_merge = np.unique(
            roots[config.links(intersections, sets.sizes + sets.sizes[doc_idx])]
        )
        if len(roots_to_merge) > 1:
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge[0]
    return pa.table({"component": components, "root": roots}).filter(
        roots != components
    )
