"""Near-duplicate document detection, using an exact Jaccard self-join on word shingles.

Sets of similar size are compared within tiles, where bitmap signatures prune most pairs before
sorted arrays are intersected. Partitioning by size alone would let tiles grow with the corpus, so
three lossless steps run first:

1. Prefiltering: skip documents with too many corpus-unique shingles to match any other document.
2. Exact deduplication: keep one representative of the documents with identical sets.
3. Prefix filtering: similar sets share one of their rarest shingles, so use these to assign tiles.
"""

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.llm.components import (
    find_connected_components,
    with_component_ids,
    with_roots,
)
from forecourt.llm.frames import (
    build_narrow_lookup,
    materialize,
    materialize_narrow,
    sanitize_text,
    with_struct_fields,
)
from forecourt.llm.frequency_sketch import FrequencySketch
from forecourt.llm.shingle_sets import Shingler, link_tile, rarest_shingles
from forecourt.llm.workers import make_block_udf
from forecourt.operators.joins import LookupTable
from forecourt.operators.partitioning import get_shuffle_partitions

# Fixed cost per set, in shingles, when sizing blocks. This bounds the number of sets per block.
SET_OVERHEAD = 200

# For small workloads, blocks shrink by up to this factor to balance the load across tasks.
BLOCK_SHRINK_FACTOR = 32

# Number of anchors sampled by hash from an oversized tile, in addition to its first set.
NUM_SAMPLED_ANCHORS = 8

# Mask for the bits of a shingle hash that are replaced by the size band in a posting key.
BAND_BITS = 0b111111


def find_near_duplicate_groups(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 5,
    block_shingles: int = 1_000_000,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near-duplicate documents, returning the key, ``n_shingles`` and ``component_id``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked
    when their shingle sets have a Jaccard similarity of at least ``percent``. There are no false
    negatives; shingles are identified by a 64-bit hash. A task compares about two blocks of
    ``block_shingles`` shingles at a time, regardless of group size.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null or blank text has no
    shingles and is never linked. Every input row produces one output row, even with a duplicate or
    null key. ``component_id`` is the smallest non-null key in the connected component. Very long
    texts are hashed in windows but compared in full. Empty input produces empty output, and other
    columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("the similarity must be above 0 and at most 100 percent")
    df = documents.select(
        F.col(quoted(key)).alias("key"), sanitize_text(text).alias("text")
    )
    shingler = Shingler(shingle_words)
    prefiltered = materialize_narrow(_prefilter_candidates(df, shingler, percent))
    sets = materialize(
        _build_shingle_sets(df, prefiltered.where("size IS NULL"), shingler)
    )

    digest_groups = sets.where("size > 0").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("row").alias("node"), F.count("*").alias("copies")
    )
    sets_with_node = build_narrow_lookup(digest_groups.where("copies > 1")).join_to(
        sets, ["digest"]
    )
    sets_with_node = sets_with_node.withColumn("node", F.coalesce("node", "row"))
    distinct_sets = sets_with_node.where("node = row AND size > 0").select(
        "node", "size", "shingles"
    )

    roots = _link_similar_sets(
        distinct_sets, _assign_tiles(distinct_sets, percent), percent, block_shingles
    )
    grouped = with_component_ids(
        sets_with_node.select("key", "size", "node"), roots
    ).drop("node")
    singletons = prefiltered.where("size IS NOT NULL").withColumn(
        "component_id", F.col("key")
    )
    return grouped.unionByName(singletons).toDF(key, "n_shingles", "component_id")


def deduplicate_by_group(
    documents: DataFrame, groups: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Keep the representative of each group: the document whose key is its ``component_id``.

    ``groups`` is the output of ``find_near_duplicate_groups``. Rows with the same key, including a
    null key, count as one document. They are kept if any of them is a group's representative, and
    identical rows among them are deduplicated.
    """
    join_key = F.struct(F.col(quoted(key)).alias("key")).alias("identity")
    is_representative = F.col(quoted(key)).eqNullSafe(F.col("component_id"))
    key_stats = groups.groupBy(join_key).agg(
        F.bool_or(is_representative).alias("stays"), F.count("*").alias("rows")
    )
    flagged_keys = LookupTable.of(key_stats.where("NOT stays OR rows > 1"))
    duplicate_keys = flagged_keys.subset(lambda df: df.where("stays"))
    keyed_df = documents.select(F.struct("*").alias("row"), join_key)
    result_df = flagged_keys.join_to(keyed_df, ["identity"], "left_anti")
    if not duplicate_keys.rows.isEmpty():
        duplicates_df = duplicate_keys.join_to(keyed_df, ["identity"], "left_semi")
        duplicates_df = duplicates_df.withColumn("content", F.md5(F.to_json("row")))
        result_df = result_df.unionByName(
            duplicates_df.dropDuplicates(["content"]).drop("content")
        )
    return result_df.select("row.*")


def _min_overlap(percent: int) -> Column:
    """Return the minimum number of shingles that a set of this ``size`` shares with any match."""
    return F.expr(f"({percent} * size + 99) div 100")


def _prefilter_candidates(df: DataFrame, shingler: Shingler, percent: int) -> DataFrame:
    """Return each key with its set ``size`` if it provably has no match, and null otherwise.

    Only a slice of the hash space is counted, just enough to rule out texts whose shingles are
    mostly unique. All other texts remain candidates for the full comparison.
    """
    slice_fn = functools.partial(shingler.slice, percent=min(100, 100 - percent + 12))
    slice_udf = make_block_udf(
        df.sparkSession, slice_fn, "size long, shingles array<long>"
    )
    unique_shingles = (
        with_struct_fields(df, slice_udf(F.col("text")))
        .select("key", "size", F.explode_outer("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.count("shingle").alias("n"),
            F.min("key").alias("key"),
            F.min("size").alias("size"),
        )
        .where("n = 1")
        .select("key", "size")
    )
    # Rows with a null size represent documents; the others each represent one unique shingle.
    combined = unique_shingles.unionByName(df.select("key"), allowMissingColumns=True)
    key_stats = combined.groupBy("key").agg(
        F.count_if(F.isnull("size")).alias("rows"),
        F.count("size").alias("own"),
        F.min("size").alias("size"),
    )
    is_singleton = (F.col("rows") == 1) & (
        F.col("size") - F.col("own") < _min_overlap(percent)
    )
    return key_stats.select("key", F.when(is_singleton, F.col("size")).alias("size"))


def _build_shingle_sets(
    df: DataFrame, keys: DataFrame, shingler: Shingler
) -> DataFrame:
    """Build a shingle set with a unique ``row`` ID for each row that matches ``keys`` (null-safe)."""
    join_key = F.struct("key").alias("identity")
    key_lookup = LookupTable.of_stored(keys.select(join_key))
    candidates = key_lookup.join_to(df.select("*", join_key), ["identity"], "left_semi")
    schema = "size long, shingles array<long>, digest binary"
    shingle_udf = make_block_udf(df.sparkSession, shingler.whole, schema)
    sets = with_struct_fields(candidates, shingle_udf(F.col("text"))).drop(
        "identity", "text"
    )
    return sets.withColumn("row", F.monotonically_increasing_id())


def _assign_tiles(sets: DataFrame, percent: int) -> DataFrame:
    """Return rows (``tile``, ``node``, ``size``) such that any two similar sets share a tile.

    Each set's prefix (its rarest shingles) is selected within its row, using a frequency sketch.
    The set is indexed only under these shingles, in its own size band and in the lower bands that
    could contain a match. Posting lists with the same band and first set are merged into one tile,
    so a group spans a few tiles rather than hundreds. A single aggregation finds the first and last
    set of each posting list, which fully covers most lists. Only those with three or more sets need
    to be joined back to the postings.
    """
    prefix_fn = functools.partial(
        rarest_shingles, FrequencySketch.of(sets.select("shingles")), percent
    )
    prefix_col = make_block_udf(sets.sparkSession, prefix_fn, "rarest array<long>")(
        F.col("shingles")
    )
    prefixes = materialize(
        sets.select("node", "size", prefix_col["rarest"].alias("rarest"))
    )
    bands = F.sequence(F.length(F.bin(_min_overlap(percent))), F.length(F.bin("size")))
    postings = (
        prefixes.withColumn("band", F.explode(bands))
        .withColumn("shingle", F.explode("rarest"))
        .selectExpr(f"(shingle & ~{BAND_BITS}) | band AS posting", "node")
    )
    posting_stats = postings.groupBy("posting").agg(
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        F.count("*").alias("sets"),
    )
    tile_id = F.expr(f"xxhash64(first, posting & {BAND_BITS})")
    shared_postings = materialize_narrow(
        posting_stats.where("sets > 1").withColumn("tile", tile_id)
    )
    long_postings = LookupTable.of_stored(
        shared_postings.where("sets > 2").select("posting", "tile")
    )
    members = shared_postings.select(
        "tile", F.explode(F.array("first", "last")).alias("node")
    ).union(
        _prefiltered_join(long_postings, postings, "posting").select("tile", "node")
    )
    return materialize_narrow(
        members.distinct().join(prefixes.select("node", "size"), "node")
    )


def _prefiltered_join(lookup: LookupTable, facts: DataFrame, key: str) -> DataFrame:
    """Inner join ``facts`` to ``lookup``, shuffling at most the fact rows likely to match."""
    return lookup.join_to(
        facts if lookup.is_small else lookup.narrow(facts, [key]), [key], "inner"
    )


def _link_similar_sets(
    sets: DataFrame, members: DataFrame, percent: int, block_shingles: int
) -> DataFrame:
    """Link similar sets and return their connected component roots.

    A tile that is too large for one task, or exceeds a task's share of the work, is split into
    blocks. A few of its sets are replicated to every block as anchors, which connects most of a
    large group in linear time. Only the outliers, the sets outside the tile's largest component,
    then need to be compared with every block.
    """
    total_weight = members.agg(F.sum(F.col("size") + SET_OVERHEAD)).first()[0] or 0
    target_weight = max(
        total_weight / get_shuffle_partitions(members),
        block_shingles / BLOCK_SHRINK_FACTOR,
    )
    block_shingles = min(block_shingles, target_weight)

    def find_links(assignments: DataFrame) -> DataFrame:
        tasks = LookupTable.of(
            assignments.select(F.xxhash64("tile", "part").alias("task"), "node", "root")
        )
        return (
            _prefiltered_join(tasks, sets, "node")
            .groupBy("task")
            .applyInArrow(
                lambda tile: link_tile(tile, percent), "node long, other long"
            )
        )

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.col("size") + SET_OVERHEAD).otherwise(0)
        return F.ceil(F.sum(weight) / block_shingles)

    def assign_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("tile", "node"), F.col(count_col))

    sampled_anchors = (
        F.min_by("node", F.xxhash64("node", F.lit(seed)))
        for seed in range(NUM_SAMPLED_ANCHORS)
    )
    tile_stats = members.groupBy("tile").agg(
        count_blocks(F.lit(True)).alias("blocks"),
        F.array(F.min("node"), *sampled_anchors).alias("anchors"),
    )
    skewed_tiles = build_narrow_lookup(tile_stats.where("blocks > 1"))
    is_anchor = F.array_contains("anchors", F.col("node"))
    parts = F.when(is_anchor, F.expr("sequence(0, blocks - 1)")).otherwise(
        F.array(assign_block("blocks"))
    )
    partitioned = skewed_tiles.join_to(members, ["tile"]).withColumn(
        "part", F.explode(parts)
    )
    roots = find_connected_components(
        find_links(partitioned.withColumn("root", F.col("node")))
    )
    if skewed_tiles.is_empty:
        return roots

    skewed_df = materialize(
        with_roots(skewed_tiles.join_to(members, ["tile"], "left_semi"), roots)
    )
    component_sizes = skewed_df.groupBy("tile", "root").count()
    largest_components = component_sizes.groupBy("tile").agg(
        F.max(F.struct("count", "root"))["root"].alias("core")
    )
    skewed_df = build_narrow_lookup(largest_components).join_to(
        skewed_df, ["tile"], "inner"
    )
    is_outlier = F.col("root") != F.col("core")
    block_counts = skewed_df.groupBy("tile").agg(
        count_blocks(is_outlier).alias("strays"),
        count_blocks(~is_outlier).alias("cores"),
    )
    tiles_with_outliers = build_narrow_lookup(block_counts.where("strays > 0"))
    if tiles_with_outliers.is_empty:
        return roots
    skewed_df = tiles_with_outliers.join_to(skewed_df, ["tile"], "inner")
    block_id = F.when(is_outlier, assign_block("strays")).otherwise(
        F.col("strays") + assign_block("cores")
    )
    num_partners = F.col("strays") + F.when(is_outlier, F.col("cores")).otherwise(0)
    paired = skewed_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    block_pair_id = F.shiftleft(F.least(block_id, "partner"), 32) + F.greatest(
        block_id, "partner"
    )
    return find_connected_components(
        find_links(paired.withColumn("part", block_pair_id)).union(roots)
    )
