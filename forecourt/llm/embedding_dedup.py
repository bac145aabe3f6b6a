"""Near-duplicate detection for embeddings, using an inverted multi-index."""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import quoted
from forecourt.llm.cell_search import NO_CLIQUE, Router, to_unit_matrix, verify_tile
from forecourt.llm.components import find_connected_components, with_component_ids
from forecourt.llm.frames import (
    build_narrow_lookup,
    materialize,
    materialize_narrow,
    deterministic_uniform,
    with_struct_fields,
)
from forecourt.llm.multi_index import products
from forecourt.llm.workers import make_block_udf
from forecourt.operators.joins import LookupTable

# Target number of vectors per cell, provided the sample is large enough to train the codebooks.
VECTORS_PER_CELL = 256
SAMPLE_PER_CENTROID = 8

# Grouping key for the indexed-side and probe-side groups within a cell.
_TILE_SIDE_COLUMNS = ["cell", "width", "resides", "clique"]


def find_embedding_duplicates(
    embeddings: DataFrame,
    cosine: float = 0.9,
    recall: float = 0.98,
    sample_size: int = 20_000,
    block_size: int = 4096,
    key: str = "vec_id",
    vector: str = "embedding",
    wave_copies: int = 3,
) -> DataFrame:
    """Group near-duplicate vectors, returning the key, ``n_links``, ``component_id`` and ``kept``.

    Each vector is indexed in one cell and probes enough of its nearest cells to reach the given
    ``recall`` at the threshold; recall is higher for more similar pairs. A pair is linked only if
    its cosine similarity, in double precision, is at least ``cosine``. Codebooks and recall are
    fitted on at most ``sample_size`` distinct vectors. A task compares about ``block_size`` probe
    vectors with as many indexed vectors, regardless of cell skew. Cells are searched in sequential
    waves that each shuffle about ``wave_copies`` copies of the vectors, so disk usage does not grow
    with the number of probes. ``wave_copies`` does not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked,
    nor are vectors of different lengths. Every input row produces one output row and counts as a
    vector, even with a duplicate or null key. ``component_id`` is the smallest non-null key in the
    connected component. Empty input produces empty output, and other columns are ignored.
    """
    if not 0 < cosine < 1 or not 0 < recall <= 1:
        raise ValueError(
            "cosine must lie between 0 and 1, and recall above 0 and at most 1"
        )
    if wave_copies < 1:
        raise ValueError("a wave must hold at least one copy of the vectors")
    # Index exact duplicates only once, under their smallest row ID.
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    df = _nullify_invalid_vectors(embeddings, key, vector).withColumn("digest", digest)
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    digest_groups = df.where("vector IS NOT NULL").groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("row").alias("node"), F.count("*").alias("copies")
    )
    df = (
        build_narrow_lookup(digest_groups.where("copies > 1"))
        .join_to(df, ["digest"])
        .drop("digest")
    )
    df = df.withColumn("node", F.coalesce("node", "row")).fillna({"copies": 1})
    distinct_df = df.where("node = row AND vector IS NOT NULL").select(
        "node", "copies", "vector"
    )

    router = _fit_router(distinct_df, cosine, recall, sample_size)
    route_udf = make_block_udf(
        df.sparkSession, router.route, "cells array<int>, clique long"
    )
    routed = materialize(with_struct_fields(distinct_df, route_udf(F.col("vector"))))
    num_waves = math.ceil((router.probes + 1) / wave_copies)
    edges = _search_cells(routed, cosine, block_size, num_waves).unionByName(
        _clique_links(routed)
    )

    members = with_component_ids(
        df.select("key", "node", "copies"), find_connected_components(edges)
    )
    link_counts = build_narrow_lookup(
        edges.groupBy("node").agg(F.sum("links").alias("links"))
    )
    return link_counts.join_to(members, ["node"]).select(
        F.col("key").alias(key),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        "component_id",
        F.col("key").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    duplicates: DataFrame,
    cosine: float = 0.9,
    queries: int = 2000,
    key: str = "vec_id",
    vector: str = "embedding",
) -> float:
    """Estimate the recall of ``find_embedding_duplicates``, or return 1 if there are no true links.

    At most ``queries`` vectors of the most common length are compared with all rows by brute force.
    Keys must be unique.
    """
    valid_df = _nullify_invalid_vectors(embeddings, key, vector).dropna()
    joined_df = valid_df.join(
        duplicates.select(F.col(quoted(key)).alias("key"), "n_links"), "key"
    )
    sample, matrix = _sample_vectors(joined_df, queries, F.xxhash64("key"))
    count_fn = functools.partial(_count_matches, queries=matrix, cosine=cosine)
    matches = make_block_udf(valid_df.sparkSession, count_fn, "matches long")(
        F.col("vector")
    )["matches"]
    comparable_df = valid_df.where(F.size("vector") == matrix.shape[1])
    true_links = (comparable_df.select(F.sum(matches)).first()[0] or 0) - len(matrix)
    return sample["n_links"].to_numpy().sum() / true_links if true_links else 1.0


def _count_matches(
    vectors: pa.Array, queries: np.ndarray, cosine: float
) -> dict[str, object]:
    chunks = products(to_unit_matrix(vectors, queries.shape[1]), queries)
    return {
        "matches": np.concatenate(
            [(cosines >= cosine).sum(axis=1) for _, cosines in chunks]
        )
    }


def _nullify_invalid_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    """Select (``key``, ``vector``), replacing vectors that cannot be normalized with null."""
    values = F.col(quoted(vector))
    is_finite = F.forall(values, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(values, lambda value: value != 0), values
    )
    return embeddings.select(
        F.col(quoted(key)).alias("key"), valid_vector.alias("vector")
    )


def _sample_vectors(
    rows: DataFrame, size: int, sort_key: Column
) -> tuple[pa.Table, np.ndarray]:
    """Return up to ``size`` rows of the most common vector length and their normalized matrix."""
    sample = rows.orderBy(sort_key).limit(size).toArrow()
    widths = sample["vector"].combine_chunks().value_lengths().to_numpy()
    width = np.bincount(widths, minlength=1).argmax()
    sample = sample.filter(widths == width)
    return sample, to_unit_matrix(sample["vector"].combine_chunks(), width)


def _fit_router(
    vectors: DataFrame, cosine: float, recall: float, sample_size: int
) -> Router:
    num_vectors = vectors.count()
    # Prefilter so that each task returns only about twice its share of the sample, not a full one.
    sort_key = deterministic_uniform("vector")
    candidates = vectors.select("vector").where(
        sort_key * num_vectors < 2 * sample_size
    )
    _, sample = _sample_vectors(candidates, sample_size, sort_key)
    num_centroids = (
        min(
            math.isqrt(num_vectors // VECTORS_PER_CELL),
            len(sample) // SAMPLE_PER_CENTROID,
        )
        + 1
    )
    return Router.fit(
        sample if len(sample) else np.eye(2), num_centroids, cosine, recall
    )


def _search_cells(
    routed: DataFrame, cosine: float, block_size: int, num_waves: int
) -> DataFrame:
    """Find links by indexing each vector in its home cell and probing all of its cells.

    Within a cell, the indexed side (``residents``) and the probe side (``visitors``) are split by
    clique and into blocks. Each pair of an indexed block and a probe block forms a tile, unless
    both belong to the same clique. Each wave processes a subset of the cells; its links are
    materialized and its shuffle files are cleaned up before the next wave starts.
    """
    assignments = routed.select(
        "*",
        F.size("vector").alias("width"),
        F.col("cells")[0].alias("home"),
        F.posexplode(F.array_prepend("cells", F.col("cells")[0])).alias("stop", "cell"),
    ).withColumn("resides", F.col("stop") == 0)
    sides = assignments.groupBy(*_TILE_SIDE_COLUMNS).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    # The list is bounded: at most two sides per clique, and the sample size limits the cliques.
    sides_by_cell = sides.groupBy("cell", "width").agg(
        F.collect_list(F.struct("resides", "clique", "blocks")).alias("sides")
    )

    def should_compare(other: Column) -> Column:
        no_shared_clique = (other["clique"] != F.col("clique")) | (
            F.col("clique") == NO_CLIQUE
        )
        return (other["resides"] != F.col("resides")) & no_shared_clique

    plans = sides_by_cell.select("*", F.inline("sides")).select(
        *_TILE_SIDE_COLUMNS,
        "blocks",
        F.filter("sides", should_compare).alias("partners"),
    )
    plans, wave = build_narrow_lookup(plans), F.col("cell") % num_waves
    links = (
        materialize_narrow(_compare(assignments.where(wave == n), plans, cosine))
        for n in range(num_waves)
    )
    return functools.reduce(DataFrame.union, links)


def _compare(stays: DataFrame, plans: LookupTable, cosine: float) -> DataFrame:
    """Partition indexed and probe vectors into their planned tiles and verify candidate pairs."""
    replicated = (
        plans.join_to(stays, _TILE_SIDE_COLUMNS, "inner")
        .withColumn("partner", F.explode("partners"))
        .withColumn(
            "partner_block",
            F.explode(F.sequence(F.lit(0), F.col("partner.blocks") - 1)),
        )
    )
    block_id = F.shiftleft("clique", 32) + F.pmod(F.xxhash64("node"), F.col("blocks"))
    partner_block_id = F.shiftleft("partner.clique", 32) + F.col("partner_block")
    tiles = replicated.select(
        *("cell", "width", "node", "copies", "home", "vector"),
        F.when(F.col("resides"), F.col("cells")).alias("cells"),
        F.when(F.col("resides"), block_id)
        .otherwise(partner_block_id)
        .alias("residents"),
        F.when(F.col("resides"), partner_block_id)
        .otherwise(block_id)
        .alias("visitors"),
    )
    return tiles.groupBy("cell", "width", "residents", "visitors").applyInArrow(
        lambda tile: verify_tile(tile, cosine), "node long, other long, links long"
    )


def _clique_links(routed: DataFrame) -> DataFrame:
    """Link each clique member to the clique's smallest node, counting links to all other members."""
    members = routed.where(F.col("clique") != NO_CLIQUE).select(
        "node", "copies", "clique"
    )
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("size")
    )
    linked = build_narrow_lookup(cliques).join_to(members, ["clique"], "inner")
    return linked.select(
        "node", "other", (F.col("size") - F.col("copies")).alias("links")
    )
