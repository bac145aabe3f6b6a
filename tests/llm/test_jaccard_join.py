import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm.components import find_connected_components
from forecourt.llm.frames import materialize_narrow
from forecourt.llm.frequency_sketch import PAGE_CELLS, PAGES, FrequencySketch
from forecourt.llm.jaccard_join import deduplicate_by_group, find_near_duplicate_groups
from forecourt.llm.shingle_sets import Shingler, bitmap_signatures, rarest_shingles
from forecourt.sources.scratch import create_local_df
from tests.llm.support import (
    ascii_lower,
    documents,
    perturb_text,
    to_sorted_tuples,
    make_edge_case_documents,
    generate_text,
    label_connected_components,
    split_words,
)
from tests.support.tables import session_settings


def shingles(text):
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    }


def brute_force_jaccard_join(rows, percent=80):
    doc_ids = [doc_id for doc_id, _ in rows]
    shingle_sets = [shingles(text) for _, text in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * (len(left) + len(right) - overlap)
    ]
    return to_sorted_tuples(
        zip(doc_ids, map(len, shingle_sets), label_connected_components(doc_ids, edges))
    )


def corpus():
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(20, 150)) for _ in range(40)]
    texts += [perturb_text(rng, text, rng.randint(0, 4)) for text in texts * 2]
    # Add a large cluster near the similarity threshold, a chain of overlapping texts,
    # and duplicates that differ only in case and whitespace.
    base_text = generate_text(rng, 75)
    numbered_words = [f"w{n}" for n in range(400)]
    texts += [perturb_text(rng, base_text, rng.randint(1, 2)) for _ in range(120)]
    texts += [
        " ".join(numbered_words[start : start + 100]) for start in range(0, 300, 10)
    ]
    texts += ["Few words", "few\tWORDS\n", "few words more", "Æ", "æ", *[texts[0]] * 30]
    # Add pairs with Jaccard similarity of exactly 0.8 and just below, in different size buckets.
    for prefix, shorter_size in {"at": 60, "below": 59}.items():
        texts += [
            " ".join(f"{prefix}{n}" for n in range(size)) for size in (shorter_size, 74)
        ]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents(), (None, texts[5])]


def test_bitmap_signatures_never_underestimate_overlap():
    texts = [text for _, text in corpus()[:80]]
    signatures = bitmap_signatures(Shingler(5).sets(pa.array(texts)))
    for (left, left_bits), (right, right_bits) in combinations(
        zip(map(shingles, texts), signatures), 2
    ):
        assert np.bitwise_count(left_bits ^ right_bits).sum() <= len(left ^ right)


def test_frequency_sketch_counts_across_partitions(spark):
    hashes_df = spark.range(0, 64, 1, 3).selectExpr(
        "array(-1L, shiftleft(id div 2, 40))"
    )
    levels = FrequencySketch.of(hashes_df).levels_of(np.array([-1, 5 << 40, 99 << 40]))
    assert levels.tolist() == [7 * 6, 7, 0]


def test_prefix_filter_keeps_similar_pairs_with_inaccurate_sketch():
    texts = [text for _, text in corpus()[:200]]
    random_sketch = FrequencySketch(
        np.random.default_rng(0).integers(4, size=PAGES * PAGE_CELLS, dtype="u1")
    )
    prefixes = rarest_shingles(
        random_sketch, 80, Shingler(5).sets(pa.array(texts)).to_lists()
    )["rarest"]
    sets_with_prefixes = zip(map(shingles, texts), map(set, prefixes.to_pylist()))
    for (left, left_prefix), (right, right_prefix) in combinations(
        sets_with_prefixes, 2
    ):
        assert len(left_prefix) <= len(left) // 5 + 1
        assert left_prefix & right_prefix or 100 * len(left & right) < 80 * len(
            left | right
        )


@pytest.mark.parametrize("percent", [50, 80])
def test_groups_match_brute_force(spark, percent):
    groups_df = find_near_duplicate_groups(documents(spark, corpus()), percent)
    assert to_sorted_tuples(groups_df.collect()) == brute_force_jaccard_join(
        corpus(), percent
    )


def test_groups_match_brute_force_with_small_blocks(spark, no_broadcast):
    groups_df = find_near_duplicate_groups(
        documents(spark, corpus()), block_shingles=700
    )
    assert to_sorted_tuples(groups_df.collect()) == brute_force_jaccard_join(corpus())


def test_materialize_narrow_writes_one_file_per_core_regardless_of_shuffle_partitions(
    spark,
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        materialized_df = materialize_narrow(spark.range(1000).repartition(50, "id"))
    assert len(materialized_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert sorted(row.id for row in materialized_df.collect()) == list(range(1000))


def test_deduplicate_keeps_one_document_per_group(spark):
    rows = [
        (3, "a b"),
        (1, "A b"),
        (1, "A b"),
        (2, "c"),
        (4, None),
        (5, None),
        (None, "d"),
    ]
    df = documents(spark, rows)
    deduplicated_df = deduplicate_by_group(df, find_near_duplicate_groups(df))
    assert deduplicated_df.columns == df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(rows[2:])


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_on_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(150), 150)
    edges = [*zip(path, path[1:]), *((299, n) for n in range(200, 299)), (7, 7)]
    edges += [(300, n) for n in range(301, 400)]
    expected = label_connected_components(range(400), edges)
    roots_df = find_connected_components(
        create_local_df(spark, edges, "node long, other long")
    )
    assert sorted(roots_df.collect()) == [
        (n, root) for n, root in enumerate(expected) if n != root
    ]
