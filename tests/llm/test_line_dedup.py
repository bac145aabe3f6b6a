import random
from collections import defaultdict

import pytest

from forecourt.llm.line_dedup import drop_repeated_lines
from tests.llm.support import (
    ascii_lower,
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    get_physical_plan,
)


def brute_force_line_dedup(rows, min_documents):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in map(normalize, (text or "").split("\n")):
            if len(line) >= 10 and doc_id is not None:
                doc_ids_by_line[line].add(doc_id)
    for doc_id, text in rows:
        lines = [
            (line, doc_ids_by_line[normalize(line)])
            for line in (text or "").split("\n")
        ]
        kept_lines = [
            line
            for line, doc_ids in lines
            if len(doc_ids) < min_documents or doc_id == min(doc_ids)
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def run_line_dedup(spark, rows, **options):
    result = drop_repeated_lines(documents(spark, rows), **options)
    assert "Python" not in get_physical_plan(result)
    return to_sorted_tuples(
        result.select("doc_id", "text", "n_lines", "n_dropped").collect()
    )


def test_keeps_repeated_lines_only_in_lowest_doc_id(spark):
    rows = [
        (2, "\tall RIGHTS reserved\r\nshort\nÆbler og pærer\nmine alone here"),
        (1, "All rights reserved\nshort\næbler og pærer\nAll rights reserved\n"),
        (3, "all rights reserved"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, rows[1][1], 5, 0),
        (2, "short\nÆbler og pærer\nmine alone here", 4, 1),
        (3, "", 1, 1),
    ]


@pytest.mark.parametrize("min_documents", [2, 12])
def test_handles_edge_case_rows_and_hot_key_without_broadcast(
    spark, no_broadcast, min_documents
):
    rng = random.Random(0)
    lines = [
        "",
        "😀" * 9,
        "😀" * 10,
        " a hot footer",
        *(f"Line É no. {n}" for n in range(60)),
    ]
    lines += [" A hot footer\x0b", "a HOT footer"] * 15
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=5)))
        for doc_id in [*range(200), None, 7]
    ]
    rows += make_edge_case_documents()
    expected = to_sorted_tuples(brute_force_line_dedup(rows, min_documents))
    assert run_line_dedup(spark, rows, min_documents=min_documents) == expected


def test_handles_empty_input(spark):
    assert run_line_dedup(spark, []) == []
