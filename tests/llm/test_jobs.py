"""Test the LLM jobs and the corpus pipeline on the smallest sample dataset."""

import hashlib
import zlib
from contextlib import ExitStack
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm import jobs, jobs_sql
from forecourt.llm.frames import SHUFFLE_CLEANUP_SETTING, freeing_shuffles
from forecourt.llm.vocabularies import resolve_tokenizer_path
from forecourt.sources.scratch import stage
from tests.llm.support import (
    documents,
    to_sorted_tuples,
    make_edge_case_documents,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(data_root, tmp_path_factory):
    """Return a directory containing the sample tables plus edge-case rows.

    The extra rows cover missing text, a missing language, and duplicate and null embeddings.
    """
    folder = tmp_path_factory.mktemp("corpus")
    for name in ("documents", "labels", "embeddings"):
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        extra_rows = {
            "documents": [{"doc_id": 900}, {"doc_id": 901, "text": "", "lang": "en"}],
            "embeddings": [table.to_pylist()[7] | {"vec_id": 900}, {"vec_id": 901}],
        }.get(name, [])
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows, table.schema)]
        )
        pq.write_table(extended, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def sample(folder):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def texts(sample):
    return {doc_id: row["text"] or "" for doc_id, row in sample.items()}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repeated_line_report, jobs_sql.REPEATED_LINES_SQL),
        (jobs.text_near_duplicates, jobs_sql.SHINGLE_GROUPS_SQL),
        (jobs.language_model_scores, jobs_sql.UNIGRAM_SCORES_SQL),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, folder, job, sql):
    conn = duckdb.connect()
    conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    conn.create_function("crc32", lambda text: zlib.crc32(text.encode()), [str], int)
    expected = conn.sql(sql)
    actual = sorted(job(spark, folder).select(expected.columns).collect())
    assert list(map(tuple, actual)) == list(
        map(pytest.approx, sorted(expected.fetchall()))
    )


def test_token_counts(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.COUNTING_TOKENIZER))
    counts = {doc_id: len(tokenizer.encode(text).ids) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 512)
        for doc_id, n in counts.items()
    ]
    assert to_sorted_tuples(
        jobs.token_counts(spark, folder).collect()
    ) == to_sorted_tuples(expected)


def test_sentence_piece_digests(spark, folder, texts):
    tokenizer = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL)
    )
    expected = [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids)),
        )
        for doc_id, ids in zip(texts, tokenizer.encode(list(texts.values())))
    ]
    assert to_sorted_tuples(
        jobs.sentence_piece_digests(spark, folder).collect()
    ) == to_sorted_tuples(expected)


def test_byte_pair_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    ]
    assert to_sorted_tuples(
        jobs.byte_pair_digests(spark, folder).collect()
    ) == to_sorted_tuples(expected)


def test_whitened_embeddings_have_identity_covariance(spark, folder):
    whitened = dict(jobs.whitened_embeddings(spark, folder).collect())
    assert (whitened.pop(900), whitened.pop(901)) == (pytest.approx(whitened[7]), None)
    covariance = np.cov(np.array(list(whitened.values())).T, bias=True)
    assert covariance == pytest.approx(np.eye(16), abs=1e-10)


def test_collapsed_texts_drop_words_only_from_repeated_runs(spark, folder, texts):
    rows = jobs.collapsed_texts(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.collapsed == " ".join(split_words(texts[row.doc_id]))) == (
            not row.runs
        )


def test_packing_layout(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.PACKING_TOKENIZER))
    ids = {
        doc_id: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for doc_id, text in texts.items()
    }
    chunks = jobs.packing_layout(spark, folder).collect()
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum, total_tokens, _, _ in chunks:
        assert (checksum, total_tokens) == (
            zlib.crc32(ids[doc_id][start : start + length]),
            len(ids[doc_id]),
        )


def test_shard_assignments(spark, folder, texts):
    rows = jobs.shard_assignments(spark, folder).collect()
    assert sorted(40 * row.slot + row.shard for row in rows) == list(range(len(texts)))
    for doc_id, size, checksum, strategy, _, _, grown_shard in rows:
        payload = texts[doc_id].encode()
        assert (size, checksum, strategy, grown_shard) == (
            len(payload) + 16,
            zlib.crc32(payload),
            "rows",
            None,
        )


def test_embedding_near_duplicates(spark, folder):
    duplicates_df = jobs.embedding_near_duplicates(spark, folder).where(
        "n_links > 0 OR NOT kept"
    )
    assert sorted(duplicates_df.collect()) == [(7, 1, 7, True), (900, 1, 7, False)]


def test_language_predictions_do_not_leak_held_out_labels(spark, tmp_path, sample):
    held_out_ids = {
        doc_id for doc_id in sample if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    rows = [
        row | {"lang": "leak"} if doc_id in held_out_ids else row
        for doc_id, row in sample.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")
    predictions = (
        jobs.language_predictions(spark, str(tmp_path)).where("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == held_out_ids
    assert (
        np.mean([row.lang_pred == sample[row.doc_id]["lang"] for row in predictions])
        > 0.9
    )


def test_quality_verdicts_match_labels(spark, folder):
    labels_df = jobs.read_table(spark, folder, "labels")
    rows = jobs.quality_verdicts(spark, folder).join(labels_df, "doc_id").collect()
    assert all(row.kept == (row.quality == 1 and not row.base_failed) for row in rows)


def test_each_stage_removes_expected_documents(spark, folder, sample):
    labels = pq.read_table(f"{folder}/labels.parquet").to_pylist()
    high_quality_docs = [
        sample[label["doc_id"]] for label in labels if label["quality"]
    ]
    source_doc = max(
        (row for row in high_quality_docs if row["lang"] == "en"),
        key=lambda row: row["n_chars"],
    )
    # Reverse an existing document's words to get new text, then derive the test cases from it.
    words = source_doc["text"].split()[::-1]
    body = " ".join(words[:300])
    footer = " ".join(words[300:380])
    injected_texts = {
        1000: f"{body}\n{footer}",
        1001: "这是 一段 中文 " * 40,
        1002: body.replace(" ", "### "),
        1003: " ".join(words[380:500]) + f"\n{footer}",
        1004: f"{body} and {footer}",
        1005: f"{body}\n{footer}",
        1006: f"{body}\n{' '.join(words[500:510])}",
    }
    rows = [tuple(row.values()) for row in sample.values()]
    rows += [
        (doc_id, text, None, None, None)
        for doc_id, text in [*injected_texts.items(), *make_edge_case_documents()]
    ]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    rows_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        result = stage(transform(spark, docs_df, folder))
        assert result.dtypes == docs_df.dtypes
        docs_df, rows_by_stage[name] = result, {
            row.doc_id: row for row in result.collect()
        }
    assert {
        name: set(injected_texts) - set(rows) for name, rows in rows_by_stage.items()
    } == {
        "language_id": {1001},
        "quality_rules": {1001, 1002},
        "line_dedup": {1001, 1002, 1005, 1006},
        "near_duplicates": {1001, 1002, 1004, 1005, 1006},
    }
    clean_ids = {
        row["doc_id"] for row in high_quality_docs if len(row["text"].split()) >= 50
    }
    assert clean_ids <= set(rows_by_stage["quality_rules"])
    trimmed_row = rows_by_stage["line_dedup"][1003]
    assert (trimmed_row.text, trimmed_row.n_chars) == (
        " ".join(words[380:500]),
        len(trimmed_row.text),
    )
    packed_df = corpus_pipeline.pack_sequences(spark, docs_df, folder)
    assert {row.doc_id for row in packed_df.collect()} == set(
        rows_by_stage["near_duplicates"]
    )


def test_line_dedup_stage_keeps_edge_case_rows_with_no_dropped_lines(spark, folder):
    rows = [
        (1, None),
        (2, ""),
        (3, "a repeated row"),
        (3, "a repeated row"),
        (4, "A repeated row"),
    ]
    deduplicated_df = corpus_pipeline.remove_repeated_lines(
        spark, documents(spark, rows), folder
    )
    assert to_sorted_tuples(deduplicated_df.select("doc_id", "text").collect()) == [
        (1, ""),
        *rows[1:4],
    ]


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    for file in Path(folder).iterdir():
        pq.write_table(pq.read_table(file).slice(0, 0), tmp_path / file.name)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    with ExitStack() as first_context:
        first_context.enter_context(freeing_shuffles(spark))
        with freeing_shuffles(spark):
            first_context.close()
            assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_SETTING) == original_value
