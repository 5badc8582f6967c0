"""Tests for the jobs and pipeline on sample data, empty tables and executors without firmatlas."""

import hashlib
import subprocess
import sys
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from firmatlas.llm import (
    bpe,
    embeddings,
    fingerprints,
    jobs,
    licenses,
    lines,
    linking,
    minhash,
    mixing,
    quality,
    suffix_tree,
    toxicity,
)
from firmatlas.workspace import materialize
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.llm.test_lines import expected_rows as expected_lines
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    losing_shuffle_output,
    read_parquet_rows,
)

TABLES = ("documents", "labels", "embeddings")


def write_corpus(output_dir: Path, schema_dir: str, **tables: list[dict]) -> str:
    for name in TABLES:
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet")
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    ("job", "column", "folds", "fold", "least_accuracy"),
    [
        (jobs.toxicity_scores, "toxic", 5, 0, 0.96),
        (jobs.quality_scores, "quality", 4, 2, 0.98),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, job, column, folds, fold, least_accuracy
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    true_labels = {
        row["doc_id"]: row[column] for row in read_parquet_rows(medium_dir, "labels")
    }
    # Deliberately flip every held-out label to expose leakage into training.
    corrupted_labels = [
        {"doc_id": doc_id, column: label ^ is_held_out(doc_id)}
        for doc_id, label in true_labels.items()
    ]
    docs = [
        row
        for row in read_parquet_rows(medium_dir, "documents")
        if row["doc_id"] in true_labels
    ]
    source_dir = write_corpus(
        tmp_path, medium_dir, documents=docs, labels=corrupted_labels
    )
    rows = job(spark, source_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(doc_id, is_held_out(doc_id)) for doc_id in true_labels],
    )
    outcomes = Counter(
        row.predicted == true_labels[row.doc_id] for row in rows if row.held_out
    )
    assert outcomes[True] >= least_accuracy * outcomes.total()


def test_line_digests_match_reference_sql(spark, small_dir):
    sql = jobs.LINE_DIGESTS.replace(
        "FROM documents", f"FROM '{small_dir}/documents.parquet'"
    )
    assert_matches_sql(jobs.line_digests(spark, small_dir), sql, small_dir)


def test_token_digests_hash_token_ids_and_full_text(spark, tiny_dir, tmp_path):
    docs = [{"doc_id": 1, "text": "Hello world"}, {"doc_id": 2}]
    result_df = jobs.token_digests(
        spark, write_corpus(tmp_path, tiny_dir, documents=docs)
    )
    ids_digest, text_digest, empty_digest = (
        hashlib.sha256(b).hexdigest() for b in (b"15496 995", b"Hello world", b"")
    )
    assert_same_rows(
        result_df, [(1, 2, ids_digest, text_digest), (2, 0, empty_digest, empty_digest)]
    )


def test_each_pipeline_stage_produces_expected_output(spark, small_dir, tmp_path):
    edge_case_docs = [
        {"doc_id": doc_id and 5000 + doc_id % 99, "text": text}
        for doc_id, text in EDGE_CASE_ROWS
    ]
    label_rows = read_parquet_rows(small_dir, "labels")
    doc_rows = read_parquet_rows(small_dir, "documents") + edge_case_docs
    source_dir = write_corpus(
        tmp_path, small_dir, documents=doc_rows, labels=label_rows
    )
    docs_df = jobs.read_documents(spark, source_dir)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == jobs.read_documents(spark, source_dir).dtypes
        docs_df = materialize(
            stage(
                spark, docs_df.selectExpr("*", "'x' AS topic", "1 AS kept"), source_dir
            )
        )
        stage_outputs.append(docs_df.collect())
    non_toxic, line_filtered, deduplicated, sampled, encoded = stage_outputs

    non_toxic_ids = {row.doc_id for row in non_toxic}
    assert sum(
        (row["doc_id"] in non_toxic_ids) != row["toxic"] for row in label_rows
    ) >= 0.98 * len(label_rows)
    text_rows = [row[:2] for row in non_toxic]
    reference_rows = expected_lines(text_rows, text_rows, least_docs=10)
    expected = [
        (doc_id, text)
        for doc_id, text, _, num_dropped in reference_rows
        if text.strip() or not num_dropped
    ]
    assert_same_rows([row[:2] for row in line_filtered], expected)
    assert all(row.n_chars == len(row.text) for row in line_filtered)
    assert set(sampled) < set(deduplicated) < set(line_filtered)
    text_counts = Counter(
        row.text for row in deduplicated if row.text.strip() and row.doc_id is not None
    )
    assert max(text_counts.values()) == 1
    digests = [
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in sampled
    ]
    assert_same_rows([(row.doc_id, row.decoded_sha256) for row in encoded], digests)


def test_pipeline_is_deterministic_when_shuffle_output_is_lost(spark, tiny_dir):
    expected = corpus_pipeline.run(spark, tiny_dir).collect()
    with losing_shuffle_output(spark):
        actual = corpus_pipeline.run(spark, tiny_dir).collect()
    assert expected and sorted(actual) == sorted(expected)


def test_empty_tables_produce_empty_results(spark, tiny_dir, tmp_path):
    source_dir = write_corpus(tmp_path, tiny_dir)
    all_jobs = [
        corpus_pipeline.run,
        jobs.near_duplicate_documents,
        jobs.edited_copies,
        jobs.near_duplicate_vectors,
        jobs.mixed_sources,
        jobs.toxicity_scores,
        jobs.license_matches,
        jobs.quality_scores,
        jobs.language_model_scores,
        jobs.token_digests,
        jobs.line_digests,
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert not any(pool.map(lambda job: job(spark, source_dir).collect(), all_jobs))


def test_task_functions_unpickle_without_package_installed(tmp_path):
    executor_objects = [
        *(bpe.Vocabulary, bpe._encode_batches, bpe._decode_batches),
        *(embeddings._build_shard, embeddings._search_tile, embeddings._count_links),
        *(
            fingerprints.EditSimilarity,
            fingerprints._compare_batch,
            minhash.ShingleSimilarity,
        ),
        *(linking._verify_pair_batches, linking._find_candidate_pairs),
        *(lines._ShardFilters, lines._update_filter, lines._filter_lines),
        *(
            licenses.TemplateIndex,
            mixing._compute_tokens_and_topic,
            toxicity._train_shard,
        ),
        *(
            quality.QualityModel,
            quality._compute_statistic_vectors,
            quality._bin_leave_one_out_scores,
        ),
        *(
            suffix_tree.SuffixTree,
            suffix_tree._count_keys,
            suffix_tree._next_token_keys,
        ),
    ]
    unpickle_script = "import pickle, sys; sys.modules['firmatlas'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(executor_objects)
    subprocess.run(
        [sys.executable, "-c", unpickle_script], input=pickled, cwd=tmp_path, check=True
    )
