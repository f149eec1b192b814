"""End-to-end tests for the queries and the pipeline on sample, edge-case and empty tables."""

import hashlib
import os
import re
import zlib
from collections import Counter
from functools import partial
from html import unescape
from statistics import fmean

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from strikewise.llm import queries
from strikewise.llm.clustering import KMeans
from strikewise.llm.tables import SCHEMAS
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.llm.test_clustering import reference_k_means
from tests.llm.test_jaccard import brute_force_similar_pairs, components, shingles
from tests.llm.test_manifest import digest, reference_manifest
from tests.llm.test_token_counts import load_reference_token_counter
from tests.support import assert_same_rows, collect_by_key, run_concurrently

QUERIES_WITH_SQL = (
    "substring_dedup",
    "exact_top_k",
    "benchmark_contamination",
    "ngram_jaccard_join",
)
QUERIES_WITH_SQL += ("centroid_clusters", "merkle_manifest")
QUERIES_WITHOUT_SQL = (
    "kd_tree_shards",
    "source_mix",
    "secret_scan",
    "quality_scores",
    "page_main_text",
)
QUERIES_WITHOUT_SQL += ("chat_perspectives", "token_counts")
QUERIES = {
    name: getattr(queries, name) for name in QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL
}


def stored(directory, name):
    return pq.read_table(os.path.join(directory, name)).to_pylist()


def run_sql_definition(name, data_dir, **path_overrides):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = path_overrides.get(table, f"{data_dir}/{table}.parquet")
            connection.read_parquet(path).create_view(table)
        result = connection.sql(queries.get_reference_sql(name))
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("stages")


@pytest.fixture(scope="module")
def ran(spark, medium_data, out):
    jobs = {"pipeline": partial(corpus_pipeline.run, out_dir=str(out)), **QUERIES}
    futures = run_concurrently(
        {name: partial(job, spark, medium_data) for name, job in jobs.items()}
    )
    return lambda name: futures[name].result()


@pytest.fixture(scope="module")
def texts(medium_data):
    return {
        row["doc_id"]: row["text"] for row in stored(medium_data, "documents.parquet")
    }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(ran, medium_data, name):
    assert_same_rows(ran(name), run_sql_definition(name, medium_data))


def test_documents_are_split_into_sixteen_balanced_shards(ran, texts):
    rows = collect_by_key(ran("kd_tree_shards"), "doc_id")
    shard_sizes = Counter()
    for doc_id, text in texts.items():
        row, text_bytes = rows[doc_id], text.encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row["shard"]] += row["size"]
    assert sorted(shard_sizes) == list(range(16)) and max(
        shard_sizes.values()
    ) < 1.1 * fmean(shard_sizes.values())


def test_source_mix_size_matches_corpus_size(ran):
    rows = ran("source_mix")
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row["size"] for row in rows))
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        assert (
            abs(sum(r["taken"] for r in source_rows) - target)
            <= max(r["size"] for r in source_rows) / 2
        )


def test_secret_scan_digest_matches_reference_patterns(ran, texts):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = rf"""(?ia)(?:{keywords})["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 12),
        ("access", "(AKIA[A-Z0-9]+)", 18),
        ("hex", "([0-9a-f]+)", 16),
    ]
    for row in ran("secret_scan"):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, texts[row["doc_id"]])
            if len(match[1]) >= min_length
        )
        expected_spans = [span[2] for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected_spans)
        assert set(expected_spans) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(expected_spans)


def test_held_out_quality_labels_are_predicted(ran, medium_data):
    rows = collect_by_key(ran("quality_scores"), "doc_id")
    labeled_rows = [
        (rows[r["doc_id"]], r["quality"]) for r in stored(medium_data, "labels.parquet")
    ]
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert (
        fmean(
            row["predicted"] == label for row, label in labeled_rows if row["held_out"]
        )
        > 0.97
    )


def test_extracts_article_text_from_pages(ran, medium_data):
    rows = collect_by_key(ran("page_main_text"), "page_id")
    for page in stored(medium_data, "pages.parquet"):
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        assert rows[page["page_id"]]["text"] == "\n".join(filter(None, blocks))


def test_every_non_system_message_is_trained_on_exactly_once(ran, medium_data):
    non_system_messages = [
        m for m in stored(medium_data, "conversations.parquet") if m["role"] != "system"
    ]
    assert sum(len(row["trained_spans"]) for row in ran("chat_perspectives")) == len(
        non_system_messages
    )


def test_clusters_match_reference_k_means(ran, medium_data):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in stored(medium_data, "embeddings.parquet")
    ]
    expected = reference_k_means(rows, KMeans())
    for row in expected:
        row["centroid_sha256"] = digest(",".join(map(str, row.pop("centroid"))))
    assert_same_rows(ran("centroid_clusters"), expected)


def test_token_counts_match_reference_tokenizer(ran, texts):
    count_tokens = load_reference_token_counter("piece_bpe_32k.model")
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_tokens": n,
            "over_limit": n > 4096,
        }
        for doc_id, text in texts.items()
        for n in [count_tokens(text)]
    ]
    assert_same_rows(ran("token_counts"), expected)
    assert any(row["over_limit"] for row in expected)


def test_only_tampered_documents_fail_proof_verification(ran, medium_data):
    def tamper(row):
        return row | {
            "n_chars": row["n_chars"] + (zlib.crc32(b"%d" % row["doc_id"]) % 7 == 0)
        }

    expected = reference_manifest(
        stored(medium_data, "documents.parquet"), present=tamper
    )
    for row in expected:
        row["proof_sha256"] = digest("".join(row.pop("proof")).replace("*", ""))
        row |= {name: row.pop(name) for name in ("folded_root", "verified")}
    assert_same_rows(ran("merkle_manifest"), expected)
    assert fmean(row["verified"] for row in expected) == pytest.approx(6 / 7, abs=0.05)


def test_each_pipeline_stage_produces_expected_output(ran, medium_data, out, texts):
    sharded = Counter(row["doc_id"] for row in ran("pipeline"))
    filtered, deduplicated, decontaminated, mixed = (
        Counter(row["doc_id"] for row in stored(out, name))
        for name, _ in corpus_pipeline.STAGES[:4]
    )
    labels = stored(medium_data, "labels.parquet")
    assert fmean((row["doc_id"] in filtered) == row["quality"] for row in labels) > 0.98
    similar_pairs = brute_force_similar_pairs(
        {doc_id: set(map(hash, shingles(texts[doc_id], 5))) for doc_id in filtered}, 0.8
    )
    assert (
        deduplicated
        == Counter(set(components(filtered, similar_pairs).values()))
        != filtered
    )
    contamination_rows = run_sql_definition(
        QUERIES_WITH_SQL[2],
        medium_data,
        documents=f"{out}/ngram_jaccard_join/*.parquet",
    )
    assert (
        decontaminated
        == Counter(
            row["doc_id"] for row in contamination_rows if not row["contaminated"]
        )
        != deduplicated
    )
    assert set(mixed) < set(decontaminated) and max(mixed.values()) in (2, 3)
    assert sharded == mixed


def test_stages_handle_nulls_duplicates_and_conflicting_columns(spark, small_data):
    rows = stored(small_data, "documents.parquet")
    rows += [row | {name: None} for row, name in zip(rows, list(rows[0]) * 3)] + rows[
        :20
    ]
    long_text = " ".join(row["text"] for row in rows[:150])
    rows += [
        rows[0] | {"doc_id": -1, "text": ""},
        rows[0] | {"doc_id": -2, "text": long_text},
    ]
    docs = spark.createDataFrame(pa.Table.from_pylist(rows))
    docs = result_df = docs.selectExpr(
        "*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    )
    for _, stage in corpus_pipeline.STAGES:
        assert result_df.columns == docs.columns
        result_df = spark.createDataFrame(stage(spark, result_df, small_data).toArrow())
    assert (
        result_df.count() > 100
        and result_df.select(*CONFLICTING_COLUMN_NAMES).distinct().count() == 1
    )


def test_empty_tables_give_empty_results(spark, small_data, tmp_path):
    for table in SCHEMAS:
        schema = pq.read_schema(f"{small_data}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    jobs = {"pipeline": corpus_pipeline.run, **QUERIES}
    futures = run_concurrently(
        {name: partial(job, spark, str(tmp_path)) for name, job in jobs.items()}
    )
    assert {name: future.result() for name, future in futures.items()} == dict.fromkeys(
        jobs, []
    )
