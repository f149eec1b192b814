"""CLI tests for the corpus jobs. All texts, conversation turns and credentials are synthetic."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from strikewise.llm.__main__ import main
from strikewise.llm.vocabulary import DEFAULT_FILE

SAMPLE_TEXT = " ".join(f"word{i}" for i in range(40))
TEXTS = [
    SAMPLE_TEXT,
    f"{SAMPLE_TEXT} more",
    "the answer is 42",
    "password = made-up-for-tests",
    None,
]
TABLES = {
    "documents": {
        "doc_id": [1, 2, 3, 4, 5],
        "text": TEXTS,
        "source": ["a", "a", "b", "b", "b"],
    },
    "labels": {"doc_id": [1, 3], "quality": pa.array([1, 1], pa.int32())},
    "benchmark": {"item_id": [1], "text": ["Answer is 42, they say."]},
    "embeddings": {
        "vec_id": [1, 2, 3],
        "embedding": pa.array([[1, 0], [0, 1], [3, -1]], pa.list_(pa.float32())),
    },
    "pages": {
        "page_id": [1],
        "html": ["<nav>Home</nav><article><p>Tea &amp; cake</p></article>"],
        "main_text": ["Tea & cake"],
    },
    "conversations": {
        "conv_id": [1, 1],
        "turn": [0, 1],
        "role": ["A", "B"],
        "text": ["Hi", "Ho"],
    },
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    for name, columns in TABLES.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
    (folder / "weights.csv").write_text("source,weight\nb,1\n")
    (folder / "misspelt.csv").write_text("source,weight\na,1\nb,one\n")
    return folder


@pytest.mark.parametrize(
    ("line", "column", "expected"),
    [
        ("extract_main_text", "text", ["Tea & cake"]),
        (
            "extract_main_text --labelled-path {data}/pages.parquet",
            "text",
            ["Tea & cake"],
        ),
        ("drop_low_quality --features 8", "doc_id", [1, 2, 3, 4]),
        ("drop_near_duplicates --threshold 0.9", "doc_id", [1, 3, 4, 5]),
        ("remove_repeats --min-words 30", "n_removed", [0, 0, 0, 0, 40]),
        ("remove_contaminated --window-words 3", "doc_id", [1, 2, 4, 5]),
        ("redact_secrets", "text", [*TEXTS[:3], "password = [SECRET]", None]),
        (
            "mix_sources --weights-path {data}/weights.csv --max-epochs 2",
            "doc_id",
            [3, 3, 4, 4],
        ),
        (
            "rotate_perspectives --narrators B --vocabulary {vocabulary}",
            "perspective",
            ["A"],
        ),
        (
            "search_embeddings --queries-path {data}/embeddings.parquet --k 1",
            "vec_id",
            [2, 3, 3],
        ),
        (
            "cluster_embeddings --clusters 1 --dimensions 2 --scale 1",
            "distance",
            [0, 2, 5],
        ),
        (
            "count_tokens --cache-path {data}/cache",
            "n_bytes",
            [len(t or "") for t in TEXTS],
        ),
        ("build_manifest --group source --fan-out 3", "verified", [True] * 5),
    ],
)
def test_job_accepts_options_and_writes_results(
    spark, data, tmp_path, line, column, expected
):
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    job, *options = (
        arg.format(data=data, vocabulary=vocab_path) for arg in line.split()
    )
    main([job, str(data), *options, "--result", str(tmp_path / "result")])
    actual = pq.read_table(tmp_path / "result")[column].to_pylist()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_writes_one_file_per_shard(spark, data, tmp_path):
    main(
        [
            "shard_documents",
            str(data),
            "--out-dir",
            str(tmp_path / "out"),
            "--min-shards",
            "2",
        ]
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    assert [file.parent.name for file in files] == ["shard=0", "shard=1"]
    assert sum(pq.read_metadata(file).num_rows for file in files) == len(TEXTS)


def test_mix_sources_fails_on_malformed_weight(spark, data):
    with pytest.raises(Exception, match="misspelt.csv"):
        main(["mix_sources", str(data), "--weights-path", str(data / "misspelt.csv")])
