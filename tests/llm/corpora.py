"""Helpers for building small test corpora. All texts are synthetic."""

import random

from tests.support import create_df

TEXT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "size",
    "count",
    "key",
    "block",
    "score",
    "place",
    "group",
    "findings",
    "tie",
)
EDGE_CASE_TEXTS = (None, "", " \t\r\n\x0b\x0c", "one", "Ä\0ä\xa0😀 İ K")


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy with up to `num_edits` random word replacements, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2), 30)
    return words


def assign_random_ids(rng: random.Random, texts) -> list[tuple]:
    """Assign unique random IDs, some negative or very large, to texts or word lists."""
    joined = [" ".join(text) if isinstance(text, list) else text for text in texts]
    ids = rng.sample(range(-20, 2 * len(joined)), len(joined))
    return [
        (doc_id * 2**40 if doc_id % 5 == 0 else doc_id, t)
        for doc_id, t in zip(ids, joined)
    ]


def table(spark, rows, schema: str = TEXT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    extra_cols = (f"'extra' AS {name}" for name in CONFLICTING_COLUMN_NAMES)
    return create_df(spark, rows, schema).selectExpr("*", *extra_cols).repartition(3)


def count_shuffled_text_rows(collected_df) -> int:
    """Count the rows shuffled with a text column in a collected DataFrame's last job."""

    def count_in_subtree(plan) -> int:
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(plan.plan())
        shuffles_text = (
            node_type == "ShuffleExchangeExec"
            and "text:" in plan.schema().catalogString()
        )
        row_count = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_text
            else 0
        )
        return row_count + sum(
            count_in_subtree(plan.children().apply(n))
            for n in range(plan.children().size())
        )

    return count_in_subtree(collected_df._jdf.queryExecution().executedPlan())
