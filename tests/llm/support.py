"""Test data and helpers for the corpus operators. All texts are synthetic."""

import random
from collections import Counter

from latebird.sources.tables import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\x0b\x0c",
    "a",
    "It's   we'll\n\n they'RE \n x\ty  ",
    "nul\x00byte and \\ backslash",
    "naïve café ÉCOLE İstanbul ß\u00a0nb \u2003em\u3000wide \x85next \x1cfile",
    "日本語のテキスト 🙂👩‍👩‍👧 مرحبا",
    "12345 67.89 !!! <|endoftext|> ...",
    "a" * 5000,
]

# Names that collide with the operators' internal columns.
CONFLICTING_NAMES = "row_key row kept keeper node root hash place no line tokens words item bin part verdict _salt".split()


def table(spark, rows, schema=DOCUMENTS_SCHEMA, n_partitions=3):
    """Create a DataFrame from the rows with ``n_partitions`` partitions."""
    return create_small_dataframe(spark, rows, schema).repartition(n_partitions)


def with_conflicting_columns(df, names=CONFLICTING_NAMES):
    return df.selectExpr(
        "*", *(f"'own {name}' AS {name}" for name in names), "1 AS `dotted.name`"
    )


def collect_multiset(df):
    """Collect rows into a multiset, ignoring order but preserving duplicate counts."""
    return Counter(map(tuple, df.collect()))


def random_words(rng: random.Random, n: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = random_words(
            rng, rng.randrange(2), 10**6
        )
    return words


def uses_python_workers(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
