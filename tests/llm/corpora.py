"""Small test corpora. All text, including the insults, is synthetic."""

import random
import re
import string
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENTS = "doc_id long, text string, source string"
LABELS = "doc_id long, quality int, toxic int"

VOCABULARY = [
    "the",
    "of",
    "and",
    "in",
    "to",
    *map("".join, product(["ba", "do", "ké", "lu", "mi", "sor"], repeat=4)),
]
INSULTS = ["grawlix", "snerd", "blorf", "zounder"]

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row",
    "size",
    "count",
    "kept",
    "score",
    "toxicity",
    "label",
    "rank",
    "weight",
    "ids",
    "length",
    "node",
    "root",
    "set",
    "copies",
    "row_key",
    "shard",
    "slot",
    "running_total",
    "tail_probability",
    "_tag",
    "_range",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "a\x00b \x1f c\x85d\xa0e",
    "ÀB àb 好 🙂\n\n🙂\r\n🙂\n",
    "x" * 5000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER if lower else {})
    )


def prose(chance: random.Random, count: int) -> str:
    """Generate ``count`` words with Zipf-like frequencies, formatted as up to three sentences per line."""
    words = chance.choices(
        VOCABULARY, [1 / (rank + 3) for rank in range(len(VOCABULARY))], k=count
    )
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, count, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def junk(chance: random.Random, count: int) -> str:
    text = prose(chance, count)
    return chance.choice(
        [
            text.replace(" ", "### "),
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
        ]
    )


def add_insults(chance: random.Random, text: str) -> str:
    words = text.split(" ")
    for insult in chance.sample(INSULTS, 2):
        words.insert(chance.randrange(len(words)), insult)
    return " ".join(words)


def apply_random_edits(chance: random.Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, insertions or deletions to ``text``."""
    words = text.split()
    for _ in range(num_edits):
        index = chance.randrange(len(words))
        words[index : index + chance.randint(0, 1)] = chance.choices(
            VOCABULARY, k=chance.randint(0, 1)
        )
    return " ".join(words)


def make_labelled_corpus(seed: int, count: int) -> tuple[list[tuple], list[tuple]]:
    """Generate `DOCUMENTS` and `LABELS` rows, with about 20% low-quality and 20% toxic documents."""
    rng = random.Random(seed)
    documents = []
    labels = []
    for doc_id in range(count):
        is_high_quality = rng.random() > 0.2
        is_toxic = rng.random() < 0.2
        text = (prose if is_high_quality else junk)(rng, rng.randint(60, 300))
        documents.append(
            (
                doc_id,
                add_insults(rng, text) if is_toxic else text,
                f"source{doc_id % 4}",
            )
        )
        labels.append((doc_id, int(is_high_quality), int(is_toxic)))
    return documents, labels


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Generate edge-case `DOCUMENTS` rows.

    Covers unusual texts, a text larger than a task's chunk, nulls in every column, a duplicate row and a duplicate ID.
    """
    rng = random.Random(first_id)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 260_000)]
    rows = [(first_id + index, text, "odd") for index, text in enumerate(texts)]
    duplicate_row = (first_id + len(texts), prose(rng, 70), None)
    null_id_rows = [(None, prose(rng, 90), ""), (None, None, None)]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], prose(rng, 80), "odd"),
        *null_id_rows,
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with the `DOCUMENTS` schema plus `CLASHING_COLUMNS`."""
    return with_clashing_columns(make_df(spark, DOCUMENTS, rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).select(
        "*", *[F.lit("extra").alias(name) for name in CLASHING_COLUMNS]
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(component) for node, component in components.items()}
