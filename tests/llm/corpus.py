"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from promolens.llm.tokenizer import resolve_tokenizer_path
from promolens.session import summary_frame

# Names that the operators use for their internal columns.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "row",
    "key",
    "node",
    "block",
    "rank",
    "draw",
    "content",
    "hash",
    "start",
    "ids",
    "name",
    "digest",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t",
    "x",
    "It's what they're told:  two  spaces,\ttabs\r\nand 12345 digits ",
    "a <|endoftext|> b  <|endoftext|><|startoftext|>'s <|ENDOFTEXT|>",
    "no  break  spaces　　 here\u0085  \n",
    "İSTANBUL ΟΔΟΣ Straße é ́e ǅ ﬁ",
    "数据处理是必要的。🙂🙂 привет, мир",
    "nul\x00byte \x1f \x7f",
]


def generate_text(seed: int, num_words: int, letters: str = "etaoinshrdlu") -> str:
    """Generate random words from a vocabulary that depends only on ``letters``."""
    return " ".join(random.Random(seed).choices(_vocabulary(letters), k=num_words))


@cache
def _vocabulary(letters: str) -> list[str]:
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(400)]


def edge_case_rows() -> list[tuple]:
    """Return rows for the edge-case texts and a very long text, plus a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(1, 30_000)]))
    return [*rows, rows[-1], (5, "same id, other text"), (None, "no id")]


def documents(
    spark: SparkSession, rows: Sequence[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return (
        summary_frame(spark, rows, schema)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
        .repartition(3)
    )


@cache
def _library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def reference_encode(name: str, text: str | None) -> list[int]:
    return _library(name).encode(text or "", add_special_tokens=False).ids


def reference_decode(name: str, ids: list[int]) -> str:
    return _library(name).decode(ids, skip_special_tokens=False)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using a naive algorithm."""
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
