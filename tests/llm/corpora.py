"""Small test corpora. All texts are synthetic."""

import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_dataframe

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """
    text_hash digest content kept keep_id size slice draw position document row fingerprint component score
    threshold toxic order piece length ids removed lines forms matches findings signature count token
""".split()


def generate_random_text(rng: Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank, very long and non-ASCII texts, ties, and duplicate rows and IDs."""
    rng = Random(0)
    duplicate_text = generate_random_text(rng, 30)
    long_text = generate_random_text(rng, 200_000)
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r", "en", None),
        (4, "Ünï ÇODE \U0001d518 İ x\x00y\x1f", "fr", "é"),
        *[(5, duplicate_text, "en", "b")] * 2,
        (6, duplicate_text, "de", "a"),
        (6, generate_random_text(rng, 30), "de", "a"),
        (None, duplicate_text, None, None),
        (None, generate_random_text(rng, 30), "en", "b"),
        (-7, long_text, "en", "b"),
        (2**62, long_text + " more", "en", "b"),
    ]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_dataframe(
        spark,
        SCHEMA,
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
    )


def with_conflicting_columns(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_dataframe(spark, SCHEMA, rows).withColumns(
        {name: lit("extra") for name in _CONFLICTING_COLUMNS}
    )


def find_connected_components[T: Hashable](
    nodes: Sequence[T], has_edge: Callable[[T, T], bool]
) -> dict[T, set[T]]:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
