"""Detect license texts and notices in documents using word-level template matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, lit

from mastlake.llm.license_templates import TEMPLATES, Template
from mastlake.llm.templates import Automaton, split_words
from mastlake.llm.texts import map_texts


def find_licenses(
    documents_df: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Return doc_id, n_words and `matches` (start, end, label, form, literal_words) for each row.

    A template matches when all of its required words match exactly. Positions are zero-based word
    offsets with an exclusive end, and `literal_words` counts the template's matched literal words.
    Matches are sorted by start, and those from different templates may overlap. Texts with no match
    get an empty array. The scan runs in a single pass with no shuffle.
    """
    compiled_templates = [
        (template, Automaton(template.markup)) for template in templates
    ]
    required_words = set().union(
        *(automaton.mandatory for _, automaton in compiled_templates)
    )

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        present_words = required_words.intersection(words)
        matches = [
            (match.start, match.end, template.label, template.form, match.literal_words)
            for template, automaton in compiled_templates
            if automaton.mandatory <= present_words
            for match in automaton.matches(words)
        ]
        return len(words), sorted(matches)

    match_schema = "struct<start: long, end: long, label: string, form: string, literal_words: int>"
    return map_texts(
        documents_df.select("doc_id", "text"),
        lambda texts: list(zip(*map(scan_text, texts))),
        f"n_words long, matches array<{match_schema}>",
    )


def confidence(matches: Column) -> Column:
    """Return the confidence score 1 - 0.5^n, where n is the largest `literal_words`, or 0 if nothing matched."""
    return 1 - F.pow(0.5, coalesce(array_max(matches["literal_words"]), lit(0)))
