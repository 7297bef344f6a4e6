"""Helpers for the corpus tests. All generated text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lotline.operators.frames import create_literal_df

# Names that the operators use for their own intermediate columns.
CLASHING_COLUMNS = "node text_hash identity finding start data count rank rare spread remaining prediction".split()


def random_text(
    seed: int, num_words: int, consonants: str = "bdfgklmnprstvz", vowels: str = "aeiou"
) -> str:
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in consonants for vowel in vowels]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    return " ".join(
        f"new{position}" if position in positions else word
        for position, word in enumerate(words)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("untouched") for name in CLASHING_COLUMNS})


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus passthrough columns operators must not read or modify."""
    return with_clashing_columns(
        create_literal_df(
            spark, rows, f"doc_id long, text string {extra_columns_ddl}"
        ).coalesce(3)
    )


def assert_other_columns_untouched(result: DataFrame) -> None:
    assert result.select(CLASHING_COLUMNS).distinct().collect() == [
        ("untouched",) * len(CLASHING_COLUMNS)
    ]


def brute_force_components(sets: Sequence[set]) -> list[int]:
    """Label each set with the lowest index in its connected component.

    Compares all pairs and links those with a Jaccard similarity of at least 0.8.
    """
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        overlap = len(sets[i] & sets[j])
        if (
            overlap
            and labels[i] != labels[j]
            and 5 * overlap >= 4 * (len(sets[i]) + len(sets[j]) - overlap)
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
