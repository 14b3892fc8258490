"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ripplewatch.session import create_local_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  It's 12 o'clock,\n\n  isn't it?  ",
    "naïve café à    b\u0085 c\x1c d ΣΊΣΥΦΟΣ é İstanbul",
    "数据工程。很有趣！ 👩‍🚀 \x00 <|endoftext|>x",
    "a" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "doc place text_hash count node shingles repeats cut is_leader host page ids".split()


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return " ".join(
        w + "." * (i % 9 == 8 or i == n_words - 1) for i, w in enumerate(words)
    )


def documents(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )
