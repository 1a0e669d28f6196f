"""Test documents covering the edge cases that the operators must handle."""

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score predicted lang_pred rejected label fingerprint document keeper count words hash start "
    "spans row group size shard slot position ids tie content payload original number _key_hash a.b"
).split()

LONG_TEXT = " ".join(f"Word{i % 7919}" for i in range(90_000))

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One"),
    (5, "The same words, twice over."),
    (5, "The same words, twice over."),
    (6, "The same words, twice over."),
    (7, "One id with a first text"),
    (7, "and with quite another one"),
    (None, "A text without an id"),
    (None, None),
    (-8, "Ünïcödé 日本語 \U0001f642 \U00010348 \0 <s> <|endoftext|> ▁x\r\n"),
    (9, LONG_TEXT),
]

# Text built from fragments that trigger boundary cases in tokenizers and normalizers.
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            *" \n\t\r\0'.,1aAsé\u00a0\u3000▁\u0301\u200b\ufeff\U00010348",
            "  ",
            "'ll",
            "the",
        ]
        + ["ﬁ", "ｶ", "ﾞ", "㈱", "¨", "ᄀ", "ᅡ", "ᆨ", "①"]
        + ["<|endoftext|>", "<|end", "<s>", "<sep>", "<0x0A>", "×", "Ж", "\x85", "a\nb"]
    )
    | st.text(max_size=3),
    max_size=12,
).map("".join)


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang]) rows and add the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("own").alias(name) for name in CONFLICTING_COLUMNS))
