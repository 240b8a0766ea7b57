"""Builders for small test corpora. All texts, names and numbers are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ta", "wi"],
    "bb": ["sch", "ber", "ung", "ö", "keit", "zu", "pf"],
    "cc": ["да", "не", "ко", "ли", "ру", "ст"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Two\tWORDS \n",
    "É É\u00a0é \x1f ǅ 😀 a\0b",
    "12345 !!!",
    "x" * 5000,
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = """
    a b band block component component_id copies count digest epoch features fingerprint first_word
    fit fold host item key label lang_pred leader leads n n_tokens origin part path place places
    position predicted prediction probability query_id rank rare row rule score size slot spans step
    suffix taken target token_ids vector verdict word words decoded layout n_slots split
    bucket clique count_sum depth groups kept n_best n_links node pair pairs parent
""".split()


def create_df(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame with three partitions and exactly the given values."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each name that could collide with an operator's columns or need quoting."""
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "odd.name"], F.lit("extra"))
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with ids starting at 0, plus the conflicting columns."""
    return with_conflicting_columns(
        create_df(spark, list(enumerate(texts)), "doc_id long, text string")
    )


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
