"""Five-stage pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes ``(spark, docs, sf_dir)``, fits any model it needs on ``docs`` alone, and is
materialized before the next stage reads it. All stages but the last preserve the input columns,
regardless of their names. Long texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm import plans
from zoneflow.llm.language import LanguageIdentifier
from zoneflow.llm.mixing import Mix
from zoneflow.llm.pii import PiiDetector
from zoneflow.llm.simhash import drop_near_duplicates
from zoneflow.llm.texts import limit_arrow_batch_size
from zoneflow.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a corpus language.

    Rows with a null ``lang`` are still classified by their text. Duplicates get the same result.
    """
    limit_arrow_batch_size(spark)
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate cluster.

    Null and empty texts are treated as duplicates of each other.
    """
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, plans.SHINGLE_WORDS, plans.MAX_DIFFERING_BITS)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``. Null texts stay null."""
    limit_arrow_batch_size(spark)
    return (
        PiiDetector.fit(docs)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights, in schedule order.

    Upsampled documents keep their id. Texts without words are dropped, and a null source is
    treated as a source of its own.
    """
    return Mix.plan(
        docs, plans.SOURCE_WEIGHTS, plans.MIX_VOLUME, plans.MAX_EPOCHS
    ).documents(docs)


def tokenize_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids``; ``round_trip`` flags whether they decode to the original.

    Null and empty texts produce no tokens.
    """
    limit_arrow_batch_size(spark)
    encoded = plans.load_codec().encode_checked(docs)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trip"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_per_group),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each as Parquet."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
