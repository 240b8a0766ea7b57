"""Predefined jobs that run the corpus operators on full tables: ``(spark, data_dir) -> DataFrame``."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zoneflow.llm.alignment import TokenAligner
from zoneflow.llm.bpe import BytePairCodec
from zoneflow.llm.class_lm import ClassLanguageModel
from zoneflow.llm.embedding_dedup import near_duplicate_vectors
from zoneflow.llm.language import LanguageIdentifier
from zoneflow.llm.mixing import Mix
from zoneflow.llm.neighbours import PartitionIndex
from zoneflow.llm.pii import PiiDetector
from zoneflow.llm.pii_candidates import BASE_KINDS
from zoneflow.llm.simhash import near_duplicate_groups
from zoneflow.llm.texts import limit_arrow_batch_size, with_computed_columns
from zoneflow.llm.top_k import top_k_inner_products
from zoneflow.llm.toxicity import ToxicityModel
from zoneflow.llm.urls import ALLOW, BLOCK, UrlFilter, UrlRule, label_by_host_words
from zoneflow.llm.vocabularies import Tokenizer

N_NEIGHBOURS = 5
QUERY_ID_MODULUS = 50
TARGET_RECALL = 0.97
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
DUPLICATE_COSINE_THRESHOLD = 0.93
ALIGNMENT_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Limit the session's Arrow batch size and read ``<name>.parquet`` from ``data_dir``."""
    limit_arrow_batch_size(spark)
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec.from_rank_file(Path(directory, RANK_FILE))


def load_aligner(tokenizer_dir: str | None = None) -> TokenAligner:
    """Load a byte-level BPE to SentencePiece aligner from the same directory as the codec."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    bpe_path, sentencepiece_path = (
        Path(directory, name) for name in ALIGNMENT_TOKENIZER_FILES
    )
    return TokenAligner(
        Tokenizer.from_byte_level_json(bpe_path),
        Tokenizer.from_sentence_piece_model(sentencepiece_path),
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a class bigram model fitted on an 80% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=5)
    model = ClassLanguageModel.fit(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 cosine neighbours of every 50th vector using a learned partition index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = PartitionIndex.build(embeddings)
    probes = index.probes_for(N_NEIGHBOURS, TARGET_RECALL)
    return index.search(_select_queries(embeddings), N_NEIGHBOURS, probes)


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""

    def hash_token_ids(token_ids: pa.ListArray) -> list:
        packed = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        return [[hashlib.sha256(ids).hexdigest() for ids in packed]]

    tokenized = load_codec().round_trip(read_table(spark, data_dir, "documents"))
    return with_computed_columns(
        tokenized, hash_token_ids, F.col("token_ids"), "ids_sha256 string"
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs, TOXICITY_THRESHOLD).select(
        "doc_id", held_out, "score", "predicted", "margin"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", hex_fingerprint, "component_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to trees trained on spam-word host labels."""
    pages = read_table(spark, data_dir, "pages")
    return UrlFilter.fit(label_by_host_words(pages)).judge(pages, URL_RULES).drop("url")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a digest of the base spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = read_table(spark, data_dir, "documents")
    base_spans = F.filter("spans", lambda span: span["is_base"])
    docs_with_spans = PiiDetector.fit(docs).find(docs)
    return docs_with_spans.select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact top 5 quantised inner products for every 50th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k_inner_products(embeddings, _select_queries(embeddings), N_NEIGHBOURS)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the declared languages of 75%."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score", "bits_per_byte")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words taken from each document for a weighted mix of 1.5x the corpus size."""
    mix = Mix.plan(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_VOLUME, MAX_EPOCHS
    )
    return mix.usage().select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vector's near duplicates within its label and report which one is kept."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), DUPLICATE_COSINE_THRESHOLD
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's tokens across two tokenizers and report how frequent its links are."""
    aligner = load_aligner()
    aligned = aligner.align(read_table(spark, data_dir, "documents"))
    summary_cols = ("doc_id", "n_a", "n_b", "n_groups", "n_links")
    digest = F.expr("IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256")
    links = aligner.count_links(
        aligned.select(*summary_cols, "pairs", "pair_links", digest)
    )
    return links.support().select(*summary_cols, "n_best", "count_sum", "groups_sha256")


def _in_fold(fold: int, of: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")


def _select_queries(embeddings: DataFrame) -> DataFrame:
    return embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
