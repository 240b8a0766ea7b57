"""Test the predefined corpus plans on sample tables: output schemas, digests and held-out accuracy."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.corpus import split_words
from tests.llm.test_alignment import expected_rows
from tests.llm.test_embedding_dedup import brute_force_dedup
from tests.llm.test_pii import base_spans
from tests.llm.test_simhash import simhash
from zoneflow.llm import plans


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def run(spark, folder):
    """Return a helper that runs a plan, checks its schema prefix and joins the result to the input table."""

    def run_plan(
        plan, schema_prefix: str, table: str | None = "documents"
    ) -> pd.DataFrame:
        result_df = plan(spark.newSession(), str(folder))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
        pdf = result_df.toArrow().to_pandas()
        if table is None:
            return pdf
        return pd.read_parquet(folder / f"{table}.parquet").merge(
            pdf, how="left", validate="1:1"
        )

    return run_plan


def get_hash_buckets(pdf: pd.DataFrame, n_buckets: int) -> pd.Series:
    return pdf.doc_id.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_buckets)


def sha256(data) -> str:
    return hashlib.sha256(data).hexdigest()


def get_top5_neighbours(folder, preprocess) -> set[tuple[int, int]]:
    pdf = pd.read_parquet(folder / "embeddings.parquet").sort_values("vec_id")
    ids = pdf.vec_id.to_numpy()
    vectors = preprocess(np.stack(pdf.embedding).astype(float))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    top_ids = ids[np.argsort(-scores, axis=1, kind="stable")[:, :5]]
    return {
        (query_id, vec_id)
        for query_id, row in zip(ids, top_ids)
        if query_id % 50 == 0
        for vec_id in row
    }


def test_class_model_beats_unigram_baseline_on_held_out_texts(run):
    count_schema = "n_tokens bigint, n_known bigint, train_tokens bigint"
    pdf = run(
        plans.class_model_scores,
        f"doc_id bigint, held_out boolean, {count_schema}, base_score double",
    )
    held_out = pdf[pdf.held_out]
    assert pdf.held_out.equals(get_hash_buckets(pdf, 5) == 1)
    assert set(pdf.train_tokens) == {
        sum(len(split_words(text)) + 1 for text in pdf.text[~pdf.held_out])
    }
    assert (held_out.score > held_out.base_score).mean() > 0.95


def test_nearest_neighbours_have_high_recall(run, folder):
    pdf = run(
        plans.nearest_neighbours,
        "query_id bigint, rank int, vec_id bigint, score double",
        None,
    )
    expected = get_top5_neighbours(
        folder, lambda vectors: vectors / np.linalg.norm(vectors, axis=1)[:, None]
    )
    assert (
        len(expected.intersection(zip(pdf.query_id, pdf.vec_id)))
        >= 0.9 * len(expected)
        == 0.9 * len(pdf)
    )


def test_top_inner_products_match_brute_force(run, folder):
    pdf = run(
        plans.highest_inner_products,
        "query_id bigint, rank int, vec_id bigint, score bigint",
        None,
    )
    assert set(zip(pdf.query_id, pdf.vec_id)) == get_top5_neighbours(
        folder, lambda x: np.floor(256 * x)
    )


def test_token_digests(run):
    pdf = run(
        plans.token_round_trips, "doc_id bigint, n_tokens bigint, ids_sha256 string"
    )
    token_ids = plans.load_codec().encode_batch(pa.array(list(pdf.text)))[0].to_pylist()
    assert list(pdf.n_tokens) == list(map(len, token_ids))
    assert list(pdf.ids_sha256) == [sha256(np.array(ids, "<u4")) for ids in token_ids]
    assert list(pdf.decoded_sha256) == [sha256(text.encode()) for text in pdf.text]


def test_toxicity_predictions_on_held_out_labels(run, folder):
    pdf = run(
        plans.toxicity_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert pdf.held_out.equals(get_hash_buckets(pdf, 3) == 1)
    assert (pdf.predicted == (pdf.score >= 0.7)).all()
    held_out = pdf[pdf.held_out].merge(pd.read_parquet(folder / "labels.parquet"))
    positive_rates = held_out.groupby("toxic").predicted.mean()
    assert positive_rates[0] < 0.02 and positive_rates[1] > 0.6


def test_fingerprints_are_hex_and_duplicates_share_a_component(run):
    pdf = run(
        plans.simhash_groups, "doc_id bigint, fingerprint string, component_id bigint"
    )
    assert list(pdf.fingerprint[:100]) == [
        f"{simhash(text):016x}" for text in pdf.text[:100]
    ]
    assert (pdf.groupby("text").component_id.nunique() == 1).all()
    assert pdf.component_id.equals(pdf.groupby("component_id").doc_id.transform("min"))


def test_spam_hosts_are_blocked_when_no_rule_matches(run):
    schema = "page_id bigint, host string, path string, rule string, verdict string"
    pdf = run(plans.url_verdicts, schema, "pages")
    unmatched = pdf[pdf.rule.isna()]
    assert (
        (unmatched.verdict == "block")
        == unmatched.host.str.contains("ads|bets|casino|pills|spam")
    ).all()


def test_pii_digests(run):
    count_schema = "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint"
    pdf = run(
        plans.personal_data_spans,
        f"doc_id bigint, {count_schema}, base_sha256 string, spans string",
    )
    for row in pdf.itertuples():
        spans = [":".join(map(str, span)) for span in base_spans(row.text)]
        assert row.base_sha256 == sha256(",".join(spans).encode())
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert (pdf.spans[~pdf.text.str.contains("[0-9@]")] == "").all()


def test_language_accuracy_on_held_out_texts(run):
    pdf = run(
        plans.document_languages,
        "doc_id bigint, held_out boolean, lang_pred string, score double",
    )
    assert pdf.held_out.equals(get_hash_buckets(pdf, 4) == 2)
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.99


def test_source_mix_samples_one_and_a_half_times_corpus_size(run):
    schema = (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    )
    pdf = run(plans.source_mix, schema)
    sources = pdf.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(
        1.5 * sum(len(split_words(text)) for text in pdf.text)
    )
    assert (sources.taken - sources.target).abs().max() <= 0.5


def test_embedding_duplicates_match_brute_force(run):
    schema = "vec_id bigint, n_links bigint, component_id bigint, kept boolean"
    pdf = run(plans.embedding_duplicates, schema, "embeddings").sort_values("vec_id")
    expected = brute_force_dedup(np.stack(pdf.embedding), pdf.label.to_numpy())
    assert list(zip(pdf.vec_id, pdf.n_links, pdf.component_id, pdf.kept)) == expected


def test_alignment_digests(run):
    count_columns = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    schema = ", ".join(f"{name} bigint" for name in ["doc_id", *count_columns])
    pdf = run(plans.token_alignments, f"{schema}, groups_sha256 string")
    expected = [
        (*row[:-1], row[-1] and sha256(row[-1].encode()))
        for row in expected_rows(pdf.text)
    ]
    assert (
        list(pdf[[*count_columns, "groups_sha256"]].itertuples(index=False)) == expected
    )
