"""Test the corpus pipeline end to end. The email address used here is synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from zoneflow.workspace import materialize


def test_each_stage_handles_edge_case_rows(session):
    rng = random.Random(0)
    clean_rows = [
        (i, generate_text(rng, 80, language), language, f"s{i % 3}", None)
        for i, language in enumerate(["aa", "bb"] * 15)
    ]
    email_prefix = generate_text(rng, 40)
    edge_case_rows = [
        (30, f"{email_prefix} someone@example.org", None, None, 0),
        (31, generate_text(rng, 20_000), "aa", "s1", 0),
    ]
    duplicate_rows = [
        clean_rows[0],
        (40, clean_rows[1][1].replace(" ", "\n"), "bb", "s0", 0),
        (None, *clean_rows[2][1:]),
    ]
    no_language_rows = [
        (50, None, "aa", "s0", 0),
        (51, "", None, "s0", 0),
        (52, "1 2 3", "aa", None, 5),
    ]
    docs = with_conflicting_columns(
        create_df(
            session,
            clean_rows + edge_case_rows + duplicate_rows + no_language_rows,
            DOCUMENT_SCHEMA,
        )
    )

    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs.dtypes
        stage_dfs.append(materialize(stage(session, stage_dfs[-1], "unused")))
    identified, deduplicated, redacted, mixed, encoded = (
        df.collect() for df in stage_dfs[1:]
    )

    assert Counter(row[:5] for row in identified) == Counter(
        clean_rows + edge_case_rows + duplicate_rows
    )
    assert sorted(row[:5] for row in deduplicated) == clean_rows + edge_case_rows
    expected_texts = {row[0]: row[1] for row in clean_rows + edge_case_rows} | {
        30: f"{email_prefix} [EMAIL]"
    }
    assert {row.doc_id: row.text for row in redacted} == expected_texts
    assert all(row.n_chars == len(row.text) for row in redacted)
    doc_counts = Counter(row.doc_id for row in mixed)
    assert doc_counts[0] == doc_counts[30] == max(doc_counts.values()) == 2 and set(
        mixed
    ) <= set(redacted)
    assert Counter(row.doc_id for row in encoded) == doc_counts
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("simhash_near_dedup", [1, 4]),
        ("pii_redaction", [1, 2, 2, 3, 4]),
        ("source_mixing", [4, 4]),
        ("byte_level_bpe", [1, 2, 2, 3, 4]),
    ],
)
def test_standalone_stage_handles_null_and_empty_texts(session, name, kept):
    texts = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, " \n"),
        (4, generate_text(random.Random(1), 40)),
    ]
    docs = with_conflicting_columns(
        create_df(session, [(*row, None, None, None) for row in texts], DOCUMENT_SCHEMA)
    )
    rows = dict(corpus_pipeline.STAGES)[name](session, docs, "unused").collect()
    assert sorted(row.doc_id for row in rows) == kept


def test_empty_input_yields_empty_output(session, tmp_path):
    create_df(session, [], DOCUMENT_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(session, str(tmp_path)).collect() == []
