"""Tests for grouping tracks into batches and for Viterbi decoding within a batch."""

import numpy as np

from tests.build import rows_of
from tests.usage import measured
from zoneflow.learning.sequences import _batch_tracks
from zoneflow.learning.viterbi import _most_likely_places, most_likely_states


def test_short_tracks_are_batched_without_splitting_or_shuffling_points(spark):
    points = spark.range(20_000).selectExpr("id DIV 200 AS climac", "1000 * id AS time")
    with measured(spark) as usage:
        assignments = rows_of(_batch_tracks(points), "climac", "bundle")
    assert (len(assignments), len(set(assignments))) == (20_000, 100)
    assert usage.shuffled_rows < 1000


def test_long_track_is_split_only_at_time_gaps(spark):
    time_expr = "id + 1000 * (id DIV 10) AS time"
    points = spark.range(1020).selectExpr("id DIV 1000 AS climac", time_expr)
    assignments = rows_of(
        _batch_tracks(points, 100).selectExpr("climac", "time DIV 1010", "bundle")
    )
    assert (len(assignments), len(set(assignments))) == (1020, 102)
    assert len({batch_id for climac, _, batch_id in assignments if climac == 0}) > 5


def test_precomputed_transitions_give_same_viterbi_paths():
    rng = np.random.default_rng(0)
    states = rng.integers(0, 9, (500, 7))
    log_emissions = np.log(rng.random((500, 7)))
    is_start = np.arange(500) % 37 == 0
    log_transitions = np.log(rng.random((9, 9)))
    args = (
        states,
        log_emissions,
        is_start,
        lambda from_state, to_state: log_transitions[from_state, to_state],
    )
    assert np.array_equal(_most_likely_places(*args), most_likely_states(*args))
