"""Vectorized Viterbi decoding of a batch of tracks, run on the executors."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Precompute a dense transition matrix for batches with at most this many distinct places.
_MAX_TABULATED_PLACES = 1024


@dataclass(frozen=True)
class TrackDecoder:
    """A hidden Markov model over places. Unlisted transitions get probability ``unseen_chance``."""

    probe_weights: np.ndarray
    stray_share: float
    max_gap: int
    unseen_chance: float

    def decode(self, bundle: pd.DataFrame, transitions: pd.DataFrame) -> pd.DataFrame:
        """Return the stays on the most likely paths, given ``(from_place, to_place, chance)``."""
        device_codes, device_ids = pd.factorize(bundle["climac"], sort=True)
        order = np.lexsort([bundle["time"].to_numpy(), device_codes])
        device_codes = device_codes[order]
        time = bundle["time"].to_numpy()[order]
        is_seq_start = (np.diff(device_codes, prepend=-1) != 0) | (
            np.diff(time, prepend=0) > self.max_gap
        )

        sigma_places = bundle.filter(like="place_").to_numpy(np.int64)[order]
        observed = sigma_places[:, 0]
        # An outlier says nothing about the true place, so adjacent fixes' places are candidates too.
        prev_observed = np.where(is_seq_start, observed, np.roll(observed, 1))
        next_observed = np.where(
            np.roll(is_seq_start, -1), observed, np.roll(observed, -1)
        )
        states = np.column_stack([sigma_places, prev_observed, next_observed])
        inlier_probs = (
            states[:, :, None] == sigma_places[:, None, :]
        ) @ self.probe_weights
        log_emissions = np.log((1 - self.stray_share) * inlier_probs + self.stray_share)
        path = _most_likely_places(
            states, log_emissions, is_seq_start, self._log_chances(transitions)
        )

        is_stay_start = is_seq_start | (path != np.roll(path, 1))
        first_idx = np.flatnonzero(is_stay_start)
        last_idx = np.flatnonzero(np.roll(is_stay_start, -1))
        return pd.DataFrame(
            {
                "climac": device_ids[device_codes[first_idx]],
                "place": path[first_idx],
                "first": time[first_idx],
                "last": time[last_idx],
                "n_fixes": last_idx - first_idx + 1,
                "n_corrected": np.add.reduceat(
                    path != observed, first_idx, dtype=np.int64
                ),
            }
        )

    def _log_chances(
        self, transitions: pd.DataFrame
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        transitions = transitions.sort_values(["from_place", "to_place"])
        sources, targets = transitions[["from_place", "to_place"]].to_numpy(np.int64).T
        keys = np.append(sources << 32 | targets, np.iinfo(np.int64).max)
        log_probs = np.log(np.append(transitions["chance"], self.unseen_chance))

        def lookup_log_prob(from_place: np.ndarray, to_place: np.ndarray) -> np.ndarray:
            query_keys = from_place << 32 | to_place
            idx = np.searchsorted(keys, query_keys)
            return log_probs[np.where(keys[idx] == query_keys, idx, -1)]

        return lookup_log_prob


def _most_likely_places(
    states: np.ndarray,
    log_emissions: np.ndarray,
    is_seq_start: np.ndarray,
    log_transition: Callable,
) -> np.ndarray:
    """Run :func:`most_likely_states`, precomputing the transition matrix if it is small enough."""
    codes, places = pd.factorize(states.ravel())
    if len(places) > _MAX_TABULATED_PLACES:
        return most_likely_states(states, log_emissions, is_seq_start, log_transition)
    transition_matrix = log_transition(places[:, None], places[None, :]).ravel()

    def lookup_log_prob(from_code: np.ndarray, to_code: np.ndarray) -> np.ndarray:
        return transition_matrix.take(from_code * len(places) + to_code)

    return places[
        most_likely_states(
            codes.reshape(states.shape), log_emissions, is_seq_start, lookup_log_prob
        )
    ]


def most_likely_states(
    states: np.ndarray,
    log_emissions: np.ndarray,
    is_seq_start: np.ndarray,
    log_transition: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Return the state at each step of each sequence's Viterbi path.

    Rows are steps in order, and ``is_seq_start`` marks the first of each sequence. ``states`` holds
    each step's candidate states and ``log_emissions`` their log-likelihoods. ``log_transition``
    maps source and target states to transition log-probabilities. The computation is vectorized
    across sequences, one step per iteration.
    """
    starts = np.flatnonzero(is_seq_start)
    lengths = np.diff(starts, append=len(is_seq_start))
    rows_by_step = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]

    scores = log_emissions.copy()
    backpointers = np.zeros(log_emissions.shape, dtype=np.intp)
    for rows in rows_by_step:
        path_scores = scores[rows - 1, None, :] + log_transition(
            states[rows - 1, None, :], states[rows, :, None]
        )
        backpointers[rows] = best_prev = path_scores.argmax(axis=2)
        flat_offsets = np.arange(0, path_scores.size, path_scores.shape[2]).reshape(
            best_prev.shape
        )
        scores[rows] += path_scores.take(flat_offsets + best_prev)

    path_idx = scores.argmax(axis=1)
    for rows in reversed(rows_by_step):
        path_idx[rows - 1] = backpointers[rows, path_idx[rows]]
    return states[np.arange(len(states)), path_idx]
