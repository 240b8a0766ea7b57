"""Exchange clustering of words by their bigrams (Martin, Liermann and Ney, 1998).

Throughout this module, ``moves`` is the class-to-class bigram count matrix and ``homes`` holds
each word's current class.
"""

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from zoneflow.llm.coded_corpus import EncodedCorpus, WordLabels
from zoneflow.llm.texts import END, lookup_word_indices

_SUFFIX_LENGTH = 3
# Fibonacci hashing: multiples of the golden ratio spread evenly over the unit interval.
_GOLDEN_RATIO_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class ExchangeConfig:
    """Stopping criteria and minimum gain for the exchange algorithm.

    The search stops after ``max_passes``, or once a pass gains at most ``tolerance`` nats per
    token. Except for the most frequent words, a move must gain more than ``min_gain`` nats: most
    words are rare, and picking the best class gains about half a nat by chance alone.
    """

    max_passes: int = 8
    tolerance: float = 0.0
    min_gain: float = 0.5


class WordUnits:
    """Units for the initial clustering: end of text (0), single words, then suffix hash buckets."""

    def __init__(self, single_words: Sequence[str], endings: int):
        self._singles = pa.array([END, *single_words])
        self._endings = endings

    def __len__(self) -> int:
        return len(self._singles) + self._endings

    @property
    def n_singles(self) -> int:
        """The number of leading units that each represent a single token."""
        return len(self._singles)

    def of(self, words: pa.Array) -> np.ndarray:
        """Return the unit id of each word, including out-of-vocabulary words."""
        suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
        hashes = [
            zlib.crc32(suffix.encode()) for suffix in suffixes.dictionary.to_pylist()
        ]
        buckets = (
            np.array(hashes, np.int64)[suffixes.indices.to_numpy()] % self._endings
        )
        units = lookup_word_indices(words, self._singles)
        return np.where(units < len(self._singles), units, units + buckets)


def exchange_clustering(
    bigrams: np.ndarray, n_classes: int, max_passes: int = 8
) -> np.ndarray:
    """Assign each unit a class from 1 to ``n_classes``; class 0 is reserved for unit 0.

    In descending order of frequency, each unit moves to the class that maximises the bigram
    likelihood. The likelihood never decreases, and the search stops after a pass with no moves.
    """
    totals = bigrams.sum(axis=1)
    order = 1 + np.argsort(-totals[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int64)
    classes[order] = 1 + np.arange(len(order)) % n_classes
    return _exchange_sequentially(
        bigrams, classes, order[totals[order] > 0], n_classes, max_passes
    )


def _exchange_sequentially(
    bigrams: np.ndarray,
    initial: np.ndarray,
    units: np.ndarray,
    n_classes: int,
    max_passes: int,
) -> np.ndarray:
    classes = initial.copy()
    moves = _class_bigrams(bigrams, initial, n_classes)
    for _ in range(max_passes):
        prev_classes = classes.copy()
        for unit in units:
            source = classes[unit]
            self_loops = bigrams[unit, unit]
            outgoing = np.bincount(classes, bigrams[unit], n_classes + 1)
            incoming = np.bincount(classes, bigrams[:, unit], n_classes + 1)
            outgoing[source] -= self_loops
            incoming[source] -= self_loops
            _add_unit(moves, source, -outgoing, -incoming, -self_loops)
            gains = _insertion_gains(moves, outgoing, incoming, self_loops)
            best = 1 + gains[1:].argmax()
            if gains[best] > gains[source] + 1e-6:
                classes[unit] = best
            _add_unit(moves, classes[unit], outgoing, incoming, self_loops)
        if np.array_equal(classes, prev_classes):
            break
    return classes


def exchange_words(
    corpus: EncodedCorpus, units: WordUnits, n_classes: int, config: ExchangeConfig
) -> tuple[WordLabels, np.ndarray, np.ndarray]:
    """Cluster words and return their labels, the class of each label and the class bigram counts.

    The search is initialised by clustering the units. In each pass, every word may move to the
    class that best fits its own bigrams. Simultaneous moves can cancel out each other's gains,
    especially for frequent words. Frequent words (the single-word units) are therefore updated
    sequentially, and a batch of other words is accepted only if the recomputed likelihood
    increases. A rejected batch is split in half and each half is retried; later passes start from
    the smaller batches.
    """
    unit_labels = corpus.label_words(units.of)
    bigrams = corpus.label_bigrams(unit_labels, len(units), len(units))
    initial_classes = exchange_clustering(bigrams, n_classes)

    # A word's label is its class, except that each frequent word gets its own higher label.
    unit_ids = np.arange(len(units))
    size = n_classes + 1
    is_frequent = (0 < unit_ids) & (unit_ids < units.n_singles)
    unit_to_label = np.where(is_frequent, n_classes + unit_ids, initial_classes)
    classes = np.append(np.arange(size), initial_classes[is_frequent])

    def recount_bigrams(labels: WordLabels) -> np.ndarray:
        counts = corpus.label_bigrams(labels, len(classes), size)
        counts[size:, size:] = bigrams[size:, size:]
        return counts

    labels = corpus.translated(unit_labels, unit_to_label)
    unit_labels.release()
    bigrams = _class_bigrams(bigrams, unit_to_label, len(classes) - 1)
    moves = _class_bigrams(bigrams, classes, n_classes)
    completed = [(0.0, 1.0)]
    for seed in range(config.max_passes):
        prev_likelihood = _log_likelihood(moves)
        batches = completed
        completed = []
        while batches:
            low, high = batches.pop()
            in_batch = partial(_in_sample_range, seed, low, high)
            choose_classes = partial(_best_classes, moves, config.min_gain)
            proposal = corpus.relabel(labels, classes, size, in_batch, choose_classes)
            new_bigrams = recount_bigrams(proposal) if proposal.n_moved else bigrams
            new_moves = _class_bigrams(new_bigrams, classes, n_classes)
            if _log_likelihood(new_moves) > _log_likelihood(moves) + 1e-6:
                labels.release()
                labels, bigrams, moves = proposal, new_bigrams, new_moves
            else:
                proposal.release()
                if proposal.n_moved > 1:
                    batches += [(low, (low + high) / 2), ((low + high) / 2, high)]
                    continue
            completed.append((low, high))
        classes = _exchange_sequentially(
            bigrams, classes, unit_to_label[is_frequent], n_classes, 1
        )
        moves = _class_bigrams(bigrams, classes, n_classes)
        if _log_likelihood(moves) - prev_likelihood <= config.tolerance * moves.sum():
            break
    return labels, classes, moves


def gain_bounds(
    moves: np.ndarray, homes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on :func:`move_gains` using only two matrix products.

    When a count n changes by d, n log n increases by at most d log n + d + d^2 / n. The changes
    sum to zero, and each cell's change has at most three terms, so its square is at most three
    times the sum of their squares.
    """
    deltas = contexts.astype(np.float32)
    rows = np.arange(len(homes))
    counts = np.maximum(np.vstack([moves.T, moves, moves.diagonal()]), 1)
    # An occurrence counts once on each side of a bigram; a self-bigram covers both sides at once.
    weights = np.append(np.ones(2 * len(moves)), 2).astype(np.float32)
    slopes = np.log(counts) - np.outer(
        weights, np.log(np.maximum(moves.sum(axis=1), 1))
    )
    bounds = deltas @ slopes.astype(np.float32)
    quadratic = (deltas * deltas) @ (3.01 / counts).astype(np.float32)
    rounding_margin = 1e-3 * (deltas @ weights)
    bounds += (
        quadratic
        + (quadratic[rows, homes] - bounds[rows, homes] + rounding_margin)[:, None]
    )
    bounds[rows, homes] = 0
    return bounds


def move_gains(
    moves: np.ndarray,
    homes: np.ndarray,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Compute the log-likelihood change from moving each word, on its own, to each class."""
    size, rows = len(moves), np.arange(len(homes))
    # A move shifts counts between two rows, two columns and two class totals.
    deltas = np.column_stack([outgoing, incoming, outgoing.sum(axis=1) + self_loops])
    counts = np.vstack([moves.T, moves, moves.sum(axis=1)])
    weights = np.append(np.ones(2 * size), -2)
    baseline = _n_log_n(counts)
    word, ctx = np.divmod(np.flatnonzero(deltas > 0), len(counts))
    delta, source = deltas[word, ctx], homes[word]
    removal = weights[ctx] * (
        _n_log_n(counts[ctx, source] - delta) - baseline[ctx, source]
    )

    # Most words are rare and share the same few terms, so compute each distinct term only once.
    terms, inverse = np.unique(
        delta.astype(np.int64) * len(counts) + ctx, return_inverse=True
    )
    added, idx = np.divmod(terms, len(counts))
    insertion = weights[idx, None] * (
        _n_log_n(counts[idx] + added[:, None]) - baseline[idx]
    )
    gains = np.empty(outgoing.shape)
    starts = word.searchsorted(rows)
    lengths = np.bincount(word)
    for length in np.unique(lengths):
        group = np.flatnonzero(lengths == length)
        gains[group] = insertion[
            inverse[np.arange(length)[:, None] + starts[group]]
        ].sum(axis=0)

    # Correct the four cells where those rows and columns intersect, since they change twice.
    to_source = outgoing[rows, homes]
    from_source = incoming[rows, homes]
    removal_gains = np.bincount(word, removal) + _interaction_term(
        moves[homes, homes], -to_source, -from_source, -self_loops
    )
    gains += removal_gains[:, None]
    affected = (outgoing > 0) | (incoming > 0) | (self_loops > 0)[:, None]
    word, target = np.divmod(np.flatnonzero(affected), size)
    source = homes[word]
    to_target = outgoing[word, target]
    from_target = incoming[word, target]
    gains[word, target] += (
        _interaction_term(
            moves[target, target], to_target, from_target, self_loops[word]
        )
        + _interaction_term(moves[target, source], to_source[word], -from_target)
        + _interaction_term(moves[source, target], -to_target, from_source[word])
    )
    gains[rows, homes] = 0
    return gains


def _in_sample_range(
    seed: int, low: float, high: float, word_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the words whose seeded hash, scaled to [0, 1), is in ``[low, high)``."""
    hashes = word_ids.view(np.uint64) * np.uint64(
        (2 * seed + 1) * _GOLDEN_RATIO_MULTIPLIER % 2**64
    )
    return (int(low * 2**64) <= hashes) & (hashes <= int(high * 2**64) - 1)


def _best_classes(
    moves: np.ndarray, min_gain: float, homes: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return each word's best class, pruning by upper bounds before computing exact gains."""
    threshold, best = min_gain + 1e-6, homes.copy()
    may_gain = gain_bounds(moves, homes, contexts)[:, 1:].max(axis=1) > threshold
    if len(rows := np.flatnonzero(may_gain & (homes > 0))):
        outgoing, incoming = np.hsplit(contexts[rows, :-1], 2)
        gains = move_gains(moves, homes[rows], outgoing, incoming, contexts[rows, -1])[
            :, 1:
        ]
        best[rows] = np.where(
            gains.max(axis=1) > threshold, 1 + gains.argmax(axis=1), homes[rows]
        )
    return best


def _interaction_term(
    cell: np.ndarray,
    delta_a: np.ndarray,
    delta_b: np.ndarray,
    self_loops: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Return the joint effect of both deltas and ``self_loops``, minus each delta's own effect."""
    separate = _n_log_n(cell + delta_a) + _n_log_n(cell + delta_b) - _n_log_n(cell)
    return _n_log_n(cell + delta_a + delta_b + self_loops) - separate


def _class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    counts = np.zeros((n_classes + 1, n_classes + 1))
    for class_id, successor_counts in zip(classes, bigrams):
        counts[class_id] += np.bincount(classes, successor_counts, n_classes + 1)
    return counts


def _log_likelihood(moves: np.ndarray) -> float:
    return _n_log_n(moves).sum() - 2 * _n_log_n(moves.sum(axis=1)).sum()


def _add_unit(
    moves: np.ndarray,
    target: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    moves[target] += outgoing
    moves[:, target] += incoming
    moves[target, target] += self_loops


def _insertion_gains(
    moves: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray, self_loops: float
) -> np.ndarray:
    """Compute the log-likelihood change from adding a unit with these counts to each class."""
    baseline = _n_log_n(moves)
    diagonal = moves.diagonal()
    totals = moves.sum(axis=1) + incoming
    changes = (
        _n_log_n(moves + outgoing)
        - baseline
        + _n_log_n(moves.T + incoming)
        - baseline.T
    )
    off_diagonal = changes.sum(axis=1) - changes.diagonal()
    on_diagonal = (
        _n_log_n(diagonal + outgoing + incoming + self_loops) - baseline.diagonal()
    )
    marginal_change = _n_log_n(totals + outgoing.sum() + self_loops) - _n_log_n(totals)
    return off_diagonal + on_diagonal - 2 * marginal_change


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
