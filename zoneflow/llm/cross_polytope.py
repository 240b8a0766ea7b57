"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash randomly rotates a vector and returns the nearest cross-polytope vertex: the signed axis
of its largest component. A bucket is a tuple of such vertices. Vectors at a small angle often
collide, and most of those that do not differ in a vertex that was nearly tied. Each vector
therefore also probes the next-closest buckets, which greatly reduces the number of hash tables.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

# Three rounds of random sign flips and Hadamard transforms approximate a uniform random rotation.
_ROUNDS = 3
_MIN_WIDTH = 32
_TRIAL_PAIRS = 2000
_COMPONENTS_PER_BATCH = 65_536
# Another hash is added when a bucket is expected to hold more unrelated vectors than this.
_VECTORS_PER_BUCKET = 64


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH with ``n_tables`` tables of ``n_hashes`` hashes, probing ``n_probes`` buckets per table.

    ``width`` is a power of two; shorter vectors are zero-padded to it.
    """

    width: int
    n_hashes: int
    n_probes: int
    n_tables: int
    seed: int = 0

    @classmethod
    def fitting(
        cls, n_vectors: int, n_components: int, threshold: float, recall: float
    ) -> "CrossPolytopeHash":
        """Tune the LSH so pairs at cosine similarity ``threshold`` collide with probability ``recall``.

        Larger datasets get finer buckets and therefore more tables, so recall is independent of
        size. The per-table collision probability is estimated from random pairs at that angle.
        """
        width = max(_MIN_WIDTH, 1 << (n_components - 1).bit_length())
        n_hashes = max(
            2, math.ceil(math.log(max(n_vectors / _VECTORS_PER_BUCKET, 1), 2 * width))
        )
        single_table = cls(width, n_hashes, n_hashes + 1, 1)

        left, orthogonal = np.random.default_rng(0).standard_normal(
            (2, _TRIAL_PAIRS, width)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            orthogonal - left * (left * orthogonal).sum(axis=1, keepdims=True)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
        collided = (
            first_shared_bucket(single_table.buckets(left), single_table.buckets(right))
            >= 0
        )
        miss_rate = 1 - (collided.sum() + 1) / (_TRIAL_PAIRS + 2)
        return replace(
            single_table, n_tables=math.ceil(math.log(1 - recall, miss_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe; probe 0 is the primary bucket.

        Each row is computed with additions in a fixed order, so results are deterministic across
        batches and machines.
        """
        shape = (self.n_tables, _ROUNDS, self.width, self.n_hashes, 1)
        signs = np.random.default_rng(self.seed).choice([-1.0, 1.0], shape)
        bucket_ids = np.empty((len(vectors), self.n_tables, self.n_probes), np.int64)
        batch_size = max(1, _COMPONENTS_PER_BATCH // self.width)
        for start in range(0, len(vectors), batch_size):
            batch = _scale_by_max_abs(vectors[start : start + batch_size])
            components = np.pad(batch.T, [(0, self.width - batch.shape[1]), (0, 0)])[
                :, None
            ]
            for table, table_signs in enumerate(signs):
                rotated = components
                for round_signs in table_signs:
                    rotated = hadamard_transform(rotated * round_signs)
                bucket_ids[start : start + batch_size, table] = self._probes(
                    rotated.T, table
                )
        return bucket_ids

    def _probes(self, rotated: np.ndarray, table: int) -> np.ndarray:
        """Encode the vertex tuples with the lowest sum of squared gaps to the nearest vertices."""
        codes, costs = np.full((len(rotated), 1), table), np.zeros((len(rotated), 1))
        for components in rotated.swapaxes(0, 1):
            axes = np.argsort(-np.abs(components), axis=1, kind="stable")[
                :, : self.n_probes
            ]
            values = np.take_along_axis(components, axes, axis=1)
            vertices = 2 * axes + (values < 0)
            gaps = np.abs(values[:, :1]) - np.abs(values)
            codes = (codes[:, :, None] * 2 * self.width + vertices[:, None]).reshape(
                len(axes), -1
            )
            costs = (costs[:, :, None] + (gaps * gaps)[:, None]).reshape(len(axes), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            codes, costs = (
                np.take_along_axis(arr, best, axis=1) for arr in (codes, costs)
            )
        return codes


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized Walsh-Hadamard transform along the first axis in n log n additions."""
    shape = values.shape
    for level in range(shape[0].bit_length() - 1):
        low, high = values.reshape(1 << level, 2, -1).swapaxes(0, 1)
        values = np.stack([low + high, low - high], axis=1)
    return values.reshape(shape)


def first_shared_bucket(
    left_buckets: np.ndarray, right_buckets: np.ndarray
) -> np.ndarray:
    """Return the lowest bucket id shared by each pair of vectors, or -1 if there is none."""
    sentinel = np.iinfo(np.int64).max
    is_shared = (left_buckets[:, :, :, None] == right_buckets[:, :, None, :]).any(
        axis=3
    )
    min_bucket = left_buckets.min(axis=(1, 2), where=is_shared, initial=sentinel)
    return np.where(min_bucket == sentinel, -1, min_bucket)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision."""
    scaled = _scale_by_max_abs(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _scale_by_max_abs(vectors: np.ndarray) -> np.ndarray:
    """Divide each row by its maximum absolute value so that sums and squares cannot overflow."""
    return vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
