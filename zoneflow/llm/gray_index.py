"""Link 64-bit fingerprints within a Hamming distance, using a Gray-order hierarchical index.

Fingerprints that are adjacent in Gray order share most leading bits. Each node of a tree over
that order stores the bits common to all its descendants, and a pair of nodes is pruned when their
common bits already exceed the distance threshold (Tang et al., "Efficient processing of
Hamming-distance-based similarity-search queries over MapReduce", 2015).

To keep the search local, the bits are split into more bands than the maximum distance, so linked
fingerprints match exactly in the remaining bands (Manku, Jain and Das Sarma, 2007). Each choice of
matching bands defines a *layout*, a permutation that moves them to the front as its *key*. Spark
sorts each layout, splits it into pages and compares the pages' root nodes. Tasks then search the
remaining candidate page pairs. No link is missed, regardless of key skew.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zoneflow.workspace import materialize

_PAIRS_PER_BATCH = 1 << 15

# Above this many unrelated fingerprints per key, extra layouts are cheaper than the tree search.
_CODES_PER_KEY = 4096
_MAX_ORDERS = 128


@dataclass(frozen=True)
class Banding:
    """A split of 64 bits into equal bands, of which at most ``max_distance`` differ in a link.

    More bands give longer keys and less work per key, but more layouts to sort. Every banding
    produces the same connected components.
    """

    n_bands: int
    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < self.n_bands <= 64:
            raise ValueError(
                "The distance must be from 0 to 63 bits and below the number of bands"
            )

    @classmethod
    def suiting(cls, n_fingerprints: int, max_distance: int) -> "Banding":
        """Choose the fewest bands whose keys are long enough to keep the search roughly linear."""
        banding = cls(max_distance + 1, max_distance)
        for n_bands in range(max_distance + 2, 65):
            is_sparse = n_fingerprints >> banding.key_bits <= _CODES_PER_KEY
            if is_sparse or math.comb(n_bands, max_distance) > _MAX_ORDERS:
                break
            banding = cls(n_bands, max_distance)
        return banding

    @property
    def key_bits(self) -> int:
        """The number of leading bits that two linked fingerprints share in at least one layout."""
        return (self.n_bands - self.max_distance) * (64 // self.n_bands)

    def layouts(self) -> list[list[int]]:
        """Return the band permutation of each layout: key bands first, then the rest."""
        bands = range(self.n_bands)
        keys = combinations(bands, self.n_bands - self.max_distance)
        return [[*key, *(band for band in bands if band not in key)] for key in keys]

    def arranged(self, fingerprint: Column, bands: Column) -> Column:
        """Permute a fingerprint's bands into its code for a layout. Leftover bits stay last."""
        band_width, leftover_bits = divmod(64, self.n_bands)
        code = fingerprint.bitwiseAND((1 << leftover_bits) - 1)
        for position in range(self.n_bands):
            left_aligned = F.call_function(
                "shiftleft", fingerprint, bands[position] * band_width
            )
            band_value = F.shiftrightunsigned(left_aligned, 64 - band_width)
            code = code.bitwiseOR(
                F.shiftleft(band_value, 64 - (position + 1) * band_width)
            )
        return code

    def restored(self, codes: np.ndarray, bands: list[int]) -> np.ndarray:
        """Invert a layout's permutation to recover the original fingerprints from their codes."""
        band_width, leftover_bits = divmod(64, self.n_bands)
        fingerprints = codes & ((1 << leftover_bits) - 1)
        for position, band in enumerate(bands):
            band_value = (codes << position * band_width) >> (64 - band_width)
            fingerprints |= band_value << (64 - (band + 1) * band_width)
        return fingerprints


def hamming_links(
    fingerprints: DataFrame, banding: Banding, page_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within the distance.

    ``fingerprints`` holds distinct longs in ``fingerprint``. A task processes two pages of at most
    ``page_size`` codes at a time and emits fewer edges than codes, even if every pair matches.
    """
    pages = _build_pages(fingerprints, banding, page_size)
    page_members = pages.select("layout", "page", "members")
    other_members = page_members.toDF("layout", "other_page", "other_members")
    page_pairs = _candidate_page_pairs(pages, banding.max_distance).join(
        page_members, ["layout", "page"]
    )
    page_pairs = page_pairs.join(other_members, ["layout", "other_page"])
    search_inputs = page_members.unionByName(page_pairs, allowMissingColumns=True)
    return search_inputs.mapInArrow(
        partial(_search_pages, banding=banding), "a long, b long"
    ).distinct()


def gray_rank(code: Column) -> Column:
    """Return a 64-bit code's rank in the reflected Gray sequence, minus 2^63 for signed sorting."""

    def xor_shift(rank: Column, shift: Column) -> Column:
        return rank.bitwiseXOR(F.call_function("shiftrightunsigned", rank, shift))

    return F.aggregate(F.lit([1, 2, 4, 8, 16, 32]), code, xor_shift).bitwiseXOR(
        F.lit(-(2**63))
    )


def _build_pages(
    fingerprints: DataFrame, banding: Banding, page_size: int
) -> DataFrame:
    """Split each layout's Gray-ordered codes into pages, with their common bits and key bounds."""
    layouts = F.posexplode(F.lit(banding.layouts())).alias("layout", "bands")
    code = banding.arranged(F.col("fingerprint"), F.col("bands"))
    codes = fingerprints.select("fingerprint", layouts).select(
        "layout", code.alias("code")
    )
    ranked = codes.withColumn("rank", gray_rank(F.col("code")))
    ordered = ranked.repartitionByRange("layout", "rank").sortWithinPartitions(
        "layout", "rank"
    )
    # Materialize because range partition bounds are sampled and could change on recomputation.
    numbered = materialize(
        ordered.withColumn("at", F.monotonically_increasing_id()).drop("rank")
    )
    key = F.shiftrightunsigned("code", 64 - banding.key_bits)
    pages = numbered.groupBy("layout", F.expr(f"at div {page_size}").alias("page")).agg(
        F.sort_array(F.collect_list(F.struct("at", "code")))["code"].alias("members"),
        F.bit_and("code").alias("ones"),
        F.bitwise_not(F.bit_or("code")).alias("zeros"),
        F.min_by(key, "at").alias("first_key"),
        F.max_by(key, "at").alias("last_key"),
    )
    return materialize(pages)


def _candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return page pairs that share a key and whose common bits are within ``max_distance``."""
    left_pages = pages.selectExpr(
        "layout", "last_key AS key", "struct(page, ones, zeros) AS a"
    )
    right_pages = pages.selectExpr(
        "layout", "first_key AS key", "struct(page, ones, zeros) AS b"
    )
    min_distance = F.expr("bit_count((a.ones & b.zeros) | (a.zeros & b.ones))")
    pairs = left_pages.join(right_pages, ["layout", "key"]).filter("a.page < b.page")
    candidates = pairs.filter(min_distance <= max_distance)
    return candidates.selectExpr("layout", "a.page AS page", "b.page AS other_page")


def _search_pages(
    batches: Iterable[pa.RecordBatch], banding: Banding
) -> Iterator[pa.RecordBatch]:
    bands_by_layout = banding.layouts()
    for batch in batches:
        layouts = batch["layout"].to_pylist()
        for layout, *member_lists in zip(
            layouts, batch["members"], batch["other_members"]
        ):
            pages = [
                page.values.to_numpy().view(np.uint64)
                for page in member_lists
                if page.is_valid
            ]
            roots = find_component_roots(pages, banding.key_bits, banding.max_distance)
            fingerprints = banding.restored(
                np.concatenate(pages), bands_by_layout[layout]
            ).view(np.int64)
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"a": fingerprints[roots[is_non_root]], "b": fingerprints[is_non_root]}
            )


def find_component_roots(
    pages: list[np.ndarray], key_bits: int, max_distance: int
) -> np.ndarray:
    """Return the smallest index in each code's connected component, for one or two pages.

    Codes are linked within a single page, or across two pages, if they share the leading
    ``key_bits`` and differ in at most ``max_distance`` bits. The traversal is depth-first to bound
    memory use, and skips node pairs whose members are already in the same component.
    """
    depth = (max(map(len, pages)) - 1).bit_length()
    # Pad each page by repeating its last member, so the pages form complete subtrees of one tree.
    page_offsets = [0, len(pages[0])]
    slots = np.arange(1 << depth)
    leaves = [
        offset + np.minimum(slots, len(page) - 1)
        for offset, page in zip(page_offsets, pages)
    ]
    leaves = np.concatenate(leaves)
    codes = np.concatenate(pages)
    ones = _levels(codes[leaves], np.bitwise_and, depth)
    zeros = _levels(~codes[leaves], np.bitwise_and, depth)
    roots = np.arange(len(codes))
    common_roots = _levels(leaves, _common_value_or_sentinel, depth)

    stack = [(depth, np.array([0]), np.array([len(pages) - 1]))]
    while stack:
        level, a, b = stack.pop()
        diff_bits = ones[level][a] & zeros[level][b] | zeros[level][a] & ones[level][b]
        is_candidate = (diff_bits >> 64 - key_bits == 0) & (
            np.bitwise_count(diff_bits) <= max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        is_unmerged = (a <= b) & (
            _common_value_or_sentinel(common_roots[level][a], common_roots[level][b])
            < 0
        )
        a, b = a[is_unmerged], b[is_unmerged]
        if level:
            a = (2 * a[:, None] + [0, 0, 1, 1]).ravel()
            b = (2 * b[:, None] + [0, 1, 0, 1]).ravel()
            for start in range(0, len(a), _PAIRS_PER_BATCH):
                batch_slice = slice(start, start + _PAIRS_PER_BATCH)
                stack.append((level - 1, a[batch_slice], b[batch_slice]))
        elif len(a):
            roots = _union_roots(roots, leaves[a], leaves[b])
            common_roots = _levels(roots[leaves], _common_value_or_sentinel, depth)
    return roots


def _levels(leaves: np.ndarray, combine: Callable, depth: int) -> list[np.ndarray]:
    levels = [leaves]
    for _ in range(depth):
        levels.append(combine(levels[-1][::2], levels[-1][1::2]))
    return levels


def _common_value_or_sentinel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.where(a == b, a, -1)


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge each edge's components under the smaller root (union-find with path compression)."""
    while not np.array_equal(roots[a], roots[b]):
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
