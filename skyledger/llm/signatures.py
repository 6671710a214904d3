"""Token-combination prefix filtering (Wang et al., 2016): similar sets always share a signature.

Shingles are sorted by ascending frequency. A rare shingle is a signature on its own. Frequent
shingles would generate too many candidates, so they are hashed into small groups, and each
k-combination within a group is a signature. Two sets can then share k - 1 shingles of a group
without sharing a signature, so the prefix is extended by that many.

A signature's ``reach`` is an upper bound on the overlap with any set that shares none of the
earlier signatures. The prefix ends where that bound drops below the threshold's minimum overlap.
"""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from skyledger.llm.arrays import search_sorted, flatten, rank_in_run, run_offsets
from skyledger.llm.shingles import LEVEL_SHIFT

SIGNATURE_SCHEMA = (
    "doc_id long, size long, prefix array<struct<signature:long,reach:long>>"
)

# Shingles in at least 2**6 documents are indexed in pairs, and those in at least 2**14 in triples.
_COMBINATION_LEVELS = (6, 14)
# A set averages at least this many shingles per group, and fewer than three times as many.
_SHINGLES_PER_GROUP = 3
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def compute_block_signatures(
    threshold: Fraction, set_stats: pa.Table, postings: pa.Table
) -> pa.Table:
    """Compute :data:`SIGNATURE_SCHEMA` rows from the shared shingles of ``set_stats`` documents."""
    set_stats = set_stats.sort_by("doc_id")
    doc_ids = set_stats["doc_id"].to_numpy()
    sizes = set_stats["n_shingles"].to_numpy()
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    is_matched, doc_indices = search_sorted(
        doc_ids, flatten(postings["doc_ids"], np.int64)[0]
    )
    ranked = flatten(postings["ranked"], np.int64)[0][is_matched]
    candidates = np.flatnonzero(
        (np.bincount(doc_indices, minlength=len(sizes)) >= min_overlap)[doc_indices]
    )
    order = candidates[np.lexsort([ranked[candidates], doc_indices[candidates]])]
    doc_indices = doc_indices[order]
    ranked = ranked[order]

    # Pairs match on the smaller set's grouping, so cover every grouping a smaller match could use.
    min_bits = _group_bits(min_overlap)
    max_bits = _group_bits(sizes)
    chunks = [np.empty((3, 0), np.int64)]
    for step in range((max_bits - min_bits).max(initial=-1) + 1):
        mask = (max_bits - step >= min_bits)[doc_indices]
        group_bits = (max_bits - step)[doc_indices[mask]]
        chunks += _compute_signatures(
            doc_indices[mask], ranked[mask], min_overlap[doc_indices[mask]], group_bits
        )

    doc_indices, signatures, max_overlap = np.concatenate(chunks, axis=1)
    order = np.lexsort([-max_overlap, signatures, doc_indices])
    order = order[
        rank_in_run(_assign_run_ids(doc_indices[order], signatures[order])) == 0
    ]
    offsets = run_offsets(doc_indices[order])
    output_indices = doc_indices[order[offsets[:-1]]]
    entries = pa.StructArray.from_arrays(
        [signatures[order], max_overlap[order]], ["signature", "reach"]
    )
    prefixes = pa.ListArray.from_arrays(offsets, entries)
    return pa.table(
        {
            "doc_id": doc_ids[output_indices],
            "size": sizes[output_indices],
            "prefix": prefixes,
        }
    )


def _group_bits(sizes: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(sizes // _SHINGLES_PER_GROUP, 1)).astype(np.int64)


def _assign_run_ids(doc_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Assign an id to each run of consecutive equal (document index, value) pairs."""
    changes = (np.diff(doc_indices, prepend=0) != 0) | (np.diff(values, prepend=0) != 0)
    return np.cumsum(changes)


def _compute_signatures(
    doc_indices: np.ndarray,
    ranked: np.ndarray,
    min_overlap: np.ndarray,
    group_bits: np.ndarray,
) -> list[np.ndarray]:
    """Compute (document index, signature, reach) from each document's ascending shared shingles."""
    offsets = run_offsets(doc_indices)
    lengths = np.diff(offsets)
    levels = ranked >> LEVEL_SHIFT
    arity = np.searchsorted(_COMBINATION_LEVELS, levels, "right") + 1

    # Sort the shingles by group within each frequency level.
    groups = levels << 32 | (ranked & 0xFFFFFFFF) >> 32 - group_bits
    order = np.lexsort([groups, doc_indices])
    grouped = ranked[order]
    rank_in_group = rank_in_run(_assign_run_ids(doc_indices, groups[order]))

    # A set that shares none of a group's signatures misses all but at most k - 1 of its shingles.
    is_miss = rank_in_group >= arity - 1
    prior_misses = np.cumsum(is_miss) - is_miss
    max_overlap = (
        np.repeat(lengths + prior_misses[offsets[:-1]], lengths) - prior_misses
    )

    # Fall back to single shingles when a set's groups are too sparse to guarantee a shared
    # combination. Any similar set that shares no combination with it also takes this fallback.
    is_sparse = (
        np.repeat((max_overlap - is_miss)[offsets[1:] - 1], lengths) >= min_overlap
    )
    single_max_overlap = np.repeat(lengths, lengths) - rank_in_run(doc_indices)
    is_single = ((arity == 1) | is_sparse) & (single_max_overlap >= min_overlap)
    chunks = [
        np.stack(
            [doc_indices[is_single], ranked[is_single], single_max_overlap[is_single]]
        )
    ]

    end_indices = np.flatnonzero((arity > 1) & is_miss & (max_overlap >= min_overlap))
    for k, num_preceding in set(
        zip(
            arity[end_indices].tolist(),
            rank_in_group[end_indices].tolist(),
            strict=True,
        )
    ):
        indices = end_indices[
            (arity[end_indices] == k) & (rank_in_group[end_indices] == num_preceding)
        ]
        for lags in combinations(range(1, num_preceding + 1), k - 1):
            signatures = grouped[indices]
            for lag in lags:
                signatures = signatures * _HASH_MULTIPLIER + grouped[indices - lag]
            chunks.append(
                np.stack([doc_indices[indices], signatures, max_overlap[indices]])
            )
    return chunks
