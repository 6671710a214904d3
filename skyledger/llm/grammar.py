"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, 2000)."""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import lengths_to_offsets, rank_in_run, run_offsets

# Storing a rule costs about three symbols, so a pair must occur at least four times to save space.
_MIN_PAIR_COUNT = 4
# Each pass replaces many pairs at once, starting with the most frequent. Later passes allow more.
_FIRST_PASS_PAIRS = 256
_PASS_GROWTH = 8
_MIN_SAVING_RATIO = 0.02
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Grammar(NamedTuple):
    """A sequence of symbols and the rules that expand them.

    A symbol ``s < len(alphabet)`` is a terminal for the token id ``alphabet[s]``. Otherwise it is
    rule ``r = s - len(alphabet)``: the pair of earlier symbols ``rules[r]``, which expands to
    ``lengths[r]`` tokens.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the overlapping symbols."""
        lengths = np.append(np.ones(len(self.alphabet), np.int64), self.lengths)
        lefts, rights = self.rules.T
        offsets = lengths_to_offsets(lengths.take(self.sequence))
        first = np.searchsorted(offsets, start, "right") - 1
        last = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:last]
        positions = offsets[first:last] - offsets[first]
        leaves = np.empty(offsets[last] - offsets[first], self.sequence.dtype)
        while len(symbols):
            leaves[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= len(self.alphabet))
            rules = symbols[nonterminals] - len(self.alphabet)
            positions = positions[nonterminals]
            left = lefts.take(rules)
            symbols = np.append(left, rights.take(rules))
            positions = np.append(positions, positions + lengths.take(left))
        return self.alphabet.take(
            leaves[start - offsets[first] : stop - offsets[first]]
        )


def symbol_dtype(alphabet_size: int) -> np.dtype:
    """Return uint16 if that leaves at least a quarter of its range for rules, otherwise uint32."""
    return np.dtype("<u2" if alphabet_size <= 3 * 2**14 else "<u4")


def compress(ids: np.ndarray) -> Grammar:
    """Build a grammar by repeatedly replacing the most frequent pairs with new symbols.

    Stops when the symbol range is exhausted, or replacing all eligible pairs saves less than 2%.
    """
    is_used = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_used).astype(ids.dtype)
    dtype = symbol_dtype(len(alphabet))
    sequence = (np.cumsum(is_used) - 1).astype(dtype).take(ids)
    rules = np.empty((0, 2), dtype)
    lengths = np.ones(len(alphabet), "<u4")

    max_pairs = _FIRST_PASS_PAIRS
    while free_symbols := np.iinfo(dtype).max - len(lengths):
        pairs = _pack_adjacent_pairs(sequence)
        frequent = _find_frequent_pairs(pairs)
        positions, ranks = _resolve_overlaps(
            *_find_occurrences(pairs, frequent[: min(max_pairs, free_symbols)])
        )
        rule_positions = np.empty(ranks.max(initial=-1) + 1, np.int64)
        rule_positions[ranks] = positions
        new_rules = np.column_stack(
            [sequence[rule_positions], sequence[rule_positions + 1]]
        )
        sequence[positions] = len(lengths) + ranks
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        rules = np.concatenate([rules, new_rules])
        lengths = np.append(
            lengths, lengths[new_rules].sum(axis=1, dtype=lengths.dtype)
        )
        if len(frequent) > max_pairs:
            max_pairs *= _PASS_GROWTH
        elif len(positions) <= _MIN_SAVING_RATIO * len(sequence):
            break
    return Grammar(alphabet, rules, lengths[len(alphabet) :], sequence)


def _pack_adjacent_pairs(sequence: np.ndarray) -> np.ndarray:
    """Pack each pair of adjacent symbols into a single integer."""
    lefts = sequence[:-1].astype(f"u{2 * sequence.itemsize}")
    return (lefts << 8 * sequence.itemsize) | sequence[1:]


def _resolve_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping replacement positions and their pair ranks, renumbered from 0.

    When two pairs overlap, keep the more frequent. In a run like "aaaa", keep every second pair.
    """
    overlaps = np.flatnonzero(np.diff(positions) == 1)
    rank_diff = ranks[overlaps + 1] - ranks[overlaps]
    in_run = overlaps[rank_diff == 0]
    keep_mask = np.ones(len(positions), bool)
    keep_mask[overlaps[rank_diff < 0]] = keep_mask[overlaps[rank_diff > 0] + 1] = False
    keep_mask[in_run[rank_in_run(in_run - np.arange(len(in_run))) % 2 == 0] + 1] = False

    is_frequent = np.bincount(ranks, keep_mask) >= _MIN_PAIR_COUNT
    selected = np.flatnonzero(keep_mask & is_frequent[ranks])
    return positions[selected], (np.cumsum(is_frequent) - 1)[ranks[selected]]


def _find_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``_MIN_PAIR_COUNT`` times, most frequent first."""
    sorted_pairs = np.sort(pairs)
    shifted = sorted_pairs[_MIN_PAIR_COUNT - 1 :]
    repeated = shifted.compress(shifted == sorted_pairs[: len(shifted)])
    offsets = run_offsets(repeated)
    frequent = repeated[offsets[:-1]]
    # Break ties by hash: in value order, an increasing sequence would yield only one pair per pass.
    tiebreakers = (_hash_pairs(frequent) >> (8 * pairs.itemsize - 32)).astype(np.int64)
    return frequent[np.argsort(tiebreakers - (np.diff(offsets) << 32))]


def _find_occurrences(
    pairs: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions where candidate pairs occur and their indices in ``candidates``.

    Uses a hash table without chaining. A candidate that collides with an earlier one is not found,
    and is deferred to the next pass.
    """
    slot_bits = len(candidates).bit_length() + 4
    hash_shift = 8 * pairs.itemsize - slot_bits
    slots, first_indices = np.unique(
        _hash_pairs(candidates) >> hash_shift, return_index=True
    )
    table = np.full(2**slot_bits, -1, np.int32)
    table[slots] = first_indices
    ranks = table.take(_hash_pairs(pairs) >> hash_shift)
    positions = np.flatnonzero(ranks >= 0)
    positions = positions.compress(
        candidates.take(ranks.take(positions)) == pairs.take(positions)
    )
    return positions, ranks.take(positions).astype(np.intp)


def _hash_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs * pairs.dtype.type(_HASH_MULTIPLIER >> 64 - 8 * pairs.itemsize)
