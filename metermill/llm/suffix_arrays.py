"""Suffix array (SA-IS) and permuted longest common prefix (PLCP) construction for one shard.

SA-IS follows Nong, Zhang and Chan (2009), and PLCP follows Kärkkäinen, Manzini and Puglisi
(2009). The induction passes are vectorised: each NumPy step runs up to the next unfilled slot.
"""

import numpy as np

from metermill.llm import arrays

_UNFILLED = -1
_MAX_STEP = 2**16


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be the only 0."""
    bucket_sizes = np.bincount(symbols)
    if bucket_sizes.max() == 1:
        suffix_array = np.empty(len(symbols), np.int32)
        suffix_array[arrays.lengths_to_offsets(bucket_sizes)[symbols]] = np.arange(
            len(symbols)
        )
        return suffix_array
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)
    substring_order = _induced_sort(symbols, is_s_type, bucket_sizes, lms_positions)
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        substring_order[is_lms[substring_order]]
    ]
    lms_ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    return _induced_sort(
        symbols, is_s_type, bucket_sizes, lms_positions[build_suffix_array(lms_ranks)]
    )


def build_predecessor_array(suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's predecessor in the suffix array; the first wraps around to the last."""
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    return predecessors


def build_permuted_lcp(
    symbols: np.ndarray, predecessors: np.ndarray, separator: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, in text order.

    Symbols less than or equal to ``separator`` never match. ``PLCP[i]`` is ``PLCP[i - 1] - 1``
    unless suffix ``i`` and its predecessor are preceded by different symbols. Only these
    irreducible suffixes are compared explicitly.
    """
    prev_symbols = np.roll(symbols, 1)
    reducible = (
        (prev_symbols == prev_symbols[predecessors])
        & (prev_symbols > separator)
        & (symbols > separator)
    )
    irreducible = np.flatnonzero(~reducible).astype(np.int32)
    match_ends = irreducible.copy()
    active = np.arange(len(irreducible))
    pos = irreducible
    pred_pos = predecessors[irreducible]
    while len(active):
        symbol = symbols[pos]
        matched = np.flatnonzero((symbol == symbols[pred_pos]) & (symbol > separator))
        active = active[matched]
        pos = pos[matched] + 1
        pred_pos = pred_pos[matched] + 1
        match_ends[active] = pos
    run_lengths = np.diff(irreducible, append=len(symbols))
    return np.repeat(match_ends, run_lengths) - np.arange(len(symbols), dtype=np.int32)


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next one). The last suffix is S-type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    is_ascending = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(is_ascending, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each leftmost S-type (LMS) substring; equal ones share a rank."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    same_length = np.flatnonzero(~arrays.row_change_mask(lengths))
    current = symbols[arrays.concat_ranges(starts[same_length], lengths[same_length])]
    previous = symbols[
        arrays.concat_ranges(starts[same_length - 1], lengths[same_length])
    ]
    is_new = np.ones(len(lms_order), bool)
    is_new[same_length] = np.logical_or.reduceat(
        current != previous, arrays.lengths_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.empty(len(lms_order), np.int32)
    ranks[lms_order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray,
    is_s_type: np.ndarray,
    bucket_sizes: np.ndarray,
    lms_positions: np.ndarray,
) -> np.ndarray:
    """Induce the order of L-type suffixes from LMS suffixes, then of S-type from L-type."""
    offsets = arrays.lengths_to_offsets(bucket_sizes)
    n_l_type = np.bincount(symbols[~is_s_type], minlength=len(bucket_sizes))
    sub_bucket_sizes = np.column_stack([n_l_type, bucket_sizes - n_l_type]).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)
    # Suffix 0 has no left neighbour, so 0 serves as a placeholder that the first pass can skip.
    suffix_array = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    _append_to_buckets(
        suffix_array, offsets[:-1] + n_l_type, symbols[lms_positions], lms_positions
    )
    _induce_pass(suffix_array, offsets[:-1].copy(), symbols * ~is_s_type)
    suffix_array[is_s_slot] = _UNFILLED
    suffix_array[0] = len(symbols) - 1
    _induce_pass(suffix_array[::-1], len(symbols) - offsets[1:], symbols * is_s_type)
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, bucket_ids: np.ndarray
) -> None:
    """Append each entry's left neighbour to its bucket, skipping those whose bucket id is 0."""
    pos, batch_size = 0, 1
    while pos < len(suffix_array):
        entries = suffix_array[pos : pos + batch_size]
        min_idx = entries.argmin()
        neighbours = (
            entries[:min_idx] if entries[min_idx] == _UNFILLED else entries
        ) - 1
        buckets = bucket_ids.take(neighbours)
        (selected,) = buckets.nonzero()
        _append_to_buckets(
            suffix_array, bucket_heads, buckets[selected], neighbours[selected]
        )
        pos += len(neighbours)
        batch_size = min(4 * len(neighbours) + 1024, _MAX_STEP)


def _append_to_buckets(
    suffix_array: np.ndarray,
    bucket_heads: np.ndarray,
    buckets: np.ndarray,
    suffixes: np.ndarray,
) -> None:
    sort_order = buckets.argsort(kind="stable")
    buckets = buckets[sort_order].astype(np.intp)
    slots = (
        bucket_heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
    )
    suffix_array[slots] = suffixes[sort_order]
    bucket_heads[buckets] = slots + 1
