"""Two-stage suffix sorting (Itoh and Tanaka, 1999) and longest common prefix (LCP) arrays for a block of bytes.

Only S-type suffixes, which are smaller than their successors, are sorted by comparison. Each remaining (L-type) suffix
is one byte followed by a smaller suffix, so one scan over the first-byte buckets induces its position. Suffixes are
ordered by their first `depth` bytes, which is enough to find duplicates of that length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from motorbook.llm.batches import lengths_to_offsets, concat_ranges

# The suffix at the first terminator byte is S-type, so no chain of induced suffixes extends past it.
TERMINATOR = b"\x00\x01"


def sort_suffixes(text: np.ndarray, mask: np.ndarray, depth: int) -> np.ndarray:
    """Return the positions selected by `mask`, sorted by the first `depth` bytes of their suffixes.

    `text` must end with `TERMINATOR`, whose positions must not be selected. Bytes past the end are treated as zero.
    """
    is_s_type = _s_type_mask(text)
    is_required = _with_successors(mask, is_s_type)
    s_suffixes = np.flatnonzero(is_required & is_s_type)
    keys = pa.py_buffer(extract_prefixes(text, s_suffixes, depth))
    s_suffixes = s_suffixes[
        pc.sort_indices(
            pa.Array.from_buffers(pa.binary(depth), len(s_suffixes), [None, keys])
        ).to_numpy()
    ]
    suffixes = _induced_sort(text, s_suffixes, is_required & ~is_s_type)
    return suffixes[mask[suffixes]]


def compute_lcp_array(text: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's common prefix length with the previous one, capped at `depth`; 0 for the first."""
    prefixes = extract_prefixes(text, suffixes, depth + 1)
    mismatches = np.ones(prefixes.shape, bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:])
    mismatches[:, depth] = True
    return mismatches.argmax(axis=1)


def extract_prefixes(
    text: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return one row per position with the `length` bytes starting there, zero-padded past the end of `text`."""
    return sliding_window_view(np.pad(text, (0, length)), length)[positions]


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. In a run of equal bytes, every suffix has the same type as the last."""
    is_s_type = np.append(text[:-1] < text[1:], False)
    ties = np.flatnonzero(text[:-1] == text[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


def _with_successors(mask: np.ndarray, is_s_type: np.ndarray) -> np.ndarray:
    """Extend `mask` with the successors needed to induce its suffixes, up to and including the next S-type suffix."""
    is_required = mask.copy()
    frontier = np.flatnonzero(mask[:-1] & ~is_s_type[:-1] & ~mask[1:]) + 1
    while len(frontier):
        is_required[frontier] = True
        frontier = frontier[~is_s_type[frontier] & ~is_required[frontier + 1]] + 1
    return is_required


def _induced_sort(
    text: np.ndarray, s_suffixes: np.ndarray, l_mask: np.ndarray
) -> np.ndarray:
    """Induce the order of the L-type suffixes from the sorted S-type suffixes.

    Each bucket holds its L-type suffixes first, ordered by successor, followed by its S-type suffixes.
    """
    s_counts, l_counts = (
        np.bincount(text[selector], minlength=256) for selector in (s_suffixes, l_mask)
    )
    bucket_offsets = lengths_to_offsets(s_counts + l_counts)
    next_free = bucket_offsets[:-1].copy()
    suffixes = np.empty(bucket_offsets[-1], np.int64)
    suffixes[concat_ranges(next_free + l_counts, s_counts)] = s_suffixes

    def induce_predecessors(start: int, stop: int) -> None:
        predecessors = suffixes[start:stop] - 1
        predecessors = predecessors[l_mask[predecessors]]
        if len(predecessors):
            first_bytes = text[predecessors]
            counts = np.bincount(first_bytes, minlength=256)
            suffixes[concat_ranges(next_free, counts)] = predecessors[
                np.argsort(first_bytes, kind="stable")
            ]
            next_free[:] += counts

    for bucket in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[bucket]
        while scan_start < (scan_stop := next_free[bucket]):
            induce_predecessors(scan_start, scan_stop)
            scan_start = scan_stop
        induce_predecessors(scan_start, bucket_offsets[bucket + 1])
    return suffixes
