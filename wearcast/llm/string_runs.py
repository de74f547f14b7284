"""Front coding and LCP-aware loser tree merging for sorted runs of byte strings.

The tree follows Bingmann, Eberle and Sanders, "Engineering Parallel String Sorting" (2017). *LCP* is the length of the
longest common prefix of two strings.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

RunEntry = tuple[int, bytes, object]
"""An entry in a sorted run: the LCP with the previous string, the string itself, and an arbitrary payload."""

_EXHAUSTED = (-1, b"", None)
_VACANT = sys.maxsize


def neighbour_lcps(strings: Sequence[bytes]) -> np.ndarray:
    """Return each string's LCP with the previous string, or 0 for the first."""
    lcps = np.zeros(len(strings), np.int64)
    if len(strings) > 1:
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        padded = (
            np.array(strings, f"S{lengths.max() + 1}")
            .view(np.uint8)
            .reshape(len(strings), -1)
        )
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        lcps[1:] = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
    return lcps


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Encode each string as its LCP with the previous string and the remaining suffix."""
    lcps = neighbour_lcps(strings).tolist()
    return lcps, [string[lcp:] for string, lcp in zip(strings, lcps)]


def front_decode(lcps: Iterable[int], suffixes: Iterable[bytes]) -> Iterator[bytes]:
    string = b""
    for lcp, suffix in zip(lcps, suffixes):
        string = string[:lcp] + suffix
        yield string


def merge(runs: Sequence[Iterator[RunEntry]]) -> Iterator[RunEntry]:
    """Merge sorted runs into a single sorted run with updated LCPs.

    Each node stores the losing run and its LCP with the winning string at that node. Along the last winner's path, all
    stored LCPs are relative to that winner, as is the LCP of its successor. Of two such strings, the one with the longer
    LCP sorts first, so bytes are compared only on a tie, starting after the known common prefix.
    """
    n_runs = len(runs)
    heads, payloads = [b""] * n_runs, [None] * n_runs
    # The _VACANT sentinel wins every comparison, so inserting each run's first string evicts one from the tree.
    losers = [0] * n_runs
    loser_lcps = [_VACANT] * n_runs
    run = n_initialised = 0
    while runs:
        lcp, heads[run], payloads[run] = next(runs[run], _EXHAUSTED)
        node = (n_runs + run) >> 1
        while node:
            stored_lcp = loser_lcps[node]
            if stored_lcp > lcp:
                run, losers[node] = losers[node], run
                lcp, loser_lcps[node] = stored_lcp, lcp
            elif stored_lcp == lcp and 0 <= lcp < _VACANT:
                loser_lcps[node], stored_is_smaller = _compare_from(
                    lcp, heads[losers[node]], heads[run]
                )
                if stored_is_smaller:
                    run, losers[node] = losers[node], run
            node >>= 1
        if lcp == _VACANT:
            run = n_initialised = n_initialised + 1
        elif lcp < 0:
            return
        else:
            yield lcp, heads[run], payloads[run]


def _compare_from(offset: int, first: bytes, second: bytes) -> tuple[int, bool]:
    """Return the LCP of two strings known to match before ``offset``, and whether ``first`` is smaller."""
    try:
        while first[offset] == second[offset]:
            offset += 1
    except IndexError:
        return offset, len(first) < len(second)
    return offset, first[offset] < second[offset]
