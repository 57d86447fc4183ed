"""Suffix arrays by induced sorting, and common prefixes in text order, with NumPy.

Induced sorting fills an array in order: each suffix, once in place, puts the one that starts a character earlier into
its bucket. All entries up to the first place that is still empty can do so at once, which leaves about as many rounds as the
square root of the length.
"""

from __future__ import annotations

import numpy as np

OPEN, UNUSED = -1, -2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``text`` in their order. The last character must be 0 and stand there only."""
    size = len(text)
    if size == 1:
        return np.zeros(1, np.int32)
    small = _smaller_than_next(text)
    # Leftmost-smaller places: smaller than the next suffix, after one that is larger.
    lefts = np.flatnonzero(small[1:] & ~small[:-1]).astype(np.int32) + 1
    order = lefts[np.argsort(text[lefts], kind="stable")]
    if len(lefts) > 1:
        order = _induced(text, small, order)
        is_left = np.zeros(size, bool)
        is_left[lefts] = True
        order = order[is_left[order]]
        names = np.cumsum(_differ(text, lefts, order), dtype=np.int32)
        if names[-1] + 1 < len(lefts):
            named = np.empty(size, np.int32)
            named[order] = names
            order = lefts[suffix_array(named[lefts])]
    return _induced(text, small, order)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; runs of a character go with what follows them."""
    last = len(text) - 2
    # The next place, from each one on, whose character differs from the following one.
    changes = np.where(text[:-1] != text[1:], np.arange(last + 1, dtype=np.int32), last)
    changes = np.minimum.accumulate(changes[::-1])[::-1]
    return np.append((text[:-1] < text[1:])[changes], True)


def _differ(text: np.ndarray, lefts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Whether each piece, from one leftmost-smaller place to the next, differs from the piece before it in ``order``."""
    ends = np.append(lefts[1:], lefts[-1])
    length = (ends - lefts + 1)[np.searchsorted(lefts, order)]
    new = np.append(False, length[1:] != length[:-1])
    same = np.flatnonzero(~new[1:]) + 1
    offset = np.zeros(len(same), np.int32)
    while len(same):
        unequal = text[order[same] + offset] != text[order[same - 1] + offset]
        new[same[unequal]] = True
        offset += 1
        going = ~unequal & (offset < length[same])
        same, offset = same[going], offset[going]
    return new


def _induced(text: np.ndarray, small: np.ndarray, lefts: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost-smaller ones in order."""
    size, kinds = len(text), int(text.max()) + 1
    count = np.bincount(text, minlength=kinds)
    end = np.cumsum(count)
    start = end - count
    larger = np.bincount(text[~small], minlength=kinds)
    # Places of larger suffixes lead each bucket and wait to be filled; the given ones stand at its end.
    marks = np.zeros(size + 1, np.int32)
    np.add.at(marks, start, 1)
    np.add.at(marks, start + larger, -1)
    waits = np.cumsum(marks[:-1]) > 0
    found = np.where(waits, np.int32(OPEN), np.int32(UNUSED))
    seeds = np.bincount(text[lefts], minlength=kinds)
    found[np.arange(len(lefts)) + np.repeat(end - np.cumsum(seeds), seeds)] = lefts
    _sweep(found, text, ~small, start.copy())
    # The smaller suffixes are then filled in from the back; the end of the text has none behind it.
    found[~waits] = OPEN
    found[0] = size - 1
    _sweep(found[::-1], text, small, size - end)
    return found


def _sweep(found: np.ndarray, text: np.ndarray, wanted: np.ndarray, head: np.ndarray) -> None:
    """Fill the open places of ``found`` from its start on; ``head`` is the next free place of each bucket."""
    size, at = len(found), 0
    look = max(256, int(4 * size ** 0.5))
    while at < size:
        ahead = found[at:at + look] == OPEN
        stop = int(ahead.argmax())
        stop = at + (stop if ahead[stop] else len(ahead))
        before = found[at:stop] - 1
        before = before[before >= 0]
        before = before[wanted[before]]
        at = stop
        if len(before) == 0:
            continue
        chars = text[before]
        if len(before) > 1:
            # Sorting character and place as one number is the fastest stable sort.
            keys = np.sort(chars.astype(np.int64) << 32 | np.arange(len(chars)))
            chars, before = keys >> 32, before[keys & 0xFFFFFFFF]
            first = np.flatnonzero(np.append(True, chars[1:] != chars[:-1]))
            many = np.diff(np.append(first, len(chars)))
            own = chars[first]
            found[np.arange(len(chars)) + np.repeat(head[own] - first, many)] = before
            head[own] += many
        else:
            found[head[chars]] = before
            head[chars] += 1


def common_prefixes(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """For each suffix, in text order, the length that it shares with the suffix before it in sorted order.

    Where the characters before both suffixes agree, the length is one less than at the place before. Only the
    other places are compared, eight characters at a time.
    """
    size = len(text)
    before = np.empty(size, np.int32)
    before[suffixes[1:]], before[suffixes[0]] = suffixes[:-1], -1
    fresh = np.ones(size, bool)
    fresh[1:] = (before[1:] <= 0) | (text[:-1] != text[before[1:] - 1])
    padded = np.concatenate([text.astype(np.uint8), np.zeros(16, np.uint8)])
    words = np.ndarray((size + 8,), "<u8", padded.tobytes(), strides=(1,))
    at = np.flatnonzero(fresh & (before >= 0)).astype(np.int32)
    shared = np.zeros(size, np.int32)
    length = np.zeros(len(at), np.int32)
    while len(at):
        apart = words[at + length] ^ words[before[at] + length]
        done = apart != 0
        low = apart[done] & (~apart[done] + np.uint64(1))
        shared[at[done]] = length[done] + np.bitwise_count(low - np.uint64(1)) // 8
        at, length = at[~done], length[~done] + 8
    reach = np.where(fresh, shared + np.arange(size, dtype=np.int32), 0)
    return np.maximum.accumulate(reach) - np.arange(size, dtype=np.int32)
