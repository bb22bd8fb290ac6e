"""Suffix arrays of byte strings by induced sorting, and repeats found with them."""

from __future__ import annotations

import numpy as np

# Symbols: 0 ends the text, 1 ends a string, and byte b is b + 2.
SYMBOLS = 258
# Symbols in the grams that rule out repeats, and the size of their count table.
GRAM = 16
GRAM_BITS = 22
_RANDOM = np.random.default_rng(3).integers(0, 1 << 63, SYMBOLS, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Marks the suffixes that are smaller than the one that starts after them."""
    steps = np.diff(text.astype(np.int32))
    change = np.where(steps != 0, np.arange(len(steps), dtype=np.int32), len(steps))
    following = np.minimum.accumulate(change[::-1])[::-1]
    return np.append(steps[following] > 0, True)


def _push(entries: np.ndarray, text: np.ndarray, wanted: np.ndarray, buckets: list[list[np.ndarray]], symbol: int) -> np.ndarray:
    """Put the suffixes before ``entries`` into their buckets, in order.

    Returns those that belong to the bucket of ``symbol``, which is being read.
    """
    before = entries[entries > 0] - 1
    before = before[wanted[before]]
    first = text[before]
    order = np.argsort(first, kind="stable")
    before, first = before[order], first[order]
    edges = [0, *(np.flatnonzero(first[1:] != first[:-1]) + 1), len(first)]
    same = before[:0]
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        if high == low:
            continue
        if first[low] == symbol:
            same = before[low:high]
        else:
            buckets[first[low]].append(before[low:high])
    return same


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from that of the leftmost smaller ones."""
    empty = seeds[:0]
    order = np.argsort(text[seeds], kind="stable")
    edges = np.searchsorted(text[seeds][order], np.arange(SYMBOLS + 1))
    seeds = seeds[order]

    def read(symbol: int, wanted: np.ndarray, buckets: list[list[np.ndarray]]) -> np.ndarray:
        entries, done = np.concatenate([empty, *buckets[symbol]]), [empty]
        while len(entries):
            done.append(entries)
            entries = _push(entries, text, wanted, buckets, symbol)
        return np.concatenate(done)

    larger = ~smaller
    fronts: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    front = []
    for symbol in range(SYMBOLS):
        front.append(read(symbol, larger, fronts))
        _push(seeds[edges[symbol] : edges[symbol + 1]], text, larger, fronts, symbol)
    backs: list[list[np.ndarray]] = [[] for _ in range(SYMBOLS)]
    backs[0].append(seeds[:1])
    parts = []
    for symbol in range(SYMBOLS - 1, -1, -1):
        parts.append(read(symbol, smaller, backs)[::-1])
        _push(front[symbol][::-1], text, smaller, backs, symbol)
        parts.append(front[symbol])
    return np.concatenate(parts[::-1])


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text``, ordered by their first ``depth`` symbols at least.

    ``text`` ends with its only 0. The substrings between leftmost smaller
    suffixes are sorted and named; the names' own suffixes are ranked by doubling
    the length that is compared; all other suffixes follow by induction.
    """
    smaller = _smaller_than_next(text)
    starts = np.flatnonzero(smaller[1:] & ~smaller[:-1]).astype(np.int32) + 1
    if len(starts) < 2:
        return _induce(text, smaller, starts)
    leftmost = np.zeros(len(text), dtype=bool)
    leftmost[starts] = True
    ordered = _induce(text, smaller, starts)
    ordered = ordered[leftmost[ordered]]

    lengths = np.diff(starts, append=len(text))
    place = np.arange(len(text) - starts[0]) - np.repeat(starts - starts[0], lengths)
    spread = (place.astype(np.uint64) + np.uint64(1)) * _MIX
    hashes = np.add.reduceat(_RANDOM[text[starts[0] :]] * (spread ^ (spread >> np.uint64(31))), starts - starts[0])
    hashes += _RANDOM[text[np.append(starts[1:], len(text) - 1)]] * np.uint64(31) + lengths.astype(np.uint64) * _MIX
    number = np.searchsorted(starts, ordered)
    names = np.empty(len(starts), dtype=np.int64)
    names[number] = np.cumsum(np.diff(hashes[number], prepend=hashes[number[:1]]) != 0)
    span = 1
    # Every substring is at least two symbols long.
    while names.max() < len(names) - 1 and 2 * span < depth + 2:
        after = np.zeros_like(names)
        after[:-span] = names[span:] + 1
        _, names = np.unique(names * (len(names) + 1) + after, return_inverse=True)
        span *= 2
    return _induce(text, smaller, starts[np.argsort(names, kind="stable")])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(suffix before it in ``order``, length of their common prefix) by text place.

    Where both suffixes follow those of the place before, and these begin with the
    same symbol, the common prefix is one shorter than there; only the other places
    compare symbols.
    """
    previous = np.empty(len(text), dtype=np.int64)
    previous[order[1:]] = order[:-1]
    previous[order[0]] = -1
    follows = np.zeros(len(text), dtype=bool)
    follows[1:] = (previous[1:] == previous[:-1] + 1) & (previous[:-1] >= 0) & (text[:-1] == text[previous[:-1]])
    padded = np.concatenate([text.astype("<u2"), np.zeros(4, "<u2")])
    fours = np.ndarray(len(text) + 1, dtype="<u8", buffer=padded, strides=(2,))
    lengths = np.zeros(len(text), dtype=np.int64)
    places = np.flatnonzero(~follows & (previous >= 0))
    shared = np.zeros(len(places), dtype=np.int64)
    active = np.arange(len(places))
    while len(active):
        a, b = places[active] + shared[active], previous[places[active]] + shared[active]
        same = fours[a] == fours[b]
        differ = active[~same]
        xor = fours[a[~same]] ^ fours[b[~same]]
        shared[differ] += np.where(xor & np.uint64(0xFFFF), 0, np.where(xor & np.uint64(0xFFFFFFFF), 1, np.where(xor & np.uint64(0xFFFFFFFFFFFF), 2, 3)))
        active = active[same]
        shared[active] += 4
    lengths[places] = shared
    last = np.maximum.accumulate(np.where(follows, 0, np.arange(len(text))))
    return previous, np.maximum(0, lengths[last] - (np.arange(len(text)) - last))


def _stretches(joined: np.ndarray, room: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can hold a repeat of ``length`` symbols.

    All grams within a repeat occur twice. Grams are counted by hash, so some that
    occur once stay, but none that occurs twice is lost.
    """
    grams, size = joined.astype(np.uint64), 1
    factor = np.uint64(0x100000001B3)
    with np.errstate(over="ignore"):
        while size * 2 <= min(GRAM, length):
            grams = grams[:-size] * factor + grams[size:]
            factor, size = factor * factor, size * 2
    slots = ((grams * _MIX) >> np.uint64(64 - GRAM_BITS)).astype(np.int32)
    often = (np.bincount(slots, minlength=1 << GRAM_BITS) > 1)[slots] & (room[: len(slots)] >= size)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], often, [False]])))
    starts, ends = edges[::2], edges[1::2] + size - 1
    enough = ends - starts >= length
    return starts[enough], ends[enough]


def repeated_starts(strings: list[bytes], length: int) -> list[np.ndarray]:
    """For each string, where substrings of ``length`` start that start elsewhere too."""
    joined = np.frombuffer(b"\x00".join([*strings, b""]), dtype=np.uint8).astype(np.uint16) + np.uint16(2)
    ends = np.cumsum([len(string) + 1 for string in strings])
    joined[ends - 1] = 1
    room = np.repeat(ends - 1, np.diff(ends, prepend=0)) - np.arange(len(joined))
    firsts, lasts = _stretches(joined, room, length)
    sizes = lasts - firsts + 1
    stretch_ends = np.cumsum(sizes)
    place = np.arange(sizes.sum()) + np.repeat(firsts - (stretch_ends - sizes), sizes)
    text = np.append(joined[place], np.uint16(0))
    text[stretch_ends - 1] = 1
    if not len(place):
        return [np.empty(0, np.int64) for _ in strings]
    previous, shared = common_prefixes(text, suffix_array(text, length))
    # All stretches end with the same symbol, so a match may run across their ends.
    left = np.repeat(stretch_ends - 1, sizes) - np.arange(len(place))
    long = np.flatnonzero((shared[:-1] >= length) & (left >= length))
    repeated = np.zeros(len(joined), dtype=bool)
    repeated[place[long]] = repeated[place[previous[long]]] = True
    return [np.flatnonzero(repeated[end - len(string) - 1 : end - 1]) for string, end in zip(strings, ends, strict=True)]
