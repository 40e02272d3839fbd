"""Suffix orders and two indexes built on them: a compressed FM-index and prefix-free parsing."""

from __future__ import annotations

import numpy as np

from reportflow.llm.hashing import BYTE_VALUES, prefix_sums, run_hash


def suffix_ranks(symbols: np.ndarray, span: int, left: np.ndarray | None = None) -> np.ndarray:
    """Rank of every suffix by its first ``span`` symbols or more; equal beginnings have equal ranks.

    With ``left``, only that many symbols of each suffix count. As many symbols
    as fit into one number are compared first; then only suffixes that are
    still tied are compared further, twice as far each time. Ranks have gaps.
    """
    n = len(symbols)
    if n == 0:
        return np.zeros(0, np.int64)
    kinds = np.unique(symbols, return_inverse=True)[1] + 1
    bits = int(kinds.max()).bit_length()
    done = 63 // bits
    key = np.zeros(n, np.int64)
    for i in range(done):
        key <<= bits
        key[:max(0, n - i)] |= kinds[i:] if left is None else np.where(left[:max(0, n - i)] > i, kinds[i:], 0)
    tied, ranks = np.arange(n), np.zeros(n, np.int64)
    while True:
        order = np.argsort(key)
        key, tied = key[order], tied[order]
        new = np.append(True, key[1:] != key[:-1])
        first = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        before = ranks[tied]
        start = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        ranks[tied] = before + first[group] - np.repeat(start, np.diff(np.append(start, len(tied))))
        tied = tied[np.diff(np.append(first, len(tied)))[group] > 1]
        if done >= span or not len(tied):
            return ranks
        after = np.zeros(len(tied), np.int64)
        inside = tied + done < n if left is None else left[tied] > done
        after[inside] = ranks[tied[inside] + done] + 1
        key = ranks[tied] * (n + 1) + after
        done *= 2


class WaveletMatrix:
    """Bit-packed wavelet tree, level by level: counts a symbol before any place of a sequence."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.bits, self.counts, self.zeros = [], [], []
        self.levels = range(int(largest).bit_length() - 1, -1, -1)
        for level in self.levels:
            ones = (symbols >> level) & 1
            packed = np.packbits(np.pad(ones.astype(np.uint8), (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.counts.append(np.append(0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)))
            self.zeros.append(len(ones) - int(ones.sum()))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])
        self.sorted = symbols  # by bit-reversed value: a symbol's rows stand together

    def descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where a place ends up on the lowest level when it follows ``symbol``."""
        for level, bits, counts, zeros in zip(self.levels, self.bits, self.counts, self.zeros, strict=True):
            block = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(bits[block] & below)
            place = np.where((symbol >> level) & 1, zeros + ones, place - ones)
        return place


class FMIndex:
    """Backward search over a text, limited to occurrences whose owner is smaller than the searcher.

    Every document's symbols must be followed by a separator that occurs once.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray, span: int, kinds: int):
        order = np.argsort(suffix_ranks(text, span))
        self.tree = WaveletMatrix(text[order - 1], kinds)
        size = np.bincount(text, minlength=kinds)
        self.first = np.cumsum(size) - size
        self.base = self.tree.descend(np.arange(len(size)), np.zeros(len(size), np.int64))
        self.least = [owner[order]]  # smallest owner of 1, 2, 4, ... rows from each row on
        while (step := 1 << (len(self.least) - 1)) * 2 <= len(text):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-step], last[step:]))

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that start with ``symbol`` and go on as the rows from ``low`` to before ``high``."""
        found = self.tree.descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        shift = self.first[symbol] - self.base[symbol]
        return found[:len(low)] + shift, found[len(low):] + shift

    def least_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest owner among the rows from ``low`` to before ``high`` (not empty)."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), self.least[0].dtype)
        for k in np.unique(level):
            own = level == k
            out[own] = np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << int(k))])
        return out


#: Symbols from a mismatch on that are looked up first; they seldom occur where the match went on.
PROBE = 4
#: Purposes of a search: the longest match that ends at a place; whether a match holds a given place.
MATCH, END = 0, 1


def earlier_matches(text: np.ndarray, start: np.ndarray, end: np.ndarray, owner: np.ndarray, least: int,
                    indexed: np.ndarray, searched: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, ...]:
    """Matching statistics of the documents ``searched`` against those ``indexed`` that have a smaller owner.

    Document i is text[start[i]:end[i]], followed by a separator of its own.
    Returns document, start and end of matches that together cover every
    string of ``least`` symbols that ends at ``until[i]`` or later and also
    occurs in such a document.
    """
    size = end - start + 1
    own_text = np.repeat(indexed, size)
    if not own_text.any():
        return (np.zeros(0, np.int64),) * 3
    index = FMIndex(text[own_text], np.repeat(owner, size)[own_text], int(size.max()), int(text.max()) + 1)
    rows = int(own_text.sum())
    stop, until, n = end.copy(), np.maximum(until, start + least), len(start)
    # the search under way in each document: its purpose, lowest place, present place and rows
    task, floor, at = np.zeros(n, np.int8), start.copy(), end.copy()
    rows_from, rows_to = np.zeros(n, np.int64), np.full(n, rows)
    low, high, stop_tried, out = start.copy(), end.copy(), end.copy(), []

    def begin(which: np.ndarray, purpose: int, place: np.ndarray, lowest: np.ndarray) -> np.ndarray:
        task[which], at[which], floor[which], rows_from[which], rows_to[which] = purpose, place, lowest, 0, rows
        return which

    active = np.flatnonzero(searched & (stop >= until))
    while len(active):
        a, b = index.extend(text[at[active] - 1], rows_from[active], rows_to[active])
        good = b > a
        good[good] = index.least_owner(a[good], b[good]) < owner[active[good]]
        grown = active[good]
        rows_from[grown], rows_to[grown] = a[good], b[good]
        at[grown] -= 1
        going = at[grown] > floor[grown]
        ended, going = np.concatenate([active[~good], grown[~going]]), [grown[going]]
        if len(ended):
            whole = ended[task[ended] == MATCH]
            long = whole[stop[whole] - at[whole] >= least]
            out.append((long, at[long], stop[long]))
            # a further match holds the place that broke this one: find the last end up to which the text from there occurs
            whole = whole[at[whole] > start[whole]]
            low[whole] = at[whole] - 1
            high[whole] = np.minimum(stop[whole] - 1, low[whole] + least)
            tried = ended[task[ended] != MATCH]
            held = at[tried] == floor[tried]
            low[tried[held]], high[tried[~held]] = stop_tried[tried[held]], stop_tried[tried[~held]] - 1
            asked = np.concatenate([whole, tried])
            asked = asked[high[asked] >= until[asked]]
            open_ = asked[low[asked] < high[asked]]
            probe = (low[open_] + high[open_] + 1) // 2
            first = task[open_] == MATCH
            probe[first] = np.minimum(low[open_] + PROBE, high[open_])[first]
            stop_tried[open_] = probe
            lowest = np.where(first, low[open_], floor[open_])
            going.append(begin(open_, END, probe, lowest))
            settled = asked[low[asked] >= high[asked]]
            stop[settled] = low[settled]
            going.append(begin(settled, MATCH, stop[settled], start[settled]))
        active = np.concatenate(going)
    return tuple(np.concatenate([o[i] for o in out] or [np.zeros(0, np.int64)]) for i in range(3))


TRIGGER, EVERY = 6, 16


def corpus_order(data: np.ndarray, start: np.ndarray, end: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Sort the suffixes at the places ``wanted`` of a repetitive text by prefix-free parsing.

    ``data`` holds documents from start[i] to before end[i], each followed by
    one separator 0. A phrase begins at every place whose next TRIGGER symbols
    have a hash divisible by EVERY, and ends with the next phrase's trigger.
    The suffixes of the distinct phrases and those of the sequence of phrases
    are ordered; a suffix of the text then sorts by its rest of a phrase and by
    the phrases after it.
    """
    n = len(data)
    sums = prefix_sums(BYTE_VALUES[data])
    place = np.arange(n)
    triggers = run_hash(sums, place[:n - TRIGGER + 1], place[TRIGGER - 1:] + 1) % np.uint64(EVERY) == 0
    begins = np.zeros(n, bool)
    left = np.repeat(end - start + 1, end - start + 1) - (place - np.repeat(start, end - start + 1))  # with the separator
    begins[:len(triggers)] = triggers & (left[:len(triggers)] > TRIGGER)
    begins[start] = True
    phrase = np.flatnonzero(begins)
    until = np.minimum(np.append(phrase[1:], n) + TRIGGER, phrase + left[phrase])  # with the next phrase's trigger

    _, example, kind = np.unique(run_hash(sums, phrase, until), return_index=True, return_inverse=True)
    size = (until - phrase)[example]
    edges = np.append(0, np.cumsum(size))
    place = np.arange(edges[-1])
    dictionary = data[place + np.repeat(phrase[example] - edges[:-1], size)].astype(np.int64)
    ranks = suffix_ranks(dictionary, int(size.max()), np.repeat(edges[1:], size) - place)

    parse = suffix_ranks(ranks[edges[kind]], int(np.bincount(np.searchsorted(start, phrase, "right")).max()))
    parse = np.append(parse, 0) + 1
    parse[-1] = 0
    own = np.searchsorted(phrase, wanted, "right") - 1
    rest = ranks[edges[kind[own]] + wanted - phrase[own]]
    return np.argsort(rest * (len(parse) + 1) + parse[own + 1], kind="stable")
