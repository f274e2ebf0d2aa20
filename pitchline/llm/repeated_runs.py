"""Find stretches of text that repeat themselves over and over, whatever the length of what they repeat.

Words are appended one by one to a suffix automaton. Its suffix links form a
tree in which the path from the newest state to the root holds all word
sequences that end at the newest word. The tree is kept as link-cut paths, each
coloured with the place where its sequences last ended: reading the new path
gives, per colour, the longest sequence that ends both there and here. Where it
is longer than the distance of the two ends, the text repeats with that
distance as its period, and the square is extended to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_TYPE = "struct<runs:array<struct<start:long,length:long,period:long>>,collapsed:string>"


class LastEnds:
    """Suffix automaton over link-cut paths that know where their sequences last ended."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.shorter = [-1]
        self.longest = [0]
        self.newest = 0
        self.count = 0
        # Each path is a splay tree by depth: the left child is nearer to the root. The top node's parent is where the path
        # is attached, and its colour holds for the whole path.
        self.left, self.right, self.parent, self.colour = [-1], [-1], [-1], [-1]

    def _add(self, steps: dict[int, int], shorter: int, longest: int) -> int:
        self.steps.append(steps)
        self.shorter.append(shorter)
        self.longest.append(longest)
        for tree in (self.left, self.right, self.colour):
            tree.append(-1)
        self.parent.append(shorter)
        return len(self.steps) - 1

    def _rotate(self, node: int) -> None:
        left, right, parent = self.left, self.right, self.parent
        above = parent[node]
        top = parent[above]
        if left[above] == node:
            moved = left[above] = right[node]
            right[node] = above
        else:
            moved = right[above] = left[node]
            left[node] = above
        if moved >= 0:
            parent[moved] = above
        parent[above], parent[node] = node, top
        if top >= 0 and left[top] == above:
            left[top] = node
        elif top >= 0 and right[top] == above:
            right[top] = node
        else:
            self.colour[node] = self.colour[above]

    def _splay(self, node: int) -> None:
        left, right, parent = self.left, self.right, self.parent
        while (above := parent[node]) >= 0 and (left[above] == node or right[above] == node):
            top = parent[above]
            if top >= 0 and (left[top] == above or right[top] == above):
                self._rotate(above if (left[top] == above) == (left[above] == node) else node)
            self._rotate(node)

    def _split(self, state: int, word: int, target: int) -> int:
        """The target, or a copy of it, placed above it, for the sequences that also end elsewhere."""
        if self.longest[target] == self.longest[state] + 1:
            return target
        copy = self._add(dict(self.steps[target]), self.shorter[target], self.longest[state] + 1)
        self.shorter[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.shorter[state]
        self._splay(target)
        self.left[copy], self.left[target], self.parent[copy] = self.left[target], copy, target
        if self.left[copy] >= 0:
            self.parent[self.left[copy]] = copy
        return copy

    def append(self, word: int) -> Iterator[tuple[int, int]]:
        """``(end, length)``: where the longest sequences that end with this word ended before, longest first."""
        new = self._add({}, 0, self.longest[self.newest] + 1)
        state = self.newest
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.shorter[state]
        if state >= 0:
            self.shorter[new] = self.parent[new] = self._split(state, word, self.steps[state][word])
        self.newest = new
        below, node = -1, new
        while node >= 0:
            self._splay(node)
            if below >= 0 and self.longest[node]:
                yield self.colour[node], self.longest[node]
            cut = self.right[node]
            if cut >= 0:
                self.colour[cut] = self.colour[node]
            self.right[node] = below
            below, node = node, self.parent[node]
        self._splay(new)
        self.colour[new] = self.count
        self.count += 1


def repeated_stretches(words: np.ndarray, window: int) -> list[tuple[int, int]]:
    """``(start, end)`` of all stretches whose every window of words stands again near by; no run lies outside them."""
    count = len(words) - window + 1
    if count < 2:
        return []
    hashes = np.zeros(count, np.uint64)
    for at in range(window):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[at : at + count].astype(np.uint64)
    order = np.argsort(hashes, kind="stable")
    gaps = np.diff(order)
    again = np.flatnonzero((hashes[order[1:]] == hashes[order[:-1]]) & (gaps <= len(words) // 3))
    if not len(again):
        return []
    nearest = np.full(len(words), len(words))
    for places in (order[again], order[again + 1]):
        np.minimum.at(nearest, places, gaps[again])
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(nearest < len(words))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False])).astype(np.int8))).reshape(-1, 2)
    return [(start, end) for start, end in edges.tolist() if end - start >= 3 * max(window, nearest[start:end].min())]


def find_runs(words: np.ndarray, min_words: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in a sequence of word numbers, by start."""
    runs = []
    for start, end in repeated_stretches(words, max(1, min_words // 3)):
        ends, done = LastEnds(), {}
        for at, word in enumerate(words[start:end].tolist()):
            for last, length in ends.append(word):
                period = at - last
                if length < 2 * period or length + period < min_words or done.get(period, -1) >= at:
                    continue
                first, stop, step = start + at - length - period + 1, start + at + 1, 64
                while stop < len(words):
                    same = words[stop : stop + step] == words[stop - period : stop - period + min(step, len(words) - stop)]
                    if not same.all():
                        stop += int(same.argmin())
                        break
                    stop, step = stop + len(same), 2 * step
                done[period] = stop - start - 1
                if stop - first >= max(min_words, min_repeats * period):
                    runs.append((first, stop - first, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def repeated_runs(text: Column, min_words: int = 24, min_repeats: int = 3) -> Column:
    """Struct of a text's ``runs`` and the text ``collapsed`` to one copy of what each run repeats.

    Words are separated by ASCII white space. A run is a stretch of words in
    which words ``period`` apart are equal, that no neighbour continues, with no
    smaller period, of at least ``min_words`` words and ``min_repeats`` (3 or
    more) periods. Runs are listed by start, then period, and may overlap.
    ``collapsed`` has the words that no run repeats, joined by one space.

    Null and empty texts have no runs and collapse to the empty text. Texts are
    read whole; only stretches that repeat near by enter the automaton, which
    takes about a kilobyte per word of them.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")

    @F.pandas_udf(RUN_TYPE)
    def of(texts: pd.Series) -> pd.DataFrame:
        found, collapsed = [], []
        for text in texts:
            words = (text or "").encode().split()
            numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
            runs = find_runs(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), min_words, min_repeats)
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                words = [words[at] for at in np.flatnonzero(kept).tolist()]
            found.append([dict(zip(("start", "length", "period"), run)) for run in runs])
            collapsed.append(b" ".join(words).decode())
        return pd.DataFrame({"runs": pd.Series(found, dtype=object), "collapsed": pd.Series(collapsed, dtype=object)})

    return of(text)
