"""Periodic runs: stretches of words that repeat one sequence over and over.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, which no neighbouring word extends. It counts if it is at least
``MIN_LENGTH`` words long and holds its period ``MIN_COPIES`` times or more.

How runs are found in a text:

* A **suffix automaton** of the words links each set of substrings to the longest
  shorter ones. In that tree the substrings that end at a word are the path from
  one node up to the root.
* The words are taken in order. Each one **accesses** its path as in a link-cut
  tree: the path is put together from pieces of earlier paths, and every piece
  knows the word at which its substrings last ended.
* A piece whose substrings, up to ``length`` words long, last ended ``d`` words
  ago makes a square if ``d <= length``: the text repeats itself with period
  ``d`` over the last ``length + d`` words. The square grows into its run while
  the following words go on to give the same start and period.

One access meets a logarithmic number of pieces on average, whatever the text.
Words that occur too rarely to be part of a run cut the text first, so that the
automaton is built for the few stretches that may hold one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from permway.llm.text import hash_words, map_batches, mix, texts

MIN_LENGTH = 6
MIN_COPIES = 4
#: How often a text is cut at rare words; the automaton finds the same runs without any cut.
CUTS = 8


def likely_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of the stretches that may hold runs, for the hashes of a text's words.

    Every word of a run occurs ``MIN_COPIES`` times in it, so words rarer than
    that within their stretch lie in no run.
    """
    places, stretch = np.arange(len(words)), np.zeros(len(words), np.uint64)
    firsts, sizes = np.zeros(1, np.int64), np.array([len(words)])
    for _ in range(CUTS):
        _, kind, times = np.unique(mix(words[places] + mix(stretch)), return_inverse=True, return_counts=True)
        frequent = times[kind] >= MIN_COPIES
        if frequent.all():
            break
        places = places[frequent]
        firsts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        sizes = np.diff(firsts, append=len(places))
        long = sizes >= MIN_LENGTH
        places = places[np.repeat(long, sizes)]
        sizes = sizes[long]
        firsts = np.cumsum(sizes) - sizes
        stretch = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
        if not len(places):
            return []
    return [(int(places[k]), int(places[k]) + int(n)) for k, n in zip(firsts, sizes) if n >= MIN_LENGTH]


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and parent of each state, and the state of each prefix; state 0 is the root."""
    length, parent, moves, ends = [0], [0], [{}], []
    last = 0
    for word in words:
        new = len(length)
        length.append(length[last] + 1)
        parent.append(0)
        moves.append({})
        ends.append(new)
        state, last = last, new
        while word not in moves[state]:
            moves[state][word] = new
            if not state:
                break
            state = parent[state]
        else:
            target = moves[state][word]
            if length[target] != length[state] + 1:
                copy = len(length)
                length.append(length[state] + 1)
                parent.append(parent[target])
                moves.append(moves[target].copy())
                parent[target] = copy
                while moves[state].get(word) == target:
                    moves[state][word] = copy
                    if not state:
                        break
                    state = parent[state]
                target = copy
            parent[new] = target
    return length, parent, ends


class LastEnds:
    """The tree of an automaton's states, cut into paths that share the word where they last ended.

    Each path is a splay tree ordered by depth. Its top node holds the word, and
    points to the state above the path. 0 stands for no node.
    """

    def __init__(self, parent: list[int]):
        self.up = parent[:]
        self.shallower = [0] * len(parent)
        self.deeper = [0] * len(parent)
        self.word = [-1] * len(parent)

    def _to_top(self, x: int) -> None:
        """Turn ``x`` into the top node of its path's splay tree."""
        up, left, right = self.up, self.shallower, self.deeper
        top = x
        while True:
            p = up[x]
            if not p or (left[p] != x and right[p] != x):
                break
            g = up[p]
            inner = g and (left[g] == p or right[g] == p)
            top = g if inner else p
            # Two steps on one side turn the parent first, any other step the node itself.
            for y in ((p, x) if (left[p] == x) == (left[g] == p) else (x, x)) if inner else (x,):
                q = up[y]
                above = up[q]
                if left[q] == y:
                    moved = left[q] = right[y]
                    right[y] = q
                else:
                    moved = right[q] = left[y]
                    left[y] = q
                if moved:
                    up[moved] = q
                up[q], up[y] = y, above
                if above:
                    if left[above] == q:
                        left[above] = y
                    elif right[above] == q:
                        right[above] = y
        self.word[x] = self.word[top]

    def access(self, state: int, word: int) -> list[tuple[int, int]]:
        """Let the path from ``state`` to the root end at ``word``.

        Returns the pieces that it had: the deepest state of each one on the
        path, and the word where it last ended.
        """
        up, right, last = self.up, self.deeper, self.word
        pieces, below = [], 0
        while state:
            self._to_top(state)
            if last[state] >= 0:
                pieces.append((state, last[state]))
            if right[state]:
                last[right[state]] = last[state]
            right[state] = below
            below, state = state, up[state]
        last[below] = word
        return pieces


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, in order."""
    length, parent, ends = suffix_automaton(words)
    paths, found = LastEnds(parent), {}
    for k, state in enumerate(ends):
        for piece, before in paths.access(state, k):
            period, common = k - before, length[piece]
            if common >= (MIN_COPIES - 1) * period and common + period >= MIN_LENGTH:
                found[k + 1 - common - period, period] = k
    return sorted((start, end + 1 - start, period) for (start, period), end in found.items())


def text_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Start, length and period of each run of a text's words, by start, then period."""
    if len(words) < MIN_LENGTH:
        return []
    found = []
    for first, end in likely_stretches(hash_words(words)):
        ids: dict[bytes, int] = {}
        numbers = [ids.setdefault(w, len(ids)) for w in words[first:end]]
        found += [(first + start, length, period) for start, length, period in runs_of(numbers)]
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that any run holds after its first period."""
    if not runs:
        return words
    kept = bytearray(b"\1") * len(words)
    for start, length, period in runs:
        kept[start + period : start + length] = bytes(length - period)
    return [w for w, keep in zip(words, kept) if keep]


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed``, one row per input row.

    ``runs`` lists start (a word's number, from 0), length and period of each run,
    by start, then period. ``collapsed`` holds the words that stay, joined by one
    space. A null text counts as empty: no runs, an empty ``collapsed``.
    """

    def step(batch):
        runs, collapsed = [], []
        for text in texts(batch):
            words = text.split()
            runs.append(text_runs(words))
            collapsed.append(b" ".join(collapse(words, runs[-1])).decode())
        return {"doc_id": batch.column("doc_id"), "runs": runs, "collapsed": collapsed}

    return map_batches(
        docs.selectExpr("cast(doc_id as long) doc_id", "text"), step,
        "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
