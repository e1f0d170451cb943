"""Periodic runs: stretches of words that repeat themselves over and over.

A suffix automaton holds every run of words of a text; its suffix links form a
tree.  Words are then appended one by one.  The path from the text so far to the
root of the tree are all its endings, and every node is coloured by where its
words last ended.  Link-cut access recolours the path, one segment of equal
colour at a time.  A segment whose longest words are at least as long as the way
from their previous end to the new one is a square, and that length says how far
back the run goes.
"""

import numpy as np
from pyspark.sql import DataFrame

from touchline.llm.hashing import grams, word_hashes
from touchline.llm.text import map_partition, utf8, with_identity


class SuffixTree:
    """The suffix links of a text's suffix automaton as a link-cut tree.

    Preferred paths are splay trees ordered by depth.  ``colour``, valid at the
    top of a splay tree, is where the words of that path last ended.  Node 0 is
    no node, 1 the root.
    """

    def __init__(self, words: list[int]):
        length, link, following = [0, 0], [0, 0], [{}, {}]
        self.ends, last = [], 1
        for word in words:
            new = len(length)
            length.append(length[last] + 1)
            following.append({})
            node = last
            while node and word not in following[node]:
                following[node][word] = new
                node = link[node]
            if not node:
                link.append(1)
            elif length[at := following[node][word]] == length[node] + 1:
                link.append(at)
            else:
                copy = new + 1
                length.append(length[node] + 1)
                following.append(dict(following[at]))
                link += [copy, link[at]]
                link[at] = copy
                while node and following[node].get(word) == at:
                    following[node][word] = copy
                    node = link[node]
            last = new
            self.ends.append(new)
        self.length, self.up = length, link
        self.left, self.right, self.colour = [0] * len(length), [0] * len(length), [0] * len(length)

    def _splay(self, node: int) -> None:
        up, left, right = self.up, self.left, self.right

        def rotate(x: int, p: int) -> None:
            above = up[p]
            if left[p] == x:
                inner = left[p] = right[x]
                right[x] = p
            else:
                inner = right[p] = left[x]
                left[x] = p
            if inner:
                up[inner] = p
            up[p], up[x] = x, above
            if above and left[above] == p:
                left[above] = x
            elif above and right[above] == p:
                right[above] = x
            else:
                self.colour[x] = self.colour[p]

        while (parent := up[node]) and (left[parent] == node or right[parent] == node):
            above = up[parent]
            if above and (left[above] == parent or right[above] == parent):
                same_side = (left[above] == parent) == (left[parent] == node)
                rotate(*((parent, above) if same_side else (node, parent)))
                parent = up[node]
            rotate(node, parent)

    def access(self, end: int) -> list[tuple[int, int]]:
        """Append word ``end``, counted from 1: recolour the path of the text so
        far and return each segment's previous end and longest length."""
        node, below, segments = self.ends[end - 1], 0, []
        while node:
            self._splay(node)
            colour = self.colour[node]
            if colour:
                segments.append((colour, self.length[node]))
            if cut := self.right[node]:
                self.colour[cut] = colour
            self.right[node] = below
            below, node = node, self.up[node]
        self.colour[below] = end
        return segments


def repeating_parts(hashes: np.ndarray, exponent: int, min_words: int) -> list[tuple[int, int]]:
    """``(start, end)`` of the parts of a text that runs can lie in.

    A run holds each of its three-word sequences at least ``often`` times, so it
    lies among words covered by such sequences, and so on within that part.
    """
    often = min(exponent - 1, max(min_words, exponent) - 2)
    if often < 2:
        return [(0, len(hashes))]
    found, open_parts = [], [(0, len(hashes))]
    while open_parts:
        start, end = open_parts.pop()
        if end - start < min_words:
            continue
        _, which, times = np.unique(grams(hashes[start:end], 3), return_inverse=True, return_counts=True)
        covered = np.zeros(end - start + 2, bool)
        for shift in (1, 2, 3):
            covered[shift : shift + len(which)] |= times[which] >= often
        edges = np.flatnonzero(covered[1:] != covered[:-1]).tolist()
        parts = [(start + a, start + b) for a, b in zip(edges[::2], edges[1::2])]
        if parts == [(start, end)]:
            found += parts
        else:
            open_parts += parts
    return found


def find_runs(words: list[bytes], exponent: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in ``words``, in this order."""
    if len(words) < min_words:
        return []
    hashes, found = word_hashes(words), {}
    for first, last in repeating_parts(hashes, exponent, min_words):
        tree = SuffixTree(np.unique(hashes[first:last], return_inverse=True)[1].tolist())
        for end in range(1, last - first + 1):
            for previous, length in tree.access(end):
                period = end - previous
                if length >= (exponent - 1) * period and length + period >= min_words:
                    found[first + end - length - period, period] = length + period
    return sorted((start, length, period) for (start, period), length in found.items())


def periodic_runs(docs: DataFrame, exponent: int = 4, min_words: int = 6) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id``, ``text_key``,
    ``runs``, the ``strongest`` of them and ``collapsed_text``.

    A run is a stretch of words with smallest period ``period``, at least
    ``exponent`` periods and ``min_words`` words long, that no neighbouring word
    extends; ``start`` counts words from 0.  The strongest has the most periods,
    then the smallest start and period.  The collapsed text holds the words, with
    one space between them, that no run repeats: each run's first period stays.
    Null texts and texts without words have no runs and collapse to nothing.
    ``exponent`` is at least 2.
    """
    if exponent < 2:
        raise ValueError("a run has at least two periods")

    def rows_of(batches):
        for batch in (b.slice(i, 500) for b in batches for i in range(0, len(b), 500)):
            for doc_id, text_key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2))):
                words = text.split()
                runs = find_runs(words, exponent, min_words)
                strongest = None
                if runs:
                    keep = np.ones(len(words), bool)
                    for run in runs:
                        start, length, period = run
                        keep[start + period : start + length] = False
                        if strongest is None or length * strongest[2] > strongest[1] * period:
                            strongest = run
                    words = [word for word, stays in zip(words, keep.tolist()) if stays]
                yield doc_id, text_key, [_named(run) for run in runs], strongest and _named(strongest), b" ".join(words).decode()

    run = "struct<start: long, length: long, period: long>"
    return map_partition(
        with_identity(docs), rows_of,
        f"doc_id long, text_key long, runs array<{run}>, strongest {run}, collapsed_text string", chunk=500,
    )


def _named(run: tuple[int, int, int]) -> dict[str, int]:
    return dict(zip(("start", "length", "period"), run))
