"""A run-compressed Burrows-Wheeler index of many short texts, and their long matches with earlier documents.

The rows of the transform are all suffixes in order, each with the byte before it.  In repetitive text
neighbouring rows mostly have the same byte, so only runs are kept: where each starts, where its first row's
longer suffix lies (the others follow it), and a sample, the earliest document that has the run's first bytes.

A text is streamed from its end.  Each step adds the byte before and moves to the longer suffix's row.
As soon as the match is long enough, the run's sample tells whether an earlier document has it too.
"""

from __future__ import annotations

import numpy as np


def group_heads(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    heads = np.ones(len(ordered), bool)
    heads[1:] = ordered[1:] != ordered[:-1]
    return heads


def first_of_group(heads: np.ndarray) -> np.ndarray:
    """For each place, where its group starts."""
    return np.maximum.accumulate(np.where(heads, np.arange(len(heads)), 0))


class RunIndex:
    """Index of ``texts`` (UTF-8) of the documents ``docs``, for matches of ``length`` bytes."""

    def __init__(self, texts: list[bytes], docs: np.ndarray, length: int):
        self.docs, self.length = docs, length
        self.sizes = np.array([len(t) for t in texts], "i8")
        # UTF-8 has no byte above 0xF4, so all can move up by one and leave 0 for the end of a text.
        data = np.frombuffer(b"\xff".join([*texts, b""]) + bytes(8), "u1") + np.uint8(1)
        n = len(data) - 8
        to_end = np.repeat(np.cumsum(self.sizes + 1) - 1, self.sizes + 1) - np.arange(n)
        ranks, context = self._ranks(data, to_end)
        rows = np.argsort(ranks, kind="stable")  # equal suffixes stay in the order of their texts

        before = data[:n][rows - 1]
        contexts = group_heads(context[rows])
        earliest = np.minimum.reduceat(np.repeat(docs, self.sizes + 1)[rows], np.flatnonzero(contexts))
        self.starts = np.flatnonzero(group_heads(before) | contexts & (to_end[rows] >= length))
        self.samples = earliest[np.cumsum(contexts)[self.starts] - 1]
        lengths = np.diff(self.starts, append=n)
        by_byte = np.argsort(before[self.starts], kind="stable")
        self.longer = np.empty(len(self.starts), "i8")
        self.longer[by_byte] = np.cumsum(lengths[by_byte]) - lengths[by_byte]

    def _ranks(self, data: np.ndarray, to_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each suffix's place in the order of all, and in the order by the first ``length`` bytes alone.

        Suffixes are ordered by 8 bytes, then by pairs of places for up to twice as many, until all have ended.
        """
        n = len(to_end)
        eight = np.ndarray((n,), ">u8", data, strides=(1,)).astype("u8")
        beyond = (8 * np.maximum(7 - to_end, 0)).astype("u8")  # bits after the end of the text
        eight = eight >> beyond << beyond
        order = np.argsort(eight)
        ranks = np.empty(n, "i8")
        ranks[order] = first_of_group(group_heads(eight[order]))
        known, context = 8, None
        while known < self.length or (to_end >= known).any():
            if known == self.length:
                context = ranks.copy()
            step = min(known, self.length - known) if known < self.length else known
            rest = np.flatnonzero(to_end >= known)
            pairs = ranks[rest] * n + ranks[rest + step]
            order = np.argsort(pairs)
            pairs = pairs[order]
            own = pairs // n
            ranks[rest[order]] = own + first_of_group(group_heads(pairs)) - first_of_group(group_heads(own))
            known += step
        return ranks, ranks if context is None else context

    def repeated(self) -> tuple[np.ndarray, np.ndarray]:
        """``text`` and ``start`` of each string of ``length`` bytes that an earlier document has, in order."""
        texts = np.argsort(-self.sizes, kind="stable")  # the longest first, so that those at hand are a prefix
        sizes, docs, rows = self.sizes[texts], self.docs[texts], texts.copy()
        found = [(np.empty(0, "i8"),) * 2]
        for matched in range(int(sizes.max(initial=-1)) + 1):
            left = int(np.searchsorted(-sizes, -matched, "right"))
            rows = rows[:left]
            run = np.searchsorted(self.starts, rows, "right") - 1
            if matched >= self.length:
                later = np.flatnonzero(self.samples[run] < docs[:left])
                found.append((texts[later], sizes[later] - matched))
            rows = self.longer[run] + rows - self.starts[run]
        text, start = (np.concatenate(c) for c in zip(*found))
        order = np.lexsort((start, text))
        return text[order], start[order]
