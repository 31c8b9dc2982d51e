"""A double-array trie of phrases that numpy walks from all positions of a text at once."""

from __future__ import annotations

import numpy as np

CELLS = 1 << 18  # tested at a time when a place for a state's children is sought


class PhraseTrie:
    """Phrases of equal length, as rows of positive word numbers.

    A state is a cell. The child of state ``s`` by word ``w`` is the cell
    ``base[s] + w`` if ``check`` names ``s`` there. Cell 0 is the root, and as
    a result of a walk it means that no phrase goes on like the text.
    """

    def __init__(self, phrases: np.ndarray):
        self.width = int(phrases.max(initial=0)) + 1
        self.base = np.zeros(2 * self.width + CELLS, np.int64)
        self.check = np.full(len(self.base), -1, np.int64)
        self.taken = np.zeros(len(self.base), bool)
        self.taken[0] = True
        self.first_open = 1
        states = np.zeros(len(phrases), np.int64)
        for words in phrases.T.astype(np.int64):
            self._add_children(np.unique(states * self.width + words))
            states = self.base[states] + words
        end = np.flatnonzero(self.taken)[-1] + 2  # the last cell stays free, walks that leave the array end there
        self.base, self.check = self.base[:end].astype(np.int32), self.check[:end].astype(np.int32)
        del self.taken

    def _reserve(self, cells: int) -> None:
        if cells > len(self.base):
            more = max(cells, 2 * len(self.base)) - len(self.base)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])
            self.taken = np.concatenate([self.taken, np.zeros(more, bool)])

    def _add_children(self, edges: np.ndarray) -> None:
        """Place the children of all states of one level: large families first, single children into the gaps."""
        parents, words = np.divmod(edges, self.width)
        states, starts, sizes = np.unique(parents, return_index=True, return_counts=True)
        many = np.flatnonzero(sizes > 1)
        for at in many[np.argsort(-sizes[many], kind="stable")]:
            family = words[starts[at]:starts[at] + sizes[at]]
            self.base[states[at]] = base = self._open_base(family)
            self.taken[base + family] = True
        single = np.flatnonzero(sizes == 1)
        self._reserve(np.count_nonzero(self.taken) + len(single) + self.width + 1)
        self.base[states[single]] = np.flatnonzero(~self.taken)[:len(single)] - words[starts[single]]
        cells = self.base[parents] + words
        self.taken[cells] = True
        self.check[cells] = parents

    def _open_base(self, family: np.ndarray) -> int:
        offsets = family - family[0]
        step = max(1, CELLS // len(family))
        start = self.first_open
        while True:
            self._reserve(start + step + self.width)
            free = start + np.flatnonzero(~self.taken[start:start + step])
            fits = ~self.taken[free[:, None] + offsets].any(axis=1)
            if fits.any():
                return int(free[fits.argmax()] - family[0])
            start += step
            self.first_open = start  # smaller families follow; single children fill what stays open

    def states(self, words: np.ndarray, length: int) -> np.ndarray:
        """For each position the state after its next ``length`` words, 0 if no phrase starts like that.

        Word number 0 belongs to no phrase.
        """
        words = words.astype(np.int64)
        states = np.zeros(len(words) - length + 1, np.int64)
        for level in range(length):
            word = words[level:level + len(states)]
            cells = self.base[states] + word
            known = (word > 0) & (np.take(self.check, cells, mode="clip") == states)
            if level:
                known &= states > 0
            states = np.where(known, cells, 0)
        return states
