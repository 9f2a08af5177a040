"""A double-array trie over bytes (Aoe, "An efficient digital search algorithm", 1989)."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# For nodes with multiple children, the free-slot search starts this far below the highest used slot.
SEARCH_SLOTS = 256


class DoubleArrayTrie(NamedTuple):
    """State ``s`` transitions on byte ``b`` to ``t = base[s] + b`` if ``check[t] == s``.

    The root is state 0.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        children: list[dict[int, int]] = [{}]
        terminal_values = {}
        for key, value in values.items():
            node = 0
            for byte in key:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            terminal_values[node] = value

        bases = _choose_bases(children)
        size = max(bases) + 256
        trie = cls(*(np.full(size, fill_value, np.int32) for fill_value in (0, -1, -1)))
        states = {0: 0}
        for node, transitions in enumerate(children):
            trie.base[states[node]], trie.value[states[node]] = bases[
                node
            ], terminal_values.get(node, -1)
            for byte, child in transitions.items():
                states[child] = bases[node] + byte
                trie.check[states[child]] = states[node]
        return trie

    def matches(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and values of all keys that are a prefix of ``data[start:limit]``.

        The search is vectorised over all start positions and advances one byte per step.
        """
        states = np.zeros(len(starts), np.int32)
        ends = starts
        while len(starts):
            next_states = self.base[states] + data[ends]
            ends = ends + 1
            is_valid = self.check[next_states] == states
            matched = np.flatnonzero(is_valid & (self.value[next_states] >= 0))
            yield starts[matched], ends[matched], self.value[next_states[matched]]
            active = np.flatnonzero(is_valid & (ends < limits))
            starts = starts[active]
            ends = ends[active]
            limits = limits[active]
            states = next_states[active]


def _choose_bases(children: list[dict[int, int]]) -> list[int]:
    """Assign base offsets by first fit, highest fan-out first, so single-child nodes fill gaps."""
    occupied = bytearray(256 * (len(children) + 2))
    bases = [0] * len(children)
    max_slot = 0
    first_free = 256
    for node in sorted(range(len(children)), key=lambda node: -len(children[node])):
        if not children[node]:
            break
        first_byte, *other_bytes = sorted(children[node])
        first_free = occupied.find(0, first_free)
        slot = (
            occupied.find(0, max(first_free, max_slot - SEARCH_SLOTS))
            if other_bytes
            else first_free
        )
        while any(occupied[slot - first_byte + byte] for byte in other_bytes):
            slot = occupied.find(0, slot + 1)
        bases[node] = slot - first_byte
        for byte in (first_byte, *other_bytes):
            occupied[bases[node] + byte] = 1
        max_slot = max(max_slot, slot)
    return bases
