"""A cuckoo filter that grows from the keys it indexes."""

from __future__ import annotations

from array import array

SLOTS = 4
MOST_MOVES = 200


class CuckooIndex:
    """Live digests of one bucket of content.

    The filter answers most lookups of unknown digests from a two-byte
    fingerprint in one of two cells of four slots.  A fingerprint that is there
    only says "perhaps": the lookup then goes to the stored digests.  When an
    insertion finds no slot after many moves, the filter is rebuilt at twice
    the size from the stored digests.
    """

    def __init__(self, cells: int = 64):
        self.entries: dict[bytes, list[int]] = {}
        self.checked = 0
        self._clear(cells)

    def _clear(self, cells: int) -> None:
        self.cells = cells
        self.slots = array("H", bytes(2 * SLOTS * cells))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[-2:], "little") or 1
        one = int.from_bytes(digest[-10:-2], "little") & (self.cells - 1)
        return mark, one, self._other(one, mark)

    def _other(self, cell: int, mark: int) -> int:
        return (cell ^ (mark * 0x5BD1E995)) & (self.cells - 1)

    def _slot(self, cell: int, mark: int) -> int:
        """The slot of a cell that holds ``mark`` (0: a free one), or -1."""
        at = cell * SLOTS
        for i in range(at, at + SLOTS):
            if self.slots[i] == mark:
                return i
        return -1

    def find(self, digest: bytes) -> list[int] | None:
        """The entry of a live digest."""
        mark, one, two = self._places(digest)
        if self._slot(one, mark) < 0 and self._slot(two, mark) < 0:
            return None
        self.checked += 1
        return self.entries.get(digest)

    def insert(self, digest: bytes, entry: list[int]) -> None:
        """Add a digest that isn't live yet."""
        self.entries[digest] = entry
        if not self._place(digest):
            self._grow()

    def delete(self, digest: bytes) -> bool:
        """Forget a digest; whether it was live."""
        if self.find(digest) is None:
            return False
        del self.entries[digest]
        mark, one, two = self._places(digest)
        at = self._slot(one, mark)
        self.slots[at if at >= 0 else self._slot(two, mark)] = 0
        return True

    def _place(self, digest: bytes) -> bool:
        mark, one, two = self._places(digest)
        for cell in (one, two):
            if (at := self._slot(cell, 0)) >= 0:
                self.slots[at] = mark
                return True
        cell = two
        for move in range(MOST_MOVES):
            at = cell * SLOTS + (mark + move) % SLOTS
            mark, self.slots[at] = self.slots[at], mark
            cell = self._other(cell, mark)
            if (free := self._slot(cell, 0)) >= 0:
                self.slots[free] = mark
                return True
        return False

    def _grow(self) -> None:
        """Rebuild at twice the size, again if need be, from the stored digests."""
        cells = self.cells
        while True:
            cells *= 2
            self._clear(cells)
            if all(map(self._place, self.entries)):
                return
