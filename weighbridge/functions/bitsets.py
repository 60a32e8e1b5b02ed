"""SQL expression builders for sets of small integers stored as bitsets across BIGINT columns."""

from __future__ import annotations

from collections.abc import Iterable

# Usable bits per BIGINT, excluding the sign bit.
WORD_BITS = 63


class BitsetColumns:
    """BIGINT columns that encode a subset of `range(size)` for each row.

    The `other` operand of each operation is a SQL array expression with one BIGINT per column, as returned by
    `constant`.
    """

    def __init__(self, prefix: str, size: int) -> None:
        offsets = range(0, max(size, 1), WORD_BITS)
        self.ranges = {
            f"{prefix}_{offset}": range(offset, min(offset + WORD_BITS, size))
            for offset in offsets
        }

    def constant(self, positions: Iterable[int]) -> str:
        """Return a SQL array literal with the given bit positions set."""
        position_set = set(positions)
        return f"array({', '.join(word(position_set.intersection(bit_range)) for bit_range in self.ranges.values())})"

    def intersects(self, other: str) -> str:
        """Return a SQL predicate that checks whether the row's bitset intersects `other`."""
        return " OR ".join(f"{bits} != 0" for bits in self._common(other))

    def least_common(self, other: str) -> str:
        """Return a SQL expression for the lowest bit position set in both bitsets (null if they are disjoint)."""
        branches = [
            f"WHEN {bits} != 0 THEN {bit_range.start} + bit_count(({bits} & -{bits}) - 1)"
            for bits, bit_range in zip(
                self._common(other), self.ranges.values(), strict=True
            )
        ]
        return f"CASE {' '.join(branches)} END"

    def is_common(self, other: str, position: str) -> str:
        """Return a SQL predicate that checks whether the bit at `position` is set in both bitsets."""
        words = f"array({', '.join(self._common(other))})"
        return f"bit_get({words}[CAST({position} DIV {WORD_BITS} AS INT)], {position} % {WORD_BITS}) = 1"

    def _common(self, other: str) -> list[str]:
        return [
            f"({name} & {other}[{index}])" for index, name in enumerate(self.ranges)
        ]


def word(positions: Iterable[int]) -> str:
    """Return a BIGINT literal with the given bit positions set. All positions must be in one column's range."""
    return f"{sum(1 << position % WORD_BITS for position in positions)}L"
