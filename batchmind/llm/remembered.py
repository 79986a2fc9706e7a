"""A bounded memory of what a Python worker has worked out for pieces of text."""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Any

#: Bytes that one memory may take, counted with what Python itself needs for an entry.
MOST_BYTES = 96 << 20
ENTRY_BYTES = 110
#: Longer pieces, such as whole lines of languages without blanks, hardly ever return and are not kept.
LONGEST = 64


class Remembered(dict):
    """Maps pieces of text to what was kept for them, and starts afresh once it takes more than MOST_BYTES.

    With ``compute``, a missing piece is worked out by that function and kept.
    """

    def __init__(self, compute: Callable[[str], Any] | None = None):
        super().__init__()
        self.compute, self.bytes = compute, 0

    def __missing__(self, piece: str) -> Any:
        value = self.compute(piece)
        self.keep(piece, value)
        return value

    def keep(self, piece: str, value: Any) -> None:
        if len(piece) > LONGEST:
            return
        self.bytes += ENTRY_BYTES + sys.getsizeof(piece) + sys.getsizeof(value)
        if self.bytes > MOST_BYTES:
            self.clear()
            self.bytes = 0
        self[piece] = value
