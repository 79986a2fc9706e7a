"""Pictures far larger than the files that hold them, all PNG row filters, and drawn scores."""

import datetime as dt
import struct
import zlib

import numpy as np
import pytest
from batchmind.operators import images as im


def test_rows_are_handed_on_by_size():
    rows = [(i, [(b"x" * 40,)]) for i in range(10)]
    parts = list(im.frames(rows, ["id", "data"], size=100))
    assert [len(p) for p in parts] == [3, 3, 3, 1]
    assert [i for p in parts for i in p["id"]] == list(range(10))


def test_scores_are_drawn_and_cut_at_the_edge():
    px = np.zeros((12, 40, 3), np.uint8)
    im.draw_score(px, "1", 2, 1)
    lit = (px == im.GREEN_BGR).all(axis=2)
    assert ["".join(".#"[int(v)] for v in row[2:8:2]) for row in lit[1:11:2]] == [".#.", "##.", ".#.", ".#.", "###"]
    assert lit.sum() == 4 * 8
    for x, y in ((-3, -4), (38, 8), (100, 100), (-100, -100)):
        im.draw_score(px, "0.98", x, y)
    im.draw_score(px, None, 0, 0)
