"""Finding pictures of the same receipt without comparing every two of them.

A picture is known by the brightness of a grid of cells, relative to its mean. Two
pictures look alike if their cells differ by at most ``ALIKE`` on average. Then
any weighing of the cells with +1 and -1 differs by no more either. Such patterns
divide the pictures into areas: again and again, an area is halved by the pattern
in which fewest of its pictures lie within ``ALIKE`` of the middle. Each picture is
filed in one area and asks in all those where something like it could be filed, so
more pictures make more areas, not fuller ones.

Only the earliest lookalike is wanted. In each area the filed pictures are gone
through by age, and who has found one asks no further, so many copies of one slip
cost little. Pictures that differ too much in some pattern aren't compared cell by
cell. A crowded area is split over tasks, which the asking ones all visit.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchmind.codecs import raster
from batchmind.operators.images import frames
from batchmind.operators.persist import materialize
from batchmind.session import ship_package

GRID, ALIKE = 16, 6.0
#: Pictures that the areas are made from at most, and those of them in an area at least.
SAMPLE, LEAST = 10_000, 50
#: The part of an area's pictures that may have to ask in both of its halves.
ASTRIDE = 0.75
#: Pictures filed in one task at most, on average, and those compared at once. Four times as many may ask in a task.
CROWD, BLOCK = 5_000, 128
#: Patterns that are compared before the cells are, the first few of them for all pairs.
PATTERNS, FIRST = 24, 3
#: What sums of cells may differ by for being rounded.
ROUNDING = 1e-3


def cell_brightness(height: int, width: int, pixels: bytes) -> np.ndarray | None:
    """The mean value of each of GRID x GRID cells minus that of all; None for pictures too small for the grid."""
    if min(height, width) < GRID:
        return None
    rows, columns = (np.arange(GRID + 1) * n // GRID for n in (height, width))
    summed = np.add.reduceat(raster.as_array(height, width, pixels).sum(2, dtype="int64"), rows[:-1], 0)
    cells = np.add.reduceat(summed, columns[:-1], 1) / (3 * np.outer(np.diff(rows), np.diff(columns)))
    return (cells - cells.mean()).reshape(-1)


def sign_patterns() -> np.ndarray:
    """All products of the stripes of +1 and -1 along both sides of the grid that halve it evenly, one a row."""
    stripes = np.ones((1, 1))
    while len(stripes) < GRID:
        stripes = np.block([[stripes, stripes], [stripes, -stripes]])
    return np.kron(stripes, stripes)[1:]


def brightness(pictures: DataFrame) -> DataFrame:
    """id, at, cells (binary) and the picture's ``place`` under each pattern, for the pictures that can be compared.

    ``pictures`` has id, at and data (PNG or PPM bytes).
    """

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        patterns = sign_patterns()

        def rows():
            for batch in batches:
                for number, at, data in zip(batch["id"], batch["at"], batch["data"]):
                    found = raster.try_decode(data)
                    cells = None if found is None else cell_brightness(*found)
                    if cells is not None:
                        yield number, at, cells.tobytes(), patterns @ cells / cells.size

        return frames(rows(), ["id", "at", "cells", "place"])

    return pictures.select("id", "at", "data").mapInPandas(measure, "id long, at long, cells binary, place array<double>")


def divide(places: np.ndarray, most: float) -> tuple | int:
    """Areas of at most ``most`` places where that can be had: an area's number, or (pattern, middle, below, rest)."""
    numbers = itertools.count()

    def area(inside: np.ndarray) -> tuple | int:
        if len(inside) > most:
            middle = np.median(inside, 0)
            astride = (np.abs(inside - middle) <= ALIKE).mean(0)
            pattern = int(astride.argmin())
            if astride[pattern] <= ASTRIDE:
                below = inside[:, pattern] < middle[pattern]
                return pattern, float(middle[pattern]), area(inside[below]), area(inside[~below])
        return next(numbers)

    return area(places)


def areas_within(areas: tuple | int, places: np.ndarray, reach: float) -> list[list[int]]:
    """For each place the areas that have places no further than ``reach`` from it in any pattern."""
    found: list[list[int]] = [[] for _ in places]

    def visit(area: tuple | int, rows: np.ndarray) -> None:
        if isinstance(area, int):
            for row in rows.tolist():
                found[row].append(area)
        elif len(rows):
            pattern, middle, below, rest = area
            at = places[rows, pattern]
            visit(below, rows[at < middle + reach])
            visit(rest, rows[at >= middle - reach])

    visit(areas, np.arange(len(places)))
    return found


def earliest_alike(filed: pd.DataFrame, asking: pd.DataFrame) -> np.ndarray:
    """For each asking picture the row of the first filed one that looks like it, or -1; filed ones come by age."""
    known, asked = (np.frombuffer(b"".join(x["cells"]), "float64").reshape(-1, GRID * GRID) for x in (filed, asking))
    found, left = np.full(len(asked), -1), np.arange(len(asked))
    if not len(known) or not len(asked):
        return found
    patterns = sign_patterns().T / GRID**2
    patterns = patterns[:, np.argsort(-(known @ patterns).std(0), kind="stable")[:PATTERNS]]
    known_at, asked_at = ((x @ patterns).astype("float32") for x in (known, asked))
    for start in range(0, len(known), BLOCK):
        block_at = known_at[start:start + BLOCK]
        for part in np.array_split(left, len(left) // BLOCK + 1):
            part_at = asked_at[part]
            near = np.ones((len(part), len(block_at)), bool)
            for i in range(FIRST):
                near &= np.abs(part_at[:, i, None] - block_at[:, i]) <= ALIKE + ROUNDING
            row, other = np.nonzero(near)
            near = (np.abs(part_at[row] - block_at[other]) <= ALIKE + ROUNDING).all(1)
            row, other = part[row[near]], start + other[near]
            for at in range(0, len(row), BLOCK * GRID):
                a, b = row[at:at + BLOCK * GRID], other[at:at + BLOCK * GRID]
                alike = np.abs(asked[a] - known[b]).mean(1) <= ALIKE
                a, first = np.unique(a[alike], return_index=True)
                found[a] = np.where(found[a] < 0, b[alike][first], found[a])
        left = left[found[left] < 0]
        if not len(left):
            break
    return found


def first_lookalikes(pictures: DataFrame) -> DataFrame:
    """(id, first_id) for each picture that an earlier one looks like; ``first_id`` is the earliest of these.

    ``pictures`` has id, at (a number that orders them, then id) and data.
    Pictures that can't be decoded or are smaller than the grid are left out.
    """
    spark = pictures.sparkSession
    ship_package(spark)
    measured = materialize(brightness(pictures), spark, "lookalikes", "measured")
    # Equal pictures are one, which came with the first of them.
    distinct = materialize(measured.groupBy("cells").agg(
        F.min(F.struct("at", "id")).alias("first"), F.first("place").alias("place")), spark, "lookalikes", "distinct")
    share = min(1.0, SAMPLE / max(1, distinct.count()))
    # The sample only says where to divide; every picture is filed and asks.
    sample = distinct.sample(share, seed=1).limit(2 * SAMPLE).select("place").toPandas()["place"]
    areas = divide(np.array(sample.tolist()).reshape(-1, GRID * GRID - 1), max(LEAST, CROWD * share))

    @F.pandas_udf("home array<int>, near array<int>")
    def places_in_areas(places: pd.Series) -> pd.DataFrame:
        at = np.array(places.tolist())
        return pd.DataFrame({"home": areas_within(areas, at, 0.0), "near": areas_within(areas, at, ALIKE + ROUNDING)})

    placed = materialize(distinct.select("cells", "first", places_in_areas("place").alias("areas")), spark, "lookalikes", "placed")
    filed = placed.select("cells", "first", F.col("areas.home")[0].alias("area"))
    asking = placed.select("cells", "first", F.explode("areas.near").alias("area"))
    # Each part of an area's filed pictures meets each part of those that ask there.
    parts = filed.groupBy("area").agg(F.ceil(F.count("*") / CROWD).alias("parts")).join(
        asking.groupBy("area").agg(F.ceil(F.count("*") / (4 * CROWD)).alias("others")), "area")

    def part_of(parts: str) -> Column:
        return F.pmod(F.xxhash64("cells"), F.col(parts))

    def all_of(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))

    filed = filed.join(F.broadcast(parts), "area").withColumn("part", part_of("parts")).withColumn("other", all_of("others"))
    asking = asking.join(F.broadcast(parts), "area").withColumn("other", part_of("others")).withColumn("part", all_of("parts"))

    def compare(pictures: pd.DataFrame) -> pd.DataFrame:
        filed = pictures[pictures["filed"]].sort_values(["at", "id"], ignore_index=True)
        asking = pictures[~pictures["filed"]]
        row = earliest_alike(filed, asking)
        hit = row >= 0
        return pd.DataFrame({"cells": asking["cells"][hit].to_numpy(), "at": filed["at"].to_numpy()[row[hit]],
                             "first_id": filed["id"].to_numpy()[row[hit]]})

    group = ["area", "part", "other"]
    filed, asking = (x.select(*group, "cells", "first.at", "first.id", F.lit(is_filed).alias("filed"))
                     for x, is_filed in ((filed, True), (asking, False)))
    met = filed.unionByName(asking).groupBy(*group).applyInPandas(compare, "cells binary, at long, first_id long")
    earliest = met.groupBy("cells").agg(F.min(F.struct("at", "first_id")).alias("found"))
    return measured.join(earliest, "cells").filter(F.struct("found.at", "found.first_id") < F.struct("at", "id")).select(
        "id", "found.first_id")
