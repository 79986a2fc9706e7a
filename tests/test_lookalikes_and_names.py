"""Receipt lookalikes and product names against plain loops over all pairs."""

import os
import unicodedata

import numpy as np
import pytest
from comparing import data_root
from batchmind.operators import lookalikes, name_matching
from batchmind.plans import products
from batchmind.sources.tables import PRODUCT_MASTER, SHOP_LISTINGS, read_table


def test_areas_hold_few_pictures_and_lose_no_lookalike():
    places = np.random.default_rng(4).normal(0, 15, (4_000, 5))
    areas = lookalikes.divide(places, 250)
    home = [x[0] for x in lookalikes.areas_within(areas, places, 0.0)]
    assert max(home.count(i) for i in set(home)) <= 250
    near = lookalikes.areas_within(areas, places + 5.9, lookalikes.ALIKE)
    assert all(i in x for i, x in zip(home, near)) and sum(map(len, near)) < len(places) * len(set(home)) / 2


def pairs(text):
    plain = "".join(unicodedata.normalize("NFKC", text or "").lower().split())
    return {plain[i:i + 2] for i in range(len(plain) - 1)}


def expected_matches(listings, valid):
    names = [(code, pairs(name)) for code, name in set(valid)]
    want = set()
    for listing_id, title in listings:
        mine, best = pairs(title), {}
        for code, other in names:
            if mine & other:
                best[code] = max(best.get(code, 0), len(mine & other) / len(mine | other))
        top = max(best.values(), default=0.0)
        codes = [c for c, s in best.items() if s == top]
        outcome = "unmatched" if top < 0.5 else "matched" if len(codes) == 1 else "ambiguous"
        want.add((listing_id, codes[0] if outcome == "matched" else None, top, outcome))
    return want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_listings_get_the_barcode_of_the_most_similar_name(spark, folder):
    tables = os.path.join(data_root(), folder)
    listings = [(r.listing_id, r.title) for r in read_table(spark, tables, "shop_listings").collect()]
    valid = products.validate_barcodes(read_table(spark, tables, "product_master")).filter("reason is null").collect()
    got = products.listing_barcode_match_job(spark, tables).collect()
    want = expected_matches(listings, [(r.jan_code_clean, r.name) for r in valid])
    assert set(map(tuple, got)) == want and len(got) == len(listings)
    assert {r.outcome for r in got} >= {"matched", "unmatched"}


def test_rounds_find_the_best_names_at_every_similarity(spark):
    rng = np.random.default_rng(6)
    names = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 14))) for _ in range(60)]
    titles = ["".join(rng.choice(list("abcdefghij"), rng.integers(1, 16))) for _ in range(120)] + names[:5]
    got = name_matching.most_similar_names(spark.createDataFrame(list(enumerate(titles)), "id long, text string"),
                                           spark.createDataFrame([(f"{i:02}", x) for i, x in enumerate(names)], "label string, text string"))
    for r in got.collect():
        mine = pairs(titles[r.id])
        similar = [len(mine & pairs(x)) / max(1, len(mine | pairs(x))) for x in names]
        best = [f"{i:02}" for i, x in enumerate(similar) if x == max(similar) > 0]
        assert (r.similarity, r.first_label, r.last_label) == (max(similar), best[0] if best else None, best[-1] if best else None)


def test_names_that_differ_only_in_rarer_pairs_are_compared_as_one(spark):
    names = [([i, 900, 901], f"{i:02}", f"{i:02}") for i in range(20)] + [([900, 901], "x", "y")]
    filed = name_matching.rests(spark.createDataFrame(names, "ordered array<long>, low string, high string"))
    rows = {(r.at_of_name, r.size_of_name, tuple(r.rest), r.low, r.high) for r in filed.filter("pair >= 900").collect()}
    assert rows == {(1, 3, (900, 901), "00", "19"), (2, 3, (901,), "00", "19"), (0, 2, (900, 901), "x", "y"), (1, 2, (901,), "x", "y")}
    assert filed.count() == 24


def test_repeated_ids_and_missing_texts_keep_a_row_each(spark):
    texts = spark.createDataFrame([(1, "red tea 50g"), (1, "red tea 50g"), (1, "blue tea 50g"), (None, "50g"), (2, None), (2, "")],
                                  "id long, text string")
    names = spark.createDataFrame([("a", "red tea 50g"), ("b", "red tea 50g"), (None, "red tea 50g"), ("c", None), ("d", "milk 50g")],
                                  "label string, text string")
    got = sorted(map(tuple, name_matching.most_similar_names(texts, names).collect()), key=str)
    assert got == sorted([(1, 1.0, "a", "b"), (1, 1.0, "a", "b"), (1, 5 / 12, "a", "b"), (None, 1 / 3, "d", "d"),
                          (2, 0.0, None, None), (2, 0.0, None, None)], key=str)


def test_case_width_and_white_space_do_not_matter(spark):
    master = spark.createDataFrame([(1, "4901234567894", "ｺｰﾋｰ 500ML"), (2, "4901234567894", "Coffee"), (3, "4006381333931", "Tea  Ａ"),
                                    (4, "9780201379624", "tea a"), (5, None, "Soap"), (6, "9780201379624", "")], PRODUCT_MASTER)
    titles = ["コーヒー５００ｍｌ", "T E A a", "soap", None, "　", "x", "COFFEE beans from afar"]
    listings = spark.createDataFrame([(i, "s", t, None) for i, t in enumerate(titles)], SHOP_LISTINGS)
    got = {r.listing_id: r for r in products.listing_barcodes(listings, master).collect()}
    assert (got[0].jan_code, got[0].similarity) == ("4901234567894", 1.0)
    assert (got[1].jan_code, got[1].similarity, got[1].outcome) == (None, 1.0, "ambiguous")
    assert all(got[i][1:] == (None, 0.0, "unmatched") for i in (2, 3, 4, 5)) and 0 < got[6].similarity < 0.5
    assert {r.outcome for r in products.listing_barcodes(listings, master.limit(0)).collect()} == {"unmatched"}
    assert name_matching.letter_pairs("aaa") == [97 * name_matching.CODE_POINTS + 97]
