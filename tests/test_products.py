"""The product master's CSV round trip and barcode checks on made-up rows."""

from batchmind.plans import products
from batchmind.sources.tables import PRODUCT_MASTER


def test_csv_round_trip_keeps_awkward_values(spark, tmp_path):
    # Made-up master rows: commas, quotes and line breaks inside names, leading zeros,
    # ideographic and trailing spaces, half-width katakana with a pipe, empty and NULL fields.
    rows = [
        (1, "0012345678905", "Tea, green 500ml"),
        (2, " 4901234567894", 'Cola "zero" 350ml'),
        (3, "4901234567894", "Bread\r\nsliced"),
        (4, None, "ﾃｨｯｼｭ|5箱　"),
        (5, "", "Soap #3 "),
        (6, "4500000000001", ""),
    ]
    master = spark.createDataFrame(rows, PRODUCT_MASTER)
    path = products.write_master_csv(master, str(tmp_path / "csv"))
    raw = open(path, "rb").read()
    assert raw.startswith(b"entry_id,jan_code,name\r\n") and not raw.startswith(b"\xef\xbb\xbf")
    back = {r.entry_id: (r.jan_code, r.name) for r in products.scan_master_csv(spark, path).collect()}
    want = {k: (code or None, name or None) for k, code, name in rows}
    assert back == want


def test_barcode_checks_and_conflicts(spark):
    # Made-up codes: valid, wrong check digit, too short, letters, padded, missing.
    rows = [(1, "4901234567894", "A"), (2, "4901234567890", "A"), (3, "490123456789", "B"),
            (4, "49012345678ab", "C"), (5, " 4901234567894 ", "A 2"), (6, None, "D"),
            (7, "4901234567894", "A　")]
    master = spark.createDataFrame(rows, PRODUCT_MASTER)
    got = {r.entry_id: (r.jan_code_clean, r.reason) for r in products.validate_barcodes(master).collect()}
    assert got == {1: ("4901234567894", None), 2: (None, "check_digit"), 3: (None, "length"),
                   4: (None, "length"), 5: ("4901234567894", None), 6: (None, "missing"),
                   7: ("4901234567894", None)}
    conflicts = products.name_conflicts(master).collect()
    assert [(r.jan_code, r.n_rows, r.n_names, r.names) for r in conflicts] == [
        ("4901234567894", 3, 2, ["A", "A 2"])]
