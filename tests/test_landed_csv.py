"""Landed comma-separated lines: made-up files with odd lines of every kind."""
from parcelcast.sources import landed_csv


def _lines(spark, files):
    rows = [(name, i + 1, text) for name, texts in files.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


FILES = {
    "a.csv": [
        "Id,Price,Note,Flag",
        '1,100.5,"quoted, with comma",True',
        '2,NA,"she said ""hi""",False',
        "",
        "Id,Price,Note,Flag",
        "3,7,plain",
        "4,8,x,True,extra",
        "5,9.25,tail\r",
    ],
    "b.csv": [
        "Id,Price,Note,Flag",
        "6,,None,false",
    ],
}


def test_scan_splits_fields_and_pads_short_rows(spark):
    scanned = landed_csv.scan_records(landed_csv.spread(_lines(spark, FILES)))
    got = {r.Id: (r.Price, r.Note, r.Flag) for r in scanned.collect()}
    assert got == {
        "1": ("100.5", "quoted, with comma", "True"),
        "2": ("NA", 'she said "hi"', "False"),
        "3": ("7", "plain", None),
        "5": ("9.25", "tail", None),
        "6": ("", "None", "false"),
    }


def test_malformed_lines_are_quarantined_with_reason(spark):
    bad = landed_csv.malformed_lines(_lines(spark, FILES))
    got = sorted((r.file_name, r.line_no, r.reason) for r in bad.collect())
    assert got == [("a.csv", 5, "repeated_header"), ("a.csv", 7, "too_many_fields")]


def test_null_tokens_and_inferred_types(spark):
    lines = _lines(spark, FILES)
    typed, types = landed_csv.typed_records(lines)
    assert dict(types) == {"Id": "bigint", "Price": "double", "Note": "string", "Flag": "boolean"}
    got = {r.Id: (r.Price, r.Note, r.Flag) for r in typed.collect()}
    assert got[2] == (None, 'she said "hi"', False)
    assert got[6] == (None, None, False)
    assert got[5] == (9.25, "tail", None)


def test_every_header_adds_its_columns(spark):
    files = {f"f{i:04d}.csv": [f"Id,c{i}"] for i in range(1_100)}
    layout = landed_csv.header_layout(_lines(spark, files))
    assert layout.columns == ("Id", *[f"c{i}" for i in range(1_100)])
