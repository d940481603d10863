import datetime as dt

import pytest

from arrears.functions.dates import date_key, with_parsed_date

D = dt.date(2024, 3, 4)
CASES = [
    ("04/03/2024", D), ("4-3-2024", D), ("04-Mar-2024", D), ("Mar 4, 2024", D), ("4 Thg 3 2024", D),
    ("04  thG 03 2024", D), ("2024-03-04", D), ("2024/03/04", D), ("20240304", D), ("04.03.2024", D),
    ("4 Mar 2024", D), (" \t04/03/2024 ", D),
    ("2024-03-25", dt.date(2024, 3, 25)), ("03/25/2024", dt.date(2024, 3, 25)),
    ("03-25-2024", dt.date(2024, 3, 25)), ("29/02/2024", dt.date(2024, 2, 29)),
    ("31 Thg 2 2024", None), ("4 Thg 13 2024", None), ("4 THG 3 2024", None), ("29/02/2023", None),
    ("31/02/2024", None), ("nan", None), ("None", None), ("NONE", None), ("", None), ("   ", None),
    (None, None), ("N/A", None), ("NULL", None), ("Sept 4, 2024", None), ("12.31.2024", None),
    ("2024-03-04 10:00", None), ("13/13/2024", None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(CASES)], "i int, raw string")
    out = with_parsed_date(df, "raw", "d").select("i", "d", date_key("d").alias("k")).collect()
    return {r["i"]: (r["d"], r["k"]) for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_dirty_date(parsed, i):
    raw, expected = CASES[i]
    assert parsed[i][0] == expected, raw


def test_date_key(parsed):
    assert parsed[0][1] == 20240304
    assert parsed[CASES.index(("nan", None))][1] is None
