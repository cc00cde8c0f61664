from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from celltide.functions.parsing import read_text, split_csv
from celltide.schemas import DATE, DOUBLE, FLOAT, INT, STRING, TIMESTAMP
from tests.support import make_df

# Synthetic inputs, most of them deliberately malformed.
VALID_INPUTS = {
    INT: {"7": 7, "+7": 7, "-2147483648": -(2**31)},
    FLOAT: {"1.5": 1.5, "-.5": -0.5, "5.": 5.0, "2E2": 200.0},
    DOUBLE: {"1e40": 1e40},
    DATE: {"2025-11-02": date(2025, 11, 2)},
    TIMESTAMP: {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-11-02 01:30:00.25": datetime(2025, 11, 2, 1, 30, 0, 250_000),
    },
    STRING: {" a ": " a "},
}
INVALID_INPUTS = {
    INT: ["7.0", "1e2", "2147483648", " 7", "7\n", "٧"],
    FLOAT: [
        "nan",
        "NaN",
        "Infinity",
        "NIL",
        "12,5",
        "1d",
        "0x1p3",
        "1e40",
        "1.5 ",
        ".",
    ],
    DOUBLE: ["1e400"],
    DATE: ["2025", "2025-02-30", "2025-11-02T00:00:00"],
    TIMESTAMP: ["2025-11-02", "2025-11-02T24:00:00", "2025-11-02T01:30:00Z", "now"],
    STRING: [],
}


@pytest.mark.parametrize("kind", VALID_INPUTS, ids=str)
def test_parses_valid_text_and_returns_null_otherwise(spark, kind):
    expected = VALID_INPUTS[kind] | dict.fromkeys([*INVALID_INPUTS[kind], "", None])
    texts_df = make_df(spark, "text string", [(text,) for text in expected])
    assert (
        dict(texts_df.select("text", read_text(F.col("text"), kind)).collect())
        == expected
    )


def test_split_csv_unquotes_fields_and_preserves_content(spark):
    line = F.lit('a,"b,""c""", d ,,"",')
    assert spark.range(1).select(split_csv(line)).first()[0] == [
        "a",
        'b,"c"',
        " d ",
        "",
        "",
        "",
    ]
