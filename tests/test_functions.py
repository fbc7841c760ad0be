from __future__ import annotations

import csv
import io
import itertools
import math
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import (
    MONEY_TYPE,
    RATE_TYPE,
    percent,
    rounded_ratio,
)
from schoolmart.functions.geography import REGIONS_BY_AREA, macro_area
from schoolmart.functions.parsing import csv_fields, split_csv_records, to_integer
from schoolmart.functions.school_year import start_year
from tests.support import table


def apply_column_function(spark, function, data_type, values):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return dict(df.select("x", function("x")).collect())


def round_half_away_from_zero(value: Fraction) -> Decimal:
    hundredths = math.floor(abs(value) * 100 + Fraction(1, 2))
    return Decimal(hundredths if value >= 0 else -hundredths).scaleb(-2)


def test_rounded_ratio_of_integers_is_exact(spark):
    pairs = [
        *itertools.product(range(-210, 211), (1, 3, 8, 160, 200)),
        (2300, 160),
        (10**12 + 5, 1000),
    ]
    rows = (
        table(spark, "n bigint, d bigint", pairs)
        .select("n", "d", rounded_ratio("n", "d"))
        .collect()
    )
    assert all(
        result == float(round_half_away_from_zero(Fraction(n, d)))
        for n, d, result in rows
    )


def test_rounded_ratio_of_money_is_exact_for_boundary_values(spark):
    amounts = [
        Decimal(text) for text in ("0.01", "0.23", "1.60", "3.00", "9999999999999.99")
    ]
    pairs = [(sign * n, d) for n in amounts for d in amounts for sign in (1, -1)]
    rate = rounded_ratio(F.col("n") * 100, "d").cast(RATE_TYPE)
    rows = (
        table(spark, f"n {MONEY_TYPE}, d {MONEY_TYPE}", pairs)
        .select("n", "d", rate)
        .collect()
    )
    assert all(
        result == round_half_away_from_zero(100 * Fraction(n) / Fraction(d))
        for n, d, result in rows
    )


def test_ratios_are_null_for_invalid_denominators(spark):
    df = table(spark, "n bigint, d bigint", [(5, 0), (5, None), (5, -4), (17, 20)])
    results = df.select(rounded_ratio("n", "d"), percent("n", "d")).collect()
    assert list(map(tuple, results)) == [
        (None, None),
        (None, None),
        (None, -125.0),
        (0.85, 85.0),
    ]


def test_macro_area_ignores_only_case_and_surrounding_whitespace(spark):
    expected = {
        " lazio ": "Centro",
        "VALLE D'AOSTA": "Nord",
        "\tSICILIA": "Isole",
        "Puglia\N{NO-BREAK SPACE}\n": "Sud",
        "EMILIA  ROMAGNA": "Non specificato",
        "FRIULI-VENEZIA G.": "Non specificato",
        "": "Non specificato",
        None: "Non specificato",
    }
    assert apply_column_function(spark, macro_area, "string", expected) == expected


def test_all_twenty_regions_map_to_an_area():
    def count_distinct_regions(spellings):
        return len({"".join(filter(str.isalpha, spelling)) for spelling in spellings})

    counts = {
        area: count_distinct_regions(spellings)
        for area, spellings in REGIONS_BY_AREA.items()
    }
    assert counts == {"Nord": 8, "Centro": 4, "Sud": 6, "Isole": 2}


def test_start_year_parses_first_four_characters(spark):
    expected = {202324: 2023, 199900: 1999, 2024: 2024, 7: 7, -202324: -202, None: None}
    assert apply_column_function(spark, start_year, "int", expected) == expected


def test_to_integer_truncates_decimals_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "3": 3,
        "3.0": 3,
        "3.7": 3,
        "-3.7": -3,
        "-0.5": 0,
        " 12 ": 12,
        "+4": 4,
        "0" * 30 + "7": 7,
    }
    valid_cases |= {"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)}
    invalid_inputs = [
        "2147483648",
        "12,5",
        "n.d.",
        "1e3",
        "1 2",
        "\t1",
        "1\n",
        "-",
        " ",
        "",
        "\N{ARABIC-INDIC DIGIT ONE}",
    ]
    expected = {**valid_cases, **dict.fromkeys([*invalid_inputs, None])}
    assert apply_column_function(spark, to_integer, "string", expected) == expected


def parse_csv(text):
    return F.transform(split_csv_records(text), csv_fields)


@st.composite
def csv_file(draw):
    records = draw(
        st.lists(st.lists(st.text('ab ,"\r\nè\\', max_size=5), max_size=4), max_size=5)
    )
    quoting = draw(st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
    line_terminator = draw(st.sampled_from(["\n", "\r\n"]))
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
        records
    )
    bom = draw(st.sampled_from(["", "\N{BYTE ORDER MARK}"]))
    body = buffer.getvalue().removesuffix(draw(st.sampled_from(["", line_terminator])))
    return bom + body, [record for record in records if record]


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.lists(csv_file(), min_size=25, max_size=25))
def test_csv_parsing_round_trips_stdlib_writer_output(spark, cases):
    assert apply_column_function(spark, parse_csv, "string", dict(cases)) == dict(cases)


def test_csv_parsing_handles_large_fields_and_unbalanced_quotes(spark):
    long_text = 'say "hi",\n' * 50_000
    expected = {
        'a,"{}"\nb,c'.format(long_text.replace('"', '""')): [
            ["a", long_text],
            ["b", "c"],
        ],
        'a,5" disk\nb,c': [["a", '5" disk'], ["b", "c"]],
        'a,"open\nb,c': [["a", '"open'], ["b", "c"]],
    }
    assert apply_column_function(spark, parse_csv, "string", expected) == expected
