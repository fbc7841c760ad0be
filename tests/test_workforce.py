from __future__ import annotations

from schoolmart.analytics import workforce
from schoolmart.sources.extracts import STAFF
from tests.support import make_df, collect_sorted_rows


def staff(spark, group_col, *groups):
    records = [
        {group_col: value, workforce.MEN: men, workforce.WOMEN: women}
        for value, men, women in groups
    ]
    return make_df(spark, STAFF, *records)


def test_row_metrics_are_null_for_zero_teachers_or_null_count(spark):
    df = staff(
        spark, "provincia", ("A", 0, 0), ("B", None, 4), ("C", 1, 3)
    ).withColumns(workforce.row_metrics())
    assert collect_sorted_rows(df, "provincia", "totale_docenti", "pct_female") == [
        ("A", 0, None),
        ("B", None, None),
        ("C", 4, 75.0),
    ]


def test_national_share_includes_rows_with_null_school_level(spark):
    df = staff(
        spark, "ordinescuola", ("A", 1, 9), ("A", None, 10), ("Z", 0, 0), (None, 30, 0)
    )
    assert collect_sorted_rows(workforce.gender_by_level(df)) == [
        (1, "A", 1, 19, 20, 95.0, 38.0),
        (2, "Z", 0, 0, 0, None, 38.0),
    ]


def test_thresholds_are_exclusive_and_top_k_ties_are_broken_by_name(spark):
    tied_provinces = [(f"P{n:02}", 1, 9) for n in range(11)]
    df = staff(
        spark,
        "provincia",
        *tied_provinces,
        ("AT85", 3, 17),
        ("AT78", 11, 39),
        ("LOW", 1, 1),
        ("NONE", 0, 0),
    )
    assert collect_sorted_rows(workforce.high_female_provinces(df), "provincia") == [
        (name,) for name, _, _ in tied_provinces[:10]
    ]
    assert collect_sorted_rows(
        workforce.high_female_provinces(df, k=99), "provincia"
    ) == [(name,) for name, _, _ in tied_provinces]
    assert collect_sorted_rows(workforce.low_female_provinces(df), "provincia") == [
        ("LOW",)
    ]


def test_age_band_without_men_has_null_sex_ratio_and_ranks_last(spark):
    df = staff(spark, "fasciaeta", ("A", 0, 5), ("B", 20, 80))
    assert collect_sorted_rows(workforce.sex_ratio_by_age(df)) == [
        (1, "B", 20, 80, 100, 400.0),
        (2, "A", 0, 5, 5, None),
    ]


def test_age_pyramid_keeps_empty_bands_and_drops_unknown_bands(spark):
    df = staff(
        spark,
        "fasciaeta",
        ("OLTRE 54", 500, 2500),
        ("TRA 35 E 44", 0, 1000),
        ("oltre 54", 9, 9),
    )
    assert collect_sorted_rows(workforce.age_pyramid(df)) == [
        (1, "FINO A 34", None, None, None, None, None, None),
        (2, "TRA 35 E 44", 0, 1000, 1000, 25.0, 0.0, 1.0),
        (3, "TRA 45 E 54", None, None, None, None, None, None),
        (4, "OLTRE 54", 500, 2500, 3000, 75.0, -0.5, 2.5),
    ]
