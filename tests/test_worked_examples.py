"""Check named queries against hand-calculated results on a small synthetic dataset."""

from __future__ import annotations

import pytest

from schoolmart.plans import get_named_queries
from schoolmart.sources.extracts import (
    ENROLLMENT,
    EU_COST_LINES,
    EU_PROJECTS,
    REGISTRY,
    STAFF,
)
from tests.support import collect_sorted_rows, write_extracts


def records(columns, *rows, **common_fields):
    return [{**common_fields, **dict(zip(columns, row, strict=True))} for row in rows]


SAMPLE_EXTRACTS = {
    REGISTRY: records(
        [
            "codicescuola",
            "provincia",
            "regione",
            "areageografica",
            "codiceistitutoriferimento",
        ],
        ("A", "ROMA", "LAZIO", "CENTRO", "A"),
        ("B", "ROMA", "LAZIO", "CENTRO", "A"),
    ),
    ENROLLMENT: records(
        ENROLLMENT.columns,
        (202122, "A", "P", 1, "6 anni", 10),
        (202223, "A", "P", 1, "6 anni", 20),
        (202324, "A", "P", 2, "7 anni", 18),
        (202324, "A", "P", 1, "oltre 6 anni", 12),
        (202324, "B", "P", 1, "meno di 6 anni", 10),
        (202324, "GONE", "M", None, None, 5),
    ),
    STAFF: records(
        STAFF.columns,
        (202324, "ROMA", "P", "NORMALE", "OLTRE 54", 1, 3),
        (202324, "ROMA", "P", "SOSTEGNO", "OLTRE 54", 0, 4),
        (202324, "BARI", "M", "NORMALE", "OLTRE 54", 1, 0),
    ),
    EU_PROJECTS: records(
        [
            "codice_candidatura",
            "codice_istituto_attualizzato",
            "importo_autorizzato",
            "importo_erogato",
        ],
        (1, "A", 300, 150),
        (2, "B", 100, 50),
        tipo_fondo="FSE",
        anno_avviso=2023,
    ),
    EU_COST_LINES: records(
        [
            "codice_candidatura",
            "importo_autorizzato",
            "importo_rimodulato",
            "importo_certificato",
        ],
        (1, 200, 60, 50),
        (1, 100, None, None),
        (3, 40, None, None),
        tipo_fondo="FSE",
    ),
}

# Query name -> (space-separated columns to compare, expected rows).
EXPECTED_RESULTS = {
    "distinct_key_counts": (
        "table_name distinct_count",
        [("enrollment", 3), ("school_registry", 2), ("staff", 2)],
    ),
    "distinct_values": (
        "column_value",
        [
            (v,)
            for v in ("A", "B", "BARI", "GONE", "M", "NORMALE", "P", "ROMA", "SOSTEGNO")
        ],
    ),
    "value_counts": (
        "rank_no column_value row_count",
        [(1, "A", 4), (1, "ROMA", 2), (2, "B", 1), (2, "BARI", 1), (3, "GONE", 1)],
    ),
    "grade_age_check": (
        "rank_no fasciaeta row_count",
        [(1, "6 anni", 2), (2, "meno di 6 anni", 1), (3, "oltre 6 anni", 1)],
    ),
    "enrollment_total": ("students", [(75,)]),
    "enrollment_by_level": (
        "rank_no ordinescuola students",
        [(1, "P", 70), (2, "M", 5)],
    ),
    "enrollment_by_age": ("sort_no students", [(1, 30), (2, 18), (3, 10), (4, 12)]),
    "gender_by_post_type": (
        "rank_no tipoposto total pct_female",
        [(1, "SOSTEGNO", 4, 100), (2, "NORMALE", 5, 60)],
    ),
    "preview_staff": ("row_no provincia", [(1, "ROMA"), (2, "ROMA"), (3, "BARI")]),
    "top_schools": (
        "rank_no codicescuola students",
        [(1, "A", 60), (2, "B", 10), (3, "GONE", 5)],
    ),
    "smallest_provinces": ("rank_no provincia total", [(1, "BARI", 1), (2, "ROMA", 8)]),
    "largest_provinces": (
        "rank_no provincia total_k national_pct",
        [(1, "ROMA", 0.008, 700 / 9), (2, "BARI", 0.001, 700 / 9)],
    ),
    "top_areas_by_teachers": (
        "rank_no area_geografica totale_docenti",
        [(1, "Centro", 8), (2, "Non specificato", 1)],
    ),
    "top_levels_by_students": ("rank_no totale_studenti", [(1, 70), (2, 5)]),
    "top_province_years": (
        "rank_no provincia media_perc_femmine",
        [(1, "ROMA", 87.5), (2, "BARI", 0)],
    ),
    "matched_rows": ("line_no", [(1,), (2,), (3,), (4,), (5,)]),
    "teachers_geo_rollup": (
        "geo_level total",
        [("area", 1), ("area", 8), ("nation", 9)]
        + [("province", 1), ("province", 8), ("region", 1), ("region", 8)],
    ),
    "top_schools_per_province": (
        "anno_scolastico codice_scuola rank_no pct_of_province",
        [(202122, "A", 1, 100), (202223, "A", 1, 100)]
        + [(202324, "A", 1, 75), (202324, "B", 2, 25), (202324, "GONE", 1, 100)],
    ),
    "area_disparity_scorecard": (
        "area start_year students students_per_teacher authorised_per_student absorption_pct",
        [
            ("Centro", 2021, 10, None, 0, None),
            ("Centro", 2022, 20, None, 0, None),
            ("Centro", 2023, 40, 5, 10, 50),
            ("Non specificato", 2023, 5, 5, 0, None),
        ],
    ),
    "grade_delay_by_province": (
        "anno_scolastico students early_students late_students late_pct",
        [(202122, 10, 0, 0, 0), (202223, 20, 0, 0, 0), (202324, 40, 10, 12, 30)],
    ),
    "eu_funding_funnel": (
        "applications authorised disbursed_pct certified",
        [(2, 400, 50, 0)],
    ),
    "eu_cost_item_absorption": ("authorised budget certified_pct", [(340, 200, 25)]),
    "eu_cost_reconciliation": (
        "codice_candidatura difference outcome",
        [(1, 0, "balanced"), (2, None, "no_cost_lines"), (3, None, "no_project")],
    ),
    "eu_fund_concentration": (
        "rank_no institute_code cumulative_pct",
        [(1, "A", 75), (2, "B", 100)],
    ),
    "institute_funds_per_student": (
        "institute_code schools students authorised_per_student",
        [("A", 2, 40, 7.5), ("B", 0, 0, None), ("GONE", 1, 5, 0)],
    ),
    "cohort_progression": (
        "start_year annocorso students next_students progression_pct",
        [(2022, 1, 20, 18, 90)],
    ),
    "enrollment_trend_forecast": (
        "codicescuola slope forecast_year forecast_students",
        [("A", 10, 2024, 40)],
    ),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_extracts(tmp_path_factory.mktemp("worked"), SAMPLE_EXTRACTS)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, folder, name):
    columns, expected = EXPECTED_RESULTS[name]
    assert (
        collect_sorted_rows(get_named_queries()[name](spark, folder), *columns.split())
        == expected
    )


def test_cube_counts_distinct_schools_across_years(spark, folder):
    cube_df = get_named_queries()["enrollment_dashboard_cube"](spark, folder)
    actual = collect_sorted_rows(
        cube_df.filter("rolled_up IN (7, 15)"), "anno_scolastico", "students", "schools"
    )
    assert actual == [(None, 75, 3), (202122, 10, 1), (202223, 20, 1), (202324, 45, 3)]
