"""Test approximate and model-based queries against their documented guarantees."""

from __future__ import annotations

import bisect
import math
import random

import pytest
from pyspark.sql import functions as F

from schoolmart.analytics import closure_risk, successors, transfers
from schoolmart.analytics.registry import deduplicate_registry
from schoolmart.plans import get_named_queries, profiling, views, workforce
from schoolmart.sources.extracts import (
    CLASS_CENSUS,
    ENROLLMENT,
    ENROLLMENT_FEED,
    REGISTRY,
)
from tests.support import (
    assert_same_result,
    make_df,
    collect_sorted_rows,
    run_sql,
    table,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, data_root, awkward_data) -> str:
    return str(data_root / "sf0.1") if request.param == "sample" else awkward_data


def index_by_first_two_columns(result):
    return {
        tuple(row.values())[:2]: tuple(row.values())[2:] for row in result.to_pylist()
    }


def test_approx_distinct_schools_is_within_five_percent(spark, folder):
    sql = """
        SELECT annoscolastico, ordinescuola, count(*), count(DISTINCT codicescuola) FROM enrollment
        WHERE annoscolastico IS NOT NULL AND ordinescuola IS NOT NULL AND codicescuola IS NOT NULL
        GROUP BY CUBE (annoscolastico, ordinescuola)
    """
    exact = index_by_first_two_columns(run_sql(sql, folder))
    estimated = index_by_first_two_columns(
        profiling.approx_distinct_schools(spark, folder).toArrow()
    )
    assert estimated.keys() == exact.keys()
    for group, (row_count, school_count) in exact.items():
        assert estimated[group][0] == row_count
        assert estimated[group][1] >= 1 and abs(
            estimated[group][1] - school_count
        ) <= max(2, 0.05 * school_count)


def test_approx_quartiles_are_observed_values_within_one_percent_rank_error(
    spark, folder
):
    sql = """
        SELECT tipo_fondo, codice_voce_costo, list_sort(list(importo_autorizzato))
        FROM eu_cost_lines
        WHERE importo_autorizzato IS NOT NULL GROUP BY ALL
    """
    exact = index_by_first_two_columns(run_sql(sql, folder))
    estimated = index_by_first_two_columns(
        profiling.approx_amount_quartiles(spark, folder).toArrow()
    )
    assert estimated.keys() == exact.keys()
    for group, (amounts,) in exact.items():
        n, min_amount, *quartiles, max_amount = estimated[group]
        assert (n, min_amount, max_amount) == (len(amounts), amounts[0], amounts[-1])
        for q, amount in zip((0.25, 0.5, 0.75), quartiles):
            assert amount in amounts
            assert bisect.bisect_left(amounts, amount) <= (q + 0.01) * n + 1
            assert bisect.bisect_right(amounts, amount) >= (q - 0.01) * n - 1


def test_provinces_are_assigned_to_nearest_centroid(spark, folder):
    sql = """
        SELECT provincia, 100 * sum(f) / sum(m + f) AS pct_female,
               100 * sum(if(fasciaeta = 'FINO A 34', m + f, 0)) / sum(m + f) AS pct_up_to_34,
               100 * sum(if(fasciaeta = 'OLTRE 54', m + f, 0)) / sum(m + f) AS pct_over_54
        FROM (SELECT *, coalesce(docentititolarimaschi, 0)::BIGINT AS m,
                     coalesce(docentititolarifemmine, 0) AS f FROM staff)
        WHERE provincia IS NOT NULL GROUP BY provincia HAVING sum(m + f) > 0
    """
    clusters_df = workforce.province_workforce_clusters(spark, folder)
    assert_same_result(clusters_df.drop("cluster_no"), run_sql(sql, folder))
    centroids = {
        row[0]: row[1:4] for row in clusters_df.groupBy("cluster_no").avg().collect()
    }
    assert sorted(centroids) == [0, 1, 2, 3]
    for _, *point, cluster in clusters_df.collect():
        min_distance = min(
            math.dist(point, centroid) for centroid in centroids.values()
        )
        assert math.dist(point, centroids[cluster]) <= min_distance + 1e-4


def area_under_curve(scores, labels):
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    doubled_u_statistic = sum(
        bisect.bisect_left(negatives, s) + bisect.bisect_right(negatives, s)
        for s in positives
    )
    return doubled_u_statistic / 2 / len(negatives) / len(positives)


@pytest.fixture(scope="module")
def sample(spark, medium_data):
    return ENROLLMENT.read(spark, medium_data), REGISTRY.read(spark, medium_data)


@pytest.fixture(scope="module")
def scores(sample):
    return closure_risk.score_schools(*sample)


def test_closure_risk_outperforms_size_baseline_and_is_calibrated(scores, medium_data):
    sql = """
        SELECT codicescuola, codicescuola NOT IN (
                   SELECT codicescuola FROM school_registry WHERE codicescuola IS NOT NULL)
                          AS vanished,
               coalesce(sum(alunni), 0) / greatest(count(DISTINCT annoscolastico), 1)
                    AS mean_students
        FROM enrollment WHERE codicescuola IS NOT NULL GROUP BY codicescuola
    """
    assert_same_result(scores.drop("risk"), run_sql(sql, medium_data))
    _, labels, sizes, risks = zip(*scores.collect())
    model_auc = area_under_curve(risks, labels)
    baseline_auc = area_under_curve([-s for s in sizes], labels)
    assert model_auc > baseline_auc and all(0 <= risk <= 1 for risk in risks)
    assert sum(risks) / len(risks) == pytest.approx(sum(labels) / len(labels), abs=0.01)
    metrics = closure_risk.evaluate_held_out_auc(scores)
    assert (metrics.model_auc, metrics.size_only_auc) == pytest.approx(
        (model_auc, baseline_auc), abs=0.005
    )


def test_school_label_does_not_leak_into_its_risk_score(sample, scores):
    enrollment_df, registry_df = sample
    code, risk = collect_sorted_rows(
        scores.filter("NOT vanished"), "codicescuola", "risk"
    )[0]
    relabelled_df = closure_risk.score_schools(
        enrollment_df, registry_df.filter(F.col("codicescuola") != code)
    )
    actual = collect_sorted_rows(
        relabelled_df.filter(F.col("codicescuola") == code), "vanished", "risk"
    )
    assert actual == [(True, risk)]


def test_risk_scores_are_independent_of_school_codes_and_partitioning(sample, scores):
    def reverse_codes(df):
        return df.withColumn("codicescuola", F.reverse("codicescuola"))

    rescored_df = closure_risk.score_schools(
        *[reverse_codes(df).repartition(5) for df in sample]
    )
    assert collect_sorted_rows(reverse_codes(rescored_df)) == collect_sorted_rows(
        scores
    )


@pytest.mark.parametrize("codes", ["A", "ABCDEFGH"])
def test_risk_scores_are_probabilities_with_single_school_or_label(spark, codes):
    enrollment_df = make_df(
        spark,
        ENROLLMENT,
        *[{"codicescuola": code, "alunni": ord(code)} for code in codes],
    )
    risks = collect_sorted_rows(
        closure_risk.score_schools(enrollment_df, make_df(spark, REGISTRY)), "risk"
    )
    assert len(risks) == len(codes) and all(0 <= risk <= 1 for (risk,) in risks)


def test_successors_use_highest_priority_matching_rule(spark):
    enrollment_history = {
        "RMPR010": {202223: 50},
        "RMPR009": {202223: 80, 202324: 85},
        "RMPR011": {202223: 80, 202324: 125},
        "RMPR021": {202223: 20},
        "RMPR020": {202223: 60},
        "rmpr009/B ": {202223: 1},
        "BASS500": {202324: 70},
        "???": {None: 5},
        "RMPR008": {202223: 90},
        "bapr400": {202223: 3},
    }
    rows = [
        {"codicescuola": code, "annoscolastico": year, "alunni": students}
        for code, students_by_year in enrollment_history.items()
        for year, students in students_by_year.items()
    ]
    province_by_code = {
        "RMPR009": "ROMA",
        "RMPR011": "ROMA",
        "RMPR020": "ROMA",
        "BAPR400": "BARI",
        "BAPR499": None,
    }
    registry_df = make_df(
        spark,
        REGISTRY,
        *[{"codicescuola": c, "provincia": p} for c, p in province_by_code.items()],
    )
    successors_df = successors.suggest_successors(
        make_df(spark, ENROLLMENT, *rows), registry_df, make_df(spark, ENROLLMENT_FEED)
    )
    assert collect_sorted_rows(successors_df) == [
        ("???", None, None, None, None, None, None, None, None),
        (
            "BASS500",
            2023,
            70,
            None,
            "BARI",
            "same_territory",
            100,
            None,
            "province_only",
        ),
        ("RMPR008", 2022, 90, None, "ROMA", "same_type", 1, 5, "province_only"),
        ("RMPR010", 2022, 50, "RMPR011", "ROMA", "same_type", 1, 45, "medium"),
        ("RMPR021", 2022, 20, "RMPR011", "ROMA", "same_type", 10, 45, "medium"),
        ("bapr400", 2022, 3, None, "BARI", "same_code", 0, None, "province_only"),
        ("rmpr009/B ", 2022, 1, "RMPR009", "ROMA", "same_code", 0, None, "high"),
    ]


def test_successors_recover_province_of_held_out_schools(spark, sample, medium_data):
    enrollment_df, registry_df = sample
    is_held_out = F.abs(F.hash("codicescuola")) % 8 == 0
    feed_df = ENROLLMENT_FEED.read(spark, medium_data)
    successors_df = successors.suggest_successors(
        enrollment_df, registry_df.filter(~is_held_out), feed_df
    )
    ground_truth_df = deduplicate_registry(
        registry_df.filter(is_held_out), "provincia"
    ).toDF("codicescuola", "true_province")
    pairs = collect_sorted_rows(
        successors_df.join(ground_truth_df, "codicescuola"),
        "provincia",
        "true_province",
    )
    assert len(pairs) > 100
    assert (
        sum(predicted == expected for predicted, expected in pairs) / len(pairs) > 0.95
    )


def test_student_recovery_only_reassigns_placeholder_students(spark, medium_data):
    def sum_by_province(df, column):
        return dict(df.groupBy("provincia").sum(column).collect())

    ratios_df = views.ratio_with_recovered_students(spark, medium_data).cache()
    own = sum_by_province(ratios_df, "own_students")
    recovered = sum_by_province(ratios_df, "recovered_students")
    loaded = sum_by_province(
        views.students_by_school(spark, medium_data), "totale_alunni"
    )
    placeholder_total = loaded.pop("NON DISPONIBILE")
    unassigned_total = own.pop("NON DISPONIBILE", 0)
    assert {
        province: students for province, students in own.items() if province in loaded
    } == loaded
    assert sum(recovered.values()) + unassigned_total == placeholder_total
    assert unassigned_total < 0.02 * placeholder_total


def test_ratio_is_reported_with_and_without_recovered_students(spark):
    students_df = table(
        spark,
        "codice_scuola string, provincia string, anno_scolastico int, totale_alunni bigint",
        [
            ("A", "ROMA", 1, 100),
            ("X", "NON DISPONIBILE", 1, 20),
            ("Y", "NON DISPONIBILE", 1, 5),
        ],
    )
    staff_df = table(
        spark,
        "provincia string, anno_scolastico int, totale_docenti bigint",
        [("ROMA", 1, 4)] * 2,
    )
    successors_df = table(
        spark, "codicescuola string, provincia string", [("X", "ROMA"), ("Y", None)]
    )
    assert collect_sorted_rows(
        successors.ratio_with_successors(students_df, staff_df, successors_df)
    ) == [
        ("NON DISPONIBILE", 1, 5, 0, None, None, None),
        ("ROMA", 1, 100, 20, 8, 12.5, 15.0),
    ]


def test_closure_risk_quality_query_reports_held_out_metrics(
    spark, medium_data, scores
):
    (metrics,) = get_named_queries()["school_closure_risk_quality"](
        spark, medium_data
    ).collect()
    _, labels, sizes, risks = zip(*scores.collect())
    expected_aucs = area_under_curve(risks, labels), area_under_curve(
        [-s for s in sizes], labels
    )
    assert (metrics.model_auc, metrics.size_only_auc) == pytest.approx(
        expected_aucs, abs=0.005
    )
    assert (metrics.schools, metrics.vanished_schools) == (len(risks), sum(labels))


def test_trace_transfers_selects_school_with_matching_class_growth(spark):
    # School code -> (district, class sizes at the first census, class sizes at the second).
    census_by_school = {
        "CLOSED": (1, [10, 20, 30], [0, None, 0]),
        "heir ": (1, [50, 50, 50], [60, 70, 80]),
        "FASHIONABLE": (1, [50, 50, 50], [90, 90, 90]),
        "ELSEWHERE": (2, [5, 5, 5], [15, 25, 35]),
        "SPLIT": (3, [20, 20, 20], [0, 0, 0]),
        "LARGER HALF": (3, [9, 9, 9], [19, 19, 19]),
        "SMALLER HALF": (3, [9, 9, 9], [17, 17, 17]),
        "SCATTERED": (4, [20, 20, 20], [0, 0, 0]),
        "STEADY": (4, [30, 30, 30], [31, 29, 30]),
        None: (1, [1, 1, 1], [0, 0, 0]),
    }
    rows = [
        dict(
            zip(CLASS_CENSUS.columns, (code, district, "P", grade, "F", before, after))
        )
        for code, (district, *snapshots) in census_by_school.items()
        for grade, (before, after) in enumerate(zip(*snapshots))
    ]
    assert collect_sorted_rows(
        transfers.trace_transfers(make_df(spark, CLASS_CENSUS, *rows, rows[0]))
    ) == [
        ("CLOSED", 1, 60, "HEIR", 1.0, 1.0, "high"),
        ("SCATTERED", 4, 60, None, None, None, None),
        ("SPLIT", 3, 60, "LARGER HALF", 0.5, 0.75, "medium"),
    ]


def test_trace_transfers_matches_brute_force_with_many_tied_gains(spark, any_size):
    rng = random.Random(0)
    closed_sizes = {f"C{n:02}": rng.choices(range(1, 5), k=4) for n in range(40)}
    candidate_gains = {f"G{n:03}": rng.choices(range(5), k=4) for n in range(150)}
    census_by_school = {
        code: [(size, 0) for size in sizes] for code, sizes in closed_sizes.items()
    }
    census_by_school |= {
        code: [(9, 9 + gain) for gain in gains]
        for code, gains in candidate_gains.items()
    }
    rows = [
        dict(zip(CLASS_CENSUS.columns, (code, 1, "P", grade, "F", *size_pair)))
        for code, classes in census_by_school.items()
        for grade, size_pair in enumerate(classes)
    ]

    def find_best_match(sizes):
        candidates = []
        for code, gains in candidate_gains.items():
            squared_error = sum((size - gain) ** 2 for size, gain in zip(sizes, gains))
            fit = max(1 - squared_error / sum(size**2 for size in sizes), 0)
            if (
                share := sum(map(min, sizes, gains)) / sum(sizes)
            ) >= transfers.MEDIUM_SHARE_THRESHOLD:
                candidates.append((code, share, fit))
        return max(candidates, key=lambda candidate: (candidate[2], candidate[1]))

    actual = collect_sorted_rows(
        transfers.trace_transfers(make_df(spark, CLASS_CENSUS, *rows))
    )
    assert (
        sum(row[3:6] == find_best_match(closed_sizes[row[0]]) for row in actual)
        == len(actual)
        == len(closed_sizes)
    )
