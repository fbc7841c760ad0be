from __future__ import annotations

import datetime as dt
import shutil
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from schoolmart.jobs import (
    eu_funds_load,
    integrity,
    layout,
    parquet_extracts,
    preflight,
    warehouse_reset,
)
from schoolmart.plans import loads as queries
from schoolmart.plans.loads_sql import ROUTED_COST_LINES
from schoolmart.sources.extracts import (
    ENROLLMENT,
    ENROLLMENT_FEED,
    EU_COST_LINES,
    EU_PROJECTS,
    REGISTRY,
    REGISTRY_UPDATES,
    STAFF,
)
from schoolmart.warehouse import catalog, deliveries, dimensions, loads, views
from schoolmart.warehouse.facts import check_fact, conform
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import (
    DIM_SCHOOL,
    DIM_TIME,
    FACT_ENROLLMENT,
    FACT_EU_PROJECTS,
    FACT_STAFF,
    TABLES,
)
from tests.support import (
    assert_same_result,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    table,
)


def enrollment_record(code, year=202324, students=10, **extra_fields):
    return {
        "annoscolastico": year,
        "codicescuola": code,
        "ordinescuola": "P",
        "alunni": students,
        **extra_fields,
    }


def school_record(code, name=None, **extra_fields):
    return {"codicescuola": code, "denominazionescuola": name, **extra_fields}


def update(update_id, day, code, name):
    return school_record(
        code, name, update_id=update_id, issued_at=dt.datetime(2025, 9, day)
    )


def teachers(men, women, province="ROMA"):
    defaults = {
        "annoscolastico": 202324,
        "ordinescuola": "P",
        "tipoposto": "N",
        "fasciaeta": "B",
    }
    return {
        **defaults,
        "provincia": province,
        "docentititolarimaschi": men,
        "docentititolarifemmine": women,
    }


def make_fact_df(spark, fact, extract, *records):
    return conform(
        check_fact(make_df(spark, extract, *records), fact, {}).accepted(), fact
    )


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


@pytest.fixture(scope="module")
def two_years(spark, tmp_path_factory):
    """Build a warehouse with school A, placeholder B, and one fact row each for two years."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("two_years")))
    inputs = {
        STAFF: make_df(spark, STAFF),
        REGISTRY: make_df(spark, REGISTRY, school_record("A", "old")),
        ENROLLMENT: make_df(
            spark,
            ENROLLMENT,
            *[enrollment_record(c, y) for y in (202223, 202324) for c in "AB"],
        ),
    }
    loads.load_tables(warehouse, inputs.get, [DIM_TIME, DIM_SCHOOL, FACT_ENROLLMENT])
    return warehouse


@pytest.fixture
def loaded(two_years, warehouse):
    shutil.copytree(two_years.location, warehouse.location)
    return warehouse


def collect_schools(warehouse):
    return collect_sorted_rows(
        warehouse.read(DIM_SCHOOL), "codice_scuola", "id_scuola", "denominazione_scuola"
    )


def test_staff_percentages_use_exact_rounding_and_unweighted_mean(spark):
    records = [
        teachers(1, 9),
        teachers(50, 50),
        teachers(0, 0),
        teachers(137, 23, "BARI"),
    ]
    view_df = views.teachers_by_province(
        make_fact_df(spark, FACT_STAFF, STAFF, *records),
        table(spark, "provincia string, regione string, area_geografica string", []),
    )
    assert collect_sorted_rows(view_df, "provincia", "media_perc_femmine") == [
        ("BARI", 14.38),
        ("ROMA", 46.67),
    ]


def test_project_disbursement_rates_and_mean(spark):
    amounts = [(200, 50), (0, 50), (None, 50), (200, None), (100, 120)]
    records = [
        {"anno_avviso": 2020, "importo_autorizzato": a, "importo_erogato": e}
        for a, e in amounts
    ]
    projects_df = make_fact_df(spark, FACT_EU_PROJECTS, EU_PROJECTS, *records)
    rates = [
        rate for _, rate in collect_sorted_rows(projects_df, "line_no", "perc_erogato")
    ]
    assert rates == [25, 0, 0, None, 120]
    assert collect_sorted_rows(
        views.eu_funds_by_area(projects_df), "media_perc_erogato"
    ) == [(Decimal("36.25"),)]


def test_ratio_repeats_teachers_per_region_spelling_and_is_null_without_teachers(spark):
    locations = [("ROMA", "LAZIO"), ("ROMA", "Lazio"), ("ZERO", "X"), ("NONE", "X")]
    students_df = table(
        spark,
        "provincia string, regione string, area_geografica string, "
        "anno_scolastico int, totale_alunni bigint",
        [(*location, None, 202324, 201) for location in locations],
    )
    staff_df = make_fact_df(
        spark, FACT_STAFF, STAFF, teachers(100, 100), teachers(0, 0, "ZERO")
    )
    ratios_df = views.student_teacher_ratio(students_df, staff_df)
    assert collect_sorted_rows(
        ratios_df, "provincia", "totale_docenti", "ratio_studenti_docenti"
    ) == [
        ("NONE", None, None),
        ("ROMA", 200, 1.01),
        ("ROMA", 200, 1.01),
        ("ZERO", 0, None),
    ]


def test_province_uses_first_region_within_length_limit_even_if_null(spark):
    province_regions = [
        ("A", None),
        ("A", "LAZIO"),
        ("B", "x" * 101),
        ("B", " Puglia"),
        ("C", "LAZIO"),
    ]
    registry_df = make_df(
        spark, REGISTRY, *[{"provincia": p, "regione": r} for p, r in province_regions]
    )
    staff_df = make_df(spark, STAFF, teachers(1, 1, "A"), teachers(1, 1, "B"))
    provinces_df = dimensions.build_province_candidates(
        staff_df, registry_df
    ).accepted()
    assert collect_sorted_rows(provinces_df) == [
        ("A", "Non specificata", "Non specificato", None),
        ("B", " Puglia", "Sud", None),
    ]


def test_duplicate_key_is_rejected_even_if_first_row_is_invalid(spark):
    invalid_record = school_record("A", "x" * 501)
    validation = dimensions.school_candidates(
        make_df(spark, REGISTRY, invalid_record, invalid_record, school_record(None))
    )
    reasons = collect_sorted_rows(validation.labelled(), "line_no", "reject_reason")
    assert reasons == [(1, "too_long"), (2, "duplicate_key"), (3, "missing_value")]


def test_rejected_school_gets_no_placeholder_and_its_fact_rows_are_rejected(
    spark, warehouse
):
    inputs = {
        REGISTRY: make_df(
            spark,
            REGISTRY,
            school_record("A", sedescolastica="SIXSIX"),
            school_record("A"),
        ),
        ENROLLMENT: make_df(
            spark,
            ENROLLMENT,
            enrollment_record("A"),
            enrollment_record(None),
            enrollment_record("B"),
        ),
    }
    loads.load_tables(
        warehouse, inputs.get, [DIM_SCHOOL, FACT_ENROLLMENT], against=[DIM_SCHOOL]
    )
    schools = collect_sorted_rows(
        warehouse.read(DIM_SCHOOL), "codice_scuola", "scuola_attiva_2025"
    )
    assert schools == [("B", "NO")]
    assert collect_sorted_rows(
        warehouse.rejects("school_registry"), "sedescolastica", "reject_reason"
    ) == [
        (None, "duplicate_key"),
        ("SIXSIX", "too_long"),
    ]
    reasons = collect_sorted_rows(
        warehouse.rejects("enrollment"), "line_no", "reject_reason"
    )
    assert reasons == [(1, "unknown_school"), (2, "missing_value")]


def test_fact_load_validates_against_all_stored_dimensions(spark, loaded):
    loads.load_fact(
        loaded,
        FACT_ENROLLMENT,
        make_df(spark, ENROLLMENT, enrollment_record("A", 203031)),
        "late",
    )
    assert collect_sorted_rows(loaded.rejects("late"), "reject_reason") == [
        ("unknown_year",)
    ]
    assert loaded.read(FACT_ENROLLMENT).count() == 4


def test_fact_load_fails_if_dimensions_are_missing(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="Load dim_tempo"):
        loads.load_fact(
            warehouse,
            FACT_ENROLLMENT,
            make_df(spark, ENROLLMENT, enrollment_record("A")),
            "early",
        )
    assert not Path(warehouse.location).exists()


def test_add_new_schools_is_insert_only_and_idempotent(spark, loaded):
    schools_before = collect_schools(loaded)
    updates = [
        update(1, 1, "A", "new"),
        update(2, 1, "B", "real"),
        update(3, 2, "C", "first"),
    ]
    updates += [
        update(4, 1, "C", "second"),
        update(5, 1, "D", "x" * 501),
        update(6, 1, "D", "fine"),
    ]
    for _ in range(2):
        deliveries.add_new_schools(
            loaded, make_df(spark, REGISTRY_UPDATES, *updates, *updates)
        )
        assert collect_schools(loaded) == [*schools_before, ("C", 3, "first")]
    reasons = collect_sorted_rows(
        loaded.rejects("registry_updates"), "update_id", "reject_reason"
    )
    assert reasons == [(4, "duplicate_key"), (5, "too_long"), (6, "duplicate_key")]


def test_upsert_applies_latest_valid_update_and_is_idempotent(spark, loaded):
    ids = {code: school_id for code, school_id, _ in collect_schools(loaded)}
    records = [
        update(1, 5, "A", "new"),
        update(2, 1, "A", "stale"),
        update(3, 9, "A", "x" * 501),
    ]
    updates_df = make_df(
        spark,
        REGISTRY_UPDATES,
        *records,
        update(4, 1, "B", "real"),
        update(5, 1, "C", None),
    )
    outcomes_df = deliveries.upsert_schools(loaded, updates_df)
    assert collect_sorted_rows(outcomes_df) == [
        ("A", "updated"),
        ("B", "resolved"),
        ("C", "inserted"),
    ]
    assert collect_sorted_rows(deliveries.upsert_schools(loaded, updates_df)) == []
    assert collect_schools(loaded) == [
        ("A", ids["A"], "new"),
        ("B", ids["B"], "real"),
        ("C", 3, None),
    ]


def test_upsert_failure_during_overwrite_loses_no_data(spark, loaded, monkeypatch):
    def fail_during_overwrite(self, dimension, df):
        df.filter(F.raise_error("lost").isNull()).write.parquet(
            self.path(dimension), mode="overwrite"
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(Warehouse, "_replace_files", fail_during_overwrite)
        deliveries.upsert_schools(
            loaded, make_df(spark, REGISTRY_UPDATES, update(1, 1, "A", "new"))
        )
    recovered_rows = collect_schools(loaded)
    assert [row[0] for row in recovered_rows] == ["A", "B"] and recovered_rows[0][
        2
    ] == "new"
    deliveries.add_new_schools(
        loaded, make_df(spark, REGISTRY_UPDATES, update(2, 1, "C", None))
    )
    assert collect_schools(loaded) == [*recovered_rows, ("C", 3, None)]


def test_temporary_files_from_killed_job_are_not_committed_by_next_job(spark, loaded):
    table_dir = Path(loaded.path(DIM_SCHOOL))
    stale_task_dir = table_dir / "_temporary" / "0" / "task_202401010000_0001_m_000000"
    stale_task_dir.mkdir(parents=True)
    shutil.copy(
        next(table_dir.glob("*.parquet")), stale_task_dir / "part-abandoned.parquet"
    )
    deliveries.add_new_schools(
        loaded, make_df(spark, REGISTRY_UPDATES, update(1, 1, "C", None))
    )
    assert [row[0] for row in collect_schools(loaded)] == ["A", "B", "C"]


def returns(spark):
    sent_at = dt.datetime(2024, 9, 1)
    records = [
        enrollment_record("A", 202425, 2),
        enrollment_record("A", 202324, 1),
        enrollment_record("UNKNOWN", 202223),
    ]
    feed_records = [
        {**record, "record_id": 7 * n, "sent_at": sent_at}
        for n, record in enumerate(records)
    ]
    return make_df(spark, ENROLLMENT_FEED, *feed_records, *feed_records)


def test_restatement_overwrites_only_affected_partitions_and_is_idempotent(
    spark, loaded
):
    unaffected_partition = f"{loaded.path(FACT_ENROLLMENT)}/anno_scolastico=202223"
    mtimes_before = get_file_mtimes(unaffected_partition)
    for _ in range(2):
        deliveries.load_returns(loaded, returns(spark), append=False)
        actual = collect_sorted_rows(
            loaded.read(FACT_ENROLLMENT),
            "id_alunni",
            "anno_scolastico",
            "numero_alunni",
        )
        assert actual == [
            (1, 202223, 10),
            (2, 202223, 10),
            (3, 202425, 2),
            (4, 202324, 1),
        ]
    assert get_file_mtimes(unaffected_partition) == mtimes_before
    assert collect_sorted_rows(loaded.read(DIM_TIME), "id_tempo", "anno_scolastico")[
        -1
    ] == (3, 202425)
    rejects = collect_sorted_rows(
        loaded.rejects("enrollment_feed"), "record_id", "reject_reason"
    )
    assert rejects == [(14, "unknown_school")]


def test_append_continues_surrogate_key_sequence(spark, loaded):
    rows_before = collect_sorted_rows(loaded.read(FACT_ENROLLMENT))
    assert deliveries.load_returns(loaded, returns(spark), append=True).after == 4
    rows_after = collect_sorted_rows(loaded.read(FACT_ENROLLMENT))
    assert rows_after[:4] == rows_before and [row[:2] for row in rows_after[4:]] == [
        (5, 202425),
        (6, 202324),
    ]


def make_feed_df(spark, *records):
    return make_df(
        spark,
        ENROLLMENT_FEED,
        *[enrollment_record(code, record_id=n) for n, code in records],
    )


def test_overlapping_batches_insert_or_reject_each_record_exactly_once(spark, loaded):
    first_batch = [(1, "A"), (2, "X"), (3, "A")]
    second_batch = [(2, "X"), (3, "A"), (4, "Y"), (5, "B")]
    batch_dfs = [
        make_feed_df(spark, *records)
        for records in (first_batch, second_batch, second_batch)
    ]
    assert [
        deliveries.load_returns(loaded, df, append=True).inserted for df in batch_dfs
    ] == [2, 1, 0]
    inserted_df = loaded.read(FACT_ENROLLMENT).filter("id_alunni > 4")
    assert collect_sorted_rows(inserted_df, "id_alunni", "line_no") == [
        (5, 1),
        (6, 3),
        (7, 5),
    ]
    assert collect_sorted_rows(loaded.rejects("enrollment_feed"), "record_id") == [
        (2,),
        (4,),
    ]


def test_batch_is_numbered_once_and_written_with_zstd(spark, loaded, written_plans):
    deliveries.load_returns(
        loaded, make_feed_df(spark, (1, "A"), (2, "B")), append=True
    )
    assert sum("row_number()" in plan for plan in written_plans) == 1
    for path in get_file_mtimes(loaded.path(FACT_ENROLLMENT)):
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"


def test_retry_inserts_record_after_failed_fact_append(spark, loaded, monkeypatch):
    original_append = Warehouse.append

    def fail_on_fact_append(self, target_table, df):
        if target_table is FACT_ENROLLMENT:
            raise ConnectionError("cluster lost")
        original_append(self, target_table, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "append", fail_on_fact_append)
        deliveries.load_returns(loaded, make_feed_df(spark, (1, "A")), append=True)
    assert (
        deliveries.load_returns(
            loaded, make_feed_df(spark, (1, "A")), append=True
        ).inserted
        == 1
    )


def test_rejects_accumulate_across_school_update_batches(spark, loaded):
    for update_id, merge_fn in enumerate(
        [deliveries.add_new_schools, deliveries.upsert_schools]
    ):
        merge_fn(
            loaded,
            make_df(spark, REGISTRY_UPDATES, update(update_id, 1, "C", "x" * 501)),
        )
    assert collect_sorted_rows(loaded.rejects("registry_updates"), "update_id") == [
        (0,),
        (1,),
    ]


@pytest.mark.parametrize("append", [True, False])
def test_load_after_interrupted_compaction_preserves_unaffected_rows(
    spark, loaded, append
):
    rows_before = collect_sorted_rows(loaded.read(FACT_ENROLLMENT))
    layout.simulate_compaction_failure(loaded, FACT_ENROLLMENT)
    assert spark.read.parquet(loaded.path(FACT_ENROLLMENT)).count() < len(rows_before)
    reopened = Warehouse(spark, loaded.location)
    assert collect_sorted_rows(reopened.read(FACT_ENROLLMENT)) == rows_before
    deliveries.load_returns(reopened, make_feed_df(spark, (9, "A")), append=append)
    retained_rows = rows_before if append else rows_before[:2]
    expected = [
        *retained_rows,
        (len(retained_rows) + 1, 202324, "A", "P", None, None, 10, 9),
    ]
    assert collect_sorted_rows(reopened.read(FACT_ENROLLMENT)) == expected
    layout.compact(reopened, FACT_ENROLLMENT)
    assert collect_sorted_rows(reopened.read(FACT_ENROLLMENT)) == expected
    assert len(get_file_mtimes(loaded.path(FACT_ENROLLMENT))) == 2
    assert not get_file_mtimes(f"{loaded.location}/pending")


def test_published_views_reflect_writes_without_republishing(spark, loaded):
    def query_students_view():
        query = "SELECT sum(totale_alunni), max(denominazione_scuola) FROM {}view_alunni_per_scuola"
        session_df = spark.sql(query.format(""))
        catalog_df = spark.newSession().sql(query.format("live."))
        assert collect_sorted_rows(session_df) == collect_sorted_rows(catalog_df)
        return collect_sorted_rows(session_df)[0]

    for _ in range(2):
        catalog.publish(loaded, "live")
    catalog.publish_to_session(loaded)
    writer = Warehouse(spark, loaded.location)
    assert query_students_view() == (40, "old")
    deliveries.load_returns(writer, returns(spark), append=True)
    assert query_students_view() == (43, "old")
    deliveries.load_returns(writer, returns(spark), append=False)
    assert query_students_view() == (23, "old")
    deliveries.upsert_schools(
        writer, make_df(spark, REGISTRY_UPDATES, update(1, 1, "A", "renamed"))
    )
    assert query_students_view() == (23, "renamed")
    warehouse_reset.run(writer)
    assert query_students_view() == (None, None)


def test_published_sql_views_match_dataframe_views(spark, warehouse, awkward_data):
    parquet_extracts.load(warehouse, awkward_data)
    catalog.publish(warehouse, "awkward")
    for name in views.VIEWS:
        expected = views.get_relations(warehouse)[name].toArrow()
        assert_same_result(spark.table(f"awkward.{name}"), expected)


def test_publish_does_not_drop_managed_table(spark, loaded):
    spark.sql("CREATE DATABASE taken")
    spark.range(3).write.saveAsTable("taken.dim_tempo")
    with pytest.raises(catalog.CatalogError, match="not an external table"):
        catalog.publish(loaded, "taken")
    assert spark.table("taken.dim_tempo").count() == 3


def test_reset_truncates_tables_and_preserves_schemas_and_unrelated_files(
    spark, loaded
):
    notes_path = Path(loaded.location, "notes.txt")
    notes_path.write_text("keep")
    warehouse_reset.run(loaded)
    assert notes_path.read_text() == "keep"
    for table_def in TABLES:
        parquet_df = spark.read.parquet(loaded.path(table_def))
        assert (
            parquet_df.dtypes == list(table_def.types.items()) and parquet_df.isEmpty()
        )
    loads.load_fact(
        loaded,
        FACT_ENROLLMENT,
        make_df(spark, ENROLLMENT, enrollment_record("Z")),
        "again",
        against=[],
    )
    actual = collect_sorted_rows(
        spark.read.parquet(loaded.path(FACT_ENROLLMENT)), "id_alunni", "anno_scolastico"
    )
    assert actual == [(1, 202324)]


def test_reset_of_missing_warehouse_publishes_empty_views(spark, warehouse):
    warehouse_reset.run(warehouse)
    assert all(spark.table(view).isEmpty() for view in views.VIEWS)


def test_year_filter_prunes_partitions(loaded):
    for path in get_file_mtimes(
        f"{loaded.path(FACT_ENROLLMENT)}/anno_scolastico=202223"
    ):
        path.write_bytes(b"unreadable on purpose")
    filtered_df = loaded.read(FACT_ENROLLMENT).filter("anno_scolastico = 202324")
    assert "PartitionFilters: [isnotnull(anno_scolastico" in get_physical_plan(
        filtered_df
    )
    assert len(filtered_df.collect()) == 2


def test_compaction_range_partitions_files_and_splits_skewed_key(
    spark, as_if_large, warehouse
):
    codes = ["HOT" if n % 2 else f"S{n * 37 % 101:03}" for n in range(800)]
    df = make_df(
        spark,
        ENROLLMENT,
        *[enrollment_record(code, line_no=n * 999) for n, code in enumerate(codes)],
    )
    loads.load_fact(warehouse, FACT_ENROLLMENT, df, "enrollment", against=[])
    rows_before = collect_sorted_rows(warehouse.read(FACT_ENROLLMENT))
    table_bytes = sum(
        path.stat().st_size for path in get_file_mtimes(warehouse.path(FACT_ENROLLMENT))
    )
    layout.compact(warehouse, FACT_ENROLLMENT, file_bytes=table_bytes // 8)
    codes_per_file = [
        pq.read_table(path)["codice_scuola"].to_pylist()
        for path in get_file_mtimes(warehouse.path(FACT_ENROLLMENT))
    ]
    actual = [
        code
        for file_codes in sorted(codes_per_file, key=lambda c: (c[0], c[-1]))
        for code in file_codes
    ]
    assert actual == sorted(codes)
    assert max(map(len, codes_per_file)) < 200
    assert collect_sorted_rows(warehouse.read(FACT_ENROLLMENT)) == rows_before


def test_compaction_sorts_once_by_range_and_concatenates_partitions(
    spark, warehouse, written_plans
):
    df = spark.range(100_000).selectExpr(
        "id AS id_alunni",
        "202324 AS anno_scolastico",
        "string(id * 7919 % 5003) AS codice_scuola",
        "'P' AS ordine_scuola",
        "1 AS anno_corso",
        "'6 anni' AS fascia_eta",
        "2 AS numero_alunni",
        "id AS line_no",
    )
    warehouse.overwrite(FACT_ENROLLMENT, df)
    layout.compact(warehouse, FACT_ENROLLMENT)
    (sort_plan,) = [
        plan for plan in written_plans[1:] if "Sort" in plan or "Exchange" in plan
    ]
    assert "rangepartitioning" in sort_plan
    expected = (202324, 100_000, 100_000, 0, 99_999, 200_000, 0, 1)
    assert collect_sorted_rows(layout.inspect_enrollment(warehouse)) == [expected]


def test_inspect_sort_order_counts_all_out_of_order_rows_in_large_file(
    spark, warehouse
):
    df = spark.range(40_000, numPartitions=1).selectExpr(
        "202324 AS anno_scolastico", "string(99999 - id) AS codice_scuola"
    )
    df.write.partitionBy("anno_scolastico").parquet(warehouse.path(FACT_ENROLLMENT))
    assert collect_sorted_rows(layout.inspect_sort_order(warehouse)) == [
        ("fact_alunni", 202324, 40_000, 39_999)
    ]


def test_inspect_sort_order_detects_unsorted_file(spark, loaded):
    descending_df = (
        loaded.read(FACT_ENROLLMENT)
        .coalesce(1)
        .sortWithinPartitions("anno_scolastico", F.desc("codice_scuola"))
    )
    descending_df.filter("anno_scolastico = 202324").write.partitionBy(
        "anno_scolastico"
    ).parquet(loaded.path(FACT_ENROLLMENT), mode="append")
    assert collect_sorted_rows(layout.inspect_sort_order(loaded)) == [
        ("dim_scuole", None, 2, 0),
        ("fact_alunni", 202223, 2, 0),
        ("fact_alunni", 202324, 4, 1),
    ]


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data"])
def test_cost_line_routing_matches_reference_sql_and_ids_are_contiguous(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    cost_lines_df = queries.load_fact_eu_cost_lines(spark, data_dir)
    assert_same_result(
        cost_lines_df.drop("id_importo"), run_sql(ROUTED_COST_LINES, data_dir)
    )
    for _, ids in (
        cost_lines_df.groupBy("table_name").agg(F.collect_list("id_importo")).collect()
    ):
        assert sorted(ids) == list(range(1, len(ids) + 1))


def test_eu_funds_load_is_idempotent_and_reconciles_counts_and_amounts(
    spark, warehouse, small_data
):
    parquet_extracts.load(warehouse, small_data, [DIM_SCHOOL])
    source_dfs = [
        EU_PROJECTS.read(spark, small_data),
        EU_COST_LINES.read(spark, small_data),
    ]
    first_summary = collect_sorted_rows(eu_funds_load.run(warehouse, *source_dfs))
    assert (
        collect_sorted_rows(eu_funds_load.run(warehouse, *source_dfs)) == first_summary
    )
    assert sum(row[1] + row[2] for row in first_summary) == sum(
        df.count() for df in source_dfs
    )
    total_authorised = sum(
        df.agg(F.sum("importo_autorizzato")).first()[0] for df in source_dfs
    )
    assert sum(row[3] + row[4] for row in first_summary) == total_authorised


def test_split_by_foreign_keys_flags_violations_and_allows_nulls(spark, two_years):
    df = make_df(
        spark,
        ENROLLMENT,
        enrollment_record("A"),
        enrollment_record(None, None),
        enrollment_record("a"),
        enrollment_record("Z", 1),
    )
    dimension_keys = {
        dimension: two_years.keys(dimension) for dimension in (DIM_TIME, DIM_SCHOOL)
    }
    split = preflight.split_by_foreign_keys(df, FACT_ENROLLMENT, dimension_keys)
    assert collect_sorted_rows(split.valid) == collect_sorted_rows(df)[:2]
    assert collect_sorted_rows(
        split.violating, "line_no", "unknown_year", "unknown_school"
    ) == [
        (3, False, True),
        (4, True, True),
    ]


def test_audit_detects_invalid_rows_that_bypassed_load_validation(spark, loaded):
    loaded.append(
        DIM_SCHOOL,
        loaded.read(DIM_SCHOOL)
        .limit(1)
        .withColumn("id_scuola", F.lit(9).cast("bigint")),
    )
    invalid_rows = [
        (1, 202324, "A", None, 1, "x" * 51, 5, 1),
        (7, 190001, "Z", "P", 1, None, 5, 1),
    ]
    loaded.append(FACT_ENROLLMENT, table(spark, FACT_ENROLLMENT.schema, invalid_rows))
    violations = [
        row for row in collect_sorted_rows(integrity.audit(loaded)) if any(row[2:])
    ]
    assert violations == [
        ("dim_scuole", 3, 0, 1, 0, 0, 0),
        ("fact_alunni", 6, 1, 0, 1, 1, 1),
    ]


def test_preflight_counts_reconcile_with_source_row_counts(spark, small_data, tmp_path):
    rejects = preflight.find_rejects(spark, small_data, str(tmp_path))
    reject_counts = dict(rejects.rows.groupBy("source_table").count().collect())
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts"))) == [
        (
            e.name,
            e.read(spark, small_data).count() - reject_counts[e.name],
            reject_counts[e.name],
        )
        for e in (ENROLLMENT, EU_PROJECTS, REGISTRY, STAFF)
    ]
