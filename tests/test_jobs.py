"""Test the jobs on hand-written CSV files. Malformed records and passwords are synthetic."""

from __future__ import annotations

import csv
import io
from pathlib import Path

import pytest

from schoolmart import cli
from schoolmart.jobs import end_to_end, registry_repair, staff_analysis, warehouse_load
from schoolmart.warehouse.store import Warehouse
from schoolmart.warehouse.tables import DIM_SCHOOL, FACT_ENROLLMENT
from tests.support import collect_sorted_rows, table

RAW_CSV_FILES = {
    "staff.csv": """\
PROVINCIA,ANNOSCOLASTICO,ORDINESCUOLA,TIPOPOSTO,FASCIAETA,\
DOCENTITITOLARIMASCHI,DOCENTITITOLARIFEMMINE
ROMA,202324,PRIMARIA,NORMALE,OLTRE 54,1,3.0
ROMA,202324,MEDIA,NORMALE,FINO A 34,n.d.,4
BARI,202223,MEDIA,SOSTEGNO,FINO A 34,2,0
""",
    "enrollment.csv": """\
ANNOSCOLASTICO,CODICESCUOLA,ORDINESCUOLA,ANNOCORSO,FASCIAETA,ALUNNI
202324,A,PRIMARIA,1,6 anni,30
202324,GONE,PRIMARIA,,,10
202223,A,PRIMARIA,1,6 anni,55
202324,A,PRIMARIA,prima,6 anni,5
""",
    "school_registry.csv": """\
CODICESCUOLA,DENOMINAZIONESCUOLA,CAPSCUOLA,PROVINCIA,REGIONE
A,"Scuola ""Prima"",
sede",00100,ROMA,lazio
A,Later copy,00100,ROMA,UMBRIA
C,No students,70100,BARI,PUGLIA
""",
}


@pytest.fixture(scope="module")
def raw(tmp_path_factory) -> str:
    raw_dir = tmp_path_factory.mktemp("raw")
    for name, text in RAW_CSV_FILES.items():
        (raw_dir / name).write_text(text)
    return str(raw_dir)


@pytest.fixture(scope="module")
def cleaned(spark, raw, tmp_path_factory) -> str:
    cleaned_dir = str(tmp_path_factory.mktemp("cleaned"))
    staff_analysis.run(spark, raw, cleaned_dir)
    registry_repair.run(spark, raw, cleaned_dir)
    return cleaned_dir


def read_exported_lines(output_dir, name):
    return [
        line
        for part_file in sorted(Path(output_dir, name).glob("*.csv"))
        for line in part_file.read_text().splitlines()
    ]


def test_staff_job_reports_profile_and_overwrites_exports(spark, raw, cleaned):
    profile = staff_analysis.run(spark, raw, cleaned)["staff_profile"]
    assert {row.column_name: row.non_null for row in profile}[
        "docentititolarimaschi"
    ] == 2
    count_headers = "DOCENTITITOLARIMASCHI,DOCENTITITOLARIFEMMINE,TOTALE"
    assert read_exported_lines(cleaned, "geo_dist.csv") == [
        f"PROVINCIA,{count_headers},%FEMM",
        "BARI,2,0,2,0.0",
        "ROMA,1,7,8,87.5",
    ]
    assert read_exported_lines(cleaned, "age_dist.csv")[::2] == [
        f"FASCIAETA,{count_headers},PERC_FEMMINE,PERC_SUL_TOTALE",
        "OLTRE 54,1,3,4,75.0,40.0",
    ]
    assert len(read_exported_lines(cleaned, "gender_by_order.csv")) == 3
    assert read_exported_lines(cleaned, "personale_cleaned.csv")[1:3] == [
        "1,202324,ROMA,PRIMARIA,NORMALE,OLTRE 54,1,3.0,4,75.0",
        "2,202324,ROMA,MEDIA,NORMALE,FINO A 34,n.d.,4,,",
    ]
    assert collect_sorted_rows(
        staff_analysis.read_cleaned(spark, cleaned), "line_no", "docentititolarifemmine"
    )[0] == (1, 3)


def test_repair_job_reports_students_at_risk_and_overwrites_exports(
    spark, raw, cleaned
):
    report = registry_repair.run(spark, raw, cleaned)
    coverage = sorted(map(tuple, report["code_coverage"]))
    assert coverage == [("after", 2, 3, 2, 0, True), ("before", 2, 2, 1, 1, False)]
    assert tuple(report["students_at_risk"][0]) == (
        100,
        90,
        10,
        90.0,
        10.0,
        "high",
        True,
    )
    assert list(map(tuple, report["largest_missing_schools"])) == [(1, "GONE", 10)]
    repaired_df = registry_repair.read_repaired(spark, cleaned)
    columns = [
        "line_no",
        "codicescuola",
        "capscuola",
        "areageografica",
        "scuola_attiva_2025",
    ]
    assert collect_sorted_rows(repaired_df, *columns) == [
        (None, "GONE", None, "NON DISPONIBILE", "NO"),
        (1, "A", "00100", "Centro", "SI"),
        (2, "A", "00100", "Centro", "SI"),
        (3, "C", "70100", "Sud", "SI"),
    ]
    assert [
        line.split(",", 1)[1]
        for line in read_exported_lines(cleaned, "alunni_cleaned.csv")
    ] == (RAW_CSV_FILES["enrollment.csv"].splitlines())


def test_repair_job_fails_if_school_is_still_missing(spark, raw, tmp_path, monkeypatch):
    original_repair = registry_repair.repair_registry
    monkeypatch.setattr(
        registry_repair,
        "repair_registry",
        lambda *dfs: original_repair(*dfs).filter("line_no > 0"),
    )
    with pytest.raises(registry_repair.RepairError, match="1 enrolled schools"):
        registry_repair.run(spark, raw, str(tmp_path))


def test_warehouse_load_writes_nothing_if_input_is_missing(warehouse, tmp_path):
    (tmp_path / "personale_cleaned.csv").write_text(RAW_CSV_FILES["staff.csv"])
    with pytest.raises(
        FileNotFoundError, match="alunni_cleaned.csv.*anagrafica_scuole_completa.csv"
    ):
        warehouse_load.run(warehouse, str(tmp_path))
    assert not Path(warehouse.location).exists()


def test_rerun_recovers_from_partial_fact_write(warehouse, cleaned, monkeypatch):
    original_replace_years = Warehouse.replace_years

    def write_one_year_then_fail(self, fact, df):
        original_replace_years(self, fact, df.filter("anno_scolastico = 202223"))
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "replace_years", write_one_year_then_fail)
        warehouse_load.load(warehouse, cleaned)
    schools_before_rerun = collect_sorted_rows(warehouse.read(DIM_SCHOOL))

    result = warehouse_load.run(warehouse, cleaned)
    assert collect_sorted_rows(result.summary) == [
        ("dim_province", 2, 0, None, 0),
        ("dim_scuole", 3, 0, None, 0),
        ("dim_tempo", 2, 0, None, 0),
        ("fact_alunni", 3, 1, 95, 3),
        ("fact_personale", 2, 1, 6, 2),
    ]
    assert result.rankings == {
        "top_areas": [(1, "Centro", 4), (2, "Sud", 2)],
        "top_levels": [(1, "PRIMARIA", 95)],
        "top_province_years": [
            (1, "ROMA", 202324, 4, 75.0),
            (2, "BARI", 202223, 2, 0.0),
        ],
    }
    assert collect_sorted_rows(warehouse.read(DIM_SCHOOL)) == schools_before_rerun
    fact_rows = collect_sorted_rows(
        warehouse.read(FACT_ENROLLMENT), "id_alunni", "line_no"
    )
    assert fact_rows == [(1, 1), (2, 2), (3, 3)]
    assert collect_sorted_rows(
        warehouse.rejects("enrollment"), "line_no", "reject_reason", "as_delivered"
    ) == [(4, "bad_number", "202324,A,PRIMARIA,prima,6 anni,5")]


def test_csv_and_parquet_loads_reject_same_malformed_records(spark, tmp_path):
    malformed_records = {
        "staff.csv": "BARI,202223,MEDIA,SOSTEGNO,FINO A 34,2,0,9\n",
        "enrollment.csv": "202324,A,P,1,6,12,5\n",
        "school_registry.csv": "D,Via Roma, 1,70100,BARI,PUGLIA\n",
    }
    for name, text in RAW_CSV_FILES.items():
        (tmp_path / name).write_bytes(
            (text + malformed_records[name]).replace("\n", "\r\n").encode()
        )
    raw_dir = str(tmp_path)
    cleaned_dir = str(tmp_path / "cleaned")
    extracts_dir = str(tmp_path / "extracts")
    csv_warehouse, parquet_warehouse = (
        Warehouse(spark, str(tmp_path / name)) for name in ("csv", "parquet")
    )
    end_to_end.run(csv_warehouse, raw_dir, cleaned_dir)
    assert cli.main(["import-csv", raw_dir, extracts_dir]) == 0
    assert cli.main(["load-parquet", extracts_dir, parquet_warehouse.location]) == 0

    for loaded_table in warehouse_load.LOADED_TABLES:
        assert collect_sorted_rows(
            csv_warehouse.read(loaded_table)
        ) == collect_sorted_rows(parquet_warehouse.read(loaded_table))
    school_names = collect_sorted_rows(
        csv_warehouse.read(DIM_SCHOOL), "codice_scuola", "denominazione_scuola"
    )
    assert school_names[0] == ("A", 'Scuola "Prima",\r\nsede')
    for name, record in malformed_records.items():
        csv_rejects, parquet_rejects = (
            collect_sorted_rows(
                warehouse.rejects(name.removesuffix(".csv")),
                "reject_reason",
                "as_delivered",
            )
            for warehouse in (csv_warehouse, parquet_warehouse)
        )
        assert (
            csv_rejects == parquet_rejects
            and len(csv_rejects) == 2
            and csv_rejects[1] == ("extra_fields", record.strip())
        )


def test_cleaned_exports_preserve_unknown_columns(spark, tmp_path):
    (tmp_path / "staff.csv").write_text(
        "Nota.1,PROVINCIA,TOTALE_DOCENTI\ncheck,ROMA,stale\n"
    )
    (tmp_path / "enrollment.csv").write_text("CODICESCUOLA,NOTE\nB,late\n")
    (tmp_path / "school_registry.csv").write_text('NOTE,CODICESCUOLA\n"two\nlines",A\n')
    cleaned_dir = str(tmp_path / "cleaned")
    staff_analysis.run(spark, str(tmp_path), cleaned_dir)
    registry_repair.run(spark, str(tmp_path), cleaned_dir)

    def read_column(name, header):
        part_files = Path(cleaned_dir, name).glob("*.csv")
        buffers = [io.StringIO(part_file.read_text()) for part_file in part_files]
        return sorted(
            record[header] for buffer in buffers for record in csv.DictReader(buffer)
        )

    assert read_column("personale_cleaned.csv", "Nota.1") == ["check"]
    assert read_column("personale_cleaned.csv", "TOTALE_DOCENTI") == ["0"]
    assert read_column("alunni_cleaned.csv", "NOTE") == ["late"]
    assert read_column("anagrafica_scuole_completa.csv", "NOTE") == ["", "two\nlines"]


def test_parquet_load_writes_nothing_if_input_is_missing(
    spark, raw, warehouse, tmp_path
):
    extracts_dir = str(tmp_path / "extracts")
    assert cli.main(["import-csv", raw, extracts_dir]) == 0
    table_args = ["--tables", "dim_scuole", "fact_progetti_eu"]
    assert (
        cli.main(["load-parquet", extracts_dir, warehouse.location, *table_args]) == 1
    )
    assert not Path(warehouse.location).exists()


def test_failed_stage_skips_downstream_stages(warehouse, tmp_path):
    (tmp_path / "staff.csv").write_text(RAW_CSV_FILES["staff.csv"])
    with pytest.raises(end_to_end.StageError) as exc_info:
        end_to_end.run(warehouse, str(tmp_path), str(tmp_path / "out"))
    assert exc_info.value.stage == "registry repair"
    assert not Path(warehouse.location).exists()


def test_cli_loads_raw_files_and_runs_sql(spark, raw, tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    result_dir = str(tmp_path / "result")
    assert cli.main(["run-all", raw, str(tmp_path / "cleaned"), warehouse_dir]) == 0
    assert "placeholder_students" in capsys.readouterr().out
    statement = (
        "SELECT provincia, ratio_studenti_docenti FROM view_ratio_studenti_docenti"
    )
    assert cli.main(["sql", warehouse_dir, statement, "--save", result_dir]) == 0
    assert collect_sorted_rows(spark.read.parquet(result_dir)) == [
        ("NON DISPONIBILE", None),
        ("ROMA", None),
        ("ROMA", 7.5),
    ]


def test_cli_profiles_and_queries_raw_files(spark, raw, tmp_path, capsys):
    extracts_dir = str(tmp_path / "extracts")
    result_dir = str(tmp_path / "result")
    assert cli.main(["profile", f"{raw}/enrollment.csv"]) == 0
    assert "|ALUNNI|int|4|4|4|25.0|" in capsys.readouterr().out.replace(" ", "")
    assert cli.main(["import-csv", raw, extracts_dir]) == 0
    assert (
        cli.main(["query", "national_gender", extracts_dir, "--save", result_dir]) == 0
    )
    assert collect_sorted_rows(spark.read.parquet(result_dir)) == [(3, 7, 10, 70.0)]


def test_cli_reports_failure_and_lists_queries(spark, tmp_path, capsys):
    assert cli.main(["load", str(tmp_path), str(tmp_path / "warehouse")]) == 1
    assert cli.main(["list"]) == 0
    assert "student_teacher_ratio: Students per teacher" in capsys.readouterr().out
