"""Tests for CSV reading and writing. The malformed files are synthetic."""

from __future__ import annotations

import csv
import io
import random
import re
import statistics
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from schoolmart.functions.geography import REGIONS_BY_AREA
from schoolmart.jobs import ingest, office_delivery, parquet_extracts
from schoolmart.plans import ingest as queries
from schoolmart.plans.jobs import office_delivery_load_job
from schoolmart.session import session_settings
from schoolmart.sources import csv_text
from schoolmart.sources.csv_binding import cast_integer_columns
from schoolmart.sources.csv_folder import read_csv, scan_extract, scan_fields, write_csv
from schoolmart.sources.extracts import CSV_FILES, ENROLLMENT, REGISTRY
from schoolmart.warehouse.tables import DIM_SCHOOL, FACT_ENROLLMENT, FACT_STAFF
from tests.awkward import EDGE_CASE_STRINGS
from tests.support import make_df, collect_sorted_rows, table, write_extracts

HEADER = "ANNOSCOLASTICO,CODICESCUOLA,ORDINESCUOLA,ANNOCORSO,FASCIAETA,ALUNNI"

EDGE_CASE_FILES = [
    ("enrollment", ""),
    ("enrollment", "\N{BYTE ORDER MARK}\r\n\n"),
    ("enrollment", HEADER),
    (
        "enrollment",
        f'\n{HEADER}\r\n202324,A,P,1,"6,\r\n\r\n""anni""",3.7\r\n\r\n202324,A\n,,,,,,\n""\n \n',
    ),
    (
        "enrollment",
        f'{HEADER}\n202324,A,P,x,,\n202324,"",P,1,,5\n202324,A,P,,,2147483648\n',
    ),
    (
        "enrollment",
        "ORDINESCUOLA,NOTE,CODICESCUOLA,ANNOSCOLASTICO,alunni\nP,x, a ,202324,9",
    ),
    (
        "enrollment",
        HEADER
        + "".join(
            f"\n202324,S{n},P,1,,{n}" for n in range(2 * csv_text.RECORDS_PER_CHUNK)
        ),
    ),
    ("enrollment", HEADER + "\n202324,S,P,1,,1" * (csv_text.RECORDS_PER_CHUNK + 1)),
    ("staff", '"PROVINCIA","DOCENTITITOLARIFEMMINE",\n"NA"," 007 ",\n'),
    (
        "registry",
        "CODICESCUOLA,REGIONE,CAPSCUOLA\nA, lazio ,00100\n,PUGLIA\nB\nC,1,2,3\n",
    ),
    (
        "registry",
        "CODICESCUOLA,REGIONE,AREAGEOGRAFICA,SCUOLA_ATTIVA_2025\nA,LAZIO,,NO\nB,LAZIO,X,\n",
    ),
    ("registry", "CODICESCUOLA\nA\n"),
    ("Staff", "PROVINCIA\nIGNORED\n"),
]


@pytest.fixture(params=["sample", "odd"])
def delivery(request, tmp_path, spark, medium_data) -> str:
    if request.param == "sample":
        return medium_data
    files = [
        {
            "file_id": file_id,
            "dataset": dataset,
            "file_name": "same.csv",
            "csv_text": text,
        }
        for file_id, (dataset, text) in enumerate(EDGE_CASE_FILES)
    ]
    return write_extracts(tmp_path, {CSV_FILES: files})


def split_files(folder):
    """Yield each file's ID, dataset, header and data records, parsed with Python's CSV reader."""
    for file in pq.read_table(Path(folder, "csv_files.parquet")).to_pylist():
        buffer = io.StringIO(file["csv_text"].lstrip("\N{BYTE ORDER MARK}"), newline="")
        header, *records = [record for record in csv.reader(buffer) if record] or [[]]
        if file["dataset"] in csv_text.DATASETS:
            yield file["file_id"], file["dataset"], header, records


def parse_expected_record(dataset, header, record):
    extract = csv_text.DATASETS[dataset]
    raw_values = {name: text or None for name, text in zip(header, record)}
    row = {name: raw_values.get(name.upper()) for name in extract.columns}
    row |= {name: "0" for name in extract.counts if name.upper() not in header}
    required_columns = set(row) - (
        {"annocorso", "fasciaeta"} if dataset == "enrollment" else set()
    )
    if dataset == "registry":
        required_columns = {"codicescuola"}
        row["active"] = raw_values.get("SCUOLA_ATTIVA_2025") or "SI"
        if "REGIONE" in header and "AREAGEOGRAFICA" not in header:
            region = (row["regione"] or "").upper().strip()
            areas = [
                area for area, regions in REGIONS_BY_AREA.items() if region in regions
            ]
            row["areageografica"] = areas[0] if areas else "Non specificato"
    if len(record) > len(header):
        return [*[None] * len(row), "extra_fields"]
    reject_reasons = []
    for name in [
        name for name, dtype in extract.columns.items() if dtype == "int" and row[name]
    ]:
        match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", row[name].strip(" "))
        row[name] = (
            int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None
        )
        reject_reasons += ["bad_number"] * (row[name] is None)
    reject_reasons += [
        "missing_value" for name in required_columns if row[name] is None
    ]
    return [*row.values(), reject_reasons[0] if reject_reasons else None]


@pytest.mark.parametrize("dataset", csv_text.DATASETS)
def test_ingest_matches_reference_parser(spark, delivery, dataset):
    expected = [
        (file_id, record_no, *parse_expected_record(dataset, header, record))
        for file_id, file_dataset, header, records in sorted(split_files(delivery))
        if file_dataset == dataset
        for record_no, record in enumerate(records, 1)
    ]
    assert (
        collect_sorted_rows(getattr(queries, f"ingest_{dataset}_csv")(spark, delivery))
        == expected
    )


def test_header_audit_matches_reference_parser(spark, delivery):
    expected = []
    for file_id, dataset, header, records in split_files(delivery):
        expected_columns = {name.upper() for name in csv_text.DATASETS[dataset].columns}
        column_diffs = sorted(expected_columns - set(header)), sorted(
            set(header) - expected_columns
        )
        short_count = sum(len(record) < len(header) for record in records)
        long_count = sum(len(record) > len(header) for record in records)
        expected.append(
            (file_id, dataset, *column_diffs, len(records), short_count, long_count)
        )
    assert collect_sorted_rows(queries.csv_header_audit(spark, delivery)) == sorted(
        expected
    )


def test_ingests_folder_and_preserves_raw_text_of_rejected_records(spark, tmp_path):
    (tmp_path / "in" / "enrollment").mkdir(parents=True)
    (tmp_path / "in" / "enrollment" / "b.csv").write_text(
        f"{HEADER}\n202324,B,P,1,,n.d.\n"
    )
    (tmp_path / "in" / "enrollment" / "a.csv").write_text(
        f"{HEADER}\n202324,A,P,1,,4\n"
    )
    files_df = csv_text.read_delivery(spark, str(tmp_path / "in"))
    for _ in range(2):
        result = ingest.run(files_df, "enrollment", str(tmp_path / "out"))
    assert collect_sorted_rows(result.accepted) == [
        (1, 1, 202324, "A", "P", 1, None, 4)
    ]
    assert collect_sorted_rows(
        result.rejected, "file_id", "record", "reject_reason"
    ) == [(2, "202324,B,P,1,,n.d.", "bad_number")]


def test_ingest_writes_extracts_with_line_numbers(spark, tmp_path):
    (tmp_path / "in" / "registry").mkdir(parents=True)
    (tmp_path / "in" / "registry" / "b + c.csv").write_text(
        "CAPSCUOLA,CODICESCUOLA\n00100,B\n1,\n,C\n"
    )
    (tmp_path / "in" / "registry" / "a.csv").write_text("CODICESCUOLA\nA\n")
    output_dir = str(tmp_path / "out")
    counts_df = ingest.run_all(
        csv_text.read_delivery(spark, str(tmp_path / "in")), output_dir
    )
    assert collect_sorted_rows(counts_df.filter("row_count > 0")) == [
        ("registry accepted", 3),
        ("registry rejected", 1),
    ]
    schools = collect_sorted_rows(
        REGISTRY.read(spark, output_dir), "line_no", "codicescuola", "capscuola"
    )
    assert schools == [(1, "A", None), (2, "B", "00100"), (3, "C", None)]
    audit_df = spark.read.parquet(f"{output_dir}/audit")
    assert collect_sorted_rows(audit_df, "file_name", "record_count") == [
        ("a.csv", 1),
        ("b + c.csv", 3),
    ]


def test_csv_round_trip_preserves_values_except_empty_strings(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, "lone\rreturn", "\0", "x" * 100_000, None]
    schema = "a string, n int, z string"
    write_csv(
        table(spark, schema, [(text, n, text) for n, text in enumerate(texts)]),
        str(tmp_path / "out"),
    )
    round_trip_df = read_csv(spark, str(tmp_path / "out"), "n int, z string, a string")
    assert collect_sorted_rows(round_trip_df) == [
        (n, text or None, text or None) for n, text in enumerate(texts)
    ]
    fields = scan_fields(spark, str(tmp_path / "out"))
    scanned_df = fields.rows.select(fields["N"].cast("int"), fields["Z"], fields["A"])
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(round_trip_df)


def test_whitespace_only_record_keeps_its_line_number(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CODICESCUOLA,REGIONE\nA,LAZIO\n \n\nB,LAZIO\n")
    actual = collect_sorted_rows(
        scan_extract(spark, str(tmp_path), REGISTRY), "line_no", "codicescuola"
    )
    assert actual == [(1, "A"), (2, " "), (3, "B")]


def test_maps_columns_by_name_and_flags_malformed_records(spark, tmp_path):
    path = tmp_path / "enrollment.csv"
    path.write_bytes(
        "\N{BYTE ORDER MARK}ANNOCORSO,NOTE,CODICESCUOLA,\r\n"
        '3.0,x,"a\nb",\r\n\r\nq,,NA\r\n1,2,3,4,5\r\n'.encode()
    )
    df = cast_integer_columns(scan_extract(spark, str(path), ENROLLMENT), ENROLLMENT)
    assert collect_sorted_rows(
        df, "line_no", "codicescuola", "annocorso", "alunni", "reject_reason"
    ) == [
        (1, "a\nb", 3, 0, None),
        (2, "NA", None, 0, "bad_number"),
        (3, None, None, None, "extra_fields"),
    ]


def test_lines_are_numbered_in_file_order_across_files_and_splits(spark, tmp_path):
    for name, codes in {
        "a.csv": range(100),
        "b.csv": range(100, 3000),
        "c.csv": range(3000, 3500),
    }.items():
        (tmp_path / name).write_text(
            "CODICESCUOLA,REGIONE\n" + "".join(f"{n},LAZIO\n" for n in codes)
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        df = scan_extract(spark, str(tmp_path), REGISTRY, multiline=False)
    expected = [(n + 1, str(n), "Centro") for n in range(3500)]
    assert (
        collect_sorted_rows(df, "line_no", "codicescuola", "areageografica") == expected
    )


def test_raises_on_mismatched_headers_across_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("CODICESCUOLA,REGIONE\nA,LAZIO\n")
    (tmp_path / "b.csv").write_text("REGIONE,CODICESCUOLA\nLAZIO,B\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        scan_extract(spark, str(tmp_path), REGISTRY).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_multiline_csv_across_multiple_partitions(spark, tmp_path, ending):
    rng = random.Random(ending)
    unquoted_values = ["", "a", '5" disk', " x "]
    quoted_values = [
        "a,b",
        "x\r\ny",
        '"',
        '\n\n"",\n',
        '",\n"',
        "long\n" * 900,
        "A,B,C\n",
    ]
    weights = [9] * 4 + [2] * 5 + [0.1, 2]
    records = [
        rng.choices(unquoted_values + quoted_values, weights, k=3) for _ in range(900)
    ]

    def format_field(field):
        return (
            field
            if field in unquoted_values
            else '"{}"'.format(field.replace('"', '""'))
        )

    for name, file_records in (("a.csv", records[:800]), ("b.csv", records[800:])):
        lines = [
            ",".join(map(format_field, record)) + ending * rng.randint(1, 2)
            for record in file_records
        ]
        (tmp_path / name).write_bytes(
            "".join(["A,B,C", ending, *lines]).encode("utf-8-sig")
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 10
        fields = scan_fields(spark, str(tmp_path))
    actual = collect_sorted_rows(
        fields.rows.select("record_no", *map(fields.__getitem__, "ABC"))
    )
    assert actual == [
        (n, *[text or None for text in record]) for n, record in enumerate(records, 1)
    ]


@pytest.mark.parametrize(
    ("other", "message"),
    [('A,B\n1,"open\n2,3\n', "never closed"), ("B,A\n", "header differs")],
)
def test_multiline_scan_raises_on_unclosed_quote_or_header_mismatch(
    spark, tmp_path, other, message
):
    (tmp_path / "a.csv").write_text('A,B\n"two\nlines",x\n')
    (tmp_path / "b.csv").write_text(other)
    with pytest.raises(Exception, match=message):
        scan_fields(spark, str(tmp_path)).rows.collect()


def test_raw_csv_profile_matches_reference_statistics(spark, delivery):
    values_by_column = defaultdict(list)
    for _, dataset, header, records in split_files(delivery):
        for index, name in enumerate(header):
            values_by_column[dataset, name] += [
                r[index] for r in records if index < len(r) <= len(header)
            ]
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.profile_raw_csv(spark, delivery))
    }
    assert actual.keys() == values_by_column.keys()
    for column, values in values_by_column.items():
        non_empty = list(filter(None, values))
        numbers = [
            float(t)
            for t in non_empty
            if re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", t)
        ]
        inferred_type = (
            "decimal" if any("." in text for text in non_empty) else "integer"
        )
        inferred_type = (
            "empty"
            if not non_empty
            else "text" if len(numbers) < len(non_empty) else inferred_type
        )
        summary = [None] * 7
        if numbers:
            stddev = statistics.stdev(numbers) if len(numbers) > 1 else None
            summary = [
                statistics.mean(numbers),
                stddev,
                *np.percentile(numbers, range(0, 101, 25)),
            ]
        assert actual[column] == pytest.approx(
            (inferred_type, len(non_empty), len(numbers), *summary)
        )


def test_cleaning_office_files_preserves_fields_and_malformed_records(spark, delivery):
    cleaned_df = queries.office_files_cleaning_job(spark, delivery)
    actual = {row[:2]: row[2:] for row in collect_sorted_rows(cleaned_df)}
    for file_id, dataset, header, records in split_files(delivery):
        for record_no, record in enumerate(records, 1):
            actual_dataset, names, values, raw_text, teacher_count, female_pct = (
                actual.pop((file_id, record_no))
            )
            if len(record) > len(header):
                assert (names, values) == (None, None) and next(
                    csv.reader([raw_text])
                ) == record
            else:
                non_empty_fields = sorted(
                    pair for pair in zip(header, record) if pair[1]
                )
                assert list(zip(names, values)) == non_empty_fields and raw_text is None
            counts = (
                parse_expected_record(dataset, header, record)[5:7]
                if actual_dataset == "staff"
                else [None]
            )
            assert (
                teacher_count == (None if None in counts else sum(counts))
                and actual_dataset == dataset
            )
            assert female_pct == (
                100 * counts[1] / teacher_count if teacher_count else None
            )
    assert not actual


OFFICE_FILES = [
    (
        "registry",
        "CODICESCUOLA,PROVINCIA,SCUOLA_ATTIVA_2025\nA,ROMA,\nCLOSED,ROMA,NO\n,BARI,\n",
    ),
    (
        "enrollment",
        f"{HEADER}\n202324,A,P,1,,5\n202324,A,P,1,,5\n202324,NEW,P,1,,n.d.\n",
    ),
    ("enrollment", f"{HEADER}\n202425,GONE,P,1,,7\n202324,A,{'P' * 101},1,,1\n"),
]


def make_csv_files_df(spark, files):
    rows = [
        {"file_id": n, "dataset": dataset, "csv_text": text}
        for n, (dataset, text) in files
    ]
    return make_df(spark, CSV_FILES, *rows)


def test_registry_load_preserves_active_flags_and_adds_placeholders(
    spark, warehouse, tmp_path
):
    ingest.run_all(
        make_csv_files_df(spark, enumerate(OFFICE_FILES)), str(tmp_path / "extracts")
    )
    parquet_extracts.load(warehouse, str(tmp_path / "extracts"))
    active_flags = collect_sorted_rows(
        warehouse.read(DIM_SCHOOL), "codice_scuola", "scuola_attiva_2025"
    )
    assert active_flags == [("A", "SI"), ("CLOSED", "NO"), ("GONE", "NO")]


def test_office_delivery_load_is_incremental_and_idempotent(spark, warehouse):
    initial_df = make_csv_files_df(spark, enumerate(OFFICE_FILES))
    for files_df in (
        initial_df,
        make_csv_files_df(spark, [(7, OFFICE_FILES[1])]),
        initial_df.repartition(2),
    ):
        office_delivery.run(warehouse, files_df)
    run_metrics = {
        row[:2]: row[2:] for row in collect_sorted_rows(office_delivery.runs(warehouse))
    }
    assert [run_metrics[n, "fact_alunni"] for n in (1, 2, 3)] == [
        (3, 3, 2, 17, None),
        (2, 5, 3, 27, None),
        (0, 5, 3, 27, None),
    ]
    assert [run_metrics[n, "dim_scuole"] for n in (1, 3)] == [
        (3, 3, None, None, 2),
        (0, 3, None, None, 2),
    ]
    assert collect_sorted_rows(warehouse.read(FACT_ENROLLMENT), "id_alunni") == [
        (n,) for n in range(1, 6)
    ]
    assert collect_sorted_rows(
        warehouse.rejects("enrollment"), "file_id", "record_no", "reject_reason"
    ) == [
        (1, 3, "bad_number"),
        (2, 2, "too_long"),
        (7, 3, "bad_number"),
    ]
    assert collect_sorted_rows(
        warehouse.rejects("school_registry"), "as_delivered"
    ) == [(",BARI,",)]


def run_reference_load(state, staff, enrollment, registry):
    """Apply the load rules row by row, updating the dimension keys and headcounts in ``state``."""

    def is_valid(row, table_spec):
        has_required_fields = all(row[name] is not None for name in table_spec.required)
        return has_required_fields and all(
            len(row[name] or "") <= n for name, n in table_spec.limits.items()
        )

    state["dim_tempo"] |= {row["annoscolastico"] for row in staff + enrollment} - {None}
    provinces = {row["provincia"] for row in staff} - {None}
    state["dim_province"] |= {name for name in provinces if len(name) <= 100}
    first_row_by_code = {row["codicescuola"]: row for row in reversed(registry)}
    active_flags = {
        code: row.get("flag", "SI")
        for code, row in first_row_by_code.items()
        if is_valid(row, DIM_SCHOOL)
    }
    unmatched_codes = {row["codicescuola"] for row in enrollment} - {
        None,
        *first_row_by_code,
    }
    placeholders = {code: "NO" for code in unmatched_codes if len(code) <= 20}
    state["dim_scuole"] = schools = active_flags | placeholders | state["dim_scuole"]
    state["fact_personale"] += [
        row["docentititolarimaschi"] + row["docentititolarifemmine"]
        for row in staff
        if is_valid(row, FACT_STAFF)
    ]
    state["fact_alunni"] += [
        row["alunni"]
        for row in enrollment
        if is_valid(row, FACT_ENROLLMENT) and row["codicescuola"] in schools
    ]


def test_office_delivery_runs_match_reference_load_on_sample_data(spark, medium_data):
    extracts = {
        dataset: pq.read_table(extract.path(medium_data)).sort_by("line_no").to_pylist()
        for dataset, extract in csv_text.DATASETS.items()
    }
    valid_rows = defaultdict(list)
    input_counts = {name: len(rows) for name, rows in extracts.items()}
    for _, dataset, header, records in sorted(split_files(medium_data)):
        input_counts[dataset] += len(records)
        columns = [*csv_text.DATASETS[dataset].columns, "flag"]
        parsed_rows = [
            parse_expected_record(dataset, header, record) for record in records
        ]
        valid_rows[dataset] += [
            dict(zip(columns, row[:-1])) for row in parsed_rows if row[-1] is None
        ]
    state = {"dim_tempo": set(), "dim_province": set(), "dim_scuole": {}}
    state |= {"fact_personale": [], "fact_alunni": []}
    run_reference_load(state, **extracts)
    initial_counts = {name: len(rows) for name, rows in state.items()}
    run_reference_load(state, **valid_rows)

    run_metrics = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(office_delivery_load_job(spark, medium_data))
    }
    fact_sources = {"fact_personale": "staff", "fact_alunni": "enrollment"}
    for name, rows in state.items():
        fact_metrics = (
            (input_counts[fact_sources[name]] - len(rows), sum(rows))
            if name in fact_sources
            else [None] * 2
        )
        inactive_count = (
            list(rows.values()).count("NO") if name == "dim_scuole" else None
        )
        assert run_metrics[1, name][:2] == (initial_counts[name], initial_counts[name])
        assert run_metrics[2, name] == (
            len(rows) - initial_counts[name],
            len(rows),
            *fact_metrics,
            inactive_count,
        )
        assert run_metrics[3, name] == (0, len(rows), *fact_metrics, inactive_count)
