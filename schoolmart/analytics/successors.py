"""Suggest a registered successor for each school that is missing from the registry.

Enrollment data has no location, but the school code encodes a territory, a two-letter school type,
and a serial number close to those of the institute's other schools. A closed school's students
normally move to a school with a nearby serial number. The match rules, in priority order:

``same_code``
    The code matches a registered one, ignoring case, padding and any branch suffix after a slash.
``same_type``
    The nearest serial number in the same territory and type with students in the following year.
``same_territory``
    The nearest serial number in the same territory, of any type.

Ties in distance go to the school that gained more students in that year.

The nearest neighbour reliably identifies the province, but is reported as the successor only with
supporting evidence. ``confidence`` is ``high`` for a same-code match with a school that has
students; ``medium`` if the neighbour gained at least half as many students as the missing school
had; and otherwise ``province_only``, with a null successor code.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from schoolmart.analytics.registry import deduplicate_registry
from schoolmart.functions.arithmetic import positive_or_null, safe_divide, total
from schoolmart.functions.geography import strip_whitespace
from schoolmart.functions.school_year import start_year
from schoolmart.operators.dedupe import distinct_keys, deduplicate_by_key
from schoolmart.operators.frames import union_all, drop_nulls
from schoolmart.operators.joins import lookup_join
from schoolmart.operators.nearest import find_neighbours
from schoolmart.operators.reconcile import missing_keys
from schoolmart.parallel import run_concurrently
from schoolmart.scratch import materialize
from schoolmart.sources.extracts import SCHOOL_CODE
from schoolmart.warehouse.views import YEAR

MATCH_RULES = ("same_code", "same_type", "same_territory")

_SCHOOL_CODE_PATTERN = r"\A(([A-Z]+)[A-Z]{2})([0-9]{1,18})"


def build_restated_history(enrollment: DataFrame, feed: DataFrame) -> DataFrame:
    """Sum ``students`` by school and ``start_year`` (even if null). The feed overrides the extract."""
    columns = [SCHOOL_CODE, "annoscolastico", "alunni"]
    combined = union_all(
        [enrollment.select(*columns), feed.select("record_id", *columns).distinct()]
    )
    restated_total = F.sum(F.when(F.isnotnull("record_id"), F.zeroifnull("alunni")))
    return (
        drop_nulls(combined, SCHOOL_CODE)
        .groupBy(SCHOOL_CODE, start_year("annoscolastico").alias("start_year"))
        .agg(F.coalesce(restated_total, total("alunni")).alias("students"))
    )


def _with_code_parts(schools: DataFrame) -> DataFrame:
    """Parse each school code into its ``serial`` number and one match key per rule."""
    normalised_code = strip_whitespace(F.upper(F.substring_index(SCHOOL_CODE, "/", 1)))
    prefix, territory, digits = (
        F.nullif(F.regexp_extract("same_code", _SCHOOL_CODE_PATTERN, group), F.lit(""))
        for group in (1, 2, 3)
    )
    serial = F.zeroifnull(digits.cast("bigint"))
    parts = {"same_type": prefix, "same_territory": territory, "serial": serial}
    return schools.withColumn("same_code", normalised_code).withColumns(parts)


def _with_blocking_keys(schools: DataFrame, school_years: DataFrame) -> DataFrame:
    """Emit each school once per ``rule``, with the ``block`` key within which serials are compared.

    The ``same_type`` rule uses a separate block for each ``year`` in ``school_years``.
    """
    rule_dfs = []
    for priority, rule in enumerate(MATCH_RULES):
        df, year = (
            (school_years, F.col("year"))
            if rule == "same_type"
            else (schools, F.lit(""))
        )
        blocking_key = F.concat(F.lit(str(priority)), F.col(rule), year.cast("string"))
        rule_dfs.append(
            df.withColumns({"rule": F.lit(priority), "block": blocking_key})
        )
    return drop_nulls(union_all(rule_dfs), "block")


def _build_candidates(history: DataFrame, schools: DataFrame) -> DataFrame:
    """Return registered schools with blocking keys and their ``gain`` for each year with students."""
    prev_year_window = (
        Window.partitionBy(SCHOOL_CODE).orderBy("start_year").rangeBetween(-1, -1)
    )
    gain = F.col("students") - F.zeroifnull(F.sum("students").over(prev_year_window))
    active_years = (
        history.withColumns({"year": F.col("start_year"), "gain": gain})
        .filter(F.col("students") > 0)
        .join(schools, SCHOOL_CODE)
    )
    return _with_blocking_keys(schools, active_years).select(
        "block", "serial", SCHOOL_CODE, "provincia", "gain"
    )


def suggest_successors(
    enrollment: DataFrame, registry: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return one row per unregistered school code, with the suggested successor and its province.

    ``confidence``, ``code_distance`` and ``successor_gain`` support manual review. All suggestion
    columns are null when no rule matches.
    """
    schools_with_province = drop_nulls(
        deduplicate_registry(registry, "provincia"), "provincia"
    )
    history, schools = run_concurrently(
        registry.sparkSession,
        partial(materialize, build_restated_history(enrollment, feed)),
        partial(materialize, _with_code_parts(schools_with_province)),
    )
    last_year = F.max("start_year").alias("last_year")
    last_students = F.max_by("students", "start_year").alias("last_students")
    unregistered = materialize(
        missing_keys(history, registry, SCHOOL_CODE, last_year, last_students)
    )

    parsed = _with_code_parts(unregistered)
    queries = _with_blocking_keys(
        parsed, parsed.withColumn("year", F.col("last_year") + 1)
    )
    queries = queries.select(SCHOOL_CODE, "rule", "block", "serial")
    pairs = find_neighbours(
        queries, _build_candidates(history, schools), "block", "serial", SCHOOL_CODE
    )
    matches = pairs.select(
        SCHOOL_CODE,
        "rule",
        F.col("candidate")[SCHOOL_CODE].alias("successor_code"),
        F.col("candidate.provincia").alias("provincia"),
        F.lit(list(MATCH_RULES))[F.col("rule")].alias("match_rule"),
        F.abs(F.col("candidate.serial") - F.col("serial")).alias("code_distance"),
        F.col("candidate.gain").alias("successor_gain"),
    )
    order_by = ["rule", "code_distance", F.desc("successor_gain"), "successor_code"]
    best_matches = deduplicate_by_key(matches, SCHOOL_CODE, *order_by).drop("rule")
    return _with_confidence(
        unregistered.join(best_matches, SCHOOL_CODE, "left"), history
    )


def _with_confidence(suggestions: DataFrame, history: DataFrame) -> DataFrame:
    enrolled_codes = distinct_keys(history.filter(F.col("students") > 0), SCHOOL_CODE)
    enrolled_lookup = enrolled_codes.toDF("successor_code").withColumn(
        "has_students", F.lit(True)
    )
    rule = F.col("match_rule")
    gain = F.col("successor_gain")
    confidence = (
        F.when((rule == "same_code") & F.col("has_students"), "high")
        .when((gain > 0) & (2 * gain >= F.col("last_students")), "medium")
        .when(rule.isNotNull(), "province_only")
    )
    successor_code = F.when(confidence != "province_only", F.col("successor_code"))
    return (
        lookup_join(materialize(suggestions), enrolled_lookup, "successor_code")
        .withColumns({"successor_code": successor_code, "confidence": confidence})
        .drop("has_students")
    )


def ratio_with_successors(
    students_view: DataFrame, staff: DataFrame, suggestions: DataFrame
) -> DataFrame:
    """Students per teacher by province and year, without and with the students of vanished schools.

    Those students count for their suggested successor's province. Unlike the warehouse's ratio view
    this has one row per province, however its region is spelled.
    """
    province_lookup = drop_nulls(suggestions, "provincia").select(
        F.col(SCHOOL_CODE).alias("codice_scuola"), F.col("provincia").alias("moved_to")
    )
    students = (
        students_view.join(province_lookup, "codice_scuola", "left")
        .groupBy(F.coalesce("moved_to", "provincia").alias("provincia"), YEAR)
        .agg(
            total(F.when(F.isnull("moved_to"), F.col("totale_alunni"))).alias(
                "own_students"
            ),
            total(F.when(F.isnotnull("moved_to"), F.col("totale_alunni"))).alias(
                "recovered_students"
            ),
        )
    )
    teachers = staff.groupBy("provincia", YEAR).agg(
        F.sum("totale_docenti").alias("teachers")
    )
    total_students = F.col("own_students") + F.col("recovered_students")
    return students.join(teachers, ["provincia", YEAR], "left").withColumns(
        {
            "ratio_before": safe_divide("own_students", positive_or_null("teachers")),
            "ratio_after": safe_divide(total_students, positive_or_null("teachers")),
        }
    )
