"""Predict from enrollment history which schools are likely to drop out of the registry."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.functions.arithmetic import positive_or_null, safe_divide, total
from schoolmart.functions.regression import LinearFit
from schoolmart.functions.school_year import start_year
from schoolmart.operators.dedupe import distinct_keys
from schoolmart.operators.frames import drop_nulls
from schoolmart.operators.reconcile import flag_orphans
from schoolmart.parallel import run_concurrently
from schoolmart.scratch import materialize
from schoolmart.sources.extracts import SCHOOL_CODE

RIDGE_PENALTY = 0.003


@dataclass(frozen=True)
class AucMetrics:
    """Held-out ROC AUC of the model and of a baseline that ranks smaller schools as riskier."""

    model_auc: float
    size_only_auc: float


def _aggregate_school_history(enrollment: DataFrame) -> DataFrame:
    """Aggregate each school's size, year range and trend, independently of input row order."""
    yearly_totals = (
        drop_nulls(enrollment, SCHOOL_CODE)
        .groupBy(SCHOOL_CODE, "annoscolastico")
        .agg(total("alunni").alias("students"))
    )
    year = start_year("annoscolastico")
    return yearly_totals.groupBy(SCHOOL_CODE).agg(
        total("students").alias("students"),
        F.count(year).alias("years_seen"),
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        LinearFit(year, "students").slope().alias("slope"),
    )


def _build_feature_vector(modal_first_year: Column, modal_last_year: Column) -> Column:
    size = F.col("mean_students")
    growth = safe_divide("slope", positive_or_null(size))
    features = [
        F.log1p(F.greatest(size, F.lit(0.0))),
        # Bound growth with tanh so that one mistyped count or year cannot dominate the fit.
        F.tanh(growth * 5),
        F.col("years_seen") <= 1,
        F.col("first_year") > modal_first_year,
        F.col("last_year") < modal_last_year,
    ]
    return F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )


def _fit_logistic_regression(training: DataFrame) -> list[float]:
    """Return the intercept followed by the weights. An empty training set yields a risk of 0.5."""
    if training.isEmpty():
        return [0.0]
    examples = training.select(
        array_to_vector("features").alias("features"),
        F.col("vanished").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=RIDGE_PENALTY, family="binomial").fit(examples)
    return [model.intercept, *model.coefficients.toArray().tolist()]


def score_schools(
    enrollment: DataFrame, registry: DataFrame, num_folds: int = 5
) -> DataFrame:
    """Compute an out-of-fold ``risk`` score for every enrolled school.

    Schools are assigned to folds by a hash of their history, and each fold is scored by a logistic
    regression trained on the other folds. The school code is not used in the features or the hash.
    """
    histories = _aggregate_school_history(enrollment)
    schools = materialize(
        flag_orphans(
            histories, distinct_keys(registry, SCHOOL_CODE), SCHOOL_CODE
        ).select(
            *histories.columns,
            F.col("orphan").alias("vanished"),
            safe_divide("students", F.greatest("years_seen", F.lit(1))).alias(
                "mean_students"
            ),
            F.pmod(F.hash(*histories.drop(SCHOOL_CODE).columns), num_folds).alias(
                "fold"
            ),
        )
    )
    modal_years = schools.agg(
        *[F.mode(name, True) for name in ("first_year", "last_year")]
    ).first()
    schools = schools.withColumn(
        "features", _build_feature_vector(*map(F.lit, modal_years))
    )
    fold_weights = run_concurrently(
        schools.sparkSession,
        *[
            partial(_fit_logistic_regression, schools.filter(F.col("fold") != fold))
            for fold in range(num_folds)
        ],
    )
    inputs = F.array_prepend("features", 1.0)
    terms = F.zip_with(
        F.lit(fold_weights)[F.col("fold")], inputs, lambda weight, value: weight * value
    )
    log_odds = F.aggregate(
        F.array_compact(terms), F.lit(0.0), lambda acc, term: acc + term
    )
    # Round to six decimals to mask floating-point noise in the weights from distributed sum order.
    risk = F.round(1 / (1 + F.exp(-log_odds)), 6)
    return schools.select(SCHOOL_CODE, "vanished", "mean_students", risk.alias("risk"))


def evaluate_held_out_auc(scores: DataFrame) -> AucMetrics:
    """Compute ROC AUC for the :func:`score_schools` output and for the size-only baseline."""

    def compute_auc(score: Column) -> float:
        predictions = scores.select(
            score.alias("score"), F.col("vanished").cast("double").alias("label")
        )
        return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            predictions
        )

    tasks = [
        partial(compute_auc, F.col("risk")),
        partial(compute_auc, -F.col("mean_students")),
    ]
    return AucMetrics(*run_concurrently(scores.sparkSession, *tasks))
