"""Row-level validation that rejects invalid rows with a reason instead of failing the load."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from schoolmart.operators.dedupe import distinct_keys
from schoolmart.operators.joins import lookup_join, exclude_known_keys
from schoolmart.operators.sizing import can_broadcast
from schoolmart.scratch import materialize, get_shared_root

REJECT_REASON_COLUMN = "reject_reason"
MAX_BROADCAST_KEYS = 500_000


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return functools.reduce(operator.or_, conditions, F.lit(False))


@dataclass(frozen=True)
class ValidationResult:
    """A DataFrame and its validation checks. A row's reject reason is the first check it fails.

    ``passed`` is tracked separately from ``reason`` because it is a plain conjunction, so the
    optimizer can push each predicate down to the scan. Filtering on the reason would be a single
    predicate over all columns, whose planning time doubles with every column renamed downstream.
    """

    rows: DataFrame
    passed: Column
    reason: Column
    helpers: tuple[str, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, *helper_columns: str) -> ValidationResult:
        """Start validating ``df``, preserving any existing ``reject_reason``.

        ``helper_columns`` are used only by the checks and are dropped from the output.
        """
        reason = (
            F.col(REJECT_REASON_COLUMN)
            if REJECT_REASON_COLUMN in df.columns
            else F.lit(None).cast("string")
        )
        return cls(df, reason.isNull(), reason, helper_columns)

    def reject(self, reason: str, is_invalid: Column) -> ValidationResult:
        """Reject rows where ``is_invalid`` is true. The condition must never evaluate to null."""
        first_reason = F.coalesce(self.reason, F.when(is_invalid, reason))
        return replace(self, passed=self.passed & ~is_invalid, reason=first_reason)

    def require(self, columns: Iterable[str]) -> ValidationResult:
        """Reject rows with a null in any of the columns as ``missing_value``."""
        return self.reject("missing_value", any_of(F.isnull(name) for name in columns))

    def limit_lengths(self, max_lengths: Mapping[str, int]) -> ValidationResult:
        """Reject rows where a string exceeds its maximum character length as ``too_long``."""
        # Check the byte length first: it is cheap and is an upper bound on the character count.
        template = (
            "(`{0}` IS NOT NULL AND octet_length(`{0}`) > {1} AND length(`{0}`) > {1})"
        )
        predicates = [
            template.format(name, limit) for name, limit in max_lengths.items()
        ]
        return self.reject("too_long", F.expr(" OR ".join(predicates) or "false"))

    def foreign_key(
        self, column: str, parent_keys: DataFrame, reason: str
    ) -> ValidationResult:
        """Reject rows whose foreign key is not in ``parent_keys``. Null keys pass.

        ``parent_keys`` must be a single column of distinct keys. If it is too large to broadcast,
        the rows' distinct keys are checked against it instead. The unmatched keys are usually few
        enough to broadcast, which still avoids shuffling the rows. They are materialized first, so
        call this inside a ``scratch.scope``. Adds a boolean column named ``reason`` to ``rows``.
        """
        get_shared_root(self.rows.sparkSession)
        parent_keys = parent_keys.toDF(column)
        # File size is a poor estimate of key count for a wide, compressed table, so count them too.
        if can_broadcast(parent_keys) and parent_keys.count() <= MAX_BROADCAST_KEYS:
            lookup_df = parent_keys.withColumn(reason, F.lit(False))
            default_flag = F.isnotnull(column)
        else:
            unmatched_keys = materialize(
                exclude_known_keys(
                    distinct_keys(self.rows, column), parent_keys, column
                )
            )
            lookup_df = unmatched_keys.withColumn(reason, F.lit(True))
            default_flag = F.lit(False)
        return replace(
            self,
            rows=lookup_join(self.rows, lookup_df, column).withColumn(
                reason, F.coalesce(reason, default_flag)
            ),
            helpers=(*self.helpers, reason),
        ).reject(reason, F.col(reason))

    def for_reuse(self) -> ValidationResult:
        """Materialize the rows with their reject reasons so later actions do not rerun the checks."""
        return ValidationResult.of(materialize(self.labelled(), dense=True))

    def labelled(self) -> DataFrame:
        """Return all rows with a ``reject_reason`` column, which is null for valid rows."""
        return self.rows.withColumn(REJECT_REASON_COLUMN, self.reason).drop(
            *self.helpers
        )

    def accepted(self) -> DataFrame:
        """Return the rows that passed every check."""
        return self.rows.filter(self.passed).drop(REJECT_REASON_COLUMN, *self.helpers)

    def rejected(self) -> DataFrame:
        """Return the rows that failed a check, with their reject reason."""
        return replace(self, rows=self.rows.filter(~self.passed)).labelled()
