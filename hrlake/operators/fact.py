"""Two views of the HR fact that the marts are written against.

The fact pairs every payment with every training-and-review pair of the same employee, so
an employee with p payments, t trainings and r reviews has p * t * max(1, r) rows (p when
t = 0). Every mart only counts, sums or deduplicates those rows, and the first nine fact
columns come from payroll alone. So a mart never needs the fan-out itself:

* ``HrFact`` keeps the fact factorized: payroll rows are first aggregated per employee and
  grouping columns (a hot id collapses to a handful of rows before any shuffle), then
  weighted by a per-employee table of training and review counts. Work grows with
  payroll, not with the fan-out.
* ``StoredFact`` answers the same questions from a materialized fact table, for marts run
  on a warehouse that already holds one.

Both expose ``payroll_rows``, ``rows``, ``row_counts``, ``rating_totals`` and
``review_pairs``, and give identical results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from hrlake.operators.skew import key_counts, skew_split_join
from hrlake.operators.warehouse import (
    EMPLOYEE_SALARY_COLUMNS, dim_employee_performance, dim_employee_salary, fact_hr, pairing_counts)
from hrlake.session import checkpoint_root

REVIEW_PAIR = ("trainingreview", "trainingrating")
# Payroll columns the count marts group by; a stored profile keeps payments per combination.
PROFILE_COLUMNS = ("employeeid", "age", "gender", "department")


class HrFact:
    """The fact as payroll rows plus per-employee fan-out weights."""

    def __init__(self, payroll: DataFrame, training: DataFrame, performance: DataFrame,
                 weights: DataFrame | None = None, profile: DataFrame | None = None):
        self.payroll = payroll
        self.training = training
        self.performance = performance
        self._weights = weights
        self._profile = profile

    def prepared(self) -> "HrFact":
        """The same fact with its per-employee weights and payroll profile checkpointed.

        The profile holds payments per (employeeid, age, gender, department); both tables
        are about the size of the workforce, not of payroll. Jobs that build several marts
        then scan payroll once for all count marts instead of once per mart. Checkpoints go
        to the session's shared checkpoint folder.
        """
        checkpoint_root(self.payroll.sparkSession)
        weights = self.employee_weights().checkpoint(eager=True)
        profile = (self.payroll_rows().groupBy(*PROFILE_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
                   .checkpoint(eager=True))
        return HrFact(self.payroll, self.training, self.performance, weights, profile)

    def payroll_rows(self) -> DataFrame:
        """The fact's first nine columns; each payroll row occurs at least once in the fact."""
        return dim_employee_salary(self.payroll)

    def rows(self) -> DataFrame:
        """The materialized fact (only for jobs that must store it)."""
        return fact_hr(self.payroll, self.training, self.performance)

    def employee_weights(self) -> DataFrame:
        """Per employee with training: fact rows per payment, and rated rows and rating sum per payment."""
        if self._weights is not None:
            return self._weights
        trainings = self.training.groupBy("employeeid").agg(F.count(F.lit(1)).alias("_t"))
        reviews = self.performance.groupBy("employeeid").agg(
            F.count(F.lit(1)).alias("_r"), F.count("rating").alias("_nr"), F.sum("rating").alias("_sr"))
        joined = trainings.join(reviews, "employeeid", "left")
        return joined.select(
            "employeeid",
            (F.col("_t") * F.greatest(F.coalesce(F.col("_r"), F.lit(0)), F.lit(1))).alias("_w"),
            (F.col("_t") * F.coalesce(F.col("_nr"), F.lit(0))).alias("_rated"),
            (F.col("_t") * F.col("_sr")).alias("_rating_sum"))

    def pairing_counts(self) -> DataFrame:
        """Rows per employeeid of the training-and-review pairing: t * max(1, r) (NULL ids: t)."""
        return pairing_counts(self.training, self.performance)

    def _per_employee(self, keys: list[str], derive: dict[str, Column] | None) -> DataFrame:
        """Payments per (employeeid, keys), from the stored profile when it holds the columns."""
        derive = derive or {}
        plain = [k for k in keys if k not in derive]
        if self._profile is not None and set(plain) <= set(PROFILE_COLUMNS):
            base = self._profile
            try:
                for name, expr in derive.items():
                    base = base.withColumn(name, expr)
            except AnalysisException:
                base = None
            if base is not None:
                return base.groupBy("employeeid", *keys).agg(F.sum("_c").alias("_c"))
        base = self.payroll_rows()
        for name, expr in derive.items():
            base = base.withColumn(name, expr)
        # Pre-aggregate payroll per employee and key before the shuffle join.
        return base.groupBy("employeeid", *keys).agg(F.count(F.lit(1)).alias("_c"))

    def _weighted(self, keys: list[str], derive: dict[str, Column] | None) -> DataFrame:
        return self._per_employee(keys, derive).join(self.employee_weights(), "employeeid", "left")

    def row_counts(self, keys: list[str], derive: dict[str, Column] | None = None) -> DataFrame:
        """Fact rows per distinct ``keys`` combination (NULL groups included), as column ``n``.

        ``derive`` adds columns computed from the nine payroll-side fact columns first.
        """
        joined = self._weighted(keys, derive)
        weight = F.coalesce(F.col("_w"), F.lit(1))
        return joined.groupBy(*keys).agg(F.sum(F.col("_c") * weight).cast("bigint").alias("n"))

    def rating_totals(self, keys: list[str]) -> DataFrame:
        """Per ``keys``: fact rows with a rating (``rated_rows``) and the sum of those ratings."""
        joined = self._weighted(keys, None)
        return joined.groupBy(*keys).agg(
            F.coalesce(F.sum(F.col("_c") * F.col("_rated")), F.lit(0)).cast("bigint").alias("rated_rows"),
            F.sum(F.col("_c") * F.col("_rating_sum")).alias("rating_sum"))

    def review_pairs(self, keys: list[str]) -> DataFrame:
        """Distinct (``keys``, trainingreview, trainingrating) over the fact rows."""
        people = self.payroll_rows().select("employeeid", *keys).distinct()
        trained = self.training.select("employeeid").distinct()
        reviews = (dim_employee_performance(self.performance)
                   .select("employeeid", *REVIEW_PAIR).distinct()
                   .join(trained, "employeeid", "left_semi"))
        # Rows per id are counted on the raw reviews (one column scan, no fewer than after
        # deduplication) rather than by recomputing the derived rows.
        paired = skew_split_join(reviews, people, "employeeid", "inner",
                                 left_counts=key_counts(self.performance, "employeeid"))
        # Employees without training, or trained but never reviewed, pair with (NULL, NULL).
        unpaired = (people.join(reviews.select("employeeid").distinct(), "employeeid", "left_anti")
                    .select(*keys, *[F.lit(None).cast(t).alias(c) for c, t in zip(REVIEW_PAIR, ("string", "double"))]))
        return paired.select(*keys, *REVIEW_PAIR).unionByName(unpaired).distinct()


class StoredFact:
    """The same questions answered from a materialized fact table."""

    def __init__(self, fact: DataFrame):
        self.fact = fact

    def payroll_rows(self) -> DataFrame:
        return self.fact.select(*EMPLOYEE_SALARY_COLUMNS)

    def rows(self) -> DataFrame:
        return self.fact

    def row_counts(self, keys: list[str], derive: dict[str, Column] | None = None) -> DataFrame:
        base = self.fact
        for name, expr in (derive or {}).items():
            base = base.withColumn(name, expr)
        return base.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def rating_totals(self, keys: list[str]) -> DataFrame:
        return self.fact.groupBy(*keys).agg(F.count("trainingrating").alias("rated_rows"),
                                            F.sum("trainingrating").alias("rating_sum"))

    def review_pairs(self, keys: list[str]) -> DataFrame:
        return self.fact.select(*keys, *REVIEW_PAIR).distinct()
