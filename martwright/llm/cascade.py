"""Cost-based ordering of rejection rules.

Evaluation short-circuits at the first rule that rejects a row, so it is cheapest to start with the
rules that reject the most rows per second (Hellerstein and Stonebraker, 1993). Cost and selectivity
are measured on a sample. The order never affects which rows are kept.
"""

from __future__ import annotations

import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, when

from martwright.functions.columns import is_true
from martwright.sources.scratch import materialize

# Predicates keyed by rule name. A row is rejected if any is true; null does not reject.
Rules = Mapping[str, Column]

SAMPLE_ROWS = 2_000
_MIN_COST_SECONDS = 0.001


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's runtime on the sample and the IDs of the sample rows it rejected."""

    name: str
    seconds: float
    rejected: frozenset[int]


@dataclass(frozen=True)
class RuleCascade:
    """A set of rejection rules with their estimates in evaluation order."""

    rules: Rules
    order: Sequence[RuleEstimate]

    @classmethod
    def plan(
        cls, df: DataFrame, rules: Rules, sample_size: int = SAMPLE_ROWS
    ) -> RuleCascade:
        """Profile and order the rules using a random sample of about ``sample_size`` rows."""
        return cls.measured_on(draw_sample(df, sample_size), rules)

    @classmethod
    def measured_on(cls, sample_df: DataFrame, rules: Rules) -> RuleCascade:
        """Profile and order the rules like ``plan``, but using an existing sample."""
        materialized_df = materialize(sample_df, "sample")
        # Time a no-op job to subtract the fixed overhead. Its first run also warms up Spark.
        baseline_seconds = min(
            _profile_rule(materialized_df, lit(True))[0] for _ in range(2)
        )
        estimates = []
        for name, rule in rules.items():
            seconds, rejected_ids = _profile_rule(materialized_df, rule)
            estimates.append(
                RuleEstimate(
                    name,
                    max(seconds - baseline_seconds, _MIN_COST_SECONDS),
                    rejected_ids,
                )
            )
        return cls(rules, order_by_rejection_rate(estimates))

    def rejected_by(self) -> Column:
        """Return the name of the first rule that rejects each row, or null if none does.

        If several rules match, the name depends on the profiled order and may vary between runs.
        """
        rejection_reasons = [
            when(self.rules[estimate.name], lit(estimate.name))
            for estimate in self.order
        ]
        return coalesce(*rejection_reasons, lit(None).cast("string"))

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that no rule rejects, preserving all columns.

        Rows are evaluated independently, so duplicates are all kept or all dropped. Empty input
        produces empty output.
        """
        return df.where(self.rejected_by().isNull())


def draw_sample(df: DataFrame, size: int = SAMPLE_ROWS) -> DataFrame:
    """Return a random sample of about ``size`` rows, or all rows if there are fewer."""
    return df.sample(fraction=size / max(df.count(), size), seed=0)


def order_by_rejection_rate(estimates: Sequence[RuleEstimate]) -> list[RuleEstimate]:
    """Greedily order rules by remaining rows rejected per second. Ties go to the faster rule.

    Counting only the remaining rows deprioritizes a rule that overlaps with an earlier one.
    """
    remaining, ordered, rejected_ids = list(estimates), [], frozenset()
    while remaining:
        best = max(
            remaining,
            key=lambda x: (len(x.rejected - rejected_ids) / x.seconds, -x.seconds),
        )
        remaining.remove(best)
        ordered.append(best)
        rejected_ids |= best.rejected
    return ordered


def _profile_rule(
    materialized_df: DataFrame, rule: Column
) -> tuple[float, frozenset[int]]:
    """Run one rule on the sample and return the elapsed seconds and rejected row IDs.

    The sample must be materialized so that row IDs are stable across scans.
    """
    results_df = materialized_df.select(monotonically_increasing_id(), is_true(rule))
    start_time = time.perf_counter()
    rows = results_df.collect()
    return time.perf_counter() - start_time, frozenset(
        row_id for row_id, is_rejected in rows if is_rejected
    )
