"""Data quality gates that a model must pass before it is published."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstar.models.star import Star
from curbstar.sources.tables import create_small_df


class QualityGateError(ValueError):
    """Raised when a quality gate fails, in which case nothing is published."""

    def __init__(self, gate: str, violations: int):
        super().__init__(f"gate {gate} failed with {violations} violation(s)")
        self.gate = gate
        self.violations = violations


@dataclass(frozen=True)
class GateResults:
    """Violation counts per gate, in the order the gates are applied.

    ``row_counts`` holds the row count of each checked table, where known.
    """

    violations: dict[str, int]
    row_counts: dict[str, int] = field(default_factory=dict)

    @property
    def first_failure(self) -> str | None:
        return next((gate for gate, count in self.violations.items() if count), None)

    def enforce(self) -> None:
        """Raise :class:`QualityGateError` for the first gate that failed."""
        if self.first_failure is not None:
            raise QualityGateError(
                self.first_failure, self.violations[self.first_failure]
            )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (order, gate, count, count == 0, gate == self.first_failure)
            for order, (gate, count) in enumerate(self.violations.items(), start=1)
        ]
        return create_small_df(
            spark,
            rows,
            "gate_order int, gate_name string, violations bigint, passed boolean,"
            " first_failure boolean",
        )


def surplus_rows(table: DataFrame, keys: Sequence[str]) -> int:
    """Return row count minus distinct key count, so zero if unique. Null counts as one value."""
    return table.select(_duplicate_count(keys)).first()[0]


def check_star(star: Star) -> GateResults:
    """Validate the fact grain, the fact's join keys and the two composite dimensions' keys.

    The other three dimensions are built from distinct key values, so they are always unique. A
    single query evaluates all gates and also counts the rows of the three checked tables.
    """
    keys = {
        "fact": "request_id",
        "dim_location": "location_key",
        "dim_category": "category_key",
    }
    null_gates = {
        "null_location_key": "location_key",
        "null_category_key": "category_key",
    }

    def select_keys(name: str) -> DataFrame:
        flags = [
            F.isnull(key) if name == "fact" else F.lit(False)
            for key in null_gates.values()
        ]
        table = star.tables()[name].select(F.lit(name), keys[name], *flags)
        return table.toDF("table", "key", *null_gates)

    metrics = (
        reduce(lambda a, b: a.union(b), map(select_keys, keys))
        .groupBy("table")
        .agg(F.count("*"), _duplicate_count(["key"]), *map(F.count_if, null_gates))
    )
    counts = dict.fromkeys(keys, (0, 0, 0, 0)) | {
        row.table: row[1:] for row in metrics.collect()
    }
    violations = {
        "fact_grain": counts["fact"][1],
        **dict(zip(null_gates, counts["fact"][2:])),
        "dim_location_unique": counts["dim_location"][1],
        "dim_category_unique": counts["dim_category"][1],
    }
    return GateResults(violations, {name: counts[name][0] for name in keys})


def _duplicate_count(keys: Sequence[str]) -> Column:
    return F.count("*") - F.count_distinct(F.struct(*keys))
