"""Monthly home-value time series and projections based on mean growth."""

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentyield.functions.expressions import (
    array_expr,
    column_map,
    aliased_columns,
    quoted,
    rows,
    text,
)
from rentyield.functions.months import month_number
from rentyield.functions.parsing import without_nan
from rentyield.functions.series import (
    to_points,
    changes,
    compounded_value,
    forward_fill,
    mean,
)
from rentyield.schema import require_columns

# Month columns are named like m2012_06 in tables and like 2012-06 in CSV releases.
_MONTH_COLUMN = re.compile("m[0-9]{4}_[0-9]{2}|[0-9]{4}-[0-9]{2}")


@dataclass(frozen=True)
class MonthlySeries:
    """Time series stored one per row, with a ``history`` array holding a value or null for each of ``months``."""

    frame: DataFrame
    months: Sequence[str]

    @classmethod
    def from_wide(cls, table: DataFrame, keep: Sequence[str]) -> Self:
        """Build series from a wide table with one column per month, in any order."""
        require_columns(table, keep, "home values")
        month_columns = {
            name.lstrip("m").replace("_", "-"): name
            for name in table.columns
            if _MONTH_COLUMN.fullmatch(name)
        }
        if not month_columns:
            raise ValueError(
                "home values have no month columns, such as m2012_06 or 2012-06"
            )
        months = sorted(month_columns)
        history_expr = array_expr(
            without_nan(quoted(month_columns[month])) for month in months
        )
        return cls(table.selectExpr(*keep, f"{history_expr} AS history"), months)

    @classmethod
    def from_long(cls, values: DataFrame, keep: Sequence[str]) -> Self:
        """Build series from rows of ``value_month`` and ``home_value``, covering every month found in any series."""
        months = sorted(
            row.value_month for row in values.select("value_month").distinct().collect()
        )
        value_map_expr = (
            "map_from_entries(collect_list(struct(value_month, home_value)))"
        )
        history_expr = (
            f"transform({_month_labels_expr(months)}, month -> cells[month]) AS history"
        )
        monthly = values.groupBy(*keep, "value_month").agg(
            *aliased_columns(home_value="max(home_value)")
        )
        return cls(
            monthly.groupBy(*keep)
            .agg(*aliased_columns(cells=value_map_expr))
            .selectExpr(*keep, history_expr),
            months,
        )

    def where(self, condition: str) -> Self:
        """Filter the series by a SQL condition."""
        return replace(self, frame=self.frame.where(condition))

    def step(self, month: str) -> int:
        """Return the ``history`` index of the latest month at or before ``month``, or -1 if there is none."""
        return bisect_right(self.months, month) - 1

    def label(self, step: str) -> str:
        """Build a SQL expression for the ``yyyy-MM`` label at index ``step``."""
        return f"get({_month_labels_expr(self.months)}, {step})"

    def earlier_step(self, step: str, months_back: int) -> str:
        """Build a SQL expression for the index ``months_back`` calendar months before ``step``, or -1 if absent."""
        index_by_month = {
            month_number(month): index for index, month in enumerate(self.months)
        }
        return f"{array_expr(index_by_month.get(month - months_back, -1) for month in index_by_month)}[{step}]"

    @property
    def last_month(self) -> int:
        """The month number of the final month, shared by all series."""
        return month_number(self.months[-1]) if self.months else 0

    def long(self) -> DataFrame:
        """Unpivot to one row per series and month with ``value_month`` and ``home_value``, including nulls."""
        exploded = self.frame.selectExpr(
            "* EXCEPT (history)", "posexplode_outer(history) AS (step, home_value)"
        )
        return exploded.withColumns(column_map(value_month=self.label("step"))).drop(
            "step"
        )

    def with_changes(self) -> DataFrame:
        """Add the arrays ``filled`` (forward-filled values) and ``changes`` (month-over-month changes).

        Forward filling makes gaps count as months of zero growth.
        """
        return (
            self.frame.selectExpr("*", f"{to_points('history')} AS points")
            .selectExpr(
                "* EXCEPT (points)",
                f"{forward_fill('points', 0, len(self.months) - 1)} AS filled",
            )
            .selectExpr("*", f"{changes('filled')} AS changes")
        )

    def growth(self, *window_starts: str) -> DataFrame:
        """Compute each series' ``n_changes`` and ``mean_growth`` after each ``window_start``, plus its ``base_value``.

        The base is the raw value of the final month, so it is null if that value is missing.
        """
        windows_expr = rows(
            [(text(start), max(self.step(start), 0)) for start in window_starts],
            "window_start",
            "skipped",
        )
        window_changes_expr = (
            "array_compact(slice(changes, skipped + 1, size(changes))) AS counted"
        )
        keep = [*self.frame.drop("history").columns, "window_start"]
        return (
            self.with_changes()
            .selectExpr("*", "try_element_at(history, -1) AS base_value", windows_expr)
            .selectExpr("*", window_changes_expr)
            .selectExpr(
                *keep,
                "bigint(size(counted)) AS n_changes",
                f"{mean('counted')} AS mean_growth",
                "base_value",
            )
        )

    def project(self, window_start: str, as_of: str) -> DataFrame:
        """Compute ``growth`` after ``window_start`` and project ``current_value`` to the ``as_of`` month."""
        value_expr = compounded_value(month_number(as_of) - self.last_month)
        return self.growth(window_start).selectExpr(
            "* EXCEPT (window_start)", f"{value_expr} AS current_value"
        )


def city_series(
    home_values: DataFrame, city: str, keep: Sequence[str] = ()
) -> MonthlySeries:
    """Return the series for one city's zip codes, with the ``keep`` columns and ``zip``."""
    require_columns(home_values, ["region_name", "city"], "home values")
    city_values = home_values.where(f"city = {text(city)}").withColumnRenamed(
        "region_name", "zip"
    )
    return MonthlySeries.from_wide(city_values, [*keep, "zip"])


def as_matrix(arrays: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of series to a matrix with one row per series and NaN for null."""
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def _month_labels_expr(months: Sequence[str]) -> str:
    return f"CAST({array_expr(map(text, months))} AS ARRAY<STRING>)"
