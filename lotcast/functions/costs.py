"""Production cost per kilogram, derived from the statutory daily wage."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.functions.numeric import ColumnLike, column

DAYS_PER_YEAR = 365.25


@dataclass(frozen=True)
class CostModel:
    """Farm production cost model.

    Farm labour earns ``wage_premium`` times the statutory wage. Each hectare requires ``labour_days``
    and yields ``yield_kg``; ``labour_share`` is labour's fraction of total cost. ``base_cost`` is the
    rounded baseline used in published schedules, and ``planting_cost`` is the intercept of the linear
    cost trend used to evaluate planting years.
    """

    base_year: int = 2014
    base_wage: float = 212
    wage_growth: float = 0.052
    wage_premium: float = 1.7
    labour_days: float = 200
    labour_share: float = 0.62
    yield_kg: float = 350
    base_cost: float = 350
    planting_cost: float = 250
    planting_cost_rise: float = 30

    def inflation(self, years: ColumnLike) -> Column:
        """Return the compound wage growth factor ``years`` after the base year."""
        return F.pow(F.lit(1 + self.wage_growth), column(years))

    def cost_from_wage(self, daily_wage: ColumnLike) -> Column:
        """Return the cost per kilogram at a given statutory daily wage."""
        return (
            column(daily_wage)
            * self.wage_premium
            * self.labour_days
            / self.labour_share
            / self.yield_kg
        )

    def cost_floor(self, day: ColumnLike) -> Column:
        """Return the cost per kilogram on a date, compounding wage growth over fractional years."""
        years = F.datediff(day, F.lit(date(self.base_year, 1, 1))) / DAYS_PER_YEAR
        return self.cost_from_wage(self.base_wage * self.inflation(years))

    def cost_at_planting(self, year: ColumnLike) -> Column:
        """Return the cost per kilogram for a crop planted in ``year``, using the linear cost trend."""
        return self.planting_cost + self.planting_cost_rise * (
            column(year) - self.base_year
        )


DEFAULT_COST_MODEL = CostModel()
