"""Star schema queries and report measures over the hourly fact table and its dimensions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.functions.times import (
    calendar_attributes,
    timestamp_literal,
    local_time,
    resolve_timezone,
)
from hazemart.sources.store import TableStore
from hazemart.tables import (
    ANNUAL_FACT,
    COUNTRIES,
    HOURLY_FACT,
    POLLUTANTS,
    STATIONS,
    Table,
)

SERIES_ID_COLUMNS = ["id_station", "id_polluant"]

# Partial aggregates per group of facts. Those a report does not use are pruned from the scan.
_SUBTOTALS = (
    "count(*) AS facts",
    "count_if(seuil_oms_depasse) AS flagged",
    "sum(valeur) AS value_sum",
    "sum(indice_aqi) AS aqi_sum",
    "sum(temperature_c) AS temperature_sum",
    "sum(humidite_relative_pct) AS humidity_sum",
    "max(inserted_at_utc) AS last_insert",
)

# Measures over the partial aggregates. Sums are exact, so means do not depend on partitioning.
FACT_ROWS = "coalesce(sum(facts), 0)"
STATION_COUNT = "count(DISTINCT id_station)"
EXCEEDANCES = "sum(flagged)"
EXCEEDANCE_RATE = "sum(flagged) / sum(facts)"
VALUE_SUM = "sum(value_sum)"
MEAN_VALUE = "double(sum(value_sum)) / sum(facts)"
MEAN_AQI = "sum(aqi_sum) / sum(facts)"
MEAN_TEMPERATURE = "double(sum(temperature_sum)) / sum(facts)"
MEAN_HUMIDITY = "double(sum(humidity_sum)) / sum(facts)"
LATEST_INSERT_TIME = "max(last_insert)"
# Decimal means, for rankings and differences that are sensitive to floating-point error.
EXACT_MEAN_VALUE = (
    "CAST(CAST(sum(value_sum) AS decimal(22,4)) / sum(facts) AS decimal(30,20))"
)
EXACT_MEAN_AQI = "CAST(sum(aqi_sum) AS decimal(18,0)) / sum(facts)"


@dataclass(frozen=True)
class Selection:
    """Dashboard filters. Each lists the allowed values; a fact must match every filter that is set.

    Attributes:
        matched_only: also exclude facts and stations whose station, country or pollutant is missing
            from its dimension table, so that all dashboard cards count the same rows regardless of
            the dimensions they show.
    """

    pays_code: Collection[str] | None = None
    station_code: Collection[str] | None = None
    continent: Collection[str] | None = None
    ville: Collection[str] | None = None
    annee: Collection[int] | None = None
    parameter_code: Collection[str] | None = None
    matched_only: bool = False

    def narrowed_to(self, pollutant: str) -> Selection:
        """Return a copy of this filter further restricted to one pollutant."""
        is_selected = self.parameter_code is None or pollutant in self.parameter_code
        return replace(self, parameter_code=[pollutant] if is_selected else [])

    def restricts(self, dimension: Table) -> bool:
        """Return whether rows must match a selected member of the dimension."""
        return self.matched_only or bool(self.on(dimension))

    def on(self, dimension: Table) -> dict[str, Collection]:
        """Return the active filters on the dimension's columns."""
        filters = vars(self)
        return {
            name: filters[name]
            for name in dimension.columns
            if filters.get(name) is not None
        }


NO_FILTER = Selection()


class Star:
    """A query over the filtered hourly facts, inner-joined to the given dimensions.

    Reports pre-aggregate the facts by id before joining the dimensions, so high-volume stations do
    not skew the joins. No join hints are used: Spark broadcasts a dimension when its measured size
    allows, and otherwise falls back to a shuffle join.

    Args:
        dimensions: dimension tables in join order. Countries are joined through stations.
    """

    def __init__(
        self,
        warehouse: TableStore,
        *dimensions: Table,
        selection: Selection = NO_FILTER,
    ) -> None:
        self._warehouse = warehouse
        self._dimensions = dimensions
        self._selection = selection

    @cached_property
    def facts(self) -> DataFrame:
        """The filtered facts, without dimension columns."""
        selection = self._selection
        facts = self._facts_of_selected_years()
        if selection.restricts(POLLUTANTS):
            facts = facts.join(self._members(POLLUTANTS), "id_polluant", "left_semi")
        if selection.restricts(STATIONS) or selection.restricts(COUNTRIES):
            facts = facts.join(self.stations, "id_station", "left_semi")
        return facts

    @cached_property
    def stations(self) -> DataFrame:
        """The filtered stations, including those without facts."""
        stations = self._members(STATIONS)
        if self._selection.restricts(COUNTRIES):
            return stations.join(self._members(COUNTRIES), "id_pays", "left_semi")
        return stations

    @cached_property
    def countries(self) -> DataFrame:
        """The filtered countries. Station filters keep only countries with a matching station."""
        countries = self._members(COUNTRIES)
        if self._selection.on(STATIONS):
            return countries.join(self._members(STATIONS), "id_pays", "left_semi")
        return countries

    @cached_property
    def indicators(self) -> DataFrame:
        """The annual facts for the selected countries and years, joined to their countries."""
        facts = self._warehouse.read(ANNUAL_FACT)
        years = self._selection.annee
        if years is not None:
            facts = facts.filter(F.col("annee").isin(list(years)))
        return facts.join(self.countries, "id_pays")

    def label(self, df: DataFrame, **station_columns: Column) -> DataFrame:
        """Join the dimensions to ``df`` by id, dropping unmatched rows.

        ``station_columns`` are added before the join, so they are computed once per station.
        """
        for dimension in self._dimensions:
            dimension_df = self._members(dimension)
            if dimension is STATIONS:
                dimension_df = dimension_df.withColumns(station_columns)
            df = df.join(dimension_df, dimension.id_column)
        return df

    def details(self) -> DataFrame:
        """Return one denormalized row per fact."""
        return self.label(self.facts)

    def label_locally(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`label` and add the station's resolved time ``zone`` and ``local_time``."""
        with_timezone = self.label(
            df, zone=resolve_timezone(self._warehouse.spark, "timezone_name")
        )
        return with_timezone.withColumn(
            "local_time", local_time("date_heure_utc", "zone")
        )

    def subtotals(self, group_by: Sequence[str]) -> DataFrame:
        """Pre-aggregate by ids and any calendar attributes in ``group_by``, then join dimensions."""
        id_columns = [
            dim.id_column
            for dim in self._dimensions
            if dim.id_column in HOURLY_FACT.columns
        ]
        calendar_columns = calendar_attributes("date_heure_utc", group_by)
        grouped = self.facts.withColumns(calendar_columns).groupBy(
            *id_columns, *calendar_columns
        )
        return self.label(grouped.agg(*map(F.expr, _SUBTOTALS)))

    def summarize(self, group_by: Sequence[str], **measures: str) -> DataFrame:
        """Aggregate the named measures by dimension columns and calendar attributes."""
        return (
            self.subtotals(group_by).groupBy(*group_by).agg(*_alias_measures(measures))
        )

    def drill_down(self, levels: Sequence[Sequence[str]], **measures: str) -> DataFrame:
        """Roll up the measures at every ``depth``, from the grand total to the finest level.

        Each level is one or more columns. Columns of levels below a row's depth are null.
        """
        columns = list(chain(*levels))
        grouping_sets = [
            list(chain(*levels[:depth])) for depth in range(len(levels) + 1)
        ]
        depth_sql = " + ".join(f"(1 - grouping({level[0]}))" for level in levels)
        return (
            self.subtotals(columns)
            .groupingSets(grouping_sets, *columns)
            .agg(*_alias_measures({"depth": depth_sql, **measures}))
            .select("depth", *columns, *measures)
        )

    def _members(self, dimension: Table) -> DataFrame:
        dimension_df = self._warehouse.read(dimension)
        for column, values in self._selection.on(dimension).items():
            dimension_df = dimension_df.filter(F.col(column).isin(list(values)))
        return dimension_df

    def _facts_of_selected_years(self) -> DataFrame:
        years = self._selection.annee
        if years is None:
            return self._warehouse.read(HOURLY_FACT)
        # Timestamp range predicates can be pushed down to Parquet statistics; year(...) cannot.
        timestamp = F.col("date_heure_utc")
        in_years = F.lit(False)
        for year in years:
            start = timestamp_literal(datetime(year, 1, 1))
            end = timestamp_literal(datetime(year + 1, 1, 1))
            in_years |= (timestamp >= start) & (timestamp < end)
        periods = [f"{year:04}" for year in years]
        return self._warehouse.read_periods(HOURLY_FACT, periods).filter(in_years)


def _alias_measures(measures: dict[str, str]) -> list[Column]:
    return [F.expr(f"{measure} AS {name}") for name, measure in measures.items()]
