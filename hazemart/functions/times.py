"""Hour, calendar and time zone helpers for ``timestamp_ntz`` columns that hold UTC."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Months of each season. Northern-hemisphere seasons are used for both hemispheres.
SEASONS = {
    "Hiver": (12, 1, 2),
    "Printemps": (3, 4, 5),
    "Ete": (6, 7, 8),
    "Automne": (9, 10, 11),
}

# IANA names missing from the JVM's zone list, mapped to equivalent zones.
ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "ROC": "Asia/Taipei",
}


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Build a timestamp literal that does not depend on the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat(sep=' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal from a timedelta."""
    return F.expr(f"INTERVAL {timedelta_to_micros(duration)} MICROSECONDS")


def truncate_to_hour(time_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.expr(f"CAST(date_trunc('hour', {time_col}) AS timestamp_ntz)")


def epoch_micros(time_col: str) -> Column:
    """Return microseconds since the Unix epoch, for exact time differences and range frames."""
    return F.expr(f"unix_micros(CAST({time_col} AS timestamp_ltz))")


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert a timedelta to microseconds, the unit of :func:`epoch_micros`."""
    return duration // timedelta(microseconds=1)


def format_iso_date(time_col: str) -> Column:
    """Format a timestamp's date as ``YYYY-MM-DD``."""
    return F.expr(f"CAST(to_date({time_col}) AS string)")


def collect_distinct_dates(df: DataFrame, time_col: str) -> list[str]:
    """Collect a timestamp column's distinct ISO dates. The result is bounded at one value per day."""
    dates_df = df.select(F.to_date(time_col).alias("day")).distinct()
    return [day for (day,) in dates_df.select(format_iso_date("day")).collect() if day]


def is_null_or_on_dates(time_col: str, dates: Collection[str]) -> Column:
    """Check whether the timestamp is null or falls on one of the ISO ``dates``."""
    if not dates:
        return F.isnull(time_col)
    # Years with more than four digits have a sign, so string order is not chronological.
    sorted_dates = sorted(dates, key=lambda day: (int(day[:-6]), day[-5:]))
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted_dates)
    # The range predicate enables row group pruning and avoids the costly to_date on most other rows.
    start = f"TIMESTAMP_NTZ '{sorted_dates[0]}'"
    end = f"TIMESTAMP_NTZ '{sorted_dates[-1]} 23:59:59.999999'"
    in_range_sql = (
        f"({time_col} IS NULL OR ({time_col} >= {start} AND {time_col} <= {end}))"
    )
    return F.expr(
        f"{in_range_sql} AND coalesce(to_date({time_col}) IN ({date_literals}), true)"
    )


def calendar_attributes(time_col: str, columns: Collection[str]) -> dict[str, Column]:
    """Build the requested ``columns`` of the time dimension. ``semaine`` is the ISO week."""
    season_cases = " ".join(
        f"WHEN month({time_col}) IN {months} THEN '{season}'"
        for season, months in SEASONS.items()
    )
    attributes = {
        "date_locale": f"to_date({time_col})",
        "annee": f"smallint(year({time_col}))",
        "trimestre": f"smallint(quarter({time_col}))",
        "mois": f"smallint(month({time_col}))",
        "semaine": f"smallint(weekofyear({time_col}))",
        "jour": f"smallint(day({time_col}))",
        "heure": f"smallint(hour({time_col}))",
        "jour_semaine": f"date_format({time_col}, 'EEEE')",
        "is_weekend": f"weekday({time_col}) >= 5",
        "saison": f"CASE {season_cases} END",
    }
    return {name: F.expr(sql) for name, sql in attributes.items() if name in columns}


def resolve_timezone(spark: SparkSession, zone_col: str) -> Column:
    """Return the time zone in ``zone_col`` if it exactly matches an IANA zone, otherwise UTC.

    The list of valid zones comes from the JVM, since the JVM performs the conversion.
    """
    java = spark._jvm.java
    jvm_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    valid_zones = tuple(zone for zone in jvm_zones if not zone.startswith("SystemV/"))
    alias_cases = " ".join(
        f"WHEN {zone_col} = '{alias}' THEN '{target}'"
        for alias, target in ZONE_ALIASES.items()
    )
    return F.expr(
        f"CASE WHEN {zone_col} IN {valid_zones} THEN {zone_col} {alias_cases} ELSE 'UTC' END"
    )


def local_time(time_col: str, zone_col: str) -> Column:
    """Convert a UTC timestamp to local time. The time zone must be valid."""
    return F.expr(f"convert_timezone('UTC', {zone_col}, {time_col})")
