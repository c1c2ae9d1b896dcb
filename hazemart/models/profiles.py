"""Normalized daily PM2.5 profiles per station."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.operators.star import Selection, Star
from hazemart.sources.store import TableStore
from hazemart.tables import POLLUTANTS, STATIONS, Table

HOURS_PER_DAY = 24
CLUSTER_PROFILES = Table(
    "cluster_profiles", {"cluster_no": "int", "profile": "array<double>"}
)


def build_daily_profiles(store: TableStore) -> DataFrame:
    """Return each station's peak hour and PM2.5 means by local hour, normalized by their average.

    Stations that are missing any of the 24 hours, or whose average is not positive, are excluded.
    The means are decimals so that ties are exact; the earliest tied hour is the peak.
    """
    star = Star(
        store, STATIONS, POLLUTANTS, selection=Selection(parameter_code=["pm25"])
    )
    return (
        star.label_locally(star.facts)
        .groupBy("station_code", F.hour("local_time").alias("hour"))
        .agg(F.expr("CAST(sum(valeur) / count(*) AS decimal(28,20)) AS mean"))
        .groupBy("station_code")
        .agg(
            F.expr("sort_array(collect_list(struct(hour, mean))).mean AS means"),
            F.expr(f"double(round(sum(mean), 18)) / {HOURS_PER_DAY} AS average"),
        )
        .filter(f"size(means) = {HOURS_PER_DAY} AND average > 0")
        .selectExpr(
            "station_code",
            "int(array_position(means, array_max(means)) - 1) AS peak_hour",
            # Round so that profiles differing only in scale compare equal.
            "transform(means, mean -> round(double(mean) / average, 12)) AS profile",
        )
    )
