"""Reader for the station registry, which lists the stations that a warehouse tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazemart.tables import STATION_REGISTRY


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file with the header ``pays_code,pays_nom,station_code,city,location_id``.

    The file is maintained manually, so a wrong header or malformed line fails the read instead of
    being quarantined.
    """
    registry_df = spark.read.csv(
        path,
        schema=STATION_REGISTRY.schema,
        header=True,
        enforceSchema=False,
        escape='"',
        mode="FAILFAST",
    )
    return registry_df.distinct()
