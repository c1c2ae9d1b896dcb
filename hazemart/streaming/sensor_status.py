"""The latest reading per sensor, updated incrementally from the stream of typed readings."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.times import DAY, timestamp_literal
from hazemart.operators.merge import upsert
from hazemart.sources.store import TableStore
from hazemart.streaming.landing import BATCH_BYTES, consume_stream, landed
from hazemart.tables import READINGS, Table

SENSOR_STATES = Table(
    "sensor_states",
    {
        "station_code": "string",
        "sensor_id": "bigint",
        "parameter_code": "string",
        "rows_received": "bigint",
        "last_received_utc": "timestamp_ntz",
        "latest_utc": "timestamp_ntz",
        "latest_value": "decimal(12,4)",
    },
    key=("station_code", "sensor_id", "parameter_code"),
)


def sensor_states(readings: DataFrame) -> DataFrame:
    """Aggregate each sensor's row count, last arrival time and latest non-null reading.

    Supports batch and streaming input. The latest reading is chosen by event time, so
    late-arriving data never replaces a newer reading.
    """
    latest_reading_sql = """max(if(date_heure_utc IS NOT NULL AND valeur IS NOT NULL,
        struct(date_heure_utc, received_at_utc, valeur), NULL))"""
    return readings.groupBy(*SENSOR_STATES.key).agg(
        F.expr("count(*) AS rows_received"),
        F.expr("max(received_at_utc) AS last_received_utc"),
        F.expr(f"{latest_reading_sql}.date_heure_utc AS latest_utc"),
        F.expr(f"{latest_reading_sql}.valeur AS latest_value"),
    )


def update_sensor_states(
    target: TableStore,
    landing: TableStore,
    batch_bytes: int = BATCH_BYTES,
    state_partitions: int | None = None,
) -> None:
    """Update the sensor states table with all newly landed readings.

    Spark's state store holds one small row per sensor. A batch emits running totals for the
    sensors it changed rather than increments, so writing it is idempotent.

    Args:
        state_partitions: number of state store partitions, fixed by the first run. Each commits a
            file per batch regardless of batch size, so the default is one per core.
    """

    def apply_batch(updated_states: DataFrame) -> None:
        stored_states = target.read_or_empty(SENSOR_STATES)
        target.rewrite(
            SENSOR_STATES, upsert(stored_states, updated_states, SENSOR_STATES.key)
        )

    states = sensor_states(landed(landing, READINGS, batch_bytes))
    num_partitions = state_partitions or target.spark.sparkContext.defaultParallelism
    consume_stream(states, apply_batch, target, SENSOR_STATES.name, num_partitions)


def sensor_status(
    target: TableStore, now: datetime, max_age: timedelta = DAY
) -> DataFrame:
    """Return the stored sensor states, flagging sensors with no reading within ``max_age``."""
    is_silent = F.coalesce(
        F.col("latest_utc") < timestamp_literal(now - max_age), F.lit(True)
    )
    return target.read_or_empty(SENSOR_STATES).withColumn("is_silent", is_silent)
