"""Staging layer: parse each response body once, cast valid records and quarantine the rest."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.times import collect_distinct_dates, timestamp_literal
from hazemart.operators.indicators import CSV_FIELDS, INDICATORS, Indicator
from hazemart.operators.readings import flatten_measurements
from hazemart.operators.responses import get_valid_rows, get_rejected_rows
from hazemart.operators.stations import deduplicate_locations, parse_locations
from hazemart.operators.weather import (
    STATION_HOUR_KEY,
    clean_weather,
    deduplicate_weather,
)
from hazemart.plans.writes import append_new_rows, find_changes
from hazemart.session import run_in_parallel, precomputed, estimate_num_tasks
from hazemart.sources.indicator_files import (
    filter_data_records,
    read_indicator_csv,
    read_records,
    write_indicator_csv,
)
from hazemart.sources.scratch import materialize, create_scratch_folder
from hazemart.sources.store import PARTITION_COLUMN, TableStore, repartition_by_period
from hazemart.tables import (
    INDICATOR_QUARANTINE,
    INDICATOR_RECORDS,
    LOCATION_QUARANTINE,
    READINGS,
    WEATHER_HOURS,
    WEATHER_QUARANTINE,
    WEATHER_RESPONSES,
    Table,
)


def quarantine_rejects(warehouse: TableStore, table: Table, rejects: DataFrame) -> None:
    """Append rejects not yet quarantined, matching by hash to avoid reading stored ``content``."""
    key = [name for name in table.columns if name != "content"]
    hashed_rejects = rejects.withColumn("content_sha256", F.sha2("content", 256))
    append_new_rows(warehouse, table, hashed_rejects, key)


def select_station_records(
    warehouse: TableStore, responses: DataFrame, now: datetime
) -> DataFrame:
    """Quarantine invalid location records and return the rest, deduplicated by station."""
    with precomputed(parse_locations(responses)) as parsed:
        stations, _ = run_in_parallel(
            warehouse.spark,
            lambda: materialize(deduplicate_locations(parsed, now), "stations"),
            lambda: quarantine_rejects(
                warehouse, LOCATION_QUARANTINE, get_rejected_rows(parsed)
            ),
        )
    return stations


def stage_readings(
    warehouse: TableStore, parsed: DataFrame, stations: DataFrame, now: datetime
) -> None:
    """Overwrite the staged readings with those of active stations, marked as received at ``now``."""
    readings = flatten_measurements(parsed, stations)
    warehouse.replace(
        READINGS, readings.withColumn("received_at_utc", timestamp_literal(now))
    )


def stage_weather_responses(warehouse: TableStore, responses: DataFrame) -> None:
    """Append new responses to the raw weather staging table. Later requests resume after them."""
    fetch_key = ["fetch_id", "station_code", "start_date", "end_date"]
    append_new_rows(warehouse, WEATHER_RESPONSES, responses, fetch_key)


def stage_weather_hours(warehouse: TableStore, parsed: DataFrame) -> list[str]:
    """Upsert parsed weather into the cleaned hourly table and return the affected dates.

    The latest fetch is kept for each station-hour, regardless of load order.
    """

    def merge_weather() -> list[str]:
        days = collect_distinct_dates(get_valid_rows(parsed), "bucket_utc")
        cleaned = clean_weather(parsed)
        row_count = parsed.count()
        stored = warehouse.read_periods(WEATHER_HOURS, days)
        if stored.inputFiles():
            # Drop unchanged and stale rows first, so a replayed delivery is shuffled only once.
            is_newer = "(fetch_id, position) >= (before.fetch_id, before.position)"
            changes = find_changes(
                WEATHER_HOURS, stored, cleaned, days, row_count, replaces=is_newer
            )
            repartitioned = changes.repartition(
                estimate_num_tasks(warehouse.spark, row_count), *STATION_HOUR_KEY
            )
            warehouse.apply_changes(
                WEATHER_HOURS,
                materialize(deduplicate_weather(repartitioned), "changes"),
            )
        else:
            period = warehouse.period_of(WEATHER_HOURS)
            repartitioned = repartition_by_period(
                cleaned, period, row_count, *STATION_HOUR_KEY
            )
            warehouse.append(
                WEATHER_HOURS, deduplicate_weather(repartitioned, PARTITION_COLUMN)
            )
        return days

    days, _ = run_in_parallel(
        warehouse.spark,
        merge_weather,
        lambda: quarantine_rejects(
            warehouse, WEATHER_QUARANTINE, get_rejected_rows(parsed)
        ),
    )
    return days


def stage_indicators(warehouse: TableStore, delivery: TableStore) -> None:
    """Overwrite both indicator staging tables.

    The delivery contains either the two CSV files with their standard names or a table of their records.
    """
    if delivery.exists(INDICATOR_RECORDS):
        _stage_indicator_records(warehouse, delivery.read(INDICATOR_RECORDS))
        return
    record_dfs = [
        read_records(
            warehouse.spark, f"{delivery.root}/{indicator.file_name}", indicator.dataset
        )
        for indicator in INDICATORS
    ]
    _stage_indicator_records(warehouse, reduce(DataFrame.union, record_dfs))


def read_staged_indicators(warehouse: TableStore) -> DataFrame:
    """Union both indicator staging tables, adding a ``dataset`` column to identify the source."""
    staged_dfs = [
        warehouse.read(indicator.staging)
        .toDF(*CSV_FIELDS)
        .selectExpr(f"'{indicator.dataset}' AS dataset", "*")
        for indicator in INDICATORS
    ]
    return reduce(DataFrame.unionByName, staged_dfs)


def _stage_indicator_records(warehouse: TableStore, records: DataFrame) -> None:
    """Write the records to CSV files and stage them, quarantining any with malformed quoting."""
    spark = warehouse.spark

    def stage_indicator(indicator: Indicator) -> None:
        path = f"{create_scratch_folder(spark, 'indicators')}/{indicator.file_name}"
        write_indicator_csv(records.filter(F.col("dataset") == indicator.dataset), path)
        warehouse.replace(
            indicator.staging, read_indicator_csv(spark, path, indicator.staging)
        )

    datasets = tuple(indicator.dataset for indicator in INDICATORS)
    malformed = (
        filter_data_records(records)
        .filter(f"dataset IN {datasets} AND NOT is_well_quoted")
        .selectExpr("dataset", "'bad_quotes' AS reason", "record_text AS content")
    )
    run_in_parallel(
        spark,
        *[partial(stage_indicator, indicator) for indicator in INDICATORS],
        lambda: quarantine_rejects(warehouse, INDICATOR_QUARANTINE, malformed),
    )
