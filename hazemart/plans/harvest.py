"""Fetch from the air-quality and weather APIs and land the raw responses for the load jobs."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazemart.operators import request_windows
from hazemart.operators.merge import upsert
from hazemart.operators.readings import PAGE_SIZE
from hazemart.operators.responses import (
    body_array_size,
    get_body_field,
    with_columns_once,
    with_parsed_body,
)
from hazemart.operators.stations import (
    deduplicate_locations,
    parse_locations,
    build_sensor_catalog,
)
from hazemart.operators.weather import WEATHER_VARIABLE_COLUMNS
from hazemart.plans.writes import read_watermark_rows
from hazemart.session import run_in_parallel
from hazemart.sources.files import StoragePath
from hazemart.sources.scratch import materialize, new_work_path
from hazemart.sources.services import Service, fetch_responses
from hazemart.sources.store import TableStore
from hazemart.tables import (
    FAILED_REQUESTS,
    LOCATION_RESPONSES,
    MEASUREMENT_RESPONSES,
    POLLUTANTS,
    STATIONS,
    WEATHER_QUARANTINE,
    WEATHER_RESPONSES,
    Table,
)

SUCCESS_CONDITION = "coalesce(http_status = 200 AND api_result IS NOT NULL, false)"
WEATHER_PARAMETERS = (
    "latitude",
    "longitude",
    "start_date",
    "end_date",
    "hourly",
    "timezone",
)
# Marks an incremental delivery, which contains only data past a warehouse's watermarks.
RESUMED_MARKER_FILE = "_RESUMED"
# Maps each source to its landing table and the JSON path of its record array.
SOURCES = {
    "location": (LOCATION_RESPONSES, None),
    "measurement": (MEASUREMENT_RESPONSES, "results"),
    "weather": (WEATHER_RESPONSES, "hourly.time"),
}


def fetch_locations(
    store: TableStore, registry: DataFrame, service: Service, last_fetch_id: int = 0
) -> DataFrame:
    """Fetch metadata for each registered station and overwrite the location staging table.

    Like the other fetch functions, returns every request with its response and a ``staged`` flag.
    """
    url = F.concat(
        F.lit(f"{service.base_url}/locations/"), F.expr("string(location_id)")
    )
    responses = fetch_responses(
        registry.withColumn("full_url", url), service, last_fetch_id
    )
    store.replace(LOCATION_RESPONSES, responses.filter(SUCCESS_CONDITION))
    return responses.withColumn("staged", F.expr(SUCCESS_CONDITION))


def fetch_measurements(
    store: TableStore,
    windows: DataFrame,
    service: Service,
    last_fetch_id: int = 0,
    all_pages: bool = False,
) -> DataFrame:
    """Fetch readings for each sensor's time window and overwrite the measurement staging table.

    Args:
        all_pages: keep paginating each window while it returns full pages. By default only the
            first page is fetched.
    """
    url = F.format_string(
        f"%s/sensors/%s/measurements?limit={PAGE_SIZE}&datetime_from=%s&datetime_to=%s",
        F.lit(service.base_url),
        "sensor_id",
        "datetime_from",
        "datetime_to",
    )
    responses = fetch_responses(
        windows.withColumn("full_url", url), service, last_fetch_id
    )
    if all_pages:
        pages = _fetch_remaining_pages(responses, windows.columns, url, service)
        responses = reduce(DataFrame.unionByName, pages, responses)
    store.replace(MEASUREMENT_RESPONSES, responses.filter(SUCCESS_CONDITION))
    return responses.withColumn("staged", F.expr(SUCCESS_CONDITION))


def fetch_weather(
    store: TableStore, windows: DataFrame, service: Service, last_fetch_id: int = 0
) -> DataFrame:
    """Fetch hourly weather for each date range and append it to the weather staging table.

    Only responses with a time array are staged, so an error never advances a station's watermark.
    """
    has_times = body_array_size("hourly.time").isNotNull()
    responses = (
        with_parsed_body(_request_weather(store, windows, service, last_fetch_id))
        .withColumn("staged", F.expr(SUCCESS_CONDITION) & has_times)
        .drop("document")
    )
    store.append(WEATHER_RESPONSES, responses.filter("staged"))
    return responses


def harvest(
    warehouse: TableStore | None,
    delivery: TableStore,
    registry: DataFrame,
    air_quality_service: Service,
    weather_service: Service,
    now: datetime,
    lookback: timedelta = request_windows.LOOK_BACK,
) -> DataFrame:
    """Fetch all pending windows and pages into a delivery directory for a later load.

    Station metadata is fetched first and merged with the existing stations before request windows
    are planned, so new stations are included in the same run. Successful responses are landed
    regardless of content, and failures are recorded in the delivery's ``failed_requests`` table.

    Args:
        warehouse: the warehouse whose watermarks to resume from. It is not modified. If ``None``,
            everything is fetched from scratch, as required for a rebuild.
        lookback: how far back to start for a series that has no facts yet.

    Returns:
        Counts per ``source`` and ``station_code``: ``requests`` sent, responses ``landed``, and
        ``elements`` (the readings or hours in those responses).
    """
    spark = delivery.spark
    warehouse = warehouse or TableStore(spark, new_work_path(spark, "no-warehouse"))
    existing_stations = warehouse.read_or_empty(STATIONS)
    staged_weather = warehouse.read_or_empty(WEATHER_RESPONSES)
    if not (
        existing_stations.isEmpty() and staged_weather.select("fetch_id").isEmpty()
    ):
        StoragePath(spark, f"{delivery.root}/{RESUMED_MARKER_FILE}").write_text(
            warehouse.root
        )

    def get_last_fetch_id(table: Table) -> int:
        return _get_max_fetch_id(warehouse.read_or_empty(table))

    location_responses = fetch_locations(
        delivery, registry, air_quality_service, get_last_fetch_id(LOCATION_RESPONSES)
    )
    landed_locations = delivery.read_spread(LOCATION_RESPONSES)
    station_updates = deduplicate_locations(
        parse_locations(landed_locations), now
    ).filter("is_active")
    stations = materialize(
        upsert(
            existing_stations.drop("id_station", "id_pays"),
            station_updates,
            STATIONS.key,
        ),
        "stations",
    )

    def fetch_pending_measurements() -> DataFrame:
        pollutants = warehouse.read_or_empty(POLLUTANTS)
        watermarks = request_windows.get_measurement_watermarks(
            read_watermark_rows(warehouse), existing_stations, pollutants
        )
        sensors = build_sensor_catalog(landed_locations, stations)
        pending_ranges = request_windows.with_pending_range(
            sensors, stations, watermarks, now, lookback
        )
        pending_windows = request_windows.format_request_windows(
            request_windows.backfill_windows(pending_ranges)
        )
        # A transport may scan the requests several times; materialize to avoid reparsing sensors.
        windows = materialize(pending_windows, "windows")
        last_fetch_id = get_last_fetch_id(MEASUREMENT_RESPONSES)
        return fetch_measurements(
            delivery, windows, air_quality_service, last_fetch_id, all_pages=True
        )

    def fetch_pending_weather() -> DataFrame:
        # A fully quarantined response produced no weather rows, so its dates are still pending.
        quarantined_df = warehouse.read_or_empty(WEATHER_QUARANTINE).filter(
            "position IS NULL"
        )
        valid_df = staged_weather.join(
            quarantined_df, ["fetch_id", "station_code"], "left_anti"
        )
        windows = request_windows.weather_windows(stations, valid_df, now)
        responses = _request_weather(
            delivery, windows, weather_service, _get_max_fetch_id(staged_weather)
        )
        delivery.append(WEATHER_RESPONSES, responses.filter(SUCCESS_CONDITION))
        return responses

    source_responses = zip(
        SOURCES,
        [
            location_responses,
            *run_in_parallel(spark, fetch_pending_measurements, fetch_pending_weather),
        ],
        strict=True,
    )
    request_dfs = [
        responses.withColumn("source", F.lit(source)).select(
            *FAILED_REQUESTS.columns, "api_result"
        )
        for source, responses in source_responses
    ]
    requests = reduce(DataFrame.union, request_dfs)
    delivery.replace(FAILED_REQUESTS, requests.filter(f"NOT {SUCCESS_CONDITION}"))
    return _summarize_harvest(delivery, requests)


def is_incremental_delivery(delivery: TableStore) -> bool:
    """Return whether the delivery resumed from a warehouse and so omits data already loaded."""
    return StoragePath(
        delivery.spark, f"{delivery.root}/{RESUMED_MARKER_FILE}"
    ).exists()


def _request_weather(
    store: TableStore, windows: DataFrame, service: Service, last_fetch_id: int
) -> DataFrame:
    query_params_sql = ", ".join(
        f"'{name}=' || url_encode(string({name}))" for name in WEATHER_PARAMETERS
    )
    url = F.concat(
        F.lit(f"{service.base_url}?"), F.expr(f"concat_ws('&', {query_params_sql})")
    )
    constant_params = {
        "hourly": F.lit(",".join(WEATHER_VARIABLE_COLUMNS)),
        "timezone": F.lit("GMT"),
    }
    if store.exists(WEATHER_RESPONSES):
        last_fetch_id = max(
            last_fetch_id, _get_max_fetch_id(store.read(WEATHER_RESPONSES))
        )
    return fetch_responses(
        windows.withColumns(constant_params).withColumn("full_url", url),
        service,
        last_fetch_id,
    )


def _fetch_remaining_pages(
    page_df: DataFrame, window_columns: list[str], url: Column, service: Service
) -> Iterator[DataFrame]:
    """Yield one DataFrame per page from page 2 on, for the windows whose previous page was full."""
    for page_number in count(2):
        full_pages_df = _filter_full_pages(page_df).select(
            *window_columns, F.col("fetch_id").alias("previous_id")
        )
        pending_windows = materialize(full_pages_df, "full-pages")
        if pending_windows.isEmpty():
            return
        page_url = F.concat(url, F.lit(f"&page={page_number}"))
        responses = fetch_responses(
            pending_windows.withColumn("full_url", page_url),
            service,
            _get_max_fetch_id(page_df),
        )
        page_df = _mark_repeated_pages_failed(responses, page_df, page_number).drop(
            "previous_id"
        )
        yield page_df


def _filter_full_pages(responses: DataFrame) -> DataFrame:
    """Keep responses with a full page of readings. Bodies with too few commas skip JSON parsing."""
    comma_count = F.expr(
        "octet_length(api_result) - octet_length(replace(api_result, ','))"
    )
    candidates_df = with_parsed_body(
        responses.filter(SUCCESS_CONDITION).filter(comma_count >= PAGE_SIZE - 1)
    )
    counted_df = with_columns_once(
        candidates_df, {"n_readings": body_array_size("results")}
    )
    return counted_df.filter(F.col("n_readings") >= PAGE_SIZE).select(responses.columns)


def _mark_repeated_pages_failed(
    responses: DataFrame, previous_page_df: DataFrame, page_number: int
) -> DataFrame:
    """Mark responses as failed if they lack the requested page number and repeat the previous page.

    This prevents infinite pagination when a service ignores the page parameter.
    """
    readings_hash = F.sha2(get_body_field("results", "string"), 256)
    hash_if_page_mismatch = F.when(
        ~get_body_field("meta.page", "int").eqNullSafe(page_number), readings_hash
    )
    hashed_df = with_columns_once(
        with_parsed_body(responses), {"readings": hash_if_page_mismatch}
    )
    page_mismatch_df = hashed_df.filter("readings IS NOT NULL").select(
        "previous_id", "readings"
    )
    candidates_df = materialize(page_mismatch_df, "unnumbered-pages")
    if candidates_df.isEmpty():
        return responses
    previous_bodies_df = previous_page_df.selectExpr(
        "fetch_id AS previous_id", "api_result"
    )
    repeat_flags_df = with_parsed_body(
        previous_bodies_df.join(candidates_df, "previous_id")
    ).select("previous_id", (readings_hash == F.col("readings")).alias("is_repeat"))
    failure_exprs = {
        "api_result": F.expr("if(is_repeat, NULL, api_result)"),
        "error": F.expr("if(is_repeat, 'RepeatedPage', error)"),
    }
    flagged_df = responses.join(
        materialize(repeat_flags_df, "repeated-pages"), "previous_id", "left"
    )
    return flagged_df.withColumns(failure_exprs).drop("is_repeat")


def _summarize_harvest(delivery: TableStore, requests: DataFrame) -> DataFrame:
    """Count the requests sent, and the responses and records actually written to the delivery."""
    landed_dfs = [
        with_parsed_body(delivery.read(table)).select(
            F.lit(source).alias("source"),
            "station_code",
            F.lit(True).alias("is_body"),
            (
                F.zeroifnull(body_array_size(array_path)) if array_path else F.lit(None)
            ).alias("elements"),
        )
        for source, (table, array_path) in SOURCES.items()
    ]
    default_elements_sql = "if(source = 'location', NULL, 0)"
    requested_df = requests.selectExpr(
        "source", "station_code", "false AS is_body", default_elements_sql
    )
    return (
        reduce(DataFrame.union, [*landed_dfs, requested_df])
        .groupBy("source", "station_code")
        .agg(
            F.expr("count_if(NOT is_body) AS requests"),
            F.expr("count_if(is_body) AS landed"),
            F.expr("sum(elements) AS elements"),
        )
    )


def _get_max_fetch_id(responses: DataFrame) -> int:
    return responses.agg(F.max("fetch_id")).first()[0] or 0
