"""Streaming alerts, one per session of readings that exceed a WHO threshold."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazemart.functions.pollutants import exceeds_who_threshold
from hazemart.functions.times import collect_distinct_dates, truncate_to_hour
from hazemart.operators.merge import upsert
from hazemart.operators.request_windows import SERIES_KEY
from hazemart.operators.series import merge_spans, link_within_gap
from hazemart.plans.writes import upsert_rows
from hazemart.session import persisted
from hazemart.sources.store import TableStore
from hazemart.streaming.landing import BATCH_BYTES, consume_stream, landed
from hazemart.tables import READINGS, Table

# Maximum gap between consecutive exceedances in the same session.
SESSION_GAP = timedelta(minutes=90)

# A late reading can move an alert's start or merge two alerts. The old rows are kept and marked
# as superseded, so that consumers who acted on them can still look them up.
ALERTS = Table(
    "exceedance_alerts",
    {
        "station_code": "string",
        "parameter_code": "string",
        "start_utc": "timestamp_ntz",
        "end_utc": "timestamp_ntz",
        "peak_value": "decimal(12,4)",
        "first_received_utc": "timestamp_ntz",
        "is_superseded": "boolean",
    },
    key=(*SERIES_KEY, "start_utc"),
    time_column="start_utc",
)
# The maximum number of day boundaries any alert has crossed, which bounds a batch's lookback.
MAX_ALERT_SPAN = Table("exceedance_alert_reach", {"days": "int"}, key=("days",))
_MAX_SPAN_DAYS_SQL = "coalesce(max(datediff(end_utc, start_utc)), 0)"


def update_alerts(
    target: TableStore, landing: TableStore, batch_bytes: int = BATCH_BYTES
) -> None:
    """Update the alerts table with all newly landed readings."""
    exceedances = landed(landing, READINGS, batch_bytes).filter(
        exceeds_who_threshold() & F.isnotnull("date_heure_utc")
    )
    consume_stream(
        exceedances,
        lambda batch_df: _upsert_alerts(target, batch_df),
        target,
        ALERTS.name,
    )


def read_current_alerts(target: TableStore) -> DataFrame:
    """Return the stored alerts that have not been superseded."""
    return (
        target.read_or_empty(ALERTS).filter("NOT is_superseded").drop("is_superseded")
    )


def _upsert_alerts(target: TableStore, exceedances: DataFrame) -> None:
    """Merge a batch of exceedances with the stored alerts that are close in time.

    Readings in the same clock hour always share a session, so they are pre-aggregated to one span
    per hour, which bounds the rows to sort per series by the number of hours. Alerts are combined
    using only min and max, so reprocessing a batch is idempotent.
    """
    hourly_spans = exceedances.groupBy(
        *SERIES_KEY, truncate_to_hour("date_heure_utc").alias("hour")
    ).agg(
        F.expr("min(date_heure_utc) AS start_utc"),
        F.expr("max(date_heure_utc) AS end_utc"),
        F.expr("max(valeur) AS peak_value"),
        F.expr("min(received_at_utc) AS first_received_utc"),
    )
    with persisted(hourly_spans.drop("hour")) as spans:
        max_span_days = _get_max_alert_span_days(target)
        series_days = spans.selectExpr(
            *SERIES_KEY, "to_date(start_utc) AS day"
        ).distinct()
        candidate_days = series_days.selectExpr(
            f"explode(sequence(day - {max_span_days + 1}, day + 1)) AS day"
        )
        start_days = collect_distinct_dates(candidate_days, "day")
        if not start_days:
            return
        padded_alert_days = F.expr(
            "explode(sequence(to_date(start_utc) - 1, to_date(end_utc) + 1))"
        )
        nearby_alerts = (
            target.read_periods(ALERTS, start_days)
            .withColumn("day", padded_alert_days)
            .join(series_days, [*SERIES_KEY, "day"], "left_semi")
            .select(spans.columns)
            .distinct()
        )
        aggregations = {"peak_value": "max", "first_received_utc": "min"}
        sessions = merge_spans(
            nearby_alerts.unionByName(spans),
            SERIES_KEY,
            link_within_gap(SESSION_GAP),
            aggregations,
        )
        superseded_alerts = nearby_alerts.withColumn("is_superseded", F.lit(True))
        updated_alerts = upsert(
            superseded_alerts,
            sessions.withColumn("is_superseded", F.lit(False)),
            ALERTS.key,
        )
        with persisted(updated_alerts) as changes:
            max_span_days = max(
                max_span_days, *changes.selectExpr(_MAX_SPAN_DAYS_SQL).first()
            )
            target.rewrite(
                MAX_ALERT_SPAN, target.spark.sql(f"SELECT {max_span_days} AS days")
            )
            upsert_rows(target, ALERTS, changes, start_days)


def _get_max_alert_span_days(target: TableStore) -> int:
    if target.periods(MAX_ALERT_SPAN):
        return target.read(MAX_ALERT_SPAN).first().days
    return target.read_or_empty(ALERTS).selectExpr(_MAX_SPAN_DAYS_SQL).first()[0]
