"""Predict whether a station will exceed the WHO threshold in the next hour.

The model is a table of exceedance counts grouped by increasingly long prefixes of the feature
list. Each group's estimate is its own exceedance rate, smoothed towards its parent group's
estimate when it has few examples. Training only aggregates integers, so it is deterministic and
takes a single pass over any amount of history.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazemart.functions.pollutants import WHO_THRESHOLDS, lookup_by_pollutant
from hazemart.functions.times import DAY, HOUR, timestamp_literal, local_time
from hazemart.operators.series import trailing_total, lag_by_time, with_trailing_window
from hazemart.operators.star import SERIES_ID_COLUMNS, Selection, Star
from hazemart.sources.store import TableStore
from hazemart.tables import POLLUTANTS, STATIONS, Table

# Features available at the end of an hour, coarsest first: 2 × 24 × 6 × 8 × 4 combinations.
FEATURES = (
    "was_exceeded",
    "level_band",
    "level_step",
    "day_band",
    "time_of_day",
    "weather",
)
# Wind below this speed, in m/s, barely disperses pollutants.
CALM_WIND_THRESHOLD = 3
# Number of examples at which a group's own rate and its parent's estimate have equal weight.
PRIOR_WEIGHT = 30
# An hour's features depend on the 24-hour window ending at the previous hour.
FEATURE_LOOKBACK = DAY + HOUR

MODEL_TABLE = Table(
    "exceedance_model",
    {
        "depth": "int",
        **dict.fromkeys(FEATURES, "int"),
        "examples": "bigint",
        "hits": "bigint",
    },
)


def build_hourly_features(
    store: TableStore, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Return each fact that has a WHO threshold, with its current and lagged feature structs.

    ``situation`` holds the fact's own features. ``situation_before`` holds those of the fact
    exactly one hour earlier, or null if there is none. ``since`` and ``before`` limit both the
    output time range and the data scanned.
    """
    pollutant_filter = Selection(parameter_code=list(WHO_THRESHOLDS))
    star = Star(store, STATIONS, POLLUTANTS, selection=pollutant_filter)

    def build_state_columns(window: WindowSpec) -> dict[str, Column]:
        day_total = trailing_total(F.sum("valeur"), window, DAY).cast("double")
        day_mean = (day_total / trailing_total(F.count("*"), window, DAY)).alias(
            "day_mean"
        )
        state = F.struct(
            "seuil_oms_depasse", "valeur", day_mean, "date_heure_utc", "weather"
        )
        return {"state": state, "state_before": lag_by_time("state", window, HOUR)}

    weather_sql = f"2 * int(vitesse_vent_10m_ms < {CALM_WIND_THRESHOLD}) + int(rain_flag) AS weather"
    facts = star.facts.selectExpr(
        *SERIES_ID_COLUMNS, "date_heure_utc", "valeur", "seuil_oms_depasse", weather_sql
    )
    event_time = F.col("date_heure_utc")
    if before:
        facts = facts.filter(event_time < timestamp_literal(before))
    if since:
        facts = facts.filter(event_time >= timestamp_literal(since - FEATURE_LOOKBACK))
    states = with_trailing_window(
        facts,
        SERIES_ID_COLUMNS,
        "date_heure_utc",
        FEATURE_LOOKBACK,
        build_state_columns,
    )
    return (
        star.label_locally(
            states.filter(event_time >= timestamp_literal(since)) if since else states
        )
        .withColumn("threshold", lookup_by_pollutant(WHO_THRESHOLDS))
        .select(
            "station_code",
            "date_heure_utc",
            "parameter_code",
            F.col("seuil_oms_depasse").alias("exceeded"),
            _feature_struct("state").alias("situation"),
            _feature_struct("state_before").alias("situation_before"),
        )
    )


def examples(hourly_features: DataFrame) -> DataFrame:
    """Pair each fact's label with the previous hour's features, dropping facts that have none."""
    return hourly_features.filter("situation_before IS NOT NULL").select(
        "station_code",
        "date_heure_utc",
        "parameter_code",
        "exceeded",
        "situation_before.*",
    )


def train(training_df: DataFrame) -> DataFrame:
    """Train the model by counting examples and exceedances per feature group at each depth."""
    prefixes = [list(FEATURES[:depth]) for depth in range(1, len(FEATURES) + 1)]
    depth_sql = " + ".join(f"(1 - grouping({feature}))" for feature in FEATURES)
    return (
        training_df.groupBy(*FEATURES)
        .agg(F.count("*").alias("examples"), F.count_if("exceeded").alias("hits"))
        .groupingSets(prefixes, *FEATURES)
        .agg(
            *map(
                F.expr,
                (
                    f"{depth_sql} AS depth",
                    "sum(examples) AS examples",
                    "sum(hits) AS hits",
                ),
            )
        )
    )


def score(features_df: DataFrame, model: DataFrame) -> DataFrame:
    """Replace the feature columns with a predicted ``probability`` (0.5 if the model is empty)."""
    scored = features_df.withColumn("probability", F.lit(0.5))
    for depth in range(1, len(FEATURES) + 1):
        join_key = list(FEATURES[:depth])
        counts = model.filter(f"depth = {depth}").select(*join_key, "examples", "hits")
        weight = PRIOR_WEIGHT if depth > 1 else 1
        estimate = F.expr(
            f"(coalesce(hits, 0) + {weight} * probability) / (coalesce(examples, 0) + {weight})"
        )
        # Safe to broadcast: features are clamped to fixed ranges, capping the model at 12,000 rows.
        scored = (
            scored.join(F.broadcast(counts), join_key, "left")
            .withColumn("probability", estimate)
            .drop("examples", "hits")
        )
    return scored.drop(*FEATURES)


def _feature_struct(state_column: str) -> Column:
    def bucketize(field: str, width: float, num_buckets: int) -> Column:
        """Bin ``field`` into one of ``num_buckets`` log-scale buckets centred on the threshold."""
        bucket_sql = f"floor(ln(greatest(double({state_column}.{field}) / threshold, 0.001)) / {width})"
        return F.expr(
            f"int(least(greatest({bucket_sql}, {-num_buckets // 2}), {num_buckets // 2 - 1}))"
        )

    features = (
        F.expr(f"int({state_column}.seuil_oms_depasse)"),
        bucketize("valeur", width=0.4, num_buckets=6),
        bucketize("valeur", width=0.1, num_buckets=24),
        bucketize("day_mean", width=0.3, num_buckets=6),
        (F.hour(local_time(f"{state_column}.date_heure_utc", "zone")) / 3).cast("int"),
        F.col(f"{state_column}.weather"),
    )
    aliased_features = [
        feature.alias(name) for name, feature in zip(FEATURES, features, strict=True)
    ]
    return F.when(F.isnotnull(state_column), F.struct(*aliased_features))
