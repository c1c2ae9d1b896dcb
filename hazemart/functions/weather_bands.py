"""Bucketing of weather measures into bands for the weather-class dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEATHER_CLASS_SOURCE = "archive"

# Maps each band column to its source measure, ordered band conditions and default band.
BANDS = {
    "temp_bande": (
        "temperature_c",
        {"tres froid": "< 0", "froid": "< 10", "modere": "< 20"},
        "chaud",
    ),
    "humidite_bande": (
        "humidite_relative_pct",
        {"sec": "< 40", "normal": "<= 70"},
        "humide",
    ),
    "vent_bande": ("wind_speed_10m_kmh", {"calme": "< 10", "modere": "<= 30"}, "fort"),
    "pluie_classe": (
        "precipitation_mm",
        {"aucune": "= 0", "legere": "< 2", "moderee": "< 10"},
        "forte",
    ),
}


def weather_bands() -> dict[str, Column]:
    """Build the four band columns. A null measure matches no condition and gets the default band."""
    columns = {}
    for name, (measure, conditions, default_band) in BANDS.items():
        cases = " ".join(
            f"WHEN {measure} {condition} THEN '{band}'"
            for band, condition in conditions.items()
        )
        columns[name] = F.expr(f"CASE {cases} ELSE '{default_band}' END")
    return columns
