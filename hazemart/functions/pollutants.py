"""The tracked pollutants, with their units, score factors and thresholds.

The expressions read the columns ``parameter_code``, ``valeur`` and ``unite``. Factors and
thresholds are inlined as decimal literals so that rounding ties and band boundaries are exact.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Each entry holds the pollutant's code, name and the unit in which the warehouse stores it.
POLLUTANT_CATALOG = (
    ("co", "Carbon monoxide", "mg/m3"),
    ("no", "Nitric oxide", "ug/m3"),
    ("no2", "Nitrogen dioxide", "ug/m3"),
    ("nox", "Nitrogen oxides", "ppb"),
    ("o3", "Ozone", "ug/m3"),
    ("pm10", "Particulate matter 10", "ug/m3"),
    ("pm25", "Particulate matter 2.5", "ug/m3"),
    ("so2", "Sulfur dioxide", "ug/m3"),
)
STANDARD_UNITS = {code: unit for code, _, unit in POLLUTANT_CATALOG}
TRACKED_POLLUTANTS = tuple(STANDARD_UNITS)

# Score points per standard unit. Other pollutants default to a factor of 1.
SCORE_FACTORS = {"pm25": 4, "pm10": 2, "no2": 1.5, "o3": 1.2}
MAX_SCORE = 500

# WHO guideline levels in ug/m3.
WHO_THRESHOLDS = {"pm25": 15, "pm10": 45, "no2": 25, "o3": 100}

# Spellings of micrograms per cubic metre that are converted for CO on load. The µ is U+00B5.
MICROGRAM_PREFIXES = ("ug/m3", "ug m-3", "µg/m3", "µg m-3")

# Molar masses of the gases (g/mol), and molar volume of air (L/mol) at 25 °C and 1 atm.
MOLAR_MASSES = {
    "co": 28.01,
    "no": 30.01,
    "no2": 46.01,
    "nox": 46.01,
    "o3": 48.00,
    "so2": 64.07,
}
MOLAR_VOLUME = 24.45


def lookup_by_pollutant(
    mapping: Mapping[str, str | float], default: float | None = None
) -> Column:
    """Look up ``parameter_code`` in a small mapping using a CASE expression."""
    cases = " ".join(f"WHEN '{code}' THEN {value!r}" for code, value in mapping.items())
    return F.expr(
        f"CASE parameter_code {cases} ELSE {'NULL' if default is None else default} END"
    )


def is_tracked() -> Column:
    """Check whether ``parameter_code`` exactly matches a code in the catalog."""
    return F.expr(f"parameter_code IN {TRACKED_POLLUTANTS}")


def standard_unit() -> Column:
    """Return the unit in which the pollutant is stored."""
    return lookup_by_pollutant(STANDARD_UNITS)


def needs_unit_conversion() -> Column:
    """Check whether the reading is converted on load, which applies only to CO in micrograms."""
    is_microgram_sql = " OR ".join(
        f"startswith(lower(unite), '{unit}')" for unit in MICROGRAM_PREFIXES
    )
    return F.expr(
        f"parameter_code = 'co' AND unite IS NOT NULL AND ({is_microgram_sql})"
    )


def standard_value() -> Column:
    """Return the unrounded value to load.

    Only CO in micrograms is converted. Other units are relabelled without conversion.
    """
    return F.when(
        needs_unit_conversion(), F.expr("CAST(valeur * 0.001 AS decimal(15,7))")
    ).otherwise(F.expr("CAST(valeur AS decimal(15,7))"))


def harmonized_value() -> Column:
    """Convert the value to the standard unit, or return null if its unit is not convertible."""
    normalized_unit = F.expr(
        "replace(translate(lower(unite), 'µμ³', 'uu3'), ' m-3', '/m3')"
    )
    micrograms_per_ppb = lookup_by_pollutant(MOLAR_MASSES).cast("double") / MOLAR_VOLUME

    def micrograms_per_unit(unit: Column) -> Column:
        return (
            F.when(unit.startswith("ug/m3"), 1.0)
            .when(unit.startswith("mg/m3"), 1000.0)
            .when(unit.startswith("ppb"), micrograms_per_ppb)
            .when(unit.startswith("ppm"), micrograms_per_ppb * 1000)
        )

    return F.col("valeur") * (
        micrograms_per_unit(normalized_unit) / micrograms_per_unit(standard_unit())
    )


def air_quality_score() -> Column:
    """Scale the value linearly to a score clamped to 0-500. This is not an official index."""
    raw_score = F.round(F.col("valeur") * lookup_by_pollutant(SCORE_FACTORS, default=1))
    return F.least(F.greatest(raw_score, F.lit(0)), F.lit(MAX_SCORE)).cast("smallint")


def exceeds_who_threshold() -> Column:
    """Check whether the value is strictly above its WHO threshold; false if there is no threshold."""
    return F.coalesce(
        F.col("valeur") > lookup_by_pollutant(WHO_THRESHOLDS), F.lit(False)
    )
