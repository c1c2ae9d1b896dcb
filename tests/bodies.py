"""Builders for synthetic response bodies that match the formats of the source APIs."""

from __future__ import annotations

import json
from typing import Any

GATEWAY_ERROR = "<html><body>502 Bad Gateway</body></html>"


def results(*items: Any) -> str:
    """Build a JSON response body with a ``results`` array."""
    return json.dumps({"results": items}, ensure_ascii=False)


def location(**fields: Any) -> dict:
    """Build a valid record for location 1, with one PM2.5 sensor."""
    return {
        "id": 1,
        "name": "Test Square",
        "locality": "Testville",
        "locationType": "urban",
        "timezone": "Europe/Paris",
        "coordinates": {"latitude": 48.5, "longitude": 2.25},
        "datetimeFirst": {"utc": "2024-01-01T00:00:00Z"},
        "datetimeLast": {"utc": "2025-01-04T00:00:00Z"},
        "sensors": [{"id": 11, "parameter": {"name": "pm25"}}],
        **fields,
    }


def reading(value: Any, time: Any = "2025-01-01T00:00:00Z", **fields: Any) -> dict:
    """Build a PM2.5 reading in the nested format."""
    return {
        "value": value,
        "parameter": {"name": "pm25", "units": "ug/m3"},
        "period": {"datetimeFrom": {"utc": time}},
        **fields,
    }


def weather(time: Any, **arrays: Any) -> str:
    """Build a weather response body. Measures default to mild weather; pass ``...`` to omit one."""
    n_hours = len(time) if isinstance(time, list) else 1
    hourly = {
        "time": time,
        "temperature_2m": [4.5] * n_hours,
        "relative_humidity_2m": [70] * n_hours,
        "wind_speed_10m": [18] * n_hours,
        "precipitation": [0] * n_hours,
        **arrays,
    }
    return json.dumps(
        {
            "hourly": {
                name: values for name, values in hourly.items() if values is not ...
            }
        }
    )
