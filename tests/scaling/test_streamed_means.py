"""Tests for streaming hourly means over large batches of readings."""

from __future__ import annotations

from hazemart.sources.store import TableStore
from hazemart.streaming import history
from hazemart.streaming.hourly_means import HOURLY_MEANS, update_hourly_means
from hazemart.tables import READINGS
from tests.scaling.conftest import get_physical_plan
from tests.support import write_landing_file, rows_of


def test_high_volume_period_is_aggregated_in_one_shuffle(
    spark, warehouse, tmp_path, monkeypatch, written
):
    monkeypatch.setattr(history, "MAX_MERGED_ROWS", 1)
    landing = TableStore(spark, str(tmp_path / "landing"))
    for batch in (
        {"2025-01-01 00:00": 10, "2025-01-01 05:00": 1, "2024-06-01 00:00": 2},
        {"2025-01-01 00:00": 10, "2025-01-01 00:30": 20, "2024-06-01 00:30": 4},
    ):
        write_landing_file(
            landing,
            READINGS,
            [{"date_heure_utc": t, "valeur": v} for t, v in batch.items()],
        )
        update_hourly_means(warehouse, landing)
    assert rows_of(warehouse.read(HOURLY_MEANS), "valeur", "readings") == [
        (1, 1),
        (3, 2),
        (15, 2),
    ]
    assert (
        get_physical_plan(written[warehouse.path(HOURLY_MEANS)][1]).count("Exchange")
        == 1
    )
