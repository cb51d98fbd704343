"""Zone lookup snapshots are applied idempotently, and every earlier snapshot can be read back."""

import pytest

from fareword.plans.trips.zone_history import ZoneHistory, diff_snapshots, with_pickups
from fareword.sources.files import from_rows
from fareword.sources.folder import Folder
from fareword.sources.tables import SCHEMAS
from tests.support import assert_same_rows

# Synthetic snapshots: zone 1 is unchanged, 2 is renamed and reverted, 3 is removed and re-added, 4 is new.
FIRST_SNAPSHOT = [
    (1, "East", "Docks", None),
    (2, "East", "Mill", "Boro"),
    (3, "West", "Park", "Boro"),
]
SECOND_SNAPSHOT = [
    (1, "East", "Docks", None),
    (2, "East", "Mill ", "Boro"),
    (4, "West", "Pier", "Boro"),
]
DIRTY_ROWS = [
    (1, "East", "Docks", ""),
    (4, None, "Pier", "Boro"),
    (None, "East", "Lost", "Boro"),
]


def make_lookup_df(spark, zones):
    return from_rows(spark, zones, SCHEMAS["taxi_zones"])


def test_trips_join_to_zone_versions_valid_in_their_snapshot(spark, tmp_path):
    history = ZoneHistory(spark, str(tmp_path))
    for snapshot_id, zones in enumerate(
        (FIRST_SNAPSHOT, SECOND_SNAPSHOT + DIRTY_ROWS, FIRST_SNAPSHOT), 1
    ):
        assert history.apply(snapshot_id, make_lookup_df(spark, zones))
    for snapshot_id, zones in enumerate(
        (FIRST_SNAPSHOT, SECOND_SNAPSHOT, FIRST_SNAPSHOT), 1
    ):
        assert_same_rows(history.as_of(snapshot_id), zones)

    trips_df = from_rows(spark, [(1,), (2,), (3,), (4,), (None,)], "PULocationID long")
    pickup_counts_df = with_pickups(
        diff_snapshots(history.read(), 1, 2), {1: trips_df, 2: trips_df.union(trips_df)}
    )
    assert_same_rows(
        pickup_counts_df.select(
            "LocationID", "valid_from", "valid_to", "change", "pickups"
        ),
        [
            (1, 1, None, "unchanged", 3),
            (2, 1, 2, "changed", 1),
            (2, 2, 3, "changed", 2),
            (3, 1, 2, "removed", 1),
            (4, 2, 3, "added", 2),
        ],
    )
    with pytest.raises(ValueError, match="older"):
        history.apply(0, make_lookup_df(spark, FIRST_SNAPSHOT))


@pytest.mark.parametrize("step", ["write_note", "move"])
def test_snapshot_retried_after_interruption_is_applied_once(
    spark, tmp_path, monkeypatch, step
):
    def raise_interrupted(*_):
        raise InterruptedError

    ZoneHistory(spark, str(tmp_path)).apply(1, make_lookup_df(spark, FIRST_SNAPSHOT))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, step, raise_interrupted)
        ZoneHistory(spark, str(tmp_path)).apply(
            2, make_lookup_df(spark, SECOND_SNAPSHOT)
        )

    resumed_history = ZoneHistory(spark, str(tmp_path))
    assert resumed_history.apply(2, make_lookup_df(spark, SECOND_SNAPSHOT)) == (
        step == "write_note"
    )
    assert not resumed_history.apply(2, make_lookup_df(spark, SECOND_SNAPSHOT))
    assert_same_rows(
        spark.read.parquet(str(tmp_path)).select(
            "LocationID", "valid_from", "valid_to"
        ),
        [(1, 1, None), (2, 1, 2), (2, 2, None), (3, 1, 2), (4, 2, None)],
    )
