"""Tests for read costs and edge cases when applying a batch of lap corrections."""

from itertools import product

from lapwise.jobs.lap_corrections import CorrectedLaps
from lapwise.sources.tables import read_table
from tests.support import (
    land_rows,
    make_records,
    records_read,
    collect_sorted,
    table,
    utc,
)

LAP_COLUMNS = "row_id session_key driver_number lap_number"
MONDAY = utc(2026, 6, 8)


def test_batch_keys_are_scanned_once(spark, tmp_path):
    store = CorrectedLaps(spark, str(tmp_path / "store"))
    store.apply(table(spark, "feed_laps", LAP_COLUMNS, (-1, 0, 0, 0), landed_at=MONDAY))
    laps = [
        (row_id, *key)
        for row_id, key in enumerate(product(range(5), range(20), range(50)))
    ]
    land_rows(tmp_path, "feed_laps", make_records(LAP_COLUMNS, *laps, landed_at=MONDAY))
    with records_read(spark) as get_read_count:
        store.apply(read_table(spark, str(tmp_path), "feed_laps"))
    assert collect_sorted(store.read().groupBy("versions").count()) == [
        (1, len(laps) - 1),
        (2, 1),
    ]
    # The batch is scanned once each for its keys, lap rows and processed row IDs.
    assert len(laps) < get_read_count() < 4 * len(laps)


def test_handles_null_keys_duplicate_ids_and_empty_batches(spark, tmp_path):
    store = CorrectedLaps(spark, str(tmp_path))
    initial_rows = [
        (1, 9, 7, 1),
        (1, 9, 7, 1),
        (2, 9, 7, 2),
        (3, 9, None, 1),
        (4, 9, 7, None),
    ]
    store.apply(table(spark, "feed_laps", LAP_COLUMNS, *initial_rows, (5, None, 7, 1)))
    store.apply(table(spark, "feed_laps"))
    # A row ID is deduplicated only if its earlier lap key is in the batch: true for ID 1, not ID 2.
    new_rows = [(6, 9, 7, 1), (1, 9, 7, 3), (2, 9, 7, 4)]
    store.apply(table(spark, "feed_laps", LAP_COLUMNS, *new_rows, landed_at=MONDAY))
    assert collect_sorted(
        store.read(), "session_key lap_number row_id versions first_landed_at"
    ) == [
        (None, 1, 5, 1, None),
        (9, 1, 6, 3, MONDAY),
        (9, 2, 2, 1, None),
        (9, 4, 2, 1, MONDAY),
    ]
