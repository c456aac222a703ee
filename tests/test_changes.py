"""Tests for appending batches, cancelling and updating by key, and comparing table versions."""

import pytest

from roadledger import Dataset
from roadledger.plans.corrections import correct_by_key
from roadledger.workflows.reassign import reassign_vehicles
from tests.support import rules
from tests.support import tables as make
from tests.support.compare import assert_same_rows, collect_statuses
from tests.support.tables import DEFAULT_DEPART_TS, read_records, write_dataset


def test_keyed_update_revalidates_foreign_keys_and_unique_constraints(
    spark, dataset, tmp_path, out_dir
):
    folder = dataset(
        employees=[*map(make.trucker, range(5))],
        vehicles=[*map(make.vehicle, range(7))],
    )
    steps = [
        (9, make.plate(5), "NOT_FOUND"),
        (0, "", "INVALID"),
        (0, make.plate(9), "ORPHAN"),
        (1, make.plate(6), "SUPERSEDED"),
        (1, make.plate(5), "UPDATED"),
        (2, make.plate(5), "DUPLICATE"),
        (3, make.plate(0), "DUPLICATE"),
        (4, make.plate(4), "UPDATED"),
    ]
    rows = [
        (seq, make.code(driver), plate) for seq, (driver, plate, _) in enumerate(steps)
    ]
    changes_path = f"{tmp_path}/changes"
    spark.createDataFrame(
        rows, "seq long, tax_code string, plate string"
    ).write.parquet(changes_path)
    outcomes_df = correct_by_key(
        spark, folder, out_dir, table="drivers", changes=changes_path
    )
    assert collect_statuses(outcomes_df) == [status for *_, status in steps]
    plates_df = Dataset(spark, out_dir)["drivers"].select("seq", "plate")
    assert_same_rows(plates_df, enumerate(map(make.plate, [0, 5, 2, 3, 4]), 1))


@pytest.mark.runs("apply_reassignments")
def test_applied_reassignments_update_driver_records(spark, run):
    proposed_plates = {
        row.tax_code: row.new_plate
        for row in reassign_vehicles(spark, run.folder).collect()
    }
    assert {row.tax_code for row in run.rows} == {
        code for code in proposed_plates if proposed_plates[code]
    }
    original_plates = {
        code: row.plate
        for code, row in rules.read_deduplicated_tables(run.folder).drivers.items()
    }
    updated_plates = {
        row.tax_code: proposed_plates[row.tax_code]
        for row in run.rows
        if row.status == "UPDATED"
    }
    drivers_df = Dataset(spark, run.output.folder.uri)["drivers"].select(
        "tax_code", "plate"
    )
    assert_same_rows(drivers_df, (original_plates | updated_plates).items())
    assert updated_plates
