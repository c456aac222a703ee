"""Tests for applying keyed change logs in one or more batches, including long dependency chains."""

import pytest

from roadledger import Dataset, Output, Policy
from roadledger.sources.dataset import CHANGE_OUTCOMES
from roadledger.workflows.keyed_updates import plan_keyed_updates, update_by_key
from roadledger.workflows.moves import move_lots, plan_moves
from tests.support import tables as make
from tests.support.compare import assert_same_rows, collect_statuses
from tests.support.faults import (
    Stopped,
    get_file_mtimes,
    track_fold_input_rows,
    stop_at_commit,
)
from tests.support.row_by_row import REFERENCE_MODELS
from tests.support.rules import read_deduplicated_tables


@pytest.mark.parametrize(
    "job, changed",
    [
        (move_lots, ["lots"]),
        (update_by_key, ["employees", "staff", "drivers", "sites"]),
    ],
)
def test_batched_run_matches_reference_model_after_restart(
    spark, folders, out_dir, job, changed
):
    folder = folders["tangled"]
    with stop_at_commit(out_dir, 1, after=True), pytest.raises(Stopped):
        job(spark, folder, out_dir, n_commits=2)
    outcomes = job(spark, folder, out_dir, n_commits=2).collect()
    reference_tables = read_deduplicated_tables(folder)
    assert_same_rows(outcomes, REFERENCE_MODELS[job.__name__](folder, reference_tables))

    output_data = Dataset(spark, out_dir)
    mtimes = get_file_mtimes(out_dir)
    for name in changed:
        df = output_data[name].drop("staff", "driver")
        assert_same_rows(
            df, ([*map(row.get, df.columns)] for row in reference_tables[name].values())
        )
    rejected = [(row.seq, row.status) for row in outcomes if row.status != "UPDATED"]
    assert_same_rows(
        Output(spark, out_dir).read("quarantine").select("seq", "status"), rejected
    )
    assert len({row.status for row in outcomes}) == 5
    assert output_data.changes().count() == len(
        make.read_records(folder, "changes")
    ) - len(outcomes)
    job(spark, folder, out_dir, n_commits=2)
    assert get_file_mtimes(out_dir) == mtimes


def test_update_chain_resolves_in_one_pass_excluding_independent_changes(
    spark, dataset, tmp_path
):
    def make_badge_change(employee: int, badge: str) -> dict:
        return make.change("staff", make.code(employee), badge=badge)

    chain = [
        make_badge_change(0, "NEW"),
        *(
            make_badge_change(employee, f"B{employee - 1}")
            for employee in range(1, 200)
        ),
    ]
    chain[150], chain[151] = chain[151], chain[150]
    hot_key_changes = [
        make_badge_change(300, f"X{number}") for number in range(400)
    ] + [make_badge_change(301, "B302")] * 400
    log_dir = make.write_dataset(tmp_path / "log", changes=chain + hot_key_changes)
    folder = dataset(employees=[*map(make.clerk, range(303))])
    with track_fold_input_rows() as fold_inputs:
        plan = plan_keyed_updates(
            Dataset(spark, folder, changes=f"{log_dir}/changes.parquet")
        )
    expected = ["UPDATED"] * 150 + ["DUPLICATE", "UPDATED"] + ["DUPLICATE"] * 48
    expected += ["UPDATED"] * 400 + ["DUPLICATE"] * 400
    assert collect_statuses(plan.append[CHANGE_OUTCOMES]) == expected
    assert [df.count() for df in fold_inputs] == [200]


def test_moves_from_overloaded_trip_form_separate_components(spark, dataset):
    updates = [{"product_type": "oil"}] * 60 + [
        {"tracking_id": str(1 + n % 20)} for n in range(60)
    ]
    moves = [
        make.change("lots", make.waybill_id(n % 60), **values)
        for n, values in enumerate(updates)
    ]
    lots = [make.lot(number, "0", 40) for number in range(70)]
    with track_fold_input_rows() as fold_inputs:
        data = Dataset(spark, dataset(**make.fleet(21), lots=lots, changes=moves))
        outcomes_df = plan_moves(data, Policy()).append[CHANGE_OUTCOMES]
    assert (
        collect_statuses(outcomes_df)
        == ["OVERWEIGHT"] * 60 + ["UPDATED"] * 40 + ["OVERWEIGHT"] * 20
    )
    assert [df.select("component").distinct().count() for df in fold_inputs] == [20]


@pytest.mark.parametrize(
    "check_first, alone", [(False, "UPDATED"), (True, "OVERWEIGHT")]
)
def test_lot_uses_capacity_freed_by_earlier_move(spark, dataset, check_first, alone):
    steps = [
        (1, {"tracking_id": "0"}, 60, "OVERWEIGHT"),
        (0, {"tracking_id": "1"}, None, "UPDATED"),
        (1, {"weight": 2**63 - 1}, None, "ORPHAN"),
        (1, {"tracking_id": "0"}, None, "UPDATED"),
        (2, {"tracking_id": "1", "weight": 2**63 - 1}, 60, "OVERWEIGHT"),
        (2, {"tracking_id": "1", "product_type": None}, 60, "UPDATED"),
        (1, {"weight": 100}, None, alone),
    ]
    folder = dataset(
        **make.fleet(2),
        lots=[make.lot(0, "0", 60), make.lot(1, "lost", 40), make.lot(2, "0", None)],
        changes=[
            make.change("lots", make.waybill_id(lot), **values)
            for lot, values, *_ in steps
        ],
    )
    outcomes_df = move_lots(spark, folder, policy=Policy(check_first=check_first))
    assert_same_rows(
        outcomes_df, [(seq, *step[2:]) for seq, step in enumerate(steps, 1)]
    )
