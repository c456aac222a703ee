"""Edge case tests for the declared constraints. All invalid values are synthetic."""

from datetime import datetime

from roadledger.quality import checks
from tests.support import tables as make
from tests.support.compare import assert_same_rows


def test_extra_character_fails_width_check_but_passes_format_check(spark, dataset):
    plates = ["AB123CD", "AB123CD🚚", "AB123CD\n", "ab123cd"]
    folder = dataset(vehicles=[make.vehicle(1) | {"plate": plate} for plate in plates])
    width_violations = [("vehicles", seq, "plate", 8) for seq in (2, 3)]
    assert_same_rows(checks.check_widths(spark, folder), width_violations)
    assert_same_rows(
        checks.check_formats(spark, folder), [("vehicles", 4, "plate", "ab123cd")]
    )


def test_email_requires_word_character_at_start_and_after_at_sign(spark, dataset):
    valid_emails = ["a@b", "é_@@ß", "_ x@1 y"]
    invalid_emails = ["@a", ".a@b", "a@", "a@.b", "a@b\n", "a\n@b"]
    sites = [
        make.firm("consignee", "C1", email=email)
        for email in valid_emails + invalid_emails
    ]
    violations_df = checks.check_formats(
        spark, dataset(sites=[*sites, make.firm("supplier", "S1", email="@")])
    )
    assert_same_rows(violations_df.select("bad_value"), zip(invalid_emails))


def test_vehicle_class_check_treats_null_as_wildcard(spark, dataset):
    classes = [
        ("Bilico", 450),
        ("bilico", None),
        (None, 700),
        ("bilico", 700),
        ("cart", None),
        (None, 5),
    ]
    violations_df = checks.check_vehicle_class(
        spark, dataset(vehicles=[make.vehicle(1, *pair) for pair in classes])
    )
    assert_same_rows(
        violations_df.select("seq", "expected_load"), [(4, 450), (5, None), (6, None)]
    )


def test_flags_invalid_contract_terms_and_dates_below_minimum(spark, dataset):
    folder = dataset(
        contracts=[
            make.contract(
                1, 1, duration_years=0, start_ts=datetime(1990, 1, 1, 23, 59)
            ),
            make.contract(
                2, 1, "PART-TIME", duration_years=None, start_ts=datetime(1990, 1, 2)
            ),
            make.contract(3, 1, " Determinato"),
            make.contract(4, 1) | {"contract_type": ""},
        ]
    )
    reasons = enumerate(["UNEXPECTED_DURATION", "MISSING_DURATION", "UNKNOWN_TYPE"], 1)
    assert_same_rows(
        checks.check_contract_terms(spark, folder).select("seq", "reason"), reasons
    )
    assert_same_rows(checks.check_date_floor(spark, folder).select("seq"), [(1,)])


def test_primary_key_check_ignores_redeliveries_and_treats_empty_string_as_null(
    spark, dataset
):
    original_lot = make.lot(1, "T", 5, seq=1)
    lots = [
        original_lot,
        original_lot,
        make.lot(1, "T", 5, product_type=""),
        make.lot(1, "T", 6),
    ]
    violations_df = checks.check_primary_keys(spark, dataset(lots=lots))
    assert_same_rows(violations_df, [("lots", 3, 1, False), ("lots", 4, 1, True)])
