"""The address book, on stored tables and on made-up spellings of one street."""

import pytest

from parcelbook.plans import addresses
from tests.builders import legal, parcel, register_folder
from tests.oracle import assert_same_rows

V = "2026-01-31"


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_address_book_matches_sql(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    assert_same_rows(addresses.address_book(spark, root), addresses.ADDRESS_BOOK_SQL, root)


def test_spellings_of_one_street_are_one_address(spark, scratch):
    names = ["w 4 st", "West  4 STREET ", "WEST 4 ST", "WEST 4 ST"]
    root = register_folder(
        spark, scratch, real_legals=[legal(f"D{i}", V, street_name=n, street_number="12") for i, n in enumerate(names)] + [
            legal("D9", V, lot=2, street_name="ST", street_number="1 W"), legal("D9", V, lot=2, street_name=" ", street_number="1"), legal("D9", V, lot=2)],
        personal_legals=[legal("D0", V, street_name="W 4 ST", street_number=" 12")],
        parcels=[parcel(1, 1, 1, Address="12  West 4 st"), parcel(1, 1, 2, Address="1 ST"), parcel(1, 1, 3)])
    got = {tuple(r[2:]) for r in addresses.address_book(spark, root).collect()}
    assert got == {(1, "WEST 4 STREET", "12", 5, 4, True), (2, "ST", "1 W", 1, 1, False)}
