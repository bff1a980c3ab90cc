"""Holdings of made-up landlords under several names and addresses."""

from parcelbook.plans import graphs
from tests.builders import legal, master, parcel, party, register_folder, ts

V = "2026-01-31"


def test_holdings_join_names_and_addresses(spark, scratch):
    root = register_folder(
        spark, scratch, real_master=[master("A", V), master("B", V), master("C", V), master("OLD", V, recorded_filed=ts("2001-01-01"))],
        real_legals=[legal("OLD", V, lot=1), legal("A", V, lot=1), legal("A", V, lot=2), legal("B", V, lot=3), legal("C", V, lot=4)],
        real_parties=[party("A", V, 2, "Elm  llc", address_1="1 OAK"), party("B", V, 2, "BIRCH LLC", address_1="1 OAK"), party("B", V, 2, "ZED", address_1="9 ASH"),
                      party("B", V, 1, "SELLER", address_1="5 FIR"), party("C", V, 2, " "), party("OLD", V, 2, "FORMER", address_1="7 YEW")],
        parcels=[parcel(1, 1, 1, UnitsRes=4, AssessTot=10.0), parcel(1, 1, 1, UnitsRes=1, AssessTot=None), parcel(1, 1, 3, UnitsRes=None, AssessTot=5.0)])
    got = graphs.landlord_holdings(spark, root).select("landlord", "names", "lots", "homes", "assessed_value").collect()
    assert {tuple(r) for r in got} == {("BIRCH LLC", 2, 3, 5, 15.0), ("ZED", 1, 1, 0, 5.0)}
