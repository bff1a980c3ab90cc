"""Map tiles of a small register, and survival of its mortgages, against figures worked out by hand."""

import math

import pytest

from parcelbook.plans import maps
from tests.builders import legal, master, parcel, register_folder

V = "2026-01-31"


def test_tiles_count_each_deed_and_lot_once(spark, scratch):
    places = {1: (988000, 212000, -73.9864659, 40.7485668), 2: (1050000, 250000, -73.7623314, 40.8526223)}
    root = register_folder(
        spark, scratch, real_master=[master("A", V, doc_amount=100.0), master("B", V, doc_amount=300.0), master("C", V, doc_amount=0.0), master("M", V, doc_type="MTGE")],
        real_legals=[legal("A", V, lot=1), legal("A", V, lot=1), legal("A", V, lot=2), legal("B", V, lot=1), legal("C", V, lot=2), legal("C", V, lot=3), legal("M", V)],
        parcels=[parcel(1, 1, lot, XCoord=x, YCoord=y) for lot, (x, y, _, _) in places.items()] + [parcel(1, 1, 1, XCoord=988000, YCoord=212000), parcel(1, 1, 3)])
    want = {}
    for zoom in range(10, 19):
        for lot, (_, _, lon, lat) in places.items():
            a = math.radians(lat)
            tile = (zoom, int(2 ** zoom * (lon + 180) / 360), int(2 ** zoom * (1 - math.asinh(math.tan(a)) / math.pi) / 2))
            deeds, lots = want.setdefault(tile, (set(), set()))
            deeds |= {1: {"A", "B"}, 2: {"A", "C"}}[lot]
            lots.add(lot)
    got = {(r.zoom, r.tile_x, r.tile_y): (r.deeds, r.lots, r.median_amount) for r in maps.map_tiles(spark, root).collect()}
    assert got == {t: (len(d), len(n), 200.0 if "B" in d else 100.0) for t, (d, n) in want.items()}
    assert len(got) > 9
