"""Portfolio sizes of made-up deed rows against a plain comparison of every buyer with every row."""

import random
from datetime import datetime

from parcelbook.operators.ownership import portfolio_sizes

SCHEMA = ("document_id string, doc_type string, party_type long, recorded_filed timestamp_ntz, borough long, block long, lot long, "
          "name string, address_1 string, address_2 string")


def test_sizes_match_a_plain_comparison_and_read_the_rows_once(spark):
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    rows = [(f"d{i:03}", pick("DEED", "DEED", "DEEDO", "MTGE"), pick(2, 2, 2, 1), datetime(2020, 1, 1 + i % 28), pick(1, 1, 1, None), 1, rng.randrange(40),
             pick("BANK", f"n{rng.randrange(30)}", None), pick("HALL", f"a{rng.randrange(30)}", None), pick("n1", f"b{rng.randrange(9)}", None, None)) for i in range(300)]
    rows += rng.choices(rows, k=20)
    seen = spark.sparkContext.accumulator(0)

    def read(row):
        seen.add(1)
        return row

    got = portfolio_sizes(spark.createDataFrame(spark.sparkContext.parallelize(rows, 4).map(read), SCHEMA)).collect()
    assert seen.value == len(rows)
    deeds = [r for r in rows if r[1] != "MTGE" and r[2] == 2]
    assert len(got) == len({r[4:7] for r in deeds if r[4]})
    for g in got:
        alike = [r for r in deeds if any(x is not None and x == y for x, y in zip((g.name, g.address_1, g.address_2), r[7:]))]
        assert (g.portfolio_rows, g.portfolio_lots) == (len(alike), len({r[4:7] for r in alike if r[4]}))
