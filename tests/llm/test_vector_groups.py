"""Vector groups against a brute-force comparison of made-up vectors."""

import numpy as np

from parcelbook.llm.vector_groups import group_near_vectors


def test_groups_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for centre in rng.normal(size=(60, 20)):
        for _ in range(rng.integers(1, 6)):
            rows.append((centre + rng.normal(size=20) * rng.choice([0, 0.1, 0.15])).astype(np.float32).astype(float).tolist())
    odd = [None, [], [0.0] * 20, [float("nan")] * 20, [None] + [1.0] * 19, rows[0][:7], rows[0][:7], [x * 3 for x in rows[0]]]
    ids = rng.permutation(len(rows) + len(odd)).tolist()
    table = [(i, v, None if n == 5 else n % 2) for n, (i, v) in enumerate(zip(ids, [r for r in rows + odd]))]
    usable = {i: (np.array(v), b) for i, v, b in table if v and b is not None and None not in v and np.isfinite(v).all() and any(v)}
    linked = {i: {j for j, (w, c) in usable.items() if i in usable and i != j and c == usable[i][1] and len(w) == len(usable[i][0])
                  and w @ usable[i][0] / np.linalg.norm(w) / np.linalg.norm(usable[i][0]) >= 0.98} for i, _, _ in table}
    want = {}
    for i in linked:
        seen, todo = {i}, [i]
        while todo:
            new = linked[todo.pop()] - seen
            seen |= new
            todo += new
        want[i] = (len(linked[i]), min(seen), min(seen) == i)
    got = group_near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == want
    assert any(n > 1 for n, _, _ in want.values())


def test_vectors_at_the_threshold_link_and_those_below_do_not(spark):
    rows = [(1, [3.0, 4.0], 1), (2, [4.0, 3.0], 1), (3, [4.0, 3.0 - 1e-14], 2), (4, [3.0, 4.0], 2)]  # 24 / 25 and just less
    got = group_near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.96).collect()
    assert {r.vec_id: r.n_links for r in got} == {1: 1, 2: 1, 3: 0, 4: 0}


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int, cell string, place int"
    assert group_near_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, [1.0, 0.0], 1, "a", 1), (4, None, 1, None, None)]
    assert sorted(r.n_links for r in group_near_vectors(spark.createDataFrame(rows, schema)).collect()) == [0, 0]
