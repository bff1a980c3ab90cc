"""Graph queries against brute-force Python versions on small and odd data."""

from collections import Counter, defaultdict, deque

import pytest

from parcelbook.operators import graph
from parcelbook.plans import graphs, ownership, sql_text
from tests.oracle import duckdb_rows

EDGES_SQL = f"""WITH n AS (SELECT DISTINCT document_id FROM {sql_text.latest_rows('real_master')})
SELECT document_id, reference_by_doc_id FROM {sql_text.latest_rows('real_references')}
WHERE document_id IN (SELECT * FROM n) AND reference_by_doc_id IN (SELECT * FROM n)"""

_NAME = sql_text.normalized("p.name")
IDENTITIES_SQL = f"""WITH m AS {sql_text.latest_rows('real_master')}
SELECT DISTINCT {_NAME} AS name, p.address_1 FROM {sql_text.latest_rows('real_parties')} p
WHERE {_NAME} IS NOT NULL AND (
  (p.party_type = 2 AND p.document_id IN (SELECT document_id FROM m WHERE doc_type IN ('DEED', 'DEEDO')))
  OR (p.party_type = 1 AND p.document_id IN (SELECT document_id FROM m WHERE doc_type = 'MTGE')))"""


def _components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return groups


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_reference_components_and_reach(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, edges = duckdb_rows(EDGES_SQL, root)
    edges = [(a, b) for a, b in edges if a != b]
    nodes = {x for e in edges for x in e}
    want = set()
    for members in _components(nodes, edges).values():
        if len(members) >= 2:
            want |= {(m, min(members), len(members)) for m in members}
    got = {tuple(r) for r in graphs.reference_components(spark, root).collect()}
    assert got == want

    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    want_reach = set()
    for src in out:
        dist = {src: 0}
        queue = deque([src])
        while queue:
            x = queue.popleft()
            for y in out.get(x, ()):
                if y not in dist:
                    dist[y] = dist[x] + 1
                    queue.append(y)
        others = [d for n, d in dist.items() if n != src]
        want_reach.add((src, len(others), max(others)))
    got_reach = {tuple(r) for r in graphs.reference_reach(spark, root).collect()}
    assert got_reach == want_reach


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_owner_clusters(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    _, identities = duckdb_rows(IDENTITIES_SQL, root)
    nodes = set(identities)
    by_name, by_addr = defaultdict(list), defaultdict(list)
    for ident in identities:
        by_name[ident[0]].append(ident)
        if ident[1] is not None:
            by_addr[ident[1]].append(ident)
    edges = [(g[0], x) for g in list(by_name.values()) + list(by_addr.values()) for x in g[1:]]
    want = set()
    for members in _components(nodes, edges).values():
        name = min(m[0] for m in members)
        want |= {(m[0], m[1], name, len(members)) for m in members}
    got = {tuple(r) for r in graphs.owner_clusters(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_portfolio_closure(spark, request, dataset):
    root = request.getfixturevalue(dataset)
    cols, deeds = duckdb_rows(
        f"SELECT * FROM {sql_text.REAL_FLAT} WHERE doc_type IN ('DEED', 'DEEDO') AND party_type = 2", root)
    _, seed = duckdb_rows(ownership.LATEST_OWNER_SQL, root)
    idx = {c: i for i, c in enumerate(cols)}
    keys = ("name", "address_1", "address_2")
    hops = {}
    if seed:
        a1, a2, name, _ = seed[0]
        frontier = {("name", name), ("address_1", a1), ("address_2", a2)} - {(k, None) for k in keys}
        seen_keys = set(frontier)
        hop = 0
        while frontier:
            hop += 1
            new_rows = [i for i, r in enumerate(deeds) if i not in hops
                        and any((k, r[idx[k]]) in frontier for k in keys)]
            for i in new_rows:
                hops[i] = hop
            frontier = {(k, deeds[i][idx[k]]) for i in new_rows for k in keys if deeds[i][idx[k]] is not None}
            frontier -= seen_keys
            seen_keys |= frontier
    want = Counter((deeds[i][idx["name"]], deeds[i][idx["address_1"]], deeds[i][idx["lot"]], h)
                   for i, h in hops.items())
    got = Counter((r.name, r.address_1, r.lot, r.hops) for r in graphs.portfolio_closure(spark, root).collect())
    assert got == want


def test_components_need_no_rounds_once_all_nodes_are_linked_to_the_least(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "stored", lambda df, write=graph.stored: written.append(1) or write(df))
    stars = [(1, 2), (3, 1), (1, 4), (7, 9), (5, 5), (None, 6)]
    assert sorted(map(tuple, graph.connected_components(spark.createDataFrame(stars, "a long, b long")).collect())) == [(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (9, 7)]
    assert len(written) == 1
    paths = [(i, i + 1) for i in range(30) if i != 12] + [(40, 42), (41, 42)]
    want = [(i, 0 if i <= 12 else 13) for i in range(31)] + [(40, 40), (41, 40), (42, 40)]
    assert sorted(map(tuple, graph.connected_components(spark.createDataFrame(paths, "a long, b long")).collect())) == want
