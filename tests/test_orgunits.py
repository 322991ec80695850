"""Organisation-unit jobs against plain SQL and brute-force tree walks and geometry."""

from __future__ import annotations

import json

import pytest
from oracle import assert_same, data_dir

from reportkit.operators import changes as C
from reportkit.operators import geo as G
from reportkit.operators.metadata import metadata_documents
from reportkit.plans import orgunits as P

CASES = [
    (P.org_unit_load, P.ORG_UNIT_LOAD_SQL),
    (P.resolve_parents, P.RESOLVE_PARENTS_SQL),
    (P.org_unit_children, P.ORG_UNIT_CHILDREN_SQL),
    (P.org_unit_groups, P.ORG_UNIT_GROUPS_SQL),
    (P.org_unit_batches, P.ORG_UNIT_BATCHES_SQL),
]


def test_metadata_documents(spark):
    base = data_dir("odd")
    assert assert_same(P.org_unit_metadata_exports(spark, base), P.ORG_UNIT_METADATA_EXPORTS_SQL, base, json_cols=("document",)) > 10
    rows = [("level", "l1", "One", "", "", "", False, False, False, 1), ("attribute", "a1", "é", None, "", "", True, False, True, 0), ("group", "g1", "G", "c", "", "TEXT", True, True, True, 4), ("aggregate", "x", "a.b", "", "", "", False, False, False, 0)]
    columns = "kind string, uid string, name string, code string, shortname string, valuetype string, isunique boolean, mandatory boolean, organisationunitattribute boolean, level int"
    found = {r["kind"]: json.loads(r["document"]) for r in metadata_documents(spark.createDataFrame(rows, columns)).collect()}
    assert found == {
        "level": {"id": "l1", "name": "One", "level": 1},
        "attribute": {"id": "a1", "name": "é", "shortName": "", "mandatory": False, "unique": True, "organisationUnitAttribute": True},
        "group": {"id": "g1", "name": "G", "code": "c", "shortName": ""},
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, scale, query, sql):
    base = data_dir(scale)
    assert_same(query(spark, base), sql, base)


def _units(spark, scale):
    return spark.read.parquet(f"{data_dir(scale)}/org_units.parquet").collect()


def _walk(rows):
    """Brute-force upward walks: {(id, row index)} -> list of (ancestor id, uid), and how each ended."""
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    walks = {}
    for r in rows:
        chain, seen, node, end = [(r.id, r.uid)], {r.id}, r, None
        while True:
            if node.parentid is None:
                end = "root"
                break
            if node.parentid in seen:
                end = "cycle"
                break
            parents = by_id.get(node.parentid)
            if not parents:
                end = "missing"
                break
            node = parents[0]
            seen.add(node.id)
            chain.append((node.id, node.uid))
        walks[r.id] = (chain, end)
    return walks


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_closure_and_paths_brute_force(spark, scale):
    rows = _units(spark, scale)
    walks = _walk(rows)
    closure = {(r.id, r.ancestor_id, r.distance) for r in P.org_unit_closure(spark, data_dir(scale)).collect()}
    want = {(i, a, d) for i, (chain, _) in walks.items() for d, (a, _) in enumerate(chain)}
    assert closure == want
    paths = {r.id: r for r in P.rebuild_org_paths(spark, data_dir(scale)).collect()}
    stored = {r.id: r.path for r in rows}
    for i, (chain, end) in walks.items():
        want_path = "/" + "/".join(u for _, u in reversed(chain)) if end == "root" else None
        assert paths[i].computed_path == want_path, i
        assert paths[i].matches == (want_path is not None and want_path == stored[i])


def _covers(ring, x, y):
    n = len(ring)
    for i in range(n - 1):
        (x1, y1), (x2, y2) = ring[i][:2], ring[i + 1][:2]
        if (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1) == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    inside = False
    for i in range(n - 1):
        (x1, y1), (x2, y2) = ring[i][:2], ring[i + 1][:2]
        if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
            inside = not inside
    return inside


def _rings(geom):
    if geom is None:
        return None
    try:
        g = json.loads(geom)
    except ValueError:
        return None
    if not isinstance(g, dict):
        return None
    if g.get("type") == "Polygon" and g.get("coordinates"):
        return [g["coordinates"][0]]
    if g.get("type") == "MultiPolygon":
        return [p[0] for p in g.get("coordinates") or [] if p]
    return None


def _point(geom):
    try:
        g = json.loads(geom) if geom else None
    except ValueError:
        return None
    if isinstance(g, dict) and g.get("type") == "Point" and isinstance(g.get("coordinates"), list) and len(g["coordinates"]) >= 2:
        return g["coordinates"][:2]
    return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_points_in_units_brute_force(spark, scale):
    rows = _units(spark, scale)
    areas = {r.id: _rings(r.geometry) for r in rows}
    level = {r.id: r.hierarchylevel for r in rows}
    got = {r.id: r for r in P.points_in_org_units(spark, data_dir(scale)).collect()}
    for r in rows:
        p = _point(r.geometry)
        if p is None:
            assert r.id not in got
            continue
        x, y = p
        parent = areas.get(r.parentid) if r.parentid in areas else None
        claimed = None if parent is None else any(_covers(ring, x, y) for ring in parent)
        covering = sorted(i for i, a in areas.items() if a and level[i] == 4 and any(_covers(ring, x, y) for ring in a))
        assert got[r.id].claimed_covers == claimed, r.id
        assert list(got[r.id].covering_units) == covering, r.id


def test_normalize_geometries_examples(spark):
    rows = [
        (1, '{"type":"Point","coordinates":[32.5,0.3,1200]}'),
        (2, '{"type":"Polygon","coordinates":[[[0,0],[1,0],[1,1],[0,0]],[[0.2,0.2],[0.3,0.2],[0.3,0.3],[0.2,0.2]]]}'),
        (3, '{"type":"MultiPolygon","coordinates":[[[[0,0,5],[2,0,5],[2,2,5],[0,0,5]]],[[[5,5],[6,5],[6,6],[5,5]]]]}'),
        (4, '{"type":"LineString","coordinates":[[0,0],[1,1]]}'),
        (5, "not json"),
        (6, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, geometry string")
    from reportkit.operators.geo import normalize_geometries

    got = {r.id: r for r in normalize_geometries(df).collect()}
    assert set(got) == {1, 2, 3}
    assert json.loads(got[1].geometry) == {"type": "Point", "coordinates": [32.5, 0.3]}
    assert json.loads(got[2].geometry)["coordinates"] == [[[0, 0], [1, 0], [1, 1], [0, 0]]] and got[2].position_count == 4
    assert json.loads(got[3].geometry)["coordinates"] == [[[[0, 0], [2, 0], [2, 2], [0, 0]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]
    assert got[3].position_count == 8


def test_apply_patch_all_or_nothing():
    doc = {"a": 1, "b": [1, 2]}
    assert C.apply_patch(doc, [{"op": "add", "path": "/c", "value": 3}, {"op": "replace", "path": "/a", "value": 2}]) == {"a": 2, "b": [1, 2], "c": 3}
    with pytest.raises(Exception):
        C.apply_patch(doc, [{"op": "add", "path": "/c", "value": 3}, {"op": "remove", "path": "/zz"}])
    assert doc == {"a": 1, "b": [1, 2]}


def test_apply_patches_job(spark):
    docs = spark.createDataFrame([(1, '{"a": 1}'), (2, '{"a": 1}')], "id bigint, doc string")
    patches = spark.createDataFrame(
        [(1, 0, "add", "/b", "2"), (2, 0, "add", "/b", "2"), (2, 1, "test", "/a", "5")], "id bigint, seq int, op string, path string, value string"
    )
    got = {r.id: r for r in C.apply_patches(docs, patches).collect()}
    assert json.loads(got[1].document) == {"a": 1, "b": 2} and got[1].applied
    assert json.loads(got[2].document) == {"a": 1} and not got[2].applied


def test_diff_snapshots_examples(spark):
    detail = "struct<outputs:array<struct<name:string,description:string>>,investment_stats:string>"
    rows = [
        (1, "2024-01-01 00:00:00", '{"a":1,"b":2,"g":[1]}'),
        (1, "2024-02-01 00:00:00", '{"c":3,"a":1,"g":[1,2]}'),
        (1, "2024-02-01 00:00:00", '{"c":3,"a":1,"g":[1,2]}'),
    ]
    df = spark.createDataFrame([(i, t, (None, s)) for i, t, s in rows], f"id bigint, fetched_at string, current_project_detail {detail}")
    df = df.selectExpr("id", "CAST(fetched_at AS timestamp) AS fetched_at", "current_project_detail")
    got = {(r.key, r.change) for r in C.diff_snapshots(df).collect()}
    assert got == {("b", "removed"), ("c", "added"), ("g", "changed")}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_org_metadata_brute_force(spark, scale):
    rows = _units(spark, scale)
    loaded = {r.id for r in P.org_unit_load(spark, data_dir(scale)).collect() if r.loaded}
    by_id = {r.id: r for r in rows if r.id in loaded}
    got = {r.id: r for r in P.export_org_metadata(spark, data_dir(scale)).collect()}
    assert set(got) == {r.uid for r in by_id.values()}
    for r in by_id.values():
        g = got[r.uid]
        parent = by_id.get(r.parentid)
        assert g.parent == (parent.uid if parent else None)
        assert (g.name, g.short_name, g.code, g.level) == (r.name, r.shortname, r.code, r.hierarchylevel)
        assert g.opening_date == (r.openingdate.isoformat() if r.openingdate else None)
        norm = None
        if _point(r.geometry) is not None:
            norm = {"type": "Point", "coordinates": _point(r.geometry)}
        elif _rings(r.geometry):
            kind = json.loads(r.geometry)["type"]
            rings = [[p[:2] for p in ring] for ring in _rings(r.geometry)]
            norm = {"type": kind, "coordinates": [rings[0]] if kind == "Polygon" else [[ring] for ring in rings]}
        assert (json.loads(g.geometry) if g.geometry else None) == norm, r.id


def test_areas_of_any_size(spark):
    # Made-up areas: in metres over a whole country, in degrees, and without extent.
    square = lambda x, y, size: [[[x, y], [x + size, y], [x + size, y + size], [x, y + size], [x, y]]]
    areas = {1: square(0, 0, 2e6), 2: square(-5, -5, 10), 3: square(1e5, 1e5, 0.25), 4: square(-180, -90, 360), 5: square(7, 7, 0)}
    points = [(0, 0), (2e6, 5), (-5, 5), (5.0001, 0), (1e5, 1e5), (1e5 + 0.2, 1e5 + 0.25), (7, 7), (-180, 270), (3e6, 0), (1e300, -1e300)]
    rows = [(i, None, 4, json.dumps({"type": "Polygon", "coordinates": rings})) for i, rings in areas.items()]
    rows += [(100 + i, 1, 5, json.dumps({"type": "Point", "coordinates": list(p)})) for i, p in enumerate(points)]
    rows += [(50, None, 4, '{"type": "Polygon", "coordinates": []}'), (51, None, 4, '{"type": "Polygon", "coordinates": [[]]}'), (52, None, 4, None)]
    found = {r.id: r for r in G.points_in_units(spark.createDataFrame(rows, "id long, parentid long, hierarchylevel int, geometry string")).collect()}
    for i, (x, y) in enumerate(points):
        inside = [a for a, (ring,) in areas.items() if ring[0][0] <= x <= ring[2][0] and ring[0][1] <= y <= ring[2][1]]
        assert list(found[100 + i].covering_units) == inside and found[100 + i].claimed_covers == (1 in inside), (x, y)
    assert len(found) == len(points)
