"""GeoJSON geometry of organisation units: normalisation and point-in-area tests.

Only each polygon's outer ring is kept, so holes count as inside. Point
tests are column expressions (ray casting with an explicit boundary check)
evaluated after an equi-join on grid cells, so a point is only tested
against the areas whose bounding box shares its cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportkit.functions.columns import materialize
from reportkit.operators.joins import bounded_broadcast

RING = "array<array<double>>"


def _xy(pos: Column) -> Column:
    return F.slice(pos, 1, 2)


def parse_geometry(df: DataFrame, col: str = "geometry") -> DataFrame:
    """Add ``geometry_type`` and ``rings`` (outer rings, 2-D) or ``point`` from GeoJSON text.

    Rows whose text is not GeoJSON of type Point, Polygon or MultiPolygon get
    a NULL ``geometry_type``.
    """
    parsed = materialize(df, _g=F.try_parse_json(F.col(col)))
    g = F.col("_g")
    gtype = F.try_variant_get(g, "$.type", "string")
    point = F.try_variant_get(g, "$.coordinates", "array<double>")
    polygon = F.try_variant_get(g, "$.coordinates", "array<array<array<double>>>")
    multi = F.try_variant_get(g, "$.coordinates", "array<array<array<array<double>>>>")
    rings = (
        F.when(gtype == "Polygon", F.when(F.size(polygon) > 0, F.array(F.transform(polygon[0], _xy))))
        .when(gtype == "MultiPolygon", F.transform(F.filter(multi, lambda p: F.size(p) > 0), lambda p: F.transform(p[0], _xy)))
    )
    pt = F.when((gtype == "Point") & (F.size(point) >= 2), _xy(point))
    kind = F.when(pt.isNotNull(), F.lit("Point")).when(rings.isNotNull(), gtype)
    return materialize(parsed, geometry_type=kind, point=pt, rings=rings).drop("_g")


def geometry_json(df: DataFrame) -> Column:
    """GeoJSON text of a parsed geometry (2-D positions, outer rings only)."""
    coords_point = F.to_json(F.struct(F.col("geometry_type").alias("type"), F.col("point").alias("coordinates")))
    coords_poly = F.to_json(F.struct(F.col("geometry_type").alias("type"), F.col("rings").alias("coordinates")))
    coords_multi = F.to_json(F.struct(F.col("geometry_type").alias("type"), F.transform("rings", lambda r: F.array(r)).alias("coordinates")))
    return (
        F.when(F.col("geometry_type") == "Point", coords_point)
        .when(F.col("geometry_type") == "Polygon", coords_poly)
        .when(F.col("geometry_type") == "MultiPolygon", coords_multi)
    )


def position_count() -> Column:
    return F.when(F.col("geometry_type") == "Point", F.lit(1)).otherwise(
        F.aggregate(F.col("rings"), F.lit(0), lambda acc, r: acc + F.size(r))
    ).cast("int")


def normalize_geometries(org_units: DataFrame) -> DataFrame:
    """Rows with a supported geometry, normalised to 2-D positions and outer rings."""
    g = parse_geometry(org_units.select("id", "geometry")).filter(F.col("geometry_type").isNotNull())
    return g.select("id", "geometry_type", geometry_json(g).alias("geometry"), position_count().alias("position_count"))


def ring_covers(ring: Column, x: Column, y: Column) -> Column:
    """Whether a closed ring covers point (x, y): inside, or on an edge or vertex."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))

    def edge(i, f):
        a, b = ring[i], ring[i + 1]
        return f(a[0], a[1], b[0], b[1])

    def on_edge(i):
        def f(x1, y1, x2, y2):
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            within = (x >= F.least(x1, x2)) & (x <= F.greatest(x1, x2)) & (y >= F.least(y1, y2)) & (y <= F.greatest(y1, y2))
            return (cross == 0) & within

        return edge(i, f)

    def crosses(i):
        def f(x1, y1, x2, y2):
            straddles = (y1 > y) != (y2 > y)
            return straddles & (x < (x2 - x1) * (y - y1) / (y2 - y1) + x1)

        return edge(i, f)

    usable = n >= 4
    boundary = F.exists(idx, on_edge)
    inside = F.size(F.filter(idx, crosses)) % 2 == 1
    return F.coalesce(usable & (boundary | inside), F.lit(False))


def area_covers(rings: Column, point: Column) -> Column:
    """Whether any outer ring of an area covers the point."""
    return F.exists(rings, lambda r: ring_covers(r, point[0], point[1]))


#: Smallest cells, as a power of two: areas without extent are listed there.
FINEST = -24


def _place(x: Column, exponent: Column) -> Column:
    """Number of the cell of size ``2 ** exponent`` that holds coordinate ``x``."""
    return F.floor(x / F.pow(F.lit(2.0), exponent))


def area_cells(areas: DataFrame) -> DataFrame:
    """The grid cells of every area's bounding box, as ``exponent``, ``cx`` and ``cy``.

    Cells are as large as the area: the smallest power of two that spans the box. So an area has four
    cells at most, whatever its size and the unit of its coordinates.
    """
    def coordinates(i: int) -> Column:
        return F.flatten(F.transform("rings", lambda ring: F.transform(ring, lambda position: position[i])))

    axes = {f"{axis}{k}": of(coordinates(i)) for i, axis in enumerate("xy") for k, of in enumerate((F.array_min, F.array_max))}
    boxed = materialize(areas, **axes).dropna(subset=list(axes))
    extent = F.greatest(F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(2.0**FINEST))
    boxed = boxed.withColumn("exponent", F.ceil(F.log2(extent)).cast("int"))
    columns, rows = (F.explode(F.array_distinct(F.array(*[_place(F.col(f"{axis}{k}"), F.col("exponent")) for k in (0, 1)]))) for axis in "xy")
    return boxed.withColumn("cx", columns).withColumn("cy", rows).drop(*axes)


def points_in_units(org_units: DataFrame, level: int = 4) -> DataFrame:
    """For each point unit: does its claimed parent's area cover it, and which ``level`` areas do.

    Candidate areas come from an equi-join on grid cells (see :func:`area_cells`), one for each cell
    size that occurs; the exact test then runs only on those pairs.
    """
    g = parse_geometry(org_units.select("id", "parentid", "hierarchylevel", "geometry"))
    points = g.filter(F.col("geometry_type") == "Point").select("id", "parentid", "point")
    areas = g.filter(F.col("geometry_type").isin("Polygon", "MultiPolygon")).select(F.col("id").alias("area_id"), "hierarchylevel", "rings")
    claimed = points.join(areas.select(F.col("area_id").alias("parentid"), F.col("rings").alias("parent_rings")), "parentid", "left")
    claimed = claimed.select("id", "point", F.when(F.col("parent_rings").isNotNull(), area_covers(F.col("parent_rings"), F.col("point"))).alias("claimed_covers"))
    level_areas = area_cells(areas.filter(F.col("hierarchylevel") == level).select("area_id", "rings"))
    # Doubles have about two thousand exponents, so this list stays short.
    exponents = [r["exponent"] for r in level_areas.select("exponent").distinct().collect()]
    keyed = points.select("id", "point", F.explode(F.lit(exponents).cast("array<int>")).alias("exponent"))
    keyed = keyed.withColumns({"cx": _place(F.col("point")[0], F.col("exponent")), "cy": _place(F.col("point")[1], F.col("exponent"))})
    hits = keyed.join(bounded_broadcast(level_areas), ["exponent", "cx", "cy"]).filter(area_covers(F.col("rings"), F.col("point")))
    covering = hits.groupBy("id").agg(F.array_sort(F.collect_set("area_id")).alias("covering_units"))
    out = claimed.join(covering, "id", "left")
    return out.select("id", "claimed_covers", F.coalesce("covering_units", F.array().cast("array<bigint>")).alias("covering_units"))
