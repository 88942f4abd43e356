"""Geometry text: WKT and GeoJSON from column expressions.

Two geometry inputs reach the writers:

* a GeoJSON geometry held as a VARIANT (GeoJSON files), and
* a normalised pair `(type, coords)` where `coords` is
  `array<array<array<array<double>>>>`, nested part -> ring -> vertex ->
  ordinates (binary formats, GPX and OSM build this).

The WKT form: upper-case type name, ' Z' when vertices carry a third
ordinate, then the parenthesised body; vertices print as 'x y' or 'x y z',
joined by ', '; every ring, line and part is parenthesised; empty
coordinates print as '<TYPE> EMPTY'. Numbers are printed without exponent.
Everything stays inside the JVM as higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.binary import let, seq
from landfall.functions.numbers import coord_text
from landfall.functions.memo import expression_cache

COORDS_TYPE = "array<array<array<array<double>>>>"

# GeoJSON geometry type names, as they appear in files.
GEOJSON_TYPES = ("Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon", "GeometryCollection")

# A vertex with a third ordinate, in the JSON text of a geometry.
_Z_VERTEX = r'"coordinates":[\[\]0-9eE+.,-]*\[[0-9eE+.-]+,[0-9eE+.-]+,[0-9-]'


def _vertex(v: Column) -> Column:
    return F.array_join(F.transform(v, coord_text), " ")


def _paren(c: Column) -> Column:
    return F.concat(F.lit("("), c, F.lit(")"))


def _maybe_paren(flag: Column, c: Column) -> Column:
    return F.concat(F.when(flag, F.lit("(")).otherwise(F.lit("")), c, F.when(flag, F.lit(")")).otherwise(F.lit("")))


# Which nesting levels of the normalised coords are parenthesised, per type:
# (parts joined inside one pair of parentheses, each part parenthesised).
# Rings and lines are always parenthesised.
_WRAP_ALL = ("MultiPoint", "MultiLineString", "MultiPolygon")
_WRAP_PART = ("Polygon", "MultiPolygon")


@expression_cache
def coords_wkt(gtype: Column, coords: Column) -> Column:
    """WKT of a normalised (type, part/ring/vertex/ordinate) geometry.

    One nested transform renders every type: vertices 'x y', each ring or
    line parenthesised, each part parenthesised for polygons, all parts
    parenthesised together for the Multi types. Null for unknown types.
    """
    return let(F.struct(gtype.alias("t"), coords.alias("c")), lambda g: _render_wkt(g["t"], g["c"]))


def _render_wkt(gtype: Column, coords: Column) -> Column:
    wrap_part = gtype.isin(*_WRAP_PART)
    wrap_all = gtype.isin(*_WRAP_ALL)

    def ring(r: Column) -> Column:
        return _paren(F.array_join(F.transform(r, _vertex), ", "))

    def part(p: Column) -> Column:
        return _maybe_paren(wrap_part, F.array_join(F.transform(p, ring), ", "))

    body = _maybe_paren(wrap_all, F.array_join(F.transform(coords, part), ", "))
    vertices = F.flatten(F.flatten(coords))
    empty = F.coalesce(F.size(vertices), F.lit(0)) <= 0
    z = F.when(F.exists(vertices, lambda v: F.size(v) >= 3), F.lit(" Z ")).otherwise(F.lit(" "))
    name = F.upper(gtype)
    known = gtype.isin(*GEOJSON_TYPES[:-1])
    return F.when(known, F.when(empty, F.concat(name, F.lit(" EMPTY"))).otherwise(F.concat(name, z, body)))


def geojson_coords(g: Column) -> Column:
    """Normalised coords of a GeoJSON geometry VARIANT (not collections)."""
    gtype = F.try_variant_get(g, "$.type", "string")
    c = F.try_variant_get(g, "$.coordinates", "variant")
    c1 = F.try_variant_get(c, "$", "array<double>")
    c2 = F.try_variant_get(c, "$", "array<array<double>>")
    c3 = F.try_variant_get(c, "$", "array<array<array<double>>>")
    c4 = F.try_variant_get(c, "$", COORDS_TYPE)
    return (
        F.when(gtype == "Point", F.when(F.size(c1) > 0, F.array(F.array(F.array(c1)))).otherwise(F.array().cast(COORDS_TYPE)))
        .when(gtype == "LineString", F.when(F.size(c2) > 0, F.array(F.array(c2))).otherwise(F.array().cast(COORDS_TYPE)))
        .when(gtype == "MultiPoint", F.transform(c2, lambda v: F.array(F.array(v))))
        .when(gtype == "Polygon", F.array(c3))
        .when(gtype == "MultiLineString", F.transform(c3, lambda ln: F.array(ln)))
        .when(gtype == "MultiPolygon", c4)
    )


def _geometry_type(g: Column) -> Column:
    return F.try_variant_get(g, "$.type", "string")


def _piece(text: str | Column | None, g: Column | None = None) -> Column:
    """A piece of WKT: finished text, or a geometry still to be written."""
    text = text if isinstance(text, Column) else F.lit(text)
    return F.struct(text.cast("string").alias("text"), (F.lit(None) if g is None else g).cast("variant").alias("g"))


def _opened(g: Column) -> Column:
    """The pieces of a GeometryCollection: its own text around its members. Members of unknown type are left out."""
    members = F.filter(F.try_variant_get(g, "$.geometries", "array<variant>"), lambda m: _geometry_type(m).isin(*GEOJSON_TYPES))
    z = F.when(F.to_json(g).rlike(_Z_VERTEX), F.lit(" Z")).otherwise(F.lit(""))
    inner = F.flatten(F.transform(members, lambda m, i: F.array(_piece(F.when(i > 0, F.lit(", ")).otherwise(F.lit(""))), _piece(None, m))))
    return F.when(F.coalesce(F.size(members), F.lit(0)) <= 0, F.array(_piece("GEOMETRYCOLLECTION EMPTY"))).otherwise(
        F.concat(F.array(_piece(F.concat(F.lit("GEOMETRYCOLLECTION"), z, F.lit(" (")))), inner, F.array(_piece(")")))
    )


@expression_cache
def geojson_wkt(g: Column) -> Column:
    """WKT of a GeoJSON geometry held as a VARIANT; null for null or unknown types.

    GeometryCollections are opened one level at a time, as often as the
    geometry names members, so they may nest to any depth.
    """
    is_collection = _geometry_type(g) == "GeometryCollection"
    levels = F.when(is_collection, F.regexp_count(F.to_json(g), F.lit('"geometries":'))).otherwise(F.lit(0))

    def open_level(pieces: Column, _level: Column) -> Column:
        opened = F.transform(pieces, lambda p: F.when(_geometry_type(p["g"]) == "GeometryCollection", _opened(p["g"])).otherwise(F.array(p)))
        return F.flatten(opened)

    # A collection without a "geometries" key is opened too.
    pieces = F.aggregate(seq(levels + is_collection.cast("int")), F.array(_piece(None, g)), open_level)
    text = F.transform(pieces, lambda p: F.coalesce(p["text"], coords_wkt(_geometry_type(p["g"]), geojson_coords(p["g"]))))
    return F.when(_geometry_type(g).isin(*GEOJSON_TYPES), F.array_join(text, ""))


@expression_cache
def coords_geojson(gtype: Column, coords: Column) -> Column:
    """GeoJSON text of a normalised geometry: {'type': ..., 'coordinates': ...}."""

    def obj(name: str, c: Column) -> Column:
        return F.to_json(F.struct(F.lit(name).alias("type"), c.alias("coordinates")))

    first = F.when(F.size(coords) > 0, coords[0])
    return (
        F.when(gtype == "Point", obj("Point", F.coalesce(first[0][0], F.array().cast("array<double>"))))
        .when(gtype == "LineString", obj("LineString", F.coalesce(first[0], F.array().cast("array<array<double>>"))))
        .when(gtype == "Polygon", obj("Polygon", F.coalesce(first, F.array().cast("array<array<array<double>>>"))))
        .when(gtype == "MultiPoint", obj("MultiPoint", F.transform(coords, lambda p: p[0][0])))
        .when(gtype == "MultiLineString", obj("MultiLineString", F.transform(coords, lambda p: p[0])))
        .when(gtype == "MultiPolygon", obj("MultiPolygon", coords))
    )


def line_coords(points: Column) -> Column:
    """Normalised coords of a LineString from an array of [x, y(, z)] vertices."""
    return F.array(F.array(points))


def point_coords(x: Column, y: Column) -> Column:
    return F.array(F.array(F.array(F.array(x, y))))


def wkt_type(wkt: Column) -> Column:
    """First word of a WKT text, 'NULL' for null."""
    return F.coalesce(F.regexp_extract(wkt, r"^([A-Z]+)", 1), F.lit("NULL"))
