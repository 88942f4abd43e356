"""GeoPackage blobs and Shapefiles assembled by hand from the format specifications."""

import json
import struct

from pyspark.sql import functions as F

from landfall.functions import geometry as G
from landfall.sources import geopackage, shapefile


def _wkb_point(x, y, little=True):
    e = "<" if little else ">"
    return struct.pack(e + "BIdd", 1 if little else 0, 1, x, y)


def _wkb_line(pts, little=True):
    e = "<" if little else ">"
    return struct.pack(e + "BII", 1 if little else 0, 2, len(pts)) + b"".join(struct.pack(e + "dd", *p) for p in pts)


def _wkb_polygon(rings, little=True):
    e = "<" if little else ">"
    out = struct.pack(e + "BII", 1 if little else 0, 3, len(rings))
    for r in rings:
        out += struct.pack(e + "I", len(r)) + b"".join(struct.pack(e + "dd", *p) for p in r)
    return out


def _gpkg(wkb, envelope_code=0, little=True, empty=False):
    flags = (1 if little else 0) | (envelope_code << 1) | (16 if empty else 0)
    env = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}.get(envelope_code, 0)
    return b"GP" + bytes([0, flags]) + struct.pack("<i", 4326) + b"\x00" * env + wkb


ROWS = [
    (1, None),
    (2, b"GP\x00"),
    (3, b"XP" + b"\x00" * 20),
    (4, _gpkg(_wkb_point(1, 2), empty=True)),
    (5, _gpkg(_wkb_point(1.5, -2.5), 0, True)),
    (6, _gpkg(_wkb_point(3, 4, little=False), 1, False)),
    (7, _gpkg(_wkb_line([(0, 0), (1, 1), (2, 0)]), 2, True)),
    (8, _gpkg(_wkb_polygon([[(0, 0), (4, 0), (4, 4), (0, 0)], [(1, 1), (2, 1), (1, 2), (1, 1)]], little=False), 4, True)),
    (9, _gpkg(_wkb_point(7, 8), 5, True)),
]


def test_gpkg_decode(spark):
    df = spark.createDataFrame(
        [("s.gpkg", "Layer A", fid, bytearray(b) if b is not None else None, "n") for fid, b in ROWS],
        "source string, layer string, fid bigint, geom binary, name string",
    )
    got = {r["fid"]: (r["status"], r["byte_order"], r["envelope_code"], r["wkb_offset"], r["wkt"])
           for r in geopackage.decode_blobs(df).collect()}
    assert got[1][0] == "null_blob"
    assert got[2][0] == "short"
    assert got[3][0] == "bad_magic"
    assert got[4][:2] == ("empty", "little")
    assert got[5] == ("ok", "little", 0, 8, "POINT (1.5 -2.5)")
    assert got[6] == ("ok", "big", 1, 40, "POINT (3 4)")
    assert got[7] == ("ok", "little", 2, 56, "LINESTRING (0 0, 1 1, 2 0)")
    assert got[8] == ("ok", "little", 4, 72, "POLYGON ((0 0, 4 0, 4 4, 0 0), (1 1, 2 1, 1 2, 1 1))")
    assert got[9] == ("ok", "little", 5, 8, "POINT (7 8)")
    gj = {r["fid"]: json.loads(r["geojson"]) for r in geopackage.features(df).collect()}
    assert gj[8] == {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 0]], [[1, 1], [2, 1], [1, 2], [1, 1]]]}
    assert gj[7] == {"type": "LineString", "coordinates": [[0, 0], [1, 1], [2, 0]]}
    assert gj[5] == {"type": "Point", "coordinates": [1.5, -2.5]}
    assert sorted(gj) == [5, 6, 7, 8, 9]


def test_cut_gpkg_blobs_have_no_geometry(spark):
    # Blobs cut short for the test, at every length after the header.
    ring = [(0, 0), (4, 0), (4, 4), (0, 0)]
    whole = [_gpkg(_wkb_point(1, 2)), _gpkg(_wkb_line(ring)), _gpkg(_wkb_polygon([ring, [(1, 1), (2, 1), (1, 2), (1, 1)]]))]
    rows = [(i, n, blob[:n]) for i, blob in enumerate(whole) for n in range(8, len(blob) + 1)]
    df = spark.createDataFrame(rows, "i int, n int, geom binary")
    got = {(r["i"], r["n"]) for r in geopackage.decode_blobs(df).where("wkt is not null").collect()}
    assert got == {(i, len(blob)) for i, blob in enumerate(whole)}


def _wkb(g, order, z):
    """WKB of a GeoJSON geometry; byte orders alternate from member to member."""
    kinds = ["Point", "LineString", "Polygon", "MultiPoint", "MultiLineString", "MultiPolygon", "GeometryCollection"]
    number = kinds.index(g["type"]) + 1
    head = struct.pack(f"{order}BI", order == "<", number + 1000 * z)
    other = ">" if order == "<" else "<"

    def line(points):
        return struct.pack(f"{order}I", len(points)) + b"".join(struct.pack(f"{order}{len(p)}d", *p) for p in points)

    if number == 1:
        return head + struct.pack(f"{order}{2 + z}d", *(g["coordinates"] or [float("nan")] * (2 + z)))
    if number == 2:
        return head + line(g["coordinates"])
    if number == 3:
        return head + struct.pack(f"{order}I", len(g["coordinates"])) + b"".join(map(line, g["coordinates"]))
    members = g["geometries"] if number == 7 else [{"type": g["type"][5:], "coordinates": c} for c in g["coordinates"]]
    return head + struct.pack(f"{order}I", len(members)) + b"".join(_wkb(m, other, z) for m in members)


def test_all_geometry_types_come_back(spark):
    ring, hole = [[0, 0, 1], [4, 0, 1], [4, 4, 1.5], [0, 0, 1]], [[1, 1, 0], [2, 1, 0], [1, 2, 0], [1, 1, 0]]
    solid = [
        {"type": "Point", "coordinates": [1e-7, -2.5, 3]},
        {"type": "LineString", "coordinates": ring},
        {"type": "Polygon", "coordinates": [ring, hole]},
        {"type": "MultiPoint", "coordinates": ring},
        {"type": "MultiLineString", "coordinates": [ring, hole]},
        {"type": "MultiPolygon", "coordinates": [[ring, hole], [hole]]},
    ]
    flat = [json.loads(json.dumps(g), object_hook=_without_z) for g in solid]
    nested = {"type": "GeometryCollection", "geometries": []}
    for g in flat:
        nested = {"type": "GeometryCollection", "geometries": [g, nested, g]}
    empty = [{"type": t, "coordinates": []} for t in ("Point", "LineString", "Polygon", "MultiPolygon")]
    cases = [(g, True) for g in [*solid, {"type": "GeometryCollection", "geometries": solid}]] + [(g, False) for g in [*flat, nested, *empty]]
    rows = [(json.dumps(g), bytearray(_gpkg(_wkb(g, order, z)))) for g, z in cases for order in "<>"]
    found = geopackage.decode_all_types(spark.createDataFrame(rows, "source string, geom binary"))
    for r in found.withColumn("expected", G.geojson_wkt(F.parse_json("source"))).collect():
        assert json.loads(r["geojson"]) == json.loads(r["source"]) and r["wkt"] == r["expected"]


def _without_z(g):
    def cut(c):
        return c[:2] if c and not isinstance(c[0], list) else [cut(x) for x in c]

    return {**g, "coordinates": cut(g["coordinates"])}


def _shp(records):
    """A polygon .shp and .shx; each record is None (null shape) or a list of rings."""
    body, index, offset = b"", b"", 50
    for i, rings in enumerate(records, start=1):
        if rings is None:
            content = struct.pack("<i", 0)
        else:
            pts = [p for r in rings for p in r]
            parts, at = [], 0
            for r in rings:
                parts.append(at)
                at += len(r)
            content = struct.pack("<i4dii", 5, 0, 0, 0, 0, len(rings), len(pts))
            content += b"".join(struct.pack("<i", p) for p in parts)
            content += b"".join(struct.pack("<dd", *p) for p in pts)
        body += struct.pack(">ii", i, len(content) // 2) + content
        index += struct.pack(">ii", offset, len(content) // 2)
        offset += 4 + len(content) // 2
    header = struct.pack(">i20xi", 9994, 50 + len(body) // 2) + struct.pack("<ii", 1000, 5) + b"\x00" * 64
    shx_header = struct.pack(">i20xi", 9994, 50 + len(index) // 2) + struct.pack("<ii", 1000, 5) + b"\x00" * 64
    return header + body, shx_header + index


def _dbf(fields, records):
    """dBase III table; fields are (name, type, length, decimals), records
    are (deleted, values as text)."""
    rec_len = 1 + sum(f[2] for f in fields)
    head_len = 32 + 32 * len(fields) + 1
    out = struct.pack("<B3BIHH20x", 3, 126, 1, 1, len(records), head_len, rec_len)
    for name, typ, length, dec in fields:
        out += name.encode().ljust(11, b"\x00") + typ.encode() + b"\x00" * 4 + bytes([length, dec]) + b"\x00" * 14
    out += b"\r"
    for deleted, values in records:
        out += b"*" if deleted else b" "
        for (name, typ, length, dec), v in zip(fields, values):
            out += v.encode("utf-8").ljust(length)[:length] if typ == "C" else v.encode().rjust(length)[:length]
    return out + b"\x1a"


CW_OUTER = [(0, 0), (0, 10), (10, 10), (10, 0), (0, 0)]
CCW_HOLE = [(2, 2), (4, 2), (4, 4), (2, 4), (2, 2)]
CW_OUTER_2 = [(20, 20), (20, 30), (30, 30), (30, 20), (20, 20)]
FIELDS = [("CODE", "C", 12, 0), ("ZONE", "N", 4, 0), ("AREA_HA", "N", 12, 3), ("ACTIVE", "L", 1, 0),
          ("SURVEYED", "D", 8, 0), ("OWNER", "C", 40, 0)]
# Made-up parcel attributes for the test.
RECORDS = [
    (False, ["P1", "7", "12.500", "T", "20200131", "Ømi rue"]),
    (True, ["P2", "8", "1.000", "F", "20200101", "gone"]),
    (False, ["P3", "", "", "?", "        ", ""]),
    (False, ["P4", "9", "3.250", "N", "19991231", "x"]),
]


def test_shapefile(spark):
    shp, shx = _shp([[CW_OUTER, CCW_HOLE], [CW_OUTER], None, [CW_OUTER, CW_OUTER_2]])
    dbf = _dbf(FIELDS, RECORDS)
    files = spark.createDataFrame(
        [
            ("s3://b/p/a.shp", bytearray(shp)),
            ("s3://b/p/a.shx", bytearray(shx)),
            ("s3://b/p/a.dbf", bytearray(dbf)),
            ("s3://b/p/a.cpg", bytearray(b"UTF-8")),
            ("s3://b/q/lonely.shp", bytearray(shp)),
        ],
        "path string, content binary",
    ).withColumn("modified_at", F.current_timestamp())
    rows = {r["record"]: r for r in shapefile.records(files).collect()}
    assert sorted(rows) == [1, 3, 4]
    assert rows[1]["wkt"] == "POLYGON ((0 0, 0 10, 10 10, 10 0, 0 0), (2 2, 4 2, 4 4, 2 4, 2 2))"
    assert rows[3]["wkt"] is None
    assert rows[4]["wkt"].startswith("MULTIPOLYGON (((0 0, 0 10")
    bag = {k: v.toPython() for k, v in rows[1]["bag"].items()}
    assert bag["owner"] == "Ømi rue" and bag["code"] == "P1"
    assert bag["zone"] == 7 and bag["active"] is True and str(bag["surveyed"]) == "2020-01-31"
    assert float(bag["area_ha"]) == 12.5
    blank = {k: v.toPython() for k, v in rows[3]["bag"].items()}
    assert blank["zone"] is None and blank["active"] is None and blank["surveyed"] is None
    rejected = [r["path"] for r in shapefile.rejected(files).collect()]
    assert rejected == ["s3://b/q/lonely.shp"]


def _shape_rows(spark, contents):
    return spark.createDataFrame([(i, bytearray(c)) for i, c in enumerate(contents)], "record int, content binary")


def test_points_and_lines(spark):
    box = struct.pack("<4d", 0, 0, 0, 0)
    line = box + struct.pack("<iii", 1, 2, 0) + struct.pack("<4d", 0, 0, 1, 2)
    lines = box + struct.pack("<iiii", 2, 4, 0, 2) + struct.pack("<8d", 0, 0, 1, 2, 5, 5, 6, 7)
    contents = [
        struct.pack("<idd", 1, 1.5, -2),
        struct.pack("<idddd", 11, 3, 4, 9, 0),
        struct.pack("<i", 8) + box + struct.pack("<i", 1) + struct.pack("<dd", 7, 8),
        struct.pack("<i", 18) + box + struct.pack("<i", 2) + struct.pack("<4d", 7, 8, 9, 10) + struct.pack("<4d", 0, 1, 1, 1),
        struct.pack("<i", 3) + line,
        struct.pack("<i", 13) + lines + struct.pack("<6d", 0, 1, 1, 1, 1, 1),
        struct.pack("<i", 0),
        (struct.pack("<i", 3) + lines)[:-8],
        struct.pack("<i", 31) + box,
    ]
    rows = shapefile.shapes(_shape_rows(spark, contents)).select("record", G.coords_wkt(F.col("gtype"), F.col("coords")).alias("wkt"))
    assert [r.wkt for r in rows.orderBy("record").collect()] == [
        "POINT (1.5 -2)", "POINT (3 4)", "MULTIPOINT ((7 8))", "MULTIPOINT ((7 8), (9 10))",
        "LINESTRING (0 0, 1 2)", "MULTILINESTRING ((0 0, 1 2), (5 5, 6 7))", None, None, None,
    ]


def test_windows_code_pages(spark):
    """Made-up owner names stored in the code page that the .cpg names."""
    def files(folder, page, name):
        table = bytearray(_dbf([("OWNER", "C", 10, 0)], [(False, [" "])]))
        table[-11:-1] = name.encode(f"cp{page[-4:]}").ljust(10)
        return [(f"{folder}/a.dbf", table), (f"{folder}/a.cpg", bytearray(page.encode()))]

    rows = files("w", "1252", "Café €") + files("c", "windows-1251", "Мост")
    docs = spark.createDataFrame(rows, "path string, content binary").withColumn("modified_at", F.current_timestamp())
    got = {r["stem"]: r["bag"]["owner"].toPython() for r in shapefile.dbf_records(docs).collect()}
    assert got == {"w/a": "Café €", "c/a": "Мост"}
