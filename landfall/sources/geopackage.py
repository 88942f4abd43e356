"""GeoPackage layer rows -> features.

Input is a frame of layer rows `(source, layer, fid, geom, <attributes>...)`
where `geom` is a GeoPackage geometry blob: the magic 'GP', a version byte,
a flags byte (bit 0 byte order, bits 1-3 envelope code, bit 4 empty), a
4-byte SRS id, the envelope, then standard WKB. Rows whose blob is null,
shorter than 8 bytes, lacks the magic or is flagged empty are dropped, each
with its reason. Decoding is column expressions over the blob's hex text;
the SRS id is not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import binary as B
from landfall.functions import geometry as G
from landfall.functions.memo import expression_cache
from landfall.functions.numbers import coord_text
from landfall.sources.wkb import wkb_geojson

KEY_COLUMNS = ("source", "layer", "fid", "geom")

# Envelope bytes for envelope codes 0-4; any other code means none.
ENVELOPE_BYTES = {0: 0, 1: 32, 2: 48, 3: 48, 4: 64}

# WKB geometry type codes (ISO; Z, M and ZM add 1000, 2000, 3000).
WKB_TYPES = {1: "Point", 2: "LineString", 3: "Polygon"}


def _vertex(b: B.Blob, pos: Column, little: Column, with_z: Column) -> Column:
    x = b.f64(pos, little)
    y = b.f64(pos + 8, little)
    return F.when(with_z, F.array(x, y, b.f64(pos + 16, little))).otherwise(F.array(x, y))


def _points(b: B.Blob, start: Column, n: Column, little: Column, stride: Column, with_z: Column) -> Column:
    return F.transform(B.seq(n), lambda k: _vertex(b, start + k * stride, little, with_z))


def decode_wkb(df: DataFrame, b: B.Blob, off: Column) -> DataFrame:
    """Add `_wkb_type` and `_wkb_coords` for WKB starting at byte `off`.

    Row-level facts (byte order, type code, dimensions, counts) are computed
    as columns first, so the per-vertex lambdas only read columns. A blob
    that ends before its last vertex has null coordinates.
    """
    d = df.withColumn("_wo", off.cast("bigint"))
    wo = F.col("_wo")
    d = d.withColumn("_le", b.u8(wo) == 1)
    le = F.col("_le")
    d = d.withColumn("_wt", b.u32(wo + 1, le))
    wt = F.col("_wt")
    # EWKB carries Z and M as high bits; ISO WKB adds 1000s.
    code = wt.bitwiseAND(F.lit(0x0FFFFFFF))
    iso = F.floor(code / 1000).cast("int")
    d = d.select(
        "*",
        ((wt.bitwiseAND(F.lit(0x80000000)) != 0) | iso.isin(1, 3)).alias("_z"),
        ((wt.bitwiseAND(F.lit(0x40000000)) != 0) | iso.isin(2, 3)).alias("_m"),
        F.element_at(F.create_map(*[x for k, v in WKB_TYPES.items() for x in (F.lit(k), F.lit(v))]), (code % 1000).cast("int")).alias(
            "_wkb_type"
        ),
        b.u32(wo + 5, le).alias("_cnt"),
    )
    d = d.withColumn("_stride", (F.lit(2) + F.col("_z").cast("int") + F.col("_m").cast("int")) * 8)
    coords = _wkb_coords(b)
    return d.withColumn("_wkb_coords", coords).drop("_wo", "_le", "_wt", "_z", "_m", "_cnt", "_stride")


@expression_cache
def _wkb_coords(b: B.Blob) -> Column:
    """Coordinates of the WKB whose row-level facts are in the columns
    `_wo` (offset), `_le` (little-endian), `_z`, `_stride`, `_cnt` and
    `_wkb_type`; built once per context (the tree is large)."""
    wo, le, z, stride = F.col("_wo"), F.col("_le"), F.col("_z"), F.col("_stride")
    body = wo + 5
    empty = F.array().cast(G.COORDS_TYPE)

    point = B.let(
        _vertex(b, body, le, z),
        lambda v: F.when(F.isnan(v[0]) & F.isnan(v[1]), empty).otherwise(F.array(F.array(F.array(v)))),
    )
    line = F.array(F.array(_points(b, body + 4, B.bounded(F.col("_cnt"), b.n - body - 4, stride), le, stride, z)))

    ring_state = F.struct(
        (body + 4).cast("bigint").alias("at"), F.array().cast("array<struct<s:bigint,c:bigint,whole:boolean>>").alias("rings")
    )

    def next_ring(acc: Column, _i: Column) -> Column:
        def add(stored: Column) -> Column:
            return B.let(
                B.bounded(stored, b.n - acc["at"] - 4, stride),
                lambda c: F.struct(
                    (acc["at"] + 4 + c * stride).alias("at"),
                    F.concat(
                        acc["rings"],
                        F.array(F.struct((acc["at"] + 4).alias("s"), c.alias("c"), F.coalesce(stored == c, F.lit(False)).alias("whole"))),
                    ).alias("rings"),
                ),
            )

        return B.let(b.u32(acc["at"], le), add)

    rings = F.aggregate(B.seq(B.bounded(F.col("_cnt"), b.n - body - 4, F.lit(4))), ring_state, next_ring)["rings"]
    polygon = B.let(
        rings,
        lambda found: F.when(
            (F.size(found) == F.col("_cnt")) & F.forall(found, lambda r: r["whole"]),
            F.array(F.transform(found, lambda r: _points(b, r["s"], r["c"], le, stride, z))),
        ),
    )
    t = F.col("_wkb_type")
    return (
        F.when((t == "Point") & (body + stride <= b.n), point)
        .when((t == "LineString") & (body + 4 + F.col("_cnt") * stride <= b.n), line)
        .when(t == "Polygon", polygon)
    )


def decode_blobs(rows: DataFrame) -> DataFrame:
    """Adds status, byte_order, envelope_code, wkb_offset, gtype, coords,
    wkt and geojson to layer rows.

    status is the first failing check: 'null_blob', 'short' (under 8
    bytes), 'bad_magic' (not 'GP'), 'empty' (flag bit 4), else 'ok'. An 'ok'
    blob whose geometry is cut short has no geometry.
    """
    geom = F.col("geom")
    hexed = B.with_hex(rows, "geom", "_gp")
    b = B.Blob.of("_gp")
    flags = b.u8(3)
    status = (
        F.when(geom.isNull(), F.lit("null_blob"))
        .when(F.octet_length(geom) < 8, F.lit("short"))
        .when(b.h.substr(1, 4) != F.lit("4750"), F.lit("bad_magic"))
        .when(flags.bitwiseAND(F.lit(16)) != 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    envelope = F.shiftright(flags, 1).bitwiseAND(F.lit(7))
    env_bytes = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in ENVELOPE_BYTES.items() for x in (F.lit(k), F.lit(v))]), envelope),
        F.lit(0),
    )
    past_magic = F.col("status").isin("empty", "ok")
    ok = F.col("status") == "ok"
    out = hexed.withColumn("status", status).select(
        "*",
        F.when(past_magic, F.when(flags.bitwiseAND(F.lit(1)) == 1, F.lit("little")).otherwise(F.lit("big"))).alias(
            "byte_order"
        ),
        F.when(past_magic, envelope).cast("int").alias("envelope_code"),
        F.when(ok, F.lit(8) + env_bytes).cast("int").alias("wkb_offset"),
    )
    out = decode_wkb(out, b, F.when(ok, F.col("wkb_offset")))
    out = out.select(
        "*",
        F.when(ok & F.col("_wkb_coords").isNotNull(), F.col("_wkb_type")).alias("gtype"),
        F.when(ok, F.col("_wkb_coords")).alias("coords"),
    ).drop("_wkb_type", "_wkb_coords", "_gp_h", "_gp_r", "_gp_n")
    return out.select(
        "*",
        G.coords_wkt(F.col("gtype"), F.col("coords")).alias("wkt"),
        G.coords_geojson(F.col("gtype"), F.col("coords")).alias("geojson"),
    )


def decode_all_types(rows: DataFrame) -> DataFrame:
    """Adds status, geojson and wkt to layer rows, for geometries of all seven types.

    Collections may nest to any depth, which column expressions cannot
    follow, so the WKB is read by an Arrow-batched function. Statuses are
    those of decode_blobs.
    """
    geom = F.col("geom")
    flags = F.conv(F.hex(F.substring(geom, 4, 1)), 16, 10).cast("int")
    status = (
        F.when(geom.isNull(), F.lit("null_blob"))
        .when(F.octet_length(geom) < 8, F.lit("short"))
        .when(F.hex(F.substring(geom, 1, 2)) != F.lit("4750"), F.lit("bad_magic"))
        .when(flags.bitwiseAND(F.lit(16)) != 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    envelopes = F.create_map(*[F.lit(x) for pair in ENVELOPE_BYTES.items() for x in pair])
    offset = F.lit(8) + F.coalesce(F.element_at(envelopes, F.shiftright(flags, 1).bitwiseAND(F.lit(7))), F.lit(0))
    out = rows.withColumn("status", status).withColumn("_wkb", F.when(F.col("status") == "ok", F.substring(geom, offset + 1, F.octet_length(geom))))
    out = out.withColumn("geojson", wkb_geojson("_wkb")).drop("_wkb")
    return out.withColumn("wkt", G.geojson_wkt(F.parse_json("geojson")))


def attribute_columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in KEY_COLUMNS]


def _text(c: Column, dtype: str) -> Column:
    if dtype in ("double", "float"):
        return coord_text(c)
    return c.cast("string")


def features(rows: DataFrame) -> DataFrame:
    """Decodable rows as features: source, layer, fid, geometry (WKT),
    geojson, props (other columns, lower-cased names, values as text, nulls
    kept)."""
    attrs = attribute_columns(rows)
    dtypes = dict(rows.dtypes)
    props = F.create_map(*[x for a in attrs for x in (F.lit(a.lower()), _text(F.col(a), dtypes[a]))])
    d = decode_blobs(rows).filter(F.col("status") == "ok")
    return d.select("source", "layer", "fid", F.col("wkt").alias("geometry"), "geojson", props.alias("props"))


def attribute_bag(rows: DataFrame) -> DataFrame:
    """Layer rows with their attribute columns gathered as typed values in one column, `bag`."""
    null = F.parse_json(F.lit("null"))
    values = [x for a in attribute_columns(rows) for x in (F.lit(a), F.coalesce(F.col(a).cast("variant"), null))]
    return rows.select(*KEY_COLUMNS, (F.create_map(*values) if values else F.create_map().cast("map<string,variant>")).alias("bag"))


def reader_frame(rows: DataFrame, files: DataFrame, decode: Callable[[DataFrame], DataFrame] = decode_blobs) -> DataFrame:
    """Decodable rows (source, layer, fid, geom, bag) of the listed files in
    the common reader frame, the fid as one more value of the bag."""
    f = files.select(F.col("path").alias("source"), "modified_at")
    d = decode(rows.join(f, "source")).filter(F.col("status") == "ok")
    others = F.map_filter("bag", lambda k, _: k != "fid")
    return d.select(
        "source",
        "modified_at",
        F.lit("gpkg").alias("driver"),
        "layer",
        F.col("fid").cast("string").alias("item"),
        "wkt",
        "geojson",
        F.map_concat(F.create_map(F.lit("fid"), F.col("fid").cast("variant")), others).alias("bag"),
    )
