"""Shapefile reader: component files -> one row per live record.

Input is a frame of component files `(path, modified_at, content)`. Files
sharing a stem (the path without its last suffix) form one Shapefile: the
`.shp` holds shapes, the `.shx` their offsets, the `.dbf` the attribute
records and the `.cpg` the text encoding. A Shapefile without its `.dbf`
is rejected ('missing_dbf').

The work is split so no row holds more than one file: the `.shp` (with its
`.shx`) is cut into one row per shape, the `.dbf` into one row per record,
and the two sides are joined on (stem, record number). Binary fields are
read from hex text (`landfall.functions.binary`); polygons are assembled with
higher-order functions: clockwise rings are outer rings, each
counter-clockwise ring is a hole of the smallest outer ring containing its first
vertex (a hole no outer ring contains becomes an outer ring of its own), and
vertex order is kept as stored. Points, point sets and lines are read too, all
from x and y only. Coordinates pass through unprojected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions import binary as B
from landfall.functions import geometry as G
from landfall.functions.memo import expression_cache
from landfall.functions.paths import stem, suffix

# Encodings a .cpg may name that Spark decodes. Windows code pages are read
# besides these (see `_decode`); anything else reads as UTF-8.
CODE_PAGES = {
    "UTF-8": "UTF-8",
    "UTF8": "UTF-8",
    "65001": "UTF-8",
    "ISO-8859-1": "ISO-8859-1",
    "ISO8859-1": "ISO-8859-1",
    "8859-1": "ISO-8859-1",
    "LATIN1": "ISO-8859-1",
    "US-ASCII": "US-ASCII",
    "ASCII": "US-ASCII",
    "UTF-16": "UTF-16",
    "UTF-16LE": "UTF-16LE",
    "UTF-16BE": "UTF-16BE",
}

# Bytes 128 to 255 as ISO-8859-1 text, and what they mean in each Windows code page.
HIGH_BYTES = [bytes([i]) for i in range(128, 256)]
LATIN_LETTERS = b"".join(HIGH_BYTES).decode("latin-1")
WINDOWS_LETTERS = {
    str(page): "".join(b.decode(f"cp{page}", "ignore") or b.decode("latin-1") for b in HIGH_BYTES) for page in range(1250, 1259)
}

# Shape types: plain, with Z and with M.
POINT_TYPES = (1, 11, 21)
LINE_TYPES = (3, 13, 23)
POLYGON_TYPES = (5, 15, 25)
MULTIPOINT_TYPES = (8, 18, 28)


def components(files: DataFrame) -> DataFrame:
    """Component files with their stem and kind ('shp', 'shx', 'dbf', ...)."""
    return files.select(
        "path",
        "modified_at",
        "content",
        stem(F.col("path")).alias("stem"),
        F.regexp_replace(suffix(F.col("path")), r"^\.", "").alias("kind"),
    )


def _of_kind(comps: DataFrame, kind: str, *cols: str) -> DataFrame:
    renamed = [F.col(c).alias(f"{kind}_{c}") for c in cols]
    return comps.filter(F.col("kind") == kind).select("stem", *renamed)


def sidecars(files: DataFrame) -> DataFrame:
    """One row per stem that has a .shp: which components exist and their
    times: stem, shp_path, shp_mtime, newest_mtime, has_shx, has_dbf,
    has_prj, has_cpg."""
    comps = components(files)
    agg = comps.groupBy("stem").agg(
        F.max(F.when(F.col("kind") == "shp", F.col("path"))).alias("shp_path"),
        F.max(F.when(F.col("kind") == "shp", F.col("modified_at"))).alias("shp_mtime"),
        F.max("modified_at").alias("newest_mtime"),
        *[F.max(F.col("kind") == k).alias(f"has_{k}") for k in ("shx", "dbf", "prj", "cpg")],
    )
    return agg.filter(F.col("shp_path").isNotNull())


def rejected(files: DataFrame) -> DataFrame:
    """Shapefiles without a .dbf: path (the .shp), format, reason."""
    return sidecars(files).filter(~F.col("has_dbf")).select(
        F.col("shp_path").alias("path"), F.lit("shapefile").alias("format"), F.lit("missing_dbf").alias("reason")
    )


# ---------------------------------------------------------------- shapes


def _record_offsets_from_shx(shx_h: Column, shx_n: Column) -> Column:
    """Byte offsets and content lengths of every record, from the .shx."""
    n = F.floor((shx_n - 100) / 8).cast("bigint")
    b = B.Blob(shx_h, F.lit(""), shx_n)
    return F.transform(
        B.seq(n),
        lambda i: F.struct(
            (b.u32(i * 8 + 100, False) * 2).alias("at"), (b.u32(i * 8 + 104, False) * 2).alias("len")
        ),
    )


def _record_offsets_by_walking(shp: B.Blob) -> Column:
    """Record offsets found by walking the .shp when there is no .shx."""
    bound = F.floor(F.greatest(shp.n - 100, F.lit(0)) / 12).cast("bigint")
    state = F.struct(F.lit(100).cast("bigint").alias("at"), F.array().cast("array<struct<at:bigint,len:bigint>>").alias("recs"))

    def step(acc: Column, _i: Column) -> Column:
        more = acc["at"] + 8 <= shp.n
        return B.let(
            F.when(more, shp.u32(acc["at"] + 4, False) * 2),
            lambda ln: F.when(
                more,
                F.struct(
                    (acc["at"] + 8 + ln).alias("at"),
                    F.concat(acc["recs"], F.array(F.struct(acc["at"].alias("at"), ln.alias("len")))).alias("recs"),
                ),
            ).otherwise(acc),
        )

    return F.aggregate(B.seq(bound), state, step)["recs"]


def shape_records(files: DataFrame) -> DataFrame:
    """One row per .shp record: stem, shp_path, shp_mtime, record (1-based),
    content (the record's content bytes, without its 8-byte header)."""
    comps = components(files)
    shp = _of_kind(comps, "shp", "path", "modified_at", "content")
    shx = _of_kind(comps, "shx", "content")
    both = shp.join(shx, "stem", "left")
    both = B.with_hex(both, "shp_content", "_s")
    both = B.with_hex(both, "shx_content", "_x")
    shp_blob = B.Blob.of("_s")
    offsets = F.when(
        F.col("shx_content").isNotNull(), _record_offsets_from_shx(F.col("_x_h"), F.col("_x_n"))
    ).otherwise(_record_offsets_by_walking(shp_blob))
    recs = F.transform(
        offsets, lambda o: F.col("shp_content").substr((o["at"] + 9).cast("int"), o["len"].cast("int"))
    )
    return both.select(
        "stem",
        "shp_path",
        F.col("shp_modified_at").alias("shp_mtime"),
        F.posexplode(recs).alias("idx", "content"),
    ).select("stem", "shp_path", "shp_mtime", (F.col("idx") + 1).cast("int").alias("record"), "content")


def _ring_area2(r: Column) -> Column:
    """Twice the signed area of a ring (shoelace); negative when clockwise."""
    n = F.size(r)
    return F.aggregate(
        B.seq(n - 1),
        F.lit(0.0),
        lambda acc, i: acc + r[i][0] * r[i + 1][1] - r[i + 1][0] * r[i][1],
    )


def _inside(p: Column, ring: Column) -> Column:
    """Ray-casting test: is point p strictly inside the ring?"""
    px, py = p[0], p[1]

    def crosses(i: Column) -> Column:
        a, b = ring[i], ring[i + 1]
        return ((a[1] > py) != (b[1] > py)) & (px < (b[0] - a[0]) * (py - a[1]) / (b[1] - a[1]) + a[0])

    return F.aggregate(B.seq(F.size(ring) - 1), F.lit(False), lambda acc, i: acc != crosses(i))


@expression_cache
def _polygon_coords(rings: Column) -> Column:
    """Group rings into polygons (see module docstring).

    Each intermediate array is bound once with `let`, so the plan holds one
    copy of every step however often later steps read it.
    """
    tagged = F.transform(rings, lambda r, i: F.struct(i.alias("i"), r.alias("r"), _ring_area2(r).alias("area2")))

    def split(t: Column) -> Column:
        return F.struct(
            F.filter(t, lambda x: x["area2"] < 0).alias("outers"), F.filter(t, lambda x: ~(x["area2"] < 0)).alias("holes")
        )

    def assign(oh: Column) -> Column:
        owned = F.transform(
            oh["holes"],
            lambda h: F.struct(
                h["i"].alias("i"),
                h["r"].alias("r"),
                # The smallest ring around the hole: an island's hole is not the mainland's.
                F.array_min(
                    F.transform(
                        F.filter(oh["outers"], lambda o: _inside(h["r"][0], o["r"])),
                        lambda o: F.struct((-o["area2"]).alias("area2"), o["i"].alias("i")),
                    )
                )["i"].alias("owner"),
            ),
        )
        return B.let(owned, lambda ow: _assemble(oh["outers"], ow))

    return B.let(B.let(tagged, split), assign)


def _assemble(outers: Column, owned: Column) -> Column:
    orphans = F.transform(F.filter(owned, lambda h: h["owner"].isNull()), lambda h: F.struct(h["i"].alias("i"), h["r"].alias("r")))
    shells = F.array_sort(F.concat(F.transform(outers, lambda o: F.struct(o["i"].alias("i"), o["r"].alias("r"))), orphans))
    return F.transform(
        shells,
        lambda sh: F.concat(
            F.array(sh["r"]), F.transform(F.filter(owned, lambda h: h["owner"] == sh["i"]), lambda h: h["r"])
        ),
    )


def shapes(records: DataFrame) -> DataFrame:
    """Decode shape records: adds gtype and coords (normalised, x/y in stored
    units), both null for a null shape, an unknown shape type and a record
    shorter than its own counts say.

    A line of one part is a LineString, of several a MultiLineString; a
    polygon with one outer ring is a Polygon, with several a MultiPolygon.
    """
    d = B.with_hex(records, "content", "_c")
    b = B.Blob.of("_c")
    kind = F.col("_type")
    d = d.withColumn("_type", b.i32(0, True))
    # Parts and points of lines and polygons; a point set has its number of points first.
    d = d.select("*", b.i32(36, True).cast("bigint").alias("_first"), b.i32(40, True).cast("bigint").alias("_second"))
    first, second = F.col("_first"), F.col("_second")
    parted = kind.isin(*LINE_TYPES, *POLYGON_TYPES) & (first > 0) & (second >= 0) & (first * 4 + second * 16 + 44 <= b.n)
    d = d.withColumn("_np", F.when(parted, first)).withColumn("_nv", F.when(parted, second))
    d = d.withColumn("_starts", F.transform(B.seq(F.col("_np")), lambda k: b.i32(k * 4 + 44, True).cast("bigint")))
    d = d.withColumn("_rings", F.when(F.col("_np").isNotNull(), _record_rings(b)))

    def vertex(at: Column) -> Column:
        return F.array(F.array(F.array(b.f64(at, True), b.f64(at + 8, True))))

    rings = F.col("_rings")
    coords = (
        F.when(kind.isin(*POLYGON_TYPES) & rings.isNotNull(), _polygon_coords(rings))
        .when(kind.isin(*LINE_TYPES), F.transform(rings, lambda r: F.array(r)))
        .when(kind.isin(*POINT_TYPES) & (b.n >= 20), F.array(vertex(F.lit(4))))
        .when(kind.isin(*MULTIPOINT_TYPES) & (first >= 0) & (first * 16 + 40 <= b.n), F.transform(B.seq(first), lambda j: vertex(j * 16 + 40)))
    )
    d = d.withColumn("coords", coords)
    several = F.size("coords") > 1
    gtype = F.when(
        F.col("coords").isNotNull(),
        F.when(kind.isin(*POLYGON_TYPES), F.when(several, F.lit("MultiPolygon")).otherwise(F.lit("Polygon")))
        .when(kind.isin(*LINE_TYPES), F.when(several, F.lit("MultiLineString")).otherwise(F.lit("LineString")))
        .when(kind.isin(*POINT_TYPES), F.lit("Point"))
        .otherwise(F.lit("MultiPoint")),
    )
    out = d.withColumn("gtype", gtype)
    return out.drop("_c_h", "_c_r", "_c_n", "_type", "_first", "_second", "_np", "_nv", "_starts", "_rings")


@expression_cache
def _record_rings(b: B.Blob) -> Column:
    """Rings or lines of a record whose part count, point count and part
    starts are in `_np`, `_nv` and `_starts`; built once per context."""
    np_, nv = F.col("_np"), F.col("_nv")
    pts_at = F.lit(44) + np_ * 4

    def ring(k: Column) -> Column:
        lo = F.col("_starts")[k]
        hi = F.when(k + 1 < np_, F.col("_starts")[k + 1]).otherwise(nv)
        return F.transform(
            B.seq(hi - lo),
            lambda j: F.array(b.f64(pts_at + (lo + j) * 16, True), b.f64(pts_at + (lo + j) * 16 + 8, True)),
        )

    return F.transform(B.seq(np_), ring)


# ---------------------------------------------------------------- attributes


def _decode(raw: Column, charset: Column) -> Column:
    out = F.make_valid_utf8(raw.cast("string"))
    for name in sorted(set(CODE_PAGES.values()) - {"UTF-8"}):
        out = F.when(charset == name, F.decode(raw, name)).otherwise(out)
    letters = F.element_at(F.create_map(*[F.lit(x) for page in WINDOWS_LETTERS.items() for x in page]), charset)
    windows = F.call_function("translate", F.decode(raw, "ISO-8859-1"), F.lit(LATIN_LETTERS), letters)
    return F.when(charset.isin(*WINDOWS_LETTERS), windows).otherwise(out)


def dbf_records(files: DataFrame) -> DataFrame:
    """One row per .dbf record: stem, record (1-based), deleted, n_dbf_records
    (header count) and bag (map of lower-cased field name to typed VARIANT:
    C text without trailing spaces, N/F numbers (bigint without decimals),
    L booleans, D dates; blanks are JSON null)."""
    comps = components(files)
    dbf = _of_kind(comps, "dbf", "content")
    cpg = _of_kind(comps, "cpg", "content")
    d = dbf.join(cpg, "stem", "left")
    cp = F.upper(F.trim(F.make_valid_utf8(F.col("cpg_content").cast("string"))))
    charset = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in CODE_PAGES.items() for x in (F.lit(k), F.lit(v))]), cp),
        F.nullif(F.regexp_extract(cp, r"^(?:ANSI |CP|WINDOWS-)?(125[0-8])$", 1), F.lit("")),
        F.lit("UTF-8"),
    )
    d = B.with_hex(d.withColumn("_cs", charset), "dbf_content", "_d")
    b = B.Blob.of("_d")
    d = d.select(
        "*",
        b.u32(4, True).alias("n_dbf_records"),
        b.u16(8, True).cast("bigint").alias("_hlen"),
        b.u16(10, True).cast("bigint").alias("_rlen"),
    )
    nfields = F.floor((F.col("_hlen") - 33) / 32).cast("bigint")
    fields = F.transform(
        B.seq(B.bounded(nfields, b.n - 32, F.lit(32))),
        lambda k: F.struct(
            F.lower(F.regexp_replace(b.text(k * 32 + 32, 11, "ISO-8859-1"), "\u0000.*$", "")).alias("name"),
            b.text(k * 32 + 43, 1, "ISO-8859-1").alias("type"),
            b.u8(k * 32 + 48).cast("bigint").alias("len"),
            b.u8(k * 32 + 49).alias("dec"),
        ),
    )
    d = d.withColumn("_f0", fields)
    with_offsets = F.transform(
        F.col("_f0"),
        lambda f, k: f.withField(
            "at", F.aggregate(F.slice(F.col("_f0"), 1, k), F.lit(1).cast("bigint"), lambda acc, x: acc + x["len"])
        ),
    )
    d = d.withColumn("_fields", with_offsets)
    nrec = B.bounded(F.col("n_dbf_records"), b.n - F.col("_hlen"), F.greatest(F.col("_rlen"), F.lit(1)))
    recs = F.transform(
        B.seq(nrec),
        lambda i: F.col("dbf_content").substr((F.col("_hlen") + i * F.col("_rlen") + 1).cast("int"), F.col("_rlen").cast("int")),
    )
    ex = d.select("stem", "n_dbf_records", "_cs", "_fields", F.posexplode(recs).alias("idx", "rec"))

    def value(f: Column) -> Column:
        raw = F.col("rec").substr(f["at"].cast("int") + 1, f["len"].cast("int"))
        txt = _decode(raw, F.col("_cs"))
        t = F.trim(txt)
        null = F.parse_json(F.lit("null"))
        blank = (t == "") | t.rlike(r"^\*+$")
        num = F.when(
            f["dec"] == 0, F.coalesce(t.try_cast("bigint").cast("variant"), t.try_cast("double").cast("variant"))
        ).otherwise(t.try_cast("double").cast("variant"))
        logical = F.when(F.upper(t).isin("T", "Y"), F.lit(True)).when(F.upper(t).isin("F", "N"), F.lit(False))
        date = F.try_to_date(t, "yyyyMMdd")
        typed = (
            F.when(f["type"] == "C", F.regexp_replace(txt, r"[ \u0000]+$", "").cast("variant"))
            .when(f["type"].isin("N", "F"), F.when(blank, null).otherwise(F.coalesce(num, null)))
            .when(f["type"] == "L", F.coalesce(logical.cast("variant"), null))
            .when(f["type"] == "D", F.when(blank, null).otherwise(F.coalesce(date.cast("variant"), null)))
            .otherwise(txt.cast("variant"))
        )
        return typed

    bag = F.map_from_arrays(F.transform(F.col("_fields"), lambda f: f["name"]), F.transform(F.col("_fields"), value))
    return ex.select(
        "stem",
        (F.col("idx") + 1).cast("int").alias("record"),
        (F.hex(F.col("rec").substr(1, 1)) == F.lit("2A")).alias("deleted"),
        "n_dbf_records",
        bag.alias("bag"),
    )


# ---------------------------------------------------------------- features


def records(files: DataFrame) -> DataFrame:
    """Live records of every Shapefile that has a .dbf: source (.shp path),
    modified_at (.shp mtime), record, gtype, coords, wkt, geojson, bag."""
    attrs = dbf_records(files).filter(~F.col("deleted"))
    shp = shapes(shape_records(files))
    paths = components(files).filter(F.col("kind") == "shp").select(
        "stem", F.col("path").alias("source"), F.col("modified_at")
    )
    joined = attrs.join(paths, "stem").join(shp.select("stem", "record", "gtype", "coords"), ["stem", "record"], "left")
    return joined.select(
        "source",
        "modified_at",
        "record",
        "gtype",
        "coords",
        G.coords_wkt(F.col("gtype"), F.col("coords")).alias("wkt"),
        G.coords_geojson(F.col("gtype"), F.col("coords")).alias("geojson"),
        "bag",
    )


def reader_frame(files: DataFrame) -> DataFrame:
    """Live records in the common reader frame."""
    r = records(files)
    return r.select(
        "source",
        "modified_at",
        F.lit("shapefile").alias("driver"),
        F.lit(None).cast("string").alias("layer"),
        F.col("record").cast("string").alias("item"),
        "wkt",
        "geojson",
        "bag",
    )
