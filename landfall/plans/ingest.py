"""Route files to readers and collect their rows.

`read_files` takes a frame of files `(path, modified_at, suffix)` (manifest
rows, possibly cut down to changed files), routes each file by its
lower-cased suffix to its reader and returns each reader's rows in the
common reader frame (`landfall.operators.shaping`) together with the files
the readers rejected. Content tables are joined to the file list on the
path, so only selected files are parsed; Spark's adaptive execution turns
those joins into broadcasts when the file list proves small at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.plans.landing import Landing
from landfall.sources import geojson, geopackage, gpx, osm, shapefile
from landfall.spec import READERS


@dataclass
class Ingested:
    """Reader frames per reader name, and rejected files."""

    frames: dict[str, DataFrame]
    rejected: DataFrame

    def persist(self) -> Ingested:
        """Keep the parsed rows for reuse by several tables (memory, then
        local disk; lost partitions are recomputed from the plan)."""
        from pyspark import StorageLevel

        return Ingested(
            {k: f.persist(StorageLevel.MEMORY_AND_DISK) for k, f in self.frames.items()},
            self.rejected.persist(StorageLevel.MEMORY_AND_DISK),
        )

    def unpersist(self) -> None:
        for f in self.frames.values():
            f.unpersist()
        self.rejected.unpersist()

    def restrict(self, files: DataFrame, readers: set[str]) -> Ingested:
        """The rows of the given files only (a semi-join on the source path)."""
        paths = files.select(F.col("path").alias("source")).distinct()
        frames = {k: f.join(paths, "source", "left_semi") for k, f in self.frames.items() if k in readers}
        return Ingested(frames, self.rejected.join(files.select("path").distinct(), "path", "left_semi"))


def _suffixes(reader: str) -> list[str]:
    return [s for s, r in READERS.items() if r == reader]


def _files_for(files: DataFrame, reader: str) -> DataFrame:
    return files.filter(F.col("suffix").isin(*_suffixes(reader))).select("path", "modified_at").distinct()


def geojson_docs(land: Landing, files: DataFrame) -> DataFrame:
    """Parsed GeoJSON documents of the listed files (listing mtime kept)."""
    f = _files_for(files, "geojson")
    docs = land.table("geojson_docs").select("path", "body").join(f, "path")
    return geojson.parse_documents(docs)


def gpx_docs(land: Landing, files: DataFrame) -> DataFrame:
    f = _files_for(files, "gpx")
    docs = land.table("gpx_docs").select("path", "body").join(f, "path")
    return gpx.parse_documents(docs)


def osm_elements(land: Landing, files: DataFrame | None = None) -> DataFrame:
    """Element rows (nodes, assembled ways, relations) of the listed files,
    or of all files when none are given. Ways only see nodes of their own
    source, so cutting every table to the listed sources first is exact."""
    nodes, ways, rels = land.table("osm_nodes"), land.table("osm_ways"), land.table("osm_relations")
    if files is not None:
        src = _files_for(files, "osm").select(F.col("path").alias("source"))
        nodes, ways, rels = (t.join(src, "source", "left_semi") for t in (nodes, ways, rels))
    return osm.elements(nodes, ways, rels)


def shapefile_components(land: Landing, files: DataFrame) -> DataFrame:
    """Component files of the listed .shp files (all sidecars of their stems)."""
    from landfall.functions.paths import stem

    shp = _files_for(files, "shapefile").select(stem(F.col("path")).alias("_stem"))
    comps = land.table("shp_files")
    return comps.join(shp, stem(comps["path"]) == shp["_stem"], "left_semi")


def readers_present(files: DataFrame) -> set[str]:
    """Readers the files need: a distinct over the suffix column, at most
    one row per routable suffix, so only those content tables are scanned."""
    suffixes = [r["suffix"] for r in files.select("suffix").distinct().collect() if r["suffix"] in READERS]
    return {READERS[s] for s in suffixes}


def readers_per_spec(files: DataFrame) -> dict[int, set[str]]:
    """Readers each spec's files need (one row per spec and suffix)."""
    out: dict[int, set[str]] = {}
    for r in files.select("spec", "suffix").distinct().collect():
        if r["suffix"] in READERS:
            out.setdefault(r["spec"], set()).add(READERS[r["suffix"]])
    return out


def read_files(land: Landing, files: DataFrame, readers: set[str] | None = None) -> Ingested:
    """Route each file by suffix to its reader (see module docstring)."""
    return read_opened(land.opened(files), files, readers)


def read_opened(land: Landing, files: DataFrame, readers: set[str] | None = None) -> Ingested:
    """read_files for a landing zone that already has the files' contents at hand."""
    readers = readers_present(files) if readers is None else readers
    frames: dict[str, DataFrame] = {}
    rejected = [land.undecoded()]
    if "geojson" in readers:
        _geojson(land, files, frames, rejected)
    if "gpx" in readers:
        _gpx(land, files, frames, rejected)
    if "osm" in readers:
        frames["osm"] = osm.reader_frame(osm_elements(land, files), _files_for(files, "osm"))
    if "gpkg" in readers:
        frames["gpkg"] = geopackage.reader_frame(land.layer_rows(), _files_for(files, "gpkg"), land.decode_geometries)
    if "shapefile" in readers:
        _shapefile(land, files, frames, rejected)
    rej = rejected[0]
    for r in rejected[1:]:
        rej = rej.unionByName(r)
    return Ingested(frames, rej)


def _geojson(land: Landing, files: DataFrame, frames: dict, rejected: list) -> None:
    gj = geojson_docs(land, files)
    frames["geojson"] = geojson_frame(gj)
    rejected.append(geojson.rejected_documents(gj))


def geojson_frame(parsed: DataFrame) -> DataFrame:
    """Accepted GeoJSON features of parsed documents in the reader frame."""
    return geojson.features(parsed).select(
        "source",
        "modified_at",
        F.lit("geojson").alias("driver"),
        F.lit(None).cast("string").alias("layer"),
        F.col("ordinal").cast("string").alias("item"),
        "ordinal",
        "feature_id",
        geojson.geometry_wkt(F.col("geom")).alias("wkt"),
        geojson.geometry_json(F.col("geom")).alias("geojson"),
        F.col("props").alias("bag"),
    )


def _gpx(land: Landing, files: DataFrame, frames: dict, rejected: list) -> None:
    gp = gpx_docs(land, files)
    frames["gpx"] = gpx.reader_frame(gp)
    rejected.append(gpx.rejected_documents(gp))


def _shapefile(land: Landing, files: DataFrame, frames: dict, rejected: list) -> None:
    comps = shapefile_components(land, files)
    shp_listed = _files_for(files, "shapefile")
    shp = shapefile.reader_frame(comps).drop("modified_at").join(
        shp_listed.select(F.col("path").alias("source"), "modified_at"), "source"
    )
    frames["shapefile"] = shp
    rejected.append(shapefile.rejected(comps))
