"""Table specs: which files form a table and how its rows are shaped.

A spec names a table, lists path globs, and says which properties become
columns (`expose_fields`, `primary_keys`), which are dropped
(`skip_fields`) and how geometry is written (`geometry_format`). Specs are
configuration: a handful of rows, read once on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from landfall.functions.paths import glob_stem, glob_to_regex

# Output columns every table carries; a property can never take their place.
RESERVED_COLUMNS = ("geometry", "features", "metadata")
# OSM rows carry these too.
OSM_RESERVED_COLUMNS = ("id", "type", "members")
# Names a primary key may not take, because core columns own them.
RESERVED_KEYS = ("geometry", "features", "metadata", "_sdc_last_modified", "_sdc_filename")
GEOMETRY_FORMATS = ("wkt", "geojson")
REPLICATION_KEY = "_sdc_last_modified"

# Suffixes a reader takes, and the reader that takes them.
READERS = {
    ".geojson": "geojson",
    ".json": "geojson",
    ".gpx": "gpx",
    ".osm": "osm",
    ".pbf": "osm",
    ".gpkg": "gpkg",
    ".shp": "shapefile",
}
ROUTABLE_SUFFIXES = tuple(READERS)


@dataclass(frozen=True)
class TableSpec:
    """One configured table."""

    paths: tuple[str, ...]
    table_name: str | None = None
    primary_keys: tuple[str, ...] = ()
    expose_fields: tuple[str, ...] = ()
    skip_fields: tuple[str, ...] = ()
    geometry_format: str | None = None
    position: int = 0
    regexes: tuple[str, ...] = field(default=(), compare=False)

    @property
    def name(self) -> str:
        """The table name, or the stem of the first glob when none is set."""
        if self.table_name is not None:
            return self.table_name
        return glob_stem(self.paths[0]) if self.paths else ""

    @property
    def format(self) -> str:
        """Trimmed, lower-cased geometry format; 'wkt' when unset."""
        return "wkt" if self.geometry_format is None else self.geometry_format.strip().lower()

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(k.lower() for k in self.primary_keys)

    @property
    def skip(self) -> tuple[str, ...]:
        return tuple(s.lower() for s in self.skip_fields)

    def exposed(self, osm: bool = False) -> tuple[str, ...]:
        """Exposed columns: expose_fields then primary_keys, lower-cased,
        first occurrence kept, reserved names dropped."""
        reserved = set(RESERVED_COLUMNS) | (set(OSM_RESERVED_COLUMNS) if osm else set())
        names = [n.lower() for n in (*self.expose_fields, *self.primary_keys)]
        return tuple(n for n in dict.fromkeys(names) if n not in reserved)

    def exposed_after_skip(self, osm: bool = False) -> tuple[str, ...]:
        """Exposed columns that the skip list does not remove first."""
        return tuple(n for n in self.exposed(osm) if n not in set(self.skip))

    @property
    def pattern(self) -> str:
        """One regular expression matching any of the globs."""
        return "|".join(f"(?:{glob_to_regex(p)})" for p in self.paths)

    def invalid_reason(self, all_specs: Sequence[TableSpec], n_files: int) -> str | None:
        """First failing check: duplicate_name, reserved_key, bad_format, no_files."""
        if sum(1 for s in all_specs if s.name == self.name) > 1:
            return "duplicate_name"
        if any(k in RESERVED_KEYS for k in self.keys):
            return "reserved_key"
        if self.format not in GEOMETRY_FORMATS:
            return "bad_format"
        if n_files == 0:
            return "no_files"
        return None


def specs_from_frame(df: DataFrame) -> list[TableSpec]:
    """Read a spec table (table_name, paths, primary_keys, expose_fields,
    skip_fields, geometry_format) into TableSpecs, in table order."""
    rows = df.collect()  # configuration, one row per table

    def tup(v: object) -> tuple[str, ...]:
        return tuple(x for x in (v or ()) if x is not None)

    out = []
    for i, r in enumerate(rows):
        d = r.asDict()
        out.append(
            TableSpec(
                paths=tup(d.get("paths")),
                table_name=d.get("table_name"),
                primary_keys=tup(d.get("primary_keys")),
                expose_fields=tup(d.get("expose_fields")),
                skip_fields=tup(d.get("skip_fields")),
                geometry_format=d.get("geometry_format"),
                position=i,
            )
        )
    return out


def find(specs: Sequence[TableSpec], name: str) -> TableSpec:
    """The spec of a table by name."""
    for s in specs:
        if s.name == name:
            return s
    raise KeyError(f"no table spec named {name!r}")
