"""Full refresh: load a table anew and put the load in force in one step.

Every load writes its rows and its bookmarks into a folder of its own. What is
in force is named by one small record, written last: readers and later syncs
follow the newest complete record and nothing else. A load that stops before
its record leaves the version before it in force, rows and bookmarks alike;
what it wrote is never read. Folders that no record in force names are listed
by `retired`, for whoever looks after the storage to remove.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall import storage
from landfall.plans.jobs import PLACES_COLUMNS, empty_bookmarks
from landfall.plans.landing import PLACES_SCHEMA, Landing, requires_table
from landfall.plans.state import advance, routable_files
from landfall.plans.sync import sync_table
from landfall.session import run_folder


@dataclass(frozen=True)
class Load:
    """What a load wrote: its folder holds `rows` and `bookmarks`."""

    folder: str


class VersionedTable:
    """A table whose versions are put in force one at a time (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str, records: str = "records"):
        self.spark, self.root = spark, root.rstrip("/")
        self.records = f"{self.root}/{records}"

    def _in_force(self) -> dict:
        """The newest complete record; version 0 before any load."""
        for name in sorted(storage.list_children(self.spark, self.records, False), reverse=True):
            try:
                return json.loads(storage.read_text(self.spark, f"{self.records}/{name}"))
            except ValueError:
                continue  # its writer stopped
        return {"version": 0, "load": None}

    @property
    def version(self) -> int:
        return self._in_force()["version"]

    def rows(self) -> DataFrame | None:
        load = self._in_force()["load"]
        return load and self.spark.read.parquet(f"{self.root}/{load}/rows")

    def bookmarks(self) -> DataFrame:
        load = self._in_force()["load"]
        return self.spark.read.parquet(f"{self.root}/{load}/bookmarks") if load else empty_bookmarks(self.spark)

    def new_load(self) -> Load:
        return Load(f"load-{uuid.uuid4().hex[:12]}")

    def activate(self, load: Load) -> int:
        """Put a finished load in force, rows and bookmarks together."""
        version = self.version + 1
        taken = len(storage.list_children(self.spark, self.records, False))
        storage.write_text(self.spark, f"{self.records}/{taken:09d}", json.dumps({"version": version, "load": load.folder}))
        return version

    def retired(self) -> list[str]:
        """Folders of loads that are no longer, or never were, in force."""
        current = self._in_force()["load"]
        return [f"{self.root}/{n}" for n in storage.list_children(self.spark, self.root, True) if n.startswith("load-") and n != current]


def write_load(land: Landing, name: str, table: VersionedTable, load: Load, files: DataFrame | None = None) -> None:
    """Write rows and bookmarks of all matched files (or of `files`) of a table, whatever was loaded before."""
    spec = land.spec(name)
    files = routable_files(land, [spec]) if files is None else files
    folder = f"{table.root}/{load.folder}"
    run = sync_table(land, spec, folder, bookmarks=empty_bookmarks(land.spark), files=files, commit_state=False, table_path=f"{folder}/rows")
    advance(empty_bookmarks(land.spark), files, run.quarantine).write.parquet(f"{folder}/bookmarks")


def full_refresh(land: Landing, name: str, table: VersionedTable, files: DataFrame | None = None) -> DataFrame:
    """Load every matched file of a table as its next version and put that in force."""
    load = table.new_load()
    write_load(land, name, table, load, files)
    version = table.activate(load)
    return table.rows().withColumn("version", F.lit(version).cast("bigint"))


@requires_table("places", f"version bigint, {PLACES_SCHEMA}")
def full_refresh_sync(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh of 'places': every matched file reloaded as the next version."""
    table = VersionedTable(spark, run_folder(spark, "refresh-places"))
    return full_refresh(Landing(spark, root), "places", table).select("version", *PLACES_COLUMNS)


STOPS = ("writing", "written", "activated", "finished")


@requires_table("places", "stopped_at string, version bigint, n_rows bigint, n_bookmarks bigint, n_rows_after bigint")
def full_refresh_stopped(spark: SparkSession, root: str) -> DataFrame:
    """What readers of 'places' find after a full refresh stopped at each of its steps, and after the next one.

    Each case has records of its own over the same first load, of the files
    from before May 2026.
    """
    land, folder = Landing(spark, root), run_folder(spark, "refresh-stopped")
    files = routable_files(land, [land.spec("places")])
    start = VersionedTable(spark, folder).new_load()
    write_load(land, "places", VersionedTable(spark, folder), start, files.where(F.unix_micros("modified_at") < F.unix_micros(F.lit("2026-05-01T00:00:00Z").cast("timestamp"))))
    out = []
    for stop in STOPS:
        table = VersionedTable(spark, folder, f"records-{stop}")
        table.activate(start)
        load = table.new_load()
        if stop == "writing":
            # Half of the files are written, no bookmarks yet.
            half = files.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 0)
            sync_table(land, land.spec("places"), f"{folder}/{load.folder}", bookmarks=empty_bookmarks(spark), files=half, commit_state=False, table_path=f"{folder}/{load.folder}/rows")
        else:
            write_load(land, "places", table, load)
            if stop != "written":
                table.activate(load)
        found = (stop, table.version, table.rows().count(), table.bookmarks().count())
        out.append((*found, full_refresh(land, "places", table).count()))
    return spark.createDataFrame(out, "stopped_at string, version bigint, n_rows bigint, n_bookmarks bigint, n_rows_after bigint")
