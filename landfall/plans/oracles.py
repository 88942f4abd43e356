"""DuckDB SQL for the jobs whose results SQL can state, collected from the
modules that hold each job (the constants live beside the code)."""

from landfall.plans.bookmarks import (
    BOOKMARK_DRIFT_SQL,
    BOOKMARK_PARSE_SQL,
    CHANGED_FILES_SQL,
    DUPLICATE_LISTINGS_SQL,
    STALE_BOOKMARKS_SQL,
)
from landfall.plans.osm_reports import (
    DANGLING_RELATION_MEMBERS_SQL,
    DANGLING_WAY_REFS_SQL,
    OSM_ID_COLLISIONS_SQL,
    OSM_LATEST_ELEMENTS_SQL,
    OSM_TAG_FREQUENCY_SQL,
)

ORACLE_SQL: dict[str, str] = {
    "bookmark_parse": BOOKMARK_PARSE_SQL,
    "changed_files": CHANGED_FILES_SQL,
    "bookmark_drift_report": BOOKMARK_DRIFT_SQL,
    "stale_bookmarks": STALE_BOOKMARKS_SQL,
    "duplicate_listings": DUPLICATE_LISTINGS_SQL,
    "osm_tag_frequency": OSM_TAG_FREQUENCY_SQL,
    "osm_id_collisions": OSM_ID_COLLISIONS_SQL,
    "osm_latest_elements": OSM_LATEST_ELEMENTS_SQL,
    "dangling_way_refs": DANGLING_WAY_REFS_SQL,
    "dangling_relation_members": DANGLING_RELATION_MEMBERS_SQL,
}
