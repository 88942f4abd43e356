"""landfall: geospatial file ingestion on Spark.

Landing folders full of GeoJSON, GPX, OpenStreetMap, GeoPackage and
Shapefile files become feature tables: one row per feature with a WKT or
GeoJSON geometry, chosen properties as typed columns, the remaining
properties as a bag, and lineage columns naming the file each row came from.
Everything runs as DataFrame jobs, so the work spreads over a cluster.
"""

__version__ = "0.1.0"
