"""Readers: file listings, GeoJSON, GPX, OSM, GeoPackage and Shapefile."""
