"""GeoJSON features against Python's own JSON parser over a whole table."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq

from landfall.plans import scans


def _canon(v):
    """JSON value with numbers compared by value (4.0 and 4 are one number)."""
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    return v


def _expected(path):
    rows = Counter()
    t = pq.read_table(path, columns=["path", "body"]).to_pylist()
    for r in t:
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        if "features" in doc:
            feats = doc["features"] or []
        elif "geometry" in doc:
            feats = [doc]
        else:
            continue
        for i, f in enumerate(feats):
            fid = f.get("id")
            fid = None if fid is None else (fid if isinstance(fid, str) else json.dumps(fid))
            props = f.get("properties") or {}
            rows[(r["path"], i, fid, len(props), json.dumps(_canon(props), sort_keys=True))] += 1
    return rows


def test_features_match_json_parser(spark, sf001):
    got = Counter()
    for r in scans.geojson_features(spark, sf001).collect():
        props = json.loads(r["props"])
        got[(r["source"], r["ordinal"], r["feature_id"], r["n_props"], json.dumps(_canon(props), sort_keys=True))] += 1
    assert got == _expected(os.path.join(sf001, "geojson_docs.parquet"))
