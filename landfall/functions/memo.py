"""Reuse built column expressions within a Spark context.

The geometry and decoding expressions are large trees; building one from
Python costs a py4j call per node, seconds for the biggest. They depend
only on their arguments, so builders decorated with `expression_cache`
keep the built Column per (Spark context, arguments). Column arguments are
keyed by their expression text.
"""

from __future__ import annotations

import dataclasses
import functools

from pyspark import SparkContext
from pyspark.sql import Column

_BUILT: dict = {}


def _key(v):
    if isinstance(v, Column):
        return ("col", v._jc.toString())
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    if dataclasses.is_dataclass(v):
        return (type(v).__name__, tuple(_key(getattr(v, f.name)) for f in dataclasses.fields(v)))
    return v


def expression_cache(fn):
    @functools.wraps(fn)
    def build(*args, **kwargs):
        sc = SparkContext._active_spark_context
        key = (id(sc), fn.__module__, fn.__qualname__, _key(args), _key(tuple(sorted(kwargs.items()))))
        hit = _BUILT.get(key)
        if hit is None:
            hit = _BUILT[key] = fn(*args, **kwargs)
        return hit

    return build
