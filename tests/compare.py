"""Turn Spark results into plain rows comparable with the brute-force ones."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType


def rows(df: DataFrame) -> list[dict]:
    """Collect ``df`` with timestamps as epoch micros (ntz read as UTC wall time)."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, TimestampNTZType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return [r.asDict() for r in df.select(*cols).collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def assert_same(got: list[dict], expected: list[dict], key: list[str], cols: list[str] | None = None):
    cols = cols or list(got[0].keys() if got else (expected[0].keys() if expected else []))
    g = {tuple(r[k] for k in key): r for r in got}
    e = {tuple(r[k] for k in key): r for r in expected}
    assert len(g) == len(got), "result has repeated keys"
    missing = sorted(set(e) - set(g), key=str)[:5]
    extra = sorted(set(g) - set(e), key=str)[:5]
    assert not missing and not extra, f"missing {missing} extra {extra}"
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c in cols:
            if _norm(gr.get(c)) != _norm(er.get(c)):
                bad.append((k, c, gr.get(c), er.get(c)))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
