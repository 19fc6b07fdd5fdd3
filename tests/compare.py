"""Row comparison between Spark results and DuckDB results."""

import datetime as dt
import decimal
import math


def norm_value(v):
    if isinstance(v, (list, tuple)):
        return tuple(norm_value(x) for x in v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(norm_value(x) for x in v)
    return v


def norm_rows(rows):
    return sorted((tuple(norm_value(x) for x in r) for r in rows), key=repr)


def spark_rows(df):
    return norm_rows(df.collect())


def duck_rows(con, sql):
    return norm_rows(con.execute(sql).fetchall())


def diff(a, b, limit=5):
    sa, sb = set(a), set(b)
    return {"only_spark": sorted(sa - sb, key=repr)[:limit], "only_duck": sorted(sb - sa, key=repr)[:limit],
            "n_spark": len(a), "n_duck": len(b)}
