"""Repeatable uniform numbers keyed on a row's own identity.

``rand()``, ``sample`` and ``randomSplit`` depend on how rows fall into
partitions, so a retried task or a different file layout changes the
result.  Instead each row draws ``u(seed, key)``: the first 13 hex digits of
``md5("<seed>:<key>")`` read as an integer and divided by 2^52.  The draw
depends only on the seed and the key, so samples and splits are the same
under any partitioning and survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(seed: int | str, key: Column) -> Column:
    """A double in [0, 1) determined by ``seed`` and ``key`` alone."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("double") / F.lit(2.0**52)


def keyed_uniform_sql(seed: int | str, key_sql: str) -> str:
    """The same draw as DuckDB SQL text, for checking results outside Spark."""
    return (
        f"CAST(CAST('0x' || substr(md5('{seed}:' || CAST({key_sql} AS VARCHAR)), 1, 13) AS BIGINT) AS DOUBLE)"
        " / 4503599627370496.0"
    )
