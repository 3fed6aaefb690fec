"""Table profiles: null counts, category arity, label frequencies.

Each profile is a single aggregation over all columns at once (partial
aggregation in every task, one small shuffle), followed by an unpivot of
the one-row result.  A loop of per-column ``count()`` actions would scan
the table once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmit.functions.categories import CATEGORICAL_FEATURES, codebook_arity


def null_profile(df: DataFrame) -> DataFrame:
    """``column_name, null_count`` for every column holding at least one null.

    Empty strings and NaN are values, not nulls.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], df.columns, "column_name", "null_count")
    return long.filter(F.col("null_count") > 0).select(
        F.lower(F.col("column_name")).alias("column_name"), F.col("null_count").cast("long")
    )


def category_arity(encoded: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Distinct codes of each categorical feature by vector position, beside the codebook size.

    ``distinct_codes`` counts distinct non-null codes plus 1 when the column
    holds a null.  The distinct count is too small when a code is absent
    from the data, which is why models take arity from the codebook.
    """
    aggs = []
    for c in features:
        aggs.append(F.count_distinct(F.col(c)).alias(f"{c}__d"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"{c}__n"))
    one = encoded.agg(*aggs)
    arity = codebook_arity()
    rows = ", ".join(
        f"{i}, '{c}', `{c}__d` + coalesce(`{c}__n`, 0), {arity.get(c, 0)}" for i, c in enumerate(features)
    )
    return one.selectExpr(f"stack({len(features)}, {rows}) AS (position, feature, distinct_codes, codebook_arity)").select(
        F.col("position").cast("int"),
        "feature",
        F.col("distinct_codes").cast("long"),
        F.col("codebook_arity").cast("int"),
    )


def label_index(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Label values (as text) indexed by falling frequency with ``StringIndexer``.

    Equal counts are ordered by label text ascending.  Returns ``label, rows,
    label_index``.
    """
    text = df.select(F.col(label_col).cast("string").alias("label"))
    indexer = StringIndexer(
        inputCol="label", outputCol="label_index", stringOrderType="frequencyDesc", handleInvalid="keep"
    )
    model = indexer.fit(text)
    counts = text.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return model.transform(counts).select("label", "rows", F.col("label_index").cast("double"))
