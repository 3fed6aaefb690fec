"""Feature encoding and vectors for the readmission forest.

The vector has nine entries in a fixed order: the six categorical codes
(admission_type, insurance, gender, ethn, lang, status) followed by
avg_severity, avg_mortality and age.  Codes come from the training
codebook; the same codebook is saved with the model and used when scoring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from readmit.functions.categories import (
    CATEGORICAL_FEATURES, FEATURE_ORDER, NUMERIC_FEATURES, TRAINING_CODEBOOK, codebook_arity,
    training_codes, training_codes_sql,
)


def encode_categories(table: DataFrame) -> DataFrame:
    """Replace the six grouped categorical columns by their training codes (doubles)."""
    codes = training_codes()
    return table.withColumns(codes)


def feature_array(encoded: DataFrame) -> Column:
    """The nine features of an encoded row as ``array<double>`` (nulls kept)."""
    return F.array(*[F.col(c).cast("double") for c in FEATURE_ORDER])


def is_complete(features: Column) -> Column:
    """True when no entry of the feature array is null or NaN."""
    return F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x))


def feature_vectors(table: DataFrame) -> DataFrame:
    """``hadm_id, features (array of 9 doubles), label`` from modelling rows."""
    encoded = encode_categories(table)
    return encoded.select("hadm_id", feature_array(encoded).alias("features"), "label")


def vector_metadata(categorical: bool = True, extra: Sequence[str] = ()) -> dict:
    """ML attribute metadata of the feature vector; categorical codes marked nominal, ``extra`` numbers at the end."""
    arity = codebook_arity()
    attrs: dict[str, list] = {"numeric": []}
    if categorical:
        attrs["nominal"] = [
            {"idx": i, "name": c, "num_vals": arity[c]}
            for i, c in enumerate(CATEGORICAL_FEATURES)
        ]
        offset = len(CATEGORICAL_FEATURES)
        attrs["numeric"] = [{"idx": offset + j, "name": c} for j, c in enumerate([*NUMERIC_FEATURES, *extra])]
    else:
        attrs["numeric"] = [{"idx": i, "name": c} for i, c in enumerate([*FEATURE_ORDER, *extra])]
    return {"ml_attr": {"attrs": attrs, "num_attrs": len(FEATURE_ORDER) + len(extra)}}


def to_vector(df: DataFrame, array_col: str = "features", out_col: str = "features_vec",
              categorical: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Dense ML vector from the feature array, carrying nominal metadata for the forest."""
    vec = array_to_vector(F.col(array_col)).alias(out_col, metadata=vector_metadata(categorical, extra))
    return df.select("*", vec)


def encoder_stage() -> SQLTransformer:
    """A saved pipeline stage that computes the training codes from grouped category columns."""
    return SQLTransformer(statement=f"SELECT *, {training_codes_sql(TRAINING_CODEBOOK)} FROM __THIS__")


def assembler_stage(output_col: str = "features_vec") -> VectorAssembler:
    """Assembles codes and numeric features in vector order; nulls become NaN and are masked later."""
    cols = [f"{c}_code" for c in CATEGORICAL_FEATURES] + NUMERIC_FEATURES
    return VectorAssembler(inputCols=cols, outputCol=output_col, handleInvalid="keep")
