"""Category folding rules and numeric codebooks.

All matching is case-sensitive and untrimmed; the first rule that matches
wins.  Rules are plain data so a team can review them and pass their own.
Every function returns a Column built from native SQL expressions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ethnicity groups: (match kind, text, group), tried in order; no match gives "other".
ETHNICITY_RULES: list[tuple[str, str, str]] = [
    ("prefix", "WHITE", "white/european"),
    ("prefix", "EUROPEAN", "white/european"),
    ("prefix", "PORTUGUESE", "white/european"),
    ("prefix", "BLACK", "black/african"),
    ("prefix", "AFRICAN", "black/african"),
    ("prefix", "HISPANIC", "hispanic/latino"),
    ("prefix", "LATINO", "hispanic/latino"),
    ("contains", "MIDDLE EASTERN", "mideastern"),
    ("prefix", "ASIAN", "asian/indian"),
    ("contains", "ASIAN - INDIAN", "asian/indian"),
]
ETHNICITY_DEFAULT = "other"

# Training codebook: exact value -> code, in code order; anything else takes
# the fallback code (one past the last listed code).
TRAINING_CODEBOOK: dict[str, list[str]] = {
    "admission_type": ["EMERGENCY", "URGENT"],
    "insurance": ["Private", "Medicare", "Medicaid", "Government", "Self Pay"],
    "gender": ["M", "F"],
    "ethn": ["white/european", "black/african", "hispanic/latino", "mideastern", "asian/indian"],
    "lang": ["english", "other"],
    "status": ["MARRIED", "DIVORCED", "SINGLE", "WIDOWED", "SEPARATED"],
}

# Order of the categorical features in the model's vector.
CATEGORICAL_FEATURES = ["admission_type", "insurance", "gender", "ethn", "lang", "status"]
NUMERIC_FEATURES = ["avg_severity", "avg_mortality", "age"]
FEATURE_ORDER = CATEGORICAL_FEATURES + NUMERIC_FEATURES


def codebook_arity(codebook: dict[str, list[str]] = TRAINING_CODEBOOK) -> dict[str, int]:
    """Number of codes of each feature, the fallback code included."""
    return {name: len(values) + 1 for name, values in codebook.items()}


def _match(col: Column, kind: str, text: str) -> Column:
    if kind == "prefix":
        return col.startswith(text)
    if kind == "contains":
        return col.contains(text)
    if kind == "equals":
        return col == text
    raise ValueError(f"unknown match kind {kind!r}")


def first_match(col: Column, rules: Sequence[tuple[str, str, object]], default: object) -> Column:
    """``CASE WHEN`` chain over ``(kind, text, value)`` rules; null input gives the default."""
    expr = None
    for kind, text, value in rules:
        cond = _match(col, kind, text)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def ethnicity_group(ethnicity: Column) -> Column:
    """Fold a raw ethnicity into one of six groups."""
    return first_match(ethnicity, ETHNICITY_RULES, ETHNICITY_DEFAULT)


def language_group(admission_type: Column, language: Column) -> Column:
    """Newborn stays override the language; ENGL is english, '' unknown, the rest other."""
    return (
        F.when(admission_type == "NEWBORN", F.lit("newborn"))
        .when(language == "ENGL", F.lit("english"))
        .when(language == "", F.lit("unknown"))
        .otherwise(F.lit("other"))
    )


def marital_group(marital_status: Column) -> Column:
    """Fold rare and missing marital statuses; other values pass through unchanged.

    A null status first becomes 'UNKNOWN', so it lands in MARITAL-UNKNOWN.
    """
    status = F.coalesce(marital_status, F.lit("UNKNOWN"))
    return (
        F.when(status == "NEWBORN", F.lit("MARITAL-NEWBORN"))
        .when(status.isin("", "LIFE PARTNER"), F.lit("MARITAL-OTHER"))
        .when(status.startswith("UNKNOWN"), F.lit("MARITAL-UNKNOWN"))
        .otherwise(status)
    )


def encode(col: Column, values: Sequence[str]) -> Column:
    """Exact-match code: position in ``values``, else ``len(values)``; a double."""
    expr = None
    for code, value in enumerate(values):
        cond = col == value
        expr = F.when(cond, F.lit(float(code))) if expr is None else expr.when(cond, F.lit(float(code)))
    return expr.otherwise(F.lit(float(len(values))))


def training_codes(codebook: dict[str, list[str]] = TRAINING_CODEBOOK) -> dict[str, Column]:
    """Columns with the training code of each grouped categorical feature."""
    return {name: encode(F.col(name), values) for name, values in codebook.items()}


# Serving codebook: codes straight from raw admission and patient values.
# Each entry is a list of (match kind, text, code) rules; the last code is the
# fallback for anything unmatched, null included.
SERVING_RULES: dict[str, tuple[str, list[tuple[str, str, float]], float]] = {
    "admission_type": ("admission_type", [
        ("equals", "NEWBORN", 0.0), ("equals", "EMERGENCY", 1.0), ("equals", "URGENT", 2.0),
    ], 3.0),
    "insurance": ("insurance", [
        ("equals", "Private", 0.0), ("equals", "Medicare", 1.0), ("equals", "Medicaid", 2.0),
        ("equals", "Government", 3.0), ("equals", "Self Pay", 4.0),
    ], 5.0),
    "gender": ("gender", [("equals", "M", 0.0), ("equals", "F", 1.0)], 2.0),
    "ethn": ("ethnicity", [
        ("prefix", "WHITE", 0.0), ("prefix", "EUROPEAN", 0.0), ("prefix", "PORTUGUESE", 0.0),
        ("prefix", "BLACK", 1.0), ("prefix", "AFRICAN", 1.0),
        ("prefix", "HISPANIC", 2.0), ("prefix", "LATINO", 2.0),
        ("contains", "MIDDLE EASTERN", 3.0),
        ("prefix", "ASIAN", 4.0), ("contains", "ASIAN - INDIAN", 4.0),
    ], 5.0),
    "status": ("marital_status", [
        ("equals", "NEWBORN", 0.0), ("equals", "", 1.0), ("equals", "LIFE PARTNER", 1.0),
        ("prefix", "UNKNOWN", 2.0), ("equals", "MARRIED", 3.0), ("equals", "DIVORCED", 4.0),
        ("equals", "SINGLE", 5.0), ("equals", "WIDOWED", 6.0), ("equals", "SEPARATED", 7.0),
    ], 8.0),
}


def serving_codes() -> dict[str, Column]:
    """Columns with the scoring service's codes, computed from raw columns.

    ``lang`` depends on two columns: a newborn stay is 0, ENGL 1, '' 2, else 3.
    """
    out = {name: first_match(F.col(src), rules, default) for name, (src, rules, default) in SERVING_RULES.items()}
    out["lang"] = (
        F.when(F.col("admission_type") == "NEWBORN", F.lit(0.0))
        .when(F.col("language") == "ENGL", F.lit(1.0))
        .when(F.col("language") == "", F.lit(2.0))
        .otherwise(F.lit(3.0))
    )
    return {name: out[name] for name in CATEGORICAL_FEATURES}


def training_codes_sql(codebook: dict[str, list[str]] = TRAINING_CODEBOOK) -> str:
    """The training codebook as a SQL select list, for a saved ``SQLTransformer`` stage."""
    parts = []
    for name, values in codebook.items():
        whens = " ".join(
            f"WHEN {name} = '{v.replace(chr(39), chr(39) * 2)}' THEN {float(i)}" for i, v in enumerate(values)
        )
        parts.append(f"CAST(CASE {whens} ELSE {float(len(values))} END AS DOUBLE) AS {name}_code")
    return ", ".join(parts)
