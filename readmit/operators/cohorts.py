"""Age-band cohorts and the histograms behind the patient comparison charts.

A patient is compared with the reference population of their age band:
``1-24`` for ages in [1, 25), ``25-49`` for [25, 50) and ``50+`` from 50.
Ages below 1 (or null) belong to no band.

Histograms keep empty bins.  The bin grids are generated from small
per-band aggregates with ``explode(sequence(...))`` and left-joined to the
counts, so no cross join is needed.  There are three bands, so each band
holds about a third of the rows; every per-band step is therefore a partial
aggregate, never a per-band sort or collect.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Age bands: (label, inclusive lower bound, exclusive upper bound or None).
AGE_BANDS = [("1-24", 1.0, 25.0), ("25-49", 25.0, 50.0), ("50+", 50.0, None)]
COMORBIDITY_BINS = 4  # unit bins [0,1) [1,2) [2,3) [3,4], the last one closed
AGE_BIN_WIDTH = 5.0
CHUNK_ROWS = 10_000


def age_band(age: Column, fallback_band: str | None = None) -> Column:
    """Band label of an age; null below the first band, or ``fallback_band`` there if given."""
    expr = None
    for label, lo, hi in AGE_BANDS:
        cond = age >= lo if hi is None else (age >= lo) & (age < hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = F.lit(fallback_band) if fallback_band else F.lit(None).cast("string")
    return expr.when(age.isNotNull() & (age < AGE_BANDS[0][1]), fallback).otherwise(F.lit(None).cast("string"))


def age_band_cohort(training_table: DataFrame) -> DataFrame:
    """The reference population: hadm_id, age_band, age, avg_severity, avg_mortality."""
    return training_table.select(
        "hadm_id", age_band(F.col("age")).alias("age_band"), "age", "avg_severity", "avg_mortality"
    ).filter(F.col("age_band").isNotNull())


def comorbidity_bin(value: Column, close_last: bool = True) -> Column:
    """Unit bin 0..3 of a mean score in [0, 4]; 4.0 falls in bin 3 unless ``close_last`` is off."""
    top = float(COMORBIDITY_BINS)
    expr = F.when((value >= 0) & (value < top), F.floor(value).cast("int"))
    if close_last:
        expr = expr.when(value == top, F.lit(COMORBIDITY_BINS - 1))
    return expr


def comorbidity_histogram(cohort: DataFrame, close_last: bool = True) -> DataFrame:
    """Rows per (age_band, metric, bin) for mean severity and mortality, empty bins included."""
    long = cohort.select(
        "age_band",
        F.explode(F.array(
            F.struct(F.lit("severity").alias("metric"), F.col("avg_severity").alias("v")),
            F.struct(F.lit("mortality").alias("metric"), F.col("avg_mortality").alias("v")),
        )).alias("m"),
    ).select("age_band", F.col("m.metric").alias("metric"), comorbidity_bin(F.col("m.v"), close_last).alias("bin"))
    counts = long.filter(F.col("bin").isNotNull()).groupBy("age_band", "metric", "bin").agg(
        F.count(F.lit(1)).alias("rows")
    )
    grid = (
        cohort.select("age_band").distinct()
        .select("age_band", F.explode(F.array(F.lit("severity"), F.lit("mortality"))).alias("metric"))
        .select("age_band", "metric", F.explode(F.sequence(F.lit(0), F.lit(COMORBIDITY_BINS - 1))).alias("bin"))
    )
    return grid.join(counts, ["age_band", "metric", "bin"], "left").select(
        "age_band", "metric", F.col("bin").cast("int"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows")
    )


def age_bin_ranges(cohort: DataFrame, width: float = AGE_BIN_WIDTH) -> DataFrame:
    """Per band: lo, hi and the number of bins ``max(1, ceil((hi - lo) / width))``."""
    return cohort.groupBy("age_band").agg(F.min("age").alias("lo"), F.max("age").alias("hi")).withColumn(
        "nbins", F.greatest(F.lit(1), F.ceil((F.round(F.col("hi") * 10) - F.round(F.col("lo") * 10)) / F.lit(width * 10))).cast("int")
    )


def age_bin_of(age: Column, lo: Column, hi: Column, nbins: Column, width: float = AGE_BIN_WIDTH) -> Column:
    """Bin of ``age`` in a band's histogram, or null when the age lies outside it."""
    inside = (age >= lo) & ((F.round(age * 10) < F.round(lo * 10) + nbins * F.lit(width * 10)) | (age == hi))
    # Ages are whole tenths of a year; counting tenths keeps 65.1 - 50.1 at 15.
    tenths = F.round(age * 10) - F.round(lo * 10)
    return F.when(inside, F.least(F.floor(tenths / F.lit(width * 10)).cast("int"), nbins - F.lit(1)))


def age_histogram(cohort: DataFrame, width: float = AGE_BIN_WIDTH) -> DataFrame:
    """Five-year bins per band starting at the band's youngest age; empty bins included."""
    ranges = age_bin_ranges(cohort, width)
    binned = cohort.join(F.broadcast(ranges), "age_band").select(
        "age_band", age_bin_of(F.col("age"), F.col("lo"), F.col("hi"), F.col("nbins"), width).alias("bin")
    )
    counts = binned.groupBy("age_band", "bin").agg(F.count(F.lit(1)).alias("rows"))
    grid = ranges.select(
        "age_band", "lo", F.explode(F.sequence(F.lit(0), F.col("nbins") - F.lit(1))).alias("bin")
    )
    return grid.join(counts, ["age_band", "bin"], "left").select(
        "age_band",
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.lit(width)).cast("double").alias("bin_start"),
        (F.col("lo") + (F.col("bin") + F.lit(1)) * F.lit(width)).cast("double").alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def equal_width_histogram(df: DataFrame, col: str = "age", bins: int = 30, digits: int = 1) -> DataFrame:
    """``bins`` equal-width bins from the column's minimum to maximum; the last bin is closed.

    Values are given to ``digits`` decimals and compared with the bins' edges as
    whole numbers, so that a value on an edge falls in the bin that it starts.

    When all values are equal every value falls in bin 0.  Only the two
    bounds travel to the driver (one partial aggregate); the binning and
    counting stay distributed.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_start"),
                           F.lit(None).cast("double").alias("bin_end"), F.lit(0).cast("long").alias("rows"))
    w = (hi - lo) / bins
    unit = 10**digits
    least, span = round(lo * unit), round(hi * unit) - round(lo * unit)
    steps = (F.round(F.col("v") * unit).cast("long") - least) * bins
    b = F.lit(0) if span == 0 else F.least(F.floor(steps / span).cast("int"), F.lit(bins - 1))
    counts = values.select(b.alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("rows"))
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_start"),
        (F.lit(lo) + (F.col("bin") + F.lit(1)) * F.lit(w)).alias("bin_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )


def _round2(c: Column) -> Column:
    return F.bround(c * F.lit(100.0), 0) / F.lit(100.0)


def cohort_reference_values(cohort: DataFrame, chunk_rows: int = CHUNK_ROWS, seed: int = 0) -> DataFrame:
    """Each band's ages, severities and mortalities as aligned arrays, in chunks of at most ``chunk_rows``.

    A band is a third of the table, so it is never numbered or collected in
    one task.  Rows are hashed into sub-buckets of about half a chunk; a
    window numbers rows inside each (band, sub-bucket), which cuts it into
    chunks of at most ``chunk_rows``; chunks are then numbered per band
    from a table with one row per chunk.
    """
    band_sizes = cohort.groupBy("age_band").agg(F.count(F.lit(1)).alias("_n"))
    subs = F.greatest(F.lit(1), F.ceil(F.col("_n") * F.lit(2.0) / F.lit(float(chunk_rows)))).cast("int")
    tagged = cohort.join(F.broadcast(band_sizes), "age_band").withColumn(
        "_sub", F.pmod(F.xxhash64(F.lit(seed), F.col("hadm_id")), subs).cast("int")
    )
    numbered = tagged.withColumn(
        "_k", F.floor((F.row_number().over(Window.partitionBy("age_band", "_sub").orderBy("hadm_id")) - 1)
                      / F.lit(chunk_rows)).cast("int")
    )
    vals = F.struct(
        "hadm_id",
        _round2(F.col("age")).alias("a"),
        _round2(F.col("avg_severity")).alias("s"),
        _round2(F.col("avg_mortality")).alias("m"),
    )
    chunks = numbered.groupBy("age_band", "_sub", "_k").agg(F.sort_array(F.collect_list(vals)).alias("_v"))
    # The first chunk number of each sub-bucket comes from its row count, so no array passes through a window.
    earlier = Window.partitionBy("age_band").orderBy("_sub").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tagged.groupBy("age_band", "_sub").agg(F.ceil(F.count(F.lit(1)) / F.lit(chunk_rows)).alias("_chunks")).select(
        "age_band", "_sub", F.coalesce(F.sum("_chunks").over(earlier), F.lit(0)).alias("_first"))
    return chunks.join(firsts, ["age_band", "_sub"]).select(
        "age_band",
        (F.col("_first") + F.col("_k")).cast("int").alias("chunk"),
        F.transform("_v", lambda x: x["a"]).alias("ages"),
        F.transform("_v", lambda x: x["s"]).alias("severities"),
        F.transform("_v", lambda x: x["m"]).alias("mortalities"),
    )
