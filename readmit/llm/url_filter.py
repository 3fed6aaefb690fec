"""Judge URLs by rules and, where none fits, by the path templates of their host.

Paths are generalised segment by segment: values that are frequent at their
place stay, others become ``*``.  A template's share of blocked pages is
learned from the pages that rules decide; templates whose share does not
differ from their sisters' are judged together with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from readmit.session import materialize

#: (host and path start, verdict); a rule holds for the host and its subdomains.
Rules = list[tuple[str, str]]

LEAST_COUNT, LEAST_SHARE = 3, 0.02  # a segment value stays from so many distinct paths and this share of its place on
SIMILAR_DEVIATIONS = 2.0
PRIOR_PAGES = 5.0
REJECT_PURITY = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), _UPPER, _LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Rules) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null without one."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def path_templates(paths: DataFrame) -> DataFrame:
    """Template of each distinct (host, path): frequent segment values stay, the others become ``*``.

    A segment's place is its host, its position and the kinds of characters before it.
    """
    segments = F.split("path", "/")
    kinds = F.regexp_replace(F.regexp_replace("path", r"[^/0-9]+", "a"), r"[0-9]+", "0")
    parts = paths.select("host", "path", F.posexplode(segments).alias("at", "value")).withColumn(
        "place", F.xxhash64("host", "at", F.array_join(F.slice(F.split(kinds, "/"), F.lit(1), F.col("at")), "/")))
    counts = materialize(parts.groupBy("place", "value").count(), "segment-values")
    totals = materialize(counts.groupBy("place").agg(F.sum("count").alias("total")), "segment-places")
    frequent = materialize(
        counts.join(totals, "place").where((F.col("count") >= LEAST_COUNT) & (F.col("count") >= LEAST_SHARE * F.col("total"))).select("place", "value", F.lit(True).alias("stays")),
        "frequent-segments")
    token = F.when(F.col("stays") | (F.col("value") == ""), F.col("value")).otherwise("*")
    return parts.join(frequent, ["place", "value"], "left").groupBy("host", "path").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", token.alias("token")))), lambda s: s["token"]), "/").alias("template"))


def judge_urls(pages: DataFrame, rules: Rules) -> DataFrame:
    """Allow or block every page by its URL.

    Returns page_id, host, path, rule, verdict, template and purity (the
    smoothed share of blocked pages of the template; null where a rule
    decides).  URLs without a host share one empty template.  Without any page
    that a rule decides, all others are allowed.  Repeated rows get equal
    verdicts.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = F.count(verdict).alias("known")
    paths = materialize(pages.groupBy("host", "path").agg(known, F.count(F.when(verdict == "block", 1)).alias("blocked")), "url-paths")
    placed = materialize(paths.join(path_templates(paths.select("host", "path")), ["host", "path"]), "url-templates")

    sums = [F.sum("known").alias("known"), F.sum("blocked").alias("blocked")]
    whole = placed.agg(*(F.coalesce(s, F.lit(0)).alias(c) for s, c in zip(sums, ("all_known", "all_blocked"))))  # one row
    branch = F.regexp_replace("template", "[^/]+", "*").alias("branch")
    templates = placed.groupBy("host", "template").agg(*sums).withColumn("branch", branch)
    sisters = Window.partitionBy("host", "branch")  # at most 1 / LEAST_SHARE frequent values at each place
    share = lambda blocked, known, prior: (blocked + PRIOR_PAGES * prior) / (known + PRIOR_PAGES)
    start = share(F.col("all_blocked"), F.col("all_known"), F.lit(0.0))
    merged = share(F.sum("blocked").over(sisters), F.sum("known").over(sisters), start)
    differs = F.abs(F.col("blocked") - F.col("known") * F.col("merged")) > SIMILAR_DEVIATIONS * F.sqrt(F.col("known") * F.col("merged") * (1 - F.col("merged")))
    own = share(F.col("blocked"), F.col("known"), F.col("merged"))
    purity = templates.join(F.broadcast(whole)).withColumn("merged", merged).select("host", "template", F.when(differs, own).otherwise(F.col("merged")).alias("purity"))
    judged = materialize(placed.join(materialize(purity, "template-purity"), ["host", "template"]).select("host", "path", "template", "purity"), "judged-paths")
    learned = F.when(F.col("purity") >= REJECT_PURITY, "block").otherwise("allow")
    return pages.join(judged, ["host", "path"], "left").select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "template", F.when(verdict.isNull(), F.col("purity")).alias("purity"))
