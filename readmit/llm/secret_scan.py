"""Find credentials in texts with SQL functions only.

Known forms (assignments, access keys, long hexadecimal strings) are matched
by pattern.  Other strings count as secrets when some window of their
characters is about as random as a key of that character class, measured by
Shannon entropy, unless they look like identifiers, paths or numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 6
#: Patterns of the kinds in the order in which spans with the same start are listed.
KINDS = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}

WINDOW = 20
#: Runs of key characters, at least a window long, with a digit or a lone small letter between capitals in them.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9]|[A-Za-z+/_=-]*?[A-Z][a-z][A-Z])[A-Za-z0-9+/_=-]{%d,}+" % WINDOW
#: Least entropy in bits of a window by character class; random windows of 20 have about 3.4, 3.9 and 4.1.
CLASSES = [(r"^[0-9a-fA-F]+$", 3.0), (r"^([0-9a-z]+|[0-9A-Z]+)$", 3.6), (r"", 3.8)]
#: Harmless strings: numbers and UUIDs.
ALLOWED = [r"^[0-9+/_=-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"]
#: The start of a part, between punctuation, that is neither a word nor a short number; strings without one are harmless too.
ODD_PART = r"(?<![A-Za-z0-9])(?!([A-Z]?[a-z]*+|[A-Z]++|[0-9]{1,8}+)(?![A-Za-z0-9]))[A-Za-z0-9]"


def _spans(text: Column, kind: str, pattern: str, wanted) -> Column:
    """Spans (start, rank, kind, end) in code points of a pattern's matches that pass ``wanted``."""
    rank = F.lit([*KINDS, "entropy"].index(kind))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.expr("cast(array() as array<struct<start:int,rank:int,kind:string,end:int>>)")

    def step(state, x):
        start = state["at"] + F.char_length(x["between"])
        end = start + F.char_length(x["found"])
        span = F.struct(start.alias("start"), rank.alias("rank"), F.lit(kind).alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(wanted(x["found"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(found.alias("found"), F.slice(between, F.lit(1), F.size(found)).alias("between"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda s: s["spans"])).otherwise(none)


def greatest_entropy(text: Column, window: int = WINDOW) -> Column:
    """Greatest Shannon entropy, in bits, of any ``window`` neighbouring characters.

    Moves the window one character at a time: only the counts of the characters
    that leave and enter change, and with them the sum of n log n.
    """
    weight = [n * math.log2(n) if n else 0.0 for n in range(window + 1)]
    steps = F.array(*(F.lit(more - less) for less, more in zip(weight, weight[1:])))
    none, count = F.lit(""), lambda held, x: F.length(held) - F.length(F.replace(held, x, F.lit("")))

    def step(s, x):
        full = F.length(s["held"]) == window
        first = F.substring(s["held"], 1, 1)
        held = F.when(full, F.substring(s["held"], 2, window)).otherwise(s["held"])
        total = s["total"] + F.get(steps, count(held, x)) - F.when(full, F.get(steps, count(s["held"], first) - 1)).otherwise(F.lit(0.0))
        least = F.when(F.length(held) == window - 1, F.least(s["least"], total)).otherwise(s["least"])
        return F.struct(F.concat(held, x).alias("held"), total.alias("total"), least.alias("least"))

    start = F.struct(none.alias("held"), F.lit(0.0).alias("total"), F.lit(weight[-1]).alias("least"))
    return F.aggregate(F.split(text, ""), start, step, lambda s: F.lit(math.log2(window)) - s["least"] / window)


def _looks_random(text: Column) -> Column:
    allowed = ~text.rlike(ODD_PART)
    for pattern in ALLOWED:
        allowed = allowed | text.rlike(pattern)
    least = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        least = F.when(text.rlike(pattern), F.lit(bits)).otherwise(least)
    return F.when(allowed, F.lit(False)).otherwise(greatest_entropy(text) >= least)


def _with_secrets(docs: DataFrame) -> DataFrame:
    """The documents as column doc, their texts, and the spans of known forms and of further random-looking strings.

    A span has start and end in code points, the end exclusive, its kind and
    the kind's rank.  Null and empty texts have none.  Added spans never touch
    known ones.  Rows are judged one by one.
    """
    text = F.coalesce("text", F.lit(""))
    long_enough = lambda m: F.char_length(F.regexp_extract(m, ASSIGN, 1)) >= ASSIGNED_CHARS
    known = [_spans(text, kind, pattern, long_enough if kind == "assign" else lambda m: F.lit(True)) for kind, pattern in KINDS.items()]
    found = docs.select(
        F.struct(*docs.columns).alias("doc"), "text", F.array_sort(F.concat(*known)).alias("known"), _spans(text, "entropy", CANDIDATE, _looks_random).alias("added"))
    apart = lambda s: ~F.exists("known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    return found.withColumn("added", F.filter("added", apart))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the known spans) and spans."""
    number = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return _with_secrets(docs.select("doc_id", "text")).select(
        "doc.doc_id", *(number(kind).alias(f"n_{kind}") for kind in KINDS), F.sha2(_listed(F.col("known")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("known", "added"))).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; all rows and columns stay, n_chars, where there is one, is the new length."""
    text = F.col("text")

    def step(state, s):
        before = F.substring(text, state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], F.concat(state["out"], before, F.lit(mark))).otherwise(state["out"]).alias("out"))

    spans = F.array_sort(F.concat("known", "added"))
    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    changed = _with_secrets(docs).withColumn("clean", F.when(F.size(spans) > 0, clean))
    new = {"text": F.coalesce("clean", text)}
    if "n_chars" in docs.columns:
        size = F.char_length("clean").cast(docs.schema["n_chars"].dataType)
        new["n_chars"] = F.when(F.col("clean").isNotNull(), size).otherwise(F.col("doc.n_chars"))
    return changed.select(*(new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns))
