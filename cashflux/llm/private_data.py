"""Personal data in texts: known formats, and identifiers found through the words around them.

Spans of known formats are the seeds.  The words before a seed form a lexical pattern.
A pattern is trusted as far as the known identifiers that it introduces are of one
kind, an identifier as far as its patterns are trusted, in a few rounds over the graph of
both.  Trusted patterns then name identifiers that no format covers.  Everything is
built from DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashflux.session import written

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
LOCAL = "A-Za-z0-9._%+-"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: What each kind looks like.  Possessive repeats and the look-behinds only save work on long runs.
FORMATS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
WORD = r"[\p{L}\p{N}_-]++"
AT = r"(?i:\s++at\s++|\s*+[(\[{]\s*+at\s*+[)\]}]\s*+)"
DOT = r"(?i:\s++dot\s++|\s*+[(\[{]\s*+dot\s*+[)\]}]\s*+|\.)"
#: Runs that may be an identifier.  The look-behinds only save work on long runs.
CANDIDATES = (
    # a word with @ in it
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)*+",
    # an address that is spelled out
    rf"(?<![\p{{L}}\p{{N}}_-]){WORD}(?:{DOT}{WORD}){{0,3}}+{AT}{WORD}(?:{DOT}{WORD}){{1,4}}+",
    # a word of letters and digits, after the two words without which it has no pattern
    rf"(?<![\p{{L}}\p{{N}}_-])(?=[\p{{L}}_-]*+[0-9])(?=[0-9_-]*+\p{{L}})(?<=\p{{L}}[^\p{{L}}\p{{N}}]{{1,3}}\p{{L}}{{1,60}}[^\p{{L}}\p{{N}}]{{1,3}}){WORD}",
    # digits, with signs between them
    r"[+(]?[0-9][0-9().\x20/-]{5,}[0-9]",
)
#: Dates are not personal: they count against a pattern and are never found.
ORDINARY = r"^(?:[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4})(?:\x20[0-9]{1,2})?$"
#: Two words before an identifier, with up to three signs after each.
BEFORE = r"(\p{L}++[^\p{L}\p{N}]{1,3}\p{L}++[^\p{L}\p{N}]{1,3})$"
CONTEXT_CHARS = 60


@dataclass(frozen=True)
class Trust:
    """When a pattern or identifier counts as known."""

    rounds: int = 3
    least_seeds: int = 3
    least_share: float = 0.9


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the digits, every second doubled from the right, add up to a multiple of ten."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2))
    return F.aggregate(places, F.lit(0), lambda total, x: total + x - F.when(x > 9, 9).otherwise(0)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(10, 15)
    return F.lit(True)


def _fits(kind: Column, value: Column) -> Column:
    """Whether an identifier without a known format can be of a kind at all.

    A phone number has 7 to 15 digits, a card number 12 to 19 and an address of a host four
    short numbers.  An e-mail address has its sign, spelled out or not, or is a name of
    three letters or more with digits in it; "7pm" and "3rd" are none of these.
    """
    digits = F.length(_digits(value))
    address = value.rlike(f"@|{AT}") | (F.length(F.regexp_replace(value, r"\P{L}", "")) >= 3)
    return (
        F.when(kind == "phone", digits.between(7, 15)).when(kind == "card", digits.between(12, 19))
        .when(kind == "ip", value.rlike(r"^[0-9]{1,3}(?:[^0-9][0-9]{1,3}){3}$")).otherwise(address)
    )


def _matches(text: Column, pattern: str, keep: Callable[[Column], Column]) -> Column:
    """``array<struct<start, end, value>>`` of the matches whose value ``keep`` accepts, in code points.

    The text between matches gives their places: a match starts where all earlier
    gaps and matches end.
    """
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        end = begin + F.length(x["value"])
        more = F.concat(done["spans"], F.array(F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))))
        return F.struct(end.alias("at"), F.when(keep(x["value"]), more).otherwise(done["spans"]).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, start, step, lambda done: done["spans"])


def _none() -> Column:
    return F.expr("cast(array() as array<struct<start:int,place:int,kind:string,end:int,value:string>>)")


def _of_kind(text: Column, kind: str) -> Column:
    spans = _matches(text, FORMATS[kind], lambda value: _is_valid(kind, value))
    place = F.lit(KINDS.index(kind))
    named = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place.alias("place"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))
    sign = {"email": text.contains("@"), "phone": text.contains("+")}.get(kind, text.rlike("[0-9]"))
    return F.when(sign, named).otherwise(_none())


def with_base_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_base``: spans of all known formats by start, then kind; none for a null text."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("_base", F.array_sort(F.concat(*[_of_kind(text, kind) for kind in KINDS])))


def _key() -> Column:
    """Tells documents apart, also where ids repeat or are missing."""
    return F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.coalesce("text", F.lit("")), F.lit(7))


def _introduction(text: Column, start: Column) -> Column:
    """The two words before a place in the text, in lower case; empty if there are no two."""
    first = F.greatest(start - CONTEXT_CHARS, F.lit(0))
    before = F.substring(text, first + 1, start - first)
    return F.lower(F.regexp_extract(before, BEFORE, 1))


def discovered(docs: DataFrame, trust: Trust = Trust()) -> DataFrame:
    """``(_key, _found)``: identifiers without a known format that trusted patterns introduce.

    ``docs`` carry ``_base``.  A pattern is trusted for a kind if it introduces at least
    ``least_seeds`` different known identifiers and at least ``least_share`` of those
    after it whose nature is known are of that kind.  Unknown ones say nothing.
    """
    text = F.coalesce("text", F.lit(""))
    free = F.filter(
        _matches(text, "|".join(CANDIDATES), lambda value: value.rlike(r"\p{L}") | (F.length(_digits(value)) >= 7)),
        lambda c: ~F.exists("_base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])),
    )
    seeds = F.transform("_base", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), s["kind"].alias("kind")))
    others = F.transform(free, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), F.when(s["value"].rlike(ORDINARY), "ordinary").alias("kind")))
    named = (
        docs.select(_key().alias("_key"), text.alias("text"), F.explode(F.concat(seeds, others)).alias("s"))
        .select("_key", "s.*", _introduction(F.col("text"), F.col("s.start")).alias("pattern"))
        .where("pattern != ''")
    )
    places = written(named, "identifier-places")
    graph = written(places.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-graph")
    known = graph.where("kind is not null").select("value", "kind").distinct()
    patterns = None
    for _ in range(trust.rounds):
        seen = graph.select("pattern", "value").join(known.withColumnRenamed("kind", "as"), "value")
        per_kind = seen.groupBy("pattern", "as").agg(F.count("*").alias("n"))
        total = F.sum("n").over(Window.partitionBy("pattern"))
        patterns = written(
            per_kind.withColumn("share", F.col("n") / total)
            .where((F.col("n") >= trust.least_seeds) & (F.col("share") >= trust.least_share) & (F.col("as") != "ordinary"))
            .select("pattern", F.col("as").alias("kind"), "share"),
            "patterns",
        )
        if patterns.isEmpty():
            break
        # an identifier is as sure as not all of its patterns are wrong
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-6)))))
        new = (
            graph.where("kind is null").select("pattern", "value").join(patterns, "pattern")
            .groupBy("value", "kind").agg((1 - doubt).alias("sure")).where(F.col("sure") >= trust.least_share)
            .groupBy("value").agg(F.max_by("kind", "sure").alias("kind"))
        )
        known = written(known.unionByName(new).groupBy("value").agg(F.min("kind").alias("kind")), "known-identifiers")
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int") - 1
    hits = places.where("kind is null").drop("kind").join(patterns, "pattern").where(_fits(F.col("kind"), F.col("value")))
    return hits.groupBy("_key").agg(F.array_sort(F.collect_set(F.struct("start", place.alias("place"), "kind", "end", "value"))).alias("_found"))


def private_spans(docs: DataFrame, trust: Trust = Trust()) -> DataFrame:
    """``docs`` with ``_base`` and ``_spans``: known formats alone, and together with what patterns found."""
    based = with_base_spans(docs)
    found = written(discovered(based, trust), "found").withColumnRenamed("_key", "_of")
    every = F.array_sort(F.array_union("_base", F.coalesce("_found", _none())))
    return based.join(found, _key() == F.col("_of"), "left").withColumn("_spans", every).drop("_of", "_found")


def _listed(spans: str) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def _count(kind: str) -> Column:
    return F.size(F.filter("_base", lambda s: s["kind"] == kind)).cast("long")


def find_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts per known format, and the places of all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    counts = [_count(kind).alias(f"n_{kind}") for kind in KINDS]
    return private_spans(docs).select("doc_id", *counts, F.sha2(_listed("_base"), 256).alias("base_sha256"), _listed("_spans").alias("spans"))


def redacted(docs: DataFrame, trust: Trust = Trust()) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets, and ``n_chars`` to match.

    Of spans that overlap, the first gives the name and all are removed.  Null texts stay null.
    """
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        kept = F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit("["), s["kind"], F.lit("]"))
        apart = s["start"] >= done["at"]
        return F.struct(F.when(apart, kept).otherwise(done["text"]).alias("text"), F.greatest(done["at"], s["end"]).alias("at"))

    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["at"] + 1, F.length("text")))
    clean = F.when(F.size("_spans") > 0, F.aggregate("_spans", start, step, rest)).otherwise(F.col("text"))
    changed = private_spans(docs).withColumn("text", clean)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)
