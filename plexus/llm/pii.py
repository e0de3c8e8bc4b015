"""Personal data in whole texts: fixed patterns, and contexts learned from what they find.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern and checked (parts up to 255, Luhn sum, number of digits). These spans
always stay. They are also the seeds of a bootstrapping search for identifiers
of unknown form: the two words before a token with a digit are its context, and
contexts and values form a graph. In each round a context is trusted if most
of its distinct values are known identifiers, and every value in a trusted
context becomes known; once a round trusts no further context, the trusted ones
mark further spans.

Null texts count as empty. Positions are code points from 0, ends exclusive.
Documents are told apart by doc_id; rows that share one share the learned
spans. Further columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plexus.llm.common import read, stored

# A run of the characters that may start a match is tried once, at its start or
# where the last match ended, so that long runs cost no more than short ones.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
LEARNED = "context"
# A token with a digit, of at least six characters without quotes and closing marks.
TOKEN = r"(?<![^\s\x22'(=:])(?=[^\s\x22'(=:0-9]*+[0-9])[^\s\x22'(=:,;)]{6,}+"

# Different known values that a trusted context has at least, and their share of all its values.
LEAST_VALUES, LEAST_SHARE = 5, 0.5
CONTEXT_CHARS = 60

SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _last(*texts: Column) -> Column:
    """The last characters of texts in a row, as many as a context is taken from."""
    return F.substring(F.concat(*texts), -CONTEXT_CHARS, CONTEXT_CHARS)


def matches(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its position and the characters before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("value"))
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        # The text before a match includes earlier matches.
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"),
                        _last(state["before"], pair["gap"]).alias("before"))
        return F.struct(end.alias("at"), _last(state["before"], pair["gap"], pair["value"]).alias("before"),
                        F.concat(state["spans"], F.array(span)).alias("spans"))

    real = F.filter(pairs, lambda pair: pair["value"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(real, empty, add, lambda state: state["spans"])).otherwise(
        F.array().cast(SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighed(at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        double = digit * 2
        return F.when(at % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, at: total + weighed(at)) % 10 == 0


def _valid(kind: str, spans: Column) -> Column:
    """The spans of a kind that pass its checks."""
    return F.filter(spans, lambda span: _passes(kind, span["value"]))


def _passes(kind: str, value: Column) -> Column:
    length = F.length(_digits(value))
    return {
        "email": F.lit(True),
        "ip": F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4)
        & F.forall(F.split(value, r"\."), lambda part: F.lpad(F.ltrim(part, F.lit("0")), 3, "0") <= "255"),
        "card": F.when(length.between(12, 19), _passes_luhn(_digits(value))).otherwise(False),
        "phone": length.between(9, 15),
    }[kind]


def base_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone, tokens) with the spans of each kind and all tokens with a digit."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE)))
    return text.select("doc_id", *(
        _valid(kind, matches(F.col("text"), pattern)).alias(kind)
        for kind, pattern in patterns.items()), matches(F.col("text"), TOKEN).alias("tokens"))


def _placed(kind: str) -> Column:
    """The spans of a kind as (start, kind number, end)."""
    return F.transform(kind, lambda span: F.struct(
        span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), span["end"].alias("end")))


def _with_context(spans: DataFrame) -> DataFrame:
    """Spans with the two lower-cased words before them; those without two words have no context."""
    words = F.filter(F.split(F.lower("before"), r"\s+"), lambda word: word != "")
    return (spans.withColumn("words", words).where(F.size("words") >= 2)
            .withColumn("context", F.array_join(F.slice("words", -2, 2), " ")).drop("words", "before"))


def trusted_contexts(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """(context, score): contexts most of whose values are known once no round adds a context.

    ``edges`` is (context, value) and ``seeds`` (value); both may repeat rows.
    """
    edges = stored(edges.distinct(), "context-values")
    known, trusted = seeds.distinct(), 0
    while True:
        marked = edges.join(known.withColumn("known", F.lit(1)), "value", "left")
        contexts = stored(marked.groupBy("context").agg(
            F.count("known").alias("hits"), (F.count("known") / F.count("*")).alias("score")).where(
            (F.col("hits") >= LEAST_VALUES) & (F.col("score") >= LEAST_SHARE)).select("context", "score"), "contexts")
        # Known values only grow in number, so a context once trusted stays so.
        if (found := contexts.count()) == trusted:
            return contexts
        trusted = found
        known = seeds.unionByName(edges.join(contexts, "context").select("value")).distinct()


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, found): checked spans and learned ones, as (start, kind number, end)."""
    base = stored(base_spans(docs), "personal-data")
    sure = base.select("doc_id", F.array_sort(F.concat(*map(_placed, KINDS))).alias("spans"))

    seeds = reduce(DataFrame.unionByName, (base.select("doc_id", F.inline(kind)) for kind in KINDS))
    tokens = _with_context(base.select("doc_id", F.inline(F.filter("tokens", lambda token: ~F.exists(
        F.concat(*KINDS), lambda span: (span["start"] < token["end"]) & (token["start"] < span["end"]))))))
    edges = tokens.select("context", "value").unionByName(_with_context(seeds).select("context", "value"))
    learned = (tokens.join(trusted_contexts(edges, seeds.select("value")), "context")
               .groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set(F.struct(
                   "start", F.lit(len(KINDS)).alias("kind"), "end")).alias("_learned")))
    return (sure.join(learned, F.col("doc_id").eqNullSafe(F.col("_doc")), "left")
            .select("doc_id", "spans", F.array_sort(F.concat(
                "spans", F.coalesce("_learned", F.array()))).alias("found")))


def _listed(spans: str) -> Column:
    names = F.array(*map(F.lit, (*KINDS, LEARNED)))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"), span["end"].cast("string"))), ",")


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of checked spans by kind, their digest, and all spans of every document."""
    found = find_personal_data(read(spark, sf_dir, "documents", "doc_id", "text"))
    kinds = F.col("spans.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, number))).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("spans"), 256).alias("base_sha256"), _listed("found").alias("spans"))
