"""Find personal data in whole texts, and the words that would give it away once it is masked.

Patterns find the protected values: addresses and numbers of people. A word anywhere in a document with
such a value reveals it if the corpus shows the word in hardly any other company. With N documents, of which n(v) hold the
value, n(w) the word and n(v, w) both, the word discloses PMI(v, w) / IC(v) of the value, where
PMI = log(N n(v, w) / (n(v) n(w))) and IC = log(N / n(v)): 1 if the value always comes with the word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.spans import Rule, count_kind, digits, find_spans, matches, nothing, written
from shiftlens.session import materialize


def passes_luhn(match: Column) -> Column:
    """Whether the digits satisfy the checksum of payment cards."""
    numbers = F.reverse(F.split(digits(match), ""))

    def value(digit: Column, i: Column) -> Column:
        n = F.ascii(digit) - 48
        return F.when(i % 2 == 0, n).otherwise(2 * n - F.when(n > 4, 9).otherwise(0))

    return F.aggregate(F.transform(numbers, value), F.lit(0), lambda a, b: a + b) % 10 == 0


# Each pattern only starts where a run of its characters does, so that long runs take linear time.
BASE_RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        present=lambda text: text.contains("@"),
    ),
    Rule(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        keep=lambda match: F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False))),
    ),
    Rule("card", r"[0-9](?<![0-9][0-9])(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])", keep=passes_luhn),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        keep=lambda match: F.length(digits(match)).between(10, 15),
        present=lambda text: text.contains("+"),
    ),
)


def _words(text: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0))


def disclosing_words(docs: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``row``, ``word`` where the word discloses at least ``threshold`` of the information of a value in the row.

    ``found`` are the rows of ``docs`` that hold values, as a written table. Values that are in exactly the
    same rows share their counts and are taken as one, so a long list of addresses costs no more than one.
    """
    total = docs.count()

    def value(span: Column) -> Column:
        return F.xxhash64(F.substring(F.col("text"), span["start"] + 1, span["stop"] - span["start"]))

    values = found.select("row", F.explode(F.array_distinct(F.transform("base_spans", value))).alias("value"))
    alike = values.groupBy("value").agg(F.count("*").alias("with_value"), F.bit_xor(F.xxhash64("row")).alias("group"))
    groups = materialize(values.join(alike, "value").select("row", "group", "with_value").distinct(), "values")
    most = groups.agg(F.max("with_value")).first()[0] or 1

    def rare_enough(with_value: Column) -> Column:
        """Whether a word could disclose a value if it were in all documents that hold the value."""
        return F.log(total / F.col("with_word")) + 1e-9 >= threshold * F.log(total / with_value)

    words = docs.select(F.explode(_words("text")).alias("word")).groupBy("word").agg(F.count("*").alias("with_word"))
    held = found.select("row", F.explode(_words("text")).alias("word"))
    held = held.join(words.filter(rare_enough(F.lit(most))), "word")
    pairs = materialize(held.join(groups, "row").filter(rare_enough(F.col("with_value"))), "value-words")
    known = pairs.groupBy("group", "word", "with_value", "with_word").agg(F.count("*").alias("both"))
    shared = F.log(total * F.col("both") / (F.col("with_value") * F.col("with_word")))
    whole = F.log(total / F.col("with_value"))
    known = known.filter((whole > 0) & (shared >= threshold * whole)).select("group", "word")
    return pairs.join(known, ["group", "word"]).select("row", "word")


def scan_personal_data(docs: DataFrame, threshold: float = 0.9) -> DataFrame:
    """``doc_id``, ``text``, ``base_spans``, ``all_spans`` and ``sanitised`` text of each row.

    ``sanitised`` names the kind of each protected value in its place and leaves disclosing words out.
    Those words are spans of kind ``term``. A null text counts as empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    spotted = docs.withColumn("base_spans", find_spans(F.col("text"), BASE_RULES))
    clean = spotted.filter(F.size("base_spans") == 0).select("doc_id", "text", nothing().alias("base_spans"))
    clean = clean.select("*", F.col("base_spans").alias("all_spans"), F.col("text").alias("sanitised"))
    found = spotted.filter(F.size("base_spans") > 0).withColumn("row", F.monotonically_increasing_id())
    found = materialize(found, "personal-data")
    terms = disclosing_words(docs, found, threshold).groupBy("row")
    terms = materialize(terms.agg(F.array_join(F.sort_array(F.collect_set("word")), "|").alias("_terms")), "terms")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), "_terms", F.lit(r")(?!\p{L})"))
    words = matches(F.col("text"), pattern, "term", len(BASE_RULES))
    # A word inside a protected value goes with it.
    outside = F.filter(words, lambda w: ~F.exists("base_spans", lambda s: (w["start"] < s["stop"]) & (s["start"] < w["stop"])))
    added = F.when(F.col("_terms").isNotNull(), outside).otherwise(nothing())
    marked = found.join(terms, "row", "left").withColumn("all_spans", F.array_sort(F.concat("base_spans", added)))
    marked = marked.select("doc_id", "text", "base_spans", "all_spans", sanitise("text", "all_spans").alias("sanitised"))
    return marked.union(clean)


def sanitise(text: str, spans: str) -> Column:
    """The text with ``[KIND]`` for each protected value and without the disclosing words."""

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(F.col(text), state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"), F.concat(state["out"], gap, mark).alias("out")
        )

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.length(text)
    return F.aggregate(
        F.col(spans), begin, step, lambda s: F.concat(s["out"], F.substring(F.col(text), s["at"] + 1, rest))
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = scan_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    counts = [count_kind(F.col("base_spans"), r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    base = F.sha2(written(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, written(F.col("all_spans")).alias("spans"))
