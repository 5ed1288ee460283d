"""Personal data in texts, and terms that would reveal it.

Addresses, numbers and the like are found by their formats.  Beyond them, a term can
disclose a protected value that it keeps company with, as a name does beside an e-mail
address.  How much it discloses follows from the corpus: the pointwise mutual
information of term and value, divided by the information that the value itself
carries, is 1 when the term never occurs without the value.  Terms above a threshold
are removed, and found values are generalised to their kind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import checkpoint_root
from .spans import find_spans, once, ordered_spans, replace_spans

KINDS = ("email", "ip", "card", "phone", "term")

# The possessive quantifiers avoid backtracking; they match as plain ones do.  A match begins
# where a run of its first characters does, or where the last match ended: from any other
# place in the run it would fare the same, and trying them all takes long on long runs.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_WORD = r"[\p{L}\p{N}]{3,}+"


@dataclass(frozen=True)
class DisclosureRule:
    """When a term gives a protected value away."""

    # Share of the value's information that the term discloses.
    min_disclosure: float = 0.9
    # Distinct lines in which both occur; fewer are chance.
    min_lines: int = 3
    # Tables of terms up to this many bytes are sent to every executor.
    broadcast_bytes: int = 8_000_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number's digits pass the Luhn check."""
    digits = F.split(F.reverse(_digits(value)), "")

    def weighed(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.filter(digits, lambda d: d != ""), weighed), F.lit(0), lambda a, b: a + b) % 10 == 0


def personal_spans(text: Column) -> Column:
    """E-mail addresses, IP addresses, card numbers and phone numbers in a text."""
    small = lambda value: F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    card = lambda value: F.char_length(_digits(value)).between(16, 19) & _luhn(value)
    phone = lambda value: F.char_length(_digits(value)).between(8, 15)
    return F.concat(find_spans(text, EMAIL, "email", needs="@"), find_spans(text, IP, "ip", small),
                    find_spans(text, CARD, "card", card), find_spans(text, PHONE, "phone", phone, needs="+"))


def _small_letters(text: Column) -> Column:
    """A text in lower case and of the same length: one letter would become two."""
    return F.lower(F.translate(text, "İ", "i"))


def _terms(line: Column) -> Column:
    return F.regexp_extract_all(_small_letters(line), F.lit(_WORD), F.lit(0))


def revealing_terms(texts: DataFrame, rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Terms that give a protected value of the corpus away, in each row that has any.

    ``texts`` has ``key`` and ``text``; the result has ``key`` and ``terms``.  The unit
    of counting is the distinct line, so that copies of a text are no evidence.
    """
    lines = lambda rows: rows.withColumn("line", F.explode(F.split("text", "\n")))
    holders = once(texts, spans=personal_spans(F.col("text"))).where(F.size("spans") > 0)
    marked = (lines(holders).select("line", F.explode(F.transform("spans", lambda s: s["value"])).alias("value"))
              .where(F.contains("line", "value")).distinct().checkpoint())
    often = marked.groupBy("value").agg(F.count("*").alias("value_lines")).where(F.col("value_lines") >= rule.min_lines)
    both = (marked.join(often, "value").select("value", "value_lines", F.explode(F.array_distinct(_terms(F.col("line")))).alias("term"))
            .where(~F.contains(_small_letters(F.col("value")), F.col("term")))
            .groupBy("term", "value", "value_lines").agg(F.count("*").alias("both"))
            .where(F.col("both") >= rule.min_lines).checkpoint())
    total = F.lit(texts.select(F.sum(F.size(F.split("text", "\n")))).first()[0] or 1).cast("double")
    # A term in more lines than this cannot reach the disclosure; a sketch finds most of those.
    most = F.col("both") * F.pow(total / F.col("value_lines"), F.lit(1 - rule.min_disclosure))
    bounds = both.groupBy("term").agg(F.max(most).alias("most"))
    sketched = (lines(texts).select(F.xxhash64("line").alias("line"), F.explode(_terms(F.col("line"))).alias("term"))
                .join(_small(bounds, 64, rule), "term").groupBy("term", "most")
                .agg(F.approx_count_distinct("line", 0.05).alias("about")))
    candidates = _small(sketched.where("about <= 1.4 * most + 1").select("term").checkpoint(), 64, rule)
    rows = (texts.select("key", F.explode(_terms(F.col("text"))).alias("term")).join(candidates, "term", "left_semi")
            .distinct().checkpoint())
    within = lines(texts.join(_small(rows.select("key").distinct(), 16, rule), "key", "left_semi")).select("line").distinct()
    everywhere = (within.select("line", F.explode(F.array_distinct(_terms(F.col("line")))).alias("term"))
                  .join(candidates, "term", "left_semi").groupBy("term").agg(F.count("*").alias("term_lines")))
    shared = F.log(total * F.col("both") / (F.col("term_lines") * F.col("value_lines")))
    disclosure = F.try_divide(shared, F.log(total / F.col("value_lines")))
    revealing = (both.join(everywhere, "term").groupBy("term").agg(F.max(disclosure).alias("disclosure"))
                 .where(F.col("disclosure") >= rule.min_disclosure))
    return rows.join(revealing, "term").groupBy("key").agg(F.collect_set("term").alias("terms"))


def _small(df: DataFrame, row_bytes: int, rule: DisclosureRule) -> DataFrame:
    """Send a table to every executor if its counted rows are few enough; else join it as it is."""
    return F.broadcast(df) if df.count() * row_bytes <= rule.broadcast_bytes else df


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       rule: DisclosureRule = DisclosureRule()) -> DataFrame:
    """Add ``known_spans``, ``personal_spans`` (these and revealing terms) and ``clean_text``.

    In ``clean_text``, values of a known format become their kind in brackets and
    revealing terms are removed.  Null and empty texts have no spans; a null text stays null.
    Input columns with the names of these three are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("known_spans", "personal_spans", "clean_text")
    text = F.coalesce(F.col(text_column), F.lit(""))
    terms = revealing_terms(docs.select(F.col(id_column).alias("key"), text.alias("text")), rule).checkpoint()
    terms = _small(terms.select(F.col("key").alias("_key"), F.col("terms").alias("_terms")), 256, rule)
    found = once(docs, known_spans=ordered_spans(personal_spans(text), KINDS, kind_first=True))
    has_terms = found.join(terms, F.col(id_column) == F.col("_key"), "left").drop("_key")
    any_term = F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), F.array_join("_terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    reveal = F.when(F.size("_terms") > 0, find_spans(_small_letters(text), any_term, "term"))
    free = F.filter("_words", lambda w: ~F.exists("known_spans", lambda k: (k["start"] < w["end"]) & (w["start"] < k["end"])))
    every = once(has_terms, _words=reveal)
    every = once(every, personal_spans=F.coalesce(F.concat("known_spans", free), F.col("known_spans")))
    by_start = F.array_sort("personal_spans")
    clean = replace_spans(text, by_start, lambda s: F.when(s["kind"] == "term", "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]"))))
    return every.withColumn("clean_text", F.when(F.col(text_column).isNotNull(), clean)).drop("_terms", "_words")
