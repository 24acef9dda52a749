"""Line-first cleaning of documents.

Every line is judged by itself: its punctuation, whether it reads like
navigation, and whether it is boilerplate. Menus with one link per line are
known by their neighbours. Failing lines are removed, and a document that
loses too much of its text is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.columns import SPACES, let, words

WINDOW = 5
# Phrases of notices, licences and page furniture, matched in lower case.
BOILERPLATE = ["all rights reserved", "privacy policy", "cookie policy", "use cookies", "terms of use", "terms of service",
               "terms and conditions", "enable javascript", "subscribe to our", "sign up for our", "log in to", "click here",
               "share this", "licensed under", "released under the", "this work is licensed", "skip to content",
               "mentions légales", "tous droits réservés", "alle rechte vorbehalten", "todos los derechos reservados"]
SYMBOLS = r"[#*$%&|<>]"
# A line of one to five words that starts with a letter and has no punctuation.
_SHORT = (r"[\x20\t]*+\p{L}[\p{L}\p{M}\p{N}'’&/-]*+(?:[\x20\t]++[\p{L}\p{N}&/-][\p{L}\p{M}\p{N}'’&/-]*+){0,4}+[\x20\t\r]*+")
_EMPTY = r"(?:[\x20\t\r]*+\n)"
_SHORT_LINE = rf"{_SHORT}(?:\n{_EMPTY}*+|\z)"
# One or two short lines that stand by themselves before text are headings.
_HEADINGS = rf"(?<=\n[\x20\t\r]{{0,9}}\n)(?:{_SHORT}\n{_EMPTY}++){{1,2}}+(?!{_SHORT_LINE})[\x20\t]*+\S"
# Five short lines or more are a menu, unless words and a colon lead up to them.
MENU = (rf"(:(?<=\S[\x20]\S{{1,40}}[\x20]\S{{1,40}}:)[\x20\t\r]*+\n{_EMPTY}*+(?:{_SHORT_LINE})*+)"
        rf"|(?<![^\n])(?:(?!{_HEADINGS}){_SHORT_LINE}){{5,}}+")


def line_fails(line: Column) -> Column:
    """Whether one line with words fails a rule.

    Punctuation: over a tenth of its characters are symbols, or at least one
    in three words ends in a run of exclamation or question marks, or over 80
    words stand without any full stop, comma or other mark. Navigation: at
    least one in four words is a separator between links. Boilerplate: a line
    of at most 40 words holds a stock phrase.
    """
    n_words = F.size(F.split(F.trim(line), SPACES))
    marks = F.length(line) - F.length(F.regexp_replace(line, SYMBOLS, ""))
    shouts = F.regexp_count(line, F.lit(r"[!?]{2,}"))
    links = F.regexp_count(line, F.lit(r"(?<![^\x20\x09-\x0D])[|»›>•·/](?![^\x20\x09-\x0D])"))
    plain = (n_words > 80) & ~line.rlike(r"[.,;:!?…。，]")
    stock = (n_words <= 40) & F.lower(line).rlike("|".join(BOILERPLATE))
    return (marks * 10 > F.length(line)) | (shouts * 3 >= n_words) | plain | (links * 4 >= n_words) | stock


def _lines(text: Column) -> Column:
    """The lines of ``text`` that have words."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def repeated_words(found: Column) -> Column:
    """Number of words lying in windows of ``WINDOW`` words that occur twice
    or more in the array ``found``, first occurrences included."""
    def positions(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda x, k: F.coalesce(
            x.h == F.get(o, k + 1).h, F.lit(False)) | F.coalesce((k > 0) & (x.h == F.get(o, k - 1).h), F.lit(False))))
        return F.sort_array(F.transform(twice, lambda x: x.i))

    def covered(hashes: Column) -> Column:
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(positions(hashes), start, lambda acc, i: F.struct(
            i.alias("last"), (acc.n + F.least(F.lit(WINDOW), i - acc["last"])).alias("n")), lambda acc: acc.n)

    windows = let(F.transform(found, lambda w: F.xxhash64(w)), lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))),
        lambda _, i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])))
    return let(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0).cast("long")))


def clean_lines(docs: DataFrame, most_lost: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure each row's text and decide whether to keep it.

    Returns (doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, clean_text). Texts of under 10 words, or
    with over a fifth of their words in repeated windows, fail at the base; the
    others are kept unless their failing lines hold over ``most_lost`` of the
    words' characters. ``clean_text`` is the text without those lines. A null
    text has no words and fails. Rows are judged alone: repeated rows give
    repeated results and an empty table none.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    lines = _lines(text)

    def measures(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                        repeated_words(w).alias("n_repeat_words"))

    def verdict(found: Column) -> Column:
        good = F.filter(_lines(F.regexp_replace(text, MENU, "$1")), lambda line: ~line_fails(line))
        return let(good, lambda g: F.struct(
            F.array_join(g, "\n").alias("clean_text"), (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
            F.length(F.regexp_replace(F.array_join(g, ""), SPACES, "")).alias("good_chars")))

    measured = rows.select("doc_id", let(words(F.col("text")), measures).alias("m"), let(lines, verdict).alias("v"),
                           F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"))
    failed = (F.col("m.n_words") < 10) | (F.col("m.n_repeat_words") * 100 > F.col("m.n_words") * 20)
    kept = ~failed & (F.col("v.good_chars") >= F.col("m.word_chars") * (1 - most_lost))
    return measured.select("doc_id", "m.n_words", "m.word_chars", "n_symbols", "v.n_dup_lines", "m.n_repeat_words",
                           failed.alias("base_failed"), kept.alias("kept"), "v.clean_text")
