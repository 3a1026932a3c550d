"""Find licence texts and licence notices by the digest of their normal form.

The normal form has no case, punctuation or copyright lines, and one spelling
for words that are written in two ways.  A document's whole text, its paragraphs and
its lines are digested in that form and joined by hash to the digests of known
texts, so a notice is found wherever it has a line or a paragraph of its own.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as the same, the second as the first; also within longer words.
SAME_WORDS = {"license": "licence", "organization": "organisation", "noninfringement": "non infringement", "http": "https"}
COPYRIGHT_LINE = r"^\W*((copyright|copr)\s*(\(c\)|©)|(copyright|copr|\(c\)|©)\s*([0-9]{4}|by\b|<|\[)).*"
TERMS_END = "END OF TERMS AND CONDITIONS"


def normal_form(line: Column) -> Column:
    """Lower-case words of a line, single-spaced; empty for a copyright line."""
    low = F.lower(line)
    words = F.trim(F.regexp_replace(low, r"[^\p{L}\p{N}]+", " "))
    for word, other in SAME_WORDS.items():
        words = F.replace(words, F.lit(other), F.lit(word))
    is_notice = low.contains("cop") | low.contains("©") | low.contains("(c)")
    return F.when((is_notice & low.rlike(COPYRIGHT_LINE)) | (words == "all rights reserved"), "").otherwise(words)


def _digests(text: Column) -> Column:
    """Digests of the whole text, its paragraphs and its lines, the whole first."""

    def parts(joined: Column) -> Column:
        # Lines without words, and copyright lines, part paragraphs.
        paragraphs = F.split(F.regexp_replace(joined, "^\n+|\n+$", ""), "\n\n+")
        flat = F.transform(paragraphs, lambda x: F.replace(x, F.lit("\n"), F.lit(" ")))
        return F.concat(F.array(F.array_join(flat, " ")), flat, F.split(joined, "\n+"))

    # As an array's element the joined text has a name, so it is worked out once however often it is used.
    joined = F.array(F.array_join(F.transform(F.split(text, "\n"), normal_form), "\n"))
    found = F.array_distinct(F.flatten(F.transform(joined, parts)))
    return F.transform(F.filter(found, lambda x: x != ""), lambda x: F.xxhash64(x, F.length(x)))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the texts and notices that come with this package.

    Full texts come with and without each of their titles, and with and without what
    follows the end of their terms."""
    content = resources.files(__package__).joinpath("known_licenses.txt").read_text(encoding="utf-8")
    rows = []
    for part in content.removeprefix("== ").split("\n== "):
        name, *lines = part.strip().split("\n")
        titles = [x[2:] for x in lines if x.startswith("= ")]
        body = "\n".join(x for x in lines if not x.startswith("= "))
        terms, end, _ = body.partition(TERMS_END)
        for text in dict.fromkeys([body, terms + end, terms]):
            rows += [(name, text), *((name, f"{title}\n{text}") for title in titles)]
    return spark.createDataFrame(rows, "license_id string, text string")


def find_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id column, licenses) of every row: the sorted ids of all known texts that it is or has as a paragraph or line.

    ``known`` holds (license_id, text).  Texts without a licence, null and empty
    ones have an empty list.  Rows with the same id share what they hold."""
    table = known.select("license_id", _digests(F.col("text"))[0].alias("digest")).distinct()
    held = docs.select(F.col(f"`{id_column}`").alias("id"), F.explode(_digests(F.col(f"`{text_column}`"))).alias("digest"))
    found = held.join(table, "digest").groupBy("id").agg(F.sort_array(F.collect_set("license_id")).alias("licenses"))
    rows = docs.select(F.col(f"`{id_column}`").alias("id")).join(found, "id", "left")
    return rows.select(F.col("id").alias(id_column), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
