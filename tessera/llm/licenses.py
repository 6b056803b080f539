"""Licence recognition by sentence identifiers and ordered rules.

A text is reduced to its words and the places where a sentence may start or end. Known licence
sentences are looked up between such places, and the resulting sequence of identifiers is matched
against ordered rules. A known sentence may itself run across line breaks, colons or abbreviations.
Notices open in many ways ("released under the", an SPDX tag); all are read as one.
A rule takes its sentences out of the sequence, so that a long licence text is not also reported as
its shorter relatives; what no rule takes is reported as left over.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import bind
from tessera.llm.license_rules import OPENING, RULES, known_sentences

#: Every known sentence has one of these, so a text without any is spared the rest.
HINT = (r"(?i)licen[sc]|permission|redistribut|free software|warrant|rights[^a-z0-9]+reserved|public[^a-z0-9]+domain"
        r"|under[^a-z0-9]+(an?[^a-z0-9]+|the[^a-z0-9]+)?(terms|cc|l?a?gpl|gnu|mpl|epl|apache|creative|mit|bsd|isc|zlib|boost|eclipse|mozilla)")
#: Where a sentence may end: at a line break or bracket, or at a mark that no letter or digit follows.
MAYBE_END = r"[\r\n()]|[.,:;!?](?![a-z0-9])"


def marked_words(text: Column) -> Column:
    """The lower-case words of a text, divided by a line feed where a sentence may end, else by a blank.

    Whatever opens a notice before the licence's name becomes "licensed under".
    """
    ends = F.regexp_replace(F.concat(F.lit("\n"), F.lower(text), F.lit("\n")), MAYBE_END, "\n")
    words = F.regexp_replace(F.regexp_replace(ends, r"[^a-z0-9\n]+", " "), r" ?\n[ \n]*", "\n")
    return F.regexp_replace(words, f"(?<=\n)(?:{OPENING.replace(' ', '[ \n]')})", "licensed under ")


def sentences(text: Column, known: dict[str, str]) -> Column:
    """The known sentences of a text, in order; of those with the same start, the longest."""
    either = "|".join(s.replace(" ", "[ \n]") for s in sorted(known, key=len, reverse=True))
    found = F.regexp_extract_all(marked_words(text), F.lit(f"(?<=\n)(?:{either})(?=\n)"), F.lit(0))
    return F.transform(found, lambda s: F.translate(s, "\n", " "))


def identifiers(found: Column, known: dict[str, str]) -> Column:
    """Identifiers of known sentences, in order."""
    texts = F.array(*map(F.lit, known))
    names = F.array(*map(F.lit, known.values()))
    return F.transform(found, lambda s: F.get(names, (F.array_position(texts, s) - 1).cast("int")))


def match_rules(ids: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """(licenses, rest): licences whose runs occur in ``ids``, and the identifiers left over."""
    table_of = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(f" {'  '.join(run)} ").alias("run"))
                         for name, run in rules])
    start = F.struct(F.array().cast("array<string>").alias("licenses"),
                     F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("rest"))
    end = F.aggregate(table_of, start, lambda acc, rule: F.when(
        F.contains(acc.rest, rule.run),
        F.struct(F.array_union(acc.licenses, F.array(rule.license)).alias("licenses"),
                 F.replace(acc.rest, rule.run, F.lit(" | ")).alias("rest"))).otherwise(acc))
    return bind(end, lambda e: F.struct(e.licenses.alias("licenses"), F.filter(
        F.split(e.rest, "[ |]+"), lambda x: x != "").alias("rest")))


def recognise(docs: DataFrame, into: str = "license", known: dict[str, str] | None = None,
              rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """``docs`` with one more column: (sentences, licenses, rest).

    sentences are the identifiers found, in text order; licenses the licences of the rules that
    match, each once, in rule order; rest the identifiers that no rule uses. All three are empty
    for a NULL text and for one without licence sentences. Rows are judged one by one, so repeated
    rows agree; other columns pass through, and ``into`` must be a new name.
    """
    known = known_sentences() if known is None else known
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<string>")
    ids = F.when(text.rlike(HINT), identifiers(sentences(text, known), known)).otherwise(none)
    judged = bind(ids, lambda i: F.struct(i.alias("sentences"), F.when(F.size(i) > 0, match_rules(i, rules)).otherwise(
        F.struct(none.alias("licenses"), none.alias("rest"))).alias("found")))
    return docs.withColumn(into, bind(judged, lambda j: F.struct(
        j.sentences.alias("sentences"), j.found.licenses.alias("licenses"), j.found.rest.alias("rest"))))


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that every document states, with the sentences they were recognised by."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return recognise(docs).select("doc_id", "license.*")
