"""Quality rules whose cutoffs follow from the corpus itself.

Fixed base rules reject very short and very repetitive texts. Beyond them, a document is
judged against its own kind: for every language and source, mergeable quantile sketches
describe how symbol-heavy, long-worded and line-repeating the texts usually are, and a
document far outside that range is rejected. The fewer documents a group has, the more its
range leans on that of its language, and a rare language's on that of the whole corpus. Junk must not widen
the range it is judged by: texts that fail the base rules are left out of the sketches, copies
count once, and the narrower side of the distribution gives the spread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import SPACES, bind, if_small, spare_name, words_of
from tessera.session import stage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Per measure, the least spread assumed around the median. It keeps a group whose texts
#: are nearly all alike from rejecting a text with a single odd line or symbol.
LEAST_SPREAD = {"symbol_share": 0.005, "word_length": 0.5, "dup_line_share": 0.1}
#: Measures that count against a text when low, too.
TWO_SIDED = {"word_length"}


def repeated_words(words: Column) -> Column:
    """How many words lie in 3-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash. Most texts repeat none, which a count of distinct
    hashes tells. In the others the windows are sorted by hash, so that equal ones are
    neighbours: the cost is that of one sort however repetitive the text is.
    """
    hashes = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    ).otherwise(F.array().cast("array<bigint>"))

    def again(s: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(s, lambda x, k: x.h.eqNullSafe(F.get(s, k - 1).h) | x.h.eqNullSafe(F.get(s, k + 1).h)),
            lambda x: x.i))

    def covered(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(
            bind(placed, lambda s: bind(again(s), covered)))

    return bind(hashes, count)


def duplicate_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, SPACES, "")) > 0)
    return bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def line_count(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, "\n", "")) + 1


def thresholds(measured: DataFrame, width: float, even_docs: int, accuracy: int) -> DataFrame:
    """Lowest and highest accepted value of every measure, per language and source.

    ``measured`` holds lang, source and the measures. The accepted range is the median plus
    or minus ``width`` times the distance to the nearer quartile: junk on one side moves only
    the quartile on that side, as long as it is less than half of the group. Where it is more,
    the group's range still ends at twice the reach of its language's.
    """
    names = list(LEAST_SPREAD)
    fine = stage(measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, F.lit(accuracy)).alias(m) for m in names]
    ).withColumn("all", F.lit(0)))

    def merged(key: str, tag: str) -> DataFrame:
        return fine.groupBy(F.col(key).alias(f"{tag}_key")).agg(
            F.sum("n").alias(f"{tag}_n"), *[F.kll_merge_agg_double(m).alias(f"{tag}_{m}") for m in names])

    language, corpus = merged("lang", "lang"), merged("all", "all")
    wide = (fine.join(language, fine["lang"].eqNullSafe(language["lang_key"]))
            .join(corpus, F.col("all") == F.col("all_key")))

    def usual(sketch: Column, least: float) -> tuple[Column, Column]:
        low, mid, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(rank)) for rank in (0.25, 0.5, 0.75))
        return mid, width * F.greatest(F.least(high - mid, mid - low), F.lit(least))

    def leaning(own: tuple[Column, Column], n: str, wider: tuple[Column, Column]) -> tuple[Column, Column]:
        """``own`` range, drawn to the wider one; both count alike at ``even_docs`` documents."""
        weight = F.col(n) / (F.col(n) + even_docs)
        return tuple(weight * a + (1 - weight) * b for a, b in zip(own, wider))

    limits = []
    for m, least in LEAST_SPREAD.items():
        wider = leaning(usual(F.col(f"lang_{m}"), least), "lang_n", usual(F.col(f"all_{m}"), least))
        mid, reach = leaning(usual(F.col(m), least), "n", wider)
        limits.append(F.least(mid + reach, wider[0] + 2 * wider[1]).alias(f"max_{m}"))
        if m in TWO_SIDED:
            limits.append(F.greatest(mid - reach, wider[0] - 2 * wider[1]).alias(f"min_{m}"))
    return wide.select("lang", "source", *limits)


def measure(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with one more column, named by ``into``: the counts that the rules need."""
    text = F.coalesce(F.col("text"), F.lit(""))
    word_chars = F.length(F.translate(text, SPACES, ""))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    return docs.withColumn(into, bind(words_of(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), duplicate_lines(text).cast("long").alias("n_dup_lines"),
        repeated_words(w).alias("n_repeat_words"), line_count(text).alias("n_lines"), F.xxhash64(text).alias("text_key"))))


def judge(counted: DataFrame, facts: str, into: str, width: float = 6.0, even_docs: int = 50,
          accuracy: int = 800) -> DataFrame:
    """``counted``, a stored table with the counts in column ``facts``, with the verdict in their place."""
    q = F.col(facts)
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEAT_PERCENT * q.n_words)
    measured = counted.where(~failed).select(
        "lang", "source", q.text_key.alias("text_key"), (q.n_symbols / q.word_chars).alias("symbol_share"),
        (q.word_chars / q.n_words).alias("word_length"), (q.n_dup_lines / q.n_lines).alias("dup_line_share"))
    limits = stage(thresholds(measured.distinct(), width, even_docs, accuracy))
    usual = spare_name(counted, "usual_range")
    limits = if_small(limits.select(F.struct(*limits.columns).alias(usual)))

    at = F.col(usual)
    within = ((q.n_symbols / F.greatest(q.word_chars, F.lit(1)) <= at.max_symbol_share)
              & (q.n_dup_lines / q.n_lines <= at.max_dup_line_share)
              & (q.word_chars / F.greatest(q.n_words, F.lit(1))).between(at.min_word_length, at.max_word_length))
    verdict = F.struct(
        *[q[m].alias(m) for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(True))).alias("kept"))
    same = F.col("lang").eqNullSafe(at.lang) & F.col("source").eqNullSafe(at.source)
    return counted.join(limits, same, "left").withColumn(into, verdict).drop(facts, usual)


def assess(docs: DataFrame, into: str = "quality", width: float = 6.0, even_docs: int = 50,
           accuracy: int = 800) -> DataFrame:
    """``docs`` with one more column, named by ``into``: measures, ``base_failed`` and ``kept``.

    ``docs`` needs text, lang and source; other columns pass through whatever their names,
    but ``into`` must be a new name. Every row is judged by itself, so repeated rows get the
    same verdict. A NULL or blank text has no words and fails the base rules; NULL languages
    and sources form groups of their own; an empty table gives an empty result.
    """
    facts = spare_name(docs, "measures")
    return judge(stage(measure(docs, facts)), facts, into, width, even_docs, accuracy)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns as they were."""
    verdict = spare_name(docs, "quality")
    return assess(docs, into=verdict).where(F.col(verdict).kept).drop(verdict)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    counted = stage(measure(docs, "measures").drop("text"))
    return judge(counted, "measures", "quality").select("doc_id", "quality.*")
