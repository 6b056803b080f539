"""Secret scanning: candidate strings, then a random forest that removes the false positives.

Every run of 16 or more key characters in a text is a candidate, and so are a whole private key, the
password in a URL and the value assigned to a credential name, from 6 characters on and whatever
they are. A random forest, trained from labelled findings, decides from the candidate's length, its
kinds of characters and the changes between them, how much of it common words cover, whether it has a
form that services give their tokens, the path of the text and the words before and after it. The trained trees become one
column expression, so that scanning a corpus needs neither a shuffle nor a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import bind, spare_name, words_of
from tessera.llm.secret_examples import example_findings

SHORTEST = 16
CANDIDATE = r"[A-Za-z0-9_+/.\-]{16,}={0,2}"
#: A credential name, and one with the sign that assigns a value to it.
NAME = (r"(?i)(?:passw(?:or)?d|passphrase|pwd|[_-]pass|secret|token|credentials?|(?:api|access|private|auth)[ _-]?key)"
        r"(?:[_-][a-z0-9]{1,12}){0,3}[\"'\])]*")
ASSIGNED = NAME + r"\s?[:=]+>?\s?"
SHORTEST_ASSIGNED = 6
#: The assigned value: what the quotes hold, or all up to a blank, closing marks or the next name.
VALUE = (r"""[\"']?((?<=\")[^\s\"]{6,}|(?<=')[^\s']{6,}"""
         r"""|(?<![\"'])(?:(?![;,&]\w{1,40}[=:])[^\s\"']){6,}(?<![,;.)\]}>]))""")
#: The password in a URL, and a private key with the lines that frame it.
URL_PASSWORD = r"://[^\s:/@\"']{1,99}:([^\s/@\"']{4,99})@(?=[\w\[])"
KEY_BLOCK = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----[^-]{16,}(?:-----END [A-Z0-9 ]*PRIVATE KEY-----)?"
#: Beginnings by which services mark their tokens, a signed web token, and a private key.
TOKEN_FORM = (r"(?:^|[^A-Za-z0-9])(?:gh[opsur]_[A-Za-z0-9]{20}|github_pat_\w{20}|glpat-[\w\-]{16}|[sr]k_(?:live|test)_\w{16}"
              r"|sk-[\w\-]{20}|A[KS]IA[0-9A-Z]{16}|xox[abeprs]-[\w\-]{10}|AIza[\w\-]{30}|npm_\w{30}|hf_[A-Za-z]{30}"
              r"|eyJ[\w\-]{8,}\.eyJ[\w\-]{8,}\.[\w\-]{16}|-----BEGIN )")
MASK = "[secret]"
#: Labelled findings used for training, at most.
TRAINING_ROWS = 50_000

CREDENTIAL = r"(?i)(token|secret|passw|pwd|api.?key|auth|bearer|credential|private|access.?key|://[^\s:/@]+:$)"
HARMLESS = r"(?i)(commit|sha\d|checksum|md5|digest|hash|uuid|guid|revision|integrity|build|request)"
#: Words after a value that say that it isn't a real one.
MADE_UP = r"(?i)\b(example|sample|placeholder|dummy|fake|invented|made.up|not real)"
TEST_PATH = r"(?i)(test|example|sample|fixture|mock|docs?/)"
#: Common words and word parts of identifiers, placeholders and prose.
DICTIONARY = ("your|here|goes|insert|example|sample|dummy|change|me|test|password|secret|token|value|user|name|get|set|"
              "service|handler|config|list|file|data|http|www|com|org|the|and|for|with|that|ing|tion|ation|ment|able|ble|"
              "ness|ver|ein|lich|keit|heit|ung|schaft|sch|que|ción|mente|dad|elle|eau|er|en|es|on|an|in|re|th|xxx|000")


#: Code that refers to a value kept elsewhere: a call, a variable, a dotted name or a placeholder in brackets.
REFERENCE = r"^[$%]?[<{(\[]|^\$[A-Za-z_]+$|^[A-Za-z_]\w*[(\[]|^[A-Za-z_]+([.:/]+[A-Za-z_]+)+\b"


def features(value: Column, before: Column, after: Column, path: Column) -> dict[str, Column]:
    """What the forest sees of a candidate."""
    size = F.greatest(F.length(value), F.lit(1))
    changed = lambda at: (F.length(F.regexp_replace(value, at, "~")) - F.length(value)) / size
    return {
        "length": F.length(value).cast("double"),
        "digit_changes": changed(r"(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"),
        "case_changes": changed(r"(?<=[a-z])(?=[A-Z])|(?<=[A-Z])(?=[a-z])"),
        "known_words": 1 - F.length(F.regexp_replace(F.lower(value), DICTIONARY, "")) / size,
        "separators": 1 - F.length(F.translate(value, "_-./", "")) / size,
        "named_secret": before.rlike(CREDENTIAL).cast("double"),
        "named_harmless": before.rlike(HARMLESS).cast("double"),
        "kinds": sum((value.rlike(kind).cast("double") for kind in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9_./-]")), F.lit(0.0)),
        "reference": value.rlike(REFERENCE).cast("double"),
        "token_form": value.rlike(TOKEN_FORM).cast("double"),
        "called_made_up": after.rlike(MADE_UP).cast("double"),
        "test_path": path.rlike(TEST_PATH).cast("double"),
    }


def tree_column(lines: Iterator[str], inputs: list[Column]) -> Column:
    """The prediction of one printed decision tree."""
    line = next(lines)
    if leaf := re.match(r"Predict: (\S+)", line):
        return F.lit(float(leaf[1]))
    at, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = tree_column(lines, inputs)
    next(lines)  # the line that repeats the condition for the other branch
    return F.when(inputs[int(at)] <= float(bound), low).otherwise(tree_column(lines, inputs))


def train(findings: DataFrame, trees: int = 20, depth: int = 6) -> list[str]:
    """The printed trees of a forest trained on labelled findings.

    ``findings`` has value, before, after, path and label (1: secret, 0: harmless). Rows with a NULL
    value or label are left out. At most ``TRAINING_ROWS`` are used.
    """
    known = findings.where("value IS NOT NULL AND label IS NOT NULL").limit(TRAINING_ROWS)
    seen = features(F.col("value"), *[F.coalesce(c, F.lit("")) for c in ("before", "after", "path")])
    rows = known.select(F.col("label").cast("double").alias("label"), *[c.alias(k) for k, c in seen.items()])
    model = RandomForestClassifier(featuresCol="seen", numTrees=trees, maxDepth=depth, seed=5).fit(
        VectorAssembler(inputCols=list(seen), outputCol="seen").transform(rows))
    return re.split(r"\n\s*Tree \d+ .*", model.toDebugString)[1:]


def score(forest: list[str], value: Column, before: Column, after: Column, path: Column) -> Column:
    """The share of trees that take a candidate for a secret."""
    seen_of = features(value, before, after, path)

    def votes(seen: Column) -> Column:
        inputs = [F.get(seen, F.lit(i)) for i in range(len(seen_of))]
        trees = [tree_column(filter(None, map(str.strip, t.split("\n"))), inputs) for t in forest]
        return sum(trees[1:], trees[0]) / len(trees)

    return bind(F.array(*seen_of.values()), votes)


def find_secrets(docs: DataFrame, forest: list[str], into: str = "secrets", path_column: str = "source",
                 least_score: float = 0.5) -> DataFrame:
    """``docs`` with one more column: an array of (word, value, score), empty if none is found.

    ``word`` is the number of the word that holds the value, or in which it starts. Lines of a private
    key may be found beside the whole key. Every row is scanned by itself, so
    repeated rows get the same findings; a NULL or empty text has none, and a NULL path counts as
    unknown. Other columns pass through; ``into`` must be a new name.
    """
    path = F.coalesce(F.col(path_column).cast("string"), F.lit(""))
    word_at = lambda w, i: F.coalesce(F.get(w, i), F.lit(""))

    keys = lambda t: F.regexp_extract_all(t, F.lit(CANDIDATE), F.lit(0))

    def values(x: Column, assigns: Column) -> Column:
        """Assigned values of a word, then the runs outside them."""
        lead = F.regexp_extract(x.lead, f"{NAME}\\s?[:=]*>?$", 0)
        whole = F.when(lead != "", F.concat_ws(" ", lead, x.text)).otherwise(x.text)
        runs = lambda t: F.when(t.contains("://"), F.concat(
            F.regexp_extract_all(t, F.lit(URL_PASSWORD), F.lit(1)), keys(F.regexp_replace(t, URL_PASSWORD, " ")))).otherwise(keys(t))
        both = bind(whole, lambda t: bind(F.regexp_extract_all(t, F.lit(ASSIGNED + VALUE), F.lit(1)), lambda v: F.when(
            F.size(v) > 0, F.concat(v, runs(F.regexp_replace(t, ASSIGNED + VALUE, " ")))).otherwise(runs(x.text))))
        return F.when(assigns, both).otherwise(runs(x.text))

    def candidates(w: Column, assigns: Column) -> Column:
        long_words = F.filter(F.transform(w, lambda x, i: F.struct(
            i.alias("word"), x.alias("text"), F.concat_ws(" ", word_at(w, i - 2), word_at(w, i - 1)).alias("lead"),
            F.concat_ws(" ", word_at(w, i + 1), word_at(w, i + 2), word_at(w, i + 3)).alias("next"))),
            lambda x: F.length(x.text) >= F.when(assigns, SHORTEST_ASSIGNED).otherwise(SHORTEST))
        return F.flatten(F.transform(long_words, lambda x: F.transform(values(x, assigns), lambda v: F.struct(
            x.word.alias("word"), v.alias("value"),
            F.concat_ws(" ", x.lead, F.call_function("substring_index", x.text, v, F.lit(1))).alias("before"),
            x.next.alias("after")))))

    def key_blocks(text: Column) -> Column:
        """Whole private keys, each at the word in which it starts."""
        lead = lambda v: F.call_function("substring_index", text, v, F.lit(1))
        return F.transform(F.regexp_extract_all(text, F.lit(KEY_BLOCK), F.lit(0)), lambda v: F.struct(
            F.size(words_of(lead(v))).alias("word"), v.alias("value"), F.lit("").alias("before"), F.lit("").alias("after")))

    single = bind(F.coalesce(F.col("text").rlike(ASSIGNED), F.lit(False)), lambda assigns: bind(
        words_of(F.col("text")), lambda w: candidates(w, assigns)))
    both = F.when(F.col("text").contains("PRIVATE KEY-----"), F.concat(key_blocks(F.col("text")), single)).otherwise(single)
    scored = F.transform(both, lambda c: F.struct(
        c.word.alias("word"), c.value.alias("value"), score(forest, c.value, c.before, c.after, path).alias("score")))
    return docs.withColumn(into, F.filter(scored, lambda c: c.score > least_score))


def mask_secrets(docs: DataFrame, forest: list[str]) -> DataFrame:
    """``docs`` with every found secret replaced by ``MASK`` wherever it stands in its text.

    A column ``n_chars`` is set to the new length where the text has changed.
    """
    found = spare_name(docs, "secrets")
    scanned = find_secrets(docs, forest, into=found)
    # longest first: a short secret may be part of a longer one
    ordered = F.reverse(F.array_sort(F.transform(F.col(found), lambda s: F.struct(F.length(s.value).alias("n"), s.value.alias("value")))))
    masked = F.aggregate(ordered, F.col("text"), lambda text, s: F.replace(text, s.value, F.lit(MASK)))
    changed = {"text": masked}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.size(found) > 0, F.length(masked).cast(kind)).otherwise(F.col("n_chars"))
    return scanned.withColumns(changed).select(*docs.columns)


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret in the documents: where it stands, its score and a digest instead of its value."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    found = find_secrets(docs, train(example_findings(spark)))
    return found.select("doc_id", F.explode("secrets").alias("s")).select(
        "doc_id", F.col("s.word").alias("word"), F.length("s.value").alias("n_chars"),
        F.sha2("s.value", 256).alias("value_sha256"), "s.score")
