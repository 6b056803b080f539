"""Labelled findings that the secret classifier learns from when the caller has none of their own.

All values are made up: they are hashes of row numbers in the shapes that credentials, checksums,
identifiers, placeholders and long words usually have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words before a value that stand for a credential, or for something harmless.
CREDENTIAL_NAMES = ["token =", "api_key:", "password =", "secret:", "auth_token =", "Bearer", "client_secret =",
                    "access key:", "TOKEN =", "private_key ="]
HARMLESS_NAMES = ["commit", "sha256:", "checksum =", "md5:", "uuid:", "request id", "revision", "digest:",
                  "integrity:", "build"]
#: Beginnings of tokens that services give out, and what may stand before a password in a URL.
TOKEN_STARTS = ["ghp_", "gho_", "github_pat_", "glpat-", "sk_live_", "sk-", "xoxb-", "npm_"]
URL_STARTS = ["postgres://app:", "see mysql://root:", "url = amqp://worker:", "https://deploy:", "redis://cache:"]
MADE_UP = ["is an example", "(placeholder)", "as a dummy", "# sample", "which is fake"]
PROSE = ["the", "with", "of this", "in a", "see", "und die", "de la", "para el", "file", "from"]
PATHS = ["src/app.py", "config/prod.env", "web", "notes.md", "deploy/settings.yml", "src3", "crawl"]
TEST_PATHS = ["tests/test_login.py", "docs/example.md", "fixtures/sample.json"]
PLACEHOLDERS = ["your-api-key-goes-here", "xxxxxxxxxxxxxxxxxxxxxxxx", "example-token-value-123", "changeme-changeme-changeme",
                "insert_your_secret_here", "dummy-password-for-test", "000000000000000000000000"]
#: What follows a credential name without being a secret: descriptions, references and placeholders.
NO_VALUES = ["required", "string", "optional", "invalid", "disabled", "expired", "missing", "boolean", "undefined", "changeme",
             "password", "xxxxxxxx", "********", "<password>", "<your-token>", "${DB_PASSWORD}", "$PASSWORD", "{{secret}}",
             "os.environ[KEY]", "getpass()", "get_token(user)", "self.password", "settings.SECRET", "process.env.TOKEN",
             "config.get(name)", "str(value)", "Optional[str]", "your_password", "function(a,b)", "128000", "String,"]
MARKS = ["!", "@", "#", "$", "%", "&", "*", "?", "+", "^"]
#: Parts of long words and identifiers.
PARTS = ["get", "user", "name", "service", "handler", "ver", "ein", "schaft", "lich", "tion", "ment", "heit", "ation",
         "config", "value", "list", "er", "en", "ung", "ing", "ble", "able", "dad", "mente", "ción", "que"]


def pick(options: list[str], salt: int) -> Column:
    """One of ``options`` for each row, the same in every run."""
    at = F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(options)))
    return F.get(F.array(*map(F.lit, options)), at.cast("int"))


def example_findings(spark: SparkSession, rows: int = 8000) -> DataFrame:
    """``rows`` findings: value, before, after, path and label (1: a secret, 0: harmless)."""
    hexed = F.sha2(F.concat_ws("-", F.lit("a"), "id"), 256)
    dense = F.translate(F.base64(F.unhex(F.sha2(F.concat_ws("-", F.lit("b"), "id"), 512))), "\r\n", "")
    length = (20 + F.pmod(F.xxhash64("id", F.lit(3)), F.lit(45))).cast("int")
    uuid = F.concat_ws("-", F.substring(hexed, 1, 8), F.substring(hexed, 9, 4), F.substring(hexed, 13, 4),
                       F.substring(hexed, 17, 4), F.substring(hexed, 21, 12))
    parts = F.array(*[pick(PARTS, 20 + i) for i in range(7)])
    word = F.array_join(F.slice(parts, F.lit(1), (4 + F.pmod(F.col("id"), F.lit(4))).cast("int")), "")
    long_word = F.when(F.pmod(F.xxhash64("id", F.lit(12)), F.lit(2)) == 0, F.initcap(word)).otherwise(word)
    snake = F.concat_ws("_", *[pick(PARTS, 30 + i) for i in range(5)])
    digits = F.translate(F.substring(hexed, 1, 18), "abcdef", "012345")
    size = (6 + F.pmod(F.xxhash64("id", F.lit(13)), F.lit(10))).cast("int")
    mixed = F.concat(dense.substr(F.lit(1), (size / 2).cast("int")), pick(MARKS, 14), dense.substr(F.lit(40), (size / 2).cast("int")))
    spoken = F.concat(F.initcap(pick(PARTS, 15)), F.substring(digits, 1, 1), pick(PARTS, 16), pick(["", *MARKS], 17),
                      F.substring(digits, 2, 2))
    plain = F.concat(pick(PARTS, 18), pick(PARTS, 19), F.lit("ed"))
    kind = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(26)).cast("int")
    secret = (kind < 5) | kind.isin(12, 13, 14, 18, 19, 20, 21)
    web_token = F.concat(F.lit("eyJhbGci"), dense.substr(1, 20), F.lit(".eyJzdWIi"), dense.substr(21, 30), F.lit("."),
                         F.translate(dense.substr(F.lit(41), length), "+/=", "-_"))
    key_block = F.concat(F.lit("-----BEGIN PRIVATE KEY-----\n"), dense, F.lit("\n"), dense, F.lit("\n-----END PRIVATE KEY-----"))
    value = (F.when(kind.isin(0, 1), F.substring(hexed, 1, 40)).when(kind == 2, F.upper(F.substring(hexed, 1, 40)))
             .when(kind == 3, dense.substr(F.lit(1), length)).when(kind == 4, F.concat(F.lit("key_live_"), dense.substr(1, 24)))
             .when(kind == 5, F.substring(hexed, 1, 40)).when(kind == 6, uuid).when(kind == 7, pick(PLACEHOLDERS, 4))
             .when(kind == 8, snake).when(kind == 9, digits)
             .when(kind == 12, mixed).when(kind == 13, spoken).when(kind == 14, dense.substr(F.lit(1), F.greatest(size, F.lit(8))))
             .when(kind == 18, F.concat(pick(TOKEN_STARTS, 50), F.translate(dense.substr(1, 40), "+/", "Ab")))
             .when(kind == 19, F.when(F.col("id") % 2 == 0, mixed).otherwise(spoken)).when(kind == 20, web_token)
             .when(kind == 21, key_block).when(kind == 22, dense.substr(F.lit(1), length)).when(kind == 23, spoken)
             .when(kind.isin(15, 16, 24, 25), pick(NO_VALUES, 40)).when(kind == 17, plain).otherwise(long_word))
    before = (F.when(kind.isin(18, 20), pick(PROSE + CREDENTIAL_NAMES[:3], 51)).when(kind == 19, pick(URL_STARTS, 52))
              .when(kind == 21, F.lit("")).when(secret | (kind == 7) | (kind > 14), pick(CREDENTIAL_NAMES, 5)).when(kind.isin(5, 6), pick(HARMLESS_NAMES, 6))
              .otherwise(pick(PROSE + CREDENTIAL_NAMES[:3], 7)))
    path = F.when(F.pmod(F.xxhash64("id", F.lit(8)), F.when(secret, 20).otherwise(4)) == 0, pick(TEST_PATHS, 9)
                  ).otherwise(pick(PATHS, 10))
    return spark.range(rows).select(value.alias("value"), before.alias("before"), F.when(kind.isin(22, 23), pick(MADE_UP, 53)).otherwise(pick(PROSE, 11)).alias("after"),
                                    path.alias("path"), secret.cast("double").alias("label"))
