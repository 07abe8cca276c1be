"""Secret scans: long random-looking strings, judged by a random forest.

Every run of characters that could be a key or token is a candidate, and so is a
shorter value given to a credential's name; most are no secrets.  A forest trained on labelled findings tells them apart by length, changes
between kinds of characters, known words inside, signs of a path or address and
the neighbouring words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.shared import join_small, stored

#: At least 16 characters of keys and tokens in a row, a digit among them.  "="
#: only ends them: before a value it belongs to the name.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}=*"
CREDENTIAL = r"(?i)(api|key|token|secret|passw|pwd|auth|bearer|credential|private)"
#: A value of at least 8 characters, a digit among them, given to a credential's name.
GIVEN = CREDENTIAL + r"""[\w.-]*["'`]?\s*[=:]\s*["'`]?(?=[^\s"'`,;&]*[0-9])([^\s"'`,;&]{8,})"""
#: Words that identifiers, paths and placeholders are made of.
KNOWN_WORDS = (
    "access", "account", "action", "admin", "after", "array", "asset", "base", "before", "build", "button", "cache",
    "case", "change", "class", "client", "code", "color", "commit", "config", "content", "context", "count", "create",
    "custom", "data", "date", "default", "delete", "demo", "device", "document", "download", "dummy", "edit", "element",
    "email", "error", "event", "example", "export", "field", "file", "filter", "first", "format", "function", "group",
    "handler", "header", "home", "host", "html", "http", "image", "import", "index", "info", "input", "insert", "issue",
    "item", "java", "last", "level", "library", "line", "link", "list", "local", "login", "main", "manager", "message",
    "method", "model", "module", "name", "number", "object", "option", "order", "output", "page", "param", "path",
    "photo", "place", "point", "post", "product", "project", "public", "query", "release", "report", "request",
    "response", "result", "sample", "script", "search", "section", "select", "server", "service", "session", "source",
    "start", "static", "status", "string", "style", "system", "table", "target", "template", "test", "text", "time",
    "title", "type", "update", "upload", "user", "value", "version", "video", "view", "widget", "window", "your")
FEATURES = ("length", "changes", "digits", "capitals", "hexadecimal", "known", "path", "named", "assigned", "quoted")
#: Labelled findings of each kind to learn from, at most.
TRAINING_FINDINGS = 5_000
TREES, DEPTH, SEED = 20, 6, 7


def candidates(documents: DataFrame) -> DataFrame:
    """Every candidate of every text: ``doc_id``, ``word_at`` (number of its
    white-space-separated word), ``value``, and the ``word`` with its neighbours."""
    found = documents.where(F.col("text").rlike(CANDIDATE) | F.col("text").rlike(GIVEN)).select(
        "doc_id", F.split("text", r"\s+").alias("words"))

    def given(i: Column) -> Column:
        nearby = F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1), F.get("words", i))
        return F.regexp_extract(nearby, GIVEN + r"\S*$", 2)

    at = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.get("words", i).rlike(CANDIDATE) | (
        F.get("words", i).rlike("[0-9]") & (given(i) != "")))
    shown = F.transform(at, lambda i: F.struct(
        i.alias("word_at"), F.get("words", i).alias("word"),
        F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("before"),
        F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"), given(i).alias("given")))
    each = found.select("doc_id", F.explode(shown).alias("found")).select("doc_id", "found.*")
    long = F.regexp_extract_all("word", F.lit(f"({CANDIDATE})"), F.lit(1))
    short = F.when((F.col("given") != "") & ~F.col("given").rlike(CANDIDATE), F.array("given")).otherwise(
        F.array().cast("array<string>"))
    return each.withColumn("value", F.explode(F.concat(long, short))).drop("given")


def with_features(found: DataFrame, dictionary: Sequence[str] = KNOWN_WORDS) -> DataFrame:
    """Add the columns of ``FEATURES``, all numbers, to candidates."""
    value, size = F.col("value"), F.length("value")

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size

    known = F.length(F.regexp_replace(F.lower(value), "|".join(sorted(dictionary, key=len, reverse=True)), ""))
    return found.withColumns({
        "length": size.cast("double"),
        "changes": share("[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "hexadecimal": (value.rlike("^([0-9a-f]+|[0-9A-F]+)$") & value.rlike("[A-Fa-f]")).cast("double"),
        "known": 1 - known / size,
        "path": F.col("word").rlike(r"://|@[\w-]+\.|/.*/|\.[a-z]{2,4}\b").cast("double"),
        "named": F.concat_ws(" ", "before", F.replace("word", "value", F.lit(""))).rlike(CREDENTIAL).cast("double"),
        "assigned": (F.col("before").rlike("[=:]$") | F.col("word").rlike("[=:][\"'`]?[A-Za-z0-9+_-]")).cast("double"),
        "quoted": F.col("word").rlike("[\"'`]").cast("double")})


def clear_secret() -> Column:
    """Whether a finding is a random-looking string after a credential's name, quoted or not."""
    return (F.col("changes") > 0.2) & (F.col("known") < 0.3) & (F.col("path") == 0) & (F.col("named") == 1)


def clear_findings(found: DataFrame) -> DataFrame:
    """Label the findings that need no judgement: a random-looking string after a
    credential's name is a secret; numbers, addresses, paths and strings made of
    known words are not.  Others are left out."""
    harmless = (F.col("digits") == 1) | (F.col("path") == 1) | (F.col("known") > 0.5)
    return found.withColumn("is_secret", F.when(clear_secret(), 1.0).when(harmless, 0.0)).where("is_secret is not null")


def scan(documents: DataFrame, findings: DataFrame | None = None, dictionary: Sequence[str] = KNOWN_WORDS) -> DataFrame:
    """All candidates in ``text`` with the forest's verdict.

    ``findings`` are labelled examples with ``value``, ``word``, ``before``,
    ``after`` and ``is_secret`` (0 or 1); without them the clear cases among the
    candidates themselves are used, up to ``TRAINING_FINDINGS`` of each kind.
    Returns ``doc_id``, ``word_at``, ``value``, ``probability`` and ``is_secret``.
    Null or empty texts have no candidates; a value that occurs twice is reported
    twice.  With labels of one kind only there is nothing to tell apart, and
    random-looking strings after a credential's name are taken for secrets.
    """
    found = stored(with_features(candidates(documents.select("doc_id", F.col("text").cast("string").alias("text"))),
                                 dictionary))
    labelled = clear_findings(found) if findings is None else with_features(findings, dictionary)
    each = [labelled.where(F.col("is_secret") == kind).select("is_secret", *FEATURES).orderBy(
        F.xxhash64("value")).limit(TRAINING_FINDINGS) for kind in (0, 1)]
    examples = stored(each[0].union(each[1]))
    if examples.select("is_secret").distinct().count() < 2:
        clear = clear_secret()
        return found.select("doc_id", "word_at", "value", clear.cast("double").alias("probability"),
                            clear.alias("is_secret"))
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    forest = RandomForestClassifier(labelCol="is_secret", numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(
        vectors.transform(examples))
    judged = forest.transform(vectors.transform(found)).withColumn(
        "probability", vector_to_array("probability")[1])
    return judged.select("doc_id", "word_at", "value", "probability", (F.col("probability") > 0.5).alias("is_secret"))


def redact(documents: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``found`` replaced by ``mark``.

    Rows are matched by ``doc_id``; those without one get the secrets of all
    rows without one replaced."""
    by_document = stored(found.where("is_secret").groupBy(F.col("doc_id").alias("_doc")).agg(
        F.sort_array(F.collect_set(F.struct(F.length("value").alias("n"), "value")), asc=False).alias("_secrets")))
    keyed = by_document.withColumn("_key", F.coalesce(F.col("_doc").cast("string"), F.lit(""))).drop("_doc")
    joined = join_small(documents.withColumn("_key", F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), keyed,
                        ["_key"], "left", cells=8 * F.size("_secrets"))
    cleaned = F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(
        F.aggregate("_secrets", F.col("text"), lambda text, s: F.replace(text, s["value"], F.lit(mark))))
    return joined.withColumn("text", cleaned).select(*documents.columns)
