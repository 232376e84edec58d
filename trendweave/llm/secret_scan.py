"""Secret scanning: key-like strings, with a random forest that removes the false positives.

A candidate is whatever is assigned to the name of a credential, or a run of at
least ``MIN_LENGTH`` letters, digits and key symbols with a digit in it.  The forest sees its length, how its characters change from
one to the next, how much of it dictionary words or word-like runs cover, whether
it is part of a path, and the words next to it.  It learns from the documents'
own plain cases and from made-up keys and look-alikes.  Everything is DataFrame and ML pipeline code.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendweave.llm.common import keyed_texts
from trendweave.llm.secret_examples import examples
from trendweave.session import broadcast_if_small, scratch_table

MIN_LENGTH = 16
CONTEXT = 40
# Words that name a credential, and the signs that assign one.
CREDENTIAL = r"(?i:secret|token|passw|credential|api.?key|access.?key|private.?key|auth(?!or(?!i)))"
LAST_WORD = r"[\w.-]*\W*(?i:(?:is|was|bearer|basic)\W+)?$"
ASSIGNED = r"""[=:]\s*["']?$"""
# A credential's name with what may stand between it and the value; then the value, in quotes or up to a blank.
NAME = rf"""(?<![\w.-])[\w.-]{{0,80}}?{CREDENTIAL}[\w.-]{{0,40}}["']?\s{{0,4}}[=:]{{1,3}}>?\s{{0,4}}(?i:(?:bearer|basic)\s{{1,4}})?"""
VALUE = r"""(?:"[^"\n]+"|'[^'\n]+'|["']?[^\s"'=:](?:[^\s"']*[^\s"',;.)\]}])?)"""
# A run does not take in the sign that assigns a value to it, only the padding at its end.
RUN = rf"(?<![\w+/-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{{{MIN_LENGTH},}}+(?!=+\w)={{0,2}}"
CANDIDATE = f"{NAME}{VALUE}|{RUN}"
# A value that stands for another one, or for none.
REFERENCE = r"^[$<{%]|[(\[]|^\*+$|^(?i:none|null|true|false|required)$|^[A-Za-z_]+\.[A-Za-z_.]+$"
FEATURES = ["length", "digits", "capitals", "changes", "variety", "hex", "dictionary", "word_like", "symbols", "reference", "in_path", "named",
            "password", "assigned", "quoted"]
# The forest is fitted on about this many labelled findings, drawn by a hash.
TRAINING_FINDINGS = 20_000
EXAMPLES = 8000
TREES, DEPTH = 30, 9
THRESHOLD = 0.5
REPLACEMENT = "[SECRET]"


def _count(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def candidates(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text_key, candidate, before, after``: every place of a candidate with the text next to it.

    ``row`` numbers the rows of ``docs``.  ``before`` reaches back to the candidate before at
    most, since a name there belongs to that one.
    """
    texts = keyed_texts(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text_key",
                                     F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("match"),
                                     F.split("text", CANDIDATE, -1).alias("left"))
    places = F.arrays_zip("match", "left", F.slice("left", F.lit(2), F.size("left")).alias("right"))
    found = texts.where(F.size("match") > 0).select("row", "doc_id", "text_key", F.explode(places).alias("p")) \
        .where("p.match is not null")
    lead = F.regexp_extract("p.match", f"^{NAME}[\"']?(?=[^=:])", 0)
    value = F.substring(F.col("p.match"), F.length("lead") + 1, F.length("p.match"))
    candidate = F.regexp_replace(value, "[\"']$", "")
    return (found.withColumn("lead", lead).withColumn("candidate", candidate).where("trim(candidate) != ''")
            .select("row", "doc_id", "text_key", "candidate", F.right(F.concat("p.left", "lead"), F.lit(CONTEXT)).alias("before"),
                    F.left(F.concat(F.substring(value, F.length("candidate") + 1, F.lit(1)), F.coalesce("p.right", F.lit(""))),
                           F.lit(CONTEXT)).alias("after")))


def _described(found: DataFrame) -> DataFrame:
    """The candidates with their features; dictionary words are those that stand next to more than one candidate."""
    letters = lambda c: F.filter(F.split(F.lower(c), r"[^\p{L}]+"), lambda w: F.length(w) >= 3)
    words = (found.select(F.explode(F.array_distinct(letters(F.concat_ws(" ", "before", "after")))).alias("word"))
             .groupBy("word").count().where("count > 1").select("word"))
    words = broadcast_if_small(scratch_table(words, "context-words"))
    parts = found.select("candidate").distinct().select("candidate", F.explode(letters(F.col("candidate"))).alias("word"))
    covered = parts.join(words, "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    c, size = F.col("candidate"), F.length("candidate")
    return found.join(covered, "candidate", "left").select(
        "row", "doc_id", "text_key", "candidate", "before", "after",
        size.cast("double").alias("length"), (_count(c, "[0-9]") / size).alias("digits"), (_count(c, "[A-Z]") / size).alias("capitals"),
        (_count(c, "(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]") / size).alias("changes"),
        (F.size(F.array_distinct(F.split(c, ""))) / size).alias("variety"),
        c.rlike("^([0-9a-f-]+|[0-9A-F-]+)$").cast("double").alias("hex"), (F.coalesce("covered", F.lit(0)) / size).alias("dictionary"),
        (_count(c, "[A-Z]?[a-z]{4,}|[A-Z]{5,}") / size).alias("word_like"), (_count(c, "[A-Za-z0-9]") / size).alias("symbols"),
        c.rlike(REFERENCE).cast("double").alias("reference"),
        (c.contains("/") | F.col("before").rlike(r"[/\\.]$")).cast("double").alias("in_path"),
        F.col("before").rlike(CREDENTIAL + LAST_WORD).cast("double").alias("named"),
        F.col("before").rlike("(?i:passw)" + LAST_WORD).cast("double").alias("password"), F.col("before").rlike(ASSIGNED).cast("double").alias("assigned"),
        (F.col("before").rlike("[\"']$") & F.col("after").rlike("^[\"']")).cast("double").alias("quoted"))


def _label_by_rule() -> Column:
    """1 or 0 for a finding whose nature is plain from its form, null for any other.

    A mixed string that is assigned to a named credential is a secret.  A plain
    number and a string that is mostly dictionary words are not, unless they are
    a password.
    """
    plain = ((F.col("digits") == 1) | (F.col("dictionary") > 0.6)) & (F.col("password") == 0)
    sure = (F.col("named") == 1) & (F.col("assigned") == 1) & (F.col("digits") < 1) & (F.col("changes") > 0.1) & (F.col("reference") == 0)
    return F.when(plain, 0.0).when(sure, 1.0)


def labelled_by_rule(found: DataFrame) -> DataFrame:
    """The findings that are plain cases, with ``label`` 1 or 0; the others are left out."""
    return found.withColumn("label", _label_by_rule()).where("label is not null")


def made_up_findings(spark: SparkSession, seed: int, count: int) -> DataFrame:
    """Made-up secrets and look-alikes with their features and ``label``."""
    made_up = scratch_table(spark.createDataFrame(examples(seed, count)), "made-up-texts")
    return _described(scratch_table(candidates(made_up), "made-up-candidates")).join(F.broadcast(made_up.select("doc_id", "label")), "doc_id")


def train(labelled: DataFrame) -> RandomForestClassificationModel | None:
    """A forest from findings with features and ``label``; None unless both labels occur."""
    counts = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    share = min(1.0, TRAINING_FINDINGS / sum(counts.values()))
    drawn = labelled.where(F.pmod(F.xxhash64("candidate"), F.lit(1 << 20)) < share * (1 << 20))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(drawn).select("features", "label")
    return forest.fit(rows) if rows.select("label").distinct().count() == 2 else None


def scan(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``doc_id, candidate, score, secret, text_key`` for each distinct candidate of each document.

    The score is the highest of the candidate's places in the document.

    ``findings`` are labelled examples: ``text`` around a ``candidate``, with
    ``label`` 1 for a secret and 0 for none.  Without them, the documents' own
    plain cases and made-up ones serve.  If the examples hold only one label, a finding counts as
    a secret if a rule for plain cases says so, and any other is returned with score 0.  Null and empty texts have no
    candidates.  Other columns are ignored.
    """
    found = scratch_table(_described(scratch_table(candidates(docs), "candidates")), "findings")
    if findings is None:
        own = labelled_by_rule(found).select(*FEATURES, "candidate", "label")
        share = F.least(F.lit(1.0), F.lit(float(EXAMPLES)) / F.lit(max(1, own.count())))
        own = own.where(F.pmod(F.xxhash64("candidate"), F.lit(1 << 20)) < share * (1 << 20))
        labelled = own.unionByName(made_up_findings(docs.sparkSession, 1, EXAMPLES).select(*own.columns))
    else:
        examples = findings.select(F.xxhash64("text", "candidate").alias("doc_id"), "text", "candidate", "label")
        labelled = _described(scratch_table(candidates(examples), "examples")).join(
            examples.select("doc_id", "candidate", F.col("label").cast("double").alias("label")), ["doc_id", "candidate"])
    model = train(scratch_table(labelled, "labelled-findings"))
    if model is None:
        scored = found.withColumn("score", F.coalesce(_label_by_rule(), F.lit(0.0)))
    else:
        scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found)) \
            .withColumn("score", F.get(vector_to_array("probability"), F.lit(1)))
    scored = scored.groupBy("row", "doc_id", "text_key", "candidate").agg(F.max("score").alias("score"))
    return scored.select("doc_id", "candidate", "score", (F.col("score") >= THRESHOLD).alias("secret"), "text_key")


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """``docs`` with every found secret in ``text`` replaced; all rows and columns stay."""
    found = (findings.where("secret").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
             .agg(F.sort_array(F.collect_set(F.struct(F.length("candidate").alias("n"), "candidate")), asc=False).alias("_secrets")))
    # A short secret may be part of ordinary words, which stay.
    alone = lambda s: F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), F.replace(s, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E(?![\p{L}\p{N}])"))
    cleaned = F.aggregate(F.coalesce("_secrets.candidate", F.array().cast("array<string>")), F.col("text"),
                          lambda text, secret: F.when(F.length(secret) >= MIN_LENGTH, F.replace(text, secret, F.lit(REPLACEMENT)))
                          .otherwise(F.regexp_replace(text, alone(secret), F.lit(REPLACEMENT))))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(found, same, "left").withColumn("text", cleaned).select(*docs.columns)
