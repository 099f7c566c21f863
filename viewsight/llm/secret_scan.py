"""Credentials in documents, with false positives removed by a random forest.

Candidates are long runs of key characters with a digit. Features describe a
candidate itself, the path it comes from and the words around it; a forest learned from
reviewed findings tells keys from serial numbers, identifiers and the like. All steps are
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_CHARS = "A-Za-z0-9+/_-"
SHORTEST = 16
# A signed web token (three parts with dots), or a run of key characters with the padding of base64. Other equals signs assign a value.
RUN = f"eyJ[\\w-]+\\.eyJ[\\w-]+\\.[\\w-]+|[{KEY_CHARS}]{{{SHORTEST},}}+(?:={{1,2}}+(?![{KEY_CHARS}]))?"

# Words that name a credential, and ordinary words that identifiers are made of.
SECRET_WORDS = "token|secret|passw|pwd|api|auth|bearer|credential|private|access|key"
DICTIONARY = (
    "about access after and app are back base build cache class client code config content data date debug default demo dev doc error event "
    "example file first for from group home image index info input item last line link list local log main menu model module name new node not "
    "number object order output page part path post prod public query read release request result root sample script section server service session "
    "size source start state static status string style system table tag temp test text the theme this time title tmp type update user value version "
    "video view web with work"
).split()
TEST_PATHS = "test|example|sample|demo|mock|fixture|doc"

FEATURES = ["length", "kinds", "changes", "variety", "digits", "coverage", "test_path", "named", "assigned", "quoted", "followed"]


def candidates(docs: DataFrame, path: str | None = "source") -> DataFrame:
    """(doc_id, position, place, value, ...FEATURES) of every candidate: at least 16 key characters in a row, one of them a digit.

    `position` is the number of the word that holds it (white space separates words), `place` the
    number of the run of key characters within that word: minified code, a query string or a line of
    CSV can be one word with many. `path` names the column that says where a
    document comes from, if there is one. Null texts have no candidates.
    """
    words = docs.select("doc_id", (F.col(path) if path else F.lit("")).alias("path"), F.split("text", "[ \\t-\\r]+").alias("words"))

    def finding(word: Column, i: Column) -> Column:
        near = F.struct(
            i.alias("position"), word.alias("word"),
            F.array_join(F.slice("words", F.greatest(i - 1, F.lit(1)), F.least(i, F.lit(2))), " ").alias("before"),
            F.coalesce(F.get("words", i + 1), F.lit("")).alias("after"),
        )
        return F.when((F.length(word) >= SHORTEST) & word.rlike(RUN) & word.rlike("[0-9]"), near)

    found = words.select("doc_id", "path", F.explode(F.filter(F.transform("words", finding), lambda x: x.isNotNull())).alias("at"))
    found = found.select("doc_id", "path", "at.*").withColumn("runs", F.regexp_extract_all("word", F.lit(RUN), F.lit(0)))
    found = found.withColumn("gaps", F.split("word", RUN))

    def candidate(value: Column, i: Column) -> Column:
        # The run before may be the name that this one is assigned to.
        name = F.when(i == 0, F.concat("before", F.lit(" "))).otherwise(F.get("runs", i - 1))
        return F.struct(
            i.alias("place"), value.alias("value"), F.concat(name, F.get("gaps", i)).alias("left"), F.get("gaps", i + 1).alias("right"),
            F.when(i == F.size("runs") - 1, F.col("after")).otherwise("").alias("next"),
        )

    found = found.select("doc_id", "path", "position", F.explode(F.transform("runs", candidate)).alias("at"))
    found = found.select("doc_id", "path", "position", "at.*").where(F.col("value").rlike("[0-9]"))
    size = F.length("value")
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace("value", "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")
    before = F.lower("left")
    return found.select(
        "doc_id", "position", "place", "value",
        size.cast("double").alias("length"),
        F.size(F.array_distinct(F.split(classes, ""))).cast("double").alias("kinds"),
        (F.length(classes) / size).alias("changes"),
        (F.size(F.array_distinct(F.split("value", ""))) / size).alias("variety"),
        (F.length(F.regexp_replace("value", "[^0-9]", "")) / size).alias("digits"),
        (1 - F.length(F.regexp_replace(F.lower("value"), "|".join(DICTIONARY), "")) / size).alias("coverage"),
        F.coalesce(F.lower("path").rlike(TEST_PATHS), F.lit(False)).cast("double").alias("test_path"),
        before.rlike(SECRET_WORDS).cast("double").alias("named"),
        before.rlike("[=:]").cast("double").alias("assigned"),
        (F.col("left").rlike("[\"'`]$") | F.col("right").rlike("^[\"'`]")).cast("double").alias("quoted"),
        F.col("next").rlike("^[A-Za-z]").cast("double").alias("followed"),
    )


def train(findings: DataFrame, max_rows: int = 20_000, trees: int = 20, depth: int = 5) -> PipelineModel | None:
    """A forest learned from candidates with `is_secret` (0 or 1), at most `max_rows` of them, chosen by a hash.

    Without findings of both kinds there is nothing to learn, and no forest.
    """
    reviewed = findings.where("is_secret in (0, 1)").withColumn("label", F.col("is_secret").cast("double"))
    sample = reviewed.orderBy(F.xxhash64("doc_id", "position", "place"), "value").limit(max_rows).select("label", *FEATURES)
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=17)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)


def find_secrets(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5, path: str | None = "source") -> DataFrame:
    """(doc_id, position, place, value_sha256, length, likelihood) of the candidates that the forest holds for secrets.

    The secret itself is not returned, only its digest. Without a forest every candidate is kept, with likelihood 1.
    """
    scored = candidates(docs, path).withColumn("likelihood", F.lit(1.0))
    if model is not None:
        scored = model.transform(scored).withColumn("likelihood", vector_to_array("probability")[1])
    return scored.where(F.col("likelihood") >= threshold).select(
        "doc_id", "position", "place", F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("int").alias("length"), "likelihood"
    )
