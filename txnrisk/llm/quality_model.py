"""A text quality classifier: a factorisation machine over words, structure and length.

The machine scores each text by the weights of its features and by the low-rank interactions of all pairs of them.
The interactions take linear time: half of the squared sum less the sum of squares, for each factor.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.staging import staged

#: Labelled documents to fit on, at most; the smallest hashes of ``doc_id`` are taken.
FIT_ROWS = 20_000
HASHED_WORDS = 4096
FACTORS = 4
#: From this score on a text is predicted to be good.
GOOD_FROM = 0.3

_SHARES = {
    "symbols": "regexp_count(_text, '[^\\\\p{L}\\\\p{N}\\\\s.,]')",
    "capitals": "regexp_count(_text, '\\\\p{Lu}')",
    "digits": "regexp_count(_text, '[0-9]')",
}


def features(docs: DataFrame) -> DataFrame:
    """``docs`` with a vector of hashed words, structure shares and length; null texts count as empty."""
    words = F.filter(F.split(F.lower("_text"), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    counted = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", words)
    counted = counted.withColumn("_distinct", F.array_distinct("_words"))
    measured = counted.withColumns(
        {
            **{f"_{name}": F.expr(f"coalesce(try_divide({count}, length(_text)), 0D)") for name, count in _SHARES.items()},
            "_repeats": F.expr("coalesce(1 - try_divide(size(_distinct), size(_words)), 0D)"),
            "_word_length": F.expr("coalesce(try_divide(length(_text), 10 * size(_words)), 0D)"),
            "_length": F.log1p(F.length("_text")) / 10,
        }
    )
    hashed = HashingTF(inputCol="_distinct", outputCol="_hashed", numFeatures=HASHED_WORDS, binary=True).transform(measured)
    scaled = Normalizer(inputCol="_hashed", outputCol="_scaled").transform(hashed)
    structure = [*(f"_{name}" for name in _SHARES), "_repeats", "_word_length", "_length"]
    joined = VectorAssembler(inputCols=["_scaled", *structure], outputCol="features").transform(scaled)
    return joined.drop("_text", "_words", "_distinct", "_hashed", "_scaled", *structure)


def fitted(spark: SparkSession, docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> PipelineModel | None:
    """The machine fitted on labelled documents (``doc_id``, ``quality`` 0 or 1); none if a label has no document."""
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    taken = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(taken), "doc_id")
    sample = staged(spark, features(rows).select("features", F.col("quality").cast("double").alias("label")), "labelled")
    if sample.select("label").distinct().count() < 2:
        return None
    machine = FMClassifier(factorSize=FACTORS, maxIter=150, stepSize=0.05, regParam=1e-5, seed=1)
    return PipelineModel([machine.fit(sample)])


def scored(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` from 0 to 1, and ``predicted``. Without a model every score is 0.5."""
    if model is None:
        rows = docs.select("doc_id", F.lit(0.5).alias("score"))
    else:
        rows = model.transform(features(docs.select("doc_id", "text")))
        rows = rows.select("doc_id", vector_to_array("probability")[1].alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
