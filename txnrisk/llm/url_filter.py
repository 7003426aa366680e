"""A URL filter: lists of rules first, and boosted trees over lexical features for the URLs that no rule decides.

Everything runs as Spark expressions and Spark's own learners; no user functions.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.llm.staging import staged

ALLOW, BLOCK = "allow", "block"
#: Rules of the form host/path with their verdicts.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}
#: Words in host names of advertising, adult, gambling and spam sites. They label URLs where nobody did by hand.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "casino", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
#: Labelled URLs to fit on, at most; the smallest hashes are taken.
FIT_ROWS = 20_000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _UPPER.lower()), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits ``host`` (or a domain above it) and starts ``path``; null if none does."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, start = rule.partition("/")
        own = F.concat(F.lit("."), "host").endswith(f".{name}") & F.col("path").startswith(slash + start)
        fits.append(F.when(own, F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``url``, ``host`` and ``path``) with lexical features; null URLs count as empty."""
    url = F.coalesce("url", F.lit(""))
    letters = F.array_distinct(F.filter(F.split("host", ""), lambda c: c != ""))
    size = F.length("host")

    def share(letter: Column) -> Column:
        return (size - F.length(F.replace("host", letter, F.lit("")))) / size

    entropy = F.aggregate(letters, F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    return urls.withColumns(
        {
            "f_length": F.length(url).cast("double"),
            "f_host_length": size.cast("double"),
            "f_depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
            "f_digits": F.coalesce(F.try_divide(F.regexp_count(url, F.lit("[0-9]")), F.length(url)), F.lit(0.0)),
            "f_entropy": entropy,
            "f_parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
            "suffix": F.substring_index("host", ".", -3),
        }
    )


FEATURES = ["f_length", "f_host_length", "f_depth", "f_digits", "f_entropy", "f_parameters", "f_suffix"]


class UrlModel:
    """Boosted trees and the statistics of host suffixes they use."""

    def __init__(self, trees: GBTClassificationModel | None, suffixes: DataFrame, usual: float):
        self.trees, self.suffixes, self.usual = trees, suffixes, usual

    def unwanted(self, urls: DataFrame) -> DataFrame:
        """``urls`` with the probability that each is unwanted, as ``unwanted``."""
        if self.trees is None:
            return urls.withColumn("unwanted", F.lit(self.usual))
        known = lexical(urls).join(self.suffixes, "suffix", "left")
        rows = self.trees.transform(_assembled(known.withColumn("f_suffix", F.coalesce("share", F.lit(self.usual)))))
        return rows.select(*urls.columns, vector_to_array("probability")[1].alias("unwanted"))


def _assembled(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)


def labelled_by_words(urls: DataFrame, words: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """``url`` and ``label``: 1 if a part of the host name is an unwanted word, else 0."""
    parts = F.split(host(F.col("url")), "[.-]")
    return urls.where("url is not null").select(
        "url", F.arrays_overlap(parts, F.array(*map(F.lit, words))).cast("double").alias("label")
    )


def fitted(spark: SparkSession, labelled: DataFrame, fit_rows: int = FIT_ROWS) -> UrlModel:
    """Trees fitted on labelled URLs (``url``, ``label`` 0 or 1). With one label only, all URLs get its share.

    The trees are fitted on ``fit_rows`` URLs at most. The statistics of host suffixes count all labelled URLs, but each
    URL that the trees are fitted on sees those of the others only, as its own label would give it away.
    """

    def with_features(urls: DataFrame) -> DataFrame:
        return lexical(urls.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url"))))

    counts = staged(
        spark,
        with_features(labelled).groupBy("suffix").agg(F.count("*").alias("n"), F.sum("label").alias("bad")),
        "url-suffixes",
    )
    total, bad = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("bad")).first()
    usual = bad / total if total else 0.0
    suffixes = counts.select("suffix", ((F.col("bad") + usual) / (F.col("n") + 1)).alias("share"))
    if usual in (0.0, 1.0):
        return UrlModel(None, suffixes, usual)
    # About twice as many URLs as needed are sorted, whatever the size of the table.
    share = F.pmod(F.xxhash64("url"), F.lit(1 << 40)) < min(1.0, 2 * fit_rows / total) * (1 << 40)
    taken = labelled.where(share).orderBy(F.xxhash64("url"), "url", "label").limit(fit_rows)
    others = (F.col("bad") - F.col("label") + usual) / F.col("n")
    sample = staged(spark, with_features(taken).join(counts, "suffix").withColumn("f_suffix", others), "labelled-urls")
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, seed=1)
    return UrlModel(trees.fit(_assembled(sample)), suffixes, usual)


def verdicts(pages: DataFrame, model: UrlModel, rules: dict[str, str] = RULES) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, the ``rule`` that decides, ``verdict`` and ``unwanted``.

    Without a fitting rule the model decides: a URL more likely unwanted than not is blocked. A null URL, or one
    without ``://``, has an empty host and path, so that no rule fits it. Repeated rows are judged alike.
    """
    urls = pages.select("page_id", "url").withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))
    listed = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else F.lit(None)
    judged = F.when(F.col("unwanted") > 0.5, BLOCK).otherwise(ALLOW)
    rows = model.unwanted(urls).withColumn("rule", matching_rule(rules))
    decided = F.coalesce(listed[F.col("rule")], judged) if rules else judged
    return rows.select("page_id", "host", "path", "rule", decided.alias("verdict"), "unwanted")
