"""URL filter: fixed rules first, then logistic regression on hashed character n-grams.

Host and path are cut out with regular expressions, n-grams are hashed by Spark
ML, and the model learns from a small labelled table. No step leaves the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.llm.tables import read_table
from seawake.llm.url_examples import labelled_urls

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16
# (verdict, host, start of the path). A rule covers the host and its subdomains; the longest one wins.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Lower-cased text after the first :// up to /, ?, # or the end; empty without ://."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that covers a page, as (verdict, rule), or NULL."""
    def verdict(rule: tuple[str, str, str], otherwise: Column) -> Column:
        what, domain, start = rule
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        return F.when(covers, F.struct(F.lit(what).alias("verdict"), F.lit(domain + start).alias("rule"))).otherwise(
            otherwise)

    shortest_first = sorted(rules, key=lambda rule: len(rule[1] + rule[2]))
    none = F.lit(None).cast("struct<verdict:string,rule:string>")
    return reduce(lambda rest, rule: verdict(rule, rest), shortest_first, none)


def with_grams(urls: DataFrame) -> DataFrame:
    """Adds the character n-grams of host and path; ^ marks the start of the host and a space its end."""
    text = F.concat(F.lit("^"), F.col("host"), F.lit(" "), F.col("path"))
    # A look-ahead matches at every character, so this is one pass over the text for each size.
    grams = [F.regexp_extract_all(text, F.lit(rf"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in GRAM_SIZES]
    return urls.withColumn("grams", F.concat(*grams))


def train_url_model(labelled: DataFrame) -> PipelineModel:
    """Fit the classifier on a small table of (url, label), label 1 for pages to block."""
    examples = with_grams(labelled.select(
        host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), F.col("label").cast("double")))
    hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
    model = LogisticRegression(maxIter=40, regParam=0.01, standardization=False)
    return Pipeline(stages=[hashed, model]).fit(examples.coalesce(1).cache())


def judge_urls(pages: DataFrame, model: PipelineModel, url_column: str = "url", rules=RULES) -> DataFrame:
    """Every input row as (page, host, path, rule, score, verdict).

    `page` is a struct of the original columns, so no names can clash. The
    verdict, allow or block, is the longest matching rule's; where none matches
    the model blocks from a score of 0.5. A NULL url and one without :// have an
    empty host and path and are judged like any other. Repeated rows give
    repeated results and an empty table an empty one.
    """
    url = F.col(url_column)
    parts = pages.select(F.struct("*").alias("page"), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = model.transform(with_grams(parts)).withColumn("score", vector_to_array("probability")[1])
    ruled = scored.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    judged = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    return ruled.select("page", "host", "path", F.col("ruled.rule").alias("rule"), "score",
                        F.coalesce("ruled.verdict", judged).alias("verdict"))


def run_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """A verdict on every url of the whole pages table."""
    model = train_url_model(spark.createDataFrame(labelled_urls(), "url string, label int"))
    return judge_urls(read_table(spark, folder, "pages"), model).select(
        "page.page_id", "host", "path", "rule", "verdict")
