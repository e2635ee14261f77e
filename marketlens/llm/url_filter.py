"""URL verdicts from listed rules and a classifier on character n-grams.

A listed rule decides the urls that it fits.  All others go to a logistic
regression on hashed character n-grams of the host and, apart from those, of
the path.  It learns from a small labelled url table, so it recognises the
wording of unwanted sites that no list names yet.
"""

from __future__ import annotations

import random
import string

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NGRAM_SIZES = (3, 4, 5)
N_FEATURES = 1 << 15
BLOCK_FROM = 0.5

#: Words that name unwanted sites, and ordinary ones.  Made-up training hosts combine them.
UNWANTED_WORDS = (
    "casino bets betting poker jackpot lottery slots win-big pills pharmacy viagra cheap-meds adult xxx porn sexcam "
    "escorts ads adserver track tracker click-track popup banner-ads spam spam-mail link-farm content-farm payday "
    "fast-loans crack warez keygen free-followers replica-watches get-rich miracle-diet"
).split()
ORDINARY_WORDS = (
    "news daily garden recipes museum library school university travel weather history science physics music books "
    "forum kitchen cycling football health clinic theatre cinema photo maps local council archive journal research "
    "letters village harbour mountain river coffee bakery market furniture design studio lessons grammar stories"
).split()

SYLLABLES = "an ar at be ca con de en er es ing ion is la le li lo ma mi na nd on or ou ra re ro sa sh st ta th the ti ver wh".split()
N_NAMES = 240


def invented_names() -> list[str]:
    """Names without a meaning, which most ordinary hosts have, put together from common syllables."""
    rnd = random.Random(1)
    return ["".join(rnd.choices(SYLLABLES, k=rnd.choice([2, 3, 4]))) for _ in range(N_NAMES)]


def labelled_urls(spark: SparkSession) -> DataFrame:
    """A small labelled url table (url, label; 1 is unwanted), made up from the word lists and invented names."""
    shapes = [
        "https://{w}.example.com/en/{n}", "http://www.{w}.example.net/de/{n}.html", "https://blog.{w}.example.org/fr/{n}/",
        "https://m.{w}-{v}.example.com/es/{n}?page=2", "http://{w}{n}.example.net/", "https://{v}-{w}.example.org/en/{n}#top",
    ]
    neutral = ["best", "my", "the", "free", "top", "all"]
    rows = [
        (shape.format(w=word, v=other, n=(37 * i + 101 * j) % 1000), label)
        for label, words in ((1.0, UNWANTED_WORDS), (0.0, ORDINARY_WORDS + invented_names()))
        for i, word in enumerate(words)
        for j, shape in enumerate(shapes)
        for other in (neutral if "{v}" in shape else neutral[:1])
    ]
    return spark.createDataFrame(rows, "url string, label double")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path, both without query and fragment; empty for a null or url without '://'."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    url = F.coalesce(url.cast("string"), F.lit(""))
    lower = F.translate(F.regexp_extract(url, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return lower, F.regexp_extract(url, pattern, 2)


def _ngrams(text: Column, mark: str) -> Column:
    """Every run of characters in each of the sizes, or the whole text where it is shorter."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    characters = F.split(framed, "")

    def of_size(size: int) -> Column:
        grams = F.transform(characters, lambda c: F.concat(F.lit(mark), c))
        # Each step adds the next character to all runs at once, so a long text takes time in proportion.
        for place in range(2, size + 1):
            grams = F.zip_with(grams, F.slice(characters, F.lit(place), F.size(characters)), lambda run, c: F.concat(run, c))
        return F.when(F.length(framed) < size, F.array(F.concat(F.lit(mark), framed))).otherwise(F.array_compact(grams))

    return F.concat(*[of_size(size) for size in NGRAM_SIZES])


def _with_features(urls: DataFrame, host: str, path: str) -> DataFrame:
    """Hashed presence of the n-grams; digits count as one sign, so that page numbers teach nothing."""
    def plain(c):
        return F.regexp_replace(F.col(c), "[0-9]+", "0")

    grams = urls.withColumn("__grams", F.concat(_ngrams(plain(host), "h"), _ngrams(plain(path), "p")))
    return HashingTF(inputCol="__grams", outputCol="__features", numFeatures=N_FEATURES, binary=True).transform(grams).drop(
        "__grams"
    )


def train_url_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on a labelled table (url, label 0 or 1).  Rows without url or label are left out."""
    host, path = host_and_path(F.col("url"))
    rows = labelled.filter("url IS NOT NULL AND label IS NOT NULL").select(
        host.alias("host"), path.alias("path"), F.col("label").cast("double").alias("label")
    )
    # Both kinds weigh the same, however many examples each has.
    share = F.avg("label").over(Window.partitionBy())
    rows = rows.withColumn("weight", F.when(F.col("label") == 1, 1 - share).otherwise(share))
    trainer = LogisticRegression(
        featuresCol="__features", labelCol="label", predictionCol="__prediction", rawPredictionCol="__raw",
        probabilityCol="__probability", weightCol="weight", regParam=0.001, maxIter=50, standardization=False,
    )
    return trainer.fit(_with_features(rows, "host", "path"))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules: dict[str, str], url_col: str = "url") -> DataFrame:
    """Add host, path, rule, unwanted (probability) and verdict ('allow' or 'block') to every row.

    `rules` maps 'host/path' to a verdict.  A rule fits its host and all
    subdomains when the url's path starts with the rule's path; the longest
    fitting rule wins, and urls that none fits get the classifier's verdict.
    Columns of these names in `pages` are replaced; all rows are kept.
    """
    host, path = host_and_path(F.col(url_col))
    made = ["host", "path", "rule", "unwanted", "verdict"]
    kept = [c for c in pages.columns if c not in made]
    split = pages.select(*[F.col(f"`{c}`") for c in kept], host.alias("host"), path.alias("path"))

    fitting = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        on_host = (F.col("host") == rule_host) | F.endswith(F.col("host"), F.lit("." + rule_host))
        fitting.append(F.when(on_host & F.startswith(F.col("path"), F.lit(slash + rule_path)), F.lit(rule)))
    rule = F.coalesce(*fitting, F.lit(None).cast("string"))
    ruled = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))

    scored = model.transform(_with_features(split, "host", "path"))
    return (
        scored.withColumn("rule", rule)
        .withColumn("unwanted", vector_to_array("__probability")[1])
        .withColumn("verdict", F.coalesce(ruled, F.when(F.col("unwanted") >= BLOCK_FROM, "block").otherwise("allow")))
        .select(*[F.col(f"`{c}`") for c in kept], *made)
    )
