"""URL verdicts from allow and block rules, and from a classifier where no rule fits.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained here on a small labelled table. Rules and model both run as Spark
expressions, one pass over the urls without a shuffle.

Rows: a null url, or one without ``://``, has an empty host and path. No rule
fits it and the model judges it by its intercept alone. Repeated rows get equal
verdicts, other columns are passed through unless a result column has their name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that hosts and paths to block are made of, and words of ordinary ones.
BLOCKED_WORDS = (
    "casino poker slots jackpot betting bets gambling roulette bingo blackjack baccarat lottery lotto wager freespins win "
    "winner bonus pills pharma viagra cialis levitra xanax tramadol steroids weightloss dietpills cheap discount replica "
    "rolex knockoff fake counterfeit spam farm linkfarm backlinks clickbait porn porno xxx sex sexy nude naked erotic escort "
    "hookup webcam camgirls milf fetish payday loans fastcash getrich millionaire doubler forex freeiphone prize giveaway "
    "warez crack cracked keygen serialkey torrent phishing malware hacked"
).split()
ORDINARY_WORDS = (
    "news weather library museum university school science history travel recipes garden music theatre sport "
    "health doctor hospital city council transport railway airport maps books journal review magazine blog forum "
    "photo design software docs wiki archive research physics chemistry biology nature animals bank insurance "
    "jobs market shop furniture kitchen bicycle mountain river island bridge street family children letters "
    "english german french spanish about contact help search category article story page index "
    "thing things nothing reading writing cooking running meeting building morning evening spring other the then "
    "there that with station nation option action edition question table double able house horse shore order "
    "essex window twin drawing pharmacy credit village camera planet"
).split()
#: Ends of hosts that either kind has, and ends that are cheap to register in bulk.
ENDINGS = "com net org example.com example.net example.org info".split()
BULK_ENDINGS = "xyz top click loan bid win icu".split()


def labelled_urls(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """A small training table ``(url, label)``: label 1 for hosts and paths to block, 0 for ordinary ones.

    Hosts to block join one or two telling words with an ordinary one at times, and
    many carry numbers, hyphens and bulk endings. So do a few ordinary hosts.
    """
    draw = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    pick = lambda salt, words: F.get(F.array(*map(F.lit, words)), draw(salt, len(words)))
    bad = F.col("id") % 2 == 1
    word = lambda salt: F.when(bad, pick(salt, BLOCKED_WORDS)).otherwise(pick(salt + 1, ORDINARY_WORDS))
    second = F.when(draw(10, 3) == 0, "").when(draw(11, 3) == 0, pick(12, ORDINARY_WORDS)).otherwise(word(13))
    rare = draw(20, 20) < F.when(bad, 10).otherwise(1)  # of 20 hosts of each kind
    host = F.concat(
        pick(30, ["", "", "www.", "m.", "blog.", "my"]), word(31), F.when((second != "") & (draw(33, 2) == 0), "-").otherwise(""), second,
        F.when(rare, draw(34, 1000).cast("string")).otherwise(""), F.lit("."),
        F.when(rare & (draw(35, 2) == 0), pick(36, BULK_ENDINGS)).otherwise(pick(37, ENDINGS)),
    )
    page = F.concat(pick(40, ["/en/", "/de/", "/fr/", "/es/", "/"]), F.when(draw(41, 2) == 0, word(42)).otherwise(draw(44, 9999).cast("string")))
    url = F.concat(pick(50, ["http://", "https://"]), host, page, pick(51, ["", "/", ".html"]))
    return spark.range(0, rows, 1, 1).select(url.alias("url"), bad.cast("double").alias("label"))


def with_host_and_path(urls: DataFrame, column: str = "url") -> DataFrame:
    """Adds ``host`` (ASCII letters in lower case) and ``path``, both empty where the url has none."""
    found = lambda part: F.coalesce(F.regexp_extract(column, r"^[\s\S]*?://([^/?#]*)([^?#]*)", part), F.lit(""))
    return urls.withColumns({"host": F.translate(found(1), UPPER, LOWER), "path": found(2)})


def _with_grams(urls: DataFrame, lengths: Sequence[int] = (3, 4, 5)) -> DataFrame:
    place = F.concat_ws(" ", F.lit(""), "host", "path", F.lit(""))
    return urls.withColumn(
        "_grams", F.flatten(F.array(*[F.regexp_extract_all(place, F.lit(f"(?=([\\s\\S]{{{n}}}))"), 1) for n in lengths]))
    )


def train(labelled: DataFrame, buckets: int = 1 << 16) -> PipelineModel:
    """A logistic regression on the hashed n-grams of ``labelled`` urls (columns ``url`` and ``label``)."""
    stages = [
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=buckets, binary=True),
        LogisticRegression(
            featuresCol="_features", labelCol="label", predictionCol="_blocked", rawPredictionCol="_raw",
            probabilityCol="_probability", regParam=0.01, maxIter=30,
        ),
    ]
    return Pipeline(stages=stages).fit(_with_grams(with_host_and_path(labelled)).select("_grams", "label"))


def matching_rule(rules: Sequence[tuple[str, str]], take: int) -> Column:
    """Part ``take`` of the longest ``(rule, verdict)`` that fits ``host`` and ``path``, or null.

    A rule is a host, a slash and the start of a path. It fits the host and its
    subdomains. Of equally long rules the first listed wins.
    """
    chosen = F.lit(None).cast("string")
    for rule in sorted(reversed(rules), key=lambda r: len(r[0])):
        host, _, path = rule[0].partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        chosen = F.when(fits, F.lit(rule[take])).otherwise(chosen)
    return chosen


def judge_urls(urls: DataFrame, rules: Sequence[tuple[str, str]], model: PipelineModel, column: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` (or null) and ``verdict`` (allow or block): the rule's, else the model's."""
    scored = model.transform(_with_grams(with_host_and_path(urls, column)))
    by_model = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return scored.withColumns(
        {"rule": matching_rule(rules, 0), "verdict": F.coalesce(matching_rule(rules, 1), by_model)}
    ).drop("_grams", "_features", "_raw", "_probability", "_blocked")
