"""Allowing or blocking pages by their url alone.

Written rules come first: a rule names a host with a path, holds for the host
and its subdomains where the path begins with the rule's, and the longest
rule that fits decides. Urls that no rule fits are judged by a logistic
regression on hashed character n-grams of host and path, trained from a small
table of labelled urls.

A null url, or one without `://`, has an empty host and path and no n-grams.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.literals import literal_rows

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = 1 << 14
SIZES = (3, 4, 5)

# Labelled hosts for training, in the form that the url table's hosts have.
BLOCKED_HOSTS = (
    "spam-farm.example.org", "cheap-pills.example.com", "casino-bonus.example.net", "free-casino.example.com",
    "win-money-now.example.org", "best-pills-online.example.com", "cheap-watches.example.net", "replica-watches.example.org",
    "adult-cams.example.com", "hot-cams.example.net", "payday-loans.example.org", "fast-loans.example.com",
    "link-farm.example.net", "seo-spam.example.org", "buy-followers.example.com", "free-download-crack.example.net",
    "crack-serials.example.com", "poker-bonus.example.org", "betting-tips.example.net", "miracle-diet.example.com",
    "ads-network.example.org", "ad-tracker.example.com", "track-ads.example.net", "free-bets-today.example.net",
)
ALLOWED_HOSTS = (
    "library.example.org", "city-news.example.com", "thornton.example.net", "weather.example.org", "theatre.example.com",
    "school.example.org", "university.example.net", "gardening.example.com", "recipes.example.org", "museum.example.com",
    "therapy.example.org", "thread.example.net", "nation.example.com", "other.example.org", "thing.example.com",
    "history.example.net", "physics.example.org", "cooking.example.com", "travel.example.net", "football.example.org",
    "station.example.com", "weathering.example.net", "northern.example.org", "motion.example.com", "reading.example.net",
    "photo-club.example.org", "open-data.example.com", "local-history.example.net", "book-review.example.org", "sea-life.example.com",
)
PREFIXES = ("", "www.", "blog.", "m.")
PATHS = ("/en/120", "/fr/731.html", "/de/48/", "/es/905")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, in lower-case A-Z, and path of a url; both empty without `://`."""
    start = F.locate("://", F.coalesce(url, F.lit("")))
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null where none does.

    A rule is written as host and path together, such as `example.net/en/`.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=lambda r: (len(r), r)):
        own_host, slash, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return rule, verdict


def character_ngrams(host: Column, path: Column) -> Column:
    """Marked n-grams of the host, between `^` and `$`, and of the path."""
    def grams(tag: str, part: Column, n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(part) - (n - 1), F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(tag), F.substring(part, i, F.lit(n))))

    marked = {"host:": F.concat(F.lit("^"), host, F.lit("$")), "path:": path}
    return F.concat(*[grams(tag, part, n) for tag, part in marked.items() for n in SIZES])


def labelled_urls(spark: SparkSession) -> DataFrame:
    """(url, blocked): each labelled host with its usual subdomains and a path."""
    rows = [
        (f"https://{prefix}{host}{PATHS[(i + j) % len(PATHS)]}", blocked)
        for hosts, blocked in ((BLOCKED_HOSTS, 1.0), (ALLOWED_HOSTS, 0.0))
        for i, host in enumerate(hosts)
        for j, prefix in enumerate(PREFIXES)
    ]
    return literal_rows(spark, rows, "url string, blocked double")


def _with_ngrams(urls: DataFrame) -> DataFrame:
    return urls.withColumn("_ngrams", character_ngrams("_host", "_path"))


def train(urls: DataFrame) -> PipelineModel:
    """Fit on a small table (url, blocked 0 or 1)."""
    host, path = host_and_path(F.col("url"))
    rows = urls.select("blocked", host.alias("_host"), path.alias("_path"))
    count = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_ngrams", outputCol="_counts")
    regression = LogisticRegression(
        featuresCol="_counts", labelCol="blocked", predictionCol="_blocked", probabilityCol="_chance",
        rawPredictionCol="_raw", regParam=0.01, maxIter=30,
    )
    return Pipeline(stages=[count, regression]).fit(_with_ngrams(rows.where("blocked is not null")))


def judged_urls(pages: DataFrame, rules: dict[str, str], model: PipelineModel) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page; verdict is allow or block."""
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", host.alias("_host"), path.alias("_path"))
    rule, verdict = longest_rule(F.col("_host"), F.col("_path"), rules)
    judged = model.transform(_with_ngrams(rows))
    return judged.select(
        "page_id",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        rule.alias("rule"),
        F.coalesce(verdict, F.when(F.col("_blocked") == 1, "block").otherwise("allow")).alias("verdict"),
    )
