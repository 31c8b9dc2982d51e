"""Allowing or blocking pages by their URL: explicit rules first, a learned score for the rest.

The score is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pharmaspend.llm.text import lower_ascii

# Words that URLs of unwanted and of wanted sites tend to carry.
UNWANTED = (
    "cheap-pills", "online-pharmacy-deals", "viagra-shop", "casino-bonus", "free-slots", "sports-betting-tips",
    "poker-cash", "spam-links", "link-farm", "spam-blog", "payday-loans", "quick-cash-now", "replica-watches",
    "fake-designer-bags", "xxx-videos", "adult-cams", "sex-chat", "free-porn", "torrent-warez", "cracked-keygen",
    "malware-download", "phishing-login", "win-a-prize", "click-here-now", "weight-loss-miracle", "seo-backlinks",
)
WANTED = (
    "city-library", "history-museum", "university", "research-lab", "daily-news", "science-journal", "open-docs",
    "cooking-recipes", "garden-club", "travel-notes", "school", "weather", "encyclopedia", "music-archive",
    "local-council", "health-advice", "book-reviews", "software-manual", "photo-diary", "football-club",
    "railway-forum", "bird-watching", "art-gallery", "family-blog", "physics-course", "language-learning",
)
# Most sites have names that say nothing; pairs of these syllables stand for them, as wanted.
SYLLABLES = ("ba", "den", "fi", "gor", "he", "kal", "lu", "mo", "ner", "pi", "ras", "tho", "und", "vel", "wi", "yon")
# The shapes in which the table shows each word: as host, as part of one, and in the path.
SHAPES = ("https://{}.example/", "http://www.{}.example/en/12", "https://blog.{}-site.example/page/3.html",
          "https://m.pages.example/{}/index.html")
# Unwanted URLs are the smaller part of the table; each counts as this many.
UNWANTED_WEIGHT = 4.0
GRAM_SIZES = (3, 4, 5)
FEATURES = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains, and paths that start with the rule's path."""

    verdict: str
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        own_host, _, own_path = self.prefix.partition("/")
        return ((host == own_host) | host.endswith("." + own_host)) & path.startswith("/" + own_path)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled table: ``url`` and ``label`` (1 for unwanted)."""
    plain = [first + second for first in SYLLABLES for second in SYLLABLES]
    words = F.explode(F.array(*(F.struct(F.lit(word).alias("word"), F.lit(float(label)).alias("label"))
                                for label, group in ((0, [*WANTED, *plain]), (1, UNWANTED)) for word in group)))
    shapes = F.explode(F.array(*map(F.lit, SHAPES)))
    return (spark.range(1).select(words.alias("own")).select("own.*", shapes.alias("shape"))
            .select(F.replace("shape", F.lit("{}"), F.col("word")).alias("url"), "label"))


def _grams(text: Column, kind: str) -> Column:
    """Character n-grams of a text between borders, marked by kind."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    of_size = lambda n: F.when(F.length(framed) >= n, F.transform(
        F.sequence(F.lit(1), F.length(framed) - n + 1), lambda i: F.concat(F.lit(kind), F.substring(framed, i, F.lit(n)))
    )).otherwise(F.array().cast("array<string>"))
    return F.concat(*map(of_size, GRAM_SIZES))


def _features(pages: DataFrame, host: str = "host", path: str = "path") -> DataFrame:
    grams = F.concat(_grams(F.col(host), "h"), _grams(lower_ascii(F.col(path)), "p"))
    return HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True).transform(
        pages.withColumn("grams", grams))


def url_verdicts(pages: DataFrame, rules: list[UrlRule], labelled: DataFrame | None = None,
                 id_col: str = "page_id", url_col: str = "url", block_from: float = 0.5) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every row.

    The longest fitting rule decides; ``rule`` is null if none fits, and then a
    ``score`` of ``block_from`` or more blocks. URLs that are null or have no
    ``://`` have an empty host and path. ``labelled`` has columns ``url`` and
    ``label`` (1 for unwanted) and defaults to :func:`labelled_urls`.
    """
    labelled = labelled if labelled is not None else labelled_urls(pages.sparkSession)
    parts = lambda rows, url: rows.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    weighed = labelled.withColumn("weight", F.when(F.col("label") == 1, UNWANTED_WEIGHT).otherwise(1.0))
    model = LogisticRegression(regParam=0.01, maxIter=50, weightCol="weight").fit(
        _features(parts(weighed, "url").coalesce(1)).select("features", "label", "weight"))
    own = parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url")
    scored = model.transform(_features(own)).withColumn("score", vector_to_array("probability")[1])
    by_length = sorted(rules, key=lambda rule: (-len(rule.prefix), rule.prefix))
    choice = F.coalesce(*(F.when(rule.fits(F.col("host"), F.col("path")), F.struct(
        F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))) for rule in by_length),
        F.lit(None).cast("struct<prefix: string, verdict: string>"))
    learned = F.when(F.col("score") >= block_from, "block").otherwise("allow")
    return scored.withColumn("choice", choice).select(
        "id", "host", "path", F.col("choice.prefix").alias("rule"),
        F.coalesce("choice.verdict", learned).alias("verdict"), "score")
