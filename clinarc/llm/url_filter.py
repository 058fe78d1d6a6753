"""Judge URLs by a host policy and, where that is silent, by a logistic regression.

The regression reads hashed character n-grams of the host and the path and is trained from
a small labelled table of URLs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hashed n-gram features and the n-gram widths.
FEATURES = 1 << 15
WIDTHS = (3, 4, 5)

#: Host and path words of pages to block and to allow; each makes labelled URLs.
BLOCKED_WORDS = """
casino poker jackpot slots roulette betting bets free-bets sportsbook lottery win-money
cheap-pills pills viagra pharmacy-deals weight-loss miracle-cure payday-loans fast-cash
get-rich crypto-giveaway adult xxx porn escorts hot-singles webcam-girls dating-hookup
warez torrent cracked-software keygen free-download serial-keys ads adserver ads-track
track tracker banner popunder clickbait click-here promo-codes spam replica-watches
""".split()
ALLOWED_WORDS = """
news science history library museum university school research journal encyclopedia docs
manual tutorial weather travel recipes garden music theatre cinema books poetry language
health medicine biology physics chemistry mathematics geography archive city council
government parliament court police transport railway forum community blog article sports
another together thought through there other their nation station motion section western
northern inner thing morning evening letter winter summer river mountain house street
""".split()


def labelled_urls() -> list[tuple[str, float]]:
    """The built-in labelled table: (url, 1.0 to block or 0.0 to allow)."""
    shapes = (
        "https://{}.example.com/en/1", "http://www.{}.example.org/page/2.html", "https://m.{}-x.example.net/#top",
        "http://blog.the-{}.example.com/de/4?ref=x", "https://pages.example.net/{}/3",
    )
    return [(shape.format(word), label) for label, words in ((1.0, BLOCKED_WORDS), (0.0, ALLOWED_WORDS)) for word in words for shape in shapes]


def with_url_parts(rows: DataFrame, url: str = "url") -> DataFrame:
    """Add host (A-Z lower-cased) and path; both empty for null and for texts without ://."""
    whole = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, whole, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return rows.withColumns({"host": host, "path": F.regexp_extract(text, whole, 2)})


def _with_grams(rows: DataFrame) -> DataFrame:
    """Add _grams: the character n-grams of host and path, told apart by a prefix."""
    parts = ", ".join(
        f"transform(sequence(1, greatest(length({part}) + {3 - width}, 1)), i -> concat('{part[0]}', substr({part}, i, {width})))"
        for part in ("_host", "_path")
        for width in WIDTHS
    )
    return rows.withColumns({"_host": F.concat(F.lit("h^"), "host", F.lit("$")), "_path": F.concat(F.lit("p^"), F.lower("path"), F.lit("$"))}).withColumn("_grams", F.expr(f"concat({parts})"))


def train(urls: DataFrame) -> PipelineModel:
    """Fit the regression to a table of (url, label), label 1.0 meaning block."""
    grams = _with_grams(with_url_parts(urls)).select("_grams", "label").coalesce(1)
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="label", regParam=0.002, maxIter=60,
        rawPredictionCol="_raw", probabilityCol="_probability", predictionCol="_predicted",
    )
    return Pipeline(stages=[hashing, regression]).fit(grams)


def train_default(spark: SparkSession) -> PipelineModel:
    """Fit the regression to the built-in table."""
    return train(spark.createDataFrame(labelled_urls(), "url string, label double"))


def judge_urls(
    rows: DataFrame, model: PipelineModel, policy: list[tuple[str, str]], url: str = "url", threshold: float = 0.8
) -> DataFrame:
    """Add host, path, rule, block_score and verdict (allow or block).

    ``policy`` lists (rule, verdict), a rule being a host and the start of a path such as
    ``example.org/en/``.  It fits that host and its subdomains; the longest fitting rule
    decides, the score does elsewhere.  A policy is a hand-kept list: it becomes part of
    the plan.  Null and unusable URLs have an empty host and path and are scored as such.
    """
    entries = ", ".join(
        "named_struct('rule', '{0}/{1}', 'host', '{0}', 'path', '/{1}', 'verdict', '{2}')".format(
            *(part.replace("\\", "\\\\").replace("'", "\\'") for part in (*rule.split("/", 1), verdict))
        )
        for rule, verdict in sorted(policy, key=lambda entry: (-len(entry[0]), entry[0]))
    )
    fits = "(host = r.host OR endswith(host, concat('.', r.host))) AND startswith(path, r.path)"
    found = F.expr(f"get(filter(array({entries}), r -> {fits}), 0)") if policy else F.lit(None).cast("struct<rule:string,verdict:string>")
    scored = model.transform(_with_grams(with_url_parts(rows, url)).withColumn("_rule", found))
    score = vector_to_array("_probability")[1]
    return scored.withColumns({
        "rule": F.col("_rule.rule"),
        "block_score": score,
        "verdict": F.coalesce("_rule.verdict", F.when(score >= threshold, "block").otherwise("allow")),
    }).drop("_rule", "_host", "_path", "_grams", "_features", "_raw", "_probability", "_predicted")
