"""Judge URLs by allow and block rules, and by boosted trees where no rule fits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regatlas.session import materialize

#: (host, path, verdict) of a rule.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
#: Host words of gambling, adult, drug and advertising sites, by which URLs are labelled for training.
UNWANTED = ("ads", "adult", "bets", "casino", "pills", "spam")
TRAINING_ROWS = 100_000
FEATURES = ("url_length", "host_length", "depth", "path_length", "digit_ratio", "hyphens", "host_parts", "longest_part",
            "parameters", "entropy", "suffix_urls", "suffix_unwanted")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://`` with A-Z lower-cased, and the path; both empty for other texts."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def matching_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits ``host`` and ``path``; nulls if none does."""
    fits = []
    for host, path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), -len(r[0]), r)):
        inside = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit(f".{host}"))) & F.startswith(F.col("path"), F.lit(path))
        fits.append((inside, host + path, verdict))
    none = F.lit(None).cast("string")
    return tuple(F.coalesce(*[F.when(f[0], F.lit(f[i])) for f in fits], none) for i in (1, 2))


def _entropy(text: Column) -> Column:
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    length = F.greatest(F.size(chars), F.lit(1))
    share = lambda c: (F.char_length(text) - F.char_length(F.replace(text, c, F.lit("")))) / length
    return -F.aggregate(F.array_distinct(chars), F.lit(0.0), lambda total, c: total + share(c) * F.log2(share(c)))


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add what can be read from the URL text alone, and the host's last part as ``suffix``."""
    parts = F.split("host", r"\.")
    text = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return (urls.withColumn("suffix", F.element_at(parts, -1))
            .withColumn("url_length", F.char_length(text)).withColumn("host_length", F.char_length("host"))
            .withColumn("path_length", F.char_length("path"))
            .withColumn("depth", F.char_length("path") - F.char_length(F.replace("path", F.lit("/"), F.lit(""))))
            .withColumn("digit_ratio", 1 - F.char_length(F.translate(text, "0123456789", "")) / F.greatest(F.char_length(text), F.lit(1)))
            .withColumn("hyphens", F.char_length("host") - F.char_length(F.translate("host", "-", "")))
            .withColumn("host_parts", F.size(parts)).withColumn("longest_part", F.array_max(F.transform(parts, F.char_length)))
            .withColumn("parameters", F.char_length(text) - F.char_length(F.translate(text, "=", "")))
            .withColumn("entropy", _entropy(F.col("host"))))


def label_by_host_words(host: Column, words: Sequence[str] = UNWANTED) -> Column:
    """1 for hosts with one of the words between dots, hyphens and digits, else 0."""
    return F.arrays_overlap(F.split(host, "[^a-z]+"), F.array(*map(F.lit, words))).cast("double")


def suffix_statistics(features: DataFrame) -> DataFrame:
    """Per host suffix: how many URLs it has (log), and the smoothed share labelled unwanted."""
    return features.groupBy("suffix").agg(F.log1p(F.count("*")).alias("suffix_urls"), (
        (F.sum("label") + 1) / (F.count("label") + 20)).alias("suffix_unwanted"))


def train(features: DataFrame, rows: int = TRAINING_ROWS, seed: int = 5) -> PipelineModel:
    """Boosted trees on labelled URLs with features; about ``rows`` of them, taken by a hash of the URL."""
    labelled = features.where(F.col("label").isNotNull())
    share = min(1.0, rows / max(1, labelled.count()))
    position = F.shiftrightunsigned(F.xxhash64(F.coalesce("url", F.lit("")), F.lit(seed)), 11) * 2.0 ** -53
    sample = labelled.where(position < share).select("label", *FEATURES)
    trees = GBTClassifier(maxDepth=4, maxIter=12, stepSize=0.3, seed=seed, cacheNodeIds=False)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), trees]).fit(sample)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, label: Column | None = None,
               training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Allow or block every URL of ``pages`` (``page_id``, ``url``).

    A rule (host, path, verdict) fits its host and all subdomains where the
    path starts with the rule's; the longest rule decides.  Other URLs are
    judged by gradient-boosted trees on lexical features.  They are trained on
    at most about ``training_rows`` of the given URLs, labelled by ``label``: 1
    unwanted, 0 wanted, null unknown, by default from words in the host.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null if none fits), ``verdict`` and ``unwanted``, the trees' probability.
    A null URL or one without ``://`` has an empty host and path.
    """
    host, path = host_and_path(F.col("url"))
    known = pages.select("page_id", F.col("url").cast("string"), host.alias("host"), path.alias("path"))
    labelled = known.withColumn("label", label_by_host_words(F.col("host")) if label is None else label)
    features = materialize(lexical_features(labelled), "url-features")
    features = features.join(materialize(suffix_statistics(features), "url-suffixes"), "suffix")
    if features.select("label").where("label is not null").distinct().count() > 1:
        scored = (train(features, training_rows).transform(features)
                  .withColumn("unwanted", vector_to_array("probability")[1]))
    else:  # nothing to tell apart
        scored = features.withColumn("unwanted", F.coalesce("label", F.lit(0.0)))
    rule, verdict = matching_rule(rules)
    return scored.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(
        verdict, F.when(F.col("unwanted") > 0.5, "block").otherwise("allow")).alias("verdict"), "unwanted")
