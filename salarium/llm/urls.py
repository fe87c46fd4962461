"""URL filter: host and path rules, and boosted trees for what no rule covers.

A rule names a host and the start of a path; it fits the host itself and all its
subdomains, and the longest fitting rule decides. The trees see lexical features
only: length, depth, share of digits, entropy, number of parameters, and how often
labelled URLs are blocked that share the host's suffix or one of its words.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import null_safe_join
from .common import stored

FEATURES = ["length", "depth", "digits", "entropy", "parameters", "suffix_blocked", "word_blocked"]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z in lower case; empty for null and for URLs without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. A rule is ``<host>/<start of the path>``."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{start}")
        found = F.when(fits, rule).otherwise(found)
    return found


def _entropy(text: Column) -> Column:
    """Shannon entropy of the characters, in bits."""
    n = F.length(text)
    logs = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(
        (n - F.length(F.replace(text, c, F.lit("")))) * F.log2(F.greatest(n - F.length(F.replace(text, c, F.lit(""))), F.lit(1)))))
    return F.when(n > 0, F.log2(F.greatest(n, F.lit(1))) - logs / n).otherwise(0.0)


def _shares(rows: DataFrame, stats: DataFrame, base: float) -> DataFrame:
    """Per host (and label) how often labelled URLs are blocked that have the same
    host suffix, and that have the word of the host that is blocked most often. A
    labelled URL doesn't count itself."""
    own = F.coalesce("blocked", F.lit(0))
    share = (F.coalesce("hits", F.lit(0)) - own + 2 * base) / (F.coalesce("n", F.lit(0)) - F.col("blocked").isNotNull().cast("int") + 2)
    parts = rows.select("host", "blocked").distinct().select("host", "blocked", F.explode(_parts(F.col("host"))).alias("part"))
    suffix = F.col("part").startswith(".")
    return parts.join(stats, "part", "left").groupBy("host", "blocked").agg(
        F.max(F.when(suffix, share)).alias("suffix_blocked"), F.max(F.when(~suffix, share)).alias("word_blocked"))


def _parts(host: Column) -> Column:
    """The words of a host, and its last two labels with a dot before them."""
    return F.array_append(F.array_distinct(F.split(host, "[^a-z]+")), F.concat(F.lit("."), F.substring_index(host, ".", -2)))


def _features(rows: DataFrame, stats: DataFrame, base: float) -> DataFrame:
    """``rows`` (url, host, path, blocked) with the vector of their features."""
    url = F.coalesce("url", F.lit(""))
    lexical = rows.withColumns({
        "length": F.length(url).cast("double"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda s: s != "")).cast("double"),
        "digits": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^?&#=]+=")).cast("double")})
    # Written first: hosts are few against URLs, and are sent to them if their size allows it.
    shares = stored(_shares(rows, stats, base), "host-shares")
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(null_safe_join(lexical, shares, ["host", "blocked"], "left"))


def classify(urls: DataFrame, labelled: DataFrame, max_training: int = 50_000, trees: int = 20, depth: int = 3, seed: int = 7) -> DataFrame:
    """``urls`` plus ``p_block``, the modelled probability that a URL is to be blocked.

    ``labelled`` holds ``url`` and ``blocked``, 1 or 0; other rows of it are left out.
    The trees are fitted on at most ``max_training`` of them, those of the lowest hash
    of the URL; the statistics of hosts count all. Without both labels, ``p_block``
    is 0 everywhere. All columns of ``urls`` stay as they are, except for an earlier
    ``p_block``; only ``url`` is read, and null is an empty one.
    """
    kept = [c for c in urls.columns if c != "p_block"]
    parsed = lambda df, *more: df.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), *more)
    known = stored(parsed(labelled.where("blocked in (0, 1)"), F.col("blocked").cast("int").alias("blocked")), "labelled-urls")
    base = known.agg(F.avg("blocked")).first()[0]
    if not base or base == 1:
        return urls.select(*kept).withColumn("p_block", F.lit(0.0))
    stats = stored(known.select("blocked", F.explode(_parts(F.col("host"))).alias("part"))
                   .groupBy("part").agg(F.count("*").alias("n"), F.sum("blocked").alias("hits")), "host-parts")
    training = (_features(known, stats, base).select("features", F.col("blocked").cast("double").alias("blocked"), "url")
                .orderBy(F.xxhash64("url"), "url").limit(max_training).select("features", "blocked"))
    model = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=trees, maxDepth=depth, seed=seed).fit(stored(training, "url-training"))
    rows = parsed(urls, F.struct(*kept).alias("row"), F.lit(None).cast("int").alias("blocked"))
    return model.transform(_features(rows, stats, base)).select("row.*", vector_to_array("probability")[1].alias("p_block"))
