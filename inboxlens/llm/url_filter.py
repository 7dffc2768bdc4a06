"""URL filter: rules for known hosts and paths, and a model for the rest.

The URLs that a rule decides are labelled examples.  Gradient-boosted trees
learn from their spelling (length, depth, digits, entropy, parameters, and how
often URLs with the same ending were blocked) and judge the URLs no rule fits.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inboxlens.llm.tables import ascii_lower, read_table
from inboxlens.session import new_run_dir

# Host and path of each rule; it holds for subdomains and longer paths too.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
FEATURES = ["length", "host_length", "depth", "digit_ratio", "entropy", "parameters", "host_labels",
            "tld_blocked", "ending_blocked"]
TRAINING_ROWS = 20_000


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A to Z lower-cased) and ``path``; both are '' without '://'."""
    url = F.coalesce("url", F.lit(""))
    rest = F.when(F.instr(url, "://") > 0, F.expr("substr(url, instr(url, '://') + 3)")).otherwise("")
    return pages.withColumns({
        "host": ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)),
        "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)})


def fitting_rule(rules: Mapping[str, str]) -> Column:
    """The longest rule that fits ``host`` and ``path``, or NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(slash + path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _spelling() -> dict[str, Column]:
    url = F.coalesce("url", F.lit(""))
    length = F.length(url)
    signs = F.split(url, "")
    share = lambda c: F.size(F.filter(signs, lambda x: x == c)) / F.size(signs)
    entropy = F.aggregate(F.array_distinct(signs), F.lit(0.0), lambda sum_, c: sum_ - share(c) * F.log2(share(c)))
    return {
        "length": length, "host_length": F.length("host"), "entropy": entropy,
        "depth": F.regexp_count("path", F.lit("/[^/]")),
        "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(length, F.lit(1)),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")),
        "host_labels": F.regexp_count("host", F.lit("[^.]+")),
        "tld": F.substring_index("host", ".", -1),
        "ending": F.regexp_extract("path", r"(\.[A-Za-z0-9]{1,5}|/|)$", 1)}


def _with_blocked_share(pages: DataFrame, column: str) -> DataFrame:
    """Add the share of blocked URLs among those decided by a rule that end alike (one half where none is)."""
    shares = pages.groupBy(column).agg(
        ((F.coalesce(F.sum("blocked"), F.lit(0)) + 1.0) / (F.count("blocked") + 2.0)).alias(f"{column}_blocked"))
    return pages.join(shares, column)


def filter_urls(pages: DataFrame, rules: Mapping[str, str] = RULES, training_rows: int = TRAINING_ROWS,
                seed: int = 1) -> DataFrame:
    """Verdict on every URL: that of the longest fitting rule, else the model's.

    ``pages`` needs ``page_id, url``.  Returns ``page_id, host, path, rule,
    verdict, block_score``.  The trees are fitted on about ``training_rows``
    URLs, drawn by hash from all that a rule decides.  If those are not of
    both kinds there is nothing to tell apart, and the rest gets the verdict
    they have (``allow`` where there are none).  A NULL URL has an empty host
    and path and is judged by the model like any other.
    """
    spark = pages.sparkSession
    ruled = with_host_and_path(pages.select("page_id", "url")).withColumn("rule", fitting_rule(rules))
    blocking = [r for r, verdict in rules.items() if verdict == "block"]
    blocked = F.when(F.col("rule").isNotNull(), F.col("rule").isin(blocking).cast("int"))
    rows = ruled.withColumns(_spelling()).withColumn("blocked", blocked)
    path = f"{new_run_dir(spark, 'url-filter')}/spelling"
    rows.write.parquet(path)
    rows = spark.read.parquet(path)

    known, bad = rows.agg(F.count("blocked"), F.coalesce(F.sum("blocked"), F.lit(0))).first()
    if 0 < bad < known:
        rows = _with_blocked_share(_with_blocked_share(rows, "tld"), "ending")
        rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
        share = min(1.0, training_rows / known)
        drawn = F.pmod(F.xxhash64(F.lit(seed), "url"), F.lit(1_000_000)) < round(share * 1_000_000)
        # Both kinds weigh the same in total; so few rows need few partitions.
        weight = F.when(F.col("blocked") == 1, known / bad).otherwise(known / (known - bad))
        examples = (rows.filter(F.col("blocked").isNotNull() & drawn)
                    .select("features", "blocked", weight.alias("weight")).repartition(8))
        model = GBTClassifier(labelCol="blocked", weightCol="weight", maxIter=10, maxDepth=4,
                              seed=seed).fit(examples)
        rows = model.transform(rows).withColumn("block_score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("block_score", F.lit(float(bad > 0)))
    verdict = F.coalesce("blocked", (F.col("block_score") > 0.5).cast("int"))
    return rows.select("page_id", "host", "path", "rule",
                       F.when(verdict == 1, "block").otherwise("allow").alias("verdict"), "block_score")


def verdicts_on_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on the URL of every page of a tables folder."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
