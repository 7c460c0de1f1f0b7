"""URL filter: fixed rules, and for all other pages the reputation of their host.

Labelled pages tell how often a host's pages are bad. Few labels say little, so each rate is shrunk: a suffix
(``com``) towards all pages, a registered domain (``example.com``) towards its suffix, a host towards its domain.
A host is blocked when even the lower bound of its rate is well above the average page's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagerlens.llm.reputation import posterior_deviation, posterior_mean, shrunk
from wagerlens.llm.storage import stored

# A rule names a host, with all its subdomains, and the start of a path. The longest that fits decides.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BLOCK_TIMES = 2.0  # the average rate
# Common suffixes of several labels, below which anyone can register a domain.
SUFFIXES = "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.in co.jp ne.jp co.kr co.nz co.za com.br com.cn com.mx com.tr".split()
DEVIATIONS = 1.645  # the bound that the true rate exceeds with a probability of about 95 %


def url_parts(pages: DataFrame) -> DataFrame:
    """``pages`` with host (A-Z lower-cased) and path; both are empty for a null url or one without ``://``."""
    rest = F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return pages.withColumns({"host": F.translate(host, upper, lower),
                              "path": F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: dict[str, str]):
    """The longest rule that fits (host, path), or null. For lists of up to some hundred rules."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule).otherwise(found)
    return found


def with_domains(hosts: DataFrame, suffixes: list[str]) -> DataFrame:
    """``hosts`` with their suffix, the last label or the longest of ``suffixes`` that fits, and their registered domain."""
    suffix = F.substring_index("host", ".", -1)
    for known in sorted(suffixes, key=len):
        suffix = F.when((F.col("host") == known) | F.col("host").endswith("." + known), known).otherwise(suffix)
    hosts = hosts.withColumn("suffix", suffix)
    labels = F.size(F.split("suffix", r"\.")) + 1
    return hosts.withColumn("domain", F.array_join(F.slice(F.split("host", r"\."), -F.least(labels, F.size(F.split("host", r"\."))), labels), "."))


def host_reputations(pages: DataFrame, outcomes: DataFrame, suffixes: list[str] | None = None) -> DataFrame:
    """(host, n, bad, rate, lower_bound, overall) for every host of ``pages`` (page_id, host), from ``outcomes`` (page_id, bad).

    ``overall`` is the rate of all labelled pages. ``suffixes`` lists the public suffixes of more than one label.
    """
    labels = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    hosts = pages.select("page_id", "host").join(labels, "page_id", "left").groupBy("host").agg(
        F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    # Every level below reads these counts again, so they are written once.
    hosts = stored(with_domains(hosts, SUFFIXES if suffixes is None else suffixes), "hosts")
    total = lambda table, *keys: table.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.agg(F.coalesce(F.sum("bad") / F.nullif(F.sum("n"), F.lit(0)), F.lit(0.0)).alias("rate")).scalar()
    suffixes = shrunk(total(hosts, "suffix").withColumn("prior", overall), "prior").select(
        "suffix", posterior_mean().alias("prior"))
    domains = stored(shrunk(total(hosts, "suffix", "domain").join(suffixes, "suffix"), "prior").select(
        "domain", posterior_mean().alias("prior")), "domains")
    return shrunk(hosts.join(domains, "domain"), "prior").select(
        "host", "n", "bad", posterior_mean().alias("rate"),
        (posterior_mean() - DEVIATIONS * posterior_deviation()).alias("lower_bound"), overall.alias("overall"))


def filtered_urls(pages: DataFrame, outcomes: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``pages`` (page_id, url) with host, path, rule, verdict (allow or block) and the host's lower_bound.

    ``outcomes`` (page_id, bad: 0 or 1) is what is known of some pages. Pages without a host share the reputation of the
    empty host. A page whose labels disagree counts as bad.
    """
    rules = RULES if rules is None else rules
    parts = url_parts(pages.select("page_id", "url"))
    hosts = host_reputations(parts, outcomes).select("host", "lower_bound", "overall")
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    return parts.join(hosts, "host").withColumn("rule", matching_rule(rules)).select(
        "page_id", "host", "path", "rule", F.coalesce(by_rule, F.when(
            F.col("lower_bound") > BLOCK_TIMES * F.col("overall"), "block").otherwise("allow")).alias("verdict"), "lower_bound")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every url of the pages table.

    A page's outcome is the label of its number: a label of low quality or toxicity is taken to be of the page whose page_id
    equals the label's doc_id.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("long").alias("bad"))
    return filtered_urls(spark.read.parquet(f"{folder}/pages.parquet"), labels)
