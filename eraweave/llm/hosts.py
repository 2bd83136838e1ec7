"""Address filters: fixed rules first, then the reputation of a page's host.

A host's share of bad pages is estimated by empirical Bayes.  Few pages say
little, so a host's outcomes are shrunk towards those of its registered domain,
the domain's towards those of its suffix, and the suffix's towards all pages,
each through a beta-binomial prior whose strength is estimated from the data.
A page is blocked when even the lower bound of its host's posterior is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (rule, verdict): a host with all its subdomains, and the start of the path.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
#: Suffixes of two labels below which sites are registered; all others count as one label.
LONG_SUFFIXES = (
    "ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "edu.au", "net.au", "org.au", "co.nz", "org.nz", "co.za", "co.in",
    "co.jp", "ac.jp", "ne.jp", "or.jp", "co.kr", "or.kr", "com.cn", "com.hk", "com.tw", "com.sg", "com.br", "com.ar",
    "com.mx", "com.tr", "com.ua", "co.il", "co.id",
)
#: A host is blocked when its share of bad pages exceeds this with a probability of about 95 %.
MAX_BAD_SHARE = 0.5
_BOUND = 1.645


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z as small letters; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, letters, letters.lower()), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; NULL where none does."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _shrunk(groups: DataFrame) -> DataFrame:
    """Add each group's posterior (``share`` and ``weight``) given its parent's mean ``prior``.

    The prior's strength follows from how much more the groups differ than
    chance alone would make them (method of moments).
    """
    chance = F.col("prior") * (1 - F.col("prior"))
    apart = F.sum(F.pow(F.col("bad") / F.col("pages") - F.col("prior"), 2) * F.col("pages"))
    likeness = groups.agg(((apart - F.sum(chance)) / F.sum(chance * (F.col("pages") - 1))).alias("r")).first().r
    likeness = min(max(likeness or 0.0, 0.001), 0.999)
    strength = 1 / likeness - 1
    weight = F.col("pages") + strength
    return groups.withColumns({"share": (F.col("bad") + strength * F.col("prior")) / weight, "weight": weight})


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """Posterior share of bad pages per host, from rows of (``host``, ``bad``), with its lower bound.

    Rows with a NULL host or outcome say nothing.
    """
    last_two = F.substring_index("host", ".", -2)
    long = last_two.isin(*LONG_SUFFIXES)
    hosts = (
        outcomes.where("host is not null and bad is not null")
        .groupBy("host")
        .agg(F.count("*").alias("pages"), F.sum(F.col("bad").cast("double")).alias("bad"))
        .withColumn("domain", F.when(long, F.substring_index("host", ".", -3)).otherwise(last_two))
        .withColumn("suffix", F.when(long, last_two).otherwise(F.substring_index("host", ".", -1)))
    )
    everything = hosts.agg((F.sum("bad") / F.sum("pages")).alias("share")).first().share or 0.0
    sums = [F.sum("pages").alias("pages"), F.sum("bad").alias("bad")]
    suffixes = _shrunk(hosts.groupBy("suffix").agg(*sums).withColumn("prior", F.lit(everything)))
    domains = hosts.groupBy("suffix", "domain").agg(*sums)
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("domain", F.col("share").alias("prior")), "domain"))
    spread = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return hosts.select("host", "pages", "share", (F.col("share") - _BOUND * spread).alias("at_least"))


def judge_pages(
    pages: DataFrame, outcomes: DataFrame, id_col: str = "page_id", url_col: str = "url", rules=RULES
) -> DataFrame:
    """Allow or block every page by its address: id, host, path, rule, verdict and the host's bad share.

    ``outcomes`` holds (``host``, ``bad``) rows of pages whose outcome is known.
    Hosts without outcomes, NULL addresses and addresses without ``://`` are
    allowed unless a rule says otherwise.  Repeated rows are judged alike.
    """
    judged = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    known = host_reputation(outcomes).select("host", "share", "at_least")
    by_host = F.when(F.col("at_least") > MAX_BAD_SHARE, "block").otherwise("allow")
    return judged.join(known, "host", "left").select(
        id_col, "host", "path", rule.alias("rule"), F.coalesce(verdict, by_host).alias("verdict"),
        F.col("share").alias("bad_share"),
    )


#: Paragraph characters below which a fetched page counts as thin.
THIN_PAGE = 600


def thin_page(html: Column) -> Column:
    """1 for a page whose paragraphs hold little text, 0 for others; NULL without a page."""
    paragraphs = F.regexp_extract_all(html, F.lit(r"(?is)<p\b[^>]*>(.*?)</p>"), F.lit(1))
    text = F.regexp_replace(F.array_join(paragraphs, " "), r"<[^>]*>", "")
    return (F.length(text) < THIN_PAGE).cast("int")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page address judged, with thin pages as the bad outcomes of their hosts."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    outcomes = pages.select(url_host(F.col("url")).alias("host"), thin_page(F.col("html")).alias("bad"))
    return judge_pages(pages, outcomes)
