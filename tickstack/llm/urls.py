"""URL filtering by explicit rules and by the reputation of hosts.

A host's reputation is its share of bad pages, shrunk by beta-binomial priors:
suffixes are drawn to the overall share, registered domains to their suffix and
hosts to their domain, each as strongly as the groups of that level resemble
each other.  A host is blocked only if even the lower bound of its posterior is
above the limit, so hosts with few labelled pages follow their domain.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack.llm.tables import read

#: (verdict, host, path prefix)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/"))
BAD_LIMIT = 0.5
DEVIATIONS = 1.64
#: Least and greatest weight of a prior, in pages.
PRIOR_PAGES = (2.0, 1000.0)
LEVELS = ("suffix", "domain", "host")
#: Suffixes of several labels below which domains are registered; all others have one label.
SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "ar": "com gob net org", "au": "com edu gov id net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "hk": "com edu gov net org", "id": "ac co go or web", "il": "ac co gov net org", "in": "ac co gov net org",
    "jp": "ac co ed go gr ne or", "kr": "ac co go ne or", "mx": "com edu gob net org", "my": "com edu gov net org",
    "nz": "ac co govt net org", "pl": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go in or",
    "tr": "com edu gov net org", "tw": "com edu gov net org", "ua": "com edu gov net org",
    "uk": "ac co gov ltd me net nhs org plc sch", "za": "ac co gov net org"}.items() for kind in kinds.split())


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A to Z in lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The text and the verdict of the longest rule that fits a host or its subdomains and a path's start."""
    text = verdict = F.lit(None).cast("string")
    for action, name, prefix in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(prefix)
        text, verdict = F.when(fits, name + prefix).otherwise(text), F.when(fits, action).otherwise(verdict)
    return text, verdict


def _level_keys(host: Column, suffixes=SUFFIXES) -> list[Column]:
    suffix, domain = F.substring_index(host, ".", -1), F.substring_index(host, ".", -2)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        end = F.substring_index(host, ".", -labels)
        listed = end.isin([s for s in suffixes if s.count(".") + 1 == labels])
        suffix = F.when(listed, end).otherwise(suffix)
        domain = F.when(listed, F.substring_index(host, ".", -labels - 1)).otherwise(domain)
    return [suffix.alias("suffix"), domain.alias("domain"), host.alias("host")]


def host_reputation(outcomes: DataFrame, suffixes=SUFFIXES) -> DataFrame:
    """Posterior share of bad pages per host of ``outcomes`` (``host``, ``bad`` 0 or 1): mean and lower bound.

    NULL outcomes are left out, so a host known only by them follows its domain,
    which has one label more than its suffix; ``suffixes`` lists those of several labels.
    """
    counts = (outcomes.groupBy("host").agg(F.sum("bad").alias("bad"), F.count("bad").alias("pages"))
              .select(*_level_keys(F.col("host"), suffixes), F.coalesce("bad", F.lit(0)).cast("double").alias("bad"), "pages"))
    totals = counts.agg(F.sum("bad"), F.sum("pages")).first()
    overall = ((totals[0] or 0.0) + 1) / ((totals[1] or 0) + 2)
    groups = None
    for depth, level in enumerate(LEVELS):
        keys = list(LEVELS[:depth + 1])
        own = counts.groupBy(*keys).agg(F.sum("bad").alias("bad"), F.sum("pages").alias("pages"))
        prior = (own.withColumn("prior", F.lit(overall)) if groups is None
                 else own.join(groups.select(*keys[:-1], F.col("mean").alias("prior")), keys[:-1]))
        # Moments: squared deviations beyond what counts of such size would show by chance.
        chance = F.col("prior") * (1 - F.col("prior"))
        moments = prior.filter("pages > 0").agg(
            F.sum(F.pow(F.col("bad") - F.col("pages") * F.col("prior"), 2) - F.col("pages") * chance),
            F.sum(F.col("pages") * (F.col("pages") - 1) * chance)).first()
        alike = (moments[0] or 0.0) / moments[1] if moments[1] else 0.0
        weight = min(max(1 / alike - 1, PRIOR_PAGES[0]), PRIOR_PAGES[1]) if alike > 0 else PRIOR_PAGES[1]
        total = F.col("pages") + weight
        mean = (F.col("bad") + F.col("prior") * weight) / total
        groups = prior.select(*keys, mean.alias("mean"), (mean - DEVIATIONS * F.sqrt(
            mean * (1 - mean) / (total + 1))).alias("bound"))
    return groups.select("host", F.col("mean").alias("bad_share"), F.col("bound").alias("bad_bound"))


def filter_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, limit: float = BAD_LIMIT,
                suffixes=SUFFIXES) -> DataFrame:
    """Judge the url of every row of ``pages`` (``page_id``, ``url``): ``allow`` or ``block``.

    ``outcomes`` gives ``url`` and ``bad`` (0, 1 or NULL) of known pages.  The
    longest fitting rule decides; without one, the host is blocked when the
    lower bound of its bad share exceeds ``limit``.  A NULL url or one without
    ``://`` has an empty host and path, fits no rule and is judged like a host of
    that name; a host without outcomes follows its domain.  Repeated rows are each judged.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = outcomes.select(host_of(F.col("url")).alias("host"), F.col("bad").cast("long").alias("bad"))
    blocked = (host_reputation(known.union(judged.select("host", F.lit(None).cast("long"))), suffixes)
               .filter(F.col("bad_bound") > limit).select("host", F.lit("block").alias("judged")))
    text, verdict = matched_rule(F.col("host"), F.col("path"), rules)
    return (judged.join(blocked, "host", "left")
            .select("page_id", "host", "path", text.alias("rule"),
                    F.coalesce(verdict, "judged", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages; a page's outcome is the quality label of the document whose id its path names."""
    pages = read(spark, data_dir, "pages")
    named = F.regexp_extract(path_of(F.col("url")), r"^/[^/]*/(\d{1,18})(?:\D|$)", 1)
    labels = read(spark, data_dir, "labels").select(F.col("doc_id").alias("named"), (1 - F.col("quality")).alias("bad"))
    outcomes = (pages.select("url", F.nullif(named, F.lit("")).cast("long").alias("named"))
                .join(labels, "named").select("url", "bad"))
    return filter_urls(pages, outcomes)
