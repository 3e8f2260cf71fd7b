"""URL filters: listed rules first, and the reputation of the host where no rule speaks.

Reputation comes from pages that were judged good or bad.  A host with few judged pages says little by
itself, so its share of bad pages is drawn towards that of its registered domain, the domain's towards
its suffix, and the suffix's towards all pages.  How strongly is learned from the pages too: at each
level a beta-binomial model says how much hosts, domains or suffixes differ from one another.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.session import stored

BAD_SHARE = 0.5  # hosts are blocked when their share of bad pages surely exceeds this
SURE = 1.645  # standard deviations from the posterior mean to its bound: 95 % on one side
#: Labels that form a suffix together with a country, as in ``co.uk``.
SECOND_LABELS = ("ac", "co", "com", "edu", "gov", "net", "org")


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(F.get(F.split(url, "://", 2), F.lit(1)), "^[^/?#]*", 0)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path, from the end of the host up to a query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(F.get(F.split(url, "://", 2), F.lit(1)), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def with_domain(hosts: DataFrame) -> DataFrame:
    """Adds ``domain`` and ``suffix`` to ``host``, leaving out user names and ports.  A numeric address has no suffix."""
    name = F.split(F.regexp_replace("host", r"^.*@|\.?(:[0-9]*)?$", ""), r"\.")
    second = ", ".join(f"'{x}'" for x in SECOND_LABELS)
    width = F.expr(f"if(size(_name) > 2 and length(_name[size(_name) - 1]) = 2 and _name[size(_name) - 2] in ({second}), 2, 1)")
    numeric = F.col("host").rlike(r"^[0-9.]+(:[0-9]*)?$")
    last = "array_join(slice(_name, greatest(size(_name) - {0} + 1, 1), {0}), '.')"
    return hosts.withColumn("_name", name).withColumn("_width", width).withColumns({
        "domain": F.when(numeric, F.array_join("_name", ".")).otherwise(F.expr(last.format("(_width + 1)"))),
        "suffix": F.when(~numeric, F.expr(last.format("_width"))).otherwise(""),
    }).drop("_name", "_width")


def drawn_to_prior(units: DataFrame) -> DataFrame:
    """Adds the posterior ``share`` and its lower ``bound`` to ``units`` (judged, bad, prior).

    The prior of a unit weighs as much as k pages.  k follows from how far the units' shares lie from their
    priors, beyond what chance explains; if no unit has two pages, it is 1.
    """
    chance = "prior * (1 - prior)"
    spread = units.selectExpr(f"sum(power(bad - judged * prior, 2) - judged * {chance}) as seen",
                              f"sum(judged * (judged - 1D) * {chance}) as possible").first()
    alike = min(max(spread.seen / spread.possible, 1e-4), 0.9999) if spread.possible else 0.5
    k = f"{1 / alike - 1!r}D"
    share = f"(bad + {k} * prior) / (judged + {k})"
    return units.withColumn("share", F.expr(share)).withColumn("bound", F.expr(f"share - {SURE} * sqrt(share * (1 - share) / (judged + {k} + 1))"))


def reputations(hosts: DataFrame) -> DataFrame:
    """(host, share, bound) for each of ``hosts`` (host, judged, bad); hosts without judged pages follow their domain."""
    hosts = stored(with_domain(hosts), "judged-hosts")
    total = hosts.agg(F.sum("judged").alias("judged"), F.sum("bad").alias("bad")).first()
    prior = F.lit(((total.bad or 0) + 0.5) / ((total.judged or 0) + 1))
    counts = [F.sum("judged").alias("judged"), F.sum("bad").alias("bad")]
    suffixes = stored(drawn_to_prior(hosts.groupBy("suffix").agg(*counts).withColumn("prior", prior)), "suffix-reputation")
    domains = hosts.groupBy("suffix", "domain").agg(*counts).join(suffixes.selectExpr("suffix", "share as prior"), "suffix")
    domains = stored(drawn_to_prior(domains), "domain-reputation")
    return drawn_to_prior(hosts.join(domains.selectExpr("domain", "suffix", "share as prior"), ["domain", "suffix"])).select("host", "share", "bound")


def fitting_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, fitting): for each of ``hosts`` the ``rules`` (host, path, verdict) on it or a domain above, the longest first."""
    rules = rules.where("host is not null and verdict is not null").selectExpr("host as above", "coalesce(path, '') as path", "verdict")
    labels = rules.agg(F.max(F.size(F.split("above", r"\.")))).first()[0] or 0  # no rule fits longer endings
    endings = F.expr(f"explode(transform(sequence(1, least(size(_name), {labels})), n -> array_join(slice(_name, -n, n), '.')))") if labels else F.lit(None)
    ends = hosts.withColumn("_name", F.split("host", r"\.")).select("host", endings.alias("above"))
    rule = F.struct((-F.length("above") - F.length("path")).alias("order"), "verdict", "path", F.concat("above", "path").alias("rule"))
    return ends.join(rules, "above").groupBy("host").agg(F.array_sort(F.collect_set(rule)).alias("fitting"))


def filtered(pages: DataFrame, rules: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) for every row of ``pages`` (page_id, url).

    ``rules`` (host, path, verdict) fit their host and all hosts below it if the page's path starts with
    theirs; the longest wins, and of the same rule with both verdicts ``allow``.  Elsewhere the host's reputation
    decides: ``block`` if even the lower bound of its share of bad pages is above one half.  ``outcomes``
    (url, bad) are the judged pages; those without a verdict don't count.

    A null url, or one without ``://``, has an empty host and path; all such pages share a reputation.
    Repeated rows are judged alike, and other columns are ignored.
    """
    located = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    seen = located.select("host", F.lit(None).cast("int").alias("bad")).union(outcomes.select(host_of(F.col("url")), F.col("bad").cast("int")))
    hosts = stored(seen.groupBy("host").agg(F.count("bad").alias("judged"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad")), "hosts")
    known = stored(reputations(hosts).join(fitting_rules(hosts, rules), "host", "left").withColumnRenamed("host", "_host"), "host-verdicts")
    rule = F.get(F.filter("fitting", lambda x: F.startswith(F.col("path"), x["path"])), F.lit(0))
    by_reputation = F.when(F.col("bound") > BAD_SHARE, "block").otherwise("allow")
    return located.join(known, F.col("host") == F.col("_host"), "left").withColumn("_rule", rule).select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce("_rule.verdict", by_reputation).alias("verdict"), F.col("share").alias("bad_share"))
