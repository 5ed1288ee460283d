"""URL filtering by host reputation, shrunk through beta-binomial priors.

Pages with a known outcome (bad or not) are counted per host, registered domain and
suffix.  Each level's observed bad rate is pulled towards the level above it, by as
many pseudo-pages as the spread of the rates below that parent suggests.  A host with few
labelled pages so inherits its domain's rate, and an unknown one its suffix's.  A URL
is blocked when even the lower bound of its host's posterior bad rate is too high.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UrlRule:
    """A manual decision for a host with its subdomains, below a path prefix."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class ReputationSettings:
    """Prior of the whole web, deviations to the posterior bound, and the limit for it."""

    prior_bad: float = 0.5
    prior_pages: float = 2.0
    deviations: float = 1.645
    block_above: float = 0.5
    # Suffixes of several labels below which domains are registered, such as "co.uk".
    suffixes: tuple[str, ...] = ()


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict); null when none does."""
    choice = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        choice = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(choice)
    return choice


def registered_domain(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """A host's suffix and the label before it."""
    return _suffix_and(1, host, suffixes)


def suffix(host: Column, suffixes: Sequence[str] = ()) -> Column:
    """The longest listed suffix that a host ends with, else its last label."""
    return _suffix_and(0, host, suffixes)


def _suffix_and(more: int, host: Column, suffixes: Sequence[str]) -> Column:
    found = F.substring_index(host, ".", -1 - more)
    for labels in sorted({s.count(".") + 1 for s in suffixes}):
        listed = F.substring_index(host, ".", -labels).isin([s for s in suffixes if s.count(".") + 1 == labels])
        found = F.when(listed, F.substring_index(host, ".", -labels - more)).otherwise(found)
    return found


def _summed(children: DataFrame, *keys: str) -> DataFrame:
    """Labelled and bad pages below each parent, and its ``strength``: how many
    pseudo-pages its rate is worth to a child.

    This is the beta-binomial moment estimate from the spread of the children's rates,
    at least one page and at most as many as were labelled.
    """
    sums = children.groupBy(*keys).agg(
        F.sum("pages").alias("pages"), F.sum("bad").alias("bad"),
        F.sum(F.col("pages") * F.col("pages")).alias("squares"),
        F.sum(F.try_divide(F.col("bad") * F.col("bad"), F.col("pages"))).alias("within"),
        F.count_if(F.col("pages") > 0).alias("children"))
    rate = F.try_divide("bad", "pages")
    excess = F.try_divide(F.col("within") - F.col("bad") * rate, rate * (1 - rate)) - (F.col("children") - 1)
    room = F.col("pages") - F.try_divide("squares", "pages") - (F.col("children") - 1)
    spread = F.least(F.try_divide(excess, room), F.lit(1.0))
    most = F.greatest(F.col("pages").cast("double"), F.lit(1.0))
    strength = F.when(spread > 0, F.least(F.greatest((1 - spread) / spread, F.lit(1.0)), most)).otherwise(most)
    return sums.select(*keys, "pages", "bad", strength.alias("strength"))


def _shrunk(level: DataFrame, above: DataFrame, key: str) -> DataFrame:
    """Each row's bad rate, pulled towards the rate of its parent."""
    parent = above.select(key, F.col("rate").alias("_rate"), F.col("strength").alias("_strength"))
    rate = (F.col("bad") + F.col("_rate") * F.col("_strength")) / (F.col("pages") + F.col("_strength"))
    return level.join(parent, key).withColumn("rate", rate)


def host_reputation(outcomes: DataFrame, settings: ReputationSettings = ReputationSettings()) -> DataFrame:
    """Posterior bad rate of every host, from rows (host, bad); ``bad`` is null where unknown.

    Returns ``host``, the labelled ``pages`` and ``bad`` pages, the posterior mean
    ``rate`` and its lower bound ``surely_bad``.  Without any labelled page every host
    gets the prior of the whole web.
    """
    hosts = (outcomes.groupBy("host").agg(F.count("bad").cast("double").alias("pages"),
                                          F.count_if("bad").cast("double").alias("bad"))
             .withColumns({"domain": registered_domain(F.col("host"), settings.suffixes),
                           "suffix": suffix(F.col("host"), settings.suffixes), "web": F.lit("")}))
    domains = _summed(hosts, "domain", "suffix", "web")
    suffixes = _summed(domains, "suffix", "web")
    prior = settings.prior_bad * settings.prior_pages
    web = _summed(suffixes, "web").withColumn("rate", (F.col("bad") + prior) / (F.col("pages") + settings.prior_pages))
    domains = _shrunk(domains, _shrunk(suffixes, web, "web"), "suffix")
    total = F.col("pages") + F.col("_strength")
    deviation = F.sqrt(F.col("rate") * (1 - F.col("rate")) / (total + 1))
    return (_shrunk(hosts, domains, "domain")
            .select("host", "pages", "bad", "rate", (F.col("rate") - settings.deviations * deviation).alias("surely_bad")))


def visible_characters(html: Column) -> Column:
    """Length of a page's text without tags, scripts and styles; white space counts once."""
    parts = F.split(html, r"(?i)<(?:script|style)\b")
    after = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
                        lambda part: F.regexp_replace(part, r"(?is)^.*?</(?:script|style)", "<"))
    text = F.regexp_replace(F.concat(parts[0], F.array_join(after, "")), "<[^<>]*>", " ")
    return F.char_length(F.trim(F.regexp_replace(text, r"\s+", " ")))


def is_thin(html: Column, min_characters: int = 500) -> Column:
    """Whether a page shows next to no text; null when its content is unknown."""
    return visible_characters(html) < min_characters


def judge_urls(pages: DataFrame, rules: list[UrlRule], settings: ReputationSettings = ReputationSettings(),
               id_column: str = "page_id", url_column: str = "url", bad: Column | None = None) -> DataFrame:
    """Verdict ``allow`` or ``block`` for every URL: its rule's, else its host's reputation's.

    ``bad`` is each page's labelled outcome, from which the hosts' reputations follow, such
    as ``is_thin``; null where it is unknown.  Without it, the decisions that the rules make
    are the outcomes.  A URL that is null or has no ``://`` has an empty host and path;
    such URLs share one reputation.  Repeated rows are judged alike, each on its own row.
    """
    urls = pages.select((F.lit(None).cast("boolean") if bad is None else bad).alias("bad"), F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"))
    ruled = urls.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    outcome = F.col("match.verdict") == "block" if bad is None else F.col("bad")
    reputation = host_reputation(ruled.select("host", outcome.alias("bad")), settings)
    judged = F.when(F.col("surely_bad") > settings.block_above, "block").otherwise("allow")
    return (ruled.join(reputation.select("host", "rate", "surely_bad"), "host")
            .select("id", "host", "path", F.col("match.rule").alias("rule"),
                    F.coalesce("match.verdict", judged).alias("verdict"), F.col("rate").alias("host_bad_rate")))
