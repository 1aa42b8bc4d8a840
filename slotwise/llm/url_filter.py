"""URL verdicts from rules and from a tree of path templates.

The urls of a host form a tree of path segments.  A segment with a digit, and the
segments below a node that are nearly all different, are variable and become
wildcards; what is left are path templates.  Each template has labelled urls that
were blocked or allowed.  A branch whose share of blocked urls doesn't differ from
its host's more than chance allows is merged with the host's others.  A template is
rejected if its share of blocked labelled urls, smoothed towards even odds,
is high enough.  A template without labelled urls is judged by the same template on
other hosts, each of which counts once: it is rejected if nearly all of them block it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.llm.texts import column

CHILDREN = 20            # different children that make a node's segments variable ...
REPEATS = 2.0            # ... if a child has fewer urls than this on average
PURITY = 0.9             # smoothed share of blocked urls that rejects a template
SMOOTHING = 1.0          # blocked and allowed urls added to each template
SALTS = 32               # places over which a host's pages are spread
DEVIATION = 1.96         # standard errors by which a branch must differ to stand alone


class Rule(NamedTuple):
    place: str           # host and path prefix, such as "example.net/en/"
    verdict: str         # "allow" or "block"


# Example rules: the longest that fits decides.
RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"),
         Rule("org/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case, up to ``/``, ``?``, ``#``) and path (up to ``?`` or ``#``) of what follows
    the first ``://``; both empty if it is missing or the url is null."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """Struct (place, verdict) of the longest rule whose host is the url's or
    a parent of it and whose path begins the url's; null if none fits."""
    found = F.lit(None).cast("struct<place: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.place)):  # the longest is asked first
        domain, slash, below = rule.place.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _shape(path: Column) -> Column:
    """Path segments with those that hold a digit as wildcards."""
    segments = F.split(F.substr(path, F.lit(2)), "/")
    return F.array_join(F.transform(segments, lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s)), "/")


def _covered(rules: tuple[Rule, ...]) -> Column:
    """How many path segments the rule of a page names."""
    found = F.lit(0)
    for rule in rules:
        below = rule.place.partition("/")[2]
        if below:
            found = F.when(F.col("rule.place") == rule.place, below.removesuffix("/").count("/") + 1).otherwise(found)
    return found


def path_templates(urls: DataFrame) -> DataFrame:
    """Templates of ``urls`` (host, shape, blocked, allowed: labelled urls, n:
    all urls): one row for each host and shape with its ``template``."""
    nodes = (urls.select("host", "shape", "n", F.posexplode(F.split("shape", "/")).alias("at", "child"))
             .withColumn("node", F.array_join(F.slice(F.split("shape", "/"), F.lit(1), F.col("at")), "/")))
    children = nodes.groupBy("host", "at", "node", "child").agg(F.sum("n").alias("n"))
    variable = (children.groupBy("host", "at", "node").agg(F.count(F.lit(1)).alias("children"), F.sum("n").alias("n"))
                .where((F.col("children") >= CHILDREN) & (F.col("n") < REPEATS * F.col("children")))
                .select("host", "at", "node", F.lit(True).alias("variable")))
    segments = nodes.join(variable, ["host", "at", "node"], "left")
    return (segments.groupBy("host", "shape")
            .agg(F.array_sort(F.collect_list(F.struct(  # one for each segment
                "at", F.when(F.col("variable"), "*").otherwise(F.col("child")).alias("part")))).alias("parts"))
            .select("host", "shape", F.array_join("parts.part", "/").alias("template")))


def rejected_shapes(urls: DataFrame, purity: float = PURITY) -> DataFrame:
    """Hosts and shapes whose template is rejected; columns as for
    ``path_templates``, ``covered``: path segments that the labels depend on, and ``whole``: whether
    they hold for a whole host.  Labels say nothing about a template that has a wildcard among
    the covered segments, and those of a whole host say nothing about paths on others."""
    templates = path_templates(urls.groupBy("host", "shape").agg(F.sum("n").alias("n")))
    named = F.slice(F.split("template", "/"), F.lit(1), F.col("covered"))
    by_path = F.when(F.col("whole"), 0)
    labelled = (templates.join(urls, ["host", "shape"]).where(~F.array_contains(named, "*"))
                .groupBy("host", "template")
                .agg(F.sum("blocked").alias("blocked"), F.sum("allowed").alias("allowed"),
                     F.sum(by_path.otherwise(F.col("blocked"))).alias("path_blocked"),
                     F.sum(by_path.otherwise(F.col("allowed"))).alias("path_allowed"))
                .where("blocked + allowed > 0"))
    hosts = labelled.groupBy("host").agg(F.sum("blocked").alias("all_blocked"), F.sum("allowed").alias("all_allowed"))
    share = F.col("all_blocked") / (F.col("all_blocked") + F.col("all_allowed"))
    seen = F.col("blocked") + F.col("allowed")
    alike = F.abs(F.col("blocked") / seen - share) <= DEVIATION * F.sqrt(share * (1 - share) / seen)
    blocked = F.when(alike, F.col("all_blocked")).otherwise(F.col("blocked"))
    allowed = F.when(alike, F.col("all_allowed")).otherwise(F.col("allowed"))
    pure = (blocked + SMOOTHING) / (blocked + allowed + 2 * SMOOTHING) >= purity
    bad = labelled.join(hosts, "host").where(pure).select("host", "template")
    # Wildcards alone are no path that hosts could have in common.
    common = (labelled.where((F.col("path_blocked") + F.col("path_allowed") > 0) & F.col("template").rlike("[^*/]"))
              .groupBy("template").agg(F.count_if(F.col("path_blocked") > F.col("path_allowed")).alias("bad"),
                                       F.count(F.lit(1)).alias("hosts"))
              .where((F.col("bad") + SMOOTHING) / (F.col("hosts") + 2 * SMOOTHING) >= purity))
    unlabelled = (templates.join(common, "template", "left_semi")
                  .join(labelled, ["host", "template"], "left_anti"))
    return (templates.join(bad, ["host", "template"], "left_semi").select("host", "shape")
            .unionByName(unlabelled.select("host", "shape")))


def judge_urls(pages: DataFrame, keep: list[str], url: str = "url", rules: tuple[Rule, ...] = RULES,
               blocked: Column | None = None) -> DataFrame:
    """The columns ``keep`` of every page, its ``host`` and ``path``, the ``rule``
    that fits it (null if none) and the ``verdict``, ``allow`` or ``block``.

    Where no rule fits, the page's path template decides.  Labels are the rules'
    verdicts, and ``blocked`` for pages that no rule fits: a condition that is true or
    false for labelled pages and null for others.  A rule for some path segments labels no
    template that has a wildcard in their place.  Templates without labelled pages are blocked if
    nearly all other hosts with labels for the same template block it, else allowed.
    Null urls have an empty host and path.  Kept columns named like a result give way to it.
    """
    keep = [c for c in keep if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(column(url))
    label = F.lit(None).cast("boolean") if blocked is None else blocked
    read = (pages.select(*[column(c).alias(f"_keep{i}") for i, c in enumerate(keep)], host.alias("host"),
                         path.alias("path"), label.alias("label"))
            .withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
            .withColumn("shape", _shape(F.col("path"))))
    known = F.coalesce(F.col("rule.verdict") == "block", F.col("label"))
    covered = _covered(rules)
    whole = F.col("rule").isNotNull() & (covered == 0)
    shapes = read.groupBy("host", "shape", covered.alias("covered"), whole.alias("whole")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(known).alias("blocked"), F.count_if(~known).alias("allowed"))
    # A busy host's pages meet their verdict in several places, by a salt.
    bad = rejected_shapes(shapes).select("host", "shape", F.lit(True).alias("rejected"),
                                         F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    read = read.withColumn("salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)).cast("int"))
    return read.join(bad, ["host", "shape", "salt"], "left").select(
        *[F.col(f"_keep{i}").alias(c) for i, c in enumerate(keep)], "host", "path", F.col("rule.place").alias("rule"),
        F.coalesce("rule.verdict", F.when(F.col("rejected"), "block").otherwise("allow")).alias("verdict"))
