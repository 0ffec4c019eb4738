"""URL filter: explicit rules first, then a tree of path templates for each host.

Path segments that vary from page to page become wildcards, so that a host's pages fall into a few templates.  The
rules label part of the pages.  A template's share of blocked pages is estimated from these labels, level by level: from the template above
it, from the same template on all hosts, and from its own pages.  A step that doesn't differ from what is known so far beyond chance is merged with it.
Templates with a share of one half or more are rejected.  So a host without any rule is judged by what its paths have in common with others.

The tree is built from counts per host and path, not from the pages themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import stored
from quarry.sources.tables import read_table

#: (verdict, host and path) of the production filter.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
LEVELS = 4


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path of a URL; both empty without ``://`` or for null."""
    at = F.coalesce(F.locate("://", url), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits the host or a parent domain and starts the path, as ``(verdict, rule)``; null without one."""
    found = []
    for verdict, rule in sorted(rules, key=lambda x: -len(x[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found, F.lit(None).cast("struct<verdict:string,rule:string>"))


def _segments(path: Column) -> list[Column]:
    """The first path segments as ``s1`` ... ``s4``: numbers, also with a file type, and all that lies deeper are ``*``; missing ones are empty."""
    found = F.filter(F.split(path, "/"), lambda x: x != "")
    plain = [F.coalesce(F.get(found, level), F.lit("")) for level in range(LEVELS)]
    plain[-1] = F.when(F.size(found) >= LEVELS, "*").otherwise("")
    return [F.when(x.rlike(r"^[0-9]+(\.[a-z]+)?$"), "*").otherwise(x).alias(f"s{k}") for k, x in enumerate(plain, 1)]


def path_templates(paths: DataFrame, most_values: int = 12) -> DataFrame:
    """Add ``t0`` ... ``t4``, the templates of the first path segments, to ``paths(host, s1, s2, s3, s4, pages, ...)``.

    A segment also becomes a wildcard if its place under one host and template holds more than ``most_values`` different segments and fewer than
    three pages for each.  Missing segments repeat the template above.
    """
    out = paths.withColumn("t0", F.lit(""))
    for level in range(1, LEVELS + 1):
        above, segment = f"t{level - 1}", f"s{level}"
        places = out.where(F.col(segment) != "").groupBy("host", above, segment).agg(F.sum("pages").alias("n")).groupBy("host", above)
        varied = places.agg(F.count("*").alias("values"), F.sum("n").alias("n")).where((F.col("values") > most_values) & (F.col("n") < 3 * F.col("values")))
        out = out.join(varied.select("host", above, F.lit(True).alias("varies")), ["host", above], "left")
        step = F.concat(above, F.lit("/"), F.when(F.col("varies"), "*").otherwise(F.col(segment)))
        out = stored(out.withColumn(f"t{level}", F.when(F.col(segment) == "", F.col(above)).otherwise(step)).drop("varies"))
    return out


def _updated(share: Column, n: Column, hits: Column, smoothing: float) -> Column:
    """A share of blocked pages after ``n`` more labels with ``hits`` blocked ones, or as it was if they don't differ from it beyond chance."""
    differs = F.abs(hits - share * n) > 2 * F.sqrt(share * (1 - share) * n)
    return F.when(differs, (hits + smoothing * share) / (n + smoothing)).otherwise(share)


def template_purity(paths: DataFrame, smoothing: float = 4.0) -> DataFrame:
    """Add ``purity``, the share of blocked pages to expect, to paths with ``t0`` ... ``t4`` and their numbers of ``labelled`` and ``blocked`` pages."""
    total = paths.agg(((F.coalesce(F.sum("blocked"), F.lit(0)) + 1) / (F.coalesce(F.sum("labelled"), F.lit(0)) + 4)).alias("purity")).first()[0]
    out = paths.withColumn("purity", F.lit(total))
    for level in range(LEVELS + 1):
        template = f"t{level}"
        sums = lambda name: (F.sum("labelled").alias(f"{name}_n"), F.sum("blocked").alias(f"{name}_hits"))
        nodes = out.groupBy("host", template).agg(*sums("own"), F.first("purity").alias("above")).join(out.groupBy(template).agg(*sums("all")), template)
        everywhere = nodes.withColumn("everywhere", _updated(F.col("above"), F.col("all_n"), F.col("all_hits"), smoothing))
        own = _updated(F.col("everywhere"), F.col("own_n"), F.col("own_hits"), smoothing)
        out = stored(out.drop("purity").join(everywhere.select("host", template, own.alias("purity")), ["host", template]))
    return out


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, purity)`` for every row of ``pages(page_id, url)``.

    ``rule`` is null where the template tree decides.  Null and malformed URLs have an empty host and path and are judged like
    any other page.  Repeated rows are judged alike, further columns are ignored, and an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.select("*", fitting_rule(F.col("host"), F.col("path"), rules).alias("fit"), *_segments(F.col("path")))
    keys = ["host", *(f"s{k}" for k in range(1, LEVELS + 1))]
    blocked = F.count_if(F.col("fit.verdict") == "block").alias("blocked")
    paths = stored(judged.groupBy(*keys).agg(F.count("*").alias("pages"), F.count("fit").alias("labelled"), blocked))
    scored = judged.join(template_purity(path_templates(paths)).select(*keys, F.col(f"t{LEVELS}").alias("template"), "purity"), keys)
    verdict = F.coalesce("fit.verdict", F.when(F.col("purity") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), verdict.alias("verdict"), "template", "purity")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(read_table(spark, data_dir, "pages"))
