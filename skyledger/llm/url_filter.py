"""Allowing or blocking URLs, by rules and by path templates that are learned per host.

Everything here is built from SQL functions.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
)

from skyledger.operators.plan_shaping import join_skewed
from skyledger.scratch import materialise

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

# Parts of a path that vary by their nature: UUIDs, long hexadecimal ids and numbers.
_VARIABLE_PATTERN = (
    r"\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}|\p{XDigit}{16,}|[0-9]+"
)


@dataclass(frozen=True)
class UrlRule:
    """A ``verdict`` for a ``host`` and its subdomains, on the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def apply_rules(url: Column | str, rules: Sequence[UrlRule]) -> Column:
    """A struct of the URL's ``host`` and ``path``, and the ``rule`` that fits with its ``verdict``.

    The host follows the first ``://`` and has A-Z in lower case; the path ends before ``?`` or
    ``#``. Both are empty if the URL is null or has no ``://``. The longest rule wins, of equally
    long ones the first, and without one both ``rule`` and ``verdict`` are null.
    """
    parts = [
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", n)
        for n in (1, 2)
    ]
    host = translate(parts[0], string.ascii_uppercase, string.ascii_lowercase)
    path = parts[1]
    ranked = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    table = array(
        *(struct(*map(lit, (rule.host, rule.path, rule.verdict))) for rule in ranked)
    )
    table = table.cast("array<struct<host:string,path:string,verdict:string>>")

    def judge(address: Column) -> Column:
        def fits(rule: Column) -> Column:
            own, ruled = (concat(lit("."), side["host"]) for side in (address, rule))
            return own.endswith(ruled) & address["path"].startswith(rule["path"])

        best = get(F.filter(table, fits), 0)
        named = address.withField("rule", concat(best["host"], best["path"]))
        return named.withField("verdict", best["verdict"])

    return transform(array(struct(host.alias("host"), path.alias("path"))), judge)[0]


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    unwanted: Column,
    min_purity: float = 0.8,
    smoothing: float = 2.0,
    min_support: int = 5,
    significance: float = 2.0,
) -> DataFrame:
    """Give every row's ``url`` a verdict: that of its rule, or else that of its path template.

    A URL is labelled by its rule, or else by ``unwanted``, which may be null for most rows. A
    template's ``purity`` is the unwanted share of its labels, drawn towards one half as if by
    ``smoothing`` more of them. Above ``min_purity`` it is blocked. The other parameters are those
    of :func:`with_templates`.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``.
    Repeated rows are returned, and counted, each time.
    """
    urls = pages.select(
        "page_id", unwanted.alias("flagged"), inline(array(apply_rules("url", rules)))
    )
    label = coalesce(col("verdict") == BLOCK, col("flagged"))
    shape = regexp_replace("path", _VARIABLE_PATTERN, WILDCARD)
    urls = materialise(urls.withColumns({"flagged": label, "shape": shape}), "urls")
    shapes = urls.groupBy("host", "shape").agg(
        count("*").alias("urls"),
        count("flagged").alias("labelled"),
        count_if("flagged").alias("unwanted"),
    )
    shapes = with_templates(
        materialise(shapes, "url-shapes"), min_support, significance
    )
    shapes = materialise(shapes, "url-templates")

    purity = (F.sum("unwanted") + smoothing / 2) / (F.sum("labelled") + smoothing)
    purities = shapes.groupBy("host", "template").agg(purity.alias("purity"))
    learned = join_skewed(
        shapes.select("host", "shape", "template"), purities, ["host", "template"]
    )
    verdict = coalesce(
        "verdict", when(col("purity") > min_purity, BLOCK).otherwise(ALLOW)
    )
    return urls.join(learned, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "template",
        "purity",
    )


def with_templates(
    shapes: DataFrame, min_support: int, significance: float
) -> DataFrame:
    """Add the ``template`` of each ``host`` and ``shape``, given its counts of URLs and labels.

    The shapes of a host form a tree of segments. A branch is merged with others into a wildcard
    if it has fewer than ``min_support`` URLs, or if its labels and those of its siblings are alike.
    One whose unwanted share differs from theirs by over ``significance`` standard errors stays
    apart, and so does a common one for which there are no labels to compare.
    """
    counts = ("urls", "labelled", "unwanted")
    leaves = shapes.withColumn("leaf", xxhash64("shape"))
    segments = posexplode(split("shape", "/")).alias("depth", "segment")
    steps = leaves.select("host", "leaf", *counts, segments)
    # A node is known by the hashes of the segments that lead to it, however many those are.
    so_far = Window.partitionBy("host", "leaf").orderBy("depth")
    step_hash = xxhash64("depth", "segment")
    steps = steps.withColumn(
        "parent", bit_xor(step_hash).over(so_far).bitwiseXOR(step_hash)
    )

    branch = ["host", "parent", "segment"]
    branches = steps.groupBy(*branch).agg(*(F.sum(name).alias(name) for name in counts))
    forks = branches.groupBy("host", "parent").agg(
        *(F.sum(name).alias(f"all_{name}") for name in counts)
    )

    others = expr("all_labelled - labelled")
    share_of_others = try_divide(expr("all_unwanted - unwanted"), others)
    gap = try_divide("unwanted", "labelled") - share_of_others
    pooled = try_divide("all_unwanted", "all_labelled")
    variance = (
        pooled
        * (1 - pooled)
        * try_divide(try_divide("all_labelled", "labelled"), others)
    )
    alike = coalesce(gap * gap <= significance**2 * variance, col("urls") < min_support)
    name = when(alike & expr("urls < all_urls"), WILDCARD).otherwise(col("segment"))
    names = join_skewed(branches, forks, ["host", "parent"])

    named = steps.join(names.select(*branch, name.alias("name")), branch)
    template = array_join(
        sort_array(collect_list(struct("depth", "name")))["name"], "/"
    )
    templates = named.groupBy("host", "leaf").agg(template.alias("template"))
    return leaves.join(templates, ["host", "leaf"]).drop("leaf")
