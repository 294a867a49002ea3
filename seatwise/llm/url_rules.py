"""Page filters by URL: given rules, and rules mined from labelled pages.

A given rule allows or blocks a host with its subdomains, from a path on; the
longest that fits decides. The other pages are judged by what is known of
labelled ones: FP-growth finds combinations of URL tokens that come with bad
pages often enough (support) and almost always (confidence). An inverted index
leads from the tokens of a page to the mined rules that need them.

All labels, steps and words of a URL are tokens. Of each labelled page the
``ITEMS`` most telling ones are mined, and rules have up to ``LONGEST``, so their
number is bounded by support, not by the number of pages. Rules are matched with
all tokens of a page. Everything runs on DataFrame functions.

Null URLs and those without ``://`` have an empty host and path; no rule fits
them, and they are allowed. Pages with two labels or a null one teach nothing.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.llm.frames import staged

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.001  # of labelled pages that a rule must cover
MIN_PAGES = 20  # and how many at least
MIN_CONFIDENCE = 0.9
ITEMS = 12  # tokens of a labelled page that are mined together
LONGEST = 3  # tokens of a mined rule


def host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in
    lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def given_rule(host_: Column, path_: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host/path to verdict) that fits, or null."""
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):  # the longest is asked first
        name, _, start = rule.partition("/")
        fits = F.when(((host_ == name) | host_.endswith("." + name)) & path_.startswith("/" + start),
                      rule).otherwise(fits)
    return fits


def tokens(host_: Column, path_: Column) -> Column:
    """The tokens of a URL: each label of its host, marked with its place from the
    right, each word of its path, and each step of several words. Numbers count
    as one."""
    other = r"[^\p{L}\p{M}\p{N}]+"
    marked = lambda mark, c: F.when(F.length(c) > 0, F.concat(mark, F.regexp_replace(c, "[0-9]+", "0")))
    names = F.transform(F.reverse(F.split(host_, r"\.")), lambda name, place: marked(
        F.concat(F.lit("host"), place.cast("string"), F.lit("=")), name))
    words = F.transform(F.split(path_, other), lambda word: marked(F.lit("word="), word))
    steps = F.transform(F.filter(F.split(path_, "/"), lambda step: F.size(F.split(step, other)) > 1),
                        lambda step: marked(F.lit("step="), step))
    return F.array_distinct(F.filter(F.concat(names, words, steps), lambda t: t.isNotNull()))


def baskets(labelled: DataFrame, enough: float) -> DataFrame:
    """(items) of each of the ``labelled`` pages (page_id, tokens, bad): its verdict
    and those ``ITEMS`` of its tokens that come with bad pages most surely. Tokens on
    fewer than ``enough`` bad pages can't be in a rule and are left out."""
    rows = labelled.select("page_id", "bad", F.explode("tokens").alias("token"))
    common = rows.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad")).where(
        F.col("n_bad") >= enough)
    # each common token covers a share of the pages, so there are few, however many pages there are
    best = F.sort_array(F.collect_set(F.struct(F.col("n_bad") / F.col("n"), "n", "token")), asc=False)
    return rows.join(F.broadcast(common), "token").groupBy("page_id", "bad").agg(F.slice(best, 1, ITEMS).alias("best")).select(
        F.concat("best.token", F.array(F.when(F.col("bad"), BLOCK).otherwise(ALLOW))).alias("items"))


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
                min_confidence: float = MIN_CONFIDENCE) -> list[list[str]]:
    """Combinations of up to ``LONGEST`` tokens that mark a bad page, from ``labelled``
    (page_id, tokens, bad). A combination that contains a shorter one is left out."""
    labelled = staged(labelled, "labelled-pages")
    enough = max(min_support * labelled.count(), MIN_PAGES)
    items = staged(baskets(labelled, enough), "url-baskets")
    n = items.count()
    if n < enough:
        return []
    model = FPGrowth(itemsCol="items", minSupport=enough / n, minConfidence=min_confidence).fit(items)
    found = model.associationRules.where(
        (F.col("consequent")[0] == BLOCK) & (F.size("antecedent") <= LONGEST)).select("antecedent").collect()
    rules: set[frozenset[str]] = set()
    for rule in sorted((frozenset(r[0]) for r in found), key=len):
        if not any(frozenset(part) in rules for k in range(1, len(rule)) for part in combinations(rule, k)):
            rules.add(rule)
    return sorted(sorted(r) for r in rules)


def matches(tokens_: Column, rules: list[list[str]]) -> Column:
    """Whether ``tokens_`` has all tokens of a rule. The index leads from the
    token that the fewest rules have to the other tokens of its rules."""
    if not rules:
        return F.lit(False)
    used: dict[str, int] = {}
    for rule in rules:
        for t in rule:
            used[t] = used.get(t, 0) + 1
    index: dict[str, list[list[str]]] = {}
    for rule in rules:
        key = min(rule, key=lambda t: (used[t], t))
        index.setdefault(key, []).append([t for t in rule if t != key])
    text = F.array().cast("array<string>")
    entries = F.create_map(*(c for key, rests in index.items() for c in (
        F.lit(key), F.array(*(F.array(*map(F.lit, rest)) if rest else text for rest in rests)))))
    return F.exists(tokens_, lambda t: F.coalesce(F.exists(
        entries[t], lambda rest: F.size(F.array_except(rest, tokens_)) == 0), F.lit(False)))


def judge(pages: DataFrame, rules: dict[str, str], labels: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict, by) for each row of ``pages``
    (page_id, url): by tells whether a given or a mined rule, or none, decided.
    ``labels`` (page_id, bad) says of some pages whether they are bad."""
    known = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).withColumns({
        "rule": given_rule(F.col("host"), F.col("path"), rules),
        "tokens": tokens(F.col("host"), F.col("path"))})
    clear = labels.groupBy("page_id").agg(F.min("bad").alias("bad"), F.max("bad").alias("other")).where("bad = other")
    mined = mined_rules(known.join(clear, "page_id").select("page_id", "tokens", "bad"))
    verdict = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")]
    blocked = matches(F.col("tokens"), mined)
    return known.select(
        "page_id", "host", "path", "rule",
        F.coalesce(verdict, F.when(blocked, BLOCK).otherwise(ALLOW)).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "given").when(blocked, "mined").otherwise("none").alias("by"))
