"""URL verdicts from rules and, where none fits, from the words in hosts and paths."""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.llm.common import saved

#: (rule, verdict); a rule is a host and the beginning of a path.
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"))

#: Words of hosts that a web corpus does without: spam, adult pages, advertising, gambling, piracy.
UNWANTED_WORDS = ("spam", "farm", "seo", "adult", "porn", "sex", "xxx", "escort", "ads", "ad", "track", "tracker", "clicks", "banner",
                  "casino", "poker", "betting", "slots", "warez", "torrent", "crack", "malware", "phishing", "viagra", "pills")

_LONGEST_WORD = 20


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a url; both are empty without ``://``."""
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits: its host or a subdomain of it, and a path that begins like its own; else null."""
    fits = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, _, start = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith("/" + start), F.lit(rule)).otherwise(fits)
    return fits


def split_name(name: str, costs: dict[str, float], unknown: float) -> list[str]:
    """The likeliest words of a name written together, by Viterbi over unigram costs.

    A stretch that is no known word costs ``unknown`` and more for each of its letters.
    """
    best, cut = [0.0] + [math.inf] * len(name), [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(max(0, end - _LONGEST_WORD), end):
            word = name[start:end]
            cost = best[start] + costs.get(word, unknown * (1 + len(word) / 2))
            if cost < best[end]:
                best[end], cut[end] = cost, start
    words, end = [], len(name)
    while end:
        words.append(name[cut[end]:end])
        end = cut[end]
    return words[::-1]


def segmented_names(names: DataFrame, texts: DataFrame, known: tuple[str, ...] = UNWANTED_WORDS) -> DataFrame:
    """Split each distinct ``name`` into ``words``, by the word counts of the column ``text``.

    Only words that are part of some name matter, so the counts of all texts
    are joined to the names' substrings; no vocabulary is capped or sent
    whole to a task.  ``known`` words count as often as the mean word, if
    they are rarer.  Words of one letter, and words in one text only, are no evidence.
    """
    counts = saved(texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), "[^\\p{L}]+"))).alias("word"))
                   .where(F.length("word").between(2, _LONGEST_WORD)).groupBy("word").agg(F.count("*").alias("n")).where("n > 1"), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    mean = max(1.0, total["n"] / max(1, total["words"]))
    everything = total["n"] + mean * len(known)
    lengths = F.sequence(F.lit(2), F.least(F.lit(_LONGEST_WORD), F.length("name") - F.col("start") + 1))
    parts = (names.where(F.length("name") > 1).withColumn("start", F.explode(F.sequence(F.lit(1), F.length("name") - 1)))
             .withColumn("size", F.explode(lengths)).select("name", F.expr("substring(name, start, size)").alias("word")).distinct())
    is_known = F.col("word").isin(*known)
    costs = (parts.join(counts, "word", "left").where(F.col("n").isNotNull() | is_known)
             .withColumn("cost", -F.log(F.when(is_known, F.greatest(F.coalesce("n", F.lit(0)), F.lit(mean))).otherwise(F.col("n")) / everything))
             .groupBy("name").agg(F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias("costs")))
    unknown = math.log(everything + 1)
    split = F.arrow_udf(lambda name, costs: pa.array([split_name(n, dict(c or ()), unknown) for n, c in zip(name.to_pylist(), costs.to_pylist())],
                                                     pa.list_(pa.string())), "array<string>")
    return names.join(costs, "name", "left").select("name", split("name", "costs").alias("words"))


def path_words(path: Column) -> Column:
    """The words of a path; numbers count as one word, whatever their value."""
    return F.transform(F.array_remove(F.split(F.lower(path), "[^\\p{L}\\p{N}]+"), ""), lambda w: F.when(w.rlike("^[0-9]+$"), "0").otherwise(w))


def judged_urls(pages: DataFrame, rules=RULES, unwanted: tuple[str, ...] = UNWANTED_WORDS, id_col: str = "page_id", url_col: str = "url",
                text_col: str = "html") -> DataFrame:
    """Every page's host, path, rule, block_odds and verdict (allow or block).

    The longest fitting rule decides.  Other urls are judged by multinomial
    naive Bayes over the words of host and path: host names are split into
    words by unigram Viterbi, and the two classes are learned from all hosts,
    those with an unwanted word against the rest.  ``block_odds`` above 0
    means block.  A null url, or one without ``://``, has no words and is
    judged by nothing: it is allowed.  Repeated pages get equal rows.
    """
    url = F.col("url")
    host, path = url_parts(url)
    rows = saved(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
                 .select("page_id", host.alias("host"), path.alias("path")), "urls")
    hosts = saved(rows.groupBy("host").agg(F.count("*").alias("pages")), "hosts")
    labels = F.array_remove(F.split("host", "[^\\p{L}\\p{N}]+"), "")
    names = hosts.select(F.explode(labels).alias("name")).distinct()
    words = segmented_names(names, pages.select(F.col(text_col).alias("text")), unwanted)
    host_words = saved(hosts.select("host", "pages", F.explode_outer(labels).alias("name")).join(words, "name", "left")
                       .groupBy("host", "pages").agg(F.flatten(F.collect_list("words")).alias("words"))
                       .withColumn("unwanted", F.arrays_overlap("words", F.array(*map(F.lit, unwanted)))), "host-words")

    # Multinomial counts over all pages: a host's words once per page, and the words of the paths under it.
    by_path = rows.select("host", F.explode(path_words(F.col("path"))).alias("word")).groupBy("host", "word").agg(F.count("*").alias("n"))
    tokens = (host_words.select("unwanted", F.explode("words").alias("word"), F.col("pages").alias("n"))
              .unionByName(by_path.join(host_words.select("host", "unwanted"), "host").select("unwanted", "word", "n")))
    bad = F.col("unwanted").cast("long")
    counts = saved(tokens.groupBy("word").agg(F.sum(F.col("n") * bad).alias("bad"), F.sum(F.col("n") * (1 - bad)).alias("good")), "url-words")
    sums = counts.agg(F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.count("*").alias("words")).first()
    prior = host_words.agg(F.coalesce(F.sum(F.col("pages") * bad), F.lit(0)).alias("bad"), F.coalesce(F.sum(F.col("pages") * (1 - bad)), F.lit(0)).alias("good")).first()
    odds = counts.select("word", (F.log((F.col("bad") + 1) / (sums["bad"] + sums["words"] + 1.0)) - F.log((F.col("good") + 1) / (sums["good"] + sums["words"] + 1.0))).alias("odds"))
    start = math.log((prior["bad"] + 1) / (prior["good"] + 1))

    def scored(texts: DataFrame, key: str) -> DataFrame:
        return texts.join(odds, "word").groupBy(key).agg(F.sum("odds").alias(f"{key}_odds"))

    paths = rows.select("path").distinct().select("path", F.explode(path_words(F.col("path"))).alias("word"))
    host_odds = scored(host_words.select("host", F.explode("words").alias("word")), "host")
    total = F.lit(start) + F.coalesce("host_odds", F.lit(0.0)) + F.coalesce("path_odds", F.lit(0.0))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    by_rule = F.create_map(*(F.lit(x) for r in rules for x in r))[F.col("rule")]
    return (rows.join(host_odds, "host", "left").join(scored(paths, "path"), "path", "left")
            .select("page_id", "host", "path", rule.alias("rule"), F.when(F.col("host") != "", total).alias("block_odds"))
            .withColumn("verdict", F.when(F.col("rule").isNotNull(), by_rule).when(F.col("block_odds") > 0, "block").otherwise("allow")))
