"""URL filter: site rules first, then character language models of accepted and rejected URLs."""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a URL in 32 classes: start, letters, digits, dot, dash, slash and all others.
CLASSES = 32
_LOOKUP = np.full(256, 31, np.int64)
_LOOKUP[[ord(c) for c in string.ascii_lowercase]] = range(1, 27)
_LOOKUP[[ord(c) for c in string.digits]] = 27
_LOOKUP[[ord("."), ord("-"), ord("/")]] = 28, 29, 30
ORDER = 4
# Share of accepted URLs that may belong to unwanted hosts missing from the list.
MISLABELLED = 0.02

# Host labels of site kinds that a training corpus leaves out; they label URLs for the models.
UNWANTED = {
    "ads", "adult", "bet", "bets", "betting", "casino", "cialis", "escort", "gambling", "hentai", "jackpot", "lottery",
    "malware", "phishing", "pills", "poker", "popup", "porn", "sex", "slots", "spam", "torrent", "track", "tracker",
    "tracking", "viagra", "warez", "xxx",
}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case; empty if none."""
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, null if none fits.  A rule such as
    ``("allow", "example.org/en/")`` holds for a host, its subdomains and paths that start so."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for said, text in sorted(rules, key=lambda r: len(r[1])):
        site, slash, start = text.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, said).otherwise(verdict)
    return rule, verdict


def unwanted_host(host: Column) -> Column:
    """Whether a part of the host between dots or dashes is on the list of unwanted site kinds."""
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, sorted(UNWANTED))))


def without_unwanted(host: Column) -> Column:
    """The host without the listed words, so that a model can learn what else such hosts have in common."""
    return F.regexp_replace(host, rf"(^|[.-])({'|'.join(sorted(UNWANTED))})(?=[.-]|$)", "$1")


def _grams(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Every character of every text with the three before it, as one number, and the texts' lengths."""
    raw = [text.encode("utf-8", "replace") for text in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    codes = _LOOKUP[np.frombuffer((b"\0" * (ORDER - 1)).join([b"", *raw]), np.uint8)]
    starts = np.cumsum(sizes + ORDER - 1) - sizes
    for k in range(1, ORDER):
        codes[starts - k] = 0
    grams = codes.copy()
    for k in range(1, ORDER):
        grams[k:] += codes[:-k] * CLASSES ** k
    inside = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return grams[inside], sizes


def count_grams(urls: DataFrame) -> np.ndarray:
    """Counts by half (0, 1), label (rejected, accepted) and gram over all rows of ``text``, ``accepted``, ``half``.

    The result has 2 x 2 x 32^4 cells whatever the input; each task sends at most as many."""

    def count(batches):
        total = np.zeros((4, CLASSES ** ORDER), np.int64)
        for batch in batches:
            for group, texts in batch.groupby(batch["half"] * 2 + batch["accepted"])["text"]:
                found, n = np.unique(_grams(texts)[0], return_counts=True)
                total[int(group), found] += n
        group, gram = np.nonzero(total)
        if len(group):
            yield pd.DataFrame({"group": group, "gram": gram, "n": total[group, gram]})

    summed = urls.select("text", "accepted", "half").mapInPandas(count, "group int, gram int, n long") \
        .groupBy("group", "gram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((4, CLASSES ** ORDER), np.float64)
    counts[summed["group"], summed["gram"]] = summed["n"]
    return counts.reshape(2, 2, -1)


def markov_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of each gram's last character after up to three others.

    Witten-Bell smoothing: a context with many different followers leans on its shorter context."""
    chance = np.full(CLASSES, 1 / CLASSES)
    for order in range(1, ORDER + 1):
        seen = counts.reshape(-1, *[CLASSES] * order).sum(axis=0)
        total, kinds = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        weight = np.where(total > 0, kinds, 1)
        chance = (seen + weight * chance) / (total + weight)
    return np.log(chance).ravel()


def likelihood_ratio(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each gram, from counts by label (rejected, accepted)."""
    return markov_model(counts[1]) - markov_model(counts[0])


def score_urls(urls: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``urls`` with ``score``: the lower of two means over the characters of ``text``, 0 for empty text.

    One takes the ratios for the row's ``half``, the other those of all hosts, which come last."""
    shared = urls.sparkSession.sparkContext.broadcast(ratios.astype(np.float32))

    @F.pandas_udf("double")
    def score(texts: pd.Series, halves: pd.Series) -> pd.Series:
        grams, sizes = _grams(texts)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        own, every = (np.bincount(rows, shared.value[table, grams], len(sizes))
                      for table in (halves.to_numpy()[rows], len(ratios) - 1))
        return pd.Series(np.minimum(own, every) / np.maximum(sizes, 1))

    return urls.withColumn("score", score("text", "half"))


def calibrate(scored: DataFrame) -> float:
    """The threshold nearest 0 of those with nearly the least error over labelled rows of ``score``, ``accepted``.

    The error is the share of accepted rows below the threshold plus that of rejected rows above it.
    It may exceed the least by MISLABELLED, as the list that labels the rows doesn't know every host."""
    bins = scored.groupBy(F.round(F.least(F.greatest("score", F.lit(-20)), F.lit(20)), 2).alias("bin")).agg(
        F.count_if(~F.col("accepted")).alias("bad"), F.count_if("accepted").alias("good")).toPandas().sort_values("bin")
    if not len(bins) or not bins["bad"].sum() or not bins["good"].sum():
        return float("-inf")
    error = bins["good"].cumsum() / bins["good"].sum() - bins["bad"].cumsum() / bins["bad"].sum()
    lowest = bins["bin"].to_numpy() + 0.005
    highest = np.append(lowest[1:] - 0.01, np.inf)
    nearest = np.clip(0, lowest, highest)[(error <= error.min() + MISLABELLED).to_numpy()]
    return float(nearest[np.argmin(np.abs(nearest))])


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page's ``url``.

    The longest fitting rule decides; every other URL is judged by models trained on the URLs
    themselves, labelled by their hosts.  Rejected URLs are learned twice, with and without the
    listed words, so that hosts like them are found too.  Besides the models of all hosts, each half
    of the hosts is scored by the other half's, which haven't seen them, unless a half lacks accepted
    or rejected URLs; the lower score counts.  URLs that are null or without ``://`` have an empty
    host and path and are allowed, as are all without a rule if one of the labels has no example.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    rule, said = match_rule(F.col("host"), F.col("path"), rules)
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "text", F.concat("host", F.lower("path"))).withColumn("accepted", ~unwanted_host(F.col("host"))).withColumn(
        "half", F.pmod(F.xxhash64("host"), F.lit(2)).cast("int"))
    labelled = rows.where("host <> ''")
    hidden = labelled.where(~F.col("accepted")).withColumn(
        "text", F.concat(without_unwanted(F.col("host")), F.lower("path")))
    counts = count_grams(labelled.unionByName(hidden))
    every = counts.sum(axis=0)
    others = [counts[1], counts[0]] if counts.any(axis=2).all() else [every, every]
    scored = score_urls(rows, np.stack([likelihood_ratio(found) for found in (*others, every)]))
    least = calibrate(scored.where("host <> ''"))
    return scored.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.coalesce(said, F.when((F.col("host") != "") & (F.col("score") < least), "block").otherwise("allow"))
        .alias("verdict"), "score")
