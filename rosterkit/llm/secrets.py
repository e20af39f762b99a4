"""Finds secrets in texts with SQL functions alone: known patterns and a battery of randomness tests."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import spare_name

# Kinds of known secrets, in the order that breaks ties: pattern, and the least length of a group.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {"assign": (ASSIGN, 1, 6), "access": ("AKIA[A-Z0-9]{16,}", 0, 20), "hex": ("[0-9a-f]{24,}", 0, 24)}

# Tokens worth testing, and the encodings they can have: pattern and number of symbols, the first
# that fits.  Plain numbers and plain words encode nothing; what fits none is taken as base 64.
TOKEN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
ENCODINGS = [("[0-9_/+-]+", 0), ("[a-z_/+-]+|[A-Z_/+-]+", 0), ("(?:[A-Z]?+[a-z]{2,}+|[_/+-]++)++", 0), ("[0-9a-f]+|[0-9A-F]+", 16), ("[A-Z2-7]+", 32),
             ("[a-z0-9]+|[A-Z0-9]+", 36)]
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"
LENGTH_CLASSES = [20, 32, 48, 96]
SPAN = "struct<start:int,rank:int,end:int,kind:string>"
# Places are summed up within blocks of this many matches, and over blocks, so time hardly grows faster than the matches.
BLOCK = 64


def bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, which SQL doesn't promise inside functions over arrays."""
    return F.transform(F.array(value), use)[0]


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches of ``pattern`` as an array of structs: ``start`` and ``end`` in code points,
    ``hit``, and ``part``, the wanted group."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), parts.alias("part"))
    width = lambda some: F.aggregate(some, F.lit(0), lambda total, pair: total + pair["gap"] + F.length(pair["hit"]))

    def place(before: Column, block: Column) -> Column:
        return F.transform(block, lambda pair, k: bind(before + width(F.slice(block, F.lit(1), k)) + pair["gap"], lambda start: F.struct(
            start.alias("start"), (start + F.length(pair["hit"])).alias("end"), pair["hit"].alias("hit"), pair["part"].alias("part"))))

    def place_blocks(blocks: Column) -> Column:
        return bind(F.transform(blocks, width), lambda widths: F.flatten(F.transform(blocks, lambda block, k: bind(
            F.aggregate(F.slice(widths, F.lit(1), k), F.lit(0), lambda total, one: total + one), lambda before: place(before, block)))))

    blocks = bind(F.filter(pairs, lambda pair: pair["hit"].isNotNull()), lambda found: F.transform(
        F.sequence(F.lit(0), F.size(found), F.lit(BLOCK)), lambda k: F.slice(found, k + 1, F.lit(BLOCK))))
    none = F.expr("cast(array() as array<struct<start:int,end:int,hit:string,part:string>>)")
    # Few texts have a match; the others skip the second search.
    return F.when(F.regexp_instr(text, F.lit(pattern)) > 0, bind(blocks, place_blocks)).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the known kinds, unsorted; a match whose value is too short is dropped, not retried."""
    found = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        long_enough = F.filter(find_all(text, pattern, group), lambda m: F.length(m["part"]) >= least)
        found.append(_spans(long_enough, rank, kind))
    return F.concat(*found)


def _spans(matches: Column, rank: int, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))


def symbols_of(token: Column) -> Column:
    """The number of symbols of the encoding inferred for a token, 0 if it encodes nothing."""
    symbols = F.lit(64)
    for pattern, size in reversed(ENCODINGS):
        symbols = F.when(token.rlike(f"^(?:{pattern})$"), size).otherwise(symbols)
    return symbols


def randomness(token: Column, symbols: Column) -> Column:
    """How far a token is from structured text towards random symbols, in standard deviations.

    Three tests are combined.  Chi-squared against a uniform alphabet: structured text repeats its
    symbols at least twice as often as a random source.  Runs of digits and non-digits: it has half
    as many; tokens without digits skip this test.  Serial correlation of neighbours: it reaches one half, as in ``abcdef012345``.
    """
    tally = F.transform(F.split(F.lit(ALPHABET), ""), lambda c: (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"))
    start = F.struct(*(F.lit(0.0).alias(name) for name in ("sum", "squares", "products", "last")))
    codes = F.aggregate(F.transform(F.split(token, ""), lambda c: F.ascii(c).cast("double")), start, lambda s, x: F.struct(
        (s["sum"] + x).alias("sum"), (s["squares"] + x * x).alias("squares"), (s["products"] + s["last"] * x).alias("products"), x.alias("last")))
    measures = F.struct(
        F.length(token).cast("double").alias("n"), symbols.alias("symbols"), codes.alias("codes"), F.ascii(token).cast("double").alias("first"),
        F.aggregate(tally, F.lit(0.0), lambda total, c: total + c * c).alias("squares"),
        F.length(F.regexp_replace(token, "[^0-9]", "")).alias("digits"), F.length(F.regexp_replace(token, "[0-9]+|[^0-9]+", "x")).alias("runs"))
    return bind(measures, _combined)


def _combined(m: Column) -> Column:
    n, symbols, digits, codes = m["n"], m["symbols"], m["digits"], m["codes"]
    chi = symbols * m["squares"] / n - n
    repeat = F.greatest(2 / symbols, F.lit(0.06))
    z_chi = (symbols * (repeat * (n - 1) + 1) - n - chi) / (2 * symbols / n * F.sqrt(repeat * n * (n - 1) / 2))

    mean = 1 + 2 * digits * (n - digits) / n
    z_runs = (m["runs"] - mean / 2) / F.sqrt(F.greatest((mean - 1) * (mean - 2) / (n - 1), F.lit(1.0)))

    centre = codes["sum"] / n
    both = codes["products"] - centre * (2 * codes["sum"] - m["first"] - codes["last"]) + (n - 1) * centre * centre
    own = codes["squares"] - codes["sum"] * centre
    z_serial = (0.5 - F.when(own > 1e-6, both / own).otherwise(1.0)) * F.sqrt(n)
    return F.when(digits > 0, (z_chi + z_runs + z_serial) / math.sqrt(3)).otherwise((z_chi + z_serial) / math.sqrt(2))


def length_class(token: Column) -> Column:
    return F.greatest(*(F.when(F.length(token) >= least, k) for k, least in enumerate(LENGTH_CLASSES)))


def tested_tokens(text: Column) -> Column:
    """Tokens of an inferred encoding with ``z``, their randomness rounded to twentieths, and ``size``, their length class."""
    tokens = F.filter(find_all(text, TOKEN), lambda m: symbols_of(m["hit"]) > 0)
    return F.transform(tokens, lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), length_class(m["hit"]).alias("size"),
        F.round(20 * F.least(randomness(m["hit"], symbols_of(m["hit"])), F.lit(30.0))).cast("int").alias("z")))


def discovery_limits(docs: DataFrame, false_share: float = 0.001) -> dict[int, int]:
    """For each length class the least ``z`` that keeps the expected share of structured tokens
    among the findings at ``false_share`` (Benjamini and Hochberg), over all tokens of all texts.

    Short tokens, which tests can hardly tell apart, don't loosen the limit of long ones.  The driver
    gets one count per class and value of ``z``."""
    counts = docs.select(F.explode(tested_tokens(F.col("text").cast("string"))).alias("t")).groupBy("t.size", "t.z").count().collect()
    limits = {}
    for size in {row["size"] for row in counts}:
        own = sorted(((row["z"], row["count"]) for row in counts if row["size"] == size), reverse=True)
        total, above = sum(n for _, n in own), 0
        for z, n in own:
            above += n
            if 0.5 * math.erfc(z / 20 / math.sqrt(2)) <= false_share * above / total:
                limits[size] = z
    return limits


def scan_secrets(docs: DataFrame, false_share: float = 0.001, column: str = "secrets") -> DataFrame:
    """``docs`` with all secrets of ``text``: an array of structs start, rank, end (exclusive), kind,
    sorted, in code points.

    Kinds are those of ``KINDS`` and ``random`` for tokens that pass as random at the given rate of
    false findings and touch no known secret.  A null or empty text has none.  A column already
    called ``column`` is replaced.
    """
    limits = discovery_limits(docs, false_share)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    passes = lambda t: F.coalesce(*(F.when(t["size"] == size, t["z"] >= z) for size, z in limits.items()), F.lit(False))
    random = _spans(F.filter(tested_tokens(text), passes), len(KINDS), "random") if limits else F.expr(f"cast(array() as array<{SPAN}>)")
    known, tested = spare_name(docs, "_known"), spare_name(docs, "_random")
    scanned = docs.withColumn(known, known_secrets(text)).withColumn(tested, random)
    fresh = F.filter(tested, lambda r: ~F.exists(known, lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    return scanned.withColumn(column, F.array_sort(F.concat(known, fresh))).drop(known, tested)


def join_spans(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones get one mark.
    Documents without secrets stay as they are, and ``n_chars``, where present, follows the text."""
    column = spare_name(docs, "_secrets")
    found, text = F.col(column), F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(found, start, lambda done, s: F.when(s["end"] <= done["at"], done).when(
        s["start"] < done["at"], F.struct(s["end"].alias("at"), done["out"].alias("out"))).otherwise(F.struct(
            s["end"].alias("at"),
            F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(mark)).alias("out"))),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    out = {c: F.col(c) for c in docs.columns} | {"text": F.when(F.size(found) > 0, clean).otherwise(text)}
    if "n_chars" in out:
        out["n_chars"] = F.when(F.size(found) > 0, F.length(clean).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return scan_secrets(docs, column=column).select(*(value.alias(name) for name, value in out.items()))
