"""Line-first cleaning: drop bad lines, then reject documents that lose too much text."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.llm.common import spare_name

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

# Phrases of site furniture that carry no content of their own.
BOILERPLATE = re.compile(
    "|".join([
        "all rights reserved", "terms of (?:use|service)", "privacy policy", "cookie policy", "uses? cookies",
        "enable javascript", "sign up for our newsletter", "subscribe to our", "follow us on", "click here",
        "skip to (?:main )?content", "back to top", "add to cart", "log ?in or register", "powered by",
        "alle rechte vorbehalten", "tous droits réservés", "todos los derechos reservados",
    ]), re.IGNORECASE)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the document rule that follows them.

    symbol_share: a line fails if more than this share of its words carry a symbol or a doubled mark.
    menu_separators: a line with this many separators, and one for every ``menu_words`` words or fewer, is navigation.
    boilerplate_words: a line with a furniture phrase fails up to this many words.
    max_lost: a document is rejected if more than this share of its word characters is removed.
    """

    symbol_share: float = 0.3
    menu_separators: int = 1
    menu_words: int = 6
    boilerplate_words: int = 30
    max_lost: float = 0.3


MARKED = re.compile(rb"[#*$%&<>]{2,}|[!?]{2,}")
SEPARATOR = re.compile(r"(?:^|\s)(?:[|»›·•]|::|>>)(?=\s|$)")
RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, lost_chars long, clean_text string")


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a run of five words that occurs twice or more in the text."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
    ordered = np.sort(runs)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    at = np.flatnonzero(np.isin(runs, again))
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def bad_line(line: str, rules: LineRules) -> bool:
    """Whether a line with a word breaks the punctuation, navigation or boilerplate rule."""
    words = line.count(" ") + 1
    if len(MARKED.findall(line.encode("utf-8", "surrogatepass"))) > rules.symbol_share * words:
        return True
    separators = len(SEPARATOR.findall(line))
    if separators >= rules.menu_separators and separators * rules.menu_words >= words:
        return True
    return words <= rules.boilerplate_words and BOILERPLATE.search(line) is not None


def judge(text: str | None, rules: LineRules) -> tuple:
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    white = len(raw) - len(raw.translate(None, SPACE))
    word_chars = len(text or "") - white
    lines, counts, removed = (text or "").split("\n"), {}, 0
    kept_lines = []
    for line in lines:
        if not line or line.isspace() and not line.encode("utf-8", "surrogatepass").split():
            kept_lines.append(line)
            continue
        counts[line] = counts.get(line, 0) + 1
        if bad_line(line, rules):
            removed += len(line) - sum(map(line.count, " \t\r\x0b\x0c"))
        else:
            kept_lines.append(line)
    repeats = repeated_words(words)
    failed = len(words) < 10 or 100 * repeats > 20 * len(words)
    return (len(words), word_chars, len(raw) - len(raw.translate(None, SYMBOLS)), sum(counts.values()) - len(counts),
            repeats, failed, not failed and removed <= rules.max_lost * word_chars, removed, "\n".join(kept_lines))


def judge_documents(docs: DataFrame, rules: LineRules = LineRules(), column: str = "_quality") -> DataFrame:
    """``docs`` with a struct ``column`` that holds counts, the verdict and the cleaned text.

    Words are runs without ASCII white space.  ``base_failed`` documents have under ten words, or
    over a fifth of their words in repeated runs of five.  Other documents lose their bad lines and
    are kept unless that removes more than ``rules.max_lost`` of their word characters.  A null or
    empty text has no words and fails.  No other column is read, and repeated rows are judged alike.
    """
    names = [part.split()[0] for part in RESULT.split(", ")]
    types = [{"long": pa.int64(), "boolean": pa.bool_(), "string": pa.string()}[part.split()[1]] for part in RESULT.split(", ")]

    @F.arrow_udf(RESULT)
    def measure(texts: pa.Array) -> pa.Array:
        # Only a few texts at a time become Python strings.
        parts = []
        for at in range(0, len(texts), 500):
            columns = zip(*(judge(text, rules) for text in texts.slice(at, 500).to_pylist()))
            parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names))
        return pa.concat_arrays(parts)

    # Marked so that a filter on the verdict doesn't judge every text a second time.
    return docs.withColumn(column, measure.asNondeterministic()(F.col("text").cast("string")))


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The kept documents with their bad lines removed and, where present, ``n_chars`` counted anew."""
    column = spare_name(docs, "_quality")
    judged = judge_documents(docs, rules, column).where(F.col(column)["kept"])
    cleaned = F.col(column)["clean_text"]
    out = {c: F.col(c) for c in docs.columns} | {"text": cleaned}
    if "n_chars" in out:
        out["n_chars"] = F.length(cleaned).cast(docs.schema["n_chars"].dataType)
    return judged.select(*(value.alias(name) for name, value in out.items()))
