"""Main text of web pages, by templates inferred from all pages of a host.

A template is a regular expression over tags without alternatives: elements in order, each
optional or repeated, with slots where text changes from page to page.  It is kept as a tree of
elements, since tags nest.
"""

from __future__ import annotations

import difflib
import hashlib
import html
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterkit.sources.workspace import write_once

# What follows a tag's name.  Quotes count after an equals sign only; a tag that never ends takes the rest of the page, as in browsers.
REST = r"""((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?+)*+)(?:>|\Z)"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object|select|textarea|button)\b" + REST + r".*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)" + REST + r"|<[!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+(?:"([^"]*)"|'([^']*)'|(\S++)))?+""")

BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hgroup html legend li main menu nav ol p pre section summary table tbody td tfoot
th thead title tr ul""".split())
# Elements that end when one of the listed ones begins beside them.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
        "head": {"body"}}
MAX_DEPTH = 100

# Elements, and words that mark what is not the article.  A class, id or role counts only as a whole: ``share-prices``
# and ``comment-on-policy`` are no furniture, but ``share-buttons`` is, since the rest only tells its kind or place.
FURNITURE_TAGS = {"head", "nav", "footer", "aside", "form", "menu", "dialog"}
FURNITURE_WORDS = set("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent
contentinfo cookie cookies copyright disqus discussion footer gdpr login menu modal nav navbar navigation newsletter notice
notices notification overlay pager pagination popup promo related replies reply respond search share sharing sidebar signup
skip social sponsor sponsored subscribe toolbar widget""".split())
KIND_WORDS = set("""area bar block bottom box button buttons container count form global header icons inner item items left links list
main message outer page panel posts primary right row secondary section site slot text thread title top unit wrap wrapper""".split())
# These mark furniture only outside the article, which often has a heading of its own.
PAGE_WORDS = {"header", "masthead", "banner"}

# An element: label, flags, text (a digest while it is the same on all pages), characters of text, those
# in links, digests of different pages that have it (``MIN_PAGES`` at most), and elements inside.
LABEL, REPEATED, OPTIONAL, TEXT, CHARS, LINKED, PAGES, CHILDREN = range(8)
CHANGES = "*"
# Text that stays the same counts as part of the template from this many pages on.
MIN_PAGES = 5
# Pages of a host are spread over tasks of about this many characters.
TASK_CHARS = 64_000_000


def element(label: str, page: str) -> list:
    return [label, False, False, None, 0, 0, [page], []]


def digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def merge(one: list, other: list, same_page: bool = False) -> None:
    """Widen template element ``one`` so that it also fits ``other``, which has the same label.  Texts that
    repeat an element on the ``same_page`` are taken together."""
    for flag in (REPEATED, OPTIONAL):
        one[flag] = one[flag] or other[flag]
    if other[TEXT] is not None:
        if one[TEXT] is None or one[TEXT] == other[TEXT] and not same_page:
            one[TEXT] = other[TEXT]
        else:
            one[TEXT] = digest(one[TEXT] + other[TEXT]) if same_page else CHANGES
    if not same_page and len(one[PAGES]) < MIN_PAGES:
        one[PAGES] = sorted({*one[PAGES], *other[PAGES]})[:MIN_PAGES]
    one[CHARS] += other[CHARS]
    one[LINKED] += other[LINKED]
    one[CHILDREN] = align(one[CHILDREN], other[CHILDREN], same_page)


def align(left: list, right: list, same_page: bool = False) -> list:
    """One sequence that fits both: equal elements are merged, and what only one has becomes optional."""
    a, b = [e[LABEL] for e in left], [e[LABEL] for e in right]
    if a == b:
        for x, y in zip(left, right):
            merge(x, y, same_page)
        return left
    out: list = []
    for kind, i, j, k, m in difflib.SequenceMatcher(None, a, b, autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(left[i:j], right[k:m]):
                merge(x, y, same_page)
                add(out, x, same_page)
        else:
            for x in left[i:j] + right[k:m]:
                x[OPTIONAL] = True
                add(out, x, same_page)
    return out


def add(children: list, new: list, same_page: bool) -> None:
    """Append an element; a run of up to three that follows an equal run is folded into a repeated group."""
    children.append(new)
    for size in (1, 2, 3):
        if len(children) >= 2 * size and all(
                children[-k][LABEL] == children[-k - size][LABEL] for k in range(1, size + 1)):
            tail = children[-size:]
            del children[-size:]
            for kept, again in zip(children[-size:], tail):
                merge(kept, again, same_page)
                kept[REPEATED] = True
            return


def label_of(tag: str, attributes: str) -> str:
    """The tag with its classes and role.  An id counts only if it marks furniture, as others differ from page to page;
    those of headings, paragraphs and articles are made from their text."""
    if "=" not in attributes:
        return tag
    names = set()
    for key, *values in ATTRIBUTE.findall(attributes):
        key = key.lower()
        if key in ("class", "role", "id"):
            found = {re.sub("[^a-z]+", "-", name).strip("-") for name in "".join(values).lower().split()} - {""}
            names |= found if key != "id" else set() if re.fullmatch(r"h\d|p|article|main", tag) else set(filter(names_furniture, found))
    return ".".join([tag, *sorted(names)])


def names_furniture(name: str, words: set[str] = FURNITURE_WORDS) -> bool:
    parts = set(name.split("-"))
    return not parts.isdisjoint(words) and parts <= words | KIND_WORDS


def parse(page: str | None) -> tuple[list, list[tuple[str, str]]]:
    """The element tree of a page, and its blocks of text in order with the path of labels above each.

    References are decoded and white space becomes single spaces.  Elements that are never closed end
    with their parent; those nested deeper than ``MAX_DEPTH`` count as part of it.
    """
    name = digest(page or "")
    root = element("", name)
    stack, paths, blocks = [root], [""], []
    text: list[str] = []
    linked = 0
    in_link = False

    def end_block() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            blocks.append((paths[-1], block))
            top = stack[-1]
            top[TEXT] = digest((top[TEXT] or "") + block)
            top[CHARS] += len(block)
            top[LINKED] += min(linked, len(block))
        linked = 0

    def close() -> None:
        paths.pop()
        done = stack.pop()
        add(stack[-1][CHILDREN], done, same_page=True)

    at, page = 0, page or ""
    for found in MARKUP.finditer(page):
        if found.start() > at:
            text.append(page[at:found.start()])
            if in_link:
                linked += found.start() - at
        at = found.end()
        tag = (found[4] or "").lower()
        if tag == "br":
            text.append(" ")
        elif tag == "a":
            in_link = not found[3]
        elif tag == "hr":
            end_block()
        elif tag in BLOCKS:
            end_block()
            in_link = False
            tags = [e[LABEL].partition(".")[0] for e in stack[-3:]]
            if found[3]:
                depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][LABEL].partition(".")[0] == tag), 0)
                while depth and len(stack) > depth:
                    close()
                continue
            if tags[-1] == "p" or tag in ENDS.get(tags[-1], ()):
                close()
                if tag == "tr" and tags[-1] in ("td", "th") and len(stack) > 1:
                    close()
            if len(stack) < MAX_DEPTH:
                label = label_of(tag, found[5])
                stack.append(element(label, name))
                paths.append(f"{paths[-1]}>{label}")
    text.append(page[at:])
    end_block()
    while len(stack) > 1:
        close()
    return root, blocks


def is_furniture(label: str, inside_article: bool) -> bool:
    tag, *names = label.split(".")
    words = FURNITURE_WORDS - PAGE_WORDS if inside_article else FURNITURE_WORDS | PAGE_WORDS
    return tag in FURNITURE_TAGS or tag == "header" and not inside_article or any(names_furniture(name, words) for name in names)


def content_paths(template: list) -> list[list[str]]:
    """Paths of the template's slots that can hold article text, by layout: those in article elements,
    those in main ones, those in the smallest element that holds most of the rest, and all of the rest.

    Left out is furniture.  Outside article and main elements, so are slots that are mostly links, and text
    that is the same on all of ``MIN_PAGES`` different pages or more, unless all is.
    """
    slots = []

    def walk(node: list, path: str, above: tuple, article: bool) -> None:
        if node[TEXT] is not None and (article or 2 * node[LINKED] <= node[CHARS]):
            slots.append((path, above, article or node[TEXT] == CHANGES or len(node[PAGES]) < MIN_PAGES, node[CHARS]))
        for child in node[CHILDREN]:
            tag = child[LABEL].partition(".")[0]
            if not is_furniture(child[LABEL], article):
                walk(child, f"{path}>{child[LABEL]}", (*above, tag), article or tag in ("article", "main"))

    walk(template, "", (), False)

    def varied(some: list) -> list[str]:
        return sorted({s[0] for s in [s for s in some if s[2]] or some})

    inside = [[s for s in slots if tag in s[1]] for tag in ("article", "main")]
    rest = [s for s in slots if "article" not in s[1] and "main" not in s[1]]
    if any(inside):  # Then text that never changes is no article of a page without these elements.
        rest = [s for s in rest if s[2]]
    prefix = densest([(s[0], s[3]) for s in rest])
    return [*map(varied, inside), varied([s for s in rest if f"{s[0]}>".startswith(f"{prefix}>")]), varied(rest)]


def densest(slots: list[tuple[str, int]]) -> str:
    """Path of the smallest element that holds most of the text, from paths and their characters."""
    prefix, total = "", sum(chars for _, chars in slots)
    while True:
        mass: dict[str, int] = {}
        for path, chars in slots:
            if path.startswith(f"{prefix}>"):
                step = prefix + ">" + path[len(prefix) + 1:].partition(">")[0]
                mass[step] = mass.get(step, 0) + chars
        best = max(mass, key=mass.get, default=None)
        if best is None or mass[best] < 0.7 * total or re.search(r">(p|li|h\d|td)(\.[^>]*)?$", best):
            return prefix
        prefix = best


def article_text(page: str | None, layouts: list) -> str:
    """The blocks of a page in the slots of the first layout that it has."""
    blocks = parse(page)[1]
    for k, paths in enumerate(layouts):
        wanted = set(paths)
        if found := [(path, block) for path, block in blocks if path in wanted]:
            prefix = densest([(path, len(block)) for path, block in found]) if k == len(layouts) - 1 else ""
            return "\n".join(block for path, block in found if f"{path}>".startswith(f"{prefix}>"))
    return ""


def _merged(texts) -> str:
    template = None
    for text in texts:
        new = json.loads(text)
        template = new if template is None else merge(template, new) or template
    return json.dumps(template)


def infer_templates(pages: DataFrame) -> DataFrame:
    """``host``, ``paths``, the article slots of its template by layout, and ``chars``, the length of its pages, from rows of ``host`` and ``html``.

    Every task aligns its own pages into one template per host, so a host with a third of all pages
    sends no more than a small one.  Templates are then aligned in groups and at last per host.
    """

    def learn(batches):
        templates: dict[str, list] = {}
        chars: dict[str, int] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                tree, _ = parse(page)
                chars[host] = chars.get(host, 0) + len(page or "")
                if host in templates:
                    merge(templates[host], tree)
                else:
                    templates[host] = tree
        if templates:
            yield pd.DataFrame({"host": list(templates), "template": [json.dumps(t) for t in templates.values()],
                                "chars": [chars[host] for host in templates]})

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "template": [_merged(rows["template"])], "chars": [rows["chars"].sum()]})

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "paths": [content_paths(json.loads(_merged(rows["template"])))],
                             "chars": [rows["chars"].sum()]})

    learned = pages.select("host", "html").mapInPandas(learn, "host string, template string, chars long")
    grouped = learned.groupBy("host", F.pmod(F.xxhash64("template"), F.lit(32)).alias("part")).applyInPandas(
        lambda rows: join(rows), "host string, template string, chars long")
    return grouped.groupBy("host").applyInPandas(lambda rows: finish(rows), "host string, paths array<array<string>>, chars long")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the article of every page, one line per block.

    A page without article text gives an empty string, as do null and empty pages.  Pages without a
    host in their url share one template.  Repeated pages are each extracted.
    """
    rows = pages.select("page_id", "url", F.col("html").cast("string")).withColumn(
        "host", F.coalesce(F.lower(F.regexp_extract("url", "://([^/?#]*)", 1)), F.lit("")))

    @F.pandas_udf("string")
    def article(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([article_text(page, layouts) for page, layouts in zip(texts, paths)], dtype=object)

    templates = write_once(infer_templates(rows).withColumn("parts", (1 + F.col("chars") / TASK_CHARS).cast("int")), "templates")
    # Templates of large hosts are copied for each part of their pages.  There is at most one such host for every TASK_CHARS of input.
    large = F.broadcast(templates.where("parts > 1").select("host", "parts"))
    spread = rows.join(large, "host", "left").withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1))).cast("int"))
    copies = templates.select("host", "paths", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return spread.join(copies, ["host", "part"]).select("page_id", "url", article("html", "paths").alias("text"))
