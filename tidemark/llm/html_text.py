"""Main text of web pages, by templates deduced from the pages of each host.

Elements (by their path of tags and classes) and text blocks are the tokens.
Tokens with the same occurrence vector over a host's pages form an equivalence
class; a vector is compared by an order-free hash of its entries, which adds up
in partial aggregates, so even a host with most of the pages stays cheap.  Every
class with an element on enough pages is a template of those pages, so a host may
have several, one inside another or side by side.  The innermost element of a class
that holds nearly all text of its pages is a slot of the main text; on a page, the
slots of its classes are nested and the innermost one counts.  Text blocks in a class
are part of the template and are left out.  Pages without such a slot fall back on
``article`` or ``main`` elements, then on the whole body.

Navigation, page headers, footers, side columns, notices, adverts, forms, reader
comments, scripts and styles are never main text, by element or class name.

Character references are decoded, white space in a block becomes one space, and
blocks are joined by two line feeds.  NULL, empty and text-free pages give an empty text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import light
from tidemark.session import checkpointed

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/a-z][^>]*>", re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role|hidden|style)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer "
             "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead "
             "tr ul".split())
#: Elements and words in class, id or role that mark what is not main text.
ASIDE = set("nav aside footer form button select menu dialog head label".split())
NOTES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
            "disqus footer hidden menu modal nav navbar navigation newsletter notice notices pagination popup promo related "
            "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
HEADS = set("header masthead topbar".split())  # not main text unless inside an article
KEEP = {"html", "body", "main", "article"}
KINDS = "host string, token string, is_text boolean, pages long, vector long, chars long, times long, whole long"


def blocks(page: str) -> tuple[list[tuple[str, str]], dict[str, int]]:
    """The page's blocks of possible main text as (path, text), and how often each element path occurs."""
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # tag, path, left out
    found: list[tuple[str, list[str]]] = []
    count: dict[str, int] = {}
    at, fresh = 0, True

    def add(text: str) -> None:
        nonlocal fresh
        if text and not stack[-1][2]:
            if fresh or not found:
                path = next(path for tag, path, _ in reversed(stack) if tag in BLOCKS or not tag)
                found.append((path, []))
                fresh = False
            found[-1][1].append(text)

    for m in MARKUP.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        fresh = fresh or tag in BLOCKS
        if tag in ("br", "td", "th"):
            if not fresh:
                add(" ")
            if tag == "br":
                continue
        if m[2]:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in VOID:
            continue
        closes = "p" if tag in BLOCKS else None  # a block ends an open paragraph, an item the one before
        for other in (closes, tag if tag in ("li", "tr", "td", "th", "dt", "dd", "option") else None):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == other:
                    del stack[k:]
                    break
                if stack[k][0] in BLOCKS - {"p", "li", "dt", "dd", "tr"}:
                    break
        _, path, out = stack[-1]
        names: list[str] = []
        if m[4]:
            for name, *values in NAMES.findall(m[4]):
                value = "".join(values).lower()
                if name.lower() == "hidden" or name.lower() == "style" and "display:none" in value.replace(" ", ""):
                    out = True
                elif name.lower() != "style":
                    names += value.split()
        words = {w for n in names for w in re.split(r"[^a-z]+", n)}
        inside = "/article" in path or "/main" in path
        out = out or tag in ASIDE or tag not in KEEP and bool(words & NOTES or not inside and (tag == "header" or words & HEADS))
        path = f"{path}/{'.'.join([tag, *sorted(names)])}"
        count[path] = count.get(path, 0) + 1
        stack.append((tag, path, out))
    add(page[at:])
    joined = ((path, " ".join(html.unescape("".join(parts)).split())) for path, parts in found)
    return [(path, text) for path, text in joined if text], count


def host_of(url: Column) -> Column:
    """The host of an address in lower case; empty if it has none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def token_vectors(pages: DataFrame) -> DataFrame:
    """Rows of KINDS from pages (host, html): each token's pages, occurrence vector, characters inside it, occurrences, and its pages' characters.

    Pages without elements and text have no tokens.
    """
    def entry(page: int, times: int) -> int:
        return xxhash.xxh64_intdigest(f"{page} {times}") - (1 << 63)

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str, bool], list[int]] = {}

        def rows() -> pa.RecordBatch:
            columns = [*zip(*seen)] or [(), (), ()]
            numbers = [*zip(*seen.values())] or [()] * 5
            kinds = [pa.string(), pa.string(), pa.bool_(), *[pa.int64()] * 5]
            return pa.record_batch([pa.array(c, k) for c, k in zip([*columns, *numbers], kinds)],
                                   ["host", "token", "is_text", "pages", "vector", "chars", "times", "whole"])

        for batch in batches:
            for host, key, page in zip(*(c.to_pylist() for c in batch.columns)):
                own, count = blocks(page or "")
                if not own and not count:
                    continue
                size: dict[str, int] = {"": 0}
                times: dict[tuple[str, bool], int] = {("", False): 1} | {(p, False): n for p, n in count.items()}
                for path, text in own:
                    name = (xxhash.xxh64_hexdigest(f"{path} {text}"), True)
                    times[name] = times.get(name, 0) + 1
                    while path:
                        size[path] = size.get(path, 0) + len(text)
                        path = path.rpartition("/")[0]
                    size[""] += len(text)
                    size[name[0]] = len(text)
                for (token, is_text), n in times.items():
                    total = seen.setdefault((host, token, is_text), [0, 0, 0, 0, 0])
                    total[0] += 1
                    total[1] ^= entry(key, n)
                    total[2] += size.get(token, 0) * (n if is_text else 1)
                    total[3] += n
                    total[4] += size[""]
                if len(seen) > 200_000:
                    yield rows()
                    seen.clear()
        yield rows()

    keyed = pages.select("host", F.monotonically_increasing_id().alias("page"), "html")
    return (keyed.mapInArrow(observe, KINDS).groupBy("host", "token", "is_text")
            .agg(F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"), F.sum("chars").alias("chars"),
                 F.sum("times").alias("times"), F.sum("whole").alias("whole")))


def templates(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """Rows (host, slots, fixed): paths that may hold the main text, and hashes of the templates' text blocks.

    Only tokens on at least ``least_pages`` pages of a host form classes.
    """
    tokens = checkpointed(token_vectors(pages).where(F.col("pages") >= least_pages))
    share = F.col("chars") / F.greatest("whole", F.lit(1))
    own = F.col("is_text") & (share < 0.2)
    slot = ~F.col("is_text") & (F.col("times") == F.col("pages")) & (share >= 0.9)
    classes = tokens.groupBy("host", "vector").agg(
        F.max(F.when(slot, F.struct(F.size(F.split("token", "/")).alias("depth"), "token"))).getField("token").alias("slot"),
        F.collect_list(F.when(own, F.col("token"))).alias("fixed"),
        F.coalesce(F.sum(F.when(own, share)), F.lit(0.0)).alias("share"),
        F.max(~F.col("is_text")).alias("valid")).where("valid")  # blocks without an element of their own are only repeated text
    # where most of the text is on every page of a class, the pages are copies and nothing tells a template from their text
    fixed = F.when(F.col("share") < 0.5, F.col("fixed")).otherwise(F.array().cast("array<string>"))
    return classes.groupBy("host").agg(F.collect_list("slot").alias("slots"), F.flatten(F.collect_list(fixed)).alias("fixed"))


def main_text(page: str, slots: list[str], fixed: set[str]) -> str:
    """The text in the innermost of the nested slots; without one, in article or main elements, or else in the whole page."""
    own, count = blocks(page)
    slot = ""
    for path in sorted((s for s in slots if s in count), key=lambda s: s.count("/")):
        if path.startswith(f"{slot}/"):
            slot = path
    inside = [b for b in own if slot and f"{b[0]}/".startswith(f"{slot}/")] or own
    marked = [b for b in inside if re.search(r"/(article|main)\b", b[0])]
    return "\n\n".join(text for path, text in marked or inside
                       if not fixed or xxhash.xxh64_hexdigest(f"{path} {text}") not in fixed)


def extract_text(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """``pages`` (url, html) with ``text``, the main text; every row stays and a column ``text`` is replaced."""
    rows = pages.select(F.struct("*").alias("page row"), host_of(F.col("url")).alias("host"), "html")
    rules = light(checkpointed(templates(rows.select("host", "html"), least_pages)), 2000)

    @F.arrow_udf("string")
    def extract(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for page, slots, fixed in columns:
            yield pa.array([main_text(p or "", s or [], set(f or ())) for p, s, f in
                            zip(page.to_pylist(), slots.to_pylist(), fixed.to_pylist())], pa.string())

    return rows.join(rules, "host", "left").select("page row", extract("html", "slots", "fixed").alias("text of page")).select(
        *(F.col("page row")[c].alias(c) for c in pages.columns if c != "text"), F.col("text of page").alias("text"))
