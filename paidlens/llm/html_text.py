"""Main text of web pages by maximum-scoring subsequence.

A page is read as a row of words and tags. Words score positive and tags
negative, the more so the less often they occur inside the main text of
labelled pages; tags inside an article element cost least. The contiguous
region with the largest sum is the main text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.llm.columns import slices, with_text_columns

SAMPLE_PAGES = 500
WORD_SCORE = 1.0
TAG_SCALE = 4.0
LEAST_PENALTY = 0.05
UNSEEN_PENALTY = 1.0

# A tag also ends where the next one begins or the page ends, so that malformed pages are read in one pass.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|noscript|template|svg|iframe|select|canvas)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^<>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|(?=<)|\Z)|<[!?][^>]*+(?:>|\Z)",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Names by which pages mark what is not their main text.
ASIDE_NAMES = (
    r"(?:ads?|adverts?|advertisement|banner|promo|sponsor(?:ed)?|cookies?|consent|notice|alert|popup|modal"
    r"|side-?bar|widget|comments?|replies|disqus|related|recommended|share|sharing|social|newsletter|subscribe|signup"
    r"|breadcrumbs?|menu|nav|navbar|navigation|pagination|pager|toolbar|footer|masthead|search|login|copyright|complementary"
    r"|contentinfo|site-header|page-header|topbar)"
)
ASIDE = re.compile(rf"(?:^|[\s_-]){ASIDE_NAMES}(?:$|[\s_-])", re.I)
# Inside the main text such a word can be part of a topic, as in "related-work"; there the whole name must say it.
LAYOUT_NAMES = r"(?:area|bar|block|box|buttons?|container|form|items?|links?|list|posts?|section|wrapper)"
WHOLE_ASIDE = re.compile(rf"{ASIDE_NAMES}(?:[_-]+(?:{ASIDE_NAMES}|{LAYOUT_NAMES}))*", re.I)
ASIDE_TAGS = {"nav", "footer", "aside", "form", "head", "title", "button", "dialog", "menu", "label", "fieldset"}
ASIDE_TAGS |= {"annotation", "annotation-xml"}  # the source of a formula, which pages do not show
HOLDERS = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main",
    "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}


def names_aside(attributes: str, inside: bool) -> bool:
    """Whether an element's names mark a side part. Inside the main text ids do not count: they often repeat headings."""
    found = [(kind.lower(), "".join(value)) for kind, *value in NAMED.findall(attributes)]
    if inside:
        return any(WHOLE_ASIDE.fullmatch(name) for kind, value in found if kind != "id" for name in value.split())
    return any(ASIDE.search(value) for _, value in found)


def read_page(page: str) -> Iterator[tuple[str, str, bool]]:
    """Tags and texts of a page in order: (tag or "", text, whether it lies in a marked side part)."""
    stack: list[tuple[str, bool]] = []
    opened: Counter[str] = Counter()  # names in the stack
    aside, at, held = 0, 0, False
    for token in TOKEN.finditer(page):
        if token.start() > at:
            yield "", page[at : token.start()], aside > 0
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if token[2]:
            if opened[name]:
                while stack:
                    open_name, marked = stack.pop()
                    opened[open_name] -= 1
                    aside -= marked
                    if open_name == name:
                        break
            yield "/" + name, "", aside > 0
            continue
        if name in HOLDERS:
            if aside and not held:
                # The main text never lies inside a side part: that one was left open.
                stack, aside = [], 0
                opened.clear()
            held = True
        inside = any(opened[n] for n in HOLDERS)
        marked = name in ASIDE_TAGS or name == "header" and not inside
        if not marked and name not in ("html", "body", *HOLDERS):
            marked = names_aside(token[4] or "", inside)
        if name not in VOID and not (token[4] or "").endswith("/"):
            stack.append((name, marked))
            opened[name] += 1
            aside += marked
        yield name, "", aside > 0
    if at < len(page):
        yield "", page[at:], aside > 0


def main_text(page: str, weights: dict[str, float]) -> str:
    """The blocks of the best region, one to a line."""
    best, best_span, total, start, within = 0.0, (0, 0), 0.0, 0, 0
    items = list(read_page(page))
    for place, (tag, text, aside) in enumerate(items):
        name = tag.lstrip("/")
        if name in HOLDERS or name == "math":  # a formula has a tag for every sign
            within += 1 if tag == name else -1
        penalty = LEAST_PENALTY if within > 0 else weights.get(name, UNSEEN_PENALTY)
        score = -penalty if tag else WORD_SCORE * len(text.split())
        if aside:
            score = min(score, 0.0) if tag else 0.0
        if total <= 0:
            total, start = 0.0, place
        total += score
        if total > 0 and total >= best:  # of equal regions the longer, so that a last word in bold stays
            best, best_span = total, (start, place + 1)
    blocks: list[str] = []
    block: list[str] = []
    for tag, text, aside in items[slice(*best_span)]:
        if tag.lstrip("/") in BLOCKS:
            blocks.append("".join(block))
            block = []
        elif tag in ("br", "img"):
            block.append(" ")
        elif not tag and not aside:
            block.append(text)
    blocks.append("".join(block))
    lines = (" ".join(html.unescape(text).split()) for text in blocks)
    return "\n".join(line for line in lines if line)


def fit_tag_weights(pages: DataFrame, html_col: str = "html", sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Penalties of tags, from pages whose markup labels the main text with an article element.

    Reads at most ``sample_pages`` labelled pages, those with the smallest
    content hashes. A tag seen mostly outside the labelled part costs more.
    Without labelled pages the result is empty and all tags cost the same.
    """
    labelled = pages.select(html_col, F.xxhash64(html_col).alias("key")).where(F.lower(html_col).contains("<article"))
    keys = [r["key"] for r in labelled.select("key").distinct().orderBy("key").limit(sample_pages).collect()]
    sample = labelled.where(F.col("key").isin(keys)).groupBy("key").agg(F.first(html_col).alias(html_col)).drop("key")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                tags, inside = [], []
                for page in part.column(html_col).to_pylist():
                    within = 0
                    for tag, _, aside in read_page(page):
                        within += (tag == "article") - (tag == "/article")
                        if tag and tag[0] != "/" and tag != "article" and not aside:
                            tags.append(tag)
                            inside.append(within > 0)
                yield pa.RecordBatch.from_arrays([pa.array(tags, pa.string()), pa.array(inside, pa.bool_())], ["tag", "inside"])

    seen = sample.mapInArrow(count, "tag string, inside boolean").groupBy("tag")
    seen = seen.agg(F.count_if("inside").alias("inside"), F.count_if(~F.col("inside")).alias("outside"))
    return {
        r["tag"]: max(LEAST_PENALTY, TAG_SCALE * math.log((r["outside"] + 1) / (r["inside"] + 1))) for r in seen.collect()
    }


def extract_main_text(pages: DataFrame, html_col: str = "html", weights: dict[str, float] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text, in place of the HTML column.

    Without ``weights`` they are fitted on the labelled ones among ``pages``.
    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line breaks. A null page, or one without
    main text, gives an empty text. Repeated pages are each returned. An
    existing column ``text`` is replaced.
    """
    learned = fit_tag_weights(pages, html_col) if weights is None else weights

    def compute():
        return lambda texts: [[main_text(t or "", learned) for t in texts]]

    field = T.StructType([T.StructField("text", T.StringType())])
    return with_text_columns(pages, html_col, field, compute, keep_text=False)
