"""Extract a page's article as the best-scoring contiguous stretch of its words and tags.

Every word scores by its surroundings (the element it stands in and that element's class),
every tag costs a little. The weights are log-odds learned from pages that mark their article
themselves; surroundings never seen there score by what their names suggest. One linear scan finds
the stretch with the greatest sum, and words inside it that score below zero are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlab.llm.mapping import map_texts, share
from reviewlab.llm.words import slices

TAG_COST = -0.1
LIMIT = 4.0
#: Elements whose content is never text.
SILENT = "script style noscript template svg math iframe object canvas head title select option textarea button".split()
#: Elements that hold no article text, whatever their class.
FURNITURE = "nav header footer aside form menu dialog".split()
#: Elements without an end tag.
VOID = "area base br col embed hr img input link meta param source track wbr".split()
#: Elements that stand inside a line of text.
INLINE = """a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike
strong sub sup time tt u var wbr""".split()
#: All other elements; text in one that is in no list counts as standing in a ``div``.
OTHERS = """address article blockquote body center dd details dir div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup
html legend li main ol optgroup p picture pre rp rt ruby search section summary table tbody td tfoot th thead tr ul video audio""".split()
#: Headings, whose names may speak of headers.
HEADINGS = "h1 h2 h3 h4 h5 h6 hgroup".split()
#: Parts of class names and ids that mark page furniture.
FURNITURE_NAMES = """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer
disqus footer header masthead menu modal nav navbar navigation newsletter notice pager pagination popup privacy promo promoted related reply
replies respond share sharing sidebar skip social sponsor sponsored subscribe toolbar widget""".split()
#: First parts of names that tell how a block is laid out, as in ``has-sidebar``, not what it is.
LAYOUT_NAMES = "has have with without no hide show content layout".split()
#: Elements that may stand in the head; any other one starts the body.
HEAD = "base link meta noscript script style template title".split()
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)", re.DOTALL)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW_END = {name: re.compile(rf"</{name}\s*>", re.IGNORECASE) for name in ("script", "style", "textarea", "title", "noscript", "iframe")}
_ARTICLE = {"article", "main"}
_KNOWN = {*SILENT, *FURNITURE, *VOID, *INLINE, *OTHERS}


def furniture_name(attributes: str) -> str | None:
    """The first of FURNITURE_NAMES that is part of a class, id or role."""
    names = set()
    for found in _NAMED.findall(attributes):
        for name in "".join(found).lower().split():
            parts = re.split(r"[^a-z]+", name)
            if len(parts) == 1 or parts[0] not in LAYOUT_NAMES:
                names.update(parts)
    return next((n for n in FURNITURE_NAMES if n in names), None)


def parse(html: str, sizes: dict[int, int] | None = None, wrappers: frozenset[int] = frozenset()) -> Iterator[tuple[str, str | None, bool, bool]]:
    """Stretches of text and tags in page order: ``(text, surroundings, marked, breaks)``.

    ``surroundings`` names the furniture a text stands in, or else its nearest block
    element; it is None for a tag. ``marked`` is true inside an article or main element, and
    ``breaks`` for a tag that ends a block. Missing end tags are tolerated. An article or main
    element isn't part of a form or of a block that is furniture by its name only, unless it has
    such a name itself, as comments do. Headings, and headers inside an article, may be named so.

    ``sizes`` receives the number of words under each block that is furniture by its name only,
    by the block's place in the page; the names of ``wrappers``, given by that place, don't count.
    """
    stack: list[tuple[str, str | None]] = []
    named: list[tuple[int, int]] = []  # depth and place of blocks that are furniture by name only
    cleared: list[int] = []  # depths at which an article starts anew
    done = 0
    while True:
        m = _TOKEN.search(html, done)
        text = html[done : m.start() if m else len(html)]
        if stack and stack[-1][0] == "head" and text.strip():
            stack.pop()
        while cleared and cleared[-1] >= len(stack):
            cleared.pop()
        while named and named[-1][0] >= len(stack):
            named.pop()
        if text and not any(tag in SILENT for tag, _ in stack):
            around = next((f for _, f in stack[cleared[-1] if cleared else 0 :] if f), None) or next((tag for tag, _ in reversed(stack) if tag not in INLINE), "body")
            if sizes is not None:
                for _, place in named:
                    sizes[place] = sizes.get(place, 0) + len(text.split())
            yield unescape(text), around, any(tag in _ARTICLE for tag, _ in stack), False
        if not m:
            return
        done = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if tag not in _KNOWN:
            tag = "div"
        yield " " if tag == "br" else "", None, False, tag not in INLINE
        if not m[1] and tag not in HEAD and stack and stack[-1][0] == "head":
            stack.pop()
        if m[1]:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
        elif tag in _RAW_END:
            end = _RAW_END[tag].search(html, done)
            done = end.end() if end else len(html)
        elif tag not in VOID and not m[0].endswith("/>"):
            if tag in ("p", "li", "tr", "td", "dt", "dd", "option") and stack and stack[-1][0] == tag:
                stack.pop()
            while cleared and cleared[-1] >= len(stack):
                cleared.pop()
            bad = None if m.start() in wrappers else furniture_name(m[3])
            if bad == "header" and (tag in HEADINGS or any(t in _ARTICLE for t, _ in stack)):
                bad = None
            if tag in _ARTICLE and not bad and not any(t == "article" or t in FURNITURE and t != "form" for t, _ in stack):
                cleared.append(len(stack))
            in_article = any(t in _ARTICLE for t, _ in stack)
            furniture = tag in FURNITURE and not (tag == "header" and in_article)
            while named and named[-1][0] >= len(stack):
                named.pop()
            if bad and not furniture:
                named.append((len(stack), m.start()))
            stack.append((tag, (f"{tag}.{bad}" if bad else tag) if (bad or furniture) and tag not in _ARTICLE | {"html", "body"} else None))


def prior(around: str) -> float:
    """Weight of surroundings that no marked page has shown."""
    return -LIMIT if "." in around or around in FURNITURE else 1.0


def best_stretch(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the greatest sum; empty if no score is above zero."""
    if not scores.size or scores.max() <= 0:
        return 0, 0
    total = np.concatenate([[0.0], np.cumsum(scores)])
    gain = total[1:] - np.minimum.accumulate(total)[:-1]
    end = int(gain.argmax()) + 1
    return int(total[:end].argmin()), end


def extract(html: str | None, weights: dict[str, float]) -> str:
    """The article's text: blocks in page order, one per line, with single spaces inside.

    If names leave nothing of a page, those of blocks that hold most of its words are taken to
    speak of its layout, and it is read again.
    """
    sizes: dict[int, int] = {}
    parts = list(parse(html or "", sizes))
    text = _extract(parts, weights)
    if not text and sizes:
        words = sum(len(text.split()) for text, *_ in parts)
        wrappers = frozenset(place for place, size in sizes.items() if 2 * size > words)
        text = _extract(list(parse(html or "", None, wrappers)), weights)
    return text


def _extract(parts: list[tuple[str, str | None, bool, bool]], weights: dict[str, float]) -> str:
    words = np.array([len(text.split()) for text, *_ in parts], float)
    weight = np.array([TAG_COST if around is None else weights.get(around, prior(around)) for _, around, _, _ in parts], float)
    scores = np.maximum(words * weight, -1.0)  # one advert doesn't cut an article in two, however wordy
    start, end = best_stretch(np.where([p[1] is None for p in parts], TAG_COST, scores) if parts else words)
    blocks, line = [], []
    for (text, around, _, breaks), w in zip(parts[start:end], weight[start:end]):
        if breaks:
            blocks.append("".join(line))
            line = []
        elif around is None or w > 0:
            line.append(text)
    blocks.append("".join(line))
    return "\n".join(b for b in (" ".join(b.split()) for b in blocks) if b)


def learn_weights(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """Log-odds of article words per surroundings, from all pages that mark their article.

    Words in furniture inside an article count as outside. Without such pages the result is
    empty and names alone decide.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for whole in batches:
            for batch in slices(whole, 0):
                for html in batch.column(0).to_pylist():
                    parts = [p for p in parse(html or "") if p[1] is not None]
                    if any(marked for _, _, marked, _ in parts):
                        for text, around, marked, _ in parts:
                            (inside if marked and prior(around) > 0 else outside)[around] += len(text.split())
        names = sorted(inside | outside)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([inside[n] for n in names], pa.int64()), pa.array([outside[n] for n in names], pa.int64())], names=["around", "inside", "outside"]
        )

    found = pages.select(F.col(html_col).cast("string")).mapInArrow(count, "around string, inside long, outside long")
    found = found.groupBy("around").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    # Surroundings are made of known elements and names, so that there are few.
    known = found.where("inside + outside >= 20").collect()
    return {r.around: float(np.clip(np.log((r.inside + 1) / (r.outside + 1)), -LIMIT, LIMIT)) for r in known}


def extract_main_text(pages: DataFrame, weights: dict[str, float], html_col: str = "html") -> DataFrame:
    """Append ``text`` and ``n_chars`` (code points). Null, empty and wordless pages have an empty text."""
    shared = share(pages.sparkSession, weights)

    def start():
        weights = shared()

        def apply(pages: pa.Array) -> list[pa.Array]:
            texts = [extract(html, weights) for html in pages.to_pylist()]
            return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

        return apply

    return map_texts(pages, html_col, start, "text string, n_chars long")
