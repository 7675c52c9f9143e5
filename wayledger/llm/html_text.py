"""Main text of web pages as a maximum-scoring stretch of their words and tags.

Every word and every tag scores by how much more often its kind stands inside the content
of labelled pages than outside: words of an article score positive, tags of menus and
footers negative. Standing inside an ``<article>`` or ``<main>`` is one more such kind, which
adds to the others. One linear scan finds the contiguous stretch with the highest sum. Inside
it, elements that never belong to an article (menus, adverts, reader comments and the like)
are left out; so are forms, but of a form around the article only its fields and their labels.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.llm.common import on_arrow, read_table

#: Labelled pages that one fit reads at most.
FIT_PAGES = 2_000

#: Elements whose content is no text of the page.
_RAW = "script style noscript template textarea title iframe svg math object canvas"
#: Elements that hold no part of an article.
_ASIDE = set("nav footer aside button select dialog menu head".split())
#: What belongs to the fields of a form, and what of it stands within a line.
_FIELD_PARTS = {"label", "legend", "button"}
_INLINE_PARTS = {"label", "button"}
#: Words in a block that make it running text, and how many such words show that a form holds more than fields.
_RUNNING_WORDS, _LONG_TEXT = 10, 50
#: Words in class, id or role that say the same of an element.
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr"
    " notice notices notification alert disclaimer popup modal overlay newsletter subscribe signup paywall nav navbar navigation menu breadcrumb breadcrumbs"
    " pagination pager footer masthead topbar toolbar sidebar aside widget related recommended share sharing social"
    " comment comments disqus reply replies respond toc skip complementary contentinfo search login".split()
)
#: Whole class names and roles that say so inside an article too, where single words may stem from its subject.
_ASIDE_CLASSES = set(
    "ad ads advert adverts advertisement advertising sponsored promo promotion ad-container ad-slot ad-banner adsbygoogle"
    " cookie-notice cookie-banner cookie-consent newsletter newsletter-signup paywall navbar breadcrumb breadcrumbs pagination pager"
    " post-navigation sidebar widget related related-posts related-articles recommended share sharing share-buttons social social-share"
    " sharedaddy comments comments-area comment-list comment-respond disqus navigation complementary contentinfo search".split()
)
#: Words for a mere container, which say nothing of what it holds.
_BOXES = set("area block body bottom box container content form inner left list outer panel region right row section top wrap wrapper".split())
#: Ids of sections that hold what readers wrote; others may stem from a heading.
_READER_IDS = {"comments", "respond", "disqus_thread"}
#: Elements whose ids are mostly made from headings and so say nothing of their part in the page.
_ANCHORED = set("h1 h2 h3 h4 h5 h6 p section".split())
_CONTENT = {"article", "main"}
#: Class names of the content itself, and beginnings of names that only describe a page's layout.
_CONTENT_NAMES = set("content main article post entry story article-body article-content post-body post-content entry-content".split())
_LAYOUT_NAME = re.compile(r"(?:has|with|without|no|is)[-_]")
#: Kind of whatever stands inside an article, next to its own.
_INSIDE = "inside article"
_BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary table tbody td"
    " tfoot th thead tr ul".split()
)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag on the left ends an open element on the right.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"},
}
#: A tag that the page ends in (``open``) is looked for first: no other pattern then reads on to the end in vain.
_PART = re.compile(
    r"(?P<open><[!?/a-zA-Z][^>]*\Z)"
    r"|<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
    rf"|<(?P<raw>{_RAW.replace(' ', '|')})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/)?(?P<tag>[a-zA-Z][a-zA-Z0-9:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none\b")


@dataclass
class Token:
    """A run of text or a tag. ``kind`` is what it scores by."""

    kind: str
    text: str | None = None
    aside: bool = False
    content: bool = False
    breaks: bool = False
    form: int = 0  # number of the form around it


def _attributes(written: str) -> dict[str, str]:
    """Names and values, in lower case, of a tag's attributes; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(written):
        found.setdefault(name.lower(), html.unescape("".join(values)).lower())
    return found


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        attributes.get("hidden", "until-found") != "until-found"
        or attributes.get("aria-hidden", "").strip() == "true"
        or bool(_NOT_DISPLAYED.search(attributes.get("style", "")))
    )


def _names_an_aside(name: str) -> bool:
    """Whether a name says that its element is no part of the article around it.

    The last word of a name tells what the element is, those before it what it is about: a
    ``left-sidebar`` or a ``newsletter-box`` is left out, ``comment-syntax`` is not.
    """
    if name in _ASIDE_CLASSES:
        return True
    words = [w for w in re.split(r"[^a-z0-9]+", name) if w]
    while len(words) > 1 and words[-1] in _BOXES:
        words.pop()
    return bool(words) and not _LAYOUT_NAME.match(name) and name not in _CONTENT_NAMES and words[-1] in _ASIDE_NAMES


def _is_aside(tag: str, written: str, inside_content: bool) -> bool:
    if tag in _ASIDE or (tag == "header" and not inside_content):
        return True
    if tag in ("main", "html", "body") or not written.strip():
        return False
    attributes = _attributes(written)
    if _is_hidden(attributes):
        return True
    named = {n for a in ("class", "role") for n in attributes.get(a, "").split()}
    own_id = attributes.get("id", "").strip()
    if inside_content:
        if tag in _ANCHORED:
            return not named & _CONTENT_NAMES and (bool(named & _ASIDE_CLASSES) or (tag == "section" and own_id in _READER_IDS))
        return not named & _CONTENT_NAMES and any(map(_names_an_aside, [*named, own_id]))
    if tag not in _ANCHORED:
        named.add(own_id)
    elif tag == "section" and own_id in _ASIDE_NAMES:
        return True
    if named & _CONTENT_NAMES:
        return False
    words = {w for n in named if not _LAYOUT_NAME.match(n) for w in re.split(r"[^a-z0-9]+", n)}
    return bool(words & _ASIDE_NAMES)


def _leave_out_forms(found: list[Token]) -> None:
    """Mark as aside what stands in forms without an article or long running text."""
    running: Counter = Counter()
    block = 0
    for token in found:
        if token.breaks:
            block = 0
            if token.form and not token.aside and token.kind in ("tag article", "tag main"):
                running[token.form] += _LONG_TEXT
        elif token.form and not token.aside:
            before, block = block, block + len((token.text or "").split())
            if block >= _RUNNING_WORDS:
                running[token.form] += block - (before if before >= _RUNNING_WORDS else 0)
    for token in found:
        if token.form and not token.aside and running[token.form] < _LONG_TEXT:
            token.aside = True
            token.kind = f"{token.kind.split()[0]} aside"


def tokens(page: str) -> list[Token]:
    """Cut a page into texts and tags, each with the element it stands in."""
    found: list[Token] = []
    open_elements: list[tuple[str, bool, bool, int]] = [("", False, False, 0)]  # tag, aside, content, form
    forms = 0

    def add_text(raw: str) -> None:
        if raw:
            tag, aside, content, form = open_elements[-1]
            found.append(Token(f"word {'aside' if aside else tag}", html.unescape(raw), aside, content, form=form))

    at = 0
    for part in _PART.finditer(page):
        add_text(page[at : part.start()])
        at = part.end()
        if part["open"]:
            add_text(part[0])
            continue
        tag = (part["tag"] or "").lower()
        if not tag:
            if part[0].startswith("<![CDATA["):
                add_text(html.escape(part[0][9:-3]))
            continue
        if tag not in _BLOCKS and not (tag in _INLINE_PARTS and open_elements[-1][3]):
            if tag == "br":
                _, aside, content, form = open_elements[-1]
                found.append(Token("tag br", " ", aside, content, form=form))
            continue
        _, aside, content, form = open_elements[-1]
        if part["end"]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == tag:
                    # The end of an element belongs to it like its start.
                    _, aside, content, form = open_elements[depth]
                    del open_elements[depth:]
                    break
        else:
            ended = _INLINE_PARTS if tag in _INLINE_PARTS else {"p", *_INLINE_PARTS}
            while len(open_elements) > 1 and (open_elements[-1][0] in ended or open_elements[-1][0] in _CLOSES.get(tag, ())):
                open_elements.pop()
            _, aside, content, form = open_elements[-1]
        if not part["end"] and tag not in _VOID:
            if tag == "form" and not form:
                forms += 1
                form = forms
            aside = aside or (bool(form) and tag in _FIELD_PARTS) or _is_aside(tag, part["attributes"], content)
            content = content or tag in _CONTENT
            open_elements.append((tag, aside, content, form))
        found.append(Token(f"tag {'aside' if aside else tag}", None, aside, content, breaks=True, form=form))
    add_text(page[at:])
    if forms:
        _leave_out_forms(found)
    return found


@dataclass
class ContentWeights:
    """Score of each kind of token; kinds never seen in labelled pages use the defaults."""

    of: dict[str, float] = field(default_factory=dict)

    def score(self, token: Token) -> float:
        """Score of a token. What is left out of the text anyway neither carries a stretch on nor ends it."""
        if token.aside:
            return -0.2 if token.text is None else 0.0
        if token.text is None or token.kind == "tag br":
            weight, times = self.of.get(token.kind, -0.1), 1
        else:
            weight, times = self.of.get(token.kind, 0.5), len(token.text.split())
        if token.content:
            weight += self.of.get(_INSIDE, 0.0)
        return times * weight


def best_stretch(parts: list[Token], weights: ContentWeights) -> slice:
    """The contiguous stretch of tokens with the highest sum of scores."""
    best, best_range, total, start = 0.0, (0, 0), 0.0, 0
    for i, token in enumerate(parts):
        if total <= 0:
            total, start = 0.0, i
        total += weights.score(token)
        if total > best:
            best, best_range = total, (start, i + 1)
    return slice(*best_range)


def count_kinds(page: str) -> Counter | None:
    """How often each kind stands inside and outside the content; None for a page without a marked article.

    An article with less than half of the page's words, such as a teaser, marks no content.
    How far standing inside an article tells of content cannot be learned from that same
    mark: it is counted against the stretch that the default scores find.
    """
    parts = tokens(page)
    words = Counter()
    for token in parts:
        if not token.aside:
            words[token.content] += len((token.text or "").split())
    if not words[True] or words[True] < words[False]:
        return None
    counts: Counter = Counter()
    chosen = best_stretch(parts, ContentWeights())
    for i, token in enumerate(parts):
        times = len((token.text or "x").split())
        if token.kind not in ("tag article", "tag main"):  # the labels themselves
            counts[token.kind, token.content and not token.aside] += times
        if token.content and not token.aside:
            counts[_INSIDE, chosen.start <= i < chosen.stop] += times
    return counts


def learn_weights(counts: Counter) -> ContentWeights:
    """Half the log odds of content for each kind, between -3 and 3, with one made-up sighting on either side."""
    kinds = {k for k, _ in counts}
    return ContentWeights({k: max(-3.0, min(3.0, math.log((counts[k, True] + 1) / (counts[k, False] + 1)) / 2)) for k in kinds})


def main_text(page: str, weights: ContentWeights) -> str:
    """The blocks of the best stretch, joined by one blank; white space inside a block becomes one blank."""
    parts = tokens(page)
    chosen = [" " if t.breaks else t.text or "" for t in parts[best_stretch(parts, weights)] if t.breaks or not t.aside]
    return " ".join("".join(chosen).split())


def fit_weights(pages: DataFrame, most: int = FIT_PAGES) -> ContentWeights:
    """Learn the weights from at most ``most`` pages whose markup names their article, spread evenly by url hash.

    Without such pages all kinds keep their default scores.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                counts.update(count_kinds(page) or {})
        if counts:
            kinds, inside = zip(*counts, strict=True)
            columns = [pa.array(kinds), pa.array(inside), pa.array(list(counts.values()), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["kind", "inside", "n"])

    labelled = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    chosen = labelled.select("page_id", F.xxhash64("url", "page_id").alias("h")).orderBy("h").limit(most)
    # At most `most` pairs of numbers: safe to broadcast.
    sample = pages.join(F.broadcast(chosen.select("page_id").distinct()), "page_id").select("html")
    counted = on_arrow(sample.dropna(), work, "kind string, inside boolean, n long").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    # Kinds are the block elements of HTML: under two hundred rows.
    return learn_weights(Counter({(r.kind, r.inside): r.n for r in counted.collect()}))


def extract_main_text(pages: DataFrame, weights: ContentWeights) -> DataFrame:
    """Main text of every page: columns ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null and empty pages, and pages without words outside menus and the like, have an empty
    text. Equal pages have equal texts; other columns are ignored. No pages: no rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(page or "", weights) for page in part.column(2).to_pylist()]
                columns = [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return on_arrow(pages.select("page_id", "url", "html"), work, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, with weights learned from the pages whose markup names their article."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_weights(pages))
