"""Per-page HTML and XML readers, used inside Arrow batches by the crawl jobs.

Spark has no HTML parser and the pages are not well-formed XML, so one pass of
the standard library's ``html.parser`` per page collects everything the crawl
needs: head ``meta``/``link`` values, source slices of body elements, tag-link
texts, article texts and links, and the visible text. ``script`` and
``style`` bodies are raw text to the tokenizer, so a ``</div>`` inside a
script never closes an element. Elements left open are closed by an
ancestor's end tag, or at the end of the page.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from html.parser import HTMLParser

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))

# Head meta properties the extraction reads.
HEAD_META_PROPERTIES = (
    "og:title",
    "og:description",
    "article:tag",
    "article:author",
    "article:published_time",
)
# Head link relations the extraction reads.
HEAD_LINK_RELS = ("canonical", "alternate")
# Body elements the extraction slices out.
BLOG_BODY = {"tag": "div", "id": "post-content", "class": "markdown firstLetter__Rps"}
DOCS_CONTAINER_ID = "docMainContainer_gTbr"
DOCS_TAG_LINK_CLASS = "tag_zVej tagRegular_sFm0"

SITEMAP_NS = "http://www.sitemaps.org/schemas/sitemap/0.9"
XML_SPACE = " \t\r\n"


_UNTERMINATED_MARKUP = re.compile(r"<[a-zA-Z/!?]")
_NEWLINE = re.compile("\n")


def feed_whole(parser: HTMLParser, html: str) -> None:
    """Feed a whole document and close the parser.

    A tag, comment or declaration still open at the end of the input is
    markup cut short, not text (as an HTML tokenizer treats it), so it is
    dropped instead of being flushed as character data.
    """
    parser.feed(html)
    if _UNTERMINATED_MARKUP.match(parser.rawdata):
        parser.rawdata = ""
    parser.close()


class _Element:
    __slots__ = ("tag", "attrs", "start", "role", "texts", "first_href", "seen_a")

    def __init__(self, tag, attrs, start, role):
        self.tag = tag
        self.attrs = attrs
        self.start = start
        self.role = role
        self.texts = [] if role in ("taglink", "article") else None
        self.first_href = None
        self.seen_a = False


class PageScan(HTMLParser):
    """One pass over a page, recording what the extraction rules need."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.html = html
        self._line_starts = [0] + [m.end() for m in _NEWLINE.finditer(html)]
        self.stack: list[_Element] = []
        self.head_state = 0  # 0 before <head>, 1 inside, 2 after
        self.metas: dict[str, tuple[bool, str | None]] = {}
        self.links: dict[str, tuple[bool, str | None]] = {}
        self.spans: dict[str, str] = {}
        self.claimed: set[str] = set()
        self.tag_links: list[str] = []
        self.articles: list[tuple[str | None, str]] = []
        self._article_slots: list[int] = []
        self.text_parts: list[str] = []
        self._raw_depth = 0

    # positions -----------------------------------------------------------
    def _offset(self) -> int:
        line, col = self.getpos()
        return self._line_starts[line - 1] + col

    def _tag_end(self, start: int) -> int:
        end = self.html.find(">", start)
        return len(self.html) if end < 0 else end + 1

    # element bookkeeping -------------------------------------------------
    def _role(self, tag: str, attrs: dict) -> str | None:
        role = None
        if tag == "div":
            if attrs.get("id") == BLOG_BODY["id"] and attrs.get("class") == BLOG_BODY["class"]:
                role = "post-content"
            elif attrs.get("id") == DOCS_CONTAINER_ID:
                role = "container"
        elif tag == "main":
            role = "main"
        if role is not None:
            # the first such element in document order wins, even if a later one nests inside it
            if role in self.claimed:
                return None
            self.claimed.add(role)
            return role
        elif tag == "a" and attrs.get("class") == DOCS_TAG_LINK_CLASS:
            return "taglink"
        elif tag == "article":
            return "article"
        return None

    def _close(self, element: _Element, end: int) -> None:
        if element.role in ("post-content", "container", "main"):
            self.spans[element.role] = self.html[element.start:end]
        elif element.role == "taglink":
            self.tag_links.append("".join(element.texts))
        elif element.role == "article":
            slot = self._article_slots.pop()
            self.articles[slot] = (element.first_href, "".join(element.texts))
        if element.tag in RAW_TEXT_ELEMENTS:
            self._raw_depth -= 1
        if element.tag == "head" and self.head_state == 1:
            self.head_state = 2

    def _head_value(self, tag: str, attrs: dict) -> None:
        if tag == "meta":
            prop = attrs.get("property")
            if prop in HEAD_META_PROPERTIES and prop not in self.metas:
                self.metas[prop] = (True, attrs.get("content"))
        elif tag == "link":
            for rel in (attrs.get("rel") or "").split():
                if rel in HEAD_LINK_RELS and rel not in self.links:
                    self.links[rel] = (True, attrs.get("href"))

    def handle_starttag(self, tag, attrs):
        attrs = {k: v for k, v in reversed(attrs)}  # the first of repeated attributes wins
        start = self._offset()
        if tag == "head" and self.head_state == 0:
            self.head_state = 1
        if self.head_state == 1:
            self._head_value(tag, attrs)
        if tag == "a":
            for el in self.stack:
                if el.role == "article" and not el.seen_a:
                    el.seen_a = True
                    el.first_href = attrs.get("href")
        if tag in VOID_ELEMENTS:
            return
        role = self._role(tag, attrs)
        element = _Element(tag, attrs, start, role)
        if role == "article":
            self._article_slots.append(len(self.articles))
            self.articles.append((None, ""))
        if tag in RAW_TEXT_ELEMENTS:
            self._raw_depth += 1
        self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack and self.stack[-1].tag == tag:
            element = self.stack.pop()
            # the raw tag text, not a search for ">", which may occur inside an attribute value
            self._close(element, element.start + len(self.get_starttag_text() or ""))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth].tag == tag:
                start = self._offset()
                end = self._tag_end(start)
                while len(self.stack) > depth + 1:
                    self._close(self.stack.pop(), start)
                self._close(self.stack.pop(), end)
                return

    def handle_data(self, data):
        if self._raw_depth:
            return
        self.text_parts.append(data)
        for el in self.stack:
            if el.texts is not None:
                el.texts.append(data)

    def finish(self) -> "PageScan":
        """Close elements left open at the end of the page."""
        end = len(self.html)
        while self.stack:
            self._close(self.stack.pop(), end)
        return self


def scan_page(html: str | None) -> PageScan:
    """Parse one page in a single pass."""
    scan = PageScan(html or "")
    feed_whole(scan, html or "")
    return scan.finish()


def page_fields(html: str | None) -> dict:
    """Candidate extraction fields of one page, with found flags for required ones."""
    scan = scan_page(html)
    out = {}
    for prop in HEAD_META_PROPERTIES:
        found, value = scan.metas.get(prop, (False, None))
        out[prop.replace(":", "_")] = value
        out[prop.replace(":", "_") + "_found"] = found
    for rel in HEAD_LINK_RELS:
        found, value = scan.links.get(rel, (False, None))
        out[rel] = value
        out[rel + "_found"] = found
    out["post_content"] = scan.spans.get("post-content")
    out["doc_container"] = scan.spans.get("container")
    out["main"] = scan.spans.get("main")
    out["tag_links"] = scan.tag_links
    return out


def article_links(html: str | None) -> list[tuple[str | None, str]]:
    """(href of the first ``a``, text) of each ``article`` element, in document order."""
    return scan_page(html).articles


def visible_text(html: str | None) -> str:
    """All text nodes outside script, style and comments, entities decoded."""
    return "".join(scan_page(html).text_parts)


def sitemap_locs(xml: str | None) -> tuple[str, list[str]]:
    """(status, page URLs) of one fetched sitemap document.

    status is ``ok`` for a ``urlset`` in the sitemaps.org namespace with at
    least one ``url/loc``, ``malformed`` when the text is not well-formed XML,
    ``index`` for a ``sitemapindex`` and ``empty`` otherwise. Each URL is the
    loc text with surrounding XML white space removed; duplicates are kept.
    """
    try:
        root = ET.fromstring(xml or "")
    except ET.ParseError:
        return "malformed", []
    local = root.tag.rsplit("}", 1)[-1]
    if local == "sitemapindex":
        return "index", []
    if root.tag != f"{{{SITEMAP_NS}}}urlset":
        return "empty", []
    urls = []
    for entry in root.findall(f"{{{SITEMAP_NS}}}url"):
        loc = entry.find(f"{{{SITEMAP_NS}}}loc")
        if loc is not None:
            urls.append("".join(loc.itertext()).strip(XML_SPACE))
    return ("ok" if urls else "empty"), urls
