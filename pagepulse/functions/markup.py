"""Markup-aware token features: each token with the XPath of its text node.

A page's text nodes (outside script, style and comments) are listed with the
tags and sibling subscripts of their ancestors, tokenized by an injected
tokenizer, and cut into consecutive windows of at most ``window`` tokens, so
a long page becomes several model inputs instead of being truncated.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass
from html.parser import HTMLParser

from pagepulse.functions.html import RAW_TEXT_ELEMENTS, VOID_ELEMENTS, feed_whole

_WORD = re.compile(r"\w+|[^\w\s]", re.UNICODE)


@dataclass(frozen=True)
class HashedWordTokenizer:
    """Words and punctuation, lower-cased, hashed into ``vocab_size`` ids above the special ids."""

    vocab_size: int = 30522
    specials: int = 4  # 0 pad, 1 start, 2 end, 3 unknown

    def tokenize(self, text: str) -> list[int]:
        """Token ids of one text."""
        out = []
        for token in _WORD.findall(text.lower()):
            h = int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)
            out.append(self.specials + h % (self.vocab_size - self.specials))
        return out


# The elements of HTML, in alphabetical order. An element's id is its place in the list, from 1 on.
TAGS = """
a abbr address area article aside audio b base bdi bdo blockquote body br button canvas caption cite code col
colgroup data datalist dd del details dfn dialog div dl dt em embed fieldset figcaption figure footer form h1 h2 h3
h4 h5 h6 head header hgroup hr html i iframe img input ins kbd label legend li link main map mark math menu meta
meter nav noscript object ol optgroup option output p picture pre progress q rp rt ruby s samp script search section
select slot small source span strong style sub summary sup svg table tbody td template textarea tfoot th thead time
title tr track u ul var video wbr
""".split()
_TAG_IDS = {tag: place for place, tag in enumerate(TAGS, 1)}


def tag_id(tag: str) -> int:
    """Id of an HTML element; 0 stands for padding, and all unknown elements share the last id."""
    return _TAG_IDS.get(tag, len(TAGS) + 1)


class _TextNodes(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.path: list[tuple[str, int]] = []
        self.child_counts: list[dict[str, int]] = [{}]
        self.nodes: list[tuple[list[tuple[str, int]], str]] = []
        self.raw = 0

    def handle_starttag(self, tag, attrs):
        counts = self.child_counts[-1]
        counts[tag] = counts.get(tag, 0) + 1
        if tag in VOID_ELEMENTS:
            return
        self.path.append((tag, counts[tag]))
        self.child_counts.append({})
        if tag in RAW_TEXT_ELEMENTS:
            self.raw += 1

    def handle_endtag(self, tag):
        for depth in range(len(self.path) - 1, -1, -1):
            if self.path[depth][0] == tag:
                for closed, _ in self.path[depth:]:
                    if closed in RAW_TEXT_ELEMENTS:
                        self.raw -= 1
                del self.path[depth:]
                del self.child_counts[depth + 1:]
                return

    def handle_data(self, data):
        if not self.raw and data.strip():
            self.nodes.append((list(self.path), data))


def markup_windows(html: str | None, tokenizer, window: int = 512, max_depth: int = 50) -> list[dict]:
    """Token windows of one page with per-token XPath tag and subscript id sequences.

    Sequences are padded to ``max_depth``; deeper paths are kept whole.
    """
    parser = _TextNodes()
    feed_whole(parser, html or "")
    ids, tags, subs = [], [], []
    for path, text in parser.nodes:
        tag_seq = [tag_id(t) for t, _ in path] + [0] * (max_depth - len(path))
        sub_seq = [s for _, s in path] + [0] * (max_depth - len(path))
        for token in tokenizer.tokenize(text):
            ids.append(token)
            tags.append(tag_seq)
            subs.append(sub_seq)
    out = []
    for n, lo in enumerate(range(0, max(len(ids), 1), window)):
        part = ids[lo:lo + window]
        out.append(
            {
                "window": n,
                "input_ids": part,
                "attention_mask": [1] * len(part),
                "token_type_ids": [0] * len(part),
                "xpath_tags_seq": tags[lo:lo + window],
                "xpath_subs_seq": subs[lo:lo + window],
            }
        )
    return out
