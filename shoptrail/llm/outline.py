"""Parse HTML into text runs and the element subtrees that span them."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

import xxhash

# Elements that start a new block of text.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements have no content or end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not visible prose.
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes. Any block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass
class Subtree:
    """An HTML element and the half-open range of text runs it contains."""

    tag: str
    labels: str
    unseen: bool
    first: int
    end: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)

    @property
    def is_block(self) -> bool:
        return self.tag in _BLOCK_TAGS


class Outline(HTMLParser):
    """Parser that collects a page's visible text ``runs``, in order, and non-empty ``subtrees``.

    A subtree's digest covers its tag, its text and its children's digests. Attributes are excluded
    because they often differ between pages that share a template. Missing and unmatched end tags
    are tolerated, and truncated markup at the end of the input is discarded.
    """

    def __init__(self, html: str):
        super().__init__()
        self.runs: list[str] = []
        self.subtrees: list[Subtree] = []
        self._open = [Subtree("", "", False, 0)]
        self._open_blocks = [""]
        self._open_tags: Counter[str] = Counter()
        self.feed(html)
        if not _MARKUP_START.match(self.rawdata):
            self.close()
        while len(self._open) > 1:
            self._close_innermost()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            while self._open_blocks[-1] == "p" or self._open_blocks[
                -1
            ] in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(self._open_blocks[-1])
            self._open_blocks.append(tag)
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.runs.append(" ")
        if tag in _VOID_TAGS:
            return
        attributes = {name: value or "" for name, value in attrs}
        labels = " ".join(
            attributes[name] for name in ("id", "class", "role") if name in attributes
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        skip_text = (
            self._open[-1].unseen
            or tag in _SKIPPED_TAGS
            or is_hidden
            and tag not in ("html", "body")
        )
        self._open.append(Subtree(tag, labels, skip_text, len(self.runs)))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self.runs.append(" ")

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self.runs.append(data)
            if text := data.strip():
                self._open[-1].parts.append(text)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown section types."""
        return self.parse_bogus_comment(start, report)

    def _close_innermost(self) -> str:
        subtree = self._open.pop()
        self._open_tags[subtree.tag] -= 1
        if subtree.parts:
            content = "\0".join([subtree.tag, *subtree.parts]).encode(errors="replace")
            subtree.digest, subtree.end = xxhash.xxh3_64_intdigest(content) >> 1, len(
                self.runs
            )
            self._open[-1].parts.append(f"<{subtree.digest}>")
            self.subtrees.append(subtree)
        if subtree.is_block:
            self._open_blocks.pop()
            self.runs.append(" ")
        return subtree.tag
