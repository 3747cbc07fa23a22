"""The main text of web pages by tag-path ratios.

Text blocks are grouped by their path of tags from the root. Running text has
long blocks with much punctuation and few links; menus, lists of links and notices
have not. Per path the length and the punctuation are summed, smoothed over
neighbouring blocks and fused to one score. All blocks of the paths above a threshold
are kept, and with them the short ones and headings of the element that holds them all.
What a page itself names as a menu, footer, advert or comment is no main text,
unless it holds nearly all running text: then the name tells of something else.
Within the article, names that also stand for subjects, such as ``share-prices``, only count where
the text doesn't run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser
from os.path import commonprefix

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Elements whose content is never text of the page.
SILENT = {"script", "style", "head", "title", "noscript", "template", "iframe", "object", "svg", "canvas", "select", "textarea", "button"}
#: Those of them that also end a block of text; the others only interrupt it.
SILENT_BLOCKS = {"head", "title", "template", "iframe", "object"}
#: Elements that stand inside a line of text and don't end a block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
    "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Elements that have no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that end an open element of the same kind.
SELF_CLOSING = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}
#: Elements and roles that hold no main text.
ASIDE_TAGS = {"nav", "footer", "aside", "form", "header", "menu", "dialog"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog"}
#: Words of a class or id that tell the same.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comment(?!ar|at)\w*|consent|cookies?|disclaimer|footer|header|masthead|menu|modal|nav|"
    r"navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|reply|respond|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Names that may also stand for a subject of the article.
SUBJECTS = re.compile(r"(?:^|[_-])(?:header|masthead|share|sharing|menu)(?:$|[_-])", re.IGNORECASE)
#: Names of an article's own header.
OWN_HEADER = re.compile(r"^(?:article|content|entry|page|post|story)[_-]+header$", re.IGNORECASE)
#: Words that make a name tell of a page's state, such as ``has-sidebar`` or ``comments-open``.
STATES = re.compile(r"(?:^|[_-])(?:has|is|no|not|with|without|open|opened|closed|enabled|disabled|on|off)(?:$|[_-])", re.IGNORECASE)
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؛؟]")
_MAIN = {"article", "main"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}


class _Page(HTMLParser):
    """Collects the text blocks of a page with their paths, and the paths of the elements around them that are named as asides."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool, tuple[tuple[str, ...], ...]]] = []
        self.silent: list[str] = []
        self.links = 0
        self.parts: list[str] = []
        self.link_chars = 0
        self.blocks: list[tuple[tuple[str, ...], tuple[tuple[str, ...], ...], str, int]] = []
        #: Elements of the article whose name may stand for its subject.
        self.subjects: set[tuple[str, ...]] = set()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text and not (self.open and self.open[-1][2]):
            path = tuple(label for _, label, _, _ in self.open)
            self.blocks.append((path, self.open[-1][3] if self.open else (), text, self.link_chars))
        self.parts, self.link_chars = [], 0

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.append(tag)
            return
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.parts.append(" ")
            return
        if tag not in SILENT or tag in SILENT_BLOCKS:
            self.end_block()
        if tag in SILENT:
            self.silent.append(tag)
        elif tag not in VOID:
            while self.open and self.open[-1][0] == "p":
                self.open.pop()
            self._close_same(tag)
            self._open(tag, {name: value or "" for name, value in attributes})

    def _close_same(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in SELF_CLOSING.get(tag, {self.open[i][0]}):
                return
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def _open(self, tag: str, attributes: dict[str, str]) -> None:
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".strip()
        label = f"{tag}.{names}" if names else tag
        aside, named = self.open[-1][2:] if self.open else (False, ())
        if tag in _MAIN:
            aside &= not all(not a or t in ("form", "header") for t, _, a, _ in self.open)
            named = tuple(path for path in named if _tag(path[-1]) not in ("form", "header"))
        if tag not in ("html", "body", "main"):
            inside_main = any(t in _MAIN for t, _, _, _ in self.open)
            aside |= tag in ASIDE_TAGS and not (tag == "header" and inside_main)
            aside |= attributes.get("role", "").lower() in ASIDE_ROLES
            telling = [n for n in names.split() if ASIDE_NAMES.search(n) and not STATES.search(n) and not OWN_HEADER.search(n)]
            if telling and not (tag == "header" and inside_main):
                path = (*(l for _, l, _, _ in self.open), label)
                named = (*named, path)
                if inside_main and all(map(SUBJECTS.search, telling)):
                    self.subjects.add(path)
        self.open.append((tag, label, aside, named))

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent[-1]:
                self.silent.pop()
            return
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
            return
        self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                return

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.link_chars += len(data) * (self.links > 0)


def path_scores(blocks: list[tuple[tuple[str, ...], str, int]]) -> dict[tuple[str, ...], float]:
    """The fused score of each path: text outside links and punctuation per block, smoothed over neighbours."""
    totals: dict[tuple[str, ...], list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text, link_chars in blocks:
        total = totals[path]
        total[0] += 1
        total[1] += max(0, len(text) - link_chars)
        total[2] += len(_PUNCTUATION.findall(text))
    ratio = {path: chars / n * (1 + marks / n) for path, (n, chars, marks) in totals.items()}
    along = [ratio[path] for path, _, _ in blocks]
    smooth = [
        (2 * r + along[max(0, i - 1)] + along[min(len(along) - 1, i + 1)]) / 4 for i, r in enumerate(along)
    ]
    sums: dict[tuple[str, ...], float] = defaultdict(float)
    for (path, _, _), value in zip(blocks, smooth):
        sums[path] += value
    return {path: (value / totals[path][0] * ratio[path]) ** 0.5 for path, value in sums.items()}


def _tag(label: str) -> str:
    return label.split(".")[0]


def running_text(blocks: list[tuple[tuple[str, ...], str, int]], threshold: float) -> list[bool]:
    """Whether each block's path scores at least ``threshold`` times the mean over all text."""
    scores = path_scores(blocks)
    mean = sum(scores[path] * len(text) for path, text, _ in blocks) / sum(len(text) for _, text, _ in blocks)
    return [scores[path] >= threshold * mean for path, _, _ in blocks]


def without_asides(
    blocks: list[tuple[tuple[str, ...], tuple[tuple[str, ...], ...], str, int]], subjects: set[tuple[str, ...]], threshold: float, share: float
) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks outside elements named as asides; a name doesn't count if the element holds ``share`` of the running text.

    Nor does it count for one of the ``subjects`` if most of its text runs.
    If nothing else is left, the named elements with most running text stay.
    """
    plain = [(path, text, links) for path, _, text, links in blocks]
    if not any(named for _, named, _, _ in blocks):
        return plain
    held: dict[tuple[str, ...], int] = defaultdict(int)
    whole: dict[tuple[str, ...], int] = defaultdict(int)
    within: dict[tuple[tuple[str, ...], ...], int] = defaultdict(int)
    for (_, named, text, _), runs in zip(blocks, running_text(plain, threshold)):
        within[named] += len(text) * runs
        for path in set(named):
            held[path] += len(text) * runs
            whole[path] += len(text)
    total = sum(within.values())
    real = {path for path, chars in held.items() if chars < share * total and not (path in subjects and 2 * chars > whole[path])}
    if all(real.intersection(named) for named in within):
        real -= set(max(within, key=within.__getitem__))
    return [block for block, (_, named, _, _) in zip(plain, blocks) if not real.intersection(named)]


def extract(html: str | None, threshold: float = 0.25, share: float = 0.9) -> str:
    """The main text of a page, its blocks joined by line ends; empty if there is none.

    A path counts as running text if its score is at least ``threshold`` times the
    mean over all text. The main text is all running text, the other blocks of the
    innermost element that holds it, and the headings before it. Links on their own stay only
    in an article element or between running text. An
    element with at least ``share`` of the running text is no aside, whatever its name.
    """
    page = _Page()
    page.feed((html or "").replace("<![", "<! ["))
    page.close()
    page.end_block()
    if not page.blocks:
        return ""
    blocks = without_asides(page.blocks, page.subjects, threshold, share)
    running = running_text(blocks, threshold)
    main = tuple(commonprefix([path for (path, _, _), runs in zip(blocks, running) if runs]))
    while main and _tag(main[-1]) in {"p", *_HEADINGS}:
        main = main[:-1]
    last = max(i for i, runs in enumerate(running) if runs)
    kept = []
    for i, (path, text, links) in enumerate(blocks):
        around = path[:-1]
        while around and _tag(around[-1]) == "header":
            around = around[:-1]
        heads = bool(path) and _tag(path[-1]) in _HEADINGS and main[: len(around)] == around and not any(running[:i])
        inside = path[: len(main)] == main
        flows = inside and (any(_tag(label) == "article" for label in path) or (any(running[:i]) and i < last))
        if running[i] or flows or ((heads or inside) and 2 * links <= len(text)):
            kept.append(text)
    return "\n".join(kept)


def main_text(html: Column) -> Column:
    """The main text of a column of pages; null and empty pages, and pages without text, give an empty text."""

    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([extract(page) for page in batch], dtype=object)

    return F.pandas_udf(extracted, "string")(html)
