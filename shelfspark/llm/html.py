"""Main text of web pages by minimum cut.

A page falls into blocks of text.  A linear classifier weighs what speaks for
and against each block: the elements it lies in and their names, its length, its
share of link text.  The weight becomes the capacity of the block's edge to the
source (content) or the sink (boilerplate).  Neighbouring blocks, and blocks of
one DOM container, are tied by edges that cost something to cut, so a doubtful
block follows its surroundings.  The minimum cut labels the whole page at once.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.llm.tasks import map_batches

# Elements whose text never shows or belongs to a control.
SILENT = set("script style template noscript head title svg math iframe object canvas audio video "
             "select textarea button datalist".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())

# Elements that end the block of text before them.
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option "
             "p pre search section summary table tbody td tfoot th thead tr ul".split())
CONTAINERS = set("article aside body details dialog div dl fieldset footer form header main menu nav ol section "
                 "table td ul".split())

# Elements that a page's head may hold; any other one ends it, since its end tag may be left out.
IN_HEAD = set("base link meta noscript script style template title".split())

# Elements whose content is plain text up to their end tag.
PLAIN_TEXT = set("script style textarea title iframe xmp noembed noframes".split())

# End tags that may be left out: what a start tag ends, and which of SCOPES keeps it from ending more.
_CELLS, _ROWS = {"td", "th", "caption"}, {"thead", "tbody", "tfoot"}
_ITEM_SCOPE = BLOCKS - {"address", "div", "p"}
SCOPES = {"paragraph": {"table", "td", "th", "caption", "button", "object", "template"}, "table": {"table"},
          "list item": _ITEM_SCOPE - {"li"}, "term": _ITEM_SCOPE - {"dt", "dd"}}
_PARAGRAPH = {"p"}, "paragraph"
ENDS = {tag: [_PARAGRAPH] for tag in BLOCKS - _CELLS - _ROWS - {"tr", "body", "legend", "optgroup", "option"}}
ENDS["li"] = [({"li"}, "list item"), _PARAGRAPH]
ENDS["dt"] = ENDS["dd"] = [({"dt", "dd"}, "term"), _PARAGRAPH]
ENDS["td"] = ENDS["th"] = [(_CELLS, "table")]
ENDS["tr"] = [(_CELLS | {"tr"}, "table")]
ENDS |= {tag: [(_CELLS | _ROWS | {"tr"}, "table")] for tag in _ROWS}
BOUNDS = {tag: [name for name, tags in SCOPES.items() if tag in tags] for tag in set().union(*SCOPES.values())}

BOILERPLATE = set("aside dialog footer form menu nav search header".split())
CONTENT = {"article", "main"}

# Words in class names, ids and roles that tell what an element is for.
BOILERPLATE_NAMES = re.compile(
    r"(?:ads?|advert\w*|alert|banner|breadcrumbs?|byline|captcha|comments?|complementary|consent|contentinfo|cookies?|"
    r"disclaimer|disqus|dialog|dropdown|feedback|footer|form|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|"
    r"newsletter|notice|notification|outbrain|overlay|pager|pagination|paywall|popup|privacy|promo\w*|recommended|"
    r"related|replies|reply|respond|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|subscription|"
    r"taboola|tags|teaser|toolbar|tooltip|widget)")
CONTENT_NAMES = re.compile(r"(?:article|articlebody|body|content|entry|main|post|story|text)")

# Names of whole-page wrappers speak of what is beside the text, not of the text.
WRAPPER_NAMES = re.compile(r"(?:has|with|without|no|page|layout|wrapper|wrap|container|site)")

# What speaks for content (above zero) or for boilerplate.
WEIGHTS = {"boilerplate element": -6.0, "content element": 3.0, "content name": 1.5, "links": -3.0,
           "long": 1.5, "sentence": 0.5, "heading": 0.5}
NEXT_TO, SAME_CONTAINER = 0.6, 0.4


class Block(NamedTuple):
    text: str
    weight: float
    container: int


class _Open(NamedTuple):
    tag: str
    silent: bool
    evidence: float
    container: int
    scopes: dict[str, int]  # the place of the innermost open element of each scope


# A tag's name, then attributes one by one.  No pattern can try a character twice, so the time grows with the page only.
_NAME = re.compile(r"</?([a-zA-Z][^\t\n\f\r />]*+)")
_ATTRIBUTE = re.compile(r"""[\t\n\f\r /]*+(?:(>)|([^\t\n\f\r />][^\t\n\f\r />=]*+)"""
                        r"""(?:[\t\n\f\r ]*+=[\t\n\f\r ]*+(?:"([^"]*+)"|'([^']*+)'|([^"'\t\n\f\r >][^\t\n\f\r >]*+)?+(?!["'])))?+)""")
_COMMENT_END = re.compile(r"--!?>")
_LEADING_ZEROS, _HUGE_NUMBER = re.compile(r"&#0++(?=[0-9])"), re.compile(r"&#[0-9]{8,}+;?")


def _decoded(text: str) -> str:
    """``text`` with its character references decoded; numbers beyond Unicode give the replacement character."""
    if "&#" in text:
        text = _HUGE_NUMBER.sub("\ufffd", _LEADING_ZEROS.sub("&#", text))
    return unescape(text) if "&" in text else text


def _attributes(html: str, at: int) -> tuple[dict[str, str], int]:
    """The attributes of a tag from ``at`` on, and where the tag ends: at the page's end if it is never closed."""
    found: dict[str, str] = {}
    while part := _ATTRIBUTE.match(html, at):
        at = part.end()
        if part[1]:
            return found, at
        found.setdefault(part[2].lower(), _decoded(part[3] or part[4] or part[5] or ""))
    return found, len(html)


class PageBlocks:
    """Cuts a page into blocks with their weights.

    Broken markup is read as browsers read it: unknown declarations and marked
    sections are comments, and a tag, comment or script that never ends takes the
    rest of the page.
    """

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Open("", False, 0.0, 0, dict.fromkeys(SCOPES, 0))]
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # of the open elements, by tag
        self._containers = 0
        self._parts: list[str] = []
        self._linked = 0
        self._heading = False

    def read(self, html: str) -> None:
        """Takes in a whole page."""
        at, data = 0, 0  # where to look next, and where text not taken in yet begins
        while (at := html.find("<", at)) >= 0:
            name = _NAME.match(html, at)
            if not name and html[at + 1:at + 2] not in ("!", "?", "/"):
                at += 1  # the sign itself
                continue
            self._text(html[data:at])
            if name:
                tag, closes = name[1].lower(), html[at + 1] == "/"
                at = name.end()
                attributes, at = ({}, at + 1) if html.startswith(">", at) else _attributes(html, at)
                if closes:
                    self._end(tag)
                else:
                    self._start(tag, attributes)
                    if tag in PLAIN_TEXT:
                        end = re.compile(rf"(?i:</{tag})(?=[\t\n\f\r />])").search(html, at)
                        at = end.start() if end else len(html)
            elif html.startswith("<!--", at):
                end = _COMMENT_END.search(html, at + 2)
                at = end.end() if end else len(html)
            else:
                at = html.find(">", at) + 1 or len(html)
            data = at
        self._text(html[data:])
        self._finish()

    def _evidence(self, tag: str, given: dict[str, str], above: float) -> float:
        """What an element's purpose says of its text; boilerplate holds for all that is inside."""
        if tag == "main":
            return WEIGHTS["content element"]
        if above < 0:
            return above
        if tag in BOILERPLATE and not (tag == "header" and above > 0):
            return WEIGHTS["boilerplate element"]
        if "hidden" in given or "display:none" in given.get("style", "").replace(" ", "").lower() \
                or given.get("aria-hidden") == "true":
            return WEIGHTS["boilerplate element"]
        evidence = max(above, WEIGHTS["content element"]) if tag in CONTENT else above
        if tag not in ("html", "body"):
            for name in " ".join(given.get(k, "") for k in ("class", "id", "role")).lower().split():
                words = re.split(r"[-_]+", name)
                if any(map(WRAPPER_NAMES.fullmatch, words)):
                    continue
                if any(map(BOILERPLATE_NAMES.fullmatch, words)) and not (tag == "header" or "header" in words and above > 0):
                    return WEIGHTS["boilerplate element"]
                if any(map(CONTENT_NAMES.fullmatch, words)):
                    evidence = max(evidence, WEIGHTS["content name"])
        return evidence

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._parts.append(" ")
        if tag in BLOCKS:
            self._finish()
            self._heading = tag in ("h1", "h2", "h3")
        if self._open[-1].tag == "head" and tag not in IN_HEAD:
            self._end("head")
        for ended, scope in ENDS.get(tag, ()):
            self._end_open(ended, scope)
        if tag in VOID:
            return
        above, place = self._open[-1], len(self._open)
        container, scopes = above.container, above.scopes
        if tag in CONTAINERS:
            self._containers += 1
            container = self._containers
        if tag in BOUNDS:
            scopes = scopes | dict.fromkeys(BOUNDS[tag], place)
        evidence = self._evidence(tag, attributes, above.evidence) if attributes or tag in CONTAINERS else above.evidence
        self._open.append(_Open(tag, above.silent or tag in SILENT, evidence, container, scopes))
        self._places[tag].append(place)

    def _end_open(self, ended: set[str], scope: str) -> None:
        """Ends the open elements of these kinds, as far as the innermost one of ``scope``."""
        bound = self._open[-1].scopes[scope]
        within = [places[bisect_right(places, bound)] for tag in ended
                  if (places := self._places.get(tag)) and places[-1] > bound]
        if within:
            self._close(min(within))

    def _close(self, place: int) -> None:
        """Ends the open elements from ``place`` on."""
        for element in self._open[place:]:
            self._places[element.tag].pop()
        del self._open[place:]

    def _end(self, tag: str) -> None:
        if tag in BLOCKS:
            self._finish()
        if self._places.get(tag):
            self._close(self._places[tag][-1])

    def _text(self, text: str) -> None:
        if text and not self._open[-1].silent:
            text = _decoded(text)
            self._parts.append(text)
            if self._places.get("a"):
                self._linked += len(text.strip())

    def _finish(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            top = self._open[-1]
            words = text.count(" ") + 1
            weight = top.evidence + WEIGHTS["links"] * min(1.0, self._linked / len(text))
            weight += WEIGHTS["long"] * min(1.0, words / 20)
            weight += WEIGHTS["sentence"] if text[-1] in ".!?…\"”»:" else 0
            weight += WEIGHTS["heading"] if self._heading else 0
            self.blocks.append(Block(text, weight, top.container))
        self._parts, self._linked = [], 0


class Network:
    """Maximum flow by Dinic's method; node 0 is the source, node 1 the sink."""

    def __init__(self, nodes: int):
        self._edges: list[list[int]] = [[] for _ in range(nodes)]
        self._to: list[int] = []
        self._room: list[float] = []

    def connect(self, a: int, b: int, there: float, back: float = 0.0) -> None:
        for start, end, room in ((a, b, there), (b, a, back)):
            self._edges[start].append(len(self._to))
            self._to.append(end)
            self._room.append(room)

    def _levels(self) -> list[int]:
        level = [-1] * len(self._edges)
        level[0] = 0
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for edge in self._edges[node]:
                if self._room[edge] > 1e-9 and level[self._to[edge]] < 0:
                    level[self._to[edge]] = level[node] + 1
                    waiting.append(self._to[edge])
        return level

    def source_side(self) -> list[bool]:
        """Sends all the flow there is; True for nodes that the source still reaches."""
        while (level := self._levels())[1] >= 0:
            tried = [0] * len(self._edges)
            path: list[int] = []
            node = 0
            while True:
                if node == 1:
                    flow = min(self._room[edge] for edge in path)
                    for edge in path:
                        self._room[edge] -= flow
                        self._room[edge ^ 1] += flow
                    path, node = [], 0
                while tried[node] < len(self._edges[node]):
                    edge = self._edges[node][tried[node]]
                    if self._room[edge] > 1e-9 and level[self._to[edge]] == level[node] + 1:
                        path.append(edge)
                        node = self._to[edge]
                        break
                    tried[node] += 1
                else:
                    if not path:
                        break
                    node = self._to[path.pop() ^ 1]
                    tried[node] += 1
        return [depth >= 0 for depth in level]


def content_blocks(blocks: list[Block]) -> list[bool]:
    """Which blocks are content, by the minimum cut."""
    if all(b.weight > 0 for b in blocks) or all(b.weight <= 0 for b in blocks):
        return [b.weight > 0 for b in blocks]  # nothing to separate
    containers = {c: i for i, c in enumerate(dict.fromkeys(b.container for b in blocks), 2 + len(blocks))}
    network = Network(2 + len(blocks) + len(containers))
    for i, block in enumerate(blocks, 2):
        network.connect(*((0, i, block.weight) if block.weight > 0 else (i, 1, -block.weight)))
        network.connect(i, containers[block.container], SAME_CONTAINER, SAME_CONTAINER)
        if i > 2:
            network.connect(i - 1, i, NEXT_TO, NEXT_TO)
    return network.source_side()[2:2 + len(blocks)]


def main_text(html: str | None) -> str:
    """The article of a page, one line a block; empty if there is none or ``html`` is null."""
    page = PageBlocks()
    page.read(html or "")
    return "\n".join(b.text for b, kept in zip(page.blocks, content_blocks(page.blocks)) if kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    A null or empty page has an empty text.  Malformed pages never fail: they give
    the text that a browser would show of them, as far as it is content.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return (pages.select(F.col(id_col).cast("bigint"), F.col(url_col).cast("string"), F.col(html_col).cast("string"))
            .transform(map_batches, run, "page_id bigint, url string, text string, n_chars bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every row of the table ``pages``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
