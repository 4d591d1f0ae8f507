"""Main text of web pages by consensus of each host's pages.

Pages of a host share templates. Each page scores its own containers by the
text they hold and votes for the path of the best one: its chain of tags with
classes, without numbers. Spark adds the votes up per host. Every page is then
extracted again from the container on its host's winning path; a page without
that path uses its own best container.

Menus, headers, footers, asides, buttons and other controls, scripts and styles
are left out wherever they stand; of an article's own header, the title stays.
Containers that are only named like boiler-plate (sidebars, notices,
adverts, comments), and forms, are left out unless they hold the page's main
text, as wrappers with such a name do. So are boxes of links. From around the chosen
container come only a title before it and whole sentences. Null and empty
pages give an empty text. Unclosed and crossed tags are closed by what encloses
them. Time and memory grow with a page's length, however deep its tags are nested.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import lookup_join

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[/!?a-z][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

CONTAINERS = frozenset("html body div main article section table tbody td th ul ol dl nav header footer aside form "
                       "dialog menu center figure details fieldset".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr blockquote pre address hr figcaption summary "
                                "caption thead tfoot".split())
LEFT_OUT_TAGS = frozenset("nav header footer aside dialog menu".split())
# Parts of class names, ids and roles that mark boiler-plate.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices gdpr alert "
    "popup modal nav navigation navbar menu breadcrumb breadcrumbs sidebar side header masthead footer comment comments "
    "disqus reply replies respond share sharing social related newsletter subscribe search login signup "
    "complementary contentinfo pagination widget rail trending popular recommended".split())
# Names that start or end so tell what a container goes with, such as has-sidebar and comments-open, not what it is.
GOES_WITH = frozenset("has with no without show hide".split())
STATES = frozenset("open opened closed enabled disabled allowed on off".split())
TOP = frozenset({"html", "body"})
ARTICLES = frozenset({"article", "main"})
# Controls that stand in running text; what they say is not part of it.
CONTROLS = frozenset("button select textarea label".split())
CELLS = frozenset({"td", "th"})
TITLES = frozenset({"h1", "h2"})
# A container named like boiler-plate holds the main text if this share of its text is more than all text outside such
# containers, and than LEAST_SHARE characters. If only it has a title or an article, all its text counts.
SHARE_OF_NAMED = 0.05
LEAST_SHARE = 10
# A container's text counts this much for the one around it.
FROM_INSIDE = 0.9
# The containers around the best one are searched for its title and further paragraphs if they add no more than this share.
ADDED = 0.25
# A box of at least so many links, which make up most of its text, is a list of other pages.
LEAST_LINKS = 3
BOXES = frozenset("div section center figure details".split())
SENTENCE = re.compile(r"""\S+(?:\s+\S+){7,}[.!?\u2026\u3002]["'\u201d\u2019)\]]*\Z""")


def named_boiler_plate(names: str) -> bool:
    """Whether one of the lower-case class names, ids and roles marks boiler-plate."""
    for name in names.split():
        parts = [part for part in re.split(r"[^a-z]+", name) if part]
        if not LEFT_OUT_NAMES.isdisjoint(parts) and parts[0] not in GOES_WITH and parts[-1] not in STATES:
            return True
    return False


class Block(NamedTuple):
    """A paragraph, heading or other run of text, and the container it stands in."""

    container: int
    text: str
    is_title: bool
    linked: int  # characters inside links
    links: int


class Page:
    """The containers of a page, and the blocks of text in them, in page order."""

    def __init__(self, html: str):
        self.parents, self.steps, self.tags = [-1], [""], [""]
        self.blocks: list[Block] = []
        self.named = [0]  # the innermost container around each that is named like boiler-plate; 0 is none
        self.articles = [0]  # the innermost article around each; 0 is none
        self.titled: set[int] = set()  # those of ``named`` with a title or an article
        self._read(html)
        self._leave_out()

    def _read(self, html: str) -> None:
        stack, opened = [0], Counter()
        # how deep the stack was where a left-out container and a control began; 0 is neither
        left_out = control = 0
        parts: list[str] = []
        at = linked = links = 0
        block_tag, in_link, in_header = "", False, False
        begun = {0}  # articles with text

        def end_block() -> None:
            nonlocal linked, links
            if text := " ".join(unescape("".join(parts)).split()):
                container, is_title = stack[-1], block_tag in TITLES
                article = self.articles[container]
                if is_title and article not in begun:
                    container = article  # its title, though it may stand in a header
                begun.add(article)
                self.blocks.append(Block(container, text, is_title, min(linked, len(text)), links))
            parts.clear()
            linked = links = 0

        def close(depth: int) -> None:
            nonlocal left_out, control
            opened.subtract(self.tags[c] for c in stack[depth:])
            del stack[depth:]
            left_out = left_out if left_out < depth else 0
            control = control if control <= depth else 0

        for token in TOKEN.finditer(html):
            reads = not control and (not left_out or in_header and block_tag in TITLES)
            if reads:
                parts.append(html[at:token.start()])
                linked += len(parts[-1].strip()) if in_link else 0
            at = token.end()
            _, closing, tag, attributes = token.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
                links += in_link
            elif tag in CONTROLS:
                control = 0 if closing else control or len(stack)
            if tag not in BLOCKS:
                continue
            if reads:
                end_block()
            block_tag, in_link = "" if closing else tag, in_link and not closing
            if tag not in CONTAINERS:
                if tag == "h1" and not left_out:
                    self.titled.add(self.named[stack[-1]])
                if tag != "tr":
                    continue
            if closing:
                if opened[tag] > 0:
                    close(next(d for d in range(len(stack) - 1, 0, -1) if self.tags[stack[d]] == tag))
                continue
            if (tag in CELLS or tag == "tr") and self.tags[stack[-1]] in CELLS:
                close(len(stack) - 1)  # a new cell or row ends an open cell
            if tag in CONTAINERS and not attributes.endswith("/"):
                names = " ".join("".join(found[1:]) for found in NAMES.findall(attributes)).lower()
                classes = re.sub(r"[\d_/-]+", " ", " ".join(
                    "".join(found[1:]) for found in NAMES.findall(attributes) if found[0].lower() == "class").lower())
                self.parents.append(stack[-1])
                self.steps.append(".".join([tag, *sorted(set(classes.split()))]))
                self.tags.append(tag)
                stack.append(len(self.parents) - 1)
                opened[tag] += 1
                is_named = tag == "form" or tag not in TOP and named_boiler_plate(names)
                self.named.append(stack[-1] if is_named else self.named[self.parents[-1]])
                self.articles.append(stack[-1] if tag in ARTICLES else self.articles[self.parents[-1]])
                if left_out:
                    continue
                if tag in LEFT_OUT_TAGS:
                    left_out = len(stack) - 1
                    in_header = tag == "header" and self.articles[-1] not in begun
                elif tag == "main" or tag == "article" and not is_named:
                    self.titled.add(self.named[-1])
        if not left_out and not control:
            parts.append(html[at:])
            end_block()

    def _leave_out(self) -> None:
        """Drop the blocks of containers named like boiler-plate that do not hold the main text."""
        held: dict[int, float] = defaultdict(float)
        for block in self.blocks:
            held[self.named[block.container]] += len(block.text)
        outside, kept = held.pop(0, 0.0), {0}
        shares = {c: size * (1 if c in self.titled and 0 not in self.titled else SHARE_OF_NAMED) for c, size in held.items()}
        for container in sorted(shares, key=lambda c: (-shares[c], c)):
            if shares[container] <= max(outside, LEAST_SHARE):
                break
            kept.add(container)
            outside += held[container]
        self.blocks = [block for block in self.blocks if self.named[block.container] in kept]

    def _sums(self, values: Iterable[int], inside: float = 1.0) -> list[float]:
        """The sum of the blocks' values in each container, those of inner ones times ``inside`` for each level."""
        sums = [0.0] * len(self.parents)
        for block, value in zip(self.blocks, values, strict=True):
            sums[block.container] += value
        for container in range(len(sums) - 1, 0, -1):
            sums[self.parents[container]] += inside * sums[container]
        return sums

    def best(self) -> tuple[int, float]:
        """The container with the main text, and its score: its text, without links if there is other text."""
        scores = self._sums((len(block.text) - block.linked for block in self.blocks), FROM_INSIDE)
        if not any(scores):
            scores = self._sums((len(block.text) for block in self.blocks), FROM_INSIDE)
        chosen = max(range(len(scores)), key=lambda c: (scores[c], -c))
        return chosen, scores[chosen]

    def path(self, container: int) -> str:
        """The steps from the page's top to a container."""
        steps = []
        while container > 0:
            steps.append(self.steps[container])
            container = self.parents[container]
        return "/".join(reversed(steps))

    def on_path(self, path: str) -> list[int]:
        """The containers with this path."""
        steps = path.split("/") if path else []
        depths, found = [0] + [-1] * (len(self.parents) - 1), [] if steps else [0]
        for container in range(1, len(depths)):
            above = depths[self.parents[container]]
            if 0 <= above < len(steps) and self.steps[container] == steps[above]:
                depths[container] = above + 1
                if above + 1 == len(steps):
                    found.append(container)
        return found

    def text(self, core: int) -> str:
        """The blocks of a container, with the title and paragraphs next to it, two line ends between them."""
        whole = self._sums(len(block.text) for block in self.blocks)
        linked, links = self._sums(block.linked for block in self.blocks), self._sums(block.links for block in self.blocks)
        around = core
        while (self.tags[around] not in ARTICLES and (wider := self.parents[around]) > 0
               and self.tags[wider] not in TOP and whole[wider] <= (1 + ADDED) * whole[core]):
            around = wider
        # 2: in the core, 1: around it, 0: elsewhere or in a box of links
        place = [0] * len(self.parents)
        above = core
        while above != around:
            above = self.parents[above]
            place[above] = 1
        place[core] = 2
        for container in range(core + 1 if around == core else around + 1, len(place)):
            is_box = (self.tags[container] in BOXES and self.tags[core] not in ARTICLES and links[container] >= LEAST_LINKS
                      and 2 * linked[container] > whole[container])
            place[container] = place[container] or (0 if is_box else place[self.parents[container]])
        chosen, seen_core = [], False
        for block in self.blocks:
            in_core = place[block.container] == 2
            seen_core |= in_core
            if in_core or place[block.container] and (
                    block.is_title and not seen_core or 2 * block.linked < len(block.text) and SENTENCE.search(block.text)):
                chosen.append(block.text)
        return "\n\n".join(chosen)

    def main_text(self, path: str | None) -> str:
        """The text of the fullest container on the path, or else of the page's own best."""
        whole = self._sums(len(block.text) for block in self.blocks)
        core = max(self.on_path(path) if path is not None else [], key=lambda c: whole[c], default=0)
        return self.text(core if whole[core] and path is not None else self.best()[0])


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without port; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@]*@)?([^/:?#]+)", 1)), F.lit(""))


def winning_paths(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per host: the container path with the highest sum of its pages' scores."""
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = defaultdict(float)
            for host, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                page = Page(html or "")
                chosen, score = page.best()
                if score:
                    votes[host, page.path(chosen)] += score
            yield pa.RecordBatch.from_pydict({
                "host": pa.array([host for host, _ in votes], pa.string()),
                "path": pa.array([path for _, path in votes], pa.string()),
                "score": pa.array(votes.values(), pa.float64())})

    votes = pages.select(host_of(F.col(url_column)).alias("host"), F.col(html_column)).mapInArrow(
        vote, "host string, path string, score double")
    return (votes.groupBy("host", "path").agg(F.sum("score").alias("score"))
            .groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path")))


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                      html_column: str = "html") -> DataFrame:
    """One row per page: its id, url, main ``text`` and ``n_chars``, its length in code points."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [Page(html or "").main_text(path) for html, path in zip(
                batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(text) for text in texts], pa.int64())], [id_column, url_column, "text", "n_chars"])

    chosen = pages.select(id_column, url_column, html_column)
    keyed = chosen.withColumn("host", host_of(F.col(url_column)))
    paths = winning_paths(pages, url_column, html_column).checkpoint()
    joined = lookup_join(keyed, paths, "host", "left", salt_of=[id_column]).select(*chosen.columns, "path")
    return joined.mapInArrow(
        extract, f"`{id_column}` {chosen.dtypes[0][1]}, `{url_column}` {chosen.dtypes[1][1]}, text string, n_chars long")
