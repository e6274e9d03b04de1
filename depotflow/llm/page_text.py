"""Main text of web pages, found where the pages of a host agree that it is.

Each page votes for the smallest container that holds most of its running text and the heading of it. Votes
go to paths of tags and classes without numbers, so that the pages of a template meet in one path. The path that wins on a
host is then read from all its pages; a page without it falls back on its own container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.llm.words import pieces
from depotflow.settings import fresh_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*>|<[!?][^>]*>", re.I | re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_VALUE = re.compile(r"=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>]+)")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:$|[\s=/])", re.I)
_NOT_DISPLAYED = re.compile(r"(?:^|\s)style\s*=\s*(?:\"[^\"]*|'[^']*|[^\s\"'>]*)\bdisplay\s*:\s*none", re.I)

#: Elements that end a block of text and can hold other blocks.
CONTAINERS = set("html body main article section div table tbody thead tfoot tr ul ol dl figure details center header".split())
#: Elements that hold one block of text each.
LEAVES = set("p h1 h2 h3 h4 h5 h6 li td th dt dd pre blockquote figcaption caption summary address hr".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements without main text.
SKIPPED = set("head nav footer aside button select dialog menu object canvas audio video".split())
_NAMES = (
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|menu|modal|nav\w*|newsletter|notice|"
    r"pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)")
#: Words in a class, id or role of containers that may be without main text.
SKIPPED_NAMES = re.compile(rf"(?:^|[\s_-]){_NAMES}(?:$|[\s_-])", re.I)
#: A container named by nothing but such words is what they say. Among others they can describe a layout, as in "page has-sidebar".
PART_NAME = re.compile(rf"{_NAMES}|area|bar|body|box|form|list|posts|section|text|thread|\d*", re.I)
#: The share of a page's running text that its main container holds at least; over a half.
MOST = 0.8


class Block(NamedTuple):
    """A block of text: the path of its container, the text, how many characters of it are not links, and its level as a heading or 0."""

    path: str
    text: str
    prose: int
    heading: int


def is_hidden(attributes: str) -> bool:
    """Whether an element has the attribute `hidden` or a style that keeps it from being displayed."""
    return bool(_NOT_DISPLAYED.search(attributes) or _HIDDEN.search(_VALUE.sub("= ", attributes)))


def read_blocks(page: str) -> list[Block]:
    """The blocks of a page in order, without those in menus, forms, adverts and the like.

    A form, or a container with only some words of its name against it, stays if it holds most of the page's text.
    """
    blocks, words, linked = [], [], 0
    doubts = []  # for each block, the nearest doubtful container around it, and whether it is in a menu or the like
    around = [0]  # for each doubtful container, the next one around it; 0 is the page
    stack = [("", "", False, 0, False)]  # tag, path of the container, whether its text is skipped, and its doubts
    done, in_link = 0, False

    def close_block() -> None:
        nonlocal linked
        if words:
            text = " ".join(unescape("".join(words)).split())
            if text:
                tag = stack[-1][0]
                heading = int(tag[1]) if tag in HEADINGS else 0
                blocks.append(Block(stack[-1][1], text, max(0, len(text) - linked), heading))
                doubts.append(stack[-1][3:])
            words.clear()
        linked = 0

    def close(tags: set[str], barrier: set[str]) -> None:
        for place in range(len(stack) - 1, 0, -1):
            if stack[place][0] in tags:
                del stack[place:]
                return
            if stack[place][0] in barrier:
                return

    def add(text: str) -> None:
        nonlocal linked
        if text and not stack[-1][2]:
            words.append(text)
            linked += len(text) * in_link

    for token in _TOKEN.finditer(page):
        add(page[done : token.start()])
        done = token.end()
        tag = (token[3] or "").lower()
        if tag == "a":
            in_link = not token[2]
        elif tag == "br":
            add(" ")
        elif tag in CONTAINERS or tag in LEAVES or tag in SKIPPED or tag == "form":
            close_block()
            in_link = False
            if token[2]:
                close({tag}, set())
                continue
            if tag == "body":
                close({"head"}, set())
            close({tag} if tag in {"li", "tr", "td", "th", "dt", "dd"} else LEAVES - {"li", "td", "th", "dd", "blockquote"}, CONTAINERS | SKIPPED | {"form"})
            if tag == "hr" or token[4].endswith("/") and tag in LEAVES:
                continue
            _, path, skipped, doubtful, part = stack[-1]
            names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(token[4])}
            inside = "/article" in path or "/main" in path
            skipped = skipped or tag in SKIPPED or tag == "header" and not inside or is_hidden(token[4])
            named = tag not in {"html", "body", "main"} and any(SKIPPED_NAMES.search(name) for name in names.values())
            if named and all(PART_NAME.fullmatch(word) for name in names.values() for word in re.split(r"[\s_-]+", name)):
                part = True
            elif tag == "form" or named and tag != "article" and tag not in LEAVES:
                around.append(doubtful)
                doubtful = len(around) - 1
            if tag in LEAVES:
                stack.append((tag, path, skipped, doubtful, part))
                continue
            name = re.sub(r"[\d/]+", "", (names.get("class") or names.get("id") or "").split(" ")[0])
            stack.append((tag, f"{path}/{tag}{'.' * bool(name)}{name}", skipped, doubtful, part))
    add(page[done:])
    close_block()
    return _without_parts(blocks, doubts, around)


def _without_parts(blocks: list[Block], doubts: list[tuple[int, bool]], around: list[int]) -> list[Block]:
    """The blocks outside menus and the like, and outside doubtful containers with at most half of what is left."""
    if any(block.prose for block, (_, part) in zip(blocks, doubts) if not part):
        blocks, doubts = [block for block, (_, part) in zip(blocks, doubts) if not part], [x for x in doubts if not x[1]]
    held = [0] * len(around)
    for block, (container, _) in zip(blocks, doubts):
        held[container] += block.prose
    for container in range(len(around) - 1, 0, -1):
        held[around[container]] += held[container]
    stays = [container == 0 or 2 * prose > held[0] for container, prose in enumerate(held)]
    return [block for block, (container, _) in zip(blocks, doubts) if stays[container]]


def main_container(blocks: list[Block]) -> tuple[str, int]:
    """The path of the smallest container with most of the running text and its heading, and how much text it holds.

    An article or main element with over half of the text stands for all its parts and needs no heading.
    """
    scores: dict[str, int] = {}
    for block in blocks:
        whole = re.match(r".*?/(?:article|main)(?:\.[^/]*)?(?=/|$)", block.path)
        if whole:
            scores[whole[0]] = scores.get(whole[0], 0) + block.prose
    total = sum(block.prose for block in blocks)
    path, score = max(scores.items(), key=lambda x: x[1], default=("", 0))
    if not total or 2 * score > total:
        return path, score

    # In the order of their paths, the parts of a container are neighbours. One with over half of the text has its middle.
    seen, middle = 0, []
    for parts, prose in sorted((block.path.split("/"), block.prose) for block in blocks):
        seen += prose
        if 2 * seen >= total:
            middle = parts
            break
    shared = [len(list(takewhile(lambda x: x[0] == x[1], zip(block.path.split("/"), middle)))) for block in blocks]
    held = [0] * (len(middle) + 1)
    for depth, block in zip(shared, blocks):
        held[depth] += block.prose
    held = list(accumulate(reversed(held)))[::-1]
    depth = max(d for d, prose in enumerate(held) if prose >= MOST * total)

    # The heading may stand beside the container: then the one around both is meant.
    while True:
        first = next(i for i, d in enumerate(shared) if d >= depth)
        title = next((i for i in range(first - 1, -1, -1) if blocks[i].heading), None)
        if title is None:
            break
        own = min((block.heading for d, block in zip(shared, blocks) if d >= depth and block.heading), default=7)
        level = blocks[title].heading
        if not (level <= own and not blocks[first].heading or level < own and blocks[title].prose):
            break
        depth = shared[title]
    return "/".join(middle[:depth]), held[depth]


def text_under(blocks: list[Block], path: str) -> str:
    return " ".join(block.text for block in blocks if block.path == path or block.path.startswith(f"{path}/"))


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars.

    Character references are decoded, white space within a block becomes one space, and blocks are joined
    by one space. Null and empty pages, and pages without text, have an empty text. Pages without url count
    as one host. Each row of `pages` gives one row, and its other columns are ignored.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            votes: dict[tuple[str, str], int] = {}
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                path, score = main_container(read_blocks(page.as_py() or ""))
                if score:
                    votes[host, path] = votes.get((host, path), 0) + 1
            yield pa.RecordBatch.from_pydict(
                {"host": pa.array([h for h, _ in votes], pa.string()), "path": pa.array([p for _, p in votes], pa.string()),
                 "votes": pa.array(list(votes.values()), pa.int64())})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "html"):
            texts = []
            for path, page in zip(batch.column("path").to_pylist(), batch.column("html")):
                blocks = read_blocks(page.as_py() or "")
                texts.append((path and text_under(blocks, path)) or text_under(blocks, main_container(blocks)[0]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    votes = hosted.select("host", "html").mapInArrow(vote, "host string, path string, votes long")
    paths = votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).groupBy("host").agg(
        F.max_by("path", F.struct("votes", "path")).alias("path"))
    # Written first, so that Spark knows its size and moves no pages if it is small.
    winners = f"{fresh_dir(pages.sparkSession, 'page_text')}/paths"
    paths.write.parquet(winners)
    paths = pages.sparkSession.read.parquet(winners)
    return hosted.join(paths, "host", "left").select("page_id", "url", "html", "path").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
