"""The main text of web pages.

A page is cut into blocks at block-level tags, and the blocks are classified in
two passes.

Parts that never belong to an article (menus, headers, footers, sidebars,
notices, adverts, forms, reader comments) are left out beforehand.

First pass: blocks that mostly consist of links are unwanted, but for sentences
within an ``article`` or ``main`` element, which are left to the second pass.  For all others
the evidence is added up.  Long blocks with many stop words read like prose,
which speaks for them; very long ones with hardly any are lists or tables of
labels, which speaks against them; a place inside an ``article`` or ``main``
element speaks for a block.  Without any prose on the page its language may be
one whose stop words are not listed, so a lack of them says nothing about
blocks that hold sentences.

Second pass: blocks with no evidence, or as much for as against them, look at
the nearest decided blocks on both sides.  Long ones are unwanted only between
unwanted blocks.  Short ones take the label of the nearest; headings look at
what follows them first.  On a page where the first pass wants nothing they are
all wanted.

Each page is handled on its own, in one scan of its markup; nothing is
shuffled.  Defined cases: a null or empty page, and one without wanted blocks,
has an empty text; markup that is cut off or wrongly nested is read as far as
it goes; repeated rows are handled one by one.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be by for from has he in is it not of on or that the this to was were will with
    aber als am auch auf aus bei das dem den der des die ein eine für hat im ist mit nicht sich sie sind und von war zu
    au aux avec ce ces dans de des du elle en est et il la le les mais ne ou par pas plus pour que qui sur un une
    al como con del el ella en es esta las lo los más no o para pero por que se sin son su un una y
""".split())

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"\w[.!?\u2026\u3002\u0964\u061f](?:\s|$)")
# From how many words on the stop words of a block speak for it, and against it.
LONG, VERY_LONG = 12, 30

# Their content is not markup.
RAW = {name: re.compile(rf"</{name}\s*>", re.I) for name in "script style title textarea iframe".split()}
PAGE_BEGINS = re.compile(r"</head\b|<body\b", re.I)
# Left out without parting the text around them.
HIDDEN = frozenset("button noscript object select svg template".split())
UNWANTED = HIDDEN | frozenset("nav header footer aside form menu dialog".split())
MAIN = frozenset("article main".split())
INLINE = frozenset("""
    a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q ruby rp rt s samp small span
    strike strong sub sup time tt u var wbr
""".split())
OUTER = frozenset("html head body".split())
# Start tags that end an open paragraph.
BLOCK = frozenset("""
    address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3
    h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul
""".split())
# End tags within these do not reach elements outside.
SCOPE = frozenset("button caption object table td template th".split())
LISTS, TERMS, TABLE = SCOPE | set("ul ol menu dir".split()), SCOPE | {"dl"}, frozenset(["table"])
PARTS, NO_LIMIT = BLOCK | SCOPE, frozenset()
LIMITS = (SCOPE, LISTS, TERMS, TABLE, PARTS)
CELLS, GROUPS = frozenset("td th".split()), frozenset("tbody thead tfoot".split())
# Elements that a start tag ends, and those that it does not look beyond.  Their own end tags may be missing.
SIBLINGS = {"li": (frozenset(["li"]), LISTS), **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), TERMS)),
            **dict.fromkeys(CELLS, (CELLS, TABLE)), "tr": (frozenset(["tr"]), TABLE), **dict.fromkeys(GROUPS, (GROUPS, TABLE))}
OPTIONAL_END = frozenset(["p", *SIBLINGS])
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Whole names in class, id or role attributes that mark unwanted parts; compound
# names count only if each of their words fits, as in "cookie-banner".
UNWANTED_NAMES = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|mobile|post|entry|article|user|reader|google|cookie|"
    r"email|social|share|sharing|related|nav|footer|sidebar|ad|widget)[_-]?)*"
    r"(?:ads?|adsbygoogle|advert|adverts|advertisement|advertising|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|"
    r"disqus|footer|gdpr|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|overlay|pagination|pager|popup|promo|promos|"
    r"promotion|related|replies|share|sharing|sidebar|social|sponsor|sponsored|sponsors|subscribe|subscription|toolbar|widget)"
    r"(?:[_-]?(?:area|articles?|bar|box|block|buttons?|container|content|form|icons?|inner|items?|links?|list|"
    r"media|menu|notice|policy|popup|posts?|section|"
    r"signup|slot|stories|thread|title|top|unit|widget|wrap|wrapper|\d+))*", re.I)
HEADER_NAMES = re.compile(r"(?:(?:site|page|main|global|top)[_-]?)?header", re.I)

# A quote opens a value only directly behind the equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)>""", re.S)
PLAIN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    text: str
    linked: int  # characters inside links
    heading: bool
    inside: bool  # within an article or main element


@dataclass(slots=True)
class Tag:
    start: int  # place in the page
    stop: int  # where the text after it begins
    name: str  # empty for comments and declarations
    closing: bool
    attributes: str
    end: int = 0  # of a start tag: the number of the tag at which its element ends


def find_tags(page: str) -> Callable[[int], re.Match | None]:
    """A search for the next tag from a place on.

    A tag whose end is not found is cut off, or has a stray quote that swallows
    it.  From there on values are not told apart, so that no later search reads
    the rest of the page once more."""
    tag, last = TAG, page.rfind(">")

    def search(at: int) -> re.Match | None:
        nonlocal tag
        while 0 <= (at := page.find("<", at)) and (at < last or page.startswith("<!--", at)):
            found = tag.match(page, at) or (TAG.match(page, at) if page[at + 1] in "!?" else None)
            if found:
                return found
            if tag is TAG and (page[at + 1].isalpha() or page[at + 1] == "/" and page[at + 2].isalpha()):
                tag = PLAIN_TAG
            else:
                at += 1
        return None

    return search


def read_tags(page: str) -> list[Tag]:
    """The tags of a page in order; scripts and the like count as one tag."""
    tags: list[Tag] = []
    at, endless, search = 0, set(), find_tags(page)
    while found := search(at):
        at, name = found.end(), (found[2] or "").lower()
        if name in RAW and not found[1]:
            end = None if name in endless else RAW[name].search(page, at)
            if end:
                at = end.end()
            else:
                endless.add(name)
                # Without an end tag code reaches up to the body, a text up to the next tag.
                end = PAGE_BEGINS.search(page, at) if name in ("script", "style") else search(at)
                at = end.start() if end else len(page)
            name = ""
        tags.append(Tag(found.start(), at, name, bool(found[1]), found[3] or ""))
    return tags


def find_ends(tags: list[Tag]) -> None:
    """Sets where each element ends: at its end tag, or where HTML implies it.

    An element that should have an end tag and has none ends at the next block,
    unless the page itself is cut off within it.
    """
    opened: list[int] = []
    # Places in ``opened`` of each name and of each set of limits.
    places: defaultdict[str | frozenset[str], list[int]] = defaultdict(list)
    bounded: list[int] = []
    whole = any(t.closing and t.name in OUTER and t.name != "head" for t in tags)

    def end(names: frozenset[str], limits: frozenset[str], i: int) -> None:
        at = max((places[n][-1] for n in names if places[n]), default=-1)
        if at < 0 or (places[limits] and places[limits][-1] > at):
            return
        for k in opened[at:]:
            tags[k].end = i
            for key in (tags[k].name, *(x for x in LIMITS if tags[k].name in x)):
                places[key].pop()
        # An end tag belongs to the outermost of the ended elements; the others have none.
        bounded.extend(k for k in opened[at + tags[i].closing:] if tags[k].name not in OPTIONAL_END)
        del opened[at:]

    for i, tag in enumerate(tags):
        name = tag.name
        tag.end = i
        if not name or name in OUTER:
            continue
        if tag.closing:
            limits = SIBLINGS[name][1] if name in SIBLINGS else PARTS if name in INLINE else SCOPE
            end(frozenset([name]), NO_LIMIT if name == "table" else limits, i)
            continue
        if name in BLOCK:
            end(frozenset(["p"]), SCOPE, i)
        if name in SIBLINGS:
            end(*SIBLINGS[name], i)
        elif name in ("a", "button"):
            end(frozenset([name]), SCOPE, i)
        if name not in VOID and not (name == "svg" and tag.attributes.endswith("/")):
            for key in (name, *(x for x in LIMITS if name in x)):
                places[key].append(len(opened))
            opened.append(i)
    for k in opened:
        tags[k].end = len(tags)
    bounded += [k for k in opened if whole or tags[k].name in OPTIONAL_END]
    following = len(tags)
    blocks_after = [0] * len(tags)
    for i in range(len(tags) - 1, -1, -1):
        blocks_after[i] = following
        if tags[i].name in BLOCK or tags[i].name in OUTER:
            following = i
    for k in bounded:
        if tags[k].name not in MAIN:
            tags[k].end = min(tags[k].end, blocks_after[k])


def is_unwanted(tag: Tag, inside: bool) -> bool:
    """Whether a start tag opens a part that does not belong to an article."""
    if tag.name in UNWANTED and tag.name != "header":
        return True
    names = " ".join(x for m in NAMES.findall(tag.attributes) for x in m).split() if tag.attributes else []
    names = [n for n in names if len(n) <= 100]  # longer ones are no words
    # An article's own header belongs to it.
    return any(UNWANTED_NAMES.fullmatch(n) for n in names) or (
        not inside and (tag.name == "header" or any(HEADER_NAMES.fullmatch(n) for n in names)))


def unwanted_parts(tags: list[Tag]) -> dict[int, int]:
    """First and last tag of each unwanted part.

    The page's own ``main`` and ``article`` element, and what holds them, are
    never unwanted.  An article in an unwanted part is the page's own if there
    is none elsewhere and it makes up most of the ``main`` element, if any.
    """
    parts: dict[int, int] = {}
    free: dict[str, int] = {}
    held: dict[str, int] = {}
    article = skipped = -1

    def size(i: int) -> int:
        return (tags[tags[i].end].start if tags[i].end < len(tags) else tags[-1].stop) - tags[i].stop

    for i, tag in enumerate(tags):
        if tag.end <= i:
            continue
        if is_unwanted(tag, i < article):
            parts[i] = tag.end
            skipped = max(skipped, tag.end)
        if tag.name in MAIN:
            article = max(article, tag.end)
            found = held if i < skipped else free
            if tag.name not in found or size(i) > size(found[tag.name]):
                found[tag.name] = i
    own = [held["main"]] if "main" in held and "main" not in free else []
    whole = free.get("main", held.get("main"))
    if "article" in held and "article" not in free and (whole is None or 2 * size(held["article"]) > size(whole)):
        own.append(held["article"])
    return {i: end for i, end in parts.items() if not any(i <= k and tags[k].end <= end for k in own)}


def blocks(page: str) -> Iterator[Block]:
    """The blocks of a page outside of unwanted parts, in page order."""
    tags = read_tags(page)
    find_ends(tags)
    left_out = unwanted_parts(tags)
    parts: list[str] = []
    linked = links = at = 0
    heading = False
    # The numbers of the tags that end the unwanted part and the article being read.
    skipped = article = -1

    def finish(i: int) -> Block | None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        block = Block(text, linked, heading, i <= article) if text else None
        linked = 0
        return block

    for i, tag in enumerate(tags):
        if i > skipped and tag.start > at:
            parts.append(page[at:tag.start])
            linked += (tag.start - at) * (links > 0)
        at = tag.stop
        if i < skipped or not tag.name:
            continue
        if tag.name == "a":
            links = 0 if tag.closing else 1
        unwanted = i in left_out
        if unwanted:
            skipped = left_out[i]
        if tag.name in HIDDEN or (tag.name in INLINE and not unwanted):
            continue
        if block := finish(i):
            yield block
        links = links if tag.name in INLINE else 0
        if tag.name in MAIN and not unwanted:
            article = max(article, tag.end)
        heading = not tag.closing and len(tag.name) == 2 and tag.name[0] == "h" and tag.name[1] in "123456"
    if len(tags) > skipped and at < len(page):
        parts.append(page[at:])
        linked += (len(page) - at) * (links > 0)
    if block := finish(len(tags)):
        yield block


def prose(block: Block) -> int:
    """1 for a block that reads like prose, -1 for one that reads like a list
    of labels, 0 for one that is too short or in between."""
    words = WORD.findall(block.text.lower())
    stops = sum(w in STOP_WORDS for w in words)
    if block.heading or len(words) < LONG:
        return 0
    if 100 * stops >= 20 * len(words):
        return 1
    return -1 if len(words) >= VERY_LONG and 100 * stops < 5 * len(words) else 0


def first_labels(found: list[Block]) -> list[bool | None]:
    """Wanted, unwanted, or None for blocks that the second pass decides."""
    linked = [2 * b.linked > len(b.text) for b in found]
    density = [0 if links else prose(b) for b, links in zip(found, linked)]
    known = 1 in density
    labels: list[bool | None] = []
    for block, links, reads in zip(found, linked, density):
        if reads < 0 and not known and SENTENCE.search(block.text):
            reads = 0
        evidence = reads + block.inside
        if links:
            # Within an article a linked sentence is text; a linked label is not.
            labels.append(None if block.inside and SENTENCE.search(block.text) else False)
        else:
            labels.append(evidence > 0 if evidence else None)
    return labels


def classify(found: list[Block]) -> list[bool]:
    """Whether each block belongs to the main text."""
    first = first_labels(found)
    if True not in first:
        return [label is None and bool(WORD.search(b.text)) for b, label in zip(found, first)]
    before, after = [], []
    for order, seen in ((range(len(found)), before), (range(len(found) - 1, -1, -1), after)):
        last: tuple[int, bool] | None = None
        for i in order:
            seen.append(last)
            if first[i] is not None:
                last = (i, bool(first[i]))
    after.reverse()
    final = []
    for i, (block, label) in enumerate(zip(found, first)):
        if label is None:
            near = [x for x in (after[i], before[i]) if x]
            if block.heading and after[i]:
                near = [after[i]]
            if not block.heading and len(WORD.findall(block.text)) >= LONG:
                label = len(near) < 2 or near[0][1] or near[1][1]
            else:
                # At equal distance an unwanted neighbour decides.
                label = min(near, key=lambda x: (abs(x[0] - i), x[1]))[1]
        final.append(label)
    return final


def extract(page: str | None) -> str:
    """Main text of one page: its wanted blocks, joined by blanks."""
    found = list(blocks(page or ""))
    return " ".join(b.text for b, wanted in zip(found, classify(found)) if wanted)


def main_text(page: Column) -> Column:
    """The main text of a column of HTML pages."""
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pd.Series([extract(p) for p in pages], dtype=object)

    texts.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(texts, "string")(page)
