"""The main text of web pages, by tag-path ratios.

Text that belongs together sits on one path of tags from the root: all
paragraphs of an article on one, all entries of a menu on another. For every
path, the length of its texts and their punctuation are added up. Content has
much of both in each text, menus and notices little of either. The ratios are
smoothed along the page and fused into one score with how much text the path
has in all, and paths over a threshold are content: so a notice that reads like
the article, but stands alone, is told from it on pages that name nothing. Headings, lists and tables that stand beside content paths belong to
it however short they are; elements that declare themselves to be navigation,
advertising, forms or comments do not, unless the article is inside them: layouts
name what stands beside the text (`sidebar-left`), and some pages are one form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.llm.batches import text_slices

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.DOTALL)
#: What can still follow the last ``>`` of a page: no tag ends there, however many begin. Its groups are those of TOKEN and stay empty.
REST = re.compile(r"<!--.*|<[!?][^>]*|(?!)()()()()()()", re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup; it is passed over.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
#: Elements that are never part of an article.
OUTSIDE = frozenset("head nav footer aside button select dialog menu noscript template svg canvas object audio video map".split())
#: Elements within a line of text: they make no path and no block of their own.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter output q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that give an article its structure.
STRUCTURE = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre table caption thead tbody tfoot tr th td figure figcaption hgroup header section".split())
#: What an element's start tag ends, if it is still open, and the element that keeps it open.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
#: Words in a class, an id or a role by which elements declare what they are: links and controls, what others wrote about the article, and the rest.
DECLARED = {
    kind: re.compile(rf"(?:^|[\s_-])(?:{words})(?:$|[\s_-])", re.IGNORECASE)
    for kind, words in {
        "comments": r"comments?|commentlist|repl(?:y|ies)|respond|disqus",
        "beside": r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|newsletter|subscri\w*|signup|login|paywall|sidebar|widget\w*|footer|masthead|contentinfo|complementary|dialog",
        "links": r"nav\w*|menu\w*|breadcrumbs?|toolbar|pagination|pager|related|recommend\w*|trending|shar(?:e|ing)|social|search",
    }.items()
}
#: Names that tell what an element has or lacks, not what it is.
STATE = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed))(?!\S)", re.IGNORECASE)
#: Elements whose id is a link target named after their own words.
TARGETS = INLINE | frozenset("h1 h2 h3 h4 h5 h6 dt".split())
#: Elements nested deeper than this don't open another level, as in browsers.
DEPTH = 512
WORD = re.compile(r"\w")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟]")
#: A path is content when its score reaches this share of the page's best.
THRESHOLD = 0.2


def _attributes(source: str) -> dict[str, str]:
    """Values by name in lower case; of repeated names the first counts."""
    return {name.lower(): "".join(values) for name, *values in reversed(ATTRIBUTE.findall(source))}


def _dropped(tag: str, attributes: dict[str, str], path: tuple[str, ...]) -> bool:
    """Whether an element is out of sight or never part of an article, whatever it holds."""
    if tag in OUTSIDE:
        return True
    if tag == "header" and not {"article", "main"} & {name.partition(".")[0] for name in path}:
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    if tag in INLINE and attributes.get("aria-hidden", "").lower() == "true":
        return True
    return "hidden" in attributes or bool(re.search(r"display\s*:\s*none", attributes.get("style", ""), re.IGNORECASE))


@lru_cache(4096)
def _kind(names: str) -> str | None:
    names = STATE.sub(" ", names)
    return next((kind for kind, words in DECLARED.items() if words.search(names)), None)


def _declared(tag: str, attributes: dict[str, str]) -> str | None:
    """What an element says it is, as a kind of ``DECLARED``; None if it can be an article."""
    if tag in ("html", "body"):
        return None
    names = [attributes.get(name, "") for name in ("class", "role", *(() if tag in TARGETS else ("id",)))]
    kind = _kind(" ".join(names)) if any(names) else None
    return kind or ("beside" if tag == "form" or attributes.get("aria-hidden", "").lower() == "true" else None)


def _weight(text: str, linked: int) -> int:
    return max(0, len(text) - 2 * linked) * (1 + len(PUNCTUATION.findall(text)))


def _without_declared(blocks: list[tuple[tuple[str, ...], str, int]], holders: list[tuple[int, ...]], kinds: list[str]) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks outside declared elements, where those that hold the article do not count as declared.

    ``kinds`` has "article", "main" or a kind of ``DECLARED`` for each element that matters, and ``holders`` the
    elements around each block. An element holds the article if most of the text in the page's article element (or in
    its main element, or in the whole page, if there is none) is inside it and little of that text stands free of
    declared elements. Where the text of links and controls reads like the article's and no block is a link, it is
    a part of the article with such a name.
    """
    weights = [_weight(text, linked) for _, text, linked in blocks]
    inside: dict[int, set[int]] = {}
    for block, elements in enumerate(holders):
        for element in elements:
            inside.setdefault(element, set()).add(block)
    total = lambda some: sum(weights[i] for i in some)
    of = lambda *wanted: [some for element, some in inside.items() if kinds[element] in wanted]
    left = set(range(len(blocks)))
    for some in of("comments"):
        if 2 * total(some) <= sum(weights) or not any(inner <= some for inner in of("article", "main")):
            left -= some
    article = max((some & left for some in of("main")), key=total, default=left)
    if not total(article):
        article = left
    largest = max((some & left for some in of("article")), key=total, default=set())
    free = lambda some: total(some.difference(*of("beside", "links")))
    if largest and total(largest) >= THRESHOLD * free(article):
        article = largest
    whole, alone, usual = total(article), free(article), total(article) / max(1, len(article))
    gone: set[int] = set()
    for element, some in inside.items():
        held = total(some & article)
        if kinds[element] in ("beside", "links") and (2 * held <= whole or alone > THRESHOLD * held):
            reads = kinds[element] == "links" and total(some) >= THRESHOLD * usual * len(some) and not any(2 * blocks[i][2] > len(blocks[i][1]) for i in some)
            if not reads:
                gone |= some
    return [block for i, block in enumerate(blocks) if i in left and i not in gone]


def blocks_of(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The texts of a page in order, without elements that are never content: tag path, text, and how much of it is links.

    Words of a declared element within a line stay if other words stand in the same block.
    """
    blocks: list[tuple[tuple[str, ...], str, int]] = []
    holders: list[tuple[int, ...]] = []
    kinds: list[str] = []
    stack: list[tuple[str, tuple[str, ...], bool, tuple[int, ...], bool]] = []  # name, path, whether it is passed over, elements that matter around it, whether it is declared within a line
    text: list[str] = []
    linked = at = links = 0
    declared = plain = False  # whether the block has words within a declared element of the line, and outside

    def close_block() -> None:
        nonlocal linked, declared, plain
        joined = " ".join(unescape("".join(text)).split())
        if joined and (plain or not declared) and not (stack and stack[-1][2]):
            blocks.append((stack[-1][1] if stack else (), joined, linked))
            holders.append(stack[-1][3] if stack else ())
        text.clear()
        linked, declared, plain = 0, False, False

    last = html.rfind(">")
    while at < len(html):
        found = (TOKEN if at <= last else REST).search(html, at)
        piece = html[at : found.start() if found else len(html)]
        text.append(piece)
        linked += len(piece) if links else 0
        if stack and stack[-1][4]:
            declared = declared or bool(piece.strip())
        else:
            plain = plain or bool(WORD.search(unescape(piece)))
        if not found:
            break
        at = found.end()
        tag, closes = (found[2] or found[5] or "").lower(), found[1] or found[4]
        if not tag:
            continue
        if tag == "a":
            links = not closes
        if tag in RAW and not closes:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag == "br":
            text.append(" ")
        path = stack[-1][1] if stack else ()
        source = found[3] or found[6]
        attributes = _attributes(source) if source and not closes else {}
        if tag in VOID or tag in INLINE:
            if closes and stack and stack[-1][0] == tag:
                if stack[-1][2]:
                    close_block()
                stack.pop()
            if closes or tag in VOID:
                continue
            if not _dropped(tag, attributes, path):
                over, around, within_line = stack[-1][2:] if stack else (False, (), False)
                declares = _declared(tag, attributes) is not None
                if (declares or stack and stack[-1][0] == tag) and len(stack) < DEPTH:
                    stack.append((tag, path, over, around, within_line or declares))
                continue
        close_block()
        if closes:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if depth is not None:
                del stack[depth:]
            continue
        if tag not in INLINE:
            ended, within = ENDS.get(tag, ({"p"}, set()))
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in within:
                    break
                if stack[i][0] in ended:
                    del stack[i:]
                    break
            path = stack[-1][1] if stack else ()
        if len(stack) >= DEPTH:
            continue
        label = tag if tag in STRUCTURE or "class" not in attributes else f"{tag}.{attributes['class']}"
        over, around, within_line = stack[-1][2:] if stack else (False, (), False)
        kind = _declared(tag, attributes)
        if tag in ("article", "main"):  # one that is declared stays, but is not what the page is about
            kind = None if kind else tag
        if kind:
            around = (*around, len(kinds))
            kinds.append(kind)
        stack.append((tag, (*path, label), over or _dropped(tag, attributes, path), around, within_line))
    close_block()
    return _without_declared(blocks, holders, kinds) if kinds else blocks


def _whole(path: tuple[str, ...]) -> tuple[str, ...]:
    """What a path's text is part of: the innermost article or main element around it, or else the path alone."""
    depth = max((i for i, name in enumerate(path, 1) if name.partition(".")[0] in ("article", "main")), default=len(path))
    return path[:depth]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by an empty line; "" if there is none."""
    blocks = blocks_of(html or "")
    if not blocks:
        return ""
    paths = {path: i for i, path in enumerate(dict.fromkeys(path for path, _, _ in blocks))}
    of = np.array([paths[path] for path, _, _ in blocks])
    count = np.bincount(of)
    length = np.bincount(of, [max(0, len(text) - 2 * linked) for _, text, linked in blocks])
    own = length / count
    marks = np.bincount(of, [len(PUNCTUATION.findall(text)) for _, text, _ in blocks]) / count
    ratios = own * (1 + marks)
    along = np.pad(ratios[of], 1, mode="edge")
    smooth = np.bincount(of, (along[:-2] + 2 * along[1:-1] + along[2:]) / 4) / count
    wholes = {whole: i for i, whole in enumerate(dict.fromkeys(map(_whole, paths)))}
    part_of = np.array([wholes[_whole(path)] for path in paths])
    score = np.sqrt(ratios * smooth) * np.sqrt(np.bincount(part_of, length)[part_of])
    content = {path for path, i in paths.items() if score[i] >= THRESHOLD * score.max() and own[i] > 0}

    def container(path: tuple[str, ...]) -> tuple[str, ...]:
        while path and path[-1] in STRUCTURE:
            path = path[:-1]
        return path

    regions = {container(path) for path in content}
    return "\n\n".join(text for path, text, linked in blocks if path in content or container(path) in regions and path != container(path) and 2 * linked <= len(text))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", keep: tuple[str, ...] = ()) -> DataFrame:
    """Each page's ``id_col``, the columns in ``keep``, and ``text``: its article as ``main_text`` finds it.

    White space within a block is one space, and character references are
    decoded. A null or empty page has an empty text. Repeated rows give
    repeated results; other columns are not read.
    """
    rows = pages.select(id_col, *keep, F.col(html_col).cast("string").alias("__html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches, "__html"):
            own = part.select([id_col, *keep])
            yield pa.RecordBatch.from_arrays([*own.columns, pa.array([main_text(t) for t in texts], pa.string())], [*own.schema.names, "text"])

    schema = rows.drop("__html").schema.add("text", "string")
    return rows.mapInArrow(extract, schema)
