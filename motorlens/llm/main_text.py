"""Main text of web pages by two-pass block rules.

A page is cut into blocks at block-level tags.  The first pass decides
the clear cases from markup regions, link density and length, and from
stop-word density where the length says little.  The second pass gives every
undecided block, mostly short ones, the label of its nearest decided
neighbours.

A form or a class name such as "widget" marks furniture only as long as it
doesn't hold most of the page's text; then it is a wrapper of the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame

from motorlens.llm.batches import with_computed

# Function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "the of and to in a is it that for was on are with as be at by from this not or an which "
    "le la les de des du et un une en est que qui dans pour par sur au avec pas ne se "
    "der die das und den dem ein eine ist nicht mit von zu auf für im sich auch als bei "
    "el los las del y una con por para es no lo su al como más o".split()
)
# Elements whose content is never shown as text.
HIDDEN = "script|style|noscript|template|title|iframe|textarea|select|svg|object|canvas"
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
CONTENT = frozenset(("article", "main"))
FURNITURE = frozenset("nav footer aside menu dialog button".split())
# Words in a class, id or role attribute that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner "
    "cookie cookies consent gdpr notice notices alert popup modal overlay menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar aside footer masthead comment comments disqus "
    "reply replies respond share sharing social related recommended newsletter subscribe "
    "signup login search pagination pager toolbar widget copyright complementary "
    "contentinfo".split()
)
# Those of them that often hold more text than the article does.
LONG_FURNITURE = frozenset(
    "cookie cookies consent gdpr comment comments disqus reply replies respond related "
    "recommended".split()
)
# Words that stand beside those in the names of such elements.  Inside an article, where names often
# come from its headings, a name with any other word is none of furniture.
COMPANIONS = frozenset(
    "area bar block body bottom box btn button buttons card container content form header icon icons inner item items "
    "label left link links list media panel post posts right row section slot title top unit wrap wrapper".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# In a name like "has-sidebar" these say what a page is like, not what the element is.
STATES = frozenset("has no with without".split())

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{HIDDEN})\b[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?>[^>\"']+|\"[^\"]*\"|'[^']*')*+)/?>"
    r"|</?[a-z!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[a-z]+")


# Letters that say about as much as three of an alphabet.
WIDE = re.compile("[\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]")


@dataclass(frozen=True)
class BlockRules:
    """Thresholds of the first pass."""

    max_link_density: float = 0.5
    few_links: float = 0.25
    short_chars: int = 70
    long_chars: int = 140
    min_stop_density: float = 0.15


@dataclass
class Block:
    text: str
    link_density: float
    furniture: bool
    region: int  # number of the article or main element around it; 0 outside
    heading: bool = False
    marks: frozenset[str] = frozenset()  # forms and furniture names between it and its region
    outer_marks: frozenset[str] = frozenset()  # those around its region


def _furniture_names(attrs: str, in_article: bool) -> list[str]:
    """Class names, ids and roles that mark furniture."""
    found = []
    for quoted, single, bare in NAMES.findall(attrs):
        for name in (quoted or single or bare).lower().split():
            words = NAME_PART.findall(name)
            if in_article and not (FURNITURE_NAMES | COMPANIONS).issuperset(words):
                continue
            if not FURNITURE_NAMES.isdisjoint(words) and STATES.isdisjoint(words):
                found.append(name)
    return found


def _is_long_furniture(mark: str) -> bool:
    return not LONG_FURNITURE.isdisjoint(NAME_PART.findall(mark))


def blocks_of(markup: str) -> list[Block]:
    """Text blocks of a page in page order, with what the rules need to know."""
    found: list[Block] = []
    open_tags: list[tuple[str, bool, tuple]] = []  # tag, furniture, marks outside it
    open_names = Counter()
    parts: list[str] = []
    state = {"heading": False, "linked": 0, "furniture": 0, "regions": [], "last_region": 0, "links": 0,
             "forms": 0, "marks": (frozenset(), frozenset())}

    def end_block() -> None:
        raw = "".join(parts)
        parts.clear()
        text = " ".join(html.unescape(raw).split())
        if text:
            region = state["regions"][-1] if state["regions"] else 0
            found.append(Block(text, state["linked"] / len(raw), state["furniture"] > 0, region,
                               state["heading"], *state["marks"]))
        state["linked"] = 0

    def close_to(depth: int) -> None:
        while len(open_tags) > depth:
            tag, furniture, state["marks"] = open_tags.pop()
            open_names[tag] -= 1
            state["furniture"] -= furniture
            state["links"] -= tag == "a"
            if tag in CONTENT:
                state["regions"].pop()

    def take(text: str) -> None:
        if text:
            parts.append(text)
            if state["links"]:
                state["linked"] += len(text)

    at = 0
    for token in TOKEN.finditer(markup):
        take(markup[at:token.start()])
        at = token.end()
        if token["tag"] is None:
            continue
        tag = token["tag"].lower()
        if tag in BLOCKS:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if tag in BLOCKS:
            state["heading"] = tag in HEADINGS and not token["close"]
        if token["close"]:
            for depth in range(len(open_tags) - 1, -1, -1) if open_names[tag] else ():
                if open_tags[depth][0] == tag:
                    close_to(depth)
                    break
        elif tag not in VOID:
            if tag in BLOCKS and open_names["p"]:  # a block ends an open paragraph
                for depth in range(len(open_tags) - 1, -1, -1):
                    if open_tags[depth][0] == "p":
                        close_to(depth)
                        break
                    if open_tags[depth][0] in BLOCKS:
                        break
            furniture = tag in FURNITURE or (tag == "header" and not state["regions"])
            open_tags.append((tag, furniture, state["marks"]))
            open_names[tag] += 1
            inner, outer = state["marks"]
            if tag == "main":  # a page has one, whatever is around it
                state["marks"] = frozenset(), frozenset()
            elif tag == "article":
                state["marks"] = frozenset(), inner | outer
            elif tag == "form":
                state["forms"] += 1
                state["marks"] = inner | {f"<{state['forms']}>"}, outer
            elif token["attrs"] and tag not in ("html", "body") and tag not in HEADINGS:
                names = _furniture_names(token["attrs"], bool(state["regions"]))
                if names:
                    state["marks"] = inner.union(names), outer
            state["furniture"] += furniture
            state["links"] += tag == "a"
            if tag in CONTENT:
                state["last_region"] += 1
                state["regions"].append(state["last_region"])
    take(markup[at:])
    end_block()
    return found


def _size(text: str) -> int:
    return len(text) if text.isascii() else len(text) + 2 * len(WIDE.findall(text))


def first_pass(block: Block, rules: BlockRules) -> bool | None:
    """True for main text, False for furniture, None when the block alone can't tell."""
    if block.furniture:
        return False
    if block.link_density > rules.max_link_density:
        return None if block.region else False
    size = _size(block.text)
    if size < rules.short_chars:
        return None
    if size >= rules.long_chars and block.link_density <= rules.few_links:
        return True  # in any language
    words = block.text.lower().split()
    density = sum(word.strip(".,;:!?") in STOP_WORDS for word in words) / len(words)
    return True if density >= rules.min_stop_density else None


def settle_marks(blocks: list[Block], rules: BlockRules) -> None:
    """Make blocks furniture whose forms and furniture names aren't wrappers of the page.

    A mark is a wrapper when it holds most of the text.  Comments and the
    like can be longer than the article, so they count only on a page
    without other text.  An article inside marked elements starts afresh
    unless another one stands free or it is one of the comments.
    """
    def wrappers(text: list[Block]) -> set[str]:
        held = Counter()
        for block in text:
            for mark in block.marks | block.outer_marks:
                held[mark] += len(block.text)
        half = sum(len(block.text) for block in text) / 2
        return {mark for mark, size in held.items() if size > half}

    if not any(block.marks or block.outer_marks for block in blocks):
        return
    text = [block for block in blocks
            if not block.furniture and block.link_density <= rules.max_link_density]
    long_marks = {mark for block in text for mark in block.marks | block.outer_marks
                  if _is_long_furniture(mark)}
    other = [block for block in text if long_marks.isdisjoint(block.marks | block.outer_marks)]
    speaks = any(_size(block.text) >= rules.short_chars for block in other)
    lifted = wrappers(other if speaks else text)
    free = any(block.region and not (block.marks | block.outer_marks) - lifted
               and _size(block.text) >= rules.short_chars for block in text)
    for block in blocks:
        outer = block.outer_marks - lifted
        if block.marks - lifted or outer and (free or any(map(_is_long_furniture, outer))):
            block.furniture = True


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of their nearest decided neighbours.

    The edges of an article or main element count as decided neighbours
    that are main text, so furniture around an article never decides a
    block inside it, and text next to an article is furniture unless it
    speaks for itself.  A block between two different labels at equal
    distance is furniture, and so is a page without any decided block.
    Outside of articles a heading goes with the block that it stands above.
    """
    def nearest(order: range) -> list[tuple[int, bool]]:
        out, distance, label, region = {}, len(blocks), False, 0
        for i in order:
            if blocks[i].region != region:
                region = blocks[i].region
                distance, label = 0, region > 0
            distance += 1
            if labels[i] is not None and (not region or labels[i]):
                distance, label = 0, labels[i]
            out[i] = (distance, label)
        return [out[i] for i in range(len(blocks))]

    before, after = nearest(range(len(blocks))), nearest(range(len(blocks) - 1, -1, -1))
    result = []
    for own, (back, above), (ahead, below) in zip(labels, before, after):
        if own is not None:
            result.append(own)
        elif back == ahead:
            result.append(above and below)
        else:
            result.append(above if back < ahead else below)
    for i in range(len(blocks) - 2, -1, -1):
        if blocks[i].heading and labels[i] is None and not blocks[i].region and not blocks[i + 1].region:
            result[i] = result[i + 1]
    return result


def main_text(markup: str | None, rules: BlockRules = BlockRules()) -> str:
    """The page's main text, one line per block; empty for empty or missing markup."""
    if not markup:
        return ""
    blocks = blocks_of(markup)
    settle_marks(blocks, rules)
    labels = [first_pass(block, rules) for block in blocks]
    if True not in labels:  # then paragraphs of middle length are the text, in any language
        labels = [True if label is None and _size(block.text) >= rules.short_chars
                  and block.link_density <= rules.few_links else label
                  for block, label in zip(blocks, labels)]
    keep = second_pass(blocks, labels)
    return "\n".join(block.text for block, kept in zip(blocks, keep) if kept)


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of ``pages``.

    Reads page_id, url and html; other columns are ignored.  Missing or
    empty markup gives an empty text.  Repeated rows stay repeated.
    """
    def start():
        def extract(markups: list) -> tuple[list, list]:
            texts = [main_text(markup, rules) for markup in markups]
            return texts, [len(text) for text in texts]
        return extract

    return with_computed(pages, ["page_id", "url"], ["html"], "text string, n_chars long", start)
