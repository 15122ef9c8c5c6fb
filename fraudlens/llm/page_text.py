"""Extract the main text of web pages.

A page is cut into flat blocks of text. Each block is described by its words
and link density, those of its neighbours, and where on the page it stands. A
decision tree, trained on a few labelled pages, tells main text from the rest.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fraudlens.llm.batches import add_columns
from fraudlens.llm.labelled_pages import LABELLED_PAGES

# Quotes hold a value together only right after an equals sign; elsewhere they are plain characters.
_INSIDE = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    # Elements whose content is never shown as text.
    r"|<(script|style|title|noscript|template|iframe|object|select|textarea|button)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"
    # These can also close themselves. An annotation repeats a formula in another notation.
    r"|<(svg|annotation-xml|annotation)\b" + _INSIDE + r">(?:(?<=/>)|.*?(?:</\2\s*+>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][\w:-]*+)(?P<attributes>" + _INSIDE + r")>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)", re.DOTALL | re.IGNORECASE)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr input meta link math".split())
_FORMULA = frozenset(
    "maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt "
    "mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none semantics".split())
_SECTIONS = frozenset("article aside body dialog div fieldset footer form header main menu nav ol section table ul".split())
_BESIDE = frozenset("nav footer aside dialog menu fieldset".split())
_ATTRIBUTE = re.compile(r"""(?<![^\s"'])([^\s"'=]++)\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"']++)""")
_MAIN = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*\b(?:main|article|post-body|entry-content)\b""", re.I)
# A name counts when it consists of these words and of words for any box: site-footer does, has-sidebar does not.
_PAGE_PARTS = frozenset("nav navigation navbar menu sidebar aside complementary".split())
_COMMENT = frozenset(["comment", "reply"])  # readers' comments are often marked as articles
_BESIDE_WORDS = _PAGE_PARTS | _COMMENT | frozenset(
    "comments replies footer ad ads banner cookie cookies consent notice popup modal related share sharing social newsletter subscribe signup "
    "breadcrumb breadcrumbs widget widgets toolbar login search copyright contentinfo".split())
_BESIDE_STEMS = ("advert", "promo", "sponsor")
_HEADER_WORDS = frozenset("header masthead".split())
_BOX_WORDS = frozenset(
    "site page post posts entry blog user top bottom left right main primary secondary global mobile desktop list item items box bar "
    "area wrap wrapper container section block inner outer body text title link links button buttons icon icons form panel group "
    "row col column slot unit div this google articles stories news".split())
# What shows that a form holds the page and is not one to fill in.
_IN_PAGE_FORMS = frozenset("main article nav aside h1 part".split())

ORDINARY, MAIN, BESIDE = 0, 1, 2


class Block(NamedTuple):
    text: str
    linked: int
    place: int


class _Section(NamedTuple):
    tag: str
    attributes: str
    around: int
    holds: set[str]


def page_blocks(page: str | None) -> list[Block]:
    """The page's text between block-level tags, in order, white space made single:
    each with its number of linked words and its place (inside the main
    part, inside something beside it, or neither). What holds the main part is not
    beside it, whatever its name. Broken markup is read as far as it goes: what is
    never closed reaches to the end of what holds it."""
    page = page or ""
    blocks, pieces, linked, links, at = [], [], 0, 0, 0
    sections = [_Section("", "", 0, set())]
    open_ = [0]

    def close_block() -> None:
        nonlocal pieces, linked
        if text := " ".join("".join(pieces).split()):
            blocks.append(Block(text, linked, open_[-1]))
        pieces, linked = [], 0

    for markup in _MARKUP.finditer(page):
        if at < markup.start():
            pieces.append(text := html.unescape(page[at:markup.start()]))
            linked += len(text.split()) if links else 0
        at = markup.end()
        tag = (markup["tag"] or "").lower()
        if tag == "a":
            links = 0 if markup["end"] else 1
        elif tag == "br" or tag in _FORMULA and not markup["end"]:
            pieces.append(" ")
        if not tag or tag in _INLINE or tag in _FORMULA:
            continue
        close_block()
        links = 0
        if tag not in _SECTIONS:
            if tag == "h1":
                sections[open_[-1]].holds.add(tag)
            continue
        if markup["end"]:
            depth = next((i for i in range(len(open_) - 1, 0, -1) if sections[open_[i]].tag == tag), None)
            if depth:
                del open_[depth:]
        else:
            sections.append(_Section(tag, markup["attributes"] or "", open_[-1], set()))
            open_.append(len(sections) - 1)
    if at < len(page):
        pieces.append(html.unescape(page[at:]))
    close_block()
    for section in reversed(sections[1:]):
        around = sections[section.around].holds
        around |= section.holds
        around.add("comment" if section.tag == "article" and _names(section.attributes) & _COMMENT else section.tag)
        if _names(section.attributes) & _PAGE_PARTS:
            around.add("part")
    places = _places(sections, frozenset(["main"]))
    if all(places[b.place] == BESIDE or 2 * b.linked >= len(b.text.split()) for b in blocks):
        # Nothing but links is left: a name has set the whole page aside.
        places = _places(sections, frozenset(["main", "article"]))
    return [b._replace(place=places[b.place]) for b in blocks]


@lru_cache(4096)
def _names(attributes: str) -> frozenset[str]:
    """The telling words of the class names, id and role."""
    found = set()
    for key, value in _ATTRIBUTE.findall(attributes):
        if key.lower() not in ("class", "id", "role"):
            continue
        for name in value.strip("\"'").lower().split():
            words = re.findall(r"[^\W\d_]{2,}", name.removesuffix("-content"))
            telling = {w for w in words if w not in _BOX_WORDS}
            # A search-page is a page.
            if words[-1:] != ["page"] and all(w in _BESIDE_WORDS or w in _HEADER_WORDS or w.startswith(_BESIDE_STEMS) for w in telling):
                found |= telling
    return frozenset(found)


def _places(sections: list[_Section], lifting: frozenset[str]) -> list[int]:
    """The place of each section. One that holds a tag of ``lifting`` is not set aside for its name."""
    places = [ORDINARY]
    for section in sections[1:]:
        places.append(_place(section, places[section.around], lifting))
    return places


def _place(section: _Section, around: int, lifting: frozenset[str]) -> int:
    tag, attributes, _, holds = section
    if tag == "main":
        return MAIN
    names = _names(attributes)
    if around == BESIDE or tag == "article" and names & _COMMENT:
        return BESIDE
    if tag == "article":
        return MAIN
    if tag != "body" and "main" not in holds:
        if tag in _BESIDE or tag == "form" and not holds & _IN_PAGE_FORMS:
            return BESIDE
        if names - _HEADER_WORDS and not holds & lifting:
            return BESIDE
        if around == ORDINARY and (tag == "header" or names & _HEADER_WORDS) and not holds & lifting:
            return BESIDE  # inside an article a header holds its heading
    return MAIN if around == MAIN or _MAIN.search(attributes) else ORDINARY


def block_features(blocks: list[Block]) -> np.ndarray:
    """Per block: words and link density of the one before, itself and the one after (-1 where there is none),
    whether it stands beside the main part or inside it, and whether the page marks a main part."""
    words = np.array([len(b.text.split()) for b in blocks], float)
    density = np.array([b.linked for b in blocks]) / np.maximum(words, 1)
    place = np.array([b.place for b in blocks])
    own = np.column_stack([words, density])
    edge = np.full((1, 2), -1.0)
    return np.hstack([
        np.vstack([edge, own[:-1]]), own, np.vstack([own[1:], edge]),
        np.column_stack([place == BESIDE, place == MAIN, np.full(len(blocks), (place == MAIN).any())])])


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 6) -> tuple | float:
    """A decision tree of nested (feature, limit, at most, above) and shares of main text;
    each split leaves the least Gini impurity."""
    if depth == 0 or y.min() == y.max():
        return float(y.mean())
    best = None
    for feature in range(x.shape[1]):
        values = np.unique(x[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = x[:, feature] <= limit
            impurity = sum(part.size * part.mean() * (1 - part.mean()) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, feature, float(limit), low)
    if best is None:
        return float(y.mean())
    _, feature, limit, low = best
    return feature, limit, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def is_main(tree: tuple | float, row: np.ndarray) -> bool:
    while isinstance(tree, tuple):
        feature, limit, low, high = tree
        tree = low if row[feature] <= limit else high
    return tree >= 0.5


def train_tree(pages: list[tuple[str, list[int]]] = LABELLED_PAGES) -> tuple | float:
    """Each page also counts with nothing before its main blocks, with nothing after them, and with neither,
    so that the tree does not take the ends of a page for the ends of its main part."""
    x, y = [], []
    for page, main in pages:
        blocks = page_blocks(page)
        is_main = np.isin(np.arange(len(blocks)), main).astype(float)
        start, end = (main[0], main[-1] + 1) if main else (0, len(blocks))
        for part in {(0, len(blocks)), (0, end), (start, len(blocks)), (start, end)}:
            x.append(block_features(blocks[slice(*part)]))
            y.append(is_main[slice(*part)])
    return grow_tree(np.vstack(x), np.concatenate(y))


def main_text(page: str | None, tree: tuple | float) -> str:
    if not (blocks := page_blocks(page)):
        return ""
    return "\n\n".join(b.text for b, row in zip(blocks, block_features(blocks), strict=True) if is_main(tree, row))


def extract_main_text(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of ``html``: its blocks in page order with an
    empty line between, character references decoded. A null or empty page, or
    one without main text, gives an empty text. A column named text is replaced."""
    tree = train_tree()
    return add_columns(
        pages, [F.col("html")], lambda texts: [[main_text(t, tree) for t in texts]], [T.StructField("text", T.StringType())], keep)
