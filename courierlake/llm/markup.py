"""Visible text blocks of a web page, with what the markup says about them."""

from __future__ import annotations

import re
from html import unescape

MAIN, OTHER, APART = "main", "other", "apart"

# One comment, one script-like element with its content, or one tag.
_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_BLANK = re.compile(r"\s+")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
_NO_DISPLAY = re.compile(r"display\s*:\s*none", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements inside a line of text; all others end the block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
APART_TAGS = set("head nav aside footer form menu dialog button select option".split())
# Words in the class, id or role of parts that are not the article's text.
APART_NAMES = set(
    "ad ads adv advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related replies reply share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget alert header complementary contentinfo search form".split()
)
MAIN_NAMES = {"main", "articlebody"}
NAMING = ("class", "id", "role", "aria-label", "itemprop")
# In an article these words also name parts of its text.
ARTICLE_NAMES = APART_NAMES - set("alert banner form header masthead notice search".split())
# What may stand beside such a word in the name of a part, as in "share-buttons".
PART_WORDS = set(
    "area article articles banner bar block body bottom box buttons container icons inline item items left links list notice "
    "page posts reader right section signup site slot story top unit user wrap wrapper".split()
)
# An element of these names is no article of its own page, though tagged as one.
OTHER_ARTICLES = set("card comment comments promo recommended related reply teaser".split())
KEPT_TAGS = set("header h1 h2 h3 h4 h5 h6".split())


def _words(name: str) -> set[str]:
    return {w.lower() for w in _WORD.findall(name)}


def _is_part(name: str, known: set[str]) -> bool:
    """True if the whole of one class or id names a ``known`` part."""
    words = _words(name)
    return bool(words & known) and words <= known | PART_WORDS


def _role(tag: str, attributes: str, inside_main: bool) -> str | None:
    """What an element makes of the text in it; None: nothing new."""
    if tag in APART_TAGS or tag == "header" and not inside_main:
        return APART
    given = {k.lower(): v.strip("\"'") for k, v in reversed(_ATTRIBUTE.findall(attributes))} if attributes else {}
    if "hidden" in given or given.get("aria-hidden", "").lower() == "true" or _NO_DISPLAY.search(given.get("style", "")):
        return APART
    names = [given[k] for k in NAMING if k in given]
    single = [*given.get("class", "").split(), *[given[k] for k in NAMING[1:] if k in given]]
    if tag == "article":
        if any(_is_part(n, OTHER_ARTICLES) for n in single):
            return APART
    elif inside_main:
        if tag not in KEPT_TAGS and any(_is_part(n, ARTICLE_NAMES) for n in single):
            return APART
        if tag not in KEPT_TAGS and any(_words(n) & ARTICLE_NAMES for n in single):
            return OTHER  # "social-history" or "acme-social"?
    elif tag not in ("body", "html", "main") and any(_words(n) & APART_NAMES for n in names):
        return APART
    if tag in ("article", "main") or any(n.lower() in MAIN_NAMES for n in names):
        return MAIN
    return None


def blocks(html: str | None) -> list[tuple[str, str]]:
    """(role, text) of every text block in page order. The role is MAIN in the
    article, APART in menus, adverts, forms and the like, OTHER where the
    markup leaves it open, in the article or outside. References are decoded after the tags are found,
    and white space becomes one blank. Scripts, styles and comments have no
    text; unclosed elements end with the page."""
    out: list[tuple[str, str]] = []
    open_tags: list[tuple[str, int]] = []  # elements that change the role
    depth: list[str] = []
    pending: list[str] = []
    role, at = OTHER, 0

    def end_block() -> None:
        text = _BLANK.sub(" ", unescape("".join(pending))).strip()
        pending.clear()
        if text:
            out.append((role, text))

    html = html or ""
    for found in _TAG.finditer(html):
        pending.append(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            if tag == "br":
                pending.append(" ")
                continue
            end_block()
        if found[2]:
            if tag in depth:
                while depth.pop() != tag:
                    pass
                while open_tags and open_tags[-1][1] > len(depth):
                    end_block()
                    open_tags.pop()
                role = open_tags[-1][0] if open_tags else OTHER
        elif tag not in VOID and not found[4].rstrip().endswith("/"):
            if tag == "p" and depth and depth[-1] == "p":
                depth.pop()
            depth.append(tag)
            new = None if role == APART else _role(tag, found[4], any(r == MAIN for r, _ in open_tags))
            if new and new != role:
                end_block()
                role = new
                open_tags.append((new, len(depth)))
    pending.append(html[at:])
    end_block()
    return out
