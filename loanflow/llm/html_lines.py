"""The visible text lines of an HTML page, and where on the page they stand."""

from __future__ import annotations

import html

import regex

CHROME, PLAIN, ARTICLE = 0, 1, 2

# Elements whose whole content is no text of the page, elements around an article, and elements that start a new line.
UNSEEN = "script style title template noscript textarea select button svg iframe object"
AROUND = frozenset("nav aside footer header form menu dialog head".split())
BLOCKS = AROUND | frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split())
# Words in a class, id or role that mark what stands around an article.
AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner sidebar complementary menu nav navbar navigation "
    "breadcrumb breadcrumbs header masthead footer contentinfo cookie cookies consent notice popup modal newsletter subscribe search "
    "share sharing social related recommended comment comments respond discussion widget".split())

# Every alternative runs to the end of the page if its end is missing, as in a browser.
_MARKUP = regex.compile(
    r"<!--.*?(?:-->|$)|<(?P<unseen>" + "|".join(UNSEEN.split()) + r")(?=[\s/>]).*?(?:</(?P=unseen)(?=[\s/>])[^>]*(?:>|$)|$)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+(?:\"|$)|'[^']*+(?:'|$)|[^'\">])*+)(?:>|$)|<[!?/][^>]*(?:>|$)",
    regex.S | regex.I)
_NAMES = regex.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", regex.I)


def _place(name: str, attributes: str, here: int) -> int:
    """Where the content of a starting element stands, inside an element that stands ``here``."""
    if name in ("html", "body"):
        return here
    names = [(key.lower(), (a or b or c).lower()) for key, a, b, c in _NAMES.findall(attributes)]
    words = {w for _, value in names for part in value.split() if not {"with", "has", "no"} & (found := set(regex.split(r"[-_]+", part))) for w in found}
    if here == ARTICLE:
        words.discard("header")
    if words & AROUND_WORDS:
        return CHROME
    if name in ("article", "main") or ("role", "main") in names or ("itemprop", "articlebody") in names:
        return ARTICLE
    return CHROME if name in AROUND and not (name == "header" and here == ARTICLE) else here


def page_lines(page: str | None) -> list[tuple[str, int]]:
    """Text and place of every block with text, in page order.

    Character references are decoded and white space becomes single spaces.  A
    place is ``ARTICLE`` inside a marked article, ``CHROME`` inside menus,
    headers, footers, sidebars, notices, adverts, forms and comments, otherwise
    ``PLAIN``.  An article inside an element of the second kind is one still.
    """
    page, out, words, at, here, open_elements = page or "", [], [], 0, PLAIN, []

    def line() -> None:
        text = " ".join("".join(words).split())
        if text:
            out.append((text, here))
        words.clear()

    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            words.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name not in BLOCKS:
            words.extend(" " * (name == "br"))
            continue
        line()
        if not tag["end"]:
            if name not in ("p", "hr"):
                open_elements.append((name, here))
            here = _place(name, tag["attributes"], here)
        elif any(name == x for x, _ in open_elements):
            while (last := open_elements.pop())[0] != name:
                pass
            here = last[1]
    words.append(html.unescape(page[at:]))
    line()
    return out
