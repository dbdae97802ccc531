"""Text blocks of a web page, with what its markup says about each."""

from __future__ import annotations

import re
from html import unescape

# What markup says of a block: part of the page's furniture, nothing, or part of the article.
FURNITURE, OPEN, ARTICLE = 0, 1, 2

# Elements whose content is never text of the page.
SILENT = "script style template noscript textarea select option svg math iframe object canvas audio video title".split()
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<silent>{'|'.join(SILENT)})(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=silent)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)"
    r"|</?[a-zA-Z!?][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that do not begin a block of their own.
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr""".split())
# Elements that end where the next one of their kind begins.
UNCLOSED = set("p li dt dd tr td th".split())
ARTICLES = {"article", "main"}
NO_ARTICLE = set("nav footer aside form button dialog menu head".split())
ARTICLE_ROLES = {"main", "article"}
FURNITURE_ROLES = set("navigation banner complementary contentinfo search form dialog alertdialog menu menubar".split())
# Names of classes and ids, or the first or last part of one, that mark what is not the article.
FURNITURE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
consent cookie cookies discussion disqus footer login masthead menu modal nav navbar navigation newsletter notice
pagination popup promo promotion recommended related replies share sharing sidebar signup social sponsor sponsored
subscribe subscription toolbar widget widgets""".split())


def marked(name: str, attributes: str) -> int | None:
    """What an element's own name and attributes say of its content."""
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)} if attributes.strip(" /") else {}
    role = found.get("role", "").lower()
    if name in NO_ARTICLE or role in FURNITURE_ROLES or "hidden" in found or (
            "display:none" in found.get("style", "").replace(" ", "").lower()):
        return FURNITURE
    if name in ARTICLES or role in ARTICLE_ROLES or found.get("itemprop", "").lower() == "articlebody":
        return ARTICLE
    if name not in ("html", "body"):
        for own in f"{found.get('class', '')} {found.get('id', '')}".lower().split():
            parts = re.split("[-_]+", own)
            if parts[0] in FURNITURE_NAMES or parts[-1] in FURNITURE_NAMES and parts[0] not in ("has", "with", "no"):
                return FURNITURE
    return None


def blocks(html: str | None) -> list[tuple[int, str]]:
    """Kind and text of each block in page order; white space is one space, references are decoded.

    Furniture stays furniture whatever lies in it.  A ``header`` belongs to the
    article it lies in, else to the page's furniture."""
    out: list[tuple[int, str]] = []
    text: list[str] = []
    open_elements: list[tuple[str, int]] = [("", OPEN)]
    names: dict[str, int] = {}
    at = 0

    def flush() -> None:
        words = unescape("".join(text)).split()
        if words:
            out.append((open_elements[-1][1], " ".join(words)))
        text.clear()

    def close(count: int) -> None:
        for name, _ in open_elements[len(open_elements) - count:]:
            names[name] -= 1
        del open_elements[len(open_elements) - count:]

    html = html or ""
    for tag in TAG.finditer(html):
        text.append(html[at:tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            flush()
        elif name == "br":
            text.append(" ")
        if tag["end"]:
            if names.get(name):
                depth = next(i for i, e in enumerate(reversed(open_elements)) if e[0] == name) + 1
                if any(kind != open_elements[-depth - 1][1] for _, kind in open_elements[-depth:]):
                    flush()
                close(depth)
            continue
        if name in VOID:
            continue
        if name in UNCLOSED and names.get(name):
            for depth, (other, _) in enumerate(reversed(open_elements), 1):
                if other == name:
                    close(depth)
                    break
                if other not in INLINE:
                    break
        above = open_elements[-1][1]
        own = marked(name, tag["attributes"]) if above != FURNITURE else None
        if name == "header" and above == OPEN and own is None:
            own = FURNITURE
        if own is not None and own != above:
            flush()
        open_elements.append((name, above if own is None else own))
        names[name] = names.get(name, 0) + 1
    text.append(html[at:])
    flush()
    return out
