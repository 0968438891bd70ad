"""Extract the main text of web pages, with containers agreed on by the pages of a host."""

from __future__ import annotations

import re
from html import unescape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxlake.llm.common import free_name, map_texts, quoted, settle

# Elements that never hold article text, whatever their class.
SKIPPED_TAGS = frozenset(
    "nav header footer aside form script style noscript template iframe svg button select label "
    "textarea head title dialog object canvas".split()
)
# Elements whose class or id does not tell that they are left out.
NEVER_BY_NAME = frozenset("html body main article h1 h2 h3 h4 h5 h6".split())
# Names that tell how a page is laid out, or that head an article, and say nothing of what is inside.
LAYOUT_NAMES = re.compile(
    r"(?<!\S)(?:(?:with|without|has|no|hide|show)[_-]\S+|(?:entry|post|article|story)[_-]header)(?!\S)",
    re.IGNORECASE,
)
# Words in a class or id that mark menus, notices, adverts, comments and the like.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|"
    r"header|masthead|menu|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|"
    r"replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget)"
    r"(?:$|[\s_-])",
    re.IGNORECASE,
)
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption "
    "figure h1 h2 h3 h4 h5 h6 hr html li main ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINERS = frozenset("article main section div body td".split())
# Text beside an article belongs to it when at most this share of its characters is linked.
LINKED_SHARE = 0.25
# An article or main element is looked into first if it holds one part in so many of the plain text.
ARTICLE_SHARE = 3
# Hosts whose paths may be sent to every executor; with more, a host's pages are dealt to HOST_PARTS keys.
BROADCAST_HOSTS = 500_000
HOST_PARTS = 64
# An open paragraph or item ends where the next one begins.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style)\b[^>]*>.*?(?:</\1\s*>|$)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|$)"
    r"|<[!?/a-zA-Z][^>]*(?:>|$)",
    re.DOTALL | re.IGNORECASE,
)
_NAME = re.compile(r"\b(?:class|id)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_ROLE = re.compile(r"\brole\s*=\s*[\"']?(?:navigation|banner|contentinfo|complementary)", re.I)
_HIDDEN = re.compile(r"\shidden(?:[\s=/]|$)", re.IGNORECASE)
_DIGITS = re.compile(r"\d+")
_ARTICLE, _MAIN = (re.compile(rf"/{tag}(?:\.[^/]*)?(?=/|$)") for tag in ("article", "main"))


def ends_before(tag: str, last: str, _path: str, hidden: bool) -> bool:
    """Whether an open element ends where a block begins: inline markup, or a like block."""
    if hidden or last in CONTAINERS:
        return False
    return last not in BLOCK_TAGS or tag in CLOSED_BY_NEXT.get(last, ())


def text_blocks(html: str) -> list[tuple[str, str, int]]:
    """(container path, text, characters inside links) of each block outside skipped elements.

    A path names the enclosing containers by tag and first class, digits replaced by #, so that
    pages of one template share it. Unclosed and stray tags are tolerated, as is a page that was
    cut off. A form is skipped unless it holds over half of the text, as where the whole page
    stands in one.
    """
    stack: list[tuple[str, str, bool]] = []
    blocks: list[tuple[str, str, int]] = []
    # First block and block after the last of each outermost form.
    forms: list[list[int]] = []
    parts: list[str] = []
    linked, skipped, at = 0, 0, 0
    path = ""

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((path, text, min(linked, len(text))))
        parts.clear()
        linked = 0

    def pop() -> None:
        nonlocal path, skipped
        tag, path, hidden = stack.pop()
        skipped -= hidden
        if tag == "form" and forms and len(forms[-1]) == 1 and all(t != "form" for t, *_ in stack):
            forms[-1].append(len(blocks))

    for m in _TOKEN.finditer(html):
        if m.start() > at and not skipped:
            parts.append(html[at : m.start()])
            if stack and any(tag == "a" for tag, _, _ in stack[-3:]):
                linked += m.start() - at
        at = m.end()
        closing, tag, attributes = m[2], (m[3] or "").lower(), m[4] or ""
        if not tag:
            continue
        if tag in BLOCK_TAGS or tag in SKIPPED_TAGS:
            flush()
        elif tag == "br":
            parts.append(" ")
        if closing:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            while depth is not None and len(stack) > depth:
                pop()
            continue
        if tag in VOID_TAGS or attributes.endswith("/"):
            continue
        while tag in BLOCK_TAGS and stack and ends_before(tag, *stack[-1]):
            pop()
        names = " ".join(a or b or c for a, b, c in _NAME.findall(attributes))
        by_name = tag not in NEVER_BY_NAME and SKIPPED_NAMES.search(LAYOUT_NAMES.sub(" ", names))
        hidden = (
            (tag in SKIPPED_TAGS and tag != "form")
            or bool(names and by_name)
            or bool(attributes and (_ROLE.search(attributes) or _HIDDEN.search(attributes)))
        )
        if tag == "form" and all(t != "form" for t, *_ in stack):
            forms.append([len(blocks)])
        stack.append((tag, path, hidden))
        skipped += hidden
        if tag in CONTAINERS:
            label = f"{tag}.{_DIGITS.sub('#', names.split()[0])}" if names else tag
            path = f"{path}/{label}"
    if at < len(html) and not skipped:
        parts.append(html[at:])
    flush()
    total = sum(len(text) for _, text, _ in blocks)
    for first, *end in reversed(forms):
        inside = blocks[first : end[0] if end else len(blocks)]
        if 2 * sum(len(text) for _, text, _ in inside) <= total:
            del blocks[first : first + len(inside)]
    return blocks


def best_container(
    blocks: list[tuple[str, str, int]], known: str | None = None
) -> tuple[str | None, float]:
    """The container that holds the page's article whole, and its score.

    The search starts at `known` where the page has text in it, else at the container whose own
    and inner blocks hold the most unlinked text, inside an article or main element if one holds a
    good part of it; text in inner containers counts less with each level there, so a page's body
    does not always win. From there it climbs to the article or main
    element around it, else to the outermost container that adds article text, so a headline or lead
    beside the long part stays.
    """
    scores: dict[str, float] = {}
    # The empty path is the page itself, as a page may lack a body tag.
    sizes = {"": sum(len(text) for _, text, _ in blocks)}
    links = {"": sum(linked for _, _, linked in blocks)}
    for path, text, linked in blocks:
        weight = float(len(text) - linked)
        while path:
            scores[path] = scores.get(path, 0.0) + weight
            sizes[path] = sizes.get(path, 0) + len(text)
            links[path] = links.get(path, 0) + linked
            weight *= 0.9
            path = path.rpartition("/")[0]
    if not scores:
        return None, 0.0
    best, score = known, scores.get(known, 0.0)
    if known not in scores:
        named = [[p for p in scores if element.search(p)] for element in (_ARTICLE, _MAIN)]
        for paths in (*named, list(scores)):
            best = max(paths, key=lambda p: (scores[p], -len(p), p), default=None)
            score = scores.get(best, 0.0)
            if score * ARTICLE_SHARE >= sizes[""] - links[""]:
                break
    for element in (_ARTICLE, _MAIN):
        if around := list(element.finditer(best)):
            return best[: around[-1].end()], score
    outer = best
    while outer:
        outer = outer.rpartition("/")[0]
        added = sizes[outer] - sizes[best]
        if added and links[outer] - links[best] <= LINKED_SHARE * added:
            best = outer
    return best or None, score


def inside(blocks: list[tuple[str, str, int]], path: str | None) -> list[str]:
    """Texts of the article around a container; when the page has no such one, of its own best."""
    top = best_container(blocks, path)[0]
    return [t for p, t, _ in blocks if not top or f"{p}/".startswith(f"{top}/")]


def _vote(pages: list[str | None]) -> tuple[list, list]:
    best = [best_container(text_blocks(p or "")) for p in pages]
    return [path for path, _ in best], [score for _, score in best]


def _take(pages: list[str | None], paths: list[str | None]) -> tuple[list[str]]:
    return (
        ["\n".join(inside(text_blocks(p or ""), w)) for p, w in zip(pages, paths, strict=True)],
    )


def host(url: Column) -> Column:
    """The host of a URL in lower case; empty when there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://([^/?#:]+)", 1))


def host_paths(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, path): the container path that most pages of each host vote for, by score."""
    votes = map_texts(
        pages.select(host(quoted(url_col)).alias("host"), quoted(html_col).alias("html")),
        lambda: _vote,
        "path string, weight double",
        "html",
        ["host"],
    ).filter("path is not null")
    tally = votes.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.sum(F.log1p("weight")).alias("weight")
    )
    return tally.groupBy("host").agg(
        F.max_by("path", F.struct("pages", F.round("weight", 3), "path")).alias("path")
    )


def extract(
    pages: DataFrame,
    url_col: str = "url",
    html_col: str = "html",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add the main `text` of each page, its blocks joined by newlines.

    Every page scores its containers, the pages of a host vote on a path, and each page's text is
    taken from the article around the winning path, or around its own best container where it lacks
    that path. A null
    or empty page has an empty text. A page without a host is judged with the others that lack
    one. Result columns replace input columns of the same names.
    """
    winners = settle(host_paths(pages, url_col, html_col))
    site, path, part = (free_name(pages, n) for n in ("host", "path", "part"))
    winners = winners.select(quoted("host").alias(site), quoted("path").alias(path))
    named = pages.withColumn(site, host(quoted(url_col)))
    if winners.count() <= BROADCAST_HOSTS:
        joined = named.join(F.broadcast(winners), site, "left")
    else:
        # The pages of a host are dealt out over several keys, each of which has the host's path.
        parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
        number = (F.monotonically_increasing_id() % HOST_PARTS).cast("int")
        joined = named.withColumn(part, number).join(
            winners.withColumn(part, parts), [site, part], "left"
        )
    carried = pages.columns if keep is None else keep
    return map_texts(joined, lambda: _take, "text string", html_col, carried, [path])
