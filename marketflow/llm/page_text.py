"""Main text of web pages, by comparing pages of the same host.

Pages of one host and layout share a template. It is mined from a few of them, aligned by simple tree matching: the
largest set of node pairs that keeps order and ancestry. Text that is the same in pages with different content is
template, the rest are slots that each page fills with content. Every page is then aligned with the page that stands for
its layout. Elements that HTML or their class names mark as menus, adverts, comments and the like are never content.
Where a page has an article element, only text in there is content, and it takes more pages to call such text template.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketflow.llm.rows import compressed, uncompressed, with_arrays
from marketflow.llm.url_rules import url_host

#: A tag ends at the first > outside the quotes of a value; a quote that doesn't follow an equals sign is like any other character.
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
#: What is left out after the last >, where no tag can end.
_CUT_OFF = re.compile(r"<[!?].*()()", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Elements without content, and those whose content is not markup.
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())
#: Elements that stand within a line; all others begin and end a block.
_INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements and parts of class names, ids and roles that never hold main text.
_ASIDE = frozenset("head nav header footer aside form script style noscript iframe template button select textarea title menu dialog svg".split())
_ASIDE_NAMES = frozenset(
    """ad ads advert adverts advertisement sponsor sponsored promo banner cookie cookies consent notice notices newsletter subscribe
    comment comments disqus sidebar menu nav navbar navigation breadcrumb breadcrumbs footer header share sharing social related popup
    modal widget""".split()
)
#: Words before such a part that turn it into a remark about the rest of the page, as in no-sidebar.
_REMARK = re.compile(r"(?:no|has|with|without)[^a-z0-9]")
#: Elements nested deeper than this count as siblings, as in browsers.
_DEEPEST = 250
#: Elements that a new one of the same kind ends.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
#: Elements that lay out a page, and how deep below the body they tell layouts apart.
_FRAMES, _FRAME_DEPTH = frozenset("div section article main table center".split()), 3
#: A layout's template is mined from the pages with the smallest and the largest hash in each of so many classes.
CLASSES = 8


class Node:
    """An element, or a piece of text if it has no tag."""

    __slots__ = ("tag", "aside", "text", "children", "names")

    def __init__(self, tag: str, aside: bool = False, text: str = "", names: Iterable[str] = ()) -> None:
        self.tag, self.aside, self.text, self.children, self.names = tag, aside, text, [], names


def _beside(tag: str, values: list[str]) -> bool:
    """Whether an element's kind, class, id or role says that it never holds main text.

    One telling part of a name is enough, but for articles it takes the whole name, and the page itself always counts.
    """
    if tag in _ASIDE or tag in ("html", "body"):
        return tag in _ASIDE
    names = [name for value in values for name in value.lower().strip("\"'").split()]
    if tag in ("article", "main"):
        return not _ASIDE_NAMES.isdisjoint(names)
    return any(not _REMARK.match(name) and not _ASIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", name)) for name in names)


def parse(html: str) -> Node:
    """The element tree of a page, however broken; an unclosed element ends with its parent."""
    root, at = Node("html"), 0
    open_nodes, last = [root], html.rfind(">")
    while at < len(html):
        match = (_TOKEN if at <= last else _CUT_OFF).search(html, at)
        text = html[at : match.start()] if match else html[at:]
        if text:
            open_nodes[-1].children.append(Node("", text=unescape(text)))
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        tag = match[2].lower()
        if match[1]:
            if any(n.tag == tag for n in open_nodes[1:]):
                while open_nodes.pop().tag != tag:
                    pass
            continue
        ends = _SIBLINGS.get(tag, {"p"} if tag not in _INLINE else frozenset())
        while len(open_nodes) > 1 and (open_nodes[-1].tag in ends or (open_nodes[-1].tag in _INLINE and any(n.tag == "p" for n in open_nodes[-4:]) and "p" in ends)):
            open_nodes.pop()
        values = _NAMES.findall(match[3]) if match[3] else []
        names = {part for value in values for part in re.split(r"[^a-z0-9]+", value.lower())}
        node = Node(tag, _beside(tag, values), names=names)
        if tag == "main":  # what holds it is no side matter, whatever its name
            for holder in open_nodes:
                holder.aside = holder.tag in _ASIDE
        open_nodes[-1].children.append(node)
        if tag in _RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in _EMPTY and len(open_nodes) < _DEEPEST:
            open_nodes.append(node)
    return root


def _same(a: Node, b: Node) -> bool:
    return a.tag == b.tag and a.text == b.text and len(a.children) == len(b.children) and all(map(_same, a.children, b.children))


def _sharing(page: Node, texts: set[str]) -> set[int]:
    """Ids of the nodes that hold any of the texts."""
    order, stack = [], [(page, page)]
    while stack:
        node, parent = stack.pop()
        order.append((node, parent))
        stack.extend((child, node) for child in node.children)
    found: set[int] = set()
    for node, parent in reversed(order):  # children before their parents
        if id(node) in found or node.text in texts:
            found |= {id(node), id(parent)}
    return found


def _all_texts(page: Node) -> set[str]:
    found, stack = set(), [page]
    while stack:
        node = stack.pop()
        found.add(node.text)
        stack.extend(node.children)
    return found


def constant_nodes(page: Node, other: Node) -> dict[int, int]:
    """Ids of text nodes that simple tree matching pairs with equal ones of another page, and the ids of those.

    Nodes without any text of the other page can't hold such a pair, so they are left out of the matching. Long stories
    that differ then cost next to nothing.
    """
    memo: dict[tuple[int, int], tuple[int, list]] = {}
    common = {text for text in _all_texts(page) & _all_texts(other) if text.strip()}
    sharing = _sharing(page, common) | _sharing(other, common)

    def match(a: Node, b: Node) -> tuple[int, list]:
        """Size of the largest matching of two trees, and the pairs of children in it."""
        if a.tag != b.tag:
            return 0, []
        if not a.tag:
            return 1 + (a.text == b.text), []
        if (id(a), id(b)) in memo:
            return memo[id(a), id(b)]
        x, y = a.children, b.children
        first = 0  # equal children at both ends pair up, which leaves a small table for the middle
        while first < min(len(x), len(y)) and _same(x[first], y[first]):
            first += 1
        last = 0
        while last < min(len(x), len(y)) - first and _same(x[-1 - last], y[-1 - last]):
            last += 1
        pairs = [(x[i], y[i]) for i in range(first)] + [(x[-1 - i], y[-1 - i]) for i in range(last)]
        total = 1 + sum(match(*p)[0] for p in pairs)
        x, y = ([node for node in side[first : len(side) - last] if id(node) in sharing] for side in (x, y))
        table = [[0] * (len(y) + 1)]
        for p in x:
            row = [0]
            for j, q in enumerate(y):
                row.append(max(row[j], table[-1][j + 1], table[-1][j] + match(p, q)[0] if p.tag == q.tag else 0))
            table.append(row)
        total += table[-1][-1]
        i, j = len(x), len(y)
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((x[i], y[j]))
        memo[id(a), id(b)] = total, pairs
        return total, pairs

    found, stack = {}, [(page, other)]
    while stack:
        a, b = stack.pop()
        if not a.tag and a.text == b.text:
            found[id(a)] = id(b)
        stack.extend(match(a, b)[1])
    return found


def _articles(node: Node) -> list[Node]:
    """Outermost article elements outside menus and the like; main elements if there is none."""
    for wanted in ("article", "main"):
        found, stack = [], [node]
        while stack:
            n = stack.pop()
            if n.tag == wanted:
                found.append(n)
            elif not n.aside:
                stack.extend(reversed(n.children))
        if found:
            return found
    return []


def layout(page: Node) -> str:
    """The elements near the root that frame a page's content; how often one repeats in a row doesn't matter."""
    parts: list[str] = []

    def add(node: Node, depth: int) -> None:
        for child in node.children:
            if child.tag in ("html", "body"):
                add(child, depth)
            elif child.tag in _FRAMES and not child.aside:
                part = f"{depth}{child.tag} {' '.join(sorted(n for n in child.names if n.isalpha()))}"
                if part not in parts[-1:]:
                    parts.append(part)
                if depth < _FRAME_DEPTH and child.tag not in ("article", "main"):
                    add(child, depth + 1)

    add(page, 1)
    return "\n".join(parts)


def _texts(nodes: Iterable[Node]) -> list[Node]:
    """Text nodes below nodes in the order of the page, without those of menus and the like."""
    found, stack = [], list(nodes)[::-1]
    while stack:
        node = stack.pop()
        if not node.tag:
            found.append(node)
        elif not node.aside:
            stack.extend(reversed(node.children))
    return found


def _different(pages: list[Node]) -> list[Node]:
    """Pages without those whose own text, which most pages don't have, is for the most part that of an earlier one."""
    texts = [[n.text for n in _texts(_articles(p) or [p])] for p in pages]
    having = Counter(t for page in texts for t in set(page))
    kept: list[tuple[Node, set]] = []
    for page, own in zip(pages, texts, strict=True):
        words = " ".join(t for t in own if 2 * having[t] <= len(pages)).split()
        phrases = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))}
        if all(2 * len(phrases & other) <= min(len(phrases), len(other)) for _, other in kept):
            kept.append((page, phrases))
    return [page for page, _ in kept]


def mine_template(pages: list[Node]) -> tuple[Node, list[int]]:
    """The page that stands for a layout, and the places of its template among its text nodes.

    Copies count as one page, since what they share tells nothing. Text is template if two other pages have it too, or the
    other one of only two. In an article, where many stories may begin with one line, three quarters of the others must
    have it, and two at least.
    """
    pages = _different(pages)
    having = Counter(t for page in pages for t in {n.text for n in _texts([page])})
    model = max(pages, key=lambda page: sum(having[t] > 1 for t in {n.text for n in _texts([page])}))
    others = [page for page in pages if page is not model]
    shared = Counter(node for other in others for node in constant_nodes(model, other))
    inside = {id(n) for n in _texts(_articles(model))}
    least, least_inside = max(1, min(2, len(others))), max(2, -(-3 * len(others) // 4))
    return model, [i for i, n in enumerate(_texts([model])) if shared[id(n)] >= (least_inside if id(n) in inside else least)]


def main_text(page: Node, template: set[int]) -> str:
    """Text blocks outside the template, separated by empty lines."""
    articles = _articles(page)
    blocks: list[str] = []
    parts: list[str] = []

    def end_block() -> None:
        if block := " ".join("".join(parts).split()):
            blocks.append(block)
        parts.clear()

    stack: list[Node | None] = list(reversed(articles or [page]))
    while stack:
        node = stack.pop()
        if node is None:
            end_block()
        elif not node.tag:
            if id(node) not in template:
                parts.append(node.text)
        elif not node.aside:
            if node.tag == "br":
                parts.append(" ")
            elif node.tag in _INLINE:
                stack.extend(reversed(node.children))
            else:
                end_block()
                stack.append(None)
                stack.extend(reversed(node.children))
    end_block()
    return "\n\n".join(blocks)


def _unpacked(page: bytes) -> Node:
    return parse(uncompressed(pa.array([page], pa.binary()))[0].as_py())


def _some(page: str, order: str) -> Column:
    """Up to two different pages of each class of hashes in a group, so that a group of any size is never gathered."""
    in_class = [F.when(F.pmod(order, F.lit(CLASSES)) == i, F.col(order)) for i in range(CLASSES)]
    return F.array_distinct(F.array_compact(F.array(*[pick(page, c) for c in in_class for pick in (F.min_by, F.max_by)])))


def extract_page_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Add the main text of each page, and its length, as `text` and `n_chars`; the html column is dropped.

    Columns of pages that already have these names give way to the new ones.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined by two line
    ends. A null or empty page has empty text. Each layout of a host has its own template, mined from a few pages that
    hashes choose; a page whose layout no other has is compared with pages of the host's other layouts. A host with a
    single page has no template, so only element and class names tell what is content.
    """
    pages = pages.drop(*[c for c in pages.columns if c.lower() in ("text", "n_chars") and c not in (url_column, html_column)])

    def pack(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        html = batch.column(html_column)
        return {"_page": compressed(html), "_layout": pa.array([layout(parse(h)) if h else None for h in html.to_pylist()], pa.string())}

    packed = with_arrays(
        pages.withColumn("_host", url_host(url_column)).withColumn("_hash", F.when(F.length(html_column) > 0, F.xxhash64(html_column))),
        pack, "_page binary, _layout string", drop=(html_column,),
    ).withColumn("_layout", F.xxhash64("_layout"))
    chosen = packed.where("_hash is not null").groupBy("_host", "_layout").agg(_some("_page", "_hash").alias("_some")).checkpoint()
    of_host = chosen.select("_host", F.explode("_some").alias("_page")).withColumn("_hash", F.xxhash64("_page")).groupBy("_host").agg(_some("_page", "_hash").alias("_all"))
    alone = chosen.where(F.size("_some") == 1).join(of_host, "_host").select("_host", "_layout", F.array_union("_some", "_all").alias("_some"))

    def mine(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        models, places = [], []
        for some in batch.column("_some").to_pylist():
            trees = [_unpacked(page) for page in some]
            model, template = mine_template(trees)
            models.append(next(page for page, tree in zip(some, trees) if tree is model))
            places.append(template)
        return {"_model": pa.array(models, pa.binary()), "_template": pa.array(places, pa.list_(pa.int32()))}

    # stored, so that the join below has an exchange on both sides and Spark can split a host with many pages
    models = with_arrays(chosen.where(F.size("_some") > 1).unionByName(alone), mine, "_model binary, _template array<int>", drop=("_some",)).checkpoint()

    def work(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        @lru_cache(maxsize=64)
        def template_of(model: bytes, places: tuple[int, ...]) -> tuple[Node, set[int]]:
            tree = _unpacked(model)
            texts = _texts([tree])
            return tree, {id(texts[i]) for i in places}

        texts = []
        for page, model, places in zip(*(batch.column(c).to_pylist() for c in ("_page", "_model", "_template")), strict=True):
            if not model:
                texts.append("")
                continue
            own, (tree, template) = _unpacked(page), template_of(model, tuple(places))
            same = constant_nodes(own, tree) if template else {}
            texts.append(main_text(own, {node for node, other in same.items() if other in template}))
        return {"text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64())}

    return with_arrays(packed.join(models, ["_host", "_layout"], "left"), work, "text string, n_chars long", drop=("_host", "_hash", "_layout", "_page", "_model", "_template"))
