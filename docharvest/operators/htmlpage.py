"""Per-page HTML reading: a small tolerant tree, searched by class and element name.

This is the only Python that touches page content. It turns one page into plain
lists of anchors and content blocks holding *raw* text nodes and resolved links;
every rule that interprets them (stripping, years, titles, routing) is a Spark
expression downstream. The module depends on the standard library only, so it
can be pickled by value and run on executors that do not have the package
installed.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from functools import lru_cache
from html.parser import HTMLParser
from itertools import accumulate, islice
from urllib.parse import urljoin

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# A start tag of one of these closes an open <p> (HTML "p in button scope").
P_CLOSERS = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav "
    "ol p pre section summary table ul".split()
)
# Elements that stop the search for an open <p>.
SCOPE_TAGS = frozenset("applet button caption html marquee object table td template th".split())
# Read pages are handed on once their bodies reach so many characters together.
PORTION_CHARS = 1_000_000
# So many anchors or blocks of a page are Python objects at a time.
PIECE_ROWS = 1_000


class Node:
    """An element: its parent, its place in document order and that of its last descendant, and its range of the page's texts."""

    __slots__ = ("tag", "classes", "ident", "href", "parent", "index", "last", "first_text", "end_text")

    def __init__(self, tag, classes, attrs, parent, index, first_text):
        self.tag = tag
        self.classes = classes
        self.ident = attrs.get("id")
        self.href = attrs.get("href")
        self.parent = parent
        self.index = self.last = index
        self.first_text = self.end_text = first_text


class Page(HTMLParser):
    """The elements and text nodes of one page in document order, with the elements listed by name and by class.

    What lies inside an element follows it without a gap, so ranges take the place of lists of children. A long page
    has very many elements; each takes a fraction of the memory that way, and is free as soon as the page is dropped.
    """

    def __init__(self, html):
        super().__init__(convert_charrefs=True)
        self.stack = [Node("#document", (), {}, None, -1, 0)]
        self.nodes = []
        self.text_nodes = []
        self.owners = array("q")  # the index of the element that each text node is a child of
        self.nodes_before_text = 0  # how many elements came before the latest text node
        self.named = {}
        self.names = {}  # the tag and classes of each kind of element, held once, and the names it is listed by
        self.feed(html)
        self.close()
        self._end(0)

    def _end(self, depth):
        """End the open elements from ``depth`` on."""
        for node in self.stack[depth:]:
            node.last = self.nodes[-1].index if self.nodes else node.index
            node.end_text = len(self.text_nodes)
        del self.stack[depth:]

    def _close(self, tag, boundaries):
        """Close the innermost open ``tag`` unless one of ``boundaries`` is open inside it."""
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._end(i)
                return
            if self.stack[i].tag in boundaries:
                return

    def _names(self, tag, class_text):
        if (tag, class_text) not in self.names:
            classes = tuple(class_text.split())
            self.names[tag, class_text] = tag, classes, {tag, *("." + c for c in classes)}
        return self.names[tag, class_text]

    def handle_starttag(self, tag, attrs):
        if tag in P_CLOSERS:
            self._close("p", SCOPE_TAGS)
        elif tag == "li":
            self._close("li", ("ul", "ol"))
        attrs = {k: (v if v is not None else "") for k, v in attrs}
        tag, classes, names = self._names(tag, attrs.get("class", ""))
        node = Node(tag, classes, attrs, self.stack[-1], len(self.nodes), len(self.text_nodes))
        self.nodes.append(node)
        for name in names:
            self.named.setdefault(name, []).append(node)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # HTML ignores the self-closing slash on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._close(tag, ())

    def handle_data(self, data):
        owner = self.stack[-1].index
        if self.owners and self.owners[-1] == owner and self.nodes_before_text == len(self.nodes):
            self.text_nodes[-1] += data
        else:
            self.text_nodes.append(data)
            self.owners.append(owner)
            self.nodes_before_text = len(self.nodes)

    def elements(self, node):
        """The child elements of a node."""
        index = node.index + 1
        while index <= node.last:
            yield self.nodes[index]
            index = self.nodes[index].last + 1

    def texts(self, node):
        """All descendant text nodes in document order."""
        return self.text_nodes[node.first_text : node.end_text]

    def own_texts(self, node):
        return [self.text_nodes[i] for i in range(node.first_text, node.end_text) if self.owners[i] == node.index]

    def find(self, selector, scope=None):
        """Elements that match a selector, in document order; with a scope, that element and those inside it."""
        steps = selector_steps(selector)
        _, tag, _, classes = steps[-1]
        nodes = self.named.get("." + classes[0] if classes else tag, [])
        if scope is not None:
            start = bisect_left(nodes, scope.index, key=lambda n: n.index)
            nodes = nodes[start : bisect_right(nodes, scope.last, key=lambda n: n.index)]
        return [n for n in nodes if matches(n, steps)]


@lru_cache(maxsize=None)
def selector_steps(selector):
    """'#a .b > c.d' as (whether a direct child, tag, id, classes) of each element on the way."""
    steps, child = [], False
    for word in selector.split():
        if word == ">":
            child = True
            continue
        name, *classes = word.split(".")
        tag, _, ident = name.partition("#")
        steps.append((child, tag or None, ident or None, tuple(classes)))
        child = False
    return tuple(steps)


def matches(node, steps):
    """Whether a node is the last step's element, below elements of the earlier steps."""
    child, tag, ident, classes = steps[-1]
    if (tag and node.tag != tag) or (ident and node.ident != ident):
        return False
    if not all(c in node.classes for c in classes):
        return False
    above = node.parent
    while len(steps) > 1 and above is not None:
        if matches(above, steps[:-1]):
            return True
        above = None if child else above.parent
    return len(steps) == 1


# ---------------------------------------------------------------- page reading


def _first(values):
    return values[0] if values else None


def _first_own_text(page, nodes):
    return next((texts[0] for texts in map(page.own_texts, nodes) if texts), None)


@lru_cache(maxsize=4096)
def _resolve(base, href):
    if href is None:
        return None
    try:
        return urljoin(base or "", href)
    except ValueError:
        return None


def _link(page, node, kind, pos, base):
    return {
        "kind": kind,
        "pos": pos,
        "href": node.href,
        "url": _resolve(base, node.href),
        "first_text": _first(page.texts(node)),
        "own_texts": page.own_texts(node),
    }


ANCHOR_PLACES = ("group_pos", "group_kind", "group_title", "tile_pos", "sub_pos", "option_pos", "card_pos")


def page_anchors(page, base_url, sel):
    """Every link of a page, with its place among home sections, option tiles and year cards."""
    places = {}

    def place(node, **found):
        places.setdefault(node.index, {}).update(found)

    for g, section in enumerate(page.find(sel["home_section"])):
        if page.find(sel["lone_tile"], section):
            for link in page.find(sel["lone_tile_link"], section)[:1]:
                place(link, group_pos=g, group_kind="lone", group_title=_first(page.texts(link)), tile_pos=0)
        elif page.find(sel["group"], section):
            title = _first_own_text(page, page.find(sel["group_title"], section))
            for i, link in enumerate(page.find(sel["group_link"], section)):
                place(link, group_pos=g, group_kind="group", group_title=title, sub_pos=i)
    for i, node in enumerate(page.find(sel["option"])):
        place(node, option_pos=i)
    for i, node in enumerate(page.find(sel["card"])):
        place(node, card_pos=i)
    links = {node.index for node in page.named.get("a", []) if node.href is not None}
    for node in map(page.nodes.__getitem__, sorted(links.union(places))):
        yield {
            "pos": node.index,
            "href": node.href,
            "target_url": _resolve(base_url, node.href),
            "text": _first(page.texts(node)),
            **dict.fromkeys(ANCHOR_PLACES),
            **places.get(node.index, {}),
        }


def _block(page, family, parent, pos, elem, kind, links=(), heading=None, strong=None, last=None):
    return {
        "family": family,
        "parent_pos": parent.index,
        "block_pos": pos,
        "tag": elem.tag,
        "kind": kind,
        "texts": page.texts(elem),
        "heading_text": heading,
        "strong_text": strong,
        "last_text": last,
        "links": list(links),
    }


def page_blocks(page, base_url, sel):
    """The elements of a listing's content, then its referral boxes and the paragraphs beside them."""
    for container in page.find(sel["content_container"]):
        for b, elem in enumerate(page.elements(container)):
            headings = page.find(sel["heading_tag"], elem)
            kind = "heading" if headings else "box" if sel["box_class"] in elem.classes else "other"
            # A link that is both counts as a download.
            found = {n.index: (n, "plain") for n in page.find(sel["plain_link"], elem)}
            found |= {n.index: (n, "download") for n in page.find(sel["download_link"], elem)}
            links = [_link(page, *found[at], i, base_url) for i, at in enumerate(sorted(found))]
            yield _block(page, "content", container, b, elem, kind, links, heading=_first_own_text(page, headings))

    parents = {}
    for box in page.find(sel["referral_box"]):
        places = parents.setdefault(box.parent.index, {})
        if not places:
            places.update((n.index, i) for i, n in enumerate(page.elements(box.parent)))
        links = [_link(page, n, "download", i, base_url) for i, n in enumerate(page.find(sel["download_link"], box))]
        yield _block(page, "referral", box.parent, places[box.index], box, "download", links)
    for parent in map(page.nodes.__getitem__, parents):
        for s, elem in enumerate(page.elements(parent)):
            if elem.tag == sel["paragraph_tag"]:
                strong = [_first(page.texts(n)) for n in page.find(sel["strong_tag"], elem)[:1]]
                last = _first(page.texts(elem)[-1:])
                yield _block(page, "referral", parent, s, elem, "paragraph", strong=_first(strong), last=last)


def read_page(html: str, base_url: str, profile: dict) -> dict:
    """Turn one page into title, anchors and blocks (all raw text, links resolved against base_url).

    Anchors and blocks are iterators: those of a long page take more memory than the page.
    """
    page, sel = Page(html or ""), profile["selectors"]
    return {
        "title": _first_own_text(page, page.named.get("title", [])),
        "anchors": page_anchors(page, base_url, sel),
        "blocks": page_blocks(page, base_url, sel),
    }


def arrow_page_reader(profile: dict, keep: list, arrow_types: dict):
    """A ``mapInArrow`` function: pages (keep columns, base_url, html) -> keep columns + parsed content.

    Pages are read one by one and handed on in small portions, and the anchors
    and blocks of a page become Arrow data a few at a time. As Python objects
    they take many times the memory of its body, so a task holds few of them
    however many pages an input batch has and however long these are. A page
    that cannot be read has no content and says why in ``parse_error``.
    """
    lists = ("anchors", "blocks")

    def read_batches(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        def pieces(rows, name):
            """Arrow arrays of the rows of one page's list."""
            if name not in arrow_types:
                return []
            some = iter(lambda: list(islice(rows, PIECE_ROWS)), [])
            return [pa.array(piece, type=arrow_types[name].value_type) for piece in some]

        def read(html, base):
            try:
                content = read_page(html.as_py(), base.as_py(), profile)
                return {**content, **{name: pieces(content[name], name) for name in lists}, "parse_error": None}
            except Exception as exc:  # reported with the run's rejects, not fatal
                return {"title": None, "anchors": [], "blocks": [], "parse_error": f"{type(exc).__name__}: {exc}"}

        def column(pages, name, kind):
            if name not in lists:
                return pa.array([p[name] for p in pages], type=kind)
            ends = accumulate((sum(map(len, p[name])) for p in pages), initial=0)
            rows = pa.concat_arrays([pa.array([], type=kind.value_type), *(piece for p in pages for piece in p[name])])
            return pa.ListArray.from_arrays(pa.array(ends, type=pa.int32()), rows, type=kind)

        def portion(batch, start, pages):
            kept = batch.slice(start, len(pages))
            arrays = [kept.column(k) for k in keep] + [column(pages, name, kind) for name, kind in arrow_types.items()]
            return pa.RecordBatch.from_arrays(arrays, names=[*keep, *arrow_types])

        for batch in batches:
            start, chars, pages = 0, 0, []
            bodies = batch.column("html")
            for html, base, length in zip(bodies, batch.column("base_url"), pc.utf8_length(bodies).to_pylist()):
                pages.append(read(html, base))
                chars += length or 0
                if chars >= PORTION_CHARS:
                    yield portion(batch, start, pages)
                    start, chars, pages = start + len(pages), 0, []
            if pages:
                yield portion(batch, start, pages)

    return read_batches
