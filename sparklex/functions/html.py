"""Small HTML helpers used inside Arrow UDFs to pull fields out of crawled pages.

Pages are parsed with the standard library's ``html.parser`` into a light
element tree. Tree building follows the HTML rules that matter for news and
dictionary pages: void elements never hold children, an open ``p`` is closed
by the next ``p`` or block-level start tag, an open ``li`` by the next ``li``,
a ``</p>`` with no open ``p`` is an empty paragraph, and ``script``/``style``
content is raw text (a ``</p>`` inside a script is not markup).

"Text" of an element means its text nodes, each stripped of surrounding
whitespace, concatenated with no separator.

These helpers run per page inside ``pandas_udf`` batches; Spark distributes
the pages, and everything downstream of the extracted strings is done with
Spark expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# Start tags that close an open p element.
CLOSES_P = frozenset(
    """address article aside blockquote center details dialog dir div dl dd dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li
    listing main menu nav ol p plaintext pre section summary table ul xmp""".split()
)


class Element:
    """An element with its tag, attributes and children (elements or strings).

    It doesn't know its parent: without cycles, a page's tree is freed at once."""

    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def iter(self):
        """Elements of this subtree in document order, this one first."""
        stack = [self]
        while stack:
            el = stack.pop()
            yield el
            stack.extend(c for c in reversed(el.children) if isinstance(c, Element))

    def strings(self):
        """Text nodes of this subtree in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self) -> str:
        """Text nodes, each stripped, concatenated with no separator."""
        return "".join(s.strip() for s in self.strings())

    def raw_text(self) -> str:
        """Text nodes concatenated as they are."""
        return "".join(self.strings())

    def find_all(self, tag: str):
        return [el for el in self.iter() if el.tag == tag and el is not self]

    def find(self, tag: str):
        for el in self.iter():
            if el.tag == tag and el is not self:
                return el
        return None

    def has_class(self, name: str) -> bool:
        return name in (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_open("p", stop_at={"table", "td", "th", "button"})
        if tag == "li":
            self._close_open("li", stop_at={"ul", "ol", "menu"})
        attr_map = {}
        for k, v in attrs:
            attr_map.setdefault(k, v)
        el = Element(tag, attr_map)
        self.stack[-1].children.append(el)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def _close_open(self, tag: str, stop_at: set) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in stop_at:
                return

    def handle_endtag(self, tag):
        if tag == "p" and not any(el.tag == "p" for el in self.stack[1:]):
            # A stray </p> stands for an empty paragraph, as in HTML.
            self.stack[-1].children.append(Element("p", {}))
            return
        self._close(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


# --- news site pages -------------------------------------------------------


def menu_category_names(html: str, menu_class: str = "menuButtons",
                        nav_id: str = "navbarContent", anchor_text: str = "Berita") -> list:
    """Names of the news categories in the site's home page menu.

    In the first ``div.menuButtons``, the first ``div#navbarContent``; in it the
    first ``a`` whose text is exactly ``anchor_text``; then the first ``ul``
    after that anchor in document order. Returns the text of each ``a`` in that
    list, in order, or an empty list when an element is missing.
    """
    root = parse(html)
    menu = next((el for el in root.iter() if el.tag == "div" and el.has_class(menu_class)), None)
    if menu is None:
        return []
    nav = next((el for el in menu.iter() if el.tag == "div" and el.attrs.get("id") == nav_id
                and el is not menu), None)
    if nav is None:
        return []
    anchor = next((el for el in nav.iter() if el.tag == "a" and el.text() == anchor_text), None)
    if anchor is None:
        return []
    seen_anchor = False
    for el in root.iter():
        if el is anchor:
            seen_anchor = True
        elif seen_anchor and el.tag == "ul":
            return [a.text() for a in el.find_all("a")]
    return []


def link_hrefs(html: str) -> list:
    """The ``href`` value of every ``a`` element, as written, in document order."""
    return [el.attrs["href"] for el in parse(html).iter()
            if el.tag == "a" and el.attrs.get("href") is not None]


def article_paragraphs(html: str):
    """Readable paragraphs of the first ``article`` element, or None without one.

    Every ``div`` inside the article is removed with its contents; the result is
    the text of each remaining ``p`` without a ``style`` attribute.
    """
    root = parse(html)
    article = root.find("article")
    if article is None:
        return None
    out = []
    stack = [article]
    while stack:
        el = stack.pop()
        if el.tag == "div":
            continue
        if el.tag == "p" and "style" not in el.attrs:
            out.append(el.text())
        stack.extend(c for c in reversed(el.children) if isinstance(c, Element))
    return out


# --- dictionary pages ------------------------------------------------------

NO_THESAURUS = "Tiada maklumat tesaurus"
DERIVED_LABEL = "Kata Terbitan : "
BOLD_STYLE = "font-weight:bold;"


def dictionary_fields(html: str) -> dict:
    """Raw fields of one dictionary page, before Spark-side cleaning.

    * ``definition``: text of the first ``div.tab-content`` (None if absent)
    * ``no_thesaurus``: some ``b`` text contains the no-thesaurus notice
    * ``pos_raw``: for each ``font[color=blue]`` the text of its first ``i``,
      and for each ``i`` the text of its first ``font[color=blue]``
    * ``bold``: texts of spans whose style contains ``font-weight:bold;``
    * ``has_derived``: a ``b`` whose whole text is ``Kata Terbitan : ``
    * ``derived``: anchor texts of the first ``i`` after that ``b``
    """
    root = parse(html)
    elements = list(root.iter())
    definition = None
    no_thesaurus = False
    pos_raw = []
    bold = []
    label_index = None
    for idx, el in enumerate(elements):
        tag = el.tag
        if tag == "div" and definition is None and el.has_class("tab-content"):
            definition = el.text()
        elif tag == "b":
            if NO_THESAURUS in el.text():
                no_thesaurus = True
            if label_index is None and el.raw_text() == DERIVED_LABEL:
                label_index = idx
        elif tag == "font" and el.attrs.get("color") == "blue":
            first_i = el.find("i")
            if first_i is not None:
                pos_raw.append(first_i.text())
        elif tag == "span" and BOLD_STYLE in (el.attrs.get("style") or ""):
            bold.append(el.text())
        if tag == "i":
            first_font = next((f for f in el.iter() if f.tag == "font" and f is not el
                               and f.attrs.get("color") == "blue"), None)
            if first_font is not None:
                pos_raw.append(first_font.text())
    derived = None
    if label_index is not None:
        nxt = next((el for el in elements[label_index + 1:] if el.tag == "i"), None)
        derived = [] if nxt is None else [a.text() for a in nxt.find_all("a")]
    return {
        "definition": definition,
        "no_thesaurus": no_thesaurus,
        "pos_raw": pos_raw,
        "bold": bold,
        "has_derived": label_index is not None,
        "derived": derived,
    }
