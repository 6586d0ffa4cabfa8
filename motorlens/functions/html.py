"""Per-page HTML scanning, run inside Spark tasks on Arrow batches.

One pass over a page's markup gives both the offer links (for search
pages) and the thirteen offer fields (for offer pages).  Markup is read
the way a browser builds its tree, as far as these fields can tell:

* tag and attribute names ignore case, entities are decoded, and the
  first of repeated attributes wins;
* comments, and text inside ``<script>`` and ``<style>``, are not elements;
* void elements (``<img>``, ``<br>`` ...) have no content, and a
  self-closing slash on other tags is ignored;
* a ``<p>`` is closed implicitly by a following ``<p>`` or block start
  tag, and a stray ``</p>`` makes an empty paragraph;
* an end tag closes the nearest open element of its name, unless a
  structural element stands in between.

Only the standard library is used, so the module ships to executors as
plain Python.
"""

from __future__ import annotations

from html.parser import HTMLParser

OFFER_LINK_MARKER = "/osobowe/oferta/"

# Offer headline fields: the first element with a class token containing
# the fragment gives all of its descendant text.
HEADLINE_CLASS_FRAGMENTS = {
    "producer": "offer-titl",
    "price": "offer-price__numbe",
    "price_currency": "offer-price__currenc",
}

# Offer detail fields: the second descendant <p> of the first <div> whose
# data-testid is the value.  The site spells the door count 'dour_count';
# 'door_count' is accepted when that is absent.
DETAIL_TEST_IDS = {
    "year": "year",
    "model": "model",
    "version": "version",
    "doors": "dour_count",
    "seats": "nr_seats",
    "color": "color",
    "isUsed": "new_used",
    "mileage": "mileage",
    "no_accident": "no_accident",
    "origin": "country_origin",
}
DOORS_FALLBACK_TEST_ID = "door_count"

EXTRACTED_TEST_IDS = [*DETAIL_TEST_IDS.values(), DOORS_FALLBACK_TEST_ID]

OFFER_FIELDS = list(HEADLINE_CLASS_FRAGMENTS) + list(DETAIL_TEST_IDS)

_VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link "
    "meta param source track wbr".split()
)
_CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl "
    "fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
    "hr listing main menu nav ol p plaintext pre search section summary "
    "table ul xmp".split()
)
_SCOPE_STOP = frozenset(
    "applet caption html table td th marquee object template".split()
)
_BUTTON_SCOPE_STOP = _SCOPE_STOP | {"button"}
_SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body "
    "br button caption center col colgroup dd details dir div dl dt embed "
    "fieldset figcaption figure footer form frame frameset h1 h2 h3 h4 h5 h6 "
    "head header hgroup hr html iframe img input keygen li link listing main "
    "marquee menu meta nav noembed noframes noscript object ol p param "
    "plaintext pre script search section select source style summary table "
    "tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)
_BLOCK_END = frozenset(
    "address applet article aside blockquote body button center dd details "
    "dialog dir div dl dt fieldset figcaption figure footer form header "
    "hgroup html li listing main marquee menu nav object ol pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


class _Open:
    __slots__ = ("tag", "collect", "testids", "p_seen")

    def __init__(self, tag: str):
        self.tag = tag
        self.collect: list[str] | None = None  # field keys this element feeds
        self.testids: list[str] | None = None  # test ids this div answers for
        self.p_seen = 0


class PageScanner(HTMLParser):
    """Collects offer links and offer fields from one page."""

    # Tags inside these elements are text or, in a template, not on the page.
    CDATA_CONTENT_ELEMENTS = (
        "script", "style", "textarea", "title", "iframe", "xmp", "noembed", "noframes", "template",
    )

    def __init__(self, want_links: bool = True, want_fields: bool = True,
                 link_marker: str = OFFER_LINK_MARKER):
        super().__init__(convert_charrefs=True)
        self.want_links = want_links
        self.want_fields = want_fields
        self.link_marker = link_marker
        self.links: list[str] = []
        self._stack: list[_Open] = []
        self._text: dict[str, list[str]] = {}
        self._active: list[str] = []
        self._headline_left = dict(HEADLINE_CLASS_FRAGMENTS) if want_fields else {}
        self._testids_left = set(EXTRACTED_TEST_IDS) if want_fields else set()
        self._testid_found: set[str] = set()
        self._testid_text: dict[str, list[str]] = {}

    # -- tree maintenance -------------------------------------------------

    def _has_in_scope(self, tag: str, stop: frozenset) -> bool:
        for node in reversed(self._stack):
            if node.tag == tag:
                return True
            if node.tag in stop:
                return False
        return False

    def _pop_through(self, tag: str) -> None:
        while self._stack:
            node = self._stack.pop()
            self._finish(node)
            if node.tag == tag:
                return

    def _finish(self, node: _Open) -> None:
        if node.collect:
            for key in node.collect:
                self._active.remove(key)

    def _start_collecting(self, node: _Open, key: str) -> None:
        if node.collect is None:
            node.collect = []
        node.collect.append(key)
        self._text[key] = []
        self._active.append(key)

    def _open_paragraph(self, node: _Open) -> None:
        """Count a new <p> for every open test-id <div> around it."""
        for anc in self._stack:
            if anc.testids:
                anc.p_seen += 1
                if anc.p_seen == 2:
                    for tid in anc.testids:
                        self._start_collecting(node, "#" + tid)

    # -- parser callbacks -------------------------------------------------

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P and self._has_in_scope("p", _BUTTON_SCOPE_STOP):
            self._pop_through("p")
        if tag == "li" and self._has_in_scope("li", _SCOPE_STOP | {"ol", "ul"}):
            self._pop_through("li")
        if tag in _HEADINGS and self._stack and self._stack[-1].tag in _HEADINGS:
            self._finish(self._stack.pop())

        first = {}
        for name, value in attrs:
            if name not in first:
                first[name] = "" if value is None else value

        node = _Open(tag)
        if self.want_links and tag == "a" and "href" in first:
            href = first["href"]
            if self.link_marker in href:
                self.links.append(href)
        if self._headline_left and "class" in first:
            tokens = first["class"].split()
            for key, fragment in list(self._headline_left.items()):
                if any(fragment in t for t in tokens):
                    del self._headline_left[key]
                    self._start_collecting(node, key)
        if tag == "p" and self.want_fields:
            self._open_paragraph(node)
        if tag == "div" and self._testids_left:
            tid = first.get("data-testid")
            if tid in self._testids_left:
                self._testids_left.discard(tid)
                self._testid_found.add(tid)
                node.testids = [tid]

        if tag in _VOID:
            self._finish(node)
        else:
            self._stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # A browser ignores the self-closing slash on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag == "p":
            if self._has_in_scope("p", _BUTTON_SCOPE_STOP):
                self._pop_through("p")
            else:
                node = _Open("p")
                if self.want_fields:
                    self._open_paragraph(node)
                self._finish(node)
            return
        if tag == "br":
            return
        if tag in _HEADINGS:
            for node in reversed(self._stack):
                if node.tag in _HEADINGS:
                    self._pop_through(node.tag)
                    return
                if node.tag in _SCOPE_STOP:
                    return
            return
        if tag in _BLOCK_END:
            if self._has_in_scope(tag, _SCOPE_STOP):
                self._pop_through(tag)
            return
        # Formatting and other inline elements close only when no
        # structural element is open inside them.
        for node in reversed(self._stack):
            if node.tag == tag:
                self._pop_through(tag)
                return
            if node.tag in _SPECIAL:
                return

    def handle_data(self, data):
        for key in self._active:
            self._text[key].append(data)

    def close(self):
        super().close()
        while self._stack:
            self._finish(self._stack.pop())

    # -- results ------------------------------------------------------------

    def _value(self, key: str) -> str | None:
        parts = self._text.get(key)
        return None if parts is None else "".join(parts)

    def fields(self) -> dict[str, str | None]:
        out = {key: self._value(key) for key in HEADLINE_CLASS_FRAGMENTS}
        for field, tid in DETAIL_TEST_IDS.items():
            out[field] = self._value("#" + tid)
        if DETAIL_TEST_IDS["doors"] not in self._testid_found:
            out["doors"] = self._value("#" + DOORS_FALLBACK_TEST_ID)
        return out


def scan_page(html: str | None, want_links: bool = True, want_fields: bool = True,
              link_marker: str = OFFER_LINK_MARKER):
    """Return ``(links, fields)`` for one page; ``None`` markup gives nothing."""
    if html is None:
        return [], {k: None for k in OFFER_FIELDS}
    scanner = PageScanner(want_links, want_fields, link_marker)
    scanner.feed(html)
    scanner.close()
    return scanner.links, scanner.fields()


class FieldInventory(PageScanner):
    """Every test id on a page, and whether its first <div> holds a value to read."""

    def __init__(self):
        super().__init__(want_links=False)
        self._headline_left = {}
        self._testids_left = set()
        self._test_ids: set[str] = set()

    def handle_starttag(self, tag, attrs):
        value = next((value or "" for name, value in attrs if name == "data-testid"), None)
        if value is not None:
            self._test_ids.add(value)
            if tag == "div" and value not in self._testid_found:
                self._testids_left.add(value)
        super().handle_starttag(tag, attrs)

    def readable(self) -> dict[str, bool]:
        return {test_id: "#" + test_id in self._text for test_id in self._test_ids}


def labelled_fields(html: str) -> dict[str, bool]:
    """Test ids on a page, each with whether its value can be read."""
    scanner = FieldInventory()
    scanner.feed(html)
    scanner.close()
    return scanner.readable()


def offer_links(html: str | None, link_marker: str = OFFER_LINK_MARKER) -> list[str]:
    return scan_page(html, True, False, link_marker)[0]


def offer_fields(html: str | None) -> dict[str, str | None]:
    return scan_page(html, False, True)[1]
