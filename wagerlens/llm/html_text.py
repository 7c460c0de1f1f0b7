"""Web pages as the text a reader sees, laid out: blocks apart, lists marked, table cells aligned.

The builder opens and closes elements as HTML does, with the tags that authors leave out (``</p>``, ``</li>``,
``<tr>`` ...). Elements are laid out as they close, so a page's tree is never held whole. Each task turns
its pages one at a time.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WIDEST_ALIGNED = 60  # characters
MOST_SPANNED = 1000  # columns or rows that one cell may cover, as in browsers

_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_RAW = set("script style textarea title xmp iframe noembed noframes".split())
_UNSEEN = set("head script style template title noscript iframe noembed noframes datalist object audio video canvas".split())
_UNSEEN_INSIDE = {"svg": {"desc", "metadata", "defs", "symbol"}, "math": {"annotation", "annotation-xml"}}
_SPACED = set("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr form fieldset".split())
_BLOCKS = _SPACED | set("address article aside body center dd details div dt figcaption footer header html legend li main "
                        "menu nav option section summary tr caption thead tbody tfoot td th text".split())  # "text" is a label in an svg
# What the start of an element ends, and the elements that shield what lies outside them.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "option": ({"option"}, {"select"}), "tr": ({"tr", "caption"}, {"table"}),
         "td": ({"td", "th", "caption"}, {"table"}), "th": ({"td", "th", "caption"}, {"table"}),
         **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "caption"}, {"table"}))}
_P_ENDERS = _BLOCKS - set("option tr td th caption thead tbody tfoot html body legend text".split())
_HEAD_PARTS = set("head title meta link base style script template noscript".split())

_TAG = re.compile(r"<(?:!--|(/?)([a-zA-Z][^\s/>]*)|[!?/])")
_STOP = re.compile(r"[\"'>]")
_ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_NUMBER = re.compile(r"\s*(-?\d{1,9})")
_WHITE = re.compile(r"[ \t\n\r\f]+")


def attributes(name: str, tag: str) -> dict[str, str]:
    """Values by lower-cased name; of equal names the first counts."""
    found: dict[str, str] = {}
    for match in _ATTRIBUTE.finditer(tag, len(name) + 1):
        found.setdefault(match[1].lower(), html.unescape(match[2] or match[3] or match[4] or ""))
    return found


def _hiding(values: dict[str, str]) -> tuple[bool, bool | None]:
    """Whether an element with these attributes is left out with all it holds, and whether it sets its text visible or not."""
    if "hidden" in values and values["hidden"].strip().lower() != "until-found":
        return True, None
    style = {}
    for declaration in values.get("style", "").lower().split(";"):
        name, _, value = declaration.partition(":")
        style[name.strip()] = value.partition("!")[0].strip()
    return style.get("display") == "none", {"visible": True, "hidden": False, "collapse": False}.get(style.get("visibility", ""))


def _number(value: str | None, default: int) -> int:
    found = _NUMBER.match(value or "")
    return int(found[1]) if found else default


def tags(page: str) -> Iterator[tuple[str, str, str]]:
    """("text", text, ""), ("start", name, tag) and ("end", name, tag) in order, in one pass over the page."""
    at, lost = 0, set()  # quotes that close nowhere further on
    foreign = 0  # open svg and math elements, in which "/>" ends an element
    while match := _TAG.search(page, at):
        if match.start() > at:
            yield "text", page[at:match.start()], ""
        name = (match[2] or "").lower()
        if match[0] == "<!--":
            end = page.find("-->", match.start() + 2)
            at = len(page) if end < 0 else end + 3
            continue
        stop = match.end()
        while (found := _STOP.search(page, stop)) and name and found[0] != ">":
            close = -1 if found[0] in lost else page.find(found[0], found.end())
            if close < 0:
                lost.add(found[0])
            stop = found.end() if close < 0 else close + 1
        if not found:
            return  # a tag that never ends hides the rest
        at = page.find(">", found.start()) + 1
        if not name:
            continue
        tag = page[match.start():at]
        yield ("end" if match[1] else "start"), name, tag
        closed = tag.endswith("/>") and (foreign or name in _UNSEEN_INSIDE)
        if closed and not match[1]:
            yield "end", name, tag
        elif name in _UNSEEN_INSIDE:
            foreign = max(0, foreign + (-1 if match[1] else 1))
        if name in _RAW and not match[1] and not closed:
            close = re.compile(f"</{name}(?=[\\s/>])", re.I).search(page, at)
            end = close.start() if close else len(page)
            if name == "textarea":
                yield "text", page[at:end], ""
            at = end
    if at < len(page):
        yield "text", page[at:], ""


class _Flow:
    """Text under way, with the line ends that are due before the next of it."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.due = 0
        self.blank = True  # no text on this line yet

    def apart(self, lines: int) -> None:
        self.due = max(self.due, lines)
        self.blank = True

    def text(self, text: str, kept: bool = False) -> None:
        if not kept:
            text = _WHITE.sub(" ", text)
            if self.blank or self.parts and self.parts[-1].endswith(" "):
                text = text.lstrip(" ")
        if text:
            if self.parts and self.due:
                self.parts.append("\n" * self.due)
            self.due, self.blank = 0, False
            self.parts.append(text)

    def done(self) -> str:
        return re.sub(r" +(?=\n|\Z)", "", "".join(self.parts)).strip("\n")


def _aligned(rows: list[list[str]], widest: int) -> str:
    widths: list[int] = []
    for row in rows:
        widths += [0] * (len(row) - len(widths))
        for k, cell in enumerate(row):
            widths[k] = max(widths[k], len(cell))
    return "\n".join("  ".join(
        c.ljust(widths[k]) if widths[k] <= widest else c for k, c in enumerate(row)).rstrip() for row in rows if any(row))


class _Page:
    def __init__(self, widest: int = WIDEST_ALIGNED) -> None:
        self.widest = widest
        self.open: list[tuple[str, bool, bool]] = []  # name, whether this element hides its content, and visibility outside it
        self.visible = True  # unlike a hidden element, one that isn't visible may hold others that are
        self.count: Counter[str] = Counter()  # of open elements by name
        self.hidden = self.pre = 0
        self.flows = [_Flow()]
        self.tables: list[list[list[str]]] = []
        self.below: list[dict[int, int]] = []  # for each table, the last row that a cell covers in a column
        self.spans: list[tuple[int, int]] = []  # columns and rows of each open cell
        self.lists: list[int | None] = []

    def start(self, name: str, tag: str) -> None:
        if name in ("html", "body") and any(n == name for n, *_ in self.open[:3]):
            return
        if self.open and name not in _HEAD_PARTS and any(n == "head" for n, *_ in self.open[:3]):
            self.end("head")
        if name in _P_ENDERS:
            self._close({"p"}, {"table", "td", "th", "li", "button", "object"})
        if name in _ENDS:
            self._close(*_ENDS[name])
        if name in ("td", "th") and self.tables and self.open[-1][0] != "tr":
            self.start("tr", "<tr>")
        values = attributes(name, tag)
        left_out, visible = _hiding(values)
        hides = name in _UNSEEN or left_out or any(self.count[n] and name in inside for n, inside in _UNSEEN_INSIDE.items())
        if name in _VOID:
            if not self.hidden and not hides and name in ("br", "hr"):
                flow = self.flows[-1]
                flow.due, flow.blank = (flow.due + 1 if name == "br" else 2), True
            return
        self.open.append((name, hides, self.visible))
        self.visible = self.visible if visible is None else visible
        self.count[name] += 1
        self.hidden += hides
        if self.hidden:
            return
        if name in _BLOCKS:
            nested = name in ("ul", "ol") and self.lists
            self.flows[-1].apart(2 if name in _SPACED and not nested else 1)
        if name == "pre":
            self.pre += 1
        elif name == "table":
            self.tables.append([])
            self.below.append({})
        elif name in ("thead", "tbody", "tfoot") and self.tables:
            self.below[-1].clear()
        elif name == "tr" and self.tables:
            self.tables[-1].append([])
        elif name in ("ul", "ol", "menu"):
            self.lists.append(_number(values.get("start"), 1) if name == "ol" else None)
        if name in ("li", "td", "th", "table"):
            self.flows.append(_Flow())
            if name in ("td", "th"):
                columns, rows = _number(values.get("colspan"), 1), _number(values.get("rowspan"), 1) or MOST_SPANNED
                self.spans.append((min(max(1, columns), MOST_SPANNED), min(max(1, rows), MOST_SPANNED)))

    def end(self, name: str) -> None:
        if name == "br":
            self.start("br", "<br>")
        elif name == "p" and not self.count["p"]:
            self.flows[-1].apart(2)
        else:
            self._close({name}, {"table"} if name in ("p", "li", "div", "span", "b", "i", "a") else set())

    def _close(self, names: set[str], shields: set[str]) -> None:
        """Close the outermost open element of ``names`` that no shield covers, with all it holds."""
        if not any(self.count[name] for name in names):
            return
        found = None
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name in names:
                found = k
                if name not in ("td", "th", "tr"):
                    break
            if name in shields:
                break
        if found is not None:
            while len(self.open) > found:
                self._pop()

    def _pop(self) -> None:
        name, hides, self.visible = self.open.pop()
        self.count[name] -= 1
        if self.hidden:
            self.hidden -= hides
            return
        columns, rows = self.spans.pop() if name in ("td", "th") else (1, 1)
        if name in ("li", "td", "th", "table"):
            flow = self.flows.pop()
            text = flow.done()
            if name == "li":
                mark = "- "
                if self.lists and self.lists[-1] is not None:
                    mark, self.lists[-1] = f"{self.lists[-1]}. ", self.lists[-1] + 1
                text = mark + text.replace("\n", "\n" + " " * len(mark)) if text else ""
            elif name == "table":
                text = "\n".join(t for t in (text, _aligned(self.tables.pop(), self.widest)) if t)
                self.below.pop()
            elif self.tables and self.tables[-1]:
                self._skip_covered()
                row = self.tables[-1][-1]
                if rows > 1:
                    self.below[-1].update(dict.fromkeys(range(len(row), len(row) + columns), len(self.tables[-1]) + rows - 2))
                row += [" ".join(text.split("\n")).strip(), *[""] * (columns - 1)]
                text = ""
            if text:
                self.flows[-1].text(text, kept=True)
        if name == "pre":
            self.pre -= 1
        elif name in ("ul", "ol", "menu"):
            self.lists.pop()
        if name in _BLOCKS:
            self.flows[-1].apart(2 if name in _SPACED and not (name in ("ul", "ol") and self.lists) else 1)

    def _skip_covered(self) -> None:
        """Leave the row's next columns empty where cells of earlier rows cover them."""
        rows, below = self.tables[-1], self.below[-1]
        while below.get(len(rows[-1]), -1) >= len(rows) - 1:
            rows[-1].append("")

    def text(self, text: str) -> None:
        if not self.hidden and self.visible:
            text = html.unescape(text)
            self.flows[-1].text(text, kept=self.pre > 0 and bool(text.strip("\n")))

    def done(self) -> str:
        while self.open:
            self._pop()
        return self.flows[0].done().strip()


def visible_text(page: str | None, widest: int = WIDEST_ALIGNED) -> str:
    """The visible text of a page; empty for a null or empty page. See :func:`extract_text`."""
    built = _Page(widest)
    for kind, value, tag in tags(page or ""):
        if kind == "text":
            built.text(value)
        elif kind == "start":
            built.start(value, tag)
        else:
            built.end(value)
    return built.done()


def _texts(widest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, 256):
                part = batch.slice(a, 256)
                texts = [visible_text(page.as_py(), widest) for page in part.column("html")]
                yield pa.RecordBatch.from_arrays([part.column("page_id"), pa.array(texts, pa.string())], names=["page_id", "text"])
    return run


def extract_text(pages: DataFrame, widest: int = WIDEST_ALIGNED) -> DataFrame:
    """(page_id, text) for each row of ``pages`` (page_id, html); a null page gives an empty text.

    Table cells are padded to the width of their column, except in columns with a cell of over ``widest`` characters, as
    tables that only lay out a page would swell. Text that a click reveals, as in a closed ``details``, counts as visible.
    """
    return pages.select("page_id", "html").mapInArrow(
        _texts(widest), f"page_id {pages.schema['page_id'].dataType.simpleString()}, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of the whole pages table."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
