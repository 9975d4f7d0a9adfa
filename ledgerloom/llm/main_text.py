"""Main text of web pages by wrappers inferred per host.

The pages of a host share a template.  Its *wrapper* is a union-free regular
expression over block elements, inferred by aligning one page after another.
A page is a wrapper that matches itself; where the next one differs, the
mismatch is resolved: an element that only some pages have becomes optional, a
run or a return to an earlier element becomes a repeated group, and text
becomes a slot.  Every element occurs once in the expression of its parent, so
a wrapper stays small however many pages it has seen, and two wrappers can be
aligned just like a wrapper and a page.  Each task folds its own pages; the
few partial wrappers of a host are then aligned with each other.

The wrapper tells which text is the article's.  A slot with the same text on
every page that has it, optional ones included, is the template's, unless it is
a heading and the expression goes on with varying text: then it is the
article's own.  In a repeated group, such as an article's paragraphs, single
sentences that no page of many lacks are the template's.  Copies of an article
count as one page.
Names supplement this: slots are sought inside ``article`` (or ``main``)
elements, or else in all of the body, without the elements that are menus,
headers, footers, sidebars, notices, adverts, forms or comments by name or
class, and in the body without slots that are mostly links.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import stored

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form frameset "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav noscript ol optgroup option p pre section select summary table "
    "tbody td tfoot th thead tr ul iframe object svg template textarea button title".split())
#: Elements that are never article text.
DROPPED = frozenset("aside button dialog fieldset footer form head iframe menu nav noscript object option select svg template textarea title".split())
#: Words in a class, id or role that say the same of any other element.
MARKERS = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo promoted "
    "promotion related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split())
#: Those that also name the layout around a page's main content.
LAYOUT = frozenset("form navbar search sidebar toolbar widget".split())
#: Elements whose end tag may be missing: an element on the left ends when one
#: on the right opens.
ENDS = {"p": BLOCKS - {"option", "optgroup"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
        "td": {"td", "th", "tr", "tbody"}, "th": {"td", "th", "tr", "tbody"}, "option": {"option", "optgroup"}, "head": {"body"}}
EMPTY = frozenset({"hr"})
ROOTS = ("article", "main")
#: Elements that introduce what follows them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup dt th caption legend figcaption summary".split())
#: Different pages that must have the same text in a slot to make it a part of the template.
FEW = 3
#: The same for one text among others in a repeated group; it also needs this many words,
#: and all such texts together may hold no more than this share of the group.
MANY, SENTENCE, SHARED = 10, 5, 0.25

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^<>\"']|\"[^\"<]*\"|'[^'<]*')*+>|[^>]*>)"
    r"|<[!?/][^>]*>", re.S | re.I)
_ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


def _label(name: str, attributes: str) -> str:
    """An element's name with the markers it carries."""
    if "=" not in attributes:
        return name
    values = [(m[2] or m[3] or m[4] or "").lower() for m in _ATTRIBUTE.finditer(attributes)]
    # Long-lived containers have classes such as "no-sidebar": only whole names count.
    split = r"\s+" if name in ("article", "main", "body", "html") else r"[^a-z]+"
    found = sorted(MARKERS.intersection(w for v in values for w in re.split(split, v)))
    return ".".join([name, *found])


def blocks_of(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The blocks of text of a page in order, as (path of labels, text,
    characters inside links).  White space is reduced to single spaces and
    character references are decoded.  Inline elements do not end a block."""
    out: list[tuple[tuple[str, ...], str, int]] = []
    # Labels once each, however deep elements of one kind are nested.
    path: list[str] = []
    names: list[str] = []
    depths: list[int] = []
    parts: list[str] = []
    linked, in_link = 0, False

    def flush() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                out.append((tuple(path), text, linked))
            parts.clear()
        linked = 0

    at = 0
    for tag in _MARKUP.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            if in_link:
                linked += tag.start() - at
        at = tag.end()
        name = tag["name"]
        if name is None:
            continue
        name = name.lower()
        if name not in BLOCKS:
            if name == "a":
                in_link = not tag["end"]
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        if tag["end"]:
            if name in names:
                keep = len(names) - 1 - names[::-1].index(name)
                del path[depths[keep]:], names[keep:], depths[keep:]
            continue
        while names and name in ENDS.get(names[-1], ()):
            names.pop()
            del path[depths.pop():]
        if name not in EMPTY:
            names.append(name)
            depths.append(len(path))
            label = _label(name, tag["attributes"])
            if label not in path:
                path.append(label)
    parts.append(page[at:])
    flush()
    return out


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def _in_root(path: tuple[str, ...]) -> bool:
    return any(x.split(".")[0] in ROOTS for x in path)


def _content_keys(blocks: list[tuple[tuple[str, ...], str, int]]) -> list[str]:
    """Hashes of a page's text inside ``ROOTS`` and of all its text, without
    links and the elements that are dropped by name."""
    def content(path: tuple[str, ...]) -> bool:
        return not any({*x.split(".")} & (DROPPED | MARKERS) - LAYOUT for x in path)

    own = [(path, text) for path, text, linked in blocks if 2 * linked <= len(text) and content(path)]
    parts = [text for path, text in own if _in_root(path)], [text for _, text in own]
    return [_digest("\n".join(x)) for x in parts]


class Wrapper:
    """One element of a wrapper: its children in groups, and its text slot.

    ``groups`` are lists of labels in page order; the labels of a group in
    ``repeated`` come any number of times in any order.  ``seen`` counts the
    element's occurrences, so a child seen less often than its parent is
    optional.  ``after`` has the labels that come next after each one.
    ``pages`` marks up to ``MANY`` pages of different text that have text here:
    copies of a page do not make its text a part of the template.  ``common``
    has digests and lengths of the sentences that all pages with text here
    share, and ``shown`` the number of these pages."""

    def __init__(self):
        self.seen = self.chars = self.linked = self.shown = 0
        self.common: dict[str, int] = {}
        self.after: dict[str, set[str]] = {}
        self.text: str | None = None
        self.fixed = True
        self.pages: set[str] = set()
        self.groups: list[list[str]] = []
        self.repeated: set[str] = set()
        self.children: dict[str, Wrapper] = {}

    def align(self, labels: list[str]) -> None:
        """Fits a sequence of child labels into the expression."""
        at, before = 0, None
        for label in labels:
            place = next((i for i, g in enumerate(self.groups) if label in g), None)
            if place is None:  # new: optional, after the last match
                at = at + 1 if before is not None else at
                self.groups.insert(at, [label])
                self.children[label] = Wrapper()
            elif before is not None and (place < at or label == before):  # a return: all since then repeats
                merged = [x for g in self.groups[place:at + 1] for x in g]
                self.groups[place:at + 1] = [merged]
                self.repeated.update(merged)
                at = place
            else:
                at = place
            before = label

    def close(self, labels: list[str]) -> None:
        """Aligns all children of one occurrence."""
        self.align(labels)
        for label, following in zip(labels, labels[1:]):
            self.after.setdefault(label, set()).add(following)

    def varies(self) -> bool:
        """Whether any text in the element differs between its occurrences."""
        return (self.text is not None and not self.fixed) or any(c.varies() for c in self.children.values())

    def introduces(self, label: str) -> bool:
        """Whether a child is followed by varying text, fixed elements between
        the two aside."""
        seen, todo = {label}, [label]
        while todo:
            following = self.after.get(todo.pop(), set()) - seen
            if any(self.children[x].varies() for x in following):
                return True
            seen |= following
            todo += following
        return False

    def add_text(self, text: str, linked: int, page: str) -> None:
        self.shown = 1
        if len(text.split(None, SENTENCE)) >= SENTENCE:
            self.common[_digest(text)] = len(text)
        self.pages.add(page)
        self.fixed = self.fixed and self.text in (None, text)
        self.text = text if self.fixed else ""
        self.chars += len(text)
        self.linked += linked

    def merge(self, other: Wrapper) -> None:
        """Aligns another wrapper with this one."""
        self.align([x for g in other.groups for x in (g * 2 if g[0] in other.repeated else g)])
        if self.shown and other.shown:
            self.common = {k: n for k, n in self.common.items() if k in other.common}
        elif other.shown:
            self.common = dict(other.common)
        for label, following in other.after.items():
            self.after.setdefault(label, set()).update(following)
        self.shown += other.shown
        self.seen += other.seen
        self.chars += other.chars
        self.linked += other.linked
        self.pages = set(sorted(self.pages | other.pages)[:MANY])
        if other.text is not None:
            self.fixed = self.fixed and other.fixed and self.text in (None, other.text)
            self.text = other.text if self.fixed else ""
        for label, child in other.children.items():
            self.children[label].merge(child)

    def add_page(self, blocks: list[tuple[tuple[str, ...], str, int]]) -> None:
        """Aligns a page, given as its blocks of text."""
        page = Wrapper()
        page.seen = 1
        inside, whole = _content_keys(blocks)
        open_path: tuple[str, ...] = ()
        nodes, orders = [page], [[]]
        for path, text, linked in blocks:
            same = 0
            while same < min(len(path), len(open_path)) and path[same] == open_path[same]:
                same += 1
            if path == open_path and path:  # the same kind of block again
                same -= 1
            while len(nodes) > same + 1:
                nodes.pop().close(orders.pop())
            for label in path[same:]:
                orders[-1].append(label)
                child = nodes[-1].children.get(label)
                if child is None:
                    nodes[-1].align([*orders[-1]])
                    child = nodes[-1].children[label]
                child.seen += 1
                nodes.append(child)
                orders.append([])
            nodes[-1].add_text(text, linked, inside if _in_root(path) else whole)
            open_path = path
        while nodes:
            nodes.pop().close(orders.pop())
        self.merge(page)

    def expression(self) -> str:
        """The wrapper in writing: ``?`` optional, ``+`` repeated, ``#`` text."""
        parts = ["#"] if self.text is not None else []
        for group in self.groups:
            inner = " ".join(f"{x}({self.children[x].expression()})" + "?" * (self.children[x].seen < self.seen or len(group) > 1) for x in group)
            parts.append(f"[{inner}]+" if group[0] in self.repeated else inner)
        return " ".join(parts)

    def dump(self) -> list:
        return [self.seen, self.chars, self.linked, self.shown, self.common, self.text, self.fixed, self.groups,
                {k: sorted(v) for k, v in self.after.items()}, sorted(self.pages), sorted(self.repeated),
                {k: v.dump() for k, v in self.children.items()}]

    @classmethod
    def load(cls, data: list) -> Wrapper:
        out = cls()
        *plain, after, pages, repeated, children = data
        out.seen, out.chars, out.linked, out.shown, out.common, out.text, out.fixed, out.groups = plain
        out.after = {k: set(v) for k, v in after.items()}
        out.pages = set(pages)
        out.repeated, out.children = set(repeated), {k: cls.load(v) for k, v in children.items()}
        return out

    def slots(self, path: tuple[str, ...] = ()) -> Iterator[tuple[tuple[str, ...], Wrapper]]:
        if self.text is not None:
            yield path, self
        for label, child in self.children.items():
            yield from child.slots((*path, label))


def template_texts(wrapper: Wrapper, path: tuple[str, ...]) -> list[str] | None:
    """Digests of the texts in a slot that are the template's; None for all."""
    elements = [wrapper]
    for label in path:
        elements.append(elements[-1].children[label])
    slot = elements[-1]
    if slot.fixed:
        if len(slot.pages) < FEW:
            return []
        name = path[-1].split(".")[0] if path else ""
        # Outside the article's element, the same first heading on all pages names the site.
        if name not in HEADINGS or (name == "h1" and not _in_root(path)):
            return None
        # An element around the heading alone stands for it.
        for parent, element, label in zip(elements[-2::-1], elements[:0:-1], reversed(path)):
            if element.varies():
                break
            if parent.introduces(label) or (parent.text is not None and not parent.fixed):
                return []
        return None
    shared = sum(slot.common.values()) * slot.shown
    is_template = path and path[-1] in elements[-2].repeated and len(slot.pages) >= MANY and shared <= SHARED * slot.chars
    return sorted(slot.common) if is_template else []


def _holders(wrapper: Wrapper) -> set[tuple[str, ...]]:
    """Paths of the elements that hold at least half of all text outside links."""
    held: dict[tuple[str, ...], int] = {}
    for path, slot in wrapper.slots():
        for i in range(len(path) + 1):
            held[path[:i]] = held.get(path[:i], 0) + slot.chars - slot.linked
    return {path for path, chars in held.items() if 2 * chars >= held[()] > 0}


def _is_article(path: tuple[str, ...], root: str | None, holders: set[tuple[str, ...]], any_holder: bool = False) -> bool:
    """Whether the path leads through ``root``, if given, and no element on it
    is dropped.  Outside ``root``, an element that holds most of the text is
    no sidebar or form, whatever its name; with ``any_holder`` it is nothing
    else of the kind either."""
    names = [x.split(".")[0] for x in path]
    if root is not None and root not in names:
        return False
    inside = names.index(root) if root is not None else len(names)

    def dropped(i: int) -> bool:
        name, *markers = path[i].split(".")
        said = {*markers, *({name} & DROPPED), *({"header"} if name == "header" and i < inside else ())}
        return bool(said) and not (i < inside and path[:i + 1] in holders and (any_holder or said <= LAYOUT))

    return not any(dropped(i) for i in range(len(path)))


def article_slots(wrapper: Wrapper) -> dict[str, dict[str, list[str]]]:
    """The slots to take, by role: their paths, each with the digests of the
    texts to leave out.  A page takes those of the first role of which it has
    any: ``article`` and ``main`` elements, the same inside an element that is
    dropped elsewhere but holds most of the text, ``body``."""
    slots, holders = list(wrapper.slots()), _holders(wrapper)

    def own(found: list[tuple[str, ...]]) -> dict[str, list[str]]:
        template = {"/".join(path): template_texts(wrapper, path) for path in found}
        return {path: texts for path, texts in template.items() if texts is not None}

    out = {root: own([p for p, _ in slots if _is_article(p, root, holders)]) for root in ROOTS}
    out |= {f"held {root}": own([p for p, _ in slots if _is_article(p, root, holders, True)]) for root in ROOTS}
    out["body"] = own([p for p, s in slots if _is_article(p, None, holders) and 2 * s.linked <= s.chars])
    return out


def _host(url: str) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(host, pages, wrapper, slots) of every host: its number of pages, the
    wrapper in writing, and JSON of the slots that hold articles."""
    source = pages.select(_host(url_column).alias("host"), F.col(html_column).alias("html"))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Wrapper] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                known.setdefault(host, Wrapper()).add_page(blocks_of(page.as_py() or ""))
        yield pa.RecordBatch.from_pydict({"host": pa.array(known, pa.string()),
                                          "part": pa.array([json.dumps(w.dump()) for w in known.values()], pa.string())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host, wrapper = None, Wrapper()

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"host": [host], "pages": [wrapper.seen], "wrapper": [wrapper.expression()],
                                               "slots": [json.dumps(article_slots(wrapper))]})

        for batch in batches:
            for name, part in zip(batch.column("host").to_pylist(), batch.column("part")):
                if name != host:
                    if host is not None:
                        yield done()
                    host, wrapper = name, Wrapper()
                wrapper.merge(Wrapper.load(json.loads(part.as_py())))
        if host is not None:
            yield done()

    parts = source.mapInArrow(fold, "host string, part string")
    return parts.repartition("host").sortWithinPartitions("host", "part").mapInArrow(join, "host string, pages bigint, wrapper string, slots string")


def extract_main_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """One row per row of ``pages``: id, url and ``text``, the blocks of the
    article joined by line feeds, empty if there are none.

    Pages whose url names no host share one wrapper.  A NULL html is an empty
    page; NULL ids and repeated rows are pages like any other; other columns
    are not read.  Whole pages are read, twice: once for the wrappers."""
    wrappers = stored(infer_wrappers(pages, url_column, html_column).select(F.col("host").alias("known"), "slots"), "wrappers")
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"), _host(url_column).alias("host"))
    source = source.join(wrappers, F.col("host") == F.col("known"), "left").drop("known", "host")
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roles: dict[str, dict[str, dict[str, list[str]]]] = {}
        for batch in batches:
            texts = []
            for page, slots in zip(batch.column("html"), batch.column("slots").to_pylist()):
                if slots not in roles:
                    if len(roles) > 1000:
                        roles.clear()
                    roles[slots] = json.loads(slots)
                blocks = [("/".join(path), text) for path, text, _ in blocks_of(page.as_py() or "")]
                taken: list[str] = []
                for paths in roles[slots].values():
                    taken = taken or [text for path, text in blocks if path in paths and not (paths[path] and _digest(text) in paths[path])]
                texts.append("\n".join(taken))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    return source.mapInArrow(run, f"id {kind}, url string, text string").toDF(id_column, url_column, "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of ``pages`` and its length."""
    found = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
