"""Main text of web pages by wrappers that are inferred for each host."""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityforge.llm.url_filter import url_parts
from entityforge.sources.workspace import stored, work_dir

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>|[^<]++|<""",
    re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without content; those whose content is no markup; those that start a new block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe template".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Open elements that a new one of the key's kind ends.
ENDS = dict.fromkeys(BLOCKS, {"p"}) | {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table body article section div html".split())
#: Elements that are not main text, and names in class, id or role that mark such an element.
SIDE_TAGS = frozenset("nav aside footer form head button select option svg dialog menu".split()) | RAW
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies disclaimer footer header masthead menu modal nav navbar navigation newsletter notice "
    "notices popup promo promoted promotion related reply replies respond share sharing sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
#: Words after a name that leave its meaning: a ``comment-list`` holds comments, but a ``share-price`` is a price.
HOLDERS = frozenset(
    "area articles bar block body bottom box buttons column consent container content fixed form group icons inline inner item items "
    "left link links list main module outer overlay panel popup posts right row section signup slot text title top unit wrap wrapper".split()
)
#: Names that inside an article mean its own head, which has the title.
HEADS = frozenset(("header", "masthead"))
MAIN_TAGS = ("article", "main")
#: Elements whose names describe the whole page or article, such as ``comments-open``.
WHOLE = ("html", "body", *MAIN_TAGS)
#: Share of the varying text that an element must hold for the search to go on inside it.
MOST = 0.8
#: Levels of a page that its wrapper tells apart; what lies deeper counts as one text.
DEEPEST = 100
#: Parts in which the wrappers of a host are united before all of them are.
PARTS = 64


class Element:
    """An element of a page, or of a wrapper, where it can be optional or repeated.

    ``text`` is the fixed text directly below a leaf named ``#``, or None for a slot whose text varies.
    A long text stands as its beginning and a digest of all of it. The root's is a digest of the
    page, or None once pages differ.
    """

    __slots__ = ("name", "side", "below", "text", "chars", "optional", "repeated")

    def __init__(self, name, side=False, below=None, text=None, chars=0, optional=False, repeated=False):
        self.name, self.side, self.below, self.text = name, side, below or [], text
        self.chars, self.optional, self.repeated = chars, optional, repeated

    def pack(self) -> list:
        return [self.name, self.side, [e.pack() for e in self.below], self.text, self.chars, self.optional, self.repeated]

    @classmethod
    def unpack(cls, x: list) -> Element:
        return cls(x[0], x[1], [cls.unpack(e) for e in x[2]], *x[3:])


def names(rest: str) -> list[list[str]]:
    """The names in a tag's class, id and role, each as its words."""
    values = (m[1] or m[2] or m[3] or "" for m in _NAMES.finditer(rest))
    split = ([w for w in re.split(r"[^a-z]+", name) if w] for value in values for name in value.lower().split())
    return [words for words in split if words]


def marks_side(words: list[str], inside: bool) -> bool:
    """Whether a name says that its element is no main text; ``inside`` an article, a header is its own."""
    last = len(words) - 1
    while last > 0 and (words[last] in HOLDERS or len(words[last]) == 1):
        last -= 1
    return words[last] in SIDE_WORDS and not (inside and words[last] in HEADS)


def parse(page: str) -> Element:
    """The page's elements; unclosed and stray tags are mended as browsers do in common cases."""
    root = Element("")
    stack, opened, at, end = [(root, "")], Counter(), 0, len(page)

    def shut_last(tags: set[str], scopes: frozenset[str] = frozenset()) -> None:
        """End the innermost open element of these kinds, if it isn't outside one of ``scopes``."""
        if tags.isdisjoint(opened):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][1] in tags:
                for _, t in stack[i:]:
                    opened[t] -= 1
                    if not opened[t]:
                        del opened[t]
                del stack[i:]
                return
            if stack[i][1] in scopes:
                return

    while at < end:
        token = _TOKEN.match(page, at)
        at = token.end()
        shut, tag, rest = token.group(1, 2, 3) if token[2] else token.group(4, 5, 6)
        if tag is None:
            if page[token.start()] != "<" or at == token.start() + 1:
                stack[-1][0].below.append(Element("#", text=html.unescape(token[0])))
            continue
        tag = tag.lower()
        if shut:
            shut_last({tag})
            continue
        if tag in ENDS:
            shut_last(ENDS[tag], _SCOPES)
        named, inside = names(rest) if rest else (), "article" in opened or "main" in opened
        side = tag in SIDE_TAGS or (tag not in WHOLE and any(marks_side(n, inside) for n in named)) or (tag == "header" and not inside)
        element = Element(".".join([tag, *sorted({w for n in named for w in n})]) if named else tag, side)
        stack[-1][0].below.append(element)
        if tag in RAW:
            close = re.compile(f"</{tag}[^>]*>", re.I).search(page, at)
            at = close.end() if close else end
        elif tag not in VOID and not rest.endswith("/"):
            stack.append((element, tag))
            opened[tag] += 1
    return root


def steps(element: Element) -> Iterator[tuple[Element, bool]]:
    """The element and what lies below it in page order, at its start (True) and end (False), without what is no main text."""
    waiting = [(element, True)]
    while waiting:
        e, starts = waiting.pop()
        if e.side:
            continue
        yield e, starts
        if starts and e.below:
            waiting.append((e, False))
            waiting.extend((x, True) for x in reversed(e.below))


def digest(text: str) -> str:
    return blake2b(text.encode(), digest_size=16).hexdigest()


def page_wrapper(page: str) -> Element:
    """The wrapper of a single page."""
    out = fold(parse(page))
    out.text = digest(page)
    return out


def fold(element: Element, depth: int = 0) -> Element:
    """A page's own wrapper: neighbours of the same kinds become repeated groups of up to three elements.

    An element DEEPEST levels down has all its text as one.
    """
    if element.name == "#":
        text = " ".join(element.text.split())
        return Element("#", text=text if len(text) <= 80 else f"{text[:80]}… {digest(text)}", chars=len(text))
    if depth == DEEPEST:
        whole = " ".join(e.text for e, _ in steps(element) if e.name == "#")
        return Element(element.name, element.side, [fold(Element("#", text=whole))] if whole.strip() else [])
    below: list[Element] = []
    for child in element.below:
        if child.name != "#" or not child.text.isspace():
            below.append(fold(child, depth + 1))
            for size in (1, 2, 3):
                old, new = below[-2 * size : -size], below[-size:]
                if len(old) == size and [e.name for e in old] == [e.name for e in new]:
                    below[-2 * size :] = [align(a, b, repeated=True) for a, b in zip(old, new)]
                    break
    return Element(element.name, element.side, below)


def align(a: Element, b: Element, repeated: bool = False) -> Element:
    """One wrapper for both: different texts become a slot, elements that only one has are optional."""
    same = a.text if a.text == b.text else None
    out = Element(a.name, a.side, None, same, a.chars + b.chars, a.optional or b.optional, a.repeated or b.repeated or repeated)
    if [e.name for e in a.below] == [e.name for e in b.below]:
        out.below = [align(x, y) for x, y in zip(a.below, b.below)]
        return out
    length = [[0] * (len(b.below) + 1) for _ in range(len(a.below) + 1)]
    for i in range(len(a.below) - 1, -1, -1):
        for j in range(len(b.below) - 1, -1, -1):
            equal = a.below[i].name == b.below[j].name
            length[i][j] = length[i + 1][j + 1] + 1 if equal else max(length[i + 1][j], length[i][j + 1])
    i = j = 0
    while i < len(a.below) or j < len(b.below):
        if i < len(a.below) and j < len(b.below) and a.below[i].name == b.below[j].name:
            out.below.append(align(a.below[i], b.below[j]))
            i, j = i + 1, j + 1
            continue
        from_a = j == len(b.below) or (i < len(a.below) and length[i + 1][j] >= length[i][j + 1])
        lone = a.below[i] if from_a else b.below[j]
        i, j = i + from_a, j + (not from_a)
        lone.optional = True
        out.below.append(lone)
    return out


def expression(element: Element) -> str:
    """The wrapper as a regular expression without alternatives; ``#`` is a text slot."""
    inner = "".join(map(expression, element.below))
    if element.name == "#":
        inner = "#" if element.text is None else element.text
    elif element.name:
        inner = f"<{element.name}>{inner}</>"
    if element.repeated or element.optional:
        inner = f"({inner})" + ("*" if element.repeated and element.optional else "+" if element.repeated else "?")
    return inner


def main_path(wrapper: Element) -> list[str]:
    """Names from the root to the element that holds the main text.

    Text that varies counts, or all text if none does or no two pages differ. The article or main
    element with most of it is taken, or with most text if none of them varies; without such an
    element the search goes down while one element holds MOST of the text and no heading stays behind.
    """

    def weight(e: Element, slots: bool) -> int:
        if e.side:
            return 0
        return (e.chars if not slots or e.text is None else 0) if e.name == "#" else sum(weight(x, slots) for x in e.below)

    slots = wrapper.text is None and weight(wrapper, True) > 0

    def marked(e: Element, path: list[str]) -> Iterator[tuple[tuple[int, int], list[str]]]:
        if e.side:
            return
        if e.name.split(".")[0] in MAIN_TAGS:
            yield (weight(e, slots), weight(e, False)), path
            return
        for x in e.below:
            yield from marked(x, [*path, x.name])

    best = max(marked(wrapper, []), key=lambda x: x[0], default=((0, 0), []))
    if any(best[0]):
        return best[1]
    path, here = [], wrapper
    while here.below:
        top = max(here.below, key=lambda e: weight(e, slots))
        heading = any(e.name[:2] in ("h1", "h2") and not e.side for e in here.below)
        if top.name == "#" or top.repeated or heading or weight(top, slots) < MOST * weight(here, slots) or top.name.split(".")[0] not in BLOCKS:
            break
        path, here = [*path, top.name], top
    return path


def main_blocks(page: str, path: list[str]) -> list[str]:
    """Text of each block of the page's main element; of the whole page if it has no such element."""
    found = [parse(page)]
    whole = found
    for name in path:
        found = [e for x in found for e in x.below if e.name == name]
    blocks: list[list[str]] = [[]]
    for e in found or whole:
        for x, _ in steps(e):
            tag = x.name.split(".")[0]
            if tag == "#":
                blocks[-1].append(x.text)
            elif tag == "br":
                blocks[-1].append(" ")
            elif tag in BLOCKS:
                blocks.append([])
    return [t for b in blocks if (t := " ".join("".join(b).split()))]


def block_hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(errors="replace"), digest_size=8).digest(), "little", signed=True)


def without_frame(blocks: list[str], fixed: set[int]) -> list[str]:
    """The blocks from the first to the last that isn't ``fixed`` text of the host.

    All of them, if these have less than half of the text: then the page is a copy of others.
    """
    own = [i for i, b in enumerate(blocks) if block_hash(b) not in fixed]
    inner = blocks[own[0] : own[-1] + 1] if own else []
    return inner if 2 * sum(map(len, inner)) >= sum(map(len, blocks)) else blocks


def _infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for each host among a task's pages; held wrappers are handed on when many."""
    held: dict[str, Element] = {}
    part = TaskContext.get().partitionId() % PARTS

    def flush() -> pa.RecordBatch:
        packed = [json.dumps(w.pack()) for w in held.values()]
        out = pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array([part] * len(held), pa.int32()), pa.array(packed, pa.string())], ["host", "part", "wrapper"])
        held.clear()
        return out

    for batch in batches:
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            new = page_wrapper(page)
            held[host] = align(held[host], new) if host in held else new
            if len(held) >= 4096:
                yield flush()
    yield flush()


def _united(batches: Iterator[pa.RecordBatch]) -> Element:
    whole = None
    for batch in batches:
        for text in batch.column("wrapper").to_pylist():
            new = Element.unpack(json.loads(text))
            whole = align(whole, new) if whole else new
    return whole


def _unite_part(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.string()), pa.array([json.dumps(_united(batches).pack())])], ["host", "wrapper"])


def _unite(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    whole = _united(batches)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.string()), pa.array([expression(whole)]), pa.array([main_path(whole)], pa.list_(pa.string()))], ["host", "wrapper", "main"])


def host_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """host, wrapper (as an expression) and main (names down to the main element) for every host.

    Each task folds its pages of a host into one wrapper. These are aligned in PARTS groups and then
    once more for each host, so a host with very many pages is no larger than any other.
    """
    rows = pages.where(F.col(html_col).isNotNull()).select(url_parts(F.col(url_col))[0].alias("host"), F.col(html_col).alias("html"))
    parts = rows.mapInArrow(_infer, "host string, part int, wrapper string").groupBy("host", "part").applyInArrow(_unite_part, "host string, wrapper string")
    return parts.groupBy("host").applyInArrow(_unite, "host string, wrapper string, main array<string>")


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different blocks of each page; a row without a block stands for the page itself."""
    for batch in batches:
        hosts, pages, blocks = [], [], []
        for host, page, main in zip(*(batch.column(c).to_pylist() for c in ("host", "html", "main"))):
            found = [None, *{block_hash(b) for b in main_blocks(page, main)}]
            hosts += [host] * len(found)
            pages += [block_hash(page)] * len(found)
            blocks += found
        yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(blocks, pa.int64())], ["host", "page", "block"])


def fixed_blocks(pages: DataFrame) -> DataFrame:
    """host and fixed: hashes of the blocks that more than half of the host's different pages have, two at least.

    ``pages`` has host, html and main. A host has at most twice as many such blocks as a page has on average.
    """
    counts = pages.mapInArrow(_hash_blocks, "host string, page long, block long").groupBy("host", "block").agg(F.countDistinct("page").alias("n"))
    total = counts.where("block is null").select("host", F.col("n").alias("pages"))
    return counts.where("block is not null and n > 1").join(total, "host").where("2 * n > pages").groupBy("host").agg(F.collect_list("block").alias("fixed"))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for page, main, fixed in zip(*(batch.column(c).to_pylist() for c in ("html", "main", "fixed"))):
            blocks = main_blocks(page, main or []) if page else []
            texts.append("\n".join(without_frame(blocks, set(fixed)) if fixed else blocks))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "url")), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: its article without menus, notices, forms, adverts and comments.

    The pages of a host are aligned into a wrapper of fixed tags, optional and repeated groups and
    text slots. The element whose slots hold the varying text is the main one; what its tags or
    names mark as something else is left out. Where the main one is no article or main element, the
    text that most pages of the host share is left out before and after a page's own text, such as a
    menu in plain paragraphs. Character references are decoded, white space within a block becomes
    one space, and blocks are joined by a line feed.

    Returns page_id, url, text and n_chars (code points). A missing or empty page, or one without
    main text, gives an empty text. Pages without a host are treated as one host. Repeated rows come back each.

    What is known of the hosts is written to the work folder first, so that Spark sees its size and
    moves no page to meet it while it is small.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), url_parts(F.col(url_col))[0].alias("host"))
    known = stored(host_wrappers(pages, url_col, html_col).select("host", "main"), work_dir(spark, "host-wrappers"))
    last = F.substring_index(F.get("main", F.size("main") - 1), ".", 1)
    unmarked = known.where(~F.coalesce(last.isin(*MAIN_TAGS), F.lit(False)))
    fixed = stored(fixed_blocks(rows.where("html is not null").join(unmarked, "host").select("host", "html", "main")), work_dir(spark, "fixed-blocks"))
    schema = f"page_id {dict(rows.dtypes)['page_id']}, url string, text string, n_chars long"
    return rows.join(known, "host", "left").join(fixed, "host", "left").select("page_id", "url", "html", "main", "fixed").mapInArrow(_extract, schema)
