"""Main text of web pages, by wrappers learned from pages of the same host and by markup.

Every page of a host is aligned by simple tree matching with a reference page
of its layout, or with the most similar one of the host's common layouts.
Nodes whose text is the same on most of the pages aligned with a reference are
template and go; the slots that vary stay, without the elements whose tag or
name says that they are menus, notices and the like.
"""

from __future__ import annotations

import html as markup
import json
import re
from collections import Counter
from collections.abc import Iterator
from copy import copy
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoptrail.llm.common import broadcast_if_small, pieces, saved

TOKENS = re.compile(
    r"<!--.*?(?:-->|(?P<comment>\Z))|<(?P<raw>script|style|template|noscript|textarea|title|iframe|svg|math|select|object|canvas)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</(?P=raw)\s*>|(?P<unended>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*+|[^>]*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others begin and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: An opening tag ends an open element of its own kind, or of these kinds.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS |= dict.fromkeys("article aside blockquote div dl footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split(), {"p"})
ASIDE = frozenset("head nav footer aside form button dialog menu".split())
ASIDE_NAMES = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert
    nav navbar navigation menu breadcrumb breadcrumbs sidebar footer masthead comment comments disqus replies respond share sharing social related recommended
    newsletter subscribe subscription signup login popup modal toolbar pagination pager widget complementary contentinfo""".split())


#: Text nested deeper than this is kept this deep, so that trees of any page can be walked.
DEEPEST = 200


class Node:
    __slots__ = ("tag", "names", "aside", "main", "inside", "children", "key")

    def __init__(self, tag: str, attributes: str = "", inside: bool = False):
        names = {w.lower() for m in NAMES.finditer(attributes) for w in WORDS.findall(m[1] or m[2] or m[3] or "")} if "=" in attributes else ()
        self.tag, self.names, self.inside, self.children, self.key = tag, names, inside, [], None
        self.main = tag in ("article", "main") or ("main" in names and "role" in attributes) or {"article", "body"} <= set(names)
        self.aside = tag in ASIDE or bool(ASIDE_NAMES & set(names)) or (not inside and (tag == "header" or "header" in names)) or ("hid" in attributes or "none" in attributes) and bool(HIDDEN.search(attributes))


def parse(html: str) -> Node:
    """The page's elements and texts; comments, scripts and the like are left out and missing end tags are supplied.

    Below ``DEEPEST`` levels each text becomes a child of the element there, and
    stands aside if one of those between does.
    """
    root = Node("html")
    stack, opened, unended = [root], Counter(), False

    def close(depth: int) -> None:
        opened.subtract(n.tag for n in stack[depth:])
        del stack[depth:]

    def add(text: str) -> None:
        text = markup.unescape(text) if "&" in text else text
        if len(stack) > DEEPEST:
            holder = copy(stack[-1])
            holder.children = [text]
            stack[DEEPEST - 1].children.append(holder)
        else:
            stack[-1].children.append(text)

    last = html.rfind(">") + 1  # no tag ends after it
    for m in TOKENS.finditer(html, 0, last):
        unended = m["comment"] is not None or m["unended"] is not None
        if text := m["text"]:
            add(text)
        elif tag := m["tag"]:
            tag = tag.lower()
            if m["end"]:
                if opened[tag] > 0:
                    close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag))
                continue
            ended = ENDS.get(tag)
            if ended and any(opened[t] > 0 for t in ended):
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i].tag in ended:
                        close(i)
                        break
                    if stack[i].tag not in INLINE:
                        break
            above = stack[-1]
            node = Node(tag, m["attributes"], above.inside or above.main)
            if len(stack) < DEEPEST:
                above.children.append(node)
            elif len(stack) > DEEPEST:
                node.aside, node.main = node.aside or above.aside, node.main or above.main
            if tag not in VOID and not m["attributes"].endswith("/"):
                stack.append(node)
                opened[tag] += 1
    if not unended and (text := html[last:].split("<!--")[0]):
        add(text)
    return root


def collect(node: Node, out: list[str], template: frozenset[int] | set[int] = frozenset()) -> None:
    """The node's text without what stands aside or belongs to the template, with a blank at the edges of blocks."""
    todo: list = [node]
    while todo:
        n = todo.pop()
        if isinstance(n, str):
            out.append(n)
        elif not (n.aside and n is not node or n.key in template and n.tag not in INLINE):
            edge = n.tag not in INLINE
            todo += [" ", *reversed(n.children), " "] if edge else reversed(n.children)


def joined(node: Node, template: frozenset[int] | set[int] = frozenset()) -> str:
    out: list[str] = []
    collect(node, out, template)
    return " ".join("".join(out).split())


def skeleton(node: Node, inside: bool = False) -> list:
    """Tag, digest of the whole text and child elements of each element, as nested lists.

    Digests are odd for elements that are, hold or lie in a part marked as
    article or main, else even; 0 means no text.
    """
    inside = inside or node.main
    own = " ".join("".join(c if isinstance(c, str) else " " for c in node.children).split())
    parts = [skeleton(c, inside) for c in node.children if isinstance(c, Node) and c.tag not in VOID]
    texts = [own, *(str(p[1]) for p in parts if p[1])]
    node.key = digest(node.tag, texts) & -2 | (inside or any(p[1] & 1 for p in parts)) if any(texts) else 0
    return [node.tag, node.key, parts]


def layout(root: Node) -> int:
    """Digest of the page's outermost blocks, by tag and names; repeats in a row count once."""
    blocks = [root]
    while len(blocks) == 1:
        inner = [c for c in blocks[0].children if isinstance(c, Node) and c.tag not in INLINE and c.tag not in VOID and c.tag != "head"]
        if not inner:
            break
        blocks = inner
    shapes = [" ".join([n.tag, *sorted(n.names)]) for n in blocks]
    return digest("", [x for x, before in zip(shapes, [None, *shapes]) if x != before])


def digest(tag: str, texts: list[str]) -> int:
    return int.from_bytes(blake2b("\0".join([tag, *texts]).encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def match(a: list, b: list) -> tuple[int, list[int]]:
    """Simple tree matching: size of the largest matching of two trees with equal tags in order, and the digests of its equal nodes."""
    if a[0] != b[0]:
        return 0, []
    if a[1] == b[1]:
        return 1 + len(a[2]), [a[1]] if a[1] else []
    if not a[2] or not b[2]:
        return 1, []
    above: list[tuple[int, list[int]]] = [(0, [])] * (len(b[2]) + 1)
    for x in a[2]:
        row = [(0, [])]
        for j, y in enumerate(b[2]):
            best = above[j + 1] if above[j + 1][0] >= row[j][0] else row[j]
            if x[0] == y[0]:
                size, same = match(x, y)
                if size + above[j][0] > best[0]:
                    best = size + above[j][0], above[j][1] + same if same else above[j][1]
            row.append(best)
        above = row
    return 1 + above[-1][0], above[-1][1]


def main_text(html: str | None, template: frozenset[int] | set[int] = frozenset()) -> str:
    """What the page has besides its host's template, in page order.

    Parts marked as article or main decide only where no template is known, or
    where it covers the whole page, as with copies of one article.
    """
    root = parse(html or "")
    if template:
        skeleton(root)
        if text := joined(root, template):
            return text
    found, todo = [], [root]
    while todo:
        n = todo.pop()
        if n.main and not n.aside:
            found.append(n)
        elif not (n.aside and n is not root):
            todo += [c for c in n.children if isinstance(c, Node)]
    text = " ".join(filter(None, map(joined, reversed(found))))
    return text if text or template else joined(root)


def templates(pages: DataFrame, share: float, layouts: int = 4) -> DataFrame:
    """host and template: digests of the nodes that are the same on at least ``share`` of the distinct pages aligned with one reference.

    References are one page with text of each of the host's ``layouts`` most
    common layouts.  Two distinct pages are enough, but inside a part marked as
    article or main it takes three besides the reference, as two articles may
    quote the same passage.
    """

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "html"):
            rows = []
            for host, html in zip(b.column("host").to_pylist(), b.column("html").to_pylist()):
                root = parse(html)
                tree = skeleton(root)
                if tree[1]:
                    rows.append((host, layout(root), tree[1], json.dumps(tree, separators=(",", ":"))))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.string()))], names=["host", "layout", "page", "tree"])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, {}
        for b in pieces(batches, "tree"):
            rows = []
            for host, kind, page, text, references in zip(*(b.column(c).to_pylist() for c in ("host", "layout", "page", "tree", "references"))):
                if references != last:
                    last, known = references, {r["layout"]: json.loads(r["tree"]) for r in references}
                others = {k: r for k, r in known.items() if r[1] != page}  # a page says nothing about itself
                if kind in others:
                    others = {kind: others[kind]}
                if others:
                    tree = json.loads(text)
                    (_, same), reference = max(((match(r, tree), k) for k, r in others.items()), key=lambda x: (x[0][0], x[1]))
                    rows += [(host, reference, key) for key in {*same, 0}]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64()))], names=["host", "reference", "node"])

    trees = pages.select("host", "html").mapInArrow(outline, "host string, layout long, page long, tree string")
    trees = saved(trees.dropDuplicates(["host", "layout", "page"]), "outlines")
    common = trees.groupBy("host", "layout").agg(F.count("*").alias("pages"), F.min("page").alias("page"))
    common = common.withColumn("place", F.row_number().over(Window.partitionBy("host").orderBy(F.desc("pages"), "layout"))).where(F.col("place") <= layouts)
    common = saved(common.select("host", "layout", "page"), "layouts")
    chosen = trees.join(broadcast_if_small(common), ["host", "layout", "page"]).groupBy("host").agg(F.sort_array(F.collect_list(F.struct("layout", "tree"))).alias("references"))
    chosen = saved(chosen, "references")
    aligned = trees.join(broadcast_if_small(chosen, 10_000 // layouts), "host").select("host", "layout", "page", "tree", "references").mapInArrow(align, "host string, reference long, node long")
    counts = aligned.groupBy("host", "reference", "node").agg(F.count("*").alias("pages"))
    nodes = counts.groupBy("host", "reference").agg(
        F.max(F.when(F.col("node") == 0, F.col("pages"))).alias("others"), F.collect_list(F.struct("node", "pages")).alias("nodes"),
    ).selectExpr("host", f"filter(nodes, n -> n.node <> 0 and n.pages >= {share} * others and (others > 2 or n.node % 2 = 0)).node as nodes")
    return nodes.groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("template")).where("size(template) > 0")


def extract_text(pages: DataFrame, share: float = 0.6) -> DataFrame:
    """``pages`` with a string column text: each page's main text, empty if it has none.

    ``pages`` has page_id, url and html; a null html counts as empty.  An
    existing column text is replaced.  Character references are decoded, white
    space inside a block becomes one blank, and blocks are joined by one blank.
    Elements may be nested to any depth, and tags may be left unfinished.
    A host's template takes at least two distinct pages; other pages, and those
    without a host, are read by their markup alone.
    """
    pages = pages.drop("text")
    names = pages.columns
    pages = pages.withColumn("host", F.expr(r"lower(regexp_extract(url, '^\\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1))"))
    known = saved(templates(pages.where("host <> '' and html is not null").select("host", "html"), share), "templates")
    schema = T.StructType([*pages.select(*names).schema.fields, T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in pieces(batches, "html"):
            out = [main_text(t, set(keys or ())) for t, keys in zip(b.column("html").to_pylist(), b.column("template").to_pylist())]
            yield pa.RecordBatch.from_arrays([*b.columns[:-1], pa.array(out, pa.string())], names=[*names, "text"])

    return pages.join(broadcast_if_small(known, 100_000), "host", "left").select(*names, "template").mapInArrow(run, schema)
