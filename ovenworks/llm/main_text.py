"""Extract the main text of web pages with a linear-chain conditional random field.

A page is cut into leaf blocks: text between the tags that break lines.  Each block is described by
the elements around it, by what their class names, ids and roles say, and by its own text.  The
model weighs these features and how labels follow each other; it is trained on labelled pages by
maximum likelihood, and the best labelling of a page is found by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ovenworks.llm.batches import result_schema, slices, text_rows
from ovenworks.llm.page_examples import example_pages

BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol optgroup option p pre search section "
    "select summary table tbody td textarea tfoot th thead title tr ul".split()
)
#: Annotations repeat a formula in another notation.
SILENT_TAGS = frozenset("script style template noscript svg annotation annotation-xml iframe object canvas audio video".split())
#: Tags that a tag of the same set ends if their own end is left out, and the containers that keep them apart.
ITEM_TAGS = {
    **dict.fromkeys(("li",), (frozenset(["li"]), frozenset(["ul", "ol", "menu", "dir"]))),
    **dict.fromkeys(("dt", "dd"), (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["tr", "table"]))),
    **dict.fromkeys(("tr",), (frozenset(["tr"]), frozenset(["table", "tbody", "thead", "tfoot"]))),
    **dict.fromkeys(("option", "optgroup"), (frozenset(["option"]), frozenset(["select"]))),
}
#: What the words in class names, ids and roles say about an element.
NAME_WORDS = {
    "advert": "ad ads adv advert adverts advertisement advertising banner promo promotion sponsor sponsored dfp outbrain taboola",
    "comment": "comment comments commentlist reply replies disqus respond discussion feedback",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs tabs toolbar pagination pager sitemap skip",
    "notice": "notice notices cookie cookies consent gdpr alert warning popup modal overlay disclaimer paywall",
    "side": "sidebar side aside widget widgets related recommended recommendations popular trending more complementary teaser",
    "header": "header masthead topbar logo banner-top brand",
    "footer": "footer bottom copyright colophon contentinfo legal imprint",
    "share": "share sharing social follow tags meta byline",
    "form": "form search searchbox login signin signup register subscribe subscription newsletter",
    "main": "article content main post entry story text body page-content post-content entry-content articlebody",
}
NAME_GROUP = {word: group for group, words in NAME_WORDS.items() for word in words.split()}
#: Names that begin so say how a page is laid out, as in "with-sidebar".
LAYOUT_NAME = re.compile(r"(?i)(?:with|has|no|without)[-_]")
#: "Related" and the like only mark a list of other pages together with such a word, or alone.
CHOICE_WORDS = frozenset("related recommended popular trending more".split())
LISTED_WORDS = frozenset("posts articles stories news links items content reading products videos topics pages".split())
#: What only stands around a whole page or article, so a form that holds it isn't one to fill in.
LANDMARK_TAGS = frozenset("article aside footer h1 header main nav".split())
NAME_PART = re.compile(r"[a-z]+|[A-Z][a-z]*|[A-Z]+")
TELLING_TAGS = BLOCK_TAGS - frozenset("html body div section p span center".split())
#: Elements that hold text of one purpose, unlike headings, lists and tables.
PURPOSE_TAGS = frozenset("article aside button dialog footer form head header main menu nav search select textarea".split())


def named_groups(value: str) -> set[str]:
    """What the names in a class, id or role say."""
    groups = set()
    for name in value.split():
        if LAYOUT_NAME.match(name):
            continue
        words = [w.lower() for w in NAME_PART.findall(name)]
        if len(words) > 1 and words[0] in CHOICE_WORDS and not any(w in LISTED_WORDS or w in NAME_GROUP for w in words[1:]):
            continue
        groups.update(NAME_GROUP[w] for w in words if w in NAME_GROUP)
    return groups


class Block(NamedTuple):
    text: str
    features: tuple[str, ...]
    main: bool
    #: Number of the form around it, 0 if there is none.
    form: int = 0


class Blocks(HTMLParser):
    """Cuts a page into its leaf blocks."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Tag, what it and the elements around it say, the closest purpose, and whether it is marked as main text.
        self.open: list[tuple[str, frozenset[str], str, bool]] = []
        self.parts: list[str] = []
        self.linked = 0
        self.in_link = False
        self.silent = ""
        #: Forms so far, the open one, and those that hold a whole page or article.
        self.forms = self.form = 0
        self.wide: set[int] = set()

    def innermost(self) -> tuple[str, frozenset[str], str, bool]:
        return self.open[-1] if self.open else ("none", frozenset(), "none", False)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip sections such as ``<![if !IE]>``; unknown ones end at the next ``>``, as in browsers."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            words = text.count(" ") + 1
            tag, said, purpose, main = self.innermost()
            features = {*said, f"in {tag}", f"closest {purpose}"}
            features.add("words " + ("1-3" if words < 4 else "4-9" if words < 10 else "10+"))
            if self.linked * 2 > len(text):
                features.add("mostly links")
            if text[-1] in ".!?…\"'”»":
                features.add("ends a sentence")
            if "©" in text:
                features.add("copyright")
            self.blocks.append(Block(text, tuple(sorted(features)), main, self.form))
        self.parts, self.linked = [], 0

    def close_to(self, tags: Iterable[str], stops: Iterable[str] = ()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``stops`` is inside it."""
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in stops:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.silent:
            return
        if tag in SILENT_TAGS:
            self.silent = tag
        elif tag == "a":
            self.in_link = True
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCK_TAGS:
            self.end_block()
            self.in_link = False
            self.close_to(("p",), BLOCK_TAGS - {"p"})
            if tag in ITEM_TAGS:
                self.close_to(*ITEM_TAGS[tag])
            if tag == "hr":
                return
            _, around, purpose, main = self.innermost()
            said = [f"under {tag}"] if tag in TELLING_TAGS else []
            if tag == "form":
                # Its names say no more than the tag, which a page-wide form loses in the end.
                self.forms += 1
                self.form, attrs = self.forms, [a for a in attrs if a[0] == "data-main"]
            elif tag in LANDMARK_TAGS and self.form:
                self.wide.add(self.form)
            if tag in ("header", "footer") and "under article" in around:
                said = [f"under article {tag}"]
            for name, value in attrs:
                if name in ("class", "id", "role") and value:
                    said += sorted(f"named {g}" for g in named_groups(value))
            purposes = [f for f in said if f.startswith("named") or f[6:] in PURPOSE_TAGS]
            self.open.append(
                (tag, around.union(said), purposes[-1] if purposes else purpose, main or any(n == "data-main" for n, _ in attrs))
            )

    def handle_endtag(self, tag: str) -> None:
        if self.silent:
            if tag == self.silent:
                self.silent = ""
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            self.close_to((tag,))
            if tag == "form":
                self.form = 0

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in SILENT_TAGS:
            self.handle_starttag(tag, attrs)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0


def page_blocks(html: str) -> list[Block]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return [b._replace(features=without_form(b.features)) if b.form in parser.wide else b for b in parser.blocks]


def without_form(features: tuple[str, ...]) -> tuple[str, ...]:
    """The features of a block whose form holds the whole page."""
    changed = {"closest under form": "closest none", "in form": "in div"}
    return tuple(changed.get(f, f) for f in features if f != "under form")


class PageModel(NamedTuple):
    """Log weights: of each feature for main text, and of each pair of neighbouring labels."""

    features: dict[str, float]
    start: tuple[float, float]
    follow: tuple[tuple[float, float], tuple[float, float]]

    def label(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together (Viterbi)."""
        weight, follow = self.features.get, self.follow
        other, main, back = *self.start, []
        for n, block in enumerate(blocks):
            score = sum(weight(f, 0.0) for f in block.features)
            if n:
                to_other = other + follow[0][0] >= main + follow[1][0]
                to_main = other + follow[0][1] >= main + follow[1][1]
                back.append((not to_other, not to_main))
                other, main = (
                    other + follow[0][0] if to_other else main + follow[1][0],
                    other + follow[0][1] if to_main else main + follow[1][1],
                )
            main += score
        labels = [main > other] if blocks else []
        for from_other, from_main in reversed(back):
            labels.append(from_main if labels[-1] else from_other)
        return labels[::-1]


def train_page_model(pages: Iterable[str], rounds: int = 150, rate: float = 0.5, decay: float = 0.002) -> PageModel:
    """Maximum likelihood with an L2 penalty, by gradient ascent with per-weight steps."""
    examples = [page_blocks(p) for p in pages]
    names = sorted({f for blocks in examples for b in blocks for f in b.features})
    index = {f: i for i, f in enumerate(names)}
    data = []
    for blocks in examples:
        x = np.zeros((len(blocks), len(names)))
        for row, b in enumerate(blocks):
            x[row, [index[f] for f in b.features]] = 1
        data.append((x, np.array([b.main for b in blocks], int)))
    weights, start, follow = np.zeros(len(names)), np.zeros(2), np.zeros((2, 2))
    grown = [np.full_like(w, 1e-8) for w in (weights, start, follow)]
    for _ in range(rounds):
        slopes = [-decay * len(data) * w for w in (weights, start, follow)]
        for x, y in data:
            score = np.stack([np.zeros(len(x)), x @ weights], axis=1)
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = start + score[0]
            for n in range(1, len(x)):
                ahead[n] = np.logaddexp(*(ahead[n - 1][:, None] + follow)) + score[n]
            for n in range(len(x) - 2, -1, -1):
                behind[n] = np.logaddexp(*(follow + score[n + 1] + behind[n + 1]).T)
            total = np.logaddexp(*ahead[-1])
            chance = np.exp(ahead + behind - total)
            slopes[0] += (y - chance[:, 1]) @ x
            slopes[1] += np.eye(2)[y[0]] - chance[0]
            for n in range(1, len(x)):
                slopes[2] -= np.exp(ahead[n - 1][:, None] + follow + score[n] + behind[n] - total)
                slopes[2][y[n - 1], y[n]] += 1
        for w, g, s in zip((weights, start, follow), grown, slopes):
            g += s * s
            w += rate * s / np.sqrt(g)
    return PageModel(dict(zip(names, weights.tolist())), tuple(start.tolist()), tuple(map(tuple, follow.tolist())))


@cache
def default_page_model() -> PageModel:
    """The model trained on the example pages that come with this package."""
    return train_page_model(example_pages())


def extract_main_text(
    pages: DataFrame, model: PageModel | None = None, id_column: str = "page_id", html_column: str = "html"
) -> DataFrame:
    """One row per page: its id and ``text``, the main blocks in page order, one to a line.

    White space inside a block is one space.  Null and empty pages, and pages without main text,
    give an empty text.  Repeated rows give repeated results.  Other columns are neither read nor
    returned.
    """
    model = model or default_page_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, html_column):
            texts = []
            for html in text_rows(batch.column(html_column)):
                blocks = page_blocks(html)
                texts.append("\n".join(b.text for b, main in zip(blocks, model.label(blocks)) if main))
            yield pa.RecordBatch.from_arrays([batch.column(id_column), pa.array(texts, pa.string())], names=[id_column, "text"])

    return pages.select(id_column, html_column).mapInArrow(extract, result_schema(pages.schema, id_column, "text string"))
