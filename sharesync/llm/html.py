"""Extract the main text of web pages with a recurrent block labeller.

A page becomes a sequence of leaf blocks. A bidirectional LSTM in numpy reads each
block's tag path and words, hashed into vectors, and labels it in the context of the
whole page. It learns from pages that mark their article by themselves; in
training, containers change their names, so that it doesn't depend on one template.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import rows_of

PATH_SLOTS, WORD_SLOTS, EXTRA = 512, 64, 5
HIDDEN = 20
#: Blocks, padding included, that the network reads at once; a longer page is read alone.
AT_ONCE = 8192

#: Comments, elements whose content is no text, tags with their attributes, and declarations.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?|<[!?/][^>]*+>?", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big blink br cite code data del dfn em font i img ins kbd label mark meter nobr output picture progress q "
    "rb rp rt rtc ruby s samp slot small span strike strong sub sup time tt u var wbr"
.split())
_VOID = frozenset("area base col embed hr input link meta param source track".split())
_SECTIONS = "ul ol menu dl table td th article section nav aside header footer main form"
#: Open elements that a new one ends with all they hold, and the elements that shield those around them.
_ENDS = {tag: (ended.split(), shields.split()) for tags, ended, shields in (
    ("li", "li", _SECTIONS), ("dt dd", "dt dd", _SECTIONS), ("td th", "td th", "table tr"), ("tr", "tr td th", "table"),
    ("thead tbody tfoot", "thead tbody tfoot tr td th", "table"), ("option", "option", "select")) for tag in tags.split()}

#: Names of containers that hold the article, and of those that never belong to it.
ARTICLE = ("article", "main", "content", "post", "entry", "story", "text")
OTHER = (
    "nav", "menu", "header", "footer", "aside", "sidebar", "form", "ad", "ads", "advert", "banner", "sponsored", "promo", "notice", "cookie", "consent",
    "alert", "comments", "comment", "reply", "respond", "share", "social", "related", "breadcrumb", "newsletter", "subscribe", "popup", "modal", "button", "select",
)


#: Names above have a slot of their own; all others share the rest.
_OWN_SLOT = {name: k for k, name in enumerate(dict.fromkeys([*" ".join(ARTICLE).split(), *OTHER]))}


def _bit(name: str) -> int:
    return 1 << _OWN_SLOT.get(name, len(_OWN_SLOT) + zlib.crc32(name.encode()) % (PATH_SLOTS - len(_OWN_SLOT)))


ARTICLE_BITS, OTHER_BITS = [sum({_bit(w) for w in name.split()}) for name in ARTICLE], [_bit(name) for name in OTHER]
_ANY_ARTICLE, _ANY_OTHER = _bit("article") | _bit("main"), sum(set(OTHER_BITS))


def blocks(page: str | None) -> list[tuple[int, str, int]]:
    """The leaf blocks of a page in order: the names on the path as bits, the text, and how much of it is links."""
    found, stack, text, linked, in_link, at = [], [("", 0)], [], 0, False, 0
    places = defaultdict(list)  # where the open elements of each tag are on the stack

    def flush():
        nonlocal linked
        if joined := " ".join(html.unescape("".join(text)).split()):
            found.append((stack[-1][1], joined, min(linked, len(joined))))
        text.clear()
        linked = 0

    def close(place):
        while len(stack) > place:
            places[stack.pop()[0]].pop()

    page = page or ""
    for m in _MARKUP.finditer(page):
        if piece := page[at : m.start()]:
            text.append(piece)
            linked += len(piece) * in_link
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                text.append(" ")
            continue
        flush()
        if tag in _VOID:
            continue
        if m[2]:
            if places[tag]:
                close(places[tag][-1])
            continue
        if stack[-1][0] == "p":
            close(len(stack) - 1)
        ended, shields = _ENDS.get(tag, ((), ()))
        shield = max((places[s][-1] for s in shields if s not in ended and places[s]), default=0)
        for other in ended:
            while places[other] and places[other][-1] > shield:
                close(places[other][-1])
        names = {tag, *(w for value in _NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", value.lower()) if w)}
        places[tag].append(len(stack))
        stack.append((tag, stack[-1][1] | sum({_bit(n) for n in names})))
    if piece := page[at:]:
        text.append(piece)
    flush()
    return found


def _vectors(page: list[tuple[int, str, int]]) -> np.ndarray:
    """One row of inputs for each block."""
    rows = np.zeros((len(page), PATH_SLOTS + WORD_SLOTS + EXTRA), np.float32)
    paths = b"".join(p.to_bytes(PATH_SLOTS // 8, "little") for p, _, _ in page)
    rows[:, :PATH_SLOTS] = np.unpackbits(np.frombuffer(paths, np.uint8).reshape(len(page), -1), axis=1, bitorder="little")
    for k, (_, text, linked) in enumerate(page):
        words = text.lower().split(" ")
        seen = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.int64, len(words)) % WORD_SLOTS
        rows[k, PATH_SLOTS : PATH_SLOTS + WORD_SLOTS] = np.bincount(seen, minlength=WORD_SLOTS) / len(words)
        rows[k, -EXTRA:] = np.log1p(len(words)) / 5, linked / len(text), text[-1] in ".!?", k == 0, k == len(page) - 1
    return rows


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 1):
        draw, inputs = np.random.default_rng(seed), PATH_SLOTS + WORD_SLOTS + EXTRA
        self.p = {}
        for way in "fb":
            self.p[f"x{way}"] = draw.normal(0, 0.1, (inputs, 4 * HIDDEN)).astype(np.float32)
            self.p[f"h{way}"] = draw.normal(0, 0.2, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.p[f"b{way}"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)  # the forget gate starts open
        self.p["o"] = draw.normal(0, 0.2, (2 * HIDDEN, 1)).astype(np.float32)
        self.p["c"] = np.zeros(1, np.float32)

    def _run(self, x, mask, way):
        """States of one direction over x (steps, pages, inputs); masked steps keep the state."""
        steps = range(len(x)) if way == "f" else range(len(x) - 1, -1, -1)
        given = x @ self.p[f"x{way}"] + self.p[f"b{way}"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out, kept = np.zeros((*x.shape[:2], HIDDEN), np.float32), []
        for t in steps:
            z = given[t] + h @ self.p[f"h{way}"]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[t][:, None]
            new = f * c + i * g
            kept.append((t, h, c, i, f, o, g, new, m))
            h, c = m * o * np.tanh(new) + (1 - m) * h, m * new + (1 - m) * c
            out[t] = h
        return out, kept

    def predict(self, x, mask):
        """The chance of each block (steps, pages) to be main text."""
        return _sigmoid(np.concatenate([self._run(x, mask, way)[0] for way in "fb"], 2) @ self.p["o"] + self.p["c"])[..., 0]

    def gradients(self, x, mask, y):
        runs = {way: self._run(x, mask, way) for way in "fb"}
        both = np.concatenate([runs[way][0] for way in "fb"], 2)
        error = (_sigmoid(both @ self.p["o"] + self.p["c"])[..., 0] - y) * mask / mask.sum()
        grad = {"o": np.einsum("tbh,tb->h", both, error)[:, None], "c": error.sum(keepdims=True)[0]}
        for k, way in enumerate("fb"):
            d_out = error[..., None] * self.p["o"][k * HIDDEN : (k + 1) * HIDDEN, 0]
            d_given, d_h, d_c = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32), 0, 0
            grad[f"h{way}"] = np.zeros_like(self.p[f"h{way}"])
            for t, h, c, i, f, o, g, new, m in reversed(runs[way][1]):
                d_h = d_h + d_out[t]
                bent = np.tanh(new)
                d_new = m * (d_c + d_h * o * (1 - bent**2))
                d_z = np.concatenate([d_new * g * i * (1 - i), d_new * c * f * (1 - f), m * d_h * bent * o * (1 - o), d_new * i * (1 - g**2)], 1)
                d_given[t] = d_z
                grad[f"h{way}"] += h.T @ d_z
                d_h, d_c = d_z @ self.p[f"h{way}"].T + (1 - m) * d_h, d_new * f + (1 - m) * d_c
            grad[f"x{way}"] = np.einsum("tbi,tbh->ih", x, d_given, optimize=True)
            grad[f"b{way}"] = d_given.sum((0, 1))
        return grad

    def fit(self, pages: list[list[tuple[int, str, int]]], steps: int = 130, at_once: int = 16, rate: float = 0.01, seed: int = 1):
        """Adam on random pages, each with new container names."""
        draw, first, second = np.random.default_rng(seed), {k: 0.0 for k in self.p}, {k: 0.0 for k in self.p}
        for step in range(1, steps + 1):
            x, mask, y = _padded(*zip(*(_varied(pages[k], draw) for k in draw.integers(0, len(pages), at_once)), strict=True))
            for k, g in self.gradients(x, mask, y).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] = (self.p[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        return self


def _padded(vectors, labels=None):
    longest = max(map(len, vectors))
    x, mask, y = np.zeros((longest, len(vectors), vectors[0].shape[1]), np.float32), np.zeros((longest, len(vectors)), np.float32), np.zeros((longest, len(vectors)), np.float32)
    for k, v in enumerate(vectors):
        x[: len(v), k], mask[: len(v), k] = v, 1
        if labels:
            y[: len(v), k] = labels[k]
    return x, mask, y


def is_article(path: int) -> bool:
    """Whether the names on a path mark the block as part of an article."""
    return bool(path & _ANY_ARTICLE) and not path & _ANY_OTHER


def _varied(page, draw):
    """A training page (at most 60 blocks of it) with other containers, some of them inside the article, and its labels."""
    start = int(draw.integers(0, max(1, len(page) - 59)))
    inside, out = ARTICLE_BITS[draw.integers(len(ARTICLE_BITS))], []
    rest = [b for b in page if not is_article(b[0])]
    for path, text, linked in page[start : start + 60]:
        if is_article(path):
            out.append(((path & ~_ANY_ARTICLE | inside, text, linked), 1))
            if rest and draw.random() < 0.08:
                other = rest[draw.integers(len(rest))]
                out.append(((path | inside | OTHER_BITS[draw.integers(len(OTHER_BITS))], *(other if draw.random() < 0.5 else (0, text, linked))[1:]), 0))
        else:
            out.append(((path & ~_ANY_OTHER | OTHER_BITS[draw.integers(len(OTHER_BITS))] if draw.random() < 0.7 else path, text, linked), 0))
    return _vectors([b for b, _ in out]), np.float32([y for _, y in out])


def example_pages(count: int = 80) -> list[str]:
    """Made-up pages that mark their article, to learn from where no given page does."""
    draw, words = np.random.default_rng(1), [a + b for a in ("ba", "ke", "li", "mo", "tu") for b in ("n", "ra", "sel", "to", "ving")]

    def some(tag, least, most, size, end=""):
        return "".join(f"<{tag}>{' '.join(draw.choice(words, draw.integers(*size)))}{end}</{tag}>" for _ in range(draw.integers(least, most)))

    return [
        f"<header>{some('h1', 1, 2, (1, 4))}</header><nav>{some('li', 3, 12, (1, 4))}</nav>"
        f"<article>{some('h2', 1, 2, (2, 8))}{some('p', 2, 12, (8, 80), '.')}</article>"
        f"<aside>{some('p', 1, 5, (3, 25), '.')}</aside><footer>{some('p', 1, 3, (3, 12))}</footer>" for _ in range(count)]


def train(pages: DataFrame, most: int = 300) -> BlockLabeller:
    """Fit on at most ``most`` different pages (html) that name their article, the first by a hash of their content.

    Without any such page it learns from made-up ones.
    """
    key = F.xxhash64("html")
    marked = pages.filter(F.col("html").rlike("(?i)<(article|main)[ >]")).select(key.alias("key")).distinct().orderBy("key").limit(most)
    keys = [r.key for r in marked.collect()]
    drawn = pages.filter(key.isin(keys)).groupBy(key.alias("key")).agg(F.first("html").alias("html")).orderBy("key").collect() if keys else []
    found = [b for b in (blocks(r.html) for r in drawn) if any(is_article(p) for p, _, _ in b)]
    return BlockLabeller().fit(found or [blocks(page) for page in example_pages()])


def _read_together(lengths: list[int]):
    """Groups of pages with blocks, by like length, that stay within AT_ONCE blocks when padded to their longest."""
    group = []
    for k in sorted((k for k, n in enumerate(lengths) if n), key=lambda k: lengths[k]):
        if group and (len(group) + 1) * lengths[k] > AT_ONCE:
            yield group
            group = []
        group.append(k)
    if group:
        yield group


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """The main text of each whole page: page_id, url, text (blocks joined by line ends) and n_blocks.

    A null or empty html, or one without main text, gives an empty text.
    """

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                found = [blocks(page) for (page,) in rows_of([part], "html")]
                texts = [""] * len(found)
                for some in _read_together([len(b) for b in found]):
                    x, mask, _ = _padded([_vectors(found[k]) for k in some])
                    for k, chance in zip(some, model.predict(x, mask).T, strict=True):
                        texts[k] = "\n".join(text for (_, text, _), c in zip(found[k], chance, strict=False) if c > 0.5)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, found), pa.int32())], ["page_id", "url", "text", "n_blocks"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(run, "page_id long, url string, text string, n_blocks int")


def page_texts(spark, sf_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_text(pages, train(pages)).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
