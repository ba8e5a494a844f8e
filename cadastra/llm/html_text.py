"""Main text of web pages: a bidirectional LSTM labels every text block with the whole page as context.

A page is cut into leaf blocks, the text between block-level tags. Each block is read as hashed
vectors of its tag path (element names, classes and ids) and of its words, with its length and the
share of linked text. The network is trained on invented pages put together from common parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.llm.texts import WordReader, text_bytes, text_slices

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 32, 16
PADDED_BLOCKS = 1 << 15  # blocks that the network reads at once; bounds the memory of a task
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|object)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[a-zA-Z/!?][^>]*(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
#: Elements inside a line of text, which do not end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end when one of the same kind begins.
ALONE = frozenset("p li dt dd tr td th option".split())
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


@lru_cache(maxsize=10_000)
def _slots(path: tuple[str, ...]) -> list[int]:
    return [crc32(token.encode()) % PATH_SIZE for token in path]


@lru_cache(maxsize=1)
def _reader() -> WordReader:
    return WordReader()


def leaf_blocks(html: str) -> list[tuple[str, tuple[str, ...], float]]:
    """(text, tag path, share of linked characters) of each block with text, in page order."""
    leaves, stack, parts = [], [], []
    linked = at = 0
    in_link = False

    def close() -> None:
        nonlocal linked
        if parts:
            if text := " ".join(unescape("".join(parts)).split()):
                leaves.append((text, tuple(t for _, names in stack for t in names), min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    for m in TAG.finditer(html):
        if m.start() > at:
            parts.append(html[at : m.start()])
            linked += in_link * (m.start() - at)
        at = m.end()
        if not m[3]:
            if m[1]:
                parts.append(" ")
            continue
        name = m[3].lower()
        if name == "br":
            parts.append(" ")
        elif name in INLINE:
            in_link = not m[2] if name == "a" else in_link
        else:
            close()
            in_link = False
            if m[2]:
                if any(n == name for n, _ in stack):
                    while stack.pop()[0] != name:
                        pass
            elif name not in EMPTY:
                if name in ALONE and stack and stack[-1][0] == name:
                    stack.pop()
                names = [w for x in NAMES.findall(m[4]) for w in re.split(r"[^a-z]+", "".join(x).lower()) if w] if "=" in m[4] else []
                stack.append((name, [name, *("." + w for w in names)]))
    parts.append(html[at:])
    close()
    return leaves


def block_vectors(leaves: list[tuple[str, tuple[str, ...], float]]) -> np.ndarray:
    """One row per block: path tokens, mean of hashed words, length, linked share, ending, place."""
    out = np.zeros((len(leaves), PATH_SIZE + WORD_SIZE + 5), np.float32)
    if not leaves:
        return out
    _, hashes, firsts = _reader().words(*text_bytes(pa.array([text for text, _, _ in leaves])))
    counts = np.diff(firsts)
    slots = np.repeat(np.arange(len(leaves)), counts) * WORD_SIZE + (hashes % np.uint64(WORD_SIZE)).astype(np.int64)
    out[:, PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(slots, minlength=len(leaves) * WORD_SIZE).reshape(len(leaves), -1) / np.sqrt(np.maximum(counts, 1))[:, None] / 4
    for i, (text, path, linked) in enumerate(leaves):
        out[i, _slots(path)] = 1
        out[i, -5:] = min(len(text), 1000) ** 0.5 / 16, linked, text[-1] in ".!?:…\"", i == 0, 1
    return out


def _gates(z: np.ndarray) -> np.ndarray:
    z[:, : 3 * HIDDEN] = 1 / (1 + np.exp(-np.clip(z[:, : 3 * HIDDEN], -30, 30)))
    z[:, 3 * HIDDEN :] = np.tanh(z[:, 3 * HIDDEN :])
    return z


def _run(weights: list[np.ndarray], x: np.ndarray, there: np.ndarray, keep: list | None = None) -> np.ndarray:
    """One direction over (time, pages, inputs); the state stands still where a page has no block."""
    h, c = np.zeros((2, x.shape[1], HIDDEN), np.float32)
    out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
    fed = (x.reshape(-1, x.shape[2]) @ weights[0]).reshape(*x.shape[:2], -1)
    for t in range(len(x)):
        g = _gates(fed[t] + h @ weights[1])
        i, f, o, n = np.split(g, 4, axis=1)
        m = there[t][:, None]
        after = f * c + i * n
        if keep is not None:
            keep.append((g, c, h, np.tanh(after), m))
        c = np.where(m, after, c)
        h = np.where(m, o * np.tanh(after), h)
        out[t] = h
    return out


def _back(weights: list[np.ndarray], x: np.ndarray, kept: list, grad: np.ndarray) -> list[np.ndarray]:
    """Gradients of both weight matrices, through time."""
    dx, dh_w = np.zeros_like(weights[0]), np.zeros_like(weights[1])
    dh, dc = np.zeros((2, x.shape[1], HIDDEN), np.float32)
    for t in range(len(x) - 1, -1, -1):
        g, c, h, squashed, m = kept[t]
        i, f, o, n = np.split(g, 4, axis=1)
        dh = dh + grad[t]
        own = dh * m
        d = dc * m + own * o * (1 - squashed**2)
        dz = np.concatenate([d * n * i * (1 - i), d * c * f * (1 - f), own * squashed * o * (1 - o), d * i * (1 - n**2)], axis=1)
        dx += x[t].T @ dz
        dh_w += h.T @ dz
        dc = np.where(m, d * f, dc)
        dh = np.where(m, dz @ weights[1].T, dh)
    return [dx, dh_w]


def _stack(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
    for i, p in enumerate(pages):
        x[: len(p), i] = p
    return x, np.arange(len(x))[:, None] < np.array([len(p) for p in pages])[None, :]


def padded_batches(sizes: list[int], pages: int = 128, blocks: int = PADDED_BLOCKS) -> Iterator[tuple[int, int]]:
    """Cut pages, ascending by size, into batches that hold at most so many blocks once padded to the longest page; a longer page is alone."""
    at = 0
    for i, size in enumerate(sizes):
        if i > at and (i - at == pages or (i - at + 1) * size > blocks):
            yield at, i
            at = i
    if sizes:
        yield at, len(sizes)


def label_blocks(model: list[np.ndarray], pages: list[np.ndarray]) -> list[np.ndarray]:
    """For each page, whether each block is main text."""
    x, there = _stack(pages)
    forward, backward = _run(model[:2], x, there), _run(model[2:4], x[::-1], there[::-1])[::-1]
    score = np.concatenate([forward, backward], axis=2) @ model[4]
    return [score[: len(p), i, 0] > 0 for i, p in enumerate(pages)]


def invented_page(rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Block vectors and labels of a page made up for training. A leading ~ marks main text and is taken off."""
    pick = lambda *x: x[rng.integers(0, len(x))]
    word = lambda: "".join("aeiounrstldhcmgb"[i] for i in rng.integers(0, 16, rng.integers(2, 9)).tolist())
    words = lambda a, b: " ".join(word() for _ in range(rng.integers(a, b))).capitalize()
    text = lambda: ". ".join(words(3, 18) for _ in range(rng.integers(1, 6))) + pick(".", ".", ".", "")
    links = lambda: "<ul>" + "".join(f"<li><a href=/x>{words(1, 4)}</a></li>" for _ in range(rng.integers(2, 8))) + "</ul>"
    box = lambda names, inside: (lambda n: f"<{n[0]}{' ' + pick('class', 'id') + '=' + chr(34) + n[1] + chr(34) if n[1] else ''}>{inside}</{n[0]}>")((pick(*names).split("/") + [""])[:2])
    item = lambda: pick(text(), words(1, 9), f"<p>{text()}</p>", f"<p>{text()}</p><p>{text()}</p>", links(), f"<h3>{words(1, 5)}</h3><p>{text()}</p>")
    menu = lambda: box(("nav", "div/menu", "div/nav", "ul/menu", "div/breadcrumb", "div/navigation", "nav/main-nav"), links())
    header = lambda: box(("header", "div/header", "div/top-bar", "div/logo", "header/site-header"), pick(words(1, 5), f"<h1>{words(1, 4)}</h1>", f"<p>{words(2, 8)}</p>", links()))
    side = lambda: box(("aside", "div/sidebar", "div/side", "aside/related", "div/related", "div/widget"), item())
    advert = lambda: box(("div/ad", "div/ads", "div/advert", "div/advertisement", "div/banner", "div/sponsored", "div/promo", "aside/ad"), item())
    notice = lambda: box(("div/cookie", "div/cookie-notice", "div/notice", "div/consent", "div/newsletter", "div/popup", "div/alert"), pick(text(), f"<p>{text()}</p>") + pick("", "<button>Ok</button>"))
    form = lambda: f"<form>{pick('<label>' + words(1, 4) + '</label>', '<p>' + text() + '</p>')}<input><button>{words(1, 2)}</button></form>"
    comments = lambda: box(("div/comments", "section/comments", "div/comment", "ol/comment-list", "section/reader-comments", "div/discussion", "div/responses"), "".join(pick(f"<p>{text()}</p>", f"<div class=comment><b>{word()}</b><p>{text()}</p></div>", f"<li>{text()}</li>") for _ in range(rng.integers(1, 5))))
    footer = lambda: box(("footer", "footer", "div/footer", "div/copyright", "footer/site-footer"), pick(f"&copy; {word()}.example.net &middot; {text()}", text(), f"<p>{text()}</p>", links()))
    share = lambda: box(("div/share", "div/social", "div/tags", "div/byline"), pick(links(), words(1, 6)))
    part = lambda: pick(*[lambda: f"<p>~{text()}</p>"] * 7, lambda: f"<p>~{words(1, 5)}</p>", lambda: f"<h2>~{words(1, 7)}</h2>", lambda: f"<ul><li>~{text()}</li><li>~{words(1, 8)}</li></ul>", lambda: f"<blockquote>~{text()}</blockquote>", lambda: f"<p><b>~{text()}<br>", lambda: f"<pre>~{text()}</pre>", lambda: f"<table><tr><td>~{words(1, 4)}</td><td>~{words(1, 4)}</td></tr></table>", lambda: f"<p>~<a href=/y>{words(2, 6)}</a> {text()}</p>")()
    inner = "".join(part() + (pick(advert, share, side, form)() if rng.random() < 0.06 else "") for _ in range(rng.integers(1, 14)))
    after = comments() if rng.random() < 0.25 else ""
    main = box(("article", "article", "article", "main", "div/content", "div/post", "div/entry-content", "div/article-body", "section/story", "div/text", "div"), pick("", f"<h1>~{words(2, 10)}</h1>", f"<h1>~{words(2, 10)}</h1>") + inner + after)
    some = lambda *makers: "".join(m() for m in makers if rng.random() < 0.45)
    html = f"<html><head><title>{words(2, 9)}</title></head><body>{some(notice, header, menu, menu, advert, form)}{main}{some(share, comments, side, advert, form, menu, notice)}{footer() if rng.random() < 0.8 else ''}</body></html>"
    leaves = leaf_blocks(html)
    return block_vectors([(t.removeprefix("~") or "x", p, a) for t, p, a in leaves]), np.array([t[0] == "~" for t, _, _ in leaves])


@lru_cache(maxsize=1)
def train_labeller(pages: int = 1000, passes: int = 8, rate: float = 0.02, seed: int = 11) -> list[np.ndarray]:
    """Weights of both directions and of the output, by Adam on the logistic loss."""
    rng = np.random.default_rng(seed)
    made = sorted((invented_page(rng) for _ in range(pages)), key=lambda p: len(p[0]))
    inputs = made[0][0].shape[1]
    shapes = [(inputs, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN)] * 2 + [(2 * HIDDEN, 1)]
    model = [rng.normal(0, 0.15, s).astype(np.float32) for s in shapes]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model]
    batches = [made[i : i + 64] for i in range(0, pages, 64)]
    for step in range(passes * len(batches)):
        if step % len(batches) == 0:
            order = rng.permutation(len(batches))
        batch = batches[order[step % len(batches)]]
        x, there = _stack([p for p, _ in batch])
        y = np.zeros(there.shape, np.float32)
        for i, (_, labels) in enumerate(batch):
            y[: len(labels), i] = labels
        kept: tuple[list, list] = ([], [])
        h = np.concatenate([_run(model[:2], x, there, kept[0]), _run(model[2:4], x[::-1], there[::-1], kept[1])[::-1]], axis=2)
        error = (1 / (1 + np.exp(-np.clip((h @ model[4])[:, :, 0], -30, 30))) - y) * there / there.sum()
        d = error[:, :, None] * model[4][:, 0]
        grads = [*_back(model[:2], x, kept[0], d[:, :, :HIDDEN]), *_back(model[2:4], x[::-1], kept[1], d[::-1, :, HIDDEN:]), np.einsum("tbh,tb->h", h, error)[:, None]]
        now = rate * (1 - step / (passes * len(batches))) + 1e-4
        for w, (a, b), g in zip(model, moments, grads, strict=True):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= now * (a / (1 - 0.9 ** (step + 1))) / (np.sqrt(b / (1 - 0.99 ** (step + 1))) + 1e-8)
    return model


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: page_id, text (main blocks joined by line feeds) and n_chars.

    A null page counts as empty; a page without main text gives an empty text. Pages are read whole.
    Repeated rows each give a row, and an empty table gives none.
    """
    model = train_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "html", 1 << 21):
            leaves = [leaf_blocks(h) for h in batch.column("html").to_pylist()]
            texts = [""] * len(leaves)
            order = sorted((i for i, x in enumerate(leaves) if x), key=lambda i: len(leaves[i]))
            for a, b in padded_batches([len(leaves[i]) for i in order]):
                own = order[a:b]
                for i, main in zip(own, label_blocks(model, [block_vectors(leaves[i]) for i in own]), strict=True):
                    texts[i] = "\n".join(t for (t, _, _), m in zip(leaves[i], main, strict=True) if m)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["page_id", "text", "n_chars"])

    read = pages.select(F.col(id_col).alias("page_id"), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return read.mapInArrow(extract, f"page_id {read.schema['page_id'].dataType.simpleString()}, text string, n_chars long")


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its address."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select(F.to_json(F.struct("page_id", "url")).alias("key"), "html")
    kept = F.from_json("page_id", "page_id long, url string")
    return main_text(pages, "key").withColumn("key", kept).select("key.page_id", "key.url", "text", "n_chars")
