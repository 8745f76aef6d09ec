"""Main text of web pages, by a linear-chain conditional random field over the leaf blocks of a page.

A page is cut into blocks of text at its block-level tags. Features of a block are its ancestors' tags, their class and id
words, and the shape of its text; a two-state chain (main text or not) weighs them together with the labels of
neighbouring blocks, and Viterbi decoding picks the best labelling of the whole page.

Class words tell parts of a page apart only where they name a part. Those of elements that hold the whole page are left
out, as are flags like `has-sidebar`, and words on or around an article count apart from words inside it.

The training pages are composed from LAYOUTS, labelled pieces of page markup, filled with texts given by the caller.
"""

from __future__ import annotations

import html
import random
import re
from dataclasses import dataclass
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts that fill the training pages, and how many such pages a fit uses.
TRAINING_TEXTS, TRAINING_PAGES = 400, 600

BLOCK_TAGS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Comments and elements without visible text are skipped whole, also where their end is missing.
_TOKEN = re.compile(r"""<!--(?:.*?-->|.*+)|<(script|style|title|noscript|template|textarea|select|svg|iframe)\b(?:.*?</\1\s*+>|.*+)
    |<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?/a-zA-Z][^>]*+>""", re.S | re.I | re.X)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")
_FLAG = re.compile(r"(?<![\w-])(?:has|with|without|no|is)[-_][\w-]+")
#: Elements that say what links inside them are for.
SECTIONS = frozenset("article main nav aside header footer form".split())

#: Markup around main text, and around everything else by kind; {} takes the texts.
LAYOUTS = {
    "main": ["<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", "<div class='content'>{}</div>", "<div id='content'>{}</div>",
             "<div class='post-body'>{}</div>", "<div class='entry-content'>{}</div>", "<section class='article'>{}</section>", "<div class='story'>{}</div>",
             "<div role='main'>{}</div>", "<div>{}</div>", "<article class='post'><div class='text'>{}</div></article>", "<div class='content'><article class='entry'>{}</article></div>"],
    "menu": ["<nav><ul>{}</ul></nav>", "<div class='menu'><ul>{}</ul></div>", "<ul class='navbar'>{}</ul>", "<div id='navigation'>{}</div>",
             "<div class='breadcrumbs'>{}</div>", "<ul>{}</ul>"],
    "other": ["<header>{}</header>", "<div class='header'>{}</div>", "<div class='banner'>{}</div>", "<aside>{}</aside>", "<div class='sidebar'>{}</div>",
              "<div id='sidebar'>{}</div>", "<div class='widget'>{}</div>", "<div class='related'>{}</div>", "<div class='ad'>{}</div>", "<div class='ads'>{}</div>",
              "<div class='advert'>{}</div>", "<div class='advertisement'>{}</div>", "<div class='sponsored'>{}</div>", "<div class='promo'>{}</div>",
              "<div class='cookie-notice'>{}</div>", "<div class='notice'>{}</div>", "<div class='cookie'>{}</div>", "<div class='consent'>{}</div>",
              "<div class='popup'>{}</div>", "<div class='alert'>{}</div>", "<form>{}</form>", "<form class='search'>{}</form>", "<div class='newsletter'>{}</div>",
              "<div class='subscribe'>{}</div>", "<div class='login'>{}</div>", "<div class='share'>{}</div>", "<div class='social'>{}</div>",
              "<div class='related'><article>{}</article></div>", "<section class='recommended'><article class='teaser'>{}</article></section>"],
    "comments": ["<div class='comments'>{}</div>", "<section id='comments'>{}</section>", "<div class='comment'>{}</div>", "<ol class='comment-list'>{}</ol>",
                 "<div class='discussion'>{}</div>", "<div class='replies'>{}</div>", "<section class='reader-comments'>{}</section>",
                 "<ol class='comment-list'><li><article class='comment'>{}</article></li></ol>", "<div id='comments'><article class='comment-body'>{}</article></div>"],
    "footer": ["<footer>{}</footer>", "<div class='footer'>{}</div>", "<div id='footer'>{}</div>", "<div class='copyright'>{}</div>", "<div class='legal'>{}</div>"],
}


@dataclass(frozen=True, eq=False)
class ChainModel:
    """Weight of label 1 against 0 by feature (0 for those never seen), of each label pair, and of starting with label 1."""

    weights: dict[str, float]
    pairs: np.ndarray
    start: float


def leaf_blocks(page: str) -> list[tuple[str, tuple[str, ...], float]]:
    """(text, ancestors, share of text in links) of each block that has text, in page order.

    Ancestors are tag names, each with the words of its class, id and role. Character references are decoded and white
    space is turned into single spaces. Missing end tags are made up for: an end tag also ends what is open inside it.
    """
    blocks, parts, stack = [], [], []
    linked = links = 0

    def close():
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                blocks.append((text, tuple(x[1] for x in stack), min(linked / len(text), 1.0)))
            parts.clear()
            linked = 0

    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            if links:
                linked += token.start() - at
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            close()
        if tag == "br":
            parts.append(" ")
        elif token[2]:
            if any(x[0] == tag for x in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in VOID_TAGS and not token[4].endswith("/"):
            if tag in BLOCK_TAGS and stack and stack[-1][0] == "p":
                stack.pop()
            names = " ".join("".join(x) for x in _NAMES.findall(token[4])).lower() if token[4] else ""
            stack.append((tag, f"{tag} {names}" if names else tag))
        if tag == "a":
            links = 0 if token[2] else 1
    parts.append(page[at:])
    close()
    return blocks


@lru_cache(maxsize=20_000)
def _ancestor_features(ancestors: tuple[str, ...], shared: int) -> tuple[str, ...]:
    """Features from the ancestors of a block, of which the first `shared` hold every block of the page."""
    tags = [element.partition(" ")[0] for element in ancestors]
    article = max((i for i, tag in enumerate(tags) if tag in ("article", "main")), default=-1)
    found = {"any", *(f"<{tag}>" for tag in tags), f"own <{tags[-1]}>" if tags else "bare"}
    for i, element in enumerate(ancestors):
        if i >= shared and tags[i] not in ("html", "body"):
            place = "around" if i < article else "on" if i == article else "in"
            found.update(f"{place} {word}" for word in _WORD.findall(_FLAG.sub(" ", element.partition(" ")[2])))
    return (next((tag for tag in reversed(tags) if tag in SECTIONS), "page"), *sorted(found))


def block_features(blocks: list[tuple[str, tuple[str, ...], float]]) -> list[tuple[str, ...]]:
    """Features of each block of a page."""
    paths = [ancestors for _, ancestors, _ in blocks]
    shared = len(commonprefix([min(paths), max(paths)])) if len(paths) > 1 else 0
    made = []
    for text, ancestors, linked in blocks:
        section, *found = _ancestor_features(ancestors, shared)
        made.append((*found, f"length {min(len(text), 2000).bit_length()}", f"links {int(4 * linked)} in {section}", f"end {text[-1] in '.!?'}", f"sign {'©' in text}"))
    return made


def compose_pages(texts: list[str], count: int = TRAINING_PAGES, seed: int = 3) -> list[tuple[list[tuple[str, ...]], list[int]]]:
    """Features and labels of `count` training pages, with `texts` in random layouts."""
    pick, made = random.Random(seed), []
    texts = texts or ["text"]
    mark = "\ue000"  # tells main text apart until the page is cut into blocks

    def piece(kind: str, paragraphs: int, short: bool) -> str:
        wrap = {"menu": "<li><a href='/'>{}</a></li>"}.get(kind, pick.choice(("<p>{}</p>", "<div>{}</div>", "<p>{}</p>", "{}")))
        cut = lambda t: " ".join(t.split()[:pick.randint(1, 8)]) if short else t
        return pick.choice(LAYOUTS[kind]).format("".join(wrap.format(html.escape(cut(pick.choice(texts)))) for _ in range(paragraphs)))

    for _ in range(count):
        body = [f"<h1>{mark}{html.escape(' '.join(pick.choice(texts).split()[:10]))}</h1>"]
        for _ in range(pick.randint(1, 12)):
            tag = pick.choice(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "pre", "td"))
            text = pick.choice(texts)
            body.append(f"<{tag}>{mark}{html.escape(' '.join(text.split()[:pick.randint(1, 9)]) if tag in ('h2', 'li') or pick.random() < 0.15 else text)}</{tag}>")
            if pick.random() < 0.08:
                body.append(piece("other", 1, pick.random() < 0.5))
        if pick.random() < 0.3:  # sources and further reading belong to the article
            links = "".join(f"<li><a href='/'>{mark}{html.escape(' '.join(pick.choice(texts).split()[:pick.randint(1, 9)]))}</a></li>" for _ in range(pick.randint(1, 6)))
            body.insert(pick.choice((len(body), pick.randint(1, len(body)))), f"<ul>{links}</ul>")
        parts = [piece("menu", pick.randint(2, 8), True)] if pick.random() < 0.9 else []
        parts += [piece("other", pick.randint(1, 2), pick.random() < 0.5) for _ in range(pick.randint(0, 2))]
        parts.append(pick.choice(LAYOUTS["main"]).format("".join(body)))
        parts += [piece("comments", pick.randint(1, 4), False)] if pick.random() < 0.5 else []
        parts += [piece("other", 1, pick.random() < 0.5) for _ in range(pick.randint(0, 2))]
        parts += [piece("footer", 1, pick.random() < 0.7)] if pick.random() < 0.9 else []
        blocks = leaf_blocks(f"<html><body>{''.join(parts)}</body></html>")
        labels = [int(text.startswith(mark)) for text, _, _ in blocks]
        made.append((block_features([(text.lstrip(mark), a, linked) for text, a, linked in blocks]), labels))
    return made


def fit_chain(pages: list[tuple[list[tuple[str, ...]], list[int]]], steps: int = 150, decay: float = 1e-4) -> ChainModel:
    """Maximum conditional likelihood of all labellings, by Adam with forward and backward sums over all pages at once."""
    count, longest = len(pages), max((len(labels) for _, labels in pages), default=0)
    if not longest:
        return ChainModel({}, np.zeros((2, 2)), 0.0)
    number = {name: i for i, name in enumerate(sorted({name for features, _ in pages for found in features for name in found}))}
    size = len(number)
    gold, inside = np.zeros((count, longest), int), np.zeros((count, longest), bool)
    cell, bucket = [], []
    for p, (features, labels) in enumerate(pages):
        gold[p, :len(labels)], inside[p, :len(labels)] = labels, True
        for t, found in enumerate(features):
            cell += [p * longest + t] * len(found)
            bucket += [number[name] for name in found]
    cell, bucket = np.array(cell), np.array(bucket)
    both = inside[:, 1:]
    state = np.zeros(size + 5)
    mean, square = np.zeros_like(state), np.zeros_like(state)
    add = lambda x, axis: np.logaddexp.reduce(x, axis=axis)
    for step in range(1, steps + 1):
        weights, pairs, start = state[:size], state[size:-1].reshape(2, 2), state[-1]
        score = np.zeros((count, longest, 2))
        score[..., 1] = np.bincount(cell, weights[bucket], minlength=count * longest).reshape(count, longest)
        score[:, 0, 1] += start
        forward, backward = score.copy(), np.zeros_like(score)
        for t in range(1, longest):
            forward[:, t] = np.where(inside[:, t, None], score[:, t] + add(forward[:, t - 1, :, None] + pairs, 1), forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            backward[:, t] = np.where(inside[:, t + 1, None], add(pairs + (score[:, t + 1] + backward[:, t + 1])[:, None, :], 2), 0)
        total = add(forward[:, -1], 1)
        one = np.where(inside, np.exp(forward[..., 1] + backward[..., 1] - total[:, None]), 0) - gold * inside
        steps_between = np.exp(forward[:, :-1, :, None] + pairs + (score[:, 1:] + backward[:, 1:])[:, :, None, :] - total[:, None, None, None])
        seen = np.zeros((2, 2))
        np.add.at(seen, (gold[:, :-1][both], gold[:, 1:][both]), 1)
        gradient = np.concatenate((np.bincount(bucket, one.ravel()[cell], minlength=size),
                                   (steps_between * both[..., None, None]).sum((0, 1)).ravel() - seen.ravel(), [one[:, 0].sum()])) / count + decay * state
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        state = state - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ChainModel(dict(zip(number, state[:size].tolist())), state[size:-1].reshape(2, 2), float(state[-1]))


def decode_labels(model: ChainModel, features: list[tuple[str, ...]]) -> list[int]:
    """The best labelling of a page's blocks, by Viterbi; of equal ones that with fewer main blocks at the end."""
    (p00, p01), (p10, p11) = model.pairs.tolist()
    weight, came, zero, one = model.weights.get, [], 0.0, model.start
    for t, found in enumerate(features):
        own = sum([weight(name, 0.0) for name in found])
        if t:
            stay, rise = zero + p00 >= one + p10, zero + p01 >= one + p11
            came.append((0 if stay else 1, 0 if rise else 1))
            zero, one = (zero + p00 if stay else one + p10), (zero + p01 if rise else one + p11)
        one += own
    label = int(one > zero)
    labels = [label] if features else []
    for back in reversed(came):
        label = back[label]
        labels.append(label)
    return labels[::-1]


def _sample_texts(pages: DataFrame) -> list[str]:
    """One block of text from each of the TRAINING_TEXTS different pages whose html has the smallest hash.

    Hashes are compared first, and pages are cut up where they lie, so that only the chosen blocks travel.
    """
    hashed = pages.where("html IS NOT NULL").select(F.xxhash64("html").alias("hash"), "html")
    chosen = [r["hash"] for r in hashed.select("hash").distinct().orderBy("hash").limit(TRAINING_TEXTS).collect()]

    def longest_block(batches):
        for batch in batches:
            for page in batch.column("html"):
                text = max((text for text, _, _ in leaf_blocks(page.as_py())), key=lambda t: (len(t.split()) in range(12, 120), len(t)), default="")
                yield pa.RecordBatch.from_arrays([pa.array([text], pa.string())], ["text"])

    return sorted(r["text"] for r in hashed.where(F.col("hash").isin(chosen)).select("html").mapInArrow(longest_block, "text string")
                  .where("text <> ''").distinct().collect())


def train_extractor(pages: DataFrame) -> ChainModel:
    """Fit a chain on composed pages that speak the language of `pages`, whose own texts fill them. Labels come from the
    layouts, so no page needs one."""
    return fit_chain(compose_pages(_sample_texts(pages)))


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page.

    `text` holds the blocks of main text in page order with an empty line between them. It is empty for a null or empty page
    and for one without main text. Repeated rows give repeated results.
    """
    def extract(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows, texts = batch.slice(first, 256), []
                for page in rows.column("html").to_pylist():
                    blocks = leaf_blocks(page or "")
                    texts.append("\n\n".join(b[0] for b, label in zip(blocks, decode_labels(model, block_features(blocks))) if label))
                yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                                                  pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
