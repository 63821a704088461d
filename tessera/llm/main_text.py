"""Extract the main text of web pages with a linear-chain conditional random field.

A page becomes the sequence of its leaf blocks: stretches of text without a block-level tag
inside. Each has features of the tags and class names it stands in and of the shape of its
text. The field weighs them and the step from each block to the next, and the
best labelling of the whole sequence (Viterbi) says which blocks are main text. It is
trained on labelled pages by gradient ascent on the likelihood of their labels.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.blocks import unused_name
from tessera.llm.labelled_pages import labelled_page

# Elements whose content is never text of the page. Those of the first kind last until their end tag
# in any case; the others are empty if their tag ends with a slash.
RAW = "script|style|noscript|textarea|title|iframe"
EMBEDDED = "template|svg|select|button|object|canvas|audio|video"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW}|({EMBEDDED}))(?=[\s/>])(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>(?:(?(2)(?<=/>)|(?!))|.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)|</[^>]*>",
    re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn em font i img input ins del kbd label mark nobr picture "
                   "q ruby rt rp s samp small source span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an opening tag of the same group ends.
SIBLINGS = {tag: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for tag in group}
SCOPES = frozenset("ul ol dl table tr".split())

TAGS = ("nav header footer aside form article main section ul ol li table td figure figcaption blockquote pre "
        "h1 h2 h3 h4 h5 h6 p div a label dl fieldset address").split()
# What class names, ids and roles say about the blocks inside.
NAMED = {
    "menu": r"nav|menu|breadcrumb|pagination|tabs|toolbar|topbar",
    "header": r"(?:^|\W|site-?|page-?)header|masthead|banner|logo",
    "footer": r"footer|copyright|contentinfo|colophon|legal",
    "sidebar": r"sidebar|aside|widget|related|recommend|complementary|trending|popular",
    "advert": r"(?:^|\W|_)ads?(?:$|\W|_|\d)|advert|sponsor|promo|banner|outbrain|taboola",
    "comments": r"comment|disqus|discuss|repl(?:y|ies)|respond|reactions",
    "notice": r"cookie|consent|notice|alert|modal|popup|overlay|newsletter|subscri|paywall|gdpr|login|signup",
    "share": r"share|social|follow|tags|byline|meta(?:$|\W)",
    "content": r"article|content|post|entry|story|(?:^|\W)body|(?:^|\W)main|text",
    "hidden": r"hidden|display:\s*none|sr-only",
}
NAMED = {name: re.compile(pattern, re.I) for name, pattern in NAMED.items()}
ATTRIBUTES = re.compile(r"(?:^|\s)(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
SHAPES = ("words<4", "words<12", "words<40", "words>=40", "links", "some links", "sentence", "copyright", "first", "last")
FEATURES = [f"in {t}" for t in TAGS] + [f"in {n}" for n in NAMED] + [f"at {t}" for t in TAGS] + list(SHAPES) + ["always"]
BIT = {name: 1 << i for i, name in enumerate(FEATURES)}


@lru_cache(maxsize=1 << 16)
def _element_bits(tag: str, attributes: str) -> int:
    """Features that an element gives to all text inside it."""
    bits = BIT.get(f"in {tag}", 0)
    said = " ".join((value or name).strip("\"'") for name, value in ATTRIBUTES.findall(attributes)) if attributes else ""
    return bits | sum(BIT[f"in {name}"] for name, pattern in NAMED.items() if said and pattern.search(said))


def leaf_blocks(html: str) -> list[tuple[str, int]]:
    """(text, features) of every block that has text, in page order.

    Copes with missing and stray end tags as browsers do. Character references are decoded
    and white space is folded into single spaces.
    """
    found: list[tuple[str, int]] = []
    stack: list[tuple[str, int]] = [("", BIT["always"])]
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            words = text.count(" ") + 1
            bits = stack[-1][1] | BIT.get(f"at {next((t for t, _ in reversed(stack) if t not in INLINE), '')}", 0)
            bits |= BIT["words<4" if words < 4 else "words<12" if words < 12 else "words<40" if words < 40 else "words>=40"]
            if linked:
                bits |= BIT["links" if linked > 0.6 * len(text) else "some links"]
            bits |= BIT["sentence"] * (text[-1] in ".!?…。！？\"”»") | BIT["copyright"] * ("©" in text)
            found.append((text, bits))
        parts.clear()
        linked = 0

    def close(upto: int) -> None:
        del stack[upto:]

    end = 0
    for token in TOKEN.finditer(html):
        if token.start() > end:
            parts.append(piece := html[end:token.start()])
            if any(t == "a" for t, _ in stack):
                linked += len(piece)
        end = token.end()
        closing, tag, attributes = (token[3], token[4], token[5]) if token[4] else (token[6], token[7], token[8])
        if not tag:
            if token[1]:
                parts.append(" ")
            continue
        tag = tag.lower()
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if closing:
            at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if at and (tag not in INLINE or all(t in INLINE for t, _ in stack[at:])):
                close(at)
        elif tag not in VOID:
            if tag not in INLINE or tag == "a":
                ended = SIBLINGS.get(tag, {"p"} if tag not in INLINE else {"a"})
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] in ended | ({"p"} if tag not in INLINE else set()):
                        close(i)
                        break
                    if stack[i][0] not in INLINE and (tag == "a" or stack[i][0] in SCOPES or tag not in SIBLINGS):
                        break
                stack.append((tag, stack[-1][1] | _element_bits(tag, attributes or "")))
    parts.append(html[end:])
    end_block()
    if found:
        found[0] = (found[0][0], found[0][1] | BIT["first"])
        found[-1] = (found[-1][0], found[-1][1] | BIT["last"])
    return found


@dataclass(frozen=True)
class MainTextModel:
    """Weights of the features for main text, and of the step between labels (from, to)."""

    weights: np.ndarray
    steps: np.ndarray


def _matrix(bits: list[int]) -> np.ndarray:
    return np.array([[b >> i & 1 for i in range(len(FEATURES))] for b in bits], np.float64)


def train(pages: int = 400, rounds: int = 150, rate: float = 0.15, decay: float = 1e-3) -> MainTextModel:
    """Fit the field to ``pages`` labelled pages.

    The likelihood's gradient is the features seen with the labels less those expected
    under the model, which the forward and backward sums of each page give.
    """
    texts = [labelled_page(seed) for seed in range(pages)]
    blocks = [[b for _, b in leaf_blocks(html)] for html, _ in texts]
    lengths = np.array([len(b) for b in blocks])
    longest = lengths.max()
    x = np.zeros((pages, longest, len(FEATURES)))
    y = np.zeros((pages, longest), int)
    for i, (bits, (_, labels)) in enumerate(zip(blocks, texts)):
        if len(bits) != len(labels):
            raise ValueError(f"labelled page {i} has {len(bits)} blocks and {len(labels)} labels")
        x[i, :len(bits)], y[i, :len(bits)] = _matrix(bits), labels
    there = np.arange(longest) < lengths[:, None]
    pairs = there[:, 1:]
    seen_steps = np.zeros((2, 2))
    np.add.at(seen_steps, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    weights, steps = np.zeros(len(FEATURES)), np.zeros((2, 2))
    moments = [np.zeros(len(FEATURES)), np.zeros(len(FEATURES)), np.zeros((2, 2)), np.zeros((2, 2))]
    for step in range(1, rounds + 1):
        score = np.stack([np.zeros((pages, longest)), x @ weights], axis=2)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            forward[:, t] = np.logaddexp.reduce(forward[:, t - 1, :, None] + steps, axis=1) + score[:, t]
        for t in range(longest - 2, -1, -1):
            onward = np.logaddexp.reduce(steps + (score[:, t + 1] + backward[:, t + 1])[:, None, :], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], onward, 0)
        total = np.logaddexp.reduce(forward[np.arange(pages), lengths - 1], axis=1)
        main = np.where(there, np.exp(forward[..., 1] + backward[..., 1] - total[:, None]), 0)
        joint = np.exp(forward[:, :-1, :, None] + steps + (score + backward)[:, 1:, None, :] - total[:, None, None, None])
        slopes = [np.einsum("pt,ptf->f", y - main, x) / pages - decay * weights,
                  (seen_steps - joint[pairs].sum(axis=0)) / pages - decay * steps]
        for i, (values, slope) in enumerate(zip((weights, steps), slopes)):
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * slope
            moments[2 * i + 1] = 0.999 * moments[2 * i + 1] + 0.001 * slope**2
            values += rate * (moments[2 * i] / (1 - 0.9**step)) / (np.sqrt(moments[2 * i + 1] / (1 - 0.999**step)) + 1e-8)
    return MainTextModel(weights, steps)


class Extractor:
    """Labels blocks by the best path; equal features are scored once."""

    def __init__(self, model: MainTextModel):
        self.weights, self.steps, self.scores = model.weights.tolist(), model.steps.tolist(), {}

    def score(self, bits: int) -> float:
        if bits not in self.scores:
            self.scores[bits] = sum(w for i, w in enumerate(self.weights) if bits >> i & 1)
        return self.scores[bits]

    def labels(self, blocks: list[int]) -> list[bool]:
        (other_other, other_main), (main_other, main_main) = self.steps
        other, main, back = 0.0, 0.0, []
        for i, bits in enumerate(blocks):
            if i:
                from_other = (other + other_other >= main + main_other, other + other_main > main + main_main)
                other, main = (max(other + other_other, main + main_other), max(other + other_main, main + main_main))
                back.append(from_other)
            main += self.score(bits)
        out = [main > other]
        for from_other in reversed(back):
            out.append(not from_other[out[-1]])
        return out[::-1]

    def text(self, html: str | None) -> str:
        blocks = leaf_blocks(html or "")
        return "\n".join(t for (t, _), main in zip(blocks, self.labels([b for _, b in blocks])) if main)


def extract_main_text(pages: DataFrame, model: MainTextModel, html: str = "html") -> DataFrame:
    """``pages`` with the main text of each page in ``text`` (``text_`` if that is taken).

    Blocks are joined by line feeds. A null or empty page, or one without main text, gives
    an empty string. All rows and columns stay.
    """
    name = unused_name(pages, "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = Extractor(model)
        for batch in batches:
            texts = pa.array([extractor.text(page) for page in batch.column(html).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, name])

    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema]
    return pages.mapInArrow(extract, ", ".join([*columns, f"{name} string"]))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages, train()).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
