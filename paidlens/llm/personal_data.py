"""Personal data in texts: patterns, completed by a skip-chain conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. They miss some: a phone number followed by another number is read as
one overlong number, and a later mention may lack the country code. The field
labels every word that holds a digit or an @. Words next to each other share
potentials, and so do all words of a document that stand for the same number
or address, however far apart. Loopy message passing then settles on labels
that agree across the document.

The field is trained on the given texts themselves: what the patterns find in
a bounded sample teaches it what such words look like.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paidlens.llm.columns import slices, with_text_columns

KINDS = ("email", "ip", "card", "phone")

# Labels of words: outside, then the first and the further words of each kind.
LABELS = ("", "email", "ip", "card", "card+", "phone", "phone+")

SAMPLE_TEXTS = 3000
SAMPLE_WORDS = 300  # texts with more number words are not used for training
ROUNDS = 30

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER_WORD = re.compile(r"(?<![^ \t-\r])[^ \t-\r0-9@]*+[0-9@][^ \t-\r]*+")
DIGIT_OR_AT = re.compile("[0-9@]")
NOT_DIGIT = re.compile("[^0-9]")
NUMBER = re.compile(r"[+(]*[0-9](?:[ ().0-9-]*[0-9])?")
SIGNS = ".,;:!?\"'*#$%&|"  # that may stand around a number word


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def _is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(text: str, least: int = 9) -> bool:
    return least <= len(NOT_DIGIT.sub("", text)) <= 15


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in text.split("."))


def email_spans(text: str) -> Iterator[Span]:
    """Addresses, each with the longest local part that ends at its @."""
    free = 0
    for match in re.finditer("@", text):
        at = match.start()
        local = text[free:at]
        start = at - len(local) + max((m.end() for m in NOT_LOCAL.finditer(local)), default=0)
        domain = DOMAIN.match(text, at)
        free = at + 1
        if domain and start < at:
            yield Span("email", start, domain.end())
            free = domain.end()


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind, then start."""
    found = list(email_spans(text))
    found += [Span("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m.group())]
    found += [Span("card", *m.span()) for m in CARD.finditer(text) if _is_card(m.group())]
    found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if _is_phone(m.group())]
    return found


class Word(NamedTuple):
    """A word that holds a digit or an @."""

    text: str
    start: int
    follows: bool  # the word before it is one too
    label: int  # what the patterns call it; -1 if they cannot tell


def number_words(text: str, spans: list[Span]) -> list[Word]:
    """The number words of a text with their labels by the patterns' spans.

    Words in an overlong run of digits have no label: it may hold several numbers.
    """
    words, before = [], -1
    places = sorted(spans, key=lambda s: s.start)
    unclear = [m.span() for p in (CARD, PHONE) for m in p.finditer(text) if len(NOT_DIGIT.sub("", m.group())) > (19 if p is CARD else 15)]
    unclear.sort()
    at = hidden = 0
    for match in NUMBER_WORD.finditer(text):
        start, end = match.span()
        while at < len(places) and places[at].end <= start:
            at += 1
        while hidden < len(unclear) and unclear[hidden][1] <= start:
            hidden += 1
        label = -1 if hidden < len(unclear) and unclear[hidden][0] < end else 0
        if at < len(places) and places[at].start < end:
            kind = places[at].kind
            label = LABELS.index(kind) + (places[at].start < start and kind in ("card", "phone"))
        words.append(Word(match.group(), start, before >= 0 and not text[before:start].strip(" "), label))
        before = end
    return words


def word_features(words: list[Word]) -> np.ndarray:
    """One row of yes-or-no features per word."""
    rows = []
    for word in words:
        text = word.text.strip(SIGNS)
        digits = NOT_DIGIT.sub("", text)
        quad = IP.search(text)
        size = len(digits)
        rows.append((
            1, "@" in text, bool(DOMAIN.search(text)), bool(quad), bool(quad) and _is_ip(quad.group()), text.startswith("+"),
            text.startswith("(") and text.endswith(")"), "-" in text, any(c.isalpha() for c in text), word.follows,
            bool(CARD.fullmatch(text)) and _is_card(text), size == 0, size == 1, size == 2, size == 3, size == 4, 5 <= size <= 6, size == 7,
            8 <= size <= 12, 13 <= size <= 19, size > 19,
        ))
    return np.array(rows, float)


def same_entity_links(words: list[Word]) -> list[tuple[int, int]]:
    """Links from the first word that stands for a number or address to each later one.

    Numbers are the same if their last seven digits are, addresses if they differ only in case.
    """
    first: dict[str, int] = {}
    links = []
    for place, word in enumerate(words):
        digits = NOT_DIGIT.sub("", word.text)
        key = word.text.lower().strip(SIGNS) if "@" in word.text else digits[-7:] if len(digits) >= 7 else None
        if key is not None and first.setdefault(key, place) != place:
            links.append((first[key], place))
    return links


def training_labels(words: list[Word]) -> list[int]:
    """The patterns' labels, but none for words they call outside though they know the same entity elsewhere."""
    labels = [word.label for word in words]
    for pair in same_entity_links(words):
        for known, other in (pair, pair[::-1]):
            if words[known].label > 0 and words[other].label == 0:
                first = last = other
                while words[first].follows:
                    first -= 1
                while last + 1 < len(words) and words[last + 1].follows:
                    last += 1
                labels[first : last + 1] = [-1 if label == 0 else label for label in labels[first : last + 1]]
    return labels


class Graph(NamedTuple):
    """The words of several texts, with the pairs that share potentials."""

    features: np.ndarray
    chain: np.ndarray  # pairs of neighbouring words, the earlier first
    skip: np.ndarray  # pairs of distant words for the same entity


def build_graph(texts: list[list[Word]]) -> Graph:
    words, chain, skip = [], [], []
    for text in texts:
        base = len(words)
        chain += [(base + i - 1, base + i) for i, word in enumerate(text) if i and word.follows]
        skip += [(base + a, base + b) for a, b in same_entity_links(text)]
        words += text
    return Graph(word_features(words), *(np.array(pairs, np.int64).reshape(-1, 2) for pairs in (chain, skip)))


class EntityModel(NamedTuple):
    """Log potentials of a word's label, of neighbouring labels and of labels for the same entity."""

    word: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def train(graph: Graph, labels: np.ndarray, steps: int = 400, rate: float = 0.05, decay: float = 1e-3) -> EntityModel:
    """Fit the potentials to labelled words by pseudo-likelihood: each word given the labels around it.

    Weights start at, and are drawn to, a field that calls words outside and
    gives all words for one entity the same kind.
    """
    kinds = len(LABELS)
    known = labels >= 0
    truth = np.eye(kinds)[np.maximum(labels, 0)] * known[:, None]
    start = np.zeros((graph.features.shape[1], kinds))
    start[0, 0] = 3.0
    names = np.array([label.rstrip("+") for label in LABELS])
    alike = 2.0 * (names[:, None] == names)
    weights = [start, np.zeros((kinds, kinds)), alike]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        word, chain, skip = weights
        scores = graph.features @ word
        for (a, b), table in ((graph.chain.T, chain), (graph.skip.T, skip)):
            np.add.at(scores, b, truth[a] @ table)
            np.add.at(scores, a, truth[b] @ table.T)
        error = (truth - _softmax(scores)) * known[:, None]
        (a, b), (c, d) = graph.chain.T, graph.skip.T
        both = truth[c].T @ error[d] + error[c].T @ truth[d]
        slopes = [graph.features.T @ error, truth[a].T @ error[b] + error[a].T @ truth[b], both + both.T]
        for at, (slope, first) in enumerate(zip(slopes, (start, 0, alike))):
            slope = slope / max(1, known.sum()) - decay * (weights[at] - first)
            mean, square = moments[at]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            weights[at] = weights[at] + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return EntityModel(*weights)


def infer(graph: Graph, model: EntityModel, rounds: int = ROUNDS) -> np.ndarray:
    """The likeliest label of each word after loopy message passing."""
    own = graph.features @ model.word
    links = np.concatenate([graph.chain, graph.skip])
    if not len(links):
        return own.argmax(axis=1)
    count = len(links)
    source, target = np.concatenate([links, links[:, ::-1]]).T
    tables = np.repeat([model.chain, model.skip, model.chain.T, model.skip.T], [len(graph.chain), len(graph.skip)] * 2, axis=0)
    back = np.concatenate([np.arange(count, 2 * count), np.arange(count)])
    messages = np.zeros((2 * count, len(LABELS)))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, messages)
        joint = (belief[source] - messages[back])[:, :, None] + tables
        high = joint.max(axis=1, keepdims=True)
        new = np.log(np.exp(joint - high).sum(axis=1)) + high[:, 0]
        new = 0.5 * messages + 0.5 * (new - new.max(axis=1, keepdims=True))
        change, messages = np.abs(new - messages).max(), new
        if change < 1e-3:
            break
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def labelled_spans(text: str, words: list[Word], labels: list[int]) -> Iterator[Span]:
    """The spans of labelled words, without the signs around them."""
    groups: list[tuple[str, int, int]] = []
    for word, label in zip(words, labels):
        kind, end = LABELS[label].rstrip("+"), word.start + len(word.text)
        if LABELS[label].endswith("+") and groups and word.follows and groups[-1][0] == kind:
            groups[-1] = (kind, groups[-1][1], end)
        else:
            groups.append((kind, word.start, end))
    for kind, start, end in groups:
        part = text[start:end]
        if kind == "email":
            yield from (Span(kind, start + s.start, start + s.end) for s in email_spans(part))
        elif kind == "ip":
            yield from (Span(kind, start + m.start(), start + m.end()) for m in IP.finditer(part) if _is_ip(m.group()))
        elif kind:
            for core in (CARD if kind == "card" else NUMBER).finditer(part):
                letters = part[: core.start()][-1:].isalpha() or part[core.end() :][:1].isalpha()
                if not letters and (_is_card(core.group()) if kind == "card" else _is_phone(core.group(), 7)):
                    yield Span(kind, start + core.start(), start + core.end())


def find_personal_data(texts: list[str | None], model: EntityModel) -> list[list[tuple[str, int, int, bool]]]:
    """(kind, start, end, by_pattern) in each text, by kind, then start."""
    patterns = [pattern_spans(t) if t and DIGIT_OR_AT.search(t) else [] for t in texts]
    rows = [i for i, t in enumerate(texts) if t and DIGIT_OR_AT.search(t)]
    words = [number_words(texts[i], patterns[i]) for i in rows]
    labels = infer(build_graph(words), model).tolist() if rows else []
    found, at = [[(*span, True) for span in spans] for spans in patterns], 0
    for row, own in zip(rows, words):
        taken = sorted((s.start, s.end) for s in patterns[row])
        next_taken = 0
        for span in labelled_spans(texts[row], own, labels[at : at + len(own)]):
            while next_taken < len(taken) and taken[next_taken][1] <= span.start:
                next_taken += 1
            if next_taken == len(taken) or taken[next_taken][0] >= span.end:
                found[row].append((*span, False))
        found[row].sort(key=lambda s: (KINDS.index(s[0]), s[1]))
        at += len(own)
    return found


def fit_entity_model(
    docs: DataFrame, text_col: str = "text", sample_texts: int = SAMPLE_TEXTS, sample_words: int = SAMPLE_WORDS
) -> EntityModel:
    """A field trained on what the patterns find in a sample of the texts that hold a digit or an @.

    Reads the ``sample_texts`` different texts with the smallest content
    hashes and of those uses the ones with at most ``sample_words`` number
    words, so the driver never holds more than their product.
    """
    keyed = docs.select(F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key")).where(F.col("text").rlike("[0-9@]"))
    keys = [r["key"] for r in keyed.select("key").distinct().orderBy("key").limit(sample_texts).collect()]
    chosen = keyed.where(F.col("key").isin(keys))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text").to_pylist()
                words = [number_words(t, pattern_spans(t)) for t in texts]
                rows = [i for i, own in enumerate(words) if len(own) <= sample_words]
                values = pa.array([[w._asdict() for w in words[i]] for i in rows], kind)
                yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(rows, pa.int64())), values], names=["key", "words"])

    kind = pa.list_(pa.struct([("text", pa.string()), ("start", pa.int64()), ("follows", pa.bool_()), ("label", pa.int32())]))
    schema = "key long, words array<struct<text: string, start: long, follows: boolean, label: int>>"
    sample = chosen.mapInArrow(read, schema).groupBy("key").agg(F.first("words").alias("words")).orderBy("key").collect()
    texts = [[Word(*w) for w in row["words"]] for row in sample]
    graph = build_graph(texts) if texts else Graph(np.zeros((0, 21)), *[np.zeros((0, 2), np.int64)] * 2)
    return train(graph, np.array([label for text in texts for label in training_labels(text)], np.int64))


def mark_personal_data(docs: DataFrame, text_col: str = "text", model: EntityModel | None = None) -> DataFrame:
    """``docs`` with ``personal_data``: kind, start, end and by_pattern of each span, by kind, then start.

    Kinds are email, ip, card and phone. Places count characters from 0; end
    is exclusive. Spans found by the patterns always stay; the field adds only
    spans that overlap none of them. Without ``model`` a field is trained on
    ``docs``. Null and empty texts have no spans. Repeated rows are each
    marked alike; an empty table gives an empty result. An existing column
    personal_data is replaced.
    """
    field = fit_entity_model(docs, text_col) if model is None else model
    span = [("kind", T.StringType()), ("start", T.LongType()), ("end", T.LongType()), ("by_pattern", T.BooleanType())]
    fields = T.StructType([T.StructField("personal_data", T.ArrayType(T.StructType([T.StructField(*s) for s in span])))])

    def mark(texts: list) -> list[list]:
        names = [name for name, _ in span]
        return [[[dict(zip(names, s)) for s in spans] for spans in find_personal_data(texts, field)]]

    return with_text_columns(docs, text_col, fields, lambda: mark)
