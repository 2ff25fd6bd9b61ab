"""Find personal data in text: fixed forms, extended by a skip-chain conditional random field."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from busflow.llm.common import read_table
from busflow.session import ship_to_workers

KINDS = ("email", "ip", "card", "phone")
#: Bound of the training sample, in documents.
TRAIN_DOCUMENTS = 3_000
FEATURES = 1 << 12
ROUNDS = 6
#: An entity beyond the fixed forms is reported from this probability on.
LEAST_PROBABILITY = 0.95

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# The look-behind changes no match: a run of digits that fails from its first digit fails from the others too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARK = re.compile(r"[0-9@]")
#: A word that holds a digit or an at sign; each word is scanned once.
_CANDIDATE = re.compile(r"(?<![^\x20\x09-\x0D])[^0-9@\x20\x09-\x0D]*+[0-9@][^\x20\x09-\x0D]*+")

Span = tuple[int, int, int]


def _luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_forms(text: str) -> list[Span]:
    """``(kind, start, end)`` of e-mail and IP addresses, card and phone numbers, by kind and start."""
    spans, done = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((0, start, m.end()))
            done = m.end()
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _shape(word: str) -> str:
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]", "9", word))


def _hash(feature: str) -> int:
    return int.from_bytes(hashlib.blake2b(feature.encode("utf-8", "replace"), digest_size=4).digest(), "little") % FEATURES


class Graph:
    """Candidate words of many texts, with their features and the links between them.

    Neighbouring candidates form chains. Skip links join each word to the next
    one in its text that is equal but for case and punctuation, so a word that
    occurs k times adds k - 1 links.
    """

    def __init__(self, texts: list[str]):
        self.words: list[tuple[int, int, int]] = []
        features, chain, skip = [], [], []
        for t, text in enumerate(texts):
            if not _MARK.search(text):
                continue
            latest: dict[str, int] = {}
            previous = None
            for m in _CANDIDATE.finditer(text):
                word, node = m[0], len(self.words)
                shape, digits = _shape(word), sum(map(str.isdigit, word))
                features.append([_hash(f) for f in (f"shape {shape}", f"digits {digits}", f"first {shape[:2]}",
                                                    f"kinds {''.join(sorted(set(shape)))}", f"dots {word.count('.')}")])
                if previous is not None and m.start() - previous <= 2:
                    chain.append((node - 1, node))
                key = re.sub(r"\W", "", m[0]).lower()
                if key in latest:
                    skip.append((latest[key], node))
                latest[key] = node
                previous = m.end()
                self.words.append((t, *m.span()))
        self.features = np.array(features, np.int64).reshape(-1, 5)
        self.links = [np.array(x, np.int64).reshape(-1, 2) for x in (chain, skip)]

    def labels(self, spans: list[list[Span]]) -> np.ndarray:
        """1 + kind of the span that each word overlaps, or 0."""
        found = np.zeros(len(self.words), np.int64)
        for i, (t, start, end) in enumerate(self.words):
            for kind, a, b in spans[t]:
                if a < end and start < b:
                    found[i] = kind + 1
        return found


class SkipChainField:
    """Potentials of words, of neighbours and of distant repeats, trained factor by factor."""

    def __init__(self):
        self.words = np.zeros((FEATURES, len(KINDS) + 1))
        self.pairs = [np.zeros((len(KINDS) + 1,) * 2) for _ in range(2)]

    def fit(self, graph: Graph, labels: np.ndarray, epochs: int = 60) -> None:
        """Logistic regression for the words; smoothed log ratios of joint to independent labels for the links."""
        if not len(labels):
            return
        wanted = np.eye(len(KINDS) + 1)[labels]
        squares = np.full_like(self.words, 1e-2)
        for _ in range(epochs):
            scores = self.words[graph.features].sum(1)
            error = (_softmax(scores) - wanted) / len(labels)
            slope = np.zeros_like(self.words)
            np.add.at(slope, graph.features.ravel(), np.repeat(error, graph.features.shape[1], 0))
            squares += slope ** 2
            self.words -= 0.5 * slope / np.sqrt(squares) + 1e-4 * self.words
        for k, links in enumerate(graph.links):
            joint = np.full((len(KINDS) + 1,) * 2, 0.5)
            np.add.at(joint, tuple(labels[links].T), 1)
            joint = (joint + joint.T) / joint.sum() / 2
            self.pairs[k] = np.log(joint / np.outer(joint.sum(0), joint.sum(0)))

    def marginals(self, graph: Graph) -> np.ndarray:
        """Label probabilities after ROUNDS of loopy belief propagation over all texts at once."""
        own = self.words[graph.features].sum(1)
        links = np.concatenate(graph.links)
        potentials = np.concatenate([np.broadcast_to(p, (len(x), *p.shape))
                                     for p, x in zip(self.pairs, graph.links, strict=True)])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        potentials = np.concatenate([potentials, potentials.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(links))
        messages = np.zeros((len(source), own.shape[1]))
        belief = own
        for _ in range(ROUNDS if len(links) else 0):
            incoming = (belief[source] - messages[back])[:, :, None] + potentials
            top = incoming.max(1, keepdims=True)
            sent = np.log(np.exp(incoming - top).sum(1)) + top[:, 0]
            messages = 0.5 * messages + 0.5 * (sent - sent.max(1, keepdims=True))
            belief = own.copy()
            np.add.at(belief, target, messages)
        return _softmax(belief)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True)) if len(x) else x
    return e / e.sum(1, keepdims=True) if len(x) else x


def train_field(docs: DataFrame) -> SkipChainField:
    """Learn from a sample of about TRAIN_DOCUMENTS texts, labelled by the fixed forms.

    The features describe a word's shape, not the forms themselves, so the
    field carries over to variants and to broken or partial repeats.
    """
    texts = docs.select("text").where(F.col("text").rlike("[0-9@]"))
    rate = min(1.0, TRAIN_DOCUMENTS / max(texts.count(), 1))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = [r["text"] for r in texts.where(place < rate).distinct().orderBy("text").toLocalIterator()]
    graph, field = Graph(sample), SkipChainField()
    field.fit(graph, graph.labels([fixed_forms(text) for text in sample]))
    return field


def find_personal_data(texts: list[str], field: SkipChainField) -> tuple[list[list[Span]], list[list[Span]]]:
    """For each text, the spans of fixed forms and the further spans that the field adds."""
    fixed = [fixed_forms(text) if _MARK.search(text) else [] for text in texts]
    added: list[list[Span]] = [[] for _ in texts]
    graph = Graph(texts)
    if graph.words:
        chances, known = field.marginals(graph), graph.labels(fixed)
        for i in np.flatnonzero((known == 0) & (chances[:, 1:].max(1) >= LEAST_PROBABILITY)):
            t, start, end = graph.words[i]
            added[t].append((int(chances[i, 1:].argmax()), start, end))
    return fixed, added


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in sorted(spans))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed forms, and all spans.

    Null and empty texts hold none; repeated rows are separate documents.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    field = train_field(docs)
    ship_to_workers()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fixed, added = find_personal_data([text or "" for text in batch.column(1).to_pylist()], field)
            counts = [pa.array([sum(kind == k for kind, *_ in spans) for spans in fixed], pa.int64())
                      for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([hashlib.sha256(_written(spans).encode()).hexdigest() for spans in fixed], pa.string()),
                 pa.array([_written(a + b) for a, b in zip(fixed, added, strict=True)], pa.string())],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(find, f"doc_id {kind}, " + ", ".join(f"n_{k} long" for k in KINDS)
                           + ", base_sha256 string, spans string")
