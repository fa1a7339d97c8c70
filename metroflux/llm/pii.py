"""Personal data in texts: patterns first, then a skip-chain conditional random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. Values also turn up in
forms that no pattern accepts (a phone number without its country code, say). Tokens with a digit or an
``@`` become nodes of a random field: each has a potential by its shape, neighbours share a chain
potential, and equal tokens anywhere in the document share a skip potential, so a label found in one
place carries over to the others. So do tokens of equal values in another form: numbers with the same
last seven digits, however they are separated, and addresses that differ only in marks. Tokens inside pattern spans are fixed to their kind; loopy message
passing labels the rest. Shape and chain potentials are counted over the whole corpus. All other words
are known to be outside, which cuts the chain there without changing the result.

Defined results: NULL and empty texts have no spans; repeated rows are labelled alike.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflux.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)
#: An address is its mailbox name, taken backwards from the ``@`` so that long words cost one pass, and its domain.
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++){3}")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
TOKEN = re.compile(r"(?<!\S)[^\s@0-9]*+[@0-9]\S*+")
#: Numbers that share so many last digits are one value; what precedes them is an area or country code.
VALUE_DIGITS = 7
LONGEST_VALUE = 19
SPAN = tuple[int, int, int]


def luhn(digits: str) -> bool:
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def mail_spans(text: str) -> Iterator[SPAN]:
    end = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in MAILBOX:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, 0, end


def is_address_part(digits: str) -> bool:
    return len(value := digits.lstrip("0")) <= 3 and int(value or 0) <= 255


def pattern_spans(text: str) -> list[SPAN]:
    """(start, kind, end) of every pattern match that passes its check, in order."""
    found = list(mail_spans(text))
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(map(is_address_part, m[0].split(".")))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def shape(token: str) -> str:
    """One of a few hundred classes: digit count, marks and letters."""
    digits = len(_digits(token))
    size = next(i for i, top in enumerate((0, 2, 3, 4, 6, 7, 9, 10, 13, 19, 10**9)) if digits <= top)
    return f"{size}{'@' * ('@' in token)}{'.' * min(token.rstrip('.,').count('.'), 3)}{'-' * ('-' in token)}{'+' * token.startswith('+')}{'(' * token.startswith('(')}{'a' * bool(re.search('[A-Za-z]', token))}"


def tokens(text: str, spans: list[SPAN]) -> tuple[list[tuple[int, int]], list[int]]:
    """Candidate tokens without closing punctuation, and the kind of the pattern span each touches (0: none)."""
    places, labels, k = [], [], 0
    for m in TOKEN.finditer(text):
        start, end = m.start(), m.start() + len(m[0].rstrip(".,;:!?\"'"))
        while k < len(spans) and spans[k][2] <= start:
            k += 1
        inside = [kind for a, kind, b in spans[k:k + 4] if a < end and b > start]
        places.append((start, end))
        labels.append(inside[0] + 1 if inside else 0)
    return places, labels


def adjacent(text: str, places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    return [(i, i + 1) for i in range(len(places) - 1) if not text[places[i][1]:places[i + 1][0]].strip(" .,;:!?\"'")]


def _agreeing(digits: list[str], near: set[tuple[int, int]], i: int, j: int) -> Iterator[tuple[int, int]]:
    """Pairs of tokens that hold the same digits of two numbers, which end at ``i`` and ``j``."""
    a, b, seen = digits[i], digits[j], 0
    while a and b and seen < LONGEST_VALUE:
        size = min(len(a), len(b))
        agree = a[-size:] == b[-size:]
        if agree or seen < VALUE_DIGITS:
            yield i, j
        if not agree:
            return
        a, b, seen = a[:-size], b[:-size], seen + size
        if not a and (i - 1, i) in near:
            i, a = i - 1, digits[i - 1]
        if not b and (j - 1, j) in near:
            j, b = j - 1, digits[j - 1]


def equal_values(text: str, places: list[tuple[int, int]], fixed: list[int], near: set[tuple[int, int]]) -> set[tuple[int, int]]:
    """Pairs of tokens that belong to equal values, in whatever form each is written.

    A value is tied to the one before it and to the first labelled one.
    """
    words = [text[a:b] for a, b in places]
    digits = ["" if "@" in w else _digits(w) for w in words]
    groups: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for i, word in enumerate(words):
        first, key = i, digits[i]
        while digits[i] and len(key) < VALUE_DIGITS and (first - 1, first) in near and digits[first - 1]:
            first -= 1
            key = digits[first] + key
        if "@" in word:
            key = "@" + re.sub(r"[\W_]", "", word.lower())
        elif len(key) < VALUE_DIGITS:
            continue
        else:
            key = key[-VALUE_DIGITS:]
        if not groups[key] or groups[key][-1][1] < first:
            groups[key].append((first, i))
    pairs = set()
    for group in groups.values():
        ends = [i for _, i in group]
        known = next((i for i in ends if fixed[i]), None)
        for i, j in {*zip(ends, ends[1:], strict=False), *((min(i, known), max(i, known)) for i in ends if known is not None and i != known)}:
            pairs |= {(i, j)} if "@" in words[i] else set(_agreeing(digits, near, i, j))
    return pairs


class SkipChainField:
    """Potentials as logarithms: ``shapes`` per shape and label, ``chain``, ``skip`` and ``value`` per pair of labels.

    ``skip`` ties equal tokens, which may be short and equal by chance; ``value`` ties equal values, which
    hardly are, so it outweighs a form that no pattern accepts.
    """

    def __init__(self, shapes: dict[str, list[float]], chain: list[list[float]], skip_weight: float = 3.0, value_weight: float = 5.0):
        self.shapes, self.chain = shapes, np.array(chain)
        self.skip, self.value = skip_weight * np.eye(len(LABELS)), value_weight * np.eye(len(LABELS))

    def beliefs(self, unary: np.ndarray, edges: list[tuple[int, int, np.ndarray]], rounds: int = 20) -> np.ndarray:
        """Label probabilities of every node by loopy message passing with damping."""
        if edges:
            a, b = (np.array([e[k] for e in edges]) for k in (0, 1))
            source, target = np.concatenate([a, b]), np.concatenate([b, a])
            pair = np.concatenate([np.stack([e[2] for e in edges]), np.stack([e[2].T for e in edges])])
            back = np.roll(np.arange(len(source)), len(edges))
            sent = np.zeros((len(source), len(LABELS)))
            for _ in range(rounds):
                total = unary.copy()
                np.add.at(total, target, sent)
                new = np.logaddexp.reduce(pair + (total[source] - sent[back])[:, :, None], axis=1)
                new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
                step, sent = np.abs(new - sent).max(), (new + sent) / 2
                if step < 1e-3:
                    break
            unary = unary.copy()
            np.add.at(unary, target, sent)
        return np.exp(unary - np.logaddexp.reduce(unary, axis=1, keepdims=True))

    def added_spans(self, text: str, base: list[SPAN], least: float = 0.9) -> list[SPAN]:
        """Spans outside the pattern spans whose label is at least ``least`` likely."""
        places, fixed = tokens(text, base)
        if all(fixed):
            return []
        groups = defaultdict(list)
        for i, (a, b) in enumerate(places):
            if len(_digits(text[a:b])) >= 3 or "@" in text[a:b]:
                groups[text[a:b].lower()].append(i)
        near = adjacent(text, places)
        values = equal_values(text, places, fixed, set(near))
        unary = np.array([self.shapes.get(shape(text[a:b]), [0.0] * len(LABELS)) for a, b in places])
        for g in groups.values():
            unary[g] /= len(g)  # equal tokens have one shape, which is evidence only once
        for i, label in enumerate(fixed):
            if label:
                unary[i] = -50.0
                unary[i, label] = 0.0
        # Each occurrence is tied to the one before it and to the group's first labelled one.
        skips = {(i, j) for g in groups.values() for i, j in zip(g, g[1:], strict=False)}
        for g in groups.values():
            known = next((i for i in g if fixed[i]), None)
            skips |= {(min(i, known), max(i, known)) for i in g if known is not None and i != known}
        # One edge for all ties of two tokens: parallel edges would echo their own messages.
        edges: dict[tuple[int, int], np.ndarray] = {}
        for ties, pair in ((near, self.chain), (sorted(skips), self.skip), (sorted(values), self.value)):
            for tie in ties:
                edges[tie] = edges[tie] + pair if tie in edges else pair
        chance = self.beliefs(unary, [(*tie, pair) for tie, pair in edges.items()])
        joined, out = set(near), []
        for i, (a, b) in enumerate(places):
            kind = int(chance[i].argmax())
            if fixed[i] or not kind or chance[i, kind] < least:
                continue
            if out and (i - 1, i) in joined and out[-1][3] == i - 1 and out[-1][1] == kind - 1:
                out[-1] = (out[-1][0], kind - 1, b, i)
            else:
                out.append((a, kind - 1, b, i))
        # A few digits that a longer value also has are no value themselves.
        return [(a, kind, b) for a, kind, b, _ in out if kind == 0 or len(_digits(text[a:b])) >= 7]


def _count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shape-label and label-label counts of one task, over all its texts."""
    counts: dict[tuple[str, str, int], int] = defaultdict(int)
    for batch in batches:
        for value in batch.column(0):
            text = value.as_py() or ""
            places, labels = tokens(text, pattern_spans(text))
            for (a, b), label in zip(places, labels, strict=True):
                counts["shape", shape(text[a:b]), label] += 1
            for i, j in adjacent(text, places):
                counts["chain", str(labels[i]), labels[j]] += 1
    keys = list(counts)
    columns = [[k[0] for k in keys], [k[1] for k in keys], [k[2] for k in keys], list(counts.values())]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.string(), pa.int32(), pa.int64()], strict=True)], ["part", "value", "label", "n"])


def train_field(docs: DataFrame, text: str = "text") -> SkipChainField:
    """Count the potentials over all documents; what comes back is a row per shape class and label."""
    counts = docs.select(text).mapInArrow(_count_labels, "part string, value string, label int, n long").groupBy("part", "value", "label").agg(F.sum("n").alias("n"))
    shapes, chain = defaultdict(lambda: np.ones(len(LABELS))), np.ones((len(LABELS), len(LABELS)))
    for r in counts.collect():
        (shapes[r["value"]] if r["part"] == "shape" else chain[int(r["value"])])[r["label"]] += r["n"]
    # A shape's share is softened: unlabelled values of that shape are counted as "none" too.
    rows = {s: np.maximum(np.log(n / n.sum()), -2.0).tolist() for s, n in shapes.items()}
    pairs = np.log(chain / chain.sum()) - np.log(chain.sum(1) / chain.sum())[:, None] - np.log(chain.sum(0) / chain.sum())
    return SkipChainField(rows, np.clip(pairs, -1.0, 1.0).tolist())


def listed(spans: list[SPAN]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in sorted(spans))


def find_personal_data(docs: DataFrame, field: SkipChainField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``, ``base_sha256``, ``spans``) per row.

    The counts and the digest cover the pattern spans, ``spans`` all of them.
    """
    shared = docs.sparkSession.sparkContext.broadcast((field.shapes, field.chain.tolist()))
    counts = [f"n_{k}" for k in KINDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SkipChainField(*shared.value)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                content = value.as_py() or ""
                base = pattern_spans(content)
                rows.append((*(sum(s[1] == k for s in base) for k in range(len(KINDS))), hashlib.sha256(listed(base).encode()).hexdigest(), listed(base + model.added_spans(content, base))))
            columns = list(zip(*rows, strict=True)) or [[]] * (len(KINDS) + 2)
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["key", *counts, "base_sha256", "spans"])

    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def mask_personal_data(docs: DataFrame, field: SkipChainField, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    shared = docs.sparkSession.sparkContext.broadcast((field.shapes, field.chain.tolist()))
    place = docs.columns.index(text)

    def masked(model: SkipChainField, content: str | None) -> str | None:
        base = pattern_spans(content or "")
        out, at = [], 0
        for a, kind, b in sorted(base + model.added_spans(content or "", base)):
            if a >= at:
                out += [content[at:a], f"<{KINDS[kind]}>"]
            at = max(at, b)
        return content if not out else "".join(out) + content[at:]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SkipChainField(*shared.value)
        for batch in batches:
            changed = pa.array([masked(model, v.as_py()) for v in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([changed if i == place else c for i, c in enumerate(batch.columns)], batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts, digest of the pattern spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    return find_personal_data(docs, train_field(docs))
