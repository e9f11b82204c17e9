"""Personal data in texts, found by labelers whose reliability is learnt.

Strict patterns give the base spans. Looser patterns propose further candidates.
Regular-expression, word-list and context labelers vote on every candidate;
expectation-maximisation estimates how reliable each labeler is without any
labels, and a logistic classifier trained on its answers decides on the spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.corpus import read_corpus, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOTTED = re.compile(r"\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = "0123456789"
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Looser forms: a spelt-out or bracketed at sign, a colon-separated address,
#: a card number with dots, a number without its country code.
_LOOSE = {
    "email": (re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[{] ?(?:at|AT|@) ?[)\]}] ?[A-Za-z0-9-]{1,63}"
                         r"(?: ?(?:\.|[(\[{] ?(?:dot|DOT|\.) ?[)\]}]) ?[A-Za-z0-9-]{2,63}){1,8}"), "([{"),
    "ip": (re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){3,7}(?::?[0-9A-Fa-f]{1,4}){1,4}(?![\w:])"), ":"),
    "card": (re.compile(r"(?<![\w.])[0-9]{4}(?:[. ][0-9]{4}){3}(?![\w.])"), "."),
    "phone": (re.compile(r"(?<![\w+().-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![\w-])"), "-."),
}
#: Words near a candidate that speak for its kind.
_NEAR = {
    "email": re.compile(r"mail|contact|write|address|kontakt|correo|courriel", re.I),
    "ip": re.compile(r"\bip|host|server|address|login|router", re.I),
    "card": re.compile(r"card|visa|credit|payment|karte|tarjeta|carte", re.I),
    "phone": re.compile(r"phone|\btel|call|mobile|fax|cell|whatsapp|anruf", re.I),
}
#: Words near a number that speak for something else.
_OTHER = re.compile(r"isbn|issn|version|order|invoice|article|part no|serial|score|page", re.I)
#: Endings of mail hosts, and first digits of card numbers by issuer.
_MAIL_ENDS = re.compile(r"(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|us|example)$", re.I)
_ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6(?:011|5)")
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def anchored(text: str, anchor: re.Pattern, before: str) -> Iterator[Span]:
    """Leftmost matches of one or more ``before`` characters followed by ``anchor``.

    Searching for the anchor first keeps long runs of ``before`` linear.
    """
    free = 0
    found = anchor.search(text)
    while found:
        head = text[free:found.start()]
        start = free + len(head.rstrip(before))
        if start < found.start():
            yield start, found.end()
            free = found.end()
            found = anchor.search(text, free)
        else:
            found = anchor.search(text, found.start() + 1)


def base_spans(text: str) -> dict[str, list[Span]]:
    """Spans of the strict patterns, per kind; matches that fail their check are dropped."""
    spans: dict[str, list[Span]] = {k: [] for k in KINDS}
    if "@" in text:
        spans["email"] = list(anchored(text, _DOMAIN, _LOCAL))
    if "." in text:
        spans["ip"] = [(a, b) for a, b in anchored(text, _DOTTED, _DIGITS)
                       if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text[a:b].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                spans["card"].append(m.span())
    if "+" in text:
        spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= sum(c in _DIGITS for c in m[0]) <= 15]
    return spans


def loose_spans(text: str, base: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Further candidates that overlap no base span."""
    taken = [s for k in KINDS for s in base[k]]
    found: dict[str, list[Span]] = {}
    for kind, (pattern, needs) in _LOOSE.items():
        if any(c in text for c in needs):
            found[kind] = [m.span() for m in pattern.finditer(text)
                           if not any(a < m.end() and m.start() < b for a, b in taken)]
    return found


def votes(text: str, kind: str, span: Span, is_base: bool) -> tuple[int, ...]:
    """One vote per labeler: 1 for, -1 against, 0 abstains."""
    a, b = span
    inside = text[a:b]
    around = f"{text[max(0, a - CONTEXT_CHARS):a]} {text[b:b + CONTEXT_CHARS]}"
    digits = "".join(c for c in inside if c in _DIGITS)
    form = {"email": lambda: bool(_MAIL_ENDS.search(inside)),
            "ip": lambda: is_base or inside.count(":") == 7 or "::" in inside,
            "card": lambda: len(digits) >= 13 and luhn(digits),
            "phone": lambda: len(digits) >= 10 and digits[0] not in "01" or is_base}[kind]()
    known = {"email": lambda: "example" in inside or "mail" in inside, "ip": lambda: digits[:2] in ("10", "19", "17"),
             "card": lambda: bool(_ISSUERS.match(digits)), "phone": lambda: "555" in digits}[kind]()
    return (1 if is_base else -1, 1 if form else -1, 1 if known else 0,
            1 if _NEAR[kind].search(around) else 0, -1 if _OTHER.search(around) else 0)


def label_reliability(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern marks personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth. Each starts out as more
    often right than wrong, which fixes which class is which.
    """
    belief = 1 / (1 + np.exp(-patterns.sum(1).astype(float)))
    for _ in range(rounds):
        log_odds = np.zeros(len(patterns))
        yes, no = (counts * belief), (counts * (1 - belief))
        log_odds += np.log((yes.sum() + 1) / (no.sum() + 1))
        for labeler in patterns.T:
            for value in (-1, 0, 1):
                at = labeler == value
                prior = 2.0 if value > 0 else 0.5 if value < 0 else 1.0
                log_odds[at] += np.log((yes[at].sum() + prior) / (yes.sum() + 3.5))
                log_odds[at] -= np.log((no[at].sum() + 1 / prior) / (no.sum() + 3.5))
        belief = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return belief


def train_classifier(patterns: np.ndarray, counts: np.ndarray, belief: np.ndarray) -> np.ndarray:
    """Weights of a logistic classifier of votes, fitted to the beliefs by Newton steps."""
    x = np.column_stack([np.ones(len(patterns)), patterns, patterns == 0]).astype(float)
    w, share = np.zeros(x.shape[1]), counts / counts.sum()
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (share * (belief - p)) - 1e-3 * w)
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def fit_span_rules(docs: DataFrame, text_col: str = "text") -> set[tuple[str, tuple[int, ...]]]:
    """Vote patterns of further candidates that count as personal data.

    All candidates of all texts are counted; there are at most 4 x 3^5 patterns.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                if text:
                    base = base_spans(text)
                    for is_base, spans in ((True, base), (False, loose_spans(text, base))):
                        seen.update((kind, votes(text, kind, s, is_base)) for kind, of in spans.items() for s in of)
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in seen], pa.string()),
             pa.array([list(v) for _, v in seen], pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())],
            ["kind", "votes", "n"])

    counted = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "kind string, votes array<int>, n long")
    rows = counted.groupBy("kind", "votes").agg(F.sum("n").alias("n")).orderBy("kind", "votes").collect()
    accepted = set()
    for kind in KINDS:
        own = [r for r in rows if r.kind == kind]
        if own:
            patterns, counts = np.array([r.votes for r in own]), np.array([r.n for r in own], float)
            sure = train_classifier(patterns, counts, label_reliability(patterns, counts))
            accepted |= {(kind, tuple(r.votes)) for r, p in zip(own, sure) if p >= 0.5}
    return accepted


def all_spans(text: str, accepted: set[tuple[str, tuple[int, ...]]]) -> tuple[dict, dict]:
    """Base spans, and base and accepted further spans together, in text order."""
    base = base_spans(text)
    more = loose_spans(text, base)
    return base, {k: sorted(base[k] + [s for s in more.get(k, ()) if (k, votes(text, k, s, False)) in accepted])
                  for k in KINDS}


def joined(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in KINDS for a, b in spans[kind])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every row's whole text.

    Returns the id, the number of base spans per kind (``n_email``, ``n_ip``,
    ``n_card``, ``n_phone``), ``base_sha256`` of the base spans and ``spans``,
    which also holds the spans that the classifier adds. A span is written as
    kind:start:end in code points. A null text counts as empty. Rows with null or
    repeated ids are kept; other columns are left out.
    """
    accepted = fit_span_rules(docs, text_col)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [all_spans(t or "", accepted) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array([len(b[k]) for b, _ in found], pa.int64()) for k in KINDS),
                 pa.array([sha256(joined(b).encode()).hexdigest() for b, _ in found], pa.string()),
                 pa.array([joined(s) for _, s in found], pa.string())],
                ["id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        find, f"id {id_type}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    ).withColumnRenamed("id", id_col)


def mask(text: str, spans: dict[str, list[Span]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for a, b, kind in sorted((a, b, k) for k in KINDS for a, b in spans[k]):
        if a >= at:
            out += [text[at:a], f"[{kind}]"]
        at = max(at, b)
    return "".join(out) + text[at:]


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind, and ``n_chars`` brought up to date."""
    accepted = fit_span_rules(docs)
    text_at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [t and mask(t, all_spans(t, accepted)[1]) for t in part.column(text_at).to_pylist()]
            yield part.set_column(text_at, "text", pa.array(texts, part.column(text_at).type))

    masked = docs.mapInArrow(replace, docs.schema)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    return find_personal_data(read_corpus(spark, data_dir, "documents"))
