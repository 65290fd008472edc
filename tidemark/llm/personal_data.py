"""Personal data in texts: sure formats, and doubtful spans judged by weak supervision.

Sure spans (e-mail addresses, IPv4 addresses, payment cards, international
phone numbers) follow strict formats and always stand.  Looser patterns propose
further spans: card-like and phone-like numbers that miss a format, and secrets
such as keys and passwords.  On these, four labelers vote yes, no or nothing.
Expectation-maximisation estimates how reliable each labeler is from how often
the votes agree; the resulting probabilities train a naive Bayes classifier on
each span's shape and neighbourhood, which has the last word.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import Workspace
from tidemark.sources.tables import read_table

SURE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*SURE_KINDS, "secret")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_NO_DIGITS = str.maketrans("", "", " ().+-")

_LOCAL_PHONE = re.compile(r"\(?[0-9]{2,4}\)?[\x20-][0-9]{3,4}[\x20-][0-9]{3,5}(?![0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9_/+]{16,}+(?![A-Za-z0-9])")

#: Words that announce a span of each kind.
GAZETTEER = {
    "card": {"card", "visa", "mastercard", "amex", "credit", "debit", "pan"},
    "phone": {"phone", "tel", "call", "mobile", "fax", "cell", "telephone"},
    "secret": {"token", "password", "passwd", "pwd", "secret", "key", "apikey", "api_key", "auth"},
}
#: Prefixes and forms of well-known credentials.
_KNOWN_SECRET = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|"
                           r"(?:[0-9a-fA-F]{2}){16,}")
_WORD_BEFORE = re.compile(r"([^\W_][\w]*)[^\w]{0,4}$")


def luhn(digits: str) -> bool:
    """Whether a number's check digit fits."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def sure_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every span in a strict format, by start and kind."""
    found = [(a, b, "email") for a, b in _emails(text)]
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text)
                  if all(len(p) <= 3 and int(p or 0) <= 255 for p in (
                      part.lstrip("0") for part in m[0].split(".")))]
        for m in _CARD.finditer(text):
            if 12 <= len(digits := m[0].translate(_NO_DIGITS)) <= 19 and luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text)
                      if 9 <= len(m[0].translate(_NO_DIGITS)) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _votes(text: str, start: int, end: int, kind: str, before: str) -> list[int]:
    """The labelers' votes: 1 for personal data, 0 against it, -1 for none."""
    span = text[start:end]
    digits = span.translate(_NO_DIGITS)
    if kind == "secret":
        form = 1 if _KNOWN_SECRET.fullmatch(span) else 0 if span.isalpha() else -1
        mixed = len(set(span)) >= 8 and any(c.isdigit() for c in span) and not span.isdigit()
        shape = 1 if mixed else 0
    elif kind == "card":
        form = 1 if digits[0] in "3456" and len(digits) in (15, 16) else 0
        shape = 0 if len(set(digits)) < 4 else -1
    else:
        form = 1 if len(digits) == 10 else -1
        shape = 1 if span[0] == "(" else 0 if " " not in span and "-" not in span else -1
    listed = 1 if before in GAZETTEER[kind] else -1
    near = text[max(0, start - 3):start]
    context = 1 if "=" in near or ":" in near else 0 if text[end:end + 1].isalnum() else -1
    return [form, listed, context, shape]


def doubtful_spans(text: str, sure: list[tuple[int, int, str]]) -> Iterator[tuple]:
    """``(start, end, kind, votes, features)`` of looser matches that touch no sure span."""
    if not _DIGIT.search(text):
        return
    taken = sorted((a, b) for a, b, _ in sure)
    found = [(*m.span(), "card") for m in _CARD.finditer(text)
             if 12 <= len(m[0].translate(_NO_DIGITS)) <= 19]
    found += [(*m.span(), "phone") for m in _LOCAL_PHONE.finditer(text)]
    found += [(*m.span(), "secret") for m in _SECRET.finditer(text) if _DIGIT.search(m[0])
              and not m[0].isdigit()]
    ends, i = 0, 0
    for start, end, kind in sorted(found, key=lambda s: (s[0], -s[1], KINDS.index(s[2]))):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        if start < ends or i < len(taken) and taken[i][0] < end:
            continue
        ends = end
        word = _WORD_BEFORE.search(text, max(0, start - 40), start)
        before = word[1].lower() if word else ""
        votes = _votes(text, start, end, kind, before)
        span = text[start:end]
        shape = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", re.sub("[0-9]+", "9", span)))[:12]
        features = (before, shape, str(len(span)), text[max(0, start - 1):start],
                    text[end:end + 1])
        yield (start, end, kind, "".join("-01"[v + 1] for v in votes),
               [zlib.crc32(f.encode("utf-8", "replace")) % FEATURE_VALUES for f in features])


#: Values that each feature of a doubtful span is hashed to; bounds the classifier's size.
FEATURE_VALUES = 1024

_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
_DOUBT = pa.struct([*_SPAN, ("votes", pa.string()), ("features", pa.list_(pa.int32()))])
_FOUND = ("doc_id long, sure array<struct<start:long,end:long,kind:string>>, "
          "doubtful array<struct<start:long,end:long,kind:string,votes:string,"
          "features:array<int>>>")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sure, doubtful = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            sure.append(sure_spans(text))
            doubtful.append(list(doubtful_spans(text, sure[-1])))
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"),
            pa.array([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in row]
                      for row in sure], pa.list_(_SPAN)),
            pa.array([[dict(zip(("start", "end", "kind", "votes", "features"), s, strict=True))
                       for s in row] for row in doubtful], pa.list_(_DOUBT))],
            names=["doc_id", "sure", "doubtful"])


def labeler_model(patterns: list[tuple[str, int]], rounds: int = 50) -> dict[str, float]:
    """The probability of personal data for each vote pattern, by expectation-maximisation.

    ``patterns`` has each pattern's number of spans.  A labeler has one rate of
    yes, no and no vote on real spans and another on false ones; they start
    from a majority vote.  One kind's patterns are fitted at a time.
    """
    if not patterns:
        return {}
    votes = np.array([["-01".index(v) for v in p] for p, _ in patterns])
    counts = np.array([n for _, n in patterns], dtype=float)
    yes, no = (votes == 2).sum(axis=1), (votes == 1).sum(axis=1)
    real = (yes + 0.5) / (yes + no + 1.0)
    one_hot = votes[:, :, None] == np.arange(3)
    for _ in range(rounds):
        logs = []
        for weight in (counts * real, counts * (1 - real)):
            rates = np.einsum("p,plv->lv", weight, one_hot) + 0.5
            rates /= rates.sum(axis=1, keepdims=True)
            prior = (weight.sum() + 1) / (counts.sum() + 2)
            logs.append(np.einsum("plv,lv->p", one_hot, np.log(rates)) + math.log(prior))
        real = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -50, 50)))
    return {p: float(r) for (p, _), r in zip(patterns, real, strict=True)}


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes over hashed features: log odds for each kind, feature and value."""

    prior: dict[str, float]
    odds: dict[tuple[str, int, int], float]

    def accepts(self, kind: str, features: list[int]) -> bool:
        return self.prior.get(kind, -1.0) + sum(
            self.odds.get((kind, i, v), 0.0) for i, v in enumerate(features)) > 0


def train(doubtful: DataFrame) -> SpanClassifier:
    """Fit labelers and classifier on all doubtful spans ``(kind, votes, features)``.

    Only counts leave the executors: one for each vote pattern, and one for each
    pattern-weighted feature value.
    """
    patterns = defaultdict(list)
    for kind, votes, n in doubtful.groupBy("kind", "votes").count().orderBy("kind", "votes").collect():
        patterns[kind].append((votes, n))
    real = {(kind, votes): p for kind, rows in patterns.items()
            for votes, p in labeler_model(rows).items()}
    if not real:
        return SpanClassifier({}, {})
    chance = F.create_map(*(F.lit(x) for (k, v), p in real.items() for x in (f"{k} {v}", p)))
    weighted = doubtful.select("kind", F.posexplode("features").alias("feature", "value"),
                               F.element_at(chance, F.concat_ws(" ", "kind", "votes")).alias("p"))
    sums = weighted.groupBy("kind", "feature", "value").agg(
        F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    total = defaultdict(lambda: [0.0, 0.0])
    for r in sums:
        if r["feature"] == 0:
            total[r["kind"]][0] += r["yes"]
            total[r["kind"]][1] += r["no"]
    odds = {(r["kind"], r["feature"], r["value"]): math.log(
        (r["yes"] + 0.5) / (total[r["kind"]][0] + 1) / ((r["no"] + 0.5) / (total[r["kind"]][1] + 1)))
        for r in sums}
    return SpanClassifier({k: math.log((y + 0.5) / (n + 0.5)) for k, (y, n) in total.items()}, odds)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, sure, added`` for every row of ``docs (doc_id, text)``.

    Both lists hold ``(start, end, kind)`` in code points, end exclusive, by
    start and kind.  ``added`` spans overlap no sure one.  A null or empty text
    has empty lists; repeated rows and null ids are handled like other rows.
    """
    space = Workspace(docs.sparkSession, "personal-data")
    found = space.store(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                                    F.col("text").cast("string").alias("text"))
                        .mapInArrow(_find, _FOUND), "spans")
    classifier = train(found.select(F.inline("doubtful")))

    @F.udf("array<boolean>")
    def accepted(spans):
        return [classifier.accepts(s["kind"], s["features"]) for s in spans]

    some = F.when(F.size("doubtful") > 0, accepted("doubtful")).otherwise(F.array().cast(
        "array<boolean>"))
    return found.select("doc_id", "sure", F.transform(
        F.filter(F.arrays_zip("doubtful", some.alias("real")), lambda s: s["real"]),
        lambda s: F.struct(s["doubtful"]["start"].alias("start"), s["doubtful"]["end"].alias("end"),
                           s["doubtful"]["kind"].alias("kind"))).alias("added"))


def documents_with_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    def joined(spans):
        order = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)))
        keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.element_at(order, s["kind"]).alias("place"),
            s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(keyed, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *(count(k) for k in SURE_KINDS),
        F.sha2(joined(F.col("sure")), 256).alias("base_sha256"),
        joined(F.concat("sure", "added")).alias("spans"))
