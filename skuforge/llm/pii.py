"""Personal data in texts by weak supervision, with DataFrame functions only.

Candidates are spans that look like an e-mail address, an IP address, a card number or a phone
number. Strictly formed ones are always kept. Looser ones (numbers without a country code, addresses
written out with `at` and `dot`) are judged by labelers that vote for, against or not at all: the
strict pattern, a gazetteer of known endings and prefixes, the words before the span, and the span's
shape. Expectation maximisation over how often each pattern of votes occurs in all documents
estimates how reliable each labeler is, and a logistic span classifier is trained on the outcome.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# Each pattern finds what a plain leftmost search would, but never tries a start inside a run that it
# has passed (\G: right after the last match), and never gives back what a group has taken. So long
# runs of digits or letters take time in proportion to their length.
STRICT = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\(\[](?:at|AT)[\)\]] ?[A-Za-z0-9-]++(?: ?[\(\[](?:dot|DOT)[\)\]] ?[A-Za-z0-9-]++|\.[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(.-])(?<![0-9+] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
}
# A document without a kind's sign is not searched for that kind.
SIGN = {"email": "@", "ip": ".", "phone": "+"}
#: Common top-level domains; first digits of card issuers; North American toll-free and fictional exchanges.
GAZETTEER = {
    "email": r"(?i)(com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(10|127|192|172)\.",
    "card": r"^(4|5[1-5]|3[47]|6)",
    "phone": r"^\(?(800|888|877|866)|555",
}
CUES = {
    "email": r"(?i)(mail|contact|write|schreib|correo|courriel)[^.!?]*$",
    "ip": r"(?i)(ip|host|server|address|login)[^.!?]*$",
    "card": r"(?i)(card|visa|pay|karte|carte|tarjeta)[^.!?]*$",
    "phone": r"(?i)(phone|call|tel|fax|mobile|cell|anruf|appel|llam)[^.!?]*$",
}
CUE_LENGTH = 40
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"


def _valid(kind: str, span: Column) -> Column:
    digits = F.regexp_replace(span, "[^0-9]", "")
    if kind == "ip":
        return span.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """An expression of a value that is computed only once."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _spans(text: Column, kind: str, strict: bool) -> Column:
    """All matches of a pattern as (start, kind, end, strict, votes), positions in code points."""
    pattern = STRICT[kind] if strict else LOOSE[kind]
    none = F.expr("CAST(array() AS array<struct<start:int,kind:int,end:int,strict:boolean,votes:int>>)")

    def span(match: Column, start: Column) -> Column:
        before = F.substr(text, F.greatest(start - CUE_LENGTH, F.lit(0)) + 1, F.least(start, F.lit(CUE_LENGTH)))
        signs = F.length(match) - F.length(F.regexp_replace(match, "[ ().-]", ""))
        votes = (F.lit(2 if strict else 1)
                 + 3 * F.when(F.regexp_replace(match, " ", "").rlike(GAZETTEER[kind]), 2).otherwise(1)
                 + 9 * F.when(before.rlike(CUES[kind]), 2).otherwise(0)
                 + 27 * F.when(signs <= 3, 2).otherwise(1))
        return F.struct(start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        (start + F.length(match)).cast("int").alias("end"), F.lit(strict).alias("strict"),
                        votes.cast("int").alias("votes"))

    def placed(found: Column) -> Column:
        """Valid matches with their places. What lies between matches comes from splitting the text by the same pattern."""
        lengths = F.struct(F.transform(F.split(text, pattern, -1), F.length).alias("gaps"), F.transform(found, F.length).alias("own"))
        total = lambda sizes: F.aggregate(sizes, F.lit(0), lambda a, x: a + x)
        return _let(lengths, lambda n: F.filter(F.transform(found, lambda match, i: F.when(_valid(kind, match), span(
            match, total(F.slice(n["gaps"], 1, i + 1)) + total(F.slice(n["own"], 1, i))))), lambda s: s.isNotNull()))

    matches = _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                   lambda found: F.when(F.size(found) > 0, placed(found)).otherwise(none))
    sign = SIGN.get(kind) if strict else None
    return F.when(F.instr(text, sign) > 0, matches).otherwise(none) if sign else matches


def candidate_spans(text: Column) -> Column:
    """All strict spans of a text, and the loose ones that touch none of them, in order."""
    text = F.coalesce(text, F.lit(""))

    def apart(strict: Column) -> Column:
        return F.array_sort(F.concat(strict, *(F.filter(_spans(text, kind, False), lambda x: ~F.exists(
            strict, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"]))) for kind in LOOSE)))

    return _let(F.concat(*(_spans(text, kind, True) for kind in KINDS)), apart)


@dataclass(frozen=True)
class SpanClassifier:
    """The loose spans to keep, as (kind, votes); votes has a base-3 digit for each labeler."""

    accepted: tuple[tuple[int, int], ...]

    def keep(self, spans: Column) -> Column:
        codes = F.array(*(F.lit(kind * 81 + votes) for kind, votes in self.accepted)) if self.accepted else None
        return F.filter(spans, lambda s: s["strict"] | (
            F.array_contains(codes, s["kind"] * 81 + s["votes"]) if codes is not None else F.lit(False)))


def _digits(votes: int) -> tuple[int, ...]:
    return tuple(votes // 3**i % 3 for i in range(4))


def train_classifier(counts: dict[tuple[int, int], int], rounds: int = 50) -> SpanClassifier:
    """From how often each (kind, votes) occurs: EM for the labelers' reliabilities, kind by kind,
    then logistic regression of the estimated truth on the votes. There are at most 81 a kind."""
    accepted = []
    for kind in range(len(KINDS)):
        rows = [(_digits(v), n) for (k, v), n in sorted(counts.items()) if k == kind]
        if not rows:
            continue
        share, right = 0.5, [(0.8, 0.3)] * 4  # chance of a vote for, if the span is real and if it isn't
        truth = []
        for _ in range(rounds):
            truth = []
            for votes, _n in rows:
                real, other = share, 1 - share
                for vote, (a, b) in zip(votes, right):
                    if vote:
                        real, other = real * (a if vote == 2 else 1 - a), other * (b if vote == 2 else 1 - b)
                truth.append(real / (real + other))
            total = sum(n for _, n in rows)
            share = (sum(t * n for t, (_, n) in zip(truth, rows)) + 1) / (total + 2)
            right = [tuple((sum(w(t) * n for t, (v, n) in zip(truth, rows) if v[i] == 2) + s)
                           / (sum(w(t) * n for t, (v, n) in zip(truth, rows) if v[i]) + 1)
                           for w, s in ((lambda t: t, 0.8), (lambda t: 1 - t, 0.3))) for i in range(4)]
        weights = [0.0] * 5
        total = sum(n for _, n in rows)

        def chance(votes: tuple[int, ...]) -> float:
            value = weights[4] + sum(w * (v - 1 if v else 0) for w, v in zip(weights, votes))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, value))))

        for _ in range(500):
            slopes = [0.0] * 5
            for (votes, n), t in zip(rows, truth):
                error = (chance(votes) - t) * n / total
                for i, x in enumerate([*(v - 1 if v else 0 for v in votes), 1]):
                    slopes[i] += error * x
            weights = [w - 1.0 * s for w, s in zip(weights, slopes)]
        accepted += [(kind, v) for k, v in sorted(counts) if k == kind and chance(_digits(v)) >= 0.5]
    return SpanClassifier(tuple(accepted))


def fit_classifier(found: DataFrame, spans: str = "spans") -> SpanClassifier:
    """Train on the candidate spans of all rows. Only the counts of the vote patterns reach the driver."""
    rows = found.select(F.explode(spans).alias("s")).groupBy("s.kind", "s.votes").count()
    return train_classifier({(r["kind"], r["votes"]): r["count"] for r in rows.collect()})


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def add(done: Column, s: Column) -> Column:
        apart = s["start"] >= done["at"]
        piece = F.concat(F.substr(text, done["at"] + 1, s["start"] - done["at"]), F.get(names, s["kind"]))
        return F.struct(F.when(apart, F.concat(done["parts"], F.array(piece))).otherwise(done["parts"]).alias("parts"),
                        F.greatest(done["at"], s["end"]).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, add, lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["at"] + 1, F.length(text)))))
