"""Personal data in text: fixed patterns, and boosted trees over broader candidates.

Fixed patterns find e-mail and IP addresses, card and phone numbers. Broad generators also
propose everything that looks like a number to call or pay with, or like an address to write
to. Boosted trees judge these candidates by format and by the character before them. They learn
from the corpus itself: known cases are candidates that a fixed pattern confirms, and also those
that the text itself names, as in "call 555...". So the trees learn which formats people give
their numbers in, and find them where nothing names them. The threshold is set on a quarter of
the documents that the trees didn't see, by candidates that no fixed pattern finds.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.llm.spans import find_spans, name_spans
from civicstar.llm.stored import store

LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

# Broad generators: numbers of seven digits or more, and addresses also where "at" is spelled out.
NUMBER = r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+"
CONTACT = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}\x20?(?:@|[(\[](?i:at)[)\]])\x20?[A-Za-z0-9][A-Za-z0-9.-]{0,252}"

# Words before a candidate that name it as personal data, in four languages.
NAMED = (r"(?i)\b(phone|tel|call|mobile|card|e?mail|contact|fax|handy|karte|tarjeta|correo|carte|courriel|llame|appel)"
         r"[^\n]{0,12}$")

MEASURES = ("digits", "plus", "brackets", "separators", "checksum", "at", "dots", "last_group", "joined")

# Candidates of a format are selected if so many of it are named, with so many unnamed ones added as doubt.
NAMED_SHARE, DOUBT = 0.5, 10


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    """Whether all parts of a dotted number are at most 255."""
    def small(part: Column) -> Column:
        number = F.regexp_replace(part, "^0+", "")
        return (F.length(number) < 3) | ((F.length(number) == 3) & (number <= "255"))
    return F.forall(F.split(value, r"\."), small)


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def fixed_spans(text: Column) -> dict[str, Column]:
    """Spans of the four fixed kinds. A match that fails its kind's test is dropped."""
    return {
        "email": find_spans(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(find_spans(text, IP), lambda s: _is_address(s["value"])),
        "card": F.filter(find_spans(text, CARD), lambda s: _is_card(s["value"])),
        "phone": F.filter(find_spans(text, PHONE, F.contains(text, F.lit("+"))), lambda s: _is_phone(s["value"])),
    }


def _measured(candidates: Column) -> Column:
    """Candidates as (start, end, known, named, measures...); every measure has few values."""
    def one(s: Column) -> Column:
        value = s["value"]
        values = [F.least(F.length(_digits(value)), F.lit(20)), value.startswith("+"), F.contains(value, F.lit("(")),
                  F.least(F.length(F.regexp_replace(value, r"[^\x20-]", "")), F.lit(5)),
                  F.call_function("luhn_check", _digits(value)), F.contains(value, F.lit("@")),
                  F.least(F.length(F.regexp_replace(value, r"[^.]", "")), F.lit(4)),
                  F.least(F.length(F.regexp_extract(value, "[0-9]*$", 0)), F.lit(9)), s["before"].rlike(r"[^\s(:,;]$")]
        known = value.rlike(EMAIL)
        for pattern, test in ((IP, _is_address), (CARD, _is_card), (PHONE, _is_phone)):
            known |= value.rlike(pattern) & test(F.regexp_extract(value, pattern, 0))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.coalesce(known, F.lit(False)).alias("known"),
                        F.coalesce(s["before"].rlike(NAMED), F.lit(False)).alias("named"),
                        *(F.coalesce(v.cast("int"), F.lit(0)).alias(n) for n, v in zip(MEASURES, values)))
    return F.transform(candidates, one)


class BoostedTrees:
    """Trees of two levels, fitted one after the other to counted combinations of measures."""

    def __init__(self, inputs: np.ndarray, known: np.ndarray, others: np.ndarray, rounds: int = 30, rate: float = 0.3):
        self.base = float(np.log((known.sum() + 0.5) / (others.sum() + 0.5)))
        self.trees, total = [], np.full(len(inputs), self.base)
        for _ in range(rounds if len(inputs) else 0):
            chance = 1 / (1 + np.exp(-total))
            tree = self._grow(inputs, known - (known + others) * chance, (known + others) * chance * (1 - chance),
                              np.ones(len(inputs), bool), 2, rate)
            self.trees.append(tree)
            total += self._apply(tree, inputs)
        self.threshold = 2.0

    def _grow(self, inputs, gradient, weight, rows, depth, rate):
        best = None
        if depth:
            for k in range(inputs.shape[1]):
                for cut in np.unique(inputs[rows, k])[:-1]:
                    low, high = rows & (inputs[:, k] <= cut), rows & (inputs[:, k] > cut)
                    gain = sum(gradient[r].sum() ** 2 / (weight[r].sum() + 1) for r in (low, high))
                    if best is None or gain > best[0] + 1e-9:
                        best = (gain, k, int(cut), low, high)
        if best is None:
            return float(rate * gradient[rows].sum() / (weight[rows].sum() + 1))
        _, k, cut, low, high = best
        return k, cut, *(self._grow(inputs, gradient, weight, r, depth - 1, rate) for r in (low, high))

    def _apply(self, tree, inputs):
        if isinstance(tree, float):
            return np.full(len(inputs), tree)
        k, cut, low, high = tree
        return np.where(inputs[:, k] <= cut, self._apply(low, inputs), self._apply(high, inputs))

    def calibrate(self, inputs: np.ndarray, named: np.ndarray, others: np.ndarray) -> None:
        """Set the threshold to the lowest chance at which enough of these cases are named.

        Their share is made to rise with the chance by pooling neighbours (isotonic regression).
        """
        total = sum((self._apply(tree, inputs) for tree in self.trees), np.full(len(inputs), self.base))
        chance, pools = 1 / (1 + np.exp(-total)), []
        for level in np.unique(chance)[::-1]:
            at = chance == level
            pools.append((level, named[at].sum(), (named + others)[at].sum()))
            while len(pools) > 1 and pools[-1][1] * pools[-2][2] >= pools[-2][1] * pools[-1][2]:
                (_, *upper), (low, *lower) = pools[-2:]
                pools[-2:] = [(low, upper[0] + lower[0], upper[1] + lower[1])]
        good = [low for low, hits, all_ in pools if hits >= NAMED_SHARE * (all_ + DOUBT)]
        # A little less, as Spark may round the same chance differently.
        self.threshold = min(good, default=2.0) - 1e-9

    def chance(self, measures: Column) -> Column:
        """The chance as an expression over a struct with the measures."""
        def value(tree):
            if isinstance(tree, float):
                return F.lit(tree)
            k, cut, low, high = tree
            return F.when(measures[MEASURES[k]] <= cut, value(low)).otherwise(value(high))
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, map(value, self.trees), F.lit(self.base))))


def find_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id and ``spans``, an array of (start, kind, end).

    Kinds are email, ip, card and phone, then number and contact for candidates that the
    trees select and that hold no match of a fixed kind. Spans are ordered by start, then kind. NULL and
    empty texts have none; repeated rows each have a row. Other columns are not read.
    """
    text = F.col("text")
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")
                                                                      ).alias("text"))
    found = source.select("doc_id", *(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias(
        "end"))).alias(kind) for kind, spans in fixed_spans(text).items()),
        _measured(find_spans(text, NUMBER)).alias("numbers"),
        _measured(find_spans(text, CONTACT, F.contains(text, F.lit("@")) | text.rlike(r"[(\[](?i:at)[)\]]"))
                  ).alias("contacts"))
    judged = store(found, "private-candidates")

    # One row per combination of measures: some thousands at most, whatever the corpus holds.
    def count(cases: Column) -> Column:
        return F.count_if(cases).cast("double")

    known, named = F.col("known"), F.col("named")
    counted = judged.select((F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).alias("unseen"),
                            F.explode(F.concat("numbers", "contacts")).alias("c")).select("unseen", "c.*").groupBy(
        "unseen", *MEASURES).agg(count(known | named), count(~known & ~named), count(~known & named))
    rows = np.array([list(r) for r in counted.orderBy("unseen", *MEASURES).collect()], float).reshape(-1, len(MEASURES) + 4)
    unseen, inputs, (positive, negative, named_only) = rows[:, 0] == 1, rows[:, 1:-3], rows[:, -3:].T
    trees = BoostedTrees(inputs[~unseen], positive[~unseen], negative[~unseen])
    trees.calibrate(inputs[unseen], named_only[unseen], negative[unseen])

    def selected(kind: str) -> Column:
        return F.filter(kind, lambda c: ~c["known"] & (trees.chance(c) >= trees.threshold))

    kinds = {kind: F.col(kind) for kind in ("email", "ip", "card", "phone")}
    return judged.select("doc_id", name_spans({**kinds, "number": selected("numbers"), "contact": selected("contacts")}
                                              ).alias("spans"))
