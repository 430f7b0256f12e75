"""Secrets in text, found with a trigram index.

Every rule's pattern is turned into a Boolean query: alternatives, each a set of trigrams that
a match must hold. The index lists, for each trigram of any query, the documents that hold it.
Intersecting these lists leaves a rule's candidates, and only those are matched against its
pattern. A pattern without mandatory trigrams is matched against every text.
"""

from __future__ import annotations

import re._constants as parts
import re._parser as parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstar.llm.near_copies import wanted_rows
from civicstar.llm.spans import SPAN, bind, find_spans, name_spans, redact
from civicstar.llm.stored import store


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how many characters of a group (0: all) a match needs."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("hosting", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)

# Beyond this many alternatives a part of a pattern counts as any text.
MOST_STRINGS = 64


def _strings(tree) -> list[set[str] | None]:
    """The strings each part of a parsed pattern can match, in order; None is any text."""
    result: list[set[str] | None] = []
    for kind, value in tree:
        if kind is parts.LITERAL:
            result.append({chr(value).lower()})
        elif kind is parts.IN and all(k is parts.LITERAL for k, _ in value) and len(value) <= MOST_STRINGS:
            result.append({chr(v).lower() for _, v in value})
        elif kind is parts.SUBPATTERN:
            result += _strings(value[-1])
        elif kind is parts.BRANCH:
            joined = [_joined(_strings(branch)) for branch in value[1]]
            whole = all(len(j) == 1 and j[0] is not None for j in joined)
            result.append(set().union(*(j[0] for j in joined)) if whole else None)
        elif kind is parts.MAX_REPEAT and value[1] == 1:
            inner = _joined(_strings(value[2]))
            result.append({""} | inner[0] if len(inner) == 1 and inner[0] is not None else None)
        elif kind is parts.MAX_REPEAT and value[0] == value[1] <= 4:
            result += _strings(value[2]) * value[0]
        elif kind in (parts.ASSERT, parts.ASSERT_NOT, parts.AT):
            continue
        else:
            result.append(None)
    return result


def _joined(strings: list[set[str] | None]) -> list[set[str] | None]:
    """Neighbouring parts put together while there are few enough strings."""
    result: list[set[str] | None] = []
    for part in strings:
        if part is not None and result and result[-1] is not None and len(result[-1]) * len(part) <= MOST_STRINGS:
            result[-1] = {a + b for a, b in product(result[-1], part)}
        else:
            result.append(part)
    return result


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams (lower case) of which a match holds at least one whole; [] if none is mandatory."""
    best: list[list[str]] = []
    for strings in _joined(_strings(parser.parse(pattern))):
        if strings and min(map(len, strings)) >= 3:
            sets = {frozenset(s[k:k + 3] for k in range(len(s) - 2)) for s in strings}
            # An alternative that contains another one adds nothing.
            query = sorted(sorted(a) for a in sets if not any(b < a for b in sets))
            if not best or min(map(len, query)) > min(map(len, best)):
                best = query
    return best


def _candidates(source: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """(row_key, rules): the rules whose query a document's trigrams meet."""
    trigrams = sorted({t for query in queries.values() for alternative in query for t in alternative})
    held = bind(F.lower("text"), lambda text: F.filter(
        F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t)))
    index = source.select("row_key", F.explode(held).alias("trigram"))
    met = [F.when(F.exists(F.array(*(F.array(*map(F.lit, a)) for a in query)), lambda a: F.size(
        F.array_except(a, "held")) == 0), F.lit(kind)) for kind, query in queries.items()]
    return index.groupBy("row_key").agg(F.collect_set("trigram").alias("held")).select(
        "row_key", F.array_compact(F.array(*met)).alias("rules")).filter(F.size("rules") > 0)


def _rule_spans(rule: Rule, listed: Column | None) -> Column:
    spans = find_spans(F.col("text"), rule.pattern, listed)
    if rule.least:
        spans = F.filter(spans, lambda s: F.length(F.regexp_extract(s["value"], rule.pattern, rule.group)) >= rule.least)
    return spans


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: doc_id, row_key and ``spans``, an array of (start, kind, end).

    ``row_key`` is a hash of id and text. Spans of different kinds may overlap; they are
    ordered by start and then by kind as listed in ``rules``. NULL and empty texts have no
    spans; repeated rows each have a row. Other columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")
                                                                      ).alias("text"))
    source = source.withColumn("row_key", F.xxhash64("doc_id", "text"))
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    # Stored first, so that Spark knows its size when it chooses the join.
    candidates = store(_candidates(source, queries), "secret-candidates")
    # Only listed texts are matched with the rules that list them, and only they may move.
    listed = wanted_rows(source.select("row_key", "text"), candidates).dropDuplicates(["row_key"]).select(
        "row_key", *(_rule_spans(rule, F.array_contains("rules", rule.kind)).alias(rule.kind)
                     for rule in rules if rule.kind in queries))
    everywhere = source.select("doc_id", "row_key", *(
        _rule_spans(rule, None).alias(rule.kind) for rule in rules if rule.kind not in queries))
    none = F.array().cast(f"array<{SPAN}>")
    return everywhere.join(listed, "row_key", "left").select(
        "doc_id", "row_key", name_spans({rule.kind: F.coalesce(F.col(rule.kind), none) for rule in rules}).alias("spans"))


def without_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret in the text replaced by its kind in brackets.

    All rows and columns stay, with NULL texts as they are.
    """
    key = F.xxhash64(F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit("")))
    found = find_secrets(docs, id_column, text_column, rules).filter(F.size("spans") > 0)
    # No column of the documents has these names.
    row, spans = (f"{name}_{'_'.join(docs.columns)}" for name in ("row", "spans"))
    secrets = store(found.select(F.col("row_key").alias(row), F.col("spans").alias(spans)).dropDuplicates([row]),
                    "secret-spans")
    cleaned = F.when(F.col(spans).isNotNull(), redact(F.col(text_column), F.col(spans))).otherwise(F.col(text_column))
    return docs.withColumn(row, key).join(secrets, row, "left").withColumn(text_column, cleaned).select(*docs.columns)
