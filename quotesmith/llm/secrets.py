r"""Find secrets in texts with a trigram index.

From each rule's regular expression follows a Boolean query: which three-character strings must a text hold so
that the rule can match at all?  The index keeps, for those trigrams, the ids of the documents that hold them
(postings).  Intersecting postings gives each rule's candidates, and only they are searched with the expression.
Rules without a mandatory trigram, such as long hexadecimal strings, search every text.

Only DataFrame functions are used; postings stay rows, so a trigram found in most documents is no large value.
"""

from __future__ import annotations

import re._constants as sre
import re._parser as sre_parser
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotesmith.llm.texts import documents

#: Alternatives a literal part of an expression may expand to before it is cut.
MOST_STRINGS = 32
#: Matches of a text whose lengths are summed together.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """``group`` must have at least ``least`` characters for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _strings(items: list) -> set[str] | None:
    """All strings (in lower case) that these parts of an expression match, or None if there are too many to list."""
    found = {""}
    for op, arg in items:
        part = None
        if op is sre.LITERAL:
            part = {chr(arg).lower()}
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in arg):
            part = {chr(code).lower() for _, code in arg}
        elif op is sre.SUBPATTERN:
            part = _strings(arg[3])
        elif op is sre.BRANCH:
            branches = [_strings(branch) for branch in arg[1]]
            part = None if None in branches else set().union(*branches)
        elif op is sre.MAX_REPEAT and arg[1] == 1:
            part = _strings(arg[2])
            part = part and part | ({""} if arg[0] == 0 else set())
        if part is None or len(found) * len(part) > MOST_STRINGS:
            return None
        found = {a + b for a, b in product(found, part)}
    return found


def _clauses(items: list) -> list[set[str]]:
    """Sets of strings; of each set, every match of the expression holds at least one."""
    clauses, run = [], []
    for op, arg in items:
        if _strings([*run, (op, arg)]) is not None:
            run.append((op, arg))
            continue
        clauses.append(_strings(run))
        run = [(op, arg)] if _strings([(op, arg)]) is not None else []
        if not run and op is sre.SUBPATTERN:
            clauses += _clauses(arg[3])
        elif not run and op is sre.MAX_REPEAT and arg[0] > 0:
            clauses += _clauses(arg[2])
    return [*clauses, _strings(run)]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams (in lower case): each match holds all trigrams of at least one alternative.

    An empty list means that no trigram is mandatory.
    """
    alternatives = {frozenset()}
    for clause in _clauses(list(sre_parser.parse(pattern))):
        grams = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in clause}
        if frozenset() not in grams and len(grams) * len(alternatives) <= MOST_STRINGS:
            alternatives = {a | g for a, g in product(alternatives, grams)}
    least = [a for a in alternatives if not any(b < a for b in alternatives)]
    return [] if frozenset() in least else sorted(least, key=sorted)


def postings(docs: DataFrame, trigrams: list[str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The index: one row (id, digest, trigram) for each document that holds one of the trigrams, in any letter case.

    The digest tells texts that share an id apart, those without one among them.
    """
    lowered = docs.select(docs[doc_id].alias("id"), F.xxhash64(docs[text]).alias("digest"), F.lower(docs[text]).alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("id", "digest", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Per document (id, digest) the ``kinds`` whose trigram query it meets, found by intersecting postings."""
    terms = [(rule.kind, n, trigram, len(alternative)) for rule in rules
             for n, alternative in enumerate(trigram_query(rule.pattern)) for trigram in sorted(alternative)]
    wanted = index.sparkSession.createDataFrame(terms, "kind string, alternative int, trigram string, size int")
    return (index.join(F.broadcast(wanted), "trigram")  # as many rows as the rules have trigrams
            .groupBy("id", "digest", "kind", "alternative", "size").agg(F.count_distinct("trigram").alias("held"))
            .where("held = size").groupBy("id", "digest").agg(F.collect_set("kind").alias("kinds")))


def _bound(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sums_before(values: Column) -> Column:
    """For each item of an array the sum of all items before it.

    Summed per block first.  A fold that gathers its results would copy them all for every item.
    """
    def total(items: Column) -> Column:
        return F.aggregate(items, F.lit(0), lambda a, b: a + b)

    def cut(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int")), lambda n: F.slice(items, n * BLOCK + 1, BLOCK))

    def within(block: Column, before: Column) -> Column:
        return F.transform(block, lambda _, n: before + total(F.slice(block, 1, n)))

    def summed(blocks: Column, totals: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, n: _bound(total(F.slice(totals, 1, n)), lambda before: within(block, before))))

    return _bound(values, lambda items: _bound(cut(items), lambda blocks: _bound(F.transform(blocks, total), lambda totals: summed(blocks, totals))))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches of a rule, left to right and not overlapping, as structs (start, order, kind, end) in code points."""
    expression = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, expression, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, expression, F.lit(rule.group)).alias("part"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")

    def span(m: Column, at: Column) -> Column:
        start = at + F.length(m["before"])
        counts = m["match"].isNotNull() & (F.length(m["part"]) >= rule.least)
        return F.when(counts, F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                                       (start + F.length(m["match"])).alias("end")))

    def placed(matches: Column) -> Column:
        lengths = F.transform(matches, lambda m: F.length(m["before"]) + F.coalesce(F.length(m["match"]), F.lit(0)))
        return F.array_compact(F.zip_with(matches, _sums_before(lengths), span))

    return F.when(F.regexp_like(text, expression), _bound(pieces, placed)).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``document`` (the whole input row) and ``spans``, all matches of the rules.

    A span is (start, order, kind, end): code points, the end exclusive, ``order`` the rule's place.  Matches of one
    rule do not overlap; those of different rules may.  Null and empty texts have no spans.  Each text
    is searched by itself, whether its id is null, repeated or its own.
    """
    indexed = [rule for rule in rules if trigram_query(rule.pattern)]
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("document"))
    body = F.coalesce(F.col("document")[text], F.lit(""))
    if indexed:
        trigrams = sorted({t for rule in indexed for alternative in trigram_query(rule.pattern) for t in alternative})
        found = candidates(postings(docs, trigrams, doc_id, text), tuple(indexed))
        own = F.col("document")[doc_id].eqNullSafe(found["id"]) & (F.xxhash64(F.col("document")[text]) == found["digest"])
        rows = rows.join(found, own, "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    none = F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")
    each = [F.when(F.array_contains("kinds", rule.kind), _spans(body, rule, n)).otherwise(none)
            if rule in indexed else _spans(body, rule, n) for n, rule in enumerate(rules)]
    return rows.select("document", F.array_sort(F.concat(*each)).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where each document holds credentials: counts, all places, and a digest of those of the three general rules."""
    def kind(*names: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*names))

    return find_secrets(documents(spark, base).select("doc_id", "text")).select(
        "document.doc_id",
        *[F.size(kind(name)).cast("long").alias(f"n_{name}") for name in ("assign", "access", "hex")],
        F.sha2(_written(kind("assign", "access", "hex")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"))
