"""Find credentials in text through an inverted index of trigrams.

Each rule's pattern yields a Boolean query over trigrams that any match must
contain. Only those trigrams are indexed; intersecting their postings leaves a
few candidate documents per rule, which the pattern then verifies. Rules
without a mandatory trigram read every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripgraph.llm.rows import split_rows
from tripgraph.session import cut_lineage


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, the group that holds the value, and the value's least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_bot", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

_KEY = ["id_key", "text_key"]
_MANY = 64  # an exact string set grows no further than this


def _strings(pattern: str) -> list[list[str]]:
    # The pattern as a sequence of parts that every match runs through: sets of exact strings, or [] for anything else.
    parts: list[list[str]] = []
    for token in re.findall(r"\(\?i:[^()]*\)|\\x[0-9a-fA-F]{2}|\\.|\[\^?\]?[^\]]*\]|[*+?]|\{[^}]*\}|[()]|.", pattern):
        if token in "*?" or token.startswith("{0"):
            parts[-1] = []
        elif token == "+" or token.startswith("{"):
            parts += [[]]
        elif token in "()":
            continue
        elif token.startswith("(?i:"):
            options = (re.sub(r"(.)\?", r"\1|", word) for word in token[4:-1].split("|"))
            parts.append([text for word in options for text in _optional(word)])
        elif token.startswith("["):
            inside = token[1:-1]
            parts.append(list(inside) if len(inside) <= 4 and "-" not in inside and "^" not in inside else [])
        elif token.startswith("\\x"):
            parts.append([chr(int(token[2:], 16))])
        else:
            parts.append([token[-1]])
    return parts


def _optional(word: str) -> list[str]:
    # "api_|key" stands for an optional "_": with and without it.
    if "|" not in word:
        return [word]
    head, tail = word.split("|", 1)
    return [start + end for start in (head, head[:-1]) for end in _optional(tail)]


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams of which every match of ``pattern`` contains at least one whole set.

    An empty list means that no trigram is mandatory.
    """
    best: list[str] = []
    run = [""]
    for part in [*_strings(pattern), []]:
        longer = [a + b for a, b in product(run, part)] if part else []
        if part and len(longer) <= _MANY:
            run = longer
            continue
        if min(map(len, run)) >= 3 and min(map(len, run)) > min(map(len, best), default=0):
            best = run
        run = part or [""]
    return [frozenset(text.lower()[i : i + 3] for i in range(len(text) - 2)) for text in best]


def _keyed(documents: DataFrame) -> DataFrame:
    # The text, all other columns as one, and keys that also tell apart rows without an id and texts that share one.
    return documents.select(
        F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != "text"]).alias("row"),
        "text",
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id_key"),
        F.xxhash64("text").alias("text_key"),
    )


def candidate_kinds(keyed: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(id_key, text_key, kinds)``: the rules that the trigram index cannot rule out, per text with any."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = sorted({gram for query in queries.values() for grams in query for gram in grams})
    text = F.lower("text")
    present = F.array(*[F.when(F.contains(F.col("lowered"), F.lit(gram)), F.lit(gram)) for gram in wanted])
    postings = keyed.select(*_KEY, text.alias("lowered")).select(
        *_KEY, F.explode(F.array_compact(present)).alias("gram")
    )
    # One partial aggregate intersects the postings: a document has at most one row per wanted trigram.
    has = {gram: F.bool_or(F.col("gram") == gram) for gram in wanted}
    kinds = [
        F.when(reduce(Column.__or__, [reduce(Column.__and__, [has[g] for g in sorted(grams)]) for grams in query]), F.lit(kind))
        for kind, query in queries.items()
        if query
    ]
    found = postings.groupBy(*_KEY).agg(F.array_compact(F.array(*kinds)).alias("kinds"))
    return found.filter(F.size("kinds") > 0)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row ``(doc_id, kind, start, end)`` per secret in ``documents(doc_id, text)``.

    Positions count code points and ``end`` is exclusive. Matches of one rule
    are the leftmost that do not overlap; those with too short a value are
    dropped. NULL and empty texts hold none. Repeated rows count once, texts
    that share a ``doc_id`` are searched one by one, and secrets of rows without
    one have a NULL ``doc_id``. Other columns are ignored.
    """
    return _spans(_keyed(documents.select("doc_id", "text")), rules).select("doc_id", "kind", "start", "end")


def _spans(keyed: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    always = [rule.kind for rule in rules if not trigram_query(rule.pattern)]
    text = F.col("text")

    def matches(rule: Rule) -> Column:
        # A run of one character class may be looked for at its least length: the same runs are found.
        run = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)
        pattern = f"{run[1]}{{{rule.least},}}" if run else rule.pattern
        whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        values = F.regexp_extract_all(text, F.lit(pattern), F.lit(rule.group)) if rule.group else whole
        spans = F.transform(
            F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), values.alias("value")),
            lambda hit: F.struct(
                F.lit(rule.kind).alias("kind"),
                F.length(hit["gap"]).alias("gap"),
                F.length(hit["whole"]).alias("length"),
                (F.length(hit["value"]) >= rule.least).alias("kept"),
            ),
        )
        wanted = text.rlike(pattern) if rule.kind in always else F.array_contains("kinds", rule.kind)
        return F.when(wanted, spans).otherwise(F.array().cast("array<struct<kind:string,gap:int,length:int,kept:boolean>>"))

    # Texts without candidates only need the rules that the index has no say in.
    candidates = cut_lineage(candidate_kinds(keyed, rules))
    ruled_out, others = split_rows(keyed, candidates, _KEY)
    none = ruled_out.withColumn("kinds", F.lit(None).cast("array<string>"))
    hits = none.unionByName(others.join(candidates, _KEY, "left")).select(
        F.col("row.doc_id").alias("doc_id"), *_KEY, F.posexplode(F.concat(*map(matches, rules))).alias("place", "hit")
    )
    so_far = Window.partitionBy(*_KEY, "kind").orderBy("place")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return (
        hits.filter("hit.length IS NOT NULL")
        .select("doc_id", *_KEY, "place", "hit.*")
        .repartition(*_KEY, "kind")
        .distinct()
        .withColumn("end", end)
        .filter("kept")
        .select("doc_id", *_KEY, "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    )


def secret_digests(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document: counts of the base kinds, a SHA-256 of their spans, and all spans as text.

    Spans read ``kind:start:end``, ordered by start, then by the order of ``rules``.
    Every row of ``documents`` has its result, also repeated ones.
    """
    keyed = _keyed(documents.select("doc_id", "text"))
    order = F.array_position(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("kind"))
    base = [rule.kind for rule in BASE_RULES]
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("shown"))
    found = _spans(keyed, rules).groupBy(*_KEY).agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in base],
        F.sort_array(F.collect_list(F.when(F.col("kind").isin(base), span))).alias("base"),
        F.sort_array(F.collect_list(span)).alias("all"),
    )
    return keyed.select("row", *_KEY).join(found, _KEY, "left").select(
        "row.doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(F.coalesce(F.array_join("base.shown", ","), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(F.array_join("all.shown", ","), F.lit("")).alias("spans"),
    )


def redact_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "<secret>") -> DataFrame:
    """``documents`` with the same columns and rows, every found secret in ``text`` replaced by ``mark``."""
    keyed = _keyed(documents)
    spans = F.sort_array(F.collect_list(F.struct("start", "end")))
    found = cut_lineage(_spans(keyed, rules).groupBy(*_KEY).agg(spans.alias("spans")))
    gaps = F.transform(
        "spans",
        lambda span, at: F.substr(
            F.col("text"),
            F.coalesce(F.array_max(F.transform(F.slice("spans", 1, at), lambda s: s["end"])), F.lit(0)).cast("int") + 1,
            F.greatest(F.lit(0), span["start"] - F.coalesce(F.array_max(F.transform(F.slice("spans", 1, at), lambda s: s["end"])), F.lit(0))).cast("int"),
        ),
    )
    rest = F.substr(F.col("text"), F.array_max(F.transform("spans", lambda s: s["end"])).cast("int") + 1)
    cleaned = F.concat(F.array_join(F.transform(gaps, lambda gap: F.concat(gap, F.lit(mark))), ""), rest)
    clean, others = split_rows(keyed, found, _KEY)

    def as_before(rows: DataFrame, text: Column) -> DataFrame:
        return rows.select(*[
            (text if name == "text" else F.col("row").getField(name)).alias(name) for name in documents.columns
        ])

    masked = as_before(others.join(found, _KEY, "left"), F.coalesce(cleaned, "text"))
    return as_before(clean, F.col("text")).union(masked)
