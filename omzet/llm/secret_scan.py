"""Secret scan through a trigram inverted index.

Each rule is a regular expression. The text that a match must contain is read off the
expression and turned into a Boolean query over trigrams. An index of the corpus holds,
for each such trigram, the documents with it; intersecting the postings leaves the few
documents in which a rule can match, and only those are searched. A rule without a
mandatory trigram searches every document.

Only Spark's own functions run on the data. Null and empty texts hold no secrets;
repeated ids would share their findings, so ids must be unique.
"""

from __future__ import annotations

from re import _constants as kinds
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from omzet.llm.rows import row_key


class Rule(NamedTuple):
    kind: str
    pattern: str
    group: int  # whose length counts
    shortest: int


RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
)
BASE_KINDS = ("assign", "access", "hex")

_MOST_ALTERNATIVES = 64


def _literals(parsed) -> tuple[set[str] | None, list[set[str]]]:
    """The strings an expression can match, if few, and the sets of which one must occur."""
    current, clauses, exact = {""}, [], True

    def close() -> None:
        nonlocal current, exact
        if all(len(x) >= 3 for x in current):
            clauses.append(current)
        current, exact = {""}, False

    for kind, value in parsed:
        options: set[str] | None = None
        if kind is kinds.LITERAL:
            options = {chr(value).lower()}
        elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
            options = {chr(v).lower() for _, v in value}
        elif kind is kinds.SUBPATTERN:
            options, inner = _literals(value[-1])
            clauses += inner if options is None else []
        elif kind is kinds.BRANCH:
            found = [_literals(branch)[0] for branch in value[1]]
            options = set().union(*found) if all(x is not None for x in found) else None
        elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
            once = _literals(value[2])[0]
            options = None if once is None else once | {""}
        if options is None or len(current) * len(options) > _MOST_ALTERNATIVES:
            close()
        else:
            current = {a + b for a in current for b in options}
    whole = current if exact else None
    if not exact:
        close()
    return whole, clauses


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """All of: any of: all of these trigrams. Empty when nothing is mandatory."""
    whole, clauses = _literals(parser.parse(pattern))
    if whole is not None and all(len(x) >= 3 for x in whole):
        clauses = [whole]
    return [[sorted({s[i : i + 3] for i in range(len(s) - 2)}) for s in sorted(clause)] for clause in clauses]


def build_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams."""
    found = F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams))
    return docs.select("doc_id", F.lower("text").alias("low")).select(
        "doc_id", F.explode(F.array_compact(found)).alias("trigram")
    )


def candidates(index: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Documents whose postings satisfy a rule's query: (doc_id, kind)."""
    terms = [
        (kind, c, a, len(clause_terms), t)
        for kind, query in queries.items()
        for c, clause in enumerate(query)
        for a, clause_terms in enumerate(clause)
        for t in clause_terms
    ]
    asked = index.sparkSession.createDataFrame(
        terms, "kind string, clause int, alternative int, needed int, trigram string"
    )
    clauses = index.sparkSession.createDataFrame(
        [(kind, len(query)) for kind, query in queries.items()], "kind string, clauses int"
    )
    return (
        index.join(F.broadcast(asked), "trigram")  # a few rows for each rule
        .groupBy("doc_id", "kind", "clause", "alternative", "needed")
        .agg(F.countDistinct("trigram").alias("n"))
        .filter("n = needed")
        .groupBy("doc_id", "kind")
        .agg(F.countDistinct("clause").alias("met"))
        .join(F.broadcast(clauses), "kind")
        .filter("met = clauses")
        .select("doc_id", "kind")
    )


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every secret in ``docs`` (doc_id, text): (doc_id, kind, start, end).

    Rows without an id are left out; a repeated row's secrets are listed for each.
    """
    docs = docs.select("doc_id", "text").filter("text IS NOT NULL")
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    spans = []
    if indexed:
        trigrams = sorted({t for q in indexed.values() for clause in q for terms in clause for t in terms})
        possible = candidates(build_index(docs, trigrams), indexed)
        possible = possible.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))
        texts = docs.join(possible, "doc_id")
        # One search over the candidates, whatever the number of rules.
        spans.append(_matches(texts, [r for r in rules if r.kind in indexed]))
    for rule in rules:
        if rule.kind not in indexed:
            # A plain test first: splitting a text costs more than searching it.
            likely = docs.filter(F.col("text").rlike(_long_enough(rule)))
            spans.append(_matches(likely.withColumn("kinds", F.array(F.lit(rule.kind))), [rule]))
    found = spans[0]
    for more in spans[1:]:
        found = found.unionByName(more)
    return found


def _long_enough(rule: Rule) -> str:
    """For a single repeated class, a test for a run of the shortest accepted length."""
    one_class = rule.pattern.startswith("[") and rule.pattern.endswith("]+") and rule.pattern.count("[") == 1
    return f"{rule.pattern[:-1]}{{{rule.shortest}}}" if one_class else rule.pattern


def _matches(texts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Spans in (doc_id, text, kinds) of each rule whose kind is among the row's kinds."""
    searches = F.array(
        *(
            F.when(
                F.array_contains("kinds", rule.kind),
                F.struct(
                    F.lit(rule.kind).alias("kind"),
                    F.lit(rule.shortest).alias("shortest"),
                    F.split("text", rule.pattern, -1).alias("between"),
                    F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)).alias("found"),
                    F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)).alias("value"),
                ),
            )
            for rule in rules
        )
    )
    rows = (
        texts.select("doc_id", F.monotonically_increasing_id().alias("row"), F.explode(F.array_compact(searches)).alias("s"))
        .filter(F.size("s.found") > 0)
        .select(
            "doc_id",
            "row",
            "s.kind",
            "s.shortest",
            F.posexplode(
                F.arrays_zip(
                    F.expr("slice(s.between, 1, size(s.found))").alias("between"),
                    F.col("s.found").alias("found"),
                    F.col("s.value").alias("value"),
                )
            ),
        )
    )
    before = Window.partitionBy("doc_id", "row", "kind").orderBy("pos")
    end = F.sum(F.char_length("col.between") + F.char_length("col.found")).over(before)
    return (
        rows.select("doc_id", "kind", "shortest", "col", end.alias("end"))
        .filter(F.char_length("col.value") >= F.col("shortest"))
        .select("doc_id", "kind", (F.col("end") - F.char_length("col.found")).alias("start"), "end")
    )


def secret_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: counts by base kind, a digest of the base spans, and all spans.

    Spans read ``kind:start:end``, ordered by start and then by the order of the rules.
    Ids may be null or repeat: every row gets the secrets of its own text.
    """
    docs = docs.select("doc_id", "text", row_key().alias("key"))
    rank = F.create_map(*(x for i, rule in enumerate(rules) for x in (F.lit(rule.kind), F.lit(i))))
    span = F.struct("start", rank[F.col("kind")].alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    base = F.col("kind").isin(*BASE_KINDS)
    joined = lambda spans: F.array_join(F.transform(F.sort_array(spans), lambda x: x.span), ",")
    found = (
        find_secrets(docs.select(F.col("key").alias("doc_id"), "text"), rules)
        .distinct()
        .groupBy(F.col("doc_id").alias("key"))
        .agg(
            *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE_KINDS),
            F.collect_list(F.when(base, span)).alias("base"),
            F.collect_list(span).alias("every"),
        )
    )
    return (
        docs.select("doc_id", "key")
        .join(found, "key", "left")
        .select(
            "doc_id",
            *(F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
            F.sha2(F.coalesce(joined("base"), F.lit("")), 256).alias("base_sha256"),
            F.coalesce(joined("every"), F.lit("")).alias("spans"),
        )
    )
