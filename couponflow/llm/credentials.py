"""Find secrets with an inverted index of trigrams.

Each rule's regular expression yields a Boolean query: every match holds all trigrams of at least one
clause.  Postings say which texts hold which trigrams; intersecting them gives each rule's candidates,
and the expression runs on those alone.  A rule without mandatory trigrams runs on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from couponflow.llm.spans import let, regex_spans
from couponflow.llm.storage import written


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the match or of one of its groups."""

    name: str
    pattern: str
    least: int
    group: int = 0


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}", 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
    Rule("chat_token", r"xox[abprs]-[0-9A-Za-z-]{10,}", 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
FINDINGS = "array<struct<kind:string,start:int,end:int>>"
MARK = "[secret]"


def _literal_runs(parsed) -> set[tuple[str, ...]]:
    """The literal runs of each way to match an expression; anything not literal ends a run."""
    ways = {("",)}
    for code, value in parsed:
        if code is op.LITERAL:
            more = {(chr(value),)}
        elif code is op.SUBPATTERN:
            more = _literal_runs(value[-1])
        elif code is op.BRANCH:
            more = set().union(*map(_literal_runs, value[1]))
        elif code is op.MAX_REPEAT and value[:2] == (0, 1):
            more = _literal_runs(value[2]) | {("",)}
        else:
            more = {("", "")}
        ways = {a[:-1] + (a[-1] + b[0],) + b[1:] for a in ways for b in more}
    return ways


def trigram_query(pattern: str) -> set[frozenset[str]]:
    """Clauses of lower-case trigrams; a text with a match holds all of some clause.

    Empty if some way to match has no trigram.
    """
    clauses = {
        frozenset(run[i : i + 3].lower() for run in way for i in range(len(run) - 2))
        for way in _literal_runs(regex_parser.parse(pattern))
    }
    return set() if frozenset() in clauses else {c for c in clauses if not any(d < c for d in clauses)}


def _candidates(texts: DataFrame, queries: dict[str, set[frozenset[str]]]) -> DataFrame:
    """``key`` and ``rules``: the rules whose query a text's trigrams satisfy."""
    trigrams = sorted({t for clauses in queries.values() for clause in clauses for t in clause})
    wanted = texts.sparkSession.createDataFrame(
        [
            (t, rule, n, len(clause))
            for rule, clauses in queries.items()
            for n, clause in enumerate(sorted(clauses, key=sorted))
            for t in clause
        ],
        "trigram string, rule string, clause int, size int",
    )
    postings = texts.select(
        "key",
        F.explode(
            let(F.lower("text"), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(t, g)))
        ).alias("trigram"),
    ).distinct()
    return (
        postings.join(F.broadcast(wanted), "trigram")
        .groupBy("key", "rule", "clause", "size")
        .count()
        .where(F.col("count") == F.col("size"))
        .groupBy("key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _findings(text: Column, rule: Rule) -> Column:
    spans = regex_spans(text, rule.pattern)
    if rule.group:
        parts = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        kept = let(
            parts, lambda p: F.filter(spans, lambda s, i: F.length(F.get(p, i)) >= rule.least)
        )
    else:
        kept = F.filter(spans, lambda s: s["end"] - s["start"] >= rule.least)
    return F.transform(kept, lambda s: F.struct(F.lit(rule.name).alias("kind"), s["start"], s["end"]))


def with_findings(docs: DataFrame) -> DataFrame:
    """Each input row as the struct ``doc``, and its ``findings`` by rule, then by start.

    Texts meet their candidate rules by hash, so copies of a text share one entry of the index.  A null
    text counts as empty and has no findings; null ids and repeated rows pass through.
    """
    texts = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("text"))
    queries = {r.name: trigram_query(r.pattern) for r in RULES}
    found = []
    for rule in RULES:
        here = F.array_contains("rules", rule.name) if queries[rule.name] else F.lit(True)
        found.append(F.when(here, _findings(F.col("text"), rule)).otherwise(F.array()).cast(FINDINGS))
    # Written, so that Spark knows how few they are and need not shuffle the texts to meet them.
    candidates = written(_candidates(texts.select("key", "text"), queries), "secret-candidates")
    return texts.join(candidates, "key", "left").select(
        "doc", F.concat(*found).alias("findings")
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``findings`` (kind, start, end) of every row of ``docs``."""
    return with_findings(docs).select(F.col("doc.doc_id").cast("long").alias("doc_id"), "doc.text", "findings")


def _redacted(text: Column, findings: Column) -> Column:
    def add(done: Column, f: Column) -> Column:
        gap = F.substr(text, done["end"] + 1, f["start"] - done["end"])
        parts = F.when(f["start"] >= done["end"], F.concat(done["parts"], F.array(gap, F.lit(MARK)))).otherwise(
            done["parts"]
        )
        return F.struct(F.greatest(done["end"], f["end"]).alias("end"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("end"), F.array().cast("array<string>").alias("parts"))
    by_start = F.array_sort(F.transform(findings, lambda f: F.struct(f["start"], f["end"])))
    return F.aggregate(
        by_start,
        start,
        add,
        lambda done: F.concat(F.array_join(done["parts"], ""), F.substr(text, done["end"] + 1)),
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``[secret]``; overlapping ones by one mark.

    Columns and rows stay as they are; ``n_chars``, where there is one, follows the new text.
    """
    found = with_findings(docs)
    text = F.when(F.size("findings") > 0, _redacted(F.col("doc.text"), F.col("findings"))).otherwise(F.col("doc.text"))
    new = found.select("doc", F.size("findings").alias("secrets"), text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("secrets") > 0, F.length("text")).otherwise(F.col("doc.n_chars")).cast(kind)
    return new.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
