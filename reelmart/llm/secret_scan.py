"""Secret scans over a ledger of contents, each scanned once per rule version.

Every historical version of a file is addressed by the hash of its text.  Only
pairs of a content and a rule version that the ledger does not hold are scanned;
findings are joined back to all paths that ever held the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.session import materialize


@dataclass(frozen=True)
class Rule:
    """What a kind of secret looks like.

    Matches are leftmost and do not overlap; one whose ``group`` has fewer than
    ``least`` characters is dropped.  ``hint`` is a cheaper pattern that every
    text with a finding matches.  Change ``version`` with the pattern.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    hint: str | None = None
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24, r"[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

SPANS = "array<struct<start: int, end: int, kind: string>>"


def _found(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches: the matches' lengths and those of the gaps between them give the positions."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    sizes = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    inner = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    moves = F.arrays_zip(gaps.alias("gap"), sizes.alias("size"), inner.alias("inner"))
    walk = F.aggregate(moves, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), lambda done, m: F.struct(
        (done["at"] + m["gap"] + F.coalesce(m["size"], F.lit(0))).alias("at"),
        F.when(m["inner"] >= rule.least, F.concat(done["spans"], F.array(F.struct(
            (done["at"] + m["gap"]).alias("start"), (done["at"] + m["gap"] + m["size"]).alias("end"),
            F.lit(rule.kind).alias("kind"))))).otherwise(done["spans"]).alias("spans")))
    return F.when(F.rlike(text, F.lit(rule.hint or rule.pattern)), walk["spans"]).otherwise(F.array().cast(SPANS))


def scan_new(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries for contents and rule versions that ``ledger`` does not hold yet.

    ``versions`` needs ``blob`` (a content's address) and ``text``.  An entry is
    ``blob, rule, spans``, with empty ``spans`` where the rule found nothing.
    """
    blobs = versions.groupBy("blob").agg(F.any_value("text").alias("text"))
    if ledger is None:
        seen = F.array().cast("array<string>")
    else:
        blobs = blobs.join(ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen")), "blob", "left")
        seen = F.coalesce("seen", F.array().cast("array<string>"))
    entries = F.array(*(F.when(~F.array_contains(seen, r.key), F.struct(
        F.lit(r.key).alias("rule"), _found(F.col("text"), r).alias("spans"))) for r in rules))
    return blobs.select("blob", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("entry")).select("blob", "entry.*")


def find_secrets(files: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scan ``files`` and return ``(findings, ledger)``.

    ``files`` needs ``doc_id`` (the path) and ``text``; other columns are
    ignored.  ``findings`` has a row per row of ``files``: ``doc_id, blob`` and
    ``spans``, each a start, an end (exclusive, in characters) and a kind, by
    start and then in the order of ``rules``.  The returned ledger holds the old
    entries and the new ones; keep it for the next run.

    A null text counts as empty.  Repeated rows and rows without an id give a
    result each.  An empty table gives empty results.
    """
    text = F.coalesce("text", F.lit(""))
    versions = files.select("doc_id", F.sha2(text, 256).alias("blob"), text.alias("text"))
    new = materialize(scan_new(versions, ledger, rules), "secret_ledger")
    full = new if ledger is None else ledger.select("blob", "rule", "spans").unionByName(new)
    current = full.where(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
    order = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("s.kind"))
    by_blob = current.select("blob", F.explode("spans").alias("s")).groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct("s.start", order.alias("order"), "s.end", "s.kind"))).alias("spans"))
    spans = F.transform(F.coalesce("spans", F.array().cast("array<struct<start: int, order: long, end: int, kind: string>>")),
                        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return versions.select("doc_id", "blob").join(by_blob, "blob", "left").select("doc_id", "blob", spans.alias("spans")), full


def written(spans: Column, kinds: tuple[str, ...] | None = None) -> Column:
    """``kind:start:end`` of all spans, or those of ``kinds``, joined by commas."""
    chosen = spans if kinds is None else F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
