"""Secrets in versioned content: a ledger remembers which content was scanned by which rule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int>"
LEDGER_SPAN = "struct<rule:string,start:int,end:int>"


@dataclass(frozen=True)
class Rule:
    """A pattern and the least length of its group ``value``; raise ``version`` when either changes."""

    kind: str
    pattern: str
    value: int
    least: int
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Credential assignments, cloud access keys and long hexadecimal strings.
RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def _spans(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in code points: matches and the gaps between them, laid end to end."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(rule.value)).alias("value"))
    none = F.array().cast(f"array<{LEDGER_SPAN}>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["hit"]), F.lit(0))
        span = F.struct(F.lit(rule.key).alias("rule"), start.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.char_length(part["value"]) >= rule.least,
                                                F.concat(done["found"], F.array(span))).otherwise(done["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda done: done["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def open_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger ``(blob, rules, spans)`` at ``path``, created empty where there is none."""
    schema = f"blob string, rules array<string>, spans array<{LEDGER_SPAN}>"
    empty = spark.range(0).select(F.lit("").alias("blob"), F.array(F.lit("")).alias("rules"),
                                  F.array().cast(f"array<{LEDGER_SPAN}>").alias("spans"))
    empty.write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def scan_versions(versions: DataFrame, ledger_path: str, path_cols: list[str], text_col: str = "text",
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``path_cols``, ``blob`` (SHA-256 of the content) and ``spans`` for every row of ``versions``.

    Content is addressed by its digest, so a text that occurs under many paths or versions is
    scanned once, and never again by the same version of a rule: only pairs of content and rule
    version missing from the ledger at ``ledger_path`` are scanned and then added to it. Each
    missing content is read from one carrier row, so copies never travel to one task.

    Spans are ordered by start and then by the order of ``rules``, in code points, end exclusive.
    A null text counts as empty. Repeated rows each get their findings. Other columns are not used.
    """
    spark = versions.sparkSession
    current = F.array(*[F.lit(r.key) for r in rules])
    content = F.coalesce(F.col(text_col), F.lit(""))
    carrier = F.xxhash64(*path_cols)
    paths = versions.select(*path_cols, F.sha2(content, 256).alias("blob"), carrier.alias("carrier"))

    known = (open_ledger(spark, ledger_path).groupBy("blob")
             .agg(F.flatten(F.collect_set("rules")).alias("known")))
    todo = (paths.groupBy("blob").agg(F.min("carrier").alias("carrier")).join(known, "blob", "left")
            .select("blob", "carrier", F.array_except(current, F.coalesce("known", F.array().cast("array<string>"))).alias("missing"))
            .where(F.size("missing") > 0))
    unseen = (versions.select(content.alias("content"), F.sha2(content, 256).alias("blob"), carrier.alias("carrier"))
              .join(todo, ["blob", "carrier"]))
    scans = [F.when(F.array_contains("missing", r.key), _spans(F.col("content"), r)).otherwise(F.array().cast(f"array<{LEDGER_SPAN}>"))
             for r in rules]
    (unseen.select("blob", F.col("missing").alias("rules"), F.concat(*scans).alias("spans"))
     .write.mode("append").parquet(ledger_path))

    # Findings of a rule's other versions stay in the ledger but are not reported.
    rank, kinds = F.array_position(current, F.col("span.rule")), F.array(*[F.lit(r.kind) for r in rules])
    scanned = (
        open_ledger(spark, ledger_path).where(F.arrays_overlap("rules", current)).select("blob", F.explode("spans").alias("span"))
        .where(F.array_contains(current, F.col("span.rule")))
        .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct("span.start", rank.alias("rank"), "span.end"))).alias("found"))
        .select("blob", F.transform("found", lambda s: F.struct(
            F.element_at(kinds, s["rank"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
    )
    return (paths.drop("carrier").join(scanned, "blob", "left")
            .select(*path_cols, "blob", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans")))
