"""Mixing sources: temperature weights, met by whole passes and permuted blocks of documents."""

from __future__ import annotations

from collections.abc import Callable
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.staging import staged


def _exponent(ratio: float, spreads: Callable[[list[float]], list[float]], entropy: float | None, repeats: float | None) -> float:
    """The exponent of ``temperature_weights``, from the ratio of the largest share to the smallest and
    a function that gives the weights' entropy for each of some exponents."""
    low, high = (0.0, 1.0) if entropy is not None else (1.0, 1.0)
    while high - low > 1e-12:
        steps = [low + (high - low) * i / 32 for i in range(1, 32)]
        fit = sum(h >= entropy for h in spreads(steps))  # entropy falls as the exponent rises
        low, high = [low, *steps, high][fit:fit + 2]
    # A source is shown ratio ** (1 - exponent) times as often as the least repeated one, at most.
    least = 0.0 if repeats is None or ratio <= repeats else 1 - log(max(repeats, 1.0)) / log(ratio)
    return least if entropy is None and repeats is not None else max(high, least)


def temperature_weights(tokens: dict[str, int], entropy: float | None = None, repeats: float | None = None) -> dict[str, float]:
    """Weights proportional to token shares raised to an exponent from 0 (all equal) to 1 (as found).

    With ``entropy``, the exponent is the largest that gives the weights at least that entropy in
    nats; with ``repeats``, the smallest that shows no source more than so many times as often as
    the least repeated one. With both, the limit on repeats wins. Sources without tokens get no weight.
    """
    total = sum(tokens.values())
    shares = {s: n / total for s, n in tokens.items() if n > 0}
    if not shares:
        return {}

    def weights(power: float) -> dict[str, float]:
        raised = {s: p ** power for s, p in shares.items()}
        whole = sum(raised.values())
        return {s: r / whole for s, r in raised.items()}

    def spreads(powers: list[float]) -> list[float]:
        return [-sum(w * log(w) for w in weights(power).values()) for power in powers]

    return weights(_exponent(max(shares.values()) / min(shares.values()), spreads, entropy, repeats))


def _passes(totals: DataFrame, entropy: float | None, repeats: float | None, budget: int | None) -> DataFrame:
    """``(_source, _passes)``: how often each source of ``totals(_source, n)`` is shown. Only sums are gathered."""
    some = totals.where("n > 0")
    low, high, total = some.agg(F.min("n"), F.max("n"), F.sum("n")).first()
    if total is None:
        return totals.select("_source", F.lit(1.0).alias("_passes"))
    share = F.log(F.col("n") / total)

    def spreads(powers: list[float]) -> list[float]:
        sums = some.agg(*[f for x in powers for f in (F.sum(F.exp(x * share)), F.sum(F.exp(x * share) * share))]).first()
        return [log(whole) - x * logs / whole for x, whole, logs in zip(powers, sums[::2], sums[1::2])]

    power = _exponent(high / low, spreads, entropy, repeats)
    if budget is None:
        # The source shown least often, which is the largest, is shown once.
        once = exp((power - 1) * log(high / total))
    else:
        once = some.agg(F.sum(F.exp(power * share))).first()[0] * total / budget if budget else float("inf")
    # Rounded, so that a source due exactly once isn't cut by an error in the last digit.
    shown = F.round(F.exp((power - 1) * share) / once, 9)
    return totals.select("_source", F.when(F.col("n") > 0, shown).otherwise(1.0).alias("_passes"))


def mixed_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text", id_col: str = "doc_id",
                  entropy: float | None = None, repeats: float | None = 2.0, budget: int | None = None,
                  blocks: int = 256, seed: int = 1, tokens: Column | None = None) -> DataFrame:
    """``docs`` with each row as often as its source's weight asks for, and ``_pass`` and ``_place``.

    Weights are those of ``temperature_weights`` over the sources' tokens (words, unless ``tokens`` is
    given). Without a ``budget`` the mixture is the smallest in which every document occurs. A source
    is then shown in whole passes, and in a last one that takes its ``blocks`` hashed blocks in a
    permuted order while they fit. So a source falls short of its budget by less than one block.
    Sorting by ``_place`` (0 to 1) gives the mixture in order, with every source spread evenly over
    it and its blocks permuted anew in each pass.

    Null and empty sources count as one. A row without tokens goes with its block. Repeated rows are
    rows of their own. An empty table gives an empty result. Columns of ``docs`` named ``_pass`` or
    ``_place`` are replaced.
    """
    source = F.coalesce(F.col(source_col).cast("string"), F.lit(""))
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"\S+")), F.lit(0)) if tokens is None else tokens
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(blocks)).cast("int")
    sizes = (docs.select(source.alias("_source"), block.alias("_block"), words.cast("long").alias("n"))
             .groupBy("_source", "_block").agg(F.sum("n").alias("n")))
    totals = staged(sizes.groupBy("_source").agg(F.sum("n").alias("n")), "source-totals")
    plan = _passes(totals, entropy, repeats, budget)
    turn = F.explode(F.sequence(F.lit(1), F.greatest(F.ceil("_passes"), F.lit(1)))).alias("_pass")
    permuted = F.xxhash64(F.lit(seed), F.col("_pass"), F.col("_source"), F.col("_block"))
    before = F.expr("sum(n) over (partition by _source, _pass order by _order, _block)")
    last = F.col("_passes") - F.col("_pass") + 1
    whole_source = F.expr("sum(n) over (partition by _source, _pass)")
    chosen = (sizes.join(plan, "_source").select("*", turn).withColumn("_order", permuted)
              .withColumns({"_before": before, "_whole": whole_source})
              .where((last >= 1) | (F.col("_before") <= last * F.col("_whole")))
              .select("_source", "_block", "_pass", "_passes", (F.col("_before") / F.greatest("_whole", F.lit(1))).alias("_within")))
    place = ((F.col("_pass") - 1 + F.col("_within")) / F.greatest("_passes", F.lit(1.0))).alias("_place")
    # Written first: Spark then knows the size of the block list and moves no documents to meet a small one.
    plan = staged(chosen.select("_source", "_block", "_pass", place), "chosen-blocks")
    return (docs.select(F.struct("*").alias("_row"), source.alias("_source"), block.alias("_block")).join(plan, ["_source", "_block"])
            .select(*[F.col("_row").getField(c).alias(c) for c in docs.columns if c not in ("_pass", "_place")], "_pass", "_place"))
