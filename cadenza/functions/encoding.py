"""Column expressions of the eight-field note encoding.

Fields and their code counts: bar (256), position (128), program (129), pitch (256),
duration (128), velocity (32), meter (254), tempo (49). Times are quantised to a grid of 16
steps per beat with round-half-to-even, as ``bround`` does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.columns import col_

# Steps of the time grid per beat.
STEPS_PER_BEAT = 16
# Onsets at or beyond this grid position are dropped.
MAX_ONSET = 65536
# Number of codes of each field, in field order.
FIELD_SIZES = [256, 128, 129, 256, 128, 32, 254, 49]
# Field names in order: bar, position, program, pitch, duration, velocity, meter, tempo.
FIELDS = ["bar", "pos", "program", "pitch", "duration", "velocity", "meter", "tempo"]
# Largest denominator of a supported time signature.
MAX_DEN = 64
# Tempo range in beats per minute; values outside are clamped.
MIN_BPM, MAX_BPM = 16.0, 256.0


def grid(tick: Column | str, tpb: Column | str) -> Column:
    """Grid position of a tick: ``tick * 16 / tpb`` rounded half to even."""
    return F.bround(col_(tick).cast("double") * STEPS_PER_BEAT / col_(tpb).cast("double"), 0).cast("long")


def duration_code(d: Column) -> Column:
    """Duration code of a length ``d`` in grid steps (logarithmic beyond 16 steps, 127 from 4080).

    ``i = floor(log2(d div 16 + 1))`` is computed by comparisons, so no floating logarithm can
    land on the wrong side of a power of two.
    """
    m = F.floor(d / 16).cast("long") + 1
    i = sum((F.when(m >= 2 ** k, 1).otherwise(0) for k in range(1, 8)), F.lit(0))
    p = F.pow(F.lit(2), i).cast("long")
    code = i * 16 + F.floor((d - 16 * (p - 1)) / p).cast("long")
    return F.when(d >= 4080, F.lit(127)).otherwise(code).cast("int")


def velocity_code(v: Column | str) -> Column:
    """Velocity code: ``velocity div 4``."""
    return F.floor(col_(v) / 4).cast("int")


def tempo_code(bpm: Column | str) -> Column:
    """Tempo code: ``bround(12 * log2(clamp(bpm, 16, 256) / 16))``, 0 to 48."""
    clamped = F.least(F.greatest(col_(bpm), F.lit(MIN_BPM)), F.lit(MAX_BPM))
    return F.bround(F.log2(clamped / MIN_BPM) * 12, 0).cast("int")


def _smallest_prime_factor(n: Column) -> Column:
    limit = F.least(F.floor(F.sqrt(n.cast("double"))).cast("int"), F.lit(46341))
    divisors = F.filter(F.sequence(F.lit(2), F.greatest(limit, F.lit(2))), lambda p: (n % p == 0) & (p < n))
    return F.coalesce(F.get(divisors, 0), n)


def normalised_meter(num: Column | str, den: Column | str) -> Column:
    """``struct(num, den)`` after halving both while den > 64 and both are even, then dividing num
    by its smallest prime factor while num > 2 * den."""
    start = F.struct(col_(num).cast("int").alias("num"), col_(den).cast("int").alias("den"))
    halved = F.aggregate(
        F.sequence(F.lit(1), F.lit(31)), start,
        lambda acc, _: F.when((acc["den"] > MAX_DEN) & (acc["num"] % 2 == 0) & (acc["den"] % 2 == 0),
                              F.struct((acc["num"] / 2).cast("int").alias("num"), (acc["den"] / 2).cast("int").alias("den")))
        .otherwise(acc))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(31)), halved,
        lambda acc, _: F.when((acc["num"] > 2 * acc["den"]) & (acc["num"] > 1),
                              F.struct((acc["num"] / _smallest_prime_factor(acc["num"])).cast("int").alias("num"),
                                       acc["den"].alias("den")))
        .otherwise(acc))


def meter_code_of(norm: Column | str, num: Column | str, den: Column | str) -> Column:
    """Meter code ``2 * (den - 1) + num - 1`` from an already normalised signature ``norm``."""
    m = col_(norm)
    ok = m["den"].isin(1, 2, 4, 8, 16, 32, 64) & (m["num"] > 0) & (col_(num) > 0) & (col_(den) > 0)
    return F.when(ok, 2 * (m["den"] - 1) + m["num"] - 1).cast("int")


def meter_code(num: Column | str, den: Column | str) -> Column:
    """Meter code ``2 * (den - 1) + num - 1`` of the normalised signature; null if unsupported."""
    return meter_code_of(normalised_meter(num, den), num, den)


def bar_length(num: Column | str, den: Column | str) -> Column:
    """Bar length in grid steps: ``64 * num div den``."""
    return F.floor(F.try_divide(col_(num).cast("long") * 64, col_(den).cast("long"))).cast("long")


def is_midi_path(path: Column | str) -> Column:
    """Archive members that are MIDI files: name ends in .mid or .midi, any case."""
    return F.lower(col_(path)).rlike(r"\.midi?$")
