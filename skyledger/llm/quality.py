"""Keep documents that look like the rest of their language and source.

A fixed cutoff that suits English news drops German law or French verse. Here
each (language, source) group sets its own limits: quantile sketches of a few
measures give the group's middle half, and a document far outside it goes.
Sketches merge, so a group with few documents uses the limits of its whole
language, and a small language those of all documents, without reading any
text again.

Everything runs on built-in functions. Texts are measured once, where they
lie; only the measures are stored, and only sketches are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import new_work_dir

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Fixed rules, which hold for every group: fewest words, and the largest share
# (in percent) of words in repeated windows.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Documents that a group needs to set its own limits.
MIN_GROUP = 200
# How far beyond the middle half of its group a document may lie, in widths of
# that half.
REACH = 6.0
# Each measure: the least width of the middle half, and whether low values are
# odd too. Without a least width, a group whose documents all agree would drop
# the first that differs.
MEASURES = {
    "word_length": (0.25, True),
    "symbol_share": (0.005, False),
    "duplicate_line_share": (0.1, False),
    "repeated_word_share": (0.07, False),
}


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _starts(words: str) -> Column:
    """Where each window begins; empty with fewer words than a window has."""
    last = F.size(words) - WINDOW_WORDS
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.expr("array()").cast("array<int>"))


def _window(words: str, start: Column) -> list[Column]:
    return [F.get(F.col(words), start + n).alias(f"w{n}") for n in range(WINDOW_WORDS)]


def _same(a: Column, b: Column) -> Column:
    """Whether two windows with places have the same words; false beyond the ends."""
    return F.coalesce(reduce(Column.__and__, [a[f"w{n}"] == b[f"w{n}"] for n in range(WINDOW_WORDS)]),
                      F.lit(False))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            group_cols: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Counts of every whole text: one row per row of ``docs``.

    Columns: the id, the group columns, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_lines`` (lines with a word), ``n_dup_lines`` (lines equal
    to an earlier one) and ``n_repeat_words`` (words in three-word windows that
    the text has twice or more). Words are parted by ASCII white space. A null
    or empty text has 0 everywhere.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    stripped = _strip(text)
    split = (docs.select(F.col(id_col), *group_cols, text.alias("_text"),
                         F.when(F.length(stripped) > 0, F.split(stripped, r"[\x20\x09-\x0D]+"))
                         .otherwise(F.expr("array()").cast("array<string>")).alias("_words"),
                         F.filter(F.split(text, "\n"), lambda line: F.length(_strip(line)) > 0)
                         .alias("_lines"))
             .select(id_col, *group_cols,
                     F.size("_words").cast("long").alias("n_words"),
                     F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                     F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                     F.size("_lines").cast("long").alias("n_lines"),
                     (F.size("_lines") - F.size(F.array_distinct("_lines")))
                     .cast("long").alias("n_dup_lines"),
                     "_words",
                     F.transform(_starts("_words"), lambda i: F.xxhash64(*_window("_words", i)))
                     .alias("_hashes")))
    # Most texts repeat no window, which hashes alone can tell. In the others,
    # sorting brings equal windows together; each keeps its place in the text.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    windows = split.withColumn("_windows", F.when(repeats, F.sort_array(F.transform(
        _starts("_words"), lambda i: F.struct(*_window("_words", i), i.alias("at"))))))
    repeated = F.filter("_windows", lambda w, i: _same(w, F.get("_windows", i - 1))
                        | _same(w, F.get("_windows", i + 1)))
    places = windows.withColumn("_places", F.sort_array(F.transform(repeated, lambda w: w["at"])))
    # Each repeated window adds the words that the next one doesn't cover.
    covered = F.transform("_places", lambda p, i: F.least(
        F.lit(WINDOW_WORDS), F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW_WORDS))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda n, c: n + c)
    return places.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop(
        "_words", "_hashes", "_windows", "_places")


def _shares() -> dict[str, Column]:
    n_words = F.nullif(F.col("n_words"), F.lit(0))
    return {
        "word_length": F.col("word_chars") / n_words,
        "symbol_share": F.col("n_symbols") / F.nullif(F.col("word_chars"), F.lit(0)),
        "duplicate_line_share": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
        "repeated_word_share": F.col("n_repeat_words") / n_words,
    }


def group_limits(measured: DataFrame, group_cols: tuple[str, ...] = ("lang", "source"),
                 min_group: int = MIN_GROUP, reach: float = REACH) -> DataFrame:
    """Lowest and highest accepted value of each measure, per group.

    Returns the group columns and ``<measure>_low`` and ``<measure>_high``. A
    group with fewer than ``min_group`` rows takes the limits of the rows that
    share its first columns, and in the end those of all rows.
    """
    shares = _shares()
    levels = [measured.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(shares[m]).alias(m) for m in MEASURES])]
    for depth in range(len(group_cols) - 1, -1, -1):
        levels.append(levels[-1].groupBy(*group_cols[:depth]).agg(
            F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]))

    def limits(level: DataFrame, keys: tuple[str, ...], tag: str) -> DataFrame:
        columns = []
        for name, (least_width, low_is_odd) in MEASURES.items():
            low, high = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.25, 0.75))
            room = F.greatest(high - low, F.lit(least_width)) * reach
            columns.append(F.struct(
                (low - room if low_is_odd else F.lit(float("-inf"))).alias("low"),
                (high + room).alias("high")).alias(name))
        return level.select(*[F.col(k).alias(f"{tag}_{k}") for k in keys],
                            F.col("n").alias(f"{tag}_n"), F.struct(*columns).alias(f"{tag}_limits"))

    joined = limits(levels[0], group_cols, "_0")
    for i, level in enumerate(levels[1:], 1):
        keys = group_cols[:len(group_cols) - i]
        wider = limits(level, keys, f"_{i}")
        same = [F.col(f"_0_{k}").eqNullSafe(F.col(f"_{i}_{k}")) for k in keys]
        # The last level is one row.
        joined = joined.join(wider if keys else F.broadcast(wider),
                             reduce(Column.__and__, same, F.lit(True)))
    last = len(levels) - 1
    chosen = F.coalesce(*[F.when(F.col(f"_{i}_n") >= min_group, F.col(f"_{i}_limits"))
                          for i in range(last)], F.col(f"_{last}_limits"))
    return joined.select(*[F.col(f"_0_{k}").alias(k) for k in group_cols], chosen.alias("_limits")).select(
        *group_cols, *[F.col("_limits")[m][side].alias(f"{m}_{side}")
                       for m in MEASURES for side in ("low", "high")])


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          group_cols: tuple[str, ...] = ("lang", "source"), min_words: int = MIN_WORDS,
          max_repeated_percent: int = MAX_REPEATED_PERCENT, min_group: int = MIN_GROUP,
          reach: float = REACH) -> DataFrame:
    """The counts of :func:`measure` with ``base_failed``, ``reasons`` and ``kept``.

    A document fails the fixed rules if it has fewer than ``min_words`` words or
    if more than ``max_repeated_percent`` of them stand in repeated windows; so
    null and empty texts fail. The others set their group's limits, and each is
    kept unless a measure lies beyond them; ``reasons`` names such measures.
    Null languages or sources are groups like any other. Repeated rows and null
    ids stay, each judged by itself.

    The measures are written below the session's checkpoint folder: sketches
    and verdict then read the same rows, and no text is measured twice.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "quality")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    measured = measure(docs, id_col, text_col, group_cols).withColumn("base_failed", failed)
    measured.write.parquet(f"{folder}/measures")
    stored = spark.read.schema(measured.schema).parquet(f"{folder}/measures")
    # Sketches pick values at random, so the limits are stored too: a task that
    # runs again then judges by the same ones.
    limits = group_limits(stored.where(~F.col("base_failed")), group_cols, min_group, reach)
    limits.write.parquet(f"{folder}/limits")
    limits = spark.read.schema(limits.schema).parquet(f"{folder}/limits")
    limits = limits.select(*[F.col(k).alias(f"_of_{k}") for k in group_cols],
                           *[c for c in limits.columns if c not in group_cols])
    joined = stored.join(limits, reduce(Column.__and__, [
        F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in group_cols]), "left")
    shares = _shares()
    beyond = F.array_compact(F.array(*[
        F.when((shares[m] < F.col(f"{m}_low")) | (shares[m] > F.col(f"{m}_high")), F.lit(m))
        for m in MEASURES]))
    reasons = F.when(F.col("base_failed"), F.expr("array()").cast("array<string>")).otherwise(beyond)
    return joined.select(*stored.columns, reasons.alias("reasons")).withColumn(
        "kept", ~F.col("base_failed") & (F.size("reasons") == 0))
