"""Landing the daily history file as the typed history table.

The landed file has one row per text line with every field as text.  Lines are
parsed strictly, incomplete lines are dropped, the first line of each
(symbol, trade_date) wins, and values that do not fit the stored types are
quarantined.  Every line ends up either in the history table or among the
rejects, exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.numeric import (is_number, parse_decimal_text, parse_integer_text,
                                       parse_iso_date, rounded_decimal)

PRICE_FIELDS = ("prev_close", "open", "high", "low", "close", "vwap")
INTEGER_FIELDS = (("volume", "volume"), ("trades", "trades"),
                  ("deliverable_volume", "deliverable_vol"))
HISTORY_KEY = ("symbol", "trade_date")
HISTORY_COLUMNS = ("symbol", "trade_date", "series", "prev_close", "open", "high", "low",
                   "close", "vwap", "volume", "turnover", "trades", "deliverable_vol",
                   "pct_deliverable")
SYMBOL_MAX_LEN = 30
SERIES_MAX_LEN = 10


def parse_history_lines(raw: DataFrame) -> DataFrame:
    """Parse every field of every line.

    Adds the stored typed values, the exact parsed close (``_close_parsed``), whether
    the line has a number as its close (``_has_close``) and ``_fits``, false when a value is present but does not fit its stored
    type (prices decimal(12,4), turnover decimal(20,4), delivery fraction
    decimal(8,4), counts bigint, series and symbol lengths).
    """
    cols: list[Column] = [F.col("line_no"), F.col("symbol"), F.col("date"),
                          parse_iso_date(F.col("date")).alias("trade_date"), F.col("series")]
    fits: list[Column] = [F.coalesce(F.length("series") <= SERIES_MAX_LEN, F.lit(True)),
                          F.coalesce(F.length("symbol") <= SYMBOL_MAX_LEN, F.lit(True))]

    def typed(name: str, precision: int, scale: int, out: str) -> None:
        parsed = parse_decimal_text(F.col(name))
        stored = rounded_decimal(parsed, precision, scale, from_double=False)
        cols.append(stored.alias(out))
        fits.append(~is_number(F.col(name)) | stored.isNotNull())

    for p in PRICE_FIELDS:
        typed(p, 12, 4, p)
    typed("turnover", 20, 4, "turnover")
    typed("pct_deliverable", 8, 4, "pct_deliverable")
    for src, out in INTEGER_FIELDS:
        value = parse_integer_text(F.col(src))
        cols.append(value.alias(out))
        whole = parse_decimal_text(F.col(src))
        fraction = F.coalesce(whole != F.floor(whole), F.lit(False))
        fits.append(~is_number(F.col(src)) | fraction | value.isNotNull())
    cols.append(parse_decimal_text(F.col("close")).alias("_close_parsed"))
    cols.append(is_number(F.col("close")).alias("_has_close"))
    all_fit = fits[0]
    for f in fits[1:]:
        all_fit = all_fit & f
    cols.append(all_fit.alias("_fits"))
    return raw.select(*cols)


def classify_history_lines(raw: DataFrame) -> DataFrame:
    """Every parsed line with ``reason``: NULL for a stored line, else why it is rejected.

    The first reason that applies wins: missing_symbol, missing_date,
    missing_close, duplicate_key (an earlier complete line has the key),
    out_of_range.  The first complete line of each (symbol, trade_date) is
    found with an aggregation, which combines repeated lines in each task
    before the shuffle, and joined back to the complete lines; adaptive
    execution can split a key with very many repeats across tasks, which a
    ranking window could not.  Incomplete lines skip the join, so lines
    without a key never gather in one task either.
    """
    parsed = parse_history_lines(raw)
    missing = (F.when(F.col("symbol").isNull(), "missing_symbol")
               .when(F.col("trade_date").isNull(), "missing_date")
               .when(~F.col("_has_close"), "missing_close"))
    parsed = parsed.withColumn("_missing", missing)
    complete = parsed.filter(F.col("_missing").isNull())
    firsts = complete.groupBy("symbol", "trade_date").agg(F.min("line_no").alias("_first"))
    keyed = complete.join(firsts, ["symbol", "trade_date"]).select(
        *parsed.columns, (F.col("line_no") != F.col("_first")).alias("_repeat"))
    incomplete = parsed.filter(F.col("_missing").isNotNull()).withColumn("_repeat", F.lit(False))
    reason = (F.when(F.col("_missing").isNotNull(), F.col("_missing"))
              .when(F.col("_repeat"), "duplicate_key")
              .when(~F.col("_fits"), "out_of_range"))
    return (keyed.unionByName(incomplete).withColumn("reason", reason)
            .drop("_missing", "_repeat"))


def complete_lines(raw: DataFrame) -> DataFrame:
    """The parsed lines that have a symbol, a date and a close."""
    return parse_history_lines(raw).filter(
        F.col("symbol").isNotNull() & F.col("trade_date").isNotNull() & F.col("_has_close"))


def kept_lines(raw: DataFrame) -> DataFrame:
    """Per (symbol, trade_date) its lowest complete line with its ``line_no``, unless a value
    of it doesn't fit."""
    values = [c for c in HISTORY_COLUMNS if c not in HISTORY_KEY]
    return (complete_lines(raw).groupBy(*HISTORY_KEY)
            .agg(F.min_by(F.struct(*values, "line_no", "_fits"), "line_no").alias("line"))
            .filter("line._fits").select(*HISTORY_KEY, "line.*").drop("_fits"))


def history_table_rows(raw: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """The rows the history table holds after loading ``raw`` into an empty table.

    One row per (symbol, trade_date): the lowest complete line, unless a value of it
    doesn't fit.  ``id`` is a stable hash of the key and ``ingested_at`` the load time.
    An aggregation picks the lines, so the file is read and shuffled once.
    """
    return kept_lines(raw).select(*HISTORY_COLUMNS,
                         F.xxhash64("symbol", "trade_date").alias("id"),
                         (loaded_at if loaded_at is not None else F.current_timestamp())
                         .cast("timestamp_ntz").alias("ingested_at"))


def history_rejects(raw: DataFrame) -> DataFrame:
    """Every line that does not reach the history table, with its reason."""
    return (classify_history_lines(raw).filter(F.col("reason").isNotNull())
            .select("line_no", "symbol", "date", "reason"))


def dropped_line_counts(raw: DataFrame) -> DataFrame:
    """Lines dropped per reason (one row per reason present)."""
    return (classify_history_lines(raw).filter(F.col("reason").isNotNull())
            .groupBy("reason").agg(F.count("*").alias("lines")))


def history_duplicate_keys(raw: DataFrame) -> DataFrame:
    """(symbol, trade_date) pairs carried by two or more complete lines."""
    return (complete_lines(raw).groupBy("symbol", "trade_date")
            .agg(F.count("*").alias("line_count"),
                 F.min("line_no").alias("first_line_no"),
                 F.countDistinct(F.struct("_close_parsed")).alias("distinct_closes"))
            .filter(F.col("line_count") >= 2))


def split_candidates(raw: DataFrame) -> DataFrame:
    """Lines whose prev_close differs from the symbol's previous line by a whole split ratio.

    The previous line is the one with the nearest lower ``line_no``, whatever its
    date.  ``ratio`` is its close over this line's prev_close.  It, or its inverse
    if it is below 1, must lie within 1% of a whole number from 2 on; the test is
    done on decimals, so no line falls on the wrong side by rounding.
    """
    earlier = (Window.partitionBy("symbol").orderBy("line_no")
               .rangeBetween(Window.unboundedPreceding, -1))
    lines = (parse_history_lines(raw).filter(F.col("symbol").isNotNull())
             .select("line_no", "symbol", "trade_date", "prev_close",
                     F.last("close").over(earlier).alias("previous_close"))
             .filter((F.col("previous_close") > 0) & (F.col("prev_close") > 0)))
    high, low = F.greatest("previous_close", "prev_close"), F.least("previous_close", "prev_close")
    whole = F.round(high.cast("double") / low.cast("double")).cast("decimal(13,0)")
    near = F.abs(high - whole * low) * 100 <= whole * low
    factor = whole.cast("double")
    return (lines.filter((whole >= 2) & near)
            .select("line_no", "symbol", "trade_date", "previous_close", "prev_close",
                    (F.col("previous_close").cast("double") / F.col("prev_close").cast("double")).alias("ratio"),
                    F.when(F.col("previous_close") < F.col("prev_close"), 1 / factor)
                    .otherwise(factor).alias("split_factor")))


def split_adjusted(raw: DataFrame) -> DataFrame:
    """The history rows of ``raw`` on each symbol's latest share basis.

    ``adjustment`` is the product of the factors of all split candidates on later lines of
    the symbol: one running product from its last line back.  Prices are divided by it
    and volumes multiplied.
    """
    later = (Window.partitionBy("symbol").orderBy(F.desc("line_no"))
             .rangeBetween(Window.unboundedPreceding, -1))
    prices = ("open", "high", "low", "close")
    rows = kept_lines(raw).select("symbol", "line_no", F.struct("trade_date", *prices, "volume").alias("row"))
    splits = split_candidates(raw).select("symbol", "line_no", "split_factor")
    adjusted = (rows.unionByName(splits, allowMissingColumns=True)
                .withColumn("adjustment", F.coalesce(F.product("split_factor").over(later), F.lit(1.0)))
                .filter(F.col("row").isNotNull()).select("symbol", "row.*", "adjustment"))
    return adjusted.select("symbol", "trade_date", "close", "adjustment",
                           *[(F.col(p).cast("double") / F.col("adjustment")).alias(f"adj_{p}") for p in prices],
                           (F.col("volume") * F.col("adjustment")).alias("adj_volume"))


def missing_sessions(history: DataFrame) -> DataFrame:
    """Per symbol the runs of market sessions that it lacks after its first row.

    Sessions are the dates on which any symbol has a row.  Every row knows the session that
    follows its own, so a run is the space between two neighbouring rows of a symbol,
    or behind its last one.  The calendar holds one row per date.
    """
    held = history.select("symbol", "trade_date").distinct()
    order = Window.orderBy("trade_date")
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    calendar = held.select("trade_date").distinct().select(
        "trade_date", F.row_number().over(order).alias("number"), F.lag("trade_date").over(order).alias("session_before"),
        F.lead("trade_date").over(order).alias("session_after"), F.count("*").over(every).alias("sessions"), F.max("trade_date").over(every).alias("last_session"))
    by_date = Window.partitionBy("symbol").orderBy("trade_date")
    next_number = F.coalesce(F.lead("number").over(by_date), F.col("sessions") + 1)
    return (held.join(calendar, "trade_date")
            .select("symbol", F.col("session_after").alias("from_date"),
                    F.coalesce(F.lead("session_before").over(by_date), "last_session").alias("to_date"),
                    (next_number - F.col("number") - 1).cast("bigint").alias("n_sessions"))
            .filter(F.col("n_sessions") > 0))


def history_symbols(history: DataFrame) -> DataFrame:
    """Distinct symbols of the history table, exact text."""
    return history.select("symbol").distinct()
