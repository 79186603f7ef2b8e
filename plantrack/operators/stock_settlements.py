"""Certificate stock over time: monthly balance, and the age of what is still open.

A record is settled on the earliest day that the settlement register names for it, but never
before it was entered. Records whose typed entry date cannot be read are left out, as are
settlements of unknown records.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantrack.functions import day_lit, map_exact
from plantrack.operators.stock import ENTRY_DAY_SQL, parse_entry_day
from plantrack.schemas import PORTFOLIO_MAP

AGE_BANDS = (0, 31, 91, 181, 366)


def _records(stock: DataFrame, settlements: DataFrame) -> DataFrame:
    """Readable stock records with their mapped portfolio and first issue and settlement days."""
    first = settlements.groupBy("record_id").agg(F.min("issued_on").alias("issued"), F.min("settled_on").alias("_settled"))
    return (
        stock.select(
            "record_id",
            map_exact("portfolio", PORTFOLIO_MAP).alias("portfolio"),
            parse_entry_day(F.col("entered_on")).alias("entered"),
            F.col("amount").cast("decimal(38,6)").alias("amount"),
        )
        .where("entered is not null")
        .join(first, "record_id", "left")
        .withColumn("settled", F.when(F.col("_settled").isNotNull(), F.greatest("_settled", "entered")))
    )


def stock_balance_monthly(stock: DataFrame, settlements: DataFrame) -> DataFrame:
    """Records open at a month's start, entered, settled and open at its end, per portfolio.

    Months in which a portfolio had neither entries nor settlements have no row. Balances are
    running sums over the monthly counts.
    """
    records = _records(stock, settlements)
    event = lambda day, entered, settled, amount: F.struct(
        F.trunc(day, "month").alias("month"), F.lit(entered).alias("entered"), F.lit(settled).alias("settled"), amount.alias("amount")
    )
    nothing = F.lit(None).cast("decimal(38,6)")
    events = records.select(
        "portfolio", F.inline(F.array(event("entered", 1, 0, nothing), event("settled", 0, 1, F.col("amount"))))
    ).where("month is not null")
    months = events.groupBy("portfolio", "month").agg(
        F.sum("entered").alias("entered"), F.sum("settled").alias("settled"), F.sum("amount").cast("double").alias("settled_amount")
    )
    so_far = Window.partitionBy("portfolio").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("entered") - F.col("settled")).over(so_far)
    return months.withColumn("closing", closing).select(
        "portfolio",
        "month",
        (F.col("closing") - F.col("entered") + F.col("settled")).alias("opening"),
        "entered",
        "settled",
        "closing",
        "settled_amount",
    )


def stock_open_aging(
    stock: DataFrame, settlements: DataFrame, day: str | dt.date = "2021-04-30", bands: Sequence[int] = AGE_BANDS
) -> DataFrame:
    """Records still open on ``day`` per portfolio and age band, named by its first day of age."""
    on = day_lit(day)
    age = F.datediff(on, "entered")
    still_open = (F.col("entered") <= on) & (F.col("settled").isNull() | (F.col("settled") > on))
    band = F.greatest(*(F.when(age >= start, F.lit(start)) for start in bands), F.lit(None).cast("int"))
    return (
        _records(stock, settlements).where(still_open)
        .groupBy("portfolio", band.alias("band_from"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("issued") <= on, 1)).alias("issued"),
            F.sum("amount").cast("double").alias("open_amount"),
            F.min("entered").alias("oldest_entry"),
        )
    )


_RECORDS_SQL = f"""
WITH typed AS (SELECT *, trim(entered_on) AS t FROM stock_cnd),
dated AS (SELECT record_id, amount, {ENTRY_DAY_SQL} AS entered,
            CASE WHEN portfolio IN ('ASSUNTOS CORPORATIVOS', 'Grandes Causas') THEN 'Acorp e Grandes Causas'
                 ELSE portfolio END AS portfolio FROM typed),
r AS (SELECT d.*, (SELECT greatest(MIN(s.settled_on), d.entered) FROM stock_settlements s
                   WHERE s.record_id = d.record_id HAVING MIN(s.settled_on) IS NOT NULL) AS settled
      FROM dated d WHERE entered IS NOT NULL)"""

# Result SQL (DuckDB): monthly balance, each count taken over all records.
STOCK_BALANCE_MONTHLY_SQL = _RECORDS_SQL + """,
m AS (SELECT portfolio, CAST(date_trunc('month', entered) AS DATE) AS month FROM r
      UNION SELECT portfolio, CAST(date_trunc('month', settled) AS DATE) FROM r WHERE settled IS NOT NULL),
e AS (SELECT *, CAST(month + INTERVAL 1 MONTH AS DATE) AS after FROM m)
SELECT e.portfolio, month,
  COUNT(*) FILTER (entered < month AND (settled IS NULL OR settled >= month)) AS opening,
  COUNT(*) FILTER (entered >= month AND entered < after) AS entered,
  COUNT(*) FILTER (settled >= month AND settled < after) AS settled,
  COUNT(*) FILTER (entered < after AND (settled IS NULL OR settled >= after)) AS closing,
  CAST(SUM(CAST(amount AS DECIMAL(38, 6))) FILTER (settled >= month AND settled < after) AS DOUBLE) AS settled_amount
FROM e JOIN r ON e.portfolio IS NOT DISTINCT FROM r.portfolio GROUP BY e.portfolio, month"""

# Result SQL (DuckDB): open records by age on the default day.
STOCK_OPEN_AGING_SQL = _RECORDS_SQL + """,
o AS (SELECT *, DATE '2021-04-30' - entered AS age FROM r
      WHERE entered <= DATE '2021-04-30' AND (settled IS NULL OR settled > DATE '2021-04-30'))
SELECT portfolio,
  CAST(CASE WHEN age >= 366 THEN 366 WHEN age >= 181 THEN 181 WHEN age >= 91 THEN 91 WHEN age >= 31 THEN 31 ELSE 0 END
       AS INTEGER) AS band_from,
  COUNT(*) AS records,
  COUNT(*) FILTER (record_id IN (SELECT record_id FROM stock_settlements WHERE issued_on <= DATE '2021-04-30')) AS issued,
  CAST(SUM(CAST(amount AS DECIMAL(38, 6))) AS DOUBLE) AS open_amount, MIN(entered) AS oldest_entry
FROM o GROUP BY 1, 2"""
