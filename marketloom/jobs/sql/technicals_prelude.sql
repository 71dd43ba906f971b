, bars AS (
  SELECT CAST(strptime(date, '%Y%m%d') AS DATE) AS date, ticker,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
         CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close
  FROM raw_bars
  WHERE length(date) = 8 AND regexp_full_match(date, '[0-9]+') AND try_strptime(date, '%Y%m%d') IS NOT NULL
), merged AS (
  SELECT ticker, date, avg(open) AS open, avg(high) AS high, avg(low) AS low, avg(close) AS close
  FROM bars GROUP BY ticker, date
  HAVING coalesce(avg(open), avg(high), avg(low), avg(close)) IS NOT NULL
), cal AS (
  SELECT DISTINCT date FROM merged
), tk AS (
  SELECT DISTINCT ticker FROM merged
), dense AS (
  SELECT tk.ticker, cal.date, m.open, m.high, m.low, m.close
  FROM tk CROSS JOIN cal LEFT JOIN merged m ON m.ticker = tk.ticker AND m.date = cal.date
), filled AS (
  SELECT *,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f,
    last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fp
  FROM dense
), changes AS (
  SELECT ticker, date, open, high, low, close,
    CASE WHEN ticker = 'VIX' THEN round_even((f / nullif(fp, 0) - 1) * 1e4, 0) / 1e4 * 100
         ELSE round_even((f / nullif(fp, 0) - 1) * 100 * 1e4, 0) / 1e4 END AS CHG_PCT_1D
  FROM filled
), day_counts AS (
  SELECT date, count(*) FILTER (WHERE CHG_PCT_1D = 0) AS unchanged, count(*) AS tickers FROM changes GROUP BY date
), stale AS (
  SELECT date FROM day_counts WHERE unchanged = tickers
), kept AS (
  SELECT * FROM changes WHERE date NOT IN (SELECT date FROM stale)
), units AS (
  SELECT *, CAST(round(close * 1e6) AS BIGINT) AS u, CASE WHEN ticker = 'VIX' THEN 2 ELSE 4 END AS d FROM kept
), sums AS (
  SELECT *,
    sum(u) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s5,
    count(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS c5,
    sum(u) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS s10,
    count(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS c10,
    sum(u) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS s30,
    count(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS c30,
    sum(u) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS s60,
    count(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW) AS c60,
    sum(u) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS s100,
    count(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS c100,
    stddev_samp(CHG_PCT_1D) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS sd,
    count(CHG_PCT_1D) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW) AS csd
  FROM units
), tech AS (
  SELECT ticker, date, open, high, low, close, close AS PX_LAST, CHG_PCT_1D,
    CASE WHEN c5 = 5 THEN round_even(CAST(s5 AS DOUBLE) / (5 * pow(10, 6 - d)), 0) / pow(10, d) END AS MOV_AVG_5D,
    CASE WHEN c10 = 10 THEN round_even(CAST(s10 AS DOUBLE) / (10 * pow(10, 6 - d)), 0) / pow(10, d) END AS MOV_AVG_10D,
    CASE WHEN c30 = 30 THEN round_even(CAST(s30 AS DOUBLE) / (30 * pow(10, 6 - d)), 0) / pow(10, d) END AS MOV_AVG_30D,
    CASE WHEN c60 = 60 THEN round_even(CAST(s60 AS DOUBLE) / (60 * pow(10, 6 - d)), 0) / pow(10, d) END AS MOV_AVG_60D,
    CASE WHEN c100 = 100 THEN round_even(CAST(s100 AS DOUBLE) / (100 * pow(10, 6 - d)), 0) / pow(10, d) END AS MOV_AVG_100D,
    CASE WHEN csd = 250 THEN sd / 100 END AS STDEV_1D
  FROM sums
)
