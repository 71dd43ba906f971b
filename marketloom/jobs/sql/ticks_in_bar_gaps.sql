-- with: daily_source, technicals_prelude
, sessions AS (
  SELECT date, row_number() OVER (ORDER BY date) AS n FROM (SELECT date FROM cal UNION SELECT session_date FROM trade_ticks)
), missing AS (
  SELECT tk.ticker, s.date, s.n - row_number() OVER (PARTITION BY tk.ticker ORDER BY s.date) AS island
  FROM tk CROSS JOIN sessions s ANTI JOIN merged m ON m.ticker = tk.ticker AND m.date = s.date
), gaps AS (
  SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS gap_sessions FROM missing GROUP BY ticker, island
)
SELECT session_date, timestamp, sym, price, gap_start, gap_end, gap_sessions
FROM trade_ticks JOIN gaps ON ticker = sym AND session_date BETWEEN gap_start AND gap_end
