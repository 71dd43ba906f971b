SELECT sym, CAST(arg_max(session_date, (session_date, timestamp, price)) AS TIMESTAMP)
    + to_milliseconds(arg_max(timestamp, (session_date, timestamp, price))) AS ts,
  arg_max(price, (session_date, timestamp, price)) AS price
FROM trade_ticks WHERE price IS NOT NULL AND (isfinite(price) OR isinf(price))
GROUP BY sym
