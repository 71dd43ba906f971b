SELECT CAST(session_date AS TIMESTAMP) + to_milliseconds(timestamp) AS ts, sym AS ticker, price FROM trade_ticks
