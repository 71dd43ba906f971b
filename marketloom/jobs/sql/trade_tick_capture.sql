SELECT session_date, timestamp, sym, price FROM trade_ticks
