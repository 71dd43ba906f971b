SELECT session_date, timestamp, sym, price FROM trade_ticks WHERE sym IN ('QMKT', 'BNDL')
