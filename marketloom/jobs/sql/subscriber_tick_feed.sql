WITH ticks AS (
  SELECT CAST(session_date AS TIMESTAMP) + to_milliseconds(r.timestamp) AS ts, decode(r.sym) AS ticker, r.price AS price
  FROM (SELECT session_date, unnest(rows) AS r FROM tick_messages
        WHERE fn = 'upd' AND tbl = 'trade' AND rows IS NOT NULL)
)
SELECT ts, ticker, price FROM ticks WHERE ticker IN ('QMKT', 'BNDL')
