WITH ticks AS (
  SELECT session_date, decode(r.sym) AS ticker
  FROM (SELECT session_date, unnest(rows) AS r FROM tick_messages
        WHERE fn = 'upd' AND tbl = 'trade' AND rows IS NOT NULL)
), pairs AS (
  SELECT DISTINCT subscriber, sym FROM subscriptions WHERE tbl = 'trade'
)
SELECT p.subscriber, t.session_date, count(*) AS ticks FROM ticks t JOIN pairs p ON p.sym = t.ticker
GROUP BY p.subscriber, t.session_date
