SELECT msg_id, session_date, r.timestamp AS timestamp, r.sym AS sym, r.price AS price
FROM (SELECT msg_id, session_date, unnest(rows) AS r FROM tick_messages
      WHERE fn = 'upd' AND tbl = 'trade' AND rows IS NOT NULL)
