SELECT fn, tbl, count(*) AS messages, count_if(rows IS NULL) AS null_rows,
  CAST(coalesce(sum(len(rows)), 0) AS BIGINT) AS ticks
FROM tick_messages GROUP BY fn, tbl
