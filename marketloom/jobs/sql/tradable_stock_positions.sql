SELECT account, ticker, sec_type, shares, avg_cost FROM account_positions
WHERE sec_type = 'STK' AND (shares IS NULL OR shares <> 0)
  AND ticker IN (SELECT ticker FROM instruments WHERE tradable)
