-- Transfers cashed out in the same amount within a day.
SELECT t.move_id AS transfer_id, c.move_id AS cash_out_id, t.to_account AS account, t.amount,
       t.moved_at AS transferred_at, c.moved_at AS cashed_out_at
FROM account_moves t
JOIN account_moves c ON c.from_account = t.to_account AND abs(t.amount - c.amount) < 0.005
                    AND c.moved_at BETWEEN t.moved_at AND t.moved_at + INTERVAL 24 HOUR
WHERE upper(trim(t.kind)) = 'TRANSFER' AND upper(trim(c.kind)) = 'CASH_OUT'
  AND NOT isnan(t.amount) AND NOT isnan(c.amount)
