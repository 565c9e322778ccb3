-- Movements whose opening balance contradicts the account's latest known one.
WITH entries AS (
    SELECT from_account AS account, moved_at, move_id, 'from' AS side,
           from_balance_before AS before, nullif(from_balance_after, 'nan'::DOUBLE) AS after
    FROM account_moves
    UNION ALL
    SELECT to_account, moved_at, move_id, 'to', to_balance_before, nullif(to_balance_after, 'nan'::DOUBLE)
    FROM account_moves
), ordered AS (
    SELECT *, last_value(after IGNORE NULLS) OVER (
        PARTITION BY account ORDER BY moved_at, move_id, side ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS known_balance
    FROM entries
    WHERE account IS NOT NULL
)
SELECT account, move_id, side, known_balance, before AS stated_balance
FROM ordered
WHERE NOT isnan(before) AND abs(known_balance - before) > 0.005
