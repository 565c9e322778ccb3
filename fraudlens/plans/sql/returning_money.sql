-- Movements that some chain of later movements leads back from within 72 hours.
WITH RECURSIVE links AS (
    SELECT move_id, from_account, to_account, moved_at FROM account_moves WHERE from_account <> to_account
), chains AS (
    SELECT move_id, from_account AS home, moved_at AS begun, to_account AS account, moved_at AS arrived, 1 AS hops
    FROM links
    UNION
    SELECT c.move_id, c.home, c.begun, l.to_account, l.moved_at, c.hops + 1
    FROM chains c JOIN links l ON l.from_account = c.account AND l.moved_at > c.arrived
                              AND l.moved_at <= c.begun + INTERVAL 72 HOUR
    WHERE c.account <> c.home
)
SELECT move_id, home AS account, min(hops) AS hops, min(arrived) AS returned_at
FROM chains
WHERE account = home
GROUP BY move_id, home
