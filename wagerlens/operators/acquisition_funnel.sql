-- Registrations per date with players who ever deposited (completed) and ever bet.
SELECT CAST(p.registration_ts AS DATE) AS reg_date, count(DISTINCT p.user_id) AS registrations,
       count(DISTINCT p.user_id) FILTER (WHERE EXISTS (SELECT 1 FROM payments t WHERE t.user_id = p.user_id
                                           AND t.type = 'deposit' AND t.status = 'completed')) AS first_depositors,
       count(DISTINCT p.user_id) FILTER (WHERE EXISTS (SELECT 1 FROM bets b WHERE b.user_id = p.user_id)) AS first_bettors
FROM players p GROUP BY 1 ORDER BY 1
