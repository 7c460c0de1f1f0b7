-- First-deposit and first-bet rates of players registered 2023-09-01..2024-06-30.
WITH u AS (
  SELECT DISTINCT p.user_id,
         EXISTS (SELECT 1 FROM payments t WHERE t.user_id = p.user_id AND t.type = 'deposit' AND t.status = 'completed') AS dep,
         EXISTS (SELECT 1 FROM bets b WHERE b.user_id = p.user_id) AS bet
  FROM players p WHERE CAST(p.registration_ts AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2024-06-30'),
a AS (SELECT count(*) AS registrations, count(*) FILTER (WHERE dep) AS depositors,
             count(*) FILTER (WHERE dep AND bet) AS depositing_bettors FROM u)
SELECT registrations, depositors, depositing_bettors,
       CASE WHEN registrations = 0 THEN NULL
            ELSE CAST((2 * depositors * 10000 + registrations) // (2 * registrations) AS DOUBLE) / 100.0 END AS ftd_rate,
       CASE WHEN depositors = 0 THEN NULL
            ELSE CAST((2 * depositing_bettors * 10000 + depositors) // (2 * depositors) AS DOUBLE) / 100.0 END AS first_bet_rate
FROM a
