-- Open bets, their stakes and potential payouts per undecided selection and currency.
WITH cur AS (
  SELECT * FROM bets
  QUALIFY row_number() OVER (PARTITION BY bet_id ORDER BY status = 'pending', settled_ts DESC NULLS LAST, status) = 1),
l AS (SELECT DISTINCT bet_id, selection_id FROM bet_selections),
closed AS (SELECT bet_id FROM l JOIN selections USING (selection_id) WHERE result = 'lose')
SELECT s.selection_id, cur.currency, s.name AS selection_name, s.market_id, m.market_type, m.event_id,
       count(*) AS open_bets, sum(cur.stake) AS total_staked, sum(cur.potential_payout) AS liability
FROM cur JOIN l USING (bet_id) JOIN selections s USING (selection_id) LEFT JOIN markets m ON m.market_id = s.market_id
WHERE cur.status = 'pending' AND s.result IS NULL AND cur.bet_id NOT IN (SELECT bet_id FROM closed)
GROUP BY ALL
