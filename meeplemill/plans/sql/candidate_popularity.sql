-- uses: request_games
SELECT request_id, top_k, cold_start, game_id,
    CASE WHEN bayes_average IS NULL THEN 0 ELSE coalesce((bayes_average - min(bayes_average) OVER own)
        / nullif(max(bayes_average) OVER own - min(bayes_average) OVER own, 0), 0.5) END AS popularity
FROM request_games
WHERE in_mode AND NOT liked
WINDOW own AS (PARTITION BY request_id)
