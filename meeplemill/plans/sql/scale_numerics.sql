-- uses: unique_games
WITH scaled AS (
    SELECT game_id, feature, CASE WHEN x IS NULL THEN 0 ELSE coalesce(
        (x - min(x) OVER whole) / nullif(max(x) OVER whole - min(x) OVER whole, 0), 0.5) END AS x
    FROM (SELECT game_id, avg_weight, playing_time::DOUBLE AS playing_time, bayes_average FROM unique_games)
        UNPIVOT INCLUDE NULLS (x FOR feature IN (avg_weight, playing_time, bayes_average))
    WINDOW whole AS (PARTITION BY feature)
)
SELECT game_id, max(x) FILTER (feature = 'avg_weight') AS weight_scaled,
    max(x) FILTER (feature = 'playing_time') AS time_scaled,
    max(x) FILTER (feature = 'bayes_average') AS bayes_scaled
FROM scaled
GROUP BY game_id
