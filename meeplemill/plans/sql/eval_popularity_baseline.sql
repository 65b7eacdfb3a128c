-- uses: holdout_split, unique_games
WITH train AS (
    SELECT * FROM holdout_split WHERE side = 'train'
), relevant AS (
    SELECT * FROM holdout_split SEMI JOIN train USING (username) WHERE side = 'test' AND rating >= 7
), places AS (
    SELECT 'bayes_average' AS ranker, game_id,
        row_number() OVER (ORDER BY bayes_average DESC NULLS LAST, game_id) AS place
    FROM unique_games
    UNION ALL
    SELECT 'most_rated', game_id, row_number() OVER (ORDER BY count(username) DESC, game_id)
    FROM unique_games LEFT JOIN train USING (game_id)
    GROUP BY game_id
), lists AS (
    SELECT ranker, username, game_id
    FROM (SELECT username, count(*) AS rated FROM train GROUP BY username)
    JOIN places ON place <= rated + 10
    ANTI JOIN train USING (username, game_id)
    QUALIFY row_number() OVER (PARTITION BY ranker, username ORDER BY place) <= 10
)
SELECT *, hits / nullif(10 * users, 0) AS precision_at_10
FROM (
    SELECT ranker, (SELECT count(DISTINCT username) FROM relevant) AS users, count(username) AS hits
    FROM (VALUES ('bayes_average'), ('most_rated')) rankers(ranker)
    LEFT JOIN (SELECT * FROM lists SEMI JOIN relevant USING (username, game_id)) USING (ranker)
    GROUP BY ranker
)
