-- uses: candidate_scores
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, game_id))::INTEGER AS rank,
    game_id, name, score, content_score, popularity
FROM (SELECT *, 0.7 * content_score + 0.3 * popularity AS score FROM candidate_scores WHERE cold_start)
JOIN unique_games USING (game_id)
QUALIFY rank <= top_k
