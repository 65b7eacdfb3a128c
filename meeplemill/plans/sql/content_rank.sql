-- uses: candidate_scores
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY round(content_score, 6) DESC, game_id))::INTEGER AS rank,
    game_id, name, content_score
FROM candidate_scores JOIN unique_games USING (game_id)
QUALIFY rank <= top_k
