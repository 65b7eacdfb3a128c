-- uses: candidate_popularity
SELECT request_id,
    (row_number() OVER (PARTITION BY request_id ORDER BY round(popularity, 6) DESC, game_id))::INTEGER AS rank,
    game_id, popularity
FROM candidate_popularity
QUALIFY rank <= top_k
