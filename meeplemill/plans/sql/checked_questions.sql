-- uses: chunk_pages
SELECT DISTINCT question_id, game_slug, question, coalesce(top_k_chunks, 4) AS top_k_chunks,
    CASE WHEN coalesce(game_slug, '') = '' OR coalesce(length(question), 0) NOT BETWEEN 3 AND 500
            OR top_k_chunks NOT BETWEEN 1 AND 8 THEN 'invalid'
        WHEN game_slug NOT IN (SELECT slug FROM resolved_registry) THEN 'unknown_slug'
        WHEN game_slug NOT IN (SELECT game_slug FROM chunk_pages) THEN 'not_indexed'
        ELSE 'ok' END AS status
FROM rule_questions
