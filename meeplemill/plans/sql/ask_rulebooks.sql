-- uses: retrieve_chunks
SELECT question_id, game_slug, status, coalesce(sources, []) AS sources
FROM checked_questions LEFT JOIN (
    SELECT question_id,
        list({'page': page, 'chunk_id': chunk_id, 'excerpt': text[:200]} ORDER BY rank) AS sources
    FROM retrieve_chunks JOIN chunk_pages USING (chunk_id, page)
    GROUP BY question_id
) USING (question_id)
