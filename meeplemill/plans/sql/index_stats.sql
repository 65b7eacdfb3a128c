-- uses: chunk_pages
SELECT slug AS game_slug, count(DISTINCT page) AS pages, count(chunk_id) AS chunks,
    avg(token_count) AS mean_tokens
FROM resolved_registry LEFT JOIN chunk_pages ON slug = game_slug
GROUP BY slug
