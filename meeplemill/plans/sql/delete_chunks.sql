-- uses: chunk_pages, manifest_diff
SELECT chunk_id, game_slug, source_file, content_hash
FROM chunk_pages JOIN manifest_diff ON filename = source_file
WHERE status = 'unchanged'
