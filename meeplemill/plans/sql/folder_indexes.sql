-- uses: folder_vectors
SELECT state, chunk_id, game_slug, source_file, page, content_hash, file_sha256,
    count(slot)::INTEGER AS nonzero_slots
FROM folder_chunks
JOIN (SELECT state, filename AS source_file, sha256(content) AS file_sha256 FROM folder_states)
    USING (state, source_file)
LEFT JOIN folder_vectors USING (state, chunk_id)
GROUP BY ALL
