-- uses: chunk_pages
SELECT chunk_id, coalesce(batch.source_file, stored.source_file) AS source_file,
    coalesce(batch.content_hash, stored.content_hash) AS content_hash,
    CASE WHEN stored.content_hash IS NULL THEN 'inserted' WHEN batch.content_hash IS NULL THEN 'untouched'
        WHEN stored.content_hash = batch.content_hash THEN 'same' ELSE 'updated' END AS action
FROM chunk_pages AS stored FULL JOIN (
    SELECT * FROM folder_chunks
    WHERE state = 'later' AND source_file IN (SELECT filename FROM rulebook_changes)
) AS batch USING (chunk_id)
