-- The rulebook folder before and after the logged changes.
WITH latest AS (
    SELECT * FROM rulebook_changes
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY modified_at DESC, change_id DESC) = 1
)
SELECT 'earlier' AS state, filename, content FROM rulebook_files
UNION ALL SELECT 'later', filename, content FROM rulebook_files ANTI JOIN latest USING (filename)
UNION ALL SELECT 'later', filename, content FROM latest WHERE content IS NOT NULL
