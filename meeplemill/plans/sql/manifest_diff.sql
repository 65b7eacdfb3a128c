-- uses: folder_states, resolved_registry
SELECT filename,
    CASE WHEN old_sha256 IS NULL THEN 'new' WHEN new_sha256 IS NULL THEN 'removed'
        WHEN old_sha256 = new_sha256 THEN 'unchanged' ELSE 'changed' END AS status,
    old_sha256, new_sha256
FROM (
    SELECT filename, max(sha256(content)) FILTER (state = 'earlier') AS old_sha256,
        max(sha256(content)) FILTER (state = 'later') AS new_sha256
    FROM folder_states SEMI JOIN resolved_registry USING (filename)
    GROUP BY filename
)
