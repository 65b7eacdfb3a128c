-- uses: folder_chunks, manifest_diff
SELECT run,
    (SELECT count(*) FROM manifest_diff WHERE list_contains(embedded, status)) AS files_updated,
    (SELECT count(*) FROM manifest_diff WHERE run = 3 AND status = 'removed') AS files_removed,
    (SELECT count(*) FROM folder_chunks JOIN manifest_diff ON filename = source_file
        WHERE state = folder AND list_contains(embedded, status)) AS chunks_embedded,
    (SELECT count(*) FROM folder_chunks WHERE state = folder) AS chunks_stored
FROM (VALUES
    (1, 'earlier', ['removed', 'changed', 'unchanged']),
    (2, 'earlier', []),
    (3, 'later', ['new', 'changed']),
    (4, 'later', ['new', 'changed', 'unchanged'])
) runs(run, folder, embedded)
