-- uses: ask_rulebooks
SELECT question_id, status, list_transform(sources, lambda s: s.chunk_id) AS chunk_ids,
    list_transform(sources, lambda s: s.page) AS pages
FROM ask_rulebooks
