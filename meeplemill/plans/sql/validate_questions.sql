-- uses: checked_questions
SELECT question_id, top_k_chunks, status FROM checked_questions
