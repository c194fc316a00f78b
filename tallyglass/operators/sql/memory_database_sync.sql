-- The memory store, which the relational copy must equal.
SELECT id, session_id, user_id, message, embedding, ts FROM memories
