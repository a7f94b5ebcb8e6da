WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), chats AS (
    SELECT conv_id,
           count(*) AS n_turns,
           string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS spoken,
           coalesce(string_agg(text, '' ORDER BY turn, text) FILTER (role = 'assistant'), '') AS trained
    FROM turns
    GROUP BY conv_id
)
SELECT conv_id,
       n_turns,
       sha256(spoken) AS turns_sha256,
       length(trained) AS loss_chars,
       sha256(trained) AS loss_sha256,
       -- A turn's markers have 18 more characters than the two line breaks, and each escape adds one.
       length(spoken) + 18 * n_turns + len(regexp_extract_all(spoken, '\\|<turn>|<text>|</turn>'))
           AS formatted_chars
FROM chats
