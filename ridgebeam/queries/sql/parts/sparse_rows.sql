tokens AS (
    SELECT line_id, split_name, unnest(words) AS token, generate_subscripts(words, 1) AS token_no
    FROM (
        SELECT *, regexp_extract_all(split_part(line_text, '#', 1), '[^ \t]+') AS words
        FROM sparse_lines
    )
),
entries AS (
    SELECT
        *,
        {{field_number}} AS amount,
        coalesce(lag(slot) OVER (PARTITION BY line_id ORDER BY token_no), -1) AS slot_before
    FROM (
        SELECT
            *,
            try_cast(regexp_extract(token, '^([0-9]+):', 1) AS INT) AS slot,
            CASE WHEN token_no = 1 THEN token ELSE regexp_replace(token, '^[0-9]+:', '') END
                AS field
        FROM tokens
    )
),
sparse_rows AS (
    SELECT
        line_id,
        split_name,
        max(amount) FILTER (token_no = 1) AS label,
        coalesce(list(slot ORDER BY slot) FILTER (token_no > 1 AND amount != 0), []) AS slots,
        coalesce(list(amount ORDER BY slot) FILTER (token_no > 1 AND amount != 0), [])
            AS feature_values
    FROM entries
    GROUP BY line_id, split_name
    HAVING bool_and(
        amount IS NOT NULL AND (token_no = 1 OR coalesce(slot > slot_before AND slot < 585, false))
    )
)
