-- Per document, the log10 probability of its words and its end under add-one frequencies of the training documents.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), ' end')) AS token
    FROM (
        -- The CRC-32 of the id's digits, bit by bit, with the standard's reversed polynomial.
        SELECT *, xor(4294967295, list_reduce(
            flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
                FOR digit IN split(doc_id::VARCHAR, '')]),
            lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384), 4294967295)) % 7 = 2 AS held_out
        FROM documents
    )
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
