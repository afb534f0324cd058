-- Per document, its base measures, and whether it passes them and all standard rules.
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS three
    FROM parts
), repeats AS (
    SELECT doc_id, count(DISTINCT word) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(start, start + 3)) AS word
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
    )
    GROUP BY doc_id
), measured AS (
    SELECT parts.*, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n_repeat_words, 0) AS n_repeat_words
    FROM parts LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND word_chars BETWEEN 3 * n_words AND 12 * n_words
        AND 10 * n_symbols <= n_words
        AND 10 * (n_dup_lines - 1) <= 3 * len(lines)
        AND 5 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) <= n_words
        AND 2 * len(regexp_extract_all(body, '\p{Lu}{2,}')) <= n_words
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '^[ \t]*[-*•]')]) <= 9 * len(lines)
        AND 10 * len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) <= 3 * len(lines)
        AND NOT regexp_matches(body, '(?i)lorem ipsum') AS kept
FROM measured
