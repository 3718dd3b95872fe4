-- What quality_verdicts returns, for DuckDB.
WITH split AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place, string_agg(word, ' ') OVER five AS phrase
    FROM placed
    WINDOW five AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5
), twins AS (
    SELECT row_no, place FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), repeats AS (
    SELECT row_no, count(DISTINCT covered) AS n
    FROM (SELECT row_no, unnest(range(place, place + 5)) AS covered FROM twins)
    GROUP BY row_no
), counts AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        len([word FOR word IN words IF word IN ($stop_words)]) AS n_stop_words,
        len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) AS n_letterless,
        len(regexp_extract_all(body, '\p{Lu}{2,}')) AS n_capital_runs,
        len(lines) AS n_lines,
        len([line FOR line IN lines
            IF regexp_matches(line, '^[[:space:]]*[-*•‣◦][[:space:]]')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…) *\z')]) AS n_cut_off
    FROM split
    LEFT JOIN repeats USING (row_no)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    concat_ws(
        ',',
        if(n_words < 10, 'too_short', NULL),
        if(100 * n_repeat_words > 20 * n_words, 'repeated_phrases', NULL),
        if(word_chars NOT BETWEEN 2 * n_words AND 14 * n_words, 'word_length', NULL),
        if(4 * n_symbols > n_words, 'symbols', NULL),
        if(n_words >= 50 AND 50 * n_stop_words < n_words, 'few_stop_words', NULL),
        if(2 * n_letterless > n_words, 'few_letters', NULL),
        if(2 * n_capital_runs > n_words, 'shouting', NULL),
        if(n_lines >= 4 AND 2 * n_dup_lines > n_lines, 'repeated_lines', NULL),
        if(n_lines >= 4 AND 10 * n_bullets > 9 * n_lines, 'bullet_lines', NULL),
        if(n_lines >= 4 AND 10 * n_cut_off > 3 * n_lines, 'cut_off_lines', NULL)
    ) AS failed_rules,
    failed_rules = '' AS kept
FROM counts
