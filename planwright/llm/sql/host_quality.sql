-- Each document's measures and broken rules, and its host's shrunk failure rate.
WITH docs AS (
    SELECT doc_id, source, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(list_transform(
        range(1, len(words) - 3), lambda i: struct_pack(place := i, five := words[i:i + 4])
    ), max_depth := 2)
    FROM docs
),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1), range(5) steps(step)
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        source,
        len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(repeated, 0) AS n_repeat_words,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        concat_ws(
            ',',
            if(n_words < 10, 'too_short', NULL),
            if(100 * n_repeat_words > 20 * n_words, 'repetitive', NULL),
            if(100 * n_symbols > 10 * n_words, 'symbols', NULL),
            if(100 * n_dup_lines > 3 * n_words, 'dup_lines', NULL),
            if(word_chars NOT BETWEEN 2 * n_words AND 15 * n_words, 'word_length', NULL)
        ) AS failed_rules
    FROM docs
    LEFT JOIN repeats USING (doc_id)
),
hosts AS (
    SELECT source, count(*)::DOUBLE AS n, count_if(failed_rules <> '')::DOUBLE AS k
    FROM measured
    WHERE source IS NOT NULL
    GROUP BY source
),
fitted AS (
    SELECT
        mean,
        rate_squares - total * mean * mean - mean * (1 - mean) * others AS excess,
        mean * (1 - mean) * (total - size_squares / total - others) AS possible,
        greatest(2, least(total, if(least(excess, possible) > 0, possible / excess - 1, total))) AS weight
    FROM (
        SELECT sum(k) / sum(n) AS mean, sum(n) AS total, count(*) - 1 AS others,
            sum(n * n) AS size_squares, sum(k * k / n) AS rate_squares
        FROM hosts
    )
),
rates AS (SELECT source, (k + mean * weight) / (n + weight) AS rate FROM hosts, fitted)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    CASE WHEN base_failed OR rate > 0.5 THEN false WHEN rate <= 0.1 THEN true ELSE failed_rules = '' END
        AS kept,
    failed_rules,
    rate AS host_failure_rate,
    CASE WHEN rate > 0.5 THEN 'rejected' WHEN rate <= 0.1 THEN 'trusted' ELSE 'checked' END
        AS host_verdict
FROM measured
LEFT JOIN rates USING (source)
