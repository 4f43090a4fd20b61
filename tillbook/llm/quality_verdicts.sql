WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word, 1) OVER along || ' ' || lead(word, 2) OVER along AS phrase
    FROM numbered WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), twins AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered FROM twins, range(3) AS steps(step) GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered, 0) AS n_repeat_words,
        n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, source
    FROM texts LEFT JOIN repeats USING (doc_id)
), hosts AS (
    SELECT source, count(*) AS size, avg(base_failed::INTEGER) AS rate
    FROM judged WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT avg(rate) AS mean,
        (var_samp(rate) / nullif(mean * (1 - mean), 0) - avg(1 / size)) / nullif(1 - avg(1 / size), 0) AS correlation,
        if(correlation IS NULL, 2, greatest(1 / greatest(correlation, 1 / 1001) - 1, 2)) AS strength
    FROM hosts
), verdicts AS (
    SELECT source, (rate * size + mean * strength) / (size + strength) AS shrunk,
        shrunk > 0.5 AND shrunk - 2 * sqrt(shrunk * (1 - shrunk) / (size + strength + 1)) > mean AS blocked
    FROM hosts, prior
)
SELECT judged.* EXCLUDE (source), NOT base_failed AND blocked IS NOT TRUE AS kept, source,
    shrunk AS host_failure_rate, blocked IS TRUE AS host_blocked
FROM judged LEFT JOIN verdicts USING (source)
