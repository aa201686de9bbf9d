-- Every pair of places in a document at which the same three words start, extended to its full match.
WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS text FROM documents
), worded AS MATERIALIZED (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
), numbered AS (
    SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), phrases AS MATERIALIZED (
    SELECT doc, place, word || ' ' || lead(word, 1) OVER own || ' ' || lead(word, 2) OVER own AS phrase
    FROM numbered
    WINDOW own AS (PARTITION BY doc ORDER BY place)
), pairs AS (
    SELECT doc, one.place, other.place - one.place AS shift
    FROM phrases one JOIN phrases other USING (doc, phrase)
    WHERE one.place <> other.place
), matches AS MATERIALIZED (
    SELECT doc, min(place) AS start, count(*) + 2 AS length
    FROM (SELECT *, place - row_number() OVER (PARTITION BY doc, shift ORDER BY place) AS run FROM pairs)
    GROUP BY doc, shift, run
), covered AS (
    SELECT doc, count(DISTINCT place) AS in_phrases, count(DISTINCT place) FILTER (length >= 8) AS in_passages,
        max(length) AS longest
    FROM (SELECT doc, length, unnest(range(start, start + length)) AS place
          FROM (SELECT doc, start, max(length) AS length FROM matches GROUP BY ALL))
    GROUP BY doc
), passages AS (
    SELECT doc, count(DISTINCT words[start:start + length - 1]) AS n
    FROM (SELECT DISTINCT * FROM matches WHERE length >= 8) JOIN worded USING (doc)
    GROUP BY doc
)
SELECT doc_id,
    len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(in_phrases, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed AND 100 * coalesce(in_passages, 0) <= 30 * n_words AND coalesce(longest, 0) <= 200 AS kept,
    coalesce(passages.n, 0) AS n_passages,
    coalesce(in_passages, 0) / greatest(n_words, 1) AS covered_fraction,
    coalesce(longest, 0) AS longest_repeat
FROM worded LEFT JOIN covered USING (doc) LEFT JOIN passages USING (doc)
