-- The columns of license_findings that follow from the license names alone.
WITH phrases (label, phrase) AS (
    VALUES ('gpl', ['gnu', 'general', 'public', 'license']),
           ('apache', ['apache', 'license']),
           ('cc-by', ['cc', 'by']),
           ('mit', ['mit', 'license'])
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT number, place,
           list(word) OVER (PARTITION BY number ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM split)
), mentions AS (
    SELECT number, place, label FROM places JOIN phrases ON ahead[:len(phrase)] = phrase
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
       min(place) AS first_word, max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN mentions USING (number)
GROUP BY number, doc_id, n_words
