"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

import string

_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

EXACT_DUPLICATE_GROUPS = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAR_DUPLICATE_COMPONENTS = rf"""
    WITH RECURSIVE
    split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+') AS words
              FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest([array_to_string(words[i : i + 4], ' ')
                                        FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS (SELECT doc_id, count(shingle) AS n
              FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
               FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT one, other
        FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.n + b.n - shared)),
    reach AS (SELECT doc_id, doc_id AS reached FROM documents
              UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, n AS n_shingles, min(reached) AS component_id
    FROM reach JOIN sizes USING (doc_id) GROUP BY ALL"""

BENCHMARK_CONTAMINATION = f"""
    WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
    items AS (SELECT item_id, {_NORMALIZED_WORDS} AS words, least(len(words), 10) AS width
              FROM benchmark WHERE width > 0),
    wanted AS (SELECT item_id, unnest([array_to_string(words[i : i + width - 1], ' ')
                                       FOR i IN range(1, len(words) - width + 2)]) AS passage
               FROM items),
    present AS (SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS place,
                       unnest([array_to_string(words[i : i + width - 1], ' ')
                               FOR i IN range(1, len(words) - width + 2)]) AS passage
                FROM texts, (SELECT DISTINCT width FROM items)),
    hits AS (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
             FROM present JOIN wanted USING (passage))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           count(word) > 0 AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

LICENCE_FAMILY_MENTIONS = f"""
    WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
    families(phrase, label) AS (
        VALUES (['gnu', 'general', 'public', 'license'], 'gpl'), (['apache', 'license'], 'apache'),
               (['cc', 'by'], 'cc-by'), (['mit', 'license'], 'mit')),
    places AS (SELECT doc_id, label, unnest([i FOR i IN range(len(words))
                                             IF words[i + 1 : i + len(phrase)] = phrase]) AS place
               FROM texts, families)
    SELECT doc_id, n_words, count(place) AS n_base, min(place) AS first_word,
           max(place) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN places USING (doc_id)
    GROUP BY doc_id, n_words"""
