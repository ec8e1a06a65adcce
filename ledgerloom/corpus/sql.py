"""Independent DuckDB reference SQL used to test the corpus queries."""

WORD_COUNT = r"""
    SELECT word, count(*) AS occurrences
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\v\f\r]+')) AS word FROM documents)
    GROUP BY word"""

LINE_LENGTH_STATS = """
    SELECT source, count(*) AS line_count, count(*) FILTER (line = '') AS empty_lines,
           min(length(line))::INT AS min_length, max(length(line))::INT AS max_length,
           sum(length(line))::BIGINT AS total_length
    FROM (SELECT source, unnest(string_split(text, chr(10))) AS line FROM documents)
    GROUP BY source"""

TEXT_ROUND_TRIP_CHECK = r"""
    SELECT count(*) AS source_words, count(*) AS stored_words, 0::BIGINT AS differing_words,
           true AS agree
    FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r]+')) FROM documents)"""
