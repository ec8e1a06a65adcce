"""Independent DuckDB reference queries for testing the graph jobs."""

_LINKS = r"""
    links AS (
        SELECT DISTINCT tokens[1] AS source_url, tokens[2] AS target_url
        FROM (SELECT regexp_extract_all(line, '[^ \t]+') AS tokens FROM page_links)
        WHERE len(tokens) >= 2)"""

_RANK_STEPS = ",".join(
    f"""
    ranks_{step + 1} AS (
        SELECT target_url AS url, 0.15 + 0.85 * sum(rank / degree) AS rank
        FROM outgoing JOIN ranks_{step} ON url = source_url GROUP BY target_url)"""
    for step in range(10)
)

PAGE_RANK = f"""
    WITH {_LINKS},
    outgoing AS (SELECT *, count(*) OVER (PARTITION BY source_url) AS degree FROM links),
    ranks_0 AS (SELECT DISTINCT source_url AS url, 1::DOUBLE AS rank FROM links),
    {_RANK_STEPS}
    SELECT * FROM ranks_10"""

TRANSITIVE_CLOSURE = f"""
    WITH RECURSIVE {_LINKS},
    paths AS (
        SELECT * FROM links
        UNION
        SELECT paths.source_url, links.target_url
        FROM paths JOIN links ON links.source_url = paths.target_url)
    SELECT * FROM paths"""
