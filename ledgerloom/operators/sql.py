"""Independent DuckDB reference SQL used to test the relational queries."""

TWO_LOOKUP_ENRICHMENT = """
    SELECT p_brand AS brand, s_nationkey AS nation_key, count(*) AS line_count,
           coalesce(sum(l_quantity), 0) AS total_quantity
    FROM lineitem
    LEFT JOIN part ON p_partkey = l_partkey
    LEFT JOIN supplier ON s_suppkey = l_suppkey
    GROUP BY ALL"""
