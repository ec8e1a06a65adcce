"""DuckDB reference queries for testing the machine learning jobs that can be expressed in SQL."""

VECTOR_MEANS_BY_LABEL = """
    SELECT label, dimension, count(*) AS vectors, sum(element) AS total, avg(element) AS mean,
           sum(sum(element)) OVER (PARTITION BY dimension) AS grand_total
    FROM (SELECT label, unnest(embedding)::DOUBLE AS element,
                 generate_subscripts(embedding, 1)::INT AS dimension
          FROM embeddings)
    WHERE isfinite(element) GROUP BY label, dimension"""

WELL_FORMED_POINTS = r"""
    SELECT line_no, numbers[1]::INT AS label, numbers[2:] AS coordinates
    FROM (SELECT line_no, list_transform(regexp_extract_all(line, '[^ ]+'), lambda token:
                 TRY_CAST(regexp_extract(token, '^[-+.0-9eE]+$') AS DOUBLE)) AS numbers
          FROM point_lines)
    WHERE len(numbers) = 11 AND len(list_filter(numbers, lambda n: isfinite(n))) = 11
      AND numbers[1] IN (1, -1)"""

_GRADIENT_STEPS = ",".join(f"""
    weights_{step + 1} AS (
        SELECT dimension,
               weight - coalesce(sum(x * (1 / (1 + exp(-label * margin)) - 1) * label), 0) AS weight
        FROM (SELECT *, sum(x * weight) OVER (PARTITION BY line_no) AS margin
              FROM weights_{step} LEFT JOIN cells USING (dimension))
        GROUP BY dimension, weight)""" for step in range(5))

LOGISTIC_WEIGHTS = f"""
    WITH cells AS (
        SELECT line_no, label, unnest(coordinates) AS x,
               generate_subscripts(coordinates, 1) AS dimension
        FROM ({WELL_FORMED_POINTS})),
    weights_0 AS (SELECT unnest(range(1, 11))::INT AS dimension, 0::DOUBLE AS weight),
    {_GRADIENT_STEPS}
    SELECT * FROM weights_5"""
