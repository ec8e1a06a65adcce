"""DuckDB SQL reference queries that independently define expected results for the person tests."""


def _json_integer(path: str) -> str:
    return f"""CASE WHEN json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(doc ->> '$.{path}' AS BIGINT) END"""


def _json_string(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


WELL_FORMED_PERSONS = f"""
    SELECT line_no, {_json_integer("id")} AS id, {_json_string("name")} AS name, {_json_integer("age")} AS age,
           {_json_integer("salary")} AS salary, {_json_string("favorite_color")} AS favorite_color,
           {_json_string("address.city")} AS city, {_json_string("address.state")} AS state
    FROM (SELECT line_no, CASE WHEN json_valid(line) THEN line END AS doc FROM person_lines)
    WHERE id IS NOT NULL"""

PERSON_JSON_TO_PARQUET = WELL_FORMED_PERSONS

PERSON_PARTITIONED_WRITE = f"""
    SELECT line_no, name, age, nullif(favorite_color, '') AS favorite_color
    FROM ({WELL_FORMED_PERSONS})"""

PERSON_BUCKETED_TABLES = f"""
    SELECT unnest(['sorted', 'partitioned']) AS layout, *
    FROM (SELECT name, count(*) AS persons, min(age) AS min_age, max(age) AS max_age
          FROM ({WELL_FORMED_PERSONS}) GROUP BY name)"""

PERSON_TOPIC_ROUND_TRIP = f"""
    SELECT ((id % 6 + 6) % 6)::INT AS partition_no, id::VARCHAR AS record_key, id, name, age
    FROM ({WELL_FORMED_PERSONS})"""

SHARED_VIEW_AGE_COUNTS = f"""
    SELECT age, count(*) AS persons FROM ({WELL_FORMED_PERSONS}) GROUP BY age"""

SALARY_AVERAGE_CUSTOM = f"""
    SELECT state, count(salary) AS salaries, avg(salary) AS average_typed,
           avg(salary) AS average_sql
    FROM ({WELL_FORMED_PERSONS}) GROUP BY state"""

TEENAGER_LABELS = f"""
    SELECT line_no, 'Name: ' || coalesce(name, 'null') AS label, age + 1 AS next_age,
           map(['name', 'age'], [name, age::VARCHAR]) AS fields
    FROM ({WELL_FORMED_PERSONS}) WHERE age BETWEEN 13 AND 19"""
