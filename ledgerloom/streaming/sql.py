"""Independent DuckDB reference queries that give the expected results of the text stream jobs."""

WORD_OCCURRENCES = """
    SELECT * FROM (SELECT *, unnest(string_split(line, ' ')) AS word FROM text_messages)
    WHERE word <> ''"""


def build_window_sql(source_sql: str, time: str, length: int, slide: int) -> str:
    """Build SQL that explodes each row of ``source_sql`` into one row per window containing it."""
    return f"""
        SELECT *, window_start + INTERVAL {length} SECOND AS window_end
        FROM (SELECT *, make_timestamp((epoch_us({time}) // {slide * 1_000_000}
                  - unnest(range({length // slide + 1}))) * {slide * 1_000_000}) AS window_start
              FROM ({source_sql}))
        WHERE {time} < window_end"""


def build_session_sql(source_sql: str, key: str, time: str, measures: str) -> str:
    """Build SQL that sessionizes ``source_sql``, splitting on gaps longer than ten seconds."""
    return f"""
        SELECT {key}, min({time}) AS session_start, max({time}) AS session_end,
               (epoch_us(max({time})) - epoch_us(min({time}))) // 1000 AS duration_ms, {measures}
        FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {key} ORDER BY {time}) AS number
              FROM (SELECT *, {time} > lag({time}) OVER (PARTITION BY {key} ORDER BY {time})
                                       + INTERVAL 10 SECOND AS opens
                    FROM ({source_sql})))
        GROUP BY {key}, number"""


def _window_counts_sql(length: int, slide: int, condition: str = "true") -> str:
    words_sql = f"SELECT word, sent_at FROM ({WORD_OCCURRENCES}) WHERE {condition}"
    return f"""
        SELECT window_start, window_end, word, count(*) AS occurrences
        FROM ({build_window_sql(words_sql, "sent_at", length, slide)}) GROUP BY ALL"""


STREAM_RUNNING_WORD_COUNT = f"""
    SELECT word, count(*) AS occurrences FROM ({WORD_OCCURRENCES}) GROUP BY word"""

STREAM_TOPIC_WORD_COUNT = f"""
    WITH words AS ({WORD_OCCURRENCES})
    SELECT subscription, word, count(*) AS occurrences
    FROM (SELECT 'assign' AS subscription, word FROM words
          WHERE topic = 'chat.east' AND partition_no = 0 OR topic = 'alerts' AND partition_no = 1
          UNION ALL
          SELECT 'subscribe', word FROM words WHERE topic IN ('alerts', 'chat_old', 'meters')
          UNION ALL
          SELECT 'pattern', word FROM words WHERE starts_with(topic, 'chat.'))
    GROUP BY ALL"""

STREAM_BATCH_SQL = (
    f"SELECT topic, word, count(*) AS total FROM ({WORD_OCCURRENCES}) GROUP BY ALL"
)

STREAM_INTERVAL_WORD_COUNT = _window_counts_sql(1, 1)

STREAM_SLIDING_WORD_COUNT = _window_counts_sql(10, 5)

STREAM_LONG_WINDOW_WORD_COUNT = _window_counts_sql(600, 2, "topic = 'meters'")

STREAM_WORD_SESSIONS = build_session_sql(
    f"SELECT word AS session_id, sent_at FROM ({WORD_OCCURRENCES})",
    "session_id",
    "sent_at",
    "count(*) AS num_events",
)

OFFSET_LEDGER_STREAM = """
    SELECT topic, partition_no, min(record_offset) AS from_offset,
           max(record_offset) + 1 AS until_offset, count(*) AS deliveries
    FROM text_messages GROUP BY ALL"""
