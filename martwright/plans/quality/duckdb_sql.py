"""DuckDB SQL equivalents of the exact (non-approximate) data quality queries."""

from martwright.plans.reviews.duckdb_sql import DATED_REVIEWS, parse_timestamp_sql

MEETINGS_VALIDATION = """
SELECT *,
       CASE WHEN user_id IS NULL OR object_id IS NULL OR report_dt IS NULL THEN 'null_key'
            WHEN isodow(report_dt) <> 7 THEN 'not_sunday'
            WHEN count(*) OVER (PARTITION BY user_id, object_id, yearweek(report_dt)) > 1
                THEN 'repeated_week'
            WHEN num_meetings IS NULL THEN 'null_count'
            WHEN num_meetings < 0 THEN 'negative_count' END AS reason
FROM meetings QUALIFY reason IS NOT NULL
"""

REVIEW_SOURCE_AUDIT = f"""
WITH {DATED_REVIEWS}
SELECT date_trunc('month', review_dttm)::DATE AS review_month, count(*) AS reviews,
       count(*) - count(object_id) AS no_course,
       count(object_id) FILTER (object_id NOT IN (SELECT object_id FROM course_catalog))
           AS unknown_course,
       count(*) - count(comment) AS no_comment,
       count(*) FILTER (length(comment) < 7) AS too_short,
       count(*) FILTER (
           event_start_date IS NOT NULL AND ({parse_timestamp_sql("event_start_date")}) IS NULL
           OR event_finish_date IS NOT NULL AND ({parse_timestamp_sql("event_finish_date")}) IS NULL
       ) AS bad_event_time,
       count(*) FILTER (
           response_id > first_id AND object_id IS NOT NULL AND person_id IS NOT NULL
           AND response_date IS NOT NULL AND comment IS NOT NULL
       ) AS resent
FROM (
    SELECT *,
           min(response_id) OVER (PARTITION BY object_id, person_id, response_date, comment)
           AS first_id
    FROM dated
) d
GROUP BY 1
"""


def _key_audit_sql(table: str) -> str:
    keys_sql = f"""SELECT user_id, object_id, report_dt::DATE FROM {table}
               WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND report_dt IS NOT NULL"""
    base_keys_sql = "SELECT user_id, object_id, report_dt::DATE FROM features_p12"
    return f"""
    SELECT '{table}' AS table_name,
           (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table}) - (SELECT count(*) FROM ({keys_sql})) AS null_key_rows,
           (SELECT count(*) FROM (SELECT DISTINCT * FROM ({keys_sql}))) AS distinct_keys,
           (SELECT count(*) FROM (SELECT *, count(*) AS n FROM ({keys_sql}) GROUP BY ALL) WHERE n > 1)
               AS repeated_keys,
           (SELECT count(*) FROM ({base_keys_sql} EXCEPT {keys_sql})) AS missing_keys,
           (SELECT count(*) FROM ({keys_sql} EXCEPT {base_keys_sql})) AS extra_keys"""


WEEKLY_KEY_AUDIT = " UNION ALL ".join(
    map(
        _key_audit_sql,
        (
            "features_p12",
            "features_p3",
            "features_p4",
            "features_p5",
            "meetings",
            "weekly_calls",
        ),
    )
)
