"""DuckDB reference SQL for the activity queries at their default run date."""

WEEKLY_MEETINGS = """
facts AS (
    SELECT *, report_dt + (7 - isodow(report_dt))::INT AS week
    FROM meetings
    WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND report_dt IS NOT NULL
),
weekly AS (
    SELECT user_id, object_id, week, sum(num_meetings)::BIGINT AS num_meetings
    FROM facts GROUP BY ALL
)"""


def _dense_series_sql(
    weekly_cte: str, first: str = "min(week)", last: str = "max(week)"
) -> str:
    return f"""
    SELECT s.user_id, s.object_id, s.calend_dt, w.week AS report_dt, w.num_meetings,
           (sum(w.num_meetings) OVER (
               PARTITION BY s.user_id, s.object_id ORDER BY s.calend_dt ROWS 3 PRECEDING
           ))::BIGINT AS sum_num_meetings
    FROM (
        SELECT user_id, object_id,
               unnest(generate_series(lo, hi, INTERVAL 7 DAY))::DATE AS calend_dt
        FROM (SELECT user_id, object_id, {first} AS lo, {last} AS hi FROM {weekly_cte} GROUP BY 1, 2)
    ) s
    LEFT JOIN {weekly_cte} w
        ON w.user_id = s.user_id AND w.object_id = s.object_id AND w.week = s.calend_dt"""


ROLLING_ACTIVITY_MART = f"""
WITH {WEEKLY_MEETINGS}
SELECT * EXCLUDE (report_dt) FROM ({_dense_series_sql("weekly")})
"""

ROLLING_ACTIVITY_WEEKLY_REFRESH = f"""
WITH {WEEKLY_MEETINGS},
finished AS (SELECT * FROM weekly WHERE week < DATE '2025-11-03'),
mart AS ({_dense_series_sql("finished")})
SELECT * EXCLUDE (report_dt),
       greatest(DATE '2025-10-20', 1 + min(report_dt) OVER (
           PARTITION BY user_id, object_id ORDER BY calend_dt DESC
       )) AS run_dt
FROM mart
"""

ROLLING_ACTIVITY_RESTATEMENT = f"""
WITH {WEEKLY_MEETINGS},
earlier AS (
    SELECT user_id, object_id, week, sum(num_meetings)::BIGINT AS num_meetings
    FROM facts WHERE loaded_dt < DATE '2025-11-03' GROUP BY ALL
)
SELECT n.* EXCLUDE (report_dt), o.sum_num_meetings AS old_sum_num_meetings,
       CASE WHEN o.calend_dt IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM ({_dense_series_sql("weekly")}) n
LEFT JOIN ({_dense_series_sql("earlier")}) o
    ON o.user_id = n.user_id AND o.object_id = n.object_id AND o.calend_dt = n.calend_dt
WHERE o.calend_dt IS NULL
   OR o.num_meetings IS DISTINCT FROM n.num_meetings
   OR o.sum_num_meetings IS DISTINCT FROM n.sum_num_meetings
"""

BOUNDED_CARRY_FORWARD = f"""
WITH {WEEKLY_MEETINGS},
dense AS ({_dense_series_sql("weekly", last="least(max(week) + 28, DATE '2025-11-03')")}),
anchors AS (
    SELECT user_id, object_id, week,
           rank() OVER (PARTITION BY user_id, object_id ORDER BY week) AS island
    FROM weekly
),
anchored AS (
    SELECT d.*, a.week, a.island, d.calend_dt - a.week AS age
    FROM dense d ASOF JOIN anchors a
        ON a.user_id = d.user_id AND a.object_id = d.object_id AND d.calend_dt >= a.week
),
levels AS (
    SELECT user_id, object_id, island, max(sum_num_meetings) AS level FROM anchored GROUP BY ALL
)
SELECT user_id, object_id, calend_dt, report_dt, num_meetings, sum_num_meetings AS rolling_sum,
       island, age // 7 + 1 AS island_pos,
       if(age <= 28, level, NULL) AS carried_value,
       if(age <= 28, week, NULL) AS carried_anchor_dt,
       if(age <= 28, calend_dt, NULL) AS new_report_dt
FROM anchored JOIN levels USING (user_id, object_id, island)
"""

FULL_CALENDAR_ACTIVITY = f"""
WITH {WEEKLY_MEETINGS}
SELECT * EXCLUDE (report_dt) FROM ({_dense_series_sql("weekly", "DATE '2021-09-05'", "DATE '2025-11-02'")})
"""

WEEKLY_CALENDAR = """
WITH days AS (
    SELECT unnest(generate_series(min(report_dt), DATE '2025-11-03', INTERVAL 1 DAY))::DATE AS day
    FROM meetings
)
SELECT day AS calend_dt, day - 6 AS week_start_dt, week(day)::INT AS week_num,
       isoyear(day)::INT AS week_year, (row_number() OVER (ORDER BY day))::INT AS week_ordinal
FROM days WHERE isodow(day) = 7
"""

CALENDAR_CARRY_FORWARD = f"""
SELECT c.user_id, c.object_id, w.*, c.* EXCLUDE (user_id, object_id, calend_dt)
FROM ({BOUNDED_CARRY_FORWARD}) c JOIN ({WEEKLY_CALENDAR}) w ON w.calend_dt = c.calend_dt
"""

REPORTING_PERIOD = f"""
WITH {WEEKLY_MEETINGS}
SELECT user_id, object_id, week AS report_dt,
       ((week - DATE '2025-10-05') // 7)::INT AS period_week, week - 6 AS week_start_dt,
       num_meetings
FROM weekly WHERE week BETWEEN DATE '2025-10-12' AND DATE '2025-11-02'
"""

PAIR_ACTIVITY_BOUNDS = f"""
WITH {WEEKLY_MEETINGS}
SELECT user_id, object_id, min(calend_dt) AS min_dt, max(calend_dt) AS max_dt,
       count(report_dt) AS observed_weeks, count(*) - count(report_dt) AS missing_weeks
FROM ({_dense_series_sql("weekly")}) GROUP BY ALL
"""

ROLLING_ACTIVITY_HORIZONS = f"""
WITH {WEEKLY_MEETINGS}
SELECT a.user_id, a.object_id, a.week AS report_dt, a.num_meetings,
       (sum(b.num_meetings) FILTER (a.week - b.week < 28))::BIGINT AS sum_4w,
       (sum(b.num_meetings) FILTER (a.week - b.week < 91))::BIGINT AS sum_13w,
       sum(b.num_meetings)::BIGINT AS sum_52w,
       count(*) FILTER (a.week - b.week < 28) AS weeks_4w,
       count(*) FILTER (a.week - b.week < 91) AS weeks_13w,
       count(*) AS weeks_52w
FROM weekly a JOIN weekly b
    ON b.user_id = a.user_id AND b.object_id = a.object_id AND a.week - b.week BETWEEN 0 AND 363
GROUP BY 1, 2, 3, 4
"""

PAIR_ACTIVITY_SPELLS = f"""
WITH {WEEKLY_MEETINGS},
starts AS (
    SELECT a.user_id, a.object_id, a.week AS start_dt
    FROM weekly a ANTI JOIN weekly b
        ON b.user_id = a.user_id AND b.object_id = a.object_id AND a.week - b.week BETWEEN 1 AND 35
),
spells AS (
    SELECT w.user_id, w.object_id, s.start_dt, max(w.week) AS end_dt,
           count(*) AS observed_weeks, sum(w.num_meetings)::BIGINT AS num_meetings
    FROM weekly w ASOF JOIN starts s
        ON s.user_id = w.user_id AND s.object_id = w.object_id AND w.week >= s.start_dt
    GROUP BY ALL
)
SELECT user_id, object_id, (row_number() OVER pair)::INT AS spell_no, start_dt, end_dt,
       observed_weeks, num_meetings, ((start_dt - lag(end_dt) OVER pair) // 7 - 1)::INT AS gap_weeks
FROM spells WINDOW pair AS (PARTITION BY user_id, object_id ORDER BY start_dt)
"""

WEEKLY_PAIR_LIFECYCLE = f"""
WITH {WEEKLY_MEETINGS},
states AS (
    SELECT calend_dt, report_dt IS NOT NULL AS seen,
           calend_dt - max(report_dt) OVER (
               PARTITION BY user_id, object_id ORDER BY calend_dt
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS age
    FROM ({_dense_series_sql("weekly", last="(SELECT max(week) FROM weekly)")})
)
SELECT calend_dt AS report_dt,
       count(*) FILTER (seen AND age IS NULL) AS new_pairs,
       count(*) FILTER (seen AND age <= 35) AS continuing_pairs,
       count(*) FILTER (seen AND age > 35) AS returning_pairs,
       count(*) FILTER (NOT seen AND age <= 28) AS carried_pairs,
       count(*) FILTER (NOT seen AND age = 35) AS expired_pairs
FROM states GROUP BY calend_dt
"""

_CALL_HISTORY = """
reports AS (
    SELECT user_id, object_id, report_dt, max(max_call_dttm) AS max_call_dttm
    FROM weekly_calls GROUP BY ALL
),
known AS (
    SELECT a.*, b.report_dt AS earlier_dt, b.max_call_dttm AS earlier_call
    FROM reports a JOIN reports b
        ON b.user_id = a.user_id AND b.object_id = a.object_id AND b.report_dt <= a.report_dt
)"""

DAYS_SINCE_LAST_CALL = f"""
WITH {_CALL_HISTORY}
SELECT user_id, object_id, report_dt, max_call_dttm, max(earlier_call) AS last_max_call_dttm,
       (report_dt - max(earlier_call)::DATE)::INT AS days_after_last_call
FROM known GROUP BY 1, 2, 3, 4
"""

LAST_CALL_FORWARD_FILL = f"""
WITH {_CALL_HISTORY}
SELECT user_id, object_id, report_dt, max_call_dttm,
       arg_max(earlier_call, earlier_dt) FILTER (earlier_call IS NOT NULL) AS filled_call_dttm,
       max(earlier_dt) FILTER (earlier_call IS NOT NULL) AS source_report_dt
FROM known GROUP BY 1, 2, 3, 4
"""

MEETINGS_AND_CALLS_SNAPSHOT = f"""
WITH {WEEKLY_MEETINGS},
met AS (
    SELECT user_id, object_id,
           (sum(num_meetings) FILTER (week >= DATE '2025-10-12'))::BIGINT AS meetings_4w,
           max(week) AS last_meeting_week
    FROM weekly WHERE week <= DATE '2025-11-02' GROUP BY ALL
),
spoke AS (
    SELECT user_id, object_id, max(max_call_dttm) AS last_call_dttm
    FROM weekly_calls
    WHERE user_id IS NOT NULL AND object_id IS NOT NULL AND report_dt <= DATE '2025-11-02'
    GROUP BY ALL
)
SELECT *, (DATE '2025-11-02' - last_call_dttm::DATE)::INT AS days_after_last_call
FROM met FULL JOIN spoke USING (user_id, object_id)
"""

MART_LOAD_HISTORY = f"""
WITH {WEEKLY_MEETINGS},
loads AS (SELECT loaded_dt, count(*) AS loaded_rows FROM meetings GROUP BY 1),
usable AS (
    SELECT loaded_dt, count(*) AS accepted, count(*) FILTER (loaded_dt - week > 28) AS late
    FROM facts GROUP BY 1
),
spans AS (
    SELECT l.loaded_dt, (max(week) - min(week)) // 7 + 1 AS weeks, count(DISTINCT week) AS filled
    FROM loads l JOIN facts f ON f.loaded_dt <= l.loaded_dt
    GROUP BY l.loaded_dt, user_id, object_id
),
marts AS (
    SELECT loaded_dt, count(weeks) AS mart_pairs, coalesce(sum(weeks), 0)::BIGINT AS mart_rows,
           coalesce(sum(weeks - filled), 0)::BIGINT AS gap_rows
    FROM loads LEFT JOIN spans USING (loaded_dt) GROUP BY 1
)
SELECT loaded_dt, loaded_rows, loaded_rows - coalesce(accepted, 0) AS rejected_rows,
       coalesce(late, 0) AS late_rows, mart_pairs, mart_rows, gap_rows,
       mart_rows - lag(mart_rows, 1, 0) OVER (ORDER BY loaded_dt) AS added_rows
FROM loads JOIN marts USING (loaded_dt) LEFT JOIN usable USING (loaded_dt)
"""
