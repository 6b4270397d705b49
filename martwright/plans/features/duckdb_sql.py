"""DuckDB SQL equivalents of the feature queries at the default run date."""

_JOIN_USING_KEY = "USING (user_id, object_id, report_dt)"

_VECTORS = """
    list_value(*COLUMNS('^[a-z]+_cnt$')) AS cnt_values,
    list_value(*COLUMNS('_cnt_lm$')) AS cnt_lm_values,
    list_value(*COLUMNS('_share$')) AS share_values,
    list_value(*COLUMNS('_in_cnt$')) AS in_cnt_values,
    list_value(*COLUMNS('_days$')) AS days_values,
    list_value(*COLUMNS('_minutes$')) AS minutes_values,
    list_value(*COLUMNS('_flag$')) AS flag_values"""

ALL_GROUPS_JOIN = f"""features_p12
LEFT JOIN features_p3 {_JOIN_USING_KEY}
LEFT JOIN features_p4 {_JOIN_USING_KEY}
LEFT JOIN features_p5 {_JOIN_USING_KEY}"""

WIDE_FEATURE_MART = (
    f"SELECT user_id, object_id, report_dt, week_num, {_VECTORS} FROM {ALL_GROUPS_JOIN}"
)

# Excludes the load timestamp, which differs between runs.
WIDE_FEATURE_MART_STAGED = f"""
SELECT user_id, object_id, week_num, {_VECTORS}, report_dt::DATE AS report_dt
FROM (SELECT * FROM features_p12 LEFT JOIN features_p3 {_JOIN_USING_KEY})
LEFT JOIN (SELECT * FROM features_p4 LEFT JOIN features_p5 {_JOIN_USING_KEY}) {_JOIN_USING_KEY}
"""

WIDE_MART_PERIOD_RELOAD = f"""
SELECT user_id, object_id, report_dt::DATE AS report_dt, meet_cnt, like_cnt, dept_cnt, task_cnt,
       if(report_dt < DATE '2025-10-12', TIMESTAMP '2025-10-27', TIMESTAMP '2025-11-03')
           AS t_changed_dttm
FROM {ALL_GROUPS_JOIN}
WHERE report_dt <= DATE '2025-11-02'
"""

EXTENDED_HISTORY = """
WITH weeks AS (
    SELECT user_id, object_id,
           unnest(generate_series(min(report_dt), max(report_dt) + INTERVAL 28 DAY, INTERVAL 7 DAY))
               AS week
    FROM features_p12 GROUP BY 1, 2
)
SELECT w.user_id, w.object_id, w.week::DATE AS calend_dt, f.report_dt::DATE AS report_dt,
       f.meet_cnt_lm
FROM weeks w LEFT JOIN features_p12 f
    ON f.user_id = w.user_id AND f.object_id = w.object_id AND f.report_dt = w.week
WHERE w.week <= DATE '2025-11-03'
"""

CARRIED_ATTRIBUTES = f"""
WITH weeks AS (
    SELECT user_id, object_id, calend_dt,
           max(report_dt) OVER (
               PARTITION BY user_id, object_id ORDER BY calend_dt ROWS 4 PRECEDING
           ) AS source_dt
    FROM ({EXTENDED_HISTORY})
)
SELECT w.*, meet_cnt_lm, call_cnt_lm, chat_cnt_lm, mail_cnt_lm
FROM weeks w LEFT JOIN features_p12 f
    ON f.user_id = w.user_id AND f.object_id = w.object_id AND f.report_dt = w.source_dt
"""

FEATURE_CARRY_FORWARD = f"""
SELECT w.user_id, w.object_id, w.calend_dt, w.source_dt AS carried_anchor_dt,
       f.* EXCLUDE (user_id, object_id, report_dt, week_num)
FROM ({CARRIED_ATTRIBUTES}) w LEFT JOIN features_p12 f
    ON f.user_id = w.user_id AND f.object_id = w.object_id AND f.report_dt = w.source_dt
"""

STAGED_JOIN_LOSSES = f"""
WITH lost AS (
    SELECT user_id, object_id, report_dt,
           list_count(list_value(*COLUMNS('^(task|doc|ticket|approval)_'))) AS present
    FROM features_p5 ANTI JOIN features_p4 {_JOIN_USING_KEY}
)
SELECT report_dt::DATE AS report_dt, count(*) AS base_rows, count(present) AS lost_keys,
       coalesce(sum(present), 0)::BIGINT AS lost_values, lost_values = 0 AS builds_agree
FROM features_p12 LEFT JOIN lost {_JOIN_USING_KEY}
GROUP BY 1
"""

FEATURE_YEAR_EXTRACT = """
SELECT * EXCLUDE (report_dt), report_dt::DATE AS report_dt
FROM features_p12 WHERE year(report_dt) = 2024
"""

BUCKETED_FEATURE_JOIN = WIDE_FEATURE_MART
