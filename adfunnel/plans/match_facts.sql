-- Report facts of the match topic, written independently in DuckDB SQL over the
-- raw tables match_topic and install_registry (used to check the Spark jobs).
WITH msg AS (
    SELECT kafka_partition, kafka_offset, value
    FROM match_topic
    WHERE json_valid(value) AND json_type(value) = 'OBJECT'
), raw AS (
    SELECT
        json_extract_string(value, '$.game_code') AS game_code,
        json_extract_string(value, '$.distinct_id') AS distinct_id,
        json_extract_string(value, '$.account_id') AS account_id,
        json_extract_string(value, '$.account_infos') AS account_infos,
        json_extract_string(value, '$.ad_type') AS ad_type_txt,
        json_extract_string(value, '$.ad_plat') AS ad_plat,
        json_extract_string(value, '$.ad_time') AS ad_time_txt,
        json_extract_string(value, '$.ad_properties') AS ad,
        json_extract_string(value, '$.last_active_time') AS t_txt,
        json_extract_string(value, '$.last_active_event') AS last_active_event,
        json_extract_string(value, '$.last_event_properties') AS ev,
        json_extract_string(value, '$.state_properties') AS st,
        json_extract_string(value, '$.monitor_id') AS monitor_txt,
        json_extract_string(value, '$.package_id') AS package_id
    FROM msg
), typed AS (
    SELECT *,
        CASE WHEN regexp_matches(t_txt, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
             THEN TRY_CAST(t_txt AS TIMESTAMP) END AS t,
        CASE WHEN regexp_matches(ad_type_txt, '^-?\d+$') THEN TRY_CAST(ad_type_txt AS BIGINT) END AS ad_type,
        CASE WHEN regexp_matches(monitor_txt, '^-?\d+$') THEN TRY_CAST(monitor_txt AS BIGINT) END AS monitor_id,
        CASE WHEN account_id <> '' THEN json_extract_string(account_infos, '$."' || account_id || '"') END AS acct
    FROM raw
), valid AS (
    SELECT * FROM typed
    WHERE ad_plat IS NOT NULL AND ad_plat <> '' AND last_active_event IS NOT NULL AND t IS NOT NULL
), reg AS (
    SELECT game_code, distinct_id,
        CASE WHEN regexp_matches(last_active_time, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
             THEN TRY_CAST(last_active_time AS TIMESTAMP) END AS stored_time
    FROM install_registry
), earliest AS (
    SELECT game_code, distinct_id, min(t) AS t0
    FROM valid WHERE last_active_event = 'install_active'
    GROUP BY game_code, distinct_id
), answer AS (
    SELECT e.game_code, e.distinct_id,
        CASE WHEN e.game_code IS NULL OR e.game_code = '' OR e.distinct_id IS NULL OR e.distinct_id = ''
             THEN TIMESTAMP '1970-01-01 00:00:00'
             WHEN r.distinct_id IS NOT NULL THEN r.stored_time
             ELSE e.t0 END AS first_time
    FROM earliest e LEFT JOIN reg r ON e.game_code = r.game_code AND e.distinct_id = r.distinct_id
), base AS (
    SELECT v.*,
        split_part(json_extract_string(ad, '$.weixinadinfo'), '.', 1) AS wx,
        lower(json_extract_string(st, '$.device_os')) AS dos
    FROM valid v
)
SELECT
    CAST(b.t AS DATE) AS stat_day,
    CASE WHEN (CASE WHEN b.ad_plat = '2' THEN b.wx ELSE json_extract_string(b.ad, '$.creative_id') END) = '0'
         THEN CAST(b.monitor_id AS VARCHAR) || '_unknown'
         ELSE (CASE WHEN b.ad_plat = '2' THEN b.wx ELSE json_extract_string(b.ad, '$.creative_id') END) END AS ad_uniqid,
    'mp' AS client,
    CASE WHEN b.dos LIKE '%android%' THEN 'android' WHEN b.dos LIKE '%ios%' THEN 'ios' ELSE 'unknown' END AS os,
    b.game_code, b.distinct_id, b.account_id, b.ad_type, b.ad_plat,
    CASE WHEN regexp_matches(b.ad_time_txt, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
         THEN TRY_CAST(b.ad_time_txt AS TIMESTAMP) END AS ad_time,
    json_extract_string(b.ad, '$.campaign_id') AS campaign_id,
    CASE WHEN b.ad_plat = '2' THEN b.wx ELSE json_extract_string(b.ad, '$.ad_id') END AS ad_id,
    json_extract_string(b.ad, '$.creative_id') AS adcreative_id,
    b.t AS last_active_time, b.last_active_event,
    CASE WHEN b.last_active_event = 'install_active'
         THEN (CASE WHEN b.game_code IS NULL OR b.game_code = '' OR b.distinct_id IS NULL OR b.distinct_id = ''
                    THEN TIMESTAMP '1970-01-01 00:00:00' ELSE a.first_time END)
         ELSE (CASE WHEN regexp_matches(json_extract_string(b.st, '$.first_time_active_time'),
                                        '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
                    THEN TRY_CAST(json_extract_string(b.st, '$.first_time_active_time') AS TIMESTAMP) END)
    END AS first_time_active_time,
    json_extract_string(b.st, '$.match_state') AS match_state,
    b.monitor_id, b.package_id,
    CASE WHEN regexp_matches(json_extract_string(b.acct, '$.register_time'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
         THEN TRY_CAST(json_extract_string(b.acct, '$.register_time') AS TIMESTAMP) END AS register_time,
    CASE WHEN regexp_matches(json_extract_string(b.acct, '$.first_pay_time'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
         THEN TRY_CAST(json_extract_string(b.acct, '$.first_pay_time') AS TIMESTAMP) END AS first_pay_time,
    coalesce(CAST(trunc(TRY_CAST(json_extract_string(b.acct, '$.last_pay_amount') AS DOUBLE) * 100) AS BIGINT), 0)
        AS last_pay_amount,
    json_extract_string(b.ev, '$.role_id') AS role_id,
    CASE WHEN regexp_matches(json_extract_string(b.st, '$.first_create_game_role_time'), '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?$')
         THEN TRY_CAST(json_extract_string(b.st, '$.first_create_game_role_time') AS TIMESTAMP) END
        AS first_create_game_role_time
FROM base b
LEFT JOIN answer a ON b.last_active_event = 'install_active'
    AND a.game_code = b.game_code AND a.distinct_id = b.distinct_id
