-- Current registry state of its changelog: the highest-seq change per key, unless it is a delete.
WITH keyed AS (
    SELECT op, seq,
        CASE WHEN after IS NULL THEN before.game_code ELSE after.game_code END AS game_code,
        CASE WHEN after IS NULL THEN before.distinct_id ELSE after.distinct_id END AS distinct_id,
        after.last_active_time AS last_active_time, after.jsonstr AS jsonstr
    FROM registry_changes
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY game_code, distinct_id ORDER BY seq DESC) AS rn FROM keyed
)
SELECT game_code, distinct_id, last_active_time, jsonstr, seq FROM ranked WHERE rn = 1 AND op <> 'd'
