"""Plain-SQL statements of the intake, profiling and DQ-log reports, for cross-checking.

The feed tables, ``deliveries`` and ``dq_log`` are registered as views under
their table names (DuckDB dialect). Days are UTC calendar days.
"""

from unifeed.plans.staged_sql import CONFORMED_LINES_CTE

_LINES = """
lines AS (
    SELECT DISTINCT 'source_a' AS source_system, delivery_id, line_no, member_id AS source_member_id
        FROM legacy_members
    UNION ALL SELECT DISTINCT 'source_b', delivery_id, record_pos, json_extract_string(payload, '$.id')
        FROM partner_members
    UNION ALL SELECT DISTINCT 'source_c', delivery_id, line_no, memberIdentifier FROM api_members
)"""

_UTC_DAY = "CAST(timezone('UTC', {ts}) AS DATE)"
_HOURS = "(epoch_us({a}) - epoch_us({b})) / 3600000000.0"

DQ_SUMMARY_SQL = """
SELECT category, count(*) AS total_runs, count(*) FILTER (WHERE passed) AS passed,
       sum(failed_row_count)::BIGINT AS total_failing_rows
FROM dq_log GROUP BY category ORDER BY category"""

DQ_LATEST_STATUS_SQL = """
SELECT test_name, category, table_name, passed, failed_row_count, ran_at, id, runs, failures
FROM (
    SELECT *, row_number() OVER (PARTITION BY test_name ORDER BY ran_at DESC, id DESC) AS rn,
           count(*) OVER (PARTITION BY test_name) AS runs,
           count(*) FILTER (WHERE NOT passed) OVER (PARTITION BY test_name) AS failures
    FROM dq_log
) WHERE rn = 1"""

DQ_RULE_TREND_SQL = f"""
SELECT test_name, {_UTC_DAY.format(ts='ran_at')} AS day, count(*) AS runs,
       count(*) FILTER (WHERE passed) AS passes, sum(failed_row_count)::BIGINT AS failing_rows,
       count(*) FILTER (WHERE passed) / count(*) AS pass_rate
FROM dq_log GROUP BY 1, 2"""

DQ_REGRESSIONS_SQL = """
SELECT test_name, id, ran_at, failed_row_count, previous_id, previous_ran_at FROM (
    SELECT *, lag(id) OVER w AS previous_id, lag(ran_at) OVER w AS previous_ran_at,
           lag(passed) OVER w AS previous_passed
    FROM dq_log WINDOW w AS (PARTITION BY test_name ORDER BY ran_at, id)
) WHERE NOT passed AND previous_passed"""

REPEATED_RAW_ROWS_SQL = """
SELECT delivery_id, line_no, 'source_a' AS source_system, count(*) AS copies FROM legacy_members
    GROUP BY delivery_id, line_no HAVING count(*) > 1
UNION ALL SELECT delivery_id, record_pos, 'source_b', count(*) FROM partner_members
    GROUP BY delivery_id, record_pos HAVING count(*) > 1
UNION ALL SELECT delivery_id, line_no, 'source_c', count(*) FROM api_members
    GROUP BY delivery_id, line_no HAVING count(*) > 1"""

DELIVERY_RECONCILIATION_SQL = "WITH " + _LINES + """,
got AS (SELECT delivery_id, count(DISTINCT line_no) AS n, max(line_no) AS max_line FROM lines GROUP BY delivery_id)
SELECT d.delivery_id, d.source_system, d.declared_rows, coalesce(g.n, 0) AS received_lines, g.max_line,
       CASE WHEN coalesce(g.n, 0) = 0 THEN 'missing'
            WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN g.n < d.declared_rows THEN 'short'
            WHEN g.n > d.declared_rows THEN 'over'
            ELSE 'ok' END AS status
FROM deliveries d LEFT JOIN got g USING (delivery_id)"""

LATE_ROWS_REPORT_SQL = "WITH " + _LINES + f""",
got AS (SELECT delivery_id, count(*) AS n FROM lines GROUP BY delivery_id),
flagged AS (
    SELECT d.*, {_HOURS.format(a='d.delivered_at', b='d.extracted_at')} AS lag_hours,
           EXISTS (SELECT 1 FROM deliveries o WHERE o.source_system = d.source_system
                   AND o.extracted_at > d.extracted_at AND o.delivered_at < d.delivered_at) AS out_of_order
    FROM deliveries d
)
SELECT f.delivery_id, f.source_system, f.extracted_at, f.delivered_at, f.lag_hours, f.out_of_order,
       coalesce(g.n, 0) AS lines
FROM flagged f LEFT JOIN got g USING (delivery_id)
WHERE f.lag_hours > 24 OR f.out_of_order"""

DAILY_INTAKE_COUNTS_SQL = "WITH " + _LINES + f""",
d AS (SELECT delivery_id, source_system, {_UTC_DAY.format(ts='delivered_at')} AS day FROM deliveries),
files AS (SELECT source_system, day, count(*) AS files FROM d GROUP BY 1, 2),
per_day AS (
    SELECT d.source_system, d.day, count(*) AS lines, count(DISTINCT l.source_member_id) AS source_ids
    FROM lines l JOIN d USING (delivery_id) GROUP BY 1, 2
)
SELECT f.source_system, f.day, f.files, coalesce(p.lines, 0) AS lines, coalesce(p.source_ids, 0) AS source_ids
FROM files f LEFT JOIN per_day p USING (source_system, day)"""

DELIVERY_GAPS_SQL = f"""
WITH g AS (
    SELECT source_system, delivered_at,
           {_HOURS.format(a='lead(delivered_at) OVER w', b='delivered_at')} AS gap
    FROM deliveries WINDOW w AS (PARTITION BY source_system ORDER BY delivered_at, delivery_id)
),
m AS (SELECT source_system, max(gap) AS max_gap FROM g GROUP BY source_system)
SELECT g.source_system, count(*) AS files, min(g.delivered_at) AS first_delivered,
       max(g.delivered_at) AS last_delivered, m.max_gap AS max_gap_hours,
       min(g.delivered_at) FILTER (WHERE g.gap = m.max_gap) AS gap_start
FROM g JOIN m USING (source_system) GROUP BY g.source_system, m.max_gap"""

DUPLICATE_SOURCE_IDS_SQL = "WITH " + _LINES + """
SELECT l.source_system, l.source_member_id, count(*) AS lines, count(DISTINCT l.delivery_id) AS deliveries,
       arg_min(l.delivery_id, (d.delivered_at, l.delivery_id)) AS first_delivery_id
FROM lines l LEFT JOIN deliveries d USING (delivery_id)
WHERE l.source_member_id IS NOT NULL
GROUP BY l.source_system, l.source_member_id HAVING count(*) > 1"""

CONFLICTING_SOURCE_IDS_SQL = "WITH " + CONFORMED_LINES_CTE + """,
per_id AS (
    SELECT source_system, source_member_id, count(*) AS lines,
        count(DISTINCT (first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code)) AS versions,
        count(DISTINCT first_name) + max((first_name IS NULL)::INT) AS n1,
        count(DISTINCT last_name) + max((last_name IS NULL)::INT) AS n2,
        count(DISTINCT date_of_birth) + max((date_of_birth IS NULL)::INT) AS n3,
        count(DISTINCT ssn_last4) + max((ssn_last4 IS NULL)::INT) AS n4,
        count(DISTINCT zip_code) + max((zip_code IS NULL)::INT) AS n5,
        count(DISTINCT plan_code) + max((plan_code IS NULL)::INT) AS n6
    FROM conformed WHERE source_member_id IS NOT NULL GROUP BY source_system, source_member_id
)
SELECT source_system, source_member_id, versions, lines,
       list_filter([CASE WHEN n1 > 1 THEN 'first_name' END, CASE WHEN n2 > 1 THEN 'last_name' END,
                    CASE WHEN n3 > 1 THEN 'date_of_birth' END, CASE WHEN n4 > 1 THEN 'ssn_last4' END,
                    CASE WHEN n5 > 1 THEN 'zip_code' END, CASE WHEN n6 > 1 THEN 'plan_code' END],
                   lambda x: x IS NOT NULL) AS changed_fields
FROM per_id WHERE versions > 1"""

PROFILE_FEED_COMPLETENESS_SQL = """
WITH a AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM legacy_members),
b AS (SELECT DISTINCT ON (delivery_id, record_pos) * FROM partner_members),
c AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM api_members),
cells AS (
    SELECT 'source_a' AS s, unnest(['source_member_id', 'first_name', 'last_name', 'date_of_birth', 'ssn_last4',
                                    'zip_code', 'plan_code']) AS field,
           unnest([member_id, first_name, last_name, date_of_birth, ssn_last4, zip, plan_code]) AS v FROM a
    UNION ALL
    SELECT 'source_b', unnest(['source_member_id', 'first_name', 'last_name', 'date_of_birth', 'ssn_last4',
                               'zip_code', 'plan_code']),
           unnest([json_extract_string(payload, '$.id'), json_extract_string(payload, '$.firstName'),
                   json_extract_string(payload, '$.lastName'), json_extract_string(payload, '$.dob'),
                   json_extract_string(payload, '$.ssnLast4'), json_extract_string(payload, '$.zipCode'),
                   json_extract_string(payload, '$.plan')]) FROM b
    UNION ALL
    SELECT 'source_c', unnest(['source_member_id', 'first_name', 'last_name', 'date_of_birth', 'ssn_last4',
                               'zip_code', 'plan_code']),
           unnest([memberIdentifier, givenName, familyName, birthDate, taxIdLast4, postal_code, planName]) FROM c
)
SELECT s AS source_system, field, count(*) AS lines, count(*) FILTER (WHERE v IS NULL) AS null_values,
       count(*) FILTER (WHERE v = '') AS empty_values,
       count(*) FILTER (WHERE regexp_full_match(v, '[ \t\r\n]+')) AS blank_values
FROM cells GROUP BY s, field"""

CHECK_FEED_FORMATS_SQL = "WITH " + CONFORMED_LINES_CTE + """,
checks AS (
    SELECT source_system, unnest(['ssn_four_digits', 'zip_five_digits', 'first_name_trimmed', 'last_name_trimmed',
                                  'last_name_mixed_case', 'plan_known']) AS check_name,
           unnest([coalesce(NOT regexp_full_match(ssn_last4, '[0-9]{4}'), false),
                   coalesce(NOT regexp_full_match(zip_code, '[0-9]{5}'), false),
                   coalesce(first_name <> trim(first_name, ' '), false),
                   coalesce(last_name <> trim(last_name, ' '), false),
                   coalesce(last_name = upper(last_name) OR last_name = lower(last_name), false),
                   coalesce(plan_code NOT IN ('PPO_GOLD', 'HMO_SILVER', 'EPO_BRONZE', 'MEDICARE_A'), false)]) AS bad
    FROM conformed
)
SELECT source_system, check_name, count(*) AS lines, count(*) FILTER (WHERE bad) AS violations
FROM checks GROUP BY source_system, check_name"""

NORMALIZE_PLAN_CODES_SQL = """
WITH raw AS (
    SELECT DISTINCT ON (delivery_id, line_no) 'source_a' AS source_system, plan_code AS raw_plan FROM legacy_members
    UNION ALL SELECT DISTINCT ON (delivery_id, record_pos) 'source_b', json_extract_string(payload, '$.plan')
        FROM partner_members
    UNION ALL SELECT DISTINCT ON (delivery_id, line_no) 'source_c', planName FROM api_members
),
coded AS (
    SELECT source_system, raw_plan, count(*) AS lines,
        CASE source_system
            WHEN 'source_a' THEN raw_plan
            WHEN 'source_b' THEN CASE raw_plan WHEN 'GOLD' THEN 'PPO_GOLD' WHEN 'SILVER' THEN 'HMO_SILVER'
                                               WHEN 'BRONZE' THEN 'EPO_BRONZE' ELSE raw_plan END
            ELSE CASE WHEN raw_plan ILIKE '%gold%ppo%' THEN 'PPO_GOLD' WHEN raw_plan ILIKE '%silver%hmo%' THEN 'HMO_SILVER'
                      WHEN raw_plan ILIKE '%bronze%epo%' THEN 'EPO_BRONZE' WHEN raw_plan ILIKE '%medicare%' THEN 'MEDICARE_A'
                      ELSE raw_plan END END AS plan_code
    FROM raw GROUP BY source_system, raw_plan
)
SELECT source_system, raw_plan, plan_code,
       CASE WHEN plan_code IS NOT NULL THEN plan_code IN ('PPO_GOLD', 'HMO_SILVER', 'EPO_BRONZE', 'MEDICARE_A') END
           AS known,
       lines
FROM coded"""

NORMALIZE_ZIP_CODES_SQL = """
WITH raw AS (
    SELECT DISTINCT ON (delivery_id, line_no) 'source_a' AS source_system, zip AS raw_zip FROM legacy_members
    UNION ALL SELECT DISTINCT ON (delivery_id, record_pos) 'source_b', json_extract_string(payload, '$.zipCode')
        FROM partner_members
    UNION ALL SELECT DISTINCT ON (delivery_id, line_no) 'source_c', postal_code FROM api_members
),
coded AS (
    SELECT source_system, raw_zip, count(*) AS lines,
        CASE source_system WHEN 'source_a' THEN left(coalesce(raw_zip, ''), 5)
                           WHEN 'source_b' THEN left(raw_zip, 5)
                           ELSE lpad(raw_zip, 5, '0') END AS zip_code
    FROM raw GROUP BY source_system, raw_zip
)
SELECT source_system, raw_zip, zip_code,
       CASE WHEN zip_code IS NOT NULL THEN regexp_full_match(zip_code, '[0-9]{5}') END AS valid, lines
FROM coded"""

_ISO = "regexp_full_match(raw_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')"
_US = "regexp_full_match(raw_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}')"
_ISO_DATE = "try_strptime(raw_text, '%Y-%m-%d')::DATE"
_US_DATE = "try_strptime(raw_text, '%m/%d/%Y')::DATE"
_EPOCH_DATE = "DATE '1970-01-01' + TRY_CAST(TRY_CAST(raw_text AS BIGINT) // 86400 AS INTEGER)"

PARSE_BIRTH_DATES_SQL = f"""
WITH raw AS (
    SELECT DISTINCT ON (delivery_id, line_no) 'source_a' AS source_system, date_of_birth AS raw_text
        FROM legacy_members
    UNION ALL SELECT DISTINCT ON (delivery_id, record_pos) 'source_b', json_extract_string(payload, '$.dob')
        FROM partner_members
    UNION ALL SELECT DISTINCT ON (delivery_id, line_no) 'source_c', birthDate FROM api_members
),
g AS (SELECT source_system, raw_text, count(*) AS lines FROM raw GROUP BY source_system, raw_text),
p AS (
    SELECT *,
        CASE source_system
            WHEN 'source_a' THEN CASE WHEN {_ISO} THEN {_ISO_DATE} WHEN {_US} THEN {_US_DATE} END
            WHEN 'source_b' THEN CASE WHEN {_ISO} THEN {_ISO_DATE} END
            ELSE CASE WHEN regexp_full_match(raw_text, '[0-9]+') THEN {_EPOCH_DATE}
                      WHEN {_ISO} THEN {_ISO_DATE} END
        END AS birth_date
    FROM g
)
SELECT source_system, raw_text, birth_date,
    CASE source_system
        WHEN 'source_a' THEN CASE WHEN {_ISO} OR {_US}
                                  THEN CASE WHEN birth_date IS NULL THEN 'invalid' WHEN {_ISO} THEN 'iso' ELSE 'us' END
                                  ELSE 'none' END
        WHEN 'source_b' THEN CASE WHEN raw_text IS NULL THEN 'none' WHEN birth_date IS NOT NULL THEN 'iso'
                                  ELSE 'invalid' END
        ELSE CASE WHEN regexp_full_match(raw_text, '[0-9]+')
                      THEN CASE WHEN birth_date IS NULL THEN 'invalid' ELSE 'epoch' END
                  WHEN {_ISO} THEN CASE WHEN birth_date IS NULL THEN 'invalid' ELSE 'iso' END
                  ELSE 'none' END
    END AS path,
    lines
FROM p"""

_TITLE_RAW = ("trim(array_to_string(list_transform(regexp_extract_all(raw_name, "
              "'[\\p{L}\\p{Nd}]+|[^\\p{L}\\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), ''), ' ')")

CLEAN_NAMES_SQL = f"""
WITH names AS (
    SELECT unnest([first_name, last_name]) AS raw_name
        FROM (SELECT DISTINCT ON (delivery_id, line_no) * FROM legacy_members)
    UNION ALL SELECT unnest([json_extract_string(payload, '$.firstName'), json_extract_string(payload, '$.lastName')])
        FROM (SELECT DISTINCT ON (delivery_id, record_pos) * FROM partner_members)
    UNION ALL SELECT unnest([givenName, familyName])
        FROM (SELECT DISTINCT ON (delivery_id, line_no) * FROM api_members)
)
SELECT raw_name, {_TITLE_RAW} AS clean_name, count(*) AS occurrences, {_TITLE_RAW} <> raw_name AS changed
FROM names WHERE raw_name IS NOT NULL GROUP BY raw_name"""

PAYLOAD_KEY_PROFILE_SQL = """
WITH objects AS (
    SELECT payload FROM (SELECT DISTINCT ON (delivery_id, record_pos) payload FROM partner_members)
    WHERE json_type(payload) = 'OBJECT'
),
entries AS (
    SELECT k AS key_name, json_type(payload, '$."' || k || '"') AS t
    FROM objects, unnest(list_distinct(json_keys(payload))) AS u(k)
)
SELECT key_name, count(*) AS lines,
       count(*) FILTER (WHERE t = 'VARCHAR') AS string_values,
       count(*) FILTER (WHERE t IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE')) AS number_values,
       count(*) FILTER (WHERE t = 'NULL') AS null_values,
       count(*) FILTER (WHERE t NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE', 'NULL')) AS other_values
FROM entries GROUP BY key_name"""
