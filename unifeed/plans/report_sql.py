"""Plain-SQL statements of the layer reports, for cross-checking the Spark reports.

Each statement reads the feed tables registered as views under their table
names (DuckDB dialect) and builds the layers with ``staged_sql.STAGED_CTE``.
"""

from unifeed.plans.staged_sql import CONFORMED_LINES_CTE, STAGED_CTE

_W = "WITH " + STAGED_CTE

_RAW_CTE = """,
raw AS (
    SELECT DISTINCT 'source_a' AS source_system, delivery_id, line_no FROM legacy_members
    UNION ALL SELECT DISTINCT 'source_b', delivery_id, record_pos FROM partner_members
    UNION ALL SELECT DISTINCT 'source_c', delivery_id, line_no FROM api_members
)"""

CONFORM_LEGACY_FEED_SQL = "WITH " + CONFORMED_LINES_CTE + """
SELECT * FROM conformed WHERE source_system = 'source_a'"""

CONFORM_PARTNER_FEED_SQL = "WITH " + CONFORMED_LINES_CTE + """
SELECT * FROM conformed WHERE source_system = 'source_b'"""

CONFORM_API_FEED_SQL = "WITH " + CONFORMED_LINES_CTE + """
SELECT * FROM conformed WHERE source_system = 'source_c'"""

LAYER_COUNTS_SQL = _W + _RAW_CTE + """
SELECT 'bronze' AS layer, source_system, count(*) AS rows FROM raw GROUP BY source_system
UNION ALL SELECT 'silver', source_system, count(*) FROM staged GROUP BY source_system
UNION ALL SELECT 'gold', winner_source, count(*) FROM golden GROUP BY winner_source
UNION ALL SELECT 'lineage', s.source_system, count(*) FROM staged s JOIN golden g USING (match_key)
    GROUP BY s.source_system"""

ENTITY_COUNT_SQL = _W + """
SELECT (SELECT count(*) FROM staged) AS staged_rows,
       (SELECT count(DISTINCT match_key) FROM staged) AS distinct_keys,
       (SELECT count(*) FROM golden) AS gold_rows"""

REDUCTION_RATIO_SQL = _W + _RAW_CTE + """,
n AS (SELECT (SELECT count(*) FROM raw) AS bronze_rows, (SELECT count(*) FROM golden) AS gold_rows)
SELECT bronze_rows, gold_rows,
       CASE WHEN gold_rows > 0 THEN round(bronze_rows::DECIMAL(38, 6) / gold_rows, 2)::DOUBLE END AS ratio
FROM n"""

ENTITY_SIZE_DISTRIBUTION_SQL = _W + """
SELECT source_count, count(*) AS golden_rows, source_count * count(*) AS staged_rows
FROM golden GROUP BY source_count"""

WINNERS_BY_SOURCE_SQL = _W + """
SELECT s.source_system,
       coalesce((SELECT count(*) FROM golden g WHERE g.winner_source = s.source_system), 0) AS wins,
       count(*) AS staged_rows, count(DISTINCT s.match_key) AS keys_present
FROM staged s GROUP BY s.source_system"""

CROSS_SOURCE_OVERLAP_SQL = _W + """,
per_key AS (
    SELECT match_key, array_to_string(list_sort(list_distinct(list(source_system))), '+') AS sources,
           count(*) AS rows
    FROM staged GROUP BY match_key
)
SELECT sources, count(*) AS keys, sum(rows)::BIGINT AS staged_rows FROM per_key GROUP BY sources"""

PLAN_MIX_BY_SOURCE_SQL = _W + """
SELECT source_system, plan_code, count(*) AS rows,
       CASE WHEN plan_code IS NOT NULL
            THEN plan_code IN ('PPO_GOLD', 'HMO_SILVER', 'EPO_BRONZE', 'MEDICARE_A') END AS known
FROM staged GROUP BY source_system, plan_code"""

TRACE_LINEAGE_SQL = _W + """
SELECT g.golden_id, s.source_system, s.source_member_id, s.first_name, s.zip_code, s.delivery_id, s.line_no,
       (s.source_system = g.winner_source AND s.source_member_id = g.winner_member_id) AS is_winner
FROM staged s JOIN golden g USING (match_key)
WHERE g.match_key = 'unknown|1900-01-01|unknown'
ORDER BY s.source_system, s.source_member_id"""

MEMBER_CROSSWALK_SQL = _W + """
SELECT s.source_system, s.source_member_id, g.golden_id, g.match_key, g.source_count,
       (s.source_system = g.winner_source AND s.source_member_id = g.winner_member_id) AS is_winner
FROM staged s JOIN golden g USING (match_key)"""

GOLDEN_COMPLETENESS_SQL = _W + """,
cells AS (
    SELECT winner_source, 'first_name' AS attribute, first_name AS v, false AS bad FROM golden
    UNION ALL SELECT winner_source, 'last_name', last_name, false FROM golden
    UNION ALL SELECT winner_source, 'date_of_birth', strftime(date_of_birth, '%Y-%m-%d'), false FROM golden
    UNION ALL SELECT winner_source, 'ssn_last4', ssn_last4, NOT regexp_full_match(ssn_last4, '[0-9]{4}') FROM golden
    UNION ALL SELECT winner_source, 'zip_code', zip_code, NOT regexp_full_match(zip_code, '[0-9]{5}') FROM golden
    UNION ALL SELECT winner_source, 'plan_code', plan_code,
        plan_code NOT IN ('PPO_GOLD', 'HMO_SILVER', 'EPO_BRONZE', 'MEDICARE_A') FROM golden
)
SELECT winner_source, attribute, count(*) AS golden_rows,
       count(*) FILTER (WHERE v IS NULL OR v = '') AS missing,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> '' AND bad) AS invalid
FROM cells GROUP BY winner_source, attribute"""

HOT_MATCH_KEYS_SQL = _W + """,
per_key AS (SELECT match_key, count(*) AS rows FROM staged GROUP BY match_key)
SELECT row_number() OVER (ORDER BY rows DESC, match_key) AS rank, match_key, rows,
       rows / (SELECT count(*) FROM staged) AS share
FROM per_key ORDER BY rows DESC, match_key LIMIT 20"""

ATTRIBUTE_CONFLICTS_SQL = _W + """
SELECT match_key, count(*) AS rows, count(DISTINCT first_name) AS first_names,
       count(DISTINCT zip_code) AS zip_codes, count(DISTINCT plan_code) AS plan_codes,
       count(DISTINCT source_system) AS sources
FROM staged GROUP BY match_key
HAVING count(DISTINCT first_name) > 1 OR count(DISTINCT zip_code) > 1 OR count(DISTINCT plan_code) > 1"""

UNKNOWN_SSN_COLLISIONS_SQL = _W + """
SELECT match_key, count(*) AS rows, count(DISTINCT lower(first_name)) AS first_names,
       count(DISTINCT source_system) AS sources
FROM staged WHERE ssn_last4 IS NULL GROUP BY match_key HAVING count(DISTINCT lower(first_name)) > 1"""

SSN_SPLIT_CANDIDATES_SQL = _W + """
SELECT k.match_key AS known_key, u.match_key AS unknown_key, k.golden_id AS known_id, u.golden_id AS unknown_id,
       k.source_count AS known_count, u.source_count AS unknown_count
FROM golden k JOIN golden u
  ON lower(k.last_name) = lower(u.last_name) AND k.date_of_birth = u.date_of_birth
WHERE k.ssn_last4 IS NOT NULL AND u.ssn_last4 IS NULL"""

SURNAME_SPLIT_CANDIDATES_SQL = _W + """
SELECT a.match_key AS key_a, b.match_key AS key_b, a.last_name AS last_name_a, b.last_name AS last_name_b
FROM golden a JOIN golden b ON a.date_of_birth = b.date_of_birth AND a.ssn_last4 = b.ssn_last4
WHERE a.match_key < b.match_key"""

RECOVER_NEGATIVE_EPOCHS_SQL = _W + """,
neg AS (
    SELECT DISTINCT ON (delivery_id, line_no) delivery_id, line_no, memberIdentifier AS source_member_id,
        DATE '1970-01-01' + CAST(floor(CAST(birthDate AS BIGINT) / 86400) AS INTEGER) AS recovered_date,
        trim(array_to_string(list_transform(regexp_extract_all(familyName,
            '[\\p{L}\\p{Nd}]+|[^\\p{L}\\p{Nd}]+'), lambda w: upper(w[1]) || lower(w[2:])), ''), ' ') AS last,
        nullif(trim(taxIdLast4, ' '), '') AS ssn
    FROM api_members WHERE regexp_full_match(birthDate, '-[0-9]+')
),
keyed AS (
    SELECT *, CASE WHEN last IS NOT NULL AND last <> ''
                   THEN lower(last) || '|' || strftime(recovered_date, '%Y-%m-%d') || '|' || coalesce(ssn, 'unknown')
              END AS recovered_key
    FROM neg
)
SELECT delivery_id, line_no, source_member_id, recovered_date, recovered_key,
       coalesce(recovered_key IN (SELECT match_key FROM golden), false) AS key_exists
FROM keyed"""

REJECT_REASON_SUMMARY_SQL = _W + """,
api_raw AS (SELECT DISTINCT ON (delivery_id, line_no) delivery_id, line_no, birthDate FROM api_members),
reasons AS (
    SELECT c.source_system, c.delivery_id, c.line_no,
        CASE WHEN c.source_system = 'source_c' AND regexp_full_match(a.birthDate, '-[0-9]+') THEN 'negative_epoch'
             WHEN c.date_of_birth IS NULL THEN 'unparsed_birth_date'
             WHEN c.first_name IS NULL OR c.first_name = '' THEN 'empty_first_name'
             WHEN c.last_name IS NULL OR c.last_name = '' THEN 'empty_last_name'
             WHEN s.source_member_id IS NULL THEN 'repeated_source_id' END AS reason
    FROM conformed c
    LEFT JOIN api_raw a ON c.source_system = 'source_c' AND a.delivery_id = c.delivery_id AND a.line_no = c.line_no
    LEFT JOIN staged s ON s.source_system = c.source_system AND s.delivery_id = c.delivery_id
                       AND s.line_no = c.line_no
)
SELECT source_system, reason, count(*) AS lines FROM reasons WHERE reason IS NOT NULL
GROUP BY source_system, reason"""

MEMBERSHIP_CUBE_SQL = _W + """,
members AS (
    SELECT nullif(plan_code, '') AS plan_code,
        CASE WHEN date_of_birth <= DATE '2026-01-01'
             THEN datesub('year', date_of_birth, DATE '2026-01-01') // 10 * 10 END AS age_band,
        nullif(left(zip_code, 3), '') AS zip_area, source_count
    FROM golden
)
SELECT concat_ws('+', CASE WHEN grouping(plan_code) = 0 THEN 'plan_code' END,
                      CASE WHEN grouping(age_band) = 0 THEN 'age_band' END,
                      CASE WHEN grouping(zip_area) = 0 THEN 'zip_area' END) AS grouped_by,
       plan_code, age_band, zip_area, count(*) AS members, sum(source_count)::BIGINT AS staged_rows
FROM members GROUP BY CUBE (plan_code, age_band, zip_area)"""
