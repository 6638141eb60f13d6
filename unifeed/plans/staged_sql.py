"""Plain-SQL statements of the conformed, staged and golden layers, for cross-checking.

These are written independently of the Spark expressions, in portable SQL over
the feed tables registered as views under their table names (the dialect is
DuckDB's). Tests run them next to the Spark jobs and compare results; they are
not used by the jobs themselves.
"""

# Title-case every run of letters and digits, then strip outer spaces.
_TITLE = (
    "trim(array_to_string(list_transform(regexp_extract_all({x}, "
    "'[\\p{{L}}\\p{{Nd}}]+|[^\\p{{L}}\\p{{Nd}}]+'), "
    "lambda w: upper(w[1]) || lower(w[2:])), ''), ' ')"
)


def _title(x: str) -> str:
    return _TITLE.format(x=x)


CONFORMED_LINES_CTE = f"""
legacy_lines AS (
    SELECT DISTINCT ON (delivery_id, line_no) * FROM legacy_members
),
partner_lines AS (
    SELECT DISTINCT ON (delivery_id, record_pos) delivery_id, record_pos AS line_no,
        json_extract_string(payload, '$.id') AS id,
        json_extract_string(payload, '$.firstName') AS firstName,
        json_extract_string(payload, '$.lastName') AS lastName,
        json_extract_string(payload, '$.dob') AS dob,
        json_extract_string(payload, '$.ssnLast4') AS ssnLast4,
        json_extract_string(payload, '$.zipCode') AS zipCode,
        json_extract_string(payload, '$.plan') AS plan
    FROM partner_members
),
api_lines AS (
    SELECT DISTINCT ON (delivery_id, line_no) * FROM api_members
),
conformed AS (
    SELECT delivery_id, line_no, 'source_a' AS source_system, member_id AS source_member_id,
        {_title('first_name')} AS first_name,
        {_title('last_name')} AS last_name,
        CASE WHEN regexp_full_match(date_of_birth, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN strptime(date_of_birth, '%Y-%m-%d')::DATE
             WHEN regexp_full_match(date_of_birth, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                 THEN strptime(date_of_birth, '%m/%d/%Y')::DATE END AS date_of_birth,
        nullif(trim(ssn_last4, ' '), '') AS ssn_last4,
        left(coalesce(zip, ''), 5) AS zip_code,
        plan_code
    FROM legacy_lines
    UNION ALL
    SELECT delivery_id, line_no, 'source_b', id,
        {_title('firstName')}, {_title('lastName')},
        strptime(dob, '%Y-%m-%d')::DATE,
        nullif(trim(ssnLast4, ' '), ''),
        left(zipCode, 5),
        CASE plan WHEN 'GOLD' THEN 'PPO_GOLD' WHEN 'SILVER' THEN 'HMO_SILVER'
                  WHEN 'BRONZE' THEN 'EPO_BRONZE' ELSE plan END
    FROM partner_lines
    UNION ALL
    SELECT delivery_id, line_no, 'source_c', memberIdentifier,
        {_title('givenName')}, {_title('familyName')},
        CASE WHEN regexp_full_match(birthDate, '[0-9]+')
                 THEN DATE '1970-01-01' + CAST(CAST(birthDate AS BIGINT) // 86400 AS INTEGER)
             WHEN regexp_full_match(birthDate, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 THEN strptime(birthDate, '%Y-%m-%d')::DATE END,
        nullif(trim(taxIdLast4, ' '), ''),
        lpad(postal_code, 5, '0'),
        CASE WHEN planName ILIKE '%gold%ppo%' THEN 'PPO_GOLD'
             WHEN planName ILIKE '%silver%hmo%' THEN 'HMO_SILVER'
             WHEN planName ILIKE '%bronze%epo%' THEN 'EPO_BRONZE'
             WHEN planName ILIKE '%medicare%' THEN 'MEDICARE_A'
             ELSE planName END
    FROM api_lines
)"""

STAGED_CTE = CONFORMED_LINES_CTE + """,
valid AS (
    SELECT c.*,
        lower(c.last_name) || '|' || strftime(c.date_of_birth, '%Y-%m-%d') || '|'
            || coalesce(c.ssn_last4, 'unknown') AS match_key,
        d.delivered_at
    FROM conformed c LEFT JOIN deliveries d USING (delivery_id)
    WHERE c.date_of_birth IS NOT NULL
      AND c.first_name IS NOT NULL AND c.first_name <> ''
      AND c.last_name IS NOT NULL AND c.last_name <> ''
),
staged AS (
    SELECT * EXCLUDE (rn, delivered_at), TIMESTAMPTZ '2026-01-01 00:00:00+00' AS staged_at
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_system, source_member_id
                                     ORDER BY delivered_at, delivery_id, line_no) AS rn
        FROM valid
    ) WHERE rn = 1
),
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY match_key ORDER BY
            CASE source_system WHEN 'source_a' THEN 1 WHEN 'source_c' THEN 2
                               WHEN 'source_b' THEN 3 ELSE 4 END,
            staged_at DESC, source_system, source_member_id) AS rn,
        count(*) OVER (PARTITION BY match_key) AS source_count,
        min(staged_at) OVER (PARTITION BY match_key) AS first_seen,
        max(staged_at) OVER (PARTITION BY match_key) AS last_seen
    FROM staged
),
golden AS (
    SELECT row_number() OVER (ORDER BY match_key) AS golden_id, match_key,
        first_name, last_name, date_of_birth, ssn_last4, zip_code, plan_code,
        source_count, first_seen, last_seen,
        source_system AS winner_source, source_member_id AS winner_member_id
    FROM ranked WHERE rn = 1
)"""

GOLDEN_RECORDS_SQL = "WITH " + STAGED_CTE + """
SELECT golden_id, match_key, first_name, last_name, date_of_birth, ssn_last4, zip_code,
       plan_code, source_count, first_seen, last_seen
FROM golden"""

STAGED_RECORDS_SQL = "WITH " + STAGED_CTE + """
SELECT source_system, source_member_id, first_name, last_name, date_of_birth, ssn_last4,
       zip_code, plan_code, match_key, delivery_id, line_no, staged_at
FROM staged"""
