"""The same results stated in SQL over the raw tables, for checking the Spark jobs.

Each constant is one SQL statement over views named like the tables
(``traffic_rows``, ``campaign_id_pages``, ``crm_opportunities``,
``placeholder_campaigns``, ``customer_types``, ``package_bookings``,
``stored_leads``, ``stored_enriched_leads``, ``hit_events``, ``published_batches``), written in the
DuckDB dialect. The statements spell the rules out with windows and joins,
independently of the DataFrame code, so a test can compare the two.
"""

from __future__ import annotations

from touchline.schema import ATTRIBUTE_COLUMNS, CRM_COLUMNS, LEAD_COLUMNS, MERGE_KEYS

_LEADS = ", ".join(LEAD_COLUMNS)
_MRANK = ("CASE {c} WHEN 'Prospect' THEN 1 WHEN 'Open' THEN 2 WHEN 'Quoted' THEN 3 WHEN 'Closed' THEN 4 "
          "WHEN 'Converted' THEN 5 ELSE 0 END")
_CRANK = ("CASE {c} WHEN 'Open' THEN 1 WHEN 'Prospect' THEN 2 WHEN 'Quoted' THEN 3 WHEN 'Closed' THEN 4 "
          "WHEN 'Converted' THEN 5 ELSE 0 END")
_CRM_CREATED = ("coalesce(try_strptime(created_date, '%m/%d/%Y'), try_strptime(created_date, '%m/%d/%Y %H:%M'), "
                "try_strptime(created_date, '%Y-%m-%d'), try_strptime(created_date, '%Y-%m-%d %H:%M:%S'))")
_MOBILE = "NULLIF(regexp_extract({c}, '[0-9]{{10}}'), '')"

# Common table expressions: touches, campaign IDs, first touches, crediting, CRM and side winners, leads.
LEAD_CTES = f"""
tracked AS (
  SELECT * FROM traffic_rows WHERE pnm_parameter NOT IN ('(not set)', '')
),
touches AS (
  SELECT DISTINCT fetch_id, page_no, row_pos, pnm_parameter AS PnM_Parameter,
         CAST(strptime(report_date, '%Y%m%d') AS DATE) AS Date,
         first_user_campaign AS First_User_Campaign, sessions AS Sessions,
         session_source || ' / ' || session_medium AS Source_Medium,
         session_campaign AS Session_Campaign, engaged_sessions AS Engaged_Sessions, ad_content AS Keyword,
         CASE WHEN operating_system IN ('iOS', 'Windows', 'Android') THEN operating_system ELSE 'Others' END
           AS Operating_System
  FROM tracked
),
page_rows AS (
  SELECT fetch_id, page_no, CAST(idx - 1 AS INT) AS position,
         r.dimension_values[1].value AS first_user_campaign, r.dimension_values[2].value AS first_user_campaign_id,
         r.dimension_values[3].value AS session_campaign, r.dimension_values[4].value AS session_campaign_id,
         CAST(r.metric_values[1].value AS BIGINT) AS sessions
  FROM (SELECT fetch_id, page_no, generate_subscripts(rows, 1) AS idx, unnest(rows) AS r FROM campaign_id_pages)
),
campaign_ids AS (
  SELECT role, campaign_name, campaign_id FROM (
    SELECT *, row_number() OVER (PARTITION BY role, campaign_name ORDER BY fetch_id, page_no, position) AS rn
    FROM (SELECT 'first_user' AS role, first_user_campaign AS campaign_name, first_user_campaign_id AS campaign_id,
                 fetch_id, page_no, position FROM page_rows
          UNION ALL
          SELECT 'session', session_campaign, session_campaign_id, fetch_id, page_no, position FROM page_rows) s
  ) WHERE rn = 1
),
touch_ids AS (
  SELECT t.fetch_id, t.page_no, t.row_pos, t.PnM_Parameter, t.Date, t.First_User_Campaign,
         coalesce(f.campaign_id, '') AS First_User_Campaign_ID, t.Sessions, t.Source_Medium, t.Session_Campaign,
         coalesce(s.campaign_id, '') AS Session_Campaign_ID, t.Engaged_Sessions, t.Keyword, t.Operating_System
  FROM touches t
  LEFT JOIN campaign_ids f ON f.role = 'first_user' AND f.campaign_name = t.First_User_Campaign
  LEFT JOIN campaign_ids s ON s.role = 'session' AND s.campaign_name = t.Session_Campaign
),
identified AS (
  SELECT *, {_MOBILE.format(c='PnM_Parameter')} AS Mobile FROM touch_ids
  WHERE {_MOBILE.format(c='PnM_Parameter')} IS NOT NULL
),
first_touches AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Mobile, year(Date), (month(Date) - 1) // 2
                                 ORDER BY Date, fetch_id, page_no, row_pos) AS rn
    FROM identified) WHERE rn = 1
),
placeholders AS (
  SELECT campaign_name FROM placeholder_campaigns
  UNION SELECT unnest(['(not set)', '(direct)', '(organic)', '(referral)'])
),
blanked AS (
  SELECT * REPLACE (
    CASE WHEN First_User_Campaign IN (SELECT campaign_name FROM placeholders) THEN 'NA'
         ELSE First_User_Campaign END AS First_User_Campaign,
    CASE WHEN Session_Campaign IN (SELECT campaign_name FROM placeholders) THEN 'NA'
         ELSE Session_Campaign END AS Session_Campaign)
  FROM identified
),
credited_touches AS (
  SELECT *,
    CASE WHEN First_User_Campaign IS DISTINCT FROM 'NA' THEN First_User_Campaign
         WHEN coalesce(contains(Session_Campaign, 'Brand'), false) THEN 'FT_Organic'
         WHEN Session_Campaign IS DISTINCT FROM 'NA' THEN Session_Campaign ELSE 'NA' END AS Final_Source,
    CASE WHEN First_User_Campaign IS DISTINCT FROM 'NA' THEN First_User_Campaign_ID
         WHEN coalesce(contains(Session_Campaign, 'Brand'), false) THEN ''
         WHEN Session_Campaign IS DISTINCT FROM 'NA' THEN Session_Campaign_ID ELSE '' END
      AS Final_Source_Campaign_ID
  FROM blanked
),
credited AS (
  SELECT * FROM credited_touches SEMI JOIN first_touches USING (Mobile, fetch_id, page_no, row_pos)
),
crm_ranked AS (
  SELECT line_no, mobile AS Mobile, status AS Status, shifting_type AS Shifting_Type,
         CAST({_CRM_CREATED} AS TIMESTAMP) AS created, {_CRANK.format(c='status')} AS rank,
         CAST(year({_CRM_CREATED}) AS INT) AS bucket_year,
         CAST((month({_CRM_CREATED}) - 1) // 2 + 1 AS INT) AS bucket
  FROM crm_opportunities WHERE mobile IS NOT NULL
),
crm_best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Mobile, bucket_year, bucket
                                 ORDER BY rank DESC, created DESC, line_no) AS rn
    FROM crm_ranked) WHERE rn = 1
),
crm_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Mobile
                                 ORDER BY (bucket_year IS NULL) DESC, bucket_year DESC, bucket DESC) AS rn
    FROM crm_best) WHERE rn = 1
),
leads AS (
  SELECT c.PnM_Parameter, c.Date, c.First_User_Campaign, c.First_User_Campaign_ID, c.Sessions, c.Source_Medium,
         c.Session_Campaign, c.Session_Campaign_ID, c.Engaged_Sessions, c.Keyword, c.Operating_System, c.Mobile,
         c.Final_Source, c.Final_Source_Campaign_ID,
         coalesce(w.Status, 'Not Found') AS Status, coalesce(w.Shifting_Type, 'Not Found') AS Shifting_Type,
         CAST(month(c.Date) AS BIGINT) AS Month, CAST(year(c.Date) AS BIGINT) AS Year
  FROM credited c LEFT JOIN crm_latest w ON w.Mobile = c.Mobile
),
side_rows AS (
  SELECT 'ne' AS side, line_no, lead_mobile AS Mobile, date AS raw_date, customer_type AS attribute
  FROM customer_types
  UNION ALL
  SELECT 'bhk', line_no, mobile, opp_created_date, package_name FROM package_bookings
),
side_winners AS (
  SELECT side, Mobile, CAST(year(day) AS INT) AS Year, CAST((month(day) - 1) // 2 + 1 AS INT) AS bucket,
         line_no, day, attribute
  FROM (SELECT *, row_number() OVER (PARTITION BY side, Mobile, year(day), (month(day) - 1) // 2
                                     ORDER BY day, line_no) AS rn
        FROM (SELECT *, CAST(try_strptime(raw_date, '%d-%m-%Y') AS DATE) AS day FROM side_rows
              WHERE Mobile IS NOT NULL AND Mobile <> '') d
        WHERE day IS NOT NULL) w
  WHERE rn = 1
),
enriched AS (
  SELECT l.*, ne.attribute AS CUSTOMER_TYPE, bhk.attribute AS PACKAGE_NAME
  FROM leads l
  LEFT JOIN side_winners ne ON ne.side = 'ne' AND ne.Mobile = l.Mobile AND ne.Year = l.Year
       AND ne.bucket = (l.Month - 1) // 2 + 1
  LEFT JOIN side_winners bhk ON bhk.side = 'bhk' AND bhk.Mobile = l.Mobile AND bhk.Year = l.Year
       AND bhk.bucket = (l.Month - 1) // 2 + 1
)
"""


def with_leads(body: str) -> str:
    """A statement over the lead CTEs."""
    return f"WITH {LEAD_CTES}\n{body}"


def _kpis(source: str, by: str = "") -> str:
    group = f"{by}, " if by else ""
    tail = f" GROUP BY {by}" if by else ""
    return f"""
SELECT {group}CAST(count(DISTINCT Mobile) AS BIGINT) AS total_leads,
       CAST(count(DISTINCT CASE WHEN Status = 'Converted' THEN Mobile END) AS BIGINT) AS total_conversions,
       CASE WHEN count(DISTINCT Mobile) > 0
            THEN CAST(100.0 AS DOUBLE) * count(DISTINCT CASE WHEN Status = 'Converted' THEN Mobile END)
                 / count(DISTINCT Mobile)
            ELSE CAST(0.0 AS DOUBLE) END AS conversion_rate,
       CAST(count(DISTINCT CASE WHEN Status = 'Not Found' THEN Mobile END) AS BIGINT) AS not_found_count
FROM {source}{tail}"""


BUILD_LEADS_SQL = with_leads(f"SELECT {_LEADS} FROM leads")
ENRICH_LEADS_SQL = with_leads(f"SELECT {_LEADS}, CUSTOMER_TYPE, PACKAGE_NAME FROM enriched")
JOIN_CUSTOMER_TYPE_SQL = with_leads(f"SELECT {_LEADS}, CUSTOMER_TYPE FROM enriched")
JOIN_PACKAGE_SQL = with_leads(f"SELECT {_LEADS}, PACKAGE_NAME FROM enriched")
INGEST_TRAFFIC_REPORT_SQL = with_leads("SELECT * FROM touch_ids")
DROP_UNIDENTIFIED_SQL = with_leads("SELECT * FROM identified")
FIRST_TOUCH_SQL = with_leads("SELECT * FROM first_touches")
FIRST_CAMPAIGN_ID_SQL = with_leads("SELECT role, campaign_name, campaign_id FROM campaign_ids")
SCAN_CAMPAIGN_IDS_SQL = with_leads("SELECT DISTINCT * FROM page_rows")
JOIN_CRM_STATUS_SQL = with_leads("""
SELECT m.Mobile, coalesce(w.Status, 'Not Found') AS Status, coalesce(w.Shifting_Type, 'Not Found') AS Shifting_Type
FROM (SELECT DISTINCT Mobile FROM identified) m LEFT JOIN crm_latest w ON w.Mobile = m.Mobile""")
BEST_CRM_PER_BUCKET_SQL = with_leads("""
SELECT Mobile, bucket_year, bucket, line_no, created, CAST(rank AS INT) AS rank, Status, Shifting_Type FROM crm_best""")
LATEST_CRM_PER_LEAD_SQL = with_leads("SELECT Mobile, line_no, Status, Shifting_Type FROM crm_latest")
EARLIEST_ATTRIBUTE_SQL = with_leads("SELECT * FROM side_winners")
LEAD_KPIS_SQL = with_leads(_kpis(
    "(SELECT * FROM leads WHERE Date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' "
    "AND Operating_System IN ('Android', 'iOS')) v"))
CONVERSION_RATE_SQL = with_leads(_kpis("leads"))
COUNT_LEADS_SQL = with_leads("SELECT CAST(count(DISTINCT Mobile) AS BIGINT) AS total_leads FROM leads")
COUNT_BY_OUTCOME_SQL = with_leads("""
SELECT CAST(count(DISTINCT CASE WHEN Status = 'Converted' THEN Mobile END) AS BIGINT) AS total_conversions,
       CAST(count(DISTINCT CASE WHEN Status = 'Not Found' THEN Mobile END) AS BIGINT) AS not_found_count
FROM leads""")
LEAD_KPIS_BY_SOURCE_SQL = with_leads(_kpis("leads", "Final_Source"))
LEAD_KPIS_BY_BUCKET_SQL = with_leads(_kpis(
    "(SELECT *, CAST((Month - 1) // 2 + 1 AS INT) AS bucket FROM leads) v", "Year, bucket"))
FACET_VALUES_SQL = with_leads("""
SELECT DISTINCT facet, value FROM (
  SELECT 'Final_Source' AS facet, Final_Source AS value FROM leads
  UNION ALL SELECT 'Source_Medium', Source_Medium FROM leads
  UNION ALL SELECT 'Operating_System', Operating_System FROM leads
  UNION ALL SELECT 'Shifting_Type', Shifting_Type FROM leads) f
WHERE value IS NOT NULL""")
SORT_FACETS_SQL = with_leads("""
SELECT facet, CAST(row_number() OVER (PARTITION BY facet ORDER BY value COLLATE "binary") AS INT) AS position, value
FROM (SELECT DISTINCT facet, value FROM (
  SELECT 'Final_Source' AS facet, Final_Source AS value FROM leads
  UNION ALL SELECT 'Source_Medium', Source_Medium FROM leads
  UNION ALL SELECT 'Operating_System', Operating_System FROM leads
  UNION ALL SELECT 'Shifting_Type', Shifting_Type FROM leads) f WHERE value IS NOT NULL) d""")
SORT_CHRONOLOGICAL_SQL = with_leads(f"""
SELECT CAST(row_number() OVER (ORDER BY Date, Mobile COLLATE "binary") AS BIGINT) AS position, {_LEADS} FROM leads""")
FILTER_DATES_SQL = with_leads(f"SELECT {_LEADS} FROM leads WHERE Date BETWEEN DATE '2024-02-15' AND DATE '2024-05-31'")
FILTER_FACETS_SQL = with_leads(f"""
SELECT {_LEADS} FROM leads
WHERE Source_Medium IN ('google / cpc', 'bing / cpc') AND Shifting_Type IN ('Intracity', 'Intercity')""")
CONFORM_SCHEMA_SQL = with_leads(f"SELECT {_LEADS} FROM enriched")
ATTRIBUTE_SOURCE_SQL = with_leads("""
SELECT DISTINCT First_User_Campaign, First_User_Campaign_ID, Session_Campaign, Session_Campaign_ID,
  CASE WHEN First_User_Campaign IS DISTINCT FROM 'NA' THEN First_User_Campaign
       WHEN coalesce(contains(Session_Campaign, 'Brand'), false) THEN 'FT_Organic'
       WHEN Session_Campaign IS DISTINCT FROM 'NA' THEN Session_Campaign ELSE 'NA' END AS Final_Source,
  CASE WHEN First_User_Campaign IS DISTINCT FROM 'NA' THEN First_User_Campaign_ID
       WHEN coalesce(contains(Session_Campaign, 'Brand'), false) THEN ''
       WHEN Session_Campaign IS DISTINCT FROM 'NA' THEN Session_Campaign_ID ELSE '' END AS Final_Source_Campaign_ID
FROM (SELECT * REPLACE (
        CASE WHEN First_User_Campaign IN (SELECT campaign_name FROM placeholders) THEN 'NA'
             ELSE First_User_Campaign END AS First_User_Campaign,
        CASE WHEN Session_Campaign IN (SELECT campaign_name FROM placeholders) THEN 'NA'
             ELSE Session_Campaign END AS Session_Campaign) FROM touch_ids) b""")
BLANK_PLACEHOLDER_CAMPAIGNS_SQL = with_leads("""
SELECT role, campaign_name,
       CASE WHEN campaign_name IN (SELECT campaign_name FROM placeholders) THEN 'NA' ELSE campaign_name END AS blanked
FROM (SELECT DISTINCT 'first_user' AS role, first_user_campaign AS campaign_name FROM traffic_rows
      UNION SELECT DISTINCT 'session', session_campaign FROM traffic_rows) n""")

# Merge results of the lead batch against the stored lead table.
_MERGE_ON = " AND ".join(f"s.{k} = b.{k}" for k in MERGE_KEYS)
_WINS = f"(b.Date > s.Date OR (b.Date = s.Date AND {_MRANK.format(c='b.Status')} >= {_MRANK.format(c='s.Status')}))"
_LATER = "(b.Date > s.Date)"

ANTI_JOIN_NEW_SQL = with_leads(f"""
SELECT {_LEADS} FROM leads b
WHERE NOT EXISTS (SELECT 1 FROM stored_leads s WHERE {_MERGE_ON})""")
JOIN_CHANGED_STATUS_SQL = with_leads(f"""
SELECT b.Mobile, b.Month, b.Year, s.Status AS old_status, b.Status AS new_status, s.Date AS old_date, b.Date AS new_date
FROM leads b JOIN stored_leads s ON {_MERGE_ON}
WHERE s.Status IS NOT NULL AND b.Status IS NOT NULL AND s.Status <> b.Status AND {_WINS}""")
STATUS_TRANSITIONS_SQL = with_leads(f"""
SELECT old_status, new_status, old_status || ' → ' || new_status AS transition, CAST(count(*) AS BIGINT) AS cnt
FROM (SELECT s.Status AS old_status, b.Status AS new_status FROM leads b JOIN stored_leads s ON {_MERGE_ON}
      WHERE s.Status IS NOT NULL AND b.Status IS NOT NULL AND s.Status <> b.Status AND {_WINS}) p
GROUP BY old_status, new_status""")
TRANSITION_LABEL_SQL = with_leads(f"""
SELECT DISTINCT s.Status AS old_status, b.Status AS new_status, s.Status || ' → ' || b.Status AS transition
FROM leads b JOIN stored_leads s ON {_MERGE_ON}
WHERE s.Status IS NOT NULL AND b.Status IS NOT NULL AND s.Status <> b.Status AND {_WINS}""")
MERGE_COUNTS_SQL = with_leads(f"""
SELECT CAST(n AS BIGINT) AS new_records, CAST(n + (SELECT count(*) FROM stored_leads) AS BIGINT) AS total_rows
FROM (SELECT count(*) AS n FROM leads b WHERE NOT EXISTS (SELECT 1 FROM stored_leads s WHERE {_MERGE_ON})) x""")


def _upsert(stored: str, batch: str, columns: list[str], wins: str, fill_once: tuple[str, ...] = ()) -> str:
    picked = []
    for c in columns:
        if c in MERGE_KEYS:
            picked.append(f"s.{c}")
        elif c in fill_once:
            picked.append(f"CASE WHEN b.Mobile IS NOT NULL AND {wins} THEN coalesce(s.{c}, b.{c}) ELSE s.{c} END AS {c}")
        else:
            picked.append(f"CASE WHEN b.Mobile IS NOT NULL AND {wins} THEN b.{c} ELSE s.{c} END AS {c}")
    cols = ", ".join(columns)
    return f"""
SELECT {", ".join(picked)} FROM {stored} s LEFT JOIN {batch} b ON {_MERGE_ON}
UNION ALL
SELECT {cols} FROM {batch} b WHERE NOT EXISTS (SELECT 1 FROM {stored} s WHERE {_MERGE_ON})"""


UPSERT_LATEST_SQL = with_leads(_upsert("stored_leads", "leads", LEAD_COLUMNS, _WINS))
UPSERT_BY_DATE_SQL = with_leads(_upsert("stored_leads", "leads", LEAD_COLUMNS, _LATER))
UPSERT_FILL_ONCE_SQL = with_leads(_upsert("stored_enriched_leads", "enriched", LEAD_COLUMNS + ATTRIBUTE_COLUMNS,
                                          _WINS, tuple(ATTRIBUTE_COLUMNS)))

STORED_KEY_AUDIT_SQL = """
SELECT 'stored_leads' AS table_name, Mobile, Month, Year, CAST(count(*) AS BIGINT) AS row_count
FROM stored_leads GROUP BY Mobile, Month, Year HAVING count(*) > 1
UNION ALL
SELECT 'stored_enriched_leads', Mobile, Month, Year, CAST(count(*) AS BIGINT)
FROM stored_enriched_leads GROUP BY Mobile, Month, Year HAVING count(*) > 1"""

# Traffic-row scans and per-value functions.
_TRAFFIC_COLS = ("fetch_id, page_no, row_pos, fetched_at, pnm_parameter, report_date, first_user_campaign, "
                 "session_source, session_medium, session_campaign, gtes_mobile, ad_content, operating_system, "
                 "sessions, engaged_sessions")
SCAN_TRAFFIC_REPORT_SQL = f"SELECT {_TRAFFIC_COLS} FROM traffic_rows"
FILTER_TRACKED_SQL = f"SELECT {_TRAFFIC_COLS} FROM traffic_rows WHERE pnm_parameter NOT IN ('(not set)', '')"
FILTER_REPORT_RANGE_SQL = f"""
SELECT {_TRAFFIC_COLS} FROM traffic_rows
WHERE CAST(strptime(report_date, '%Y%m%d') AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-04-30'"""
DEDUPE_LANDED_ROWS_SQL = f"SELECT DISTINCT {_TRAFFIC_COLS} FROM traffic_rows"
SHAPE_TOUCHES_SQL = with_leads("SELECT * FROM touches")
JOIN_CAMPAIGN_IDS_SQL = with_leads("SELECT * FROM touch_ids")
ADD_MONTH_YEAR_SQL = with_leads("""
SELECT fetch_id, page_no, row_pos, Date, CAST(month(Date) AS BIGINT) AS Month, CAST(year(Date) AS BIGINT) AS Year
FROM touches""")
EXTRACT_MOBILE_SQL = f"""
SELECT DISTINCT fetch_id, page_no, row_pos, pnm_parameter, {_MOBILE.format(c='pnm_parameter')} AS Mobile
FROM traffic_rows"""
PARSE_REPORT_DATE_SQL = """
SELECT DISTINCT report_date, CAST(strptime(report_date, '%Y%m%d') AS DATE) AS Date FROM traffic_rows"""
BIMONTH_PERIOD_SQL = """
SELECT report_date, date, CAST(year(date) AS INT) AS year, CAST((month(date) - 1) // 2 + 1 AS INT) AS period,
       make_date(year(date), ((month(date) - 1) // 2) * 2 + 1, 1) AS bucket_start
FROM (SELECT DISTINCT report_date, CAST(strptime(report_date, '%Y%m%d') AS DATE) AS date FROM traffic_rows) d"""
EXPAND_TO_BUCKETS_SQL = """
SELECT range_start, range_end,
       make_date(year(s), ((month(s) - 1) // 2) * 2 + 1, 1) AS widened_start,
       CAST(make_date(year(e), ((month(e) - 1) // 2) * 2 + 1, 1) + INTERVAL 2 MONTH - INTERVAL 1 DAY AS DATE)
         AS widened_end
FROM (SELECT DISTINCT range_start, range_end, CAST(range_start AS DATE) AS s, CAST(range_end AS DATE) AS e
      FROM campaign_id_pages) r"""
SOURCE_MEDIUM_SQL = """
SELECT DISTINCT session_source, session_medium, session_source || ' / ' || session_medium AS Source_Medium
FROM traffic_rows"""
PARSE_CRM_DATE_SQL = f"SELECT line_no, created_date, CAST({_CRM_CREATED} AS TIMESTAMP) AS created FROM crm_opportunities"
PARSE_DAYFIRST_DATE_SQL = """
SELECT 'ne' AS side, line_no, date AS raw_date, CAST(try_strptime(date, '%d-%m-%Y') AS DATE) AS day FROM customer_types
UNION ALL
SELECT 'bhk', line_no, opp_created_date, CAST(try_strptime(opp_created_date, '%d-%m-%Y') AS DATE) FROM package_bookings"""
CRM_STATUS_RANK_SQL = f"SELECT DISTINCT status, CAST({_CRANK.format(c='status')} AS INT) AS rank FROM crm_opportunities"
MERGE_STATUS_RANK_SQL = f"SELECT DISTINCT Status, CAST({_MRANK.format(c='Status')} AS INT) AS rank FROM stored_leads"
KEY_AS_STRING_SQL = "SELECT line_no, CAST(mobile AS VARCHAR) AS key FROM crm_opportunities"
SCAN_CRM_CSV_SQL = """
SELECT line_no, created_date, mobile AS Mobile, status AS Status, shifting_type AS Shifting_Type FROM crm_opportunities"""
SCAN_SIDE_CSV_SQL = """
SELECT 'ne' AS side, line_no, lead_mobile AS Mobile, date AS raw_date, customer_type AS attribute FROM customer_types
UNION ALL
SELECT 'bhk', line_no, mobile, opp_created_date, package_name FROM package_bookings"""
PROJECT_SIDE_COLUMNS_SQL = """
SELECT line_no, lead_mobile AS Mobile, date AS DATE, customer_type AS CUSTOMER_TYPE FROM customer_types"""
QUARANTINE_REPORT_ROWS_SQL = f"""
SELECT DISTINCT fetch_id, page_no, row_pos, pnm_parameter,
       CASE WHEN pnm_parameter IN ('(not set)', '') THEN 'untracked' ELSE 'no_mobile' END AS reason
FROM traffic_rows
WHERE pnm_parameter IN ('(not set)', '') OR {_MOBILE.format(c='pnm_parameter')} IS NULL"""
QUARANTINE_CRM_ROWS_SQL = f"""
SELECT line_no, 'no_key' AS reason, mobile, created_date FROM crm_opportunities WHERE mobile IS NULL OR mobile = ''
UNION ALL
SELECT line_no, 'bad_key', mobile, created_date FROM crm_opportunities
WHERE mobile <> '' AND NOT regexp_full_match(mobile, '[0-9]{{10}}')
UNION ALL
SELECT line_no, 'bad_date', mobile, created_date FROM crm_opportunities WHERE {_CRM_CREATED} IS NULL"""
ROLLUP_SESSIONS_SQL = """
SELECT CAST(event_ts AS DATE) AS report_date, pnm_parameter, first_user_campaign, session_source, session_medium,
       session_campaign, ad_content, operating_system,
       CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT CASE WHEN is_engaged THEN session_id END) AS BIGINT) AS engaged_sessions
FROM hit_events
GROUP BY ALL"""
VALIDATE_UPSERT_BATCH_SQL = with_leads("""
SELECT 'null_key' AS rule, Mobile, Month, Year, CAST(NULL AS BIGINT) AS row_count, CAST(NULL AS VARCHAR) AS column_name
FROM leads WHERE Mobile IS NULL OR Month IS NULL OR Year IS NULL
UNION ALL
SELECT 'duplicate_key', Mobile, Month, Year, CAST(count(*) AS BIGINT), NULL FROM leads
WHERE Mobile IS NOT NULL AND Month IS NOT NULL AND Year IS NOT NULL
GROUP BY Mobile, Month, Year HAVING count(*) > 1
UNION ALL
SELECT 'null_date', Mobile, Month, Year, NULL, NULL FROM leads WHERE Date IS NULL""")

CAMPAIGN_ID_CONFLICTS_SQL = with_leads("""
SELECT p.role, p.campaign_name, p.campaign_id, p.first_fetch_id, p.last_fetch_id, p.row_count, n.id_count
FROM (SELECT role, campaign_name, campaign_id, min(fetch_id) AS first_fetch_id, max(fetch_id) AS last_fetch_id,
             CAST(count(*) AS BIGINT) AS row_count
      FROM (SELECT 'first_user' AS role, first_user_campaign AS campaign_name, first_user_campaign_id AS campaign_id,
                   fetch_id FROM (SELECT DISTINCT * FROM page_rows) d
            UNION ALL
            SELECT 'session', session_campaign, session_campaign_id, fetch_id
            FROM (SELECT DISTINCT * FROM page_rows) d) s
      GROUP BY role, campaign_name, campaign_id) p
JOIN (SELECT role, campaign_name, CAST(count(*) AS BIGINT) AS id_count
      FROM (SELECT DISTINCT * FROM (
              SELECT 'first_user' AS role, first_user_campaign AS campaign_name, first_user_campaign_id AS campaign_id
              FROM page_rows
              UNION ALL SELECT 'session', session_campaign, session_campaign_id FROM page_rows) u) s
      GROUP BY role, campaign_name HAVING count(*) > 1) n
  ON n.role = p.role AND n.campaign_name IS NOT DISTINCT FROM p.campaign_name""")
LEAD_KPIS_BY_OS_AND_BUCKET_SQL = with_leads(_kpis(
    "(SELECT *, CAST((Month - 1) // 2 + 1 AS INT) AS bucket FROM leads) v", "Operating_System, Year, bucket"))

JOIN_CRM_SAME_BUCKET_SQL = with_leads(f"""
SELECT l.PnM_Parameter, l.Date, l.First_User_Campaign, l.First_User_Campaign_ID, l.Sessions, l.Source_Medium,
       l.Session_Campaign, l.Session_Campaign_ID, l.Engaged_Sessions, l.Keyword, l.Operating_System, l.Mobile,
       l.Final_Source, l.Final_Source_Campaign_ID,
       coalesce(w.Status, 'Not Found') AS Status, coalesce(w.Shifting_Type, 'Not Found') AS Shifting_Type,
       l.Month, l.Year
FROM leads l LEFT JOIN crm_best w
  ON w.Mobile = l.Mobile AND w.bucket_year = l.Year AND w.bucket = (l.Month - 1) // 2 + 1""")
STAGE_BATCH_SQL = BUILD_LEADS_SQL
ENSURE_TABLE_SQL = """
SELECT 'stored_leads' AS table_name, false AS created, CAST(count(*) AS BIGINT) AS row_count FROM stored_leads"""


def _as_text(columns: list[str]) -> str:
    """Columns as an exported CSV reads back: text, with empty strings and nulls both null."""
    return ", ".join(f"NULLIF(CAST({c} AS VARCHAR), '') AS {c}" for c in columns)


_KPI_VIEW = "WHERE Date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30' AND Operating_System IN ('Android', 'iOS')"
EXPORT_LEADS_CSV_SQL = with_leads(f"SELECT {_as_text(LEAD_COLUMNS)} FROM leads {_KPI_VIEW}")
EXPORT_ENRICHED_CSV_SQL = with_leads(
    f"SELECT {_as_text(LEAD_COLUMNS + ATTRIBUTE_COLUMNS)} FROM enriched {_KPI_VIEW}")

# ---- kept batches, statuses without traffic, campaigns ----------------------------------------------

_TOUCH_LEADS = ", ".join(c for c in LEAD_COLUMNS if c not in CRM_COLUMNS)
_ATTRIBUTES = ", ".join(ATTRIBUTE_COLUMNS)
PUBLISH_WITHOUT_CRM_SQL = with_leads(f"""
SELECT {", ".join(f"s.{c}" if c in (*MERGE_KEYS, *CRM_COLUMNS)
                  else f"CASE WHEN e.Date > s.Date THEN coalesce(s.{c}, e.{c}) ELSE s.{c} END AS {c}" if c in ATTRIBUTE_COLUMNS
                  else f"CASE WHEN e.Date > s.Date THEN e.{c} ELSE s.{c} END AS {c}"
                  for c in LEAD_COLUMNS + ATTRIBUTE_COLUMNS)}
FROM stored_enriched_leads s LEFT JOIN enriched e ON e.Mobile = s.Mobile AND e.Month = s.Month AND e.Year = s.Year
UNION ALL
SELECT * REPLACE (NULL AS Status, NULL AS Shifting_Type) FROM (SELECT {_LEADS}, {_ATTRIBUTES} FROM enriched) e
WHERE NOT EXISTS (SELECT 1 FROM stored_enriched_leads s
                  WHERE e.Mobile = s.Mobile AND e.Month = s.Month AND e.Year = s.Year)""")
REFRESH_STORED_STATUS_SQL = with_leads(f"""
SELECT s.* EXCLUDE (new_status, new_type, wins) REPLACE (
                    CASE WHEN wins THEN new_status ELSE Status END AS Status,
                    CASE WHEN wins THEN new_type ELSE Shifting_Type END AS Shifting_Type)
FROM (SELECT s.*, coalesce(w.Status, 'Not Found') AS new_status, coalesce(w.Shifting_Type, 'Not Found') AS new_type,
             w.Mobile IS NOT NULL AND {_MRANK.format(c="coalesce(w.Status, 'Not Found')")} >= {_MRANK.format(c='s.Status')} AS wins
      FROM stored_leads s LEFT JOIN crm_latest w ON w.Mobile = s.Mobile) s""")
BACKFILL_TOUCH_LEADS_SQL = with_leads(f"""
SELECT {_TOUCH_LEADS} FROM (
  SELECT *, row_number() OVER (PARTITION BY Mobile, Month, Year ORDER BY Date DESC, fetch_id) AS last_one FROM (
    SELECT *, CAST(month(Date) AS BIGINT) AS Month, CAST(year(Date) AS BIGINT) AS Year,
           row_number() OVER (PARTITION BY fetch_id, Mobile, year(Date), (month(Date) - 1) // 2
                              ORDER BY Date, page_no, row_pos) AS first_one
    FROM credited_touches) WHERE first_one = 1) WHERE last_one = 1""")

# Upserts of the kept batches one run after another: `stored` holds the table's row of each key after each run.
_RUNS = f"""
WITH RECURSIVE batches AS (
  SELECT DISTINCT run_id, {_LEADS}, {_MRANK.format(c='Status')} AS rank FROM published_batches
),
turns AS (SELECT *, row_number() OVER (PARTITION BY Mobile, Month, Year ORDER BY run_id) AS turn FROM batches),
stored AS (
  SELECT *, Status AS old_status, rank AS old_rank, false AS won FROM turns WHERE turn = 1
  UNION ALL
  SELECT {", ".join(f"CASE WHEN w THEN b_{c} ELSE {c} END" for c in ["run_id", *LEAD_COLUMNS, "rank"])},
         turn + 1, Status, rank, w
  FROM (SELECT s.*, {", ".join(f"b.{c} AS b_{c}" for c in ["run_id", *LEAD_COLUMNS, "rank"])},
               b.Date > s.Date OR (b.Date = s.Date AND b.rank >= s.rank) AS w
        FROM stored s JOIN turns b ON b.Mobile = s.Mobile AND b.Month = s.Month AND b.Year = s.Year AND b.turn = s.turn + 1)
)"""
RESTORE_STORED_LEADS_SQL = f"""{_RUNS}
SELECT {_LEADS}, run_id FROM stored
QUALIFY row_number() OVER (PARTITION BY Mobile, Month, Year ORDER BY turn DESC) = 1"""
LEAD_STATUS_DRIFT_SQL = f"""{_RUNS}
SELECT Mobile, Month, Year, arg_min_null(Status, turn) AS first_status, arg_max_null(Status, turn) AS last_status,
       count(*) FILTER (won AND old_status <> Status) AS status_changes,
       count(*) FILTER (won AND old_status <> Status AND rank > old_rank) AS raised,
       count(*) FILTER (won AND old_status <> Status AND rank < old_rank) AS lowered,
       count(*) FILTER (won AND old_status <> Status AND rank = old_rank) AS same_rank
FROM stored GROUP BY Mobile, Month, Year"""
CREDIT_OPPORTUNITIES_SQL = with_leads(f"""
SELECT c.line_no, c.opportunity_id, c.mobile AS Mobile, CAST({_CRM_CREATED} AS TIMESTAMP) AS created, c.status,
       t.Date AS touch_date, t.Final_Source, t.Final_Source_Campaign_ID,
       CAST(date_diff('day', t.Date, CAST({_CRM_CREATED} AS DATE)) AS INT) AS days_since_touch
FROM crm_opportunities c LEFT JOIN credited_touches t ON t.Mobile = c.mobile AND t.Date <= CAST({_CRM_CREATED} AS DATE)
QUALIFY row_number() OVER (PARTITION BY c.line_no ORDER BY t.Date DESC, t.fetch_id, t.page_no, t.row_pos) = 1""")
CAMPAIGN_PERFORMANCE_SQL = with_leads("""
SELECT r.*, CAST(coalesce(l.total_leads, 0) AS BIGINT) AS total_leads,
       CAST(coalesce(l.total_conversions, 0) AS BIGINT) AS total_conversions
FROM (SELECT Final_Source, CAST(left(report_date, 4) AS BIGINT) AS Year, CAST(report_date[5:6] AS BIGINT) AS Month,
             CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(engaged_sessions) AS BIGINT) AS engaged_sessions
      FROM (SELECT *, CASE WHEN first_name <> 'NA' THEN first_name WHEN contains(session_name, 'Brand') THEN 'FT_Organic'
                           ELSE session_name END AS Final_Source
            FROM (SELECT *, CASE WHEN first_user_campaign IN (FROM placeholders) THEN 'NA' ELSE first_user_campaign END AS first_name,
                         CASE WHEN session_campaign IN (FROM placeholders) THEN 'NA' ELSE session_campaign END AS session_name
                  FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM tracked)
                  QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY report_date, pnm_parameter, first_user_campaign,
                    session_source, session_medium, session_campaign, gtes_mobile, ad_content, operating_system)))
      GROUP BY ALL) r
LEFT JOIN (SELECT Final_Source, Year, Month, count(DISTINCT Mobile) AS total_leads,
                  count(DISTINCT Mobile) FILTER (Status = 'Converted') AS total_conversions
           FROM leads GROUP BY ALL) l USING (Final_Source, Year, Month)""")
RECOVER_CRM_MATCHES_SQL = with_leads("""
, lead_numbers AS (SELECT DISTINCT Mobile AS lead FROM identified),
unmatched AS (
  SELECT line_no, opportunity_id, mobile, coalesce(CASE WHEN length(digits) = 12 AND digits[1:2] = '91' THEN digits[3:] ELSE digits END, '') AS number
  FROM (SELECT *, regexp_replace(regexp_replace(mobile, '\\.0$', ''), '[^0-9]', '', 'g') AS digits FROM crm_opportunities)
  WHERE mobile IS NULL OR mobile NOT IN (FROM lead_numbers)),
near AS (
  SELECT number, bool_or(number = lead) AS same, count(*) AS n, min(lead) AS lead
  FROM (SELECT DISTINCT number FROM unmatched) JOIN lead_numbers ON damerau_levenshtein(number, lead) <= 1 GROUP BY number)
SELECT line_no, opportunity_id, mobile, number,
       CASE WHEN same THEN 'spelling' WHEN n = 1 THEN 'slip' WHEN n > 1 THEN 'ambiguous' ELSE 'none' END AS match,
       CAST(CASE WHEN same THEN 1 ELSE coalesce(n, 0) END AS BIGINT) AS candidates,
       CASE WHEN same THEN number WHEN n = 1 THEN lead END AS lead_mobile
FROM unmatched LEFT JOIN near USING (number)""")
LEAD_STATUS_HISTORY_SQL = f"""{_RUNS}
SELECT Mobile, Month, Year, Status, run_id AS from_run, lead(run_id) OVER later AS to_run,
       published_at AS valid_from, lead(published_at) OVER later AS valid_to
FROM (SELECT * FROM stored JOIN (SELECT DISTINCT run_id, published_at FROM published_batches) USING (run_id)
      WHERE turn = 1 OR won AND old_status IS DISTINCT FROM Status)
WINDOW later AS (PARTITION BY Mobile, Month, Year ORDER BY run_id)"""
TIME_TO_CONVERSION_SQL = """
WITH found AS (
  SELECT min(Date) AS start, arg_min_null(Final_Source, run_id) AS Final_Source,
         CAST(min(published_at) FILTER (Status = 'Converted') AS DATE) AS converted, CAST(max(published_at) AS DATE) AS seen
  FROM published_batches GROUP BY Mobile, Month, Year),
timed AS (SELECT *, greatest(coalesce(converted, seen) - start, 0) AS days FROM found),
curve AS (
  SELECT Final_Source, CAST(days AS INT) AS days, count(converted) AS conversions,
         (SELECT count(*) FROM timed o WHERE o.Final_Source IS NOT DISTINCT FROM t.Final_Source AND o.days >= t.days) AS at_risk
  FROM timed t GROUP BY Final_Source, days)
SELECT Final_Source, days, at_risk, conversions,
       1 - product(1 - conversions / at_risk) OVER (PARTITION BY Final_Source ORDER BY days) AS converted_share
FROM curve WHERE conversions > 0"""
KPIS_FOR_ANY_RANGE_SQL = with_leads("""
, days AS (SELECT DISTINCT Date AS day FROM leads),
firsts AS (   -- of each number from each day on
  SELECT day, Mobile, min(Date) AS any_row, min(Date) FILTER (Status = 'Converted') AS converted, min(Date) FILTER (Status = 'Not Found') AS missed
  FROM days JOIN leads ON Date >= day GROUP BY day, Mobile),
counts AS (
  SELECT day, first, count(*) FILTER (kpi = 'any_row') AS total, count(*) FILTER (kpi = 'converted') AS converted,
         count(*) FILTER (kpi = 'missed') AS missed
  FROM (UNPIVOT firsts ON any_row, converted, missed INTO NAME kpi VALUE first) GROUP BY day, first)
SELECT s.day AS start_date, e.day AS end_date, CAST(sum(total) AS BIGINT) AS total_leads, CAST(sum(converted) AS BIGINT) AS total_conversions,
       sum(converted) / sum(total) * 100 AS conversion_rate, CAST(sum(missed) AS BIGINT) AS not_found_count
FROM days s JOIN days e ON s.day <= e.day JOIN counts c ON c.day = s.day AND c.first <= e.day GROUP BY s.day, e.day""")
RESOLVE_PEOPLE_SQL = f"""
WITH RECURSIVE pairs AS (SELECT DISTINCT user_key, {_MOBILE.format(c='pnm_parameter')} AS Mobile FROM hit_events),
own AS (SELECT * FROM pairs WHERE Mobile IS NOT NULL QUALIFY count(*) OVER (PARTITION BY Mobile) <= 20),
reached AS (
  SELECT DISTINCT user_key, user_key AS other FROM pairs
  UNION SELECT r.user_key, b.user_key FROM reached r JOIN own a ON a.user_key = r.other JOIN own b ON b.Mobile = a.Mobile),
people AS (SELECT user_key, min(other) AS person, count(*) AS person_keys FROM reached GROUP BY user_key)
SELECT user_key, person, person_keys, coalesce(person_mobiles, 0) AS person_mobiles
FROM people LEFT JOIN (SELECT person, count(DISTINCT Mobile) AS person_mobiles FROM own JOIN people USING (user_key) GROUP BY person) USING (person)"""
