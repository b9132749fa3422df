"""Reference SQL (DuckDB dialect) for the jobs whose result is fully
determined by their inputs.

Each constant computes, over views named after the tables
(``access_lines``, ``traffic``, ``quick_rollup``, ``dim_login``,
``dim_ipaddress``, ``dim_httpstatus``, ``run_log``), what the job of the
same name returns.  The statements are written independently of the Spark
code - plain SQL with regular expressions and integer epoch arithmetic - and
the tests compare the two.  Jobs whose result is open by design (new ids,
estimates, wall-clock times) have none.
"""

# Unicode White_Space characters: they separate the fields of a log line.
WHITE_SPACE = (r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}")


def _site_key(col: str) -> str:
    host = f"split_part({col}, '/', 1)"
    cut = f"regexp_replace({host}, '(?s)[-.]{{2}}.*', '')"
    test = f"regexp_matches({cut}, '(?s)^[a-zA-Z0-9]([a-zA-Z0-9.-]*[a-zA-Z0-9])?.[a-zA-Z]{{2}}')"
    return (f"(CASE WHEN {test} THEN regexp_extract({host}, '(?s)([^.]*[.])?[^.]*$') "
            f"ELSE {host} END)")


def _secs(col: str) -> str:
    return f"CAST(floor({col}) AS BIGINT)"


def _day(col: str) -> str:
    return f"(DATE '1970-01-01' + CAST({_secs(col)} // 86400 AS INTEGER))"


def _hour(col: str) -> str:
    return f"({_secs(col)} // 3600)"


# Lines with their final CR removed, quotes escaped and split into fields.
_FIELDS = f"""
stripped AS (
  SELECT numproxy, file_name, line_no,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value
  FROM access_lines
),
split AS (
  SELECT *, regexp_extract_all(regexp_replace(value, '[''"]', '&quot', 'g'), '[^{WHITE_SPACE}]+') AS f
  FROM stripped
),
checked AS (
  SELECT *,
    CASE WHEN value = '' THEN NULL
         WHEN len(f) < 10 THEN 'too_few_fields'
         WHEN NOT regexp_full_match(f[1], '[0-9]{{1,10}}([.][0-9]{{1,3}})?') THEN 'bad_date'
         WHEN NOT regexp_full_match(f[5], '-?[0-9]+') OR TRY_CAST(f[5] AS BIGINT) IS NULL THEN 'bad_size'
    END AS reason
  FROM split
),
parsed AS (
  SELECT numproxy, file_name, line_no, CAST(f[1] AS DECIMAL(13,3)) AS date, f[3] AS ipaddress,
         f[4] AS httpstatus, CAST(f[5] AS BIGINT) AS sizeinbytes, f[6] AS method, f[7] AS site,
         f[8] AS login, f[10] AS mime
  FROM checked WHERE value <> '' AND reason IS NULL
)"""

_WATERMARK = """
marks AS (SELECT numproxy, max(date) AS watermark FROM traffic GROUP BY numproxy),
batch AS (
  SELECT p.* FROM parsed p LEFT JOIN marks m USING (numproxy)
  WHERE m.watermark IS NULL OR p.date >= m.watermark
)"""

_ENCODED = """
login_ids AS (SELECT name, min(id) AS id FROM dim_login GROUP BY name),
ip_ids AS (SELECT name, min(id) AS id FROM dim_ipaddress GROUP BY name),
status_ids AS (SELECT name, min(id) AS id FROM dim_httpstatus GROUP BY name),
encoded AS (
  SELECT b.date, i.id AS ipaddress, l.id AS login, s.id AS httpstatus, b.sizeinbytes, b.site,
         b.method, b.mime, b.numproxy, """ + _day("b.date") + """ AS day
  FROM batch b
  LEFT JOIN ip_ids i ON b.ipaddress = i.name
  LEFT JOIN login_ids l ON b.login = l.name
  LEFT JOIN status_ids s ON b.httpstatus = s.name
)"""

DROP_BLANK_LINES_SQL = """
WITH stripped AS (
  SELECT numproxy, file_name, line_no,
         CASE WHEN suffix(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS value
  FROM access_lines
)
SELECT numproxy, file_name, line_no, value FROM stripped WHERE value <> ''
"""

ESCAPE_QUOTES_SQL = """
SELECT numproxy, file_name, line_no, regexp_replace(value, '[''"]', '&quot', 'g') AS value
FROM access_lines
"""

SPLIT_FIELDS_SQL = f"""
SELECT numproxy, file_name, line_no, regexp_extract_all(value, '[^{WHITE_SPACE}]+') AS fields,
       CAST(len(regexp_extract_all(value, '[^{WHITE_SPACE}]+')) AS INTEGER) AS n_fields
FROM access_lines
"""

PARSE_ACCESS_LOG_SQL = f"WITH {_FIELDS}\nSELECT * FROM parsed"

SPLIT_REJECTS_SQL = f"""WITH {_FIELDS}
SELECT numproxy, file_name, line_no, value, reason FROM checked
WHERE value <> '' AND reason IS NOT NULL
"""

REJECT_REPORT_SQL = f"""WITH {_FIELDS}
SELECT numproxy, file_name, reason, count(*) AS rejected, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no
FROM checked WHERE value <> '' AND reason IS NOT NULL
GROUP BY numproxy, file_name, reason
"""

USER_SITE_HOUR_FROM_LOGS_SQL = f"""WITH {_FIELDS}
SELECT numproxy, min(date) AS date, {_site_key('site')} AS site, login, ipaddress, httpstatus,
       CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes
FROM parsed
GROUP BY numproxy, {_site_key('site')}, {_hour('date')}, login, ipaddress, httpstatus
"""

FILTER_NEW_RECORDS_SQL = f"WITH {_FIELDS}, {_WATERMARK}\nSELECT * FROM batch"

LATE_ROWS_REPORT_SQL = f"""WITH {_FIELDS},
marks AS (SELECT numproxy, max(date) AS watermark FROM traffic GROUP BY numproxy),
flagged AS (
  SELECT p.numproxy, p.date, m.watermark, (m.watermark IS NOT NULL AND p.date < m.watermark) AS late
  FROM parsed p LEFT JOIN marks m USING (numproxy)
)
SELECT numproxy, count(*) AS accepted, count(*) FILTER (WHERE late) AS late,
       min(date) FILTER (WHERE late) AS first_late, max(date) FILTER (WHERE late) AS last_late,
       max(watermark) AS watermark
FROM flagged GROUP BY numproxy
"""

DISTINCT_VALUES_SQL = f"""WITH {_FIELDS}, {_WATERMARK}
SELECT DISTINCT 'httpstatus' AS column_name, httpstatus AS value FROM batch
UNION SELECT DISTINCT 'ipaddress', ipaddress FROM batch
UNION SELECT DISTINCT 'login', login FROM batch
"""

BATCH_IP_LOOKUP_SQL = f"""WITH {_FIELDS}, {_WATERMARK},
addresses AS (SELECT DISTINCT ipaddress AS name FROM batch)
SELECT d.id, a.name FROM addresses a LEFT JOIN dim_ipaddress d ON d.name = a.name
"""

ENCODE_TRAFFIC_SQL = f"WITH {_FIELDS}, {_WATERMARK}, {_ENCODED}\nSELECT * FROM encoded"

# Multiset difference: number the copies of each row on both sides and keep
# the batch copies whose number exceeds the stored count.
REPLAY_GUARD_SQL = f"""WITH {_FIELDS}, {_WATERMARK}, {_ENCODED},
firsts AS (SELECT numproxy, min(date) AS first FROM encoded GROUP BY numproxy),
stored AS (
  SELECT t.date, t.ipaddress, t.login, t.httpstatus, t.sizeinbytes, t.site, t.method, t.mime,
         t.numproxy, t.day
  FROM traffic t JOIN firsts f ON t.numproxy = f.numproxy AND t.date >= f.first
),
stored_counts AS (
  SELECT date, ipaddress, login, httpstatus, sizeinbytes, site, method, mime, numproxy, day,
         count(*) AS s
  FROM stored GROUP BY ALL
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY date, ipaddress, login, httpstatus, sizeinbytes, site,
                                            method, mime, numproxy, day) AS copy
  FROM encoded
)
SELECT n.date, n.ipaddress, n.login, n.httpstatus, n.sizeinbytes, n.site, n.method, n.mime,
       n.numproxy, n.day
FROM numbered n LEFT JOIN stored_counts c
  ON n.date IS NOT DISTINCT FROM c.date AND n.ipaddress IS NOT DISTINCT FROM c.ipaddress
 AND n.login IS NOT DISTINCT FROM c.login AND n.httpstatus IS NOT DISTINCT FROM c.httpstatus
 AND n.sizeinbytes IS NOT DISTINCT FROM c.sizeinbytes AND n.site IS NOT DISTINCT FROM c.site
 AND n.method IS NOT DISTINCT FROM c.method AND n.mime IS NOT DISTINCT FROM c.mime
 AND n.numproxy IS NOT DISTINCT FROM c.numproxy AND n.day IS NOT DISTINCT FROM c.day
WHERE n.copy > coalesce(c.s, 0)
"""

HIGH_WATERMARK_SQL = "SELECT numproxy, max(date) AS watermark FROM traffic GROUP BY numproxy"

SCOPE_PROXY_SQL = "SELECT * FROM traffic WHERE numproxy = 1"

READ_STORE_TABLE_SQL = "SELECT * FROM traffic"

LAST_ROLLUP_DAY_SQL = f"""
SELECT numproxy, (max({_secs('date')}) // 86400) * 86400 AS last_day
FROM quick_rollup GROUP BY numproxy
"""

FILTER_ROLLUP_WINDOW_SQL = f"""
WITH cursors AS (
  SELECT numproxy, (max({_secs('date')}) // 86400) * 86400 AS last_day
  FROM quick_rollup GROUP BY numproxy
)
SELECT t.* FROM traffic t LEFT JOIN cursors c USING (numproxy)
WHERE c.last_day IS NULL OR t.date >= c.last_day
"""

ROLLUP_USER_HOUR_SQL = f"""
SELECT numproxy, min(date) AS date, {_site_key('site')} AS site, login, ipaddress, httpstatus,
       CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes, 1 AS par
FROM traffic
GROUP BY numproxy, {_site_key('site')}, {_hour('date')}, login, ipaddress, httpstatus
"""

ROLLUP_SITE_SQL = f"""
SELECT numproxy, date, {_site_key('site')} AS site, CAST(0 AS BIGINT) AS login,
       CAST(0 AS BIGINT) AS ipaddress, CAST(NULL AS BIGINT) AS httpstatus,
       CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes, 2 AS par
FROM traffic GROUP BY numproxy, date, site
"""

ROLLUP_SITE_HOUR_SQL = f"""
SELECT numproxy, min(date) AS date, {_site_key('site')} AS site,
       CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes
FROM traffic GROUP BY numproxy, {_site_key('site')}, {_hour('date')}
"""

COMBINE_ROLLUPS_SQL = f"""
WITH both_grains AS (
  SELECT min(date) AS date, login, ipaddress, CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes,
         {_site_key('site')} AS site, httpstatus, 1 AS par, numproxy
  FROM traffic
  GROUP BY numproxy, {_site_key('site')}, {_hour('date')}, login, ipaddress, httpstatus
  UNION ALL
  SELECT date, 0, 0, CAST(sum(sizeinbytes) AS BIGINT), {_site_key('site')}, NULL, 2, numproxy
  FROM traffic GROUP BY numproxy, date, site
)
SELECT *, {_day('date')} AS day FROM both_grains
"""

_NAMES = """
login_names AS (SELECT id, min(name) AS name FROM dim_login GROUP BY id),
ip_names AS (SELECT id, min(name) AS name FROM dim_ipaddress GROUP BY id),
status_names AS (SELECT id, min(name) AS name FROM dim_httpstatus GROUP BY id)"""

DECODE_TRAFFIC_SQL = f"""WITH {_NAMES}
SELECT t.date, t.numproxy, t.day, i.name AS ipaddress, l.name AS login, s.name AS httpstatus,
       t.sizeinbytes, t.site, t.method, t.mime
FROM traffic t
LEFT JOIN ip_names i ON t.ipaddress = i.id
LEFT JOIN login_names l ON t.login = l.id
LEFT JOIN status_names s ON t.httpstatus = s.id
"""


def _audit(label: str, dim: str, column: str) -> str:
    return f"""
SELECT '{label}' AS dictionary,
  (SELECT count(*) FROM {dim}) AS entries,
  (SELECT count(*) FROM (SELECT name FROM {dim} GROUP BY name HAVING count(DISTINCT id) > 1)) AS duplicated_names,
  (SELECT count(*) FROM traffic WHERE {column} IS NULL) AS null_refs,
  (SELECT count(*) FROM traffic t WHERE t.{column} IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.id = t.{column})) AS orphan_refs,
  (SELECT count(*) FROM {dim} d WHERE NOT EXISTS (SELECT 1 FROM traffic t WHERE t.{column} = d.id)) AS unused_entries"""


DICTIONARY_AUDIT_SQL = (_audit("login", "dim_login", "login") + "\nUNION ALL"
                        + _audit("ipaddress", "dim_ipaddress", "ipaddress") + "\nUNION ALL"
                        + _audit("httpstatus", "dim_httpstatus", "httpstatus"))

ROLLUP_RECONCILE_SQL = f"""
WITH sums AS (
  SELECT numproxy, {_day('date')} AS day, sizeinbytes AS t, 0 AS p1, 0 AS p2 FROM traffic
  UNION ALL
  SELECT numproxy, {_day('date')}, 0, CASE WHEN par = 1 THEN sizeinbytes ELSE 0 END,
         CASE WHEN par = 2 THEN sizeinbytes ELSE 0 END FROM quick_rollup
),
totals AS (
  SELECT numproxy, day, CAST(sum(t) AS BIGINT) AS traffic_bytes, CAST(sum(p1) AS BIGINT) AS par1_bytes,
         CAST(sum(p2) AS BIGINT) AS par2_bytes
  FROM sums GROUP BY numproxy, day
)
SELECT *, (traffic_bytes = par1_bytes AND par1_bytes = par2_bytes) AS consistent FROM totals
"""

LOGIN_DAILY_FROM_ROLLUP_SQL = f"""
SELECT numproxy, {_day('date')} AS day, login, CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes,
       count(*) AS entries
FROM quick_rollup WHERE par = 1 GROUP BY ALL
"""

LOGIN_SITE_DAILY_FROM_ROLLUP_SQL = f"""
SELECT numproxy, {_day('date')} AS day, login, site, CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes,
       count(*) AS entries
FROM quick_rollup WHERE par = 1 GROUP BY ALL
"""

SITE_DAILY_FROM_ROLLUP_SQL = f"""
SELECT numproxy, {_day('date')} AS day, site, CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes,
       count(*) AS entries
FROM quick_rollup WHERE par = 2 GROUP BY ALL
"""

RUN_HISTORY_SQL = """
WITH runs AS (
  SELECT datestart, message, max(CASE WHEN dateend <> -62135596800 THEN dateend END) AS dateend,
         count(*) AS rows
  FROM run_log GROUP BY datestart, message
)
SELECT datestart, message, dateend, dateend - datestart AS seconds,
  CASE WHEN regexp_full_match(message, '[0-9]+ entries read, of which new [0-9]+ added')
       THEN TRY_CAST(regexp_extract(message, '^([0-9]+)', 1) AS BIGINT) END AS entries_read,
  CASE WHEN regexp_full_match(message, '[0-9]+ entries read, of which new [0-9]+ added')
       THEN TRY_CAST(regexp_extract(message, 'new ([0-9]+) added', 1) AS BIGINT) END AS entries_added,
  rows
FROM runs
"""

LARGEST_TRANSFERS_SQL = """
SELECT * FROM traffic
WHERE sizeinbytes >= (
  SELECT min(sizeinbytes) FROM (
    SELECT sizeinbytes FROM traffic WHERE sizeinbytes IS NOT NULL ORDER BY sizeinbytes DESC LIMIT 100))
"""

HOURLY_LOAD_PROFILE_SQL = f"""
SELECT numproxy, CAST({_hour('date')} % 24 AS INTEGER) AS hour, count(*) AS requests,
       CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes, count(DISTINCT {_day('date')}) AS days
FROM traffic GROUP BY 1, 2
"""

STATUS_SUMMARY_SQL = f"""WITH {_NAMES}
SELECT t.numproxy, s.name AS httpstatus, count(*) AS requests,
       CAST(sum(t.sizeinbytes) AS BIGINT) AS sizeinbytes
FROM traffic t LEFT JOIN status_names s ON t.httpstatus = s.id GROUP BY 1, 2
"""

CACHE_HIT_RATIO_SQL = f"""WITH {_NAMES},
flagged AS (
  SELECT t.numproxy, {_day('t.date')} AS day, t.sizeinbytes,
         coalesce(contains(upper(split_part(s.name, '/', 1)), 'HIT'), false) AS hit
  FROM traffic t LEFT JOIN status_names s ON t.httpstatus = s.id
),
agg AS (
  SELECT numproxy, day, count(*) AS requests, count(*) FILTER (WHERE hit) AS hits,
         CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes,
         CAST(coalesce(sum(sizeinbytes) FILTER (WHERE hit), 0) AS BIGINT) AS hit_bytes
  FROM flagged GROUP BY numproxy, day
)
SELECT *, CAST(hits AS DOUBLE) / requests AS hit_ratio,
       CASE WHEN sizeinbytes <> 0 THEN CAST(hit_bytes AS DOUBLE) / sizeinbytes END AS byte_hit_ratio
FROM agg
"""

DENIED_REQUESTS_SQL = f"""WITH {_NAMES}
SELECT t.numproxy, {_day('t.date')} AS day, l.name AS login, {_site_key('t.site')} AS site,
       count(*) AS denied
FROM traffic t
JOIN status_names s ON t.httpstatus = s.id AND starts_with(s.name, 'TCP_DENIED/')
LEFT JOIN login_names l ON t.login = l.id
GROUP BY 1, 2, 3, 4
"""

MIME_SUMMARY_SQL = """
SELECT numproxy, mime, count(*) AS requests, CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes
FROM traffic GROUP BY 1, 2
"""

METHOD_SUMMARY_SQL = """
SELECT numproxy, method, count(*) AS requests, CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes
FROM traffic GROUP BY 1, 2
"""

LOGIN_IP_PAIRS_SQL = f"""WITH {_NAMES}
SELECT l.name AS login, i.name AS ipaddress, count(*) AS requests, min(t.date) AS first_seen,
       max(t.date) AS last_seen, count(DISTINCT t.numproxy) AS proxies
FROM traffic t
LEFT JOIN login_names l ON t.login = l.id
LEFT JOIN ip_names i ON t.ipaddress = i.id
GROUP BY 1, 2
"""

SITE_FIRST_SEEN_SQL = f"""
SELECT {_site_key('site')} AS site, min(date) AS first_seen, max(date) AS last_seen,
       count(DISTINCT {_day('date')}) AS days_active, count(DISTINCT numproxy) AS proxies,
       count(*) AS requests
FROM traffic GROUP BY 1
"""

PROXY_DAY_SUMMARY_SQL = f"""
SELECT numproxy, {_day('date')} AS day, count(*) AS requests,
       CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes, count(DISTINCT login) AS logins,
       count(DISTINCT ipaddress) AS addresses, count(DISTINCT {_site_key('site')}) AS sites
FROM traffic GROUP BY 1, 2
"""

ANONYMOUS_TRAFFIC_SQL = f"""WITH {_NAMES}
SELECT t.numproxy, {_day('t.date')} AS day, i.name AS ipaddress, count(*) AS requests,
       CAST(sum(t.sizeinbytes) AS BIGINT) AS sizeinbytes
FROM traffic t
JOIN (SELECT DISTINCT id FROM dim_login WHERE name = '-') a ON t.login = a.id
LEFT JOIN ip_names i ON t.ipaddress = i.id
GROUP BY 1, 2, 3
"""

USER_DAILY_BYTES_SQL = f"""WITH {_NAMES}
SELECT t.numproxy, {_day('t.date')} AS day, l.name AS login, count(*) AS requests,
       CAST(sum(t.sizeinbytes) AS BIGINT) AS sizeinbytes
FROM traffic t LEFT JOIN login_names l ON t.login = l.id
GROUP BY 1, 2, 3
"""

TOP_SITES_DAILY_SQL = f"""
WITH per_site AS (
  SELECT numproxy, {_day('date')} AS day, {_site_key('site')} AS site,
         CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes, count(*) AS requests
  FROM traffic GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY numproxy, day
                               ORDER BY sizeinbytes DESC, encode(site)) AS rank
  FROM per_site
)
SELECT numproxy, day, CAST(rank AS INTEGER) AS rank, site, sizeinbytes, requests
FROM ranked WHERE rank <= 10
"""

TOP_USERS_DAILY_SQL = f"""WITH {_NAMES},
per_login AS (
  SELECT t.numproxy, {_day('t.date')} AS day, l.name AS login,
         CAST(sum(t.sizeinbytes) AS BIGINT) AS sizeinbytes, count(*) AS requests
  FROM traffic t JOIN login_names l ON t.login = l.id
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY numproxy, day
                               ORDER BY sizeinbytes DESC, encode(login)) AS rank
  FROM per_login
)
SELECT numproxy, day, CAST(rank AS INTEGER) AS rank, login, sizeinbytes, requests
FROM ranked WHERE rank <= 10
"""

SITE_KEY_SQL = f"SELECT site, {_site_key('site')} AS site_key FROM (SELECT DISTINCT site FROM traffic)"

LOOKS_LIKE_HOSTNAME_SQL = """
SELECT host, regexp_matches(regexp_replace(host, '(?s)[-.]{2}.*', ''),
                            '(?s)^[a-zA-Z0-9]([a-zA-Z0-9.-]*[a-zA-Z0-9])?.[a-zA-Z]{2}') AS is_hostname
FROM (SELECT DISTINCT split_part(site, '/', 1) AS host FROM traffic)
"""

HOUR_BUCKET_SQL = f"""
SELECT date, strftime({_day('date')}, '%Y-%m-%d') || '-' ||
             lpad(CAST({_hour('date')} % 24 AS VARCHAR), 2, '0') AS hour_bucket
FROM (SELECT DISTINCT date FROM traffic)
"""

DAY_FLOOR_SQL = f"""
SELECT date, ({_secs('date')} // 86400) * 86400 AS day_start FROM (SELECT DISTINCT date FROM traffic)
"""

INITIAL_LOAD_SQL = f"""WITH {_FIELDS}
SELECT numproxy, 1 AS par, min(date) AS date, {_site_key('site')} AS site, login, ipaddress,
       httpstatus, CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes
FROM parsed
GROUP BY numproxy, {_site_key('site')}, {_hour('date')}, login, ipaddress, httpstatus
UNION ALL
SELECT numproxy, 2, date, {_site_key('site')}, NULL, NULL, NULL, CAST(sum(sizeinbytes) AS BIGINT)
FROM parsed GROUP BY numproxy, date, site
"""

REJECTS_TREND_SQL = """
SELECT numproxy, day, reason, count(*) AS rejected
FROM (SELECT DISTINCT numproxy, day, reason, file_name, line_no FROM rejects)
GROUP BY numproxy, day, reason
"""

USER_SESSIONS_SQL = """
WITH requests AS (
    SELECT d.name AS login, t.date, t.sizeinbytes
    FROM traffic t JOIN dim_login d ON t.login = d.id WHERE d.name <> '-'),
marked AS (
    SELECT *, CASE WHEN date - lag(date) OVER (PARTITION BY login ORDER BY date) > 1800 THEN 1 ELSE 0 END AS new
    FROM requests),
numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY login ORDER BY date RANGE UNBOUNDED PRECEDING) AS session FROM marked)
SELECT login, min(date) AS session_start, max(date) AS session_end,
       CAST(max(date) - min(date) AS DECIMAL(13,3)) AS seconds,
       count(*) AS requests, CAST(sum(sizeinbytes) AS BIGINT) AS sizeinbytes
FROM numbered GROUP BY login, session
"""
