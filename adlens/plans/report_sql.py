"""DuckDB SQL stating what the exact reports return.

Each constant is a complete query over views named after the stored tables
(``adlog_typed``, ``adlog_lines``, ``appdict_lines``, ``appdict_updates``).
The SQL is written by hand from the report definitions, independently of the
Spark expressions, so that tests comparing the two catch mistakes in either.
"""

# --- shared fragments -------------------------------------------------------

# Raw lines split at every comma, kept when they have at least 85 fields.
_KEPT_LINES = """
kept AS (
  SELECT line_id, source_file, received_at, string_split(value, ',') AS f
  FROM adlog_lines
  WHERE len(string_split(value, ',')) >= 85
)"""


def _int_tok(i: int) -> str:
    t = f"f[{i + 1}]"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9０-９]+') "
        f"THEN coalesce(TRY_CAST(translate({t}, '０１２３４５６７８９', '0123456789') AS INTEGER), 0) ELSE 0 END"
    )


def _dbl_tok(i: int) -> str:
    t = f"regexp_replace(f[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    grammar = (
        "[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)"
    )
    return (
        f"CASE WHEN regexp_full_match({t}, '{grammar}') "
        f"THEN TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE) ELSE 0.0 END"
    )


# The columns reports need, parsed from kept raw lines.
_PARSED_LINES = _KEPT_LINES + f""",
parsed AS (
  SELECT line_id, source_file, f[1] AS sessionid,
    f[12] AS requestdate, f[14] AS appid, f[15] AS appname,
    f[25] AS provincename, f[26] AS cityname,
    f[47] AS imei, f[48] AS mac, f[49] AS idfa, f[50] AS openudid, f[51] AS androidid,
    {_int_tok(2)} AS adorderid, {_int_tok(8)} AS requestmode, {_int_tok(30)} AS iseffective,
    {_int_tok(31)} AS isbilling, {_int_tok(32)} AS adspacetype, {_int_tok(35)} AS processnode,
    {_int_tok(39)} AS isbid, {_int_tok(42)} AS iswin,
    {_dbl_tok(41)} AS winprice, {_dbl_tok(75)} AS adpayment
  FROM kept
)"""

_STANDARD = """
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 1)::BIGINT AS raw_requests,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) >= 2)::BIGINT AS valid_requests,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3)::BIGINT AS ad_requests,
  count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1
                   AND coalesce(adorderid, 0) <> 0)::BIGINT AS bids,
  count(*) FILTER (WHERE coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)::BIGINT AS wins,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1)::BIGINT AS impressions,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1)::BIGINT AS clicks,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 2 AND coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1)::BIGINT AS media_impressions,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1)::BIGINT AS media_clicks,
  coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
               THEN coalesce(winprice, 0) / 1000 ELSE 0 END), 0)::DOUBLE AS spend,
  coalesce(sum(CASE WHEN coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1
               THEN coalesce(adpayment, 0) / 1000 ELSE 0 END), 0)::DOUBLE AS cost"""

_BID = ("(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(isbid, 0) = 1 "
        "AND coalesce(adorderid, 0) <> 0)")
_WIN = "(coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1 AND coalesce(iswin, 0) = 1)"

_CASCADE = f"""
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3))::BIGINT AS raw_requests,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3))::BIGINT AS valid_requests,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3)::BIGINT AS ad_requests,
  count(*) FILTER (WHERE {_BID} OR {_WIN})::BIGINT AS bids,
  count(*) FILTER (WHERE {_WIN} AND NOT {_BID})::BIGINT AS wins,
  count(*) FILTER (WHERE coalesce(requestmode, 0) IN (2, 3) AND coalesce(iseffective, 0) = 1)::BIGINT AS impressions,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1)::BIGINT AS clicks,
  count(*) FILTER (WHERE coalesce(requestmode, 0) IN (2, 3) AND coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1)::BIGINT AS media_impressions,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 3 AND coalesce(iseffective, 0) = 1 AND coalesce(isbilling, 0) = 1)::BIGINT AS media_clicks,
  coalesce(sum(CASE WHEN {_WIN} THEN coalesce(winprice, 0) / 1000 ELSE 0 END), 0)::DOUBLE AS spend,
  coalesce(sum(CASE WHEN {_WIN} THEN coalesce(adpayment, 0) / 1000 ELSE 0 END), 0)::DOUBLE AS cost"""

_REQUEST_TIME = ("CASE WHEN regexp_full_match(requestdate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
                 "THEN try_strptime(requestdate, '%Y-%m-%d %H:%M:%S') END")

_DEVICE_ID = "coalesce(nullif(imei, ''), nullif(mac, ''), nullif(idfa, ''), nullif(openudid, ''), nullif(androidid, ''))"

_TAG = "CASE WHEN adspacetype < 10 THEN 'LC0' ELSE 'LC' END || CAST(adspacetype AS VARCHAR)"

_DICT = """
dict AS (
  SELECT split_part(value, ':', 1) AS appid, string_split(value, ':')[2] AS appname, line_no AS position
  FROM appdict_lines WHERE strpos(value, ':') > 0
),
latest AS (
  SELECT appid, arg_max(appname, position) AS appname, max(position) AS position FROM dict GROUP BY appid
)"""

_STORE = """
entries AS (
  SELECT split_part(value, ':', 1) AS appid, string_split(value, ':')[2] AS appname, line_no, 0 AS batch
  FROM appdict_lines WHERE strpos(value, ':') > 0
  UNION ALL
  SELECT split_part(value, ':', 1), string_split(value, ':')[2], line_no, batch
  FROM appdict_updates WHERE strpos(value, ':') > 0
),
store AS (
  SELECT appid, arg_max(appname, (batch, line_no)) AS appname, CAST(arg_max(batch, (batch, line_no)) AS INTEGER) AS source_batch
  FROM entries GROUP BY appid
)"""


def _typed_kpis(keys: str, dialect: str = _STANDARD) -> str:
    return f"SELECT {keys}, {dialect} FROM adlog_typed GROUP BY {keys}"


# --- regional metrics ------------------------------------------------------

REGION_KPIS_SQL = _typed_kpis("provincename, cityname")
REGION_KPIS_CASCADE_SQL = _typed_kpis("provincename, cityname", _CASCADE)
REGION_KPIS_CASCADE_FROM_LINES_SQL = f"WITH {_PARSED_LINES} SELECT provincename, cityname, {_CASCADE} FROM parsed GROUP BY ALL"
REGION_KPIS_FROM_LINES_SQL = f"WITH {_PARSED_LINES} SELECT provincename, cityname, {_STANDARD} FROM parsed GROUP BY ALL"
LOG_RECORD_KPI_FLAGS_SQL = f"""
WITH {_PARSED_LINES},
codes AS (
  SELECT line_id, provincename, cityname, coalesce(requestmode, 0) AS mode, coalesce(processnode, 0) AS node,
         coalesce(iseffective = 1, false) AS effective, coalesce(iseffective = 1 AND isbilling = 1, false) AS billed,
         coalesce(isbid = 1 AND adorderid <> 0, false) AS bid, coalesce(iswin = 1, false) AS won,
         coalesce(winprice, 0) / 1000 AS price, coalesce(adpayment, 0) / 1000 AS payment
  FROM parsed
)
SELECT line_id, provincename, cityname,
       (mode = 1 AND node BETWEEN 1 AND 3)::INT AS raw_requests,
       (mode = 1 AND node BETWEEN 2 AND 3)::INT AS valid_requests,
       (mode = 1 AND node = 3)::INT AS ad_requests,
       (billed AND (bid OR won))::INT AS bids,
       (billed AND won AND NOT bid)::INT AS wins,
       (effective AND mode IN (2, 3))::INT AS impressions,
       (effective AND mode = 3)::INT AS clicks,
       (billed AND mode IN (2, 3))::INT AS media_impressions,
       (billed AND mode = 3)::INT AS media_clicks,
       CASE WHEN billed AND won THEN price ELSE 0 END AS spend,
       CASE WHEN billed AND won THEN payment ELSE 0 END AS cost
FROM codes"""
COMBINED_REGION_KPIS_SQL = f"""
WITH {_PARSED_LINES},
both_logs AS (
  SELECT provincename, cityname, requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid,
         winprice, adpayment FROM adlog_typed
  UNION ALL
  SELECT provincename, cityname, requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid,
         winprice, adpayment FROM parsed
)
SELECT provincename, cityname, {_STANDARD} FROM both_logs GROUP BY ALL"""
REGION_KPIS_BY_HOUR_SQL = f"""
SELECT provincename, cityname, date_trunc('hour', {_REQUEST_TIME}) AS request_hour, {_STANDARD}
FROM adlog_typed GROUP BY ALL"""
REGION_KPIS_BY_HOUR_FROM_LINES_SQL = f"""
WITH {_PARSED_LINES}
SELECT provincename, cityname, date_trunc('hour', {_REQUEST_TIME}) AS request_hour, {_STANDARD}
FROM parsed GROUP BY ALL"""
DAILY_KPIS_SQL = f"SELECT CAST({_REQUEST_TIME} AS DATE) AS request_day, {_STANDARD} FROM adlog_typed GROUP BY ALL"
PROVINCE_KPIS_SQL = _typed_kpis("provincename")
APP_REGION_KPIS_SQL = _typed_kpis("appid, provincename")
ORDER_KPIS_SQL = _typed_kpis("advertisersid, adorderid")
ISP_NETWORK_KPIS_SQL = _typed_kpis("ispname, networkmannername")
TERMINAL_KPIS_SQL = _typed_kpis("client, devicetype, osversion")
SLOT_TYPE_KPIS_SQL = _typed_kpis("adspacetype")
REGION_REQUEST_FUNNEL_SQL = """
SELECT provincename, cityname,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 1)::BIGINT AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode >= 2)::BIGINT AS valid_requests
FROM adlog_typed GROUP BY ALL"""
REGION_KPI_RATES_SQL = f"""
WITH k AS ({REGION_KPIS_SQL})
SELECT provincename, cityname, impressions, clicks, bids, wins, raw_requests, valid_requests,
  CASE WHEN impressions <> 0 THEN clicks / impressions END AS click_rate,
  CASE WHEN bids <> 0 THEN wins / bids END AS win_rate,
  CASE WHEN raw_requests <> 0 THEN valid_requests / raw_requests END AS valid_rate
FROM k"""
DIALECT_RECONCILIATION_SQL = f"""
WITH s AS ({REGION_KPIS_SQL}), c AS ({REGION_KPIS_CASCADE_SQL}),
su AS (UNPIVOT (SELECT provincename, cityname, raw_requests::DOUBLE AS raw_requests, valid_requests::DOUBLE AS valid_requests,
         ad_requests::DOUBLE AS ad_requests, bids::DOUBLE AS bids, wins::DOUBLE AS wins, impressions::DOUBLE AS impressions,
         clicks::DOUBLE AS clicks, media_impressions::DOUBLE AS media_impressions, media_clicks::DOUBLE AS media_clicks,
         spend, cost FROM s)
       ON raw_requests, valid_requests, ad_requests, bids, wins, impressions, clicks, media_impressions, media_clicks, spend, cost
       INTO NAME metric VALUE standard_value),
cu AS (UNPIVOT (SELECT provincename, cityname, raw_requests::DOUBLE AS raw_requests, valid_requests::DOUBLE AS valid_requests,
         ad_requests::DOUBLE AS ad_requests, bids::DOUBLE AS bids, wins::DOUBLE AS wins, impressions::DOUBLE AS impressions,
         clicks::DOUBLE AS clicks, media_impressions::DOUBLE AS media_impressions, media_clicks::DOUBLE AS media_clicks,
         spend, cost FROM c)
       ON raw_requests, valid_requests, ad_requests, bids, wins, impressions, clicks, media_impressions, media_clicks, spend, cost
       INTO NAME metric VALUE cascade_value)
SELECT su.provincename, su.cityname, su.metric, standard_value, cascade_value, standard_value - cascade_value AS difference
FROM su JOIN cu ON su.provincename IS NOT DISTINCT FROM cu.provincename
  AND su.cityname IS NOT DISTINCT FROM cu.cityname AND su.metric = cu.metric"""
WINPRICE_SUMMARY_BY_SLOT_SQL = """
SELECT adspacetype, count(*)::BIGINT AS won_rows, min(winprice) AS min_winprice, max(winprice) AS max_winprice,
  avg(winprice) AS avg_winprice, sum(winprice) AS sum_winprice
FROM adlog_typed WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND winprice IS NOT NULL
GROUP BY adspacetype"""

# --- geography --------------------------------------------------------------

GEO_COUNTS_SQL = "SELECT provincename, cityname, count(*)::BIGINT AS cnt FROM adlog_typed GROUP BY ALL"
DISTINCT_PROVINCES_SQL = "SELECT DISTINCT provincename FROM adlog_typed"
GEO_COUNTS_FROM_LINES_SQL = f"WITH {_PARSED_LINES} SELECT provincename, cityname, count(*)::BIGINT AS cnt FROM parsed GROUP BY ALL"
CITY_ORDINALS_SQL = """
SELECT provincename, cityname,
  CAST(row_number() OVER (PARTITION BY provincename ORDER BY cityname ASC NULLS FIRST) AS INTEGER) AS city_ordinal
FROM (SELECT DISTINCT provincename, cityname FROM adlog_typed)"""
PROVINCE_SORTED_CITY_COUNTS_SQL = f"""
WITH c AS ({GEO_COUNTS_FROM_LINES_SQL})
SELECT provincename, cityname, cnt,
  CAST(row_number() OVER (PARTITION BY provincename ORDER BY cnt DESC, cityname ASC) AS INTEGER) AS rank_in_province
FROM c"""
TOP_CITIES_PER_PROVINCE_SQL = f"""
WITH c AS ({GEO_COUNTS_SQL})
SELECT * FROM (
  SELECT provincename, cityname, cnt,
    CAST(rank() OVER (PARTITION BY provincename ORDER BY cnt DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 3"""
CITY_TRAFFIC_SHARE_SQL = f"""
WITH c AS ({GEO_COUNTS_SQL})
SELECT provincename, cityname, cnt, CAST(sum(cnt) OVER (PARTITION BY provincename) AS BIGINT) AS province_cnt,
  cnt / sum(cnt) OVER (PARTITION BY provincename) AS share
FROM c"""

# --- ingest audits ------------------------------------------------------------

INGEST_REJECTS_SQL = """
SELECT line_id, source_file, value, CAST(len(string_split(value, ',')) AS INTEGER) AS n_fields
FROM adlog_lines WHERE len(string_split(value, ',')) < 85"""
INGEST_CONTROL_TOTALS_SQL = """
SELECT source_file, min(received_at) AS received_at, count(*)::BIGINT AS lines_read,
  count(*) FILTER (WHERE len(string_split(value, ',')) >= 85)::BIGINT AS lines_kept,
  count(*) FILTER (WHERE len(string_split(value, ',')) < 85)::BIGINT AS lines_dropped
FROM adlog_lines GROUP BY source_file"""
LATE_ARRIVAL_AUDIT_SQL = f"""
WITH {_PARSED_LINES},
h AS (
  SELECT source_file,
    strptime(regexp_extract(source_file, 'dt=([0-9-]+)/hour=([0-9]+)', 1) || ' ' ||
             regexp_extract(source_file, 'dt=([0-9-]+)/hour=([0-9]+)', 2) || ':00:00', '%Y-%m-%d %H:%M:%S') AS file_hour,
    date_trunc('hour', {_REQUEST_TIME}) AS line_hour
  FROM parsed
)
SELECT source_file, count(*)::BIGINT AS lines_kept,
  count(*) FILTER (WHERE line_hour < file_hour)::BIGINT AS late_lines,
  count(*) FILTER (WHERE line_hour IS NULL)::BIGINT AS unparsed_lines,
  CAST(max(CASE WHEN line_hour < file_hour THEN date_diff('hour', line_hour, file_hour) END) AS INTEGER) AS max_lateness_hours
FROM h GROUP BY source_file"""
LINE_DUPLICATE_AUDIT_SQL = """
SELECT value, count(*)::BIGINT AS copies, min(line_id) AS min_line_id, max(line_id) AS max_line_id,
  count(DISTINCT source_file)::BIGINT AS files
FROM adlog_lines GROUP BY value HAVING count(*) > 1"""
DEDUPLICATED_LINES_SQL = """
SELECT line_id, source_file, received_at, value FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY received_at, line_id) AS rn FROM adlog_lines)
WHERE rn = 1"""


def _audit_rows() -> str:
    from adlens.schema import LOG_FIELDS

    parts = []
    for i, (name, kind) in enumerate(LOG_FIELDS):
        if kind == "int":
            valid = (f"(regexp_full_match(f[{i + 1}], '[+-]?[0-9０-９]+') AND "
                     f"TRY_CAST(translate(f[{i + 1}], '０１２３４５６７８９', '0123456789') AS INTEGER) IS NOT NULL)")
        elif kind == "double":
            t = f"regexp_replace(f[{i + 1}], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
            valid = (f"regexp_full_match({t}, "
                     "'[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
                     "|0[xX]([0-9a-fA-F]+[.]?|[0-9a-fA-F]*[.][0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)')")
        else:
            continue
        parts.append(
            f"SELECT '{name}' AS field_name, '{kind.upper()}' AS field_type, "
            f"count(*) FILTER (WHERE f[{i + 1}] = '')::BIGINT AS empty_tokens, "
            f"count(*) FILTER (WHERE f[{i + 1}] <> '' AND NOT {valid})::BIGINT AS bad_tokens FROM kept"
        )
    return "\nUNION ALL\n".join(parts)


LOG_FIELD_TOKEN_AUDIT_SQL = f"WITH {_KEPT_LINES}\n{_audit_rows()}"

# --- dictionary ----------------------------------------------------------------

PARSED_DICTIONARY_SQL = f"WITH {_DICT} SELECT appid, appname, position FROM dict"
LATEST_DICTIONARY_SQL = f"WITH {_DICT} SELECT appid, appname, position FROM latest"
DICTIONARY_CONFLICTS_SQL = f"""
WITH {_DICT}
SELECT appid, count(*)::BIGINT AS n_lines, count(DISTINCT appname)::BIGINT AS n_names,
  list_sort(list_distinct(list(appname))) AS names, arg_max(appname, position) AS current_name
FROM dict GROUP BY appid HAVING count(DISTINCT appname) >= 2"""
MERGED_DICTIONARY_SQL = f"WITH {_STORE} SELECT appid, appname, source_batch FROM store"
PUBLISHED_PAIRS_SQL = f"WITH {_STORE} SELECT appid, appname FROM store"
UNRESOLVED_APP_IDS_SQL = f"""
WITH {_DICT}
SELECT appid, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE requestmode = 2 AND iseffective = 1)::BIGINT AS impressions
FROM adlog_typed
WHERE appid IS NOT NULL AND appid <> '' AND appid NOT IN (SELECT appid FROM dict)
GROUP BY appid"""
APP_NAME_DRIFT_SQL = f"""
WITH {_DICT}
SELECT l.appid, l.appname AS log_appname, d.appname AS dictionary_appname, count(*)::BIGINT AS rows
FROM adlog_typed l JOIN latest d ON l.appid = d.appid
WHERE l.appname IS NOT NULL AND l.appname <> '' AND l.appname <> d.appname
GROUP BY ALL"""
TOP_APPS_PER_PROVINCE_SQL = f"""
WITH {_DICT},
named AS (
  SELECT l.provincename, coalesce(nullif(l.appname, ''), d.appname, '不明确') AS app_name
  FROM adlog_typed l LEFT JOIN latest d ON l.appid = d.appid
  WHERE l.requestmode = 2 AND l.iseffective = 1
),
c AS (SELECT provincename, app_name, count(*)::BIGINT AS impressions FROM named GROUP BY ALL)
SELECT * FROM (
  SELECT provincename, app_name, impressions,
    CAST(rank() OVER (PARTITION BY provincename ORDER BY impressions DESC) AS INTEGER) AS rank FROM c)
WHERE rank <= 5"""
MEDIA_REQUESTS_BROADCAST_SQL = f"""
WITH {_PARSED_LINES}, {_DICT}
SELECT coalesce(nullif(p.appname, ''), d.appname, '不明确') AS app_name,
  count(*) FILTER (WHERE requestmode = 1 AND processnode IN (1, 2, 3))::BIGINT AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode IN (2, 3))::BIGINT AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3)::BIGINT AS ad_requests
FROM parsed p LEFT JOIN latest d ON p.appid = d.appid
WHERE NOT (p.appid = '' AND p.appname = '')
GROUP BY 1"""
MEDIA_REQUESTS_STORE_SQL = f"""
WITH {_PARSED_LINES}, {_STORE}
SELECT coalesce(nullif(p.appname, ''), d.appname) AS app_name,
  count(*) FILTER (WHERE requestmode = 1 AND processnode IN (1, 2, 3))::BIGINT AS raw_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode IN (2, 3))::BIGINT AS valid_requests,
  count(*) FILTER (WHERE requestmode = 1 AND processnode = 3)::BIGINT AS ad_requests
FROM parsed p LEFT JOIN store d ON p.appid = d.appid
WHERE NOT (p.appid = '' AND p.appname = '')
GROUP BY 1"""
MEDIA_KPIS_WITH_DUPLICATES_SQL = f"""
WITH {_PARSED_LINES}, {_DICT}
SELECT p.appid, CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE p.appname END AS newname, {_STANDARD}
FROM parsed p LEFT JOIN dict d ON p.appid = d.appid
GROUP BY 1, 2"""
MEDIA_KPIS_CURRENT_SQL = f"""
WITH {_DICT}
SELECT l.appid, CASE WHEN d.appid IS NOT NULL THEN d.appname ELSE l.appname END AS newname, {_STANDARD}
FROM adlog_typed l LEFT JOIN latest d ON l.appid = d.appid
GROUP BY 1, 2"""

# --- devices ----------------------------------------------------------------------

DEVICE_TAGS_FROM_LINES_SQL = f"""
WITH {_PARSED_LINES}
SELECT {_DEVICE_ID} AS device_id, {_TAG} AS tag, count(*)::BIGINT AS cnt
FROM parsed WHERE {_DEVICE_ID} IS NOT NULL GROUP BY 1, 2"""
DEVICES_PER_REGION_SQL = f"""
SELECT provincename, cityname, count(*)::BIGINT AS rows, count(DISTINCT {_DEVICE_ID})::BIGINT AS devices
FROM adlog_typed GROUP BY ALL"""
DEVICE_ACTIVITY_SPAN_SQL = f"""
SELECT {_DEVICE_ID} AS device_id, count(*)::BIGINT AS rows,
  count(DISTINCT nullif(appid, ''))::BIGINT AS apps,
  min({_REQUEST_TIME}) AS earliest_seen, max({_REQUEST_TIME}) AS latest_seen
FROM adlog_typed WHERE {_DEVICE_ID} IS NOT NULL GROUP BY 1"""
APP_DAILY_ACTIVE_DEVICES_SQL = f"""
SELECT appid, CAST({_REQUEST_TIME} AS DATE) AS request_day, count(DISTINCT {_DEVICE_ID})::BIGINT AS devices,
  count(*)::BIGINT AS rows
FROM adlog_typed WHERE {_DEVICE_ID} IS NOT NULL GROUP BY 1, 2"""
HEAVY_DEVICES_SQL = f"""
WITH d AS (
  SELECT {_DEVICE_ID} AS device_id, count(*)::BIGINT AS rows, count(DISTINCT nullif(ip, ''))::BIGINT AS distinct_ips
  FROM adlog_typed WHERE {_DEVICE_ID} IS NOT NULL GROUP BY 1
)
SELECT device_id, rows, rank, distinct_ips FROM (
  SELECT *, CAST(rank() OVER (ORDER BY rows DESC) AS INTEGER) AS rank FROM d)
WHERE rank <= 100"""
SESSION_FUNNEL_SQL = """
WITH s AS (
  SELECT appid, sessionid, bool_or(requestmode = 1) AS r, bool_or(requestmode = 2) AS v, bool_or(requestmode = 3) AS c
  FROM adlog_typed GROUP BY appid, sessionid
)
SELECT appid, count(*)::BIGINT AS sessions, count(*) FILTER (WHERE r)::BIGINT AS requested,
  count(*) FILTER (WHERE v)::BIGINT AS shown, count(*) FILTER (WHERE c)::BIGINT AS clicked
FROM s GROUP BY appid"""
DEVICE_ID_SOURCE_MIX_SQL = """
SELECT client,
  CASE WHEN coalesce(imei, '') <> '' THEN 'imei' WHEN coalesce(mac, '') <> '' THEN 'mac'
       WHEN coalesce(idfa, '') <> '' THEN 'idfa' WHEN coalesce(openudid, '') <> '' THEN 'openudid'
       WHEN coalesce(androidid, '') <> '' THEN 'androidid' ELSE 'none' END AS id_source,
  count(*)::BIGINT AS rows
FROM adlog_typed GROUP BY ALL"""

# --- app coverage --------------------------------------------------------------------

APP_HOURLY_FUNNEL_SQL = f"""
WITH {_DICT}
SELECT coalesce(nullif(l.appname, ''), d.appname, '不明确') AS app_name,
  date_trunc('hour', {_REQUEST_TIME.replace('requestdate', 'l.requestdate')}) AS request_hour,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (1, 2, 3))::BIGINT AS raw_requests,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) IN (2, 3))::BIGINT AS valid_requests,
  count(*) FILTER (WHERE coalesce(requestmode, 0) = 1 AND coalesce(processnode, 0) = 3)::BIGINT AS ad_requests
FROM adlog_typed l LEFT JOIN latest d ON l.appid = d.appid
GROUP BY 1, 2"""
DICTIONARY_COVERAGE_SQL = f"""
WITH {_DICT},
known AS (SELECT DISTINCT appid FROM dict),
r AS (
  SELECT CAST({_REQUEST_TIME} AS DATE) AS request_day, appid IN (SELECT appid FROM known) AS hit,
    coalesce(requestmode = 2 AND iseffective = 1, false) AS shown
  FROM adlog_typed
)
SELECT request_day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE hit)::BIGINT AS resolved_rows,
  count(*) FILTER (WHERE hit) / count(*) AS row_share,
  count(*) FILTER (WHERE shown)::BIGINT AS impressions,
  count(*) FILTER (WHERE shown AND hit)::BIGINT AS resolved_impressions,
  CASE WHEN count(*) FILTER (WHERE shown) > 0
       THEN count(*) FILTER (WHERE shown AND hit) / count(*) FILTER (WHERE shown) END AS impression_share
FROM r GROUP BY request_day"""
ORDER_REACH_FREQUENCY_SQL = f"""
WITH per_device AS (
  SELECT adorderid, {_DEVICE_ID} AS device_id, count(*)::BIGINT AS frequency
  FROM adlog_typed WHERE requestmode = 2 AND iseffective = 1 AND adorderid <> 0 GROUP BY ALL
),
totals AS (SELECT adorderid, count(*)::BIGINT AS reach FROM per_device WHERE device_id IS NOT NULL GROUP BY ALL)
SELECT adorderid, frequency, count(*)::BIGINT AS devices, any_value(reach) AS reach
FROM per_device JOIN totals USING (adorderid) WHERE device_id IS NOT NULL GROUP BY ALL"""
ORDER_SPEND_PACING_SQL = f"""
WITH won AS (
  SELECT adorderid, date_trunc('hour', {_REQUEST_TIME}) AS request_hour, coalesce(winprice, 0) / 1000 AS price
  FROM adlog_typed WHERE iseffective = 1 AND isbilling = 1 AND iswin = 1 AND adorderid <> 0
),
hours AS (SELECT DISTINCT adorderid, request_hour FROM won WHERE request_hour IS NOT NULL)
SELECT adorderid, h.request_hour, count(*) FILTER (WHERE w.request_hour = h.request_hour)::BIGINT AS wins,
  sum(price) FILTER (WHERE w.request_hour = h.request_hour) AS spend, sum(price) AS running_spend
FROM hours h JOIN won w USING (adorderid) WHERE w.request_hour <= h.request_hour GROUP BY ALL"""
KEYWORD_PERFORMANCE_SQL = """
WITH held AS (
  SELECT unnest(list_distinct(string_split(keywords, '|'))) AS keyword,
    coalesce(requestmode = 2 AND iseffective = 1, false) AS shown, coalesce(requestmode = 3 AND iseffective = 1, false) AS clicked
  FROM adlog_typed
)
SELECT keyword, sum(shown::INT)::BIGINT AS impressions, sum(clicked::INT)::BIGINT AS clicks,
  sum(clicked::INT) / nullif(sum(shown::INT), 0) AS click_rate
FROM held WHERE keyword <> '' GROUP BY keyword"""
DEVICE_RETENTION_SQL = f"""
WITH seen AS (
  SELECT DISTINCT {_DEVICE_ID} AS device_id, CAST({_REQUEST_TIME} AS DATE) AS day FROM adlog_typed
),
cohorts AS (SELECT device_id, min(day) AS cohort_day FROM seen WHERE device_id IS NOT NULL AND day IS NOT NULL GROUP BY device_id),
sizes AS (SELECT cohort_day, count(*)::BIGINT AS cohort_devices FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, (day - cohort_day)::INT AS days_after, any_value(cohort_devices) AS cohort_devices,
  count(*)::BIGINT AS active_devices, count(*) / any_value(cohort_devices) AS retention
FROM seen JOIN cohorts USING (device_id) JOIN sizes USING (cohort_day) WHERE day IS NOT NULL GROUP BY ALL"""
DEVICE_TAG_CHANGES_SQL = f"""
WITH dated AS (
  SELECT {_DEVICE_ID} AS device_id, {_TAG} AS tag, CAST({_REQUEST_TIME} AS DATE) AS day FROM adlog_typed
),
days AS (SELECT list_sort(list(DISTINCT day)) AS d FROM dated WHERE day IS NOT NULL),
counted AS (
  SELECT device_id, tag, d[-2] AS earlier_day, d[-1] AS later_day,
    count(*) FILTER (WHERE day = d[-2])::BIGINT AS earlier_cnt, count(*) FILTER (WHERE day = d[-1])::BIGINT AS later_cnt
  FROM dated, days WHERE len(d) > 1 AND device_id IS NOT NULL AND tag IS NOT NULL GROUP BY ALL
)
SELECT *, later_cnt - earlier_cnt AS change FROM counted WHERE earlier_cnt <> later_cnt"""
CLICK_ATTRIBUTION_SQL = f"""
WITH {_PARSED_LINES},
events AS (SELECT line_id, sessionid, requestmode, {_REQUEST_TIME} AS time FROM parsed WHERE iseffective = 1),
pairs AS (
  SELECT c.line_id, c.sessionid, c.time, i.line_id AS shown_id, i.time AS shown_time,
    row_number() OVER (PARTITION BY c.line_id ORDER BY i.time DESC NULLS LAST, i.line_id) AS place
  FROM (FROM events WHERE requestmode = 3) c
  LEFT JOIN (FROM events WHERE requestmode = 2) i ON i.sessionid = c.sessionid AND c.sessionid <> '' AND i.time <= c.time
)
SELECT line_id AS click_line_id, sessionid, time AS click_time, shown_id AS impression_line_id,
  shown_time AS impression_time, date_diff('second', shown_time, time) AS seconds_to_click
FROM pairs WHERE place = 1"""
APP_DICTIONARY_HISTORY_SQL = f"""
WITH {_STORE},
named AS (SELECT appid, batch::INT AS batch, arg_max(appname, line_no) AS appname FROM entries GROUP BY ALL),
starts AS (
  SELECT * FROM named n WHERE appname IS DISTINCT FROM
    (SELECT arg_max(p.appname, p.batch) FROM named p WHERE p.appid = n.appid AND p.batch < n.batch)
)
SELECT appid, appname, batch AS from_batch,
  (SELECT min(l.batch) FROM starts l WHERE l.appid = s.appid AND l.batch > s.batch) AS to_batch
FROM starts s"""

# --- extracts, audiences and campaign totals ------------------------------------

LOG_FILES_KPI_EXTRACT_SQL = f"""
WITH {_PARSED_LINES}
SELECT regexp_extract(source_file, 'dt=([0-9-]+)', 1)::DATE AS file_day,
  regexp_extract(source_file, 'hour=([0-9]+)', 1)::INTEGER AS file_hour, provincename, cityname,
  requestmode, processnode, iseffective, isbilling, isbid, iswin, adorderid, winprice, adpayment
FROM parsed"""

_AUDIENCE_COLUMNS = ("appid", "channelid", "client", "networkmannername", "ispname", "provincename", "cityname")
DEVICE_AUDIENCE_PROFILE_SQL = f"""
WITH log AS (SELECT *, {_DEVICE_ID} AS device_id, {_TAG} AS slot, row_number() OVER () AS n FROM adlog_typed),
tags AS (
  SELECT n, device_id, 'slot' AS tag_type, slot AS tag FROM log
  {" ".join(f"UNION ALL SELECT n, device_id, '{c}', CAST({c} AS VARCHAR) FROM log" for c in _AUDIENCE_COLUMNS)}
  UNION ALL SELECT DISTINCT n, device_id, 'keyword', unnest(string_split(keywords, '|')) FROM log
)
SELECT device_id, tag_type, tag, count(*) AS cnt FROM tags
WHERE device_id IS NOT NULL AND tag <> '' GROUP BY ALL"""

CAMPAIGN_TOTALS_SQL = f"""
WITH log AS (
  SELECT advertisersid, adorderid, adcreativeid, {_DEVICE_ID} AS device_id,
    coalesce(requestmode = 2 AND iseffective = 1, false) AS shown, coalesce(requestmode = 3 AND iseffective = 1, false) AS clicked,
    CASE WHEN iseffective = 1 AND isbilling = 1 AND iswin = 1 THEN coalesce(winprice, 0) / 1000 ELSE 0 END AS spent
  FROM adlog_typed
)
SELECT ['creative', 'order', '', 'advertiser', '', '', '', 'total'][grouping(advertisersid, adorderid, adcreativeid)::INT + 1] AS level,
  advertisersid, adorderid, adcreativeid, count(*) FILTER (shown) AS impressions, count(*) FILTER (clicked) AS clicks,
  sum(spent)::DOUBLE AS spend, count(DISTINCT device_id) FILTER (shown) AS reach
FROM log GROUP BY ROLLUP (advertisersid, adorderid, adcreativeid)"""

_RECEIVED = "(SELECT line_id, received_at FROM adlog_lines)"
STREAM_CLICK_ATTRIBUTION_SQL = f"""
WITH {_PARSED_LINES},
events AS (
  SELECT p.line_id, sessionid, requestmode, received_at, {_REQUEST_TIME} AS time
  FROM parsed p JOIN {_RECEIVED} r ON r.line_id = p.line_id WHERE iseffective = 1
),
pairs AS (
  SELECT c.line_id, c.sessionid, c.time, i.line_id AS shown_id, i.time AS shown_time,
    row_number() OVER (PARTITION BY c.line_id ORDER BY i.time DESC NULLS LAST, i.line_id) AS place
  FROM (FROM events WHERE requestmode = 3) c
  LEFT JOIN (FROM events WHERE requestmode = 2) i ON i.sessionid = c.sessionid AND c.sessionid <> '' AND i.time <= c.time
    AND i.received_at BETWEEN c.received_at - INTERVAL 24 HOUR AND c.received_at + INTERVAL 24 HOUR
)
SELECT line_id AS click_line_id, sessionid, time AS click_time, shown_id AS impression_line_id,
  shown_time AS impression_time, date_diff('second', shown_time, time) AS seconds_to_click
FROM pairs WHERE place = 1"""

ADVERTISER_INVOICES_SQL = f"""
WITH copies AS (SELECT string_split(value, ',') AS f, count(*) AS n FROM adlog_lines GROUP BY value),
won AS (
  SELECT {_int_tok(1)} AS advertisersid, {_int_tok(2)} AS adorderid, {_dbl_tok(45)} AS price, n
  FROM copies WHERE len(f) >= 85 AND {_int_tok(30)} = 1 AND {_int_tok(31)} = 1 AND {_int_tok(42)} = 1
),
priced AS (SELECT *, isfinite(price) AS known, CASE WHEN isfinite(price) THEN price / 1000 ELSE 0 END AS cny FROM won)
SELECT advertisersid, adorderid, count(*) AS wins, sum(cny) AS amount_cny, sum(n - 1)::BIGINT AS resent_lines,
  sum((n - 1) * cny) AS resent_amount_cny, count(*) FILTER (NOT known) AS unpriced_wins
FROM priced GROUP BY ALL"""

NIGHTLY_REPORT_REFRESH_SQL = f"""
WITH {_PARSED_LINES},
dated AS (
  SELECT p.*, CAST({_REQUEST_TIME} AS DATE) AS request_day, CAST(received_at AS DATE) AS run_day
  FROM parsed p JOIN {_RECEIVED} r ON r.line_id = p.line_id
),
runs AS (SELECT DISTINCT run_day, request_day, provincename, cityname FROM dated)
SELECT runs.run_day, runs.request_day, runs.provincename, runs.cityname, {_STANDARD}
FROM runs JOIN dated d ON d.run_day <= runs.run_day AND d.request_day IS NOT DISTINCT FROM runs.request_day
  AND d.provincename = runs.provincename AND d.cityname = runs.cityname
GROUP BY ALL"""
