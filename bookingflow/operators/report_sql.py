"""SQL statements of some reports, for checking the DataFrame jobs on any SQL engine
that has the bronze tables as views named ``channel_rows``, ``route_rows`` and
``operator_rows`` (written for DuckDB). They restate what each report returns."""

_PLAIN_NUMBER = r"'[-+]?[0-9]*\.?[0-9]+'"


def _bad(col: str) -> str:
    return f"({col} IS NULL OR NOT regexp_full_match(replace(trim({col}, ' '), ',', '.'), {_PLAIN_NUMBER}))"


AIRPORTS_NUMERIC_METRICS_SQL = f"""
SELECT ingestion_date,
       count(*) AS rows,
       count(*) FILTER (WHERE {_bad('Personenanzahl')}) AS bad_personen,
       count(*) FILTER (WHERE {_bad('erloeswert_tsd_eur_raw')}) AS bad_revenue
FROM route_rows
GROUP BY ingestion_date
"""

QUALITY_GATE_SQL = f"""
WITH per AS (
  SELECT input_file, ingestion_date, count(*) AS rows,
         count(*) FILTER (WHERE Vertriebskanal IS NULL OR Fluggesellschaft IS NULL
                          OR {_bad('Personenanzahl')} OR {_bad('erloeswert_tsd_eur_raw')}) AS bad_rows
  FROM channel_rows GROUP BY input_file, ingestion_date
)
SELECT input_file, ingestion_date, rows, bad_rows, bad_rows::DOUBLE / rows AS bad_share,
       CASE WHEN bad_rows::DOUBLE / rows > 0.20 THEN 'drop'
            WHEN bad_rows::DOUBLE / rows > 0.05 THEN 'quarantine' ELSE 'accept' END AS decision
FROM per
"""

_MONTHS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw FROM {t}"
    for t in ("channel_rows", "route_rows", "operator_rows")
    for c in ("Buchungsmonate", "Reisemonate")
)

INVALID_MONTH_REPORT_SQL = f"""
SELECT table_name, column_name, raw, count(*) AS occurrences
FROM ({_MONTHS}) m
WHERE raw IS NULL OR NOT regexp_full_match(trim(raw, ' '), '[0-9]{{4}}(0[1-9]|1[0-2])')
GROUP BY table_name, column_name, raw
"""

_DELIVERIES = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, input_file, ingestion_date, count(*) AS rows FROM {t} GROUP BY input_file, ingestion_date"
    for d, t in (("Vertriebskanal", "channel_rows"), ("Airports", "route_rows"), ("Reiseveranstalter", "operator_rows"))
)

MISSING_DELIVERIES_SQL = f"""
WITH d AS ({_DELIVERIES}),
per AS (SELECT dataset, CAST(date_trunc('month', ingestion_date) AS DATE) AS m, count(*) AS deliveries, sum(rows) AS rows
        FROM d GROUP BY ALL),
span AS (SELECT dataset, min(m) AS a, max(m) AS b FROM per GROUP BY dataset),
months AS (SELECT dataset, CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS m FROM span)
SELECT months.dataset, months.m AS delivery_month,
       CAST(coalesce(per.deliveries, 0) AS BIGINT) AS deliveries, CAST(coalesce(per.rows, 0) AS BIGINT) AS rows,
       CASE WHEN coalesce(per.deliveries, 0) = 0 THEN 'missing' WHEN per.deliveries > 1 THEN 'multiple' ELSE 'ok' END AS status
FROM months LEFT JOIN per ON months.dataset = per.dataset AND months.m = per.m
"""

DELIVERY_VOLUME_CHANGE_SQL = f"""
WITH d AS ({_DELIVERIES}),
last_of_date AS (SELECT dataset, ingestion_date, arg_max(rows, input_file) AS last_rows FROM d GROUP BY ALL),
prev AS (SELECT dataset, ingestion_date,
                lag(last_rows) OVER (PARTITION BY dataset ORDER BY ingestion_date) AS prev_rows FROM last_of_date)
SELECT d.dataset, d.input_file, d.ingestion_date, d.rows, prev.prev_rows,
       d.rows::DOUBLE / prev.prev_rows - 1 AS change,
       coalesce(abs(d.rows::DOUBLE / prev.prev_rows - 1) > 0.5, false) AS flag
FROM d JOIN prev ON d.dataset = prev.dataset AND d.ingestion_date = prev.ingestion_date
"""
