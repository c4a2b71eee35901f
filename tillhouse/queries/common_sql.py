"""Common table expressions (CTEs) shared by the queries' reference SQL.

Each rule is implemented as directly as possible, without optimising for scale, so the SQL serves
as an independent check on the Spark plans.
"""

EVENT_FIELDS = "event_time, event_type, product_id, price, user_id, user_session"
IN_PERIOD = (
    "event_time BETWEEN TIMESTAMP '2022-10-01' AND TIMESTAMP '2023-02-28 23:59:59'"
)
PURCHASES = "count(*) FILTER (event_type = 'purchase')"
REVENUE = "coalesce(sum(price) FILTER (event_type = 'purchase'), 0)::DECIMAL(28, 2)"
SPEND = "sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END)::DECIMAL(28, 2)"
LOW_FENCE = "q1 - 1.5 * (q3 - q1) - 1e-9"
HIGH_FENCE = "q3 + 1.5 * (q3 - q1) + 1e-9"

DEDUPED_EVENTS = "clean AS (SELECT DISTINCT * FROM shop_events)"
MERGED = "merged AS (SELECT * FROM shop_events UNION SELECT * FROM event_delivery)"
PERIOD_PURCHASES = f"{DEDUPED_EVENTS}, bought AS (SELECT * FROM clean WHERE event_type = 'purchase' AND {IN_PERIOD})"
PRICED_PURCHASES = (
    f"{PERIOD_PURCHASES}, priced AS (SELECT * FROM bought WHERE price IS NOT NULL)"
)
BUYERS = f"""{PRICED_PURCHASES},
buyers AS (
    SELECT user_id, count(*) AS frequency, sum(price)::DECIMAL(28, 2) AS total_spent,
           sum(price)::DOUBLE / count(*) AS avg_price
    FROM priced WHERE user_id IS NOT NULL GROUP BY user_id)"""


def select_outliers(table: str, column: str, reference_table: str) -> str:
    """Build a query for rows whose ``column`` is outside its IQR fences in ``reference_table``."""
    return f"""
    SELECT r.*, if({column} < q1, 'low', 'high') AS side
    FROM {table} r, (SELECT quantile_cont({column}::DOUBLE, 0.25) AS q1,
                           quantile_cont({column}::DOUBLE, 0.75) AS q3 FROM {reference_table})
    WHERE {column} NOT BETWEEN {LOW_FENCE} AND {HIGH_FENCE}"""


def dedup_products_cte(cte_name: str, catalog_table: str) -> str:
    """Build a CTE that keeps one catalogue row per product, without merging values across rows."""
    return f"""{cte_name} AS (
    SELECT product_id, category_id, category_code, brand FROM {catalog_table}
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id
        ORDER BY category_id NULLS LAST, category_code NULLS LAST, brand NULLS LAST) = 1)"""


DIMENSION = dedup_products_cte("dimension", "product_catalog")
LATEST_PRODUCTS = f"""{DIMENSION}, {dedup_products_cte("refreshed", "catalog_refresh")},
latest AS (FROM refreshed UNION ALL FROM dimension ANTI JOIN refreshed USING (product_id))"""


def rfm_cte(cte_name: str, events_table: str, as_of: str) -> str:
    """Build a CTE that computes recency, frequency and monetary value (RFM) per user."""
    return f"""{cte_name} AS (
    SELECT user_id,
           (epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(event_time))) // 86400000000
               AS recency_days,
           {PURCHASES} AS frequency, {SPEND} AS monetary
    FROM {events_table} WHERE user_id IS NOT NULL GROUP BY user_id
    HAVING recency_days IS NOT NULL AND monetary IS NOT NULL)"""


def nearest_centre_cte(cte_name: str, features_table: str) -> str:
    """Build a CTE that z-scores features against ``rfm`` and assigns the nearest fixed centroid."""
    return f"""{cte_name} AS (
    SELECT f.*,
           coalesce((recency_days - r_mean) / nullif(r_sd, 0), 0) AS recency_z,
           coalesce((frequency - f_mean) / nullif(f_sd, 0), 0) AS frequency_z,
           coalesce((monetary - m_mean) / nullif(m_sd, 0), 0) AS monetary_z,
           list_transform(
               [[1, 0, 0], [-1, 0, 0], [-1, 5, 5], [-1, 2, 2]],
               lambda c: (recency_z - c[1]) ** 2 + (frequency_z - c[2]) ** 2
                         + (monetary_z - c[3]) ** 2) AS squares,
           (list_position(squares, list_min(squares)) - 1)::INT AS cluster,
           sqrt(list_min(squares)) AS distance
    FROM {features_table} f,
         (SELECT avg(recency_days) AS r_mean, stddev_pop(recency_days) AS r_sd,
                 avg(frequency) AS f_mean, stddev_pop(frequency) AS f_sd,
                 avg(monetary) AS m_mean, stddev_pop(monetary) AS m_sd
          FROM rfm HAVING count(*) > 0))"""


RFM = f"{DEDUPED_EVENTS}, {rfm_cte('rfm', 'clean', '2023-03-01 12:00:00')}"
CLUSTERED = f"{RFM}, {nearest_centre_cte('clustered', 'rfm')}"
RECLUSTERED = f"""{CLUSTERED}, {MERGED}, {rfm_cte("later_rfm", "merged", "2023-04-01 12:00:00")},
{nearest_centre_cte("reclustered", "later_rfm")}"""


def _if_matches(pattern: str, value_expr: str) -> str:
    return f"CASE WHEN regexp_full_match(@, '{pattern}') THEN {value_expr} END"


def _decimal(precision: int) -> str:
    return _if_matches(
        r"[+-]?[0-9]+(\.[0-9]+)?", f"TRY_CAST(@ AS DECIMAL({precision}, 2))"
    )


def _text(max_length: int) -> str:
    return f"CASE WHEN length(@) <= {max_length} THEN @ END"


# Cast templates, where @ is a placeholder for the field's raw text. Invalid values become null.
_TIME = _if_matches(
    r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?( UTC)?",
    "CASE WHEN @ NOT LIKE '0000%' THEN TRY_CAST(replace(@, ' UTC', '') AS TIMESTAMP) END",
)
_INTEGER = _if_matches("[+-]?[0-9]+", "TRY_CAST(@ AS BIGINT)")
_UUID = _if_matches("[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}", "lower(@)")


def _records(
    cte_name: str, lines_table: str, columns: str, cast_templates: list[str]
) -> str:
    """Build CTEs that parse CSV lines into raw fields, typed values and a rejection reason."""
    fields = dict(zip(columns.split(", "), cast_templates, strict=True))
    record_pattern = ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * len(fields))
    text_exprs = ", ".join(
        f"""CASE WHEN raw.{field} LIKE '"%' THEN replace(raw.{field}[2:-2], '""', '"')
                 ELSE nullif(raw.{field}, '') END AS {field}_text""" for field in fields
    )
    cast_exprs = ", ".join(
        f"{template.replace('@', f'{field}_text')} AS {field}"
        for field, template in fields.items()
    )
    invalid_field_cases = " ".join(
        f"WHEN {field}_text IS NOT NULL AND {field} IS NULL THEN '{field}'"
        for field in fields
    )
    return f"""{cte_name} AS (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed' {invalid_field_cases} END AS reason
    FROM (SELECT *, {cast_exprs} FROM (SELECT *, {text_exprs} FROM (
        SELECT *, regexp_full_match(line_text, '{record_pattern}') AS well_formed,
               regexp_extract(line_text, '^{record_pattern}$', {list(fields)}) AS raw
        FROM {lines_table} WHERE line_no <> 1)))),
{cte_name}_accepted AS (
    SELECT * FROM {cte_name} QUALIFY count(reason) OVER (PARTITION BY folder, file_name) = 0)"""


PRODUCT_FIELDS = "product_id, category_id, category_code, brand"
MONTHLY_RECORDS = _records(
    "monthly",
    "event_csv_lines",
    EVENT_FIELDS,
    [_TIME, _text(50), _text(50), _decimal(10), _INTEGER, _UUID],
)
FACT_RECORDS = _records(
    "fact",
    "event_csv_lines",
    EVENT_FIELDS,
    [_TIME, _text(255), _INTEGER, _decimal(18), _INTEGER, _text(255)],
)
IMPORT_RECORDS = _records(
    "imported",
    "catalog_csv_lines",
    PRODUCT_FIELDS,
    [_INTEGER, _INTEGER, _text(100), _text(100)],
)
DIMENSION_RECORDS = _records(
    "listed",
    "catalog_csv_lines",
    PRODUCT_FIELDS,
    [_INTEGER, _INTEGER, _text(255), _text(255)],
)

IS_SEASON_FILE = """file_name IN ('data_2022_oct.csv', 'data_2022_nov.csv', 'data_2022_dec.csv',
                                  'data_2023_jan.csv', 'data_2023_feb.csv')"""
LOADED = f"""{FACT_RECORDS},
loaded AS (SELECT {EVENT_FIELDS} FROM fact_accepted WHERE {IS_SEASON_FILE})"""
