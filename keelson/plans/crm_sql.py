"""DuckDB SQL stating what the HubSpot-side CRM jobs return, used to test them.

Each constant is one query over the captured tables registered as views
under their own names. Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

from keelson.catalog import HUBSPOT_OBJECTS

_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _double(x: str) -> str:
    t = _strip(x)
    return f"(CASE WHEN regexp_full_match({t}, '{_DEC}') THEN try_cast({t} AS DOUBLE) END)"


def _int(x: str) -> str:
    return f"try_cast(trunc({_double(x)}) AS INTEGER)"


def _bool(x: str) -> str:
    return (f"(CASE WHEN {x} IS NULL OR {x} = '' THEN NULL "
            rf"ELSE lower(regexp_replace({x}, '^[ \t]+|[ \t]+$', '', 'g')) IN ('true', '1', 'yes') END)")


def _ts(x: str) -> str:
    t = _strip(x)
    return (f"date_trunc('millisecond', CASE WHEN regexp_full_match({t}, '[0-9]+') THEN "
            f"(CASE WHEN length({t}) <= 15 THEN epoch_ms({t}::BIGINT) END) "
            f"ELSE timezone('UTC', try_cast({t} AS TIMESTAMPTZ)) END)")


def _typed(x: str, logical: str) -> str:
    v = f"nullif({x}, '')"
    return {"string": v, "double": _double(v), "int": _int(v), "bool": _bool(x), "timestamp": _ts(v)}[logical]


_PAGE_SHAPE = '{"results":[{"id":"VARCHAR","properties":"MAP(VARCHAR,VARCHAR)","updatedAt":"VARCHAR"}]}'


def hubspot_records_cte(object_name: str | None, name: str = "recs", distinct: bool = True) -> str:
    """CTEs ``{name}_pages``, ``{name}_raw`` and ``{name}``: typed records (all objects' columns when
    ``object_name`` is None, only updated_at typed) with lineage and a ``rejected`` flag."""
    where = f"WHERE object_name = '{object_name}'" if object_name else ""
    sel = "SELECT DISTINCT *" if distinct else "SELECT *"
    modified = "r.properties['hs_lastmodifieddate']"
    updated = f"(CASE WHEN nullif({modified}, '') IS NULL THEN r.updatedAt ELSE {modified} END)"
    cols = []
    if object_name:
        for col, logical in HUBSPOT_OBJECTS[object_name].columns:
            raw = updated if col == "updated_at" else f"r.properties['{col}']"
            cols.append(f"{_typed(raw, logical)} AS {col}")
    else:
        cols.append(f"{_typed(updated, 'timestamp')} AS updated_at")
    return f"""{name}_pages AS ({sel} FROM crm_pages {where}),
{name}_raw AS (
  SELECT organisation_id, object_name, load_id, page_no, fetched_at,
         unnest(range(len(res))) AS position, unnest(res) AS r
  FROM (SELECT *, json_transform(body, '{_PAGE_SHAPE}').results AS res
        FROM {name}_pages WHERE body IS NOT NULL AND json_valid(body))
  WHERE res IS NOT NULL),
{name} AS (
  SELECT organisation_id, r.id AS id, {", ".join(cols)},
         object_name, load_id, page_no, fetched_at, position,
         (r.id IS NULL OR r.id = '' OR organisation_id IS NULL OR organisation_id = '') AS rejected
  FROM {name}_raw)"""


def latest_cte(object_name: str, name: str) -> str:
    cols = ", ".join(["organisation_id", "id"] + [c for c, _ in HUBSPOT_OBJECTS[object_name].columns])
    return f"""{hubspot_records_cte(object_name, name + '_r', distinct=False)},
{name} AS (
  SELECT {cols} FROM {name}_r WHERE NOT rejected
  QUALIFY row_number() OVER (PARTITION BY organisation_id, id
                             ORDER BY fetched_at DESC, page_no DESC, position DESC) = 1)"""


def _latest_sql(object_name: str) -> str:
    return f"WITH {latest_cte(object_name, 'latest')}\nSELECT * FROM latest"


LATEST_HUBSPOT_COMPANIES_SQL = _latest_sql("Companies")
LATEST_HUBSPOT_CONTACTS_SQL = _latest_sql("Contacts")
LATEST_HUBSPOT_ENGAGEMENTS_SQL = _latest_sql("Engagements")
LATEST_HUBSPOT_LINE_ITEMS_SQL = _latest_sql("LineItems")
LATEST_HUBSPOT_STAGE_SETS_SQL = _latest_sql("Pipelines")
LATEST_HUBSPOT_DEALS_SQL = _latest_sql("Deals")

DEALS_WITH_DEFAULTS_SQL = f"""WITH {latest_cte('Deals', 'deals')}
SELECT coalesce(organisation_id, '') AS organisation_id, coalesce(id, '') AS id,
       coalesce(deal_name, '') AS deal_name, coalesce(stage, '') AS stage, coalesce(amount, 0.0) AS amount,
       coalesce(pipeline, '') AS pipeline, coalesce(company_id, '') AS company_id,
       coalesce(updated_at, TIMESTAMP '1970-01-01 00:00:00') AS updated_at
FROM deals"""

_DEAL_VIEW_BODY = f"""WITH {latest_cte('Deals', 'deals')},
{latest_cte('Companies', 'companies')},
{latest_cte('Pipelines', 'pipelines')},
view AS (
  SELECT d.id AS deal_id, d.organisation_id, d.deal_name, d.stage AS deal_stage, d.amount AS deal_amount,
         d.pipeline AS pipeline_id, p.label AS pipeline_label, p.active AS pipeline_active,
         d.company_id, c.name AS company_name, c.industry AS company_industry, c.domain AS company_domain,
         d.updated_at AS deal_updated_at
  FROM deals d
  LEFT JOIN companies c ON c.organisation_id = d.organisation_id AND c.id = d.company_id
  LEFT JOIN pipelines p ON p.organisation_id = d.organisation_id AND p.id = d.pipeline)"""

DEAL_VIEW_SQL = _DEAL_VIEW_BODY + "\nSELECT * FROM view"

TENANT_DEAL_VIEW_SQL = _DEAL_VIEW_BODY + "\nSELECT * FROM view WHERE organisation_id = 'org-main'"

DEAL_STAGE_SUMMARY_SQL = _DEAL_VIEW_BODY + """
SELECT organisation_id, pipeline_label, deal_stage, count(*) AS deals, count(deal_amount) AS priced_deals,
       sum(deal_amount) AS amount_total
FROM view GROUP BY ALL"""

DEAL_LINE_ITEM_TOTALS_SQL = f"""WITH {latest_cte('Deals', 'deals')},
{latest_cte('LineItems', 'items')}
SELECT d.organisation_id, d.id AS deal_id, d.amount AS deal_amount, count(i.id) AS line_items,
       sum(i.amount) AS items_amount, d.amount - sum(i.amount) AS gap
FROM deals d LEFT JOIN items i ON i.organisation_id = d.organisation_id AND i.deal_id = d.id
GROUP BY d.organisation_id, d.id, d.amount"""

RECORD_VERSION_HISTORY_SQL = f"""WITH {hubspot_records_cte(None, 'recs')}
SELECT organisation_id, object_name, id, count(DISTINCT load_id) AS loads, count(DISTINCT updated_at) AS versions,
       timezone('UTC', min(fetched_at)) AS first_seen, timezone('UTC', max(fetched_at)) AS last_seen,
       coalesce(arg_max_null(updated_at, (fetched_at, page_no, position)) < max(updated_at), false) AS out_of_order
FROM recs WHERE NOT rejected GROUP BY ALL"""

_PAGE_UPDATES = f"""page_updates AS (
  SELECT p.organisation_id, p.object_name, p.load_id, r.updated_at
  FROM (SELECT DISTINCT organisation_id, object_name, load_id FROM crm_pages) p
  LEFT JOIN (
    WITH {hubspot_records_cte(None, 'recs')} SELECT * FROM recs) r
  ON r.load_id = p.load_id AND r.organisation_id IS NOT DISTINCT FROM p.organisation_id
     AND r.object_name = p.object_name)"""

HIGH_WATER_MARKS_SQL = f"""WITH {_PAGE_UPDATES},
counted AS (SELECT load_id FROM load_runs WHERE status = 'COMPLETED' AND service = 'hubspot')
SELECT 'hubspot' AS service, organisation_id, object_name, max(updated_at) AS high_water_mark,
       count(DISTINCT load_id) AS completed_loads
FROM page_updates WHERE load_id IN (SELECT load_id FROM counted) GROUP BY ALL"""

_STATE = f"""{_PAGE_UPDATES},
last_reset AS (SELECT organisation_id, object_name, max(reset_at) AS reset_at FROM mark_resets
               WHERE service = 'hubspot' GROUP BY ALL),
counted AS (
  SELECT r.load_id, r.updated_at AS run_updated_at FROM load_runs r
  LEFT JOIN last_reset x ON x.organisation_id = r.organisation_id AND x.object_name = r.object_name
  WHERE r.status = 'COMPLETED' AND r.service = 'hubspot' AND (x.reset_at IS NULL OR r.created_at > x.reset_at)),
per_load AS (
  SELECT u.organisation_id, u.object_name, u.load_id, max(u.updated_at) AS load_max,
         any_value(c.run_updated_at) AS run_updated_at
  FROM page_updates u JOIN counted c ON c.load_id = u.load_id GROUP BY ALL),
marks AS (
  SELECT organisation_id, object_name, max(load_max) AS high_water_mark FROM per_load GROUP BY ALL),
state AS (
  SELECT m.organisation_id, m.object_name, m.high_water_mark,
         (SELECT timezone('UTC', max(p.run_updated_at)) FROM per_load p
          WHERE p.organisation_id = m.organisation_id AND p.object_name = m.object_name
            AND p.load_max = m.high_water_mark) AS last_advanced_at
  FROM marks m)"""

SYNC_STATE_REPORT_SQL = f"""WITH {_STATE}
SELECT 'hubspot' AS service, organisation_id, object_name, high_water_mark, last_advanced_at
FROM state WHERE high_water_mark IS NOT NULL ORDER BY service, organisation_id, object_name"""

SYNC_WINDOW_SQL = f"""WITH {_STATE},
keys AS (SELECT DISTINCT organisation_id, object_name FROM crm_pages),
planned AS (
  SELECT k.organisation_id, k.object_name, s.high_water_mark,
         (s.high_water_mark IS NULL OR k.object_name IN ('Pipelines', 'Owners')) AS full_sync
  FROM keys k LEFT JOIN state s ON s.organisation_id = k.organisation_id AND s.object_name = k.object_name)
SELECT organisation_id, object_name, CASE WHEN full_sync THEN 'full' ELSE 'incremental' END AS mode,
       CASE WHEN NOT full_sync THEN high_water_mark - INTERVAL 60 SECOND END AS since,
       CASE WHEN NOT full_sync THEN epoch_ms(high_water_mark - INTERVAL 60 SECOND) END AS since_epoch_ms
FROM planned"""

HUBSPOT_SYNC_RESUME_SQL = f"""WITH pages AS (
  SELECT DISTINCT * FROM crm_pages),
sized AS (
  SELECT *, coalesce(len(json_transform(body, '{_PAGE_SHAPE}').results), 0) AS n
  FROM pages WHERE body IS NOT NULL AND json_valid(body)
  UNION ALL SELECT *, 0 AS n FROM pages WHERE body IS NOT NULL AND NOT json_valid(body)
  UNION ALL SELECT *, 0 AS n FROM pages WHERE body IS NULL),
top AS (
  SELECT load_id, max(page_no) AS top_page FROM pages GROUP BY load_id),
per_load AS (
  SELECT s.organisation_id, s.object_name, s.load_id,
         bool_or((s.error IS NOT NULL OR s.next_cursor IS NOT NULL) AND s.page_no = t.top_page) AS open_end,
         count(DISTINCT CASE WHEN s.body IS NOT NULL THEN s.page_no END)::INTEGER AS pages_committed,
         sum(CASE WHEN s.body IS NOT NULL THEN s.n ELSE 0 END)::BIGINT AS records_committed,
         max(CASE WHEN s.body IS NOT NULL THEN s.page_no END) AS last_body_page
  FROM sized s JOIN top t ON t.load_id = s.load_id GROUP BY ALL)
SELECT p.organisation_id, p.object_name, p.load_id, p.pages_committed, p.records_committed,
       (SELECT max(x.next_cursor) FROM pages x WHERE x.load_id = p.load_id AND x.body IS NOT NULL
          AND x.page_no = p.last_body_page) AS resume_cursor
FROM per_load p
WHERE p.open_end OR p.load_id IN (SELECT load_id FROM load_runs WHERE status = 'FAILED')"""

HUBSPOT_REJECTED_OCCURRENCES_SQL = f"""WITH {hubspot_records_cte(None, 'recs')}
SELECT DISTINCT 'hubspot' AS service, load_id, organisation_id, object_name, page_no, position::INTEGER AS position,
       'missing required field: id or organisation_id' AS reason
FROM recs WHERE rejected"""
