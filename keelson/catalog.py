"""Registry of the keyed tables: the 18 CRM objects and their typed columns.

Every CRM table is keyed by ``(organisation_id, id)`` and starts with those two
columns. HubSpot columns come from record properties of the same name, except
``updated_at``; Salesforce columns come from CSV header names in snake_case.
"""

from __future__ import annotations

from dataclasses import dataclass

HUBSPOT = "hubspot"
SALESFORCE = "salesforce"
SLACK = "slack"

# Spark types of the logical column types.
SPARK_TYPES = {"string": "string", "double": "double", "int": "int", "bool": "boolean", "timestamp": "timestamp"}


@dataclass(frozen=True)
class CrmObject:
    service: str
    name: str
    columns: tuple[tuple[str, str], ...]  # (column, logical type) after id and organisation_id
    incremental: bool = True

    @property
    def table(self) -> str:
        return f"bronze_{self.service}_{self.name.lower()}"

    @property
    def latest_view(self) -> str:
        return f"v_{self.table}_latest"

    @property
    def column_names(self) -> list[str]:
        return ["organisation_id", "id"] + [c for c, _ in self.columns]

    def ddl(self) -> str:
        cols = [("organisation_id", "string"), ("id", "string")] + list(self.columns)
        return ", ".join(f"{c} {SPARK_TYPES[t]}" for c, t in cols)


def _obj(service, name, spec, incremental=True):
    cols = tuple(tuple(part.split(":")) if ":" in part else (part, "string") for part in spec.split())
    return CrmObject(service, name, cols, incremental)


# HubSpot objects; Pipelines and Owners are always fully refreshed.
HUBSPOT_OBJECTS: dict[str, CrmObject] = {o.name: o for o in [
    _obj(HUBSPOT, "Contacts", "email first_name last_name lifecycle_stage updated_at:timestamp"),
    _obj(HUBSPOT, "Deals", "deal_name stage amount:double pipeline company_id updated_at:timestamp"),
    _obj(HUBSPOT, "Companies", "name domain industry employee_count:int updated_at:timestamp"),
    _obj(HUBSPOT, "Tickets", "subject status priority pipeline updated_at:timestamp"),
    _obj(HUBSPOT, "LineItems",
         "deal_id product_id name quantity:int unit_price:double amount:double updated_at:timestamp"),
    _obj(HUBSPOT, "Engagements", "type contact_id deal_id body updated_at:timestamp"),
    _obj(HUBSPOT, "Pipelines", "label display_order:int active:bool updated_at:timestamp", incremental=False),
    _obj(HUBSPOT, "Owners", "email first_name last_name team_id updated_at:timestamp", incremental=False),
]}

# Salesforce objects, extracted in full by bulk queries.
SALESFORCE_OBJECTS: dict[str, CrmObject] = {o.name: o for o in [
    _obj(SALESFORCE, "Accounts",
         "name industry annual_revenue:double billing_city billing_country created_date:timestamp"),
    _obj(SALESFORCE, "Contacts", "first_name last_name email phone account_id created_date:timestamp"),
    _obj(SALESFORCE, "Opportunities",
         "name stage_name amount:double probability:double account_id close_date:timestamp"),
    _obj(SALESFORCE, "Leads", "first_name last_name company status email lead_source"),
    _obj(SALESFORCE, "Tasks", "subject status priority who_id activity_date:timestamp"),
    _obj(SALESFORCE, "Cases", "case_number subject status priority origin account_id"),
    _obj(SALESFORCE, "Products", "name product_code family is_active:bool"),
    _obj(SALESFORCE, "PricebookEntries", "product_id pricebook_id unit_price:double is_active:bool"),
    _obj(SALESFORCE, "Contracts", "account_id status contract_term_months:int start_date:timestamp"),
    _obj(SALESFORCE, "Assets", "name account_id serial_number status install_date:timestamp"),
]}

# HubSpot property that carries each column when it is not the column's own name.
HUBSPOT_PROPERTY_ALIASES = {"updated_at": "hs_lastmodifieddate"}
# Salesforce header names (in snake_case) that map to a differently named column.
SALESFORCE_HEADER_ALIASES = {"contract_term": "contract_term_months"}

REJECT_REASON = "missing required field: id or organisation_id"

# Lineage columns carried by stored CRM rows; they fix the load order and are hidden by views.
CRM_LINEAGE = ["object_name", "load_id", "fetched_at", "page_no", "position"]


def crm_object(service: str, name: str) -> CrmObject:
    registry = HUBSPOT_OBJECTS if service == HUBSPOT else SALESFORCE_OBJECTS
    if name not in registry:
        raise KeyError(f"unknown {service} object {name!r}")
    return registry[name]


def all_crm_objects() -> list[CrmObject]:
    return list(HUBSPOT_OBJECTS.values()) + list(SALESFORCE_OBJECTS.values())
