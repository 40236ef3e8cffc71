"""Declarative specs of the canonical tables and how each source feeds them.

A ``TableSpec`` names the canonical business columns in order with their
Spark types, the fields a row must carry to be kept, the SCD type, and for
each ``(service, endpoint)`` the source path of every column. A path step is
separated by ``__`` or ``.``; a column a source does not map is null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Columns every serving table carries after the business columns.
METADATA_COLUMNS = [("tenant_id", "string"), ("ingestion_timestamp", "timestamp"), ("record_hash", "string")]
# Validity columns of type 2 tables.
SCD2_COLUMNS = [("effective_start_date", "timestamp"), ("effective_end_date", "timestamp"),
                ("is_current", "boolean"), ("record_version", "int")]
# Lineage columns of the canonical layer, dropped by the loader.
LINEAGE_COLUMNS = [("source_system", "string"), ("source_table", "string")]


@dataclass(frozen=True)
class TableSpec:
    name: str
    scd_type: int
    columns: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    sources: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def column_type(self, name: str) -> str:
        return dict(self.columns)[name]

    def source_paths(self, service: str, endpoint: str) -> dict[str, str]:
        try:
            return self.sources[(service, endpoint)]
        except KeyError as exc:
            raise UnmappedEndpointError(f"no {self.name} mapping for {service} {endpoint}") from exc

    @property
    def canonical_columns(self) -> list[tuple[str, str]]:
        """Business columns, then tenant, lineage, ingestion time and hash."""
        return list(self.columns) + [METADATA_COLUMNS[0]] + LINEAGE_COLUMNS + METADATA_COLUMNS[1:]

    @property
    def serving_columns(self) -> list[tuple[str, str]]:
        """Business columns, then metadata, then SCD columns on type 2 tables."""
        cols = list(self.columns) + METADATA_COLUMNS
        return cols + SCD2_COLUMNS if self.scd_type == 2 else cols


class UnmappedEndpointError(ValueError):
    """Raised when records of an endpoint with no field mapping are mapped."""


COMPANIES = TableSpec(
    name="companies",
    scd_type=1,
    columns=(
        ("id", "string"), ("company_name", "string"), ("company_identifier", "string"),
        ("company_type", "string"), ("status", "string"), ("address_line1", "string"),
        ("address_line2", "string"), ("city", "string"), ("state", "string"), ("zip", "string"),
        ("country", "string"), ("territory_id", "string"), ("territory_name", "string"),
        ("last_updated", "timestamp"), ("last_updated_by", "string"), ("annual_revenue", "double"),
        ("fax_number", "string"), ("number_of_employees", "bigint"), ("phone_number", "string"),
        ("updated_date", "timestamp"), ("website", "string"),
    ),
    required=("id", "company_name"),
    sources={
        ("connectwise", "company/companies"): {
            "id": "id", "company_name": "name", "company_identifier": "identifier",
            "company_type": "type__name", "status": "status__name", "address_line1": "addressLine1",
            "address_line2": "addressLine2", "city": "city", "state": "state", "zip": "zip",
            "country": "country__name", "territory_id": "territory__id", "territory_name": "territory__name",
            "last_updated": "_info__lastUpdated", "last_updated_by": "_info__updatedBy",
        },
        ("servicenow", "core_company"): {
            "id": "sys_id", "company_name": "name", "company_identifier": "stock_symbol", "status": "state",
            "address_line1": "street", "city": "city", "state": "state", "zip": "zip", "country": "country",
            "last_updated": "sys_updated_on", "last_updated_by": "sys_updated_by", "fax_number": "fax_phone",
            "number_of_employees": "employees", "phone_number": "phone", "updated_date": "sys_updated_on",
            "website": "website",
        },
        ("salesforce", "Account"): {
            "id": "Id", "company_name": "Name", "company_type": "Type", "address_line1": "BillingStreet",
            "city": "BillingCity", "state": "BillingState", "zip": "BillingPostalCode",
            "country": "BillingCountry", "last_updated": "LastModifiedDate",
            "last_updated_by": "LastModifiedById", "annual_revenue": "AnnualRevenue", "fax_number": "Fax",
            "number_of_employees": "NumberOfEmployees", "phone_number": "Phone",
            "updated_date": "LastModifiedDate", "website": "Website",
        },
    },
)

CONTACTS = TableSpec(
    name="contacts",
    scd_type=1,
    columns=(
        ("id", "string"), ("company_id", "string"), ("company_name", "string"), ("first_name", "string"),
        ("last_name", "string"), ("title", "string"), ("relationship", "string"), ("type", "string"),
        ("department", "string"), ("inactive_flag", "boolean"), ("last_updated", "timestamp"),
        ("last_updated_by", "string"), ("address_line1", "string"), ("city", "string"), ("country", "string"),
        ("default_email_address", "string"), ("default_phone_number", "string"), ("state", "string"),
        ("zip", "string"),
    ),
    required=("id", "first_name"),
    sources={
        ("connectwise", "company/contacts"): {
            "id": "id", "company_id": "company__id", "company_name": "company__name",
            "first_name": "firstName", "last_name": "lastName", "title": "title",
            "last_updated": "_info__lastUpdated", "last_updated_by": "_info__updatedBy",
        },
        ("servicenow", "sys_user"): {
            "id": "sys_id", "company_id": "company.sys_id", "company_name": "company.name",
            "first_name": "first_name", "last_name": "last_name", "title": "title",
            "department": "department.name", "last_updated": "sys_updated_on",
            "last_updated_by": "sys_updated_by", "address_line1": "street", "city": "city",
            "country": "country", "default_email_address": "email", "default_phone_number": "phone",
            "state": "state", "zip": "zip",
        },
        ("salesforce", "Contact"): {
            "id": "Id", "company_id": "AccountId", "first_name": "FirstName", "last_name": "LastName",
            "title": "Title", "department": "Department", "last_updated": "LastModifiedDate",
            "last_updated_by": "LastModifiedById", "address_line1": "MailingStreet", "city": "MailingCity",
            "country": "MailingCountry", "default_email_address": "Email", "default_phone_number": "Phone",
            "state": "MailingState", "zip": "MailingPostalCode",
        },
    },
)

TICKETS = TableSpec(
    name="tickets",
    scd_type=2,
    columns=(
        ("id", "string"), ("ticket_number", "string"), ("summary", "string"), ("description", "string"),
        ("status", "string"), ("priority", "string"), ("severity", "string"), ("impact", "string"),
        ("urgency", "string"), ("company_id", "string"), ("company_name", "string"), ("contact_id", "string"),
        ("contact_name", "string"), ("board_id", "string"), ("board_name", "string"), ("type_id", "string"),
        ("type_name", "string"), ("subtype_id", "string"), ("subtype_name", "string"), ("item_id", "string"),
        ("item_name", "string"), ("team_id", "string"), ("team_name", "string"), ("owner_id", "string"),
        ("owner_name", "string"), ("created_by", "string"), ("created_date", "timestamp"),
        ("required_date", "timestamp"), ("budget_hours", "double"), ("actual_hours", "double"),
        ("approved", "boolean"), ("closed_date", "timestamp"), ("closed_by", "string"),
        ("last_updated", "timestamp"), ("last_updated_by", "string"),
    ),
    required=("id", "summary"),
    sources={
        ("connectwise", "service/tickets"): {
            "id": "id", "ticket_number": "id", "summary": "summary", "description": "initialDescription",
            "status": "status__name", "priority": "priority__name", "severity": "severity", "impact": "impact",
            "urgency": "urgency", "company_id": "company__id", "company_name": "company__name",
            "contact_id": "contact__id", "contact_name": "contact__name", "board_id": "board__id",
            "board_name": "board__name", "type_id": "type__id", "type_name": "type__name",
            "subtype_id": "subType__id", "subtype_name": "subType__name", "item_id": "item__id",
            "item_name": "item__name", "team_id": "team__id", "team_name": "team__name",
            "owner_id": "owner__id", "owner_name": "owner__name", "created_by": "enteredBy",
            "created_date": "dateEntered", "required_date": "requiredDate", "budget_hours": "budgetHours",
            "actual_hours": "actualHours", "approved": "approved", "closed_date": "closedDate",
            "closed_by": "closedBy", "last_updated": "_info__lastUpdated", "last_updated_by": "_info__updatedBy",
        },
        ("servicenow", "incident"): {
            "id": "sys_id", "ticket_number": "number", "summary": "short_description",
            "description": "description", "status": "state", "priority": "priority", "severity": "severity",
            "impact": "impact", "urgency": "urgency", "company_id": "company.sys_id",
            "company_name": "company.name", "contact_id": "caller_id.sys_id", "contact_name": "caller_id.name",
            "created_by": "sys_created_by", "created_date": "sys_created_on", "last_updated": "sys_updated_on",
            "last_updated_by": "sys_updated_by",
        },
    },
)

TIME_ENTRIES = TableSpec(
    name="time_entries",
    scd_type=1,
    columns=(
        ("id", "string"), ("company_id", "string"), ("company_name", "string"), ("charge_to_id", "string"),
        ("charge_to_type", "string"), ("member_id", "string"), ("member_name", "string"),
        ("location_id", "string"), ("business_unit_id", "string"), ("work_type_id", "string"),
        ("work_type_name", "string"), ("work_role_id", "string"), ("work_role_name", "string"),
        ("agreement_id", "string"), ("agreement_name", "string"), ("time_start", "timestamp"),
        ("time_end", "timestamp"), ("hours_deduct", "double"), ("actual_hours", "double"),
        ("billable_option", "string"), ("notes", "string"), ("internal_notes", "string"),
        ("date_entered", "timestamp"), ("entered_by", "string"), ("last_updated", "timestamp"),
        ("last_updated_by", "string"),
    ),
    required=("id", "actual_hours"),
    sources={
        ("connectwise", "time/entries"): {
            "id": "id", "company_id": "company__id", "company_name": "company__name",
            "charge_to_id": "chargeToId", "charge_to_type": "chargeToType", "member_id": "member__id",
            "member_name": "member__name", "location_id": "locationId", "business_unit_id": "businessUnitId",
            "work_type_id": "workType__id", "work_type_name": "workType__name", "work_role_id": "workRole__id",
            "work_role_name": "workRole__name", "agreement_id": "agreement__id",
            "agreement_name": "agreement__name", "time_start": "timeStart", "time_end": "timeEnd",
            "hours_deduct": "hoursDeduct", "actual_hours": "actualHours", "billable_option": "billableOption",
            "notes": "notes", "internal_notes": "internalNotes", "date_entered": "dateEntered",
            "entered_by": "enteredBy", "last_updated": "_info__lastUpdated", "last_updated_by": "_info__updatedBy",
        },
        ("servicenow", "time_card"): {
            "id": "sys_id", "company_id": "company.sys_id", "company_name": "company.name",
            "member_id": "user.sys_id", "member_name": "user.name", "work_type_id": "work_type.sys_id",
            "work_type_name": "work_type.name", "time_start": "start_time", "time_end": "end_time",
            "actual_hours": "duration", "notes": "description", "date_entered": "sys_created_on",
            "entered_by": "sys_created_by", "last_updated": "sys_updated_on", "last_updated_by": "sys_updated_by",
        },
    },
)

SPECS = {s.name: s for s in (COMPANIES, CONTACTS, TICKETS, TIME_ENTRIES)}
TABLE_NAMES = ["companies", "contacts", "tickets", "time_entries"]

# Endpoint routing: which canonical table each source endpoint feeds.
ENDPOINT_TABLES = {
    "company/companies": "companies", "core_company": "companies", "Account": "companies",
    "company/contacts": "contacts", "sys_user": "contacts", "user": "contacts", "Contact": "contacts",
    "service/tickets": "tickets", "incident": "tickets", "Case": "tickets",
    "time/entries": "time_entries", "time_card": "time_entries",
}
# Master data loads whole; transactional data loads by date window.
DATA_CLASS = {"companies": "master", "contacts": "master",
              "tickets": "transactional", "time_entries": "transactional"}

# Raw tables landed as typed files rather than recorded pages.
LANDED_TABLES = {"tickets": "cw_ticket_records", "time_entries": "cw_time_records"}


def endpoints_of(table: str) -> list[tuple[str, str]]:
    """Mapped ``(service, endpoint)`` pairs feeding a canonical table."""
    return list(SPECS[table].sources)
