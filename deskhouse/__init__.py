"""deskhouse: a Spark-native warehouse for multi-tenant service-desk data.

Raw records from paged APIs and landed files are mapped onto four canonical
tables (companies, contacts, tickets, time entries), loaded into type 1 and
type 2 serving tables, maintained, scored for quality and queried per tenant.
Every job is a DataFrame plan over all tenants at once.
"""

__version__ = "0.1.0"
