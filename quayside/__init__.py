"""quayside: SaaS ingest, CRM publish and billing jobs as Spark DataFrame operators.

Landed API responses and files are flattened into tables, cleaned and upserted by key;
warehouse rows become CRM payloads delivered in batches; billing decisions such as
delinquency selection, credit settlement and write-offs are computed for all accounts
at once.  Every job is a lazy DataFrame plan, so Catalyst prunes, pushes down and
chooses join strategies; Python runs on executors only where a user-supplied sender or
table function must be called.
"""

__version__ = "0.1.0"
