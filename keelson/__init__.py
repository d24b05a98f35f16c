"""keelson: a Spark-native ELT and analytics library for multi-tenant CRM and
workplace-chat data.

Raw captures (CRM list pages, bulk CSV result pages, chat history pages,
webhook deliveries, directory pages and the run ledger) are turned into typed,
validated, keyed tables; rejected records are set aside; the latest version of
each record wins; incremental syncs start from high-water marks; live messages
are ingested with Structured Streaming so that replays never change results.
Curated views, monitoring and reconciliation queries are DataFrame functions.
"""

__version__ = "0.1.0"
