"""fleetpulse: employee-transport analytics on Spark.

Raw trip, rider, bill, safety-alert and rating feeds are typed into a
multi-tenant warehouse with a data-quality ledger; detectors, KPI series,
scorecards and an alert-triage pipeline run over all tenants at once as lazy
DataFrame plans, in batch and with Structured Streaming.
"""

__version__ = "0.1.0"
