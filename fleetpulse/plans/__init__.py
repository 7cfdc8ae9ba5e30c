"""End-to-end jobs: the warehouse, detection, KPIs and the alert cycle, wired over a data folder."""
