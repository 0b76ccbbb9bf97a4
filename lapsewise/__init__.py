"""Customer churn, retention and campaign analytics on Apache Spark.

The functions exported here cover the main pipeline from order lines to dashboard reports. All operators are in
:mod:`lapsewise.operators`, and jobs that run directly on a data directory are in :mod:`lapsewise.plans`.
"""

from lapsewise.catalog_views import install_views
from lapsewise.operators.cleaning import clean_orders
from lapsewise.operators.cohorts import (
    monthly_kpis,
    monthly_retention,
    retention_matrix,
)
from lapsewise.operators.customers import behavior_trend, customer_base, period_activity
from lapsewise.operators.ranking import priority_rank, top_priorities
from lapsewise.operators.risk import customer_detail, risk_indicators
from lapsewise.operators.summaries import (
    action_summary,
    kpi_summary,
    segment_summary,
    top_risk_customers,
)
from lapsewise.publishing import export_reports, register_views
from lapsewise.session import build_session
from lapsewise.sources.csv_files import export_csv
from lapsewise.sources.orders import scan_orders
from lapsewise.sources.relations import Database, read_relation

__all__ = [
    "Database",
    "action_summary",
    "behavior_trend",
    "build_session",
    "clean_orders",
    "customer_base",
    "customer_detail",
    "export_csv",
    "export_reports",
    "install_views",
    "kpi_summary",
    "monthly_kpis",
    "monthly_retention",
    "period_activity",
    "priority_rank",
    "read_relation",
    "register_views",
    "retention_matrix",
    "risk_indicators",
    "scan_orders",
    "segment_summary",
    "top_priorities",
    "top_risk_customers",
]
