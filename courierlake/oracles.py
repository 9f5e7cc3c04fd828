"""Reference SQL of the queries that plain SQL can state, by query name."""
from courierlake.plans import audits, documents, manifest

ORACLE_SQL = {
    "pending_orders": manifest.PENDING_ORDERS_SQL,
    "duplicate_manifest_orders": manifest.DUPLICATE_MANIFEST_ORDERS_SQL,
    "service_type_load": manifest.SERVICE_TYPE_LOAD_SQL,
    "pending_backlog_by_client": manifest.PENDING_BACKLOG_BY_CLIENT_SQL,
    "stale_pending_orders": manifest.STALE_PENDING_ORDERS_SQL,
    "dispatch_funnel": manifest.DISPATCH_FUNNEL_SQL,
    "pending_backlog_curve": manifest.PENDING_BACKLOG_CURVE_SQL,
    "order_snapshot_as_of": audits.ORDER_SNAPSHOT_AS_OF_SQL,
    "delivery_snapshot_as_of": audits.DELIVERY_SNAPSHOT_AS_OF_SQL,
    "shipments_by_status_at": audits.SHIPMENTS_BY_STATUS_AT_SQL,
    "ambiguous_order_numbers": audits.AMBIGUOUS_ORDER_NUMBERS_SQL,
    "return_rate_by_client": audits.RETURN_RATE_BY_CLIENT_SQL,
    "returns_missing_tracking": audits.RETURNS_MISSING_TRACKING_SQL,
    "placed_without_delivery": audits.PLACED_WITHOUT_DELIVERY_SQL,
    "duplicate_current_versions": audits.DUPLICATE_CURRENT_VERSIONS_SQL,
    "order_changes_between": audits.ORDER_CHANGES_BETWEEN_SQL,
    "load_versioned_tables": audits.LOAD_VERSIONED_TABLES_SQL,
    "late_status_docs": documents.LATE_STATUS_DOCS_SQL,
}
